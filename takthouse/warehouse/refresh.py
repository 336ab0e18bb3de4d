"""End-to-end refresh of the star schema from the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from takthouse.reports.scorecard import line_scorecard
from takthouse.session import run_concurrently
from takthouse.sources.source import Source, open_source
from takthouse.warehouse.dimensions import sync_dimensions
from takthouse.warehouse.loader import FactLoader
from takthouse.warehouse.setup import create_tables, seed_dimensions
from takthouse.warehouse.staging import stage_facts
from takthouse.warehouse.store import Warehouse, new_run_id


def refresh(warehouse: Warehouse, source: Source, run_id: str | None = None) -> None:
    """Set up and sync the dimensions, stage all rows, and load the five facts.

    Every step is idempotent, so an interrupted refresh is safe to rerun. Given the same `run_id`, it resumes
    after the last completed step instead of starting over.
    """
    run_id = run_id or new_run_id()
    if warehouse.last_done("refresh_dimensions") != run_id:
        create_tables(warehouse)
        jobs = [
            partial(seed_dimensions, warehouse, source),
            partial(sync_dimensions, warehouse, source, run_id),
        ]
        run_concurrently(warehouse.spark, jobs)
        warehouse.mark_done("refresh_dimensions", run_id)
    if warehouse.last_done("refresh_staging") != run_id:
        stage_facts(warehouse, source, run_id=run_id)
        warehouse.mark_done("refresh_staging", run_id)
    FactLoader(warehouse, source).load_staged(resume=True)


def refresh_warehouse(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh a warehouse from a folder of raw tables and return the resulting daily scorecard for each line."""
    warehouse = Warehouse(spark, warehouse_folder)
    refresh(warehouse, open_source(spark, source_folder), run_id)
    return line_scorecard(spark, warehouse.star())
