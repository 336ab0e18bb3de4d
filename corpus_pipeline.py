"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Its result is materialized as
Parquet in shared storage, so losing an executor never forces earlier stages to be recomputed.

Every stage processes text without truncation and returns empty output for empty input. All stages except the last
pass extra columns through, regardless of their names.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, floor, least, length, lit, regexp_extract

from takthouse.llm import curriculum, jobs
from takthouse.llm.boilerplate import drop_boilerplate
from takthouse.llm.packing import DOCUMENTS_PER_SHARD
from takthouse.llm.simhash import drop_near_duplicates
from takthouse.llm.tables import read_table
from takthouse.llm.toxicity import drop_toxic
from takthouse.session import materialize

SHARDS_PER_FILE = 1024


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Only the text is scored, so duplicate rows are kept or dropped together. Null or empty text gets the lowest score.
    """
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines, using `source` as the site, and recompute `n_chars`.

    All rows are preserved, and duplicates count as separate pages. Null sources are grouped as one site. Null text
    stays null, and text containing only boilerplate becomes empty.
    """
    return drop_boilerplate(docs, "source").withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last. Identical rows are also deduplicated. Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(
        docs, shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BIT_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row for each time the curriculum samples them.

    Null is treated as its own source, and duplicate rows count as separate documents. Null or blank text does not
    count toward its source's target. Ties in position are broken by id.
    """
    plan = curriculum.plan_mix(
        docs, curriculum.assign_schedules_round_robin(docs, jobs.SCHEDULES)
    )
    return curriculum.training_order(plan).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, sharding by file position so that sequence ids follow the training order.

    Null or empty text yields only an end token, and duplicate rows are packed separately. Chunks of equal length are
    placed in id order. Columns other than `doc_id` and `text` are ignored.
    """
    return jobs.build_packing_manifest(docs, shard=_file_block_id(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing manifest."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _file_block_id(docs: DataFrame) -> Column | None:
    """Return an id per block of consecutive rows, increasing with part-file number, or None if not file-backed."""
    try:
        file_name = docs.metadataColumn("_metadata").file_name
        row_index = docs.metadataColumn("_metadata").row_index
        docs.select(file_name, row_index)
    except AnalysisException:
        return None
    file_index = coalesce(
        regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("long"), lit(0)
    )
    return file_index * SHARDS_PER_FILE + least(
        floor(row_index / DOCUMENTS_PER_SHARD), lit(SHARDS_PER_FILE - 1)
    )
