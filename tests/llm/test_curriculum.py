from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from takthouse.definitions import get_definition
from takthouse.errors import InvalidArgumentError
from takthouse.llm.curriculum import (
    assign_schedules_round_robin,
    plan_mix,
    training_order,
)
from takthouse.llm.jobs import mix_sources
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import rows_of, run_sql

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def make_equal_length_documents(spark, **counts: int):
    """Create a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return spark.createDataFrame(
        enumerate(sources), "doc_id long, source string"
    ).withColumn("text", lit("w " * 10))


def test_targets_match_reference_sql_and_are_met_with_whole_documents(spark, corpus):
    mix = mix_sources(spark, corpus).toArrow()
    assert_same_rows(
        mix,
        run_sql(get_definition("source_targets"), corpus),
        ignoring=["taken", "first_position"],
    )
    source_by_doc_id = dict(rows_of(corpus, "documents", "doc_id", "source"))
    rows_by_source = defaultdict(list)
    for row in mix.to_pylist():
        assert row["taken"] in [repetitions * row["size"] for repetitions in range(4)]
        rows_by_source[source_by_doc_id[row["doc_id"]]].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        repetitions = {row["taken"] // row["size"] for row in rows if row["size"]}
        assert max(repetitions, default=0) - min(repetitions, default=0) <= 1


def test_excess_budget_of_capped_source_is_redistributed(spark):
    documents_df = make_equal_length_documents(spark, a=1, b=20, c=79, unscheduled=20)
    schedules_df = spark.createDataFrame(
        [("a", [5.0, 5.0]), ("b", [2.0, 2.0]), ("c", [1.0, 1.0])], SCHEDULE_SCHEMA
    )
    plan_df = (
        plan_mix(documents_df, schedules_df)
        .select("document.source", "target")
        .distinct()
    )
    assert values(plan_df, "source", "target") == [
        ("a", 30),
        ("b", 600),
        ("c", 570),
        ("unscheduled", 0),
    ]


@pytest.mark.parametrize("scale", [1e-40, 1.0, 1e40])
def test_targets_are_scale_invariant_and_capped_for_oversized_budget(spark, scale):
    documents_df = make_equal_length_documents(spark, a=10, b=30)
    schedules_df = spark.createDataFrame(
        [("a", [3 * scale] * 2), ("b", [scale] * 2)], SCHEDULE_SCHEMA
    )
    for budget, targets in [(0.5, [150, 50]), (9, [300, 900])]:
        plan_df = (
            plan_mix(documents_df, schedules_df, budget=budget)
            .select("document.source", "target")
            .distinct()
        )
        assert [
            target for _, target in values(plan_df, "source", "target")
        ] == pytest.approx(targets)


def test_short_documents_fill_target_when_long_document_would_exceed_it(spark):
    rows = [
        (doc_id, f"s{doc_id % 8}", 10_000 if doc_id < 8 else 10)
        for doc_id in range(8 * 51)
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, source string, words long")
    plan_df = plan_mix(
        documents_df,
        assign_schedules_round_robin(documents_df, [(1, 1)]),
        size=col("words"),
        budget=0.04,
    )
    totals_df = (
        training_order(plan_df)
        .groupBy("document.source")
        .agg(F.sum("document.words").alias("words"))
    )
    assert values(totals_df, "words") == [420] * 8


def test_schedules_are_assigned_round_robin_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = [
        *sorted(f"{prefix}{i}" for prefix in "aZ\uff21\U0001f600" for i in range(250)),
        None,
    ]
    documents_df = session.createDataFrame(
        [(source,) for source in sources[::-1] * 2], "source string"
    )
    schedule_by_source = dict(
        assign_schedules_round_robin(documents_df, [(0, 0), (1, 1), (2, 2)]).collect()
    )
    assert schedule_by_source == {
        source: [index % 3] * 2 for index, source in enumerate(sources)
    }


def test_training_order_follows_schedules(spark):
    documents_df = make_equal_length_documents(spark, early=1000, late=1000)
    schedules_df = spark.createDataFrame(
        [("early", [2.0, 2.0, 0.0]), ("late", [0.0, 0.0, 2.0])], SCHEDULE_SCHEMA
    )
    rows = training_order(plan_mix(documents_df, schedules_df)).collect()
    is_late = np.array([row.document.source == "late" for row in rows])
    assert is_late.reshape(8, -1).mean(axis=1) == pytest.approx(
        [0, 0, 0, 0, 1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.01
    )
    assert [row.position for row in rows] == pytest.approx(
        np.arange(5, 20_000, 10), abs=10
    )
    assert len({row.document.doc_id for row in rows[:1000]}) == 1000


def test_training_order_depends_on_seed_but_not_input_partitioning(spark):
    documents_df = make_equal_length_documents(spark, a=30, b=170)
    schedules_df = spark.createDataFrame(
        [("a", [1.0, 3.0]), ("b", [2.0, 1.0])], SCHEDULE_SCHEMA
    )
    first, second = (
        training_order(plan_mix(documents_df.repartition(n), schedules_df)).collect()
        for n in (1, 5)
    )
    assert (
        first
        == second
        != training_order(plan_mix(documents_df, schedules_df, seed=1)).collect()
    )


def test_range_partitions_are_balanced_and_sorted_for_any_shuffle_partition_count(
    spark,
):
    def collect_order(shuffle_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        documents_df = make_equal_length_documents(session, a=100, b=300)
        ordered_df = training_order(
            plan_mix(
                documents_df,
                assign_schedules_round_robin(documents_df, [(3, 0), (1, 2)]),
            ),
            ranges=4,
        )
        return ordered_df.withColumn("range", spark_partition_id()).collect()

    rows = collect_order(3)
    assert (
        rows
        == collect_order(11)
        == sorted(rows, key=lambda row: (row.position, row.document.doc_id))
    )
    assert np.bincount([row.range for row in rows]) == pytest.approx([100] * 4, abs=2)


@pytest.mark.parametrize(
    "rows",
    [
        [("a", [1.0])],
        [("a", [1.0, -1.0])],
        [("a", [1.0, None])],
        [("a", None)],
        [(None, [1.0, 1.0])] * 2,
    ],
)
def test_rejects_invalid_schedule(spark, rows):
    with pytest.raises(InvalidArgumentError):
        plan_mix(
            make_equal_length_documents(spark, a=1),
            spark.createDataFrame(rows, SCHEDULE_SCHEMA),
        )


def test_mixing_plan_has_range_partitioning_and_no_python_udfs(
    spark, sample_corpus, capsys
):
    mix_sources(spark, sample_corpus).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" in plan and "Python" not in plan and "Arrow" not in plan
