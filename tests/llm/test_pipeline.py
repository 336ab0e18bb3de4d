import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from takthouse.llm.tables import read_table
from takthouse.session import materialize
from tests.comparison import values
from tests.llm.corpora import CLASHING_NAMES, random_text, write_corpus
from tests.llm.test_packing import sequence_lengths

TOXIC = range(40)
CLEAN = range(40, 200)
COPIES = range(200, 204)
# The last two names are special in Spark: the file metadata column and nested field syntax.
EXTRA_COLUMNS = [
    *CLASHING_NAMES,
    *"keys dropped root text_hash id repetition lot positions _metadata a.b".split(),
]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Return each stage's output for a corpus with synthetic toxic words, a boilerplate footer and duplicates."""
    rng = random.Random(15)
    texts = [
        f"{random_text(rng, 50)} snurl {random_text(rng, 50)} zorkface" for _ in TOXIC
    ]
    texts += [random_text(rng, 600) for _ in CLEAN]
    texts += [texts[40], texts[41].upper(), texts[42] + " ba", texts[43]]
    texts_with_footers = [
        f"{text}\nAll rights reserved" if n % 3 == 0 else text
        for n, text in enumerate(texts)
    ]
    documents = [
        (n, text, "en", "abc"[n % 3], len(text))
        for n, text in enumerate(texts_with_footers)
    ]
    labels = [(n, 1, int(n in TOXIC)) for n in range(5, 150)]
    folder = write_corpus(
        tmp_path_factory.mktemp("planted"), documents=documents, labels=labels
    )
    results = {"input": (df := read_table(spark, folder, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = materialize(stage(spark, df, folder), name)
    return results


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Return edge-case documents: nulls, blanks, a duplicate row and a very long text.

    The extra columns are maps, which Spark cannot hash or sort.
    """
    rng = random.Random(16)
    duplicate_row = (1, random_text(rng, 200), "en", "a", None)
    rows = [
        duplicate_row,
        duplicate_row,
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, " \n", "en", None, 2),
    ]
    rows += [
        (5, random_text(rng, 30_000), "en", None, 1),
        (None, random_text(rng, 200), None, "b", 1),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    map_cols = [create_map(lit(name), lit(1)).alias(name) for name in EXTRA_COLUMNS]
    return materialize(documents_df.select("*", *map_cols), "odd-documents")


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.remove_toxic, [1, 1, 2, 3, 4, 5, None]),
        (corpus_pipeline.remove_boilerplate, [1, 1, 2, 3, 4, 5, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 2, 5, None]),
    ],
)
def test_filter_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_documents, empty_corpus, stage, kept
):
    rows = stage(spark, odd_documents, empty_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(kept)
    assert all(row[name] == {name: 1} for row in rows for name in EXTRA_COLUMNS)


def test_mixing_handles_edge_cases_and_preserves_extra_columns(spark, odd_documents):
    rows = corpus_pipeline.mix(spark, odd_documents, "").collect()
    assert Counter(row.doc_id for row in rows if (row.text or "").strip()) == {
        1: 6,
        5: 1,
        None: 3,
    }
    assert all(row[name] == {name: 1} for row in rows for name in EXTRA_COLUMNS)


def test_packing_handles_edge_cases_and_ignores_extra_columns(spark, odd_documents):
    first_chunks = (
        corpus_pipeline.pack(spark, odd_documents, "").filter("start = 0").collect()
    )
    assert Counter(row.doc_id for row in first_chunks) == Counter(
        [1, 1, 2, 3, 4, 5, None]
    )
    assert {row.doc_id for row in first_chunks if row.doc_tokens == 1} == {2, 3, 4}


def test_all_stages_except_last_preserve_input_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_filters_remove_only_injected_toxicity_boilerplate_and_duplicates(stages):
    assert values(stages["toxicity"], "doc_id") == [*CLEAN, *COPIES]
    bodies = [
        (doc_id, text.partition("\n")[0])
        for doc_id, text in values(stages["toxicity"], "doc_id", "text")
    ]
    assert values(stages["line_dedup"], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in bodies
    ]
    assert values(stages["simhash_near_dedup"], "doc_id") == list(CLEAN)


def test_mixing_reweights_sources_and_all_mixed_documents_are_packed(stages):
    assert Counter(values(stages["mixing"], "source")) == {"a": 100, "b": 40, "c": 20}
    assert values(stages["packing"].filter("start = 0"), "doc_id") == values(
        stages["mixing"], "doc_id"
    )


def test_sequences_preserve_stored_document_order(spark):
    documents_df = spark.range(0, 30, 1, 3).select(
        col("id").alias("doc_id"), lit("short").alias("text")
    )
    packed = values(
        corpus_pipeline.pack(spark, materialize(documents_df, "ordered"), ""),
        "sequence_id",
        "doc_id",
    )
    assert [doc_id for _, doc_id in packed] == list(range(30)) and len(
        dict(packed)
    ) == 3
    assert len(sequence_lengths(corpus_pipeline.pack(spark, documents_df, ""))) == 1


def test_end_to_end_run_produces_valid_sequences(spark, corpus):
    token_counts = sequence_lengths(corpus_pipeline.run(spark, corpus))
    assert max(token_counts.values(), default=0) <= 4096
    assert bool(token_counts) != read_table(spark, corpus, "documents").isEmpty()
