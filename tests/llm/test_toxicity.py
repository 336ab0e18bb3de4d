"""Tests for toxicity scoring. The toxic terms in the test data are made-up words."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from takthouse.llm.crf import ChainCrf
from takthouse.llm.jobs import score_toxicity
from takthouse.llm.tables import read_table
from takthouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_crf,
    train_toxicity_model,
)
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import random_text, rows_of, write_corpus


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_toxicity_tables() -> dict[str, list[tuple]]:
    rng = random.Random(10)
    toxic_terms = ["zorkface", "zorkhead", "Snurl"]
    texts = [random_text(rng, 80) for _ in range(300)]
    for doc_id in range(0, 300, 5):
        texts[doc_id] = " ".join(
            f"{random_text(rng, 20)} {term}," for term in rng.choices(toxic_terms, k=3)
        )
    return {
        "documents": list(enumerate(texts)),
        "labels": [(n, 1, int(n % 5 == 0)) for n in range(300)],
    }


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> ToxicityModel:
    folder = write_corpus(tmp_path_factory.mktemp("rude"), **make_toxicity_tables())
    tables = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return train_toxicity_model(*tables, documents_per_label=150)


def test_scores_every_document(spark, corpus):
    results = values(
        score_toxicity(spark, corpus), "doc_id", "held_out", "score", "predicted"
    )
    assert [row[:1] for row in results] == sorted(
        rows_of(corpus, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in results:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )


def test_held_out_precision_and_recall_meet_threshold(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored_df = (
        score_toxicity(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    predicted, toxic = np.array(values(scored_df, "predicted", "toxic"), bool).T
    assert predicted[toxic].mean() >= 0.9 and toxic[predicted].mean() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    tables = make_toxicity_tables()
    flipped = tables | {
        "labels": [(n, 1, toxic ^ is_held_out(n)) for n, _, toxic in tables["labels"]]
    }
    folders = [
        write_corpus(tmp_path_factory.mktemp("labelled"), **dataset)
        for dataset in (tables, flipped)
    ]
    assert_same_rows(*(score_toxicity(spark, folder) for folder in folders))


@pytest.mark.parametrize("label", [None, 0, 1])
def test_null_or_single_class_labels_flag_no_documents(spark, tmp_path, label):
    folder = write_corpus(
        tmp_path,
        **make_toxicity_tables() | {"labels": [(n, 1, label) for n in range(300)]},
    )
    assert (
        values(score_toxicity(spark, folder), "predicted", "offending_offsets")
        == [(0, "")] * 300
    )


def test_spans_locate_toxic_terms_even_at_end_of_long_text(spark, model):
    filler = "\U0001f600 " + random_text(random.Random(11), 300_000)
    texts = [
        filler,
        f"{filler} ZORKFACE snurl! ba zorkhead",
        None,
        "",
        "zorkhead",
        "snurl",
    ]
    documents_df = spark.createDataFrame(enumerate(texts), "score long, text string")
    results = [
        row[0]
        for row in documents_df.orderBy("score")
        .select(model.judge(spark, "text"))
        .collect()
    ]
    span_texts = [
        [text[span.start : span.end] for span in result.spans]
        for text, result in zip(texts, results)
    ]
    assert " ".join(span_texts[1]) == "ZORKFACE snurl zorkhead"
    assert span_texts[:1] + span_texts[2:] == [[], [], [], ["zorkhead"], ["snurl"]]
    assert values(drop_toxic(documents_df.limit(4), model), "score") == [0, 2, 3]


def test_crf_learns_context_from_annotated_spans(spark):
    rng, rows = random.Random(12), []
    for _ in range(100):
        rows += [
            (f"snurl face {random_text(rng, 9)}", True, [(0, 10)]),
            (f"{random_text(rng, 5)} face ba", False, None),
        ]
    annotated_df = spark.createDataFrame(
        rows, "text string, toxic boolean, marks array<struct<start: long, end: long>>"
    )
    results = (
        ToxicityModel(fit_crf(annotated_df), 1, 0)
        .judge_texts(["ba snurl face ne", "ba face ne"])
        .to_pylist()
    )
    assert [
        [(span["start"], span["end"]) for span in result["spans"]] for result in results
    ] == [[(3, 13)], []]


def enumerate_taggings(
    crf: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible taggings of a sequence and their probabilities."""
    taggings = np.array(list(product((0, 1), repeat=len(features))), int)
    transition_scores = [
        sum(crf.transitions[pair] for pair in pairwise(tags)) for tags in taggings
    ]
    scores = np.exp(
        taggings @ (crf.bias + crf.weights[features].sum(axis=1, dtype=float))
        + transition_scores
    )
    return taggings, scores / scores.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(13)
    lengths = np.array([0, 1, 9, 0, 2, 6, 0])
    crf = ChainCrf(rng.normal(size=20), 0.3, np.array([[2.0, -1.0], [-3.0, 1.5]]))
    features = rng.integers(20, size=(lengths.sum(), 2))
    enumerated = [
        enumerate_taggings(crf, seq)
        for seq in np.split(features, np.cumsum(lengths))
        if len(seq)
    ]
    expected = np.concatenate([probs @ taggings for taggings, probs in enumerated])
    assert crf.marginals(np.split(features, [4]), lengths) == pytest.approx(
        expected, abs=1e-9
    )


def test_expected_counts_match_observed_counts_after_fit():
    rng = np.random.default_rng(14)
    features = rng.integers(3, size=(60, 4, 1))
    tags = np.sort(rng.random((60, 4)) < 0.4, axis=1)
    tags[::3] = tags[::3, ::-1]
    crf = ChainCrf.fit(
        features.reshape(-1, 1),
        tags.ravel(),
        np.full(60, 4),
        feature_count=3,
        penalty=1e-6,
    )

    def count_features(sequence: np.ndarray, tagging: np.ndarray) -> np.ndarray:
        transition_counts = np.bincount(2 * tagging[:-1] + tagging[1:], minlength=4)
        return np.append(np.bincount(sequence[:, 0], tagging, 3), transition_counts)

    expected = sum(
        prob * count_features(seq, tagging)
        for seq in features
        for tagging, prob in zip(*enumerate_taggings(crf, seq))
    )
    assert expected == pytest.approx(
        sum(map(count_features, features, tags.astype(int))), abs=0.05
    )
