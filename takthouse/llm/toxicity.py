"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

The CRF is trained on tagged words. When only document-level labels are available, `infer_marks` derives the tags
first, by marking words whose stem is far more frequent in toxic documents than in clean ones.

Scoring runs forward-backward over the full text. Spans are runs of words with a toxic marginal of at least 0.5. Their
marginals are summed as the text's evidence, which a logistic curve calibrates to a probability. The remaining words
contribute only their maximum marginal, so length alone neither inflates the score nor dilutes a toxic span.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from takthouse.llm import ragged
from takthouse.llm.crf import ChainCrf, minimize
from takthouse.llm.word_features import STEMS, Words
from takthouse.llm.workers import prepare_workers
from takthouse.session import materialize

FEATURE_BITS = 21
PENALTY = 0.1
WINDOW_WORDS = 16
# A cue is a stem that reaches this toxic-to-clean frequency ratio and this log-likelihood ratio, and ranks in the top k
# of at least one toxic document. The top-k rule excludes harmless rare words in a heavily duplicated toxic text.
CUE_RATE_RATIO = 8.0
CUE_STRENGTH = 8.0
CUES_PER_DOCUMENT = 3
MAX_CUES = 100_000
# Keep the log-odds negative for a text with no evidence, regardless of the share of toxic labels.
MAX_INTERCEPT = -0.1

SPANS_TYPE = "array<struct<start: long, end: long, probability: double>>"
MARKS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF and a logistic calibration from evidence to score. Its size is 8 MB regardless of the training data."""

    field: ChainCrf
    slope: float
    intercept: float

    def judge(self, spark: SparkSession, text: Column | str) -> Column:
        """Score each full text, returning a struct of `score` (0 to 1), `evidence` and `spans`.

        Each span has code point offsets `start` and `end` (exclusive) and the maximum `probability` of its words.
        A text that is null or has no words gets no spans, zero evidence and the minimum score.
        """
        prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)
        result_type = f"struct<score: double, evidence: double, spans: {SPANS_TYPE}>"
        return ragged.map_text_batches(
            lambda texts: model.value.judge_texts(texts.to_pylist()), text, result_type
        )

    def judge_texts(self, texts: list[str]) -> pa.StructArray:
        words = Words(texts)
        marginals = self.field.marginals(words.features(FEATURE_BITS), words.per_text)
        toxic_idx = np.flatnonzero(marginals >= 0.5)
        text_ids = ragged.segment_ids(words.per_text)[toxic_idx]
        max_untagged = ragged.segment_reduce(
            np.maximum, np.where(marginals < 0.5, marginals, 0), words.per_text
        )
        evidence = (
            np.bincount(text_ids, marginals[toxic_idx], len(texts)) + max_untagged
        )
        scores = _logistic(self.slope * np.log1p(evidence) + self.intercept)

        run_starts = np.flatnonzero(np.diff(toxic_idx + text_ids, prepend=-2) > 1)
        run_lengths = np.diff(run_starts, append=len(toxic_idx))
        offsets = (
            words.starts[toxic_idx[run_starts]],
            words.ends[toxic_idx[run_starts + run_lengths - 1]],
        )
        span_probs = ragged.segment_reduce(
            np.maximum, marginals[toxic_idx], run_lengths
        )
        spans = pa.StructArray.from_arrays(
            [*offsets, span_probs], ["start", "end", "probability"]
        )
        spans = ragged.to_list_array(
            spans, np.bincount(text_ids[run_starts], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [scores, evidence, spans], ["score", "evidence", "spans"]
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    documents_per_label: int = 5000,
    max_words: int = 500_000,
) -> ToxicityModel:
    """Train a model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` as 0 or 1).

    Samples up to `documents_per_label` documents per class by ID hash, then about `max_words` words from those.
    Null labels are ignored, conflicting labels resolve to toxic, and rows are deduplicated by ID. If the labels
    yield no cues (e.g. they are all the same or missing), the model classifies every text as clean.
    """
    sample = _labelled_sample(documents, labels, documents_per_label)
    crf = fit_crf(infer_marks(sample), max_words=max_words)
    evidence = (
        ToxicityModel(crf, 0.0, 0.0).judge(documents.sparkSession, "text").evidence
    )
    rows = sorted(sample.select(evidence, "toxic", "weight").collect())
    return ToxicityModel(
        crf, *_fit_calibration_curve(*np.array(rows, float).reshape(-1, 3).T)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `documents` whose `text` scores below `threshold`, unchanged and without a shuffle."""
    return documents.filter(
        model.judge(documents.sparkSession, "text").score < threshold
    )


def infer_marks(labelled: DataFrame) -> DataFrame:
    """Add `marks`, the offsets of words matching a cue, to texts with a boolean `toxic`. Clean texts are marked too."""
    prepare_workers(labelled.sparkSession)
    texts = labelled.select(ragged.sanitize_text("text").alias("text"), "toxic")
    stems, strengths = _candidate_cues(texts)
    top_cues = ragged.map_text_batches(
        partial(_select_top_cues, stems=stems, strengths=strengths),
        "text",
        "array<long>",
    )
    cues = (
        texts.filter("toxic")
        .select(explode(top_cues))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    marked = labelled.withColumn(
        "marks",
        ragged.map_text_batches(
            partial(_find_cue_offsets, cues=cues), "text", MARKS_TYPE
        ),
    )
    # Materialize so that marking and window sampling don't share a task, which would need two Python workers.
    return materialize(marked, "marked-texts")


def fit_crf(marked: DataFrame, *, max_words: int = 500_000) -> ChainCrf:
    """Fit the CRF to texts with inferred or manually annotated `marks` (arrays of `start` and `end`).

    A word is tagged toxic if it starts inside a mark and the text's `toxic` is true. In other texts, marks identify
    harmless uses that serve as hard negatives. Each text has the same quota of word windows, half of them containing
    marks. The sample totals about `max_words` words, or two windows per text if that is larger.
    """
    prepare_workers(marked.sparkSession)
    quota = max(max_words // (2 * WINDOW_WORDS * max(marked.count(), 1)), 1)
    texts = marked.select(ragged.sanitize_text("text").alias("text"), "toxic", "marks")
    windows = texts.mapInArrow(
        partial(_sample_windows, quota=quota), "text string, tags binary"
    ).toArrow()
    windows = windows.sort_by([("text", "ascending"), ("tags", "ascending")])
    features = np.concatenate(
        list(Words(windows["text"].to_pylist()).features(FEATURE_BITS))
    )
    tags = np.frombuffer(b"".join(windows["tags"].to_pylist()), bool)
    lengths = pc.binary_length(windows["tags"]).to_numpy()
    return ChainCrf.fit(
        features, tags, lengths, feature_count=1 << FEATURE_BITS, penalty=PENALTY
    )


def _labelled_sample(
    documents: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Sample texts stratified by `toxic`. `weight` is the number of labelled documents that each row represents."""
    labelled = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    labelled = materialize(
        labelled.join(documents.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels = labelled.limit(0).withColumn("weight", lit(1.0))
    for toxic, count in labelled.groupBy("toxic").count().collect():
        stratum = (
            labelled.filter(col("toxic") == toxic)
            .orderBy(xxhash64("doc_id"))
            .limit(per_label)
        )
        sampled_labels = sampled_labels.union(
            stratum.withColumn("weight", lit(max(count / per_label, 1.0)))
        )
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        sample.groupBy(*sampled_labels.columns).agg(F.max("text").alias("text")),
        "labelled-sample",
    )


def _iter_tokenized_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in ragged.slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), ragged.TEXT_BYTES_PER_BATCH
        ):
            yield batch[chunk], Words(batch["text"][chunk].to_pylist())


def _candidate_cues(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted stems associated with toxic texts and their log-likelihood ratios."""
    counts = texts.mapInArrow(
        _count_stems, "stem long, toxic long, clean long"
    ).groupBy("stem")
    counts = materialize(
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "stem-counts",
    )
    n_toxic, n_clean = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic, clean = col("toxic"), col("clean")

    def llr_term(count: Column, total: int) -> Column:
        return when(
            count > 0,
            count * log(count / (toxic + clean) * (n_toxic + n_clean) / total),
        ).otherwise(0)

    candidates = counts.filter(
        toxic / n_toxic >= CUE_RATE_RATIO * (clean + 0.5) / n_clean
    )
    candidates = candidates.select(
        "stem", (llr_term(toxic, n_toxic) + llr_term(clean, n_clean)).alias("strength")
    )
    top_cues = (
        candidates.filter(col("strength") >= CUE_STRENGTH)
        .orderBy(desc("strength"), "stem")
        .limit(MAX_CUES)
    )
    table = top_cues.toArrow().sort_by("stem")
    return table["stem"].to_numpy(), table["strength"].to_numpy()


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per stem and label, counting each distinct word once per text."""
    for batch, words in _iter_tokenized_batches(batches):
        text_ids = ragged.segment_ids(words.per_text)
        _, unique_idx = np.unique(words.stems[:, 0] + text_ids, return_index=True)
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False)[text_ids[unique_idx]], STEMS
        )
        stems, stem_idx = np.unique(
            words.stems[unique_idx].ravel(), return_inverse=True
        )
        counts = [
            np.bincount(stem_idx[mask], minlength=len(stems))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([stems, *counts], names=["stem", "toxic", "clean"])


def _select_top_cues(
    texts: pa.Array, stems: np.ndarray, strengths: np.ndarray
) -> pa.Array:
    """Return the top candidate cues in each text by strength, considering only the strongest stem of each word."""
    words = Words(texts.to_pylist())
    word_idx, stem_idx = np.nonzero(np.isin(words.stems, stems))
    by_strength = np.argsort(-strengths, kind="stable")
    ranks = np.full(len(words.starts), len(stems))
    np.minimum.at(
        ranks,
        word_idx,
        np.argsort(by_strength)[
            np.searchsorted(stems, words.stems[word_idx, stem_idx])
        ],
    )
    text_ids, ranks = np.unique(
        [ragged.segment_ids(words.per_text)[word_idx], ranks[word_idx]], axis=1
    )
    is_top = ragged.positions_in_runs(text_ids) < CUES_PER_DOCUMENT
    return ragged.to_list_array(
        stems[by_strength[ranks[is_top]]],
        np.bincount(text_ids[is_top], minlength=len(texts)),
    )


def _find_cue_offsets(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    words = Words(texts.to_pylist())
    has_cue = np.isin(words.stems, cues).any(axis=1)
    marks = pa.StructArray.from_arrays(
        [words.starts[has_cue], words.ends[has_cue]], ["start", "end"]
    )
    return ragged.to_list_array(
        marks, ragged.segment_reduce(np.add, has_cue.astype(np.int64), words.per_text)
    )


def _sample_windows(
    batches: Iterator[pa.RecordBatch], quota: int
) -> Iterator[pa.RecordBatch]:
    """Sample up to `quota` marked and `quota` unmarked windows per text, evenly spaced, with one tag byte per word."""
    for batch, words in _iter_tokenized_batches(batches):
        snippets = []
        tags = []
        splits = ragged.lengths_to_offsets(words.per_text)[1:-1]
        for row, starts, ends in zip(
            batch.to_pylist(),
            np.split(words.starts, splits),
            np.split(words.ends, splits),
        ):
            is_marked = np.zeros(len(starts), bool)
            for mark in row["marks"] or ():
                is_marked[
                    starts.searchsorted(mark["start"]) : starts.searchsorted(
                        mark["end"]
                    )
                ] = True
            window_starts = np.arange(0, len(starts), WINDOW_WORDS)
            has_mark = np.logical_or.reduceat(is_marked, window_starts)
            for stratum in (window_starts[has_mark], window_starts[~has_mark]):
                for window_start in stratum[:: max(math.ceil(len(stratum) / quota), 1)]:
                    window = slice(window_start, window_start + WINDOW_WORDS)
                    snippets.append(
                        row["text"][starts[window_start] : ends[window][-1]]
                    )
                    tags.append((is_marked[window] & bool(row["toxic"])).tobytes())
        yield pa.record_batch(
            {
                "text": pa.array(snippets, pa.string()),
                "tags": pa.array(tags, pa.binary()),
            }
        )


def _fit_calibration_curve(
    evidence: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept, regularized towards a prior where one clearly toxic word scores just above 0.5."""
    inputs = np.stack([np.log1p(evidence), np.ones(len(evidence))], axis=1)
    prior = np.array([6.0, -4.0])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = inputs @ params
        loss = (
            weights @ (np.logaddexp(0, log_odds) - toxic * log_odds)
            + (params - prior) @ (params - prior) / 2
        )
        return loss, (weights * (_logistic(log_odds) - toxic)) @ inputs + params - prior

    slope, intercept = minimize(loss_and_gradient, prior)
    return max(float(slope), 0.0), min(float(intercept), MAX_INTERCEPT)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
