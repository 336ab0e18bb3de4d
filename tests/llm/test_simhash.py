import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from takthouse.llm.jobs import near_duplicate_documents
from takthouse.llm.simhash import drop_near_duplicates, key_masks, simhash_components
from takthouse.llm.tables import read_table
from tests.comparison import values
from tests.llm.corpora import random_text, rows_of, min_connected_ids


def reference_simhash(text: str | None, width: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_dedup(
    documents: list[tuple], width: int = 4, max_distance: int = 4
) -> list[tuple]:
    ids = [doc_id for doc_id, _ in documents]
    fingerprints = np.array(
        [reference_simhash(text, width) for _, text in documents], np.uint64
    )
    components = min_connected_ids(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return sorted(zip(ids, (f"{value:016x}" for value in fingerprints), components))


def test_components_match_brute_force(spark, corpus):
    actual = values(
        near_duplicate_documents(spark, corpus), "doc_id", "fingerprint", "component_id"
    )
    assert actual == brute_force_dedup(rows_of(corpus, "documents", "doc_id", "text"))


@pytest.mark.parametrize(("width", "distance"), [(4, 4), (1, 7)])
def test_tiling_large_near_duplicate_cluster_preserves_components(
    spark, tiny_batches, width, distance
):
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    documents = [
        (doc_id, f"{base_text} {random_text(rng, doc_id % 50)}")
        for doc_id in rng.sample(range(999), 300)
    ]
    documents += [(doc_id, random_text(rng, 20)) for doc_id in range(1000, 1010)]
    documents_df = spark.createDataFrame(documents, "doc_id long, text string")
    components_df = simhash_components(
        documents_df, shingle_words=width, max_distance=distance, tile_rows=8
    )
    expected = [
        (doc_id, component)
        for doc_id, _, component in brute_force_dedup(documents, width, distance)
    ]
    assert values(components_df, "doc_id", "component_id") == expected
    assert 1 < len({component for _, component in expected}) < 250


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_fingerprints_within_hamming_distance_share_a_blocking_key(fingerprints):
    masks = np.array(key_masks(fingerprints, 4), np.uint64)
    bit_flips = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    assert np.any([bit_flips & mask == 0 for mask in masks], axis=0).all()
    assert fingerprints <= 2048 * 2 ** int(np.bitwise_count(masks).min())


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, "A b", "x"),
        (2, "a  B", "y"),
        (2, "a  B", "y"),
        (None, "a b", "z"),
        (5, None, None),
        (6, "", "w"),
    ]
    rows += [
        (None, "only this one", "u"),
        (None, "and also this other", "v"),
        (5, "shares just an id", "t"),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, identity string")
    )
    assert deduped_df.columns == ["doc_id", "text", "identity"]
    assert values(deduped_df, "identity") == [None, "t", "u", "v", "y"]


def test_dedup_shuffles_document_text_once(large, sample_corpus, capsys):
    drop_near_duplicates(read_table(large, sample_corpus, "documents")).explain(
        "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1
