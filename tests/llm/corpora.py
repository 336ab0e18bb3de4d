"""Small test corpora. All texts, URLs and conversations are synthetic."""

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from takthouse.sources.source import table_path

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
# Column names the operators use internally. They are added to every table to test for name collisions.
CLASHING_NAMES = (
    "key node host guest size block lines site page document shard start length offset ids score rank vector copies "
    "identity row payload turns target position component_id fingerprint weight marks"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "One",
    "one two three",
    "ONE  two\tthree\r\nfour",
    "one two three four",
    "one two three four",
    "ÄÖÜ Straße İstanbul ΟΔΥΣΣΕΥΣ e\u0301 \u0301e no\u00a0break\u2003em\u0085next\x1cfile",
    "漢字とかなだけの文には空白がありません" * 40,
    "\U0001f9ec\U0001f469\u200d\U0001f52c \x00 \ufeff \ufffd \U0010ffff",
    "<s> </s> <unk> <0x41> a<|endoftext|>b <|startoftext|> \u2581\u2581a \u2581",
    "x" + " " * 700 + "y" + "=" * 900 + "\n" * 50,
    "ab" * 3000,
    "it's 1,234.5 o'clock; don't 'S",
]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all five tables to `folder` as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, columns in SCHEMAS.items():
        rows = [
            dict(zip(columns, row)) | dict.fromkeys(CLASHING_NAMES, "clash")
            for row in tables.get(name, ())
        ]
        schema = pa.schema(columns | dict.fromkeys(CLASHING_NAMES, "string"))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def rows_of(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(folder, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(folder, name)).create_view(name)
        return conn.sql(query).to_arrow_table()


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "ba ne ti ko lu ra sem dor fi wal pe go".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def random_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to `vector`."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def min_connected_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each node's connected component, given an adjacency matrix."""
    labels = np.array(ids, np.int64)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=2**63 - 1
        )
        if (min_labels >= labels).all():
            return labels.tolist()
        labels = np.minimum(labels, min_labels)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    base_text = random_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 250_000),
        *(random_text(rng, rng.randint(1, 900)) for _ in range(60)),
    ]
    texts += [base_text] * 30 + [
        f"{base_text} {random_text(rng, 4)}" for _ in range(30)
    ]
    sources = [
        "big",
        "big",
        "big",
        None,
        "",
        "Zebra",
        "\uff5e",
        "\U0001f600",
        "big",
        "big",
        "tiny",
    ]
    documents = [
        (7 * n - 20, text, None, sources[n % len(sources)])
        for n, text in enumerate(texts)
    ]
    documents += [(2**63 - 1, " ", "en", "wordless"), documents[20], documents[20]]

    nested_warc = "<p>a</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        nested_warc,
        nested_warc,
        "\r\n",
        "\r",
        "\r\n\r",
        "\r\n" * 70_001,
        "\r\r\n\r\n\n" * 30_000,
    ]
    urls = [
        None,
        "",
        "no url",
        "https://A.example:8080/a b",
        "http://u@a.example/\r\nWARC-Type: x",
        "http://ü.example",
    ]
    pages = [
        (50 - n, urls[n % len(urls)], body)
        for n, body in enumerate([*bodies, *["<p>same</p>"] * 30])
    ]

    conversations = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\nhi <\\| <\\\\| \\ $1 <"),
        (1, 1, "user", None),
        (1, 10, "assistant", ""),
        (1, 11, "user", "unanswered"),
        (2, 0, "user", "nobody replies"),
        (3, None, "assistant", "last \U0001f600"),
        (3, 5, "assistant", "twice"),
        (3, 5, "assistant", "twice"),
        (3, 5, None, "tie"),
        (3, -1, "odd\nrole <|im_end|> %+", "|x"),
        *(
            (4, n, ("user", "assistant")[n % 2], text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(rng, 50_000)])
        ),
        *(
            (5, n, ("user", "assistant", "assistant")[n % 3], str(n))
            for n in range(1025)
        ),
    ]
    labels = [
        (doc_id, None, [0, 0, 1, None][n % 4])
        for n, (doc_id, *_) in enumerate(documents)
    ] + [(12345, 1, 1)]
    return {
        "documents": documents,
        "labels": labels,
        "pages": [*pages, pages[-1], pages[-2]],
        "embeddings": _make_edge_case_embeddings(),
        "conversations": conversations,
    }


def _make_edge_case_embeddings() -> list[tuple]:
    rng = np.random.default_rng(2)
    duplicate, centre, *unrelated = rng.standard_normal((150, 16))
    vectors = [
        *[duplicate] * 110,
        duplicate * 2.0**100,
        duplicate * 2.0**-100,
        -duplicate,
        *unrelated,
    ]
    vectors += [
        random_vector_at_cosine(rng, centre, rng.uniform(0.97, 1)) for _ in range(60)
    ]
    invalid = [
        None,
        [],
        [0.0] * 16,
        [-0.0] * 16,
        *([value] + [1.0] * 15 for value in (None, math.nan, math.inf) * 2),
    ]
    rows = [(n - 100, vector.tolist()) for n, vector in enumerate(vectors)]
    return [
        *rows,
        rows[200],
        rows[201],
        *((1000 + 50 * n, vector) for n, vector in enumerate(invalid)),
    ]
