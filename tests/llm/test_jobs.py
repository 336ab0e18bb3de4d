"""Tests common to all jobs: all-null input rows and the CLI."""

import pytest

import corpus_pipeline
from takthouse import cli
from takthouse.llm import jobs
from takthouse.llm.tables import read_table
from tests.llm.corpora import SCHEMAS, write_corpus

EMPTY_SHA1 = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.fixture(scope="module")
def null_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("nulls"), **dict.fromkeys(SCHEMAS, [(), ()])
    )


def audit_conversations(spark, folder: str):
    return jobs.audit_chat_examples(read_table(spark, folder, "conversations"))


@pytest.mark.parametrize(
    ("job", "rows", "expected"),
    [
        (
            jobs.archive_pages,
            2,
            {"page_id": None, "payload_digest": EMPTY_SHA1, "record_type": "response"},
        ),
        (jobs.pack_documents, 2, {"doc_id": None, "length": 1, "sequence_id": 0}),
        (
            jobs.near_duplicate_documents,
            2,
            {"fingerprint": "0" * 16, "component_id": None},
        ),
        (
            jobs.pages_without_boilerplate,
            2,
            {"host": None, "text": None, "lines_dropped": 0},
        ),
        (jobs.nearest_embeddings, 0, {"query_id": None}),
        (jobs.mix_sources, 2, {"size": 0, "target": 0, "taken": 0}),
        (jobs.near_duplicate_embeddings, 2, {"n_links": 0, "component_id": None}),
        (jobs.count_tokens, 2, {"n_bytes": 0, "n_tokens": 0, "over_limit": False}),
        (audit_conversations, 1, {"conv_id": None, "n_turns": 2, "loss_chars": 0}),
        (jobs.score_toxicity, 2, {"predicted": 0, "offending_offsets": ""}),
        (corpus_pipeline.run, 0, {"doc_id": None}),
    ],
)
def test_job_handles_all_null_rows(spark, null_corpus, job, rows, expected):
    assert (
        job(spark, null_corpus).toArrow().select(list(expected)).to_pylist()
        == [expected] * rows
    )


def test_job_runs_as_cli_command(spark, null_corpus, capsys):
    assert cli.main(["count-tokens", null_corpus], modules=[jobs]) == 0
    assert "n_tokens" in capsys.readouterr().out
