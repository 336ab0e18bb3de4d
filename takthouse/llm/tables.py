"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from takthouse.errors import InvalidArgumentError
from takthouse.sources.source import table_path


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages`, `embeddings` or `conversations`."""
    return spark.read.parquet(table_path(directory, name))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidArgumentError(
            f"Pass the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, name)
