"""Fixtures that provide small corpora for the operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs from 0 and up to three partitions."""
    return lambda *texts: frame(
        "doc_id bigint, text string", *enumerate(texts)
    ).coalesce(3)


@pytest.fixture(scope="session")
def sample_texts(spark, medium_data) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes DataFrames as Parquet tables to a corpus directory and returns its path."""

    def write_corpus(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus
