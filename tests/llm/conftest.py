"""Fixtures that load a 1,000-document dataset without Spark."""

import pytest

from tests.support import LocalTables


@pytest.fixture(scope="session")
def corpus(data_root) -> LocalTables:
    return LocalTables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    table = corpus.arrow("documents").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
