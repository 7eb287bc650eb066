"""Corpus fixtures: the sample documents combined with edge cases, and an empty dataset."""

import pytest

from tests.llm.corpora import make_edge_case_rows, read_sample_rows, write_dataset


@pytest.fixture(scope="session")
def mixed_rows(sample_dir) -> list[tuple]:
    return [
        (doc_id + 1_000, *rest) for doc_id, *rest in read_sample_rows(sample_dir)
    ] + make_edge_case_rows()


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_rows) -> str:
    return write_dataset(tmp_path_factory.mktemp("mixed"), mixed_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), [])
