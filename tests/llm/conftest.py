"""Shared corpus and vocabulary fixtures for the text operator tests."""

import pytest

from marklake.llm.queries import load_standard_vocabulary


@pytest.fixture(scope="session")
def corpus(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_standard_vocabulary()
