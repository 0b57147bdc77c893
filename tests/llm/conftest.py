"""Fixtures for the corpus tests."""

import pytest

from seesaw.llm import frames


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def plans(monkeypatch, capsys):
    """Return a function that gets the query plans of a DataFrame and of all tables written during the test."""
    original_write = frames._write

    def explain_and_write(df, folder):
        df.explain()
        return original_write(df, folder)

    def get_plans(result):
        result.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(frames, "_write", explain_and_write)
    return get_plans
