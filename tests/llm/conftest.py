"""Small tables for the training-data operators, with rows of every odd kind."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated and very long texts, and a column named like an output."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base, "a"), (2, base + " more", "a"), (3, base.upper(), None), (4, None, "b"), (5, "", "b"), (6, " \n ", "b"), (7, "two words", "a"), (8, base, "a"), (8, base, "a"), (9, "x" * 50_000 + " " + "long text " * 20_000, "c")]
    return spark.createDataFrame([(i, t, s, -1) for i, t, s in rows], "doc_id long, text string, source string, score int")
