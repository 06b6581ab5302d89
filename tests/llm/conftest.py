"""Rows for the operators' tests. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
COLUMNS = "doc_id long, text string, lang string, line string, hash_a long, KEPT string"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def sentence(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdeinorst", k=chosen.randint(2, 9))) for _ in range(count)]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty and blank texts, repeats, ties, unusual characters and one long text."""
    return [None, "", " \t\n", "one", "Ünï çödé 中文 🙂 <|endoftext|> it's 12.5%", "same line here\nother", "same line here\nother",
            "\n\nSAME LINE HERE \n", " ".join(sentence(1, 30_000)), "x" * 5_000]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts with null ids, repeated rows and columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "a", i, "b") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "same line here", "en", None, None, None)], COLUMNS)
