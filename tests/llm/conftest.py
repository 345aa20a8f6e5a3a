"""Small invented documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Random words made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "té", "ru", "sen"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, numbered from 0."""

    def build(texts, **columns):
        rows = [(k, text, "xx", f"s{k % 3}", len(text or "")) for k, text in enumerate(texts)]
        frame = spark.createDataFrame(rows, DOCUMENTS)
        for name, value in columns.items():
            frame = frame.withColumn(name, value)
        return frame

    return build
