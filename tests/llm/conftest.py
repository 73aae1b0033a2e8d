"""Shared rows for the corpus operators' tests."""

from __future__ import annotations

import random

import pytest

WORDS = "the river and old town Market, stone bridge under grey sky near a small harbour Über straße città, 日本 it's don't 42".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ".", "!\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple]:
    """Documents made up for the tests: nulls, empty and long texts, repeated rows and repeated ids."""
    texts = [prose(i, 5 + 13 * i % 90) for i in range(60)]
    rows = [(i, t, "en" if i % 3 else None, f"source{i % 4}", len(t)) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3]]
    rows += [(7, prose(700, 30), "en", "source1", None), (8, texts[20], "fr", None, 1)]
    rows += [(None, texts[5], None, None, None), (None, None, None, None, None), (None, prose(900, 12), "en", "source0", 3)]
    rows += [(100, "", "en", "source0", 0), (101, None, "en", "source0", 0), (102, " \n\t ", None, "source2", 4)]
    rows += [(103, "!!! 123 ---", "en", None, 11), (104, prose(999, 30_000), "en", "source0", 9), (-5, "x" * 50_000, None, "", 5)]
    return rows


@pytest.fixture(scope="session")
def odd_table(spark, odd_documents):
    return spark.createDataFrame(odd_documents, COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
