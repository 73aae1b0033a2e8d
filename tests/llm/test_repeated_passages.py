"""Removal of repeated passages against a plain version that looks at every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import COLUMNS, prose
from skylag.llm import repeated_passages


def plainly(rows, length):
    """Every row's removed spans and kept bytes, found by the first id of each string."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - length + 1 if i is not None else 0):
            string = text[at : at + length]
            first[string] = min(first.get(string, i), i)
    out = []
    for i, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - length + 1 if i is not None else 0):
            if first[text[at : at + length]] < i:
                gone[at + 1 : at + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(np.int8)))
        spans = tuple(zip(edges[::2].tolist(), edges[1::2].tolist()))
        out.append((i, len(text), spans, bytes(b for b, x in zip(text, gone[1:]) if not x)))
    return sorted(out, key=repr)


def found(table, **how):
    rows = repeated_passages.without_repeats(table, **how).collect()
    return sorted(((r[0], r[1], tuple(map(tuple, r[2])), bytes(r[3])) for r in rows), key=repr)


@pytest.fixture(scope="module")
def passages():
    """Documents made up for the test that share passages of many lengths, some with runs of one sign."""
    draw = random.Random(5)
    shared = [prose(i, 40) for i in range(6)] + ["ab" * 70, "x" * 130]
    rows = []
    for i in range(80):
        text = prose(1000 + i, draw.randrange(30))
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            start = draw.randrange(len(passage) - 60)
            text += passage[start : start + draw.choice([45, 49, 50, 51, 60, 90])] + prose(draw.randrange(10**6), draw.randrange(12))
        rows.append((i, text))
    return rows + [(200, rows[7][1]), (201, rows[7][1]), (3, rows[9][1]), (None, rows[9][1]), (202, None), (203, "")]


def test_removes_what_the_plain_version_removes(spark, passages):
    table = spark.createDataFrame(passages, "doc_id long, text string").repartition(4)
    assert found(table) == plainly(passages, 50)


def test_odd_rows_and_clashing_columns(spark, odd_documents):
    rows = [r for r in odd_documents if len(r[1] or "") < 40_000]
    table = spark.createDataFrame(rows, COLUMNS).withColumnsRenamed({"lang": "key", "source": "hash1"})
    assert found(table) == plainly([r[:2] for r in rows], 50)


def test_anchors_with_very_many_strings_and_short_slices(spark, passages, monkeypatch):
    # Small limits take the passages through the ways meant for very large inputs.
    monkeypatch.setattr(repeated_passages, "_STRINGS_AT_ONCE", 4)
    table = spark.createDataFrame(passages, "doc_id long, text string").repartition(4)
    assert found(table) == plainly(passages, 50)
    text = "".join(t or "" for _, t in passages).encode()
    starts = np.array([0, len(text) // 3, len(text)])
    whole = repeated_passages.find_anchors(np.frombuffer(text, np.uint8), starts)
    monkeypatch.setattr(repeated_passages, "_SLICE", 500)
    sliced = repeated_passages.find_anchors(np.frombuffer(text, np.uint8), starts)
    assert set(zip(whole.key, whole.place)) == set(zip(sliced.key, sliced.place))
    assert whole.strings.sum() == sliced.strings.sum() == len(text) - 2 * 49


def test_no_documents(spark, no_documents):
    assert found(no_documents) == []
