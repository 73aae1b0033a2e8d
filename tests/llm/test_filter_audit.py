"""The filter audit against a version that applies every order of the filters one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from conftest import COLUMNS
from skylag.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def plainly(documents, labels):
    known = {}
    for i, quality, toxic in labels:
        if i is None:
            continue
        good, bad = known.get(i, (False, False))
        known[i] = (good or quality == 1, bad or toxic == 1)
    least = {}
    for i, text, *_ in documents:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    judged = []
    for i, text, _, source, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and least[text] < i,
        }
        judged.append((source or "", {k for k, v in fails.items() if v}, *known.get(i, (False, False))))
    rows = []
    for part in {j[0] for j in judged}:
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left, gone = [j for j in judged if j[0] == part], []
            alone = Counter("".join(j[1]) for j in left)
            for step, name in enumerate(order, 1):
                out = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                redundant = sum(name in j[1] for j in gone)
                gone += out
                shapley[name] += len(out)
                lost = [sum(j[k] for j in out) for k in (2, 3)]
                steps.append((name, part, "".join(order), step, len(left), len(out), redundant, alone[name], *lost))
        rows += [(*s[1:], shapley[s[0]]) for s in steps]
    return sorted(rows)


def test_every_order_counts_what_applying_it_counts(spark, odd_documents):
    documents = odd_documents + [(300 + i, "Good WORDS & more " * (10 * i), "en", "source1", 1) for i in range(8)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1), (305, None, 1)]
    docs = spark.createDataFrame(documents, COLUMNS).withColumnsRenamed({"lang": "part", "n_chars": "failed"}).repartition(3)
    found = filter_audit.filter_interactions(docs, spark.createDataFrame(labels, LABELS))
    assert sorted(map(tuple, found.collect())) == plainly(documents, labels)


def test_no_documents_have_no_parts(spark, no_documents):
    assert filter_audit.filter_interactions(no_documents, spark.createDataFrame([], LABELS)).isEmpty()


def test_shapley_weights_share_out_the_whole():
    weights = filter_audit.shapley_weights(4)
    for coalition in range(1, 16):
        assert sum(row[coalition] for row in weights) == (24 if coalition == 15 else 0)


def test_repeated_copies_are_told_by_smaller_ids_only(spark):
    rows = [(1, "same", "s"), (1, "same", "s"), (2, "same", None), (None, "same", "s"), (3, None, "s"), (4, "", "s")]
    failed = filter_audit.failed_filters(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source")
    copies = failed.filter(F.col("failed").bitwiseAND(16) != 0).select("doc_id", "part")
    assert sorted(map(tuple, copies.collect())) == [(2, ""), (4, "s")]
