"""How text filters act together: what each removes after the others, and its fair share of all removals.

Which filters a document fails is a number with one bit for each filter.  Every
figure of every filter order then follows from one table per part of the
corpus: how many documents each coalition of filters removes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.session import write_and_reread

_WORD = r"[^\x20\x09-\x0D]+"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions on a whole text and the array of its words, by filter name.

    A: fewer than 200 words.  B: fewer than half of the words are distinct.
    C: more than 2 in 100 characters are capitals A-Z.  D: holds a sign of markup or code.
    """
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _bits(tests: Mapping[str, Column]) -> Column:
    bits = F.lit(0)
    for i, fails in enumerate(tests.values()):
        bits = bits + F.when(fails, 1 << i).otherwise(0)
    return bits


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` for every document: bits 0 to 3 for filters A to D, bit 4 for E.

    E fails where a document with a smaller id has the same text; rows that
    share id and text are no copies of each other, and a NULL id is neither
    smaller nor greater.  A NULL text or part is empty text.  Texts never leave
    the scan: copies are found by the SHA-256 of the text, whose smallest id is
    pre-aggregated in every task, and by a join on digest and id together, so a
    text held by very many documents is no hot key.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    # Words are a column of their own so that each text is split once.
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))).select(
        "doc_id",
        "part",
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        _bits(text_filters(F.col("text"), F.col("words"))).alias("failed"),
    )
    rows, _ = write_and_reread(rows, "failed-filters")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(firsts, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed")
    )


def shapley_weights(players: int) -> list[list[int]]:
    """For each player, the weight of every coalition's value in ``players``! times the player's Shapley value.

    The Shapley values are the additive model that fits all coalition values
    best under the Shapley kernel, with the value of the whole set met exactly.
    Its normal equations have the same left side for every game, so they are
    solved once, in rationals, for all coalitions as right sides.  A coalition
    is the number whose bits are its players.
    """
    everyone = (1 << players) - 1
    rows = [[Fraction(0)] * (players + 1 + everyone + 1) for _ in range(players + 1)]
    for s in range(1, everyone):
        size = s.bit_count()
        kernel = Fraction(players - 1, math.comb(players, size) * size * (players - size))
        members = [i for i in range(players) if s >> i & 1]
        for i in members:
            rows[i][players + 1 + s] += kernel
            for j in members:
                rows[i][j] += kernel
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][players + 1 + everyone] = Fraction(1)
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * math.factorial(players)) for x in row[players + 1 :]] for row in rows[:players]]


def audit_filters(judged: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Every order of the filters, step by step, for each ``part`` of ``judged``.

    ``judged`` has the columns ``part``, ``failed`` (bit i for the i-th of
    ``names``, one letter each) and the booleans ``good`` and ``toxic``.  Per part, order and step:
    documents ``kept`` after it and ``removed`` by it, ``redundant`` (fail its
    filter, removed earlier), ``unique_fails`` (fail no other filter),
    ``good_lost``, ``toxic_lost`` and ``shapley``, the filter's removals summed over all
    orders.  Rows are counted per part and set of failed filters first, so a
    part of any size is a few rows.  An empty table has no parts.
    """
    counts = judged.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    everyone = (1 << len(names)) - 1
    coalitions = F.sequence(F.lit(0), F.lit(everyone))

    def removals(measure: str) -> Column:
        def of(coalition: Column) -> Column:
            lost = lambda total, x: total + F.when(x["failed"].bitwiseAND(coalition) != 0, x[measure]).otherwise(0)
            return F.aggregate("sets", F.lit(0).cast("long"), lost)

        return F.transform(coalitions, of).alias(measure)

    # At most one entry for each set of failed filters.
    sets = F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets")
    tables = counts.groupBy("part").agg(F.sum("docs").alias("total"), sets)
    tables = tables.select("part", "total", *(removals(m) for m in ("docs", "good", "toxic")))
    shares = [sum((w * F.get("docs", F.lit(s)) for s, w in enumerate(row) if w), F.lit(0)) for row in shapley_weights(len(names))]
    orders = F.array(*(F.lit("".join(p)) for p in permutations(names)))
    steps = tables.withColumn("shares", F.array(*shares)).withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    place = lambda letter: F.instr(F.lit(names), letter) - 1
    letters = F.split("filter_order", "")
    before = F.aggregate(F.slice(letters, F.lit(1), F.col("step") - 1), F.lit(0), lambda done, x: done + _power(place(x)))
    steps = steps.withColumn("i", place(F.get(letters, F.col("step") - 1))).withColumn("before", before)
    own = _power(F.col("i"))
    after = F.col("before") + own
    lost = lambda measure: F.get(measure, after) - F.get(measure, F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("docs", after)).alias("kept"),
        lost("docs").alias("removed"),
        (F.get("docs", own) - lost("docs")).alias("redundant"),
        (F.get("docs", F.lit(everyone)) - F.get("docs", F.lit(everyone) - own)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shares", F.col("i")).alias("shapley"),
    )


def _power(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), i)


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """:func:`audit_filters` of the filters A to E on ``docs``, split by column ``part``.

    ``labels`` (doc_id, quality, toxic) tell good and toxic documents; a
    document without labels is neither, and repeated labels count once.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return audit_filters(failed_filters(docs, part).join(known, "doc_id", "left"))
