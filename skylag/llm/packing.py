"""Packing documents into training sequences of fixed capacity.

Only the lengths decide which pieces share a sequence, and a length is at most
the capacity.  So the packing is planned on the number of pieces of each length,
which stays small however many documents there are, and Spark then deals the
pieces out to the planned places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.token_ids import binary_rows, default_vocabulary, encoder, small_batches
from skylag.session import write_and_reread

# Text tokenized at once; a task needs about 20 times as much memory for it.
_BATCH_BYTES = 1 << 20
# A task that cuts more pieces than this goes on under a new part number, so no length of one part is a hot key.
_PIECES_PER_PART = 1 << 16


class Fill(NamedTuple):
    """``each`` pieces of one length in every bin of a group, after the fills in ``before``."""

    before: Fill | None
    length: int
    each: int


class Places(NamedTuple):
    """Places of pieces, in order of length and number: piece ``first`` + i of a length goes to bin ``bin`` + i // each."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    bin: np.ndarray
    offset: np.ndarray


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, Fill]]:
    """Groups of equal bins (number, contents) that take ``counts[length]`` pieces of each length.

    Pieces above a third of the capacity come first, longest first: two fit in a
    bin at most, so each is paired with the longest other one that fits.  The
    rest, longest first, fill the tightest gap they fit in and open new bins
    only when there is none.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    if any(n < 1 or n > capacity for n in left):
        raise ValueError("lengths must lie between 1 and the capacity")
    gaps: dict[int, list[tuple[int, Fill | None]]] = {}
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for n in large:
        while left[n]:
            partner = next((m for m in large if m <= min(n, capacity - n) and left[m] > (m == n)), None)
            bins = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
            fill, gap = Fill(None, n, 2 if partner == n else 1), capacity - n
            left[n] -= bins * fill.each
            if partner is not None:
                gap -= partner
                if partner != n:
                    left[partner] -= bins
                    fill = Fill(fill, partner, 1)
            gaps.setdefault(gap, []).append((bins, fill))
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            gap = min((g for g in gaps if g >= n), default=None)
            if gap is None:
                gap, opened = capacity, (-(-left[n] // (capacity // n)), None)
                gaps[gap] = [opened]
            bins, before = gaps[gap].pop()
            each = min(gap // n, left[n])
            taken = min(bins, left[n] // each)
            if taken < bins:
                gaps[gap].append((bins - taken, before))
            if not gaps[gap]:
                del gaps[gap]
            gaps.setdefault(gap - n * each, []).append((taken, Fill(before, n, each)))
            left[n] -= taken * each
    return [group for groups in gaps.values() for group in groups if group[1] is not None]


def places(groups: list[tuple[int, Fill]]) -> Places:
    """Where the pieces of each length go, numbered from 0 within their length."""
    used: Counter[int] = Counter()
    rows, first_bin = [], 0
    for bins, fill in groups:
        fills = []
        while fill is not None:
            fills.append(fill)
            fill = fill.before
        offset = 0
        for fill in reversed(fills):
            rows.append((fill.length, used[fill.length], fill.each, first_bin, offset))
            used[fill.length] += bins * fill.each
            offset += fill.length * fill.each
        first_bin += bins
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Places(*table.T)


def _numbers(lengths: np.ndarray, seen: Counter) -> np.ndarray:
    """Each piece's number among all pieces of its length, going on from the counts in ``seen``, which it updates."""
    order = np.argsort(lengths, kind="stable")
    values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    earlier = np.array([seen[n] for n in values.tolist()], np.int64)
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = np.arange(len(lengths)) - np.repeat(first - earlier, counts)
    seen.update(dict(zip(values.tolist(), counts.tolist())))
    return numbers


def cut_documents(docs: DataFrame, capacity: int, vocabulary: str | None = None) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``.

    Columns: ``doc_id``, ``piece`` (int, from 0), ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian uint32), ``part`` (names a
    share of the task that cut it) and ``nth`` (its number among the part's pieces of its length).
    Only documents longer than the capacity are cut.  A null text has the end id
    alone; repeated rows stay.
    """
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = encoder(path), TaskContext.get().partitionId() << 32, Counter()
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            ids, lengths = words.documents(batch.column("text"))
            pieces = -(-lengths // capacity)
            if seen.total() >= _PIECES_PER_PART:
                part, seen = part + 1, Counter()
            doc = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(lengths[doc] - start, capacity)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids": binary_rows(ids, length),
                "part": pa.array(np.full(len(doc), part)),
                "nth": pa.array(_numbers(length, seen)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, part long, nth long")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in a sequence of at most ``capacity``.

    ``pieces`` needs the columns ``length``, ``part`` and ``nth`` of
    :func:`cut_documents`; the last two are not returned.  A sequence has no gap
    between its pieces.  The pieces of one length are numbered part by part, so
    a length that many documents share is never gathered anywhere.
    """
    rows, _ = write_and_reread(pieces, "pieces", compression="zstd")
    parts = rows.groupBy(F.col("length").alias("_length"), F.col("part").alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    counts = {row["length"]: row["count"] for row in rows.groupBy("length").count().collect()}
    plan = places(plan_bins(counts, capacity))
    # Numbers of different lengths are kept apart so one search finds every place.
    stride = max(counts.values(), default=0) + 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(plan.length * stride + plan.first, length * stride + number, side="right") - 1
        nth, each = number - plan.first[at], plan.each[at]
        return pd.DataFrame({"sequence_id": plan.bin[at] + nth // each, "offset": plan.offset[at] + nth % each * length})

    same = (F.col("length") == F.col("_length")) & (F.col("part") == F.col("_part"))
    placed = rows.join(parts, same).withColumn("_place", place("length", F.col("_before") + F.col("nth")))
    kept = [c for c in pieces.columns if c not in ("part", "nth", "sequence_id", "offset")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")
