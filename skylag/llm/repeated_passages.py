"""Removing passages that an earlier document already holds, byte for byte.

A passage counts from ``length`` bytes on.  Every string of that length has one
anchor: its 16 bytes with the smallest hash.  Equal strings have equal anchors at equal
places, so only the surroundings of anchors that several documents share are
compared.  Those surroundings form a collection of short strings, lined up at their
anchors, which is sorted column by column from the right: each round puts one
symbol in front of every string and updates the Burrows-Wheeler transform's
order and the common prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.token_ids import binary_rows, small_batches
from skylag.session import remove_written, shuffles_dropped, write_and_reread

LENGTH = 50
_ANCHOR = 16
# Places within a text slice take the low bits of a hash; slices are shorter than 2**_PLACE_BITS.
_PLACE_BITS = 17
_SLICE = 1 << 16
# Strings sorted together in one task.  An anchor with more surroundings than this is left to exact counts of its strings.
_STRINGS_AT_ONCE = 1 << 16
_REMOVED = "array<struct<start:long,end:long>>"


class Anchors(NamedTuple):
    """Runs of neighbouring strings with one anchor: its hash and place, the first string's place and their number."""

    key: np.ndarray
    place: np.ndarray
    first: np.ndarray
    strings: np.ndarray


def _hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each place on."""
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    h = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += eight[8:]
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h


def find_anchors(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> Anchors:
    """The anchors of all strings of ``length`` bytes that lie within one document.

    ``text`` holds the documents' bytes one after another and ``starts`` where
    each begins, with the total length last.  It is worked through in slices, so
    a very long document needs no more memory than a short one.
    """
    parts = []
    for at in range(0, len(text) - length + 1, _SLICE):
        part = text[at : at + _SLICE + length - 1]
        hashes = _hashes(part)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < length - _ANCHOR + 1:
            step = min(width, length - _ANCHOR + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & low).astype(np.int64)
        # Strings that cross the end of a document have no anchor.
        for end in starts[np.searchsorted(starts, at, "right") : np.searchsorted(starts, at + len(part), "left")].tolist():
            place[max(0, end - at - length + 1) : end - at] = -1
        first = np.flatnonzero(np.diff(place, prepend=-2))
        strings = np.diff(first, append=len(place))
        first, strings = first[place[first] >= 0], strings[place[first] >= 0]
        parts.append(Anchors(hashes[place[first]], place[first] + at, first + at, strings))
    if not parts:
        return Anchors(np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))
    return Anchors(*map(np.concatenate, zip(*parts)))


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a binary column in one array, and where each begins."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = b"".join(v.as_buffer() for v in column)
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def earlier_strings(columns: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each column up to the last of ``high`` and each text, whether its string there also starts in a smaller ``doc``.

    ``columns`` holds one symbol of every text per row; a text's strings of ``length``
    symbols start at the columns ``low`` to ``high``.  Columns are inserted from the last to the
    first.  Before each, ``order`` sorts the texts by what follows the column and ``common`` is the
    length that neighbours share, so the column read in this order is a segment of the transform.
    """
    found = np.zeros((int(high.max(initial=-1)) + 1, len(doc)), bool)
    order, common = np.arange(len(doc)), np.zeros(len(doc) + 1, np.int16)
    for c in range(len(columns) - 1, -1, -1):
        transform = columns[c][order]
        by = np.argsort(transform, kind="stable")
        # Equal symbols keep their order; two that become neighbours share the least that all between them shared.
        between = np.minimum.reduceat(common, np.stack([by[:-1] + 1, by[1:] + 1], axis=1).ravel())[::2] if len(by) > 1 else []
        symbols = transform[by]
        common = np.zeros(len(doc) + 1, np.int16)
        common[1:-1] = np.where(symbols[1:] == symbols[:-1], between + np.int16(1), 0) if len(by) > 1 else 0
        order = order[by]
        if c < len(found):
            groups = np.flatnonzero(common[:-1] < length)
            starts_here = (low[order] <= c) & (c <= high[order])
            docs = doc[order]
            least = np.minimum.reduceat(np.where(starts_here, docs, np.iinfo(np.int64).max), groups)
            found[c, order] = starts_here & (np.repeat(least, np.diff(groups, append=len(doc))) < docs)
    return found


def _matches(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the strings in ``rows`` that also start in a smaller document."""
    text, starts = _joined(rows.column("context").combine_chunks())
    lead, at, strings, doc = (rows.column(c).to_numpy() for c in ("lead", "at", "strings", "doc_id"))
    low = length - _ANCHOR - lead
    columns = np.zeros((2 * length - _ANCHOR, len(doc)), np.uint8)
    sizes = np.diff(starts)
    which = np.repeat(np.arange(len(doc)), sizes)
    columns[np.arange(len(text)) - starts[which] + low[which], which] = text
    found = earlier_strings(columns, low, low + strings - 1, doc, length)
    edges = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
    row, start = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    place = at[row] - low[row]
    columns_out = [rows.column(c).combine_chunks().take(pa.array(row)) for c in ("doc_id", "hash1")]
    columns_out += [pa.array(place + start), pa.array(place + end - 1 + length)]
    return pa.RecordBatch.from_arrays(columns_out, ["doc_id", "hash1", "start", "end"])


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``hash1``, ``start`` and ``end`` of passages that also start in a document with a smaller id.

    ``texts`` has ``doc_id``, the binary ``text`` and two hashes of it, which name
    a text together.  Equal texts are collapsed first: all but the one with the smallest id
    are repeated as a whole, and only that one is compared with other texts.
    Spans may overlap.  Each step is a table in the shared checkpoint folder.
    """
    name = ["hash1", "hash2"]

    def anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, starts = _joined(batch.column("text"))
            anchors = find_anchors(text, starts, length)
            row = pa.array(np.searchsorted(starts, anchors.first, "right") - 1)
            columns = [pa.array(anchors.key.view(np.int64)), batch.column("doc_id").take(row)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, starts = _joined(batch.column("text"))
            # Whether documents share an anchor does not depend on the document, so one list serves the batch.
            keys, frequent = (np.unique(batch.column(c).flatten().to_numpy()) for c in ("shared", "frequent"))
            anchors = find_anchors(text, starts, length)
            anchors = Anchors(*(a[np.isin(anchors.key.view(np.int64), keys)] for a in anchors))
            key = anchors.key.view(np.int64)
            row = np.searchsorted(starts, anchors.first, "right") - 1
            sizes = anchors.strings + length - 1
            from_text = np.repeat(anchors.first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            columns = {
                "key": pa.array(key),
                "frequent": pa.array(np.isin(key, frequent)),
                **{c: batch.column(c).take(pa.array(row)) for c in ("doc_id", "hash1")},
                "at": pa.array(anchors.first - starts[row]),
                "lead": pa.array(anchors.place - anchors.first),
                "strings": pa.array(anchors.strings),
                "context": binary_rows(text[from_text], sizes),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def sort_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= _STRINGS_AT_ONCE:
                rows = pa.Table.from_batches(waiting)
                key = rows.column("key").to_numpy()
                # The last anchor's strings may go on in the next batch.
                cut = int(np.searchsorted(key, key[-1]))
                if cut:
                    yield _matches(rows.slice(0, cut), length)
                waiting = rows.slice(cut).to_batches()
        if waiting:
            yield _matches(pa.Table.from_batches(waiting), length)

    size = F.octet_length("text").cast("long")
    listed = texts.filter(size >= length).select("doc_id", *name, size.alias("end"))
    firsts = listed.groupBy(*name).agg(F.min("doc_id").alias("doc_id"))
    copies = listed.join(firsts, ["doc_id", *name], "left_anti").select("doc_id", "hash1", F.lit(0).cast("long").alias("start"), "end")
    anchors = texts.filter(size >= length).select("doc_id", "text").mapInArrow(anchor_keys, "key long, doc_id long")
    spark = texts.sparkSession
    with shuffles_dropped(spark):
        anchors, written = write_and_reread(anchors, "anchors", compression="zstd")
        # One half of the keys after the other, so that only half of the anchors are shuffled at a time.
        halves = []
        for half in (anchors.filter("key % 2 = 0"), anchors.filter("key % 2 <> 0")):
            known = half.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count(F.lit(1)).alias("n"))
            known = known.filter("least < most").select("key", F.when(F.col("n") > _STRINGS_AT_ONCE, F.col("key")).alias("frequent"))
            halves.append(write_and_reread(half.join(known, "key"), "known-anchors", compression="zstd"))
        remove_written(spark, written)
        # Of equal texts only the first is compared.
        shared = halves[0][0].unionByName(halves[1][0]).join(firsts.select("doc_id").distinct(), "doc_id", "left_semi")
        shared = shared.groupBy("doc_id").agg(F.collect_list("key").alias("shared"), F.collect_list("frequent").alias("frequent"))
        shared, lists = write_and_reread(shared, "shared-anchors")
        for _, path in halves:
            remove_written(spark, path)
        sought = texts.join(firsts.join(shared, "doc_id"), ["doc_id", *name])
        schema = "key long, frequent boolean, doc_id long, hash1 long, at long, lead long, strings long, context binary"
        found, strings = write_and_reread(sought.mapInArrow(contexts, schema), "contexts", compression="zstd")
        remove_written(spark, lists)
    few = found.filter("NOT frequent").repartition("key").sortWithinPartitions("key")
    spans = few.mapInArrow(sort_strings, "doc_id long, hash1 long, start long, end long")
    # Strings around an anchor that very many documents share are counted one by one, in every task first.
    string = F.transform(F.sequence(F.lit(0).cast("long"), F.col("strings") - 1), lambda i: F.substring("context", i.cast("int") + 1, F.lit(length)))
    many = found.filter("frequent").select("doc_id", "hash1", "at", F.posexplode(string).alias("nth", "string"))
    least = many.groupBy("string").agg(F.min("doc_id").alias("first"))
    start = F.col("at") + F.col("nth")
    many = many.join(least, "string").filter("first < doc_id").select("doc_id", "hash1", start.alias("start"), (start + length).alias("end"))
    with shuffles_dropped(spark):
        spans, _ = write_and_reread(spans.unionByName(many).unionByName(copies), "repeated-spans")
    remove_written(spark, strings)
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, apart from each other) and ``kept`` (the other bytes) of every row.

    A byte is removed if a string of ``length`` bytes over it also starts in a
    document with a smaller ``doc_id``, whatever is left of that one.  So of equal texts the
    smallest id keeps everything.  A null text is empty; rows that share an id
    remove nothing from each other; a row without an id keeps its text and removes none elsewhere.
    """
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    texts = texts.withColumns({"hash1": F.xxhash64("text"), "hash2": F.xxhash64(F.lit(1), "text")})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            removed, kept = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                merged: list[dict] = []
                if spans.is_valid:
                    start, end = (spans.values.field(c).to_numpy() for c in ("start", "end"))
                    order = np.argsort(start, kind="stable")
                    start, end = start[order], np.maximum.accumulate(end[order])
                    first = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                    last = np.append(first[1:] - 1, len(start) - 1)
                    merged = [{"start": s, "end": e} for s, e in zip(start[first].tolist(), end[last].tolist())]
                whole, at, left = text.as_py(), 0, []
                for span in merged:
                    left.append(whole[at : span["start"]])
                    at = span["end"]
                removed.append(merged)
                kept.append(b"".join([*left, whole[at:]]))
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), sizes, pa.array(removed, spans_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    spans = repeated_spans(texts.filter("doc_id IS NOT NULL"), length)
    spans = spans.groupBy("doc_id", "hash1").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = texts.join(spans, ["doc_id", "hash1"], "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, f"doc_id long, n_bytes long, removed {_REMOVED}, kept binary")
