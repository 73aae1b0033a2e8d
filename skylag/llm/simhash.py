"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints that differ in at most ``radius`` of 64 bits are linked; linked
documents form classes.  The 64 bits are cut into ``radius + 2`` blocks, of which
two at least agree between linked fingerprints.  So every pair of blocks gives a
key, and only fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.llm.components import connected_components
from skylag.llm.token_ids import small_batches
from skylag.session import write_and_reread

BITS = 64
# White space between words becomes a space, A-Z become a-z; UTF-8 keeps these bytes for ASCII.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SHINGLES_AT_ONCE = 1 << 16
# Fingerprints of one key that one task compares; larger keys are dealt out in pairs of tiles.
_TILE = 1024
# (fingerprint, word of 64 others) comparisons held in memory at once.
_UNITS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of a UTF-8 text: bit b is set if more than half of the shingle hashes have it.

    Words are split at ASCII white space and compared in lower case (A-Z).  A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words_per_shingle, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        shingles = map(joined.__getitem__, map(slice, starts[part].tolist(), ends[part].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8", len(starts[part]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``fingerprint`` (the 64 bits as a signed long) of every row.

    A null text has no words.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words_per_shingle) for t in batch.column("text")]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), prints], ["row", "fingerprint"])

    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *keep)
    texts = docs.select(row.alias("row"), F.col("text").cast("binary").alias("text"))
    schema = StructType([texts.schema["row"]]).add("fingerprint", "long")
    return texts.mapInArrow(hash_texts, schema).select("row.*", "fingerprint")


def block_masks(radius: int) -> list[int]:
    """Masks of every pair of the ``radius + 2`` blocks; linked fingerprints agree under one at least."""
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _add(counter: list[np.ndarray], level: int, bits: np.ndarray, over: np.ndarray) -> None:
    """Add one bit of weight 2**level to every lane's counter; a carry out of the top marks the lane."""
    for k in range(level, len(counter)):
        carry = counter[k] & bits
        counter[k] ^= bits
        bits = carry
    over |= bits


def close_pairs(prints: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) within groups whose fingerprints differ in at most ``radius`` bits, in portions.

    Group g is ``prints[starts[g]:starts[g + 1]]``.  64 fingerprints of a group
    form a word: plane b holds bit b of all of them in one integer, one lane
    each.  A fingerprint is compared with a whole word at once: per plane, one
    exclusive-or marks the lanes that differ, and bitwise adders count them.
    Three planes are summed before they reach the counters.  A word is given up
    as soon as every lane has exceeded the radius.
    """
    sizes = np.diff(starts)
    per_group = -(-sizes // 64)
    group = np.repeat(np.arange(len(sizes)), per_group)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(per_group) - per_group, per_group)
    first = starts[group] + 64 * nth
    lanes = np.minimum(starts[group + 1] - first, 64)
    # Each word meets the fingerprints of its group up to its own last one.
    meets = first + lanes - starts[group]
    cuts = np.searchsorted(np.cumsum(meets), np.arange(0, int(meets.sum()) + _UNITS_AT_ONCE, _UNITS_AT_ONCE))
    for low, high in zip(cuts, np.append(cuts[1:], len(group))):
        if high > low:
            yield from _compare_words(prints, first[low:high], lanes[low:high], starts[group[low:high]], meets[low:high], radius)


def _compare_words(prints, first, lanes, group_start, meets, radius) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lane = np.arange(64)
    index = np.minimum(first[:, None] + lane, len(prints) - 1)
    bits = np.unpackbits(prints[index].view(np.uint8).reshape(len(first), 64, 8), axis=2, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=2, bitorder="little")
    planes = planes.view("<u8")[:, :, 0]
    unused = np.packbits(lane >= lanes[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    word = np.repeat(np.arange(len(first)), meets)
    query = np.arange(len(word)) - np.repeat(np.cumsum(meets) - meets, meets) + group_start[word]
    over = unused[word]
    # Counters start so high that the first difference beyond the radius overflows them.
    levels = radius.bit_length() if radius else 1
    head_start = (1 << levels) - radius - 1
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    counter = [np.full(len(word), every if head_start >> k & 1 else 0, np.uint64) for k in range(levels)]
    for b in range(0, BITS, 3):
        own = prints[query]
        x, y, z = (
            planes[k][word] ^ (np.uint64(0) - (own >> np.uint64(k) & np.uint64(1))) if k < BITS else np.zeros_like(own)
            for k in (b, b + 1, b + 2)
        )
        either = x ^ y
        _add(counter, 0, either ^ z, over)
        pair = x & y | either & z
        if levels > 1:
            _add(counter, 1, pair, over)
        else:
            over |= pair
        alive = over != every
        if not alive.all():
            word, query, over, counter = word[alive], query[alive], over[alive], [c[alive] for c in counter]
            if not len(word):
                return
    unit, at = np.nonzero(np.unpackbits(~over.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    left, right = query[unit], first[word[unit]] + at
    later = right > left
    yield left[later], right[later]


def least_linked(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For items 0 to ``size - 1``, the least item that each reaches through ``pairs``."""
    least = np.arange(size)
    for left, right in pairs:
        while True:
            a, b = least[left], least[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
            while (least[least] != least).any():
                least = least[least]
    return least


def _links(table: pa.Table, radius: int) -> pa.RecordBatch:
    """Links that join what is close within each run of equal keys, one per fingerprint at most."""
    keys = [table.column(c).to_numpy() for c in ("mask", "key", "tiles")]
    new = np.ones(len(table), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.append(np.flatnonzero(new), len(table))
    prints = table.column("fingerprint").to_numpy().view(np.uint64)
    alone = np.diff(starts) == 1
    keep = ~np.repeat(alone, np.diff(starts))
    sizes = np.diff(starts)[~alone]
    prints = np.ascontiguousarray(prints[keep])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    least = least_linked(len(prints), close_pairs(prints, starts, radius)) if len(prints) else np.arange(0)
    linked = least != np.arange(len(prints))
    ends = (prints[linked].view(np.int64), prints[least[linked]].view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(end) for end in ends], ["a", "b"])


def similar_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that join all within ``radius`` bits.

    ``prints`` has one row per ``fingerprint``.  Within a key only a spanning set of
    links is returned.  A key shared by more than one tile of fingerprints is
    dealt out: each pair of its tiles is compared in a group of its own.
    """
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(radius)))
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
    keyed = keyed.select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"))
    large = keyed.groupBy(F.col("mask").alias("m"), F.col("key").alias("k")).count().filter(F.col("count") > _TILE)
    large = large.select("m", "k", F.ceil(F.col("count") / _TILE).cast("int").alias("n"))
    dealt = keyed.join(large, (F.col("mask") == F.col("m")) & (F.col("key") == F.col("k")), "left")
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("n")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1), lambda other: F.least(tile, other) * F.col("n") + F.greatest(tile, other)
    )
    dealt = dealt.withColumn("tiles", F.explode(F.coalesce(pairs, F.array(F.lit(0)))))
    dealt = dealt.select("fingerprint", "mask", "key", "tiles").repartition("mask", "key", "tiles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # The last key of a batch may go on in the next one.
            changes = np.any([np.diff(batch.column(c).to_numpy()) != 0 for c in ("mask", "key", "tiles")], axis=0)
            cut = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
            if cut:
                yield _links(pa.Table.from_batches([*held, batch.slice(0, cut)]), radius)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _links(pa.Table.from_batches(held), radius)

    return dealt.sortWithinPartitions("mask", "key", "tiles").mapInArrow(compare, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, words_per_shingle: int, radius: int, keep: Sequence[str] = ()
) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``fingerprint``, ``class`` and ``component_id`` (longs) of every row of ``docs``.

    Rows whose fingerprints reach each other over links share a ``class``, the
    least fingerprint among them.  ``component_id`` is the smallest doc_id of the
    class, NULL if none of its rows has one.  Rows with the same fingerprint meet
    the comparison once.  Texts that are null or have no word share fingerprint 0
    and are linked like all others; repeated rows stay.
    """
    prints, _ = write_and_reread(with_fingerprints(docs, words_per_shingle, keep), "fingerprints")
    distinct, _ = write_and_reread(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct")
    nodes = connected_components(similar_links(distinct, radius), "a", "b")
    linked, _ = write_and_reread(distinct.join(nodes, F.col("fingerprint") == F.col("node")), "linked")
    least = linked.groupBy(F.col("component").alias("class")).agg(F.min("least_id").alias("class_id"))
    linked = linked.join(least, F.col("component") == F.col("class")).select("node", "class", "class_id")
    named = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"),
        F.coalesce("class", "fingerprint").alias("class"),
        F.when(F.col("node").isNull(), F.col("least_id")).otherwise(F.col("class_id")).alias("component_id"),
    )
    found = prints.join(named, F.col("fingerprint") == F.col("_print"))
    return found.select("doc_id", *keep, "fingerprint", "class", "component_id")
