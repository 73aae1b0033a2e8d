"""Compressed token files: range asymmetric numeral systems with shared frequency tables.

One static frequency table serves all files.  Documents follow each other by id
in blocks that decode on their own.  Within a block many lanes take turns, one
symbol each, so one array operation codes a symbol of every lane.  Checkpoints
hold all lane states at regular steps; decoding can start at any of them.

A file set is a folder with ``table`` (symbol, frequency) and ``blocks`` (one row
per block), both Parquet.  A block's payload, all little-endian: a header of 8
uint32 (magic, lanes, tokens, documents, stream words, checkpoints, steps between
checkpoints, checksum of all that follows), the doc ids (int64, one validity byte
each after them), tokens per document (uint32), checkpoints (stream position as
uint64, then one uint64 state per lane), and the stream (uint32).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.token_ids import binary_rows, default_vocabulary, encoder, small_batches
from skylag.session import write_and_reread

MAGIC = 0x31534E52
LANES = 2048
CHECKPOINT_STEPS = 128
# A block is closed once it holds this many tokens; a document is never split.
BLOCK_TOKENS = 1 << 20
# Frequencies add up to 2**SCALE.
SCALE = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)
_SLOT_MASK = np.uint64((1 << SCALE) - 1)


class Table(NamedTuple):
    """Frequency and first slot of every symbol, and the symbol of every slot."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a total of 2**SCALE, at least 1 for every symbol that occurs."""
    seen = counts > 0
    if seen.sum() > 1 << (SCALE - 1):
        raise ValueError(f"{seen.sum()} different ids are too many for tables of 2**{SCALE} slots")
    spare = (1 << SCALE) - int(seen.sum())
    scaled = np.where(seen, 1 + np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64), 0)
    if len(scaled):
        scaled[counts.argmax()] += (1 << SCALE) - scaled.sum()
    return scaled


def make_table(frequency: np.ndarray) -> Table:
    start = np.cumsum(frequency) - frequency
    return Table(frequency.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(frequency), dtype=np.int32), frequency))


def encode_block(doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray, table: Table) -> bytes:
    """The payload of one block; symbols are coded from last to first."""
    states = np.full(LANES, _LOW)
    steps = -(-len(tokens) // LANES)
    words: list[np.ndarray] = []
    written, marks = 0, []
    for step in range(steps - 1, -1, -1):
        ids = tokens[step * LANES : (step + 1) * LANES]
        x, frequency = states[: len(ids)], table.frequency[ids]
        # A state that would outgrow 63 bits first gives 32 bits to the stream.
        full = x >= frequency << np.uint64(31 - SCALE + 32)
        words.append((x[full] & _WORD_MASK).astype("<u4"))
        written += len(words[-1])
        x = np.where(full, x >> _WORD, x)
        quotient = x // frequency
        states[: len(ids)] = (quotient << np.uint64(SCALE)) + (x - quotient * frequency) + table.start[ids]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, states.copy()))
    checkpoints = b"".join(np.uint64(written - at).tobytes() + state.tobytes() for at, state in reversed(marks))
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes()
    valid = doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
    body = ids + valid + lengths.astype("<u4").tobytes() + checkpoints + b"".join(w.tobytes() for w in reversed(words))
    header = [MAGIC, LANES, len(tokens), len(lengths), written, len(marks), CHECKPOINT_STEPS, zlib.crc32(body)]
    return np.array(header, "<u4").tobytes() + body


def decode_block(payload: bytes, table: Table, first: int = 0, last: int | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Doc ids, tokens per document, and the tokens between checkpoints ``first`` and ``last`` (default: all)."""
    magic, lanes, total, docs, _, marks, every, checksum = np.frombuffer(payload, "<u4", 8).tolist()
    if magic != MAGIC or zlib.crc32(memoryview(payload)[32:]) != checksum:
        raise ValueError("damaged token block")
    doc_ids = pa.array(
        np.frombuffer(payload, "<i8", docs, 32), mask=np.frombuffer(payload, np.uint8, docs, 32 + 8 * docs) == 0
    )
    lengths = np.frombuffer(payload, "<u4", docs, 32 + 9 * docs).astype(np.int64)
    at = 32 + 13 * docs
    stream = np.frombuffer(payload, "<u4", offset=at + marks * 8 * (lanes + 1))
    out = np.empty(total, "<u4")
    last = marks if last is None else min(last, marks)
    if first >= last:
        return doc_ids, lengths, out[:0]
    checkpoint = np.frombuffer(payload, "<u8", lanes + 1, at + first * 8 * (lanes + 1))
    position, states = int(checkpoint[0]), checkpoint[1:].copy()
    begin, end = first * every * lanes, min(last * every * lanes, total)
    for low in range(begin, end, lanes):
        x = states[: min(lanes, end - low)]
        slot = x & _SLOT_MASK
        ids = table.symbol[slot]
        out[low : low + len(x)] = ids
        x = table.frequency[ids] * (x >> np.uint64(SCALE)) + slot - table.start[ids]
        short = x < _LOW
        taken = int(np.count_nonzero(short))
        x[short] = (x[short] << _WORD) | stream[position : position + taken]
        position += taken
        states[: len(x)] = x
    return doc_ids, lengths, out[begin:end]


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often every id occurs, summed over the counts of all batches; the vocabulary bounds the result."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column("counts"):
                ids, n = np.frombuffer(row.as_buffer(), "<u4").reshape(2, -1)
                counts = np.zeros(max(len(total), int(ids.max(initial=0)) + 1), np.int64)
                counts[ids] = n
                counts[: len(total)] += total
                total = counts
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    stored = tokens.select("counts").filter("counts IS NOT NULL")
    rows = stored.mapInArrow(unpack, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = (rows.column(c).to_numpy() for c in ("id", "n"))
    counts = np.zeros(int(ids.max(initial=-1)) + 1, np.int64)
    counts[ids] = n
    return counts


def tokens_in_id_order(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every row of ``docs`` in ascending ``doc_id`` order, as a stored table.

    ``part`` numbers ascending ranges of ids, ``length`` counts the document's
    ids and ``before`` those of the part's earlier documents.  The first row of
    every batch also holds the batch's id counts (``counts``: distinct ids, then
    their numbers, as uint32), so frequencies need no second look at all ids.  A null text has the end id alone; a null doc_id sorts first.
    """
    path = vocabulary or default_vocabulary()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, total = encoder(path), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, "text"):
            ids, lengths = words.documents(batch.column("text"))
            before = total + np.cumsum(lengths) - lengths
            total += len(ids)
            counts = np.bincount(ids)
            distinct = np.flatnonzero(counts)
            packed = np.concatenate([distinct, counts[distinct]]).astype("<u4").tobytes()
            columns = {
                "part": pa.array(np.full(len(batch), part)),
                "before": pa.array(before),
                "length": pa.array(lengths),
                "doc_id": batch.column("doc_id"),
                "ids": binary_rows(ids, lengths),
                "counts": pa.array([packed] + [None] * (len(batch) - 1), pa.binary()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part long, before long, length long, doc_id long, ids binary, counts binary"
    tokens = rows.mapInArrow(tokenize, schema)
    return write_and_reread(tokens, "tokens", compression="zstd")[0]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows in runs of consecutive documents, each of about BLOCK_TOKENS ids."""
    held: list[pa.RecordBatch] = []
    size, follows = 0, None
    for batch in small_batches(batches, "ids"):
        part, before, length = (batch.column(c).to_numpy() for c in ("part", "before", "length"))
        # A task may read pieces of several parts; a run never spans a gap.
        breaks = np.flatnonzero((part[1:] != part[:-1]) | (before[1:] != before[:-1] + length[:-1])) + 1
        for start, end in zip([0, *breaks.tolist()], [*breaks.tolist(), len(batch)]):
            if held and (follows != (part[start], before[start]) or size >= BLOCK_TOKENS):
                yield held
                held, size = [], 0
            held.append(batch.slice(start, end - start))
            size += int(length[start:end].sum())
            follows = (part[end - 1], before[end - 1] + length[end - 1])
    if held:
        yield held


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write a table made by :func:`tokens_in_id_order` as a new file set at ``path``."""
    spark = tokens.sparkSession
    frequency = scaled_frequencies(count_ids(tokens))
    seen = np.flatnonzero(frequency)
    table = spark.createDataFrame(pa.table({"symbol": seen, "frequency": frequency[seen]}))
    table.coalesce(1).write.parquet(f"{path}/table")
    # One row per part: the ids of all earlier parts.
    parts = sorted(tokens.groupBy("part").agg(F.sum("length").alias("n")).collect())
    first = dict(zip((p["part"] for p in parts), np.cumsum([0, *(p["n"] for p in parts)]).tolist()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = make_table(frequency)
        for run in _runs(batches):
            rows = pa.Table.from_batches(run).combine_chunks().to_batches()[0]
            lengths = rows.column("length").to_numpy()
            ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), "<u4")
            start = first[rows.column("part")[0].as_py()] + rows.column("before")[0].as_py()
            payload = encode_block(rows.column("doc_id"), lengths, ids, coding)
            yield pa.RecordBatch.from_arrays(
                [pa.array([start]), pa.array([len(ids)]), pa.array([payload], pa.binary())], ["start", "tokens", "payload"]
            )

    blocks = tokens.drop("counts").mapInArrow(encode, "start long, tokens long, payload binary")
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document of a file set."""
    stored = spark.read.parquet(f"{path}/table").toArrow()
    symbols, values = (stored.column(c).to_numpy() for c in ("symbol", "frequency"))
    frequency = np.zeros(int(symbols.max(initial=-1)) + 1, np.int64)
    frequency[symbols] = values

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = make_table(frequency)
        for batch in small_batches(batches, "payload"):
            for start, payload in zip(batch.column("start").to_pylist(), batch.column("payload")):
                doc_ids, lengths, ids = decode_block(payload.as_buffer().to_pybytes(), coding)
                starts = start + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), binary_rows(ids, lengths)], ["doc_id", "start", "ids"])

    blocks = spark.read.schema("start long, payload binary").parquet(f"{path}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")
