"""Token files and packing, compared with the tokenizers library and checked for gapless places."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skylag.llm import packing, rans
from skylag.llm.token_ids import END_ID, default_vocabulary, encoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_vocabulary())


def ids_of(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


_PIECES = st.sampled_from(["A", "It's", "'s", ",", ".", "..", " ", "\n", "\t", "\r", " ", "é", "é", "́", "İ", "Σ", "ß", "日本", "4", "<|endoftext|>", "<|", "don't", "a.", "B,", "\x00", "😀"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=12), st.lists(_PIECES, max_size=12).map("".join)), max_size=5))
def test_word_by_word_ids_equal_the_library(texts):
    tokenizer = Tokenizer.from_file(default_vocabulary()) if not hasattr(ids_of, "kept") else ids_of.kept
    ids_of.kept = tokenizer
    ids, lengths = encoder(default_vocabulary()).documents(pa.array(texts, pa.string()))
    expected = [ids_of(tokenizer, t) for t in texts]
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_files_read_back_as_written(spark, odd_table, odd_documents, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    rans.write_tokens(rans.tokens_in_id_order(odd_table), path)
    rows = rans.read_tokens(spark, path).collect()
    expected = Counter((d[0], np.array(ids_of(tokenizer, d[1]), "<u4").tobytes()) for d in odd_documents)
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == expected
    at = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == at
        at += len(row["ids"]) // 4
    in_order = [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])]
    assert in_order == sorted(in_order, key=lambda i: (i is not None, i or 0))


def test_no_documents_make_empty_files(spark, no_documents, tmp_path):
    path = str(tmp_path / "tokens")
    rans.write_tokens(rans.tokens_in_id_order(no_documents), path)
    assert rans.read_tokens(spark, path).count() == 0


def test_blocks_decode_from_any_checkpoint_and_notice_damage():
    draw = np.random.default_rng(1)
    tokens = np.minimum(draw.geometric(0.01, 900_000), 5000).astype("<u4")
    table = rans.make_table(rans.scaled_frequencies(np.bincount(tokens)))
    lengths = np.array([400_000, 0, 500_000])
    payload = rans.encode_block(pa.array([4, None, 9]), lengths, tokens, table)
    assert len(payload) < 2 * len(tokens)
    ids, stored, decoded = rans.decode_block(payload, table)
    assert (ids.to_pylist(), stored.tolist()) == ([4, None, 9], lengths.tolist())
    assert (decoded == tokens).all()
    parts = [rans.decode_block(payload, table, i, i + 1)[2] for i in range(4)]
    assert (np.concatenate(parts) == tokens).all()
    with pytest.raises(ValueError):
        rans.decode_block(payload[:-1] + bytes([payload[-1] ^ 1]), table)


def test_pieces_fill_sequences_without_gaps(odd_table, odd_documents, tokenizer):
    capacity = 256
    rows = packing.pack_pieces(packing.cut_documents(odd_table, capacity), capacity).collect()
    wanted = Counter()
    for doc_id, text, *_ in odd_documents:
        ids = np.array(ids_of(tokenizer, text), "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            wanted[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], zlib.crc32(r["ids"])) for r in rows) == wanted
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity


def test_packing_nothing_gives_nothing(no_documents):
    assert packing.pack_pieces(packing.cut_documents(no_documents, 64), 64).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=25))
def test_plans_hold_every_piece_in_few_bins(counts):
    capacity = 60
    groups = packing.plan_bins(counts, capacity)
    held, bins = Counter(), 0
    for number, fill in groups:
        used = 0
        while fill is not None:
            held[fill.length] += number * fill.each
            used += fill.length * fill.each
            fill = fill.before
        assert number > 0 and 0 < used <= capacity
        bins += number
    assert held == Counter(counts)
    # Two pieces above a third fit in a bin at most, and only one above half.
    least = max(math.ceil(sum(n * c for n, c in counts.items()) / capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    assert bins <= math.ceil(least * 1.5) + 1
