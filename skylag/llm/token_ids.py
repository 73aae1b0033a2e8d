"""Token ids of whole documents, with a vocabulary file of the tokenizers library.

A document's ids are the library's own (no special tokens added) followed by one
end id.  Text repeats its words, and white space always separates tokens of the
word-level vocabularies used here, so each distinct word is tokenized once per
Python worker and whole documents are assembled from the cached ids.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
VOCABULARY_FILE = "word_bpe_49k.json"

# Words kept per Python worker (about 60 MB); the cache starts anew beyond it.
_CACHED_WORDS = 200_000
_CACHED_WORD_CHARS = 64
_ENCODERS: dict[str, WordEncoder] = {}


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class WordEncoder(dict):
    """Maps a word, with the space before it, to its ids as little-endian uint32 bytes."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = word.lstrip(" ")
        if plain.isascii() and plain.isalpha():
            # A plain word is one unit of the vocabulary's own splitting rule.
            ids = [token.id for token in self._model.tokenize(plain.lower())]
        elif plain[-1:] in (",", ".") and plain[-2:-1].isalpha() and plain[-2] < "\u0100":
            # A letter and the punctuation after it never share a token.  (Some
            # letters beyond U+00FF become a letter and a mark in lower case.)
            return self[word[:-1]] + self[word[-1]]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _CACHED_WORD_CHARS:
            self[word] = packed
        return packed

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts one after another, and the number of ids of each text."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        words, last_word = _words(texts)
        coded = pc.dictionary_encode(words)
        # One join and split makes Python strings much faster than one conversion
        # per word; no word holds a line break.
        distinct = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        parts = [self[w] for w in pc.binary_join(distinct, "\n")[0].as_py().split("\n")]
        part_ids = np.frombuffer(b"".join(parts), "<u4")
        part_len = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        part_start = np.cumsum(part_len) - part_len
        word = coded.indices.to_numpy(zero_copy_only=False)
        # Word by word, copy its run of ids; one end id closes every text.
        lengths = part_len[word]
        ends = np.cumsum(lengths)
        totals = np.diff(np.concatenate([[0], np.concatenate([[0], ends])[last_word]])) + 1
        source = np.repeat(part_start[word] - (ends - lengths), lengths)
        source += np.arange(len(source))
        out = np.full(int(totals.sum()), END_ID, "<u4")
        is_text = np.ones(len(out), bool)
        is_text[np.cumsum(totals) - 1] = False
        out[is_text] = part_ids[source]
        return out, totals


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the space before it, and the number of words up to each text's end.

    Words are cut before every space and line break, and before a comma or full
    stop that ends a word of plain letters.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].copy()
    offsets = offsets - offsets[0]
    data[data == ord("\n")] = ord(" ")
    # The vocabulary is lower case; only the names of its special tokens
    # ("<|...|>") are told apart by case, so a batch holding "<|" stays as it is.
    if b"<|" not in data.tobytes():
        data |= ((data >= ord("A")) & (data <= ord("Z"))).astype(np.uint8) << 5
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = data == ord(" ")
    cut[offsets] = True
    letter = (data >= ord("a")) & (data <= ord("z"))
    stop = ((data[1:] == ord(",")) | (data[1:] == ord("."))) & letter[:-1] & cut[2:]
    cut[1:-1] |= stop
    cuts = np.flatnonzero(cut)
    # The last cut is the end of the data, not a word.
    words = pa.Array.from_buffers(
        pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
    )
    return words, np.searchsorted(cuts, offsets[1:])


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the vocabulary file ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each run of ``lengths`` items in ``values``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(values)]
    ).cast(pa.binary())
