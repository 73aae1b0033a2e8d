"""Language identification with string kernels.

The kernel of two texts is the number of byte n-grams (one to three bytes) that
occur in both, divided by the root of the product of their own numbers.  A few
landmark texts stand for the whole training set (Nystroem's method), and one
ridge regression per language, against all others, weighs the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Bounds of the model: sampled texts per language, landmark texts per language
# and in all, and n-grams (the most frequent).  Every language is learned; many
# languages share the landmarks.
SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 24
MAX_LANDMARKS = 4800
MAX_NGRAMS = 8192
RIDGE = 1e-2

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PIECE = 1 << 20
_TEXTS_AT_ONCE = 256
_FITTED_AT_ONCE = 4096


class LanguageModel(NamedTuple):
    """Known n-grams (one sorted array per length), landmark texts over them, and weights by language."""

    languages: list[str]
    ngrams: list[np.ndarray]
    landmarks: np.ndarray
    weights: np.ndarray


def _codes(text: bytes) -> Iterator[list[np.ndarray]]:
    """The numbers of all 1-, 2- and 3-grams of a text, piece by piece."""
    text = text.translate(_FOLD)
    for at in range(0, max(len(text), 1), _PIECE):
        one = np.frombuffer(text[at : at + _PIECE + 2], np.uint8).astype(np.uint32)
        two = one[:-1] | one[1:] << 8
        yield [one, two, two[:-1] | one[2:] << 16 if len(two) else two]


def _distinct(text: bytes) -> np.ndarray:
    """Distinct n-grams of a text; the length is in the number's top bits."""
    found = [code | np.uint32((n + 1) << 24) for piece in _codes(text) for n, code in enumerate(piece)]
    return np.unique(np.concatenate(found))


def _unit_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))


def fit(texts: list[np.ndarray], labels: list[str]) -> LanguageModel:
    """Fit the model to the distinct n-grams of labelled texts."""
    grams, counts = np.unique(np.concatenate(texts), return_counts=True)
    grams = np.sort(grams[np.argsort(-counts, kind="stable")[:MAX_NGRAMS]])

    def unit_rows(texts: list[np.ndarray]) -> np.ndarray:
        presence = np.zeros((len(texts), len(grams)), np.float32)
        for row, text in zip(presence, texts):
            row[np.isin(grams, text, assume_unique=True)] = 1
        return _unit_rows(presence)

    languages, label = np.unique(np.array(labels, object), return_inverse=True)
    members = [np.flatnonzero(label == i)[:LANDMARKS_PER_LANGUAGE] for i in range(len(languages))]
    # The first text of every language comes before any second one.
    turns = np.concatenate([np.arange(len(m)) for m in members])
    chosen = np.concatenate(members)[np.sort(np.argsort(turns, kind="stable")[:MAX_LANDMARKS])]
    landmarks = unit_rows([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    gram = RIDGE * len(texts) * np.eye(len(chosen))
    target = np.zeros((len(chosen), len(languages)))
    for at in range(0, len(texts), _FITTED_AT_ONCE):
        part = slice(at, at + _FITTED_AT_ONCE)
        features = unit_rows(texts[part]) @ landmarks.T @ whiten
        gram += features.T @ features
        target += features.T @ np.where(label[part, None] == np.arange(len(languages)), 1.0, -1.0)
    weights = whiten @ np.linalg.solve(gram, target)
    lengths = [grams[grams >> 24 == n + 1] & 0xFFFFFF for n in range(3)]
    return LanguageModel(languages.tolist(), lengths, landmarks.astype(np.float32), weights.astype(np.float32))


def train(labelled: DataFrame, key: str, text: str, language: str) -> LanguageModel | None:
    """A model from a bounded sample of the rows with text and language; None if there are none.

    The sample takes about SAMPLE_PER_LANGUAGE texts of every language that
    occurs, chosen by a hash of ``key``; only their n-grams reach the driver.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = rows.groupBy(language).count().collect()
    if not sizes:
        return None
    share = F.create_map(*(F.lit(v) for name, n in sizes for v in (name, SAMPLE_PER_LANGUAGE / n)))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("sample")), 11) / F.lit(2.0**53)
    sample = rows.filter(draw < F.try_element_at(share, F.col(language)))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [_distinct(t.as_buffer().to_pybytes()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("lang"), pa.array(grams, pa.binary())], ["key", "lang", "grams"])

    named = sample.select(
        F.col(key).cast("string").alias("key"), F.col(language).alias("lang"), F.col(text).cast("binary").alias("text")
    )
    found = named.mapInArrow(distinct, "key string, lang string, grams binary").collect()
    found.sort(key=lambda row: (row["key"] or "", row["lang"], row["grams"]))
    if not found:
        return None
    return fit([np.frombuffer(row["grams"], np.uint32) for row in found], [row["lang"] for row in found])


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def classify(df: DataFrame, text: str, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``lang_pred`` and ``score`` for each row's whole text.

    ``score`` is the winning regression's value moved from -1..1 to 0..1.  Texts
    that are null or have no letter are ``und`` with score 0, as is everything
    without a model.  Columns of the results' names are replaced.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in ("lang_pred", "score")]

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = _lookup_tables(model) if model else []
        for texts in batches:
            parts = [texts.slice(at, _TEXTS_AT_ONCE) for at in range(0, len(texts), _TEXTS_AT_ONCE)]
            names, scores = zip(*(_predict(part, model, tables) for part in parts or [texts]))
            yield pa.StructArray.from_arrays([pa.concat_arrays(names), pa.concat_arrays(scores)], ["lang_pred", "score"])

    # Marked as not deterministic so that a later filter does not evaluate it twice.
    found = predict.asNondeterministic()(F.when(has_letter(F.col(text)), F.col(text)).cast("binary"))
    return df.select(*keep, found.alias("_found")).select(*keep, "_found.lang_pred", "_found.score")


def _lookup_tables(model: LanguageModel) -> list[np.ndarray]:
    """For each n-gram length, the column of every n-gram; unknown ones share a last column."""
    tables, first, unknown = [], 0, sum(map(len, model.ngrams))
    for n, grams in enumerate(model.ngrams):
        table = np.full(256 ** (n + 1), unknown, np.int16)
        table[grams] = np.arange(first, first + len(grams))
        first += len(grams)
        tables.append(table)
    return tables


def _predict(texts: pa.Array, model: LanguageModel | None, tables: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    known = texts.is_valid().to_numpy(zero_copy_only=False)
    if model is None or not known.any():
        return pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))
    presence = np.zeros((len(texts), model.landmarks.shape[1] + 1), np.float32)
    for row, text in zip(presence, texts):
        if text.is_valid:
            for piece in _codes(text.as_buffer().to_pybytes()):
                for table, codes in zip(tables, piece):
                    row[table[codes]] = 1
    values = _unit_rows(presence[:, :-1]) @ model.landmarks.T @ model.weights
    best = values.argmax(axis=1)
    scores = np.where(known, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0).astype(float)
    return pa.array([model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)], pa.string()), pa.array(scores)
