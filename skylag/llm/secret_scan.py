"""Finding and masking secrets in whole texts.

Three fixed patterns find assignments, access keys and long hexadecimal strings.
Beyond them, strings whose characters are spread as evenly as in random keys are
found by the Shannon entropy of a sliding window.  Everything runs as column
expressions inside one scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = (
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
    r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ASSIGNED_CHARS = 8
# Kind and pattern.  An assignment counts if its value has 8 characters or more.
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
BASE_KINDS = ("assign", "access", "hex")

WINDOW = 20
# Characters of a long string tested at once.
_CHUNK = 256
# Kind, its character class as a candidate pattern, the letters a candidate must
# hold besides a digit, and the least bits per character of some window.  A window of 20 different characters has 4.32 bits,
# one of random hexadecimal digits about 3.3.  These hold for candidates of any form.
ENTROPY_KINDS = (
    ("entropy_hex", r"[0-9A-Fa-f]{20,}", "[A-Fa-f]", 3.0),
    ("entropy_text", r"[A-Za-z0-9+/_=-]{20,}", "[G-Zg-z]", 3.9),
)
# Parts of an entropy_text candidate in one alphabet, and the least bits of a window.
# About one in a hundred random windows over the alphabet has less: base32 and
# capitals with digits, small letters with digits, both cases with digits, base64.
# A part with a whole word in it has to reach the bits of its kind.
ALPHABETS = (
    (r"[A-Z0-9]{20,}", 3.3),
    (r"[a-z0-9]{20,}", 3.4),
    (r"[A-Za-z0-9]{20,}", 3.6),
    (r"[A-Za-z0-9+/_-]{20,}", 3.6),
)
# Strings that look random but are public by nature: UUIDs, checksums with their
# algorithm's name, runs of the alphabet or the digits, and examples.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|^(?:md5|sha1|sha256|sha384|sha512)-|abcdefghij|0123456789|example"
)
# File paths and addresses have slashes like these and a word among their names.
# Base64 has the slashes too, but hardly ever a whole word between two signs.
_PATH_SLASHES = r"^/|/[^/]*/[^/]*/"
_WORD = r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{3,}+[0-9]*+|[A-Z]{4,}+)(?![A-Za-z0-9])"
# A name of three characters or more that consists of words and numbers.
_NAME_PART = r"(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z])?[0-9]*+"
_PLAIN_NAME = rf"(?=[^/]{{3}}){_NAME_PART}(?:[+_=-]{_NAME_PART})*+(?![^/])"
# What stands between plain names, with the slashes inside it.
_BETWEEN_NAMES = rf"(?<![^/])(?!{_PLAIN_NAME})[^/]++(?:/++(?!{_PLAIN_NAME})[^/]++)*+"
MASK = "[SECRET]"

_FOUND = "array<struct<start:int,end:int,match:string,part:string>>"
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end, match and wanted group of every match of ``pattern``, leftmost first, in code points.

    A match starts after all pieces between earlier matches and those matches.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pairs = F.arrays_zip(F.split(text, pattern, -1), whole, part)
    pairs = pairs.cast("array<struct<gap:string,match:string,part:string>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        item = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match"), x["part"].alias("part"))
        # The last piece has no match after it.
        found = F.when(x["match"].isNotNull(), F.concat(done["found"], F.array(item))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    nothing = F.array().cast(_FOUND)
    located = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step)["found"]
    return F.when(text.rlike(pattern), located).otherwise(nothing)


def most_even_window(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters of a short ASCII string.

    The window slides by one character at a time: one count rises, one falls,
    and only their two terms of the sum of count * log2(count) change.  Both counts are taken among
    the characters that stay.  A string shorter than the window has no entropy (0).
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)))

    def step(state: Column, i: Column) -> Column:
        first = F.greatest(i - window + 1, F.lit(0))
        staying = F.substring(string, first + 1, i - first)
        count = lambda sign: F.length(staying) - F.length(F.replace(staying, sign, F.lit("")))
        # What one more of a sign adds to the sum.
        rise = lambda sign: F.get(terms, count(sign) + 1) - F.get(terms, count(sign))
        lost = F.when(i >= window, rise(F.substring(string, i - window + 1, F.lit(1)))).otherwise(F.lit(0.0))
        total = state["total"] + (rise(F.substring(string, i + 1, F.lit(1))) - lost)
        least = F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("total"), least.alias("least"))

    most = window * math.log2(window)
    start = F.struct(F.lit(0.0).alias("total"), F.lit(most).alias("least"))
    last = F.aggregate(F.sequence(F.lit(0), F.length(string) - 1), start, step)
    return F.lit(math.log2(window)) - last["least"] / window


def has_even_window(string: Column, bits: float, window: int = WINDOW) -> Column:
    """Whether some ``window`` characters of an ASCII string of any length reach ``bits`` per character.

    The string is tested in chunks that overlap by a window less one character, up to
    the first that does; a random string is known by its first chunk.
    """
    stride = _CHUNK - window + 1
    starts = F.sequence(F.lit(0), F.greatest(F.length(string) - window, F.lit(0)), F.lit(stride))
    chunk = lambda at: F.array(F.substring(string, at + 1, F.lit(_CHUNK)))
    # The inner test gives the chunk a name, so it is cut out once and not for every character.
    return F.exists(starts, lambda at: F.exists(chunk(at), lambda c: most_even_window(c, window) >= bits))


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(
        found,
        lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end")),
    ).cast(_SPANS)


def _without_names(found: Column) -> Column:
    """Matches that are paths are replaced by what they hold between plain names; all others stay whole."""

    def pieces(x: Column) -> Column:
        inner = F.transform(
            _matches(x["match"], _BETWEEN_NAMES),
            lambda y: F.struct(
                (x["start"] + y["start"]).alias("start"), (x["start"] + y["end"]).alias("end"), y["match"].alias("match"), y["part"].alias("part")
            ),
        )
        path = x["match"].rlike(_PATH_SLASHES) & x["match"].rlike(_WORD)
        return F.when(path, inner.cast(_FOUND)).otherwise(F.array(x).cast(_FOUND))

    return F.flatten(F.transform(found, pieces))


def _looks_random(letters: str, bits: float, alphabets: Sequence[tuple[str, float]] = ()) -> Callable[[Column], Column]:
    def mixed(string: Column) -> Column:
        return string.rlike("[0-9]") & string.rlike(letters)

    def part_test(least: float) -> Callable[[Column], Column]:
        return lambda part: F.when(mixed(part) & ~part.rlike(_WORD), has_even_window(part, least)).otherwise(F.lit(False))

    def test(found: Column) -> Column:
        string = found["match"]
        random = has_even_window(string, bits)
        for pattern, least in alphabets:
            parts = F.regexp_extract_all(string, F.lit(pattern), F.lit(0))
            random = F.when(random, F.lit(True)).otherwise(F.exists(parts, part_test(least)))
        return F.when(mixed(string) & ~string.rlike(ALLOWED), random).otherwise(F.lit(False))

    return test


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of (start, rank, kind, end), by start and then by kind.

    Places are code points, the end exclusive.  A NULL text has none.  The base
    kinds are always reported; a string of one of the entropy classes needs a
    letter, a digit and a window that is random enough, and must not be on the
    list of allowed forms.  Of a path, only the parts between plain names count.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(_matches(text, _ASSIGN, 1), lambda x: F.length(x["part"]) >= _ASSIGNED_CHARS)
    kinds = [_spans(assigned, "assign", 0), _spans(_matches(text, _ACCESS), "access", 1), _spans(_matches(text, _HEX), "hex", 2)]
    for kind, pattern, letters, bits in ENTROPY_KINDS:
        alphabets = ALPHABETS if kind == "entropy_text" else ()
        found = _without_names(_matches(text, pattern))
        kinds.append(_spans(F.filter(found, _looks_random(letters, bits, alphabets)), kind, len(kinds)))
    return F.array_sort(F.concat(*kinds))


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``[SECRET]``."""

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        # A span that starts inside the last one only lengthens it.
        apart = (x["start"] >= done["at"]) & ((x["start"] > done["at"]) | (F.size(done["kept"]) == 0))
        kept = F.when(apart, F.concat(done["kept"], F.array(gap))).otherwise(done["kept"])
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), kept.alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    finish = lambda done: F.array_join(
        F.concat(done["kept"], F.array(F.substring(text, done["at"] + 1, F.length(text)))), MASK
    )
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def with_secret_spans(df: DataFrame, text: str, spans: str = "secret_spans") -> DataFrame:
    """``df`` with the secrets of column ``text`` in column ``spans``, which is replaced if it exists."""
    return df.withColumn(spans, secret_spans(F.col(text)))


def mask_secrets(df: DataFrame, text: str) -> DataFrame:
    """``df`` with all secrets of column ``text`` masked; no row is dropped."""
    scanned = df.select(F.struct("*").alias("_row"), secret_spans(F.col(text)).alias("_spans"))
    clean = masked(F.col("_row").getField(text), F.col("_spans"))
    return scanned.select(*(clean.alias(c) if c == text else F.col("_row").getField(c).alias(c) for c in df.columns))
