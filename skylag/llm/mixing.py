"""Mixing sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.positions import with_positions
from skylag.session import write_and_reread

MAX_COPIES = 3
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Number of words, split at space and ASCII control white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str, size: str, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: ``source_size`` and ``target``, its share of the size of all rows.

    Sources in code point order (NULL last) weigh 1, 2, 3, repeating.  No target
    exceeds ``max_copies`` times its source; what is cut off goes to the others
    by weight, until no target is above.  That end state is a common level: a
    source gets its weight times the level, or its cap if that is less.  With
    the sources ordered by cap per weight, those before some point are capped,
    and running sums over the sources (one row each) give the level.
    """
    totals = sizes.groupBy(F.col(source).alias("_source")).agg(F.sum(size).alias("source_size"))
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    totals = totals.withColumn("_weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    cap = F.col("source_size") * F.lit(max_copies)
    by_ratio = Window.orderBy(F.col("_ratio"), F.col("_source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    )
    # The level that would hold if exactly the sources before this one were
    # capped.  The right one is the first that this source's own cap allows;
    # from there on the levels only fall.
    totals = totals.withColumn("_ratio", cap / F.col("_weight")).withColumn("_level", level)
    fits = F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))
    totals = totals.withColumn("_common", F.max(fits).over(everything))
    target = F.least(cap.cast("double"), F.col("_weight") * F.col("_common"))
    return totals.select("_source", "source_size", F.coalesce(target, cap.cast("double")).alias("target"))


def plan_copies(
    df: DataFrame, key: str, source: str, size: str, max_copies: int = MAX_COPIES, seed: int = 7
) -> DataFrame:
    """``df`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    Within a source every document is expected target / source size times.
    The running sum of these expected copies, started at one random offset per
    source, emits a document once for each whole number it crosses.  Documents
    follow each other by size, so the words taken stay near the target as well
    as the number of documents.  The offset is the best of OFFSETS evenly spaced
    ones after a random start, which matters for sources of few documents.  It
    depends on ``seed`` and the source's rows alone: reruns agree.  Documents of
    a source without words are not taken.  Columns of the results' names are replaced.
    """
    df = df.drop("source_size", "target", "copies")
    placed = with_positions(df, source, [size, key], "_place")
    targets = source_targets(df, source, size, max_copies)
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_source")), 11) / F.lit(2.0**53)
    targets = targets.withColumn("_start", start)
    joined = placed.join(targets, F.col(source).eqNullSafe(F.col("_source")))
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def copies(offset: Column) -> Column:
        crossed = F.floor(offset + (F.col("_place") + 1) * expected) - F.floor(offset + F.col("_place") * expected)
        # Rounding of long running sums must not add a copy beyond the cap.
        return F.least(crossed, F.lit(max_copies)).cast("long")

    offsets = [F.col("_start") + F.lit(i / OFFSETS) for i in range(OFFSETS)]
    taken = joined.groupBy(F.col("_source").alias("_chosen_for"), "_start", "target").agg(
        *(F.sum(copies(offset) * F.col(size)).alias(f"_taken{i}") for i, offset in enumerate(offsets))
    )
    misses = [
        F.struct(F.abs(F.col(f"_taken{i}") - F.col("target")).alias("miss"), offset.alias("offset"))
        for i, offset in enumerate(offsets)
    ]
    chosen = taken.select("_chosen_for", F.array_min(F.array(*misses))["offset"].alias("_offset"))
    planned = joined.join(chosen, F.col("_source").eqNullSafe(F.col("_chosen_for")))
    return planned.withColumn("copies", copies(F.col("_offset"))).drop(
        "_place", "_source", "_start", "_chosen_for", "_offset"
    )


def mix_sources(df: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """The mixed corpus: every row of ``df`` as often as the mix takes it, columns unchanged.

    The mix is planned on sizes alone; whole rows are shuffled once, to meet their number of copies.
    """
    rows = df.select(F.struct(*df.columns).alias("row"), F.monotonically_increasing_id().alias("nth"))
    # Writing the rows fixes their numbers.
    rows, _ = write_and_reread(rows, "numbered-rows")
    field = F.col("row").getField
    sized = rows.select("nth", field(key).alias("key"), field(source).alias("from"), word_count(field(text)).alias("size"))
    planned = plan_copies(sized, "key", "from", "size").filter("copies > 0").select("nth", "copies")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return rows.join(planned, "nth").select("row", copies).select("row.*")
