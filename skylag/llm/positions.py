"""Gapless positions of rows within groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.session import write_and_reread


def with_positions(df: DataFrame, group: str, order: Sequence[str], position: str = "position") -> DataFrame:
    """``df`` with each row's place (long, from 0) within its ``group`` by ``order``.

    All rows are range-partitioned on (group, order), so a group holding most
    of the rows spreads over many tasks.  A row's place is the number of its
    group's rows in earlier tasks plus its place in its own task; only those
    per-task counts meet in a window.  The sorted rows are written once to the
    shared checkpoint folder, which fixes their tasks.  NULL is a group of its
    own; rows equal in every order column take any order among themselves.
    """
    columns = [c for c in df.columns if c != position]
    names = [f"_by{i}" for i in range(len(order))]
    rows = df.select(
        F.struct(*columns).alias("_columns"), F.col(group).alias("_group"), *(F.col(c).alias(n) for c, n in zip(order, names))
    )
    keys = [F.col(c).asc_nulls_last() for c in ("_group", *names)]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*names)
    # monotonically_increasing_id holds the task number above bit 33 and the row's place below.
    rows, _ = write_and_reread(rows.withColumn("_row", F.monotonically_increasing_id()), "positions")
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    parts = rows.groupBy("_group", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_group").alias("_part_group"),
        F.col("_task").alias("_part_task"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = (F.col("_task") == F.col("_part_task")) & F.col("_group").eqNullSafe(F.col("_part_group"))
    return rows.join(parts, same).select("_columns.*", (F.col("_row") + F.col("_shift")).alias(position))


def with_running_sums(df: DataFrame, group: str, position: str, columns: Sequence[str], chunk: int = 4096) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its sum over the row and all earlier rows of its ``group``.

    ``position`` numbers the rows of a group from 0 without gaps.  A group of
    any size is cut into chunks of ``chunk`` rows that are summed apart; only
    the chunks' totals meet, and groups of one chunk have none to add.
    """
    rows = df.withColumn("_chunk", F.floor(F.col(position) / chunk))
    earlier = Window.partitionBy("_in").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col(group).alias("_in"), F.col("_chunk").alias("_part")).agg(
        *(F.sum(c).alias(f"_before_{c}") for c in columns)
    )
    totals = totals.withColumns({f"_before_{c}": F.sum(f"_before_{c}").over(earlier) for c in columns}).filter("_part > 0")
    so_far = Window.partitionBy(group, "_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: F.sum(c).over(so_far) for c in columns})
    rows = rows.join(totals, (F.col(group) == F.col("_in")) & (F.col("_chunk") == F.col("_part")), "left")
    return rows.withColumns({c: F.col(c) + F.coalesce(f"_before_{c}", F.lit(0)) for c in columns}).select(*df.columns)
