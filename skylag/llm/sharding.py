"""Sharding by a weighted hash tree of regions, racks and shards.

A document descends the tree by one weighted hash draw per level.  Its draws
depend only on its key and on the names and weights of the nodes, so a change
of weight moves documents only into or out of the subtree that changed, and a
new region takes documents from the others without moving any among them.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.positions import with_positions

# Region name -> rack name -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """``shards`` shards of equal weight, dealt to racks of ``per_rack`` and regions of ``racks`` racks."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and a region of its own for one more shard."""
    name = f"region-of-{shard}"
    return {**tree, name: {f"rack-of-{shard}": {shard: weight}}}


def _winner(key: Column, weights: Mapping[str, float]) -> Column:
    """The name drawn for ``key``, each with a chance in proportion to its weight.

    Every name draws an exponential waiting time at the rate of its weight; the
    shortest wins.
    """
    draws = []
    for name, weight in weights.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(name).alias("name")))
    return draws[0]["name"] if len(draws) == 1 else F.array_min(F.array(*draws))["name"]


def _by_parent(parent: Column, choices: Mapping[str, Column]) -> Column:
    return functools.reduce(lambda out, c: out.when(parent == c[0], c[1]), choices.items(), F).otherwise(F.lit(None))


def assign_shards(df: DataFrame, key: str, tree: Tree, shard: str = "shard") -> DataFrame:
    """``df`` with the shard (int) that each row's ``key`` descends to.

    Rows with the same key share a shard; a NULL key is one more key.  A weight
    of 0 drains a shard.  A column named like ``shard`` is replaced.
    """
    # Racks of different regions may share a name; nodes of weight 0 draw nothing.
    live = {
        region: {rack: {s: w for s, w in shards.items() if w > 0} for rack, shards in racks.items()} for region, racks in tree.items()
    }
    live = {region: {rack: shards for rack, shards in racks.items() if shards} for region, racks in live.items()}
    live = {region: racks for region, racks in live.items() if racks}
    if not live:
        raise ValueError("the tree has no shard with a weight above 0")
    total = {region: {rack: sum(shards.values()) for rack, shards in racks.items()} for region, racks in live.items()}
    key_column = F.col(key)
    region = _winner(key_column, {name: sum(racks.values()) for name, racks in total.items()})
    rack = _by_parent(F.col("_region"), {name: _winner(key_column, racks) for name, racks in total.items()})
    leaf = _by_parent(
        F.col("_region"),
        {
            name: _by_parent(
                F.col("_rack"),
                {r: _winner(key_column, {f"shard{s}": w for s, w in shards.items()}) for r, shards in racks.items()},
            )
            for name, racks in live.items()
        },
    )
    number = F.substring(leaf, len("shard") + 1, 9).cast("int")
    return (
        df.withColumn("_region", region).withColumn("_rack", rack).withColumn(shard, number).drop("_region", "_rack")
    )


def place_in_shards(df: DataFrame, key: str, tree: Tree) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: the row's place in its shard by ``key``, gapless from 0; repeated rows have places of their own."""
    return with_positions(assign_shards(df, key, tree), "shard", [key], "slot")


def write_shards(df: DataFrame, key: str, tree: Tree, path: str) -> None:
    """Write ``df`` under ``path`` with one folder for each shard; large shards get several files."""
    assign_shards(df, key, tree).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
