"""Sets of items that many rows hold together, of any size.

Sets grow by one item per level.  A set can only be frequent if its parts
are, so a level extends the frequent sets of the one before and drops
candidates whose other part was not frequent, before anything is counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.plans.workspace import written


def frequent_sets(lists: DataFrame, min_rows: int) -> DataFrame:
    """Every set of one or more items that at least min_rows rows hold, with their number and mean value.

    lists has items (a sorted array without repeats), rows (how many rows have
    exactly these items), and total and valued (sum and number of their values).
    The result has items, rows and mean_value.  Each level is written before the
    next one starts, so a lost executor repeats one level at most.
    """
    weights = ["rows", "total", "valued"]
    level = lists.select("items", *weights, F.posexplode("items").alias("at", "item")).select(
        "items", *weights, "at", F.array("item").alias("set")
    )
    levels = []
    while True:
        counted = level.groupBy("set").agg(*[F.sum(w).alias(w) for w in weights]).where(F.col("rows") >= min_rows)
        frequent = written(counted, "frequent-sets")
        levels.append(frequent)
        if frequent.isEmpty():
            break
        sets = frequent.select("set")
        later = F.posexplode(F.slice("items", F.col("at") + 2, F.size("items")))
        grown = (
            level.join(sets, "set", "left_semi")
            .select("items", *weights, "at", "set", later.alias("step", "item"))
            .select("items", *weights, (F.col("at") + F.col("step") + 1).alias("at"), F.concat("set", F.array("item")).alias("set"))
        )
        other_part = sets.select(F.col("set").alias("part"))
        kept = grown.join(other_part, F.slice("set", 2, F.size("set")) == F.col("part"), "left_semi")
        level = written(kept, "candidate-sets")
    found = reduce(DataFrame.unionByName, levels)
    return found.select(
        F.col("set").alias("items"), F.col("rows").cast("bigint").alias("rows"), F.try_divide("total", "valued").alias("mean_value")
    )


def with_lift(sets: DataFrame, all_rows: int) -> DataFrame:
    """Sets of two or more items with share, and lift: how often they occur against what chance would give."""
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("rows") / all_rows).alias("alone"))
    joint = sets.where(F.size("items") > 1)
    chance = joint.select("items", F.explode("items").alias("item")).join(single, "item").groupBy("items").agg(F.product("alone").alias("chance"))
    share = F.col("rows") / all_rows
    return joint.join(chance, "items").select("items", "rows", "mean_value", share.alias("share"), (share / F.col("chance")).alias("lift"))
