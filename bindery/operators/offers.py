"""Skew-aware top-k ranking of candidates by total weight per key."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, desc, inline, lit, struct

from bindery.operators.joins import HotKeys, lookup_join
from bindery.operators.ranking import top_per_group

# A task holds one total per (key, candidate), and two copies while sorting: about 200 bytes per candidate entry.
CANDIDATES_PER_TASK = 500_000
# A task buffers its output candidate lists until they are shuffled, at 32 bytes per candidate entry.
LISTS_PER_TASK = 200_000


def make_candidate(candidate_col: str, weight: Column | str) -> Column:
    """Build a candidate entry for the ``offers`` array. Weights are integers, so their sums are order-independent."""
    weight_expr = col(weight) if isinstance(weight, str) else weight
    return struct(
        col(candidate_col).alias("candidate"),
        weight_expr.cast("bigint").alias("weight"),
    )


def make_exclusion(candidate_col: str) -> Column:
    """Build a null-weight ``offers`` entry that excludes the candidate from its key's results."""
    return make_candidate(candidate_col, lit(None))


def attach_candidates(
    df: DataFrame,
    candidate_lists: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join the short ``offers`` arrays in ``candidate_lists`` to a narrow ``df``, bounding the arrays per task."""
    return lookup_join(
        df,
        candidate_lists,
        join_key,
        spread_by,
        how,
        partitions=_estimate_num_partitions(df, df.count(), LISTS_PER_TASK),
    )


def select_top_candidates(df: DataFrame, hot_keys: HotKeys, limit: int) -> DataFrame:
    """Return the top candidates per key with their rank (``place``), total ``weight`` and entry count (``offers``).

    ``df`` must have the key columns and a short ``offers`` array. The arrays are exploded only after the
    shuffle, so the shuffled row count equals the input row count. Ties are broken by lowest candidate ID.

    Shuffle size is a poor predictor of the downstream work, so an initial pass over ``df`` counts the
    candidate entries to choose the partition count.
    """

    def rank_candidates(subset_df: DataFrame) -> DataFrame:
        totals = (
            subset_df.select(*hot_keys.keys, inline("offers"))
            .groupBy(*hot_keys.keys, "candidate")
            .agg(
                F.sum("weight").alias("weight"),
                count("weight").alias("offers"),
                count("*").alias("entries"),
            )
        )
        eligible = totals.filter("offers = entries").drop("entries")
        return top_per_group(
            eligible, hot_keys.keys, [desc("weight"), "candidate"], limit
        )

    num_entries = df.agg(F.sum(array_size("offers"))).first()[0] or 0
    return hot_keys.summarize(
        df,
        rank_candidates,
        _estimate_num_partitions(df, num_entries, CANDIDATES_PER_TASK),
    )


def _estimate_num_partitions(df: DataFrame, num_items: int, items_per_task: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_items / items_per_task),
    )
