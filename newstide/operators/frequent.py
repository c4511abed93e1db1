"""Heavy hitters and frequent pairs in long-tailed data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.operators.grouping import count_by, repartition_for_parallelism, sum_by
from newstide.operators.joins import join_summary
from newstide.scratch import materialize

# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256

# Long lists are split into chunks of this many items and distributed across tasks.
ITEMS_PER_CHUNK = 32


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return ``column, estimate, total`` for values that occur in at least ``min_share`` of the rows.

    There are no false negatives, no value below half the threshold is returned, and the estimation error is under a
    quarter of ``min_share * total``. Only fixed-size sketches are shuffled, never the long tail of rare values.
    """
    # A sketch that tracks n values has an error of at most 2.625 / n of the total.
    max_items_tracked = math.ceil(16 / min_share)
    partial_sketches = df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked}) AS sketch"),
        F.count(column).alias("total"),
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no row.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_items_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (`{column}`, estimate)"
    return merged.selectExpr(top_items_expr, "total").filter(
        F.col("estimate") >= 0.75 * min_share * F.col("total")
    )


def find_frequent_pairs(df: DataFrame, items_col: str, min_support: int) -> DataFrame:
    """Find pairs of distinct items that co-occur in at least ``min_support`` records, with exact counts.

    Returns ``item_a < item_b``, the pair count ``shared_records``, and item counts ``records_a`` and ``records_b``.
    There is no self-join on records, so cost is linear in an item's record count even for very frequent items.
    Identical itemsets are deduplicated, and infrequent items are pruned before pairs are generated.
    """
    itemset_counts = count_by(
        df, [F.sort_array(F.array_distinct(items_col)).alias("items")], "records"
    )
    itemsets = materialize(
        itemset_counts.withColumn("list", F.monotonically_increasing_id()), "lists"
    )
    exploded = itemsets.select("list", "records", F.explode("items").alias("item"))
    frequent_items = (
        exploded.groupBy("item")
        .agg(F.sum("records").alias("total"))
        .filter(F.col("total") >= min_support)
    )
    indexed_items = materialize(
        frequent_items.withColumn("number", F.monotonically_increasing_id()), "items"
    )

    candidates = (
        join_summary(exploded, indexed_items, "item", "total")
        .groupBy("list", "records")
        .agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    )
    pair_counts = sum_by(
        _generate_pairs(candidates), ["one", "other"], "records"
    ).filter(F.col("records") >= min_support)

    pairs = pair_counts.withColumnRenamed("records", "shared_records")
    for side in ("one", "other"):
        pairs = pairs.join(
            indexed_items.selectExpr(
                f"number AS {side}", f"struct(item, total) AS {side}_item"
            ),
            side,
        )
    first = F.least("one_item", "other_item")
    second = F.greatest("one_item", "other_item")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "shared_records",
        first["total"].alias("records_a"),
        second["total"].alias("records_b"),
    )


def _generate_pairs(itemsets: DataFrame) -> DataFrame:
    """Pair each item ID in a sorted list with every later ID, distributing long lists across tasks."""
    chunks = itemsets.filter("size(numbers) > 1").selectExpr(
        "*", f"explode(sequence(1, size(numbers) - 1, {ITEMS_PER_CHUNK})) AS start"
    )
    suffixes = chunks.selectExpr(
        "list", "start", "records", "slice(numbers, start, size(numbers)) AS rest"
    )
    return (
        repartition_for_parallelism(suffixes, "list", "start")
        .selectExpr(
            "records",
            "rest",
            f"posexplode(slice(rest, 1, {ITEMS_PER_CHUNK})) AS (position, one)",
        )
        .selectExpr(
            "records", "one", "explode(slice(rest, position + 2, size(rest))) AS other"
        )
    )
