"""Compute exact co-occurrence counts for frequent item pairs in baskets of any size.

Enumerating a basket's pairs is quadratic, so it is only done for blocks of bounded size. A small
basket is a single block. Large baskets are first pruned by prefix filtering (Chaudhuri, Ganti
and Kaushik, ICDE 2006): each item's ``min_baskets - 1`` largest baskets are deferred, meaning
excluded from candidate generation. Two items that share ``min_baskets`` baskets still co-occur
in at least one non-deferred basket, and deferred baskets are looked up only for those candidate
pairs. A single very large basket therefore generates no pairs but still contributes to the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from stockweave.functions.numeric import clamp_non_negative, zero_if_null
from stockweave.operators.joins import broadcast_if_small, lookup, prefilter
from stockweave.operators.rows import union_all
from stockweave.sources.scratch import reliable_checkpoint

BLOCK_SIZE = 64
PAIRS_PER_TASK = 2_000_000

_PAIR_COLUMNS = ["item_a", "item_b"]
_MEMBER_COLUMNS = ["basket", "item"]


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` has the columns ``basket`` and ``item``; duplicates and nulls are ignored. The result
    includes the number of baskets containing both items (``n_both``) and each item (``n_a``, ``n_b``), and
    the ``lift``: the ratio of observed co-occurrences to those expected if the items were independent.
    """
    basket_items = basket_items.select(*_MEMBER_COLUMNS).dropna()
    # One row per large basket, plus one row with a null basket that aggregates all small baskets.
    basket_stats = reliable_checkpoint(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .groupBy(when(col("size") > block_size, col("basket")).alias("basket"))
        .agg(
            F.max("size").alias("size"),
            count("*").alias("n_baskets"),
            F.sum(col("size") * (col("size") + 1) / 2).alias("n_pairs"),
        )
    )
    large_baskets = broadcast_if_small(basket_stats.dropna().select("basket", "size"))

    # Size the partitions by the expected number of pairs so that each task can aggregate in memory.
    n_pairs = (
        basket_stats.filter(col("basket").isNull()).agg(F.sum("n_pairs")).first()[0]
        or 0
    )
    n_partitions = max(
        basket_items.sparkSession.sparkContext.defaultParallelism,
        int(n_pairs / PAIRS_PER_TASK),
    )
    small_basket_items = lookup(
        basket_items, large_baskets, ["basket"], "left_anti"
    ).repartition(n_partitions, "basket")
    small_baskets = small_basket_items.groupBy("basket").agg(
        collect_set("item").alias("items")
    )
    large_basket_items = _flag_deferred_baskets(
        reliable_checkpoint(
            lookup(basket_items, large_baskets, ["basket"], "inner").distinct()
        ),
        min_baskets - 1,
    )

    cooccurrences = union_all(
        [
            _explode_pairs(small_baskets),
            _generate_blocked_pairs(
                large_basket_items.filter("not sits_out"), block_size
            ),
        ]
    )
    pairs = _add_deferred_counts(
        cooccurrences.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("n_met")),
        large_basket_items,
        min_baskets,
    )

    items = union_all(
        [
            small_baskets.select(explode("items").alias("item")),
            large_basket_items.select("item"),
        ]
    )
    n_baskets = basket_stats.agg(F.sum("n_baskets")).scalar()
    pair_counts = _describe_both(pairs, items.groupBy("item").count(), "n")
    lift = (
        col("n_both").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pair_counts.select(
        *_PAIR_COLUMNS, "n_both", "n_a", "n_b", lift.alias("lift")
    )


def _describe_both(pairs: DataFrame, per_item: DataFrame, name: str) -> DataFrame:
    """Join the value column of ``per_item`` to both items of each pair, as ``{name}_a`` and ``{name}_b``."""
    for side in "ab":
        pairs = lookup(
            pairs, per_item.toDF(f"item_{side}", f"{name}_{side}"), [f"item_{side}"]
        )
    return pairs


def _flag_deferred_baskets(basket_items: DataFrame, n_baskets: int) -> DataFrame:
    """Flag each item's ``n_baskets`` largest baskets as deferred; the top-N filter limits the rows ranked together."""
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    largest_baskets = basket_items.select(
        *_MEMBER_COLUMNS, size_rank.alias("place")
    ).filter(col("place") <= n_baskets)
    is_deferred = col("place").isNotNull().alias("sits_out")
    return reliable_checkpoint(
        basket_items.join(largest_baskets, _MEMBER_COLUMNS, "left").select(
            *_MEMBER_COLUMNS, is_deferred
        )
    )


def _explode_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", explode("items").alias("item_a"))
    return exploded.select("item_a", explode("items").alias("item_b")).filter(
        col("item_a") < col("item_b")
    )


def _generate_blocked_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs for large baskets, hashing items into blocks to distribute the work across tasks."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    blocks = (
        lookup(basket_items, block_counts, ["basket"])
        .groupBy("basket", pmod(xxhash64("item"), "n_blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    replicated_blocks = blocks.filter(col("block") > 0).select(
        "basket",
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
        col("items").alias("visitors"),
    )
    cross_block_pairs = (
        blocks.join(replicated_blocks, ["basket", "block"])
        .select("visitors", explode("items").alias("host"))
        .select("host", explode("visitors").alias("visitor"))
        .select(
            least("host", "visitor").alias("item_a"),
            greatest("host", "visitor").alias("item_b"),
        )
    )
    return union_all([_explode_pairs(blocks), cross_block_pairs])


def _prune_candidate_pairs(
    candidates: DataFrame, deferred_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Prune, without a shuffle, most pairs whose support deficit exceeds either item's deferred basket count."""
    allowed_deficits = deferred_baskets.select(
        "item", explode(sequence(lit(1), array_size("baskets"))).alias("n_lacking")
    )
    # Pairs that already meet the threshold all match this sentinel row with a null item.
    allowed_deficits = reliable_checkpoint(
        union_all(
            [
                allowed_deficits,
                candidates.sparkSession.range(1).select(lit(0).alias("n_lacking")),
            ]
        )
    )
    pairs = candidates.withColumn(
        "n_lacking", clamp_non_negative(min_baskets - col("n_met"))
    )
    for item_column in _PAIR_COLUMNS:
        pairs = prefilter(
            pairs.withColumn("item", when(col("n_lacking") > 0, col(item_column))),
            allowed_deficits,
        )
    return pairs.select(candidates.columns)


def _add_deferred_counts(
    candidates: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add co-occurrences from either item's deferred baskets and keep the pairs that reach ``min_baskets``."""
    deferred_baskets = (
        large_basket_items.filter("sits_out")
        .groupBy("item")
        .agg(collect_list("basket").alias("baskets"))
    )
    deferred_a = col("out_a")
    deferred_b = col("out_b")
    max_extra_support = least(
        zero_if_null(array_size(deferred_a)), zero_if_null(array_size(deferred_b))
    )
    other_item = when(
        array_contains(deferred_a, col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    probes = (
        _describe_both(
            _prune_candidate_pairs(candidates, deferred_baskets, min_baskets),
            deferred_baskets,
            "out",
        )
        .filter(col("n_met") + max_extra_support >= min_baskets)
        .withColumn("basket", explode_outer(array_union(deferred_a, deferred_b)))
        .select(*_PAIR_COLUMNS, "n_met", "basket", other_item.alias("item"))
    )
    return (
        lookup(probes, large_basket_items, _MEMBER_COLUMNS)
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("n_met") + count("sits_out")).alias("n_both"))
        .filter(col("n_both") >= min_baskets)
    )
