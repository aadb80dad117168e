"""Find all item pairs that co-occur in at least two groups, without a full self-join per group.

Groups are ranked by size. Two items that share at least two groups must share one that is neither
item's largest. Each item is therefore excluded from its largest group, if that group is large,
during candidate generation, and a lookup join adds the group's contribution back. A single huge
group, such as a guest account's basket, thus generates no pairs. Large groups that do overlap are
split into tiles and distributed across tasks.

Most pairs share only one group, so individual pairs are not shuffled. Instead, each item is
shuffled with an array of its partners per tile. The receiving task explodes and counts them, and
keeps the pairs that occur more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlight.functions.numbers import total
from cartlight.operators import partitions
from cartlight.operators.joins import salted_join
from cartlight.operators.ranking import with_positions
from cartlight.workspace import materialize

ITEMS_PER_TILE = 256

# Up to this many tiles, generating all of a group's pairs is cheaper than a lookup per candidate.
_SMALL_GROUP_TILES = 2

# Pairs are narrow and counted from one side only, so this many partners cost about one typical row.
_PARTNERS_PER_ROW = 8


def find_cooccurring_pairs(
    memberships: DataFrame,
    group: Sequence[str],
    item: str,
    weight: str | None = None,
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return one row per pair `item_a` < `item_b` that co-occurs in at least two groups.

    `shared` is the number of shared groups, and `dot` is the dot product of the two items' weights
    over them. `memberships` must have one row per group and item. It is scanned several times, so
    checkpoint it first.
    """
    group_sizes = (
        memberships.groupBy(*group)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    group_ranks = with_positions(group_sizes, ["size", *group], "group")
    ranked_members = salted_join(memberships, group_ranks, group).select(
        "group",
        "size",
        F.ceil(F.col("size") / tile_items).cast("int").alias("tiles"),
        F.col(item).alias("item"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    )
    large_group = F.when(F.col("tiles") > _SMALL_GROUP_TILES, F.col("group"))
    estimated_rows = F.count("*") + (F.sum("size") - F.max("size")) / _PARTNERS_PER_ROW
    item_stats = (
        ranked_members.groupBy("item")
        .agg(
            F.max(large_group).alias("largest"),
            F.max_by("weight", large_group).alias("weight_in_largest"),
            (estimated_rows > partitions.ROWS_PER_TASK).alias("hot"),
            F.count("*").alias("groups"),
        )
        .filter(F.col("groups") > 1)
        .drop("groups")
    )
    members = materialize(salted_join(ranked_members, item_stats, ["item"]))
    is_excluded = F.col("group").eqNullSafe(F.col("largest"))
    partner_count, hot_count, excluded_count = members.agg(
        total(F.when(~is_excluded & ~F.col("hot"), F.col("size"))),
        F.count_if("hot"),
        F.count_if(is_excluded),
    ).first()

    item_cols = ["item", "largest", "weight_in_largest"] if excluded_count else ["item"]
    partner_lists = _build_partner_lists(members.filter(~is_excluded), item_cols)
    non_hot_lists = partner_lists.filter(~F.col("hot"))
    lists_by_item = partitions.repartition_by_row_count(
        non_hot_lists, ["item_a"], partner_count // _PARTNERS_PER_ROW
    )
    candidates = _aggregate_pairs(lists_by_item, item_cols)
    if hot_count:
        # Hot items have too many partners for one task, so rely on map-side aggregation instead.
        candidates = candidates.union(
            _aggregate_pairs(partner_lists.filter("hot"), item_cols)
        )
    if excluded_count:
        candidates = _add_largest_group_overlap(candidates, members)
    return candidates.filter(F.col("shared") > 1)


def _build_partner_lists(members: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """Pair each member (`_a` columns) with the greater items (`_b` arrays) in each group tile."""
    fields = [*item_cols, "weight"]
    tiles = members.groupBy(
        "group", F.pmod(F.hash("item"), F.col("tiles")).alias("tile")
    ).agg(F.collect_list(F.struct(*fields)).alias("listed"))
    greater_items = F.filter("listed", lambda other: other["item"] > F.col("item"))
    return (
        members.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .join(tiles, ["group", "tile"])
        .withColumn("partners", greater_items)
        .select(
            "hot",
            *(F.col(name).alias(f"{name}_a") for name in fields),
            *(F.col("partners")[name].alias(f"{name}_b") for name in fields),
        )
    )


def _aggregate_pairs(partner_lists: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    a_cols, b_cols = (
        [f"{name}_{side}" for name in (*item_cols, "weight")] for side in "ab"
    )
    return (
        partner_lists.select(*a_cols, F.inline(F.arrays_zip(*b_cols)))
        .groupBy(*(f"{name}_{side}" for name in item_cols for side in "ab"))
        .agg(
            F.count("*").alias("shared"),
            F.sum(F.col("weight_a") * F.col("weight_b")).alias("dot"),
        )
    )


def _add_largest_group_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the contribution of the excluded largest groups to each pair's `shared` and `dot`.

    Of a pair's two excluded groups, only the smaller can contain both items.
    """
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")

    def pick_by_smaller_group(col_if_a: str, col_if_b: str) -> Column:
        return F.when(a_is_smaller, F.col(col_if_a)).otherwise(F.col(col_if_b))

    weight_product = pick_by_smaller_group(
        "weight_in_largest_a", "weight_in_largest_b"
    ) * F.col("weight")
    both_excluded = F.col("largest_a").isNotNull() & F.col("largest_b").isNotNull()
    large_group_members = members.filter(F.col("tiles") > _SMALL_GROUP_TILES)
    return (
        candidates.filter(both_excluded | (F.col("shared") > 1))
        .withColumn("group", F.when(both_excluded, F.least("largest_a", "largest_b")))
        .withColumn("item", pick_by_smaller_group("item_b", "item_a"))
        .join(
            large_group_members.select("group", "item", "weight"),
            ["group", "item"],
            "left",
        )
        .select(
            "item_a",
            "item_b",
            (F.col("shared") + weight_product.isNotNull().cast("int")).alias("shared"),
            (F.col("dot") + F.coalesce(weight_product, F.lit(0))).alias("dot"),
        )
    )
