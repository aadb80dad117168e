"""Jaccard similarity self-join over users' product sets.

Candidates are generated by prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008) on product pairs. With products ordered by ascending frequency, two
similar sets must share two products in their prefixes. An inverted index is keyed on these pairs,
so a single shared product never produces a candidate, however popular it is. Most index entries
have no possible match, so each posting list is built within one task, which prunes those entries
before they are stored or shuffled.

Each posting list is hashed into small pages, and every user first probes one page per list. That
resolves any large cluster of near-identical users. For the remaining users, long posting lists are
split by a third shared product, then a fourth and so on, as long as that saves work. Signatures
therefore grow with the data, rather than posting lists. The rest is probed in exponentially larger
batches of pages, until a user has enough matches or no candidates remain.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlight.features.interactions import PAIR_KEYS
from cartlight.operators.joins import ROWS_PER_LANE, salted_join
from cartlight.operators.merge import union_batches
from cartlight.operators.partitions import repartition_by_row_count
from cartlight.operators.ranking import RANK_COLUMN, top_k_per_group
from cartlight.workspace import Scratch, materialize

USERS_PER_PAGE = 32
PAGE_GROWTH_FACTOR = 16

# Split a posting list only if it costs more than this many comparisons per entry the split creates.
COMPARISONS_PER_ENTRY = 8

# Each set is hashed into a 256-bit fingerprint. The Hamming distance between two fingerprints is a
# lower bound on the size of the sets' symmetric difference.
_FINGERPRINT_COLUMNS = [f"bits_{word}" for word in range(4)]
_USER_COLUMNS = ["user_id", "size", "needed", *_FINGERPRINT_COLUMNS]

_BANDS_PER_CLASS, _CLASSES_PER_DOUBLING = 256, 8

# Estimated number of index entries per user-product row. Used only to size partitions.
_ENTRIES_PER_PRODUCT = 6

# Tolerance so that floating-point error never filters out a pair exactly at the threshold.
_EPSILON = 1e-9


def find_similar_users(
    events: DataFrame,
    min_jaccard: float = 0.4,
    min_products: int = 5,
    k: int = 5,
    page_users: int = USERS_PER_PAGE,
    comparisons_per_entry: float = COMPARISONS_PER_ENTRY,
) -> DataFrame:
    """Return `k` similar users per user, or all if there are fewer, with their exact overlap.

    Two users are similar if both interacted with at least `min_products` products and the Jaccard
    similarity of their product sets is at least `min_jaccard`. If more than `k` users qualify, an
    arbitrary `k` of them are returned.
    """
    user_products = materialize(events.select(*PAIR_KEYS).distinct())

    def find_top_matches(
        entries: DataFrame, pages: range, *previous_matches: DataFrame
    ) -> DataFrame:
        matches = _verify_candidate_pairs(
            _generate_candidate_pairs(entries, pages, min_jaccard),
            user_products,
            min_jaccard,
        )
        matches = union_batches(
            [matches, *(df.drop(RANK_COLUMN) for df in previous_matches)]
        ).distinct()
        return materialize(
            top_k_per_group(matches, ["user_id"], k, "jaccard", "similar_user_id")
        )

    def flag_unresolved_users(entries: DataFrame, top_matches: DataFrame) -> DataFrame:
        resolved_users = top_matches.filter(F.col(RANK_COLUMN) == k).select(
            "user_id", F.lit(False).alias("seeking")
        )
        flagged_entries = salted_join(
            entries.drop("seeking"), resolved_users, ["user_id"], "left"
        )
        return flagged_entries.fillna({"seeking": True})

    with Scratch() as scratch:
        products = scratch.table(
            order_products_by_frequency(user_products, min_jaccard, min_products)
        )
        entries = build_index_entries(products, min_jaccard)
        entries = scratch.table(
            _prune_unmatched_entries(entries, min_jaccard, page_users)
        )
        entries = scratch.table(_with_posting_pages(entries, page_users))
        top_matches = find_top_matches(entries, range(1))

        page_count = F.greatest("lead_pages", "tail_pages")
        multi_page_entries = entries.filter(page_count > 1).drop(
            "lead_pages", "tail_pages"
        )
        if multi_page_entries.isEmpty():
            return top_matches.drop(RANK_COLUMN)
        multi_page_entries = scratch.table(
            flag_unresolved_users(multi_page_entries, top_matches)
        )
        entries = split_long_posting_lists(
            multi_page_entries, products, min_jaccard, comparisons_per_entry, scratch
        )
        entries = scratch.table(_with_posting_pages(entries, page_users))
        max_pages, pages = entries.agg(F.max(page_count)).first()[0] or 0, range(
            PAGE_GROWTH_FACTOR
        )
        while pages.start < max_pages:
            top_matches = find_top_matches(
                flag_unresolved_users(entries, top_matches), pages, top_matches
            )
            pages = range(pages.stop, pages.stop * PAGE_GROWTH_FACTOR)
        return top_matches.drop(RANK_COLUMN)


def order_products_by_frequency(
    user_products: DataFrame, min_jaccard: float, min_products: int
) -> DataFrame:
    """Return each user's products with the set `size` and the minimum overlap `needed` to match.

    Products are ordered by band: a frequency class, hashed into 256 buckets. `rest` is the suffix
    length, i.e. the number of the user's products in this band or later. The window runs over bands
    rather than products, so it stays small even for a user who has interacted with every product.
    """
    band = _first_band(F.count("*")) + F.pmod(
        F.hash("product_id"), F.lit(_BANDS_PER_CLASS)
    )
    product_bands = user_products.groupBy("product_id").agg(band.alias("band"))
    banded_products = salted_join(user_products, product_bands, ["product_id"])

    bit_index = F.pmod(
        F.xxhash64("product_id"), F.lit(64 * len(_FINGERPRINT_COLUMNS))
    ).cast("int")
    mask = _power_of_two(bit_index % 64)
    user_window = Window.partitionBy("user_id")
    suffix_window = user_window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    size = F.col("size")
    min_match_size = F.greatest(size * min_jaccard, F.lit(min_products))
    min_overlap = F.ceil(
        (size + min_match_size) * min_jaccard / (1 + min_jaccard) * (1 - _EPSILON)
    )
    user_bands = (
        banded_products.groupBy("user_id", "band")
        .agg(
            F.count("*").alias("products"),
            *(
                F.bit_xor(
                    F.when(F.floor(bit_index / 64) == word, mask).otherwise(0)
                ).alias(name)
                for word, name in enumerate(_FINGERPRINT_COLUMNS)
            ),
        )
        .select(
            "user_id",
            "band",
            F.sum("products").over(suffix_window).alias("rest"),
            F.sum("products").over(user_window).alias("size"),
            *(
                F.bit_xor(name).over(user_window).alias(name)
                for name in _FINGERPRINT_COLUMNS
            ),
        )
        .filter(size >= min_products)
        .withColumn("needed", min_overlap)
    )
    return banded_products.join(user_bands, ["user_id", "band"])


def build_index_entries(products: DataFrame, min_jaccard: float) -> DataFrame:
    """Build the inverted index entries, keyed by `signature`, a hash of a product pair.

    A large set would produce too many pairs, so its products are hashed into `groups` buckets and
    paired only within a bucket. By the pigeonhole principle, any `groups + 1` shared products
    contain such a pair. Two sets are matched at the bucket count of the smaller set, so each user
    is indexed under up to three bucket counts.

    `rest` is an upper bound on an overlap that starts with this pair. `lead` marks pairs early
    enough to be the first one shared with a set of equal or larger size. Such an overlap contains
    at most `taken` products up to the signature's `last` product.

    Entries are partitioned by `home`, a hash of the first product, so each posting list is in a
    single partition (`whole` is true) unless that product has too many users.
    """
    size, num_groups = F.col("size"), F.col("groups")
    min_group_bits, max_group_bits = (
        _group_bits(n, min_jaccard) for n in (size * min_jaccard - _EPSILON, size)
    )
    grouped_products = (
        products.filter(
            F.col("rest") + _power_of_two(max_group_bits) >= F.col("needed")
        )
        .withColumn(
            "groups",
            F.explode(
                F.transform(F.sequence(min_group_bits, max_group_bits), _power_of_two)
            ),
        )
        .groupBy(
            *_USER_COLUMNS,
            num_groups,
            F.pmod(F.xxhash64("product_id", "groups"), num_groups),
        )
        .agg(F.sort_array(F.collect_list(F.struct(_place(), "rest"))).alias("products"))
    )
    # Pair a product with itself when the set is so small that one shared product can be enough.
    slice_start = F.col("at") + F.when(F.col("needed") > 1, 2).otherwise(1)
    is_colocated = F.col("first.place.band") < _first_band(F.lit(ROWS_PER_LANE))
    first_products = (
        grouped_products.select("*", F.posexplode("products").alias("at", "first"))
        .filter(slice_start <= F.size("products"))
        .withColumn("seconds", F.slice("products", slice_start, F.size("products")))
        .select(
            *_USER_COLUMNS,
            "groups",
            "first",
            F.hash(
                "first.place.product_id", F.when(~is_colocated, F.col("user_id"))
            ).alias("home"),
            # Primitive arrays are much smaller to shuffle than an array of structs.
            F.col("seconds.place.band").alias("band"),
            F.col("seconds.place.product_id").alias("product_id"),
            F.col("seconds.rest").alias("onwards"),
        )
    )
    is_self_pair = F.col("first.place") == F.col("place")
    max_overlap = F.least(
        F.col("first.rest") + num_groups - 1, F.col("onwards") + num_groups
    )
    entries = (
        repartition_by_row_count(
            first_products, ["home"], products.count() * _ENTRIES_PER_PRODUCT
        )
        .select(
            *_USER_COLUMNS,
            "groups",
            "first",
            "home",
            F.inline(F.arrays_zip("band", "product_id", "onwards")),
        )
        .withColumn("place", _place())
        .select(
            *_USER_COLUMNS,
            F.xxhash64("groups", "first.place", "place").alias("signature"),
            F.when(is_self_pair, 1).otherwise(max_overlap).alias("rest"),
            F.when(~is_self_pair, F.col("place")).alias("last"),
            (num_groups + 1).alias("taken"),
            (num_groups == _power_of_two(max_group_bits)).alias("lead"),
            F.lit(True).alias("seeking"),
            "home",
            is_colocated.alias("whole"),
        )
    )
    return _apply_positional_filter(entries, min_jaccard)


def split_long_posting_lists(
    entries: DataFrame,
    products: DataFrame,
    min_jaccard: float,
    comparisons_per_entry: float,
    scratch: Scratch,
) -> DataFrame:
    """Iteratively split long posting lists by the next shared product, losing no similar pair.

    A split is kept only if it at least halves the list's comparisons. The number of iterations is
    therefore logarithmic, and a cluster of users that no product separates is never replicated.
    """
    finished_batches = []
    comparisons = F.col("comparisons")
    num_extensions = F.when(
        F.col("last").isNotNull(), F.col("rest") - F.col("needed") + 1
    )
    while True:
        long_lists = scratch.table(
            entries.groupBy("signature")
            .agg(count_list_comparisons(), F.sum(num_extensions).alias("new_entries"))
            .filter(comparisons > comparisons_per_entry * F.col("new_entries"))
        )
        if long_lists.isEmpty():
            return (
                scratch.table(union_batches([*finished_batches, entries]))
                if finished_batches
                else entries
            )
        long_list_entries = salted_join(
            entries, long_lists.select("signature"), ["signature"], "left_semi"
        )
        extended_entries = scratch.table(
            _extend_signatures(long_list_entries, products, min_jaccard)
        )
        remaining_comparisons = (
            extended_entries.groupBy("parent", "signature")
            .agg(count_list_comparisons())
            .groupBy(F.col("parent").alias("signature"))
            .agg(F.sum(comparisons).alias("remaining"))
        )
        split_signatures = scratch.table(
            long_lists.join(remaining_comparisons, "signature", "left")
            .filter(2 * F.coalesce("remaining", F.lit(0)) <= comparisons)
            .select("signature")
        )
        finished_batches.append(
            salted_join(entries, split_signatures, ["signature"], "left_anti")
        )
        split_entries = salted_join(
            extended_entries, split_signatures.toDF("parent"), ["parent"], "left_semi"
        )
        entries = scratch.table(split_entries.drop("parent"))


def count_list_comparisons() -> Column:
    """Count a posting list's `comparisons`, assuming every `seeking` entry probes every page."""
    is_lead = F.col("lead")
    is_unresolved = F.col("seeking")
    lead_comparisons = F.count_if(is_unresolved & is_lead) * (F.count("*") - 1)
    return (
        lead_comparisons + F.count_if(is_unresolved & ~is_lead) * F.count_if(is_lead)
    ).alias("comparisons")


def _prune_unmatched_entries(
    entries: DataFrame, min_jaccard: float, page_users: int
) -> DataFrame:
    """Drop entries with no candidate match from single-partition lists that fit in one page."""
    list_window = Window.partitionBy("home", "signature")
    list_size = F.col("listed")
    is_short = F.col("whole") & (list_size <= page_users)
    entry = F.struct("user_id", "lead", "size", "rest", *_FINGERPRINT_COLUMNS)

    def is_candidate(other: Column) -> Column:
        is_comparable = (other["user_id"] != F.col("user_id")) & (
            other["lead"] | F.col("lead")
        )
        return is_comparable & _passes_similarity_filters(other.getField, min_jaccard)

    return (
        entries.withColumn("listed", F.count("*").over(list_window))
        .filter(~is_short | (list_size > 1))
        .withColumn("others", F.collect_list(F.when(is_short, entry)).over(list_window))
        .filter(~is_short | F.exists("others", is_candidate))
        .drop("home", "whole", "listed", "others")
    )


def _passes_similarity_filters(
    other: Callable[[str], Column], min_jaccard: float
) -> Column:
    """Check whether set sizes, overlap bounds and fingerprints allow a match with another entry.

    `other` maps a field name to the other entry's column.
    """
    combined_size = F.col("size") + other("size")
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(other(name)))
        for name in _FINGERPRINT_COLUMNS
    )
    max_overlap = F.least("rest", other("rest"), (combined_size - hamming_distance) / 2)
    return max_overlap / combined_size + _EPSILON >= min_jaccard / (1 + min_jaccard)


def _extend_signatures(
    entries: DataFrame, products: DataFrame, min_jaccard: float
) -> DataFrame:
    """Expand each entry into one per possible next shared product, plus one for no more overlap."""
    entries = entries.withColumn("parent", F.col("signature"))
    prefix_overlap = F.col("taken")
    next_products = products.select("user_id", _place(), F.col("rest").alias("onwards"))
    extended_entries = (
        salted_join(next_products, entries, ["user_id"])
        .filter(F.col("place") > F.col("last"))
        .withColumns(
            {
                "signature": F.xxhash64("parent", "place"),
                "rest": F.least("rest", prefix_overlap + F.col("onwards")),
                "last": F.col("place"),
                "taken": prefix_overlap + 1,
            }
        )
    )
    terminal_entries = entries.withColumns(
        {"rest": F.least("rest", prefix_overlap), "last": F.lit(None)}
    )
    return _apply_positional_filter(
        extended_entries.select(entries.columns).union(terminal_entries), min_jaccard
    )


def _apply_positional_filter(entries: DataFrame, min_jaccard: float) -> DataFrame:
    """Drop entries whose overlap bound `rest` is too low for any match.

    Also clear `lead` where the bound is too low to match a set of equal or larger size.
    """
    can_lead = F.col("rest") / F.col("size") + _EPSILON >= _min_overlap_fraction(
        min_jaccard
    )
    viable_entries = entries.filter(F.col("rest") >= F.col("needed"))
    return viable_entries.withColumn("lead", F.col("lead") & can_lead)


def _first_band(users: Column) -> Column:
    """Return the lowest band in the frequency class of a product with the given user count."""
    return F.floor(_CLASSES_PER_DOUBLING * F.log2(users)) * _BANDS_PER_CLASS


def _place() -> Column:
    """Return a product's sort key in the global product ordering."""
    return F.struct("band", "product_id").alias("place")


def _min_overlap_fraction(min_jaccard: float) -> float:
    """Return the minimum fraction of a set shared with a similar set of equal or larger size."""
    return 2 * min_jaccard / (1 + min_jaccard)


def _group_bits(size: Column, min_jaccard: float) -> Column:
    """Return log2 of a set's bucket count, a power of two up to a quarter of its required overlap."""
    return F.floor(
        F.log2(F.greatest(size * _min_overlap_fraction(min_jaccard) / 4, F.lit(1)))
    ).cast("int")


def _power_of_two(bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bits)


def _with_posting_pages(entries: DataFrame, page_users: int) -> DataFrame:
    """Add each signature's lead and non-lead page counts, dropping those with no comparisons."""
    page_counts = (
        entries.groupBy("signature")
        .agg(
            F.ceil(F.count_if("lead") / page_users).alias("lead_pages"),
            F.ceil(F.count_if(~F.col("lead")) / page_users).alias("tail_pages"),
            count_list_comparisons(),
        )
        .filter(F.col("comparisons") > 0)
    )
    return salted_join(entries, page_counts.drop("comparisons"), ["signature"])


def _generate_candidate_pairs(
    entries: DataFrame, pages: range, min_jaccard: float
) -> DataFrame:
    """Return the user pairs that pass the filters on `pages`, offsets from each user's own page.

    The first product pair that two similar users share is a `lead` entry of the smaller set, so two
    non-lead entries are never compared.
    """

    def page_count(lead_col: str) -> Column:
        return F.when(F.col(lead_col), F.col("lead_pages")).otherwise(
            F.col("tail_pages")
        )

    user_hash = F.hash("user_id").cast("long")
    postings = entries.select(
        "signature",
        F.col("lead").alias("list"),
        F.pmod(user_hash, page_count("lead")).alias("page"),
        F.col("user_id").alias("similar_user_id"),
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("size", "rest", *_FINGERPRINT_COLUMNS)
        ),
    )
    page_offsets = F.sequence(
        F.lit(pages.start), F.least(F.lit(pages.stop), F.col("pages")) - 1
    )
    lists_to_probe = F.when(F.col("lead"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    probes = (
        entries.filter("seeking")
        .withColumn("list", F.explode(lists_to_probe))
        .withColumn("pages", page_count("list"))
        .filter(F.col("pages") > pages.start)
        .withColumn("turn", F.explode(page_offsets))
        .withColumn("page", F.pmod(user_hash + F.col("turn"), F.col("pages")))
    )

    combined_size = F.col("size") + F.col("other_size")
    return (
        probes.join(postings, ["signature", "list", "page"])
        .filter(F.col("user_id") != F.col("similar_user_id"))
        .filter(
            _passes_similarity_filters(lambda name: F.col(f"other_{name}"), min_jaccard)
        )
        .select("user_id", "similar_user_id", combined_size.alias("both"))
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, user_products: DataFrame, min_jaccard: float
) -> DataFrame:
    """Keep the candidates whose exact Jaccard similarity is at least `min_jaccard`.

    Overlaps are counted with joins, so no product set is collected into an array.
    """
    other_user_products = user_products.withColumnRenamed("user_id", "similar_user_id")
    overlap = F.col("shared_products")
    return (
        salted_join(user_products, candidates, ["user_id"])
        .join(other_user_products, ["similar_user_id", "product_id"])
        .groupBy("user_id", "similar_user_id", "both")
        .agg(F.count("*").alias("shared_products"))
        .withColumn("jaccard", overlap / (F.col("both") - overlap))
        .filter(F.col("jaccard") >= min_jaccard)
        .drop("both")
    )
