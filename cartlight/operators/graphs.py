"""Connected components and PageRank as iterative joins. Reliable checkpoints truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.functions.numbers import total
from cartlight.operators.joins import ROWS_PER_LANE, salted_join
from cartlight.workspace import Scratch, materialize

STEPS_PER_CHECKPOINT = 5
MAX_CHECKPOINTS = 400

# Relative floating-point error from summation order, for a node with millions of edges.
_SUMMATION_TOLERANCE = 1e-12


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node ID in its `component`.

    Nodes with no edge to another node are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations is
    logarithmic in the path length.
    """
    scratch = Scratch()
    links = scratch.table(_canonicalize_edges(edges))
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links = scratch.table(_canonicalize_edges(step(links)))
            scratch.release(keep_newest=1)
    node = F.explode(F.array("high", "low")).alias("node")
    return links.select(node, F.col("low").alias("component")).distinct()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    edges_per_lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Return the PageRank `score` of each `node`, with its weighted in-degree and out-degree.

    `edges` has a positive `weight` per `source` and `target`. The random walk follows an edge with
    probability `damping`; otherwise, and from a dangling node, it teleports to a random node.
    Every score is within the relative `tolerance` of its converged value.
    """
    if not 0 < damping < 1:
        raise ValueError("The walk converges only for a damping between 0 and 1")
    edges = materialize(edges.withColumnRenamed("source", "node"))
    incoming = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    outgoing = edges.groupBy("node").agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / edges_per_lane).cast("int").alias("lanes"),
    )
    nodes = materialize(
        nodes.join(incoming, "node", "left")
        .join(outgoing, "node", "left")
        .fillna({"in_weight": 0, "out_weight": 0, "lanes": 1})
    )
    max_salt_buckets, mean_weight = nodes.agg(
        F.max("lanes"), F.avg("in_weight")
    ).first()

    # Partition and sort the transitions once, so that each iteration shuffles only the scores.
    # Salt the join key only if some node has too many outgoing edges for one task.
    join_keys = ["node"] if max_salt_buckets == 1 else ["node", "lane"]
    transitions = (
        salted_join(edges, nodes, ["node"])
        .withColumn("lane", F.pmod(F.hash("target"), F.col("lanes")))
        .select(
            *join_keys,
            "target",
            (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
        )
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    initial_visits = 1 - damping + damping * F.col("in_weight") / (mean_weight or 1)
    initial_state = nodes.select("node", "lanes", initial_visits.alias("visits"))
    try:
        scores = _solve_page_rank(initial_state, transitions, 1 - damping, tolerance)
    finally:
        transitions.unpersist()
    return nodes.drop("lanes").join(scores, "node")


def _solve_page_rank(
    state: DataFrame, transitions: DataFrame, teleport: float, tolerance: float
) -> DataFrame:
    """Iteratively solve `visits = teleport + transitions * visits` and normalise it into scores.

    Teleportation is uniform, so dangling nodes need no separate term, and any `teleport` gives the
    same normalised scores. It is adjusted periodically to keep the total constant, which removes
    the slowest-decaying error component. If an iteration changes no node by more than r times
    `teleport`, every node's relative error is at most r, and about 2r after normalising.
    """
    nodes = state.drop("visits")
    raw_delta = F.col("visits") - F.col("previous")
    delta = F.when(
        F.abs(raw_delta) > _SUMMATION_TOLERANCE * F.col("visits"), raw_delta
    ).otherwise(0.0)
    for _ in range(MAX_CHECKPOINTS):
        for _ in range(STEPS_PER_CHECKPOINT - 1):
            state = _run_page_rank_step(state, nodes, transitions, teleport)
        state = materialize(state)
        previous = state.withColumnRenamed("visits", "previous")
        state = materialize(_run_page_rank_step(state, previous, transitions, teleport))

        delta_stats = state.agg(F.min(delta), F.avg(delta), F.max(delta))
        minimum, mean, maximum = delta_stats.fillna(0).first()
        if max(maximum - mean, mean - minimum) <= (teleport - mean) * tolerance / (
            2 + tolerance
        ):
            total_visits = state.agg(F.sum("previous")).scalar()
            return state.select(
                "node", (F.col("previous") / total_visits).alias("score")
            )
        teleport -= mean
    raise RuntimeError(
        f"The walk has not settled to within {tolerance}; lower the damping"
    )


def _run_page_rank_step(
    state: DataFrame, nodes: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    """Run one PageRank iteration, passing through the other columns of `nodes`."""
    join_keys = ["node"]
    if "lane" in transitions.columns:
        join_keys.append("lane")
        state = state.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
    contributions = (
        transitions.hint("merge")
        .join(state, join_keys)
        .select(
            F.col("target").alias("node"),
            (F.col("visits") * F.col("chance")).alias("visits"),
        )
    )
    passthrough_cols = (
        F.max(name).alias(name) for name in nodes.columns if name != "node"
    )
    return (
        contributions.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg((total("visits") + teleport).alias("visits"), *passthrough_cols)
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from their `high` to their `low` node, dropping duplicates and self-loops."""
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    return oriented.filter(F.col("high") != F.col("low")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    hub = F.coalesce("lowest", "low").alias("hub")
    return salted_join(links, min_neighbours, ["low"], "left").select("high", hub)


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("hub"))
    spoke = F.when(F.col("low") == F.col("hub"), F.col("high")).otherwise(F.col("low"))
    return salted_join(links, min_neighbours, ["high"]).select(
        spoke.alias("spoke"), "hub"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        links.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), F.count("*").alias("links"))
        .filter((F.col("is_high") == 1) & (F.col("links") > 1))
        .isEmpty()
    )
