"""Iterative graph algorithms.

Each iteration is staged to shared storage to truncate the query plan and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.joins import join_summary
from feedwright.scratch import stage, stage_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its ``component``, given ``node, other`` edges.

    The smallest node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
    logarithmic in the length of a chain.
    """
    node, other = F.col("node"), F.col("other")
    links = edges.filter(node != other).select(
        F.greatest(node, other).alias("high"), F.least(node, other).alias("low")
    )
    while True:
        star_edges, metrics = stage_with_metrics(
            _large_star(links),
            "components",
            moved=F.count_if(F.col("moved")),
            links=F.count("*"),
        )
        min_neighbours = star_edges.groupBy("high").agg(F.min("low").alias("smallest"))
        if metrics["moved"] == 0 and min_neighbours.count() == metrics["links"]:
            return star_edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        # Small-star step: connect each node and its smaller neighbours to the smallest of them.
        new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        joined = join_summary(star_edges, min_neighbours, "high")
        links = joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    joined = join_summary(edges, min_neighbours, "low", "left")
    grouped = joined.groupBy("high", F.coalesce("lower", "low").alias("low"))
    return grouped.agg(F.bool_or(F.col("lower").isNotNull()).alias("moved"))


def resolve_forest(nodes: DataFrame) -> DataFrame:
    """Compute each node's ``root`` and ``depth``, and the ``size`` and ``weight`` of its subtree.

    Expects ``node, parent, weight`` rows, where each parent is an existing node or null. Root and depth are
    null if the ancestor chain leads into a cycle. The subtree of a node on a cycle is its entire component.

    Uses pointer jumping: iteration k tracks each node's ancestor 2**k edges up and the totals of descendants
    closer than that. The state stays at one row per node, and depth d takes about log2(d) iterations.
    """
    state = nodes.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.when(F.col("parent").isNull(), F.col("node")).alias("root"),
        F.col("parent").isNotNull().cast("bigint").alias("depth"),
        F.col("node").alias("label"),
        F.lit(1).cast("bigint").alias("size"),
        "weight",
        F.col("weight").alias("own_weight"),
    )
    state = stage(state, "forest")
    previous_reached = None
    while True:
        state, metrics = stage_with_metrics(
            _pointer_jump(state),
            "forest",
            climbing=F.count("ancestor"),
            reached=F.count_if("reached"),
            relabelled=F.count_if(F.col("reached") & F.col("relabelled")),
        )
        # Once doubling stops shrinking the set of reached nodes, that set is exactly the nodes on cycles.
        if metrics["climbing"] == 0 or (
            metrics["reached"] == previous_reached and metrics["relabelled"] == 0
        ):
            return _correct_cycle_totals(state)
        previous_reached = metrics["reached"]


def _pointer_jump(state: DataFrame) -> DataFrame:
    has_ancestor = F.col("ancestor").isNotNull()
    ancestors = state.select(
        F.col("node").alias("target"),
        F.struct("ancestor", "root", "depth", "label").alias("above"),
    )
    grouped = state.filter(has_ancestor).groupBy(F.col("ancestor").alias("node"))
    descendant_totals = grouped.agg(
        F.try_sum("size").alias("size_below"), F.try_sum("weight").alias("weight_below")
    )
    # Resolved nodes join to themselves to avoid skew on a null join key.
    with_target = state.join(descendant_totals, "node", "left").withColumn(
        "target", F.coalesce("ancestor", "node")
    )
    return with_target.join(ancestors, "target").select(
        "node",
        "above.ancestor",
        "above.root",
        (
            F.col("depth") + F.when(has_ancestor, F.col("above.depth")).otherwise(0)
        ).alias("depth"),
        F.least("label", "above.label").alias("label"),
        F.try_add("size", F.zeroifnull("size_below")).alias("size"),
        F.try_add("weight", F.zeroifnull("weight_below")).alias("weight"),
        "own_weight",
        F.col("size_below").isNotNull().alias("reached"),
        (F.col("above.label") < F.col("label")).alias("relabelled"),
    )


def _correct_cycle_totals(state: DataFrame) -> DataFrame:
    """Replace the overcounted totals of nodes on a cycle with the totals of their component."""
    unresolved = state.filter(F.col("ancestor").isNotNull())
    cycle_nodes = unresolved.filter("reached").select(
        "node", F.col("label").alias("cycle")
    )
    grouped = unresolved.join(
        cycle_nodes.withColumnRenamed("node", "ancestor"), "ancestor"
    ).groupBy("cycle")
    totals = grouped.agg(
        F.count("*").alias("cycle_size"), F.sum("own_weight").alias("cycle_weight")
    )
    return state.join(
        join_summary(cycle_nodes, totals, "cycle"), "node", "left"
    ).select(
        "node",
        "root",
        F.when(F.col("root").isNotNull(), F.col("depth")).cast("int").alias("depth"),
        F.coalesce("cycle_size", "size").alias("size"),
        F.coalesce("cycle_weight", "weight").alias("weight"),
    )
