"""Iterative graph algorithms built on joins and aggregations.

Each algorithm runs until it has provably converged, not for a fixed number of iterations. State is
checkpointed to shared storage, which keeps query plans short and limits recomputation after an
executor failure to one step. Messages to high-degree nodes are combined map-side before shuffling.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.operators.skew import (
    balanced_join,
    compute_salt_count,
    iterative_join,
    skew_join,
)
from flocklens.sources.scratch import IterationCheckpoint, materialize

# Number of iterations batched into one Spark job so that they reuse one shuffle of the edges.
_RANK_STEPS_PER_JOB = 6
_WALK_STEPS_PER_JOB = 3
# Number of neighbour pointers to follow when selecting a node's merge target.
_HOOK_HOPS = 3
# Maximum number of BFS layers kept as separate tables before they are compacted into one.
_MAX_LAYERS = 16


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of every ``node`` that has a ``parent``.

    Both are null if the parent chain leads to a cycle. Pointer jumping doubles the distance covered
    in each iteration, so a chain of length n takes about log2(n) iterations.
    """
    checkpoint = IterationCheckpoint()
    state = checkpoint.advance(
        parents.selectExpr("node", "parent AS root", "1L AS depth", "true AS is_open")
    )
    prev_unresolved_count = None
    while True:
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, is_open) AS above"
        )
        updated = balanced_join(
            state.filter("is_open"), ancestors, "root", "left"
        ).selectExpr(
            "node",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "above.is_open IS TRUE AS is_open",
        )
        state = checkpoint.advance(state.filter("NOT is_open").unionByName(updated))
        unresolved_count = state.filter("is_open").count()
        # Each iteration resolves the shallowest node with a root, so a stall leaves only cycles.
        if unresolved_count in (0, prev_unresolved_count):
            return state.selectExpr(
                "node",
                "if(is_open, NULL, root) AS root",
                "if(is_open, NULL, depth) AS depth",
            )
        prev_unresolved_count = unresolved_count


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of an edge table with two ID columns.

    Nodes are merged into nearby low-hash nodes, and the process repeats on the contracted graph
    (randomised contraction; Bögeholz, Brand and Todor, ICDE 2020). The expected number of
    iterations is logarithmic, even for a long chain. Each label is a node ID from its component.
    """
    checkpoint = IterationCheckpoint()
    edges = checkpoint.advance(edges.toDF("a", "b"))
    mappings = []
    for step in count():
        mappings.append(materialize(_find_merge_targets(edges, seed=step)))
        for endpoint in ("a", "b"):
            edges = iterative_join(
                edges, mappings[-1].toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = checkpoint.advance(contracted.filter("a <> b").distinct())
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = iterative_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at its lowest-hash neighbour and follow the pointers to a merge target.

    Every path eventually enters a two-node cycle, so the target is whichever of the last two nodes
    has the lower hash. A node points at a neighbour even if its own hash is lower, which lets
    every leaf merge with its hub in one iteration.
    """
    pointers = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(F.expr(f"min_by(other, xxhash64(other, {seed})) AS ahead"))
    )
    paths = pointers
    for _ in range(_HOOK_HOPS):
        paths = paths.selectExpr("node", "ahead AS behind")
        paths = iterative_join(paths, pointers.toDF("behind", "ahead"), "behind")
    target_expr = (
        f"if(xxhash64(ahead, {seed}) < xxhash64(behind, {seed}), ahead, behind)"
    )
    return paths.selectExpr("node", f"{target_expr} AS component")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each ``node`` that reaches one.

    ``edges`` has two ID columns (from, to); ``sources`` has one column of distinct IDs. Ties go to
    the lowest source ID. Each breadth-first search (BFS) iteration writes only newly visited nodes.
    Whenever the visited count doubles, those nodes' edges are pruned to reduce later work.
    """
    checkpoint = IterationCheckpoint()
    visited_count = 0
    pruned_count = 0
    edges = checkpoint.advance(edges.toDF("node", "via"))
    frontier = materialize(
        sources.toDF("node").selectExpr("node", "0 AS hops", "node AS source")
    )
    layers = [frontier]
    for hops in count(1):
        visited = reduce(DataFrame.union, layers)
        if not (frontier_size := frontier.count()):
            return visited
        if len(layers) > _MAX_LAYERS:
            visited = materialize(visited)
            layers = [visited]
        if (visited_count := visited_count + frontier_size) >= 2 * pruned_count:
            edges = checkpoint.advance(
                balanced_join(edges, visited.select("node"), "node", "left_anti")
            )
            pruned_count = visited_count
        frontier = materialize(
            balanced_join(edges, frontier.selectExpr("node AS via", "source"), "via")
            .groupBy("node")
            .agg(F.lit(hops).alias("hops"), F.min("source").alias("source"))
            .join(visited, "node", "left_anti")
        )
        layers.append(frontier)


def compute_page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each ``node``'s ``in_degree`` and PageRank (scaled to mean 1) within ``tolerance``.

    ``edges`` has two ID columns (from, to) and no duplicates. Dangling nodes distribute their rank
    uniformly, which only rescales the result, so they are excluded from the loop and scored in one
    final step. If no score changes by more than t in an iteration, the relative error of every
    score is at most t.
    """
    edges = materialize(edges.toDF("node", "target"))
    nodes = materialize(
        edges.selectExpr("stack(2, node, true, target, false) AS (node, is_out)")
        .groupBy("node")
        .agg(
            F.expr("count_if(is_out) AS out_degree"),
            F.expr("count_if(NOT is_out) AS in_degree"),
        )
    )
    weight = (damping / F.col("out_degree")).alias("weight")
    non_dangling = nodes.filter("out_degree > 0").select("node", weight)
    # Zero-weight self-loops keep nodes with no incoming edges from being dropped.
    self_loops = nodes.filter("in_degree = 0").selectExpr(
        "node", "node AS target", "0D AS weight"
    )
    weighted_edges = materialize(
        balanced_join(edges, non_dangling, "node").union(self_loops)
    )
    core_targets = non_dangling.selectExpr("node AS target")
    core_edges = materialize(
        balanced_join(weighted_edges, core_targets, "target", "left_semi")
    )

    checkpoint = IterationCheckpoint()
    salts = compute_salt_count(weighted_edges, "node")
    state = non_dangling.selectExpr("node", "1D AS score", "1D AS gain")
    for job in count(1):
        prev_state = state
        for _ in range(_RANK_STEPS_PER_JOB):
            state = _propagate_rank(state, core_edges, salts)
        if job == 2:
            estimate = checkpoint.advance(
                _extrapolate(prev_state, state, damping**_RANK_STEPS_PER_JOB)
            )
            # The score deltas must be recomputed relative to the extrapolated estimate.
            updated = _propagate_rank(estimate, core_edges, salts)
            updated = updated.join(estimate.toDF("node", "guess", "unused"), "node")
            state = updated.selectExpr("node", "score", "score - guess AS gain")
            continue
        state = checkpoint.advance(state)
        # This term bounds the error in the mean that is used to normalise the scores.
        scale_error = damping / (1 - damping) * F.sum(F.abs("gain")) / F.sum("score")
        if (
            state.select(F.max(F.abs("gain")) + scale_error).first()[0] or 0
        ) <= tolerance:
            break
    state = checkpoint.advance(_propagate_rank(state, weighted_edges, salts))
    rank = F.col("score") / state.select(F.avg("score")).scalar()
    return nodes.join(state, "node").select("node", "in_degree", rank.alias("rank"))


def _propagate_rank(
    state: DataFrame, weighted_edges: DataFrame, salts: Column
) -> DataFrame:
    """Run one PageRank iteration. ``gain`` holds the change in each ``score``."""
    return (
        balanced_join(weighted_edges, state, "node", salts=salts)
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("1 + sum(weight * score) AS score"),
            F.expr("sum(weight * gain) AS gain"),
        )
    )


def _extrapolate(
    prev_state: DataFrame, state: DataFrame, max_decay: float
) -> DataFrame:
    """Estimate each score's limit from the decay of its deltas (Aitken extrapolation).

    Scores converge slowly in closed cycles of followers, and this saves about half the iterations.
    It only sets the starting point for later iterations, so a poor estimate affects run time but
    not accuracy.
    """
    decay = F.least(F.try_divide("gain", "earlier_gain"), F.lit(max_decay))
    limit = F.col("score") + F.expr("score - earlier_score") * decay / (1 - decay)
    joined = state.join(
        prev_state.toDF("node", "earlier_score", "earlier_gain"), "node"
    )
    return joined.select("node", limit.alias("score"), "gain")


def compute_random_walk_probabilities(
    edges: DataFrame,
    stop_prob: float = 0.5,
    tolerance: float = 0.009,
    abs_tolerance: float = 1e-12,
) -> DataFrame:
    """Compute the probability that a random walk on the user-group graph ends in each group.

    ``edges`` holds distinct ``user_id`` and ``group_id`` pairs, with ``is_start`` marking the seed
    users. At each group, the walk terminates with probability ``stop_prob``. The result is accurate
    to a relative error of ``tolerance`` plus an absolute error of ``abs_tolerance``.

    The maximum visit probability per subscriber across groups never increases between iterations,
    which bounds the contribution of all remaining iterations to any group.
    """
    edges = materialize(edges)
    groups = materialize(
        edges.groupBy("group_id").agg(F.count("*").alias("subscribers"))
    )
    users = edges.groupBy("user_id").agg(F.count("*").alias("choices"))
    seed_count = edges.filter("is_start").select("user_id").distinct().count()
    start_weight = F.when(F.col("is_start"), stop_prob / max(seed_count, 1)).otherwise(
        0.0
    )
    salts = compute_salt_count(edges, "user_id")
    edges = skew_join(
        balanced_join(edges, users, "user_id", salts=salts), groups, "group_id"
    )
    edges = materialize(edges.withColumn("start", start_weight).drop("is_start"))

    def propagate_to_groups(user_state: DataFrame) -> DataFrame:
        return user_state.groupBy("group_id", "subscribers").agg(
            F.expr("sum(ended / choices) AS ended"),
            F.expr("sum(gain / choices) AS gain"),
        )

    def propagate_to_users(group_state: DataFrame) -> DataFrame:
        end_prob, gain = (
            (1 - stop_prob) * F.expr(f"sum({c} / subscribers)")
            for c in ("ended", "gain")
        )
        return group_state.groupBy("user_id").agg(
            (F.max("start") + end_prob).alias("ended"), gain.alias("gain")
        )

    checkpoint = IterationCheckpoint()
    state = propagate_to_groups(
        edges.filter("start > 0").selectExpr("*", "start AS ended", "start AS gain")
    )
    while True:
        for _ in range(_WALK_STEPS_PER_JOB):
            user_state = propagate_to_users(
                skew_join(edges, state.drop("subscribers"), "group_id")
            )
            state = propagate_to_groups(
                balanced_join(edges, user_state, "user_id", salts=salts)
            )
        state = checkpoint.advance(state)
        max_gain, min_prob, total_gain = state.selectExpr(
            "max(gain / subscribers)",
            "min(ended / subscribers)",
            "coalesce(sum(gain), 0)",
        ).first()
        tail_factor = (1 - stop_prob) / stop_prob
        if (
            tail_factor * total_gain <= abs_tolerance
            or tail_factor * max_gain <= tolerance * min_prob
        ):
            end_probs = state.selectExpr("group_id", "ended AS end_probability")
            return groups.join(end_probs, "group_id", "left").fillna(
                0.0, ["end_probability"]
            )
