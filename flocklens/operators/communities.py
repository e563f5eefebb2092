"""Dividing a weighted graph into communities."""

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.operators.graph import connected_components
from flocklens.operators.skew import fan_out, loop_join
from flocklens.sources.scratch import materialize

log = logging.getLogger(__name__)

# How much a community's size counts against joining it, step by step. At 1 a move gains modularity;
# at 0 a node simply goes where it has the most weight.
_RESOLUTIONS = [max(0.0, 1 - step / 8) for step in range(15)]


class _Division(NamedTuple):
    settled: float
    modularity: float
    labels: DataFrame


def find_communities(
    edges: DataFrame,
    min_settled: float = 0.9,
    max_loss: float = 0.05,
    min_gain: float = 0.005,
    max_attempts: int = 256,
) -> DataFrame:
    """A ``community`` label for each ``node`` of the undirected edges ``a``, ``b``, ``weight``.

    Every node starts out with its heaviest neighbour. A division is accepted if the share
    ``min_settled`` of the nodes has no more weight to another community than to its own, and its
    modularity is at most ``max_loss`` below that of the start. Nodes move for modularity at first
    and ever more for weight alone, until an accepted division no longer improves by ``min_gain``.

    In a dense graph that can miss, so it is tried again, many attempts side by side. If none of
    about ``max_attempts`` is accepted, the most settled division within ``max_loss`` is returned
    with a warning. Communities are last split into connected parts, which harms neither measure.
    """
    ties = _both_ways(edges)
    heaviest = ties.groupBy("node").agg(
        F.expr("min(struct(-weight AS rank, other)).other")
    )
    start = _with_degrees(
        ties, connected_components(heaviest).toDF("node", "community")
    )
    best, floor, attempts = None, None, 1

    def merit(division: _Division) -> tuple:
        return (
            division.modularity >= floor,
            min(division.settled, min_settled),
            division.modularity,
        )

    while attempts <= max_attempts and (best is None or best.settled < min_settled):
        for divisions in _anneal(ties, start, range(attempts, 2 * attempts)):
            if not divisions:
                return start.drop("degree")
            if best is None:
                best, floor = divisions[0], divisions[0].modularity - max_loss
                continue
            former = best
            best = max([best, *divisions], key=merit)
            if (
                former.settled >= min_settled
                and best.modularity < former.modularity + min_gain
            ):
                break
        attempts *= 16
    if best.settled < min_settled:
        log.warning("only %.0f%% of the nodes could be settled", 100 * best.settled)

    # A tie that leaves its community becomes a loop, which keeps a lone node in the graph.
    labelled = _labelled(ties, best.labels, _hub_salts(ties))
    inner = labelled.selectExpr("node", "if(community = theirs, other, node)")
    return connected_components(inner).toDF("node", "community")


def modularity(edges: DataFrame, labels: DataFrame) -> float:
    """The weighted modularity of a division; 0 for a graph without edges."""
    ties = _both_ways(edges)
    divisions = next(_anneal(ties, _with_degrees(ties, labels), range(1)))
    return divisions[0].modularity if divisions else 0.0


def _both_ways(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")
    )


def _with_degrees(ties: DataFrame, labels: DataFrame) -> DataFrame:
    degrees = ties.groupBy("node").agg(F.sum("weight").alias("degree"))
    return materialize(labels.join(degrees, "node"))


def _anneal(
    ties: DataFrame, start: DataFrame, attempts: range
) -> Iterator[list[_Division]]:
    """Each attempt's division at the start and after every step."""
    total = start.select(F.sum("degree")).first()[0] or 1.0
    labels = start.withColumn("attempt", F.explode(F.lit(list(attempts))))
    salts = _hub_salts(ties)
    for step, resolution in enumerate(_RESOLUTIONS):
        pulls = materialize(_pulls(ties, labels, salts, resolution / total))
        state = pulls.select(*labels.columns)
        yield [
            _Division(settled, quality, state.filter(F.col("attempt") == attempt))
            for attempt, settled, quality in _assess(pulls).take(len(attempts))
        ]
        # Only a changing part of the nodes moves at a time, or two neighbours could swap for ever.
        moves = F.expr(
            f"wants_to_move AND pmod(xxhash64(node, attempt, {step}), 5) < 3"
        )
        moved = F.when(moves, F.col("favourite")).otherwise(F.col("community"))
        labels = pulls.withColumn("community", moved).select(*labels.columns)


def _hub_salts(ties: DataFrame) -> dict[str, Column]:
    return {end: fan_out(ties, end) for end in ("node", "other")}


def _labelled(
    ties: DataFrame, labels: DataFrame, salts: dict[str, Column], *their_columns: str
) -> DataFrame:
    theirs = labels.selectExpr(
        "attempt", "node AS other", "community AS theirs", *their_columns
    )
    ours = loop_join(ties, labels, "node", salts=salts["node"])
    return loop_join(ours, theirs, ["attempt", "other"], salts=salts["other"])


def _pulls(
    ties: DataFrame, labels: DataFrame, salts: dict[str, Column], crowding: float
) -> DataFrame:
    """Each node's weight to its ``own`` community and to the ``strongest``, and its best move."""
    community = ["attempt", "community"]
    volumes = labels.groupBy(*community).agg(F.sum("degree").alias("volume"))
    sized = materialize(loop_join(labels, volumes, community))
    is_own = F.col("theirs") == F.col("community")
    price = crowding * F.col("degree")
    gain = F.when(~is_own, F.col("pull") - price * F.col("their_volume"))
    own = F.sum(F.when(is_own, F.col("pull")).otherwise(0))
    staying = own - price * (F.col("volume") - F.col("degree"))
    return (
        _labelled(ties, sized, salts, "volume AS their_volume")
        .groupBy(*sized.columns, "theirs", "their_volume")
        .agg(F.sum("weight").alias("pull"))
        .groupBy(*sized.columns)
        .agg(
            own.alias("own"),
            F.max("pull").alias("strongest"),
            (F.max(gain) > staying).alias("wants_to_move"),
            F.max(F.struct(gain, "theirs"))["theirs"].alias("favourite"),
        )
    )


def _assess(pulls: DataFrame) -> DataFrame:
    """Per attempt, the share of nodes that no other community pulls harder, and the modularity."""
    communities = pulls.groupBy("attempt", "community").agg(
        F.count("*").alias("nodes"),
        F.expr("count_if(own >= strongest) AS settled"),
        F.sum("own").alias("own"),
        F.sum("degree").alias("degree"),
    )
    return communities.groupBy("attempt").agg(
        F.expr("sum(settled) / sum(nodes)"),
        F.expr("sum(own) / sum(degree) - sum(degree * degree) / pow(sum(degree), 2)"),
    )
