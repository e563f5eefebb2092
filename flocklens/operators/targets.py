"""Selection of the groups, walls and users that a job processes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.replies import parse_replies
from flocklens.operators.skew import fits_broadcast, semi_join
from flocklens.sources.scratch import materialize

Targets = DataFrame | Sequence[int] | None
"""Caller-supplied ids, as a list or a single-column DataFrame."""


def monitored_groups(config: DataFrame) -> DataFrame:
    """Return each ``group_id`` with member scanning enabled. A null flag means disabled."""
    return config.filter("is_members_scan_enabled = 1").select("group_id").distinct()


def get_default_walls(config: DataFrame) -> DataFrame:
    """Return the signed ``wall_id`` of each group with wall scanning enabled."""
    return (
        config.filter("is_wall_scan_enabled = 1")
        .selectExpr("-group_id AS wall_id")
        .distinct()
    )


def restrict_to_targets(
    rows: DataFrame, key: str, targets: Targets, defaults: Callable[[], DataFrame]
) -> DataFrame:
    """Filter to the rows whose ``key`` is one of the targets.

    ``None`` or an empty list falls back to ``defaults()``. An empty DataFrame matches no rows,
    because it represents an empty query result rather than an omitted argument.
    """
    if isinstance(targets, DataFrame):
        return semi_join(rows, targets.toDF(key), [key])
    if targets:
        return rows.filter(F.col(key).isin(list(targets)))
    return semi_join(rows, defaults().toDF(key), [key])


def parse_target_replies(
    responses: DataFrame,
    method: str,
    targets: Targets,
    defaults: Callable[[], DataFrame],
) -> DataFrame:
    """Parse the replies whose ``key_id`` is a target, without shuffling raw response bodies.

    Small target sets filter the responses before parsing; large ones are joined after parsing.
    """
    if not isinstance(targets, DataFrame) and not targets:
        targets = defaults()
    if isinstance(targets, DataFrame) and not fits_broadcast(targets):
        parsed = materialize(parse_replies(responses, method))
        return restrict_to_targets(parsed, "key_id", targets, defaults)
    return parse_replies(
        restrict_to_targets(responses, "key_id", targets, defaults), method
    )
