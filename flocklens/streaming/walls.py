"""Incrementally update posts and reactions from wall and reaction pages arriving in any order.

Both streams keep one state row per scan and recent post to track which pages have arrived. A batch
recomputes only the affected posts, not entire walls, so cost scales with new data, not wall size.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flocklens.functions.ids import split_id
from flocklens.operators import flatten
from flocklens.operators.audits import SCANNED_LIST, check_reaction_list_completeness
from flocklens.operators.merge import compare_snapshots
from flocklens.operators.replies import parse_replies
from flocklens.operators.skew import repartition_for_aggregation, semi_join
from flocklens.operators.walls import WALL_POST_KEY, with_reaction_counts
from flocklens.schemas import POST_KEY, REACTION_KEY, get_column_names
from flocklens.sources.state import StateTransaction, StateFolder
from flocklens.sources.tables import Tables
from flocklens.streaming.batches import ResponseLog, start_state_stream

_POST_SNAPSHOT_KEY = ["scan_id", *WALL_POST_KEY]
_METHODS = ["wall", "reactions"]
_QUERY_NAME = "wall_stream"
# Snapshots of the tables from before the stream started.
_BASELINE_TABLES = {
    "posts": "wall_stream_baseline_posts",
    "reactions": "wall_stream_baseline_reactions",
}


def stream_posts_ready(
    responses: DataFrame, state: StateFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``posts_ready``, which tracks whether each scan's recent posts can be merged.

    ``ready_at`` is set once the wall page and complete lists of likes and reposts have arrived.
    """
    process_batch = partial(_update_post_snapshots, table="posts_ready")
    return start_state_stream(
        responses, state, "posts_ready", process_batch, every, methods=_METHODS
    )


def get_post_readiness(tables: Tables) -> DataFrame:
    """Return the readiness flags and ``ready_at`` timestamp for each scan's recent posts."""
    return tables["posts_ready"].select(
        *_POST_SNAPSHOT_KEY, "has_likes", "has_reposts", "ready_at"
    )


def stream_wall_updates(
    responses: DataFrame, state: StateFolder, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``posts`` and ``reactions`` together.

    Each post takes its values from the latest scan that saw it as recent. Each reaction kind comes
    from the latest such scan with a complete list; a list that arrives before its post is deferred
    until the post arrives. Reactions stored before the stream started keep their ``first_seen_dt``;
    others take it from the earliest such scan that lists them. Results are independent of batching.
    """
    return start_state_stream(
        responses, state, _QUERY_NAME, _process_batch, every, methods=_METHODS
    )


def get_posts_with_scans(tables: Tables) -> DataFrame:
    """Return distinct posts with the ``last_scan_id`` that updated them and stored reaction counts."""
    snapshots = tables[_QUERY_NAME].select("post.*", "scan_id")
    latest_scans = snapshots.groupBy(*POST_KEY).agg(
        F.max("scan_id").alias("last_scan_id")
    )
    posts = tables["posts"].distinct().join(latest_scans, POST_KEY, "left")
    return with_reaction_counts(posts, tables["reactions"])


def _recent(wall_pages: DataFrame) -> DataFrame:
    return flatten.filter_recent_posts(flatten.flatten_posts(wall_pages))


def _update_post_snapshots(
    run: StateTransaction, batch: DataFrame, table: str
) -> tuple[DataFrame, ResponseLog]:
    """Recompute the post snapshots affected by the batch; return their keys and the reaction log."""
    wall_log, reaction_log = (
        ResponseLog(run, f"{table}_{m}_replies", parse_replies(batch, m))
        for m in _METHODS
    )
    first_scan = min(
        {wall_log.first_scan, reaction_log.first_scan} - {None}, default=None
    )
    affected_keys = (
        _recent(wall_log.touched())
        .select(*_POST_SNAPSHOT_KEY)
        .union(
            flatten.extract_reaction_pages(reaction_log.touched()).select(
                *_POST_SNAPSHOT_KEY
            )
        )
    )
    affected_keys = run.replace("staging_sightings", affected_keys.distinct())

    post = F.max_by(
        F.struct(*get_column_names("posts")), F.struct("page_offset", "item_no")
    )
    snapshots = (
        semi_join(
            _recent(wall_log.replies_since(first_scan)),
            affected_keys,
            _POST_SNAPSHOT_KEY,
            salts=1,
        )
        .groupBy(*_POST_SNAPSHOT_KEY, "run_time")
        .agg(post.alias("post"), F.max("landed_at").alias("seen_at"))
    )
    pages = flatten.extract_reaction_pages(reaction_log.replies_since(first_scan))
    reaction_status = (
        check_reaction_list_completeness(
            semi_join(pages.drop("items"), affected_keys, _POST_SNAPSHOT_KEY, salts=1)
        )
        .filter("is_gapless")
        .groupBy(*_POST_SNAPSHOT_KEY)
        .agg(
            F.expr("bool_or(kind = 'likes') AS has_likes"),
            F.expr("bool_or(kind = 'copies') AS has_reposts"),
            F.max("landed_at").alias("listed_at"),
        )
    )
    updates = snapshots.join(reaction_status, _POST_SNAPSHOT_KEY, "left").selectExpr(
        *_POST_SNAPSHOT_KEY,
        "has_likes IS TRUE AS has_likes",
        "has_reposts IS TRUE AS has_reposts",
        "if(has_likes AND has_reposts, greatest(seen_at, listed_at), NULL) AS ready_at",
        "post",
        "run_time",
        f"{run.version} AS version",
    )
    run.replace_keys(
        table, updates, affected_keys, bucket_by=["wall_id", "post_id div 256"]
    )
    return affected_keys, reaction_log


def _get_usable_parts(tables: Tables, posts: DataFrame) -> DataFrame:
    """Unpivot these posts' snapshots to one row per available part: 'post', 'likes' or 'copies'."""
    unpivot_expr = "stack(3, 'post', true, 'likes', has_likes, 'copies', has_reposts) AS (kind, is_there)"
    snapshots = tables.lookup(_QUERY_NAME, posts.select(*WALL_POST_KEY))
    return (
        snapshots.selectExpr(*_POST_SNAPSHOT_KEY, "version", unpivot_expr)
        .filter("is_there")
        .drop("is_there")
    )


def _get_changed_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed part with its latest (``scan_id``) and earliest (``first_scan``) scan.

    Both are null if a retry removed the part's last snapshot, so the baseline rows are restored.
    """
    usable_scan = F.when(F.col("in_new"), F.col("scan_id"))
    return (
        compare_snapshots(old, new, new.columns)
        .groupBy(*WALL_POST_KEY, "kind")
        .agg(
            F.max(usable_scan).alias("scan_id"),
            F.min(usable_scan).alias("first_scan"),
            F.expr("bool_or(in_old <> in_new) AS differs"),
        )
        .filter("differs")
    )


def _process_batch(run: StateTransaction, batch: DataFrame) -> None:
    for table, baseline in _BASELINE_TABLES.items():
        run.remember(table, baseline)
    affected_keys, reaction_log = _update_post_snapshots(run, batch, _QUERY_NAME)
    usable_parts = _get_usable_parts(run, affected_keys)
    old_parts = (
        _get_usable_parts(run.before, affected_keys)
        if _QUERY_NAME in run.before
        else usable_parts.limit(0)
    )
    changed_parts = run.replace(
        "staging_sources", _get_changed_parts(old_parts, usable_parts)
    )
    first_scan, has_retractions = changed_parts.selectExpr(
        "min(first_scan)", "bool_or(scan_id IS NULL)"
    ).first()

    def apply_updates(table: str, updates: DataFrame, source_scans: DataFrame) -> None:
        if has_retractions:
            retracted_keys = source_scans.filter("scan_id IS NULL").drop("scan_id")
            updates = updates.unionByName(
                run.lookup(_BASELINE_TABLES[table], retracted_keys)
            )
        run.replace_keys(table, updates, source_scans.drop("scan_id"))

    changed_posts = changed_parts.filter("kind = 'post'")
    wall_columns = split_id("wall_id", "source_id", "is_posted_by_user")
    post_updates = run.lookup(
        _QUERY_NAME, changed_posts.select(*_POST_SNAPSHOT_KEY)
    ).select("post.*")
    apply_updates(
        "posts", post_updates, changed_posts.select(*wall_columns, "post_id", "scan_id")
    )

    changed_lists = changed_parts.filter("kind <> 'post'").select(
        *flatten.reaction_list_columns(), "scan_id"
    )
    pages = flatten.extract_reaction_pages(reaction_log.replies_since(first_scan))
    reactions = flatten.flatten_reactions(
        semi_join(pages, usable_parts, SCANNED_LIST, salts=1)
    )
    baseline_reactions = run.lookup(
        _BASELINE_TABLES["reactions"], changed_lists.drop("scan_id")
    )
    first_seen_expr = "if(bool_or(scan_id IS NULL), min(first_seen_dt), min(run_time)) AS first_seen_dt"
    history = (
        repartition_for_aggregation(
            reactions.unionByName(baseline_reactions, allowMissingColumns=True),
            REACTION_KEY,
        )
        .groupBy(*REACTION_KEY)
        .agg(F.expr(first_seen_expr), F.max("scan_id").alias("scan_id"))
    )
    apply_updates(
        "reactions",
        semi_join(history, changed_lists, changed_lists.columns).drop("scan_id"),
        changed_lists,
    )
