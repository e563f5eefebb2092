"""Streaming metrics for the fetcher, campaigns and posts, built on Spark's stateful operators.

There are no watermarks, so late data is never dropped and state grows with the number of distinct
responses, sends and entries, or posts per window. Use the RocksDB state store, as ``get_spark``
does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flocklens import HOME_GROUP_ID
from flocklens.functions.ids import reaction_wall_id
from flocklens.functions.times import (
    follows_within,
    hour_start,
    hours_between,
    seconds_between,
)
from flocklens.operators.campaigns import (
    CONVERSION_WINDOW_DAYS,
    get_group_entries,
    filter_valid_sends,
)
from flocklens.operators.ordering import get_top_n
from flocklens.operators.replies import classify_body_error
from flocklens.sources.state import StateTransaction, StateFolder
from flocklens.streaming.batches import start_state_stream

# A response is late if it arrives more than this many hours after its scan started.
MAX_LATENESS_HOURS = 6


def stream_landing_health(
    responses: DataFrame, state: StateFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert response counts, errors and delays per method and hour into ``landing_health``.

    Records without request context are excluded; ``ingest_landing`` quarantines them.
    """
    hourly_metrics = (
        responses.dropna(subset=["response_id", "method", "landed_at"])
        .select(
            "response_id",
            "method",
            hour_start("landed_at").alias("hour_start"),
            classify_body_error().alias("fault"),
            seconds_between("run_time", "landed_at").alias("delay"),
        )
        .dropDuplicates(["response_id"])
        .groupBy("method", "hour_start")
        .agg(
            F.count("*").alias("answers"),
            F.expr("count_if(fault = 'api_error') AS api_errors"),
            F.expr("count_if(fault IN ('no_body', 'malformed')) AS broken"),
            F.count_if(F.col("delay") > MAX_LATENESS_HOURS * 3600).alias("late"),
            F.floor(F.max("delay")).cast("bigint").alias("max_delay_seconds"),
        )
    )

    def process_batch(txn: StateTransaction, updates: DataFrame) -> None:
        updates = txn.replace("staging_hours", updates)
        txn.replace_keys(
            "landing_health", updates, updates.select("method", "hour_start")
        )

    return start_state_stream(
        hourly_metrics,
        state,
        "landing_health",
        process_batch,
        every,
        output_mode="update",
    )


def stream_campaign_conversions(
    lists: DataFrame,
    growth: DataFrame,
    state: StateFolder,
    home_group: int = HOME_GROUP_ID,
    every: str | None = None,
) -> StreamingQuery:
    """Join sends to group entries and append the matches to ``campaign_conversions``.

    Either side of a match may arrive first.
    """
    sends = filter_valid_sends(lists).dropDuplicates()
    entries = get_group_entries(growth, home_group).dropDuplicates()
    delay = hours_between("sent_dt", "action_dt").alias("delay_hours")
    conversions = (
        sends.join(entries, "user_id")
        .filter(follows_within("action_dt", "sent_dt", CONVERSION_WINDOW_DAYS))
        .select("list_name", "user_id", "sent_dt", "action_dt", delay)
    )

    def process_batch(txn: StateTransaction, batch: DataFrame) -> None:
        txn.append("campaign_conversions", batch)

    return start_state_stream(
        conversions, state, "campaign_conversions", process_batch, every
    )


def stream_trending_posts(
    reactions: DataFrame,
    state: StateFolder,
    n: int = 10,
    window_days: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``trending_posts``: the top ``n`` posts by new reactions per sliding window.

    Counts only increase, so a window's top posts must come from its previous top posts or from
    those updated in the batch. All other counts stay in the state store and are not read.
    """
    window = F.window("first_seen_dt", f"{window_days} days", "1 day")
    counts = (
        reactions.groupBy(
            window, reaction_wall_id(), F.col("target_post_id").alias("post_id")
        )
        .count()
        .selectExpr(
            "window.start AS window_start",
            "wall_id",
            "post_id",
            "count AS reaction_count",
        )
    )

    def get_top_posts(df: DataFrame) -> DataFrame:
        ranked = get_top_n(
            df, n, [F.desc("reaction_count"), "wall_id", "post_id"], ["window_start"]
        )
        return ranked.select(
            "window_start", "place", "wall_id", "post_id", "reaction_count"
        )

    def process_batch(txn: StateTransaction, updates: DataFrame) -> None:
        candidates = txn.replace("staging_leaders", get_top_posts(updates))
        windows = candidates.filter("place = 1").select("window_start")
        if "trending_posts" in txn:
            candidates = candidates.union(
                txn["trending_posts"].join(windows, "window_start", "left_semi")
            )
        latest_counts = candidates.groupBy("window_start", "wall_id", "post_id").agg(
            F.max("reaction_count").alias("reaction_count")
        )
        txn.replace_keys("trending_posts", get_top_posts(latest_counts), windows)

    return start_state_stream(
        counts, state, "trending_posts", process_batch, every, output_mode="update"
    )
