"""Incrementally update subscriptions as responses arrive."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flocklens.operators.flatten import (
    flatten_subscriptions,
    get_latest_records,
    extract_subscription_sections,
)
from flocklens.operators.replies import parse_replies
from flocklens.operators.skew import skew_join, semi_join
from flocklens.schemas import BUCKET_BY, SUBSCRIPTION_KEY, SUBSCRIPTION_SECTION_KEY
from flocklens.sources.state import StateTransaction, StateFolder
from flocklens.sources.tables import Tables
from flocklens.streaming.batches import ResponseLog, start_state_stream

_QUERY_NAME = "subscription_stream"
_BASELINE_TABLE = "subscription_stream_baseline"


def stream_subscriptions(
    responses: DataFrame, state: StateFolder, every: str | None = None
) -> StreamingQuery:
    """Maintain ``subscriptions``. A late response never overwrites data from a newer scan."""
    return start_state_stream(
        responses, state, _QUERY_NAME, _process_batch, every, methods=["subscriptions"]
    )


def get_subscriptions_with_scans(tables: Tables) -> DataFrame:
    """Return distinct subscriptions with the ``last_scan_id`` that set each (null if none has)."""
    subscriptions = tables["subscriptions"].distinct()
    scans = tables["subscription_scans"]
    return skew_join(subscriptions, scans, SUBSCRIPTION_SECTION_KEY, "left", salts=1)


def _get_latest_sections(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the latest section in ``replies`` for each key, with nulls for unmatched keys."""
    sections = semi_join(
        extract_subscription_sections(replies), keys, SUBSCRIPTION_SECTION_KEY, salts=1
    )
    return get_latest_records(
        sections.unionByName(keys, allowMissingColumns=True), SUBSCRIPTION_SECTION_KEY
    )


def _process_batch(run: StateTransaction, batch: DataFrame) -> None:
    run.remember("subscriptions", _BASELINE_TABLE)
    response_log = ResponseLog(
        run, f"{_QUERY_NAME}_replies", parse_replies(batch, "subscriptions")
    )
    keys = extract_subscription_sections(response_log.touched()).select(
        *SUBSCRIPTION_SECTION_KEY
    )
    latest_sections = _get_latest_sections(
        keys, response_log.replies_since(response_log.first_scan)
    )
    sections = run.replace("staging_sections", latest_sections)

    # Older scans and the baseline are needed only when a retry has retracted a section.
    retracted_keys = sections.filter("scan_id IS NULL").select(
        *SUBSCRIPTION_SECTION_KEY
    )
    baseline_dfs = []
    if not retracted_keys.isEmpty():
        fallback_sections = _get_latest_sections(
            retracted_keys, response_log.all_replies()
        )
        valid_sections = sections.filter("scan_id IS NOT NULL")
        sections = run.replace(
            "staging_sections", valid_sections.union(fallback_sections)
        )
        unmatched_keys = sections.filter("scan_id IS NULL").select(
            *SUBSCRIPTION_SECTION_KEY
        )
        baseline_dfs.append(run.lookup(_BASELINE_TABLE, unmatched_keys))

    keys = sections.select(*SUBSCRIPTION_SECTION_KEY)
    subscriptions = flatten_subscriptions(
        sections.withColumn("items", F.array_distinct("items"))
    )
    subscriptions = reduce(
        DataFrame.unionByName, baseline_dfs, subscriptions.select(*SUBSCRIPTION_KEY)
    )
    run.replace_keys("subscriptions", subscriptions, keys)
    scans = sections.selectExpr(*SUBSCRIPTION_SECTION_KEY, "scan_id AS last_scan_id")
    run.replace_keys("subscription_scans", scans, keys, BUCKET_BY["subscriptions"])
