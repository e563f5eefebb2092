"""Jobs that ingest raw API responses and load them into history tables."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions.bodies import unwrap_response
from flocklens.operators import archive, audits, flatten, history
from flocklens.operators.replies import (
    compute_response_statuses,
    validate_responses,
    parse_replies,
)
from flocklens.operators.walls import dedupe_reactions
from flocklens.schemas import get_column_names
from flocklens.sources import text
from flocklens.sources.landing import (
    ORIGINALS,
    QUARANTINE,
    read_raw_responses,
    read_responses,
)
from flocklens.sources.outputs import (
    append_new_rows,
    next_available_path,
    read_or_empty,
    save,
)
from flocklens.sources.scratch import materialize, new_scratch_path
from flocklens.sources.state import StateTransaction, StateFolder
from flocklens.sources.tables import open_tables

log = logging.getLogger(__name__)


def ingest_landing(
    spark: SparkSession, landing_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate a landing directory's JSON lines, store valid responses and quarantine the rest.

    Under ``out_dir``, accepted responses are written to ``responses.parquet`` without the outer
    ``response`` key, partitioned by method and scan so downstream jobs read only their own method.
    Invalid responses go to ``quarantine``, and lines that are not JSON or lack request metadata go
    to ``bad_lines``. Raw copies of unwrapped and superseded responses are kept in ``originals``,
    so no input is lost. Writes are idempotent: existing records are not appended again.
    Returns each response's ``deliveries`` and ``status``.
    """
    out_dir = out_dir or new_scratch_path(spark, "ingest")
    has_metadata = F.expr(
        "response_id IS NOT NULL AND scan_id IS NOT NULL AND method IS NOT NULL"
    )
    lines = validate_responses(read_responses(spark, landing_dir, unwrap=False))
    lines = materialize(lines.withColumn("line", F.when(~has_metadata, F.col("line"))))
    incoming = lines.filter("line IS NULL")
    columns = get_column_names("responses")
    responses_path = f"{out_dir}/responses.parquet"
    # Skip older scans: their stored responses cannot duplicate or supersede the incoming ones.
    scan_filter = F.col("scan_id") >= F.lit(
        incoming.select(F.min("scan_id")).first()[0]
    )
    existing = read_or_empty(incoming.select(*columns), responses_path).filter(
        scan_filter
    )
    report = materialize(compute_response_statuses(incoming, existing))

    def append_responses(responses: DataFrame, condition: str, path: str) -> None:
        selected = responses.select(*columns).dropDuplicates(["response_id"])
        selected = selected.join(report.filter(condition), "response_id", "left_semi")
        append_new_rows(
            selected,
            path,
            "response_id",
            scan_filter,
            partition_by=["method", "scan_id"],
        )

    needs_raw_copy = "status = 'superseded' OR (status = 'reply' AND method = 'dump')"
    append_responses(incoming, needs_raw_copy, f"{out_dir}/{ORIGINALS}")
    body = F.when(F.col("method") == "dump", unwrap_response("body")).otherwise(
        F.col("body")
    )
    append_responses(
        incoming.withColumn("body", body), "status = 'reply'", responses_path
    )
    invalid = incoming.filter("fault IS NOT NULL").selectExpr(
        *columns, "fault AS status"
    )
    append_new_rows(
        invalid.distinct(), f"{out_dir}/{QUARANTINE}", "response_id", scan_filter
    )
    bad_lines = lines.filter("line IS NOT NULL").select("line", "is_corrupt")
    append_new_rows(bad_lines.distinct(), f"{out_dir}/bad_lines", "line")
    return report


def archive_user_walls(
    spark: SparkSession,
    data_dir: str,
    *,
    id_file: str | None = None,
    archive_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each listed user's raw wall response to a text archive, 1,000 list entries per shard.

    User ids are read from the text file ``id_file``, or from table ``user_id_lines`` by default.
    Lines without an id go to ``invalid_lines`` under ``out_dir``, and users with no response yet go
    to the id list ``unanswered`` for the fetcher. Reruns add a suffix, e.g. ``unanswered-2``.
    Returns every valid line with its shard and response.
    """
    out_dir = out_dir or new_scratch_path(spark, "archive")
    if id_file:
        lines = text.read_numbered_lines(spark, id_file)
    else:
        lines = open_tables(spark, data_dir)["user_id_lines"]
    error_dir = next_available_path(spark, f"{out_dir}/invalid_lines")
    if error_count := save(archive.invalid_lines(lines), error_dir).count():
        log.error("%d lines hold no user id; see %s", error_count, error_dir)
    users = archive.assign_shards(lines)
    responses = materialize(
        archive.with_latest_wall_responses(users, read_raw_responses(spark, data_dir))
    )
    pending_users = responses.filter("response_id IS NULL").select("user_id").distinct()
    text.write_id_list(
        pending_users, next_available_path(spark, f"{out_dir}/unanswered")
    )
    text.archive_responses(responses, archive_dir or f"{out_dir}/shards")
    return responses


def load_wall_archive(
    spark: SparkSession,
    archive_dir: str,
    *,
    tz: str = "UTC",
    out_dir: str | None = None,
) -> DataFrame:
    """Load a text archive of raw wall response bodies into table ``posts`` under ``out_dir``.

    Lines without a list of posts go to ``quarantine`` with the reason. Reruns write to new paths
    with a numeric suffix, e.g. ``posts-2``.
    """
    out_dir = out_dir or new_scratch_path(spark, "archived-posts")
    parsed = materialize(archive.parse_archive(text.read_archive(spark, archive_dir)))
    invalid = parsed.filter("status IS NOT NULL").drop("items")
    save(invalid, next_available_path(spark, f"{out_dir}/quarantine"))
    return save(
        archive.archived_posts(parsed, tz),
        next_available_path(spark, f"{out_dir}/posts"),
    )


def archive_landing(
    spark: SparkSession,
    landing_dir: str,
    *,
    id_file: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest a landing directory, archive the walls of users in ``id_file`` and load their posts.

    Writes ``ingested``, ``archive`` and ``loaded`` under ``out_dir``. Reruns ingest only new data
    and append to the archive. Reads the archive back to report the distinct lines per shard.
    """
    if not id_file:
        raise ValueError("pass id_file: a text file with one user id per line")
    out_dir = out_dir or new_scratch_path(spark, "walls")
    ingest_landing(spark, landing_dir, out_dir=f"{out_dir}/ingested")
    archive_user_walls(
        spark, f"{out_dir}/ingested", id_file=id_file, out_dir=f"{out_dir}/archive"
    )
    load_wall_archive(spark, f"{out_dir}/archive/shards", out_dir=f"{out_dir}/loaded")
    return archive.summarise_archive(
        text.read_archive(spark, f"{out_dir}/archive/shards")
    )


def _load_history(
    table: str,
    rows: DataFrame,
    responses: DataFrame,
    out_dir: str | None,
    by: str = "scan_id",
) -> DataFrame:
    """Replace every partition covered by ``responses``, even those that now produce no rows.

    ``out_dir`` is a state store, so old rows are replaced atomically and no file is overwritten.
    """
    partitions = responses.selectExpr(f"collect_set(string({by}))").first()[0]

    def load(txn: StateTransaction) -> None:
        txn.replace_partitions(table, rows, by, partitions)

    return StateFolder(rows.sparkSession, out_dir).apply(
        table, {"load": load}, uuid4()
    )[table]


def _read_responses(
    spark: SparkSession, data_dir: str, method: str, first_scan: int | None = None
) -> DataFrame:
    return open_tables(spark, data_dir, first_scan)["responses"].filter(
        F.col("method") == method
    )


def load_post_history(
    spark: SparkSession,
    data_dir: str,
    *,
    tz: str = "UTC",
    first_scan: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load all post snapshots into ``post_history``; a reloaded scan replaces only its own rows."""
    responses = _read_responses(spark, data_dir, "wall", first_scan)
    snapshots = flatten.flatten_posts(parse_replies(responses, "wall"), tz)
    rows = snapshots.select(*flatten.LISTING_ORDER, *get_column_names("posts"))
    return _load_history("post_history", rows, responses, out_dir)


def load_reaction_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_scan: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load distinct likes and reposts per scan into ``reaction_history``, even if incomplete."""
    responses = _read_responses(spark, data_dir, "reactions", first_scan)
    pages = flatten.extract_reaction_pages(parse_replies(responses, "reactions"))
    rows = dedupe_reactions(flatten.flatten_reactions(pages), per=["scan_id"])
    return _load_history("reaction_history", rows, responses, out_dir)


def load_group_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load per-scan group snapshots into ``group_history``, with renames, bans and growth."""
    responses = _read_responses(spark, data_dir, "groups")
    entries = flatten.flatten_groups(parse_replies(responses, "groups"))
    rows = history.group_history(entries, open_tables(spark, data_dir)["group_info"])
    return _load_history("group_history", rows, responses, out_dir)


def backfill_member_changes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild enter and exit events by diffing all complete member scans in run order.

    Unlike a refresh, this never skips late-arriving scans. Writes ``member_history`` partitioned
    by day; a rerun replaces those partitions.
    """
    tables = open_tables(spark, data_dir)
    responses = _read_responses(spark, data_dir, "members")
    batches = materialize(parse_replies(responses, "members"))
    scan_pairs = materialize(
        history.with_previous_scan_id(
            audits.audit_members(batches).filter("is_complete")
        )
    )
    scanned_members = flatten.flatten_members(batches)
    changes = history.diff_consecutive_scans(
        scanned_members, scan_pairs, tables["group_members"]
    )
    response_times = responses.selectExpr("run_time AS action_dt")
    return _load_history(
        "member_history", changes, response_times, out_dir, by="date(action_dt)"
    )
