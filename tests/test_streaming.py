"""Each test writes input files in batches, restarting its stream from the checkpoint after each."""

import pyarrow.parquet as pq
import pytest

from flocklens.cli import main
from flocklens.plans import campaigns, quality, refresh
from flocklens.sources.landing import read_file_stream, write_responses
from flocklens.sources.state import StateFolder
from flocklens.sources.tables import get_latest_version, open_tables
from flocklens.streaming import members, monitors, subscriptions, walls
from tests.support import (
    Answers,
    make_arrow_table,
    at,
    make_subscription_entry,
    item,
    page,
    rows,
    write_tables,
)


class StreamHarness:
    def __init__(self, spark, base_dir, start_stream, **stored):
        self.spark = spark
        self.folder = base_dir
        self.start = start_stream
        self.waves = 0
        data_dir = write_tables(base_dir / "in", **stored)
        self.state = StateFolder(spark, str(base_dir / "state"), data_dir)

    def land(self, **records_by_table):
        """Write a file per non-empty input, run the stream to completion and return the current tables."""
        self.waves += 1
        for name, records in records_by_table.items():
            (self.folder / name).mkdir(exist_ok=True)
            if records:
                path = self.folder / name / f"{self.waves}.parquet"
                pq.write_table(make_arrow_table(name, records), path)
        streams = (
            read_file_stream(self.spark, str(self.folder / n), n, "parquet")
            for n in records_by_table
        )
        self.start(*streams, self.state).awaitTermination()
        return self.state.current()


def test_member_stream_applies_latest_complete_scan(spark, tmp_path):
    initial_tables = {
        "monitored_groups": [(1, 1, 0)],
        "group_members": [(1, 1), (1, 2)],
    }
    harness = StreamHarness(
        spark, tmp_path, members.stream_member_changes, **initial_tables
    )
    responses = Answers()
    change_columns = ["scan_id", "user_id", "action_type"]

    tables = harness.land(
        responses=[responses.members(2, 1, [2], count=2), responses.members(2, 8, [1])]
    )
    assert rows(tables["member_changes"]) == []
    assert rows(tables["group_members"]) == [(1, 1), (1, 2)]

    last_page = responses.members(2, 1, [3], count=2, offset=1000)
    stale_scan = responses.members(1, 1, [1])
    tables = harness.land(responses=[last_page, stale_scan, responses[0]])
    assert rows(tables["member_changes"], *change_columns) == [
        (2, 1, "exit"),
        (2, 3, "enter"),
    ]
    assert rows(tables["group_members"]) == [(1, 2), (1, 3)]

    inconsistent_retry = responses.members(2, 1, [3], count=9, offset=1000)
    tables = harness.land(responses=[inconsistent_retry])
    assert rows(tables["member_changes"], *change_columns) == [(1, 2, "exit")]
    assert rows(tables["group_members"]) == [(1, 1)]


def test_newer_scan_takes_precedence_over_late_response_until_invalidated(
    spark, tmp_path
):
    start_stream = subscriptions.stream_subscriptions
    responses = Answers()
    harness = StreamHarness(
        spark, tmp_path, start_stream, subscriptions=[(1, 1, 5), (2, 1, 5)]
    )

    def ingest_scan(scan_id, *entries):
        tables = harness.land(
            responses=[responses.add(scan_id, "subscriptions", None, entries)]
        )
        return rows(subscriptions.get_subscriptions_with_scans(tables))

    assert ingest_scan(
        2,
        make_subscription_entry(1, groups=[7, 7]),
        make_subscription_entry(2, groups=[]),
    ) == [(1, 1, 7, 2)]
    assert ingest_scan(1, make_subscription_entry(1, groups=[6], users=[6])) == [
        (1, 0, 6, 1),
        (1, 1, 7, 2),
    ]
    assert ingest_scan(2, False) == [(1, 0, 6, 1), (1, 1, 6, 1), (2, 1, 5, None)]
    harness.land(responses=[responses.members(3, 1, [1])])
    assert get_latest_version(spark, harness.state.folder) == 3


def test_reactions_are_deferred_until_post_arrives(spark, tmp_path):
    initial_reactions = [
        (1, 4, 1, 1, 9, 0, at("03-31")),
        (1, 5, 1, 1, 9, 0, at("03-31")),
    ]
    harness = StreamHarness(
        spark, tmp_path, walls.stream_wall_updates, reactions=initial_reactions
    )
    responses = Answers()

    tables = harness.land(
        responses=[responses.reactions(1, -1, "likes", [page(9, [5, 6])])]
    )
    assert (rows(tables["posts"]), rows(tables["reactions"])) == ([], initial_reactions)

    tables = harness.land(
        responses=[responses.wall(1, -1, [item(9, "03-31"), item(1, "01-01")])]
    )
    assert rows(walls.get_posts_with_scans(tables), "post_id", "last_scan_id") == [
        (9, 1)
    ]
    assert rows(tables["reactions"]) == [
        initial_reactions[1],
        (1, 6, 1, 1, 9, 0, at("04-01 03:00")),
    ]

    tables = harness.land(responses=[responses.wall(1, -1, [])])
    assert (rows(tables["posts"]), rows(tables["reactions"])) == ([], initial_reactions)


def test_post_is_ready_after_last_reaction_page_arrives(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, walls.stream_posts_ready)
    responses = Answers()
    responses.wall(1, -1, [item(9, "03-31")])
    responses.reactions(1, -1, "copies", [page(9, []), page(8, [])])
    responses.reactions(1, -1, "likes", [page(9, [1], count=1001)])
    tables = harness.land(responses=responses)
    assert rows(walls.get_post_readiness(tables)) == [(1, -1, 9, False, True, None)]

    last_page = responses.reactions(
        1, -1, "likes", [page(9, [2], count=1001, offset=1000)], offset=1
    )
    tables = harness.land(responses=[last_page])
    assert rows(walls.get_post_readiness(tables)) == [
        (1, -1, 9, True, True, last_page[7])
    ]


def test_conversion_is_attributed_when_entry_arrives_before_send(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.stream_campaign_conversions)
    entry_event = (1, 5, "enter", at("02-02"))
    send_event = (5, "a", at("02-01"))
    harness.land(campaign_lists=[(5, "late", at("02-02"))], group_growth=[entry_event])
    tables = harness.land(
        campaign_lists=[send_event, send_event, (5, None, at("02-01"))],
        group_growth=[entry_event],
    )
    assert rows(tables["campaign_conversions"]) == [
        ("a", 5, at("02-01"), at("02-02"), 24.0)
    ]


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    def make_likes(post_id, *actor_ids):
        return [
            (1, actor_id, 1, 1, post_id, 0, at("02-01 05:00")) for actor_id in actor_ids
        ]

    def start_stream(reactions_df, store):
        return monitors.stream_trending_posts(reactions_df, store, n=1, window_days=1)

    harness = StreamHarness(spark, tmp_path, start_stream)
    original_apply = harness.state.apply

    def commit_and_crash(*args, **kwargs):
        original_apply(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patcher.setattr(harness.state, "apply", commit_and_crash)
        harness.land(reactions=make_likes(7, 1, 2, 3) + make_likes(8, 1, 2))
    tables = harness.land(reactions=make_likes(8, 3, 4))
    assert rows(tables["trending_posts"]) == [(at("02-01"), 1, -1, 8, 4)]
    assert get_latest_version(spark, harness.state.folder) == 2


def test_cli_streams_json_lines_and_deduplicates_responses(spark, table, tmp_path):
    responses = Answers()
    state_dir = str(tmp_path / "state")
    responses.add(1, "wall", 1, '{"error":1}', landed=at("04-01 09:00"))
    responses.add(1, "wall", 2, None, landed=at("04-01 09:00:00.000001"))
    path_args = [
        "--landing",
        str(tmp_path),
        "--state",
        state_dir,
        "--input",
        str(tmp_path / "in"),
    ]
    for batch in (responses[:1], responses):
        write_responses(table("responses", batch), str(tmp_path / "responses"))
        main(["stream", "landing_health", *path_args])
    health_df = open_tables(spark, state_dir)["landing_health"]
    assert rows(health_df) == [("wall", at("04-01 09:00"), 2, 1, 1, 1, 6 * 3600)]


def test_batch_refresh_and_stream_share_growth_log(spark, tmp_path):
    initial_tables = {
        "monitored_groups": [(1, 1, 0)],
        "group_members": [(1, 0)],
        "group_growth": [(1, 0, "enter", at("01-01"))],
        "campaign_lists": [(3, "wave_1", at("03-30"))],
    }
    harness = StreamHarness(
        spark, tmp_path, members.stream_member_changes, **initial_tables
    )
    responses = Answers()
    scans = [
        responses.members(scan_id, 1, list(range(scan_id + 1))) for scan_id in (1, 2, 3)
    ]
    state_dir = harness.state.folder

    harness.land(responses=scans[:1])
    batch_dir = write_tables(tmp_path / "batch", responses=scans[:2], **initial_tables)
    refresh.refresh_members(spark, batch_dir, state_dir=state_dir)
    tables = harness.land(responses=scans[1:])
    growth_log = rows(tables["group_growth"], "user_id", "action_type")
    assert growth_log == [(user_id, "enter") for user_id in range(4)]
    assert rows(campaigns.campaign_report(spark, state_dir), "entries") == [(1,)]
    assert quality.reconcile_growth_log(spark, state_dir).isEmpty()


@pytest.mark.parametrize("waves", [[(1, 2, 3)], [(1,), (2, 3)], [(3,), (1, 2)]])
def test_first_seen_timestamps_are_independent_of_batching(spark, tmp_path, waves):
    initial_reaction = (1, 4, 1, 1, 9, 0, at("03-31"))
    harness = StreamHarness(
        spark, tmp_path, walls.stream_wall_updates, reactions=[initial_reaction]
    )
    responses = Answers()
    for scan_id, actor_ids in enumerate(([5, 7], [4, 6], [4, 5, 6]), 1):
        responses.wall(scan_id, -1, [item(9, "03-31")])
        responses.reactions(scan_id, -1, "likes", [page(9, actor_ids)])
    for scan_ids in waves:
        tables = harness.land(
            responses=[response for response in responses if response[1] in scan_ids]
        )
    assert rows(tables["reactions"], "actor_id", "first_seen_dt") == [
        (4, at("03-31")),
        (5, at("04-01 03:00")),
        (6, at("04-02 03:00")),
    ]
