from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flocklens.cli import main
from flocklens.operators import audits
from flocklens.plans import refresh, refresh_steps
from flocklens.sources.state import StateFolder
from flocklens.sources.tables import Tables, open_tables
from tests.support import (
    Answers,
    at,
    make_subscription_entry,
    item,
    page,
    rows,
    write_tables,
)

SCAN_TIME = at("04-01 03:00")


def make_responses():
    responses = Answers()
    responses.members(1, 1, [2, 3])
    responses.members(2, 1, [2], count=5)
    responses.members(1, 7, [3, 8])
    responses.add(
        1,
        "subscriptions",
        None,
        [make_subscription_entry(u, groups=[7]) for u in (1, 2, 3)],
    )
    responses.add(
        1,
        "groups",
        None,
        [{"id": 7, "name": "n", "screen_name": "s", "members_count": 4}],
    )
    responses.wall(1, -1, [item(1, "03-31", likes=2)])
    responses.reactions(1, -1, "likes", [page(1, [5, 6])])
    responses.reactions(1, -1, "copies", [page(1, [], count=1001)])
    return responses


def write_inputs(input_dir, responses):
    return write_tables(
        input_dir,
        responses=responses,
        monitored_groups=[(1, 1, 1)],
        group_members=[(1, 1), (1, 2), (1, 2)],
        group_growth=[(1, 1, "enter", at("01-01"))],
        subscriptions=[(2, 1, 9), (2, 0, 9)],
        posts=[(1, 0, 1, None, 1, None, -1, 0, 0, at("03-31"), None)],
        reactions=[
            (1, 4, 1, 1, 1, 0, None),
            (1, 5, 1, 1, 1, 0, None),
            (0, 4, 1, 1, 1, 0, None),
        ],
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(tmp_path / "in", make_responses())


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


def stop(run):
    raise InterruptedError


def test_cycle_chains_job_outputs_and_is_idempotent(spark, data_dir, state_dir):
    for _ in range(2):
        main(["refresh", "--input", data_dir, "--state", state_dir])
    tables = open_tables(spark, state_dir)
    assert rows(tables["group_members"]) == [(1, 2), (1, 3)]
    assert rows(tables["group_growth"]) == [
        (1, 1, "enter", at("01-01")),
        (1, 1, "exit", SCAN_TIME),
        (1, 3, "enter", SCAN_TIME),
    ]
    assert rows(tables["subscriptions"]) == [(2, 0, 9), (2, 1, 7), (3, 1, 7)]
    assert tables["subscription_changes"].count() == 3
    assert rows(tables["group_info"]) == [(7, "n", "s", 4)]
    assert rows(tables["posts"], "likes") == [(2,)]
    assert rows(tables["reactions"], "is_like", "actor_id", "first_seen_dt") == [
        (0, 4, None),
        (1, 5, None),
        (1, 6, SCAN_TIME),
    ]
    assert rows(tables["members_audit"].filter("NOT is_complete"), "scan_id") == [(2,)]
    assert rows(tables["reactions_audit"].filter("NOT is_gapless"), "kind") == [
        ("copies",)
    ]
    second_cycle_df = tables["cycle_history"].filter("version = 2")
    assert rows(second_cycle_df, "rows_added", "rows_removed") == [(0, 0)] * 6


def test_cycle_runs_each_table_lookup_and_scan_selection_once(
    spark, data_dir, monkeypatch
):
    calls, original_lookup = Counter(), Tables.lookup
    monkeypatch.setattr(
        Tables,
        "lookup",
        lambda *args: calls.update([args[1]]) or original_lookup(*args),
    )
    for selector in audits.latest_complete_scans, audits.latest_gapless_lists:
        monkeypatch.setattr(
            audits,
            selector.__name__,
            lambda audit, f=selector: calls.update([f.__name__]) or f(audit),
        )
    refresh.run_refresh_cycle(spark, data_dir)
    expected_calls = [
        "group_info",
        "posts",
        "reactions",
        "latest_complete_scans",
        "latest_gapless_lists",
    ]
    assert calls == Counter(expected_calls)


def test_resumed_cycle_counts_handle_duplicates_and_nulls(spark, tmp_path, state_dir):
    responses = make_responses()
    # Synthetic wall page containing an item with a null ID.
    responses.wall(1, -1, [item(None, "03-31")], offset=100)
    post = (1, 0, 1, None, 1, None, -1, 0, 0, at("03-31"), None)
    input_dir = write_tables(
        tmp_path / "in",
        responses=responses,
        monitored_groups=[(1, 1, 1)],
        group_members=[
            (1, 1),
            (1, 1),
            (1, 2),
            (1, None),
            (None, 4),
            (None, 4),
            (5, 5),
            (5, 5),
        ],
        group_growth=[(1, 1, "exit", SCAN_TIME)] * 2 + [(1, 2, "enter", None)],
        subscriptions=[(2, 1, 9), (2, 1, None), (2, 0, 9), (2, 0, 9), (None, 1, 9)],
        group_info=[(7, "m", None, None), (None, None, None, None)],
        posts=[post, post],
        reactions=[
            (1, 5, 1, 1, 1, 0, first_seen) for first_seen in (at("03-01"), at("03-02"))
        ]
        + [(1, None, 1, 1, 1, 0, None), (1, 5, 1, None, 1, 0, None)],
    )
    steps = {**refresh.build_cycle_steps(refresh.CYCLE_JOBS), "record": stop}
    with pytest.raises(InterruptedError):
        StateFolder(spark, state_dir, input_dir).apply("cycle", steps, 1)
    assert rows(refresh.run_refresh_cycle(spark, input_dir, state_dir=state_dir)) == [
        ("group_growth", 2, 4, 2, 0),
        ("group_info", 2, 2, 1, 1),
        ("group_members", 5, 4, 1, 2),
        ("posts", 1, 1, 1, 1),
        ("reactions", 4, 3, 1, 2),
        ("subscriptions", 4, 4, 2, 2),
    ]


def test_cycle_reports_row_counts_for_skipped_jobs(spark, data_dir):
    summary_df = refresh.run_refresh_cycle(spark, data_dir, jobs=["groups"])
    row_counts = zip(refresh.STATE, (2, 1, 2, 0, 1, 3), strict=True)
    assert rows(summary_df) == sorted(
        (table, count, count, 0, 0) for table, count in row_counts
    )


def test_cycle_writes_nothing_on_input_schema_mismatch(spark, data_dir, tmp_path):
    pq.write_table(pa.table({"group_id": ["1"]}), f"{data_dir}/group_members.parquet")
    with pytest.raises(ValueError, match="group_id is string.*user_id is missing"):
        refresh.run_refresh_cycle(spark, data_dir, state_dir=str(tmp_path / "state"))
    assert not (tmp_path / "state").exists()


def test_member_refresh_resumes_from_staged_data(spark, tmp_path, state_dir):
    responses = make_responses()
    data_dir = write_inputs(tmp_path / "in", responses)
    steps = refresh_steps.build_member_steps(lambda run: None)
    with pytest.raises(InterruptedError):
        StateFolder(spark, state_dir, data_dir).apply(
            "members", {**steps, "merge_members": stop}
        )
    assert (
        StateFolder(spark, state_dir, data_dir).current()["group_growth"].count() == 1
    )

    responses.members(3, 1, [9])
    write_inputs(tmp_path / "in", responses)
    refresh.refresh_members(spark, data_dir, state_dir=state_dir)
    tables = open_tables(spark, state_dir)
    assert rows(tables["group_members"]) == [(1, 2), (1, 3)]
    assert tables["group_growth"].count() == 3


def test_posts_and_reactions_are_committed_atomically(spark, data_dir, state_dir):
    store = StateFolder(spark, state_dir, data_dir)
    steps = refresh_steps.build_wall_steps([-1])
    with pytest.raises(InterruptedError):
        store.apply("walls", {**steps, "merge_reactions": stop})
    assert rows(store.current()["posts"], "likes") == [(1,)]
    store.apply("walls", {**steps, "stage_walls": stop, "merge_posts": stop})
    assert rows(store.current()["posts"], "likes") == [(2,)]
    assert rows(store.current()["reactions"].filter("is_like = 1"), "actor_id") == [
        (5,),
        (6,),
    ]


def test_scans_before_first_scan_are_skipped(spark, data_dir, state_dir):
    report_df = refresh.refresh_members(
        spark, data_dir, first_scan=2, state_dir=state_dir
    )
    assert rows(report_df, "status") == [("kept",)] * 2
    assert open_tables(spark, state_dir)["responses"].count() == len(make_responses())


def test_subscription_refresh_is_scoped_to_users_view(spark, data_dir, frame):
    frame("user_id", [(3,)]).createOrReplaceTempView("wanted")
    report_df = refresh.refresh_subscriptions(spark, data_dir, users_view="wanted")
    assert rows(report_df.filter("status <> 'kept'")) == [(3, 1, 7, "enter", SCAN_TIME)]


def test_resumed_audience_extension_does_not_duplicate_log_rows(
    spark, data_dir, state_dir
):
    steps = {
        **refresh.build_audience_extension_steps(1, "2024-04-08"),
        "merge_members": stop,
    }
    with pytest.raises(InterruptedError):
        StateFolder(spark, state_dir, data_dir).apply(
            "extension", steps, (1, "2024-04-08")
        )
    scores_df = refresh.extend_audience(
        spark, data_dir, run_time="2024-04-08", state_dir=state_dir
    )
    assert rows(scores_df) == [(3, 7, 0.5, 2, 0.5), (8, 7, 0.5, 2, 0.5)]
    tables = open_tables(spark, state_dir)
    assert tables["group_growth"].count() == 5
    assert rows(tables["similar_group_runs"], "group_id", "run_time") == [
        (7, at("04-08"))
    ]


def test_audience_extension_without_similar_groups_refreshes_only_home_group(
    spark, data_dir, state_dir
):
    assert refresh.extend_audience(
        spark, data_dir, home_group=7, state_dir=state_dir
    ).isEmpty()
    members_df = open_tables(spark, state_dir)["group_members"].distinct()
    assert rows(members_df) == [(1, 1), (1, 2), (7, 3), (7, 8)]


def test_audience_extension_without_responses_uses_stored_tables(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        group_members=[(1, 1), (1, 2), (7, 5)],
        subscriptions=[(1, 1, 7), (2, 1, 7)],
        group_info=[(7, None, None, 8)],
    )
    assert rows(refresh.extend_audience(spark, input_dir)) == [(5, 7, 0.25, 1, 0.25)]
