from operator import methodcaller
from types import SimpleNamespace

import pytest

from flocklens.sources import scratch, state
from flocklens.sources.state import StateFolder
from flocklens.sources.tables import get_latest_version, open_tables
from tests.support import rows, write_tables


@pytest.fixture
def folder(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", group_members=[(1, 1), (2, 2), (3, 3)])
    return StateFolder(spark, str(tmp_path / "state"), data_dir)


def test_replace_keys_keeps_latest_rows_per_key(folder, frame, monkeypatch):
    monkeypatch.setattr(state, "BUCKET_UNIT_BYTES", 10)
    expected = {1: [1], 2: [2], 3: [3]}
    for group_id, user_ids in [
        (1, [5]),
        (2, []),
        (1, [6, 7]),
        (1, [8]),
        (4, [9]),
        (1, []),
    ]:
        updates_df = frame(
            "group_id user_id", [(group_id, user_id) for user_id in user_ids]
        )
        keys_df = frame("group_id", [(group_id,)]).selectExpr("int(group_id)")
        folder.apply(
            "job",
            {
                "step": methodcaller(
                    "replace_keys", "group_members", updates_df, keys_df
                )
            },
        )
        expected[group_id] = user_ids
        tables = folder.current()
        assert rows(tables["group_members"]) == [
            (g, u) for g in expected for u in expected[g]
        ]
        first_group_df = tables.lookup("group_members", frame("group_id", [(1,)]))
        assert rows(first_group_df) == [(1, user_id) for user_id in expected[1]]
    assert get_latest_version(folder.spark, folder.folder) == 6
    assert tables.locations["group_members"].buckets >= state.MIN_BUCKETS

    active_dirs = folder.current().folders("group_members")
    obsolete_dirs = tuple(folder.obsolete_folders())
    assert rows(folder.spark.read.parquet(*active_dirs)) == [(3, 3), (4, 9)]
    assert obsolete_dirs and not any(
        path.startswith(obsolete_dirs) for path in active_dirs
    )


def test_small_update_rewrites_one_bucket_and_reads_need_no_merge(spark, folder, frame):
    def replace_members(members_df):
        step = methodcaller(
            "replace_keys", "group_members", members_df, members_df.select("group_id")
        )
        return folder.apply("job", {"step": step})

    replace_members(
        spark.range(400_000).selectExpr(
            "id % 1000 AS group_id", "xxhash64(id) AS user_id"
        )
    )
    previous_dirs = set(
        replace_members(frame("group_id user_id", [(5, 1)])).folders("group_members")
    )
    run = replace_members(frame("group_id user_id", [(6, 1)]))
    assert (
        len(previous_dirs) >= 8
        and len(previous_dirs - set(run.folders("group_members"))) == 1
    )

    full_df = run["group_members"]
    group_df = run.lookup("group_members", frame("group_id", [(6,)]))
    assert (full_df.count(), rows(group_df)) == (400_000 - 2 * 399, [(6, 1)])
    assert len(group_df.inputFiles()) <= len(full_df.inputFiles()) / 8
    plan = full_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Join", "Exchange", "Union"))


def test_appends_do_not_rewrite_rows_until_compaction(spark, folder, frame):
    for user_id in range(30):
        append_step = methodcaller(
            "append", "group_members", frame("group_id user_id", [(9, user_id)])
        )
        folder.apply("job", {"append": append_step})
    all_rows = rows(folder.current()["group_members"])
    assert all_rows[3:] == [(9, user_id) for user_id in range(30)]
    assert (
        rows(spark.read.parquet(f"{folder.folder}/runs/*/group_members-*")) == all_rows
    )

    (compacted_dir,) = folder.compact().folders("group_members")
    assert rows(spark.read.parquet(compacted_dir)) == all_rows
    assert len(folder.obsolete_folders()) == 31


def test_failed_run_stays_uncommitted_and_resumes_from_failed_step(
    spark, folder, frame
):
    calls = []

    def append_member(run):
        calls.append("add")
        run.append("group_members", frame("group_id user_id", [(4, 4)]))

    with pytest.raises(ZeroDivisionError):
        folder.apply("job", {"add": append_member, "finish": lambda run: 1 / 0})
    assert folder.current()["group_members"].count() == 3
    assert folder.obsolete_folders() == []
    folder.apply("job", {"add": append_member, "finish": lambda run: None})
    assert calls == ["add"]
    assert open_tables(spark, folder.folder)["group_members"].count() == 4


def test_run_restarts_from_first_step_when_settings_change(folder):
    calls = []
    with pytest.raises(ZeroDivisionError):
        folder.apply(
            "job", {"first": calls.append, "second": lambda run: 1 / 0}, settings=[1]
        )
    folder.apply(
        "job", {"first": calls.append, "second": lambda run: None}, settings=[2]
    )
    assert len(calls) == 2


def test_dataframe_settings_are_compared_by_content(folder, frame):
    calls = []
    steps = {"first": calls.append, "second": lambda run: 1 / 0}
    for group_ids in ([1], [2], [2, 2]):
        with pytest.raises(ZeroDivisionError):
            folder.apply(
                "job",
                steps,
                settings=(frame("group_id", [(g,) for g in group_ids]), "UTC"),
            )
    assert len(calls) == 2


def test_concurrent_write_conflict_fails_later_commit(folder):
    with pytest.raises(FileExistsError):
        folder.apply("slow", {"wait": lambda run: folder.apply("fast", {})})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
