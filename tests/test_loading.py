import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from flocklens.plans import loading
from flocklens.sources import landing, text
from flocklens.sources.tables import open_tables
from tests.support import Answers, at, item, page, rows, write_tables


def read_output_lines(path: Path) -> list[str]:
    return [
        line
        for f in sorted(path.glob("part-*"))
        for line in f.read_text().split("\n")[:-1]
    ]


def test_read_id_list_keeps_duplicates_and_rejects_blank_lines(spark, tmp_path):
    (tmp_path / "good").write_text(" 12 \n7\r\n7\n")
    (tmp_path / "bad").write_text("12\n\n7\n")
    assert rows(text.read_id_list(spark, str(tmp_path / "good"))) == [(7,), (7,), (12,)]
    with pytest.raises(SparkRuntimeException, match="not a user id"):
        text.read_id_list(spark, str(tmp_path / "bad")).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    (tmp_path / "ids").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    lines_df = text.read_numbered_lines(spark, str(tmp_path / "ids"))
    assert rows(lines_df) == [(n, str(n)) for n in range(1, 1001)]


def test_archive_shards_in_list_order_appends_and_round_trips(spark, tmp_path):
    responses, users = Answers(), range(2001, 0, -1)
    for user in users:
        body = {
            "response": {"items": [item(1, "03-01", owner_id=user, text="ё\u2028🎈")]}
        }
        responses.add(1, "dump", user, json.dumps(body, ensure_ascii=False))
    responses.add(2, "dump", 1, '{"error":{}}')
    bodies = [response[-1] for response in (*responses[:2000], responses[-1])]
    (tmp_path / "ids").write_text("".join(f"{line}\n" for line in ["x", *users, 9999]))
    data_dir = write_tables(tmp_path / "in", responses=responses)
    archive = tmp_path / "archive"
    options = {"id_file": str(tmp_path / "ids"), "archive_dir": str(archive)}

    loading.archive_user_walls(
        spark, data_dir, out_dir=str(tmp_path / "out"), **options
    )
    shards = [read_output_lines(archive / f"shard={n}") for n in range(3)]
    assert shards == [bodies[:999], bodies[999:1999], bodies[1999:]]
    assert read_output_lines(tmp_path / "out/unanswered") == ["9999"]
    assert rows(spark.read.parquet(str(tmp_path / "out/invalid_lines"))) == [(1, "x")]

    loading.archive_user_walls(spark, data_dir, **options)
    posts_df = loading.load_wall_archive(
        spark, str(archive), out_dir=str(tmp_path / "posts")
    )
    assert rows(posts_df, "source_id", "copies") == [
        (user, 2) for user in range(2, 2002)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "posts/quarantine"))
    assert rows(quarantine_df, "status") == [("api_error",)] * 2


def test_ingestion_quarantines_invalid_records_and_is_idempotent(
    spark, table, tmp_path
):
    responses = Answers()
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    superseded = responses.members(1, 1, [1])
    responses.append(responses.members(1, 1, [2]))
    responses.add(2, "dump", 5, '{"response":{"count":0,"items":[],"text":"ё🎈"}}')
    responses.add(1, "friends", 5, "[]")
    landing.write_responses(table("responses", responses[1:]), str(landing_dir))
    # Synthetic bad input: a corrupt line and a response with no request metadata.
    bad_lines = '{"response_id": 9, "bo\n{"a": 1, "response": {"count": 0}}\n'
    (landing_dir / "stray.json").write_text(bad_lines)
    invalid_df = landing.read_responses(spark, str(landing_dir)).filter(
        "response_id IS NULL"
    )
    assert rows(invalid_df, "is_corrupt", "body") == [
        (False, '{"count":0}'),
        (True, None),
    ]

    loading.ingest_landing(spark, str(landing_dir), out_dir=out_dir)
    landing.write_responses(table("responses", [superseded]), str(landing_dir))
    report_df = loading.ingest_landing(spark, str(landing_dir), out_dir=out_dir)
    assert rows(report_df, "response_id", "deliveries", "status") == [
        (1, 1, "superseded"),
        (2, 2, "reply"),
        (4, 1, "reply"),
        (5, 1, "wrong_shape"),
    ]
    assert rows(
        open_tables(spark, out_dir)["responses"], "method", "scan_id", "body"
    ) == [
        ("dump", 2, '{"count":0,"items":[],"text":"ё🎈"}'),
        ("members", 1, responses[1][-1]),
    ]
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == 1
    assert spark.read.parquet(f"{out_dir}/bad_lines").count() == 2


def test_reloading_scan_overwrites_only_that_scan(spark, tmp_path):
    initial = Answers()
    rerun = Answers()
    out_dir = str(tmp_path / "out")
    initial.wall(1, 5, [item(1, "03-01")])
    initial.wall(2, 5, [item(2, "03-01")])
    rerun.wall(2, 5, [item(3, "03-01")])
    for name, responses in (("first", initial), ("again", rerun)):
        data_dir = write_tables(tmp_path / name, responses=responses)
        history_df = loading.load_post_history(
            spark, data_dir, tz="Asia/Tokyo", out_dir=out_dir
        )
    assert rows(history_df, "scan_id", "post_id", "posted_dt_precise") == [
        (1, 1, at("03-01 09:00")),
        (2, 3, at("03-01 09:00")),
    ]


def test_backfill_skips_failed_scans_and_is_idempotent(spark, tmp_path):
    responses = Answers()
    responses.members(3, 1, [])
    responses.members(2, 1, [9], count=2)
    responses.members(1, 1, [1, 2])
    data_dir = write_tables(
        tmp_path / "in", responses=responses, group_members=[(1, 1)]
    )
    for _ in range(2):
        log_df = loading.backfill_member_changes(
            spark, data_dir, out_dir=str(tmp_path / "out")
        )
    assert rows(log_df, "scan_id", "user_id", "action_type") == [
        (1, 2, "enter"),
        (3, 1, "exit"),
        (3, 2, "exit"),
    ]


@pytest.mark.parametrize(
    "load", [loading.load_post_history, loading.load_reaction_history]
)
def test_empty_retry_deletes_previously_loaded_scan_rows(spark, tmp_path, load):
    responses, counts = Answers(), []
    for items, actors in (([item(1, "03-01")], [7]), ([], [])):
        responses.wall(1, 5, items)
        responses.reactions(1, 5, "likes", [page(1, actors)])
        data_dir = write_tables(tmp_path / f"in{len(responses)}", responses=responses)
        counts.append(load(spark, data_dir, out_dir=str(tmp_path / "out")).count())
    assert counts == [1, 0]


def test_backfill_handles_late_arriving_scans_and_invalidating_retries(spark, tmp_path):
    responses, logs = Answers(), []
    for scan_id, count in ((2, 2), (1, 2), (1, 9)):
        responses.members(scan_id, 1, [1, 2], count)
        path = write_tables(
            tmp_path / str(len(logs)), responses=responses, group_members=[(1, 1)]
        )
        log_df = loading.backfill_member_changes(
            spark, path, out_dir=str(tmp_path / "out")
        )
        logs.append(rows(log_df, "scan_id", "user_id"))
    assert logs == [[(2, 2)], [(1, 2)], [(2, 2)]]


def test_archive_landing_preserves_raw_bodies_and_appends_on_rerun(
    spark, table, tmp_path
):
    responses = Answers()
    landing_dir = str(tmp_path / "landing")
    out_dir = tmp_path / "out"
    wall = {"count": 1, "items": [item(1, "03-01", likes=3, owner_id=5)]}
    responses.add(1, "dump", 5, {"response": wall})
    # Synthetic bad input: an API error and a truncated body.
    responses.add(1, "dump", 6, '{"error": {}}')
    responses.add(1, "dump", 7, '{"response": {"cou')
    landing.write_responses(table("responses", responses), landing_dir)
    (tmp_path / "ids").write_text("5\n6\n7\n")
    options = {"id_file": str(tmp_path / "ids"), "out_dir": str(out_dir)}
    for _ in range(2):
        report_df = loading.archive_landing(spark, landing_dir, **options)
    assert (
        read_output_lines(out_dir / "archive/shards/shard=0")
        == [row[-1] for row in responses] * 2
    )
    assert rows(report_df.drop("body")) == [
        (0, 2, False, 1, 3),
        *[(0, 2, True, 0, 0)] * 2,
    ]
    posts_df = spark.read.parquet(str(out_dir / "loaded/posts-2"))
    assert rows(posts_df, "source_id", "likes", "copies") == [(5, 3, 2)]
    assert (
        rows(landing.read_raw_responses(spark, str(out_dir / "ingested"))) == responses
    )
