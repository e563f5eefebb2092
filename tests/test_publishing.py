from datetime import date
from zoneinfo import ZoneInfo

from flocklens.plans import publishing
from tests.support import Answers, at, rows, write_tables


def test_schedules_ten_photos_per_day_across_dst_transition(spark, tmp_path):
    responses = Answers()
    photo_ids = [0, 0, 1, 2, 2, *range(3, 11)]
    photos = [{"id": n, "owner_id": -4, "album_id": -3} for n in photo_ids]
    responses.add(
        1, "photos", -4, {"count": 14, "items": [{"id": 99, "album_id": 1}, *photos]}
    )
    responses.add(1, "photos", 5, {"count": 0, "items": []})
    responses.add(2, "photos", 5, {"count": 1, "items": []})
    data_dir = write_tables(
        tmp_path / "in",
        responses=responses,
        publish_requests=[
            (1, -4, -3, 7, "2024-03-30", ["-4_0", "-4_0", " -4_1", "-4_77", None]),
            (2, -4, -3, 7, "2024-02-30", None),
            (3, 5, 1, 7, "2024-03-30", None),
            (4, 6, 1, 7, "2024-03-30", []),
        ],
    )
    calendar = rows(
        publishing.publication_calendar(spark, data_dir, out_dir=str(tmp_path))
    )
    assert [row[:5] for row in calendar] == [
        (1, slot, -7, 1, f"photo-4_{photo_id}")
        for slot, photo_id in enumerate(photo_ids[2:])
    ]
    times = [at("03-30 06:44"), at("03-30 23:44"), at("03-31 06:44")]
    assert [calendar[slot][5:] for slot in (0, 9, 10)] == [
        (time, time.replace(tzinfo=ZoneInfo("Europe/Berlin")).timestamp())
        for time in times
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_requests"))
    expected_rejections = [(2, "bad_request"), (3, "incomplete"), (4, "not_scanned")]
    assert rows(rejected_df, "request_id", "status") == expected_rejections
    validated = rows(publishing.validate_publish_requests(spark, data_dir))
    assert validated[0] == (1, "ok", 13, 1, 11, date(2024, 3, 31))
