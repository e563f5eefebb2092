from flocklens.plans import campaigns
from tests.support import at, rows, write_tables


def test_report_counts_joined_rows_and_sorts_by_rate_descending(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        campaign_lists=[(u, "spring", None) for u in (1, 2, 2, 3, 4, 5)]
        + [(6, "Spring", None)],
        group_growth=[
            (9, user, "enter", at("01-01")) for user in (1, 1, 2, 3, 4, 5, 6)
        ],
        user_scores=[
            (1, 10, 0.5, 8, None),
            (2, 10, 0.5, 8, None),
            (3, 20, 0.5, 4, None),
            (4, 30, 0.25, 1, None),
        ],
    )
    assert campaigns.campaign_report(
        spark, data_dir, list_name="spring", home_group=9
    ).collect() == [
        (30, 0.25, 1, 1, 1.0, 3),
        (10, 0.5, 4, 8, 0.5, 1),
        (20, 0.5, 1, 4, 0.25, 1),
        (None, None, 1, None, None, 4),
    ]


def test_conversion_window_excludes_send_time_and_includes_two_week_boundary(
    spark, tmp_path
):
    join_times = ["02-01", "02-01 12:00", "02-15", "02-15 00:00:01"]
    data_dir = write_tables(
        tmp_path,
        campaign_lists=[(user, "a", at("02-01")) for user in range(4)],
        group_growth=[
            (1, user, "enter", at(time)) for user, time in enumerate(join_times)
        ],
    )
    assert rows(campaigns.campaign_comparison(spark, data_dir)) == [
        ("a", 4, 2, 0.5, (12 + 336) / 2)
    ]


def test_writes_one_id_list_per_tile_sorted_by_score_descending(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        user_scores=[(user, 2, user / 10, 1, None) for user in range(1, 8)],
        group_members=[(1, 7)],
        campaign_lists=[(6, None, None), (None, "a", None)],
    )
    campaigns.next_campaign_lists(spark, data_dir, tiles=2, out_dir=str(tmp_path))
    files = (sorted(tmp_path.glob(f"lists/tile={tile}/part-*")) for tile in (1, 2))
    assert ["".join(f.read_text() for f in parts) for parts in files] == [
        "5\n4\n3\n",
        "2\n1\n",
    ]
