from flocklens.plans import quality
from tests.support import Answers, page, rows, write_tables


def test_member_audit_counts_distinct_ids_and_photo_audit_includes_duplicates(
    spark, tmp_path
):
    responses = Answers()
    responses.members(1, 1, [1, 2, 2], count=2)
    responses.members(1, 2, [1, 2, 2], count=3)
    responses.members(1, 3, [], count=0)
    responses.add(1, "members", 4, None)
    for count in (2, 3):
        responses.add(
            1,
            "photos",
            count,
            {"count": count, "items": [{"id": n} for n in (1, 2, 2)]},
        )
    data_dir = write_tables(tmp_path, responses=responses)
    assert rows(quality.audit_member_scans(spark, data_dir)) == [
        (1, 1, 1, 2, 2, True),
        (1, 2, 1, 2, 3, False),
        (1, 3, 1, 0, 0, True),
        (1, 4, 0, 0, None, False),
    ]
    assert rows(quality.audit_photo_scans(spark, data_dir)) == [
        (1, 2, 3, 2, 2, False),
        (1, 3, 3, 2, 3, True),
    ]


def test_pagination_gap_detection_uses_count_from_last_page(spark, tmp_path):
    responses = Answers()
    missing_middle_page = [page(1, [1], 900), page(1, [2], 3000, offset=2000)]
    reduced_count = [page(2, [1], 5000), page(2, [], 2000, offset=1000)]
    missing_first_page = [page(3, [], 0, offset=1000)]
    responses.reactions(
        1,
        -1,
        "likes",
        [*missing_middle_page, *reduced_count, *missing_first_page, page(4, [])],
    )
    responses.members(1, 7, [1], count=3001, last_offset=1000)
    data_dir = write_tables(tmp_path, responses=responses)
    assert rows(
        quality.audit_reaction_lists(spark, data_dir), "post_id", "is_gapless"
    ) == [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
    ]
    assert rows(quality.missing_pages(spark, data_dir)) == [
        ("members", 1, 7, None, None, 2000),
        ("members", 1, 7, None, None, 3000),
        ("reactions", 1, -1, "likes", 1, 1000),
        ("reactions", 1, -1, "likes", 3, 0),
    ]
