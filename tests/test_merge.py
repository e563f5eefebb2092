from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flocklens.functions.times import moment
from flocklens.operators import merge
from flocklens.operators.targets import restrict_to_targets
from tests.support import at, rows

memberships = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4)), max_size=10)


def make_merge_scope(frame, groups):
    return frame("group_id", [(g,) for g in groups]).withColumn(
        "run_time", moment("2024-04-01")
    )


def test_empty_scan_removes_all_members_and_missing_scan_removes_none(frame):
    current_df = frame("group_id user_id", [(1, 1), (1, 2), (2, 3), (3, 4)])
    snapshot_df = frame("group_id user_id", [(1, 2), (1, 5), (1, 5), (3, 9)])
    assert rows(
        merge.member_changes(current_df, snapshot_df, make_merge_scope(frame, [1, 2]))
    ) == [
        (1, 1, "exit", at("04-01")),
        (1, 5, "enter", at("04-01")),
        (2, 3, "exit", at("04-01")),
    ]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(stored=memberships, scanned=memberships, groups=st.sets(st.integers(1, 3)))
def test_merge_statuses_match_diff_of_stored_and_updated_members(
    frame, stored, scanned, groups
):
    current_df, snapshot_df = (
        frame("group_id user_id", pairs) for pairs in (stored, scanned)
    )
    merged = rows(
        merge.merge_members(current_df, snapshot_df, make_merge_scope(frame, groups))
    )
    added, removed, unchanged = (
        {row[:2] for row in merged if row[2] == status}
        for status in ("enter", "exit", "kept")
    )
    expected = {m for m in scanned if m[0] in groups} | {
        m for m in stored if m[0] not in groups
    }
    assert len(merged) == len(added | removed | unchanged)
    assert (added, removed) == (expected - set(stored), set(stored) - expected)
    assert unchanged | added == expected


def test_upserting_user_post_does_not_overwrite_group_post_with_same_ids(table):
    def make_post(is_user, likes):
        return (5, is_user, 1, 0, likes, 0, -1, 0, 0, at("04-01"), None)

    updates_df = table("posts", [make_post(1, 9)]).selectExpr(
        "*", "1 scan_id", "0 page_offset", "0 item_no"
    )
    merged_df = merge.merge_posts(
        table("posts", [make_post(0, 1), make_post(0, 1), make_post(1, 1)]), updates_df
    )
    assert rows(merged_df) == [make_post(0, 1), make_post(1, 9)]


def test_empty_target_list_uses_defaults_but_empty_dataframe_matches_nothing(frame):
    df = frame("group_id", [(1,), (2,)])

    def select_groups(targets):
        return rows(
            restrict_to_targets(df, "group_id", targets, lambda: frame("id", [(1,)]))
        )

    assert select_groups(None) == select_groups([]) == [(1,)]
    assert select_groups([2, 2]) == [(2,)]
    assert select_groups(frame("id", [])) == []
