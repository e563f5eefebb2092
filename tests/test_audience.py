from collections import Counter
from itertools import combinations
from random import Random

import pytest

from flocklens.operators import overlap
from flocklens.operators.bundles import find_frequent_itemsets
from flocklens.plans import audience
from tests.support import at, rows, group_into_sets, write_tables


@pytest.fixture
def data_dir(tmp_path):
    subscribers = {10: (1, 2, 3), 20: (1, 2), 30: (1,), 40: (1, 2, 3), 1: (1, 2, 3)}
    join_dates = {1: "01-01", 3: "01-01", 2: "02-01"}
    return write_tables(
        tmp_path / "in",
        group_members=[(1, 1), (1, 2), (1, 3), (10, 8), (10, 9), (10, 9), (20, 8)],
        group_growth=[(1, user, "enter", at(day)) for user, day in join_dates.items()],
        subscriptions=[
            (user, 1, group) for group, users in subscribers.items() for user in users
        ],
        group_info=[
            (g, "", "", n) for g, n in ((1, 3), (10, 12), (20, 4), (30, 2), (40, 0))
        ],
    )


def test_affinity_is_overlap_divided_by_other_group_size(spark, data_dir):
    similar_groups = audience.find_similar_groups(spark, data_dir)
    scores = audience.score_users(spark, data_dir)
    assert rows(similar_groups) == [(10, 3, 12, 0.25, 2), (20, 2, 4, 0.5, 1)]
    assert rows(scores) == [(8, 20, 0.5, 1, 0.75), (9, 10, 0.25, 1, 0.25)]


def test_excluded_users_are_not_counted_or_scored(spark, data_dir, tmp_path):
    (tmp_path / "bots").write_text("1\n9\n")
    scores = audience.score_users(spark, data_dir, excluded_ids=str(tmp_path / "bots"))
    assert rows(scores) == [(8, 10, 2 / 12, 1, 2 / 12)]


def test_rerun_overwrites_only_its_own_rows(spark, data_dir, tmp_path):
    for run_times in (["2024-01-15", "2024-02-01"], ["2024-02-01", "2023-01-01"]):
        latest = audience.record_similar_group_runs(
            spark, data_dir, run_times=run_times, state_dir=str(tmp_path / "state")
        )
        assert rows(latest, "group_id", "place", "previous_place") == [
            (10, 2, 1),
            (20, 1, None),
        ]


def generate_audience_with_bots(seed):
    """Generate (group, user) memberships, including duplicates.

    Covers regular users, high-degree users, two users with identical memberships and one user
    in every group.
    """
    rng, groups = Random(seed), range(150)
    memberships = [
        (int(150 * rng.random() ** 3), rng.randrange(400)) for _ in range(1500)
    ]
    memberships += [
        (g, 1000 + size) for size in (65, 70, 90, 120) for g in rng.sample(groups, size)
    ]
    memberships += [
        (g, bot_id) for g in rng.sample(groups, 80) for bot_id in (2000, 2001)
    ]
    return memberships + [(group, 3000) for group in groups]


def expected_overlaps(left, right, min_shared, min_jaccard):
    return [
        (a, b, len(x & y), len(x), len(y), len(x & y) / len(x | y))
        for a, x in sorted(group_into_sets(left).items())
        for b, y in sorted(group_into_sets(right).items())
        if a != b
        and len(x & y) >= min_shared
        and len(x & y) / len(x | y) >= min_jaccard
    ]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0), (2, 0), (3, 0.05), (1, 0.3)]
)
def test_skew_handling_preserves_all_overlap_pairs(
    frame, as_if_large, min_shared, min_jaccard
):
    memberships = generate_audience_with_bots(1)
    actual = overlap.compute_group_overlap(
        frame("group_id user_id", memberships), min_shared, min_jaccard
    )
    expected = expected_overlaps(memberships, memberships, min_shared, min_jaccard)
    assert rows(actual) == [pair for pair in expected if pair[0] < pair[1]]


def test_cross_overlap_matches_brute_force(frame):
    left = generate_audience_with_bots(2)
    right = generate_audience_with_bots(3)
    actual = overlap.compute_cross_overlap(
        *(frame("group_id user_id", side) for side in (left, right)), 3
    )
    assert rows(actual) == expected_overlaps(left, right, 3, 0)


def test_user_in_every_group_does_not_cause_pair_explosion(spark):
    # Enumerating all group pairs for user -1 would produce five billion rows.
    user_id_expr = "explode(array(-1, id div 2)) AS user_id"
    memberships = spark.range(100_000).selectExpr("id AS group_id", user_id_expr)
    assert (
        overlap.compute_group_overlap(memberships, 2)
        .filter("group_b = group_a + 1")
        .count()
        == 50_000
    )


def test_frequent_itemsets_match_brute_force(frame):
    rng = Random(4)
    memberships = [
        (int(12 * rng.random() ** 2), rng.randrange(150)) for _ in range(700)
    ]
    baskets = group_into_sets((user, group) for group, user in memberships).values()
    counts = Counter(
        s for b in baskets for k in (2, 3, 4) for s in combinations(sorted(b), k)
    )
    assert rows(
        find_frequent_itemsets(frame("group_id user_id", memberships))
    ) == sorted((list(ids), n, n / len(baskets)) for ids, n in counts.items() if n >= 5)
