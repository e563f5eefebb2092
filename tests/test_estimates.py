"""Compare approximate results with exact counts on sample and edge-case tables."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from flocklens.operators import overlap, sketches
from flocklens.operators.skew import tiled_pairs
from flocklens.plans import estimates
from flocklens.plans.common_sql import (
    LINKS,
    SCANS,
    SUBSCRIPTION_SCANS,
    WALL_POSTS,
    WALL_REACTIONS,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import rows, run_sql, sample_dir, group_into_sets


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


def assert_estimates_close(actual, exact, num_approx_cols):
    """Assert the last ``num_approx_cols`` columns are within 5% or 2 and the rest are equal."""
    assert [row[:-num_approx_cols] for row in actual] == [
        row[:-num_approx_cols] for row in exact
    ]
    actual, exact = (
        np.array([row[-num_approx_cols:] for row in tbl]) for tbl in (actual, exact)
    )
    assert np.all(abs(actual - exact) <= np.maximum(0.05 * exact, 2) * (exact > 0))


def test_reach_per_wall_and_month(spark, data_dir):
    exact_sql = f"""
        WITH {WALL_REACTIONS}
        SELECT wall_id, date_trunc('month', first_seen_dt)::DATE AS month_start, count(*) AS n,
               count(DISTINCT (actor_id, is_actor_a_user)) AS reach
        FROM wall_reactions WHERE first_seen_dt IS NOT NULL GROUP BY CUBE (wall_id, month_start)
    """
    actual_df = estimates.approx_wall_reach(spark, data_dir)
    assert_estimates_close(rows(actual_df), rows(run_sql(exact_sql, data_dir)), 1)


def test_rolling_reach(spark, data_dir):
    exact_sql = f"""
        WITH {WALL_REACTIONS},
        seen AS (
            SELECT wall_id, actor_id, first_seen_dt::DATE AS day FROM wall_reactions
            WHERE is_actor_a_user = 1
        ),
        days AS (
            SELECT wall_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d
            FROM seen GROUP BY wall_id
        )
        SELECT days.wall_id, d, count(DISTINCT actor_id) FILTER (day > d - 7) AS short,
               count(DISTINCT actor_id) AS long
        FROM days LEFT JOIN seen ON seen.wall_id = days.wall_id AND day BETWEEN d - 27 AND d
        GROUP BY ALL
    """
    actual_df = estimates.approx_rolling_reach(spark, data_dir)
    assert_estimates_close(rows(actual_df), rows(run_sql(exact_sql, data_dir)), 2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = f"""
        WITH {WALL_POSTS}
        SELECT wall_id, metric, list(value ORDER BY value) AS sorted
        FROM (UNPIVOT wall_posts ON likes, views INTO NAME metric VALUE value)
        WHERE metric = 'likes' OR value >= 0 GROUP BY metric, ROLLUP (wall_id)
    """
    actual = rows(estimates.approx_counter_quantiles(spark, data_dir))
    for row, (wall, metric, values) in zip(
        actual, rows(run_sql(query, data_dir)), strict=True
    ):
        assert row[:3] == (wall, metric, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)


def test_popular_groups_include_all_frequent_and_no_rare_groups(spark, data_dir):
    exact_sql = f"""
        WITH {SCANS}, {SUBSCRIPTION_SCANS}
        SELECT scan_id, id, sum(count(*)) OVER (PARTITION BY scan_id)::BIGINT AS n, count(*) AS k
        FROM (SELECT scan_id, unnest(ids) AS id FROM sections WHERE is_group = 1)
        GROUP BY scan_id, id
    """
    exact_counts = {row[:3]: row[3] for row in rows(run_sql(exact_sql, data_dir))}
    actual = {
        row[:3]: row[3]
        for row in rows(estimates.approx_popular_groups(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * key[2]
    } <= actual.keys()
    for key, estimate in actual.items():
        assert abs(estimate - exact_counts[key]) <= 0.001 * key[2] <= exact_counts[key]


def test_popular_groups_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    group = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS group_id"
    (actual,) = rows(
        sketches.find_popular_groups(
            spark.range(10**6).selectExpr("1 AS scan_id", group)
        )
    )
    assert actual == (1, -1, 10**6, pytest.approx(2000, abs=200))


def assert_similar_pairs(actual, links):
    audiences = group_into_sets(links)
    exact = {
        (a, b, len(audiences[a]), len(audiences[b])): len(audiences[a] & audiences[b])
        / len(audiences[a] | audiences[b])
        for a, b in combinations(sorted(audiences), 2)
        if not audiences[a].isdisjoint(audiences[b])
    }
    estimated = {row[:4]: row[4] for row in actual}
    assert len(estimated) == len(actual)
    assert (
        np.mean(
            [pair in estimated for pair, jaccard in exact.items() if jaccard >= 0.2]
        )
        >= 0.9
    )
    assert all(estimated[pair] == 1 for pair, jaccard in exact.items() if jaccard == 1)
    assert all(
        exact[p] >= 0.1 and abs(exact[p] - value) <= 0.1
        for p, value in estimated.items()
    )


def test_similar_audiences(spark, data_dir):
    links = rows(run_sql(f"WITH {LINKS} SELECT group_id, user_id FROM links", data_dir))
    assert_similar_pairs(
        rows(estimates.approx_audience_overlap(spark, data_dir)), links
    )


def test_similar_audiences_of_groups_larger_than_their_signatures(frame):
    id_ranges = [
        (0, 20_000),
        (0, 20_000),
        (0, 4200),
        (0, 900),
        (12_000, 32_000),
        (29_000, 49_000),
    ]
    links = [
        (group, user)
        for group, bounds in enumerate(id_ranges)
        for user in range(*bounds)
    ]
    assert_similar_pairs(
        rows(sketches.find_similar_audiences(frame("group_id user_id", links))), links
    )


def test_one_account_in_every_group_generates_no_candidate_pairs(frame, monkeypatch):
    pair_counts = []

    def tiled_pairs_spy(*args):
        pairs_df = tiled_pairs(*args)
        pair_counts.append(pairs_df.filter("left <> right").count())
        return pairs_df

    monkeypatch.setattr(overlap, "tiled_pairs", tiled_pairs_spy)
    links = [
        (group, user and 10 * group + user)
        for group in range(1000)
        for user in range(10)
    ]
    assert sketches.find_similar_audiences(frame("group_id user_id", links)).isEmpty()
    assert pair_counts == [0]
