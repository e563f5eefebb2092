"""Test the models on held-out data and on edge-case tables with insufficient training data."""

import json
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pytest

from flocklens.functions.times import moment
from flocklens.models import churn, conversion, lookalike, recommend
from flocklens.plans import campaigns, predictions
from flocklens.plans.campaigns_sql import SENDS
from flocklens.plans.common_sql import (
    HOME_MEMBERS,
    LINKS,
    MEMBERSHIP_STATES,
    WALL_POSTS,
)
from flocklens.sources.tables import open_tables
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    rows,
    run_sql,
    sample_dir,
    group_into_sets,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3)


@pytest.fixture(params=[True, False], ids=["sample", "odd"])
def is_sample(request):
    return request.param


def assert_ranks_well(
    df, label_col, score_col, out_dir, min_auc, max_calibration_ratio
):
    labels, scores = map(np.array, zip(*rows(df, label_col, score_col), strict=True))
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    auc = (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)
    assert auc >= min_auc
    assert (
        1 / max_calibration_ratio
        <= scores.mean() / labels.mean()
        <= max_calibration_ratio
    )
    assert json.loads((out_dir / "quality.json").read_text())["auc"] == pytest.approx(
        auc, abs=0.01
    )


def assert_probabilities(df, column):
    assert all(0 <= value <= 1 for (value,) in rows(df, column))


def test_campaign_conversion(spark, tmp_path, odd_dir, is_sample):
    data_dir = sample_dir("sf0.1") if is_sample else odd_dir
    result_df = predictions.predict_campaign_conversion(
        spark, data_dir, out_dir=str(tmp_path)
    )
    sends_sql = f"""
        WITH {SENDS} SELECT list_name, user_id, joined_dt IS NOT NULL AS joined
        FROM outcomes WHERE sent_dt >= '2024-03-01'
    """
    assert_same_rows(result_df.drop("probability"), run_sql(sends_sql, data_dir))
    assert_probabilities(result_df, "probability")
    if is_sample:
        assert_ranks_well(result_df, "joined", "probability", tmp_path, 0.62, 1.5)


def test_member_exit(spark, tmp_path, odd_dir, is_sample):
    data_dir = sample_dir("sf0.01") if is_sample else odd_dir
    result_df = predictions.predict_member_exit(spark, data_dir, out_dir=str(tmp_path))
    members_sql = f"""
        WITH {MEMBERSHIP_STATES}
        SELECT group_id, user_id,
               bool_or(NOT inside AND action_dt > '2024-03-01' AND action_dt <= '2024-03-29') exited
        FROM states GROUP BY ALL
        HAVING arg_max(inside, action_dt) FILTER (action_dt <= '2024-03-01')
    """
    assert_same_rows(result_df.drop("probability"), run_sql(members_sql, data_dir))
    assert_probabilities(result_df, "probability")
    if is_sample:
        assert_ranks_well(result_df, "exited", "probability", tmp_path, 0.58, 2)


def test_member_and_send_features_do_not_leak_future_data(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    cutoff = moment("2024-02-15")
    growth = tables["group_growth"]
    reactions = tables["reactions"]
    lists = tables["campaign_lists"]
    past_growth = growth.where(growth.action_dt <= cutoff)
    past_reactions = reactions.where(reactions.first_seen_dt <= cutoff)
    assert_same_rows(
        churn.build_member_features(growth, reactions, cutoff, 28).drop("exited"),
        churn.build_member_features(past_growth, past_reactions, cutoff, 28).drop(
            "exited"
        ),
    )
    scores = tables["user_scores"]
    past_lists = lists.where(lists.sent_dt <= cutoff)
    sends = conversion.build_send_features(lists, growth, scores, 1)
    assert_same_rows(
        sends.where(sends.sent_dt <= cutoff).drop("joined"),
        conversion.build_send_features(past_lists, past_growth, scores, 1).drop(
            "joined"
        ),
    )


def test_post_likes(spark, tmp_path, odd_dir, is_sample):
    data_dir = sample_dir("sf0.01") if is_sample else odd_dir
    actual = rows(
        predictions.predict_post_likes(spark, data_dir, out_dir=str(tmp_path))
    )
    wall_mean_sql = f"""
        WITH {WALL_POSTS}, known AS (FROM wall_posts WHERE likes >= 0),
        past AS (
            SELECT wall_id, ln(1 + likes) AS y FROM known WHERE posted_dt_precise < '2024-03-01'
        )
        SELECT wall_id, post_id, likes, coalesce(avg(y), (SELECT avg(y) FROM past)) AS guess
        FROM known LEFT JOIN past USING (wall_id)
        WHERE posted_dt_precise >= '2024-03-01' AND posted_dt_precise < '2024-03-22'
        GROUP BY wall_id, post_id, likes
    """
    baseline = rows(run_sql(wall_mean_sql, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in baseline]
    y_true, y_pred = np.log1p(np.array(actual)[:, 2:]).T
    assert np.all(np.isfinite(y_pred) & (y_pred >= 0))
    rmses = [
        np.sqrt(np.mean((pred - y_true) ** 2))
        for pred in (y_pred, np.array(baseline)[:, 3])
    ]
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert [metrics["rmse"], metrics["baseline_rmse"]] == pytest.approx(rmses)
    assert not is_sample or rmses[0] <= 0.92 * rmses[1]


def test_lookalikes(spark, tmp_path, odd_dir, is_sample):
    data_dir = sample_dir("sf0.01") if is_sample else odd_dir
    result_df = predictions.score_lookalike_users(
        spark, data_dir, out_dir=str(tmp_path)
    )
    users_sql = f"""
        WITH {LINKS}, {HOME_MEMBERS}
        SELECT user_id, count(*) AS group_count, user_id IN (FROM home) AS is_member
        FROM links WHERE group_id <> 1 GROUP BY user_id
    """
    assert_same_rows(result_df.drop("score"), run_sql(users_sql, data_dir))
    assert_probabilities(result_df, "score")
    prospects_df = spark.read.parquet(str(tmp_path / "prospects"))
    assert_same_rows(prospects_df, result_df.where("NOT is_member").drop("is_member"))
    if is_sample:
        assert_ranks_well(result_df, "is_member", "score", tmp_path, 0.65, 1.2)


def test_lookalike_score_does_not_depend_on_own_membership(frame):
    links_df = frame(
        "group_id user_id", [(user % k, user) for user in range(60) for k in (3, 7)]
    )
    scores = [
        rows(
            lookalike.score_lookalikes(links_df, frame("user_id", members)),
            "user_id",
            "score",
        )
        for members in (
            [(u,) for u in range(0, 60, 3)],
            [(u,) for u in range(3, 60, 3)],
        )
    ]
    assert scores[0][0] == pytest.approx(scores[1][0], rel=1e-12)
    assert scores[0] != scores[1]


def test_recommendations(spark, tmp_path, odd_dir, is_sample):
    data_dir = sample_dir("sf0.01") if is_sample else odd_dir
    actual = rows(predictions.recommend_groups(spark, data_dir, out_dir=str(tmp_path)))
    groups = group_into_sets(
        rows(run_sql(f"WITH {LINKS} FROM links WHERE group_id <> 1", data_dir))
    )
    holdout = {
        u: sorted(seen)[u % len(seen)] for u, seen in groups.items() if len(seen) >= 3
    }
    train = {u: seen - {holdout.get(u)} for u, seen in groups.items()}
    subscribers = Counter(group for seen in train.values() for group in seen)
    popular = sorted(subscribers, key=lambda group: (-subscribers[group], group))
    recs_by_user = group_into_sets((row[0], row[1:]) for row in actual)
    baseline_hits = 0
    for user, seen in train.items():
        baseline = [group for group in popular[: len(seen) + 10] if group not in seen][
            :10
        ]
        baseline_hits += holdout.get(user) in baseline
        recs = sorted(recs_by_user.get(user, ()))
        assert [row[0] for row in recs] == list(range(1, len(baseline) + 1))
        assert len({row[1] for row in recs if row[1] in subscribers} - seen) == len(
            baseline
        )
        assert [row[2] for row in recs] == sorted(
            (row[2] for row in recs), reverse=True
        )
        assert all(
            is_holdout == (group == holdout.get(user))
            for _, group, _, is_holdout in recs
        )
    hits = sum(row[-1] for row in actual)
    rates = {
        "hit_rate": hits / len(holdout),
        "baseline_hit_rate": baseline_hits / len(holdout),
    }
    assert json.loads((tmp_path / "quality.json").read_text()) == pytest.approx(rates)
    assert not is_sample or hits >= 1.25 * baseline_hits


def test_rules_and_recommendations_count_all_cooccurrences_for_high_degree_users(frame):
    rng = Random(7)
    groups = {
        user: set(rng.sample(range(120), m))
        for user, m in enumerate([3, 30, 60, 90] * 3)
    }
    pairs = [(group, user) for user, seen in groups.items() for group in seen]
    sizes = Counter(group for group, _ in pairs)
    cooccurrences = Counter(
        pair for seen in groups.values() for pair in permutations(seen, 2)
    )
    scores = {
        ((a,), b): n / (sizes[a] + 10) for (a, b), n in cooccurrences.items() if n >= 2
    }
    scores |= {((), group): n / len(pairs) for group, n in sizes.items()}
    links = frame("group_id user_id", pairs)
    rules = recommend.learn_rules(links)
    assert {(tuple(r.given), r.group_id): r.score for r in rules.collect()} == scores

    ranked = sorted(scores, key=lambda rule: (-scores[rule], rule[1]))
    expected = []
    for user, seen in groups.items():
        candidates = (
            g for antecedent, g in ranked if set(antecedent) <= seen and g not in seen
        )
        expected += [
            (user, n + 1, g) for n, g in enumerate(list(dict.fromkeys(candidates))[:10])
        ]
    assert (
        rows(recommend.recommend(links, rules), "user_id", "place", "group_id")
        == expected
    )


def test_top_rule_pruning_matches_exhaustive_search(frame):
    rng = Random(5)
    pairs = {(int(60 * rng.random() ** 2), rng.randrange(200)) for _ in range(1200)}
    pairs |= {(group, 999) for group in range(55)}
    links = frame("group_id user_id", sorted(pairs))
    rules = recommend.learn_rules(links)
    ranked = sorted(rules.collect(), key=lambda rule: (-rule.score, rule.group_id))
    expected = []
    for user, seen in sorted(group_into_sets(pair[::-1] for pair in pairs).items()):
        candidates = (
            r.group_id
            for r in ranked
            if set(r.given) <= seen and r.group_id not in seen
        )
        expected += [
            (user, n + 1, g) for n, g in enumerate(list(dict.fromkeys(candidates))[:3])
        ]
    assert (
        rows(recommend.recommend(links, rules, 3), "user_id", "place", "group_id")
        == expected
    )


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_rows = metric.get().value() if metric.isDefined() else 0
    return node_rows + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


def test_recommendation_shuffle_scales_with_links_not_rules(frame, configure):
    rng = Random(8)
    pairs = [
        (group, user) for user in range(60) for group in rng.sample(range(300), 20)
    ]
    links = frame(
        "group_id user_id", pairs + [(group, user + 60) for group, user in pairs]
    )
    rules = recommend.learn_rules(links)
    configure({"spark.sql.adaptive.enabled": "false"})
    recs = recommend.recommend(links, rules)
    assert len(recs.collect()) == 120 * 10
    assert (
        0
        < count_shuffled_rows(recs._jdf.queryExecution().executedPlan())
        < 3 * links.count()
    )


def test_segments(spark, tmp_path, odd_dir, is_sample):
    data_dir = sample_dir("sf0.01") if is_sample else odd_dir
    actual = rows(predictions.segment_audience(spark, data_dir, out_dir=str(tmp_path)))
    query = f"WITH {LINKS}, {HOME_MEMBERS} FROM links SEMI JOIN home USING (user_id) WHERE group_id <> 1"
    links = run_sql(query, data_dir).to_pandas()
    user_group_matrix = pd.crosstab(links.user_id, links.group_id)
    assert [row[:2] for row in actual] == list(user_group_matrix.sum(axis=1).items())
    vectors = user_group_matrix.div(
        np.sqrt(user_group_matrix.sum(axis=1)), axis=0
    ).to_numpy()
    segment_ids, labels = np.unique([row[2] for row in actual], return_inverse=True)
    centroids = np.array(
        [vectors[labels == index].mean(0) for index in range(len(segment_ids))]
    )
    distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(1)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert set(segment_ids) <= set(range(8))
    assert [row[3] for row in actual] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(1) + 1e-9) >= 0.95
    assert assigned_distances.sum() <= 0.985 * ((vectors - vectors.mean(0)) ** 2).sum()
    profiles_df = spark.read.parquet(str(tmp_path / "segment_profiles")).where(
        "place = 1"
    )
    assert dict(rows(profiles_df, "segment", "segment_size")) == Counter(
        row[2] for row in actual
    )


def test_flags_bots_but_not_highly_engaged_users(spark, tmp_path):
    rng = Random(6)
    follow_bot = 901
    churn_bot = 902
    engaged_user = 903
    normal_links = [
        (user, rng.randrange(500)) for user in range(300) for _ in range(1 + user % 5)
    ]
    churn_links = [(churn_bot, group) for group in range(90)]
    data_dir = write_tables(
        tmp_path / "in",
        user_scores=[
            (user, 2, 0.5, 3, 0.5) for user in (follow_bot, churn_bot, engaged_user)
        ],
        subscriptions=[
            (u, 1, g) for u, g in normal_links + [(follow_bot, g) for g in range(500)]
        ]
        + [(engaged_user, 1, 1)] * 500,
        group_growth=[
            (group, engaged_user, "enter", at("01-01")) for group in range(500)
        ]
        + [
            (g, u, a, at("02-01"))
            for u, g in normal_links + churn_links
            for a in ("enter", "exit")
        ],
        reactions=[(1, u, 1, g, 1, 0, None) for u, g in set(normal_links)]
        + [(1, engaged_user, 1, 1, post, 0, at("02-01")) for post in range(900)],
    )
    accounts_df = predictions.flag_suspicious_accounts(
        spark, data_dir, out_dir=str(tmp_path)
    )
    assert accounts_df.count() == 303
    assert rows(accounts_df.where("is_suspicious"), "user_id", "reasons") == [
        (follow_bot, "groups_followed"),
        (churn_bot, "groups_joined, groups_left"),
    ]
    bot_ids_path = str(tmp_path / "suspicious_ids")
    invited_df = campaigns.next_campaign_lists(
        spark, data_dir, excluded_ids=bot_ids_path
    )
    assert rows(invited_df, "user_id") == [(engaged_user,)]
