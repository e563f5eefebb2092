from datetime import date

from flocklens.operators import growth
from tests.support import at, rows


def make_growth_log(table, *entries):
    """Build a growth log from (group, user, events) tuples.

    Events are space-separated, each '+' (enter) or '-' (exit) followed by an MM-DD date.
    """
    actions = {"+": "enter", "-": "exit"}
    return table(
        "group_growth",
        [
            (g, u, actions[e[0]], at(e[1:]))
            for g, u, events in entries
            for e in events.split()
        ],
    )


def test_membership_spells_ignore_duplicates_and_prefer_exit_on_tie(table):
    events = "-01-01 +01-02 +01-02 +01-03 +01-04 -01-04 -01-05 +01-06 -01-06 +01-07"
    assert rows(growth.membership_spells(make_growth_log(table, (1, 5, events)))) == [
        (1, 5, 1, at("01-02"), at("01-04")),
        (1, 5, 2, at("01-07"), None),
    ]


def test_daily_growth_forward_fills_size_to_end_of_log(table):
    log_df = make_growth_log(
        table, (1, 5, "+01-01 +01-01 -01-03"), (1, 6, "+01-01"), (2, 5, "+01-04")
    )
    daily_df = growth.compute_daily_group_growth(log_df).filter("group_id = 1")
    metrics = [row[2:] for row in rows(daily_df)]
    assert metrics == [(2, 0, 2, 2), (0, 0, 0, 2), (0, 1, -1, 1), (0, 0, 0, 1)]


def test_cohort_retention_excludes_first_scan_and_counts_returning_users(table):
    log_df = make_growth_log(
        table, (1, 5, "+01-01"), (1, 6, "+01-03 -01-17 +01-24"), (1, 7, "+01-04")
    )
    assert rows(growth.compute_cohort_retention(log_df)) == [
        (1, date(2024, 1, 1), 1, 2, 2, 1.0),
        (1, date(2024, 1, 1), 2, 2, 1, 0.5),
        (1, date(2024, 1, 1), 3, 1, 1, 1.0),
    ]


def test_migration_counts_distinct_users(table):
    log_df = make_growth_log(
        table,
        (1, 5, "-02-01 -03-01"),
        (2, 5, "+01-01 +02-08 +03-01"),
        (1, 6, "-02-01"),
        (2, 6, "+02-09"),
        (3, 6, "+02-02"),
    )
    assert rows(growth.compute_group_migration(log_df)) == [(1, 2, 1, 0.5)]


def test_migration_does_not_join_events_outside_time_window(spark):
    # A cross join of this user's exits and entries would produce 2.5 billion rows.
    events_expr = """stack(3, 'enter', TIMESTAMP_NTZ'2024-01-01', 'enter', TIMESTAMP_NTZ'2024-02-01',
                         'exit', TIMESTAMP_NTZ'2024-02-02') AS (action_type, action_dt)"""
    log_df = spark.range(50_000).selectExpr(
        "id AS group_id", "1L AS user_id", events_expr
    )
    assert growth.compute_group_migration(log_df).count() == 0
