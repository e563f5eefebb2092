"""DuckDB reference queries for the growth reports."""

from flocklens.plans.common_sql import MEMBERSHIP_STATES

DAILY_GROUP_GROWTH = f"""
WITH {MEMBERSHIP_STATES},
calendar AS (
    SELECT group_id, unnest(generate_series(
        first_dt::DATE, (SELECT max(action_dt)::DATE FROM group_growth), INTERVAL 1 DAY
    ))::DATE AS growth_date
    FROM first_scans
)
SELECT group_id, growth_date, count(*) FILTER (action_type = 'enter') AS enters,
       count(*) FILTER (action_type = 'exit') AS exits, enters - exits AS net_change,
       sum(net_change) OVER (PARTITION BY group_id ORDER BY growth_date)::BIGINT AS running_size
FROM calendar
LEFT JOIN (
    SELECT DISTINCT *, action_dt::DATE AS growth_date FROM group_growth
) USING (group_id, growth_date)
GROUP BY group_id, growth_date
"""

MEMBERSHIP_SPELLS = f"""
WITH {MEMBERSHIP_STATES}
SELECT i.group_id, i.user_id,
       row_number() OVER (PARTITION BY i.group_id, i.user_id ORDER BY min(i.action_dt))::INT
           AS spell_no,
       min(i.action_dt) AS entered_dt, o.action_dt AS exited_dt
FROM (FROM states WHERE inside) i
ASOF LEFT JOIN (FROM states WHERE NOT inside) o
    ON i.group_id = o.group_id AND i.user_id = o.user_id AND i.action_dt < o.action_dt
GROUP BY i.group_id, i.user_id, o.action_dt
"""

COHORT_RETENTION = f"""
WITH {MEMBERSHIP_STATES},
joiners AS (
    SELECT group_id, user_id, min(action_dt) AS joined_dt,
           (SELECT max(action_dt) FROM group_growth) AS log_end
    FROM group_growth JOIN first_scans USING (group_id) WHERE action_type = 'enter'
    GROUP BY group_id, user_id, first_dt HAVING joined_dt > first_dt
),
checks AS (
    SELECT *,
           unnest(generate_series(joined_dt + INTERVAL 7 DAY, log_end, INTERVAL 7 DAY)) AS check_dt
    FROM joiners
)
SELECT c.group_id, date_trunc('week', joined_dt)::DATE AS cohort_week,
       (date_diff('day', joined_dt, check_dt) // 7)::INT AS weeks_after, count(*) AS observed,
       count(*) FILTER (inside) AS retained, retained / observed AS retention
FROM checks c
ASOF JOIN states s ON s.group_id = c.group_id AND s.user_id = c.user_id AND check_dt >= action_dt
GROUP BY c.group_id, cohort_week, weeks_after
"""

GROUP_MIGRATION = f"""
WITH {MEMBERSHIP_STATES},
exits AS (FROM group_growth WHERE action_type = 'exit'),
enters AS (
    FROM group_growth JOIN first_scans USING (group_id)
    WHERE action_type = 'enter' AND action_dt > first_dt
)
SELECT x.group_id AS from_group_id, e.group_id AS to_group_id,
       count(DISTINCT x.user_id) AS movers, movers / leavers AS share_of_leavers
FROM exits x
JOIN (SELECT group_id, count(DISTINCT user_id) AS leavers FROM exits GROUP BY ALL) USING (group_id)
JOIN enters e ON e.user_id = x.user_id AND e.group_id <> x.group_id
    AND e.action_dt BETWEEN x.action_dt AND x.action_dt + INTERVAL 7 DAY
GROUP BY from_group_id, to_group_id, leavers
"""

MASS_EXIT_ALERTS = f"""
WITH {MEMBERSHIP_STATES},
daily AS (
    SELECT group_id, action_dt::DATE AS exit_date, count(DISTINCT user_id) AS exits
    FROM group_growth WHERE action_type = 'exit' GROUP BY ALL
),
judged AS (
    SELECT d.*, (
        SELECT coalesce(sum(exits), 0)::BIGINT FROM daily p
        WHERE p.group_id = d.group_id AND p.exit_date BETWEEN d.exit_date - 14 AND d.exit_date - 1
    ) AS prior_exits
    FROM daily d JOIN first_scans USING (group_id) WHERE exit_date >= first_dt::DATE + 14
)
SELECT *, 14 * exits / nullif(prior_exits, 0) AS times_usual
FROM judged WHERE exits >= 10 AND 14 * exits > 5 * prior_exits
"""

GROWTH_LOG = """
SELECT *, count(*) AS copies, (group_id, user_id) IN (FROM group_members) AS is_member
FROM group_growth GROUP BY group_id, user_id, action_type, action_dt
"""
