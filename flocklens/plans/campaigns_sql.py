"""DuckDB reference queries for the campaign reports."""

from flocklens.plans.common_sql import HOME_MEMBERS, MEMBERSHIP_STATES

SENDS = """
entries AS (
    SELECT DISTINCT user_id, action_dt FROM group_growth
    WHERE group_id = 1 AND action_type = 'enter'
),
sends AS (SELECT DISTINCT * FROM campaign_lists WHERE COLUMNS(*) IS NOT NULL),
outcomes AS (
    SELECT *, (
        SELECT min(action_dt) FROM entries e
        WHERE e.user_id = s.user_id
          AND action_dt > s.sent_dt AND action_dt <= s.sent_dt + INTERVAL 14 DAY
    ) AS joined_dt
    FROM (SELECT list_name, user_id, min(sent_dt) AS sent_dt FROM sends GROUP BY ALL) s
)
"""

CAMPAIGN_REPORT = """
SELECT best_group_id, best_k, count(*) AS entries, max(best_cnt_users) AS audience,
       entries / nullif(audience, 0) AS conversion,
       rank() OVER (ORDER BY best_k DESC NULLS LAST) AS k_rank
FROM campaign_lists JOIN group_growth USING (user_id) LEFT JOIN user_scores USING (user_id)
WHERE list_name = 'wave_1' AND group_id = 1 AND action_type = 'enter'
GROUP BY best_group_id, best_k
ORDER BY conversion DESC NULLS LAST, best_group_id, best_k
"""

CAMPAIGN_COMPARISON = f"""
WITH {SENDS}
SELECT list_name, count(*) AS recipients, count(joined_dt) AS converts,
       converts / recipients AS conversion,
       median(epoch(joined_dt - sent_dt) / 3600) AS median_delay_hours
FROM outcomes GROUP BY list_name
"""

CONVERSION_BY_SCORE_DECILE = f"""
WITH {SENDS},
ranked AS (
    SELECT sum_k, user_id IN (SELECT user_id FROM entries) AS converted,
           1 + 10 * (row_number() OVER (ORDER BY sum_k DESC, user_id) - 1) // count(*) OVER ()
               AS band
    FROM user_scores SEMI JOIN campaign_lists USING (user_id) WHERE sum_k IS NOT NULL
)
SELECT band::INT AS decile, count(*) AS recipients, count(*) FILTER (converted) AS converts,
       min(sum_k) AS min_sum_k, max(sum_k) AS max_sum_k, converts / recipients AS conversion,
       sum(converts) OVER (ORDER BY band) / nullif(sum(converts) OVER (), 0) AS cumulative_share
FROM ranked GROUP BY band
"""

CAMPAIGN_LAST_TOUCH = f"""
WITH {SENDS}
SELECT e.user_id, action_dt, first(s.list_name ORDER BY s.sent_dt DESC, s.list_name) AS list_name,
       max(s.sent_dt) AS sent_dt, count(DISTINCT s.list_name) AS lists_touched
FROM entries e
LEFT JOIN sends s ON s.user_id = e.user_id
    AND s.sent_dt < action_dt AND s.sent_dt >= action_dt - INTERVAL 14 DAY
GROUP BY e.user_id, action_dt
"""

CAMPAIGN_LIFT = f"""
WITH {SENDS},
starts AS (
    SELECT list_name, min(sent_dt) AS start_dt FROM campaign_lists
    WHERE list_name IS NOT NULL GROUP BY list_name HAVING start_dt IS NOT NULL
),
users AS (
    SELECT user_id, min(action_dt) AS first_dt, list(DISTINCT list_name) AS names,
           count(c.user_id) = 0 AS is_control
    FROM user_scores LEFT JOIN entries USING (user_id) LEFT JOIN campaign_lists c USING (user_id)
    GROUP BY user_id
),
eligible AS (
    SELECT *, list_contains(names, list_name) AS is_treated,
           first_dt <= start_dt + INTERVAL 14 DAY AS joined
    FROM starts LEFT JOIN users ON first_dt IS NULL OR first_dt > start_dt
)
SELECT list_name, start_dt,
       count(*) FILTER (is_treated) AS treated,
       count(*) FILTER (is_treated AND joined) AS treated_joined,
       count(*) FILTER (is_control) AS control,
       count(*) FILTER (is_control AND joined) AS control_joined,
       (treated_joined / nullif(treated, 0)) / (nullif(control_joined, 0) / control) AS lift
FROM eligible GROUP BY list_name, start_dt
"""

CAMPAIGN_RETENTION = f"""
WITH {SENDS}, {MEMBERSHIP_STATES},
checks AS (
    SELECT *, joined_dt + to_days(days_after) AS check_dt,
           check_dt <= (SELECT max(action_dt) FROM group_growth) AS is_observed
    FROM (SELECT *, unnest([7, 14, 28]) AS days_after FROM outcomes WHERE joined_dt IS NOT NULL)
)
SELECT list_name, days_after, count(*) FILTER (is_observed) AS observed,
       count(*) FILTER (is_observed AND inside) AS retained,
       retained / nullif(observed, 0) AS retention
FROM checks c
ASOF JOIN (FROM states WHERE group_id = 1) s ON s.user_id = c.user_id AND check_dt >= action_dt
GROUP BY list_name, days_after
"""

NEXT_CAMPAIGN_LISTS = f"""
WITH {HOME_MEMBERS}
SELECT user_id,
       row_number() OVER (ORDER BY best_k DESC NULLS LAST, sum_k DESC NULLS LAST, user_id) AS place,
       (1 + 10 * (place - 1) // count(*) OVER ())::INT AS tile, best_group_id, best_k
FROM user_scores ANTI JOIN home USING (user_id) ANTI JOIN campaign_lists USING (user_id)
"""
