"""DuckDB reference queries for the graph reports that have a unique, exact result."""

from flocklens.plans.common_sql import FOLLOWS, HOME_MEMBERS

FOLLOW_COMPONENTS = f"""
WITH RECURSIVE {FOLLOWS}, {HOME_MEMBERS},
ties (a, b) AS (FROM follows UNION SELECT leader_id, user_id FROM follows),
lowest (user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT a, a FROM ties
    UNION ALL
    SELECT b, min(lowered.component_id)
    FROM lowest lowered JOIN ties ON a = lowered.user_id
    JOIN recurring.lowest known ON known.user_id = b
    WHERE lowered.component_id < known.component_id GROUP BY b
)
SELECT user_id, component_id, count(*) OVER w AS component_size,
       count(home.user_id) OVER w AS home_members
FROM lowest LEFT JOIN home USING (user_id) WINDOW w AS (PARTITION BY component_id)
"""

WORD_OF_MOUTH_DISTANCE = f"""
WITH RECURSIVE {FOLLOWS}, {HOME_MEMBERS},
reached (user_id, hops, nearest_member_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM home
    UNION ALL
    SELECT f.user_id, min(hops) + 1, min(nearest_member_id)
    FROM reached r JOIN follows f ON f.leader_id = r.user_id
    WHERE f.user_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY f.user_id
)
FROM reached
"""
