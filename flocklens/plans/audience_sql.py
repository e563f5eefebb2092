"""DuckDB reference queries for the audience reports."""

from flocklens.plans.common_sql import (
    FOLLOWS,
    HOME_MEMBERS,
    LINKS,
    MONITORED,
    SCANS,
    SUBSCRIPTION_SCANS,
    build_similar_groups_sql,
    user_scores,
)

TOP_GROUPS = f"""
WITH {LINKS}
SELECT group_id, count(*) AS users_with_grp,
       row_number() OVER (ORDER BY users_with_grp DESC, group_id) AS place, members_count
FROM links LEFT JOIN group_info USING (group_id)
GROUP BY group_id, members_count QUALIFY place <= 20000
"""

SIMILAR_GROUPS = build_similar_groups_sql(
    "group_members", "subscriptions", "group_info"
)

LATEST_SIMILAR_GROUPS = f"""
WITH {LINKS},
audiences AS (
    SELECT run_time, user_id
    FROM (SELECT unnest(['2024-02-01', '2024-03-01', '2024-04-01'])::TIMESTAMP AS run_time)
    JOIN group_growth ON group_id = 1 AND action_dt <= run_time
    GROUP BY ALL HAVING last(action_type ORDER BY action_dt, action_type) = 'enter'
),
history AS (
    SELECT run_time, group_id, count(*) / members_count AS k,
           row_number() OVER (
               PARTITION BY run_time ORDER BY k DESC, count(*) DESC, group_id)::INT AS place
    FROM audiences JOIN links USING (user_id) JOIN group_info USING (group_id)
    WHERE group_id <> 1 AND members_count > 0
    GROUP BY run_time, group_id, members_count HAVING count(*) >= 2 QUALIFY place <= 50
),
aged AS (SELECT *, dense_rank() OVER (ORDER BY run_time DESC) AS age FROM history)
SELECT group_id, run_time, k, place, previous_place
FROM aged
LEFT JOIN (SELECT group_id, place AS previous_place FROM aged WHERE age = 2) USING (group_id)
WHERE age = 1
"""

SCORE_USERS = f"WITH kept AS ({SIMILAR_GROUPS}) {user_scores('group_members', 'kept')}"

SIMILAR_GROUPS_FOR_ALL = f"""
WITH {LINKS}, {MONITORED}
SELECT base_group_id, group_id, count(*) AS overlap, overlap / members_count AS k,
       row_number() OVER (
           PARTITION BY base_group_id ORDER BY k DESC, overlap DESC, group_id)::INT AS place
FROM (
    SELECT DISTINCT group_id AS base_group_id, user_id
    FROM group_members JOIN scanned_groups USING (group_id)
)
JOIN links USING (user_id) JOIN group_info USING (group_id)
WHERE group_id <> base_group_id AND members_count > 0
GROUP BY base_group_id, group_id, members_count HAVING overlap >= 2 QUALIFY place <= 50
"""

AUDIENCE_OVERLAP = """
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY group_id) AS n FROM (SELECT DISTINCT * FROM group_members)
)
SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared,
       a.n AS size_a, b.n AS size_b, shared / (size_a + size_b - shared) AS jaccard
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.group_id < b.group_id
GROUP BY group_a, group_b, size_a, size_b HAVING shared >= 2
"""

FREQUENT_GROUP_ITEMSETS = f"""
WITH {LINKS}, {HOME_MEMBERS},
baskets AS (FROM links SEMI JOIN home USING (user_id) WHERE group_id <> 1),
total AS (SELECT count(DISTINCT user_id) AS n, greatest(5, n / 1000) AS needed FROM baskets),
twos AS (
    SELECT a.user_id, [a.group_id, b.group_id] AS ids
    FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.group_id < b.group_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= (SELECT needed FROM total)
),
threes AS (
    SELECT a.user_id, list_append(a.ids, b.ids[2]) AS three
    FROM twos a JOIN twos b
        ON a.user_id = b.user_id AND a.ids[1] = b.ids[1] AND a.ids[2] < b.ids[2]
    QUALIFY count(*) OVER (PARTITION BY three) >= (SELECT needed FROM total)
),
fours AS (
    SELECT a.user_id, list_append(a.three, b.three[3]) AS four
    FROM threes a JOIN threes b
        ON a.user_id = b.user_id AND a.three[:2] = b.three[:2] AND a.three[3] < b.three[3]
    QUALIFY count(*) OVER (PARTITION BY four) >= (SELECT needed FROM total)
)
SELECT ids AS group_ids, count(*) AS basket_count, count(*) / (SELECT n FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY ids
"""

ENGAGED_NON_MEMBERS = """
SELECT group_id, user_id, count(*) FILTER (is_like = 1) AS like_count,
       count(*) FILTER (is_like = 0) AS repost_count,
       count(DISTINCT target_post_id) AS post_count, max(first_seen_dt) AS last_seen_dt
FROM (
    SELECT *, target_id AS group_id, actor_id AS user_id FROM reactions
    WHERE is_actor_a_user = 1 AND is_target_a_user = 0
      AND target_id IN (SELECT group_id FROM group_members)
)
ANTI JOIN group_members USING (group_id, user_id)
GROUP BY ALL
"""

OPINION_LEADERS = f"""
WITH {FOLLOWS}, {HOME_MEMBERS},
flagged AS (
    SELECT f.*, f.user_id IN (FROM home) AS is_home, back.user_id IS NOT NULL AS is_mutual
    FROM follows f
    LEFT JOIN follows back ON back.user_id = f.leader_id AND back.leader_id = f.user_id
)
SELECT leader_id, count(*) AS followers, count(*) FILTER (is_home) AS home_followers,
       home_followers / followers AS home_share,
       count(*) FILTER (is_home AND is_mutual) AS mutual_home_followers,
       leader_id IN (FROM home) AS is_member,
       row_number() OVER (ORDER BY home_followers DESC, leader_id)::INT AS place
FROM flagged GROUP BY leader_id HAVING home_followers > 0 QUALIFY place <= 100
"""

GREEDY_GROUP_COVER = f"""
WITH RECURSIVE {HOME_MEMBERS},
prospects AS (SELECT DISTINCT * FROM group_members ANTI JOIN home USING (user_id)),
picks AS (
    SELECT []::BIGINT[] AS chosen, 0::BIGINT AS gain, 0::BIGINT AS reached
    UNION ALL
    (
        SELECT list_append(chosen, group_id), count(*), reached + count(*)
        FROM picks, prospects
        WHERE len(chosen) < 10 AND user_id NOT IN (
            SELECT user_id FROM prospects WHERE group_id IN (SELECT unnest(chosen) FROM picks))
        GROUP BY chosen, reached, group_id ORDER BY count(*) DESC, group_id LIMIT 1
    )
)
SELECT len(chosen)::INT AS pick_no, group_id, count(*) AS prospects, gain AS newly_reached,
       reached AS total_reached
FROM picks JOIN prospects ON group_id = chosen[-1] GROUP BY ALL
"""

UNFETCHED_AUDIENCE = f"""
WITH {SCANS}, {SUBSCRIPTION_SCANS}, {HOME_MEMBERS},
due AS (
    SELECT user_id,
           if(fetched IS NULL AND user_id NOT IN (SELECT user_id FROM subscriptions),
              'never_fetched', 'stale') AS status,
           fetched AS last_fetched_dt
    FROM home
    LEFT JOIN (SELECT user_id, max(run_time) AS fetched FROM sections GROUP BY ALL) USING (user_id)
    WHERE fetched IS NULL OR fetched < '2024-04-05'
)
SELECT *, (place - 1) // 25 AS call_no
FROM (
    SELECT *, row_number() OVER (ORDER BY status, last_fetched_dt NULLS FIRST, user_id) AS place
    FROM due
)
"""
