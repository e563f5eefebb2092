"""DuckDB SQL equivalents of the wall reports."""

from flocklens.plans.common_sql import (
    SCANS,
    MEMBERSHIP_STATES,
    WALL_POSTS,
    WALL_REACTIONS,
    WALL_SCANS,
)

LATEST_OWNER_POSTS = f"""
WITH {WALL_POSTS}
SELECT wall_id, post_id,
       row_number() OVER (
           PARTITION BY wall_id ORDER BY posted_dt_precise DESC, post_id DESC)::INT AS recency,
       posted_dt_precise, likes
FROM wall_posts WHERE author_id = wall_id QUALIFY recency <= 100
"""

WALL_ENGAGEMENT = f"""
WITH {WALL_POSTS}
SELECT wall_id, week_start, count(*) AS post_count, sum(l)::BIGINT AS likes,
       sum(r)::BIGINT AS reposts, sum(c)::BIGINT AS comments,
       coalesce(sum(v) FILTER (v > 0), 0)::BIGINT AS views,
       sum(l + r + c) FILTER (v > 0) / sum(v) FILTER (v > 0) AS engagement_rate
FROM (
    SELECT wall_id, date_trunc('week', posted_dt_precise)::DATE AS week_start, views AS v,
           coalesce(likes, 0) AS l, coalesce(reposts, 0) AS r, coalesce(comments, 0) AS c
    FROM wall_posts
)
GROUP BY ROLLUP (wall_id, week_start) HAVING post_count > 0
"""

TOP_POSTS = f"""
WITH {WALL_POSTS}, {WALL_REACTIONS},
counted AS (
    SELECT wall_id, post_id, count(DISTINCT (actor_id, is_actor_a_user)) AS actor_count,
           count(*) - actor_count AS both_count
    FROM wall_reactions GROUP BY wall_id, post_id
)
SELECT wall_id, post_id,
       row_number() OVER (
           PARTITION BY wall_id ORDER BY actor_count DESC, posted_dt_precise DESC, post_id DESC
       )::INT AS place,
       posted_dt_precise, actor_count, both_count,
       CASE WHEN views > 0 THEN actor_count / views END AS actors_per_view
FROM counted JOIN wall_posts USING (wall_id, post_id) QUALIFY place <= 10
"""

POSTING_HOUR_PERFORMANCE = f"""
WITH {WALL_POSTS}
SELECT wall_id, hour(posted_dt_precise)::INT AS post_hour, count(*) AS post_count,
       avg(likes) AS mean_likes, median(likes) AS median_likes,
       mean_likes / nullif(wall_mean, 0) AS lift,
       row_number() OVER (PARTITION BY wall_id ORDER BY median_likes DESC, post_hour)::INT AS place
FROM (SELECT *, avg(likes) OVER (PARTITION BY wall_id) AS wall_mean FROM wall_posts)
WHERE likes IS NOT NULL GROUP BY wall_id, post_hour, wall_mean
"""

TOP_FANS = f"""
WITH {WALL_REACTIONS},
by_users AS (SELECT *, actor_id AS user_id FROM wall_reactions WHERE is_actor_a_user = 1),
fans AS (
    SELECT wall_id, user_id, count(*) FILTER (is_like = 1) AS like_count,
           count(*) FILTER (is_like = 0) AS repost_count,
           row_number() OVER (
               PARTITION BY wall_id ORDER BY count(*) DESC, repost_count DESC, user_id) AS place
    FROM by_users GROUP BY wall_id, user_id QUALIFY place <= 20
),
weeks AS (
    SELECT DISTINCT wall_id, user_id, date_trunc('week', first_seen_dt)::DATE AS monday
    FROM by_users WHERE first_seen_dt IS NOT NULL
),
runs AS (
    SELECT wall_id, user_id, count(*) AS weeks FROM (
        SELECT *, row_number() OVER (PARTITION BY wall_id, user_id ORDER BY monday) AS n FROM weeks
    ) GROUP BY wall_id, user_id, monday - 7 * n::INT
)
SELECT wall_id, user_id, place::INT AS place, like_count, repost_count,
       coalesce(max(weeks), 0)::INT AS longest_streak_weeks
FROM fans LEFT JOIN runs USING (wall_id, user_id) GROUP BY ALL
"""

MEMBER_REACTION_SHARE = f"""
WITH {MEMBERSHIP_STATES},
judged AS (
    SELECT r.group_id, target_post_id AS post_id, actor_id, coalesce(inside, false) AS is_member,
           EXISTS (
               FROM group_growth g
               WHERE g.group_id = r.group_id AND g.user_id = actor_id AND action_type = 'enter'
                 AND g.action_dt > first_seen_dt AND g.action_dt <= first_seen_dt + INTERVAL 7 DAY
           ) AS joined
    FROM (
        FROM reactions JOIN first_scans ON group_id = target_id AND first_seen_dt >= first_dt
        WHERE is_actor_a_user = 1 AND is_target_a_user = 0
    ) r
    ASOF LEFT JOIN states s
        ON s.group_id = r.group_id AND s.user_id = actor_id AND first_seen_dt >= s.action_dt
)
SELECT group_id, post_id, count(*) FILTER (is_member) AS by_members,
       count(*) FILTER (NOT is_member) AS by_outsiders, by_members / count(*) AS member_share,
       count(DISTINCT actor_id) FILTER (joined AND NOT is_member) AS outsiders_joined
FROM judged GROUP BY group_id, post_id
"""

REPOST_SOURCES = f"""
WITH {WALL_POSTS}
SELECT c.wall_id, c.repost_from_source_id_signed AS origin_wall_id, count(*) AS copy_count,
       coalesce(sum(c.likes), 0)::BIGINT AS copy_likes, count(o.post_id) AS known_origins,
       avg(epoch(c.posted_dt_precise - o.posted_dt_precise)) / 3600 AS mean_lag_hours
FROM wall_posts c
LEFT JOIN wall_posts o
    ON o.wall_id = c.repost_from_source_id_signed AND o.post_id = c.repost_from_post_id
WHERE c.repost_from_source_id_signed <> 0 GROUP BY ALL
"""

REPOST_CASCADES = f"""
WITH RECURSIVE {WALL_POSTS},
parents AS (
    SELECT [wall_id, post_id] AS node, [repost_from_source_id_signed, repost_from_post_id] AS parent
    FROM wall_posts WHERE repost_from_source_id_signed <> 0
),
paths AS (
    SELECT wall_id, post_id, [wall_id, post_id] AS node, [[wall_id, post_id]] AS seen
    FROM wall_posts
    UNION ALL
    SELECT wall_id, post_id, parent, list_append(seen, parent)
    FROM paths JOIN parents USING (node) WHERE NOT list_contains(seen, parent)
),
roots AS (
    SELECT wall_id, post_id, node[1] AS root_wall_id, node[2] AS root_post_id,
           node IN (SELECT [wall_id, post_id] FROM wall_posts) AS root_known,
           (len(seen) - 1)::INT AS depth, count(*) OVER (PARTITION BY node) AS cascade_size
    FROM paths ANTI JOIN parents USING (node)
)
FROM (SELECT wall_id, post_id FROM wall_posts) LEFT JOIN roots USING (wall_id, post_id)
"""

POST_COUNTER_GROWTH = f"""
WITH {SCANS}, {WALL_SCANS}
SELECT wall_id, post_id, scan_id, lag(scan_id) OVER w AS previous_scan_id,
       epoch(run_time - lag(run_time) OVER w) / 3600 AS hours_between,
       likes - lag(likes) OVER w AS likes_gained,
       nullif(views, -1) - lag(nullif(views, -1)) OVER w AS views_gained,
       likes_gained / nullif(hours_between, 0) AS likes_per_hour
FROM recent_per_scan WINDOW w AS (PARTITION BY wall_id, post_id ORDER BY scan_id)
QUALIFY previous_scan_id IS NOT NULL
"""
