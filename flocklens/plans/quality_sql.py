"""DuckDB SQL equivalents of the data quality reports."""

from flocklens.plans.common_sql import (
    MEMBER_SCANS,
    MONITORED,
    PHOTO_SCANS,
    REACTION_SCANS,
    SCANS,
    MEMBERSHIP_STATES,
    WALL_POSTS,
    WALL_REACTIONS,
)

AUDIT_MEMBER_SCANS = f"""
WITH {SCANS}, {MEMBER_SCANS}
SELECT scan_id, group_id, coalesce(batches, 0) AS batches,
       coalesce(distinct_members, 0) AS distinct_members, declared_count,
       coalesce(is_complete, false) AS is_complete
FROM (
    SELECT DISTINCT scan_id, key_id AS group_id FROM responses
    WHERE method = 'members' AND key_id IS NOT NULL
)
LEFT JOIN member_scans USING (scan_id, group_id)
"""

MEMBER_BATCH_PROFILE = f"""
WITH {SCANS}, {MEMBER_SCANS}
SELECT scan_id, group_id, page_offset, last_offset, count AS declared_count,
       count(user_id) AS received, count(DISTINCT user_id) AS distinct_members,
       count(DISTINCT user_id) FILTER (page_offset = first_offset) AS new_members
FROM (SELECT * EXCLUDE (entries), key_id AS group_id FROM replies WHERE method = 'members')
LEFT JOIN (
    SELECT *, min(page_offset) OVER (PARTITION BY scan_id, group_id, user_id) AS first_offset
    FROM listed_members
) USING (scan_id, group_id, page_offset)
GROUP BY ALL
"""

AUDIT_PHOTO_SCANS = f"""
WITH {SCANS}, {PHOTO_SCANS}
SELECT scan_id, source_id AS owner_id, count(item_no) AS received,
       count(DISTINCT id) AS distinct_photos, declared_count,
       coalesce(count(item_no) = declared_count, false) AS is_complete
FROM (
    SELECT DISTINCT scan_id, key_id AS source_id FROM responses
    WHERE method = 'photos' AND key_id IS NOT NULL
)
LEFT JOIN photo_scans USING (scan_id, source_id) LEFT JOIN photos USING (scan_id, source_id)
GROUP BY scan_id, source_id, declared_count
"""

AUDIT_REACTION_LISTS = f"""
WITH {SCANS}, {REACTION_SCANS}
SELECT scan_id, wall_id, kind, post_id, len(starts) AS page_count,
       count(DISTINCT actor) AS distinct_actors, declared_count, is_gapless,
       declared_count - distinct_actors AS shortfall
FROM lists LEFT JOIN listed_reactions USING (scan_id, wall_id, kind, post_id)
GROUP BY scan_id, wall_id, kind, post_id, page_count, declared_count, is_gapless
"""

REACTION_TOTALS = f"""
WITH {SCANS}, {REACTION_SCANS}
SELECT scan_id, wall_id, kind, count(DISTINCT post_id) AS post_count,
       count(DISTINCT (post_id, actor)) FILTER (actor IS NOT NULL) AS reaction_count,
       count(DISTINCT actor) AS actor_count
FROM lists LEFT JOIN listed_reactions USING (scan_id, wall_id, kind, post_id) GROUP BY ALL
"""

MISSING_PAGES = f"""
WITH {SCANS}, {REACTION_SCANS},
expected AS (
    SELECT method, scan_id, key_id,
           unnest(range(0, greatest(declared, 1), if(method = 'photos', 200, 1000))) AS wanted
    FROM (
        SELECT method, scan_id, key_id, arg_max(count, page_offset) AS declared
        FROM replies WHERE method IN ('members', 'photos') GROUP BY ALL
    )
)
SELECT method, scan_id, key_id, NULL::VARCHAR AS kind, NULL::BIGINT AS post_id,
       wanted AS missing_offset
FROM expected e
WHERE NOT EXISTS (
    FROM replies r
    WHERE r.method = e.method AND r.scan_id = e.scan_id AND r.key_id = e.key_id
      AND wanted BETWEEN page_offset AND coalesce(last_offset, page_offset)
)
UNION ALL
SELECT 'reactions', scan_id, wall_id, kind, post_id, wanted
FROM (SELECT *, unnest(range(0, greatest(declared_count, 1), 1000)) AS wanted FROM lists)
WHERE NOT list_contains(starts, wanted)
"""

SCAN_FRESHNESS = f"""
WITH {SCANS}, {MEMBER_SCANS}, {MONITORED},
last_good AS (
    SELECT group_id, method, max(scan_id) AS last_good_scan_id,
           arg_max(run_time, scan_id) AS last_good_run_time
    FROM (
        SELECT group_id, 'members' AS method FROM scanned_groups
        UNION ALL SELECT -wall_id, 'wall' FROM scanned_walls
    )
    LEFT JOIN (
        SELECT group_id, 'members' AS method, scan_id, run_time FROM newest_complete
        UNION ALL
        SELECT -key_id, method, scan_id, run_time FROM replies
        WHERE method = 'wall' AND page_offset = 0
    ) USING (group_id, method)
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT scan_id) FROM responses r
    WHERE r.method = g.method AND (last_good_scan_id IS NULL OR scan_id > last_good_scan_id)
) AS scans_behind
FROM last_good g
"""

RECONCILE_GROWTH_LOG = f"""
WITH {MEMBERSHIP_STATES}
SELECT group_id, user_id,
       CASE WHEN inside IS NULL THEN 'never_logged'
            WHEN is_stored AND NOT inside THEN 'stored_after_exit'
            WHEN is_stored IS NULL AND inside THEN 'not_stored' END AS problem,
       action_dt AS last_action_dt
FROM (FROM states QUALIFY action_dt = max(action_dt) OVER (PARTITION BY group_id, user_id))
FULL JOIN (SELECT DISTINCT *, true AS is_stored FROM group_members) USING (group_id, user_id)
WHERE problem IS NOT NULL
"""

RECONCILE_POST_COUNTERS = f"""
WITH {WALL_POSTS}, {WALL_REACTIONS}
SELECT wall_id, post_id, likes, reposts,
       count(*) FILTER (is_like = 1) AS like_rows, count(*) FILTER (is_like = 0) AS repost_rows,
       CASE WHEN source_id IS NULL THEN 'no_post'
            WHEN likes IS NULL OR reposts IS NULL THEN 'no_counter'
            WHEN likes <> like_rows OR reposts <> repost_rows THEN 'mismatch' END AS problem
FROM wall_posts FULL JOIN wall_reactions USING (wall_id, post_id)
GROUP BY wall_id, post_id, likes, reposts, source_id HAVING problem IS NOT NULL
"""


def build_group_totals_sql(members: str, growth: str) -> str:
    """Build a query that counts members and growth log rows per group in the given tables."""
    return f"""
    SELECT group_id, count(DISTINCT user_id) FILTER (kind = 'member') AS members,
           count(*) FILTER (kind = 'enter') AS enter_rows,
           count(*) FILTER (kind = 'exit') AS exit_rows
    FROM (
        SELECT group_id, user_id, 'member' AS kind FROM {members}
        UNION ALL SELECT group_id, user_id, action_type FROM {growth}
    ) GROUP BY group_id
    """


def build_wall_totals_sql(posts: str, reactions: str) -> str:
    """Build a query that counts posts and reactions per wall in the given tables."""
    return f"""
    SELECT if(is_user = 1, id, -id) AS wall_id, count(post_id) AS post_count,
           coalesce(sum(likes), 0)::BIGINT AS like_counter_sum,
           count(*) FILTER (is_like = 1) AS like_rows, count(*) FILTER (is_like = 0) AS repost_rows
    FROM (
        SELECT DISTINCT source_id AS id, is_posted_by_user AS is_user, post_id, likes FROM {posts}
        UNION ALL BY NAME
        SELECT target_id AS id, is_target_a_user AS is_user, is_like FROM {reactions}
    ) GROUP BY wall_id
    """


GROUP_TOTALS = build_group_totals_sql("group_members", "group_growth")

WALL_TOTALS = build_wall_totals_sql("posts", "reactions")

AUDIT_WALL_PAGING = f"""
WITH RECURSIVE {SCANS},
walk AS (
    SELECT DISTINCT scan_id, key_id AS wall_id, NULL::VARCHAR AS status,
           0::BIGINT AS page_count, 0::BIGINT AS received
    FROM responses WHERE method = 'wall' AND key_id IS NOT NULL
    UNION ALL
    SELECT walk.scan_id, wall_id,
           CASE WHEN entries IS NULL THEN 'unfinished'
                WHEN received + len(entries) = 0 THEN 'empty'
                WHEN received + len(entries) = count THEN 'whole_wall'
                WHEN (entries[-1] ->> '$.date')::BIGINT < epoch(run_time::DATE - 10)
                    THEN 'past_horizon' END,
           page_count + (entries IS NOT NULL)::INT, received + coalesce(len(entries), 0)
    FROM (FROM walk WHERE status IS NULL) walk
    LEFT JOIN (FROM replies WHERE method = 'wall') page
        ON page.scan_id = walk.scan_id AND key_id = wall_id AND page_offset = 100 * page_count
)
SELECT *, if(status = 'unfinished', 100 * page_count, NULL) AS resume_offset
FROM walk WHERE status IS NOT NULL
"""
