"""DuckDB reference queries for the data exchange jobs."""

from flocklens.plans.common_sql import (
    HOME_MEMBERS,
    MEMBER_SCANS,
    MONITORED,
    REACTION_SCANS,
    SCANS,
    WALL_SCANS,
)

EXPORT_SQL_AUDIENCE = f"""
WITH {HOME_MEMBERS}, {MONITORED}
SELECT user_id
FROM group_members JOIN scanned_groups USING (group_id) ANTI JOIN home USING (user_id)
GROUP BY user_id HAVING count(DISTINCT group_id) >= 3
"""

SYNC_SQL_DATABASE = """
SELECT group_id, name, members_count,
       count(*) FILTER (action_type = 'enter') AS enter_rows,
       count(*) FILTER (action_type = 'exit') AS exit_rows, max(action_dt) AS last_action_dt
FROM group_info LEFT JOIN group_growth USING (group_id) GROUP BY ALL
"""

STAGE_SCANS = f"""
WITH {SCANS}, {MEMBER_SCANS}, {WALL_SCANS}, {REACTION_SCANS},
staged_posts AS (
    FROM recent WHERE scan_id = (SELECT max(scan_id) FROM replies WHERE method = 'wall')
),
staged(table_name, key_id, id) AS (
    SELECT 'members', group_id, user_id
    FROM listed_members JOIN member_scans USING (scan_id, group_id)
    WHERE is_complete AND scan_id = (SELECT max(scan_id) FROM member_scans)
    UNION ALL
    SELECT 'posts', wall_id, post_id FROM staged_posts
    UNION ALL
    SELECT 'reactions', wall_id, actor FROM (
        SELECT DISTINCT wall_id, post_id, kind, actor
        FROM listed_reactions SEMI JOIN staged_posts USING (scan_id, wall_id, post_id)
    )
)
SELECT table_name, key_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       max(id) AS max_id
FROM staged GROUP BY ALL
"""
