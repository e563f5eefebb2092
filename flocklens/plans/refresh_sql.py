"""DuckDB SQL equivalents of the refresh jobs."""

from flocklens.plans.common_sql import (
    GROUP_SCANS,
    MEMBER_SCANS,
    MONITORED,
    POST_COLUMNS,
    REACTION_COLUMNS,
    REACTION_SCANS,
    SCANS,
    SUBSCRIPTION_SCANS,
    WALL_SCANS,
    build_similar_groups_sql,
    user_scores,
)


def build_member_statuses_sql(groups: str, members: str = "group_members") -> str:
    """Build a query for each membership's status after refreshing the given groups."""
    return f"""
    SELECT group_id, user_id,
           CASE WHEN was IS NULL THEN 'enter'
                WHEN seen IS NULL AND run_time IS NOT NULL THEN 'exit'
                ELSE 'kept' END AS status,
           if(status = 'kept', NULL, run_time) AS action_dt
    FROM (SELECT DISTINCT *, true AS was FROM {members})
    FULL JOIN (
        SELECT *, true AS seen FROM newest_members SEMI JOIN {groups} USING (group_id)
    ) USING (group_id, user_id)
    LEFT JOIN (FROM newest_complete SEMI JOIN {groups} USING (group_id)) USING (group_id)
    """


def build_subscription_statuses_sql(members: str) -> str:
    """Build a query for each subscription's status after a refresh for the home group's members."""
    return f"""
    WITH applied AS (
        FROM latest_sections WHERE user_id IN (SELECT user_id FROM {members} WHERE group_id = 1)
    )
    SELECT user_id, is_group, subscribed_on,
           CASE WHEN was IS NULL THEN 'enter'
                WHEN seen IS NULL AND run_time IS NOT NULL THEN 'exit'
                ELSE 'kept' END AS status,
           if(status = 'kept', NULL, run_time) AS action_dt
    FROM (SELECT DISTINCT *, true AS was FROM subscriptions)
    FULL JOIN (
        SELECT DISTINCT user_id, is_group, unnest(ids) AS subscribed_on, true AS seen FROM applied
    ) USING (user_id, is_group, subscribed_on)
    LEFT JOIN applied USING (user_id, is_group)
    """


def build_group_statuses_sql(subscriptions: str, max_groups: int) -> str:
    """Build a query for each group's status after refreshing the most subscribed groups."""
    return f"""
    WITH fresh AS (
        FROM latest_entries WHERE group_id IN (
            SELECT subscribed_on FROM {subscriptions} WHERE is_group = 1 GROUP BY subscribed_on
            ORDER BY count(DISTINCT user_id) DESC, subscribed_on LIMIT {max_groups})
        EXCEPT FROM group_info
    )
    SELECT *, if(group_id IN (SELECT group_id FROM group_info), 'updated', 'inserted') AS status
    FROM fresh
    UNION ALL
    SELECT *, 'unchanged' FROM group_info ANTI JOIN fresh USING (group_id)
    """


# CTEs for the merged posts and reactions. Requires the applied_posts and applied_lists CTEs.
NEXT_WALLS = f"""
next_posts AS (
    SELECT {POST_COLUMNS}, scan_id FROM applied_posts
    UNION
    SELECT *, NULL FROM posts ANTI JOIN applied_posts USING (source_id, is_posted_by_user, post_id)
),
next_reactions AS (
    FROM reactions
    ANTI JOIN applied_lists USING (is_like, target_id, target_post_id, is_target_a_user)
    UNION
    SELECT {REACTION_COLUMNS}, if(was, first_seen_dt, run_time)
    FROM listed_reactions
    JOIN applied_lists USING (scan_id, is_like, target_id, target_post_id, is_target_a_user)
    LEFT JOIN (SELECT *, true AS was FROM reactions) USING ({REACTION_COLUMNS})
),
counted_posts AS (
    SELECT p.*, count(*) FILTER (is_like = 1) AS like_rows,
           count(*) FILTER (is_like = 0) AS repost_rows
    FROM next_posts p
    LEFT JOIN next_reactions ON target_id = source_id AND is_target_a_user = is_posted_by_user
        AND target_post_id = post_id
    GROUP BY ALL
)
"""


def build_refreshed_walls_sql(walls: str) -> str:
    """Build the ``NEXT_WALLS`` CTEs and their inputs for a refresh of the given walls."""
    return f"""
    applied_posts AS (
        FROM recent_per_scan SEMI JOIN {walls} USING (wall_id)
        SEMI JOIN (
            SELECT key_id AS wall_id, max(scan_id) AS scan_id
            FROM replies WHERE method = 'wall' GROUP BY ALL
        ) USING (wall_id, scan_id)
    ),
    applied_lists AS (
        FROM lists SEMI JOIN applied_posts USING (scan_id, wall_id, post_id) WHERE is_gapless
    ),
    {NEXT_WALLS}
    """


REFRESH_MEMBERS = f"WITH {SCANS}, {MEMBER_SCANS}, {MONITORED} {build_member_statuses_sql('scanned_groups')}"

REFRESH_SUBSCRIPTIONS = f"""
WITH {SCANS}, {SUBSCRIPTION_SCANS} FROM ({build_subscription_statuses_sql("group_members")})
"""

REFRESH_GROUP_INFO = f"""
WITH {SCANS}, {GROUP_SCANS} FROM ({build_group_statuses_sql("subscriptions", 200_000)})
"""

REFRESH_WALLS = f"""
WITH {SCANS}, {WALL_SCANS}, {REACTION_SCANS}, {MONITORED}, {build_refreshed_walls_sql("scanned_walls")}
SELECT {POST_COLUMNS}, scan_id IS NOT NULL AS refreshed, like_rows, repost_rows FROM counted_posts
"""

MERGE_REACTIONS = f"""
WITH {SCANS}, {REACTION_SCANS},
applied AS (
    FROM lists WHERE is_gapless
    QUALIFY scan_id = max(scan_id) OVER (PARTITION BY wall_id, kind, post_id)
)
SELECT {REACTION_COLUMNS},
       CASE WHEN was IS NULL THEN 'added'
            WHEN seen IS NULL AND run_time IS NOT NULL THEN 'withdrawn'
            ELSE 'kept' END AS status,
       if(was, first_seen_dt, run_time) AS first_seen_dt
FROM (SELECT *, true AS was FROM reactions)
FULL JOIN (
    SELECT DISTINCT {REACTION_COLUMNS}, true AS seen
    FROM listed_reactions SEMI JOIN applied USING (scan_id, wall_id, kind, post_id)
) USING ({REACTION_COLUMNS})
LEFT JOIN applied USING (is_like, target_id, target_post_id, is_target_a_user)
"""

EXTEND_AUDIENCE = f"""
WITH {SCANS}, {MEMBER_SCANS}, {SUBSCRIPTION_SCANS}, {GROUP_SCANS},
seed AS (SELECT 1 AS group_id),
members_1 AS (SELECT group_id, user_id FROM ({build_member_statuses_sql("seed")}) WHERE status <> 'exit'),
subscriptions_1 AS (FROM ({build_subscription_statuses_sql("members_1")}) WHERE status <> 'exit'),
groups_1 AS ({build_group_statuses_sql("subscriptions_1", 20_000)}),
kept AS ({build_similar_groups_sql("members_1", "subscriptions_1", "groups_1")}),
members_2 AS (
    SELECT group_id, user_id FROM ({build_member_statuses_sql("kept", "members_1")}) WHERE status <> 'exit'
)
{user_scores("members_2", "kept")}
"""


def _changes(table: str, updated_table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_before,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {updated_table})) AS rows_after,
           (SELECT count(*) FROM (FROM {updated_table} EXCEPT FROM {table})) AS rows_added,
           (SELECT count(*) FROM (FROM {table} EXCEPT FROM {updated_table})) AS rows_removed
    """


RUN_REFRESH_CYCLE = f"""
WITH {SCANS}, {MEMBER_SCANS}, {SUBSCRIPTION_SCANS}, {GROUP_SCANS}, {WALL_SCANS}, {REACTION_SCANS},
{MONITORED}, {build_refreshed_walls_sql("scanned_walls")},
statuses AS ({build_member_statuses_sql("scanned_groups")}),
members_1 AS (SELECT group_id, user_id FROM statuses WHERE status <> 'exit'),
growth_1 AS (FROM group_growth UNION FROM statuses WHERE status <> 'kept'),
subscriptions_1 AS (
    SELECT user_id, is_group, subscribed_on
    FROM ({build_subscription_statuses_sql("members_1")}) WHERE status <> 'exit'
),
groups_1 AS (SELECT * EXCLUDE (status) FROM ({build_group_statuses_sql("subscriptions_1", 200_000)})),
posts_1 AS (SELECT {POST_COLUMNS} FROM next_posts)
{_changes("group_members", "members_1")}
UNION ALL {_changes("group_growth", "growth_1")}
UNION ALL {_changes("subscriptions", "subscriptions_1")}
UNION ALL {_changes("group_info", "groups_1")}
UNION ALL {_changes("posts", "posts_1")}
UNION ALL {_changes("reactions", "next_reactions")}
"""
