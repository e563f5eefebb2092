"""DuckDB SQL equivalents of the intermediate job stages."""

from flocklens.plans.campaigns_sql import CAMPAIGN_REPORT
from flocklens.plans.common_sql import (
    GROUP_SCANS,
    HOME_MEMBERS,
    LINKS,
    MEMBER_SCANS,
    MONITORED,
    PHOTO_SCANS,
    POST_COLUMNS,
    REACTION_COLUMNS,
    REACTION_SCANS,
    SCANS,
    SUBSCRIPTION_SCANS,
    WALL_SCANS,
)
from flocklens.plans.publishing_sql import VALIDATE_PUBLISH_REQUESTS, REQUESTS
from flocklens.plans.refresh_sql import (
    build_member_statuses_sql,
    build_subscription_statuses_sql,
)

_SCAN_POSITION_COLUMNS = "scan_id, page_offset, item_no"

FLATTEN_MEMBERS = f"""
WITH {SCANS}
SELECT key_id AS group_id, item::BIGINT AS user_id, {_SCAN_POSITION_COLUMNS} FROM items WHERE method = 'members'
"""

FLATTEN_POSTS = f"WITH {SCANS}, {WALL_SCANS} SELECT {POST_COLUMNS}, {_SCAN_POSITION_COLUMNS} FROM sightings"

RECENT_POSTS = f"WITH {SCANS}, {WALL_SCANS} SELECT {POST_COLUMNS}, {_SCAN_POSITION_COLUMNS} FROM recent"

FLATTEN_REACTIONS = f"""
WITH {SCANS}, {REACTION_SCANS} SELECT {REACTION_COLUMNS}, {_SCAN_POSITION_COLUMNS} FROM listed_reactions
"""

UNION_REACTIONS = f"SELECT {REACTION_COLUMNS} FROM ({FLATTEN_REACTIONS})"

DEDUPE_REACTIONS = f"SELECT DISTINCT {REACTION_COLUMNS} FROM ({FLATTEN_REACTIONS})"

REACTIONS_FOR_POSTS = f"""
WITH {SCANS}, {WALL_SCANS}
FROM reactions SEMI JOIN recent
    ON target_id = source_id AND is_target_a_user = is_posted_by_user AND target_post_id = post_id
"""

FLATTEN_SUBSCRIPTIONS = f"""
WITH {SCANS}, {SUBSCRIPTION_SCANS}
SELECT user_id, is_group, unnest(ids) AS subscribed_on, {_SCAN_POSITION_COLUMNS} FROM sections
"""

FLATTEN_GROUPS = f"""
WITH {SCANS}, {GROUP_SCANS}
SELECT group_id, name, screen_name, members_count, {_SCAN_POSITION_COLUMNS} FROM group_entries
"""

MONITORED_GROUPS = f"WITH {MONITORED} FROM scanned_groups"

DEFAULT_WALLS = f"WITH {MONITORED} FROM scanned_walls"

RESTRICT_TO_TARGETS = f"""
WITH {MONITORED} FROM group_members SEMI JOIN scanned_groups USING (group_id)
"""

SELECT_AUDIENCE = "SELECT user_id FROM user_scores"

SEED_MEMBERS = f"WITH {HOME_MEMBERS} FROM home"

GROUP_POPULARITY = f"""
WITH {LINKS} SELECT group_id, count(*) AS users_with_grp FROM links GROUP BY group_id
"""

MEMBER_CHANGES = f"""
WITH {SCANS}, {MEMBER_SCANS}
SELECT group_id, user_id, status AS action_type, action_dt
FROM ({build_member_statuses_sql("member_scans")}) WHERE status <> 'kept'
"""

MERGE_MEMBERS = f"""
WITH {SCANS}, {MEMBER_SCANS}
SELECT group_id, user_id FROM ({build_member_statuses_sql("member_scans")}) WHERE status <> 'exit'
"""

MERGE_SUBSCRIPTIONS = f"""
WITH {SCANS}, {SUBSCRIPTION_SCANS}, everyone AS (SELECT 1 AS group_id, user_id FROM sections)
FROM ({build_subscription_statuses_sql("everyone")})
"""

MERGE_GROUPS = f"""
WITH {SCANS}, {GROUP_SCANS}, fresh AS (FROM latest_entries EXCEPT FROM group_info)
SELECT *, if(group_id IN (SELECT group_id FROM group_info), 'updated', 'inserted') AS status
FROM fresh
UNION ALL
SELECT *, 'unchanged' FROM group_info ANTI JOIN fresh USING (group_id)
"""

MERGE_POSTS = f"""
WITH {SCANS}, {WALL_SCANS}
SELECT {POST_COLUMNS} FROM recent_per_scan
QUALIFY scan_id = max(scan_id) OVER (PARTITION BY wall_id, post_id)
UNION
FROM posts ANTI JOIN recent USING (source_id, is_posted_by_user, post_id)
"""

CAMPAIGN_AUDIENCE = "SELECT user_id FROM campaign_lists WHERE list_name = 'wave_1'"

CAMPAIGN_ENTRIES = f"""
SELECT user_id, action_dt, count(*) AS copies
FROM group_growth JOIN ({CAMPAIGN_AUDIENCE}) USING (user_id)
WHERE group_id = 1 AND action_type = 'enter' GROUP BY ALL
"""

ATTRIBUTE_ENTRIES = f"""
SELECT * EXCLUDE (sum_k) FROM ({CAMPAIGN_ENTRIES}) LEFT JOIN user_scores USING (user_id)
"""

CONVERSION_BY_GROUP = f"SELECT * EXCLUDE (k_rank) FROM ({CAMPAIGN_REPORT})"

ALBUM_PHOTOS = f"""
WITH {SCANS}, {PHOTO_SCANS}, {REQUESTS}
SELECT request_id, page_offset, item_no, photo_key FROM albums
"""

EXCLUDE_PHOTOS = f"{ALBUM_PHOTOS} WHERE NOT is_excluded"

COUNT_EXCLUDED = f"""
SELECT * EXCLUDE (status, last_day) FROM ({VALIDATE_PUBLISH_REQUESTS}) WHERE status = 'ok'
"""
