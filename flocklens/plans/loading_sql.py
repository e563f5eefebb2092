"""DuckDB reference queries for the loading jobs."""

from flocklens.plans.common_sql import (
    GROUP_SCANS,
    MEMBER_SCANS,
    POST_COLUMNS,
    REACTION_COLUMNS,
    REACTION_SCANS,
    SCANS,
    WALL_SCANS,
    build_member_changes_sql,
)

ARCHIVE_USER_WALLS = """
WITH lines AS (
    SELECT line_no, try_cast(digits AS BIGINT) AS user_id,
           row_number() OVER (ORDER BY line_no) AS list_position
    FROM (SELECT line_no, trim(line_text, ' ' || chr(9)) AS digits FROM user_id_lines)
    WHERE regexp_full_match(digits, '[+-]?[0-9]+') AND user_id IS NOT NULL
),
dumps AS (
    SELECT key_id AS user_id, response_id, body FROM responses
    WHERE method = 'dump' AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY scan_id DESC, response_id DESC) = 1
)
SELECT line_no, user_id, list_position, list_position // 1000 AS shard, response_id, body
FROM lines LEFT JOIN dumps USING (user_id)
"""

LOAD_POST_HISTORY = f"""
WITH {SCANS}, {WALL_SCANS} SELECT scan_id, page_offset, item_no, {POST_COLUMNS} FROM sightings
"""

LOAD_REACTION_HISTORY = f"""
WITH {SCANS}, {REACTION_SCANS} SELECT DISTINCT scan_id, {REACTION_COLUMNS} FROM listed_reactions
"""

LOAD_GROUP_HISTORY = f"""
WITH {SCANS}, {GROUP_SCANS},
seen AS (
    SELECT *, struct_pack(name, screen_name, members_count) AS facts FROM group_entries
    QUALIFY row_number() OVER (
        PARTITION BY group_id, scan_id ORDER BY page_offset DESC, item_no DESC) = 1
),
paired AS (
    SELECT *, coalesce(lag(facts) OVER (PARTITION BY group_id ORDER BY scan_id), kept) AS earlier
    FROM seen LEFT JOIN (
        SELECT group_id, struct_pack(name, screen_name, members_count) AS kept FROM group_info
    ) USING (group_id)
)
SELECT group_id, scan_id, name, screen_name, members_count, is_banned,
       members_count - earlier.members_count AS members_change,
       CASE WHEN earlier IS NOT NULL THEN name IS DISTINCT FROM earlier.name
           OR screen_name IS DISTINCT FROM earlier.screen_name END AS renamed
FROM paired
"""

BACKFILL_MEMBER_CHANGES = f"""
WITH {SCANS}, {MEMBER_SCANS}, passed AS (FROM member_scans WHERE is_complete)
FROM ({build_member_changes_sql("passed")})
"""
