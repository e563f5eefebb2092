"""Shared DuckDB CTEs and SQL fragments used by the jobs' reference queries.

They express the definitions as directly as possible and share no logic with the Spark code.
"""

SCANS = """
answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM (SELECT DISTINCT * FROM responses)
),
readable AS (
    SELECT * FROM answers
    WHERE CASE
        WHEN method IN ('subscriptions', 'groups') THEN json_type(doc) = 'ARRAY'
        WHEN key_id IS NULL THEN false
        WHEN method = 'reactions' THEN kind IN ('likes', 'copies') AND json_type(doc) = 'ARRAY'
        WHEN method = 'members'
            THEN (doc ->> '$.count') IS NOT NULL AND json_type(doc, '$.users') = 'ARRAY'
        WHEN method IN ('wall', 'photos')
            THEN (doc ->> '$.count') IS NOT NULL AND json_type(doc, '$.items') = 'ARRAY'
        WHEN method = 'dump'
            THEN (doc ->> '$.response.count') IS NOT NULL
                AND json_type(doc, '$.response.items') = 'ARRAY'
    END
),
replies AS (
    SELECT * EXCLUDE (body, doc),
           (doc ->> '$.count')::BIGINT AS count,
           (doc ->> '$.last_offset')::BIGINT AS last_offset,
           coalesce(doc -> '$.users', doc -> '$.items', doc -> '$.response.items', doc)::JSON[]
               AS entries
    FROM readable
    QUALIFY response_id
        = max(response_id) OVER (PARTITION BY scan_id, method, key_id, kind, page_offset)
),
items AS (
    SELECT * EXCLUDE (entries),
           unnest(entries) AS item, (generate_subscripts(entries, 1) - 1)::INT AS item_no
    FROM replies
)
"""

MEMBER_SCANS = """
listed_members AS (
    SELECT scan_id, key_id AS group_id, page_offset, item::BIGINT AS user_id
    FROM items WHERE method = 'members'
),
member_scans AS (
    SELECT * EXCLUDE (n), coalesce(n, 0) AS distinct_members,
           coalesce(n, 0) = declared_count AS is_complete
    FROM (
        SELECT scan_id, key_id AS group_id, run_time, count(*) AS batches,
               arg_max(count, page_offset) AS declared_count, max(landed_at) AS finished_at
        FROM replies WHERE method = 'members' GROUP BY ALL
    )
    LEFT JOIN (
        SELECT scan_id, group_id, count(DISTINCT user_id) AS n FROM listed_members GROUP BY ALL
    ) USING (scan_id, group_id)
),
newest_complete AS (
    SELECT group_id, scan_id, run_time FROM member_scans WHERE is_complete
    QUALIFY scan_id = max(scan_id) OVER (PARTITION BY group_id)
),
newest_members AS (
    SELECT DISTINCT group_id, user_id
    FROM listed_members JOIN newest_complete USING (group_id, scan_id)
)
"""

POST_FIELDS = """
    abs(wall_id) AS source_id,
    (wall_id > 0)::INT AS is_posted_by_user,
    (item ->> '$.id')::BIGINT AS post_id,
    (item ->> '$.comments.count')::BIGINT AS comments,
    (item ->> '$.likes.count')::BIGINT AS likes,
    (item ->> '$.reposts.count')::BIGINT AS reposts,
    coalesce((item ->> '$.views.count')::BIGINT, -1) AS views,
    coalesce((item ->> '$.copy_history[0].owner_id')::BIGINT, 0) AS repost_from_source_id_signed,
    coalesce((item ->> '$.copy_history[0].id')::BIGINT, 0) AS repost_from_post_id,
    make_timestamp((item ->> '$.date')::BIGINT * 1000000) AS posted_dt_precise,
    (item ->> '$.from_id')::BIGINT AS author_id
"""

POST_COLUMNS = """
    source_id, is_posted_by_user, post_id, comments, likes, reposts, views,
    repost_from_source_id_signed, repost_from_post_id, posted_dt_precise, author_id
"""

REACTION_COLUMNS = (
    "is_like, actor_id, is_actor_a_user, target_id, target_post_id, is_target_a_user"
)

WALL_SCANS = f"""
sightings AS (
    SELECT scan_id, page_offset, item_no, run_time, landed_at, key_id AS wall_id, {POST_FIELDS}
    FROM items WHERE method = 'wall'
),
recent AS (
    SELECT * FROM sightings WHERE posted_dt_precise > run_time::DATE - INTERVAL 10 DAY
),
recent_per_scan AS (
    SELECT * FROM recent
    QUALIFY row_number() OVER (
        PARTITION BY scan_id, wall_id, post_id ORDER BY page_offset DESC, item_no DESC) = 1
)
"""

REACTION_SCANS = """
pages AS (
    SELECT scan_id, key_id AS wall_id, kind, page_offset, item_no, run_time, landed_at,
           (item ->> '$.post_id')::BIGINT AS post_id, (item ->> '$.offset')::BIGINT AS start,
           (item ->> '$.count')::BIGINT AS count, (item -> '$.items')::BIGINT[] AS actors
    FROM items WHERE method = 'reactions' AND (item ->> '$.post_id') IS NOT NULL
),
lists AS (
    SELECT *, list_has_all(starts, range(0, greatest(declared_count, 1), 1000)) AS is_gapless,
           (kind = 'likes')::INT AS is_like, abs(wall_id) AS target_id,
           post_id AS target_post_id, (wall_id > 0)::INT AS is_target_a_user
    FROM (
        SELECT scan_id, wall_id, kind, post_id, run_time, max(landed_at) AS landed_at,
               list(DISTINCT start) AS starts,
               last(count ORDER BY start, page_offset, item_no) AS declared_count
        FROM pages GROUP BY ALL
    )
),
listed_reactions AS (
    SELECT *, (kind = 'likes')::INT AS is_like, abs(actor) AS actor_id,
           (actor > 0)::INT AS is_actor_a_user, abs(wall_id) AS target_id,
           post_id AS target_post_id, (wall_id > 0)::INT AS is_target_a_user
    FROM (SELECT * EXCLUDE (actors, run_time), unnest(actors) AS actor FROM pages)
)
"""

SUBSCRIPTION_SCANS = """
sections AS (
    SELECT * FROM (
        SELECT scan_id, page_offset, item_no, run_time, (item ->> '$.user_id')::BIGINT AS user_id,
               unnest([1, 0]) AS is_group,
               unnest([item -> '$.groups.items', item -> '$.users.items'])::BIGINT[] AS ids
        FROM items WHERE method = 'subscriptions'
    ) WHERE ids IS NOT NULL
),
latest_sections AS (
    SELECT * FROM sections
    QUALIFY row_number() OVER (
        PARTITION BY user_id, is_group ORDER BY scan_id DESC, page_offset DESC, item_no DESC) = 1
)
"""

GROUP_SCANS = """
group_entries AS (
    SELECT scan_id, page_offset, item_no, (item ->> '$.id')::BIGINT AS group_id,
           item ->> '$.name' AS name, item ->> '$.screen_name' AS screen_name,
           coalesce((item ->> '$.members_count')::BIGINT, 0) AS members_count,
           (item ->> '$.members_count') IS NULL AS is_banned
    FROM items WHERE method = 'groups'
),
latest_entries AS (
    SELECT group_id, name, screen_name, members_count FROM group_entries
    QUALIFY row_number() OVER (
        PARTITION BY group_id ORDER BY scan_id DESC, page_offset DESC, item_no DESC) = 1
)
"""

PHOTO_SCANS = """
photos AS (
    SELECT scan_id, key_id AS source_id, page_offset, item_no, (item ->> '$.id')::BIGINT AS id,
           (item ->> '$.album_id')::BIGINT AS album_id,
           (item ->> '$.owner_id') || '_' || (item ->> '$.id') AS photo_key
    FROM items WHERE method = 'photos'
),
photo_scans AS (
    SELECT scan_id, key_id AS source_id, sum(len(entries))::BIGINT AS received,
           arg_max(count, page_offset) AS declared_count
    FROM replies WHERE method = 'photos' GROUP BY ALL
)
"""

MONITORED = """
scanned_groups AS (
    SELECT DISTINCT group_id FROM monitored_groups WHERE is_members_scan_enabled = 1
),
scanned_walls AS (
    SELECT DISTINCT -group_id AS wall_id FROM monitored_groups WHERE is_wall_scan_enabled = 1
)
"""

HOME_MEMBERS = "home AS (SELECT DISTINCT user_id FROM group_members WHERE group_id = 1)"

LINKS = """
links AS (SELECT DISTINCT user_id, subscribed_on AS group_id FROM subscriptions WHERE is_group = 1)
"""

FOLLOWS = """
follows AS (
    SELECT DISTINCT user_id, subscribed_on AS leader_id
    FROM subscriptions WHERE is_group = 0 AND user_id <> subscribed_on
)
"""

MEMBERSHIP_STATES = """
states AS (
    SELECT group_id, user_id, action_dt, max(action_type) = 'enter' AS inside
    FROM group_growth GROUP BY ALL
),
first_scans AS (SELECT group_id, min(action_dt) AS first_dt FROM group_growth GROUP BY ALL)
"""

WALL_POSTS = """
wall_posts AS (
    SELECT DISTINCT if(is_posted_by_user = 1, source_id, -source_id) AS wall_id, * FROM posts
)
"""

WALL_REACTIONS = """
wall_reactions AS (
    SELECT if(is_target_a_user = 1, target_id, -target_id) AS wall_id, target_post_id AS post_id, *
    FROM reactions
)
"""


def build_similar_groups_sql(members: str, subscriptions: str, group_info: str) -> str:
    """Build SQL for the 50 groups most similar to the home group, using the given tables."""
    return f"""
    SELECT group_id, overlap, members_count, overlap / members_count AS k,
           row_number() OVER (ORDER BY k DESC, overlap DESC, group_id)::INT AS place
    FROM (
        SELECT subscribed_on AS group_id, count(DISTINCT user_id) AS overlap FROM {subscriptions}
        WHERE is_group = 1 AND user_id IN (SELECT user_id FROM {members} WHERE group_id = 1)
        GROUP BY ALL
    )
    JOIN {group_info} USING (group_id)
    WHERE group_id <> 1 AND members_count > 0 AND overlap >= 2
    QUALIFY place <= 50
    """


def user_scores(members: str, selected_groups: str) -> str:
    """Build SQL that scores the members of the selected groups."""
    return f"""
    SELECT user_id, best_group_id, best_k,
           count(*) OVER (PARTITION BY best_group_id) AS best_cnt_users, sum_k
    FROM (
        SELECT user_id, first(group_id ORDER BY k DESC, group_id) AS best_group_id,
               max(k) AS best_k, sum(k) AS sum_k
        FROM (SELECT DISTINCT * FROM {members}) JOIN {selected_groups} USING (group_id) GROUP BY user_id
    )
    """


def build_member_changes_sql(scans: str) -> str:
    """Build SQL for enter and exit events between each group's consecutive scans in ``scans``."""
    return f"""
    WITH chain AS (
        SELECT group_id, scan_id, run_time,
               lag(scan_id) OVER (PARTITION BY group_id ORDER BY scan_id) AS previous
        FROM {scans}
    ),
    newer AS (
        SELECT scan_id, group_id, user_id, run_time
        FROM chain JOIN listed_members USING (group_id, scan_id)
    ),
    older AS (
        SELECT c.scan_id, c.group_id, user_id, run_time
        FROM chain c JOIN listed_members m ON m.group_id = c.group_id AND m.scan_id = previous
        UNION
        SELECT scan_id, group_id, user_id, run_time
        FROM chain JOIN group_members USING (group_id) WHERE previous IS NULL
    )
    SELECT scan_id, group_id, user_id, 'enter' AS action_type, run_time AS action_dt
    FROM (FROM newer EXCEPT FROM older)
    UNION ALL
    SELECT scan_id, group_id, user_id, 'exit', run_time FROM (FROM older EXCEPT FROM newer)
    """
