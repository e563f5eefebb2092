"""Schema definitions for stored tables and API responses."""

TABLE_SCHEMAS = {
    "responses": (
        "response_id bigint, scan_id bigint, method string, key_id bigint, kind string, "
        "page_offset bigint, run_time timestamp_ntz, landed_at timestamp_ntz, body string"
    ),
    "monitored_groups": "group_id bigint, is_members_scan_enabled int, is_wall_scan_enabled int",
    "group_info": "group_id bigint, name string, screen_name string, members_count bigint",
    "group_members": "group_id bigint, user_id bigint",
    "group_growth": "group_id bigint, user_id bigint, action_type string, action_dt timestamp_ntz",
    "subscriptions": "user_id bigint, is_group int, subscribed_on bigint",
    "posts": (
        "source_id bigint, is_posted_by_user int, post_id bigint, comments bigint, likes bigint, "
        "reposts bigint, views bigint, repost_from_source_id_signed bigint, "
        "repost_from_post_id bigint, posted_dt_precise timestamp_ntz, author_id bigint"
    ),
    "reactions": (
        "is_like int, actor_id bigint, is_actor_a_user int, target_id bigint, "
        "target_post_id bigint, is_target_a_user int, first_seen_dt timestamp_ntz"
    ),
    "campaign_lists": "user_id bigint, list_name string, sent_dt timestamp_ntz",
    "user_scores": (
        "user_id bigint, best_group_id bigint, best_k double, best_cnt_users bigint, sum_k double"
    ),
    "publish_requests": (
        "request_id bigint, source_id bigint, album_id bigint, to_group bigint, since_dt string, "
        "excluded_photos array<string>"
    ),
    "user_id_lines": "line_no bigint, line_text string",
}

# Tables that may contain duplicate rows, which are equivalent to a single row.
DUPLICATE_TOLERANT_TABLES = {"group_members", "subscriptions", "posts"}

# Bucketing expressions per table. Adjacent IDs share a bucket as they are often rescanned together.
BUCKET_BY = {
    "group_info": ["group_id"],
    "group_members": ["group_id"],
    "subscriptions": ["user_id div 1024"],
    "posts": ["source_id", "post_id div 256"],
    "reactions": ["target_id", "target_post_id div 256"],
}
# These tables are read by bucket and never filtered by key, so sorting a bucket has no benefit.
UNSORTED_TABLES = {"posts", "reactions"}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in TABLE_SCHEMAS[table].split(",")]


# Row-level keys, and list-level keys identifying the rows that a scan replaces as a unit.
MEMBERSHIP_KEY = ["group_id", "user_id"]
SUBSCRIPTION_KEY = ["user_id", "is_group", "subscribed_on"]
SUBSCRIPTION_SECTION_KEY = ["user_id", "is_group"]
POST_KEY = ["source_id", "is_posted_by_user", "post_id"]
REACTION_KEY = [
    name for name in get_column_names("reactions") if name != "first_seen_dt"
]
REACTION_LIST_KEY = ["is_like", "target_id", "target_post_id", "is_target_a_user"]

# Schemas for the API's JSON responses. Undeclared fields are skipped during parsing.
_COUNTER_SCHEMA = "struct<count: bigint>"
_ID_LIST_SCHEMA = "struct<items: array<bigint>>"
_WALL_ITEM_SCHEMA = (
    "struct<id: bigint, owner_id: bigint, from_id: bigint, date: bigint, "
    f"comments: {_COUNTER_SCHEMA}, likes: {_COUNTER_SCHEMA}, reposts: {_COUNTER_SCHEMA}, views: {_COUNTER_SCHEMA}, "
    "copy_history: array<struct<owner_id: bigint, id: bigint>>>"
)
WALL_BODY_SCHEMA = f"struct<count: bigint, items: array<{_WALL_ITEM_SCHEMA}>>"
DUMP_BODY_SCHEMA = f"struct<response: {WALL_BODY_SCHEMA}>"
MEMBERS_BODY_SCHEMA = "struct<count: bigint, last_offset: bigint, users: array<bigint>>"
PHOTOS_BODY_SCHEMA = "struct<count: bigint, items: array<struct<id: bigint, owner_id: bigint, album_id: bigint>>>"
REACTIONS_ENTRY_SCHEMA = (
    "struct<post_id: bigint, offset: bigint, count: bigint, items: array<bigint>>"
)
SUBSCRIPTIONS_ENTRY_SCHEMA = (
    f"struct<user_id: bigint, groups: {_ID_LIST_SCHEMA}, users: {_ID_LIST_SCHEMA}>"
)
GROUPS_ENTRY_SCHEMA = (
    "struct<id: bigint, name: string, screen_name: string, members_count: bigint>"
)

# Number of items the API returns per page.
PAGE_SIZE = {"members": 1000, "reactions": 1000, "photos": 200}
WALL_PAGE_SIZE = 100
