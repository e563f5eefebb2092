import pytest

from flocklens.operators import flatten
from flocklens.operators.replies import parse_replies
from flocklens.operators.walls import dedupe_reactions, filter_reactions_by_posts
from tests.support import Answers, make_subscription_entry, item, page, rows


@pytest.fixture
def answers():
    return Answers()


@pytest.fixture
def replied(table, answers):
    return lambda method: parse_replies(table("responses", answers), method)


def test_replies_are_deduplicated_to_latest_valid_attempt(answers, replied):
    answers.members(1, 7, [1])
    answers.append(answers.members(1, 7, [2, 2]))
    for invalid_body in (None, "{}", '{"error":{}}', '{"count":1,"users":[3]'):
        answers.add(1, "members", 7, invalid_body)
    answers.members(1, None, [4])
    assert (
        rows(flatten.flatten_members(replied("members")), "group_id", "user_id")
        == [(7, 2)] * 2
    )


def test_unknown_method_raises(replied):
    with pytest.raises(ValueError, match="unknown method"):
        replied("friends")


def test_posts_get_defaults_only_for_views_and_repost_origin(answers, replied):
    origins = [{"owner_id": -9, "id": 4}, {"owner_id": 8, "id": 3}]
    repost = item(3, "04-01", views={"count": 0}, copy_history=origins, from_id=6)
    answers.wall(1, -5, [item(1, "04-01"), item(2, "04-01", copy_history=[]), repost])
    origin_columns = ["repost_from_source_id_signed", "repost_from_post_id"]
    columns = [
        "source_id",
        "is_posted_by_user",
        "post_id",
        "comments",
        "views",
        *origin_columns,
    ]
    assert rows(flatten.flatten_posts(replied("wall")), *columns, "author_id") == [
        (5, 0, 1, None, -1, 0, 0, None),
        (5, 0, 2, None, -1, 0, 0, None),
        (5, 0, 3, None, 0, -9, 4, 6),
    ]


def test_recent_posts_are_strictly_after_local_midnight_cutoff(answers, replied):
    times = ["03-21 22:00", "03-22", "03-22 00:00:01"]
    answers.wall(1, 5, [item(n, time) for n, time in enumerate(times)])
    posts_df = flatten.flatten_posts(replied("wall"))
    assert rows(flatten.filter_recent_posts(posts_df), "post_id") == [(2,)]
    assert rows(
        flatten.filter_recent_posts(posts_df, "2024-03-23", days=1), "post_id"
    ) == [(2,)]
    moscow_posts_df = flatten.flatten_posts(replied("wall"), "Europe/Moscow")
    assert flatten.filter_recent_posts(moscow_posts_df, tz="Europe/Moscow").count() == 3


def test_reaction_keys_include_kind_and_account_type(answers, replied, frame):
    answers.reactions(1, -5, "likes", [page(9, [3, -3, 3]), False])
    answers.reactions(1, -5, "copies", [page(9, [3])])
    reactions_df = flatten.flatten_reactions(
        flatten.extract_reaction_pages(replied("reactions"))
    )
    assert reactions_df.count() == 4
    assert rows(dedupe_reactions(reactions_df)) == [
        (0, 3, 1, 5, 9, 0),
        (1, 3, 0, 5, 9, 0),
        (1, 3, 1, 5, 9, 0),
    ]
    user_post_df = frame("source_id is_posted_by_user post_id", [(5, 1, 9)])
    assert filter_reactions_by_posts(reactions_df, user_post_df).isEmpty()


def test_private_profiles_and_missing_sections_produce_no_rows(answers, replied):
    entries = [
        make_subscription_entry(1, groups=[7], users=[7]),
        False,
        None,
        make_subscription_entry(2),
        make_subscription_entry(3, users=[]),
    ]
    answers.add(1, "subscriptions", None, entries)
    sections_df = flatten.extract_subscription_sections(replied("subscriptions"))
    assert rows(sections_df, "user_id", "is_group", "item_no") == [
        (1, 0, 0),
        (1, 1, 0),
        (3, 0, 4),
    ]
    edges_df = flatten.flatten_subscriptions(sections_df)
    assert rows(edges_df, "user_id", "is_group", "subscribed_on") == [
        (1, 0, 7),
        (1, 1, 7),
    ]


def test_banned_group_member_count_defaults_to_zero(answers, replied):
    answers.add(1, "groups", None, [{"id": 2**40, "name": " Ё🎈 ", "screen_name": "x"}])
    groups_df = flatten.flatten_groups(replied("groups"))
    assert rows(groups_df, "group_id", "name", "members_count") == [(2**40, " Ё🎈 ", 0)]
