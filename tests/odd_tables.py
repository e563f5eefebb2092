"""Generate small random tables with frequent key and timestamp collisions.

IDs and timestamps are drawn from narrow ranges, so ties, duplicates, cycles, simultaneous enter
and exit events, and conflicting retries are common. All data is synthetic, including the
malformed response bodies.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.support import Answers, at, make_subscription_entry, item, page, write_tables

_USERS = [*range(1, 40), 5_000_000_001]
_GROUPS = [*range(1, 12), 5_000_000_002]
_WALLS = [-1, -2, -3, 1, 2]
_NAMES = [None, "", " Club ", "club", 'Клуб "ё"\t🎈\n', "é", "é"]
_LISTS = ["wave_1", "wave_1", "wave_1 ", "Wave_1", "wave_2", None]
_POST_TIMES = [
    "03-01",
    "03-22",
    "03-22 00:00:01",
    "03-23",
    "03-24",
    "03-30 12:00",
    "03-31 02:30",
]


def _generate_responses(rng: Random) -> Answers:
    responses = Answers()

    def sample_up_to(values, max_size):
        return rng.choices(values, k=rng.randint(0, max_size))

    def add_attempts(scan_id, method, key, make_body, offset=0, kind=None):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 3])):
            body = json.dumps(make_body(), ensure_ascii=False)
            invalid_bodies = [
                None,
                "{}",
                '{"error":{"code":6}}',
                body[:-1],
                body + "]",
                "false",
            ]
            body = rng.choice(invalid_bodies) if rng.random() < 0.12 else body
            landed_at = at("04-03") + timedelta(
                hours=rng.randint(0, 40), milliseconds=250
            )
            key_id = None if rng.random() < 0.03 else key
            responses.add(scan_id, method, key_id, body, offset, kind, landed_at)

    def make_post(wall_id):
        optional_fields = {
            "from_id": rng.choice([wall_id, 7]),
            "views": {"count": rng.randint(0, 50)},
            "reposts": {"count": rng.randint(0, 2)},
            "copy_history": sample_up_to(
                [{"owner_id": -2, "id": 1}, {"owner_id": 9, "id": 4}], 2
            ),
        }
        fields = {
            name: value for name, value in optional_fields.items() if rng.random() < 0.7
        }
        posted_at = rng.choice(_POST_TIMES)
        return item(
            rng.randint(1, 5), posted_at, rng.randint(0, 4), owner_id=wall_id, **fields
        )

    def make_wall_page(wall_id):
        return {
            "count": 9,
            "items": [make_post(wall_id) for _ in range(rng.randint(0, 4))],
        }

    def make_member_batch(offset):
        users = (
            sample_up_to(_USERS[:12], 14)
            if offset == 0
            else sample_up_to(_USERS[:2], 1)
        )
        count = rng.choice([len(set(users))] * 5 + [7, 3500])
        return {
            "users": users,
            "count": count,
            "last_offset": offset + rng.choice([0, 1000]),
        }

    def make_reaction_pages():
        count_offset_pairs = [(2, 0)] * 4 + [
            (1000, 0),
            (1001, 0),
            (1001, 1000),
            (2500, 2000),
            (3, 500),
        ]
        pages = [
            page(n, sample_up_to([1, 2, 3, -3], 4), *rng.choice(count_offset_pairs))
            for n in sample_up_to(range(7), 6)
        ]
        return [*pages, {"non_finished_post": -1, "non_finished_offset": -1}]

    def make_profile(user_id):
        sections = {
            "groups": sample_up_to(_GROUPS, 6),
            "users": sample_up_to(_USERS, 3),
        }
        public_profile = make_subscription_entry(
            user_id, **{k: v for k, v in sections.items() if rng.random() < 0.8}
        )
        return rng.choice([public_profile] * 8 + [False, None])

    def make_group(group_id):
        size_field = (
            {"members_count": rng.choice([4, 8, 16])} if rng.random() < 0.8 else {}
        )
        return {
            "id": group_id,
            "name": rng.choice(_NAMES[1:]),
            "screen_name": "club",
            **size_field,
        }

    def make_photo_page(owner_id):
        ids = sample_up_to(range(20), 30)
        photos = [{"id": n, "owner_id": owner_id, "album_id": n % 2 - 1} for n in ids]
        return {"count": rng.choice([len(ids)] * 5 + [450]), "items": photos}

    for scan_id in (1, 2, 3, 4):
        for key in _GROUPS[:7]:
            for offset in [0, *([2000] if rng.random() < 0.2 else [])]:
                add_attempts(
                    scan_id,
                    "members",
                    key,
                    lambda o=offset: make_member_batch(o),
                    offset,
                )
        for wall_id in _WALLS:
            add_attempts(
                scan_id, "photos", wall_id, lambda w=wall_id: make_photo_page(w)
            )
            add_attempts(
                scan_id,
                "dump",
                abs(wall_id),
                lambda w=wall_id: {"response": make_wall_page(abs(w))},
            )
            for offset in (0, 100):
                add_attempts(
                    scan_id,
                    "wall",
                    wall_id,
                    lambda w=wall_id: make_wall_page(w),
                    offset,
                )
                for kind in (
                    "likes",
                    "copies",
                    *([None] if rng.random() < 0.1 else []),
                ):
                    add_attempts(
                        scan_id, "reactions", wall_id, make_reaction_pages, offset, kind
                    )
        for offset in (0, 25):
            add_attempts(
                scan_id,
                "subscriptions",
                None,
                lambda: [*map(make_profile, sample_up_to(_USERS[:20], 6))],
                offset,
            )
            add_attempts(
                scan_id,
                "groups",
                None,
                lambda: [*map(make_group, sample_up_to(range(1, 15), 5))],
                offset,
            )
    return responses


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Write the edge-case tables for the given seed and return their directory."""
    rng = Random(seed)
    choice = rng.choice

    def with_duplicates(rows):
        rows = [*rows, *rng.choices(rows, k=len(rows) // 8)]
        return rng.sample(rows, len(rows))

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def random_timestamp():
        return at("01-04") + timedelta(
            days=7 * rng.randint(0, 11), hours=choice([0, 0, 0, 26.5])
        )

    def split_signed_id(signed_id):
        return abs(signed_id), int(signed_id > 0)

    membership_events = [
        (
            choice([1, 1, *_GROUPS[:5]]),
            choice(_USERS),
            choice(["enter", "enter", "exit"]),
            random_timestamp(),
        )
        for _ in range(400)
    ]
    membership_events += [
        (4, user, "exit", at("03-10 02:30")) for user in range(100, 130)
    ]
    posts = [
        (
            *split_signed_id(wall_id),
            post_id,
            *(maybe_null(rng.randint(0, 3)) for _ in range(3)),
            choice([-1, 0, 20]),
            *choice(
                [
                    (0, 0),
                    (choice([*_WALLS, 9]), rng.randint(1, 8)),
                    (wall_id, choice([1, 2])),
                ]
            ),
            random_timestamp(),
            maybe_null(choice([wall_id, -wall_id])),
        )
        for wall_id in _WALLS
        for post_id in rng.sample(range(1, 16), 13)
    ]
    reactions = {
        (
            choice([0, 1]),
            *split_signed_id(choice([*_USERS[:25], -3])),
            abs(wall_id),
            choice(range(16)),
            int(wall_id > 0),
        )
        for wall_id in rng.choices([*_WALLS, -9], k=900)
    }
    subscriptions = [(choice(_USERS), 1, choice(_GROUPS)) for _ in range(330)]
    subscriptions += [(choice(_USERS), 0, choice(_USERS)) for _ in range(40)]
    dates = ["2024-03-30", "2024-10-26", "2024-02-29"] * 3 + [
        "2023-02-29",
        "2024-4-01",
        "",
        None,
    ]
    id_lines = [
        "1",
        " 2\t",
        "+3",
        "-3",
        "007",
        "2",
        "",
        "1 2",
        "٣",
        "1.0",
        str(2**63),
        str(2**63 - 1),
    ]
    return write_tables(
        data_dir,
        responses=with_duplicates(_generate_responses(rng)),
        monitored_groups=[
            (g, choice([1, 1, 0, None]), choice([1, 0, None])) for g in _GROUPS * 2
        ],
        group_info=[
            (g, choice(_NAMES), maybe_null("club"), maybe_null(choice([0, 8, 16])))
            for g in _GROUPS[:9]
        ],
        group_members=with_duplicates(
            [(choice([1, *_GROUPS]), choice(_USERS)) for _ in range(150)]
        ),
        group_growth=with_duplicates(membership_events),
        subscriptions=with_duplicates(subscriptions),
        posts=with_duplicates(posts),
        reactions=[
            (*reaction, maybe_null(random_timestamp()))
            for reaction in sorted(reactions)
        ],
        campaign_lists=[
            (
                maybe_null(choice(_USERS[:25])),
                choice(_LISTS),
                maybe_null(random_timestamp()),
            )
            for _ in range(90)
        ],
        user_scores=[
            (
                user,
                *(
                    maybe_null(choice(v))
                    for v in ([2, 3, 4], [0.25, 0.5], [0, 5, 9], [0.5, 1.0, 2.0])
                ),
            )
            for user in rng.sample(_USERS, 34)
        ],
        publish_requests=[
            (
                n,
                maybe_null(owner_id),
                choice([-1, 0, 5]),
                maybe_null(3),
                choice(dates),
                maybe_null([key, key, None, "x"]),
            )
            for n, owner_id in enumerate(rng.choices([*_WALLS, 8], k=25))
            for key in [f"{owner_id}_{choice(range(8))}"]
        ],
        user_id_lines=[(3 * n, choice(id_lines)) for n in range(40)],
    )
