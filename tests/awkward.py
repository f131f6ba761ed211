"""Synthetic tables for a small community, with a high density of edge cases.

All names, chat messages and malformed payloads here are made up for the tests. Values are sampled from short lists,
so that ties, nulls, duplicates and boundary timestamps occur frequently.
"""

import json
import random
from datetime import datetime, timedelta

NOW = datetime(2024, 1, 31)
MICROSECOND = timedelta(microseconds=1)
BOT, OWNER, OPERATOR = 900001, 100001, 100003

GROUP_IDS = [-5_000_000_000 - i for i in range(44)]
USER_IDS = [6_000_000_000 + i for i in range(60)]
BUSY_GROUP, RELAY = GROUP_IDS[0], USER_IDS[0]

BOUNDARY_TIMESTAMPS = [
    NOW - timedelta(days=days) for days in (0, 2, 3, 7, 9, 14, 30, 31)
] + [NOW - timedelta(hours=5)]
NAMES = [
    None,
    "",
    "Ann",
    " Bo ",
    "{1} & <i>'100%'\"",
    "*_[x](y)`",
    "é" * 30,
    "🌱" * 31,
    "Юля " * 12,
    "%s $1 \\",
]
LANGS = ["it", "it", "it", "it", "en", "ru", None, None, "pt", "", "IT", "a/b=c"]
LANGUAGE_TAGS = [
    None,
    None,
    "",
    "it",
    "it",
    "it-IT",
    "IT",
    "pt-br",
    "pt_BR",
    "en",
    "de",
    "-it",
    "root",
]
HANDLES = [f"Club_{i}" for i in range(44)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    return {
        "messages": _generate_messages(rng),
        "chat_groups": _generate_groups(rng),
        "groups_ref": [
            (
                group_id,
                rng.choice(NAMES),
                rng.choice([handle] * 5 + [None, "TWIN", "twin"]),
                rng.choice([None, NOW]),
            )
            for group_id, handle in zip(GROUP_IDS[:40], HANDLES, strict=False)
        ],
        "bot_users": _generate_users(rng),
        "users_ref": [
            (
                user_id,
                *rng.choices(NAMES, k=2),
                rng.choice([None, "", f"u{user_id}"]),
                rng.choice(LANGUAGE_TAGS),
                rng.past(),
            )
            for user_id in USER_IDS[:54]
        ],
        "votes": _generate_votes(rng),
        "member_counts": rng.with_copies(_generate_member_samples(rng)),
        "message_updates": rng.with_copies(_generate_updates(rng)),
        "button_presses": rng.with_copies(_generate_button_presses(rng)),
        "service_replies": rng.with_copies(_generate_service_replies(rng)),
        "poll_responses": _generate_poll_responses(rng),
        "text_templates": _generate_text_templates(rng),
        "reply_templates": _generate_reply_templates(rng),
        "command_updates": [
            row | {"update_id": 5000 + row["update_id"]}
            for row in _generate_updates(rng)
            if "command" in row
        ],
    }


class _RandomDataGenerator(random.Random):
    def group(self) -> int:
        return BUSY_GROUP if self.random() < 0.33 else self.choice(GROUP_IDS)

    def user(self) -> int:
        return RELAY if self.random() < 0.2 else self.choice(USER_IDS)

    def past(self) -> datetime:
        if self.random() < 0.4:
            return self.choice(BOUNDARY_TIMESTAMPS) + self.choice(
                [-MICROSECOND, timedelta(), MICROSECOND, timedelta(minutes=-30)]
            )
        return NOW - timedelta(minutes=10 * self.randrange(33 * 144))

    def soon(self) -> datetime:
        seconds = self.choice(
            [
                0,
                0,
                9.999999,
                10,
                60,
                60.5,
                61,
                122,
                179.5,
                180,
                300,
                360,
                540,
                600,
                601,
                -300,
            ]
        )
        return NOW + timedelta(days=self.choice([0, 0, 0, 1, 5, 7, 8]), seconds=seconds)

    def flag(self) -> bool | None:
        return self.choice([True] * 8 + [False, None])

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def _generate_messages(rng: _RandomDataGenerator) -> list[tuple]:
    group_user_pairs = [(rng.group(), rng.user()) for _ in range(900)]
    cross_group_pairs = [
        (GROUP_IDS[i + offset], USER_IDS[i]) for i in (1, 2, 3, 7) for offset in (0, 1)
    ]
    group_user_pairs += cross_group_pairs * 20
    rows = [(msg_id, *pair, rng.past()) for msg_id, pair in enumerate(group_user_pairs)]
    return [
        row
        for row in rows
        if row[1] not in GROUP_IDS[30:36] or row[3] <= NOW - timedelta(days=3)
    ]


def _generate_groups(rng: _RandomDataGenerator) -> list[dict]:
    ban_expiries = [None] * 14 + [
        NOW - MICROSECOND,
        NOW,
        NOW + timedelta(days=1),
        datetime(2031, 12, 9, 7, 5, 3, 999999),
    ]
    return [
        {
            "group_id": group_id,
            "lang": rng.choice(LANGS),
            "nsfw": rng.choice([None, True, False]),
            "weekly_digest": rng.flag(),
            "joined_the_bot": rng.choice(
                [None, rng.past(), rng.past(), datetime(1969, 12, 31, 23, 59, 58, 5)]
            ),
            "banned_on": rng.choice([None, rng.past()]),
            "banned_until": rng.choice(ban_expiries),
            "ban_reason": rng.choice(NAMES),
            "bot_inside": rng.flag(),
            "last_date": rng.choice([None, rng.past()]),
            "category": rng.choice([None, "", "a", "a", "g", "m", "z", "ab"]),
        }
        for group_id in GROUP_IDS[:38] + GROUP_IDS[40:42]
    ]


def _generate_users(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "lang": rng.choice(LANGS),
            "region": rng.choice(LANGS),
            "tg_lang": rng.choice(LANGUAGE_TAGS),
            "bot_blocked": user_id != RELAY and rng.choice([False] * 6 + [True, None]),
            "weekly_own_digest": user_id == RELAY or rng.flag(),
            "weekly_groups_digest": rng.choice([None, [], ["x"]]),
            "message_date": rng.choice([None, rng.past()]),
            "registered_at": rng.choice(
                [None, NOW + 499_999 * MICROSECOND, NOW + 500_000 * MICROSECOND]
            ),
        }
        for user_id in USER_IDS[:40]
    ]


def _generate_votes(rng: _RandomDataGenerator) -> list[tuple]:
    ratings = [1, 2, 3, 4, 4, 5, 5, 5, 0, 9, -40]
    votes = {
        (rng.user(), rng.group()): (rng.choice(ratings), rng.past())
        for _ in range(1100)
    }
    for group_id in GROUP_IDS[10:14]:
        for i, user_id in enumerate(USER_IDS[20:26]):
            votes[user_id, group_id] = (5, NOW - timedelta(days=80, minutes=30 * i))
        for user_id in USER_IDS[30:34]:
            votes[user_id + 1000, group_id] = (
                1,
                NOW - timedelta(days=200, seconds=rng.randrange(3600)),
            )
    return [(*key, *vote) for key, vote in votes.items()]


def _generate_member_samples(rng: _RandomDataGenerator) -> list[tuple]:
    group_ids = GROUP_IDS[:35] + GROUP_IDS[-1:]
    member_counts = [0, 7, 20, 40, 60, 1234567, -3]
    rows = [
        (rng.choice(group_ids), rng.choice(member_counts), rng.past())
        for _ in range(200)
    ]
    return rows + [
        (group_id, count + 1, sampled_at) for group_id, count, sampled_at in rows[::6]
    ]


def _generate_command(rng: _RandomDataGenerator) -> dict:
    group_id = str(rng.group())
    handle = rng.choice([*HANDLES[:12], "Twin", "nobody"])
    handle_args = [[handle], [f"@{handle.upper()}@"], [f"{handle}@"]]
    handle_args += [[handle, "p=2"], ["p=9", handle], ["p=1"], [handle, "p=0"]]
    id_args = [
        [group_id],
        [group_id],
        [f"-0{group_id[1:]}"],
        [f"{group_id}\n"],
        [str(rng.user())],
        ["-0"],
        ["9" * 19],
        [group_id, group_id],
    ]
    option_tokens = [
        "p=1",
        "p=2",
        "p=007",
        "p=0",
        "c=1",
        "c=8",
        "c=13",
        "c=14",
        "x",
        None,
    ]
    option_args = [rng.choices(option_tokens, k=count) for count in (1, 1, 2)]
    reasons = [[], ["for", None, "a", "for", "b"]]
    ban_args = [
        [group_id, "for", days, *reason]
        for days in ("3", "99999", "1e1")
        for reason in reasons
    ]
    vote_link_args = [
        [f"vote{group_id}"],
        [f"VOTE{group_id}", "x"],
        [f"vote{BUSY_GROUP}"],
        ["vote"],
    ]
    args_by_command = {
        "start": [*vote_link_args, [f"groupleaderboarddirectlink{group_id}"]],
        "vote": handle_args,
        "grouprank": handle_args,
        "groupleaderboard": [*handle_args, ["2"], ["0"]],
        "infoid": id_args,
        "unbangroup": id_args,
        "bangroup": ban_args,
        "aboutyou": [["x"]],
        "leadervote": option_args,
        "leadermessage": option_args,
        "leadermember": option_args,
    }
    command = rng.choice(["start", "start", *args_by_command])
    is_operator_command = command in ("infoid", "bangroup", "unbangroup")
    sender_ids = (
        [OWNER, OPERATOR, OPERATOR, None, RELAY]
        if is_operator_command
        else [rng.user()]
    )
    args = rng.choice([*args_by_command[command] * 3, None, [], [None]])
    return {"command": command, "args": args, "user_id": rng.choice(sender_ids)}


def _generate_updates(rng: _RandomDataGenerator) -> list[dict]:
    def make_private_update() -> dict:
        name_fields = dict(
            zip(
                ["first_name", "last_name", "username"],
                rng.choices(NAMES, k=3),
                strict=True,
            )
        )
        return {
            "chat_type": rng.choice(["private"] * 30 + ["channel", "Group"]),
            "msg_id": rng.randrange(800, 1200),
            "user_id": rng.choice([rng.user()] * 20 + [None]),
            "sender": rng.choice(
                [name_fields | {"language_code": rng.choice(LANGUAGE_TAGS)}] * 6
                + [None]
            ),
            "message_date": rng.soon(),
        }

    def make_group_update() -> dict:
        return make_private_update() | {
            "chat_type": "group",
            "group_id": rng.choice([rng.group()] * 12 + [GROUP_IDS[-1]] * 3 + [None]),
            "group_title": rng.choice(["Tea", "Tea", "Tea", "tea", None]),
            "group_username": rng.choice(["tea"] * 12 + [None, ""]),
            "sender_status": rng.choice(
                ["creator", "creator", "administrator", "member", None]
            ),
            "new_member_ids": rng.choice([None] * 4 + [[], [None], [None, BOT], [BOT]]),
        }

    def make_burst(first_id: int, count: int, interval_seconds: float) -> list[dict]:
        common_fields = {
            "group_id": BUSY_GROUP,
            "user_id": RELAY,
            "group_username": "tea",
            "new_member_ids": None,
        }
        start = NOW + timedelta(days=first_id // 1000)
        timestamps = [
            start + timedelta(seconds=interval_seconds * i) for i in range(count)
        ]
        late_duplicate = (
            make_group_update()
            | common_fields
            | {"msg_id": first_id, "message_date": start + timedelta(hours=30)}
        )
        messages = [
            make_group_update()
            | common_fields
            | {"msg_id": first_id + i, "message_date": ts}
            for i, ts in enumerate(timestamps)
        ]
        return [*messages, late_duplicate]

    prompts = ["\N{ZERO WIDTH NO-BREAK SPACE}Tell us"] * 6 + ["Tell us", None]
    rows = [make_group_update() for _ in range(400)] + [
        make_private_update() for _ in range(30)
    ]
    rows += [make_private_update() | _generate_command(rng) for _ in range(400)] + [
        make_group_update() | _generate_command(rng) for _ in range(150)
    ]
    rows += [
        make_private_update()
        | {
            "user_id": rng.choice([RELAY] * 4 + USER_IDS[1:3]),
            "reply_user_id": BOT,
            "reply_text": rng.choice(prompts),
        }
        for _ in range(60)
    ]
    owner_replies = [
        (BOT, RELAY, None),
        (OWNER, USER_IDS[1], "x"),
        (BOT, RELAY, prompts[0]),
        (RELAY, RELAY, ""),
    ]
    rows += [
        make_private_update()
        | {
            "user_id": OWNER,
            "reply_user_id": reply_user_id,
            "forward_user_id": forward_user_id,
            "reply_text": text,
        }
        for reply_user_id, forward_user_id, text in owner_replies
    ]
    rows += (
        make_burst(2000, 4, 1)
        + make_burst(3000, 5, 0)
        + make_burst(4000, 20, 5)
        + make_burst(5000, 19, 5)
        + make_burst(6000, 70, 1)
    )
    rng.shuffle(rows)
    return [row | {"update_id": update_id} for update_id, row in enumerate(rows)]


def _generate_button_presses(rng: _RandomDataGenerator) -> list[tuple]:
    def make_payload() -> str | None:
        page = rng.choice(["1", "1", "2", "02", "999999999", "0", "x"])
        value = rng.choice(["it", "", "true", "True"])
        leaderboard = f"{rng.choice(['vl', 'ml', 'mml', 'igl'])}:{rng.choice(['it', 'it', 'en', '', 'xx', 'a/b=c'])}"
        setting = rng.choice(
            [
                *("group_lang_", "group_category:", "adult_", "weekly_group_digest:"),
                *("private_lang_", "private_region:", "weekly_own_digest:"),
            ]
        )
        payload = rng.choice(
            [
                f"rate:{rng.choice(['1', '3', '5', '5', '6', 'cancel'])}:{rng.group()}",
                f"rate:{rng.choice('12345')}:{rng.group()}",
                f"lbpage:{page}:{leaderboard}:{rng.choice(['', '', 'a', 'g', 'a:b'])}",
                f"lbpage:{page}:igl:{rng.group()}",
                f"leaderboard_by:{leaderboard}{rng.choice(['', ':', ':a'])}",
                f"set_{setting}{value}",
            ]
        )
        return rng.choice(
            [payload] * 16 + [f"{payload}\n", payload.upper(), payload[:9], None]
        )

    statuses = ["creator", "creator", "member", None]
    return [
        (
            update_id,
            rng.user(),
            rng.choice([None, rng.group()]),
            rng.choice(statuses),
            rng.soon(),
            make_payload(),
        )
        for update_id in range(900)
    ]


def _generate_service_replies(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "reply_id": reply_id,
            "action": rng.choice(
                [
                    "member_count",
                    "member_count",
                    "presence",
                    "group_digest",
                    "user_digest",
                ]
            ),
            "group_id": rng.choice([*GROUP_IDS, None]),
            "user_id": rng.choice([*USER_IDS, None]),
            "called_at": rng.soon(),
            "outcome": rng.choice(
                ["ok"] * 5 + ["unauthorized", "chat_not_found", "timed_out", "OK"]
            ),
            "amount": rng.choice([None, 0, 12, 12]),
            "title": rng.choice(NAMES),
            "username": rng.choice([None, "renamed"]),
        }
        for reply_id in range(220)
    ]


def _generate_poll_responses(rng: _RandomDataGenerator) -> list[tuple]:
    def fuzz_int(value: int) -> object:
        return rng.choice([value] * 16 + [None, str(value), 1.5, [value], True])

    def make_update() -> object:
        message = {
            "message_id": fuzz_int(5),
            "date": fuzz_int(1_707_868_809),
            "chat": rng.choice(
                [{"id": fuzz_int(BUSY_GROUP), "type": "group"}, {"id": RELAY}, "chat"]
            ),
            "from": {"id": fuzz_int(RELAY)},
            "text": rng.choice(NAMES),
        }
        fields = {
            "message": message,
            "callback_query": {"from": {"id": fuzz_int(USER_IDS[1])}, "data": "x"},
            "other": [{}],
        }
        update = {"update_id": fuzz_int(rng.randrange(60))} | dict(
            rng.sample(list(fields.items()), rng.choice([1, 2]))
        )
        return rng.choice([update] * 12 + [None, 7, [update], json.dumps(update)])

    def make_body() -> str | None:
        ok = rng.choice([True] * 12 + [False, "true"])
        response = {
            "ok": ok,
            "result": [make_update() for _ in range(rng.randrange(6))],
        }
        body = json.dumps(response, ensure_ascii=rng.choice([True, False]))
        malformed_bodies = [
            None,
            "",
            "<html>",
            body[:-1],
            f"{body} x",
            f"[{body}]",
            body.replace('"', "'"),
        ]
        return rng.choice([body] * 16 + malformed_bodies + ['{"ok":true,"result":{}}'])

    return [(poll_id, NOW, make_body()) for poll_id in range(90)]


def _generate_text_templates(rng: _RandomDataGenerator) -> list[tuple]:
    placeholder_counts = {
        "greeting": 1,
        "user_total": 3,
        "user_line": 3,
        "user_footer": 0,
        "group_header": 0,
        "group_poster": 4,
    }
    placeholder_counts |= {
        "ban_notice": 2,
        "datetime": 4,
        "no_reason": 0,
        "month_1": 0,
        "month_12": 0,
    }
    placeholder_counts |= {"age_hours": 1, "age_seconds": 1}
    placeholder_counts |= {
        f"group_{section}": 6 for section in ("messages", "members", "votes", "active")
    }
    return _generate_templates(rng, placeholder_counts)


def _generate_reply_templates(rng: _RandomDataGenerator) -> list[tuple]:
    placeholder_counts = {
        "poster_header": 1,
        "vote_group": 3,
        "vote_earlier": 2,
        "date": 3,
        "feedback_tag": 1,
        "answer_receipt": 1,
    }
    static_keys = [
        "not_public",
        "choose_language",
        "welcome_back",
        "vote_unknown",
        "vote_ask",
    ]
    return _generate_templates(
        rng,
        placeholder_counts
        | dict.fromkeys([*static_keys, "feedback_thanks", "feedback_refused"], 0),
    )


def _generate_templates(
    rng: _RandomDataGenerator, placeholder_counts: dict[str, int]
) -> list[tuple]:
    def make_template(key: str, lang: str) -> str:
        placeholders = "|".join(
            f"{{{index}}}"
            for index in rng.sample(
                range(placeholder_counts[key]), placeholder_counts[key]
            )
        )
        return (
            f"{lang} {key} 5% {{x}} {placeholders}{'🌱' * 150 * (key == 'user_line')}\n"
        )

    return [
        (key, lang, make_template(key, lang))
        for key in placeholder_counts
        for lang in ("en", "it")
        if lang == "en" or rng.random() < 0.7
    ]
