"""Small synthetic input tables with a high rate of edge cases and data quality defects."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta

from tests.builders import (
    KICKOFF,
    make_match,
    make_payload,
    make_goal_rates,
    make_response_body,
    make_team,
    update,
)

BIG_ID = 2**62 + 1
TEAM_IDS = [-5, 0, 1, 2, 3, 4, 77, 77, 77, 1000, BIG_ID, BIG_ID + 1]

EDGE_CASE_SCORES = [
    None,
    "",
    "x",
    "2.0",
    "1e1",
    " 2",
    "+1",
    "03",
    "-1",
    "-99",
    "２",
    "9" * 20,
    "\t1\n",
    "\x012",
    "12",
    "40",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "finished",
    "FINISHED ",
    "IN_PLAY",
    "PAUSED",
    "AWARDED",
    "POSTPONED",
    "CANCELLED",
]
WINNER_VALUES = [
    '{"id":1,"name":"Team 1"}',
    '{"id":77}',
    '{"name":"Nobody"}',
    '{"id":2',
    "Team 3",
    '{"id":null}',
]


def _generate_match(rng: random.Random, match_id: int, defect_rate: float) -> dict:
    season = rng.choice([1, 1, 2, 3, BIG_ID])
    score = (
        (rng.choice([0, 0, 1, 1, 2, 3]), rng.choice([0, 0, 1, 2]))
        if rng.random() < 0.8
        else None
    )
    day = rng.randrange(120, 255) + rng.choice([0, 0, 0.2, 0.25])
    row = make_match(
        match_id,
        *rng.sample(TEAM_IDS, 2),
        score,
        season=season,
        competition=season % 2,
        day=day,
    )
    row["season"]["winner"] = rng.choice(WINNER_VALUES) if rng.random() < 0.02 else None
    while rng.random() < defect_rate:
        column, value = rng.choice(
            [
                (rng.choice(list(row)), None),
                (rng.choice(["hometeam", "awayteam", "season"]), {"id": None}),
                ("status", rng.choice(EDGE_CASE_STATUSES)),
                (
                    "score",
                    {"fulltime": {"home": rng.choice(EDGE_CASE_SCORES), "away": "1"}},
                ),
                (
                    "score",
                    {"fulltime": {"home": "0", "away": rng.choice(EDGE_CASE_SCORES)}},
                ),
                (
                    "competition",
                    {"id": 9, "type": rng.choice(["FRIENDLY", "league", None])},
                ),
                (
                    "season",
                    {
                        "id": rng.randrange(5, 9),
                        "startdate": date(2027, 1, 1),
                        "enddate": date(2026, 1, 1),
                    },
                ),
            ]
        )
        row[column] = value
    return row


def _matches(rng: random.Random) -> list[dict]:
    rows = [_generate_match(rng, match_id, 0.25) for match_id in [*range(500), BIG_ID]]
    duplicates = rng.choices(rows[:40], k=25)
    with_referees = [
        {**row, "referees": [{"id": 1, "name": "Referee"}]} for row in rows[30:50]
    ]
    versions = [
        {
            **_generate_match(rng, match_id, 0.25),
            "lastupdated": rng.choice([None, KICKOFF, KICKOFF + timedelta(hours=1)]),
        }
        for match_id in range(35, 75)
    ]
    return rows + duplicates + with_referees + versions


def _teams() -> list[dict]:
    return [
        *(make_team(team_id) for team_id in (-5, 0, 1, 2, 2, 77, BIG_ID)),
        make_team(1, name='Älter "FC"', lastupdated=None),
        make_team(3, name=None, venue="Two\nlines") | {"coach": None},
        make_team(4, name=" Динамо "),
        make_team(4, name="Zebra"),
        make_team(None),
        make_team(None, name=None),
    ]


def _generate_payloads(rng: random.Random, key: str, make_element) -> list[dict]:
    def make_valid_body() -> str:
        return make_response_body(
            key,
            [make_element() for _ in range(rng.randrange(1, 60))],
            indent=rng.choice([None, 1]),
        )

    # Response bodies that are deliberately malformed, empty or do not match the expected schema.
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "<html></html>",
        "{}",
        make_valid_body()[:-9],
        make_valid_body() + "}",
        make_valid_body() + make_valid_body(),
    ]
    invalid_bodies += [
        f"[{make_valid_body()}]",
        make_valid_body().replace('"', "'"),
        make_valid_body().replace(key, key.upper()),
    ]
    invalid_bodies += [
        f'{{"{key}": {value}}}' for value in ("null", "[]", '"[1]"', '{"id": 1}')
    ]
    bodies = [
        *(make_valid_body() for _ in range(24)),
        *invalid_bodies,
        f'{{"{key}": [{{"id": null}}, {{}}, null, 3]}}',
    ]
    rng.shuffle(bodies)
    return [
        make_payload(
            payload_id,
            body,
            competition=rng.randrange(4),
            day=rng.randrange(100, 260, 20),
            status=rng.choice([200] * 6 + [304, 429, 500]),
        )
        for payload_id, body in enumerate(bodies)
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    rows = []
    for update_id in range(900):
        state = _generate_match(
            rng, rng.choice([7, rng.randrange(260), rng.randrange(260)]), 0.2
        )
        if rng.random() < 0.25:
            state["status"] = rng.choice(["IN_PLAY", "PAUSED"])
            state["match_minute"] = rng.choice([None, -1, 0, 45, 90, 95])
        row = update(
            update_id,
            state,
            rng.randrange(0, 30_000, 30),
            rng.choice([-5, 0, 10, 10.5, 12_000]),
        )
        rows.append(row | {"lastupdated": None} if rng.random() < 0.03 else row)
    return rows + rng.choices(rows, k=60)


def _generate_goal_rates(rng: random.Random) -> list[dict]:
    rows = []
    for fixture_id in [*range(60), 7, 7, 7]:
        issued_at = KICKOFF + timedelta(minutes=rng.randrange(-20_000, 20_000, 30))
        home, away = rng.sample(TEAM_IDS, 2)
        home_rate = rng.choice([0, 0.8, 1.5, 14])
        rows += make_goal_rates(
            fixture_id,
            home,
            away,
            home_rate,
            1.1,
            season=1 + fixture_id % 2,
            issued_at=issued_at,
        )
    for fixture_id, rate in enumerate(
        [None, -1, math.nan, math.inf, -math.inf], start=60
    ):
        rows += make_goal_rates(fixture_id, 1, 2, rate, 1, season=3)
    rows += make_goal_rates(70, 1, 404, 1, 1, season=BIG_ID) + make_goal_rates(
        71, 404, 404, 1, 1, season=BIG_ID
    )
    rows += make_goal_rates(None, 1, 2, 1, 1, season=None) + make_goal_rates(
        72, 1, 2, 1, 1, season=99, issued_at=None
    )
    return [*rows, *rows[:5], rows[6] | {"is_home": None}]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)

    def make_match_element() -> dict:
        element = _generate_match(rng, rng.randrange(300), 0.2)
        # API responses hold the winner as an object; only tables store it as a JSON string.
        if element["season"] and element["season"].get("winner") in WINNER_VALUES[:3]:
            element["season"]["winner"] = json.loads(element["season"]["winner"])
        return element

    def make_team_element() -> dict:
        team_id = rng.choice([*TEAM_IDS, None])
        coach = rng.choice(["Ana", "Ana", "Ana ", "Bo", None])
        return make_team(team_id, coach, founded=rng.choice([0, 0, 0, None]))

    return {
        "raw_matches": _matches(rng),
        "raw_teams": _teams(),
        "match_payloads": _generate_payloads(rng, "matches", make_match_element),
        "team_payloads": _generate_payloads(rng, "teams", make_team_element),
        "match_updates": _generate_updates(rng),
        "goal_rates": _generate_goal_rates(rng),
    }
