"""Generate random input tables with frequent data quality issues. All text, valid or malformed, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.builders import HEADER, timestamp_at_hour, append_to_table, add_row_ids
from touchline.models.settings import TUNABLE_HYPERPARAMETERS
from touchline.schema import MATCH_COLUMNS

LEAGUES = ["L1", "l1", "a/b=c %"]
SEASONS = ["99-00", "00-01", "23-24", "24-25", "2024"]
TEAMS = [
    "Ash",
    "ash",
    "Ash ",
    "Bé",
    "Be\u0301",
    'Cove, "B"',
    "d'Elm\\",
    "\U0001d539ay",
    "\uff21y",
]
TIMES = [None, "00:00", "15:00", "15:00", "18:30", "9:00", "24:00"]
NAN, INFINITY = float("nan"), float("inf")


def _random_date(rng: Random) -> date:
    return date(2024, 3, 19) + timedelta(
        days=rng.choice([0, 1, 2, 12, 93, 94, 187, 188, 222, 276, 277])
    )


def random_match(
    rng: Random, league: str, season: str, teams: list[str] = TEAMS
) -> dict:
    def random_count() -> int | None:
        return rng.choice([None, *[0, 1, 1, 2, 3] * 3])

    row = {"league": league, "season": season, "match_date": _random_date(rng)}
    row |= {"kickoff_time": None if season == "23-24" else rng.choice(TIMES)}
    row |= {"home_team": rng.choice(teams[:-1]), "away_team": rng.choice(teams)}
    row |= {
        name: random_count()
        for name in ("fthg", "ftag", "hthg", "htag", "hy", "ay", "hr", "ar")
    }
    row |= {
        "ftr": rng.choice([None, None, "h", "D ", *"HDA" * 6]),
        "htr": rng.choice([None, *"HDA"]),
    }
    odds = [None, 0, 1, NAN, INFINITY, *[1.5, 3.2] * 8]
    return row | {name: rng.choice(odds) for name in ("avg_h", "avg_d", "avg_a")}


def _random_matches(rng: Random) -> list[dict]:
    rows = []
    for league in LEAGUES:
        for season in SEASONS[league == "l1" :]:
            teams = rng.sample(TEAMS, rng.randint(3, 7))
            rows += [
                random_match(rng, league, season, teams)
                for _ in range(rng.randint(1, 60))
            ]
    rows += [
        row | {"fthg": rng.choice([row["fthg"], 4])} for row in rng.sample(rows, 40)
    ]
    rng.shuffle(rows)
    return add_row_ids(rows)


def _random_downloads(rng: Random, matches: list[dict]) -> list[dict]:
    lines = []
    for download_id in range(30):
        league, season = rng.choice(LEAGUES), rng.choice([*SEASONS[2:], "25-26"])
        rows = [
            row for row in matches if (row["league"], row["season"]) == (league, season)
        ]
        if not rows or rng.random() < 0.6:
            rows = rows[rng.randint(0, 3) :] + [
                random_match(rng, league, season) for _ in range(3)
            ]
            rows += [rows[0] | {"ftr": "H"}, rows[1]]
        rng.shuffle(rows)
        metadata = {
            "download_id": download_id,
            "fetched_at": timestamp_at_hour(rng.randint(0, 3)),
        }
        lines += [
            row | metadata | {"line_no": 2 * row_number}
            for row_number, row in enumerate(rows, 1)
        ]
    return lines + rng.sample(lines, 50)


def _random_feed_entry(rng: Random, matches: list[dict]) -> object:
    row = rng.choice(matches)
    timestamp = (
        f"{row['match_date']}T{rng.choice(['00:30', '01:30', '22:30', '23:00'])}:00Z"
    )
    entry = {
        "utcDate": timestamp,
        "homeTeam": {"name": row["home_team"]},
        "awayTeam": {"name": row["away_team"]},
    }
    invalid_fields = [
        {
            "utcDate": rng.choice(
                [
                    None,
                    "2024-02-30T12:00:00Z",
                    "2024-03-01T24:00:00Z",
                    timestamp[:10],
                    timestamp + " ",
                ]
            )
        },
        {"homeTeam": rng.choice([None, {}, {"name": None}, "Ash", [1]])},
    ]
    return rng.choice(
        [None, 7, entry | invalid_fields[0], entry | invalid_fields[1], *[entry] * 12]
    )


def _random_feeds(rng: Random, matches: list[dict]) -> list[dict]:
    rows = []
    for feed_id in range(120):
        league, season = rng.choice(LEAGUES), rng.choice([*SEASONS[1:], "26-27"])
        candidates = [
            row for row in matches if (row["league"], row["season"]) == (league, season)
        ] or matches
        entries = [
            _random_feed_entry(rng, candidates) for _ in range(rng.randint(1, 12))
        ]
        payload = json.dumps(
            {"count": 1, "matches": entries}, ensure_ascii=rng.random() < 0.5
        )
        bad_payloads = [
            None,
            "",
            "<html>",
            "null",
            "{}",
            '{"matches": null}',
            '{"matches": []}',
            '{"matches": {"a": 1}}',
        ]
        bad_payloads += [
            f"[{payload}]",
            payload + "x",
            payload[:-1],
            payload[:-2],
            payload[: rng.randrange(len(payload))],
        ]
        row = {
            "feed_id": feed_id,
            "league": league,
            "season": season,
            "fetched_at": timestamp_at_hour(rng.randint(-1, 4)),
        }
        status = rng.choice([None, 206, 500, *[200] * 12])
        rows.append(
            row
            | {
                "http_status": status,
                "json_text": rng.choice([*bad_payloads, *[payload] * 14]),
            }
        )
    return rows + rng.sample(rows, 15)


def _random_csv_text(rng: Random) -> str:
    column_names = HEADER.split(",")
    header = [
        name
        for name in [*column_names, "Div", "Max>2.5"]
        if name != "Time" or rng.random() < 0.7
    ]
    rng.shuffle(header)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow([*header, "FTR"])
    for _ in range(rng.choice([0, 10, 30, 30])):
        row = random_match(rng, "", "")
        fields = dict(zip(column_names, (row[name] for name in MATCH_COLUMNS)))
        match_date = row["match_date"]
        dates = [
            f"{match_date:%d/%m/%Y}",
            f"{match_date.day}/{match_date.month}/{match_date:%y}",
        ]
        fields["Date"] = rng.choice(
            [
                "31/02/2024",
                "1/1/69",
                "31/12/68",
                "1/1/024",
                f"{match_date}",
                "",
                *dates * 6,
            ]
        )
        fields["HY"] = rng.choice(
            ["2.0", "2.5", "-1", " 1", "n/a", "007", "1234567890"]
        )
        fields["AwayTeam"] = rng.choice(["", *[fields["AwayTeam"]] * 9])
        line = [fields.get(name, "x") for name in header] + ["second FTR", "surplus"]
        writer.writerow(rng.choice([[], ["", "", ""], line[:9], *[line] * 12]))
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()


def _random_season_files(rng: Random) -> list[dict]:
    rows = []
    for _ in range(50):
        name_template = rng.choice(
            ["results{}.csv", "Results{}.csv.bak", *["Results{}.csv"] * 10]
        )
        text = _random_csv_text(rng)
        variants = [
            None,
            "",
            "<html>\n",
            text.replace("HTR", "htr"),
            text.rstrip("\r\n"),
            *[text] * 8,
        ]
        row = {
            "league": rng.choice(LEAGUES),
            "file_name": name_template.format(rng.choice(SEASONS)),
        }
        rows.append(
            row
            | {
                "landed_at": timestamp_at_hour(rng.randint(0, 2)),
                "csv_text": rng.choice(variants),
            }
        )
    return add_row_ids(rows, "file_id")


def _random_aliases(rng: Random) -> list[dict]:
    names = [*TEAMS[:5], "p", "q", "r", "s"]
    rows = [
        (rng.choice(LEAGUES), rng.choice(names), rng.choice([*names, "t", "u"]))
        for _ in range(25)
    ]
    rows += [("L1", f"chain {n}", f"chain {n + 1}") for n in range(21)]
    rows += [("l1", f"ring {n}", f"ring {n + 1 if n < 8 else 5}") for n in range(9)]
    return add_row_ids(
        (dict(zip(("league", "feed_name", "team"), row)) for row in rows), "alias_id"
    )


def _random_prior_ranks(rng: Random) -> list[dict]:
    seasons = ["98-99", "22-23", "23-24", "24-25"]
    choices = {
        "league": LEAGUES,
        "season": seasons,
        "team": TEAMS,
        "listed_rank": [None, 2, 25],
    }
    return [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(120)
    ]


def _random_forecasts(rng: Random, matches: list[dict]) -> list[dict]:
    def random_probability() -> float | None:
        return rng.choice(
            [None, NAN, -0.1, 45.0, *[rng.randint(0, 10) / 10, rng.random()] * 20]
        )

    rows = []
    for _ in range(2500):
        row = rng.choice([*matches, {"match_id": -1, "match_date": date(2024, 9, 1)}])
        offset_days = (
            row["match_date"] - timestamp_at_hour(0).date()
        ).days - rng.randint(-1, 8)
        forecast = {
            "match_id": row["match_id"],
            "issued_at": timestamp_at_hour(24 * offset_days + rng.choice([0, 23])),
        }
        forecast |= {
            "p_home": random_probability(),
            "p_draw": random_probability(),
            "p_away": random_probability(),
        }
        model_overrides = {
            "elm": {},
            "Elm": {},
            "two": {"p_draw": None},
            "flat": {"p_home": 0.4, "p_draw": 0.2, "p_away": 0.4},
        }
        model_name = rng.choice(list(model_overrides))
        rows.append(forecast | model_overrides[model_name] | {"model_name": model_name})
    rows = add_row_ids(rows, "forecast_id")
    return rows + rng.sample(rows, 200)


def _random_trials(rng: Random) -> list[dict]:
    rows = []
    for _ in range(300):
        study_id = rng.randint(0, 5)
        row = {
            "study_id": study_id,
            "ways": 3,
            "trial_no": rng.randint(0, 30),
            "started_at": timestamp_at_hour(0),
        }
        row |= {
            "trial_state": rng.choice(
                ["FAIL", "PRUNED", "complete", *["COMPLETE"] * 3 * study_id]
            )
        }
        row |= {
            "reported_loss": rng.choice(
                [None, NAN, -INFINITY, *[rng.randint(90, 110) / 100] * 12]
            )
        }
        rows.append(
            row
            | {name: rng.choice([None, 1, 2, 3]) for name in TUNABLE_HYPERPARAMETERS}
        )
    return add_row_ids(rows, "trial_id")


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    matches = _random_matches(rng)
    tables = {
        "stored_matches": matches,
        "result_downloads": _random_downloads(rng, matches),
        "fixture_feeds": _random_feeds(rng, matches),
        "season_files": _random_season_files(rng),
        "team_aliases": _random_aliases(rng),
        "prior_ranks": _random_prior_ranks(rng),
        "published_forecasts": _random_forecasts(rng, matches),
        "search_trials": _random_trials(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_all_tables(folder: Path, seed: int = 7) -> None:
    for name, rows in generate_tables(seed).items():
        append_to_table(folder, name, rows[::2])
        append_to_table(folder, name, rows[1::2])
