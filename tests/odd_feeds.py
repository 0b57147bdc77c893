"""Generate small feeds full of edge cases. All names, IDs and malformed text are synthetic.

The feeds satisfy only the guarantees of the real ones: non-nullable columns are populated, and rows with equal keys are
exact duplicates. The data is skewed: a third of the plays belong to one game, and one team appears in most games.
"""

import math
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

from seesaw.defaults import LABEL
from seesaw.sources.schemas import BOX_SCORE_STATS
from tests.support import EARLY, LATE, LATEST, write_feed_file

FETCH_TIMES = (EARLY, datetime(2024, 1, 1), LATE, datetime(2024, 3, 15), LATEST)
TEAMS = {-(2**63): "AAA", 2: "aaa", 3: "BBB", 2**63 - 1: "ÇÉÑ"}
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
SEASONS = ("2023-24",) * 9 + (
    "2022-23",
    "2022-23",
    "2023/24",
    "",
    "1999-00",
    "2023-2024",
    "2023-24\n",
    "é %2F*",
)
DAYS = (
    *(date(2024, 3, 17) - timedelta(days) for days in range(8)),
    date(2023, 9, 30),
    date(1999, 10, 1),
)
INVALID_SCORES = (
    "",
    " ",
    "nan",
    "N/A",
    "54 - 50",
    "12.",
    ".5",
    "1e2",
    "12\n",
    "\t3",
    "١٢",
    "1234567890",
    "0x1F",
    "7d",
)
EDGE_CASE_SCORES = (" 12 ", "+7", "-3", "11.5", "007", "-0", "999999999")
MARGINS = ("TIE", " TIE ", "-4", "+6", "0", "AAA 5", "AAA  9 ", "BBB 7")
MARGINS += ("tie", "TIE 3", "BBB -2", "A B 3", "AAA", "AAA 1.5", "")
REMARKS = ("", " padded ", "a, b", 'said "no"', '"', '""', "Žofia", "null", "#x")
REMARKS += ("two\nlines", "two\r\nlines", "cr\r", "back\\slash\\")
EDGE_CASE_MATCHUPS = (None, "", "  ", " x @ çéñ ")
EDGE_CASE_PATHS = ("a/1.csv.tmp", "a/1.CSV", "bare.csv", "/a, b/x.y.csv")
FOLDERS = ("2023-24", "incremental/2024-03-15")
PLAYERS = {9: "Åsa Ek", 8: "åsa ek", 7: "Bo"}
FILE_LINES = (
    "2,0,plain,AAA 2",
    '9,1,"with, comma",AAA 8',
    '9,"16","doubled ""quotes""",BBB 7',
    '"",,"",',
    " 3 ,x,  spaces  ,TIE",
    "4",
    "1,2,3,4,5",
    'stray"quote,1',
    '5,5,"cut off',
    '"a"b,1',
    '"""",",",""""""',
    "\r",
    " ",
    "",
)
FILE_HEADERS = (
    "SCORE,VISITORSCORE,DESCRIPTION,SCOREMARGIN",
    "VISITORSCORE,SCORE,SCORE,DESCRIPTION",
    "SCORE,PERIOD,DESCRIPTION,SCOREMARGIN",
    '"SCORE",visitorscore, DESCRIPTION,',
    "<html>Too many requests</html>",
)


def write_edge_case_feeds(data_dir: Path, seed: int = 7, games: int = 70) -> None:
    """Write randomized edge-case data for every feed to ``data_dir``."""
    chance = random.Random(seed)
    game_ids = [f"{number:010d}" for number in chance.sample(range(1000), games)]
    single_file_feeds = {
        "teams": [
            {"team_id": team_id, "abbr": abbr, "full_name": f"Club {team_id}"}
            for team_id, abbr in TEAMS.items()
        ],
        "players": [
            {"player_id": player_id, "full_name": name}
            for player_id, name in PLAYERS.items()
        ],
        "play_files": _random_play_files(chance),
    }
    for feed, rows in single_file_feeds.items():
        write_feed_file(data_dir, feed, rows)
    builders = {
        "games": _random_game_list,
        "plays": _random_plays,
        "team_games": _random_game_logs,
        "box_teams": _random_team_box_scores,
        "box_players": _random_player_box_scores,
        "game_features": _random_features,
        "prediction_log": _random_predictions,
        "injury_reports": _random_injury_reports,
        "odds_quotes": _random_odds_quotes,
    }
    for feed, build in builders.items():
        rows = [
            {"game_id": game_id, **row}
            for game_id in game_ids
            if chance.random() < 0.9
            for row in build(chance)
        ]
        if feed == "plays":
            rows += [
                {"game_id": "hot", **row}
                for row in _random_plays(chance, len(rows) // 2)
            ]
        if feed == "odds_quotes":
            rows += [
                {"game_id": game_id, **row}
                for game_id in game_ids[:6]
                for row in _random_odds_quotes(chance, ["polled"], 40)
            ]
        rows += chance.sample(rows, len(rows) // 10) + rows[:1] * 30
        chance.shuffle(rows)
        for part in range(3):
            write_feed_file(data_dir, feed, rows[part::3])
    write_feed_file(data_dir, "arenas", _random_arenas(chance))
    write_feed_file(data_dir, "landed_files", _random_landing_files(chance))


def _random_fetch_times(chance: random.Random) -> list[datetime]:
    return chance.sample(FETCH_TIMES, chance.choice((1, 1, 2, 3)))


def _usual_or_edge_case(chance: random.Random, usual, *edge_cases):
    return usual if chance.random() < 0.85 else chance.choice(edge_cases)


def _random_team_rows(chance: random.Random) -> list[dict]:
    other_ids = chance.sample([team_id for team_id in TEAMS if team_id != 3], 2)
    team_ids = _usual_or_edge_case(
        chance, [3, other_ids[0]], other_ids[:1], other_ids, [3, *other_ids]
    )
    return [
        {"team_id": team_id, "fetched_at": fetched_at}
        | {
            "matchup": _usual_or_edge_case(
                chance, "X @ AAA" if away else "X vs. bbb", *EDGE_CASE_MATCHUPS
            )
        }
        for fetched_at in _random_fetch_times(chance)
        for away, team_id in enumerate(team_ids)
        if chance.random() < 0.95
    ]


def _counts(chance: random.Random) -> dict:
    stats = {
        name: _usual_or_edge_case(chance, chance.randrange(120), None, 0, -4)
        for name in BOX_SCORE_STATS
    }
    return _usual_or_edge_case(chance, stats, dict.fromkeys(BOX_SCORE_STATS, 0), {})


def _random_game_list(chance: random.Random) -> list[dict]:
    game_date = chance.choice(DAYS)
    return [
        team_row
        | {
            "season": _usual_or_edge_case(
                chance, chance.choice(SEASONS), None, "2023", "2023-25"
            ),
            "season_type": _usual_or_edge_case(
                chance, "Regular Season", None, "Playoffs", "regular season"
            ),
            "game_date": _usual_or_edge_case(chance, game_date, None, *DAYS),
        }
        for team_row in _random_team_rows(chance)
    ]


def _random_game_logs(chance: random.Random) -> list[dict]:
    return [
        team_row
        | _counts(chance)
        | {
            "season": chance.choice(SEASONS),
            "game_date": chance.choice(DAYS),
            "wl": _usual_or_edge_case(
                chance, chance.choice("WWWL"), None, "w", "L ", ""
            ),
            "plus_minus": _usual_or_edge_case(
                chance, float(chance.randint(-16, 16)), *NON_FINITE_VALUES
            ),
            "minutes": _usual_or_edge_case(
                chance, 48.0, 0.0, -0.0, 240.0, *NON_FINITE_VALUES
            ),
        }
        for team_row in _random_team_rows(chance)
    ]


def _random_team_box_scores(chance: random.Random) -> list[dict]:
    return [team_row | _counts(chance) for team_row in _random_team_rows(chance)]


def _random_player_box_scores(chance: random.Random) -> list[dict]:
    return [
        {
            "player_id": player_id,
            "team_id": chance.choice(list(TEAMS)),
            "fetched_at": fetched_at,
        }
        | {"remark": chance.choice((None, *REMARKS))}
        | _counts(chance)
        for fetched_at in _random_fetch_times(chance)
        for player_id in chance.sample(range(9), 3)
    ]


def _random_plays(chance: random.Random, length: int | None = None) -> list[dict]:
    rows = []
    for fetched_at in _random_fetch_times(chance)[: 1 if length else None]:
        layout = (
            "scores and text"
            if length
            else chance.choice(("scores", "scores", "text", "scores and text", "none"))
        )
        for seq in chance.sample(range(-5, 10**6), length or chance.randint(1, 14)):
            row = {
                "seq": seq,
                "fetched_at": fetched_at,
                "home_abbr": _usual_or_edge_case(chance, "AAA", None, "aaa"),
            }
            row["player_name"] = chance.choice(
                (None, "Åsa Ek", "ÅSA EK", "Asa Ek", " Bo", "bo", "")
            )
            for score_col in ("home_score", "away_score"):
                if "scores" in layout and chance.random() < (0.05 if length else 0.6):
                    row[score_col] = _usual_or_edge_case(
                        chance,
                        str(chance.randrange(14)),
                        *INVALID_SCORES,
                        *EDGE_CASE_SCORES,
                    )
            if "text" in layout and chance.random() < (0.05 if length else 0.7):
                row["score_margin"] = chance.choice(MARGINS)
            rows.append(row)
    return rows


def _random_play_files(chance: random.Random) -> list[dict]:
    contents = [
        chance.choice(("\n", "\r\n")).join(
            [*[""] * (i % 2), header, *chance.sample(FILE_LINES, len(FILE_LINES))]
        )
        for i, header in enumerate(FILE_HEADERS * 3)
    ]
    contents += [
        "",
        "\n\r\n",
        FILE_HEADERS[0],
        f'{FILE_HEADERS[0]}\n1,9,"{"long, " * 5000}",',
    ]
    files = [
        {
            "path": f"{chance.choice(FOLDERS)}/play_by_play/{i:010d}.csv",
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    files += [{"path": path, "content": contents[0]} for path in EDGE_CASE_PATHS]
    return [file | {"home_abbr": chance.choice(("AAA", None))} for file in files]


def _random_features(chance: random.Random) -> list[dict]:
    swing_index = chance.gauss(0, 1)
    return [
        {
            "game_date": chance.choice(DAYS),
            LABEL: _usual_or_edge_case(
                chance, swing_index + chance.gauss(0, 1) > 0.3, None
            ),
            "spread_line": _usual_or_edge_case(
                chance, chance.randint(-9, 9) / 2, 400.0, *NON_FINITE_VALUES
            ),
            "total_line": 0.1,
            "rating_gap": chance.lognormvariate(3, 1),
            "swing_index": _usual_or_edge_case(chance, swing_index, *NON_FINITE_VALUES),
            "injury_impact": chance.choice((0.0, -0.0, 0.25, 1.5)),
            "travel_km": _usual_or_edge_case(
                chance, float(chance.randrange(900)), 99999.0
            ),
            "tickets_sold": _usual_or_edge_case(chance, chance.randrange(9000), None),
            "referee_foul_rate": chance.random(),
            "is_rivalry": _usual_or_edge_case(chance, 0, 1),
            "period_minutes": _usual_or_edge_case(chance, 12, 12, None),
        }
    ]


def _random_predictions(chance: random.Random) -> list[dict]:
    probability = _usual_or_edge_case(
        chance, chance.randrange(21) / 20, -0.0, -0.1, 1.5, *NON_FINITE_VALUES
    )
    split = _usual_or_edge_case(
        chance, chance.choice(("train", "validation", "test")), "Test"
    )
    prediction = chance.choice((True, False, None))
    models = {
        "twin_b": {"y_prob": probability, "y_pred": prediction},
        "twin_a": {"y_prob": probability, "y_pred": prediction, "scored_at": LATE},
        "silent": {"y_prob": chance.random()},
        "unsure": {"y_pred": False, "scored_at": chance.choice(FETCH_TIMES)},
    }
    return [
        {"model": model, "split": split, **outputs} for model, outputs in models.items()
    ]


def _random_injury_reports(chance: random.Random) -> list[dict]:
    timestamps = [
        datetime(2024, 3, day, hour) for day in range(7, 17) for hour in (0, 23)
    ]
    return [
        {
            "player_id": player_id,
            "team_id": _usual_or_edge_case(chance, 3, *TEAMS),
            "reported_at": reported_at,
        }
        | {
            "status": _usual_or_edge_case(
                chance,
                chance.choice(("Out", "OUT", " out ", "Available")),
                "Out?",
                "",
                None,
            )
        }
        for player_id in chance.sample(range(10), 4)
        for reported_at in chance.sample(timestamps, chance.randint(1, 3))
    ]


def _random_odds_quotes(
    chance: random.Random, bookmakers=("Alpha", "alpha", "Éclair"), most: int = 4
) -> list[dict]:
    def random_odds() -> int | None:
        return _usual_or_edge_case(
            chance,
            chance.choice((-150, -110, -100, 100, 135)),
            None,
            0,
            99,
            -99,
            -(2**31),
        )

    timestamps = [
        base_time + timedelta(hours=hours)
        for base_time in (EARLY, LATE)
        for hours in range(-12, 9)
    ]
    return [
        {
            "bookmaker": bookmaker,
            "quoted_at": quoted_at,
            "odds_yes": random_odds(),
            "odds_no": random_odds(),
        }
        for bookmaker in bookmakers
        for quoted_at in chance.sample(timestamps, chance.randint(most // 2, most))
    ]


def _random_arenas(chance: random.Random) -> list[dict]:
    locations = [
        {"team_id": team_id, "valid_from": valid_from}
        | {
            "latitude": _usual_or_edge_case(
                chance, chance.uniform(-80, 80), 90.0, 999.0, *NON_FINITE_VALUES
            )
        }
        | {
            "longitude": _usual_or_edge_case(
                chance, chance.uniform(-180, 180), -180.0, 180.5, *NON_FINITE_VALUES
            )
        }
        for team_id in list(TEAMS)[1:]
        for valid_from in (DAYS[-2], *chance.sample(DAYS[:-2], 2))
    ]
    return locations + locations[:2]


def _random_landing_files(chance: random.Random) -> list[dict]:
    def random_csv(**column_values) -> str:
        header = chance.sample(list(column_values), len(column_values))
        lines = [
            ",".join(chance.choice(column_values[name]) for name in header)
            for _ in range(chance.randint(0, 9))
        ]
        return chance.choice(("\n", "\r\n")).join(
            [",".join(header), *lines, *chance.sample(FILE_LINES[3:10], 1)]
        )

    game_ids = [f"{number:010d}" for number in range(21)]
    game_list_values = {
        "GAME_ID": [*game_ids, ""],
        "TEAM_ID": ["3", "x"],
        "SEASON_TYPE": ["Regular Season", "Playoffs", ""],
        "GAME_DATE": [
            "2024-03-14",
            '"2024-02-29"',
            "2023-02-29",
            "2024-3-4",
            " 2024-03-14",
            "2024-03-14T00",
            "",
        ],
        "MATCHUP": ["AAA vs. BBB", " aaa @  bbb ", "bbb @ aaa", "AAA@BBB", " ", ""],
    }
    pages = product(SEASONS[8:10], range(8, 13))
    files = {
        f"{season}/games_{season}_{page}.csv": random_csv(**game_list_values)
        for season, page in pages
    }
    points = ["12", "7.0", "007", "-3", "1.5", " 4", "1234567890", ""]
    for folder, game_id, suffix in product(
        FOLDERS,
        [*game_ids[2:], "unlisted"],
        ("team.csv", "players.csv", "team.csv.tmp"),
    ):
        if chance.random() < 0.7:
            files[f"{folder}/boxscores/{game_id}_{suffix}"] = random_csv(
                GAME_ID=[game_id, "1", ""], TEAM_ID=["3"], PTS=points
            )
    return [{"path": path, "content": text} for path, text in files.items()]
