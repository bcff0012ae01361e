"""Edge-case, skewed and empty variants of the input datasets. All added rows are synthetic."""

import csv
import io
import random
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import DEFAULT_CARRIER_ROW, Rows, add_sequential_ids, make_play_rows
from yardcast.operators.groups import MAX_GROUP_ROWS
from yardcast.schema import PLAYER_SCHEMA, TABLE_SCHEMAS

_FIRST_FREE_ID = 10**12
_BASE_TIMESTAMP = datetime(2020, 1, 1, 12, tzinfo=timezone.utc)
_INVALID_NUMBERS = [None, nan, inf, -inf]

# Deliberately corrupted values that can be injected into any row, keyed by column.
_EDGE_CASE_VALUES = {
    "rusher_id": [None, 1, 2],
    "season": [None, 2017, 2019],
    "team": [None, "HOME", " away"],
    "x": [*_INVALID_NUMBERS, -3.0, 400.0, 1e18],
    "y": [*_INVALID_NUMBERS, -0.5, 60.0],
    "speed": [*_INVALID_NUMBERS, 0.0, -2.0, 0.05, 0.25, 65519.0, 65520.0, 1e7],
    "accel": [*_INVALID_NUMBERS, 0.0, -300.0, 0.075],
    "dis": [*_INVALID_NUMBERS, 0.0, -0.4, 1e-6],
    "orientation": [*_INVALID_NUMBERS, 360.0, 270.0, -725.5],
    "dir": [*_INVALID_NUMBERS, 0.0, 360.0, -185.5, 900.0],
    "play_direction": [None, "left", "Left", "left "],
    "home_team_abbr": [None, "ari", "HOU"],
    "possession_team": [None, "ARI", "NE"],
    "field_position": [None, "NE"],
    "yard_line": [None, 50, 0, -7],
    "quarter_no": [None, 0, 5, 6],
    "down": [None, 4, 5],
    "distance": [None, 0, 99],
    "game_clock": [None, "", "7:05:00", "03.20", "12\n41", "١٢:٣٠", "+1:30", "12:3"],
    "home_score_before_play": [None, 0],
    "time_handoff": [
        None,
        "",
        "2018-02-29T00",
        "2020-02-29",
        " 2018-09-07",
        "2018-9-7T10:00",
    ],
    "player_birth_date": [
        None,
        "",
        "02/30/1991",
        "7/4/1992",
        "02/29/1992",
        "09/07/1993\n",
    ],
    "player_height": [
        None,
        "",
        "6'1",
        "6-",
        "74",
        "612",
        "5-11\n",
        "6–2",
        "6\n2",
        "6-123",
    ],
    "player_weight": [None, -5],
    "jersey_number": [None, 0, 15, 45, 85, 95, 100],
    "player_position": [None, "rb", "RB ", "FB", "TE", "DT"],
    "turf": [None, "", "GRASS", "grass\n", "Natural  Grass", "Naturall Grass"],
    "game_weather": [None, "", "No RAIN", "drained", "fog " * 3000 + "snow"],
    "stadium_type": [
        None,
        "",
        "--",
        " OUT-DOORS  bowl\xa0",
        "In door",
        "ARÈNE Closed",
        "Outsides",
    ],
    "wind_speed": [
        *(
            None,
            "",
            ".",
            "5.",
            ".5",
            "1e2",
            "-5",
            "7.5-10",
            "2-6-x",
            "4\xa0- 9 MPH",
            "1mph2",
        ),
        *("3 gusts up to\t9", "gusts up to 30", "3 gusts up to9", "nan", "８"),
    ],
    "temperature": [*_INVALID_NUMBERS, -12.5, 1e9],
    "humidity": _INVALID_NUMBERS,
    "yards": [None, -100],
}


def write_dataset_variant(
    source_dir: str,
    target_dir: Path,
    transforms: Mapping[str, Callable[[pa.Table], pa.Table]],
) -> str:
    """Copy an input dataset, applying the given per-table transforms."""
    target_dir.mkdir(parents=True, exist_ok=True)
    for name in (*TABLE_SCHEMAS, "saved_models"):
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        transformed = transforms[name](table) if name in transforms else table
        pq.write_table(transformed, target_dir / f"{name}.parquet")
    return str(target_dir)


def make_row_appender(rows: Rows) -> Callable[[pa.Table], pa.Table]:
    """Return a transform that appends ``rows`` to a table."""
    return lambda table: pa.concat_tables(
        [table, pa.Table.from_pylist(rows, table.schema)]
    )


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    """Write a copy of the dataset in which every table except ``saved_models`` is empty."""
    return write_dataset_variant(
        source_dir,
        target_dir,
        dict.fromkeys(TABLE_SCHEMAS, lambda table: table.slice(0, 0)),
    )


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> str:
    """Write a copy of the dataset with malformed, duplicate and boundary-value rows appended."""
    rng = random.Random(7)
    plays = [_make_edge_case_play(rng, 1 + i // 12, i % 12) for i in range(120)]
    plays.append(_make_negative_speed_play())
    rows = add_sequential_ids(
        (row for play in plays for row in play), "row_order", _FIRST_FREE_ID
    )
    rng.shuffle(rows)
    game_lists = [
        (1, "holdout"),
        (1, "holdout"),
        (None, "holdout"),
        (2, "Holdout"),
        (999, "review"),
    ]
    game_lists += [
        (1, "review"),
        (3, "review"),
        (3, "review"),
        (2, "o'clock"),
        (2, "o'clock"),
    ]
    transforms = {
        "tracking": make_row_appender(rows),
        "tracking_csv": make_row_appender(_make_edge_case_lines(rows[:300])),
        "play_feed": make_row_appender(_make_edge_case_deliveries(rng, plays[:60])),
        "player_feed": make_row_appender(_make_edge_case_messages(rng, rows[:900])),
        "stored_forecasts": make_row_appender(_make_edge_case_forecasts(rng, plays)),
        "game_lists": make_row_appender(
            [{"game_id": game_id, "list_name": name} for game_id, name in game_lists]
        ),
    }
    return write_dataset_variant(source_dir, target_dir, transforms)


def write_skewed_dataset(source_dir: str, target_dir: Path) -> str:
    """Write a copy of the dataset with skewed plays and duplicate groups too large for one task."""
    rng = random.Random(11)
    group_size = MAX_GROUP_ROWS + 100
    oversized_play = make_play_rows(
        [{}] + [_make_random_player(rng) for _ in range(group_size)],
        game_id=3,
        play_id=500,
    )
    duplicates = make_play_rows([{"player_id": 0}] * group_size, game_id=1, play_id=501)
    rows = add_sequential_ids(
        oversized_play + duplicates, "row_order", 2 * _FIRST_FREE_ID
    )
    revisions = [
        {
            "game_id": 3,
            "play_id": 500,
            "forecaster": f"model {i % 3}",
            "pmf": _make_random_pmf(rng),
        }
        for i in range(group_size)
    ]

    def duplicate_first_row(table: pa.Table) -> pa.Table:
        return pa.concat_tables([table, table.take([0] * 1000)])

    transforms = {
        "tracking": make_row_appender(rows),
        "play_feed": duplicate_first_row,
        "player_feed": make_row_appender(
            [
                {**row, "sent_at": _BASE_TIMESTAMP, "arrived_at": _BASE_TIMESTAMP}
                for row in rows
            ]
        ),
        "stored_forecasts": make_row_appender(
            add_sequential_ids(revisions, "forecast_id", 2 * _FIRST_FREE_ID)
        ),
        "game_lists": duplicate_first_row,
    }
    return write_dataset_variant(source_dir, target_dir, transforms)


def to_csv_line(row: Mapping[str, Any], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a tracking row as one line of a CSV export."""
    fields = [row[name] for name in DEFAULT_CARRIER_ROW] + [
        'Pat "Zip" Example',
        "Park \\",
        "Town, Shire",
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", " ")


def write_submission_template(target_dir: Path) -> tuple[str, list[str]]:
    """Write a submission template and return its path and yardage column names."""
    yard_columns = [f"Yards{gain}" for gain in range(-99, 100)]
    (target_dir / "template.txt").write_text(",".join(["PlayId", *yard_columns]))
    return str(target_dir / "template.txt"), yard_columns


def write_league_files(source_dir: str, target_dir: Path) -> str:
    """Reconstruct the original CSV files from the raw lines in ``league_csv``."""
    target_dir.mkdir()
    lines = (
        pq.read_table(Path(source_dir, "league_csv.parquet"))
        .sort_by("line_id")
        .to_pandas()
    )
    for file_name, file_lines in lines.fillna("").groupby("file_name"):
        (target_dir / file_name).write_text(
            "\n".join(file_lines.raw_line) + "\n", encoding="utf-8"
        )
    return str(target_dir)


def _make_random_player(rng: random.Random) -> dict[str, Any]:
    """Generate a player on a quarter-yard grid, to often hit cell, radius and lane boundaries."""
    max_offset = rng.choice([10, 66])
    return {
        "team": rng.choice(["home", "away"]),
        "x": 40 + rng.randint(-max_offset, max_offset) / 4,
        "y": 20 + rng.randint(-max_offset, max_offset) / 4,
        "speed": rng.randint(0, 180) / 20,
        "dir": rng.uniform(0, 360),
    }


def _make_edge_case_play(rng: random.Random, game_id: int, play_id: int) -> Rows:
    def sample_edge_cases(probability: float) -> dict[str, Any]:
        return {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < probability
        }

    other_players = [
        _make_random_player(rng) | sample_edge_cases(0.03)
        for _ in range(rng.choice([0, 1, 8, 21, 21]))
    ]
    label = rng.choice([-99, 99, 100, *range(-3, 12)])
    play_fields = {
        "game_id": game_id,
        "play_id": play_id,
        "yards": label,
    } | sample_edge_cases(0.1)
    rows = make_play_rows([sample_edge_cases(0.1), *other_players], **play_fields)
    return rows + rng.choices(rows, k=rng.choice([0, 0, 0, 2]))


def _make_negative_speed_play() -> Rows:
    corners = [(42.0, 22.0), (42.0, 22.5), (42.5, 22.0), (42.5, 22.5)]
    away_players = [
        {"team": "away", "x": x, "y": y, "speed": -x / 10} for x, y in corners
    ]
    return make_play_rows([{}, *away_players], game_id=2, play_id=400)


def _make_edge_case_lines(rows: Rows) -> Rows:
    valid_line = to_csv_line(DEFAULT_CARRIER_ROW)
    lines = [
        to_csv_line(row, [csv.QUOTE_MINIMAL, csv.QUOTE_ALL][i % 2])
        for i, row in enumerate(rows)
    ]
    lines += [None, "", " ", "game_id", '"game_id",play_id', "#1,2"]
    lines += [valid_line, valid_line, valid_line + ",", valid_line[:40]]
    lines += [
        "," * 30000,
        to_csv_line(DEFAULT_CARRIER_ROW | {"game_weather": "wet, " * 30000}),
    ]
    numeric_strings = ["+7", " 7 ", "\t7", "7.0", "7e1", "4.1f", "0x1F", "NA"]
    numeric_strings += ["1e999", "2147483648", "9" * 20]
    for name in ("play_id", "season", "speed", "turf"):
        lines += [
            to_csv_line(DEFAULT_CARRIER_ROW | {name: text}) for text in numeric_strings
        ]
    line_rows = (
        {"file_name": f"odd {i % 3}.csv", "raw_line": line}
        for i, line in enumerate(lines)
    )
    return add_sequential_ids(
        [*line_rows, {"file_name": "blank.csv"}], "line_id", _FIRST_FREE_ID
    )


def _make_edge_case_deliveries(rng: random.Random, plays: list[Rows]) -> Rows:
    deliveries = []
    for rows in plays:
        players = [{name: row[name] for name in PLAYER_SCHEMA} for row in rows]
        for variant in (
            players,
            *rng.sample([None, [], [None], [None, *players[::-1]]], k=1),
        ):
            deliveries.append(
                {**rows[0], "arrived_at": _BASE_TIMESTAMP, "players": variant}
            )
    rng.shuffle(deliveries)
    deliveries = add_sequential_ids(deliveries, "delivery_id", _FIRST_FREE_ID)
    return deliveries + rng.choices(deliveries, k=30)


def _make_edge_case_messages(rng: random.Random, rows: Rows) -> Rows:
    max_delay = timedelta(minutes=10)
    delays = [
        timedelta(0),
        -max_delay,
        max_delay,
        max_delay,
        max_delay + timedelta(microseconds=1),
        500 * max_delay,
    ]
    messages = [
        {
            **row,
            "sent_at": _BASE_TIMESTAMP,
            "arrived_at": _BASE_TIMESTAMP + rng.choice(delays),
        }
        for row in rows
    ]
    return messages + rng.choices(messages, k=100)


def _make_random_pmf(rng: random.Random) -> list[float]:
    pmf = [0.0] * 199
    for _ in range(8):
        pmf[rng.randint(95, 110)] += 0.125
    return pmf


def _make_edge_case_forecasts(rng: random.Random, plays: list[Rows]) -> Rows:
    forecasts = []
    for rows in plays * 4:
        pmf_tail = _make_random_pmf(rng)[1:]
        edge_case_pmfs = [None, [], pmf_tail, [0.0] * 199, [1.0] * 199, [1 / 199] * 199]
        edge_case_pmfs += [
            [value, *pmf_tail] for value in (*_INVALID_NUMBERS, -0.1, -0.0, 1.5)
        ]
        forecasts.append(
            {
                **rows[0],
                "forecaster": rng.choice(["alder", "Alder", "o'clock"]),
                "pmf": (
                    rng.choice(edge_case_pmfs)
                    if rng.random() < 0.4
                    else _make_random_pmf(rng)
                ),
            }
        )
    forecasts = add_sequential_ids(forecasts, "forecast_id", _FIRST_FREE_ID)
    return forecasts + rng.choices(forecasts, k=40)
