"""Keys and declared schemas of the input tables.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

GAME_KEY = ("game_id",)
# play_id is not unique across games.
PLAY_KEY = ("game_id", "play_id")
# The live feed may send a play several times; each delivery is processed independently.
DELIVERY_KEY = ("delivery_id", *PLAY_KEY)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def key_schema(key: tuple[str, ...]) -> dict[str, str]:
    """Return the schema for a key made of ``bigint`` id columns."""
    return dict.fromkeys(key, "bigint")


# One row per player at the handoff, in the column order of the CSV exports.
SNAPSHOT_SCHEMA = {
    "game_id": "bigint",
    "play_id": "bigint",
    "player_id": "bigint",
    "rusher_id": "bigint",
    "season": "int",
    "team": "string",
    "x": "double",
    "y": "double",
    "speed": "double",
    "accel": "double",
    "dis": "double",
    "orientation": "double",
    "dir": "double",
    "play_direction": "string",
    "home_team_abbr": "string",
    "visitor_team_abbr": "string",
    "possession_team": "string",
    "field_position": "string",
    "yard_line": "int",
    "quarter_no": "int",
    "down": "int",
    "distance": "int",
    "game_clock": "string",
    "home_score_before_play": "int",
    "visitor_score_before_play": "int",
    "time_handoff": "string",
    "player_birth_date": "string",
    "player_height": "string",
    "player_weight": "int",
    "jersey_number": "int",
    "player_position": "string",
    "turf": "string",
    "game_weather": "string",
    "stadium_type": "string",
    "wind_speed": "string",
    "temperature": "double",
    "humidity": "double",
}

# Player-level snapshot columns; the remaining columns are play-level.
PLAYER_COLUMNS = (
    "player_id",
    "rusher_id",
    "team",
    "x",
    "y",
    "speed",
    "accel",
    "dis",
    "orientation",
    "dir",
    "player_birth_date",
    "player_height",
    "player_weight",
    "jersey_number",
    "player_position",
)
PLAYER_SCHEMA = {name: SNAPSHOT_SCHEMA[name] for name in PLAYER_COLUMNS}
PLAY_SCHEMA = {
    name: sql_type
    for name, sql_type in SNAPSHOT_SCHEMA.items()
    if name not in PLAYER_SCHEMA
}

TRACKING_SCHEMA = {"row_order": "bigint", **SNAPSHOT_SCHEMA, "yards": "int"}
CSV_LINES_SCHEMA = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "tracking": TRACKING_SCHEMA,
    "tracking_csv": CSV_LINES_SCHEMA,
    "league_csv": CSV_LINES_SCHEMA,
    "play_feed": {
        "delivery_id": "bigint",
        "arrived_at": "timestamp",
        **PLAY_SCHEMA,
        "players": f"array<struct<{to_ddl(PLAYER_SCHEMA)}>>",
    },
    "player_feed": {
        "row_order": "bigint",
        "sent_at": "timestamp",
        "arrived_at": "timestamp",
        **SNAPSHOT_SCHEMA,
    },
    "stored_forecasts": {
        "forecast_id": "bigint",
        **key_schema(PLAY_KEY),
        "forecaster": "string",
        "pmf": "array<float>",
    },
    "game_lists": {"game_id": "bigint", "list_name": "string"},
}
