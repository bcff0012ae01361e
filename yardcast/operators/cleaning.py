"""Row-level cleaning of player snapshots. Each step adds columns and preserves all rows."""

from pyspark.sql import DataFrame

from yardcast.functions import field, text
from yardcast.functions.numeric import finite_or_null, to_int
from yardcast.functions.sql import indicator, is_true, is_in
from yardcast.operators.frames import extend
from yardcast.operators.groups import lookup_join
from yardcast.sources.workspace import Workspace

# In this season the sensors reported orientations rotated by 90 degrees.
ROTATED_SEASON = 2017

QUARTERS = (1, 2, 3, 4, 5)
DOWNS = (1, 2, 3, 4)
OVERTIME = 5
QUARTER_SECONDS = 900
OVERTIME_SECONDS = 600

# The inclusive, overlapping ranges of jersey numbers that each role may wear.
JERSEY_BANDS = {
    "qb": ((1, 19),),
    "rb": ((20, 49),),
    "wr": ((10, 19), (80, 89)),
    "te": ((40, 49), (80, 89)),
    "dl": ((50, 79), (90, 99)),
    "lb": ((40, 59), (90, 99)),
}

# Roster positions that the models treat as equivalent.
POSITION_GROUPS = {
    "cb_wr_te": ("CB", "WR", "TE"),
    "qb_dt_de": ("QB", "DT", "DE"),
    "fb": ("FB",),
    "hb_rb": ("HB", "RB"),
}

# Projection horizons for displacement and position, in seconds after the handoff.
DISPLACEMENT_HORIZONS = (1, 2, 3)
POSITION_HORIZONS = (1, 2)

# Free-text columns entered once per game and repeated on each of its rows.
CONDITION_TEXT_COLUMNS = ("turf", "game_weather", "stadium_type", "wind_speed")
# Numeric columns parsed from that text.
CONDITION_COLUMNS = ("grass", "precipitation", "open_air", "wind_mph")


def with_roles(rows: DataFrame) -> DataFrame:
    """Normalize team codes, and flag the offense and the ball carrier.

    Rows whose side cannot be determined are treated as defenders.
    """
    return extend(
        rows,
        {
            "home_abbr": text.normalize_team_code("home_team_abbr"),
            "visitor_abbr": text.normalize_team_code("visitor_team_abbr"),
            "offense_side": "if(possession_team = home_abbr, 'home', 'away')",
            "on_offense": is_true("team = offense_side"),
            "is_carrier": is_true("player_id = rusher_id"),
        },
    )


def with_standardized_coordinates(rows: DataFrame) -> DataFrame:
    """Standardize positions and angles so the offense moves right from its own goal line at 0."""
    orientation = field.rotate_if(
        finite_or_null("orientation"), 90, f"season = {ROTATED_SEASON}"
    )
    return extend(
        rows,
        {
            "to_left": is_true("play_direction = 'left'"),
            "x_std": field.standardize_x("x", "to_left"),
            "y_std": field.standardize_y("y", "to_left"),
            "dir_std": field.rotate_if(finite_or_null("dir"), 180, "to_left"),
            "orientation_std": field.rotate_if(orientation, 180, "to_left"),
        },
    )


def standardize(rows: DataFrame) -> DataFrame:
    """Add the roles and standardized coordinates that the other steps build on."""
    return with_standardized_coordinates(with_roles(rows))


def with_game_situation(rows: DataFrame) -> DataFrame:
    """Add offense-relative field position, clock, score, quarter and down. Requires roles."""
    # Use bigint arithmetic so that an extreme input yields null instead of failing on overflow.
    in_own_half = "field_position = possession_team"
    overtime_offset = (
        f"if(quarter_no = {OVERTIME}, {QUARTER_SECONDS - OVERTIME_SECONDS}, 0)"
    )
    defense_score = "if(is_home = 1, visitor_score_before_play, home_score_before_play)"
    return extend(
        rows,
        {
            "yards_from_own_goal": to_int(
                f"if({in_own_half}, yard_line, 100L - yard_line)"
            ),
            "yards_to_touchdown": to_int("100L - yards_from_own_goal"),
            "quarter_clock": text.parse_clock_seconds("game_clock"),
            "game_time": to_int(
                f"{QUARTER_SECONDS}L * quarter_no - quarter_clock - {overtime_offset}"
            ),
            "is_home": indicator("offense_side = 'home'"),
            "offense_score": "if(is_home = 1, home_score_before_play, visitor_score_before_play)",
            "offense_lead": to_int(f"bigint(offense_score) - {defense_score}"),
            **{
                f"quarter_{quarter}": indicator(f"quarter_no = {quarter}")
                for quarter in QUARTERS
            },
            **{f"down_{down}": indicator(f"down = {down}") for down in DOWNS},
        },
    )


def with_player_profile(rows: DataFrame) -> DataFrame:
    """Add the player's height, age at the handoff, and jersey band and position indicators."""
    play_date = text.parse_timestamp_date("time_handoff")
    birth_date = text.parse_month_first_date("player_birth_date")
    exprs = {
        "height_inches": text.parse_height_inches("player_height"),
        "age": f"datediff({play_date}, {birth_date}) / 365",
    }
    for role, bands in JERSEY_BANDS.items():
        predicates = (f"jersey_number BETWEEN {low} AND {high}" for low, high in bands)
        exprs[f"jersey_{role}"] = indicator(" OR ".join(predicates))
    for group, positions in POSITION_GROUPS.items():
        exprs[f"pos_{group}"] = indicator(is_in("player_position", positions))
    return extend(rows, exprs)


def with_surface_and_weather(rows: DataFrame) -> DataFrame:
    """Add indicators for a grass surface and for precipitation."""
    return extend(
        rows,
        {
            "grass": text.is_grass("turf"),
            "precipitation": text.has_precipitation("game_weather"),
        },
    )


def with_venue(rows: DataFrame) -> DataFrame:
    """Add the normalized stadium description and an open-air indicator."""
    return extend(
        rows,
        {
            "venue_text": text.normalize_venue("stadium_type"),
            "open_air": text.is_open_air("venue_text"),
        },
    )


def with_wind(rows: DataFrame) -> DataFrame:
    """Parse the free-text wind speed into ``wind_mph``."""
    exprs = {
        "wind_text": text.normalize_wind("wind_speed"),
        "wind_mph": text.parse_wind_mph("wind_text"),
    }
    return extend(rows, exprs).drop("wind_text")


def with_conditions(rows: DataFrame) -> DataFrame:
    """Add numeric surface, weather, venue and wind columns."""
    return with_wind(with_venue(with_surface_and_weather(rows))).drop("venue_text")


def join_parsed_conditions(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Add the `with_conditions` columns, parsing each distinct text combination in ``source`` once.

    The text may be thousands of characters long, so the join key is a 128-bit hash of it.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in CONDITION_TEXT_COLUMNS
    )
    join_key = {
        f"_wording_{seed}": f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)
    }
    distinct_conditions = with_conditions(
        extend(source.groupBy(*CONDITION_TEXT_COLUMNS).count(), join_key)
    )
    lookup = Workspace.open(rows.sparkSession).save(
        "wordings", distinct_conditions.drop(*CONDITION_TEXT_COLUMNS)
    )
    keyed_rows = extend(rows.drop(*lookup.drop("count").columns), join_key)
    return lookup_join(
        keyed_rows, lookup.drop("count"), list(join_key), "row_order", sizes=lookup
    ).drop(*join_key)


def with_projections(
    rows: DataFrame, convert_degrees: bool = False, prefix: str = ""
) -> DataFrame:
    """Add each player's projected displacements and positions. Requires standardized coordinates.

    Position columns are named ``<prefix>x_<seconds>`` and ``<prefix>y_<seconds>``. See
    `field.displacement_xy` for ``convert_degrees``.
    """
    exprs = {
        f"displacement_{seconds}": field.displacement("speed", "accel", seconds)
        for seconds in DISPLACEMENT_HORIZONS
    }
    for seconds in POSITION_HORIZONS:
        dx, dy = field.displacement_xy(
            f"displacement_{seconds}", "dir_std", convert_degrees
        )
        exprs[f"{prefix}x_{seconds}"] = f"x_std + {dx}"
        exprs[f"{prefix}y_{seconds}"] = f"y_std + {dy}"
    return extend(rows, exprs)


def with_row_features(rows: DataFrame, convert_degrees: bool = False) -> DataFrame:
    """Add all remaining features that can be derived from a single standardized row."""
    return with_projections(
        with_conditions(with_player_profile(with_game_situation(rows))), convert_degrees
    )
