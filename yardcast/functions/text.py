"""Parsers for clocks, heights, dates and free-text game conditions.

Unparseable text returns null instead of failing the job.
"""

import string

from yardcast.functions.numeric import finite_or_null
from yardcast.functions.sql import SqlExpr, indicator, value_if, quoted

# Maps schedule team codes to their play-by-play equivalents where the two differ.
TEAM_ALIASES = {"ARI": "ARZ", "BAL": "BLT", "CLE": "CLV", "HOU": "HST"}

# Turf values that mean natural grass, and weather keywords that indicate precipitation.
GRASS_SURFACES = ("grass", "natural grass", "natural", "naturall grass")
PRECIPITATION_WORDS = ("rain", "shower", "snow")

# Spelling corrections for stadium descriptions, applied in order.
VENUE_REPLACEMENTS = (
    ("outside", "outdoor"),
    ("outdor", "outdoor"),
    ("outddors", "outdoor"),
    ("outdoors", "outdoor"),
    ("oudoor", "outdoor"),
    ("indoors", "indoor"),
    ("ourdoor", "outdoor"),
    ("retractable", "rtr."),
)
OPEN_AIR_WORDS = ("outdoor", "open")
COVERED_WORDS = ("indoor", "closed")

# In these patterns (?U) makes \s match all Unicode whitespace, including non-breaking spaces.
_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_NON_ASCII_UPPER_PATTERN = r"[\p{IsUppercase}\p{IsTitlecase}&&[^A-Z]]"
_WIND_RANGE_PATTERN = r"(?U)\A([0-9]++)\s*+-\s*+([0-9]++)\s*+(?:-|\z)"
_WIND_GUSTS_PATTERN = r"(?Us)\A([0-9]++)\s.*\s([0-9]++)\z"
_WIND_NUMBER_PATTERN = r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def matches(text: SqlExpr, pattern: str) -> SqlExpr:
    """Check whether the Java regular expression matches anywhere in the text."""
    return f"({text} RLIKE {quoted(pattern)})"


def _regexp_replace(text: SqlExpr, pattern: str, replacement: str = "") -> SqlExpr:
    return f"regexp_replace({text}, {quoted(pattern)}, {quoted(replacement)})"


def lower_case(text: SqlExpr) -> SqlExpr:
    """Convert Unicode text to lowercase.

    The first call to Spark's ``lower`` in each JVM spends many seconds building case tables, so it
    is only used for the rare text that contains non-ASCII uppercase characters.
    """
    ascii_lower = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return (
        f"if({matches(text, _NON_ASCII_UPPER_PATTERN)}, lower({text}), {ascii_lower})"
    )


def normalize_team_code(code: SqlExpr) -> SqlExpr:
    """Map a schedule team code to its play-by-play equivalent."""
    cases = " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in TEAM_ALIASES.items())
    return f"CASE {code} {cases} ELSE {code} END"


def parse_clock_seconds(clock: SqlExpr) -> SqlExpr:
    """Parse a clock that starts with ``MM:SS`` into seconds. Any separator is accepted."""
    return value_if(
        matches(clock, r"(?s)\A[0-9]{2}.[0-9]{2}"),
        f"60 * int(substr({clock}, 1, 2)) + int(substr({clock}, 4, 2))",
    )


def parse_height_inches(height: SqlExpr) -> SqlExpr:
    """Parse a feet-and-inches height like ``6-2`` into inches. Any separator is accepted."""
    return value_if(
        matches(height, r"(?s)\A[0-9].[0-9]{1,2}\z"),
        f"12 * int(substr({height}, 1, 1)) + int(substr({height}, 3))",
    )


def parse_month_first_date(text: SqlExpr) -> SqlExpr:
    """Parse a date in strict ``MM/dd/yyyy`` format."""
    iso = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 1, 2), substr({text}, 4, 2))"
    return value_if(
        matches(text, r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), f"try_cast({iso} AS date)"
    )


def parse_timestamp_date(text: SqlExpr) -> SqlExpr:
    """Parse the leading ``yyyy-MM-dd`` date of a timestamp, regardless of the session time zone."""
    return value_if(
        matches(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        f"try_cast(substr({text}, 1, 10) AS date)",
    )


def is_grass(turf: SqlExpr) -> SqlExpr:
    """Return 1 for a natural grass surface, else 0."""
    return indicator(matches(turf, rf"(?i)\A(?:{'|'.join(GRASS_SURFACES)})\z"))


def has_precipitation(weather: SqlExpr, when_missing: int = 1) -> SqlExpr:
    """Return 1 for any mention of rain or snow. The models treat null weather as precipitation."""
    has_keyword = indicator(matches(weather, "(?i)" + "|".join(PRECIPITATION_WORDS)))
    return f"if({weather} IS NULL, {when_missing}, {has_keyword})"


def normalize_venue(stadium_type: SqlExpr) -> SqlExpr:
    """Lowercase a stadium description, strip punctuation and fix known misspellings."""
    text = _regexp_replace(lower_case(stadium_type), r"\p{Punct}")
    text = _regexp_replace(_regexp_replace(text, " {2,}", " "), _TRIM_PATTERN)
    for old, new in VENUE_REPLACEMENTS:
        text = f"replace({text}, '{old}', '{new}')"
    return text


def is_open_air(venue: SqlExpr) -> SqlExpr:
    """Classify `normalize_venue` output: 1 if open-air, 0 if covered, null if unknown."""
    return (
        f"CASE WHEN {matches(venue, '|'.join(OPEN_AIR_WORDS))} THEN 1"
        f" WHEN {matches(venue, '|'.join(COVERED_WORDS))} THEN 0 END"
    )


def normalize_wind(wind_speed: SqlExpr) -> SqlExpr:
    """Lowercase a wind speed string and strip its unit."""
    return _regexp_replace(
        f"replace({lower_case(wind_speed)}, 'mph', '')", _TRIM_PATTERN
    )


def parse_wind_mph(wind: SqlExpr) -> SqlExpr:
    """Parse `normalize_wind` output, using the midpoint for ``10-20`` or ``10 gusts up to 20``."""

    def parse_midpoint(pattern: str) -> SqlExpr:
        low, high = (
            f"double(regexp_extract({wind}, {quoted(pattern)}, {n}))" for n in (1, 2)
        )
        return value_if(matches(wind, pattern), finite_or_null(f"({low} + {high}) / 2"))

    return (
        f"CASE WHEN contains({wind}, '-') THEN {parse_midpoint(_WIND_RANGE_PATTERN)}"
        f" WHEN contains({wind}, 'gusts up to') THEN {parse_midpoint(_WIND_GUSTS_PATTERN)}"
        f" WHEN {matches(wind, _WIND_NUMBER_PATTERN)} THEN {finite_or_null(f'double({wind})')} END"
    )
