"""Field geometry and player kinematics, in yards, seconds and degrees."""

from yardcast.functions.numeric import finite_or_null
from yardcast.functions.sql import SqlExpr, double_literal

FIELD_LENGTH = 120
FIELD_WIDTH = 160 / 3
END_ZONE_LENGTH = 10


def standardize_x(x: SqlExpr, is_leftward: SqlExpr) -> SqlExpr:
    """Convert x to yards from the offense's own goal line."""
    return finite_or_null(
        f"(if({is_leftward}, {FIELD_LENGTH} - {x}, {x}) - {END_ZONE_LENGTH})"
    )


def standardize_y(y: SqlExpr, is_leftward: SqlExpr) -> SqlExpr:
    """Convert y to yards from the sideline on the offense's right."""
    return finite_or_null(
        f"if({is_leftward}, {double_literal(FIELD_WIDTH)} - {y}, {y})"
    )


def sideline_distance(y: SqlExpr) -> SqlExpr:
    """Return the distance to the nearest sideline, negative when out of bounds."""
    return f"least({double_literal(FIELD_WIDTH)} - {y}, {y})"


def rotate_if(angle: SqlExpr, degrees: int, condition: SqlExpr) -> SqlExpr:
    """Rotate the angle and wrap it to [0, 360) if the condition is true, else leave it as is."""
    return f"if({condition}, pmod({angle} + {degrees}, 360), {angle})"


def angle_difference(first: SqlExpr, second: SqlExpr) -> SqlExpr:
    """Return the smallest difference between two angles, from 0 to 180 degrees."""
    diff = f"abs(pmod({first}, 360) - pmod({second}, 360))"
    return f"least({diff}, 360 - {diff})"


def length(dx: SqlExpr, dy: SqlExpr) -> SqlExpr:
    """Return the Euclidean norm. ``hypot`` rounds differently, which matters at radius cutoffs."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def displacement(speed: SqlExpr, accel: SqlExpr, seconds: int) -> SqlExpr:
    """Return the yards covered at constant acceleration."""
    return finite_or_null(f"({speed} * {seconds} + {accel} * 0.5D * {seconds**2})")


def displacement_xy(
    yards: SqlExpr, heading: SqlExpr, convert_degrees: bool = False
) -> tuple[SqlExpr, SqlExpr]:
    """Split a displacement along a heading into its downfield (x) and lateral (y) components.

    The model features pass the heading in degrees to sine and cosine as if it were in radians, and
    saved models depend on that. Set ``convert_degrees`` for the physically correct result.
    """
    angle = f"radians({heading})" if convert_degrees else heading
    return f"{yards} * sin({angle})", f"{yards} * cos({angle})"
