"""Helpers for building small test inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from yardcast.operators.frames import create_small_dataframe
from yardcast.plans import sql
from yardcast.schema import TABLE_SCHEMAS, TRACKING_SCHEMA

Rows = list[dict[str, Any]]

# Synthetic row for a typical ball carrier. Other rows are built by overriding these defaults.
DEFAULT_CARRIER_ROW = {
    "game_id": 1,
    "play_id": 1,
    "player_id": 0,
    "rusher_id": 0,
    "season": 2018,
    "team": "home",
    "x": 40.0,
    "y": 20.0,
    "speed": 4.0,
    "accel": 3.0,
    "dis": 0.3,
    "orientation": 80.0,
    "dir": 90.0,
    "play_direction": "right",
    "home_team_abbr": "ARI",
    "visitor_team_abbr": "NE",
    "possession_team": "ARZ",
    "field_position": "ARZ",
    "yard_line": 35,
    "quarter_no": 2,
    "down": 1,
    "distance": 10,
    "game_clock": "10:30:00",
    "home_score_before_play": 7,
    "visitor_score_before_play": 10,
    "time_handoff": "2018-09-07T23:59:31.000Z",
    "player_birth_date": "09/07/1993",
    "player_height": "6-2",
    "player_weight": 210,
    "jersey_number": 28,
    "player_position": "RB",
    "turf": "Grass",
    "game_weather": "Sunny",
    "stadium_type": "Outdoors",
    "wind_speed": "5",
    "temperature": 70.0,
    "humidity": 50.0,
    "yards": 3,
}


def make_play_rows(players: Iterable[Mapping[str, Any]], **shared: Any) -> Rows:
    """Build the rows for one play. The first player is the ball carrier unless overridden."""
    return [
        DEFAULT_CARRIER_ROW | {"player_id": n, **shared, **player}
        for n, player in enumerate(players)
    ]


def add_sequential_ids(
    rows: Iterable[Mapping[str, Any]], column: str, start: int = 0
) -> Rows:
    """Return copies of the rows with sequential IDs in ``column``."""
    return [{**row, column: row_id} for row_id, row in enumerate(rows, start)]


def make_tracking_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a tracking DataFrame, recording the input order in ``row_order``."""
    return create_small_dataframe(
        spark, add_sequential_ids(rows, "row_order"), TRACKING_SCHEMA
    )


def evaluate_expr(
    spark: SparkSession, expr: str, values: Iterable[Any], sql_type: str
) -> list[Any]:
    """Evaluate a SQL expression over the ``value`` column, using codegen as a real job would."""
    rows = add_sequential_ids(({"value": value} for value in values), "position")
    df = create_small_dataframe(
        spark, rows, {"position": "int", "value": sql_type}
    ).repartition(1)
    return [row[1] for row in sorted(df.selectExpr("position", expr).collect())]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 4})
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return the result as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.load_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        left, right = (
            array.drop_null().to_numpy(zero_copy_only=False) for array in (left, right)
        )
        if left.dtype.kind == "f":
            np.testing.assert_allclose(
                left, right, tolerance, tolerance, False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Run a fixture's parametrized test cases in a thread pool. Use with ``yield from``.

    Small Spark jobs spend most of their time planning on one core. ``run_case`` takes a case's
    parameters, as does the yielded function, which returns that case's result or raises its error.
    """
    tests = [item for item in request.session.items if item.path == request.path]
    cases = [
        test.callspec.params
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures.pop(frozenset(case.items())).result()
    pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    return table.sort_by(sort_keys)
