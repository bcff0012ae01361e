"""Tests for row-level SQL expressions, checked against hand-computed values and NumPy."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import evaluate_expr
from yardcast.functions import distributions, draws, field, numeric, text
from yardcast.functions.sql import quoted

# Synthetic inputs, many of them deliberately malformed.
TEXT_CASES = {
    "clock": (
        text.parse_clock_seconds("value"),
        {
            "10:30:00": 630,
            "03.20": 200,
            "7:05:00": None,
            "+1:30": None,
            "": None,
            None: None,
        },
    ),
    "height": (
        text.parse_height_inches("value"),
        {
            "6-2": 74,
            "5-11": 71,
            "6'1": 73,
            "6-": None,
            "74": None,
            "6-2\n": None,
            None: None,
        },
    ),
    "birth date": (
        text.parse_month_first_date("value"),
        {"02/29/1992": date(1992, 2, 29), "02/29/1993": None, "7/4/1992": None},
    ),
    "handoff date": (
        text.parse_timestamp_date("value"),
        {
            "2018-09-07T23:59:31-08:00": date(2018, 9, 7),
            "0000-00-00": None,
            "2018-9-7": None,
        },
    ),
    "team": (
        text.normalize_team_code("value"),
        {"ARI": "ARZ", "HOU": "HST", "ari": "ari", None: None},
    ),
    "grass": (
        text.is_grass("value"),
        {"Naturall Grass": 1, "GRASS": 1, "grass ": 0, "Artificial grass": 0, None: 0},
    ),
    "weather": (
        text.has_precipitation("value"),
        {
            "Light Rain": 1,
            "No rain": 1,
            "fog " * 5000 + "SNOW": 1,
            "Sunny": 0,
            "": 0,
            None: 1,
        },
    ),
    "weather, missing as dry": (
        text.has_precipitation("value", when_missing=0),
        {None: 0},
    ),
    "venue": (
        text.normalize_venue("value"),
        {
            "Outddors": "outdoor",
            "Outsides": "outdoor",
            "Retr. Roof - Closed": "retr roof closed",
            "Retractable Roof": "rtr. roof",
            "\t ARÈNE  Open–air\xa0": "arène open–air",
            "--": "",
            None: None,
        },
    ),
    "open air": (
        text.is_open_air(text.normalize_venue("value")),
        {
            "Indoor, Open Roof": 1,
            "Ourdoor": 1,
            "Enclosed hall": 0,
            "Dome": None,
            None: None,
        },
    ),
    "wind": (
        text.parse_wind_mph(text.normalize_wind("value")),
        {
            "12 MPH": 12,
            "8\xa0mph": 8,
            "6.5": 6.5,
            "11-14 mph": 12.5,
            "2-6-12": 4,
            "15 Gusts Up To 25": 20,
            **dict.fromkeys(
                ["gusts up to 30", "Calm", "10f", "-5", "7.5-10", "9" * 400, "", None]
            ),
        },
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_text_parsers_return_expected_values(spark, name):
    expr, cases = TEXT_CASES[name]
    assert dict(zip(cases, evaluate_expr(spark, expr, cases, "string"))) == cases


def test_quoted_literals_round_trip(spark):
    for value in [
        "it's",
        "back\\slash",
        "\\'",
        "two\nlines",
        "${spark.app.name}",
        "_%",
    ]:
        assert evaluate_expr(spark, f"value = {quoted(value)}", [value], "string") == [
            True
        ]


def test_non_finite_numbers_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expr(spark, numeric.finite_or_null("value"), values, "double") == [
        1.5,
        *[None] * 4,
    ]


def test_rounding_matches_numpy_on_ties(spark):
    values = np.arange(-4000, 4000) / 400
    rounded = evaluate_expr(
        spark, numeric.round_two_decimals("value"), values, "double"
    )
    np.testing.assert_array_equal(rounded, values.round(2))
    assert not any(value == 0 and math.copysign(1, value) < 0 for value in rounded)


def test_half_precision_matches_numpy_on_ties_and_extremes(spark):
    float16_values = np.arange(0x7C00, dtype=np.uint16).view(np.float16).astype(float)
    ties = ((float16_values[:-1] + float16_values[1:]) / 2)[::7]
    powers = 2.0 ** np.arange(-30, 18)
    boundaries = np.concatenate([ties, powers, [65520]])
    values = np.concatenate(
        [boundaries, np.nextafter(boundaries, 0), -np.nextafter(boundaries, 0)]
    )
    with np.errstate(over="ignore"):
        expected = values.astype(np.float16)
    rounded = evaluate_expr(spark, numeric.to_half_precision("value"), values, "double")
    np.testing.assert_array_equal(rounded, expected)


def test_angle_difference_returns_smallest_angle(spark):
    diffs = evaluate_expr(
        spark, field.angle_difference("value", "10D"), [350, 370, 190, -185.5], "double"
    )
    assert diffs == [20, 0, 180, 164.5]


def test_forecast_metrics_for_zero_yard_gain(spark):
    one_hot_pmf, bimodal_pmf = np.zeros((2, 199))
    one_hot_pmf[99], bimodal_pmf[99], bimodal_pmf[109] = 1, 0.25, 0.75
    metrics = (
        distributions.crps,
        distributions.log_loss,
        distributions.ordinal_log_loss,
    )
    expr = f"array({', '.join(metric('value', '99') for metric in metrics)})"
    actual = evaluate_expr(
        spark, expr, [one_hot_pmf, bimodal_pmf, np.full(199, 1 / 199)], "array<double>"
    )
    expected = [
        [0, 0, 0],
        [0.028266, 1.386294, 1.456309],
        [0.083331, 5.293305, 7.939957],
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_pmf_validation_reports_error_type(spark):
    zeros = [0.0] * 198
    cases = {
        None: [1.0, *zeros],
        "missing": None,
        "wrong_length": zeros,
        "not_a_number": [math.nan, *zeros],
        "out_of_range": [-1.0, *zeros],
        "missing_entry": [None] * 199,
    }
    errors = evaluate_expr(
        spark,
        distributions.pmf_validation_error("value"),
        cases.values(),
        "array<float>",
    )
    assert errors == list(cases)


def test_out_of_range_labels_have_null_bin(spark):
    gains = [-100, -99, 0, 99, 100, 2**31 - 1, None]
    bins = evaluate_expr(spark, distributions.label_bin("value"), gains, "int")
    assert bins == [None, 0, 99, 198, None, None, None]


def test_poisson_counts_have_unit_mean_and_variance(spark):
    draws_df = spark.range(200_000).selectExpr(
        f"{draws.uniform('test', 1, 'id')} AS draw"
    )
    count_expr = draws.poisson_count("draw")
    moments = draws_df.selectExpr(
        f"avg({count_expr})", f"var_pop({count_expr})"
    ).first()
    assert tuple(moments) == pytest.approx((1, 1), abs=0.02)
