"""Tests for forecasting with a user-supplied predictor. All predictors here are test stubs."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql.types import ArrayType, DoubleType
from tests.support import assert_same_rows, run_reference_query
from yardcast.models.supplied import forecast_with_predictor, harmonic_probe
from yardcast.operators import tiles
from yardcast.operators.frames import extend


@pytest.fixture(scope="module")
def plays(spark, tiny_dir):
    examples = run_reference_query("assemble_examples", tiny_dir).sort_by("play_id")[
        :20
    ]
    return spark.createDataFrame(examples).drop("side", "label_bin").coalesce(1)


def test_loader_is_compatible_with_predict_batch_udf(plays):
    input_shapes = [[44], [41, 41, 8]]
    pmf_type = ArrayType(DoubleType())
    predict_udf = predict_batch_udf(
        harmonic_probe,
        return_type=pmf_type,
        batch_size=3,
        input_tensor_shapes=input_shapes,
    )
    dense_df = extend(
        plays, {"tile": tiles.dense_array_expr(tiles.MODEL_GRID.shape, "double")}
    )
    expected = dense_df.select(
        "game_id", "play_id", predict_udf("features", "tile").alias("pmf")
    )
    assert_same_rows(
        forecast_with_predictor(plays, harmonic_probe), expected, tolerance=0
    )


def test_predictions_are_unmodified_and_model_is_loaded_once(plays):
    load_calls = []

    def load_model():
        load_calls.append(1)
        return lambda features, _: np.full(
            (len(features), 199), len(load_calls) / 4, np.float32
        )

    assert [
        row.pmf for row in forecast_with_predictor(plays, load_model, 2).collect()
    ] == [[0.25] * 199] * 20


INVALID_PMFS = {
    "short": [0.0] * 198,
    "above one": [1.5] * 199,
    "negative": [-1e-9] * 199,
    "not a number": [float("nan")] * 199,
    "text": ["0.5"] * 199,
    "missing": None,
}


@pytest.mark.parametrize("fault", INVALID_PMFS)
def test_invalid_prediction_fails_job_and_reports_play_id(plays, fault):
    invalid_pmf = INVALID_PMFS[fault]
    failing_play = plays.collect()[13]

    def load_model():
        return lambda features, _: [
            invalid_pmf if i == 13 else [0] * 199 for i in range(len(features))
        ]

    with pytest.raises(
        PythonException, match=f"play_id {failing_play.play_id} is not 199 numbers"
    ):
        forecast_with_predictor(plays, load_model).collect()


def test_too_few_predictions_fail_job(plays):
    with pytest.raises(PythonException, match="19 answers for the 20 plays"):
        forecast_with_predictor(
            plays, lambda: lambda *inputs: np.zeros((19, 199))
        ).collect()
