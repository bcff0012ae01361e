"""Jobs that compute play-level features."""

from pyspark.sql import DataFrame, SparkSession

from yardcast.functions.distributions import one_hot, step_cdf
from yardcast.operators import examples, features, pressure
from yardcast.operators.frames import extend
from yardcast.schema import PLAY_KEY
from yardcast.sources.play_table import read_plays
from yardcast.sources.tables import read_table
from yardcast.sources.workspace import Workspace


def play_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate player rows into each play's 44 features and its label. Writes ``features``."""
    features_df = read_plays(spark, data_dir).apply(features.play_features)
    return Workspace.open(spark, out_dir).save("features", features_df)


def carrier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ball carrier features: position, motion, body size and projected forward progress."""
    return features.compute_carrier_features(
        read_table(spark, data_dir, "tracking"), PLAY_KEY
    )


def defender_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defenders near the carrier and in the running lane, and find the nearest ahead."""
    return read_plays(spark, data_dir).apply(pressure.defender_pressure)


def projected_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project defensive pressure one and two seconds after the handoff."""
    return read_plays(spark, data_dir).apply(pressure.projected_pressure)


def half_precision_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the numeric features to float16, for models trained at half precision."""
    features_df = read_plays(spark, data_dir).apply(features.play_features)
    return features.round_to_half_precision(features_df).selectExpr(
        *PLAY_KEY, *features.FEATURE_SCALES
    )


def label_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each play's gain as a one-hot vector and a step CDF over the 199 bins."""
    labels_df = examples.get_play_labels(read_table(spark, data_dir, "tracking")).drop(
        "carrier_rows"
    )
    return extend(
        labels_df, {"one_hot": one_hot("label_bin"), "step_cdf": step_cdf("label_bin")}
    )


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each play's features and pooled tile into a 244-element vector for MLlib."""
    return read_plays(spark, data_dir).apply(examples.flat_inputs).drop("yards")
