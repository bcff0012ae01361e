"""MLlib's multilayer perceptron on the flat model inputs, used as a baseline for the networks."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardcast.functions.distributions import NUM_BINS
from yardcast.operators.examples import FLAT_INPUT_SIZE
from yardcast.operators.frames import compute_num_tasks

HIDDEN_LAYERS = (64, 64)
# Approximate limit on plays per task. MLlib caches 3.5 kB per play, regardless of file size.
PLAYS_PER_TASK = 16_384


def fit_perceptron(plays: DataFrame, max_iter: int, seed: int = 1) -> PipelineModel:
    """Fit a scaler and classifier pipeline on ``model_input`` and ``label_bin``.

    Every iteration is a full pass over the plays.
    """
    scaler = StandardScaler(inputCol="vector", outputCol="scaled", withMean=True)
    classifier = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        labelCol="label_bin",
        layers=[FLAT_INPUT_SIZE, *HIDDEN_LAYERS, NUM_BINS],
        maxIter=max_iter,
        seed=seed,
    )
    if (num_plays := plays.count()) > PLAYS_PER_TASK:
        row_hash = F.xxhash64(*plays.columns)
        repartitioned = plays.repartition(
            compute_num_tasks(plays.sparkSession, num_plays, PLAYS_PER_TASK), row_hash
        )
        plays = repartitioned.sortWithinPartitions(row_hash)
    return Pipeline(stages=[scaler, classifier]).fit(_with_vector(plays))


def with_pmf(plays: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``pmf`` column with the model's prediction for each ``model_input``."""
    forecasts = model.transform(_with_vector(plays))
    return forecasts.select(*plays.columns, vector_to_array("probability").alias("pmf"))


def _with_vector(plays: DataFrame) -> DataFrame:
    return plays.withColumn("vector", array_to_vector(plays["model_input"]))
