"""Shared helpers for fitting, saving and loading supervised models and extracting predicted probabilities."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources.store import TableStore

PRIOR_WEIGHT = 0.01


def fit(stages: Sequence, training_df: DataFrame) -> PipelineModel:
    """Fit a pipeline of `stages` on rows with a non-null `label`. The last stage should use the `weight` column.

    Two rows with null features, labelled 0 and 1, are added as a very weak prior, so the model is usable
    even if the training data is empty or contains only one class.
    """
    labelled_df = training_df.filter("label IS NOT NULL").withColumn(
        "weight", F.lit(1.0)
    )
    prior_df = training_df.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(PRIOR_WEIGHT).alias("weight")
    )
    return Pipeline(stages=list(stages)).fit(
        labelled_df.unionByName(prior_df, allowMissingColumns=True)
    )


def positive_probability() -> Column:
    """Return a fitted classifier's predicted probability for the positive class (label 1)."""
    return vector_to_array(F.col("probability"))[1]


def save_model(store: TableStore, name: str, model: PipelineModel) -> None:
    """Save a model to a new directory and, once it is fully written, commit it as the current version of `name`."""
    model_path = f"{store.root}/{name}/{uuid.uuid4().hex}"
    model.save(model_path)
    store.commit({}, {f"model:{name}": model_path})


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load the current version of the named model."""
    return PipelineModel.load(store.notes[f"model:{name}"])
