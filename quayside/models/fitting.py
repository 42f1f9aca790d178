"""Shared helpers for supervised models: a time-based train/test split and scoring from saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import to_utc

# Models are trained on data before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = to_utc("2019-01-01")

# Feature hashing keeps the model size fixed as the data grows, without dropping any ID or word.
NUM_HASH_FEATURES = 2**18


def fit_and_save(stages: Sequence, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a pipeline, save it to ``path`` (which must not exist), and return the reloaded model."""
    Pipeline(stages=list(stages)).fit(train_df).save(path)
    return PipelineModel.load(path)


def with_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    label_col: str,
    tokens_col: str,
    path: str,
) -> DataFrame:
    """Add the probability that ``label_col`` is true, using logistic regression on token presence in ``tokens_col``.

    If the training data has no tokens or does not contain both classes, no model is fitted and
    every row gets the smoothed positive rate of the training data.
    """
    num_examples, num_positives, max_tokens = train_df.agg(
        F.count("*"), F.count_if(label_col), F.max(F.size(tokens_col))
    ).first()
    if num_positives in (0, num_examples) or not max_tokens:
        return df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )
    # Use the same prior for every weight regardless of dataset size, so rare IDs are regularized the most.
    regression = LogisticRegression(
        regParam=1 / num_examples, standardization=False, maxIter=60, tol=1e-4
    )
    hashing_tf = HashingTF(
        inputCol=tokens_col,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    model = fit_and_save(
        [hashing_tf, regression],
        train_df.withColumn("label", F.col(label_col).cast("double")),
        path,
    )
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
