"""Category prediction for uncategorized products."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.fitting import fit_and_save
from quayside.plans.mart import Mart
from quayside.plans.silver import PRODUCT_COUNTS, PRODUCT_MEASUREMENTS
from quayside.session import scratch_path

CATEGORY_COLUMN = "product_category_name"

# A product is held out for testing if the MD5 of its ID starts with one of these digits (about 3/16 of products).
HELD_OUT_DIGITS = ("0", "1", "2")


def fit_category_model(train_df: DataFrame, path: str) -> PipelineModel:
    """Fit Gaussian naive Bayes on seven log-transformed product features, imputing nulls with the mean."""
    log_exprs = {
        f"log_{column}": f"log1p(abs(double({column})))"
        for column in (*PRODUCT_COUNTS, *PRODUCT_MEASUREMENTS)
    }
    means = train_df.selectExpr(
        *(f"coalesce(avg({expr}), 0)" for expr in log_exprs.values())
    ).first()
    imputed_sql = ", ".join(
        f"coalesce({expr}, double({mean!r})) AS {name}"
        for (name, expr), mean in zip(log_exprs.items(), means)
    )
    label_indexer = StringIndexer(inputCol=CATEGORY_COLUMN, outputCol="label").fit(
        train_df
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {imputed_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(log_exprs), outputCol="features"),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return fit_and_save(stages, label_indexer.transform(train_df), path)


def product_category_model(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Predict categories for uncategorized products (role 'missing') and an evaluation holdout (role 'test')."""
    is_held_out = F.substring(F.md5("product_id"), 1, 1).isin(*HELD_OUT_DIGITS)
    role = F.when(F.isnull(CATEGORY_COLUMN), "missing").when(is_held_out, "test")
    products = Mart.open(spark, location).silver("products").withColumn("role", role)
    train_df = products.filter(F.isnull("role"))
    inference_df = products.filter(F.isnotnull("role"))
    if train_df.isEmpty():
        predictions = inference_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        predictions = fit_category_model(
            train_df, model_path or scratch_path(spark, "category-model")
        ).transform(inference_df)
    return predictions.select(
        "product_id", "role", CATEGORY_COLUMN, "predicted_category"
    )
