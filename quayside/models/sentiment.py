"""Review sentiment classification from comment text alone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import is_not_blank, words
from quayside.models.fitting import TRAINING_CUTOFF, with_probability
from quayside.operators.dedup import ascending_nulls_last, first_per_key
from quayside.plans.mart import Mart
from quayside.session import materialize, scratch_path
from quayside.sources.feeds import LANDED_AT

COMMENT_COLUMN = "review_comment_message"
NEGATIVE_SCORES = (1, 2)
POSITIVE_SCORES = (4, 5)


def label_review_sentiment(reviews: DataFrame) -> DataFrame:
    """Return ``words`` and ``is_negative`` for each review's earliest ingested non-neutral record with a comment."""
    is_non_neutral = F.col("review_score").isin(*NEGATIVE_SCORES, *POSITIVE_SCORES)
    eligible_reviews = reviews.filter(
        F.col("review_id").isNotNull() & is_non_neutral & is_not_blank(COMMENT_COLUMN)
    )
    return first_per_key(
        eligible_reviews,
        ["review_id"],
        ascending_nulls_last(LANDED_AT, "review_score", COMMENT_COLUMN),
    ).select(
        "review_id",
        LANDED_AT,
        F.col("review_score").isin(*NEGATIVE_SCORES).alias("is_negative"),
        F.array_distinct(words(COMMENT_COLUMN)).alias("words"),
    )


def review_sentiment_model(
    spark: SparkSession,
    location: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that reviews ingested at or after ``cutoff`` are negative, training on earlier ones."""
    reviews = materialize(
        label_review_sentiment(Mart.open(spark, location).silver("order_reviews")),
        "opinions",
    )
    before_cutoff = F.col(LANDED_AT) < F.lit(cutoff)
    path = model_path or scratch_path(spark, "sentiment-model")
    train_df = reviews.filter(before_cutoff)
    test_df = reviews.filter(~before_cutoff)
    predictions = with_probability(
        test_df, "negative_probability", train_df, "is_negative", "words", path
    )
    return predictions.select("review_id", "is_negative", "negative_probability")
