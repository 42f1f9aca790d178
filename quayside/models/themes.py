"""LDA topic modelling of complaints (negative reviews)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models.sentiment import label_review_sentiment
from quayside.operators.dedup import top_n_per_key
from quayside.operators.joins import lookup
from quayside.plans.mart import Mart
from quayside.session import run_in_parallel, materialize

TOPIC_COUNTS = (2, 3, 4, 6, 8)
NUM_WORD_FEATURES = 2**15
HOLDOUT_FOLDS = 5
WORDS_PER_TOPIC = 8

# A vocabulary word must appear in at least this many complaints, with at least this lift over positive reviews.
MIN_COMPLAINTS = 2
MIN_LIFT = 2

# A comment is assigned its dominant topic plus any other topic with at least this weight.
MIN_WEIGHT = 0.25


def build_complaint_vocabulary(reviews: DataFrame) -> DataFrame:
    """Return each ``word`` that distinguishes complaints from positive reviews. This replaces a stop word list."""
    class_counts = F.count_if("is_negative").alias("complaints"), F.count_if(
        ~F.col("is_negative")
    ).alias("praise")
    num_negative, num_positive = reviews.agg(*class_counts).first()
    word_counts = (
        reviews.select(F.explode("words").alias("word"), "is_negative")
        .groupBy("word")
        .agg(*class_counts)
    )
    meets_min_lift = F.col("complaints") / max(num_negative, 1) >= MIN_LIFT * F.col(
        "praise"
    ) / max(num_positive, 1)
    return word_counts.filter(
        meets_min_lift & (F.col("complaints") >= MIN_COMPLAINTS)
    ).select("word")


def _hash_term_frequencies(documents: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
    ).transform(documents)


def _explode_topic_weights(model: LDAModel, documents: DataFrame) -> DataFrame:
    """Return one row per document and topic, adding the topic index (``theme``) and its ``weight``."""
    topic_weights = F.posexplode(vector_to_array("topicDistribution")).alias(
        "theme", "weight"
    )
    return model.transform(_hash_term_frequencies(documents)).select(
        *documents.columns, topic_weights
    )


def _compute_word_topic_mass(weights: DataFrame) -> DataFrame:
    """Sum each topic's weight over the documents containing each ``word``."""
    return (
        weights.withColumn("word", F.explode("words"))
        .groupBy("theme", "word")
        .agg(F.sum("weight").alias("mass"))
    )


def _completion_score(
    model: LDAModel, train_df: DataFrame, holdout_df: DataFrame
) -> float:
    """Return the log-likelihood of one masked word per held-out document, given the topics of its other words."""
    word_masses = materialize(
        _compute_word_topic_mass(_explode_topic_weights(model, train_df)), "word-masses"
    )
    masses_with_totals = word_masses.join(
        word_masses.groupBy("theme").agg(F.sum("mass").alias("total")), "theme"
    )
    target_word = F.element_at(
        "words", (F.pmod(F.hash("review_id"), F.size("words")) + 1).cast("int")
    )
    masked = holdout_df.withColumn("word", target_word).withColumn(
        "words", F.array_remove("words", F.col("word"))
    )
    likelihood_terms = lookup(
        _explode_topic_weights(model, masked.filter(F.size("words") > 0)),
        masses_with_totals,
        ["theme", "word"],
        "inner",
    )
    log_likelihoods = likelihood_terms.groupBy("review_id").agg(
        F.expr("ln(sum(weight * mass / total)) AS score")
    )
    return log_likelihoods.agg(F.sum("score")).first()[0] or 0.0


def fit_topic_model(documents: DataFrame, topic_counts: Sequence[int]) -> LDAModel:
    """Fit an LDA model for each topic count and return the one with the best held-out document completion score."""
    is_held_out = F.pmod(F.xxhash64("review_id"), F.lit(HOLDOUT_FOLDS)) == 0
    train_df = (
        documents
        if documents.filter(~is_held_out).isEmpty()
        else documents.filter(~is_held_out)
    )

    def fit_and_score(num_topics: int) -> tuple[float, LDAModel]:
        model = LDA(
            k=num_topics, maxIter=25, subsamplingRate=0.5, learningOffset=1.0, seed=0
        ).fit(_hash_term_frequencies(train_df))
        return _completion_score(model, train_df, documents.filter(is_held_out)), model

    return max(
        run_in_parallel(documents.sparkSession, fit_and_score, topic_counts).values(),
        key=lambda result: result[0],
    )[1]


def _summarize_topics(
    complaints: DataFrame, documents: DataFrame, model: LDAModel
) -> tuple[DataFrame, list[str]]:
    """Return each complaint's topic ``weights`` and each topic's top words."""
    doc_topics = materialize(_explode_topic_weights(model, documents), "theme-weights")
    top_words = top_n_per_key(
        _compute_word_topic_mass(doc_topics),
        ["theme"],
        [F.desc("mass"), F.col("word")],
        WORDS_PER_TOPIC,
        "place",
    )
    ranked_words = top_words.orderBy("place").collect()
    topic_labels = [
        " ".join(row.word for row in ranked_words if row.theme == topic)
        for topic in range(model.getK())
    ]
    mean_weights = F.array(
        *(
            F.avg(F.when(F.col("theme") == topic, F.col("weight")))
            for topic in range(len(topic_labels))
        )
    )

    word_masses = materialize(
        _compute_word_topic_mass(
            lookup(doc_topics.drop("words"), complaints, "review_id", "inner")
        ),
        "word-masses",
    )
    masses_with_totals = word_masses.join(
        word_masses.groupBy("word").agg(F.sum("mass").alias("total")), "word"
    )
    unmatched_complaints = lookup(
        complaints, documents.select("review_id"), "review_id", "anti"
    )
    inferred_topics = lookup(
        unmatched_complaints.withColumn("word", F.explode("words")),
        masses_with_totals,
        "word",
        "inner",
    )
    topic_weights = doc_topics.drop("words").union(
        inferred_topics.selectExpr("review_id", "theme", "mass / total")
    )
    complaint_weights = lookup(
        complaints,
        topic_weights.groupBy("review_id").agg(mean_weights.alias("weights")),
        "review_id",
    )
    return (
        complaint_weights.withColumn(
            "weights",
            F.coalesce("weights", F.lit(doc_topics.agg(mean_weights).first()[0])),
        ),
        topic_labels,
    )


def review_complaint_topics(
    spark: SparkSession, location: str, topic_counts: Sequence[int] = TOPIC_COUNTS
) -> DataFrame:
    """Return one row per complaint and assigned topic, with the topic's top words and its ``weight`` in the comment.

    A comment with no vocabulary words falls back to the topics associated with its own words, then to the
    average topic distribution. Topics are null only if the complaint vocabulary is empty.
    """
    reviews = materialize(
        label_review_sentiment(Mart.open(spark, location).silver("order_reviews")),
        "opinions",
    )
    complaints = reviews.filter("is_negative").select("review_id", "words")
    complaint_words = lookup(
        complaints.withColumn("word", F.explode("words")),
        build_complaint_vocabulary(reviews),
        "word",
        "semi",
    )
    documents = complaint_words.groupBy("review_id").agg(
        F.sort_array(F.collect_list("word")).alias("words")
    )
    documents = materialize(
        documents.sortWithinPartitions("review_id"), "complaint-words"
    )
    complaint_weights, topic_labels = (
        complaints.withColumn("weights", F.array().cast("array<double>")),
        [],
    )
    if not documents.isEmpty():
        complaint_weights, topic_labels = _summarize_topics(
            complaints, documents, fit_topic_model(documents, topic_counts)
        )

    def build_topic_struct(weight, index):
        label = F.lit(topic_labels).cast("array<string>")[index]
        return F.struct(
            (index + 1).alias("theme"),
            label.alias("theme_words"),
            weight.alias("weight"),
        )

    weight_threshold = F.least(F.array_max("weights"), F.lit(MIN_WEIGHT))
    topics = F.filter(
        F.transform("weights", build_topic_struct),
        lambda topic: topic.weight >= weight_threshold,
    )
    return complaint_weights.select("review_id", F.inline_outer(topics))
