"""Predict feedback ratings from comment text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
)

LOWEST_RATING, HIGHEST_RATING = 1, 5
NUM_WORD_FEATURES = 2**16

# Additive smoothing per feature. Kept small because nearly all hash buckets are empty.
WORD_SMOOTHING = 0.001


def words(text: Column | str) -> Column:
    """Tokenise text in any script into lowercase words and symbols, such as emoji."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)


def has_valid_rating() -> Column:
    return col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def estimate_ratings(feedback: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_rating` for each comment outside the training set.

    A naive Bayes model is trained on comments that have a valid rating and are dated before
    `cutoff`. The prediction is the expected rating under the model's class probabilities.
    """
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        feedback.filter("comments IS NOT NULL").withColumn("words", words("comments"))
    )
    is_training = (has_valid_rating() & (col("feedbackdate") < cutoff)).eqNullSafe(True)
    train_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)

    ratings = sorted(
        row.rating for row in train_df.select("rating").distinct().collect()
    )
    if not ratings:
        midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
        return scoring_df.select("feedbackid", lit(midpoint).alias("predicted_rating"))
    labelled_df = train_df.withColumn(
        "label", array_position(lit(ratings), col("rating")) - 1
    )
    predictions = (
        NaiveBayes(smoothing=WORD_SMOOTHING).fit(labelled_df).transform(scoring_df)
    )

    probabilities = col("chances")
    expected_rating = sum(
        probabilities[index] * rating for index, rating in enumerate(ratings)
    )
    clamped_rating = least(
        greatest(expected_rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING)
    )
    return predictions.withColumn(
        "chances", vector_to_array(col("probability"))
    ).select("feedbackid", clamped_rating.alias("predicted_rating"))
