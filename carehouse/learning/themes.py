"""Detection of recurring themes in feedback comments, with rating statistics per theme."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from carehouse.learning.comments import has_valid_rating, words
from carehouse.operators.graphs import (
    label_propagation,
    with_degrees,
    with_endpoint_values,
)
from carehouse.operators.skew import skew_join
from carehouse.sources.folders import materialize

LOW_RATING_THRESHOLD = 2
LOW_RATING_SHARE_SQL = "try_divide(sum(low_ratings), sum(ratings))"

# Minimum number of comments that must contain a term, regardless of corpus size.
MIN_TERM_FREQUENCY = 2

# Minimum ratio of observed to expected co-occurrences for two terms to be linked.
MIN_LIFT = 1.5

TERMS_PER_THEME = 8

# Tokens left over from "n/a" and similar placeholder comments.
PLACEHOLDER_WORDS = ["n", "na", "null"]


def recurring_themes(feedback: DataFrame, language: str = "english") -> DataFrame:
    """Return one row per theme, ordered by descending share of low ratings.

    A theme is a community in the term co-occurrence graph; `terms` lists its most frequent terms.
    The number of themes is inferred from the data. A comment counts towards every theme it shares
    a term with. `low_rating_lift` is the theme's share of low ratings divided by that of all
    comments with at least one term. Comments without a recurring term are counted in a final row
    with a null theme.
    """
    distinct_comments = materialize(_aggregate_comments(feedback, language))
    baseline_low_share = (
        distinct_comments.filter("size(terms) > 0")
        .selectExpr(LOW_RATING_SHARE_SQL)
        .first()[0]
    )

    comment_terms = distinct_comments.withColumn("node", explode("terms")).drop("terms")
    term_counts = comment_terms.groupBy("node").agg(F.sum("comments").alias("count"))
    vocabulary = materialize(term_counts.filter(col("count") >= MIN_TERM_FREQUENCY))
    communities = label_propagation(
        vocabulary.select("node"),
        _build_cooccurrence_edges(distinct_comments, vocabulary),
    )
    theme_terms = materialize(communities.join(vocabulary, "node"))
    comment_themes = (
        skew_join(comment_terms, theme_terms, ["node"])
        .select("wording_id", "community")
        .distinct()
    )
    rating_stats = (
        distinct_comments.join(comment_themes, "wording_id", "left")
        .groupBy("community")
        .agg(
            expr("sum(comments) AS comments"),
            expr("try_divide(sum(points), sum(ratings)) AS avg_rating"),
            expr(LOW_RATING_SHARE_SQL).alias("low_rating_share"),
        )
    )
    return (
        _name_themes(theme_terms)
        .join(rating_stats, "community", "right")
        .drop("community")
        .withColumn(
            "low_rating_lift", try_divide("low_rating_share", lit(baseline_low_share))
        )
        .orderBy(isnull("theme"), desc("low_rating_share"), desc("comments"), "theme")
    )


def _aggregate_comments(feedback: DataFrame, language: str) -> DataFrame:
    """Return one row per distinct comment with its `terms`, frequency and rating aggregates."""
    rating = when(has_valid_rating(), col("rating"))
    grouped_by_text = feedback.filter("comments IS NOT NULL").groupBy(
        col("comments").alias("text")
    )
    comment_stats = grouped_by_text.agg(
        F.min("feedbackid").alias("wording_id"),
        count("*").alias("comments"),
        count(rating).alias("ratings"),
        F.sum(rating).alias("points"),
        count_if(rating <= LOW_RATING_THRESHOLD).alias("low_ratings"),
    )
    stop_words = StopWordsRemover.loadDefaultStopWords(language) + PLACEHOLDER_WORDS
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words
    )
    tokenized = remover.transform(comment_stats.withColumn("words", words("text")))
    return tokenized.withColumn("terms", sort_array(array_distinct("terms"))).drop(
        "text", "words"
    )


def _build_cooccurrence_edges(
    distinct_comments: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return edges between vocabulary terms that co-occur significantly more than expected."""
    # Each comment is a single row, so generate its term pairs one source term at a time.
    pair_counts = (
        distinct_comments.selectExpr(
            "comments", "terms", "posexplode(terms) AS (place, source)"
        )
        .selectExpr(
            "comments",
            "source",
            "explode(slice(terms, place + 2, size(terms))) AS target",
        )
        .groupBy("source", "target")
        .agg(F.sum("comments").alias("weight"))
    )
    edges = materialize(
        with_endpoint_values(pair_counts, vocabulary, "count").select(
            *pair_counts.columns
        )
    )
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    expected_weight = col("source_degree") / (2 * total_weight) * col("target_degree")
    # Add three standard deviations to avoid spurious edges between rare terms.
    threshold = MIN_LIFT * expected_weight + 3 * sqrt(expected_weight)
    return with_degrees(edges).filter(col("weight") > threshold).select(*edges.columns)


def _name_themes(theme_terms: DataFrame) -> DataFrame:
    """Return each community's most frequent term as `theme` and its top terms as `terms`."""
    frequency_window = Window.partitionBy("community").orderBy(desc("count"), "node")
    return (
        theme_terms.withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= TERMS_PER_THEME)
        .groupBy("community")
        .agg(sort_array(collect_list(struct("place", "node"))).alias("top"))
        .selectExpr(
            "community", "top[0].node AS theme", "array_join(top.node, ', ') AS terms"
        )
    )
