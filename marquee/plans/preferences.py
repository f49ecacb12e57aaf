"""What users think of movies, with the habits of the raters taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.least_squares import rater_adjusted_scores
from marquee.operators.tastes import learn_tastes, predicted, recommended
from marquee.plans.activity import latest_ratings
from marquee.session import fresh_path
from marquee.sources import tables

HELD_OUT_FROM = "2021-07-01 00:00:00+00:00"


def finite_current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie, where it is a number."""
    current = latest_ratings(ratings)
    return current.where(F.abs("rating") < float("inf"))  # leaves out nulls; NaN is above every number


def rater_adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie scores with the leniency or strictness of their raters taken out.

    Scores and user offsets together minimise the squared errors of all current
    ratings plus ten times the squared offsets.
    """
    rated = finite_current_ratings(tables.ratings(spark, data_dir))
    return rater_adjusted_scores(rated, "movie_id", "user_id", "rating", penalty=10.0)


def _named(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.col("user_id").alias("rater"), F.col("movie_id").alias("item"), F.col("rating").alias("value"))


def recommend_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every rater, the ``k`` catalogue movies they have not rated and would probably rate highest."""
    ratings = tables.ratings(spark, data_dir)
    tastes = learn_tastes(_named(finite_current_ratings(ratings)))
    known = ratings.select(F.col("user_id").alias("rater"), F.col("movie_id").alias("item"))
    found = recommended(tastes, tables.movies(spark, data_dir).select("movie_id"), known, k)
    return found.toDF("user_id", "movie_id", "predicted_rating", "position")


def prediction_errors(predictions: DataFrame, mean: float) -> DataFrame:
    """Root mean square errors in one row: of the predictions, and of always saying ``mean``."""
    def error(guess):
        return F.sqrt(F.avg((guess - F.col("rating")) ** 2))
    return predictions.agg(F.count(F.lit(1)).alias("n_ratings"), error(F.col("predicted_rating")).alias("error"), error(F.lit(mean)).alias("error_of_mean"))


def predict_later_ratings(spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM, report: str | None = None) -> DataFrame:
    """Predict the current ratings given since ``held_out_from`` from those given before.

    Writes the error of the predictions beside that of the mean rating to
    ``report``, a new folder (by default under the shared folder).
    """
    rated = finite_current_ratings(tables.ratings(spark, data_dir))
    later = F.coalesce(F.col("rated_at") >= F.lit(held_out_from).cast("timestamp"), F.lit(False))
    tastes = learn_tastes(_named(rated.where(~later)))
    found = predicted(tastes, rated.where(later).select("user_id", "movie_id", "rating"), "user_id", "movie_id", "predicted_rating").checkpoint()
    prediction_errors(found, tastes.mean).write.parquet(report or fresh_path(spark, "prediction-errors"))
    return found.select("user_id", "movie_id", "rating", "predicted_rating")
