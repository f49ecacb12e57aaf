"""Schemas of the rating tables and of the typed rows loaded from delivered text."""

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("seq", T.LongType(), False),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("seq", T.LongType(), False),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType(), False),
])

# Raw lines of delivered files, one row per line.
DAT_LINES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Movie titles as people type them to ask for a movie.
TITLE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("typed_title", T.StringType()),
])

# Typed rows produced by loading delivered .dat lines; path and line_no
# identify the line each row came from.
USERS_LINES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

MOVIES_LINES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

RATINGS_LINES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

# Lines that failed their file's layout, kept for review.
QUARANTINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Per-zip mean ages as saved between the two stages of the youngest-zip job.
ZIPCODE_MEANS = T.StructType([
    T.StructField("zipcode", T.StringType()),
    T.StructField("avg_age", T.DoubleType()),
])

TABLES = {"users": USERS, "movies": MOVIES, "ratings": RATINGS, "dat_lines": DAT_LINES,
          "title_requests": TITLE_REQUESTS}
