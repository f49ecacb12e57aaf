"""End-to-end jobs from delivered ``.dat`` lines to written results.

Each job reads the lines, sets invalid lines aside in a quarantine table,
runs its analysis and writes its result under an output folder that must not
exist yet (by default a new folder under the shared folder).  The returned
DataFrame is the written result read back, or for ordered reports the
bounded rows the report was written from.

Output layouts (tab is ``\\t``):

* active users: ``{user_id}\\t{n_ratings}`` per line, no header.
* genres of titles: one line of comma-joined genres, or an empty file.
* youngest zip codes: stage one saves ``{zipcode}\\t{mean}``; the final
  result is the same layout, highest mean first.
* top raters report: header ``UserId Age Gender \\tCount\\t``, then
  ``{user_id} {age}\\t\\t{gender} \\t{count}`` per row.
* rating band: ``{movie_id}\\t{title}\\t{genres}\\t{mean as 0.00}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import analyses, schemas
from marquee.functions.tags import has_any_needle
from marquee.functions.text import whole_number_text
from marquee.operators.aggregates import latest_by_key, sorted_distinct_list
from marquee.operators.filters import filter_named_in, having_count_above
from marquee.plans.bands import rating_band
from marquee.plans.catalog import DEFAULT_REQUEST
from marquee.plans.common import ACTION_OR_DRAMA, movie_tags
from marquee.plans.profiles import youngest, zipcode_means
from marquee.session import fresh_path
from marquee.sources import tables
from marquee.sources.delivered import stored_rows, write_checked
from marquee.sources.tsv import scan_tsv, tsv_line, write_report, write_tsv

TOP_RATERS_HEADER = "UserId Age Gender \tCount\t"


def _load(spark: SparkSession, lines: DataFrame, out: str, *sources: str) -> dict[str, DataFrame]:
    """Check and type the sources' lines in one pass, stored under ``out/loaded``.

    Rejected lines stay in the same folder as the quarantine.
    """
    write_checked(lines, f"{out}/loaded", sources)
    return {s: stored_rows(spark, f"{out}/loaded", s) for s in sources}


def active_users_report(spark: SparkSession, lines: DataFrame, out: str, n: int = 50) -> DataFrame:
    ratings = _load(spark, lines, out, "ratings")["ratings"]
    active = having_count_above(ratings, ["user_id"], n, "n_ratings")
    write_tsv(active, f"{out}/result")
    return scan_tsv(spark, f"{out}/result", T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("n_ratings", T.LongType())]))


def active_users_job(spark: SparkSession, data_dir: str, n: int = 50,
                     out: str | None = None) -> DataFrame:
    """Users with more than n valid ratings lines, written as tab-separated text."""
    return active_users_report(spark, tables.dat_lines(spark, data_dir),
                               out or fresh_path(spark, "active-users"), n)


def genres_of_titles_report(spark: SparkSession, lines: DataFrame, out: str,
                            request: str = DEFAULT_REQUEST) -> DataFrame:
    movies = _load(spark, lines, out, "movies")["movies"]
    named = filter_named_in(movies.withColumn("seq", F.lit(0).cast("bigint")), "title", request)
    line = sorted_distinct_list(movie_tags(named), "genre", ",", "genres")
    write_report(line, f"{out}/result", F.col("genres"), [F.lit(0)])
    return spark.read.option("lineSep", "\n").text(f"{out}/result").select(
        F.col("value").alias("genres"))


def genres_of_titles_job(spark: SparkSession, data_dir: str, request: str = DEFAULT_REQUEST,
                         out: str | None = None) -> DataFrame:
    """Sorted distinct genres of valid movies lines named in the request, as one line."""
    return genres_of_titles_report(spark, tables.dat_lines(spark, data_dir),
                                   out or fresh_path(spark, "genres-of-titles"), request)


def youngest_zipcodes_report(spark: SparkSession, lines: DataFrame, out: str,
                             k: int = 105) -> DataFrame:
    users = _load(spark, lines, out, "users")["users"]
    write_tsv(zipcode_means(users).select("zipcode", "avg_age"), f"{out}/means")
    saved = scan_tsv(spark, f"{out}/means", schemas.ZIPCODE_MEANS)
    low = youngest(saved.where(F.col("avg_age").isNotNull()), k)
    write_report(low, f"{out}/result", tsv_line(["zipcode", "avg_age"]), [F.col("position")])
    return low


def youngest_zipcodes_job(spark: SparkSession, data_dir: str, k: int = 105,
                          out: str | None = None) -> DataFrame:
    """The k zip codes with the lowest mean age, via saved per-zip means."""
    return youngest_zipcodes_report(spark, tables.dat_lines(spark, data_dir),
                                    out or fresh_path(spark, "youngest-zipcodes"), k)


def top_raters_lines(spark: SparkSession, lines: DataFrame, out: str, k: int = 10) -> DataFrame:
    loaded = _load(spark, lines, out, "users", "ratings")
    ratings, users = loaded["ratings"], loaded["users"]
    rows = analyses.top_raters(ratings, users, k, "cut", [F.col("path"), F.col("line_no")])
    line = F.concat(F.col("user_id").cast("string"), F.lit(" "),
                    F.coalesce(whole_number_text("age"), F.lit("")), F.lit("\t\t"),
                    F.coalesce(F.col("gender"), F.lit("")), F.lit(" \t"),
                    F.col("n_ratings").cast("string"))
    write_report(rows, f"{out}/report", line, [F.col("position")], header=TOP_RATERS_HEADER)
    return rows


def top_raters_report_job(spark: SparkSession, data_dir: str, k: int = 10,
                          out: str | None = None) -> DataFrame:
    """A one-file report of the k most active raters under a fixed header."""
    return top_raters_lines(spark, tables.dat_lines(spark, data_dir),
                            out or fresh_path(spark, "top-raters"), k)


def rating_band_lines(spark: SparkSession, lines: DataFrame, out: str, gender: str = "M",
                      needles=ACTION_OR_DRAMA, lo: float = 4.4, hi: float = 4.7) -> DataFrame:
    loaded = _load(spark, lines, out, "users", "movies", "ratings")
    users, movies, ratings = loaded["users"], loaded["movies"], loaded["ratings"]
    audience = users.where(F.col("gender") == F.lit(gender)).select("user_id").distinct()
    qualifying = latest_by_key(
        movies.where(has_any_needle("genres", needles)).select("movie_id", "title", "genres",
                                                               "path", "line_no"),
        ["movie_id"], [F.col("path"), F.col("line_no")])
    band = rating_band(ratings, audience, qualifying, lo, hi).select(
        "movie_id", "title", "genres", "avg_rating", "position")
    write_tsv(band.select("movie_id", "title", "genres", "avg_rating"), f"{out}/result")
    return band


def movies_in_rating_band_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Action or Drama movies with a male-user mean in [4.4, 4.7], from delivered lines."""
    return rating_band_lines(spark, tables.dat_lines(spark, data_dir),
                             out or fresh_path(spark, "rating-band"))



def _from_lines(ingest_sql: str) -> str:
    return f"({ingest_sql})"


def _equivalent_sql():
    from marquee.plans.delivery import INGEST_MOVIES_SQL, INGEST_RATINGS_SQL, INGEST_USERS_SQL
    from marquee.plans.common import tags_sql
    users, movies, ratings = (_from_lines(INGEST_USERS_SQL), _from_lines(INGEST_MOVIES_SQL),
                              _from_lines(INGEST_RATINGS_SQL))
    active = f"""
SELECT user_id, count(*) AS n_ratings FROM {ratings} GROUP BY user_id HAVING count(*) > 50
"""
    genres = f"""
SELECT string_agg(genre, ',' ORDER BY genre) AS genres
FROM (SELECT DISTINCT unnest({tags_sql()}) AS genre FROM {movies}
      WHERE genres IS NOT NULL AND contains('{DEFAULT_REQUEST}', title))
HAVING count(*) > 0
"""
    youngest_sql = f"""
SELECT zipcode, avg_age, row_number() OVER (ORDER BY avg_age DESC, zipcode) AS position
FROM (SELECT zipcode, avg(age) AS avg_age FROM {users}
      GROUP BY zipcode ORDER BY avg_age, zipcode LIMIT 105)
"""
    top = f"""
WITH u AS (SELECT * FROM {users}
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY path DESC, line_no DESC) = 1),
counts AS (SELECT user_id, count(*) AS n_ratings FROM {ratings} GROUP BY user_id),
top AS (SELECT user_id, n_ratings,
               row_number() OVER (ORDER BY n_ratings DESC, CAST(user_id AS VARCHAR)) AS position
        FROM counts ORDER BY position LIMIT 10)
SELECT user_id, age, gender, n_ratings, position FROM top LEFT JOIN u USING (user_id)
"""
    band = f"""
WITH q AS (SELECT * FROM {movies} WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
           QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY path DESC, line_no DESC) = 1),
r AS (SELECT * FROM {ratings}),
b AS (
  SELECT movie_id, q.title, q.genres, printf('%.2f', avg(r.rating)) AS avg_rating
  FROM r JOIN q USING (movie_id)
  WHERE r.user_id IN (SELECT user_id FROM {users} WHERE gender = 'M')
  GROUP BY movie_id, q.title, q.genres
  HAVING avg(r.rating) BETWEEN 4.4::DOUBLE AND 4.7::DOUBLE)
SELECT *, row_number() OVER (ORDER BY CAST(movie_id AS VARCHAR) || 'M') AS position FROM b
"""
    return active, genres, youngest_sql, top, band


(ACTIVE_USERS_JOB_SQL, GENRES_OF_TITLES_JOB_SQL, YOUNGEST_ZIPCODES_JOB_SQL,
 TOP_RATERS_REPORT_JOB_SQL, MOVIES_IN_RATING_BAND_JOB_SQL) = _equivalent_sql()
