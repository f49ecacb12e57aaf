"""Analyses of the movie catalogue: genre tags, title lookups and the current catalogue.

The catalogue is small next to the ratings, but every function here is
still a distributed plan: tags are exploded per row and deduplicated with a
shuffle, and only already-distinct values ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.tags import distinct_genre_tags
from marquee.operators.aggregates import distinct_values, sorted_distinct_list
from marquee.operators.filters import filter_any_tag, filter_named_in
from marquee.plans.common import ACTION_OR_DRAMA, current_movies, movie_tags, tags_sql
from marquee import schemas
from marquee.session import fresh_path
from marquee.sources import tables
from marquee.sources.versioned import merge_latest

# Titles the genre lookups ask about by default: two catalogue titles joined
# by a comma, as a request string names them.
DEFAULT_REQUEST = "Lantern Bay (1994),The Copper Kettle (1988)"
DEFAULT_TITLES = ("Lantern Bay (1994)", "The Copper Kettle (1988)")


def genre_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct genre tags used anywhere in the catalogue."""
    return distinct_values(movie_tags(tables.movies(spark, data_dir)), ["genre"])


GENRE_CATALOG_SQL = f"""
SELECT DISTINCT unnest({tags_sql()}) AS genre FROM movies WHERE genres IS NOT NULL
"""


def all_genres_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct tags, ascending by code point, joined with commas."""
    return sorted_distinct_list(movie_tags(tables.movies(spark, data_dir)), "genre", ",", "genres")


ALL_GENRES_LINE_SQL = f"""
SELECT string_agg(genre, ',' ORDER BY genre) AS genres
FROM (SELECT DISTINCT unnest({tags_sql()}) AS genre FROM movies WHERE genres IS NOT NULL)
HAVING count(*) > 0
"""


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag of each movie row (repeats kept)."""
    return movie_tags(tables.movies(spark, data_dir))


MOVIE_GENRE_PAIRS_SQL = f"""
SELECT movie_id, seq, unnest({tags_sql()}) AS genre FROM movies WHERE genres IS NOT NULL
"""


def tag_pairs(movies: DataFrame) -> DataFrame:
    """Movies per unordered pair of distinct non-empty tags of the current catalogue.

    Pairs are formed inside each movie's own (short) tag array with array
    functions, then counted with a partial aggregate.
    """
    tags = F.array_sort(F.array_distinct(F.filter(distinct_genre_tags("genres"),
                                                  lambda t: t != F.lit(""))))
    per_movie = current_movies(movies, ["genres"]).select("movie_id", tags.alias("tags"))
    pairs = F.flatten(F.transform(
        "tags",
        lambda a, i: F.transform(F.slice("tags", i + 2, F.greatest(F.size("tags") - i - 1, F.lit(0))),
                                 lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = per_movie.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
    return exploded.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current catalogue movies carry each pair of tags together."""
    return tag_pairs(tables.movies(spark, data_dir))


GENRE_PAIR_COUNTS_SQL = f"""
WITH cur AS (
  SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1),
tags AS (
  SELECT DISTINCT movie_id, unnest({tags_sql()}) AS genre FROM cur WHERE genres IS NOT NULL),
named AS (SELECT * FROM tags WHERE genre <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM named a JOIN named b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""


def genres_of_matching(movies: DataFrame, request, match: str = "substring") -> DataFrame:
    """Sorted distinct tags of every movie row named in the request, as one line."""
    named = filter_named_in(movies, "title", request, match)
    return sorted_distinct_list(movie_tags(named), "genre", ",", "genres")


def genres_of_titles(spark: SparkSession, data_dir: str, request: str = DEFAULT_REQUEST) -> DataFrame:
    """Genres of every movie row whose title occurs inside the request string."""
    return genres_of_matching(tables.movies(spark, data_dir), request, "substring")


GENRES_OF_TITLES_SQL = f"""
SELECT string_agg(genre, ',' ORDER BY genre) AS genres
FROM (SELECT DISTINCT unnest({tags_sql()}) AS genre FROM movies
      WHERE genres IS NOT NULL AND contains('{DEFAULT_REQUEST}', title))
HAVING count(*) > 0
"""


def genres_of_titles_exact(spark: SparkSession, data_dir: str,
                           titles=DEFAULT_TITLES) -> DataFrame:
    """Genres of every movie row whose title equals one of the titles."""
    return genres_of_matching(tables.movies(spark, data_dir), list(titles), "exact")


GENRES_OF_TITLES_EXACT_SQL = f"""
SELECT string_agg(genre, ',' ORDER BY genre) AS genres
FROM (SELECT DISTINCT unnest({tags_sql()}) AS genre FROM movies
      WHERE genres IS NOT NULL AND title IN ('{DEFAULT_TITLES[0]}', '{DEFAULT_TITLES[1]}'))
HAVING count(*) > 0
"""


def movies_named_in_request(spark: SparkSession, data_dir: str,
                            request: str = DEFAULT_REQUEST) -> DataFrame:
    """Movie rows whose title occurs inside the request string."""
    return filter_named_in(tables.movies(spark, data_dir), "title", request, "substring")


MOVIES_NAMED_IN_REQUEST_SQL = f"""
SELECT movie_id, title, genres, seq FROM movies WHERE contains('{DEFAULT_REQUEST}', title)
"""


def action_or_drama_movies(spark: SparkSession, data_dir: str,
                           needles=ACTION_OR_DRAMA) -> DataFrame:
    """Movie rows whose genres contain Action or Drama, each row once."""
    return filter_any_tag(tables.movies(spark, data_dir), "genres", needles)


ACTION_OR_DRAMA_MOVIES_SQL = """
SELECT movie_id, title, genres, seq FROM movies
WHERE contains(genres, 'Action') OR contains(genres, 'Drama')
"""


def merge_catalog_rows(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Merge catalogue rows into the stored current catalogue at ``table``.

    Per movie_id the row with the greatest seq wins; an earlier row never
    overwrites a later one, whatever order the batches come in.
    """
    return merge_latest(spark, table, rows.select(*schemas.MOVIES.fieldNames()), ["movie_id"],
                        [F.col("seq")])


def upsert_movie_catalog(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the movies rows into the current catalogue table and return it."""
    return merge_catalog_rows(spark, table or fresh_path(spark, "catalogue"),
                              tables.movies(spark, data_dir))


UPSERT_MOVIE_CATALOG_SQL = """
SELECT movie_id, title, genres, seq FROM movies
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1
"""
