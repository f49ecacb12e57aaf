"""Streaming jobs: ingest, running counts, deduplication, current profiles, rating band.

Each ``start_*`` function starts one query and returns it.  ``trigger``
defaults to processing everything available and stopping, which is how a
scheduled run catches up; pass ``{"processingTime": "1 minute"}`` to run
continuously.  ``checkpoint`` must be a durable shared folder, one per job.

By default all files that have arrived form one micro-batch; ``max_files``
splits a large arrival into several.  No job depends on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions.text import format_decimal
from marquee.plans.activity import utc_date
from marquee.operators.joins import fits_broadcast
from marquee.sources.delivered import checked_typed, typed_columns
from marquee.streaming.sinks import changelog_writer, current_rows

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
PROFILE_COLUMNS = ["user_id", "gender", "age", "occupation", "zipcode", "seq"]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def read_arriving(spark: SparkSession, landing: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land under ``landing`` (one level of folders)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{landing.rstrip('/')}/*")


# -- Ingest of delivered ratings lines -------------------------------------------------------

def start_ratings_ingest(spark: SparkSession, landing: str, table: str, quarantine: str,
                         checkpoint: str, trigger: dict | None = None, max_files: int | None = None):
    """Parse arriving delivered lines into the typed ratings table.

    Lines of files routed to ratings are validated as the batch loader does;
    valid rows go to ``table`` and rejected lines to ``quarantine``, both per
    micro-batch folder, so a replayed batch replaces its own output.  The
    file source's checkpoint records which files each batch read, so after a
    restart every line is written exactly once.
    """
    lines = read_arriving(spark, landing, schemas.DAT_LINES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = checked_typed(batch, "ratings").persist()
        (checked.where(F.col("outcome") == "valid")
         .select(*typed_columns("ratings"), "path", "line_no")
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))
        (checked.where(F.col("outcome") == "rejected")
         .select("path", "line_no", "source", "line", "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        checked.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def ingested_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The typed ratings table written by :func:`start_ratings_ingest`."""
    return spark.read.parquet(table).select(*schemas.RATINGS_LINES.fieldNames())


# -- Running count per user ------------------------------------------------------------------

def start_user_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      trigger: dict | None = None, max_files: int | None = None):
    """Keep a running count of rating rows per user (state kept in the checkpoint)."""
    ratings = read_arriving(spark, landing, schemas.RATINGS, max_files)
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def users_above(spark: SparkSession, out: str, n: int = 50) -> DataFrame:
    return current_rows(spark, out, ["user_id"]).where(F.col("n_ratings") > F.lit(n))


# -- Daily counts per movie with a lateness rule ---------------------------------------------

def start_daily_movie_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             lateness_hours: int = 24, trigger: dict | None = None,
                             max_files: int | None = None):
    """Daily rating counts per movie, not counting rows that arrive too late.

    A row is late when ``ingested_at`` is more than ``lateness_hours`` after
    ``rated_at``; late rows and rows without ``rated_at`` are not counted.
    Every micro-batch writes its own counts, and how many of its rows were
    late, to its own folder, which a replay replaces.  No row is judged by
    the times of other rows, so one dated in the future harms no other.
    """
    late = F.unix_micros("ingested_at") - F.unix_micros("rated_at") > lateness_hours * 3_600_000_000
    write_rows = changelog_writer(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("rated_at").isNotNull()).select(
            late.alias("late"), F.when(~late, F.col("movie_id")).alias("movie_id"), F.when(~late, utc_date("rated_at")).alias("day"))
        write_rows(dated.groupBy("late", "movie_id", "day").agg(F.count(F.lit(1)).alias("n")), batch_id)

    writer = (read_arriving(spark, landing, schemas.RATINGS, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def late_rows_seen(spark: SparkSession, out: str) -> int:
    """Late rows left out of the daily counts so far, over all runs."""
    return spark.read.parquet(out).where("late").agg(F.sum("n")).first()[0] or 0


def daily_movie_counts(spark: SparkSession, out: str) -> DataFrame:
    """``movie_id, day, n`` over all batches so far."""
    return spark.read.parquet(out).where("NOT late").groupBy("movie_id", "day").agg(F.sum("n").alias("n"))


# -- Deduplication of re-delivered rows ------------------------------------------------------

def start_dedup_ratings(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        trigger: dict | None = None, max_files: int | None = None):
    """Pass each distinct ratings row once, dropping exact re-deliveries.

    Rows are stored by batch and by the UTC day of ``ingested_at``.  An exact
    repeat has the same ``ingested_at``, so each batch is compared with the
    stored rows of its own days only, however late or out of order it comes.
    A replayed batch leaves out, and then replaces, what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*RATING_COLUMNS).distinct().withColumn("ingested_day", utc_date("ingested_at"))
        if batch_id > 0:
            stored = (batch.sparkSession.read.schema(T.StructType([*new.schema, T.StructField("batch_id", T.LongType())])).parquet(table)
                      .where(F.col("batch_id") != batch_id))
            days = [r[0] for r in new.select("ingested_day").distinct().collect()]
            seen = stored.where(F.col("ingested_day").isin(days)).drop("batch_id").alias("seen")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in new.columns]
            new = new.alias("new").join(seen, same, "left_anti")
        new.write.mode("overwrite").partitionBy("ingested_day").parquet(f"{table}/batch_id={batch_id}")

    writer = (read_arriving(spark, landing, schemas.RATINGS, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# -- Current profile per user ----------------------------------------------------------------

def start_current_profiles(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           trigger: dict | None = None, max_files: int | None = None):
    """Keep, per user_id, the profile row with the greatest seq seen so far.

    Rows may arrive in any order; a row with a smaller seq never replaces a
    stored one because the state keeps the maximum.
    """
    users = read_arriving(spark, landing, schemas.USERS, max_files)
    others = [c for c in PROFILE_COLUMNS if c != "user_id"]
    best = users.groupBy("user_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("seq")).alias("_row"))
    flat = best.select("user_id", *[F.col("_row")[c].alias(c) for c in others])
    writer = (flat.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def current_profiles_table(spark: SparkSession, out: str) -> DataFrame:
    return current_rows(spark, out, ["user_id"]).select(*PROFILE_COLUMNS)


# -- Rating band maintained from the stream --------------------------------------------------

def start_rating_band(spark: SparkSession, landing: str, audience_ids: DataFrame,
                      movies: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None, max_files: int | None = None):
    """Keep per-movie sums and counts of audience ratings on qualifying movies.

    ``audience_ids`` (user_id) and ``movies`` (movie_id, title, genres, unique
    per movie_id) are fixed tables joined to the stream; each is broadcast
    only if measured small.
    """
    ratings = read_arriving(spark, landing, schemas.RATINGS, max_files)
    ids = audience_ids.select("user_id")
    ids = F.broadcast(ids) if fits_broadcast(ids) else ids.hint("merge")
    dims = movies.select("movie_id", "title", "genres")
    dims = F.broadcast(dims) if fits_broadcast(dims) else dims.hint("merge")
    kept = (ratings.where(F.col("rating").isNotNull())
            .join(ids, "user_id", "left_semi")
            .join(dims, "movie_id", "inner"))
    sums = kept.groupBy("movie_id", "title", "genres").agg(F.sum("rating").alias("rating_sum"),
                                                           F.count(F.lit(1)).alias("n"))
    writer = (sums.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def band_of(spark: SparkSession, out: str, lo: float = 4.4, hi: float = 4.7) -> DataFrame:
    """The current band: movies whose mean is in [lo, hi], the mean shown with two decimals."""
    sums = current_rows(spark, out, ["movie_id"])
    mean = F.col("rating_sum") / F.col("n")
    return (sums.where(mean.between(F.lit(float(lo)), F.lit(float(hi))))
            .select("movie_id", "title", "genres", format_decimal(mean).alias("avg_rating")))
