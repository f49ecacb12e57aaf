"""Finding phrases in a corpus with a positional inverted index.

The index lists, for every term of interest, each document and position it
stands at.  A phrase is looked up from its rarest terms: their lists, shifted
by each term's offset in the phrase, are intersected first, which leaves few
places; only there are the lists of all other terms consulted.  With ``slop``,
terms may stand that many words away from their place.

Everything runs as DataFrame operations.  Texts are split where they are read
and never shuffled, and terms that no phrase uses are left out of the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import store
from marquee.operators.joins import join_lookup

# Words are runs of digits, ASCII letters and all characters outside ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands after the last word of every document; its position is the word count.  No word contains it.
END, END_ID = "\n", -1


def words_of(text: Column) -> Column:
    """The words of a text as an array, letters as they are; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` words of each item: ``item_id, start, terms``.

    An item with fewer words, but not none, is one window.  A-Z become a-z.
    """
    words = words_of(F.translate("text", UPPER, LOWER))
    last = F.greatest(F.size("words") - length, F.lit(0))
    return (items.select("item_id", words.alias("words")).where(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
            .select("item_id", "start", F.slice("words", F.col("start") + 1, F.lit(length)).alias("terms")))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term_id, doc_id, pos`` of the given terms (``term, term_id``).

    Every document also has one posting of ``END_ID`` at its word count.
    """
    ending = docs.sparkSession.createDataFrame([(END, END_ID)], "term string, term_id long")
    keyed = terms.select("term", "term_id").union(ending).withColumn("key", F.lower("term"))
    places = (docs.select("doc_id", F.posexplode(F.array_append(words_of(F.col("text")), F.lit(END))).alias("pos", "word"))
              .withColumn("key", F.lower("word")))
    # lower() also changes letters outside A-Z, so matches are confirmed with A-Z alone in lower case.
    same = (F.col("word") == F.col("term")) | (F.translate("word", UPPER, LOWER) == F.col("term"))
    return store(join_lookup(places, keyed, "key").where(same).select("term_id", "doc_id", "pos"), "postings")


def find_windows(postings: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Where windows occur: ``doc_id, item_id, start, pos, last`` (the first and last place of their words).

    ``windows`` has ``item_id, start, terms``, the terms as ids.
    """
    shift = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    counts = postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("held"))
    ranked = (windows.select("*", F.posexplode("terms").alias("k", "term_id")).join(counts, "term_id", "left")
              .groupBy("item_id", "start", "terms")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("held", F.lit(0)).alias("held"), (F.col("start") + F.col("k")).alias("j"), "term_id"))).alias("r"))
              .where("r[0].held > 0"))
    rarest = store(ranked.select("item_id", "start", "terms", F.col("r")[0].alias("first"),
                                 F.coalesce(F.try_element_at("r", F.lit(2)), F.col("r")[0]).alias("second")), "windows")

    def shifted(which: str) -> DataFrame:
        """The postings of the windows' rarest terms, as the position where the item itself would begin."""
        seeds = rarest.select("item_id", F.col(f"{which}.j").alias(which), F.col(f"{which}.term_id").alias("term_id")).distinct()
        return join_lookup(postings, seeds, "term_id").select("doc_id", "item_id", (F.col("pos") - F.col(which)).alias("begin"), which)

    def spread(seeds: DataFrame) -> DataFrame:
        return seeds.withColumn("begin", F.explode(F.sequence(F.col("begin") - slop, F.col("begin") + slop))) if slop else seeds

    both = spread(shifted("first")).join(spread(shifted("second")), ["doc_id", "item_id", "begin"]).distinct()
    places = rarest.select("item_id", "start", "terms", F.col("first.j").alias("first"), F.col("second.j").alias("second"))
    found = store(join_lookup(both, places, ["item_id", "first", "second"])
                  .select("doc_id", "item_id", "start", "terms", (F.col("begin") + F.col("start")).alias("at")), "candidate-places")
    wanted = found.select("doc_id", "item_id", "start", "at", F.size("terms").alias("length"), F.posexplode("terms").alias("k", "term_id"))
    wanted = (wanted.select("*", shift.alias("away")) if slop else wanted.withColumn("away", F.lit(0))) \
        .withColumn("pos", F.col("at") + F.col("k") + F.col("away"))
    keys = ["doc_id", "pos", "term_id"]
    present = store(join_lookup(postings, store(wanted.select(*keys).distinct(), "wanted-postings"), keys, "left_semi"), "present-postings")
    return (wanted.join(present.distinct(), keys).groupBy("doc_id", "item_id", "start", "at", "length")
            .agg(F.count_distinct("k").alias("n"), F.min("pos").alias("pos"), F.max("pos").alias("last")).where("n = length")
            .select("doc_id", "item_id", "start", "pos", "last"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """How much of each document also stands in benchmark items.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are not read.  Returns ``doc_id``; ``n_words``; ``n_hit``, its words
    inside any occurrence of an item's window; ``items``, the ids found, as
    sorted strings.  Null texts have no words.  Rows without an id are counted
    but not searched; rows that repeat an id must repeat its text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = store(item_windows(items.select("item_id", "text"), window), "item-windows")
    terms = store(windows.select(F.explode("terms").alias("term")).distinct().withColumn("term_id", F.monotonically_increasing_id()), "terms")
    numbered = (windows.select("item_id", "start", F.posexplode("terms").alias("k", "term")).join(terms, "term")
                .groupBy("item_id", "start").agg(F.array_sort(F.collect_list(F.struct("k", "term_id"))).alias("t"))
                .select("item_id", "start", F.col("t.term_id").alias("terms")))
    postings = build_index(docs, terms)
    found = store(find_windows(postings, numbered, slop), "found-windows")
    hit = (found.select("doc_id", F.explode(F.sequence("pos", "last")).alias("pos")).distinct()
           .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    named = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    lengths = postings.where(F.col("term_id") == END_ID).select("doc_id", F.col("pos").cast("long").alias("n_words"))
    return (join_lookup(lengths, store(hit.join(named, "doc_id"), "hits"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
