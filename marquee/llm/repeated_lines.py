"""Removing lines that nearly repeat an earlier line.

An exact set-similarity join over the distinct words of each line.  Words are
put in one order, longest first, since long words tend to be rare.  Two similar
lines must then have neighbours in common: two words that follow each other in
both lines, among the first of each.  Such a pair of words is much rarer than
its words, so unlike lines hardly ever meet, and no word has to be counted.

Lines with equal word sets count as one from the start.  Lines that meet are
compared first with the earliest line under each pair, which settles large
families of edited copies without pairing them all; only lines still standing
are compared with the other earlier lines, if the parities of their words leave
room for enough in common.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import free_name, store
from marquee.operators.joins import join_lookup

# Lines meet under so many words that follow each other in both.
RUN = 2
# Longer words than this, in bytes, come in no order of length.
LONGEST = 127
# Lines with this many distinct words have a parity of 128 bits: unlike long lines differ in too few of 64.
LONG_LINE = 30
# Sizes of lines are told apart in so many steps for each factor of e, up to the last step a byte can hold.
SIZE_STEPS, LAST_STEP = 20, 255


def _spaced(text: Column, blanks: str = "\t\x0b\x0c\r") -> Column:
    """``text`` with each of ``blanks`` as a plain space, so that words split without a pattern."""
    for blank in blanks:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def _lines(docs: DataFrame) -> DataFrame:
    # Every text has a line. The outer form says so: else each text is split once more beforehand, to look for one.
    return docs.select("doc_id", F.posexplode_outer(F.split(_spaced(F.col("text")), "\n")).alias("line_no", "line"))


def _ordered_words(line: Column) -> Column:
    """The line's distinct words as numbers, longest first: the length, negated, then 56 bits of the word."""
    def rank(word: Column) -> Column:
        length = F.least(F.octet_length(word), F.lit(LONGEST)).cast("long")
        return F.shiftrightunsigned(F.xxhash64(word), 8) - F.shiftleft(length, 56)
    return F.array_remove(F.sort_array(F.array_distinct(F.transform(F.split(line, " "), rank))), rank(F.lit("")))


def _parity(words: Column, counted: Callable[[Column], Column] = lambda w: F.lit(1).cast("long")) -> Column:
    """For each of 64 groups of words, whether the number of those ``counted`` (as 1, others as 0) is odd."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", counted(w), w.bitwiseAND(63).cast("int"))))


def repeated_lines(docs: DataFrame, share: int = 80, of: int = 100, least_words: int = 1) -> DataFrame:
    """Lines that an earlier line makes redundant: ``doc_id, line_no``.

    Lines come in order of ``doc_id`` and place.  A line is listed if any
    earlier line, itself listed or not, shares ``share`` of ``of`` parts of
    their joint distinct words.  Lines with fewer than ``least_words`` distinct
    words are never listed and list no others; by default these are only the
    blank lines, which part paragraphs.  Null texts have no lines, and rows
    without an id take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    # A word that only one of two lines has parts ``run - 1`` of the runs they share at most.  For a low share
    # that may be all of them, so lines meet under shorter runs then, or under single words.
    run = next(n for n in range(RUN, 0, -1) if n * share > (n - 1) * of)
    ordered = _lines(docs).select("doc_id", "line_no", _ordered_words(F.col("line")).alias("words"))
    # The words that lines meet under are stored in 32 bits each, half of what the hashes of their runs would take.
    begin = F.transform(F.expr(f"slice(words, 1, cast({run} * ({of} - {share}) * size(words) div {of} + 1 AS int))"), lambda w: F.hash(w))
    # The same of half the words; what it leaves of the whole parity is that of the other half.
    half = F.when(F.size("words") >= LONG_LINE, _parity(F.col("words"), lambda w: F.shiftrightunsigned(w, 6).bitwiseAND(1)))
    # Short lines go after the table is written: a filter before would order all words twice.
    lines = store(ordered.select(F.monotonically_increasing_id().alias("line"), "doc_id", "line_no", F.size("words").alias("size"),
                                 F.xxhash64("words").alias("set_a"), F.hash("words").alias("set_b"),
                                 _parity(F.col("words")).alias("parity"), half.alias("half"), begin.alias("begin")), "line-keys").where(F.col("size") >= max(least_words, 1))
    sets, place, measures = ["set_a", "set_b", "size"], ["doc_id", "line_no"], ["size", "parity", "half"]
    at = F.struct(*place).alias("at")
    equal = lines.groupBy(*sets).agg(*(F.min(at).alias("first"), F.count(F.lit(1)).alias("n"))).where("n > 1").drop("n")
    copies = store(join_lookup(lines.select("line", *place, *sets), store(equal, "equal-lines"), sets).where(at != F.col("first")).select("line", *place), "line-copies")

    # Every run goes to the other lines that have it, so its row is kept short: 40 bits of its hash, and in one
    # number the line and the step of its size.
    keys = F.transform("begin", lambda w, k: F.shiftleft(F.xxhash64(w, *(F.get("begin", k - n) for n in range(1, run))), 24))
    step = F.least((SIZE_STEPS * F.log("size")).cast("long"), F.lit(LAST_STEP))
    keyed = (join_lookup(lines.select("line", "size", "begin"), copies.select("line"), "line", "left_anti")
             .select(F.shiftleft("line", 8).bitwiseOR(step).alias("sized_line"), F.explode(keys).alias("key")))
    # Most runs are in no other line of about the same length and meet nothing.
    room = math.ceil(SIZE_STEPS * math.log(of / share) + 1e-6)
    by_size = Window.partitionBy("key").orderBy("step")
    alike = (F.col("step") - F.lag("step").over(by_size) <= room) | (F.lead("step").over(by_size) - F.col("step") <= room)
    held = F.count(F.lit(1)).over(by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = (keyed.withColumn("step", F.col("sized_line").bitwiseAND(LAST_STEP)).select("key", "sized_line", alike.alias("alike"), (held > 2).alias("many"))
           .where("alike").select("key", F.shiftrightunsigned("sized_line", 8).alias("line"), "many"))
    met = store(join_lookup(met, lines.select("line", *place, *measures), "line").drop("line"), "line-meetings")

    apart = "coalesce(bit_count(half_x ^ half_y) + bit_count(half_x ^ half_y ^ parity_x ^ parity_y), bit_count(parity_x ^ parity_y))"
    may_match = (f"y < x AND {of} * least(size_x, size_y) >= {share} * greatest(size_x, size_y) AND "
                 f"{share + of} * {apart} <= {of - share} * (size_x + size_y)")

    def side(end: str) -> list[Column]:
        """Place and measures of a line as one end of a pair."""
        return [at.alias(end), *(F.col(c).alias(f"{c}_{end}") for c in measures)]

    def similar(pairs: DataFrame) -> DataFrame:
        """The later lines of those pairs that are similar."""
        pairs = store(pairs.where(may_match).select("x", "y").distinct(), "line-pairs")
        paired = store(pairs.select(F.explode(F.array("x", "y")).alias("at")).distinct().select("at.*"), "paired-lines")
        texts = join_lookup(_lines(join_lookup(docs, paired.select("doc_id").distinct(), "doc_id", "left_semi")), paired, place, "left_semi")
        words = store(texts.select(at, _ordered_words(F.col("line")).alias("words")), "paired-words")
        for end in ("x", "y"):
            pairs = pairs.join(words.select(F.col("at").alias(end), F.col("words").alias(f"w{end}")).hint("merge"), end)
        both = F.size(F.array_intersect("wx", "wy"))
        return store(pairs.where(of * both >= share * (F.size("wx") + F.size("wy") - both)).select("x.*").distinct(), "similar-lines")

    first = F.first(F.struct(*side("y"))).over(Window.partitionBy("key").orderBy(*place))
    early = similar(met.select(*side("x"), first.alias("first")).select("*", "first.*"))
    # Where only two lines meet, they have been compared.
    crowd = met.where("many")
    late = similar(join_lookup(crowd, early, place, "left_anti").select("key", *side("x")).join(crowd.select("key", *side("y")), "key"))
    # A copy of a listed line has the same earlier match.
    return copies.select(*place).union(early).union(late)


def remove_repeated_lines(docs: DataFrame, share: int = 80, of: int = 100, least_words: int = 1) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and how many: all columns and ``n_lines, n_removed``.

    See ``repeated_lines`` for which lines go.  Null texts stay null and have
    no lines.  Rows that repeat an id must repeat its text.  If ``docs`` already
    has a column of either name, the new one has underscores added.
    """
    gone = store(repeated_lines(docs, share, of, least_words).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")), "removed-lines")
    key, drop = free_name(docs, "key"), free_name(docs, "gone")
    joined = join_lookup(docs.withColumn(key, F.col("doc_id").cast("long")), gone.toDF(key, drop), key, "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, k: ~F.array_contains(drop, k)), "\n")
    counts = {free_name(docs, "n_lines"): F.coalesce(F.size(lines), F.lit(0)).cast("long"),
              free_name(docs, "n_removed"): F.coalesce(F.size(drop), F.lit(0)).cast("long")}
    return joined.select(*(F.when(F.col(drop).isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
                           for c in docs.columns), *(v.alias(k) for k, v in counts.items()))
