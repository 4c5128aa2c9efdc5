"""Phrases whose words belong together, mined by top-order marginalisation.

Every word of a text opens one window: the word itself and the words that follow it
within the same piece of text, padded with nulls at the end of the piece. Only these
longest windows are counted. Each occurrence of a shorter phrase is the beginning of
exactly one window, so ``ROLLUP`` over the window's columns gives the counts of all
shorter phrases as sums, and no text is split into n-grams length by length.

Most windows occur once. A phrase that is frequent has only frequent neighbours in
it, so a window is padded from the first pair of neighbours that is too rare. Frequent
pairs are marked in a bitmap of fixed size, which every task gets. Two pairs may share
a bit, which can keep a rare pair but never lose a frequent one: counts are exact for
any text. A corpus with far more frequent pairs than the bitmap has bits only shuffles
longer windows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.llm.common import read_parquet, text_or_empty
from halfstar.session import materialize

MAX_WORDS = 4
MIN_COUNT = 30
# A phrase goes if a longer one holds it in this many of 100 of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
NO_LANGUAGE = "und"
# Characters that end a piece of text; blanks and tabs separate words.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
# The bitmap of frequent pairs has PAIR_ROWS rows of PAIR_ROWS 64-bit numbers: 8 MB.
PAIR_ROWS = 1024
# Final ranking reads at most this many times the wanted rows of a language.
RANK_GROUPS = 128


def windows(docs: DataFrame, max_words: int) -> DataFrame:
    """(lang, w1, w2, ...) for every word: it and its followers, null past the piece's end."""
    plain = F.translate(text_or_empty(), string.ascii_uppercase + PIECE_ENDS + "\t",
                        string.ascii_lowercase + "\n" * len(PIECE_ENDS) + " ")
    pieces = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                         F.explode(F.split(plain, "\n")).alias("piece")).where("piece <> ''")
    words = pieces.select("lang", F.array_remove(F.split("piece", " "), "").alias("words"))
    ahead = [F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))) for k in range(1, max_words)]
    names = [f"w{k + 1}" for k in range(max_words)]
    return words.select("lang", F.inline(F.arrays_zip("words", *ahead)).alias(*names))


def pair_key(k: int) -> Column:
    """Hash of a window's k-th word and the next; null where there is no next one."""
    return F.when(F.col(f"w{k + 1}").isNotNull(), F.xxhash64("lang", f"w{k}", f"w{k + 1}"))


def pair_bits(docs: DataFrame, min_count: int) -> DataFrame:
    """(slot, bits): the bitmap of pairs of neighbours that occur often enough."""
    pairs = (windows(docs, 2).select(pair_key(1).alias("pair")).where("pair IS NOT NULL")
             .groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    slot, at, bit = pair_place(F.col("pair"))
    marked = (pairs.select((slot * PAIR_ROWS + at).alias("id"), bit.alias("bit"))
              .groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("number")))
    # every number of the bitmap has its row, so that its place in the array is its number
    grid = docs.sparkSession.range(PAIR_ROWS * PAIR_ROWS).join(marked, "id", "left")
    return (grid.groupBy((F.col("id") / PAIR_ROWS).cast("int").alias("slot"))
            .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("number", F.lit(0)).alias("number")))).alias("all"))
            .select("slot", F.col("all.number").alias("bits")))


def pair_place(pair: Column) -> tuple[Column, Column, Column]:
    """Row, number and bit of a pair's hash in the bitmap."""
    return (F.pmod(pair, F.lit(PAIR_ROWS)).cast("int"), F.pmod(F.shiftright(pair, 20), F.lit(PAIR_ROWS)).cast("int"),
            F.shiftright(pair, 40).bitwiseAND(F.lit(63)).cast("int"))


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n_words, f) of every phrase of up to ``max_words`` words that
    occurs at least ``min_count`` times; ``n_words`` 0 is the language's number of words."""
    columns = [f"w{k + 1}" for k in range(max_words)]
    # bounded: the bitmap has the same size for every corpus
    frequent = F.broadcast(materialize(pair_bits(docs, min_count), "pairs"))
    cut = windows(docs, max_words)
    for k in range(1, max_words):
        slot, at, bit = pair_place(F.col("pair"))
        cut = cut.withColumn("pair", pair_key(k)).join(frequent, slot == F.col("slot"), "left")
        marked = F.call_function("shiftright", F.get("bits", at), bit).bitwiseAND(F.lit(1)) == 1
        cut = cut.select("lang", *columns[:k], *[F.when(marked, F.col(c)).alias(c) for c in columns[k:]])
    longest = cut.groupBy("lang", *columns).agg(F.count(F.lit(1)).alias("n"))
    sums = longest.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # the grouping id has one bit set for each column that was summed over
    n_words = F.lit(max_words) - F.bit_count("level").cast("int")
    last = F.lit(True)
    for k, c in enumerate(columns):
        last = F.when(F.col("n_words") == k + 1, F.col(c).isNotNull()).otherwise(last)
    return (sums.withColumn("n_words", n_words).where("n_words >= 0").where(last)
            .where((F.col("f") >= min_count) | (F.col("n_words") == 0))
            .select("lang", F.concat_ws(" ", *columns).alias("phrase"), "n_words", "f"))


def part(first: int | Column, n_words: int | Column) -> Column:
    """``n_words`` words of ``phrase`` that end with the word number ``first + n_words``."""
    return F.expr(f"substring_index(substring_index(phrase, ' ', {first + n_words}), ' ', -{n_words})")


def best_cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, n_words, a, l, r, score): each phrase at its lowest-scoring cut."""
    known = phrases.where("n_words > 0")
    cuts = known.where("n_words > 1").select(
        "lang", "phrase", "n_words", F.col("f").alias("a"),
        F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
                       F.expr("substring_index(phrase, ' ', k - n_words)").alias("rest"))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    # decimals: the product may pass 64 bits
    score = F.expr(f"(CAST({SCALE} AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) DIV "
                   "(CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score")


def absorbed(phrases: DataFrame, max_words: int, percent: int) -> DataFrame:
    """(lang, phrase) of the phrases that nearly always stand inside one longer phrase."""
    inner = [F.when(F.col("n_words") >= max(start + n, n + 1), part(start, n))
             for n in range(2, max_words) for start in range(max_words - n + 1)]
    longer = (phrases.where("n_words > 2").select("lang", "f", F.explode(F.array(*inner)).alias("phrase"))
              .where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("f").alias("longest")))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    return (phrases.where("n_words > 1").join(longer, ["lang", "phrase"])
            .where(wide("longest") * 100 >= wide("f") * percent).select("lang", "phrase"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two parts of its
    weakest cut do, ``n`` the number of words of the language, and ``score``
    2,000,000 * a / (l + r), rounded down: a million where neither part occurs without the
    other. Equal scores rank by ``a``, then by phrase in byte order.

    Only A to Z are lower-cased. Null texts count as empty and a null language as
    ``und``. Repeated rows count each time. Texts without words and empty tables give no
    rows; other columns of ``docs`` are ignored.
    """
    phrases = materialize(phrase_counts(docs, max_words, min_count), "phrases")
    found = (best_cuts(phrases).join(absorbed(phrases, max_words, absorbed_percent), ["lang", "phrase"], "left_anti")
             .withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each group first, so that no task sorts all phrases of a language
    ahead = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order)))
    ranked = ahead.where(F.col("rank") <= top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = phrases.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_parquet(spark, data_dir, "documents"))
