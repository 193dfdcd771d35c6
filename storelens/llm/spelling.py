"""Grouping the spelling variants of a corpus's words with a permuterm index.

Each word is marked at its end and turned around in every way: ``word$``,
``ord$w``, ``rd$wo`` and so on. Once all these rotations are sorted, words that
differ in one character lie side by side, whichever character it is. A rotation
that ends in the edited character shares all before it with the rotations of

* words with another character in that place, and
* the word without that character, which is that very prefix.

So each prefix is one short group (at most one word for each character of the
alphabet, and the shorter word). A scan over the sorted groups counts each
word's neighbours and picks the most frequent without listing any pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.decontamination import ascii_lower
from storelens.sources.tables import materialize

END = "$"
LETTERS = r"[A-Za-zÀ-ÿ]"
# Longer prefixes are held as digests, or a word's index would grow with the
# square of its length.
LONGEST_PREFIX = 64


def words_of(docs: DataFrame, least: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``least`` or more Latin letters of
    each text, with A-Z in lower case. A NULL text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def _rotations(words: DataFrame) -> DataFrame:
    """Each word's rotations as ``prefix``: cut before their last character, or
    ``whole``. Where a character repeats, leaving out either gives one and the
    same shorter word; only the first of them is marked ``shortens``."""
    length = F.length("word")
    circle = F.concat("word", F.lit(END), "word")

    def prefix(at: Column, size: Column) -> Column:
        turned = F.substr(circle, at, size)
        return F.when(size > LONGEST_PREFIX, F.md5(turned.cast("binary"))).otherwise(turned).alias("prefix")

    def cut(at: Column) -> Column:
        repeats = (at > 1) & (F.substr("word", at, F.lit(1)) == F.substr("word", at - 1, F.lit(1)))
        return F.struct(prefix(at + 1, length), F.lit(False).alias("whole"), (~repeats).alias("shortens"))

    def uncut(at: Column) -> Column:
        return F.struct(prefix(at, length + 1), F.lit(True).alias("whole"), F.lit(False).alias("shortens"))

    turned = F.concat(F.transform(F.sequence(F.lit(1), length), cut), F.transform(F.sequence(F.lit(1), length + 1), uncut))
    return words.select("word", F.struct((-F.col("n")).alias("n"), "word").alias("rank"), F.inline(turned))


def near_words(words: DataFrame) -> DataFrame:
    """For each distinct ``word`` with its frequency ``n``: ``n_near``, how many
    others are one inserted, deleted or replaced character away, and ``nearest``,
    the most frequent of them (ties: the first in code-point order), as a struct
    of its frequency, negated, and the word."""
    index = _rotations(words).repartitionByRange("prefix")
    group = Window.partitionBy("prefix")
    by_rank = Window.partitionBy("prefix", "whole").orderBy("rank")
    scanned = index.select(
        "word", "whole", "shortens",
        F.count_if(~F.col("whole")).over(group).alias("same_length"),
        F.count_if("shortens").over(group).alias("longer"),
        F.min(F.when(F.col("shortens"), F.col("rank"))).over(group).alias("best_longer"),
        F.min(F.when(F.col("whole"), F.col("rank"))).over(group).alias("shorter"),
        F.when(F.row_number().over(by_rank) == 1, F.lead("rank").over(by_rank))
        .otherwise(F.first("rank").over(by_rank)).alias("best_other"),
    )
    shorter = F.when(F.col("shortens"), F.col("shorter"))
    found = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("same_length") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)
    )
    best = F.when(F.col("whole"), F.col("best_longer")).otherwise(F.least("best_other", shorter))
    return scanned.select("word", found.alias("found"), best.alias("best")).groupBy("word").agg(
        F.sum("found").alias("n_near"), F.min("best").alias("nearest")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to. Every round doubles the steps
    taken; frequencies grow from form to form, so there are few."""
    links = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-forms")
    while not links.where("moved").isEmpty():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(
            links.join(ahead, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "word-roots",
        )
    return links.select("word", "root")


def group_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the spelling variants among ``occurrences``, one row for each ``word`` met.

    Returns, for each distinct word of ``least_length`` or more characters met
    ``least_count`` or more times: ``word``; ``form``, its most frequent near
    word if that is at least ``times`` as frequent, else NULL; ``root``, the last
    of the word's form, that one's form and so on, or the word itself; ``n``, its
    occurrences; ``n_near``, its near words; ``form_n``, the form's occurrences.

    Of near words that are equally frequent the first in code-point order is
    the form. NULL words are left out; other columns are ignored. An empty table
    gives no rows. Words must not contain ``$``.
    """
    words = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(words.where(F.col("n") >= least_count), "word-counts")
    near = near_words(words).withColumn("near_n", -F.col("nearest.n"))
    is_form = F.col("near_n") >= times * F.col("n")
    found = materialize(
        words.join(near, "word").select(
            "word", F.when(is_form, F.col("nearest.word")).alias("form"), "n", "n_near",
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
