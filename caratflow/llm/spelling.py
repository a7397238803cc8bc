"""Spelling variants of the words of a corpus, by an index of grams of varying length.

Two words are near if one inserted, deleted or replaced character makes one of
the other.  Near words share most of their grams, so they meet in the list of a
common gram.  Short grams stand in very many words; a dictionary therefore keeps
longer grams too, but only those that extend a frequent one.  Every word is cut
into the longest grams that the dictionary has.

For each word we count how many of its grams a single edit can change at most.
It then suffices to look into that many of its rarest lists and one more.

Stored words take little room, but many times as much once they are read and cut
into grams.  By the size of its files Spark would send such a table whole to every
executor, through the driver's memory, so joins of words ask for a merge join.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caratflow.session import new_run_dir

FIRST, LAST = "\x02", "\x03"  # stand before and after every word, so that its ends are grams of their own
SHORTEST, LONGEST = 2, 4
LISTS = 600  # a gram is frequent if more than one in so many words has it


@dataclass
class GramDictionary:
    """Grams with the number of words that hold them.

    Every gram of ``SHORTEST`` characters belongs to it.  A longer one does if it is
    listed, and then all its beginnings are listed too.
    """

    counts: dict[str, int]

    @cached_property
    def _beginnings(self) -> set[str]:
        return {g[:k] for g in self.counts for k in range(1, len(g))}

    @cached_property
    def _later_parts(self) -> set[str]:
        return {g[i:k] for g in self.counts for i in range(1, len(g)) for k in range(i + 1, len(g) + 1)}

    def cut(self, text: str) -> list[tuple[int, int]]:
        """Start and end of the longest known gram at each place, without those inside an earlier one."""
        spans, reach = [], 0
        for start in range(len(text) - SHORTEST + 1):
            end = start + SHORTEST
            while end < len(text) and text[start:end + 1] in self.counts:
                end += 1
            if end > reach:
                spans.append((start, end))
                reach = end
        return spans

    def most_changed(self, text: str, spans: list[tuple[int, int]]) -> int:
        """How many of the grams a single edit inside the marks can change at most.

        A gram left of the edit changes only if a longer one may now reach over the
        edit, and one to the right only if a new gram may cover it.
        """
        most = 0
        for at in range(1, len(text)):
            first = max(0, at - SHORTEST + 1)
            for start in range(max(0, at - LONGEST + 1), first):
                if text[start:at] in self._beginnings:
                    first = start
                    break
            inserted = sum(a >= first and (a < at or text[at:b] in self._later_parts) for a, b in spans)
            replaced = at < len(text) - 1 and sum(
                a >= first and (a <= at or text[at + 1:b] in self._later_parts) for a, b in spans)
            most = max(most, inserted, replaced)
        return most

    def look_up(self, word: str) -> tuple[list[str], bool]:
        """The grams whose lists can hold all words near to this one, rarest first, and whether they surely do.

        They don't if one edit could change every gram of the word.
        """
        text = FIRST + word + LAST
        spans = self.cut(text)
        grams = sorted({text[a:b] for a, b in spans}, key=lambda g: (self.counts.get(g, 0), g))
        changed = self.most_changed(text, spans)
        return grams[:changed + 1], changed < len(grams)


def word_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, with A-Z as lower case: (doc_id, word)."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def group_spellings(runs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Point each distinct ``word`` of ``runs`` to the spelling that it probably stands for.

    Words shorter than ``least_length`` characters (4 at least) or rarer than
    ``least_count`` are left out, as are nulls.  Returns one row per word:

    * n: how often it occurs; n_near: how many words are near to it
    * form, form_n: the most frequent near word (of equals the first in code-point
      order) and its n, if that is at least ``ratio`` times n, else null
    * root: where following the forms ends; the word itself if it has none
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("words need four characters and a ratio of two at least")
    spark = runs.sparkSession
    folder = new_run_dir(spark, "spellings")
    (runs.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
     .filter(F.col("n") >= least_count).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words)
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form")))
    (words.join(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).hint("merge"), "word", "left")
     .withColumn("followed", F.coalesce(-F.col("best.minus") >= ratio * F.col("n"), F.lit(False)))
     .select("word", F.when(F.col("followed"), F.col("best.form")).alias("form"), "n",
             F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("followed"), -F.col("best.minus")).alias("form_n"))
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _ends(forms.filter("form is not null").select("word", F.col("form").alias("root")), folder)
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")


def _ends(steps: DataFrame, folder: str) -> DataFrame:
    """Where the steps (word, root) lead in the end.  Each round doubles their length; counts that
    double with every step keep the chains short."""
    spark, number = steps.sparkSession, 0
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (steps.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                    F.col("next").isNotNull().alias("moved"))
         .write.parquet(f"{folder}/roots-{number}"))
        done = spark.read.parquet(f"{folder}/roots-{number}")
        steps, number = done.drop("moved"), number + 1
        if done.filter("moved").isEmpty():
            return steps


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of near words (word, near, near_n) among the distinct rows (word, n)."""
    grams = learn_grams(words)
    looked_up = _look_up(words, grams)
    short = GramDictionary({g: n for g, n in grams.counts.items() if len(g) == SHORTEST})
    # An edit may change every long gram of a short word.  Two such words meet by their shortest grams.
    again = _look_up(looked_up.filter("not sure").select("word", "n"), short)
    pairs = _meet(looked_up).union(_meet(again)).distinct()
    return pairs.select("word", "near", "near_n").union(
        pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def learn_grams(words: DataFrame) -> GramDictionary:
    """The dictionary for these words: all shortest grams, and the longer ones whose beginning is frequent.

    Fewer than ``LISTS`` times the length of a word are frequent at each length, so the
    dictionary does not grow with the number of words.
    """
    text = F.concat(F.lit(FIRST), "word", F.lit(LAST))

    def of_length(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.char_length(text) - size + 1), lambda i: F.substring(text, i, F.lit(size)))

    every = F.array_distinct(F.concat(*map(of_length, range(SHORTEST, LONGEST + 1))))
    counts = words.select(F.explode(every).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.filter(F.col("n") * LISTS > words.count()).select(F.col("gram").alias("beginning"))
    longer = counts.join(frequent, F.expr("substring(gram, 1, char_length(gram) - 1) = beginning"), "left_semi")
    kept = counts.filter(F.char_length("gram") == SHORTEST).union(longer.filter(F.char_length("gram") > SHORTEST))
    return GramDictionary(dict(map(tuple, kept.collect())))


def _look_up(words: DataFrame, grams: GramDictionary) -> DataFrame:
    """Each word with the lists that it has to be looked for in, and a bit for each letter it has."""
    spread = words.sparkSession.sparkContext.broadcast(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            lists, sure = zip(*map(spread.value.look_up, texts), strict=True) if texts else ([], [])
            letters = [sum({1 << ord(c) % 63 for c in text}) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(letters, pa.int64()),
                 pa.array(lists, pa.list_(pa.string())), pa.array(sure, pa.bool_())],
                names=["word", "n", "letters", "grams", "sure"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, letters long, grams array<string>, sure boolean")


def _meet(looked_up: DataFrame) -> DataFrame:
    """Near words (word, n, near, near_n) that share a list, once for each list.

    Lists are split by the length of the words; each word meets those of its own length and of
    one more.  Letters that only one of two words has tell most pairs apart.
    """
    size = F.char_length("word")
    entries = looked_up.select("word", "n", "letters", F.explode("grams").alias("gram"))
    left = entries.select("gram", "word", "n", "letters", F.explode(F.array(size, size + 1)).alias("size"))
    right = entries.select("gram", F.col("word").alias("near"), F.col("n").alias("near_n"),
                           F.col("letters").alias("near_letters"), size.alias("size"))
    met = left.join(right.hint("merge"), ["gram", "size"]).filter(
        (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)
        & ((F.char_length("word") < F.col("size")) | (F.col("word") < F.col("near"))))
    return met.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
