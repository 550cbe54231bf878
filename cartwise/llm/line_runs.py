"""Removal of passages that repeat across a corpus, by distributed prefix doubling.

The corpus is a sequence of sentences; a line break ends a sentence, too.
As in the making of a suffix array, the suffix that starts at a sentence gets a
rank for its first 1, 2, 4, ... sentences, each from the two ranks of half the
length.  Only equality of ranks matters here, not their order, so a rank is a
hash of these two and needs no sorting of the corpus.  Two ranks that overlap
name a prefix of any length.  Suffixes with the same name form an interval with
that common prefix: a run that stands in several places.  All but the first
copy are removed.

Only runs of many words are removed.  A short line stays however often it
stands in the corpus, unless it is part of such a run: without its headings,
greetings or list items the text around it would no longer make sense.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize

MIN_WORDS = 50
SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")


def _split(text: Column) -> Column:
    """The sentences of a text or line, each with the blank that follows it."""
    return F.split(reduce(lambda marked, end: F.replace(marked, F.lit(end), F.lit(end + "\n")), SENTENCE_ENDS, text), "\n")


def _sentences(text: Column) -> Column:
    """The sentences of a text in order, each with the number of its line."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, number: F.transform(
        _split(line), lambda sentence: F.struct(number.alias("line"), sentence.alias("content"))
    )))


def _repeated_sentences(docs: DataFrame) -> DataFrame:
    """The sentences that stand in several places: ``at`` counts those that aren't blank, ``place`` all."""
    placed = F.transform(
        _split(F.col("text").cast("string")),
        lambda sentence, place: F.struct(place.alias("place"), F.btrim(sentence, F.lit(" \t\r")).alias("content")),
    )
    split = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.posexplode(F.filter(placed, lambda sentence: sentence["content"] != "")).alias("at", "of")
    )
    words = F.size(F.array_remove(F.split(F.replace("of.content", F.lit("\t"), F.lit(" ")), " "), ""))
    sentences = materialize(
        split.select(
            "doc_id", "at", "of.place", words.alias("words"), F.xxhash64("of.content").alias("rank"), F.hash("of.content").alias("mark")
        ),
        "sentences",
    )
    repeated = sentences.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    return sentences.join(repeated, "rank")


def _ranked(sentences: DataFrame, min_words: int) -> DataFrame:
    """A row per document: its sentences ``of``, the ``owners`` of its words (places in ``of``) and the ``ranks``.

    ``ranks`` has an array for each of the lengths 1, 2, 4, ...: the ranks of so
    many sentences from each one.  A sentence of ``min_words`` words is a run by
    itself, so no more of its words are counted.
    """
    in_order = W.partitionBy("doc_id").orderBy("at").rowsBetween(W.unboundedPreceding, W.currentRow)
    summed = sentences.withColumn("words", F.least("words", F.lit(min_words))).withColumns({
        "through": F.sum("words").over(in_order).cast("int"), "marks": F.bit_xor("mark").over(in_order)
    })
    of = F.sort_array(F.collect_list(F.struct("at", "place", "words", "through", "mark", "marks", "rank")))
    docs = summed.groupBy("doc_id").agg(of.alias("of")).where(F.element_at("of", -1)["through"] >= min_words)
    ranked = docs.withColumns({
        "owners": F.flatten(F.transform("of", lambda sentence, i: F.array_repeat(i, sentence["words"]))),
        # of.rank would be taken from all sentences again for each of them below
        "rank1": F.transform("of", lambda sentence: sentence["rank"]),
    })
    lengths = [1]
    while 2 * lengths[-1] <= min_words:
        half = lengths[-1]
        ranks = F.col(f"rank{half}")
        ranked = ranked.withColumn(f"rank{2 * half}", F.transform(ranks, lambda rank, i: F.xxhash64(rank, F.get(ranks, i + half))))
        lengths.append(2 * half)
    return ranked.select("doc_id", "of", "owners", F.array(*[f"rank{length}" for length in lengths]).alias("ranks"))


def _passages(sentences: DataFrame, min_words: int) -> DataFrame:
    """For every sentence, the shortest runs of ``min_words`` or more words that begin or end with it.

    Together these cover each repeated run of so many words, whatever its
    length.  A run ends where a sentence is missing.  Equal runs have equal
    ``size``, ``head``, ``tail`` and ``mark``.
    """
    def run(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"))

    def ends(run: Column) -> tuple[Column, Column]:
        return F.get("of", run["i"]), F.get("of", run["j"])

    def is_longer(run: Column) -> Column:
        """Whether the run has enough words without its last sentence."""
        first, last = ends(run)
        return last["through"] - last["words"] - first["through"] + first["words"] >= min_words

    def is_unbroken(run: Column) -> Column:
        first, last = ends(run)
        return last["at"] - first["at"] == run["j"] - run["i"]

    def named(run: Column) -> Column:
        first, last = ends(run)
        size = run["j"] - run["i"] + 1
        level = F.floor(F.log2(size)).cast("int")
        ranks, length = F.get("ranks", level), F.call_function("shiftleft", F.lit(1), level)
        return F.struct(
            first["at"].alias("at"), size.alias("size"), first["place"].alias("first"), last["place"].alias("last"),
            F.get(ranks, run["i"]).alias("head"), F.get(ranks, run["j"] + 1 - length).alias("tail"),
            first["marks"].bitwiseXOR(first["mark"]).bitwiseXOR(last["marks"]).alias("mark"),
        )

    forward = F.transform("of", lambda first, i: run(i, F.get("owners", first["through"] - first["words"] + (min_words - 1))))
    backward = F.transform("of", lambda last, j: run(F.get("owners", last["through"] - min_words), j))
    # a run that is shortest from both ends is listed once
    found = F.filter(F.concat(forward, F.filter(backward, is_longer)), is_unbroken)
    return _ranked(sentences, min_words).select("doc_id", F.explode(F.transform(found, named)).alias("run")).select("doc_id", "run.*")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The later copies of repeated runs: doc_id and the ``first`` and ``last`` sentence of each.

    A run counts if its whole sentences have ``min_words`` or more words and
    stand in an earlier place, by doc_id and sentence, that it doesn't overlap.
    A sentence ends at a line break, or at a full stop, exclamation or question
    mark before a space.  Blank lines and white space around sentences don't
    matter for equality.  Long runs appear as several that overlap.
    """
    runs = materialize(_passages(_repeated_sentences(docs), min_words), "runs")
    name = ["head", "tail", "mark", "size"]
    originals = runs.groupBy(*name).agg(F.min(F.struct("doc_id", "at")).alias("original"), F.count("*").alias("n")).where("n > 1")
    apart = (F.col("doc_id") != F.col("original.doc_id")) | (F.col("at") - F.col("original.at") >= F.col("size"))
    return runs.join(originals, name).where(apart).select("doc_id", "first", "last")


def _joined(runs: DataFrame) -> DataFrame:
    """``removed``: the runs of each document as sorted spans that don't touch."""
    before = W.partitionBy("doc_id").orderBy("first", "last").rowsBetween(W.unboundedPreceding, -1)
    begins = F.coalesce(F.max("last").over(before) + 1 < F.col("first"), F.lit(True))
    numbered = runs.withColumn("begins", begins.cast("int")).withColumn(
        "span", F.sum("begins").over(W.partitionBy("doc_id").orderBy("first", "last"))
    )
    spans = numbered.groupBy("doc_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("removed"))


def _without(sentences: Column, removed: Column) -> Column:
    """The sentences outside the spans."""
    def between(place: Column) -> Column:
        start = F.when(place == 0, 0).otherwise(F.get(removed, place - 1)["last"] + 1)
        end = F.coalesce(F.get(removed, place)["first"], F.size(sentences))
        return F.slice(sentences, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), between))


def _text(sentences: Column) -> Column:
    """The sentences as text, with a line break between those of different lines."""
    def with_break(sentence: Column, place: Column) -> Column:
        follows = (place > 0) & (F.get(sentences, place - 1)["line"] != sentence["line"])
        return F.when(follows, F.concat(F.lit("\n"), sentence["content"])).otherwise(sentence["content"])

    return F.array_join(F.transform(sentences, with_break), "")


def repeated_line_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the runs of sentences that stand earlier in the corpus.

    Returns doc_id, ``n_lines`` of the whole text, ``removed`` (array of first
    and last sentence, from 0; each line begins a new one), ``n_removed``
    sentences and ``text``, what is left.  A null text stays null with 0 lines;
    rows with a null id are returned whole and not compared.  Ids must be
    unique.  An empty table gives an empty result.
    """
    removed = _joined(repeated_runs(docs, min_words)).withColumnRenamed("doc_id", "of")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.join(removed, F.col("doc_id") == F.col("of"), "left")
    # a column of its own, so that a text is split once and not for each of its spans
    split = found.withColumn("sentences", F.when(F.col("removed").isNotNull(), _sentences(F.col("text"))))
    left = F.when(F.col("removed").isNotNull(), _without(F.col("sentences"), F.col("removed")))
    return split.withColumn("left", left).select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<struct<first:int,last:int>>")).alias("removed"),
        F.coalesce(F.aggregate("removed", F.lit(0), lambda n, x: n + x["last"] - x["first"] + 1), F.lit(0)).alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(_text(F.col("left"))).alias("text"),
    )
