"""Groups of spelling variants: words that differ by one letter, without comparing all words.

The words form two tries, one of their beginnings and one of their endings.  A
node's number follows from its parent's number and its letter, so every task
gives the same node the same number.  A word cut at some place is a pair of
node numbers, and so is a word with one letter left out.  Joining these pairs
finds exactly the words that differ by one letter:

* a pair with a letter left out of both words: the letter is replaced;
* a pair with a letter left out of one and a cut in the other: it is inserted
  or deleted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize
from cartwise.operators.ranking import global_row_number

LETTERS = "A-Za-zÀ-ÿ"
_CAPITALS = {letter: letter + 32 for letter in range(65, 91)}
_WORDS_HELD = 1 << 20

_MASK = (1 << 64) - 1
_BEGIN, _END = 0x243F6A8885A308D3, 0x13198A2E03707344


def lower_ascii(word: str) -> str:
    """The word with A-Z in lower case; other letters stay."""
    return word.lower() if word.isascii() else word.translate(_CAPITALS)


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of letters of ``min_length`` or more; null texts have none."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            merged: Counter[str] = Counter()
            for word, n in counts.items():
                merged[lower_ascii(word)] += n
            counts.clear()
            return pa.record_batch([pa.array(list(merged), pa.string()), pa.array(list(merged.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall(text.as_py() or ""))
                if len(counts) > _WORDS_HELD:
                    yield counted()
        yield counted()

    texts = docs.select(docs[text_col].cast("string"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(word: str, root: int) -> list[int]:
    """The numbers of the trie nodes on the way of a word, from the root on, as signed 64-bit integers."""
    number, found = root, []
    for letter in ("", *word):
        if letter:
            number = (number ^ ord(letter)) * 0x9E3779B97F4A7C15 & _MASK
            number = (number ^ number >> 29) * 0xBF58476D1CE4E5B9 & _MASK
            number ^= number >> 32
        found.append(number - (number >> 63 << 64))
    return found


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node pairs of each word: cut at every place (kind 0), and with each letter left out.

    Leaving out any of several equal letters in a row gives the same word, so the first is of kind 1, the others of kind 2.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            places, begins, ends, kinds = [], [], [], []
            for place, word in zip(*(batch.column(i).slice(start, 1000).to_pylist() for i in (0, 1)), strict=True):
                before = _nodes(word, _BEGIN)
                after = _nodes(word[::-1], _END)[::-1]
                left_out = [i for i in range(len(word)) if i == 0 or word[i] != word[i - 1]]
                replaced = [i for i in range(len(word)) if i and word[i] == word[i - 1]]
                places += [place] * (2 * len(word) + 1)
                begins += before + [before[i] for i in left_out + replaced]
                ends += after + [after[i + 1] for i in left_out + replaced]
                kinds += [0] * len(before) + [1] * len(left_out) + [2] * len(replaced)
            yield pa.record_batch(
                [pa.array(places, pa.int64()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64()), pa.array(kinds, pa.int8())],
                ["place", "begin", "end", "kind"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b), in both directions, of places whose words differ by one inserted, deleted or replaced letter.

    ``words`` has a unique ``place`` (bigint) and ``word``.  A pair of nodes is
    shared by no more words than there are letters, so the join stays small.
    """
    pairs = materialize(words.select("place", "word").mapInArrow(_pairs, "place bigint, begin bigint, end bigint, kind tinyint"), "node-pairs")
    skipped = pairs.where("kind > 0").select(F.col("place").alias("a"), "begin", "end", F.col("kind").alias("skip"))
    other = pairs.withColumnRenamed("place", "b")
    replaced = (F.col("kind") > 0) & (F.col("a") != F.col("b"))
    # a letter left out of a run counts once, at its first place
    deleted = (F.col("kind") == 0) & (F.col("skip") == 1)
    met = skipped.join(other, ["begin", "end"]).where(replaced | deleted)
    both = F.when(F.col("kind") == 0, F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return met.select(F.explode(F.coalesce(both, F.array(F.struct("a", "b")))).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``root``, where following ``form`` from place to place ends, for each ``place`` that has a form."""
    reached = materialize(forms.select("place", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("place").alias("root"), F.col("root").alias("next"))
        following = materialize(
            reached.join(ahead, "root", "left").select("place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        reached = following.drop("moved")
        if following.where("moved").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """The words of a corpus, each with the far more frequent word that it is probably a misspelling of.

    Words are runs of Latin letters with A-Z in lower case, of ``min_length``
    or more letters and ``min_count`` or more occurrences.  Returns one row
    for each ``word``:

    * ``n``: its occurrences;
    * ``n_near``: words that differ from it by one letter, 0 if none;
    * ``form``: the most frequent of them (of equals the first in code point
      order), if it occurs at least ``ratio`` times (2 or more) as often, else
      null, and ``form_n``, its occurrences;
    * ``root``: the last word on the way from form to form, or the word itself.

    Null and empty texts have no words; an empty table gives an empty result.
    """
    counts = word_counts(docs, text_col, min_length).where(F.col("n") >= min_count)
    # the place in this order tells which of two words is the better form
    numbered = global_row_number(counts.withColumn("less", -F.col("n")), ["less", "word"], "place").drop("less")
    words = materialize(numbered, "words")
    near = near_words(words).groupBy(F.col("a").alias("place")).agg(F.count("*").alias("n_near"), F.min("b").alias("form"))
    best = words.select(F.col("place").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    judged = materialize(words.join(near, "place", "left").join(best, "form", "left"), "judged-words")
    fits = F.col("form_n") >= ratio * F.col("n")
    roots = _roots(judged.where(fits)).join(words.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return judged.join(roots, "place", "left").select(
        "word",
        F.when(fits, F.col("form_word")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("form_n")).alias("form_n"),
    )
