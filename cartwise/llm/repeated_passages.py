"""Removal of passages that repeat across a corpus, by a compacted de Bruijn graph.

Every run of ``width`` words is an edge of the graph, from its first to its
last ``width`` - 1 words.  What repeats is an edge with two or more sources.
There are about as many edges as words, so they never become rows one by one:

* Successive edges of a document that share their least five-word hash (their
  anchor) form a path, which is one row.  Equal edges have equal anchors.
* All sources of an anchor are counted in one aggregate.  Where their paths
  hold the same words, the path doesn't branch and stays compact.
* Only paths that branch, such as those at the ends of a repeated passage, are
  opened into edges, and the edges counted.

The sources (document and word number) of the repeated edges say which words
each document loses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize
from cartwise.llm.text_arrays import mixed, text_bytes, word_hashes

WIDTH = 35
ANCHOR_WORDS = 5
_ROWS = 1 << 16


def first_least(codes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` codes, the place of its least one, the first of equals."""
    least, places, reach = codes, np.arange(len(codes)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        places = np.where(later, places[step:], places[:-step])
        least = np.where(later, least[step:], least[:-step])
        reach += step
    return places


class _Words:
    """The words of a text, joined by single spaces."""

    def __init__(self, text: bytes):
        words = text.split()
        self.joined = b" ".join(words)
        self.n = len(words)
        self._ends = np.cumsum(np.fromiter(map(len, words), np.int64, self.n) + 1)

    def digests(self, firsts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """A 64-bit digest of each run of ``sizes`` words from ``firsts``."""
        starts = np.where(firsts > 0, self._ends[firsts - 1], 0).tolist()
        ends = (self._ends[firsts + sizes - 1] - 1).tolist()
        joined = self.joined
        found = b"".join(hashlib.blake2b(joined[a:b], digest_size=8).digest() for a, b in zip(starts, ends, strict=True))
        return np.frombuffer(found, np.int64)


def _paths(text: bytes, width: int) -> tuple[np.ndarray, ...] | None:
    """The paths of a text: first word, number of edges, anchor and digest of the words."""
    words = _Words(text)
    if words.n < width:
        return None
    codes = word_hashes(words.joined)
    runs = np.zeros(len(codes) - ANCHOR_WORDS + 1, np.uint64)
    for place in range(ANCHOR_WORDS):
        runs = runs * np.uint64(0x9DDFEA08EB382D69) + codes[place : place + len(runs)]
    runs = mixed(runs)
    anchors = first_least(runs, width - ANCHOR_WORDS + 1)
    firsts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    sizes = np.diff(firsts, append=len(anchors))
    return firsts, sizes, runs[anchors[firsts]].view(np.int64), words.digests(firsts, sizes + width - 1)


def _find_paths(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "first", "size", "anchor", "path"]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        return pa.record_batch([columns[0], columns[1].astype(np.int32), columns[2].astype(np.int32), *columns[3:]], names)

    for batch in batches:
        found, rows = [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            paths = _paths(text, width)
            if paths:
                found.append((np.full(len(paths[0]), doc_id, np.int64), *paths))
                rows += len(paths[0])
            if rows > _ROWS:
                yield batch_of(found)
                found, rows = [], 0
        if found:
            yield batch_of(found)


def _open_paths(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The edges of the listed paths of each text: anchor, path, place in the path, digest of the words, n."""
    for batch in batches:
        texts = map(_Words, text_bytes(batch.column(0)))
        rows = ((words, path) for words, paths in zip(texts, batch.column(1).to_pylist(), strict=True) for path in paths)
        while some := list(islice(rows, 2000)):
            sizes = np.array([path["size"] for _, path in some])
            places = np.concatenate([np.arange(size) for size in sizes])
            edges = np.concatenate([words.digests(path["first"] + np.arange(path["size"]), width) for words, path in some])
            anchors, paths, counts = (np.repeat(np.array([path[name] for _, path in some], np.int64), sizes) for name in ("anchor", "path", "n"))
            yield pa.record_batch([anchors, paths, places.astype(np.int32), edges, counts], ["anchor", "path", "place", "edge", "n"])


def repeated_edges(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where runs of ``width`` words begin that stand in two or more places: doc_id, ``first`` and ``edges``.

    ``docs`` has doc_id and text.  ``edges`` has a bit for each of the up to
    ``width`` runs that begin at the word ``first`` (from 0) and later.
    """
    sources = materialize(
        docs.mapInArrow(lambda batches: _find_paths(batches, width), "doc_id bigint, first int, size int, anchor bigint, path bigint"), "paths"
    )
    anchors = sources.groupBy("anchor").agg(F.count("*").alias("n"), F.min("path").alias("least"), F.max("path").alias("greatest"))
    # tables that grow with the corpus are merged at every size; stored ones let Spark split the hot keys of a join
    shared = materialize(anchors.where("n > 1").select("anchor", (F.col("least") != F.col("greatest")).alias("branches")), "anchors")
    met = materialize(sources.join(shared.hint("merge"), "anchor"), "shared-paths")

    branching = met.where("branches").groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "size")).alias("source"))
    wanted = branching.groupBy("source.doc_id").agg(
        F.collect_list(F.struct("source.first", "source.size", "anchor", "path", "n")).alias("paths")
    )
    opened = docs.join(wanted.hint("merge"), "doc_id").select("text", "paths")
    edges = materialize(
        opened.mapInArrow(lambda batches: _open_paths(batches, width), "anchor bigint, path bigint, place int, edge bigint, n bigint"), "edges"
    )
    totals = edges.groupBy("anchor", "edge").agg(F.sum("n").alias("total"))
    repeated = materialize(totals.where("total > 1").drop("total"), "repeated-edges")
    marked = edges.join(repeated.hint("merge"), ["anchor", "edge"]).groupBy("anchor", "path").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))).alias("edges")
    )
    marked = materialize(marked, "marked-paths")
    whole = F.call_function("shiftrightunsigned", F.lit(-1).cast("bigint"), 64 - F.col("size"))
    compact = met.where("not branches").select("doc_id", "first", whole.alias("edges"))
    return compact.unionByName(met.where("branches").join(marked.hint("merge"), ["anchor", "path"]).select("doc_id", "first", "edges"))


def _spans(repeated: list[dict], n_words: int, width: int) -> list[tuple[int, int]]:
    """First word and end of each span that the repeated runs cover."""
    firsts, edges = (np.array([run[name] for run in repeated], np.int64) for name in ("first", "edges"))
    path, place = np.nonzero(edges[:, None] >> np.arange(width) & 1)
    begins = firsts[path] + place
    steps = np.bincount(begins, minlength=n_words + 1) - np.bincount(begins + width, minlength=n_words + 1)
    gone = np.concatenate(([False], np.cumsum(steps) > 0))
    turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    return list(zip(turns[::2], turns[1::2], strict=True))


def _remove(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, removed, kept = [], [], []
        for text, repeated in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            spans = _spans(repeated, len(words), width) if repeated else []
            borders = [0, *(border for span in spans for border in span), len(words)]
            n_words.append(len(words))
            removed.append([{"first": first, "last": end - 1} for first, end in spans])
            kept.append(b" ".join([word for first, end in zip(borders[::2], borders[1::2], strict=True) for word in words[first:end]]))
        spans_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        yield pa.record_batch(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every document without the words that belong to a repeated run of ``width`` words.

    Words are what stands between ASCII white space.  A run repeats if its words
    stand in another place, of the same document or another one; all copies go.
    Returns doc_id, ``n_words`` of the whole text, ``removed`` (array of first
    and last word, from 0) and ``text``, the words left, joined by one space.

    ``width`` is 5 to 63.  A null text counts as empty.  Ids must be unique;
    rows with a null id are returned whole and not compared.  An empty table
    gives an empty result.
    """
    if not ANCHOR_WORDS <= width < 64:
        raise ValueError(f"runs of {width} words can't be searched; take {ANCHOR_WORDS} to 63")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
    repeated = repeated_edges(texts.where("doc_id is not null"), width)
    losses = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("first", "edges")).alias("repeated"))
    return texts.join(losses.hint("merge"), "doc_id", "left").mapInArrow(
        lambda batches: _remove(batches, width),
        "doc_id bigint, n_words bigint, removed array<struct<first:int,last:int>>, text string",
    )
