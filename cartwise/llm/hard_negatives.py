"""Hard negatives for contrastive training, by exact integer inner products.

Vector components are scaled and floored to integers.  A biased component is
never negative, so those of several rows fit into separate fields of one wide
integer (Kronecker packing): one multiplication for each component of an
anchor advances the scores of all rows in the pack, and the scores are read
from the fields of the sum.  Doubles hold integers of 53 bits exactly and serve
as packs; where the components are too large for that, Python integers do.

Anchors meet all rows in blocks: a task reads one block of anchors, then the
rows of one stripe as a stream, and keeps only the best few of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize

SCALE = 256
ANCHORS = 1 << 15  # of a block
ROWS = 1 << 20  # of a stripe
CELLS = 1 << 21  # scores held at once

_NONE = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The scaled and floored vectors as rows of a matrix, filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(lengths), lengths.max(initial=0)))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(SCALE * values)
    return vectors


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of the whole numbers in two matrices of doubles.

    The shorter vectors count as filled up with zeros.  A product beyond 64
    bits becomes the nearest number that fits.
    """
    depth = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :depth], rows[:, :depth]
    bias = int(max(np.abs(anchors).max(initial=0), np.abs(rows).max(initial=0)))
    width = max(1, (depth * (2 * bias) ** 2).bit_length())
    wide = width > 53
    fields = 4 if wide else 53 // width
    if wide:
        exact = np.frompyfunc(int, 1, 1)
        anchors, rows = exact(anchors), exact(rows)
    anchors, rows = anchors + bias, rows + bias
    filled = np.zeros((-(-len(rows) // fields) * fields, depth), rows.dtype)
    filled[: len(rows)] = rows
    packs = sum(filled[place::fields] * (1 << width * place) for place in range(fields))
    sums = anchors @ packs.T
    if not wide:
        sums = sums.astype(np.int64)
    scores = np.empty((len(anchors), len(filled)), sums.dtype)
    for place in range(fields):
        scores[:, place::fields] = (sums >> width * place) & ((1 << width) - 1)
    scores = scores[:, : len(rows)]
    if depth:
        by_anchor, by_row = anchors.sum(axis=1), rows.sum(axis=1)
        if not wide:
            by_anchor, by_row = by_anchor.astype(np.int64), by_row.astype(np.int64)
        scores = scores - (bias * by_anchor - depth * bias * bias)[:, None] - bias * by_row
    return np.clip(scores, _NONE + 1, _MOST).astype(np.int64)


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and places of the ``count`` greatest of each row, the first of equals first; changes ``scores``."""
    each = np.arange(len(scores))
    places = np.zeros((len(scores), count), np.int64)
    found = np.full((len(scores), count), _NONE)
    for rank in range(count if scores.shape[1] else 0):
        places[:, rank] = scores.argmax(axis=1)
        found[:, rank] = scores[each, places[:, rank]]
        scores[each, places[:, rank]] = _NONE
    return found, places


class _Search:
    """The best rows so far for each wish of a block of anchors."""

    def __init__(self, anchors: pa.RecordBatch, same_label: bool, count: int):
        self.ids, self.labels, self.vectors = _columns(anchors)
        wishes = anchors.column("wishes")
        self.owners = np.repeat(np.arange(len(self.ids)), wishes.value_lengths().to_numpy(zero_copy_only=False))
        self.wishes, low, high = (part.to_numpy(zero_copy_only=False) for part in wishes.flatten().flatten())
        self.low, self.high = low[:, None], high[:, None]
        self.same_label, self.count = same_label, count
        self.scores = np.full((len(self.owners), count), _NONE)
        self.found = np.zeros((len(self.owners), count), np.int64)

    def add(self, rows: pa.RecordBatch) -> None:
        """Take in rows whose ids follow those of all rows before."""
        ids, labels, vectors = _columns(rows)
        step = max(1, CELLS // max(1, len(ids)))
        for start in range(0, len(self.ids), step):
            some = slice(start, start + step)
            scores = inner_products(self.vectors[some], vectors)
            scores[(self.labels[some, None] == labels) != self.same_label] = _NONE
            scores[self.ids[some, None] == ids] = _NONE
            first, last = np.searchsorted(self.owners, (start, start + step))
            for begin in range(first, last, step):
                part = slice(begin, min(begin + step, last))
                wished = scores[self.owners[part] - start]
                wished[(wished < self.low[part]) | (wished > self.high[part])] = _NONE
                best, places = _best(wished, self.count)
                known = np.concatenate((self.scores[part], best), axis=1)
                known_ids = np.concatenate((self.found[part], ids[places] if len(ids) else places), axis=1)
                self.scores[part], order = _best(known, self.count)
                self.found[part] = np.take_along_axis(known_ids, order, axis=1)

    def results(self) -> pa.RecordBatch:
        kept, rank = np.nonzero(self.scores != _NONE)
        return pa.record_batch(
            [self.ids[self.owners[kept]], self.wishes[kept], self.found[kept, rank], self.scores[kept, rank]],
            ["anchor_id", "wish", "found_id", "score"],
        )


def _columns(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"))


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], int, pa.RecordBatch]]:
    """Slices of rows that stand together: block and stripe, role, rows."""
    for batch in batches:
        keys = np.stack([batch.column(place).to_numpy() for place in range(3)])
        turns = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for first, last in pairwise([0, *turns.tolist(), batch.num_rows]):
            if first < last:
                block, stripe, role = keys[:, first].tolist()
                yield (block, stripe), role, batch.slice(first, last - first)


def _search(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, same_label: bool, count: int) -> DataFrame:
    """For each wish of each anchor, the ``count`` best rows within its bounds: anchor_id, wish, found_id, score, rank.

    ``rows`` has id, label and vector; ``anchors`` has ``wishes``, too, an
    array of (wish, low, high).
    """
    spark = rows.sparkSession
    blocks = -(-n_anchors // ANCHORS) or 1
    # enough stripes for all cores, even if one block holds all anchors
    stripes = max(-(-n_rows // ROWS), 4 * spark.sparkContext.defaultParallelism // blocks, 1)

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    wishes = anchors.schema["wishes"].dataType
    asked = anchors.withColumn("block", dealt(blocks)).select(
        "block", each(stripes).alias("stripe"), F.lit(0).alias("role"), "id", "label", "vector", "wishes"
    )
    searched = rows.withColumn("stripe", dealt(stripes)).select(
        each(blocks).alias("block"), "stripe", F.lit(1).alias("role"), "id", "label", "vector", F.lit(None).cast(wishes).alias("wishes")
    )

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), lambda run: run[0]):
            waiting: list[pa.RecordBatch] = []
            search = None
            for _, role, part in runs:
                if role == 0:
                    waiting.append(part)
                elif waiting:
                    search = search or _Search(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], same_label, count)
                    search.add(part)
            if search:
                yield search.results()

    found = (
        asked.unionByName(searched).repartition("block", "stripe").sortWithinPartitions("block", "stripe", "role", "id")
        .mapInArrow(task, "anchor_id bigint, wish bigint, found_id bigint, score bigint")
    )
    order = W.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """The rows of other labels that score nearly as high for an anchor as its positives.

    A score is the inner product of two vectors, each component times 256 and
    floored.  An anchor's positives are the first ``positives`` other rows of
    its label; for each of them the first ``negatives`` rows of other labels
    are returned whose score is ``least`` to ``most`` percent of the positive's.
    Higher scores come first, ties by smaller id.

    Returns anchor_id, positive_id, ``rank`` (from 1), negative_id,
    positive_score and negative_score; anchors without a positive or a
    negative have no rows.  Rows with a null id, label or vector, or a
    component that is null or not finite, take no part.  Vectors of different
    lengths count as filled up with zeros.  Scores beyond 64 bits count as the
    nearest number that fits.  Ids must be unique.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    valid = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    n_rows, n_anchors = valid.agg(F.count("*"), F.count_if("is_anchor")).first()
    anchors = valid.where("is_anchor").drop("is_anchor")
    valid = valid.drop("is_anchor")

    def wishes(*parts: Column) -> Column:
        return F.struct(*(part.cast("bigint").alias(name) for name, part in zip(("wish", "low", "high"), parts, strict=True)))

    anything = F.array(wishes(F.lit(0), F.lit(_NONE + 1), F.lit(_MOST)))
    best = _search(valid, anchors.withColumn("wishes", anything), n_rows, n_anchors, True, positives)
    known = materialize(best.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # no score lies between two shares of a negative one; the parts below don't overflow
    hundreds, rest = F.expr("positive_score div 100"), F.col("positive_score") % 100
    bounds = wishes(F.col("positive_id"), least * hundreds + F.ceil(least * rest / 100), most * hundreds + F.floor(most * rest / 100))
    wanted = known.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(bounds).alias("wishes"))
    asked = anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).drop("anchor_id")
    near = _search(valid, asked, n_rows, n_anchors, False, negatives)
    return near.withColumnRenamed("wish", "positive_id").join(known, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
