"""Near-duplicate documents: an n-gram Jaccard join by a MinHash LSH forest.

Every distinct text gets one label per tree, the row of its minimum hashes.
Labels are a prefix tree: texts with much in common share long prefixes.
Prefixes are shortened to the depth at which the forest finds pairs at the
threshold with the target recall.  All texts that share a prefix are compared
bit by bit, and what looks alike is joined into groups.  Within a group all
pairs are compared by the exact Jaccard similarity of their word n-grams, and
the verified links are joined into classes.

Large groups are dealt out in blocks, and each block is compared with itself
and with every other one, in a task of its own.  A comparison passes on one
row for each text, with the number of its links and one text that they connect
it to, so the tables stay small where very many texts are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.storage import materialize
from cartwise.llm.text_arrays import shingle_hashes, text_bytes

TREES = 12
DEPTH = 8
HASHES = 128  # also compared bit by bit to judge candidates before their texts are fetched
LABEL_BYTES = 2
RECALL = 0.995
# rows and bytes of a block; a comparison holds two blocks in memory
SIGNATURE_BLOCK = 2048
TEXT_BLOCK = 512
BLOCK_BYTES = 1 << 25

_SEEDS = np.random.default_rng(20).integers(1, 1 << 32, (2, HASHES), dtype=np.uint32)


def match_depth(threshold: float, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix by which ``trees`` trees find a pair at ``threshold`` with ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the shingles."""
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(codes), 4096):
        some = (codes[start : start + 4096] ^ _SEEDS[0][:, None]) * (_SEEDS[1][:, None] | np.uint32(1))
        np.minimum(least, some.min(axis=1), out=least)
    return least


def _sign(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Length, tree labels and one bit of every minimum hash; null labels for a text without words."""
    for batch in batches:
        labels, bits = [], []
        texts = text_bytes(batch.column(2))
        for text in texts:
            shingles = shingle_hashes(text, width)
            if not len(shingles):
                labels.append(None)
                bits.append(None)
                continue
            least = min_hashes(shingles)
            mixed = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            labels.append((mixed[: TREES * DEPTH] >> np.uint32(16)).astype(">u2").tobytes())
            bits.append(np.packbits((mixed >> np.uint32(31)).astype(bool)).tobytes())
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(map(len, texts), pa.int64()), pa.array(labels, pa.binary()), pa.array(bits, pa.binary())],
            ["row_id", "digest", "length", "labels", "bits"],
        )


def _blocks_to_compare(rows: DataFrame, group: str, content: str, block: int) -> DataFrame:
    """Every pair of blocks of each group, as rows that stand together: group, one, two, own, text_id, content.

    ``rows`` has the ``n`` rows and ``bytes`` of its group in every row.
    """
    blocks = F.greatest(F.ceil(F.col("n") / block), F.ceil(F.col("bytes") / BLOCK_BYTES))
    dealt = rows.select(group, "text_id", content, F.pmod(F.xxhash64("text_id"), blocks).alias("own"), blocks.alias("blocks"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        group, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "text_id", content
    )
    return pairs.repartition(group, "one", "two").sortWithinPartitions(group, "one", "two")


def _with_group_size(rows: DataFrame, group: str, length: str) -> DataFrame:
    """``n`` and ``bytes``, the number of rows of the group and their sum of ``length``, for groups of two or more."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum(F.expr(length)).alias("bytes"))
    sizes = materialize(sizes.where("n > 1"), "group-sizes")
    # groups grow in number with the corpus, so they are merged at every size
    return rows.join(sizes.hint("merge"), group)


def _parts(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected to."""
    firsts = np.arange(len(alike))
    left = np.ones(len(alike), bool)
    for first in range(len(alike)):
        todo = [first] if left[first] else []
        left[first] = False
        while todo:
            reached = np.flatnonzero(alike[todo.pop()] & left)
            left[reached] = False
            firsts[reached] = first
            todo += reached.tolist()
    return firsts


_LINKS = "a bigint, b bigint, n bigint"


def _compare(batches: Iterable[pa.RecordBatch], alike: Callable[[list[bytes]], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of ``_blocks_to_compare``.

    Returns a row for each text ``a`` that is like others: their number ``n``
    and the least text ``b`` that it is connected to (for that text itself).
    """
    rows = (
        row for batch in batches
        for row in zip(*(batch.column(i).to_pylist() for i in range(5)), text_bytes(batch.column(5)), strict=True)
    )
    for (_, one, two), members in groupby(rows, itemgetter(0, 1, 2)):
        # in the order of their ids, so that all comparisons name the same text of a group
        _, _, _, own, ids, contents = zip(*sorted(members, key=itemgetter(4)), strict=True)
        blocks, ids = np.array(own), np.array(ids, np.int64)
        apart = blocks[:, None] != blocks if one != two else ~np.eye(len(ids), dtype=bool)
        found = alike(list(contents)) & apart
        counts = found.sum(axis=1)
        linked = np.flatnonzero(counts)
        if not len(linked):
            continue
        yield pa.record_batch([ids[linked], ids[_parts(found)[linked]], counts[linked].astype(np.int64)], ["a", "b", "n"])


def look_alikes(signed: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all texts that share a prefix in a tree and look alike by their bits."""
    # four standard deviations of the bitwise estimate below the threshold
    least_alike = max(0.2, threshold - 8 * (0.25 * (1 - threshold**2) / HASHES) ** 0.5)
    size, prefix = LABEL_BYTES * DEPTH, LABEL_BYTES * match_depth(threshold)

    def alike(bits: list[bytes]) -> np.ndarray:
        signs = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1) * np.float32(2) - 1
        return signs @ signs.T >= HASHES * least_alike

    trees = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)),
        lambda t: F.concat(F.unhex(F.lpad(F.hex(t), 2, "0")), F.substring("labels", t * size + 1, F.lit(prefix))),
    ))
    rows = signed.where("labels is not null").select(trees.alias("key"), "text_id", "bits")
    blocks = _blocks_to_compare(_with_group_size(rows, "key", "octet_length(bits)"), "key", "bits", SIGNATURE_BLOCK)
    return blocks.mapInArrow(lambda batches: _compare(batches, alike), _LINKS).where("a != b").select("a", "b").distinct()


def similarities(texts: list[bytes], width: int) -> np.ndarray:
    """The exact Jaccard similarity of the word runs of every two texts."""
    sets = [shingle_hashes(text, width) for text in texts]
    sizes = np.array([len(one) for one in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    kept = common[columns]
    rows, columns = np.repeat(np.arange(len(sets)), sizes)[kept], (np.cumsum(common) - 1)[columns[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), 4096):
        first, last = np.searchsorted(columns, (start, start + 4096))
        holds = np.zeros((len(sets), columns[last - 1] - start + 1), np.float32)
        holds[rows[first:last], columns[first:last] - start] = 1
        shared += holds @ holds.T
    return shared / (sizes[:, None] + sizes - shared)


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The class of near duplicates of every document.

    Two texts are linked if their sets of ``width``-word runs have a Jaccard
    similarity of ``threshold`` or more; words are runs between white space,
    and a shorter text is one run.  Classes are what links and identical
    texts connect.  Returns one row per input row: the id, ``class_id`` (the
    least id of the class), ``n_links`` (other texts with a verified link to
    this one) and ``class_size`` (rows).

    A null text counts as empty; empty texts are one class of their own.  Ids
    must be unique and are cast to bigint; rows with a null id are alone in
    a class of null id.  An empty table gives an empty result.
    """
    rows = docs.select(
        docs[id_col].cast("bigint").alias("row_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("content")
    )
    signed = materialize(
        rows.select("row_id", F.unhex(F.sha2("content", 256)).alias("digest"), "content").mapInArrow(
            lambda batches: _sign(batches, width), "row_id bigint, digest binary, length bigint, labels binary, bits binary"
        ),
        "signatures",
    )
    texts = materialize(
        signed.where("row_id is not null").groupBy("digest").agg(
            F.min("row_id").alias("text_id"), F.count("*").alias("n_rows"), F.max("length").alias("length"), F.first("labels").alias("labels"), F.first("bits").alias("bits")
        ),
        "texts",
    )
    groups = connected_components(materialize(look_alikes(texts, threshold), "look-alikes")).withColumnRenamed("node", "text_id")
    grouped = materialize(_with_group_size(groups.join(texts.select("text_id", "length"), "text_id"), "component", "length"), "groups")
    # the ids grow with the corpus, so they are merged with the texts at every size
    contents = rows.join(grouped.hint("merge"), rows["row_id"] == grouped["text_id"]).select("component", "text_id", "content", "n", "bytes")
    found = materialize(
        _blocks_to_compare(contents, "component", "content", TEXT_BLOCK).mapInArrow(
            lambda batches: _compare(batches, lambda texts: similarities(texts, width) >= threshold), _LINKS
        ),
        "links",
    )
    classes = connected_components(found.where("a != b").select("a", "b"))
    degrees = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    members = (
        texts.select("digest", "text_id", "n_rows")
        .join(classes, texts["text_id"] == classes["node"], "left").drop("node")
        .join(degrees, texts["text_id"] == degrees["node"], "left").drop("node")
        .withColumn("class_id", F.coalesce("component", "text_id"))
    )
    members = materialize(members.select("digest", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_rows"), "members")
    sizes = members.groupBy("class_id").agg(F.sum("n_rows").alias("class_size"))
    sized = members.join(sizes, "class_id")
    own = F.col("row_id").isNotNull()
    return signed.select("row_id", F.when(own, F.col("digest")).alias("digest")).join(sized, "digest", "left").select(
        F.col("row_id").alias(id_col),
        "class_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the least of its near-duplicate class, or null."""
    classes = near_duplicate_classes(docs, id_col, text_col, **options)
    others = classes.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("__other_id"))
    return docs.join(others, docs[id_col] == others["__other_id"], "left_anti")
