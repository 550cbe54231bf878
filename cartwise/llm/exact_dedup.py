"""Groups of documents with identical texts, by Grace hash partitioning.

Spark deals the texts out by content hash.  Inside a task, records that
exceed the memory allowance are partitioned again into spill files, level by
level, until a bucket fits an open-addressing table that compares complete
texts.  Copies that lie in one input partition are first folded into one
record there, so a text that fills a third of the corpus reaches a task once
per input partition instead of once per row.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize
from cartwise.llm.text_arrays import text_bytes

MEMORY_BYTES = 64 << 20
FAN_OUT = 16
LEVELS = 12
RECORD_BYTES = 200  # of a record beside its text
ID_BYTES = 40

_FOLDED = "row_id bigint, local_group bigint, first boolean, copies bigint, content string"
_GROUPS = "local_group bigint, winner bigint, keep_id bigint, group_size bigint, text_sha256 string"


class ContentTable:
    """Open addressing with linear probing from complete texts to positions."""

    def __init__(self, slots: int = 1024):
        self.contents: list[bytes] = []
        self._hashes: list[int] = []
        self._slots = [-1] * slots

    def position(self, content: bytes) -> int:
        """Where ``content`` stands in ``contents``; it is added if new."""
        code = hash(content)
        slot = self._slot(code, content)
        if self._slots[slot] >= 0:
            return self._slots[slot]
        if 2 * len(self.contents) >= len(self._slots):
            self._slots = [-1] * (2 * len(self._slots))
            for place, old in enumerate(self._hashes):
                self._slots[self._slot(old, None)] = place
            slot = self._slot(code, None)
        self._slots[slot] = len(self.contents)
        self.contents.append(content)
        self._hashes.append(code)
        return len(self.contents) - 1

    def _slot(self, code: int, content: bytes | None) -> int:
        """The slot holding ``content``, or the free slot where it belongs."""
        last = len(self._slots) - 1
        slot = code & last
        while (place := self._slots[slot]) >= 0:
            if content is not None and self._hashes[place] == code and self.contents[place] == content:
                return slot
            slot = (slot + 1) & last
        return slot


def _order(row_id: int | None) -> tuple[bool, int]:
    return row_id is not None, row_id or 0


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the copies among the rows of one input partition."""
    next_group = TaskContext.get().partitionId() << 36
    table, members, held = ContentTable(), [], 0

    def flush() -> pa.RecordBatch:
        nonlocal next_group, table, members, held
        rows = []
        for content, ids in zip(table.contents, members, strict=True):
            top = max(range(len(ids)), key=lambda i: _order(ids[i]))
            rows += [(row_id, next_group, i == top, len(ids) if i == top else None, content if i == top else None)
                     for i, row_id in enumerate(ids)]
            next_group += 1
        table, members, held = ContentTable(), [], 0
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        columns[-1] = columns[-1].cast(pa.string())
        return pa.record_batch(columns, ["row_id", "local_group", "first", "copies", "content"])

    for batch in batches:
        for row_id, content in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            place = table.position(content)
            if place == len(members):
                members.append([])
                held += len(content) + RECORD_BYTES
            members[place].append(row_id)
            held += ID_BYTES
            if held > MEMORY_BYTES // 4:
                yield flush()
    if members:
        yield flush()


class _Spill:
    """Records of one partition in a temporary file of the task."""

    def __init__(self):
        self._records: list[tuple] = []
        self._file = tempfile.TemporaryFile()

    def add(self, record: tuple) -> None:
        self._records.append(record)
        if len(self._records) >= 64:
            self._write()

    def _write(self) -> None:
        pickle.dump(self._records, self._file)
        self._records = []

    def read(self) -> Iterator[tuple]:
        self._write()
        end = self._file.tell()
        self._file.seek(0)
        while self._file.tell() < end:
            yield from pickle.load(self._file)
        self._file.close()


def grace_groups(records: Iterable[tuple], memory: int = MEMORY_BYTES, level: int = 0) -> Iterator[list[tuple]]:
    """Lists of the records whose last field, the complete content, is equal.

    Within a list only the first record keeps the content.  Records whose
    distinct contents exceed ``memory`` are partitioned into spill files and
    each file is treated alike, by other bits of the hash at each ``level``.
    """
    table, groups, held = ContentTable(), [], 0
    source = iter(records)
    for record in source:
        place = table.position(record[-1])
        if place == len(groups):
            groups.append([record])
            held += len(record[-1])
        else:
            groups[place].append((*record[:-1], None))
        held += RECORD_BYTES
        if held > memory and len(groups) > 1 and level < LEVELS:
            break
    else:
        yield from groups
        return
    parts = [_Spill() for _ in range(FAN_OUT)]
    held_back = ((*record[:-1], group[0][-1]) for group in groups for record in group)
    for record in chain(held_back, source):
        parts[hash(record[-1]) >> (4 * level + 8) & (FAN_OUT - 1)].add(record)
    del table, groups, held_back
    for part in parts:
        yield from grace_groups(part.read(), memory, level + 1)


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group folded records of equal content and name each group's winner."""
    records = (
        record for batch in batches
        for record in zip(*(batch.column(i).to_pylist() for i in range(3)), text_bytes(batch.column(3)), strict=True)
    )
    rows = []
    for group in grace_groups(records):
        winner = max(group, key=lambda record: (_order(record[1]), -record[0]))
        shared = winner[0], winner[1], sum(record[2] for record in group), hashlib.sha256(group[0][-1]).hexdigest()
        rows += [(record[0], *shared) for record in group]
        if len(rows) >= 10_000:
            yield _group_batch(rows)
            rows = []
    if rows:
        yield _group_batch(rows)


def _group_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
    names = ["local_group", "winner", "keep_id", "group_size", "text_sha256"]
    return pa.record_batch([pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the group of rows with the identical text.

    Returns one row per input row: the id, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` (true for exactly one row of a group)
    and ``text_sha256``.  A null text counts as empty.  A null id ranks below
    all others.  Of repeated rows with the largest id, one is kept.  Other
    columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].cast("bigint").alias("row_id"), docs[text_col].cast("string").alias("content"))
    folded = materialize(rows.mapInArrow(_fold, _FOLDED), "copies")
    groups = (
        folded.where("first")
        .select("local_group", "row_id", "copies", "content")
        .repartition(F.xxhash64("content"))
        .mapInArrow(_match, _GROUPS)
    )
    return folded.select("row_id", "local_group", "first").join(groups, "local_group").select(
        F.col("row_id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("first") & (F.col("local_group") == F.col("winner"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts, the row with the largest id stays.

    Columns are unchanged.  Ids must be unique; a row with a null id stays
    only if its text occurs with no other id.
    """
    kept = copy_groups(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__kept_id"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__kept_id"]), "left_semi")
