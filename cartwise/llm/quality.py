"""Quality scores from random-indexing word vectors and a small network.

Random indexing gives every word a fixed sparse random vector and describes a
word by the sum of the random vectors that occur next to it anywhere in the
corpus.  Tasks add these sums up over all documents; words share a fixed
number of rows by hash, so the table of word vectors has the same size for
any corpus.  A document's pooled word vectors go through a two-layer network
whose probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize
from cartwise.llm.text_arrays import SpanHasher, pieces, text_bytes, token_spans

ROWS = 1 << 14
SIZE = 32
BLOCKS = 64  # of rows, added up apart from each other
NEAR = (-2, -1, 1, 2)
SAMPLE_ROWS = 20_000
HIDDEN = 32

_BLOCK = "block int, sums binary"


def token_codes(text: bytes) -> np.ndarray:
    """One hash for each run of letters and digits or of other signs."""
    found = [SpanHasher(data)(*token_spans(data)) for data in pieces(text)]
    return found[0] if len(found) == 1 else np.concatenate(found)


def add_contexts(sums: np.ndarray, texts: Iterable[bytes]) -> None:
    """Add to each word's row the random vectors of the words near it.

    A random vector has two places set to 1 or -1, taken from the word's hash.
    """
    cells: list[np.ndarray] = []
    signs: list[np.ndarray] = []
    held = 0

    def flush() -> None:
        nonlocal held
        if cells:
            added = np.bincount(np.concatenate(cells), np.concatenate(signs), ROWS * SIZE)
            sums[:] += added.reshape(ROWS, SIZE).astype(np.float32)
        cells.clear()
        signs.clear()
        held = 0

    for text in texts:
        codes = token_codes(text)
        rows = (codes >> np.uint64(40)).astype(np.int64) % ROWS * SIZE
        for shift in (0, 8):
            part = codes >> np.uint64(shift)
            places = (part & np.uint64(SIZE - 1)).astype(np.int64)
            marks = ((part >> np.uint64(7)) & np.uint64(1)).astype(np.int8) * 2 - 1
            for step in NEAR:
                own, other = (slice(None, -step), slice(step, None)) if step > 0 else (slice(-step, None), slice(None, step))
                cells.append(rows[own] + places[other])
                signs.append(marks[other])
                held += len(cells[-1])
        if held > 1 << 21:
            flush()
    flush()


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((ROWS, SIZE), np.float32)
    for batch in batches:
        add_contexts(sums, text_bytes(batch.column(0)))
    yield _blocks(dict(enumerate(np.split(sums, BLOCKS))))


def _blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([block.astype(np.float32).tobytes() for block in blocks.values()], pa.binary())
    return pa.record_batch([pa.array(list(blocks), pa.int32()), sums], ["block", "sums"])


def _add_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up blocks of the same number, one at a time."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            part = np.frombuffer(sums, np.float32)
            totals[block] = totals[block] + part if block in totals else part.astype(np.float64)
    yield _blocks(totals)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word vectors (rows, size) learned from all texts, of length 1 or 0.

    The driver receives one block of each number: 2 MB for any corpus.
    """
    partial = docs.select(F.col("text").cast("string")).mapInArrow(_contexts, _BLOCK)
    summed = partial.repartition(BLOCKS, "block").mapInArrow(_add_blocks, _BLOCK).collect()
    vectors = np.zeros((BLOCKS, ROWS // BLOCKS * SIZE), np.float32)
    for row in summed:
        vectors[row.block] += np.frombuffer(row.sums, np.float32)
    vectors = vectors.reshape(ROWS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """The mean of a text's word vectors, and of the products of successive ones.

    The second part tells how alike neighbouring words are.  An empty text is
    all zeros.
    """
    total, count = np.zeros(2 * SIZE), 0
    for data in pieces(text):
        codes = SpanHasher(data)(*token_spans(data))
        for start in range(0, len(codes), 1 << 16):
            some = vectors[(codes[start : start + (1 << 16)] >> np.uint64(40)).astype(np.int64) % ROWS]
            total[:SIZE] += some.sum(axis=0)
            total[SIZE:] += np.einsum("ij,ij->j", some[1:], some[:-1])
            count += len(some)
    return (total / max(count, 1)).astype(np.float32)


@dataclass
class QualityModel:
    """Standardised inputs, one hidden layer, and a temperature for the logits."""

    center: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def hidden(self, pools: np.ndarray) -> np.ndarray:
        inputs = np.clip((pools - self.center) / self.spread, -8, 8)
        return np.tanh(np.column_stack((inputs, np.ones(len(inputs)))) @ self.inner)

    def score(self, pools: np.ndarray) -> np.ndarray:
        logits = np.column_stack((self.hidden(pools), np.ones(len(pools)))) @ self.outer
        return 0.5 * (1 + np.tanh(logits / self.temperature / 2))


def fit(pools: np.ndarray, labels: np.ndarray, steps: int = 1500, seed: int = 3) -> QualityModel:
    """Train on pooled vectors; a fifth of them, held back, sets the temperature."""
    rng = np.random.default_rng(seed)
    width = pools.shape[1]
    model = QualityModel(
        pools.mean(axis=0) if len(pools) else np.zeros(width),
        pools.std(axis=0) + 1e-4 if len(pools) else np.ones(width),
        rng.normal(0, width**-0.5, (width + 1, HIDDEN)),
        np.zeros(HIDDEN + 1),
    )
    if not len(pools):
        return model
    order = rng.permutation(len(pools))
    held, learned = order[: len(order) // 5], order[len(order) // 5 :]
    moments = [np.zeros_like(w) for w in (model.inner, model.inner, model.outer, model.outer)]
    for step in range(1, steps + 1):
        some = rng.choice(learned, min(256, len(learned)), replace=False)
        inputs = np.column_stack((np.clip((pools[some] - model.center) / model.spread, -8, 8), np.ones(len(some))))
        hidden = np.tanh(inputs @ model.inner)
        error = (model.score(pools[some]) - labels[some]) / len(some)
        back = np.outer(error, model.outer[:-1]) * (1 - hidden**2)
        grads = inputs.T @ back + 1e-4 * model.inner, np.append(hidden.T @ error, error.sum()) + 1e-4 * model.outer
        rate = 0.01 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for place, (weights, grad) in enumerate(zip((model.inner, model.outer), grads, strict=True)):
            mean, square = moments[2 * place], moments[2 * place + 1]
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad**2 - square)
            weights -= rate * mean / (np.sqrt(square) + 1e-8)
    if len(held):
        def loss(temperature: float) -> float:
            model.temperature = temperature
            likely = np.clip(model.score(pools[held]), 1e-7, 1 - 1e-7)
            return -np.mean(np.where(labels[held] == 1, np.log(likely), np.log(1 - likely)))

        model.temperature = min(np.geomspace(0.5, 5, 40), key=loss)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every whole text; ``labels`` holds the rows to learn from (doc_id, quality 0/1).

    Word vectors come from all texts; the network learns from about
    ``sample_rows`` labelled documents, chosen by a hash of their ids.  Returns doc_id and ``score`` between
    0 and 1.  A null text counts as empty; null labels and labels without a
    document are ignored; without any, all scores are 0.5.  Repeated rows are
    scored alike.  Other columns are not read.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pools = [pooled(text, vectors.value).tobytes() for text in text_bytes(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(pools, pa.binary())], ["doc_id", "pool"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pools = materialize(rows.mapInArrow(pool, "doc_id bigint, pool binary"), "pools")
    known = labels.where("quality is not null").select("doc_id", "quality")
    # chosen before they meet the texts, so no more rows reach the driver however many tasks there are
    share = min(1, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = sorted(pools.join(chosen, "doc_id").select("doc_id", "quality", "pool").collect())
    model = fit(_stacked([row.pool for row in sample]), np.array([row.quality for row in sample], float))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_stacked(batch.column(1).to_pylist()))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return pools.mapInArrow(score, "doc_id bigint, score double")


def _stacked(pools: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(pools), np.float32).reshape(-1, 2 * SIZE).astype(np.float64)
