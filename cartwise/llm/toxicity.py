"""Toxicity scores of whole documents by a bidirectional gated network.

A document is cut into overlapping windows of words and scored by its most
toxic window, so a long text can't dilute a short insult.  The network is
trained on a bounded sample of labelled documents: in each round it learns
from every document's currently highest window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.gated_network import GatedNetwork, _sigmoid
from cartwise.llm.text_arrays import LOWER, SpanHasher, pieces, text_bytes, token_spans

WINDOW = 48
STRIDE = 24
BATCH = 512
FIRST_CHARACTERS = (3, 4, 5)
LAST_CHARACTERS = (4, 5)
SAMPLE_PER_LABEL = 2000
SAMPLE_CHARACTERS = 20_000
ROUNDS = 10
HIDDEN_SHARE = 0.2


def word_features(text: bytes) -> np.ndarray:
    """Hashes (words, features) of each lower-case word and of its first and last few characters.

    Inflected and compound forms share their beginnings or endings, which lets
    a form that was never seen be judged by its parts.  Runs from within words
    are left out: there are so many that chance ones mislead the network.
    """
    found = []
    for data in pieces(text):
        data = LOWER[data]
        starts, ends = token_spans(data)
        spans = SpanHasher(data)
        columns = [spans(starts, ends)]
        for size in FIRST_CHARACTERS:
            cut = np.minimum(starts + size, ends)
            columns.append(np.where(ends - starts >= size, spans(starts, cut) + np.uint64(size), np.uint64(0)))
        for size in LAST_CHARACTERS:
            cut = np.maximum(ends - size, starts)
            columns.append(np.where(ends - starts > size, spans(cut, ends) + np.uint64(size), np.uint64(0)))
        found.append(np.stack(columns, axis=1))
    return found[0] if len(found) == 1 else np.concatenate(found)


class Vocabulary:
    """Numbers for known feature hashes, 0 for all others."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.concatenate((np.zeros(1, np.uint64), hashes))
        bits = max(16, 3 + len(hashes).bit_length())
        self._shift = np.uint64(64 - bits)
        self._table = np.zeros(1 << bits, np.int32)
        # features that share a slot: the later, more frequent one has it
        self._table[hashes >> self._shift] = np.arange(1, len(hashes) + 1, dtype=np.int32)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        numbers = self._table[hashes >> self._shift]
        return np.where(self.hashes[numbers] == hashes, numbers, 0)


def windows_of(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows (windows, words, features) and where they hold words."""
    count = max(1, -(-(len(features) - WINDOW) // STRIDE) + 1)
    places = np.arange(count)[:, None] * STRIDE + np.arange(WINDOW)
    filled = places < len(features)
    padded = np.concatenate((features, np.zeros((1, features.shape[1]), features.dtype)))
    return padded[np.where(filled, places, len(features))], filled


@dataclass
class ToxicityModel:
    vocabulary: Vocabulary
    network: GatedNetwork

    def logits(self, windows: np.ndarray, filled: np.ndarray) -> np.ndarray:
        scores = [
            self.network.logits(windows[i : i + BATCH].transpose(1, 0, 2), filled[i : i + BATCH].T)
            for i in range(0, len(windows), BATCH)
        ]
        return np.concatenate(scores)

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """The highest window score of each text, between 0 and 1."""
        best: list[float] = []
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> None:
            logits = self.logits(np.concatenate([w for w, _ in held]), np.concatenate([f for _, f in held]))
            firsts = np.cumsum([0] + [len(w) for w, _ in held[:-1]])
            best.extend(np.maximum.reduceat(logits, firsts))
            held.clear()

        for text in texts:
            held.append(windows_of(self.vocabulary.numbers(word_features(text))))
            if sum(len(w) for w, _ in held) >= BATCH:
                flush()
        if held:
            flush()
        return _sigmoid(np.array(best, np.float64))


def fit(texts: list[bytes], labels: np.ndarray, rounds: int = ROUNDS, seed: int = 5) -> ToxicityModel:
    """Train on labelled texts; features of fewer than three texts stay unknown."""
    features = [word_features(text) for text in texts]
    seen, counts = np.unique(np.concatenate([np.unique(f) for f in features] or [np.zeros(0, np.uint64)]), return_counts=True)
    common = (counts >= 3) & (seen > 0)
    vocabulary = Vocabulary(seen[common][np.argsort(counts[common], kind="stable")])
    model = ToxicityModel(vocabulary, GatedNetwork(len(vocabulary.hashes), seed=seed))
    if not len(texts):
        return model
    cut = [windows_of(vocabulary.numbers(f)) for f in features]
    windows, filled = np.concatenate([w for w, _ in cut]), np.concatenate([f for _, f in cut])
    firsts = np.cumsum([0] + [len(w) for w, _ in cut])
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    labels = np.asarray(labels, np.float32)
    rng = np.random.default_rng(seed)
    for turn in range(rounds):
        if turn < 2:  # no window stands out yet: learn from any
            chosen = rng.permutation(len(windows))[: 8 * len(texts)]
        else:
            order = np.lexsort((model.logits(windows, filled), owner))
            chosen = np.concatenate((order[firsts[1:] - 1], rng.integers(0, len(windows), len(texts))))
            # a toxic text may have clean windows: only its highest one counts
            chosen = np.concatenate((chosen[: len(texts)], chosen[len(texts) :][labels[owner[chosen[len(texts) :]]] == 0]))
            chosen = rng.permutation(chosen)
        steps = np.array_split(chosen, max(1, len(chosen) // 128))
        for some in steps * max(1, 24 // len(steps)):
            # features are hidden at random, so that none is relied on alone and unknown words are judged by their parts
            shown = windows[some] * (rng.random(windows[some].shape) >= HIDDEN_SHARE)
            model.network.learn(
                shown.transpose(1, 0, 2), filled[some].T, labels[owner[some]], rate=0.01 if turn < rounds - 4 else 0.003
            )
    return model


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, per_label: int = SAMPLE_PER_LABEL, longest: int = SAMPLE_CHARACTERS
) -> tuple[list[bytes], np.ndarray]:
    """Texts of at most ``per_label`` labels of each kind; those of more than ``longest`` characters are left out.

    The sample is taken from the labels alone, so only its few ids meet the texts.
    """
    chosen = [
        labels.where(F.col(label_col) == label).select("doc_id", F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for label in (0, 1)
    ]
    rows = (
        docs.where(F.length("text") <= longest).select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "text", "label").collect()
    )
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return [row.text.encode() for row in rows], np.array([row.label for row in rows])


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, longest: int = SAMPLE_CHARACTERS
) -> DataFrame:
    """Score every whole text; ``labels`` holds the rows to learn from (doc_id, toxic 0/1).

    The network learns from at most ``per_label`` texts of each label, of up
    to ``longest`` characters, so the driver's work is bounded.  Returns doc_id and ``score`` between 0 and 1.  A null text counts as
    empty.  Labels that are null or have no document are ignored; without any
    labelled text the untrained network scores all texts.  Repeated rows are
    scored alike.  Other columns are not read.
    """
    model = fit(*training_sample(docs, labels, "toxic", per_label, longest))
    packed = docs.sparkSession.sparkContext.broadcast(pickle.dumps((model.vocabulary, model.network.weights)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = pickle.loads(packed.value)
        network = GatedNetwork(1)
        network.weights = weights
        model = ToxicityModel(vocabulary, network)
        for batch in batches:
            scores = model.score(text_bytes(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id bigint, score double")
