"""Quality and toxicity: held-out accuracy on made-up labels, gradients, odd rows."""

from __future__ import annotations

import random

import numpy as np

from cartwise.llm import quality, toxicity
from cartwise.llm.gated_network import GatedNetwork, _sigmoid
from cartwise.llm.quality import quality_scores
from cartwise.llm.toxicity import toxicity_scores
from tests.llm.conftest import made_up_text


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = GatedNetwork(20, 4, 3)
    net.weights = {name: weight.astype(float) for name, weight in net.weights.items()}
    windows, filled, labels = rng.integers(1, 20, (6, 5, 2)), np.ones((6, 5), bool), rng.integers(0, 2, 5)
    filled[4:, 2] = False

    def loss() -> float:
        logits, _ = net.forward(windows, filled)
        return float(np.sum(np.logaddexp(0, logits) - labels * logits))

    logits, seen = net.forward(windows, filled)
    for name, grad in net.gradients(_sigmoid(logits) - labels, seen).items():
        place = (int(windows[0, 0, 0]), 1) if name == "vectors" else tuple(0 for _ in grad.shape)
        weight = net.weights[name]
        weight[place] += 1e-4
        above = loss()
        weight[place] -= 2e-4
        assert abs((above - loss()) / 2e-4 - grad[place]) < 1e-4
        weight[place] += 1e-4
    assert np.allclose(net.logits(windows, filled), net.forward(windows, filled)[0], atol=1e-5)


def test_toxicity_finds_one_bad_stem_in_long_texts():
    """The insult is an invented stem with changing endings."""
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(500):
        words = made_up_text(rng, rng.randint(10, 300)).split()
        if i % 2:
            for _ in range(1 + len(words) // 60):
                words.insert(rng.randrange(len(words)), "grumpf" + rng.choice(("", "er", "en", "ling")))
        texts.append(" ".join(words).encode())
        labels.append(i % 2)
    model = toxicity.fit(texts[:400], np.array(labels[:400]))
    assert np.mean((model.score(texts[400:]) >= 0.5) == labels[400:]) >= 0.9


def test_an_invented_insult_is_known_at_a_words_end():
    """Words that end in the invented stem share features with it; learned from some compounds, it is found in others."""
    def features(text: bytes) -> set[int]:
        return {int(code) for row in toxicity.word_features(text) for code in row if code}

    assert all(len(features(b"grumpf") & features(text)) >= 2 for text in (b"vollgrumpf", b"An UNGRUMPF", b"x" * 500 + b"grumpf"))
    assert len(toxicity.word_features(b"a bc def ghijk")) == 4
    assert len(toxicity.word_features(b"")) == 0
    def insulted(seed: int, count: int, *forms: str) -> tuple[list[bytes], np.ndarray]:
        rng, texts = random.Random(seed), []
        for i in range(count):
            words = made_up_text(rng, rng.randint(10, 100)).split()
            if i % 2:
                words.insert(rng.randrange(len(words)), rng.choice(forms))
            texts.append(" ".join(words).encode())
        return texts, np.arange(count) % 2

    model = toxicity.fit(*insulted(8, 1200, "grumpf", "vollgrumpf", "obergrumpf", "ungrumpf"))
    texts, labels = insulted(9, 100, "supergrumpf", "halbgrumpf", "kleingrumpf")
    assert np.mean((model.score(texts) >= 0.5) == labels) >= 0.8


def test_quality_tells_junk_from_prose():
    rng = random.Random(4)
    texts = [made_up_text(rng, 90) for _ in range(300)]
    labels = np.arange(300) % 2
    texts = [t.encode() if label else " ".join(w + " !!" for w in t.upper().split()).encode() for t, label in zip(texts, labels, strict=True)]
    sums = np.zeros((quality.ROWS, quality.SIZE), np.float32)
    quality.add_contexts(sums, texts)
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    pools = np.array([quality.pooled(text, vectors) for text in texts], float)
    model = quality.fit(pools[:200], labels[:200].astype(float))
    assert np.mean((model.score(pools[200:]) >= 0.5) == labels[200:]) >= 0.95


def test_scores_take_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(9, 1, 0), (12, 0, 1), (15, None, None), (999, 1, 1), (0, 1, 0)], "doc_id bigint, quality int, toxic int")
    for scores in (quality_scores, toxicity_scores):
        for known in (labels, labels.where("false")):
            found = scores(odd_documents, known).collect()
            assert len(found) == odd_documents.count()
            assert all(0 <= row.score <= 1 for row in found)
        assert scores(no_documents, labels).isEmpty()
