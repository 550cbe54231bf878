"""Repeated passages, spelling variants and hard negatives, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cartwise.llm.hard_negatives import hard_negatives, inner_products
from cartwise.llm.repeated_passages import first_least, remove_repeated_passages
from cartwise.llm.spelling import lower_ascii, spelling_variants, word_counts
from tests.llm.conftest import made_up_text

WIDTH = 8


def without_repeats(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    runs = Counter(tuple(found[at : at + width]) for found in words.values() for at in range(len(found) - width + 1))
    left = {}
    for i, found in words.items():
        gone = {at + k for at in range(len(found) - width + 1) if runs[tuple(found[at : at + width])] > 1 for k in range(width)}
        left[i] = (len(found), " ".join(word for at, word in enumerate(found) if at not in gone))
    return left


def test_first_least_matches_a_loop():
    codes = np.random.default_rng(1).integers(0, 9, 60)
    for width in (1, 2, 5, 7, 31):
        expected = [at + int(np.argmin(codes[at : at + width])) for at in range(len(codes) - width + 1)]
        assert first_least(codes, width).tolist() == expected


def test_passages_match_a_count_of_all_runs(spark):
    rng = random.Random(5)
    passages = [made_up_text(rng, n) for n in (7, 8, 9, 12, 30)]
    texts = {i: " ".join(rng.choice([*passages, made_up_text(rng, rng.randint(1, 20))]) for _ in range(rng.randint(0, 6))) for i in range(60)}
    # runs within one text: one word, two words in turn, and a longer cycle
    texts |= {60: "la " * 40, 61: "la di " * 20, 62: "a b c d e f g h i j " * 3, 63: None, 64: "", 65: texts[1], 66: "\x1c".join("abcdefgh"), 67: "é è " * 9}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(7)
    found = {row.doc_id: row for row in remove_repeated_passages(docs, WIDTH).collect()}
    assert {i: (row.n_words, row.text) for i, row in found.items()} == without_repeats(texts, WIDTH)
    for row in found.values():
        assert sum(span.last - span.first + 1 for span in row.removed) == row.n_words - len(row.text.encode().split())


def test_passages_of_odd_documents(spark, odd_documents, no_documents):
    texts = {row.doc_id: row.text for row in odd_documents.collect()}
    found = {row.doc_id: (row.n_words, row.text) for row in remove_repeated_passages(odd_documents).collect()}
    assert found == without_repeats(texts, 35)
    assert remove_repeated_passages(no_documents).collect() == []
    unnamed = spark.createDataFrame([(None, "word " * 50), (None, None)], "doc_id bigint, text string")
    assert sorted(row.n_words for row in remove_repeated_passages(unnamed).collect()) == [0, 50]
    with pytest.raises(ValueError):
        remove_repeated_passages(odd_documents, 64)


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(texts: list[str | None], min_length: int, min_count: int, ratio: int) -> set[tuple]:
    counts = Counter(lower_ascii(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [other for other in words if one_letter_apart(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= ratio * words[word]:
            forms[word] = best
    found = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, len(near[word]), words.get(forms.get(word))))
    return found


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abÀé", k=rng.randint(2, 5))) for _ in range(150)] + ["hello", "helo", "hellllo", "helllo", "ÉTÉ", "étÉ"]
    weights = [rng.choice((1, 1, 2, 9, 50, 300)) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=200)) + rng.choice((".", " X", "ÿ×")) for _ in range(40)] + [None, "", "1234"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(5)
    found = spelling_variants(docs, min_length=3, min_count=2, ratio=3)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(row) for row in found.collect()} == variants(texts, 3, 2, 3)


def test_variants_of_odd_documents(spark, odd_documents, no_documents):
    texts = [row.text for row in odd_documents.collect()]
    assert {tuple(row) for row in spelling_variants(odd_documents).collect()} == variants(texts, 6, 5, 5)
    assert spelling_variants(no_documents).collect() == []
    # made-up words of many thousand letters
    long = "ab" * 5_000
    docs = spark.createDataFrame([(f"{long} " * 10 + f"{long}a " * 2,), ("Word wOrd",)], "text string")
    found = {row.word: (row.form, row.n) for row in spelling_variants(docs, min_count=2).collect()}
    assert found == {long: (None, 10), long + "a": (long, 2)}
    assert {row.word: row.n for row in word_counts(docs, min_length=4).collect() if len(row.word) < 9} == {"word": 2}


def negatives(rows: list[tuple], is_anchor, positives: int, count: int) -> set[tuple]:
    usable = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[i] = ([int(np.floor(256 * float(x))) for x in vector], label)
    found = set()
    for anchor, (vector, label) in usable.items():
        if not is_anchor(anchor):
            continue
        scores = {i: sum(a * b for a, b in zip(vector, other)) for i, (other, _) in usable.items() if i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if usable[i][1] == label][:positives]:
            wanted = [i for i in ranked if usable[i][1] != label and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            found |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(wanted[:count], 1)}
    return found


def test_negatives_match_a_comparison_of_all_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (300, 12)).round(1) + 0.2
    rows = [(i, vector.tolist(), int(rng.integers(0, 4))) for i, vector in enumerate(vectors)]
    # odd rows: nothing to compare, repeated vectors, other lengths, and numbers that no double can pack
    rows += [(300, None, 1), (301, [0.1] * 11 + [None], 1), (302, [float("nan")] * 12, 1), (303, [float("inf")] * 12, 1), (304, vectors[0].tolist(), None)]
    rows += [(305, vectors[0].tolist(), 1), (310, vectors[0].tolist(), 2), (315, [], 1), (320, [1.5], 2), (325, [0.5] * 20, 3)]
    rows += [(330 + i, [1e6 + i, -3e5] + [0.1] * 10, i % 2) for i in range(8)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(6)
    expected = negatives(rows, lambda i: i % 5 == 0, 3, 2)
    found = hard_negatives(frame.selectExpr("*", "1 AS id", "2 AS stripe", "3 AS score"), frame["vec_id"] % 5 == 0, positives=3, negatives=2)
    assert {tuple(row) for row in found.collect()} == expected
    assert len(expected) > 100
    assert hard_negatives(frame.where("false"), frame["vec_id"] == 0).collect() == []
    assert hard_negatives(frame, frame["vec_id"] == -1).collect() == []


@pytest.mark.parametrize("size", [0, 1, 300, 10**6, 10**11])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(3)
    anchors, rows = (rng.integers(-size, size + 1, (n, 9)).astype(float) for n in (4, 7))
    exact = [[sum(int(a) * int(b) for a, b in zip(one, other, strict=True)) for other in rows] for one in anchors]
    limit = 2**63 - 1
    assert inner_products(anchors, rows).tolist() == [[max(-limit, min(limit, value)) for value in line] for line in exact]
