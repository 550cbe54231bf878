"""Tokens, fingerprints, source mix, licenses and URL rules."""

from __future__ import annotations

import os
import random
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from cartwise.llm.byte_pairs import BytePairEncoder, decode_tokens, encode_texts, parse_ranks
from cartwise.llm.fingerprints import _masks, fingerprint, fingerprint_edits, likeness, with_paragraphs, without_paragraphs
from cartwise.llm.license_texts import NOTICES, TEXTS, full_texts
from cartwise.llm.licenses import NoticeFinder, license_coverage, patience_matches
from cartwise.llm.mixing import mix_sources, take_mix, whole_copies
from cartwise.llm.queries import URL_RULES, ranks_path
from cartwise.llm.url_rules import judge_urls
from tests.llm.conftest import made_up_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder_and_ranks():
    with open(ranks_path(), "rb") as file:
        ranks = parse_ranks(file.read())
    return BytePairEncoder(ranks), ranks


def test_encoding_equals_tiktoken():
    encoder, ranks = encoder_and_ranks()
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    signs = [chr(i) for i in (*range(0x250), *range(0x2000, 0x2070), 0x3000, 0x4E00, 0x660, 0x1F600)] + ["\r\n", "'s", " the", "   "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(3000)] + ["a" * 5000, made_up_text(rng, 500)]
    for text in texts:
        tokens = encoder.encode(text)
        assert tokens == other.encode_ordinary(text)
        assert encoder.decode(tokens) == text.encode()


def test_edits_and_appends_equal_a_fresh_encoding():
    encoder, _ = encoder_and_ranks()
    rng = random.Random(2)
    for _ in range(300):
        data = made_up_text(rng, 20).encode()[:120]
        start = rng.randint(0, len(data))
        end = rng.randint(start, min(len(data), start + 6))
        last = encoder.extend([-1], data)
        after, changed = encoder.edit(last, data, start, end, os.urandom(rng.randint(0, 4)))
        assert changed == encoder.extend([-1], after)
        assert encoder.extend(last, data + b"ing") == encoder.extend([-1], data + b"ing")


def test_round_trip_of_odd_rows(odd_documents, no_documents):
    encoded = encode_texts(odd_documents, ranks_path())
    decoded = {row.doc_id: row.text for row in decode_tokens(encoded, ranks_path()).collect()}
    assert decoded == {row.doc_id: row.text or "" for row in odd_documents.collect()}
    assert encode_texts(no_documents, ranks_path()).isEmpty()


def test_fingerprints_add_up_in_any_order(spark):
    rows = spark.createDataFrame([("b.\na. c\nb.", "b.\nb.", "a. c", "b.\nb.\na. c")], "whole string, part string, rest string, moved string")
    whole, part, rest, moved = (fingerprint(F.col(c)) for c in rows.columns)
    found = rows.select(
        (whole == moved).alias("order"), (with_paragraphs(part, rest) == whole).alias("added"),
        (without_paragraphs(whole, rest) == part).alias("removed"), (whole == part).alias("other"), likeness(whole, moved).alias("like"),
    ).first()
    assert tuple(found) == (True, True, True, False, 1.0)


def test_edited_texts_use_the_next_document(odd_documents, no_documents):
    texts = {row.doc_id: row.text or "" for row in odd_documents.collect()}
    ids = sorted(texts)
    following = dict(zip(ids, ids[1:] + ids[:1], strict=True))
    found = fingerprint_edits(odd_documents).collect()
    assert len(found) == len(ids)
    for row in found:
        text, half = texts[row.doc_id], len(texts[row.doc_id]) // 2
        assert row.edited == text[: len(text) - half] + texts[following[row.doc_id]][:half]
        assert row.n_chars == len(text)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.near_next == 1) >= (text == texts[following[row.doc_id]])
    assert fingerprint_edits(no_documents).isEmpty()


def test_edited_texts_are_closer_than_other_texts(spark):
    """Whatever the phrases are like: many, one long one, or the same one again and again."""
    rng = random.Random(6)
    texts = [made_up_text(rng, 120) for _ in range(40)]
    texts[::4] = [text.replace(".\n", " ") for text in texts[::4]]
    texts[10] = "Buy this now! " * 60
    rows = fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(row.near_edited > row.near_next for row in rows)
    assert sum(row.near_edited for row in rows) / len(rows) > 0.4
    assert sum(row.near_next for row in rows) / len(rows) < 0.1


def test_likeness_survives_counters_that_wrap(spark):
    rng = random.Random(7)
    rows = spark.createDataFrame([(made_up_text(rng, 300), made_up_text(rng, 300))], "text string, other string")
    one, other = rows.select(fingerprint(F.col("text")), fingerprint(F.col("other"))).first()
    _, masks = rows.select(F.lit(1), _masks()).first()
    many = one
    for _ in range(14):  # 16,384 copies of the text in one document
        many = [(a + a) & mask for a, mask in zip(many, masks, strict=True)]
    prints = spark.createDataFrame([(many, one, other)], "many array<bigint>, one array<bigint>, other array<bigint>")
    same, different = prints.select(likeness(F.col("many"), F.col("one")), likeness(F.col("many"), F.col("other"))).first()
    assert same > 0.99 and different < 0.4


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(("a", *"bbbbbbbb", "c", "c", None))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mix_sources(docs, (5, 2, 1)).collect()
    source = {i: s for i, _, s in rows}
    taken, target, size = Counter(), {}, {}
    for row in found:
        taken[source[row.doc_id]] += row.size * row.copies
        target[source[row.doc_id]], size[source[row.doc_id]] = row.target, row.source_size
        assert 0 <= row.copies <= 3
    total = sum(size.values())
    assert abs(sum(target.values()) - total) < 1
    assert target["a"] == 3 * size["a"]  # its weight would give it more
    assert abs(target[None] / target["b"] - 5 / 2) < 1e-6 or target[None] == 3 * size[None]
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 5 for s in size)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs.repartition(5), (5, 2, 1)).collect()))


def test_copies_meet_the_words_wanted_in_every_range_of_sizes(spark):
    """Also where long documents are few and their ranges can't be rounded well by themselves."""
    rng = random.Random(11)
    sizes = {(source, int(rng.lognormvariate(6, 2)) + 1) for source in ("a", "b", None) for _ in range(300)}
    rows = [(source, size, rng.randint(1, 3), rng.uniform(0.1, 2.9)) for source, size in sorted(sizes, key=str)]
    rates = spark.createDataFrame(rows, "source string, size bigint, n bigint, rate double")
    found = {(row.source, row.size): row.copies for row in whole_copies(rates).collect()}
    assert found.keys() == sizes
    assert all(0 <= found[source, size] <= 3 * n for source, size, n, _ in rows)
    for source in ("a", "b", None):
        wanted = sum(size * n * rate for of, size, n, rate in rows if of == source)
        taken = sum(size * found[of, size] for of, size, _, _ in rows if of == source)
        assert abs(taken - wanted) <= 0.0005 * wanted


def test_mix_takes_odd_rows(odd_documents, no_documents):
    assert mix_sources(odd_documents).count() == odd_documents.count()
    assert take_mix(odd_documents).columns == odd_documents.columns
    assert mix_sources(no_documents).isEmpty()


def test_a_notice_needs_the_words_that_name_its_license():
    finder = NoticeFinder(NOTICES)
    assert finder.best("Released under the BSD License.")[0] is None
    assert finder.best("It was released under the same license.")[0] is None
    assert finder.best("Licensed under CC BY-SA 4.0.")[0] == "CC-BY-SA-4.0"
    for kind, version, name in (("", 2, "GPL-2.0-only"), ("", 3, "GPL-3.0-only"), ("Lesser ", 3, "LGPL-3.0-only")):
        assert finder.best(f"This work is licensed under the GNU {kind}General Public License, version {version}.")[0] == name


def test_every_notice_and_full_text_is_found(spark):
    rng = random.Random(4)
    two = f"{NOTICES['MIT']} {made_up_text(rng, 40)} {NOTICES['Apache-2.0']}"
    texts = [two, *(f"{made_up_text(rng, 60)} {text} {made_up_text(rng, 60)}" for _, text in TEXTS)]
    found = license_coverage(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(notice.license, notice.first_word, notice.last_word) for notice in found[0].notices] == [("MIT", 0, 4), ("Apache-2.0", 45, 51)]
    assert [[notice.license for notice in row.notices] for row in found[1:]] == [[name] for name, _ in TEXTS]


def test_a_full_license_needs_its_whole_text():
    """Also with other line breaks, a changed clause and text around it; half of it or its title alone isn't the license."""
    rng = random.Random(5)
    finder = NoticeFinder([*NOTICES.items(), *TEXTS, *full_texts()])
    known = {name: text.replace("[", "").replace("]", "") for name, text in full_texts()}
    assert len(known) == 11
    for name, text in known.items():
        words = text.split()
        changed = words[:300] + made_up_text(rng, 40).split() + words[340:]
        assert [match[0] for match in finder.all(f"{made_up_text(rng, 50)} {' '.join(changed)} {made_up_text(rng, 50)}")] == [name]
        assert name not in [match[0] for match in finder.all(" ".join(words[: len(words) // 2]))]
    assert finder.all("GNU GENERAL PUBLIC LICENSE Version 2, June 1991") == []


def test_notices_are_found_among_other_words(odd_documents, no_documents):
    rng = random.Random(3)
    finder = NoticeFinder(NOTICES)
    for name, notice in NOTICES.items():
        for text in (notice, f"{made_up_text(rng, 300)}{notice}\n{notice} {made_up_text(rng, 50)}", notice.upper()):
            assert finder.best(text)[:2] == (name, 1.0)
    assert finder.best("Released under the old MIT License")[0] == "MIT"
    assert finder.best(made_up_text(rng, 500) + " under the license")[0] is None
    assert patience_matches("a b c d e".split(), "a x c b e".split())[0] == (0, 0)
    assert license_coverage(odd_documents).count() == odd_documents.count()
    assert license_coverage(no_documents).isEmpty()


def test_url_rules(spark):
    expected = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://x.example.com/de/a#b": ("x.example.com", "/de/a", "example.com/de/", "block"),
        "http://x.org/fr/a": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "h") for i, url in enumerate([*expected, *expected])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string")
    found = judge_urls(pages, URL_RULES).collect()
    assert len(found) == len(rows)
    for row in found:
        host, path, rule, verdict = expected[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert judge_urls(pages.where("false"), URL_RULES).isEmpty()


def test_mined_rules_judge_what_no_listed_rule_does(spark):
    """Made-up hosts: casino pages are blocked wherever a list knows them."""
    rows = [(i, f"http://{'casino' if i % 3 == 0 else 'news'}.s{i % 7}.{'bad' if i % 3 == 0 else 'good'}/x/{i}") for i in range(300)]
    rows += [(1000, "http://casino.s1.new/x/1"), (1001, "http://news.s1.new/x/1")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    found = {row.page_id: row.verdict for row in judge_urls(pages, (("block", "bad/"), ("allow", "good/"))).collect()}
    assert (found[1000], found[1001]) == ("block", "allow")
