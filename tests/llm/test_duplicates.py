"""Exact copies, near duplicates and repeated line runs, against plain Python."""

from __future__ import annotations

import hashlib
import random
import time
from collections import defaultdict

from cartwise.llm import exact_dedup
from cartwise.llm.components import connected_components
from cartwise.llm.exact_dedup import copy_groups, drop_copies, grace_groups
from cartwise.llm.line_runs import repeated_line_runs
from cartwise.llm.near_duplicates import keep_one_of_each_class, match_depth, near_duplicate_classes
from tests.llm.conftest import made_up_text


def rows_of(df):
    return {row[0]: row for row in df.collect()}


def test_copy_groups_match_a_dictionary(spark, odd_documents):
    groups = defaultdict(list)
    for row in odd_documents.collect():
        groups[row.text or ""].append(row.doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(row) for row in copy_groups(odd_documents).collect()} == expected
    kept = drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {row.doc_id for row in kept.collect()} == {max(ids) for ids in groups.values()}


def test_one_of_repeated_rows_is_kept(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    groups = copy_groups(rows.repartition(4)).collect()
    assert sorted((row.group_size, row.kept) for row in groups) == [(1, True), (3, False), (3, False), (3, True)]


def test_records_beyond_memory_are_spilled_and_grouped():
    rng = random.Random(3)
    records = [(i, str(rng.randint(0, 400)).encode() * 50) for i in range(5000)]
    expected = defaultdict(set)
    for i, content in records:
        expected[content].add(i)
    found = list(grace_groups(iter(records), memory=20_000))
    assert {group[0][-1]: {record[0] for record in group} for group in found} == expected
    assert len(found) == len(expected)


def test_folding_in_small_parts_changes_nothing(spark, odd_documents, monkeypatch):
    whole = sorted(map(tuple, copy_groups(odd_documents).collect()))
    monkeypatch.setattr(exact_dedup, "MEMORY_BYTES", 400)
    assert sorted(map(tuple, copy_groups(odd_documents.repartition(5)).collect())) == whole


def similar_texts():
    """Made-up families of texts with a few words changed, and texts that share only a passage."""
    rng = random.Random(11)
    passage = made_up_text(rng, 40)
    texts = []
    for _ in range(25):
        words = made_up_text(rng, rng.randint(60, 200)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            for place in rng.sample(range(len(copy)), rng.choice((0, 1, 2, 4))):
                copy[place] = "changed"
            texts.append(" ".join(copy))
        texts.append(passage + made_up_text(rng, 90))
    return texts


def test_near_duplicates_match_all_pairs(spark):
    texts = similar_texts()
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    leader = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(leader[a], leader[b]), min(leader[a], leader[b])
                leader = [new if x == old else x for x in leader]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = rows_of(near_duplicate_classes(docs.repartition(3)))
    assert [found[i].class_id for i in range(len(texts))] == leader
    assert {row.doc_id for row in keep_one_of_each_class(docs).collect()} == set(leader)


def texts_of_one_template(pairs: int) -> list[str]:
    """Made-up texts with a similarity of about 0.7, and a copy of each at about 0.85."""
    rng = random.Random(8)
    template = made_up_text(rng, 200).split()
    texts = []
    for number in range(pairs):
        words = list(template)
        for changes in (3, 3):
            for place in rng.sample(range(5, 195), changes):
                words[place] = f"changed{number}x{place}"
            texts.append(" ".join(words))
    return texts


def test_pairs_are_found_among_many_texts_of_one_template(spark):
    texts = texts_of_one_template(150)
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    links = [sum(len(one & other) >= 0.8 * len(one | other) for other in sets) - 1 for one in sets]
    found = rows_of(near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [found[i].n_links for i in range(len(texts))] == links
    assert all(found[i].class_id == found[i + 1].class_id for i in range(0, len(texts), 2))


def test_near_duplicates_do_not_depend_on_the_number_of_partitions(spark):
    docs = spark.createDataFrame(list(enumerate(texts_of_one_template(60))), "doc_id bigint, text string")
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    found = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (1, 12):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(rows_of(near_duplicate_classes(docs)))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found[0] == found[1]


def test_near_duplicates_take_odd_rows(odd_documents, no_documents):
    found = near_duplicate_classes(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert keep_one_of_each_class(odd_documents).columns == odd_documents.columns
    assert near_duplicate_classes(no_documents).isEmpty()


def test_prefixes_are_shortened_until_the_recall_is_met():
    assert match_depth(0.8, recall=0.5) > match_depth(0.8, recall=0.999)
    depth = match_depth(0.8, recall=0.99)
    assert 1 - (1 - 0.8**depth) ** 12 >= 0.99 > 1 - (1 - 0.8 ** (depth + 1)) ** 12


def test_a_long_chain_is_one_component(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").unionAll(spark.sql("SELECT 100L, 101L"))
    assert {(row.node, row.component) for row in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def removed_lines(texts: list[str], min_words: int) -> dict[int, set[int]]:
    """Every run of whole lines compared with all earlier places."""
    lines = [(i, j, line) for i, text in enumerate(texts) for j, line in enumerate(text.split("\n")) if line.strip()]
    first, removed = {}, defaultdict(set)
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            if lines[end - 1][0] != lines[start][0]:
                break
            run = tuple(line for _, _, line in lines[start:end])
            if sum(len(line.split()) for line in run) >= min_words:
                earlier = first.setdefault(run, start)
                if earlier != start and (lines[earlier][0] != lines[start][0] or start - earlier >= end - start):
                    removed[lines[start][0]].update(j for _, j, _ in lines[start:end])
    return removed


def test_line_runs_match_a_search_over_all_runs(spark):
    rng = random.Random(5)
    pool = [made_up_text(rng, rng.randint(1, 9)).replace("\n", " ") for _ in range(12)]
    texts = ["\n".join(rng.choice(pool + [made_up_text(rng, 4)]) for _ in range(rng.randint(1, 12))) for _ in range(14)]
    texts += [texts[3] + "\nmore", texts[3] + "\n\n" + texts[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = removed_lines(texts, 10)
    for row in repeated_line_runs(docs, min_words=10).collect():
        gone = {i for span in row.removed for i in range(span["first"], span["last"] + 1)}
        lines = texts[row.doc_id].split("\n")
        assert {i for i in gone if lines[i].strip()} == expected[row.doc_id]
        assert row.text == "\n".join(line for i, line in enumerate(lines) if i not in gone)
        assert row.n_removed == len(gone)


def test_a_repeated_passage_may_begin_and_end_inside_a_line(spark):
    rng = random.Random(6)
    passage = " ".join(made_up_text(rng, 12).strip() for _ in range(5))
    texts = [f"One start. {passage} One end.", f"A line.\nOther start! {passage} Other end.\nLast line."]
    found = rows_of(repeated_line_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert found[0].text == texts[0]
    assert found[1].text == "A line.\nOther start! Other end.\nLast line."


def test_many_passages_of_a_long_text_are_removed_in_good_time(spark):
    passages = [" ".join(f"made{i}up{j}" for j in range(50)) for i in range(3000)]
    mixed = [line for i, passage in enumerate(passages) for line in (f"Only here {i}", passage)]
    docs = spark.createDataFrame([(0, "\n".join(passages)), (1, "\n".join(mixed))], "doc_id bigint, text string")
    began = time.monotonic()
    found = rows_of(repeated_line_runs(docs))
    assert time.monotonic() - began < 60
    assert found[0].n_removed == 0
    assert found[1].text == "\n".join(mixed[::2])


def test_line_runs_take_odd_rows(odd_documents, no_documents):
    found = rows_of(repeated_line_runs(odd_documents))
    assert len(found) == odd_documents.count()
    assert found[0].text is None
    assert found[30].text == found[33].text == ""  # copies of the text of document 27
    assert repeated_line_runs(no_documents).isEmpty()
