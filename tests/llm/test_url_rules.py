"""Mined URL rules, against a search over all word combinations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from cartwise.llm.url_rules import judge_urls, url_host, url_path, url_words

RULES = [("block", "net/"), ("allow", "org/")]


def test_mined_verdicts_match_a_search_over_all_combinations(spark):
    rng = random.Random(7)
    words = ["cheap", "pills", "news", "shop", "cats"]  # made-up addresses
    urls = []
    for _ in range(200):
        chosen = rng.sample(words, rng.randint(0, 3))
        bad = "pills" in chosen or {"cheap", "shop"} <= set(chosen)
        domain = rng.choice(["com", "net" if bad != (rng.random() < 0.1) else "org"])
        chosen += ["always", "together"] if "cats" in chosen and domain != "com" else rng.choice([[], ["together"]]) if domain == "com" else []
        urls.append(f"http://{rng.choice('ab')}.{domain}/{'/'.join(chosen)}")
    pages = spark.createDataFrame([(url,) for url in urls] + [(None,), ("no address",)], "url string")
    rows = pages.select("url", url_words(url_host(F.col("url")), url_path(F.col("url"))).alias("words")).where("url LIKE '%://%'").collect()
    labelled = [(frozenset(row.words), "block" if ".net/" in row.url else "allow") for row in rows if ".com/" not in row.url]
    seen, agreed = Counter(), Counter()
    for basket, verdict in labelled:
        for size in (1, 2, 3):
            for some in combinations(sorted(basket), size):
                seen[some] += 1
                agreed[some, verdict] += 1
    rules = [(n / seen[some], n, verdict, set(some)) for (some, verdict), n in agreed.items() if n >= 0.05 * len(labelled) and n / seen[some] >= 0.8]
    found = {row.url: row.verdict for row in judge_urls(pages, RULES, min_support=0.05, min_confidence=0.8).collect()}
    assert rules and found[None] == found["no address"] == "allow"
    for row in rows:
        if ".com/" in row.url:
            best = max((rule[:3] for rule in rules if rule[3] <= set(row.words)), default=(0, 0, "allow"))
            assert found[row.url] == best[2], row.url


def test_long_shared_paths_are_mined(spark):
    path = "/".join(f"part{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'xy'[i // 26]}" for i in range(30))
    pages = spark.range(2000).select(
        F.concat(F.lit("http://site."), F.when(F.col("id") % 2 == 0, "net").otherwise("com"), F.lit(f"/{path}/"), "id").alias("url")
    )
    assert {tuple(row) for row in judge_urls(pages, RULES).select("verdict").distinct().collect()} == {("block",)}
