"""URL filters: listed host and path rules, and association rules mined from labelled URLs.

FP-growth finds the combinations of URL words that go with a verdict.  Rules
below the wanted support or confidence go, and so do rules that a shorter
one makes needless.  The rest are matched through an inverted index: a rule
is looked up by one word only, its rarest, and then compared whole.

Words that always stand together in the labelled URLs, as those of a long
shared path do, count as one word.  Each of them would make the same rules, and
FP-growth would list every combination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
LONGEST_RULE = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of a URL: host labels but the last, and path words that aren't numbers."""
    labels = F.transform(F.slice(F.reverse(F.split(host, r"\.")), 2, F.length(host) + 1), lambda x: F.concat(F.lit("host="), x))
    steps = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}-]+"), lambda x: (x != "") & ~x.rlike(r"^\d+$"))
    return F.array_sort(F.array_distinct(F.concat(labels, steps)))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null.

    A rule (verdict, "host/path") fits its host and all subdomains where the
    path starts with the rule's path.  For lists of at most a few hundred
    rules; they become one expression.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, rest = rule.partition("/")
        inside = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fits = F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def merged_words(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Each distinct ``words`` of ``urls``, and ``merged``: the same with one word for all that stand together.

    Words stand together if they are in the same ``labelled`` rows (words
    array, verdict string).  Equal sets of rows are told by their number and
    by hashes over them.
    """
    baskets = labelled.where("verdict is not null").select("words", "verdict").distinct()
    marked = baskets.select(F.explode("words").alias("word"), F.xxhash64("words", "verdict").alias("one"), F.xxhash64(F.lit(1), "words", "verdict").alias("two"))
    found_in = marked.groupBy("word").agg(F.count("*").alias("n"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    together = found_in.groupBy("n", "one", "two").agg(F.min("word").alias("stands_for"), F.collect_list("word").alias("all"))
    spoken_for = together.where(F.size("all") > 1).select("stands_for", F.explode("all").alias("word"))
    sets = urls.select("words").distinct().withColumn("word", F.explode_outer("words"))
    return sets.join(spoken_for, "word", "left").groupBy("words").agg(
        F.array_sort(F.collect_set(F.coalesce("stands_for", "word"))).alias("merged")
    )


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, longest: int = LONGEST_RULE
) -> DataFrame:
    """Association rules from ``labelled`` rows (words array, verdict string).

    Returns ``words``, ``verdict``, ``confidence``, ``support``.  Rules have
    at most ``longest`` words.  A rule is dropped if some of its words alone
    give the same verdict with at least its confidence.  Rows with a null
    verdict are ignored; without labelled rows there are no rules.
    """
    baskets = labelled.where("verdict is not null").select(
        F.array_union("words", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = materialize(
        model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT) & (F.size("antecedent") <= longest)).select(
            F.array_sort("antecedent").alias("words"),
            F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 1_000).alias("verdict"),
            "confidence", "support",
        ),
        "rules",
    )
    shorter = rules.select(F.col("words").alias("some"), F.col("verdict").alias("same"), F.col("confidence").alias("surer"))
    parts = rules.withColumn("word", F.explode("words")).join(shorter.withColumn("word", F.col("some")[0]), "word").where(
        (F.size("some") < F.size("words")) & (F.size(F.array_except("some", "words")) == 0)
        & (F.col("verdict") == F.col("same")) & (F.col("surer") >= F.col("confidence"))
    )
    return rules.join(parts.select("words", "verdict").distinct(), ["words", "verdict"], "left_anti")


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``words`` and ``verdict`` of each distinct word set in ``urls`` that a rule matches.

    The surest rule decides, then the better supported, then "block".  Word
    sets are made distinct first, so a host with very many pages is matched
    once.
    """
    sets = urls.select("words").distinct()
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").count()
    spread = rules.select(F.explode("words").alias("word"), "words", "verdict", "confidence", "support")
    index = (
        spread.join(counts, "word").groupBy("words", "verdict", "confidence", "support")
        .agg(F.min_by("word", F.struct("count", "word")).alias("word")).withColumnRenamed("words", "needed")
    )
    return (
        sets.withColumn("word", F.explode("words")).join(index, "word")
        .where(F.size(F.array_except("needed", "words")) == 0)
        .groupBy("words")
        .agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
        .select("words", F.col("best.verdict").alias("verdict"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url", **mining) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    Listed rules come first.  The URLs that they judge are the labelled
    examples from which association rules for all others are mined; where no
    mined rule matches, the verdict is "allow".  A URL that is null or has no
    ``://`` has an empty host and path.  Columns of ``pages`` with one of the
    added names are replaced.
    """
    parsed = pages.withColumns({"host": url_host(pages[url_col]), "path": url_path(pages[url_col])}).withColumns(
        {"__words": url_words(F.col("host"), F.col("path")), "__fits": listed_rule(F.col("host"), F.col("path"), rules)}
    )
    labelled = parsed.select(F.col("__words").alias("words"), "__fits.verdict").where("verdict is not null")
    sets = materialize(merged_words(parsed.select(F.col("__words").alias("words")), labelled), "words")
    mined = mine_rules(labelled.join(sets, "words").select(F.col("merged").alias("words"), "verdict"), **mining)
    found = mined_verdicts(sets.select(F.col("merged").alias("words")), mined).select(F.col("words").alias("merged"), F.col("verdict").alias("__mined"))
    verdicts = sets.join(found, "merged").select(F.col("words").alias("__words"), "__mined")
    return parsed.drop("rule", "verdict").join(verdicts, "__words", "left").select(
        *[c for c in parsed.columns if c not in ("rule", "verdict", "__words", "__fits")],
        F.col("__fits.rule").alias("rule"),
        F.coalesce("__fits.verdict", "__mined", F.lit("allow")).alias("verdict"),
    )
