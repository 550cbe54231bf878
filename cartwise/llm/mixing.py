"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  Among all document rates that meet
the targets, entropy balancing takes those closest to taking every document
once and at most a few times: the odds of a document's rate against that most
are exponential in its size, tilted by one number for each source.  Newton's method finds these numbers from sums that Spark
computes over all documents of a source.  The rates are then rounded into
whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwise.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
STEPS = 40
GROUP_ROWS = 500


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int = MOST_COPIES) -> DataFrame:
    """``source_size`` and ``target`` words of each source, from rows (source, size, n).

    Sources by code point, null last, weigh ``weights`` in turn and share the
    words of all.  A target stops at ``most`` times its source's size; the
    excess is shared again by weight until no target is above.  The tables
    here have one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
    # by how much room a source has for its weight: those with the least room are full first
    room = F.col("source_size") * most
    before = W.orderBy(room / F.col("weight"), "source").rowsBetween(W.unboundedPreceding, -1)
    after = W.orderBy(room / F.col("weight"), "source").rowsBetween(W.currentRow, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(room).over(before), F.lit(0))
    share = F.greatest(left, F.lit(0)) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", share).withColumn("full", F.col("level") * F.col("weight") >= room)
    # levels fall after the first source that isn't full, so the highest of those is the shared one
    level = F.coalesce(F.max(F.when(~F.col("full"), F.col("level"))).over(W.partitionBy()), F.lit(float("inf")))
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(room.cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def _rate(tilt: Column, size: Column, most: int) -> Column:
    """Copies of a document: 1 without tilt, between 0 and ``most`` with any."""
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), tilt * size))))


def document_rates(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES, steps: int = STEPS) -> DataFrame:
    """``rate`` for each (source, size), so that the words of a source come to its target.

    One Newton step sums words and slope over all sizes of each source.  A
    step that leaves the interval known to hold the solution is replaced by
    the interval's middle.  Sizes enter relative to the source's mean plus a
    constant, so that short documents tilt too; above four times the mean all
    documents tilt alike, so that a single very long one can't decide the rest.
    """
    means = sizes.where("size > 0").groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    scaled = materialize(
        sizes.where("size > 0").join(means, sizes["source"].eqNullSafe(means["source"])).drop(means["source"])
        .select("source", "size", "n", (0.5 + 0.5 * F.least(F.col("size") / F.col("mean"), F.lit(4.0))).alias("x")),
        "sizes",
    )
    goals = targets.select(F.col("source").alias("of"), "target")
    state = goals.select("of", "target", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"), F.lit(False).alias("done"))
    for _ in range(steps):
        state = materialize(state, "tilts")
        if state.where("not done").isEmpty():
            break
        rate = _rate(F.col("tilt"), F.col("x"), most)
        words = F.col("size") * F.col("n") * rate
        sums = (
            scaled.join(state.where("not done"), scaled["source"].eqNullSafe(state["of"]))
            .groupBy("of").agg(F.sum(words).alias("words"), F.sum(words * F.col("x") * (1 - rate / most)).alias("slope"))
            .withColumnRenamed("of", "again")
        )
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("words") - F.col("target")) / F.greatest(F.col("slope"), F.lit(1e-9))
        inside = (newton > low) & (newton < high)
        near = F.abs(F.col("words") - F.col("target")) <= 1e-6 * F.col("target") + 1e-3
        done = F.col("done") | F.col("words").isNull() | near | (high - low < 1e-9)
        state = state.join(sums, state["of"].eqNullSafe(sums["again"]), "left").select(
            "of", "target",
            F.when(done, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
            F.when(done, F.col("low")).otherwise(low).alias("low"), F.when(done, F.col("high")).otherwise(high).alias("high"),
            done.alias("done"),
        )
    return scaled.join(state, scaled["source"].eqNullSafe(state["of"])).select("source", "size", "n", _rate(F.col("tilt"), F.col("x"), most).alias("rate"))


def whole_copies(rates: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``copies`` that all documents of one (source, size) have together.

    From the largest size down, each takes the whole number of copies that
    brings the words taken so far closest to those wanted so far, so what is
    left over never exceeds half a document of the smallest size.  Folds one
    row for each distinct size of a source.
    """
    sizes = F.sort_array(F.collect_list(F.struct("size", "n", "rate")), asc=False)
    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<struct<size:bigint,copies:bigint>>").alias("taken"))

    def take(state: Column, x: Column) -> Column:
        due = state["due"] + x["size"] * x["n"] * x["rate"]
        copies = F.greatest(F.lit(0), F.least(x["n"] * most, F.round(due / x["size"]).cast("bigint")))
        return F.struct(
            (due - copies * x["size"]).alias("due"),
            F.array_append(state["taken"], F.struct(x["size"].alias("size"), copies.alias("copies"))).alias("taken"),
        )

    taken = rates.groupBy("source").agg(sizes.alias("sizes")).select("source", F.explode(F.aggregate("sizes", start, take)["taken"]).alias("x"))
    return taken.select("source", "x.size", "x.copies")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", most: int = MOST_COPIES,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: id, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` and ``copies`` (0 to ``most``).  Documents of
    one source and size share their copies evenly, in the order of a hash of
    the id, so reruns agree.  Documents without words have no copies.  A null
    source is a source; repeated rows count each.  An empty table gives an
    empty result.
    """
    rows = materialize(
        docs.select(
            docs[id_col].alias("row_id"), docs[source_col].cast("string").alias("source"),
            F.coalesce(F.regexp_count(docs[text_col].cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "words",
    )
    sizes = materialize(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    targets = materialize(source_targets(sizes, weights, most), "targets")
    copies = whole_copies(document_rates(sizes, targets, most), most)
    plan = materialize(
        sizes.join(copies, sizes["source"].eqNullSafe(copies["source"]) & (sizes["size"] == copies["size"]), "left")
        .drop(copies["source"]).drop(copies["size"])
        .join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .select("source", "size", "n", F.coalesce("copies", F.lit(0)).alias("all_copies"), "source_size", "target"),
        "plan",
    )
    # ranks among very many documents of one size come from parts of bounded size
    part = F.pmod(F.xxhash64("row_id", F.lit(1)), F.floor(F.col("n") / GROUP_ROWS) + 1)
    planned = rows.join(
        plan.select(F.col("source").alias("of"), F.col("size").alias("words"), "n", "all_copies", "source_size", "target"),
        rows["source"].eqNullSafe(F.col("of")) & (rows["size"] == F.col("words")),
    ).withColumn("part", part)
    same = ["source", "size", "part"]
    counts = planned.groupBy(*same).agg(F.count("*").alias("in_part"))
    before = F.sum("in_part").over(W.partitionBy("source", "size").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    offsets = counts.select(F.col("source").alias("of2"), F.col("size").alias("words2"), F.col("part").alias("part2"), F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.row_number().over(W.partitionBy(*same).orderBy(F.xxhash64("row_id"), "row_id")) + F.col("before")
    return (
        planned.join(offsets, F.col("source").eqNullSafe(F.col("of2")) & (F.col("size") == F.col("words2")) & (F.col("part") == F.col("part2")))
        .withColumn("rank", rank)
        .select(
            F.col("row_id").alias(id_col), "size", "source_size", "target",
            (F.floor(F.col("all_copies") / F.col("n")) + (F.col("rank") <= F.col("all_copies") % F.col("n")).cast("int")).alias("copies"),
        )
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.  Ids must be unique."""
    taken = mix_sources(docs, weights, id_col, **options).where("copies > 0").select(
        F.col(id_col).alias("__taken_id"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("__copies")
    )
    repeated = docs.join(taken, docs[id_col].eqNullSafe(taken["__taken_id"]))
    return repeated.withColumn("__copy", F.explode("__copies")).select(*[docs[c] for c in docs.columns])
