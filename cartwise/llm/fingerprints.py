"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Every paragraph has a wide vector of numbers and a document's fingerprint is
their sum, each place modulo a power of two.  Order doesn't matter, and a
paragraph is added or removed without reading the rest.  A vector has two
parts:

* eight numbers from the paragraph's SHA-512, modulo 2**60: equal sums mean
  equal multisets of paragraphs;
* 126 counters, modulo 2**20, of the random signs of the paragraph's phrases:
  the difference of two sums tells how many phrases two documents don't share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

EXACT = 8
ROUNDS = 2  # of 63 signs
SHIFTS = 21

_EXACT_MASK = (1 << 60) - 1
_ONES = 1 | 1 << 21 | 1 << 42  # three counters in one number, with a free bit above each
_MASK = _ONES * ((1 << 20) - 1)
_FREE = _ONES << 20
# phrases end at signs and line breaks, and after words in n or r, so that one changed word changes few words around it
_PHRASES = r"[.!?|\n]+|(?<=[nr]) +"


def _summed(values: Column, mask: int) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: (total + x).bitwiseAND(mask))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of bigint; null counts as empty.

    Paragraphs are lines.  The last number counts the phrases.
    """
    text = F.coalesce(text, F.lit(""))
    phrases = F.filter(F.split(text, _PHRASES), lambda p: F.trim(p) != "")
    hashed = F.struct(
        F.transform(F.split(text, "\n"), lambda p: F.sha2(p, 512)).alias("paragraphs"),
        *[_phrase_hashes(phrases, seed).alias(f"phrases{seed}") for seed in range(ROUNDS)],
    )

    def exact(digests: Column, place: int) -> Column:
        return _summed(F.transform(digests, lambda d: F.conv(F.substring(d, 15 * place + 1, 15), 16, 10).cast("bigint")), _EXACT_MASK)

    def counters(hashes: Column) -> Column:
        def three(shift: Column) -> Column:
            return F.aggregate(
                hashes, F.lit(0).cast("bigint"),
                lambda total, h: (total + F.call_function("shiftrightunsigned", h, shift).bitwiseAND(_ONES)).bitwiseAND(_MASK),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(SHIFTS - 1)), three)

    return _once(hashed, lambda x: F.concat(
        F.array(*[exact(x["paragraphs"], place) for place in range(EXACT)]),
        *[counters(x[f"phrases{seed}"]) for seed in range(ROUNDS)],
        F.array(F.size(x["phrases0"]).cast("bigint")),
    ))


def _phrase_hashes(phrases: Column, seed: int) -> Column:
    return F.transform(phrases, lambda p: F.xxhash64(F.lit(seed), F.trim(p)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _masks() -> Column:
    return F.lit([_EXACT_MASK] * EXACT + [_MASK] * (ROUNDS * SHIFTS) + [(1 << 20) - 1])


def with_paragraphs(whole: Column, added: Column) -> Column:
    """The fingerprint of a document after inserting the lines whose fingerprint is ``added``."""
    return F.transform(F.arrays_zip(whole.alias("a"), added.alias("b"), _masks().alias("m")), lambda x: (x["a"] + x["b"]).bitwiseAND(x["m"]))


def without_paragraphs(whole: Column, removed: Column) -> Column:
    """The fingerprint after deleting the lines whose fingerprint is ``removed``."""
    free = F.lit([1 << 60] * EXACT + [_FREE] * (ROUNDS * SHIFTS) + [1 << 20])
    return F.transform(
        F.arrays_zip(whole.alias("a"), removed.alias("b"), free.alias("f"), _masks().alias("m")),
        lambda x: (x["a"].bitwiseOR(x["f"]) - x["b"]).bitwiseAND(x["m"]),
    )


def _signs(print_: Column) -> Column:
    """The 126 sums of signs that the counters hold, brought back into the range around 0."""
    packed = F.slice(print_, EXACT + 1, ROUNDS * SHIFTS)
    counts = F.flatten(F.transform(packed, lambda x: F.array(*[F.shiftright(x, 21 * i).bitwiseAND((1 << 20) - 1) for i in range(3)])))
    return F.transform(counts, lambda c: (F.pmod(F.element_at(print_, -1) - 2 * c + (1 << 19), F.lit(1 << 20)) - (1 << 19)).cast("double"))


def likeness(one: Column, other: Column) -> Column:
    """How alike the phrases of two documents are, 0 to 1: the cosine of their counts, estimated to about 0.1.

    Equal fingerprints give 1, two documents without a phrase in common about
    0, and copies of which half was replaced by other text about 0.5.
    """
    pairs = F.arrays_zip(_signs(one).alias("a"), _signs(other).alias("b"))
    none = F.struct(*(F.lit(0.0).alias(name) for name in ("shared", "one", "other")))
    sums = F.aggregate(pairs, none, lambda t, x: F.struct(
        (t["shared"] + x["a"] * x["b"]).alias("shared"), (t["one"] + x["a"] * x["a"]).alias("one"), (t["other"] + x["b"] * x["b"]).alias("other"),
    ))
    cosine = _once(sums, lambda x: F.coalesce(F.try_divide(x["shared"], F.sqrt(x["one"] * x["other"])), F.lit(0.0)))
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(rows: DataFrame, order_col: str, columns: list[str], derived: dict[str, Column]) -> DataFrame:
    """Add to each row values of the row that follows by ``order_col``; after the last comes the first.

    The next row's ``columns`` are named ``next_...``.  ``derived`` columns are
    computed after the rows have been dealt out, and added for both rows.  Rows are dealt out by ranges of
    about equal counts, and each range also gets the first row of the next,
    so no task sees more than a few ranges.  Rows with equal order follow
    each other in any order; null comes first.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(rows.select(F.percentile_approx(order_col, shares, 100 * ranges)).first()[0] or []))
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))] or [1]
    limits = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    place = F.aggregate(
        F.lit(steps), F.lit(0),
        lambda at, step: at + F.when(F.get(limits, at + step - 1) <= F.col(order_col), step).otherwise(0),
    )
    dealt = rows.withColumn("__range", place)
    firsts = dealt.groupBy("__range").agg(F.min(order_col).alias("__first"))
    every = W.orderBy("__range")  # over one row for each range
    before = F.coalesce(F.lag("__range").over(every), F.max("__range").over(W.partitionBy()))
    borders = F.broadcast(firsts.select(F.col("__range").alias("__at"), before.alias("__before"), "__first"))
    at_border = (F.col("__range") == F.col("__at")) & F.col(order_col).eqNullSafe(F.col("__first"))
    own = F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("__before").alias("range"), F.lit(True).alias("guest"))
    placed = (
        dealt.join(borders, at_border, "left")
        .withColumn("__to", F.explode(F.when(F.col("__at").isNull(), F.array(own)).otherwise(F.array(own, guest))))
        .withColumns({"__range": F.col("__to.range"), "__guest": F.col("__to.guest")})
        .drop("__to", "__at", "__before", "__first")
    )
    # plain columns, by which Spark sees that both steps below need the same partitions
    window = W.partitionBy("__range").orderBy("__guest", order_col)
    placed = placed.withColumns({f"next_{name}": F.lead(name).over(window) for name in columns})
    placed = placed.withColumns(derived)
    placed = placed.withColumns({f"next_{name}": F.lead(name).over(window) for name in derived})
    return placed.where(~F.col("__guest")).drop("__range", "__guest")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has the last half of the text (rounded down, in code
    points) replaced by as many code points from the start of the next
    document by doc_id, or all it has.  Returns doc_id, n_chars, edited
    (the text), print, edited_print, near_edited and near_next.  A null text
    counts as empty.  Of rows with the same doc_id any may come first.  Other
    columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = with_next(rows, "doc_id", ["text"], {"print": fingerprint(F.col("text"))})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    return paired.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "print", "next_print",
    ).withColumn("edited_print", fingerprint(F.col("edited"))).select(
        "doc_id", "n_chars", "edited", "print", "edited_print",
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
