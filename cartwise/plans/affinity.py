"""Which product categories land in the same basket more often than chance.

Each basket is reduced to its set of categories, which the catalogue bounds
however many lines the basket has.  One pass over the sets counts the pairs,
the single categories and the baskets; lines are never joined to lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions import pct
from cartwise.sources.sinks import reliable_checkpoint

CATEGORY = "group_at_prod_id"


def basket_categories(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``tc_id`` and the sorted ``categories`` of each basket that holds one."""
    known = products.where(F.col(CATEGORY).isNotNull()).select("prod_id", CATEGORY)
    return purchases.select("tc_id", "prod_id").join(known, "prod_id").groupBy("tc_id").agg(
        F.sort_array(F.collect_set(CATEGORY)).alias("categories")
    )


def category_affinity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Baskets with both categories of each pair that occurs, against those with one of them.

    ``lift`` is above 1 where the two meet more often than by chance.
    """
    categories = F.col("categories")
    # a category paired with itself counts its baskets, the pair of NULLs counts all
    pairs = F.flatten(F.transform(categories, lambda a, place: F.transform(
        F.slice(categories, place + 1, F.size(categories)), lambda b: F.struct(a.alias("a"), b.alias("b"))
    )))
    everything = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    met = basket_categories(purchases, products).select(F.explode(F.concat(pairs, everything)).alias("pair")).select("pair.*")
    # at most one row for each two categories of the catalogue; read four times
    counts = reliable_checkpoint(met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))

    def single(name: str, count: str) -> DataFrame:
        return counts.where("a = b").select(F.col("a").alias(name), F.col("n").alias(count))

    baskets = counts.where("a is null").select(F.col("n").alias("_baskets"))
    both = counts.where("a != b").select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("n_both"))
    joined = both.join(single("category_a", "n_a"), "category_a").join(single("category_b", "n_b"), "category_b").crossJoin(F.broadcast(baskets))
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return joined.select(
        "category_a", "category_b", "n_both", "n_a", "n_b", pct("n_both", "n_a").alias("pct_of_a"), pct("n_both", "n_b").alias("pct_of_b"),
        (F.col("n_both").cast("double") * F.col("_baskets") / chance).alias("lift"),
    )


CATEGORY_AFFINITY_SQL = """
WITH s AS (SELECT DISTINCT tc_id, group_at_prod_id AS c FROM purchases JOIN products USING (prod_id) WHERE group_at_prod_id IS NOT NULL),
n AS (SELECT c, count(*) AS n FROM s GROUP BY c),
p AS (SELECT x.c AS a, y.c AS b, count(*) AS n_both FROM s x JOIN s y ON x.tc_id = y.tc_id AND x.c < y.c GROUP BY ALL)
SELECT a AS category_a, b AS category_b, CAST(n_both AS BIGINT) AS n_both, CAST(na.n AS BIGINT) AS n_a, CAST(nb.n AS BIGINT) AS n_b,
       100.0::DOUBLE * n_both / na.n AS pct_of_a, 100.0::DOUBLE * n_both / nb.n AS pct_of_b,
       n_both::DOUBLE * (SELECT count(DISTINCT tc_id) FROM s) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.c = a JOIN n nb ON nb.c = b
"""
