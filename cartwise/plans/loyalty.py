"""Retailer loyalty of regular shoppers.

The study works on the trips of households that shop every month
(:func:`cartwise.plans.cadence.regular_shopper_trips`).  Each household's
receipt spend is split by retailer; a retailer's share is rounded to three
decimals before thresholds apply, so 79.95% counts as 80.0%.  Shares are kept
internally as exact integer thousandths (``share_k``) and compared as
integers; ``share_pct`` is their percentage form.

Two overlapping cohorts come out of it: *single* (one retailer holds at
least the threshold) and *two* (the top two retailers together hold more
than the threshold).  Their sizes are never added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import (
    month_index,
    normalized_state,
    pct,
    quarter_index,
    share_thousandths,
    thousandths_to_pct,
    year_month,
    year_quarter,
)
from cartwise.operators import top_k_per_group
from cartwise.plans.cadence import REGULAR_TRIPS_CTE
from cartwise.plans.trips import CURRENT_TRIPS_CTE, dated_trips


def household_spend(regular_trips: DataFrame) -> DataFrame:
    """Each regular shopper's receipt spend and trip count over the whole period."""
    return regular_trips.groupBy("hh_id").agg(
        F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend"),
        F.count(F.lit(1)).cast("long").alias("n_trips"),
    )


def wallet_shares(regular_trips: DataFrame) -> DataFrame:
    """Spend per household and retailer with its exact rounded share.

    Columns: ``hh_id, tc_retailer_code, spend, share_k, share_pct``.  The
    household total is a window over the already aggregated rows, which are
    hash-partitioned on household by the aggregation's shuffle.
    """
    per_retailer = regular_trips.groupBy("hh_id", "tc_retailer_code").agg(
        F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend")
    )
    with_total = per_retailer.withColumn("_total", F.sum("spend").over(Window.partitionBy("hh_id")))
    shares = with_total.withColumn("share_k", share_thousandths("spend", "_total"))
    return shares.select(
        "hh_id", "tc_retailer_code", "spend", "share_k", thousandths_to_pct("share_k").alias("share_pct")
    )


def wallet_share(shares: DataFrame) -> DataFrame:
    """Public form of :func:`wallet_shares`: spend and rounded share per retailer."""
    return shares.select("hh_id", "tc_retailer_code", "spend", "share_pct")


def single_retailer_loyalists(shares: DataFrame, threshold: float = 80) -> DataFrame:
    """Household and retailer pairs whose rounded share is at least ``threshold`` percent."""
    return shares.where(F.col("share_k") >= F.lit(threshold * 10)).select("hh_id", "tc_retailer_code", "share_pct")


def top_retailers(shares: DataFrame, k: int = 2) -> DataFrame:
    """Each household's ``k`` largest retailers by spend (NULL last, ties by code)."""
    order = [F.col("spend").desc_nulls_last(), F.col("tc_retailer_code").asc()]
    ranked = top_k_per_group(shares, "hh_id", order, k, rank_col="retailer_rank")
    return ranked.select("hh_id", "tc_retailer_code", "share_pct", "retailer_rank", "share_k")


def two_retailer_loyalists(shares: DataFrame, k: int = 2, threshold: float = 80) -> DataFrame:
    """Households whose top ``k`` rounded shares sum to more than ``threshold`` percent."""
    top = top_retailers(shares, k)
    summed = top.groupBy("hh_id").agg(F.sum("share_k").alias("_k"))
    return summed.where(F.col("_k") > F.lit(threshold * 10)).select(
        "hh_id", thousandths_to_pct("_k").alias("share_pct")
    )


def cohorts(shares: DataFrame) -> DataFrame:
    """Distinct members of both loyalist cohorts: ``cohort`` (single, two) and ``hh_id``."""
    single = single_retailer_loyalists(shares).select(F.lit("single").alias("cohort"), "hh_id")
    two = two_retailer_loyalists(shares).select(F.lit("two").alias("cohort"), "hh_id")
    return single.unionByName(two).distinct()


def loyalty_rate(shares: DataFrame, regular: DataFrame) -> DataFrame:
    """Each cohort's size relative to all regular shoppers (``regular``: one row per household)."""
    sizes = cohorts(shares).groupBy("cohort").agg(F.count(F.lit(1)).alias("n_loyal"))
    both = F.broadcast(
        # Always two rows, one per cohort, even when a cohort is empty.
        shares.sparkSession.createDataFrame([("single",), ("two",)], "cohort string")
    )
    n_regular = regular.agg(F.count(F.lit(1)).alias("n_regular"))
    out = both.join(sizes, "cohort", "left").crossJoin(F.broadcast(n_regular))
    return out.select(
        "cohort",
        F.coalesce(F.col("n_loyal"), F.lit(0)).cast("long").alias("n_loyal"),
        F.col("n_regular").cast("long"),
        pct(F.coalesce(F.col("n_loyal"), F.lit(0)), F.col("n_regular")).alias("pct"),
    )


def cohort_demographics(households: DataFrame, members: DataFrame) -> DataFrame:
    """Cohort members per race compared with the race's size and with all households."""
    hh = households.select("hh_id", "hh_race")
    in_panel = members.join(hh, "hh_id")
    counts = in_panel.where(F.col("hh_race").isNotNull()).groupBy("cohort", "hh_race").agg(
        F.count_distinct("hh_id").alias("n_cohort")
    )
    group_sizes = hh.groupBy("hh_race").agg(F.count(F.lit(1)).alias("n_group"))
    n_all = households.agg(F.count(F.lit(1)).alias("n_all"))
    out = counts.join(group_sizes, "hh_race").crossJoin(F.broadcast(n_all))
    return out.select(
        "cohort",
        "hh_race",
        F.col("n_cohort").cast("long"),
        F.col("n_group").cast("long"),
        pct("n_cohort", "n_group").alias("pct_of_group"),
        pct("n_cohort", "n_all").alias("pct_of_all"),
    )


def cohort_income(households: DataFrame, members: DataFrame) -> DataFrame:
    """Mean income bracket of all households and of each cohort's members."""
    hh = households.select("hh_id", "hh_income")
    everyone = hh.agg(
        F.lit("all").alias("cohort"),
        F.count(F.lit(1)).alias("n_households"),
        F.avg("hh_income").alias("avg_income"),
    )
    per_cohort = members.join(hh, "hh_id").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_households"), F.avg("hh_income").alias("avg_income")
    )
    names = members.sparkSession.createDataFrame([("single",), ("two",)], "cohort string")
    per_cohort = F.broadcast(names).join(per_cohort, "cohort", "left").select(
        "cohort", F.coalesce("n_households", F.lit(0)).alias("n_households"), "avg_income"
    )
    return everyone.unionByName(per_cohort).select(
        "cohort", F.col("n_households").cast("long"), F.col("avg_income").cast("double")
    )


def single_loyalists_per_retailer(households: DataFrame, shares: DataFrame) -> DataFrame:
    """Single-retailer loyalists found in ``households``, counted per retailer."""
    loyal = single_retailer_loyalists(shares).join(households.select("hh_id"), "hh_id", "left_semi")
    return loyal.groupBy("tc_retailer_code").agg(F.count_distinct("hh_id").cast("long").alias("n_loyalists"))


def two_loyalists_per_retailer(shares: DataFrame) -> DataFrame:
    """Two-retailer loyalists counted for each of their top two retailers."""
    loyal = two_retailer_loyalists(shares).select("hh_id")
    top = top_retailers(shares, 2).join(loyal, "hh_id", "left_semi")
    return top.groupBy("tc_retailer_code").agg(F.count_distinct("hh_id").cast("long").alias("n_loyalists"))


def loyalists_by_state(households: DataFrame, members: DataFrame) -> DataFrame:
    """Cohort members per (normalised) state, beside all households of that state."""
    hh = households.select("hh_id", normalized_state("hh_state").alias("hh_state"))
    counts = members.join(hh, "hh_id").groupBy("cohort", "hh_state").agg(
        F.count_distinct("hh_id").cast("long").alias("n_loyalists")
    )
    sizes = hh.groupBy("hh_state").agg(F.count(F.lit(1)).cast("long").alias("n_households"))
    return counts.join(sizes, counts["hh_state"].eqNullSafe(sizes["hh_state"])).select(
        "cohort", counts["hh_state"], "n_loyalists", "n_households"
    )


def retailer_churn_by_month(current: DataFrame, quiet_months: int = 3) -> DataFrame:
    """Households joining and leaving each retailer per month.

    Over dated current trips of known households, reduced to distinct
    (household, retailer, month) activity.  A household *joins* a retailer in
    month m when it shops there in m and not in the ``quiet_months`` months
    before (or never before); it *leaves* after m when it shops there in m
    and not in the ``quiet_months`` months after, counted only when those
    months lie within the panel's last dated month.  ``net`` is joined minus
    left.  In the panel's first ``quiet_months`` months the months before are
    unknown, so ``n_joined`` and ``net`` are null.  The window per (household, retailer) sees at most one row per
    month.
    """
    trips = dated_trips(current)
    activity = trips.select(
        "hh_id", "tc_retailer_code", month_index("trip_date").alias("m"), year_month("trip_date").alias("year_month")
    ).distinct()
    ends = trips.agg(F.max(month_index("trip_date")).alias("_last"), F.min(month_index("trip_date")).alias("_start"))
    seq = Window.partitionBy("hh_id", "tc_retailer_code").orderBy("m")
    marked = activity.withColumns({"_prev": F.lag("m").over(seq), "_next": F.lead("m").over(seq)})
    flags = marked.crossJoin(F.broadcast(ends)).select(
        "tc_retailer_code",
        "year_month",
        "hh_id",
        (F.col("m") - F.col("_start") >= quiet_months).alias("_known"),
        (F.col("_prev").isNull() | (F.col("m") - F.col("_prev") > quiet_months)).alias("_joined"),
        (
            (F.col("_next").isNotNull() & (F.col("_next") - F.col("m") > quiet_months))
            | (F.col("_next").isNull() & (F.col("m") + quiet_months <= F.col("_last")))
        ).alias("_left"),
    )
    per = flags.groupBy("tc_retailer_code", "year_month").agg(
        F.count(F.lit(1)).cast("long").alias("n_active"),
        F.when(F.first("_known"), F.count_if("_joined")).cast("long").alias("n_joined"),
        F.count_if("_left").cast("long").alias("n_left"),
    )
    return per.withColumn("net", (F.col("n_joined") - F.col("n_left")).cast("long"))


def quarterly_loyalists(current: DataFrame, min_trips: int = 3, threshold: float = 80) -> DataFrame:
    """(household, retailer, quarter) where one retailer held the household's spend that quarter.

    Over dated current trips of known households: the retailer's share of the
    household's receipt spend in the calendar quarter, rounded to three
    decimals like the wallet shares, is at least ``threshold`` percent, and
    the household made at least ``min_trips`` trips that quarter (one or two
    trips are trivially concentrated).  Spend is summed per (household,
    quarter, retailer) before the shuffle; the quarter total is a window per
    (household, quarter), which sees one row per retailer.  ``q`` is the
    quarter index (see :func:`cartwise.functions.quarter_index`).
    """
    per = dated_trips(current).groupBy("hh_id", quarter_index("trip_date").alias("q"), "tc_retailer_code").agg(
        F.sum("tc_total_spent").cast("decimal(22,2)").alias("spend"),
        F.count(F.lit(1)).alias("_n"),
    )
    household_quarter = Window.partitionBy("hh_id", "q")
    totals = per.withColumns({"_total": F.sum("spend").over(household_quarter),
                              "_trips": F.sum("_n").over(household_quarter)})
    loyal = (share_thousandths("spend", "_total") >= F.lit(threshold * 10)) & (F.col("_trips") >= min_trips)
    return totals.where(loyal).select("hh_id", "tc_retailer_code", "q")


def loyalist_retention_by_quarter(current: DataFrame, min_trips: int = 3, threshold: float = 80) -> DataFrame:
    """Single-retailer loyalists per retailer and quarter, and how many stay loyal.

    A loyalist is a household whose spend in the quarter went at least
    ``threshold`` percent to one retailer (see :func:`quarterly_loyalists`).
    Per retailer and quarter (``year_quarter`` as ``YYYYQ``): ``n_loyalists``;
    ``n_retained``, those also loyal to it the quarter before; ``n_new``, the
    rest; ``n_lost``, the previous quarter's loyalists of the retailer that are
    not its loyalists now; ``retention_pct``, retained out of the previous
    quarter's loyalists.  The panel's first quarter has no earlier quarter,
    so all its loyalists are new.  Quarters after the last dated trip are not
    reported.  Instead of a self-join, each loyalist row yields itself and a
    copy shifted one quarter forward (one pass over the loyalists), and the
    two flags are combined per (household, retailer, quarter): at most two
    rows meet per key, so no key is skewed.
    """
    loyal = quarterly_loyalists(current, min_trips, threshold)
    keys = ["hh_id", "tc_retailer_code", "q"]
    as_is = F.struct(F.col("q").alias("q"), F.lit(1).alias("_now"), F.lit(0).alias("_before"))
    shifted = F.struct((F.col("q") + 1).alias("q"), F.lit(0).alias("_now"), F.lit(1).alias("_before"))
    flags = loyal.select("hh_id", "tc_retailer_code", F.explode(F.array(as_is, shifted)).alias("_f")).select(
        "hh_id", "tc_retailer_code", "_f.*"
    )
    per_key = flags.groupBy(*keys).agg(F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    # A single row: the last quarter with a dated trip.
    last = dated_trips(current).agg(F.max(quarter_index("trip_date")).alias("_last"))
    within = per_key.crossJoin(F.broadcast(last)).where(F.col("q") <= F.col("_last"))
    now, before = F.col("_now") == 1, F.col("_before") == 1
    per = within.groupBy("tc_retailer_code", "q").agg(
        F.count_if(now).cast("long").alias("n_loyalists"),
        F.count_if(now & before).cast("long").alias("n_retained"),
        F.count_if(now & ~before).cast("long").alias("n_new"),
        F.count_if(before & ~now).cast("long").alias("n_lost"),
    )
    return per.select(
        "tc_retailer_code",
        year_quarter("q").alias("year_quarter"),
        "n_loyalists",
        "n_retained",
        "n_new",
        "n_lost",
        pct("n_retained", F.col("n_retained") + F.col("n_lost")).alias("retention_pct"),
    )


def cohort_promotion_use(shares: DataFrame, regular_trips: DataFrame, purchases: DataFrame) -> DataFrame:
    """How much of each cohort's buying is on promotion, beside all regular shoppers.

    One row per cohort: ``single`` and ``two`` (the loyalist cohorts of
    :func:`cohorts`) and ``regular`` (every regular shopper, the baseline),
    always all three.  Over the purchase lines of the cohort's trips:
    lines, lines with a non-zero coupon, lines on a deal, their percentages
    of all lines, receipt spend, coupon value and the coupon value as a
    percentage of spend.  Whether loyal households buy on promotion more or
    less than the rest tells whether their loyalty is bought with discounts.
    Lines are summed per trip before they meet the trips, and trips per
    household before they meet the cohorts, so each join moves one row per
    trip or household.
    """
    coupon = F.coalesce(F.col("coupon_value_at_tc_prod_id") != 0, F.lit(False))
    deal = F.coalesce(F.col("deal_flag_at_tc_prod_id") == 1, F.lit(False))
    per_trip = purchases.groupBy("tc_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(coupon).alias("n_coupon_lines"),
        F.count_if(deal).alias("n_deal_lines"),
        F.sum("total_price_paid_at_tc_prod_id").alias("spend"),
        F.sum("coupon_value_at_tc_prod_id").alias("coupon_value"),
    )
    measures = ["n_lines", "n_coupon_lines", "n_deal_lines", "spend", "coupon_value"]
    per_household = (
        # A left join keeps the trips side free of inferred filters, so its dedup shuffle is
        # shared with the other uses of the trips; trips without lines add nothing to the sums.
        regular_trips.select("tc_id", "hh_id").join(per_trip, "tc_id", "left")
        .groupBy("hh_id").agg(*[F.sum(m).alias(m) for m in measures])
    )
    regular = regular_trips.select(F.lit("regular").alias("cohort"), "hh_id").distinct()
    members = cohorts(shares).unionByName(regular)
    labels = F.broadcast(
        # Always three rows, one per cohort, even when a cohort is empty.
        shares.sparkSession.createDataFrame([("single",), ("two",), ("regular",)], "cohort string")
    )
    per_cohort = members.join(per_household, "hh_id", "left").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_households"), *[F.sum(m).alias(m) for m in measures]
    )
    out = labels.join(per_cohort, "cohort", "left")
    lines = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_households", *measures[:3]]]
    return out.select("cohort", *lines, F.col("spend").cast("decimal(22,2)"),
                      F.col("coupon_value").cast("decimal(22,2)")).select(
        "cohort",
        "n_households",
        "n_lines",
        "n_coupon_lines",
        "n_deal_lines",
        pct("n_coupon_lines", "n_lines").alias("pct_coupon_lines"),
        pct("n_deal_lines", "n_lines").alias("pct_deal_lines"),
        "spend",
        "coupon_value",
        pct("coupon_value", "spend").alias("pct_coupon_value"),
    )


# DuckDB: wallet shares of regular shoppers (``ws``) with exact thousandths (``share_k``).
WALLET_CTE = REGULAR_TRIPS_CTE + """,
pr AS (SELECT hh_id, tc_retailer_code, CAST(sum(tc_total_spent) AS DECIMAL(22,2)) AS spend FROM rt GROUP BY ALL),
pt2 AS (SELECT *, sum(spend) OVER (PARTITION BY hh_id) AS total FROM pr),
ws AS (SELECT hh_id, tc_retailer_code, spend,
              CASE WHEN spend IS NULL OR total IS NULL OR total = 0 THEN NULL
                   ELSE (CASE WHEN (spend < 0) <> (total < 0) THEN -1 ELSE 1 END)
                        * ((CAST(abs(spend) * 100 AS HUGEINT) * 2000 + CAST(abs(total) * 100 AS HUGEINT))
                           // (CAST(abs(total) * 100 AS HUGEINT) * 2)) END AS share_k
       FROM pt2),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hh_id ORDER BY spend DESC NULLS LAST,
                                                     tc_retailer_code) AS retailer_rank FROM ws)
        WHERE retailer_rank <= 2),
single AS (SELECT hh_id, tc_retailer_code, share_k FROM ws WHERE share_k >= 800),
two AS (SELECT hh_id, sum(share_k) AS share_k FROM top GROUP BY hh_id HAVING sum(share_k) > 800),
members AS (SELECT DISTINCT 'single' AS cohort, hh_id FROM single
            UNION SELECT DISTINCT 'two' AS cohort, hh_id FROM two)
"""

HOUSEHOLD_SPEND_SQL = REGULAR_TRIPS_CTE + """
SELECT hh_id, CAST(sum(tc_total_spent) AS DECIMAL(22,2)) AS spend, CAST(count(*) AS BIGINT) AS n_trips
FROM rt GROUP BY hh_id
"""

WALLET_SHARE_SQL = WALLET_CTE + """
SELECT hh_id, tc_retailer_code, spend, CAST(share_k AS DOUBLE) / 10 AS share_pct FROM ws
"""

SINGLE_RETAILER_LOYALISTS_SQL = WALLET_CTE + """
SELECT hh_id, tc_retailer_code, CAST(share_k AS DOUBLE) / 10 AS share_pct FROM single
"""

TOP_RETAILERS_SQL = WALLET_CTE + """
SELECT hh_id, tc_retailer_code, CAST(share_k AS DOUBLE) / 10 AS share_pct, CAST(retailer_rank AS INT) AS retailer_rank
FROM top
"""

TWO_RETAILER_LOYALISTS_SQL = WALLET_CTE + """
SELECT hh_id, CAST(share_k AS DOUBLE) / 10 AS share_pct FROM two
"""

LOYALTY_RATE_SQL = WALLET_CTE + """
SELECT c.cohort, CAST(count(m.hh_id) AS BIGINT) AS n_loyal, CAST((SELECT count(*) FROM reg) AS BIGINT) AS n_regular,
       100.0 * count(m.hh_id) / nullif((SELECT count(*) FROM reg), 0) AS pct
FROM (VALUES ('single'), ('two')) c(cohort) LEFT JOIN members m ON m.cohort = c.cohort
GROUP BY c.cohort
"""

COHORT_DEMOGRAPHICS_SQL = WALLET_CTE + """,
hm AS (SELECT m.cohort, h.hh_id, h.hh_race FROM members m JOIN households h ON h.hh_id = m.hh_id),
gs AS (SELECT hh_race, count(*) AS n_group FROM households GROUP BY hh_race)
SELECT hm.cohort, hm.hh_race, CAST(count(DISTINCT hm.hh_id) AS BIGINT) AS n_cohort, CAST(gs.n_group AS BIGINT) AS n_group,
       100.0 * count(DISTINCT hm.hh_id) / gs.n_group AS pct_of_group,
       100.0 * count(DISTINCT hm.hh_id) / (SELECT count(*) FROM households) AS pct_of_all
FROM hm JOIN gs ON gs.hh_race = hm.hh_race
WHERE hm.hh_race IS NOT NULL
GROUP BY hm.cohort, hm.hh_race, gs.n_group
"""

COHORT_INCOME_SQL = WALLET_CTE + """
SELECT 'all' AS cohort, CAST(count(*) AS BIGINT) AS n_households, CAST(avg(hh_income) AS DOUBLE) AS avg_income
FROM households
UNION ALL
SELECT c.cohort, CAST(count(h.hh_id) AS BIGINT), CAST(avg(h.hh_income) AS DOUBLE)
FROM (VALUES ('single'), ('two')) c(cohort)
LEFT JOIN (members m JOIN households h ON h.hh_id = m.hh_id) ON m.cohort = c.cohort
GROUP BY c.cohort
"""

SINGLE_LOYALISTS_PER_RETAILER_SQL = WALLET_CTE + """
SELECT tc_retailer_code, CAST(count(DISTINCT hh_id) AS BIGINT) AS n_loyalists
FROM single WHERE hh_id IN (SELECT hh_id FROM households) GROUP BY tc_retailer_code
"""

TWO_LOYALISTS_PER_RETAILER_SQL = WALLET_CTE + """
SELECT tc_retailer_code, CAST(count(DISTINCT hh_id) AS BIGINT) AS n_loyalists
FROM top WHERE hh_id IN (SELECT hh_id FROM two) GROUP BY tc_retailer_code
"""

LOYALISTS_BY_STATE_SQL = WALLET_CTE + """,
hs AS (SELECT hh_id, upper(trim(hh_state)) AS hh_state FROM households),
ss AS (SELECT hh_state, count(*) AS n_households FROM hs GROUP BY hh_state)
SELECT m.cohort, hs.hh_state, CAST(count(DISTINCT m.hh_id) AS BIGINT) AS n_loyalists,
       CAST(ss.n_households AS BIGINT) AS n_households
FROM members m JOIN hs ON hs.hh_id = m.hh_id JOIN ss ON ss.hh_state IS NOT DISTINCT FROM hs.hh_state
GROUP BY m.cohort, hs.hh_state, ss.n_households
"""

RETAILER_CHURN_BY_MONTH_SQL = CURRENT_TRIPS_CTE + """,
act AS (SELECT DISTINCT hh_id, tc_retailer_code, year(trip_date) * 12 + month(trip_date) AS m,
               CAST(year(trip_date) * 100 + month(trip_date) AS INT) AS year_month FROM dt),
seq AS (SELECT *, lag(m) OVER w AS prev_m, lead(m) OVER w AS next_m
        FROM act WINDOW w AS (PARTITION BY hh_id, tc_retailer_code ORDER BY m)),
fl AS (SELECT tc_retailer_code, year_month,
              CASE WHEN m - (SELECT min(year(trip_date) * 12 + month(trip_date)) FROM dt) >= 3
                   THEN prev_m IS NULL OR m - prev_m > 3 END AS joined,
              ((next_m IS NOT NULL AND next_m - m > 3)
               OR (next_m IS NULL AND m + 3 <= (SELECT max(year(trip_date) * 12 + month(trip_date)) FROM dt))) AS left_
       FROM seq)
SELECT tc_retailer_code, year_month, CAST(count(*) AS BIGINT) AS n_active,
       CAST(CASE WHEN count(joined) > 0 THEN count(*) FILTER (WHERE joined) END AS BIGINT) AS n_joined,
       CAST(count(*) FILTER (WHERE left_) AS BIGINT) AS n_left,
       CAST(CASE WHEN count(joined) > 0 THEN count(*) FILTER (WHERE joined) - count(*) FILTER (WHERE left_) END
            AS BIGINT) AS net
FROM fl GROUP BY tc_retailer_code, year_month
"""

LOYALIST_RETENTION_BY_QUARTER_SQL = CURRENT_TRIPS_CTE + """,
pq AS (SELECT hh_id, year(trip_date) * 4 + quarter(trip_date) - 1 AS q, tc_retailer_code,
              CAST(sum(tc_total_spent) AS DECIMAL(22,2)) AS spend, count(*) AS n
       FROM dt GROUP BY ALL),
tot AS (SELECT *, sum(spend) OVER w AS total, sum(n) OVER w AS trips
        FROM pq WINDOW w AS (PARTITION BY hh_id, q)),
loyal AS (SELECT hh_id, tc_retailer_code, q FROM tot
          WHERE trips >= 3 AND total IS NOT NULL AND total <> 0 AND spend IS NOT NULL
            AND (CASE WHEN (spend < 0) <> (total < 0) THEN -1 ELSE 1 END)
                * ((CAST(abs(spend) * 100 AS HUGEINT) * 2000 + CAST(abs(total) * 100 AS HUGEINT))
                   // (CAST(abs(total) * 100 AS HUGEINT) * 2)) >= 800),
pairs AS (SELECT coalesce(a.tc_retailer_code, b.tc_retailer_code) AS tc_retailer_code,
                 coalesce(a.q, b.q + 1) AS q, a.hh_id IS NOT NULL AS now_, b.hh_id IS NOT NULL AS before_
          FROM loyal a FULL OUTER JOIN loyal b
            ON a.hh_id = b.hh_id AND a.tc_retailer_code = b.tc_retailer_code AND a.q = b.q + 1),
kept AS (SELECT * FROM pairs WHERE q <= (SELECT max(year(trip_date) * 4 + quarter(trip_date) - 1) FROM dt)),
agg AS (SELECT tc_retailer_code, q, count(*) FILTER (WHERE now_) AS n_loyalists,
               count(*) FILTER (WHERE now_ AND before_) AS n_retained,
               count(*) FILTER (WHERE now_ AND NOT before_) AS n_new,
               count(*) FILTER (WHERE before_ AND NOT now_) AS n_lost
        FROM kept GROUP BY ALL)
SELECT tc_retailer_code, CAST(floor(q / 4) * 10 + q % 4 + 1 AS INT) AS year_quarter,
       CAST(n_loyalists AS BIGINT) AS n_loyalists, CAST(n_retained AS BIGINT) AS n_retained,
       CAST(n_new AS BIGINT) AS n_new, CAST(n_lost AS BIGINT) AS n_lost,
       100.0 * n_retained / nullif(n_retained + n_lost, 0) AS retention_pct
FROM agg
"""

COHORT_PROMOTION_USE_SQL = WALLET_CTE + """,
pl AS (SELECT tc_id, count(*) AS n_lines,
              count(*) FILTER (WHERE coupon_value_at_tc_prod_id <> 0) AS n_coupon_lines,
              count(*) FILTER (WHERE deal_flag_at_tc_prod_id = 1) AS n_deal_lines,
              sum(total_price_paid_at_tc_prod_id) AS spend, sum(coupon_value_at_tc_prod_id) AS coupon_value
       FROM purchases GROUP BY tc_id),
ph AS (SELECT rt.hh_id, sum(n_lines) AS n_lines, sum(n_coupon_lines) AS n_coupon_lines,
              sum(n_deal_lines) AS n_deal_lines, sum(spend) AS spend, sum(coupon_value) AS coupon_value
       FROM rt JOIN pl ON pl.tc_id = rt.tc_id GROUP BY rt.hh_id),
mem AS (SELECT cohort, hh_id FROM members UNION ALL SELECT DISTINCT 'regular', hh_id FROM rt),
agg AS (SELECT c.cohort, count(m.hh_id) AS n_households, coalesce(sum(ph.n_lines), 0) AS n_lines,
               coalesce(sum(ph.n_coupon_lines), 0) AS n_coupon_lines, coalesce(sum(ph.n_deal_lines), 0) AS n_deal_lines,
               CAST(sum(ph.spend) AS DECIMAL(22,2)) AS spend, CAST(sum(ph.coupon_value) AS DECIMAL(22,2)) AS coupon_value
        FROM (VALUES ('single'), ('two'), ('regular')) c(cohort)
        LEFT JOIN mem m ON m.cohort = c.cohort LEFT JOIN ph ON ph.hh_id = m.hh_id
        GROUP BY c.cohort)
SELECT cohort, CAST(n_households AS BIGINT) AS n_households, CAST(n_lines AS BIGINT) AS n_lines,
       CAST(n_coupon_lines AS BIGINT) AS n_coupon_lines, CAST(n_deal_lines AS BIGINT) AS n_deal_lines,
       100.0 * n_coupon_lines / nullif(n_lines, 0) AS pct_coupon_lines,
       100.0 * n_deal_lines / nullif(n_lines, 0) AS pct_deal_lines,
       spend, coupon_value, 100.0 * CAST(coupon_value AS DOUBLE) / nullif(CAST(spend AS DOUBLE), 0) AS pct_coupon_value
FROM agg
"""
