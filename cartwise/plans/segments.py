"""Learned household segments from shopping behaviour.

Fixed thresholds (80% with one retailer) draw one line through the panel;
clustering households on cadence, spend and retailer concentration shows
which groups of loyal customers actually exist.  Each household becomes a
row of behaviour features computed with grouped aggregates; the features
are log-scaled where skewed, standardised, and clustered with Spark ML's
k-means (k-means||, run as distributed aggregations over the feature rows).
Few trips say little about loyalty, so a household's top-retailer share is
pulled towards the panel's mean as if it had made ``PRIOR_TRIPS`` more trips.
Segments are numbered by decreasing mean of that share, so segment 0 is
always the most loyal group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import year_month
from cartwise.plans.trips import dated_trips
from cartwise.sources.sinks import reliable_checkpoint

PRIOR_TRIPS = 10

FEATURES = [
    "loyal_share",
    "log_trips_per_month",
    "log_spend_per_trip",
    "n_retailers",
    "log_days_per_trip",
    "log_items_per_trip",
    "active_month_ratio",
]


def household_features(current: DataFrame, purchases: DataFrame) -> DataFrame:
    """Behaviour features per shopping household (dated current trips).

    Trips are first summed per (household, retailer); the household's trips,
    spend, items, date span, retailer count and top-retailer share all come
    from one aggregate over those rows, and its active months from a count of
    (household, month) groups, so no distinct count expands the trip rows and
    no window is needed.  The gaps between paid trips add up to the time from
    the first to the last; ``log_days_per_trip`` also counts the silence from
    the last trip to the panel's end.
    """
    trips = dated_trips(current)
    items = purchases.groupBy("tc_id").agg(F.sum("quantity_at_tc_prod_id").alias("_items"))
    per_trip = trips.join(items, "tc_id", "left")
    paid_date = F.when(F.col("tc_total_spent") != 0, F.col("trip_date"))
    by_retailer = per_trip.groupBy("hh_id", "tc_retailer_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("trip_date").alias("_first"),
        F.max("trip_date").alias("_last"),
        F.sum("tc_total_spent").alias("_s"),
        F.sum("_items").alias("_items"),
        F.count(paid_date).alias("_paid"),
        F.min(paid_date).alias("_first_paid"),
        F.max(paid_date).alias("_last_paid"),
    )
    base = by_retailer.groupBy("hh_id").agg(
        F.sum("_n").alias("n_trips"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_s").alias("_spend"),
        F.count("tc_retailer_code").alias("n_retailers"),
        F.coalesce(F.sum("_items"), F.lit(0)).alias("_items"),
        F.coalesce(F.try_divide(F.max("_s"), F.sum("_s")).cast("double"), F.lit(1.0)).alias("top_share"),
        F.try_divide(F.datediff(F.max("_last_paid"), F.min("_first_paid")), F.sum("_paid") - 1).alias("avg_gap_days"),
    )
    months = (
        trips.groupBy("hh_id", year_month("trip_date").alias("_ym")).agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("hh_id").agg(F.count(F.lit(1)).alias("n_months"))
    )
    # One row: the panel's last day and its mean top-retailer share.
    panel = base.agg(F.max("_last").alias("_panel_end"), F.avg("top_share").alias("_mean_share"))
    span_months = (
        (F.year("_last") * 12 + F.month("_last")) - (F.year("_first") * 12 + F.month("_first")) + 1
    )
    feats = base.join(months, "hh_id").crossJoin(F.broadcast(panel))
    return feats.select(
        "hh_id",
        "n_trips",
        "n_months",
        "n_retailers",
        F.col("top_share").cast("double"),
        ((F.col("n_trips") * F.col("top_share") + PRIOR_TRIPS * F.col("_mean_share")) / (F.col("n_trips") + PRIOR_TRIPS))
        .alias("loyal_share"),
        F.col("avg_gap_days").cast("double"),
        F.log1p(F.col("n_trips") / F.col("n_months")).alias("log_trips_per_month"),
        F.log1p(F.greatest(F.coalesce(F.col("_spend"), F.lit(0)).cast("double"), F.lit(0.0)) / F.col("n_trips"))
        .alias("log_spend_per_trip"),
        F.log1p(F.datediff("_panel_end", "_first") / F.col("n_trips")).alias("log_days_per_trip"),
        F.log1p(F.greatest(F.col("_items").cast("double"), F.lit(0.0)) / F.col("n_trips")).alias("log_items_per_trip"),
        (F.col("n_months") / span_months).cast("double").alias("active_month_ratio"),
    )


def cluster_households(features: DataFrame, columns: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """Add ``segment`` (0..k-1) to ``features`` by k-means on standardised ``columns``.

    Segments are renumbered by decreasing mean of the first column, so the
    numbering does not depend on the random start.
    """
    assembler = VectorAssembler(inputCols=columns, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed, maxIter=40)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    assigned = model.transform(features).drop("_raw", "_features")
    order = assigned.groupBy("_cluster").agg(F.avg(columns[0]).alias("_m"))
    ranks = order.select("_cluster", (F.row_number().over(Window.orderBy(F.col("_m").desc(), "_cluster")) - 1)
                         .cast("int").alias("segment"))
    # One row per cluster: at most k rows.
    return assigned.join(F.broadcast(ranks), "_cluster").drop("_cluster")


def household_loyalty_segments(
    current: DataFrame, purchases: DataFrame, households: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """One row per household with its behaviour features and learned segment.

    ``segment_top_share`` is the segment's mean top-retailer share, to read
    which segments are the loyal ones.  Households that never shopped have no
    segment; shoppers missing from ``households`` are kept.
    """
    # The features feed several passes (scaling, k-means iterations, assignment); compute them once.
    feats = reliable_checkpoint(household_features(current, purchases))
    clustered = cluster_households(feats, FEATURES, k, seed)
    seg_share = clustered.groupBy("segment").agg(F.avg("top_share").alias("segment_top_share"))
    listed = households.where(F.col("hh_id").isNotNull()).select("hh_id").distinct()
    return clustered.join(F.broadcast(seg_share), "segment").join(listed, "hh_id", "full").select(
        "hh_id",
        "segment",
        "segment_top_share",
        F.coalesce("n_trips", F.lit(0)).alias("n_trips"),
        F.coalesce("n_months", F.lit(0)).alias("n_months"),
        F.coalesce("n_retailers", F.lit(0)).alias("n_retailers"),
        "top_share",
        "avg_gap_days",
        F.expm1("log_spend_per_trip").alias("spend_per_trip"),
    )
