"""Risk that a regular shopper lapses (makes no paid trip for more than 90
days) in the next quarter, learned from earlier quarters.

A household lapses on the day after ``days`` days without a paid trip,
whether or not it returns later.  Every household has one row per calendar
quarter from its first paid trip to the end of the panel: features describe
its cadence, spend and household up to the end of that quarter, and the label
says whether a lapse falls in the following quarter.  Only quarters followed
by a fully observed one are labelled.  A logistic regression (Spark ML,
trained with distributed gradient aggregation) learns from the labelled rows
of households that have not lapsed already; each regular shopper is then
scored as of the panel's last quarter.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions import quarter_index, year_quarter
from cartwise.operators import global_row_number
from cartwise.plans.cadence import regular_shoppers
from cartwise.plans.income import adjusted_income_values
from cartwise.plans.trips import dated_trips, paid_trips
from cartwise.sources.sinks import reliable_checkpoint

FEATURES = ["days_since_last_trip", "trips_in_quarter", "log_spend_in_quarter", "mean_gap_to_date",
            "max_gap_to_date", "n_retailers_in_quarter", "log_adjusted_income", "household_size"]


def _quarter_end(q: Column) -> Column:
    """The last day of a quarter given by its index."""
    return F.date_sub(F.add_months(F.make_date(F.floor(q / 4).cast("int"), (q % 4) * 3 + 1, F.lit(1)), 3), 1)


def household_attributes(households: DataFrame) -> DataFrame:
    """Size and size-adjusted income of each household, 0 where unknown."""
    return adjusted_income_values(households).groupBy("hh_id").agg(
        F.log1p(F.greatest(F.coalesce(F.max("adjusted_income"), F.lit(0.0)), F.lit(0.0))).alias("log_adjusted_income"),
        F.coalesce(F.max("hh_size"), F.lit(0)).cast("double").alias("household_size"),
    )


def quarter_features(current: DataFrame, households: DataFrame, days: int = 90) -> DataFrame:
    """One row per household and quarter since its first paid trip: features, ``has_lapsed`` and the label.

    ``has_lapsed`` says that the household is in a lapse when the quarter (or
    the panel) ends.
    """
    paid = paid_trips(current).withColumn("q", quarter_index("trip_date"))
    per_quarter = paid.groupBy("hh_id", "q").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.sum("tc_total_spent").cast("double").alias("_spend"),
        F.max("trip_date").alias("_last"),
        F.count_distinct("tc_retailer_code").alias("_retailers"),
    )
    # A household has at most one row per day, however many trips it makes.
    in_order = Window.partitionBy("hh_id").orderBy("trip_date")
    shopping_days = (
        paid.groupBy("hh_id", "trip_date").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_gap", F.datediff("trip_date", F.lag("trip_date").over(in_order)))
        .withColumn("_next_gap", F.datediff(F.lead("trip_date").over(in_order), "trip_date"))
    )
    gaps = shopping_days.where(F.col("_gap").isNotNull()).groupBy("hh_id", quarter_index("trip_date").alias("q")).agg(
        F.sum("_gap").alias("_gap_sum"), F.count(F.lit(1)).alias("_gaps"), F.max("_gap").alias("_gap_max")
    )
    lapses = (
        shopping_days.where(F.col("_next_gap").isNull() | (F.col("_next_gap") > days))
        .select("hh_id", (quarter_index(F.date_add("trip_date", days + 1)) - 1).alias("q"), F.lit(True).alias("_lapses_next"))
        .distinct()
    )
    panel_end = dated_trips(current).agg(F.max("trip_date").alias("_panel_end"))
    grid = (
        per_quarter.groupBy("hh_id").agg(F.min("q").alias("_first_q"))
        .crossJoin(F.broadcast(panel_end))
        .select("hh_id", "_panel_end", F.explode(F.sequence("_first_q", quarter_index("_panel_end"))).alias("q"))
    )
    # A household's quarters are few.
    to_date = Window.partitionBy("hh_id").orderBy("q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    silence = F.datediff(F.least(_quarter_end(F.col("q")), "_panel_end"), F.max("_last").over(to_date))
    return (
        grid.join(per_quarter, ["hh_id", "q"], "left")
        .join(gaps, ["hh_id", "q"], "left")
        .join(lapses, ["hh_id", "q"], "left")
        .join(household_attributes(households), "hh_id", "left")
        .select(
            "hh_id",
            "q",
            silence.cast("double").alias("days_since_last_trip"),
            F.coalesce("_trips", F.lit(0)).cast("double").alias("trips_in_quarter"),
            F.log1p(F.greatest(F.coalesce("_spend", F.lit(0.0)), F.lit(0.0))).alias("log_spend_in_quarter"),
            F.coalesce(F.try_divide(F.sum("_gap_sum").over(to_date), F.sum("_gaps").over(to_date)), F.lit(0.0))
            .alias("mean_gap_to_date"),
            F.coalesce(F.max("_gap_max").over(to_date), F.lit(0)).cast("double").alias("max_gap_to_date"),
            F.coalesce("_retailers", F.lit(0)).cast("double").alias("n_retailers_in_quarter"),
            F.coalesce("log_adjusted_income", F.lit(0.0)).alias("log_adjusted_income"),
            F.coalesce("household_size", F.lit(0.0)).alias("household_size"),
            (silence > days).alias("has_lapsed"),
            F.when(_quarter_end(F.col("q") + 1) <= F.col("_panel_end"), F.coalesce("_lapses_next", F.lit(False)).cast("double"))
            .alias("label"),
        )
    )


def fit_lapse_model(labelled: DataFrame, seed: int = 11):
    """Fit the standardised logistic regression on rows with a label."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    model = LogisticRegression(
        featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01, family="binomial"
    )
    # Declare the label binary, so a training set without any lapse still gives a two-class model.
    binary = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}
    train = labelled.where(F.col("label").isNotNull()).withColumn(
        "label", F.col("label").alias("label", metadata=binary)
    )
    return Pipeline(stages=[assembler, scaler, model]).fit(train)


def training_outcomes(labelled: DataFrame) -> list[float]:
    """Distinct labels among labelled rows (at most two values, fetched with one small aggregate)."""
    return sorted(r.label for r in labelled.where(F.col("label").isNotNull()).select("label").distinct().collect())


def score_with(labelled: DataFrame, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with a model fitted on ``labelled``.

    When the training rows hold a single outcome there is nothing to learn:
    every row gets that outcome's rate (0 when nobody lapsed), instead of a
    degenerate fit.
    """
    outcomes = training_outcomes(labelled)
    if len(outcomes) == 2:
        return score(fit_lapse_model(labelled), rows)
    constant = outcomes[0] if outcomes else 0.0
    return rows.withColumn("lapse_risk", F.lit(float(constant)).cast("double"))


def score(model, rows: DataFrame) -> DataFrame:
    """Probability of a lapse in the next quarter for each row."""
    scored = model.transform(rows)
    return scored.withColumn("lapse_risk", vector_to_array("probability")[1]).drop(
        "_raw", "_features", "rawPrediction", "probability", "prediction"
    )


def lapse_risk_scores(current: DataFrame, households: DataFrame, days: int = 90) -> DataFrame:
    """Each regular shopper's risk of a lapse in the quarter after the panel's last one.

    A shopper who is in a lapse when the panel ends, or never made a paid
    trip, has ``has_lapsed`` set and a risk of 1.
    """
    # Training and scoring both read the quarter features; compute them once.
    feats = reliable_checkpoint(quarter_features(current, households, days))
    last = feats.agg(F.max("q").alias("q"))
    scored = score_with(feats.where(~F.col("has_lapsed")), feats.join(F.broadcast(last), "q", "left_semi"))
    lapsed = F.coalesce("has_lapsed", F.lit(True))
    return regular_shoppers(current).select("hh_id").join(scored, "hh_id", "left").crossJoin(
        F.broadcast(last.select(year_quarter("q").alias("feature_quarter")))
    ).select(
        "hh_id",
        "feature_quarter",
        "days_since_last_trip",
        F.coalesce("trips_in_quarter", F.lit(0.0)).alias("trips_in_quarter"),
        "max_gap_to_date",
        lapsed.alias("has_lapsed"),
        F.when(lapsed, 1.0).otherwise(F.col("lapse_risk")).alias("lapse_risk"),
    )


def lapse_risk_evaluation(current: DataFrame, households: DataFrame, days: int = 90) -> DataFrame:
    """Held-out quality of the lapse model, trained on earlier quarters only.

    The model is fitted on labelled rows of all quarters before the last
    labelled one and scored on that last quarter, as it would be used.  One
    row per tenth of the held-out rows in order of risk (0 the lowest): rows,
    observed lapse rate and mean predicted risk, with the held-out area under
    the ROC curve (the same on every row) and the train and test sizes.
    """
    feats = reliable_checkpoint(
        quarter_features(current, households, days).where(F.col("label").isNotNull() & ~F.col("has_lapsed"))
    )
    last = feats.agg(F.max("q").alias("_last"))
    marked = feats.crossJoin(F.broadcast(last))
    train = marked.where(F.col("q") < F.col("_last")).drop("_last")
    test = marked.where(F.col("q") == F.col("_last")).drop("_last")
    risk = score_with(train, test)
    # The area under the curve needs both outcomes among the held-out rows (one small aggregate).
    classes = test.agg(F.count_distinct("label").alias("k")).collect()[0].k
    auc = None
    if classes == 2:
        auc = float(BinaryClassificationEvaluator(
            rawPredictionCol="lapse_risk", labelCol="label", metricName="areaUnderROC"
        ).evaluate(risk))
    sizes = F.broadcast(train.agg(F.count(F.lit(1)).alias("n_train")).crossJoin(test.agg(F.count(F.lit(1)).alias("n_test"))))
    ranked = global_row_number(risk.select("hh_id", "label", "lapse_risk"), ["lapse_risk", "hh_id"]).crossJoin(sizes)
    return (
        ranked.groupBy(F.floor((F.col("row_number") - 1) * 10 / F.col("n_test")).cast("int").alias("decile"), "n_train", "n_test")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("label").alias("lapse_rate"),
            F.avg("lapse_risk").alias("mean_risk"),
        )
        .select("decile", "n_rows", "lapse_rate", "mean_risk", F.lit(auc).cast("double").alias("auc"), "n_train", "n_test")
    )
