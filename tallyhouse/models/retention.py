"""Customer retention prediction for last year's buyers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    lit,
    log2,
    make_date,
    signum,
    trim,
    upper,
)

from tallyhouse.functions.odds import sigmoid, smoothed_log_odds
from tallyhouse.functions.ratios import or_zero
from tallyhouse.functions.scores import promoter_counts
from tallyhouse.kpis.customers import has_next_year_purchase
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.star import Star
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

FEATURES = ["doublings", "weeks_idle", "mood", "in_segment_a", "in_segment_b"]
RIDGE_PENALTY = 0.001


def predict_customer_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each of last year's buyers buys again in the as-of year.

    Trains a logistic regression on buyers from two years ago, labeled by whether they bought again
    last year. The features are purchase frequency, recency, survey sentiment and segment.
    """
    features_df = stage(
        _build_buyer_year_features(open_warehouse(spark, source), settings.last_year)
    )
    log_odds = _fit_logistic_regression(
        features_df.where(col("cal_year") < settings.last_year)
    )
    return features_df.where(col("cal_year") == settings.last_year).select(
        "customer_id", "retained", sigmoid(log_odds).alias("retention_probability")
    )


def _build_buyer_year_features(warehouse: Warehouse, last_year: int) -> DataFrame:
    """Build single-year features and a retention label per buyer for the last two full years."""
    group_keys = ["customer_id", "cal_year"]
    year_filter = {"cal_year": [last_year - 1, last_year, last_year + 1]}
    sales = Star(warehouse.spark, warehouse, "fact_sales", year_filter)
    responses = Star(warehouse.spark, warehouse, "fact_survey", year_filter).rows(
        ["cal_year"]
    )

    year_end = make_date("cal_year", lit(12), lit(31))
    segment = upper(trim("segment"))
    features = {
        "doublings": F.round(log2("purchases") * 2) / 2,
        "weeks_idle": floor(datediff(year_end, "last_bought") / 7),
        "mood": signum(or_zero(col("promoters") - col("detractors"))),
        "in_segment_a": segment.eqNullSafe("A"),
        "in_segment_b": segment.eqNullSafe("B"),
    }
    return (
        sales.rows(["cal_year", "calendar_date"])
        .groupBy(group_keys)
        .agg(count("*").alias("purchases"), F.max("calendar_date").alias("last_bought"))
        .join(
            responses.groupBy(group_keys).agg(*alias_columns(promoter_counts())),
            group_keys,
            "left",
        )
        .withColumn("retained", has_next_year_purchase())
        .where(col("cal_year") <= last_year)
        .join(warehouse["dim_customer"], "customer_id")
        .select(
            *group_keys,
            "retained",
            *[features[name].cast("double").alias(name) for name in FEATURES]
        )
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression over the features.

    The features are discretized, so any number of buyers aggregates to a few thousand weighted
    rows and the solver's iterations never rescan the full training set.
    """
    weighted_df = stage(
        train_df.groupBy(*FEATURES, "retained").count().orderBy(*FEATURES, "retained")
    )
    label_counts = dict(weighted_df.groupBy("retained").sum("count").collect())
    if len(label_counts) < 2:
        return smoothed_log_odds(
            lit(label_counts.get(True, 0)), lit(sum(label_counts.values()))
        )

    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        weighted_df
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=RIDGE_PENALTY, family="binomial"
    )
    model = estimator.fit(
        assembled_df.withColumn("label", col("retained").cast("double"))
    )
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))
