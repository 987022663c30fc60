"""Tests that models are accurate on the holdout year and free of data leakage."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyhouse import open_warehouse
from tallyhouse.models.delivery import predict_late_delivery
from tallyhouse.models.forecast import forecast_segment_ltv
from tallyhouse.models.retention import predict_customer_retention
from tests.awkward import write_edge_case_tables
from tests.rows import UNKNOWN_KEY, day, make_sale_row
from tests.support import assert_same_rows, values


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return open_warehouse(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def held_out_days(warehouse) -> list[int]:
    return values(warehouse["dim_date"].where("cal_year = 2025"), "date_id")


@pytest.fixture(scope="module")
def past_only(warehouse, held_out_days):
    return warehouse.replacing(
        fact_sales=warehouse["fact_sales"].where(
            ~col("sale_date_id").isin(held_out_days)
        ),
        fact_survey=warehouse["fact_survey"].where(~col("date_id").isin(held_out_days)),
    )


def test_retention_model_is_accurate_without_data_leakage(spark, warehouse, past_only):
    scored_df = predict_customer_retention(spark, warehouse)
    scored_pdf = scored_df.toPandas()

    assert area_under_roc(scored_pdf.retained, scored_pdf.retention_probability) >= 0.75
    assert scored_pdf.retention_probability.mean() == pytest.approx(
        scored_pdf.retained.mean(), abs=0.08
    )
    rescored_df = predict_customer_retention(spark, past_only)
    assert_same_rows(
        rescored_df.drop("retained").collect(), scored_df.drop("retained").collect()
    )


def test_late_delivery_model_is_accurate_without_label_leakage(
    spark, warehouse, held_out_days
):
    scored_df = predict_late_delivery(spark, warehouse)
    scored_pdf = scored_df.toPandas()

    assert area_under_roc(scored_pdf.is_late, scored_pdf.late_probability) >= 0.68
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.02
    )

    def mask_holdout_values(column: str, value: int):
        return when(col("sale_date_id").isin(held_out_days), value).otherwise(
            col(column)
        )

    masked_sales_df = warehouse["fact_sales"].withColumns(
        {
            name: mask_holdout_values(name, held_out_days[-1])
            for name in ("delivery_date_id", "status_id")
        }
    )
    rescored_df = predict_late_delivery(
        spark, warehouse.replacing(fact_sales=masked_sales_df)
    )
    assert set(scored_df.drop("is_late").collect()) <= set(
        rescored_df.drop("is_late").collect()
    )


def test_forecast_error_is_within_tolerance_for_large_segments(spark, data_dir):
    forecast_pdf = (
        forecast_segment_ltv(spark, str(data_dir / "sf0.1"))
        .where("cal_quarter < 4")
        .toPandas()
    )
    for min_buyers, tolerance in ((150, 0.2), (1000, 0.08)):
        rows = forecast_pdf[forecast_pdf.buyers >= min_buyers]
        abs_error = (rows.forecast_ltv - rows.actual_ltv).abs()
        assert (abs_error * rows.buyers).sum() / (
            rows.actual_ltv * rows.buyers
        ).sum() <= tolerance


def test_forecast_does_not_use_holdout_data(spark, warehouse, past_only):
    forecasts = (
        forecast_segment_ltv(spark, source).drop("buyers", "actual_ltv").collect()
        for source in (warehouse, past_only)
    )
    assert_same_rows(*forecasts)


def test_forecast_repeats_stable_seasonality_and_alerts_on_drops(spark, landing):
    price_by_month = {"02": 0, "05": 100, "08": 96, "11": 80}
    history = [
        make_sale_row(f"{y}-{m}-01", price)
        for y in (2023, 2024)
        for m, price in price_by_month.items()
    ]
    source = landing.put(
        dim_customer=[{"segment": None}, {"segment": "B"}],
        fact_sales=[*history, make_sale_row(customer_id=2)],
    )
    forecast_df = forecast_segment_ltv(spark, source)
    assert values(
        forecast_df, "cal_quarter", "segment", "buyers", "forecast_ltv", "alert"
    ) == [
        (1, None, 0, 0.0, True),
        (2, None, 0, 100.0, False),
        (3, None, 0, 96.0, False),
        (4, None, 0, 80.0, True),
    ]


def test_probability_defaults_to_half_without_training_data(spark, landing):
    holdout_sale = make_sale_row(
        "2025-03-03", None, quantity=None, branch_id=UNKNOWN_KEY, channel_id=UNKNOWN_KEY
    )
    delivered_after_cutoff = make_sale_row(
        "2024-12-31", delivery_date_id=day("2025-01-09")
    )
    source = landing.put(fact_sales=[delivered_after_cutoff, holdout_sale])
    assert predict_late_delivery(spark, source).collect() == [(2, False, 0.5)]
    assert predict_customer_retention(spark, source).collect() == [(1, True, 0.5)]


def test_edge_case_rows_get_valid_scores(spark, landing):
    source = write_edge_case_tables(landing)
    for model in (predict_late_delivery, predict_customer_retention):
        scores = model(spark, source).collect()
        assert len(scores) == len({row[0] for row in scores}) > 20
        assert all(0 <= row[-1] <= 1 for row in scores)
    assert all(
        map(math.isfinite, values(forecast_segment_ltv(spark, source), "forecast_ltv"))
    )
