"""A quarterly forecast of sales per buyer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, try_divide

from tallyhouse.functions import amounts
from tallyhouse.functions.ratios import Ratio, or_zero
from tallyhouse.kpis.customers import aggregate_segment_spending
from tallyhouse.operators.frames import alias_columns, value_where
from tallyhouse.operators.star import Star
from tallyhouse.schema import QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Source

QUARTERS = (1, 2, 3, 4)
# Damp the trend, because it is estimated from a single year-over-year change.
TREND_DAMPING = 0.8


def forecast_segment_ltv(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    alert_pct: float = -5,
) -> DataFrame:
    """Forecast each segment's sales per buyer for the four quarters of the as-of year.

    The forecast is last year's mean, plus the damped year-over-year trend, plus the quarter's mean
    seasonal offset over the last two years. Segments without sales in all eight of those quarters
    are dropped. ``alert`` flags a quarter-over-quarter change below ``alert_pct``.
    """
    year = settings.as_of.year
    history_years = (year - 2, year - 1)
    sales = Star(spark, source, "fact_sales", {"cal_year": [*history_years, year]})
    quarterly_df = aggregate_segment_spending(
        sales, QUARTER_COLUMNS, amounts.billed_sales()
    )
    quarterly_df = quarterly_df.withColumn("ltv", Ratio("value", "customers").value)

    def get_quarter_value(name: str, cal_year: int, quarter: int) -> Column:
        return value_where(
            name, (col("cal_year") == cal_year) & (col("cal_quarter") == quarter)
        )

    historical_ltv = {
        f"ltv_{y}_{q}": get_quarter_value("ltv", y, q)
        for y in history_years
        for q in QUARTERS
    }
    actual_ltv = {
        f"ltv_{year}_{q}": get_quarter_value("ltv", year, q) for q in QUARTERS
    }
    buyer_counts = {
        f"buyers_{q}": or_zero(get_quarter_value("customers", year, q))
        for q in QUARTERS
    }
    pivoted_df = quarterly_df.groupBy("segment").agg(
        *alias_columns(historical_ltv | actual_ltv | buyer_counts)
    )

    prior_mean, latest_mean = (
        sum(col(f"ltv_{y}_{q}") for q in QUARTERS) / 4 for y in history_years
    )
    previous_ltv = col(f"ltv_{year - 1}_4")
    forecast_rows = []
    for quarter in QUARTERS:
        seasonal_offset = (
            sum(col(f"ltv_{y}_{quarter}") for y in history_years)
            - prior_mean
            - latest_mean
        ) / 2
        forecast = (
            latest_mean + TREND_DAMPING * (latest_mean - prior_mean) + seasonal_offset
        )
        row = {
            "cal_quarter": lit(quarter),
            "buyers": col(f"buyers_{quarter}"),
            "actual_ltv": col(f"ltv_{year}_{quarter}"),
            "forecast_ltv": forecast,
            "change_pct": 100 * (try_divide(forecast, previous_ltv) - 1),
        }
        forecast_rows.append(struct(*alias_columns(row)))
        previous_ltv = forecast
    return (
        pivoted_df.dropna(subset=list(historical_ltv))
        .select("segment", inline(array(*forecast_rows)))
        .withColumn("alert", coalesce(col("change_pct") < alert_pct, lit(False)))
    )
