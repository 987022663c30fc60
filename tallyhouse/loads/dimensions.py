"""Load jobs for individual dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
)

from tallyhouse.functions.days import HOLIDAYS, date_attributes
from tallyhouse.loads.screening import quarantine_rejected_rows
from tallyhouse.operators.constraints import validate_table
from tallyhouse.operators.frames import alias_columns
from tallyhouse.schema import DIM_CUSTOMER
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import staging_scope
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source, open_warehouse


def load_customer_dimension(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the customer dimension, using the as-of date as each row's load timestamp.

    Rows with overlong text are rejected rather than truncated. For duplicate customer codes, the
    oldest account (the smallest id) is kept.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    loaded_at = lit(settings.as_of).cast("timestamp_ntz")
    with staging_scope():
        validated_df = validate_table(
            warehouse.conformed("dim_customer"), DIM_CUSTOMER, warehouse
        )
        customers_df = quarantine_rejected_rows(
            store, "dim_customer", validated_df
        ).select(
            *DIM_CUSTOMER.columns,
            loaded_at.alias("created_at"),
            loaded_at.alias("modified_at"),
        )
        return store.replace("dim_customer", customers_df)


def extend_calendar(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    years: int = 3,
    holidays: tuple[str, ...] = HOLIDAYS,
) -> DataFrame:
    """Write the date dimension extended by ``years`` past its last date, and return the new rows.

    New surrogate keys continue from the current maximum, so fact tables need no changes.
    """
    if years < 1:
        raise ValueError("The calendar can only be extended by one year or more.")
    calendar_df = open_warehouse(spark, source)["dim_date"]
    max_df = calendar_df.agg(
        F.max("calendar_date").alias("last_day"), F.max("date_id").alias("last_id")
    )
    days_to_add = datediff(add_months("last_day", 12 * years), "last_day")
    new_days_df = max_df.withColumn(
        "step", explode(sequence(lit(1), days_to_add))
    ).select(
        (col("last_id") + col("step")).alias("date_id"),
        *alias_columns(date_attributes(date_add("last_day", "step"), holidays)),
    )
    stored_df = open_store(spark, target).replace(
        "dim_date", calendar_df.unionByName(new_days_df)
    )
    return stored_df.where(col("date_id") > max_df.select("last_id").scalar())
