"""Detailed reports of warehouse constraint violations, for use in repairing the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from tallyhouse.operators.constraints import get_rule_violation, find_unmatched_keys
from tallyhouse.operators.frames import alias_columns, union_by_name
from tallyhouse.operators.repeats import find_duplicate_keys
from tallyhouse.schema import WAREHOUSE_TABLES, Table
from tallyhouse.sources.warehouse import Source, open_warehouse


def row_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List missing, too long or out-of-range values in tables with a single-column primary key."""
    warehouse = open_warehouse(spark, source)

    def find_violations(table: Table) -> DataFrame:
        violation_exprs = {
            field.name: get_rule_violation(field) for field in table.fields
        }
        violation_exprs = {
            name: expr for name, expr in violation_exprs.items() if expr is not None
        }
        id_columns = {"table_name": lit(table.name), "row_id": col(table.id_column)}
        return (
            warehouse[table.name]
            .select(alias_columns(id_columns | violation_exprs))
            .where(coalesce(*violation_exprs).isNotNull())
            .unpivot(
                list(id_columns), list(violation_exprs), "column_name", "rule_kind"
            )
            .where(col("rule_kind").isNotNull())
        )

    return union_by_name(
        find_violations(table) for table in WAREHOUSE_TABLES if table.key_width == 1
    )


def unique_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate primary and business key values, joining composite keys with ``|``."""
    warehouse = open_warehouse(spark, source)
    return union_by_name(
        find_duplicate_keys(warehouse[table.name], key).select(
            lit(table.name).alias("table_name"),
            lit("|".join(key)).alias("key_name"),
            concat_ws("|", *[col(name).cast("string") for name in key]).alias(
                "key_value"
            ),
            col("holders").alias("copies"),
        )
        for table in WAREHOUSE_TABLES
        for key in table.unique_keys
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List foreign key values missing from the referenced dimension. Null keys are ignored."""
    warehouse = open_warehouse(spark, source)
    return union_by_name(
        find_unmatched_keys(warehouse, table.name, table.foreign_keys)
        .dropna(subset="missing_id")
        .select(lit(table.name).alias("table_name"), "*")
        for table in WAREHOUSE_TABLES
        if table.foreign_keys
    )
