"""Sample a small test warehouse from the full one for quick pre-release runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, lit

from tallyhouse.functions.draws import uniform
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup, stable_row_discriminator
from tallyhouse.schema import TABLES, WAREHOUSE_TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import Source, open_warehouse

# Sampling units: an order with all its sales rows, and a single survey response.
SAMPLING_KEYS = {"fact_sales": "order_number", "fact_survey": "survey_id"}


def extract_test_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    scale: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Overwrite the target tables with a sample of the source that preserves referential integrity.

    Each order and survey response is sampled with probability ``scale``, using a hash of the seed
    and its key. The sample is therefore independent of row order, and a larger scale yields a
    superset of a smaller one. Products, customers, employees and branches are kept if a sampled
    row references them, the ledger is filtered to the kept branches, and fixed-size tables are
    copied in full. Rows are unchanged, including any data quality issues. Returns the number of
    rows written per primary key as ``copies``.
    """
    if not 0 <= scale <= 1:
        raise ValueError("The scale of a test warehouse lies between 0 and 1.")
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    if any(warehouse.is_stored_in(store, table.name) for table in WAREHOUSE_TABLES):
        raise ValueError("A test warehouse cannot replace the one that it is cut from.")
    extracted: dict[str, DataFrame] = {}

    def write_tables(**tables: DataFrame) -> None:
        stored_dfs = run_concurrently(
            spark, lambda name: store.replace(name, tables[name]), tables
        )
        extracted.update(zip(tables, stored_dfs, strict=True))

    def get_referenced_rows(dimension: str) -> DataFrame:
        key = TABLES[dimension].id_column
        foreign_keys = {name: TABLES[name].key_to(dimension) for name in extracted}
        keys_df = union_by_name(
            extracted[name].select(fk).toDF(key)
            for name, fk in foreign_keys.items()
            if fk
        )
        return warehouse[dimension].join(keys_df.distinct(), key, "left_semi")

    write_tables(
        **{
            table.name: warehouse[table.name]
            for table in WAREHOUSE_TABLES
            if not table.grows
        },
        **{
            name: warehouse[name].where(uniform(key, seed) < scale)
            for name, key in SAMPLING_KEYS.items()
        },
    )
    write_tables(
        **{
            name: get_referenced_rows(name)
            for name in ("dim_product", "dim_customer", "dim_employee")
        }
    )
    write_tables(dim_branch=get_referenced_rows("dim_branch"))
    write_tables(
        fact_finance=_filter_ledger_by_branches(
            extracted["dim_branch"], warehouse["fact_finance"]
        )
    )
    return union_by_name(_count_rows_by_key(name, df) for name, df in extracted.items())


def _filter_ledger_by_branches(branches: DataFrame, ledger: DataFrame) -> DataFrame:
    postings = ledger.withColumn("_origin", stable_row_discriminator(ledger))
    branch_ids = branches.select("branch_id")
    matched_df = lookup(
        postings,
        branch_ids,
        ["branch_id"],
        spread_by=["date_id", "_origin"],
        how="inner",
    )
    return matched_df.select(ledger.columns)


def _count_rows_by_key(name: str, df: DataFrame) -> DataFrame:
    key = concat_ws("|", *TABLES[name].primary_key).alias("key_value")
    return df.groupBy(lit(name).alias("table_name"), key).agg(
        count("*").alias("copies")
    )
