"""Streaming job that computes net promoter scores from customer survey responses."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.ratios import target_status
from tallyhouse.functions.scores import net_promoter_score, promoter_counts
from tallyhouse.operators.frames import (
    is_in_combinations,
    alias_columns,
    union_by_name,
    sum_columns,
)
from tallyhouse.operators.star import Star
from tallyhouse.schema import FACT_SURVEY, QUARTER_COLUMNS
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.scratch import compacted, stage
from tallyhouse.sources.store import open_store
from tallyhouse.sources.warehouse import open_warehouse
from tallyhouse.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_file_stream,
    run_stream,
)
from tallyhouse.streaming.tables import MergeOnReadTable

BRANCH_QUARTER_COLUMNS = ("branch_id", *QUARTER_COLUMNS)
BRANCH_NPS_SCHEMA = (
    "branch_id bigint, cal_year int, cal_quarter int, surveys bigint, promoters bigint,"
    " detractors bigint, nps double, status string"
)


def stream_branch_nps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``branch_nps``, each branch's quarterly net promoter score, as responses arrive.

    A response counts toward the quarter of its survey date, however late it arrives. The table is
    partitioned by quarter, and each batch overwrites only the partitions it has responses for.
    """
    store = open_store(spark, target)

    def aggregate_nps(df: DataFrame) -> DataFrame:
        nps = net_promoter_score()
        totals_df = df.groupBy(*BRANCH_QUARTER_COLUMNS).agg(
            *alias_columns(sum_columns(promoter_counts()))
        )
        return totals_df.select(
            "*", nps.value.alias("nps"), target_status(nps > settings.targets.nps)
        )

    branch_nps = MergeOnReadTable(store, "branch_nps", BRANCH_NPS_SCHEMA, aggregate_nps)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_warehouse = open_warehouse(spark, source).replacing(fact_survey=batch_df)
        responses = Star(spark, batch_warehouse, "fact_survey")
        counts_df = stage(responses.totals(BRANCH_QUARTER_COLUMNS, **promoter_counts()))
        if quarters := counts_df.select(*QUARTER_COLUMNS).distinct().collect():
            updated_df = aggregate_nps(
                union_by_name(
                    [
                        counts_df,
                        branch_nps.parts().where(
                            is_in_combinations(QUARTER_COLUMNS, quarters)
                        ),
                    ]
                )
            )
            store.replace_partitions(
                branch_nps.name, compacted(updated_df), QUARTER_COLUMNS, label=label
            )

    run_stream(
        read_file_stream(spark, source, FACT_SURVEY, pace),
        store,
        branch_nps.name,
        process_batch,
        pace,
    )
    return branch_nps.parts().select(
        *BRANCH_QUARTER_COLUMNS, *promoter_counts(), "nps", "status"
    )
