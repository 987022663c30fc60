"""End-to-end deployment pipeline, from landing files to stored reports."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from tallyhouse.kpis import kpi_sales_vs_budget
from tallyhouse.loads.refresh import create_tables, warehouse_full_refresh
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.plans.reporting import (
    QUALITY_REPORT,
    QUALITY_REPORT_SCHEMA,
    kpi_report_run,
    quality_gate,
    get_report_table_name,
    validation_report_run,
)
from tallyhouse.schema import WAREHOUSE_TABLES
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.sources.warehouse import Source, Warehouse, open_warehouse

log = logging.getLogger(__name__)

PROGRESS_TABLE = "reports/deploy_progress"
PROGRESS_SCHEMA = "inputs string, stages_done int, last_stage string"


def warehouse_deploy_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the create, load, validate, gate and report stages as of ``settings.as_of``.

    An interrupted run resumes at its first incomplete stage if the source files and settings are
    unchanged; any other run starts from the first stage. Returns the budget report for the loaded
    data with the quality gate's verdict, which the caller is responsible for acting on.
    """
    source_warehouse = open_warehouse(spark, source)
    store = open_store(spark, target)
    # Tables are opened lazily, so these are not read until after the load stage.
    target_warehouse = open_warehouse(spark, store.folder)
    stages = {
        "create": lambda: create_tables(store),
        "load": lambda: warehouse_full_refresh(
            spark, source_warehouse, store.folder, clustered=True
        ),
        "validate": lambda: validation_report_run(
            spark, target_warehouse, store.folder
        ),
        "gate": lambda: quality_gate(spark, target_warehouse, store.folder),
        "report": lambda: kpi_report_run(
            spark, target_warehouse, store.folder, settings
        ),
    }

    fingerprint = _fingerprint_inputs(source_warehouse, settings)
    num_completed = _get_completed_stage_count(store, fingerprint)
    if num_completed == len(stages):
        num_completed = 0
    for stage_no, name in enumerate(
        list(stages)[num_completed:], start=num_completed + 1
    ):
        log.info("Stage %d of %d: %s", stage_no, len(stages), name)
        stages[name]()
        store.replace(
            PROGRESS_TABLE,
            create_local_dataframe(
                spark, [(fingerprint, stage_no, name)], PROGRESS_SCHEMA
            ),
        )

    gate_runs_df = store.read(QUALITY_REPORT, QUALITY_REPORT_SCHEMA)
    verdict = gate_runs_df.agg(max_by("verdict", "run_at")).scalar()
    budget_df = store.read(get_report_table_name(kpi_sales_vs_budget))
    return budget_df.select(
        "cal_month", "net_sales", "status", verdict.alias("verdict")
    )


def _fingerprint_inputs(warehouse: Warehouse, settings: Settings) -> str:
    files_fingerprint = warehouse.fingerprint(table.name for table in WAREHOUSE_TABLES)
    return hashlib.sha256(f"{files_fingerprint} {settings!r}".encode()).hexdigest()


def _get_completed_stage_count(store: TableStore, fingerprint: str) -> int:
    """Return the number of stages the last run completed, or 0 if its inputs were different."""
    if not store.exists(PROGRESS_TABLE):
        return 0
    progress = store.read(PROGRESS_TABLE, PROGRESS_SCHEMA).first()
    return progress.stages_done if progress.inputs == fingerprint else 0
