"""Quality-gated promotion of warehouse releases to production, and rollback."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.loads.layout import LOOKUP_KEYS, cluster_by_month
from tallyhouse.loads.refresh import warehouse_full_refresh
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.schema import TABLES
from tallyhouse.session import clone_session
from tallyhouse.sources.releases import (
    CODEC,
    GATE_REPORT_SCHEMA,
    GATE_REPORTS,
    LIVE_RELEASE,
    ProductionNamespace,
)
from tallyhouse.sources.warehouse import (
    CatalogWarehouse,
    Source,
    Warehouse,
    open_warehouse,
)
from tallyhouse.validation.checks import GATE_CHECKS, run_checks, get_overall_verdict

log = logging.getLogger(__name__)

ADOPTED = "ADOPTED"
PROMOTED = "PROMOTED"
REFUSED = "REFUSED"
ROLLED_BACK = "ROLLED_BACK"


def adopt_release(
    spark: SparkSession, source: Source, target: str | None = None, *, namespace: str
) -> DataFrame:
    """Publish the source tables as the live release as is, bypassing the quality gate.

    This initializes a production namespace with a baseline that rollbacks cannot go past. Releases
    are stored in ``target``, by default in Spark's warehouse. Returns the live release number.
    """
    production = ProductionNamespace(spark, namespace)
    release_no = _stage_release(production, open_warehouse(spark, source), target)
    production.switch([release_no])
    production.record(release_no, ADOPTED)
    return production.shown.table(LIVE_RELEASE)


def offer_release(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    namespace: str,
    waive: Collection[str] = (),
    accept_warnings: bool = False,
) -> DataFrame:
    """Stage a release candidate, run the quality gate, and promote either all its tables or none.

    The gate reads the same files that would go live. Checks named in ``waive`` are still run and
    saved, but do not affect the verdict. A READY verdict promotes the release, as does REVIEW with
    ``accept_warnings``. Returns the gate report with the release number and ``outcome``.
    """
    if unknown := set(waive) - {check.name for check in GATE_CHECKS}:
        raise ValueError(f"The gate has no checks named {sorted(unknown)}.")
    production = ProductionNamespace(spark, namespace)
    release_no = _stage_release(production, open_warehouse(spark, source), target)

    results = run_checks(
        CatalogWarehouse(spark, partial(production.table, number=release_no))
    )
    verdict = get_overall_verdict(
        result.status for result in results if result.check_name not in waive
    )
    rows = [(*result, result.check_name in waive, verdict) for result in results]
    report_df = create_local_dataframe(spark, rows, GATE_REPORT_SCHEMA)
    production.add(GATE_REPORTS, release_no, report_df.coalesce(1))

    is_accepted = verdict == "READY" or (verdict == "REVIEW" and accept_warnings)
    if is_accepted:
        production.switch([release_no, *production.history()])
    outcome = PROMOTED if is_accepted else REFUSED
    production.record(release_no, outcome)
    log.info("Release %d of %s is %s: %s", release_no, namespace, verdict, outcome)
    return report_df.withColumns(
        {"release_no": lit(release_no), "outcome": lit(outcome)}
    )


def refresh_release(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    namespace: str,
    waive: Collection[str] = (),
    accept_warnings: bool = False,
) -> DataFrame:
    """Run a full refresh in isolation from readers and submit it as the next release candidate.

    If the run fails partway, readers still see the old dimensions with the old facts. The load
    report and rejected rows are written to the ``loaded`` folder alongside the releases.
    """
    production = ProductionNamespace(spark, namespace)
    production.create(target)
    load_path = f"{production.archive.folder()}/loaded"
    load_session = clone_session(spark, {"spark.sql.parquet.compression.codec": CODEC})
    warehouse_full_refresh(load_session, source, load_path)
    release_options = {
        "namespace": namespace,
        "waive": waive,
        "accept_warnings": accept_warnings,
    }
    return offer_release(spark, load_path, **release_options)


def roll_back_release(spark: SparkSession, *, namespace: str) -> DataFrame:
    """Roll back the latest promotion, if any, without reloading data.

    Each call goes one release further back. Returns the live release number.
    """
    production = ProductionNamespace(spark, namespace)
    history = production.history()
    if len(history) > 1:
        production.switch(history[1:])
        production.record(history[0], ROLLED_BACK)
    return production.shown.table(LIVE_RELEASE)


def _stage_release(
    production: ProductionNamespace, candidate: Warehouse, folder: str | None
) -> int:
    def apply_layout(name: str) -> DataFrame:
        if name not in LOOKUP_KEYS:
            return candidate[name]
        return cluster_by_month(
            candidate[name], TABLES[name], LOOKUP_KEYS[name], candidate["dim_date"]
        )

    production.create(folder)
    return production.stage(apply_layout)
