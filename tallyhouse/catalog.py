"""Job registry, with display sort orders and reference SQL definitions."""

from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from tallyhouse.analytics import branches, customers, estimates, products
from tallyhouse.kpis import KPI_REPORTS
from tallyhouse.loads import (
    buckets,
    catalog,
    compaction,
    dimensions,
    extract,
    facts,
    layout,
    lookups,
    orders,
    publish,
    refresh,
)
from tallyhouse.measures import branches as branch_measures
from tallyhouse.measures import experience, scorecard, targets
from tallyhouse.measures import products as product_measures
from tallyhouse.measures import sales as sales_measures
from tallyhouse.models import delivery, forecast, retention
from tallyhouse.plans import acceptance, deploy, promotion, release, reporting, update
from tallyhouse.reports import sales as sales_reports
from tallyhouse.reports import views
from tallyhouse.streaming import budget, quality, responses
from tallyhouse.streaming import orders as order_stream
from tallyhouse.validation import violations

Job = Callable[..., DataFrame]

JOB_SECTIONS: dict[str, tuple[Job, ...]] = {
    "Runs": (
        deploy.warehouse_deploy_run,
        reporting.validation_report_run,
        reporting.quality_gate,
        reporting.kpi_report_run,
        update.warehouse_update_run,
        acceptance.acceptance_suite_run,
        release.warehouse_release_diff,
    ),
    "Loads": (
        refresh.warehouse_full_refresh,
        dimensions.load_customer_dimension,
        dimensions.extend_calendar,
        orders.load_sales_fact,
        orders.append_new_orders,
        orders.merge_order_updates,
        facts.load_survey_fact,
        facts.load_finance_fact,
        facts.load_web_fact,
        layout.cluster_fact_tables,
        lookups.index_sales_lookups,
        buckets.bucket_sales_fact,
        extract.extract_test_warehouse,
        catalog.publish_warehouse_catalog,
        catalog.publish_sql_measures,
        publish.database_round_trip,
        publish.rehearse_round_trip,
    ),
    "Stored sales": (
        compaction.compact_sales_fact,
        lookups.look_up_sales,
        lookups.list_sales_blocks,
    ),
    "Releases": (
        promotion.adopt_release,
        promotion.offer_release,
        promotion.refresh_release,
        promotion.roll_back_release,
    ),
    "Streams": (
        order_stream.stream_order_upsert,
        budget.stream_sales_vs_budget,
        quality.stream_feed_quality,
        responses.stream_branch_nps,
    ),
    "Validation": (
        *reporting.VALIDATION_REPORTS,
        violations.row_rule_violations,
        violations.unique_key_violations,
        violations.foreign_key_violations,
    ),
    "KPI reports": KPI_REPORTS,
    "Measures": (
        scorecard.kpi_scorecard,
        scorecard.measures_under_filters,
        sales_measures.measure_sales_margin,
        sales_measures.measure_average_ticket,
        sales_measures.measure_channel_growth,
        sales_measures.measure_web_store_growth,
        sales_measures.measure_on_time_delivery,
        sales_measures.measure_retention,
        sales_measures.measure_ltv,
        product_measures.measure_top_product_share,
        branch_measures.measure_branch_finance,
        branch_measures.measure_branch_productivity,
        experience.measure_customer_experience,
        experience.measure_web_performance,
        targets.evaluate_targets,
        targets.calibrate_targets,
    ),
    "Reports and views": (
        sales_reports.report_monthly_sales,
        sales_reports.report_category_mix,
        sales_reports.report_channel_mix,
        sales_reports.report_branch_activity,
        sales_reports.report_top_customers,
        sales_reports.report_top_products,
        views.view_sales_by_category,
        views.view_branch_metrics,
    ),
    "Analyses": (
        customers.customer_value_segments,
        customers.customer_cohort_retention,
        customers.customer_identity_groups,
        customers.nps_retention_by_segment,
        products.product_pareto_ranking,
        branches.finance_sales_reconciliation,
        branches.branch_month_mart,
        estimates.approx_distinct_buyers,
        estimates.approx_ticket_percentiles,
    ),
    "Models": (
        forecast.forecast_segment_ltv,
        retention.predict_customer_retention,
        delivery.predict_late_delivery,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_SECTIONS.values() for job in jobs
}

# Maps each ranking report to the columns it is sorted by, in descending order.
RANKING_COLUMNS = {
    "kpi_product_satisfaction": ["mean_score"],
    "profile_row_counts": ["row_count"],
    "profile_dimension_mix": ["members"],
    "profile_sales_by_category": ["net_sales"],
    "profile_sales_by_channel": ["net_sales"],
    "profile_sales_by_status": ["sale_count"],
    "profile_finance_by_branch": ["mean_sales"],
    "profile_survey_scores": ["overall_score", "surveys"],
    "profile_survey_by_branch": ["mean_overall"],
    "profile_conversion_spread": ["mean_pct"],
    "report_category_mix": ["sale_count"],
    "report_channel_mix": ["sale_count"],
    "report_branch_activity": ["sale_count"],
    "report_top_customers": ["gross_sales"],
    "report_top_products": ["sale_count"],
}


def sort_for_display(job_name: str, result_df: DataFrame) -> DataFrame:
    """Sort a job's result by its ranking columns (descending), if any, then by all columns."""
    return result_df.orderBy(
        *map(desc_nulls_last, RANKING_COLUMNS.get(job_name, ())), *result_df.columns
    )


def load_sql_definition(name: str) -> str | None:
    """Load the DuckDB SQL that defines a job's default-argument result over the source tables.

    Definitions live in ``sql/`` next to each job, and the tests check the jobs against them. One
    may include another as ``${name}``. Returns None for jobs without one, such as estimates and models.
    """
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        template = Template(path.read_text(encoding="utf-8"))
        return template.substitute(
            {
                dependency: load_sql_definition(dependency)
                for dependency in template.get_identifiers()
            }
        )
    return None
