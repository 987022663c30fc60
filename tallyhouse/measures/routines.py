"""Spark SQL catalog functions and views for the sales measures, scorecard and row counts.

A SQL function cannot aggregate, so the two base measures return the amount for a single sale and
must be wrapped in ``sum``; the others take those sums as arguments. Grouping and filtering are
left to the calling query::

    SELECT brand,
           sum(retail.net_sales(unit_price, unit_discount, quantity)) AS net,
           retail.margin(sum(retail.net_sales(unit_price, unit_discount, quantity)),
                         sum(retail.cogs(unit_cost, quantity))) AS margin
    FROM retail.fact_sales JOIN retail.dim_product USING (product_id)
    WHERE cal_year = 2025
    GROUP BY brand

Spark inlines the functions, so they add no overhead over the equivalent expressions.
"""

from fractions import Fraction

from tallyhouse.measures.scorecard import get_scorecard_definitions
from tallyhouse.schema import MONEY, MONEY_TOTAL, WAREHOUSE_TABLES
from tallyhouse.settings import Settings, Targets
from tallyhouse.sources.namespace import Namespace

ROUTINE_COLUMNS = {
    "row_counts": "table_name string, row_count bigint",
    "scorecard": "kpi string, kpi_value double, kpi_target double, kpi_source string",
}

# Each table is aggregated in its own scalar subquery to avoid join fan-out. Orders and buyers are
# grouped first, so partial aggregation reduces a hot key to one row per task.
_SCORECARD_METRICS_SQL = """
    WITH days AS (
        SELECT day.date_id AS sale_date_id, day.cal_year = {last_year} AS last_year,
               anniversary.date_id IS NOT NULL AS prior
        FROM {home}.dim_date day LEFT JOIN {home}.dim_date anniversary
          ON anniversary.calendar_date = add_months(day.calendar_date, 12)
    ), orders AS (
        SELECT bool_or(prior) AS prior,
               min(datediff(delivered.calendar_date, ordered.calendar_date)) AS lead_days
        FROM {home}.fact_sales LEFT JOIN days USING (sale_date_id)
        LEFT JOIN {home}.dim_date ordered ON ordered.date_id = order_date_id
        LEFT JOIN {home}.dim_date delivered ON delivered.date_id = delivery_date_id
        GROUP BY order_number
    ), buyers AS (
        SELECT bool_or(prior) AS prior, bool_or(last_year) AS last_year,
               sum(net) AS net, sum(net) FILTER (WHERE prior) AS prior_net, sum(cost) AS cost
        FROM (
            SELECT customer_id, sale_date_id, {home}.cogs(unit_cost, quantity) AS cost,
                   {home}.net_sales(unit_price, unit_discount, quantity) AS net
            FROM {home}.fact_sales
        ) LEFT JOIN days USING (sale_date_id)
        GROUP BY customer_id
    )
    SELECT by_order.*, by_buyer.*, ledger.*, surveys.*, web.*, branches, headcount
    FROM (SELECT
        (SELECT struct(count(*) AS orders, count_if(prior) AS prior_orders,
                       count_if(lead_days <= {delivery_days}) AS on_time_orders)
         FROM orders) AS by_order,
        (SELECT struct(count(*) AS buyers, count_if(prior) AS prior_buyers,
                       count_if(last_year) AS last_year_buyers,
                       sum(net) AS net, sum(prior_net) AS prior_net, sum(cost) AS cost)
         FROM buyers) AS by_buyer,
        (SELECT struct(sum(total_sales) AS ledger_sales, sum(expenses) AS expenses,
                       sum(net_profit) AS net_profit,
                       avg(try_divide(double(net_profit), double(total_sales))) AS net_margin)
         FROM {home}.fact_finance) AS ledger,
        (SELECT struct(100 * avg(int(overall_score >= 9) - int(overall_score <= 6)) AS nps,
                       avg(product_score) AS product_score)
         FROM {home}.fact_survey) AS surveys,
        (SELECT struct(sum(sessions) AS sessions, sum(conversions) AS conversions,
                       coalesce(sum(revenue), 0) AS revenue,
                       sum(if(cal_month = {month}, sessions, 0)) AS this_month,
                       sum(if(cal_month = {month} - 1, sessions, 0)) AS last_month)
         FROM {home}.fact_web LEFT JOIN {home}.dim_date USING (date_id)) AS web,
        (SELECT count(*) FROM {home}.dim_branch) AS branches,
        (SELECT count_if(employee_active) FROM {home}.dim_employee) AS headcount)"""


def define_routines(namespace: Namespace, settings: Settings) -> None:
    """Create or replace the six measure functions and the two routines. None is materialized.

    Each routine is registered as both a view and a table function. The table function requires
    the session to ``USE`` the namespace, because Spark does not accept a qualified name for it.
    """
    for name, definition in _build_measure_definitions(
        namespace.name, settings.targets
    ).items():
        namespace.spark.sql(
            f"CREATE OR REPLACE FUNCTION {namespace.name}.{name}{definition}"
        )
    namespace.define_view("row_counts", _build_row_counts_sql(namespace.name))
    namespace.define_view("scorecard", _build_scorecard_sql(namespace.name, settings))
    for name, columns in ROUTINE_COLUMNS.items():
        namespace.spark.sql(
            f"CREATE OR REPLACE FUNCTION {namespace.name}.{name}() RETURNS TABLE ({columns})"
            f" RETURN SELECT * FROM {namespace.name}.{name}"
        )


def _build_measure_definitions(namespace: str, targets: Targets) -> dict[str, str]:
    """Map each function name to its SQL signature and body. Null operands are treated as zero."""
    params_sql = f"net {MONEY_TOTAL}, cost {MONEY_TOTAL}"
    profit_sql = f"{namespace}.gross_profit(net, cost)"
    target_numerator, target_denominator = (
        Fraction(str(targets.margin_pct)) / 100
    ).as_integer_ratio()
    excess_profit_sql = (
        f"{profit_sql} * {target_denominator} - net * {target_numerator}"
    )
    return {
        "net_sales": f"""(unit_price {MONEY}, unit_discount {MONEY}, quantity int)
            RETURNS {MONEY_TOTAL} COMMENT 'One sale after the discount on every unit; sum it'
            RETURN (coalesce(unit_price, 0) - coalesce(unit_discount, 0))
                   * coalesce(quantity, 0)""",
        "cogs": f"""(unit_cost {MONEY}, quantity int)
            RETURNS {MONEY_TOTAL} COMMENT 'The cost of the goods of one sale; sum it'
            RETURN coalesce(unit_cost * quantity, 0)""",
        "sales_attainment": f"""(net {MONEY_TOTAL})
            RETURNS double COMMENT 'Summed net sales over the monthly budget'
            RETURN {_build_ratio_sql("net", targets.monthly_budget)}""",
        "gross_profit": f"""({params_sql})
            RETURNS {MONEY_TOTAL} COMMENT 'Summed net sales less their summed cost'
            RETURN coalesce(net, 0) - coalesce(cost, 0)""",
        "margin": f"""({params_sql})
            RETURNS double COMMENT 'Gross profit over net sales, 0 without any'
            RETURN {_build_ratio_sql(profit_sql, "net")}""",
        "margin_met": f"""({params_sql})
            RETURNS int COMMENT '1 if the exact margin reaches {targets.margin_pct}%, else 0'
            RETURN if(net <> 0 AND sign({excess_profit_sql}) * sign(net) >= 0, 1, 0)""",
    }


def _build_row_counts_sql(namespace: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {namespace}.{table.name}"
        for table in WAREHOUSE_TABLES
    )


def _build_scorecard_sql(namespace: str, settings: Settings) -> str:
    targets = settings.targets

    def build_growth_sql(count_col: str) -> str:
        return _build_ratio_sql(
            f"net * prior_{count_col} - prior_net * {count_col}",
            f"prior_net * {count_col}",
        )

    def build_attainment_sql(value: str, target_pct: float) -> str:
        return _build_ratio_sql(value, target_pct / 100)

    conversion_rate = _build_ratio_sql("conversions", "sessions")
    marketing_roi = _build_ratio_sql(
        f"revenue - {targets.marketing_spend}", targets.marketing_spend
    )
    roi = _build_ratio_sql("net_profit", f"branches * {targets.branch_investment}")
    sales_per_m2 = _build_ratio_sql("net", f"branches * {targets.branch_area_m2}")
    measures = {
        "sales_attainment": f"{namespace}.sales_attainment(net)",
        "margin_met": f"double({namespace}.margin_met(net, cost))",
        "ticket_growth": build_growth_sql("orders"),
        "on_time_share": _build_ratio_sql("on_time_orders", "orders"),
        "ebitda_attainment": build_attainment_sql("net_margin", targets.ebitda_pct),
        "expense_attainment": _build_ratio_sql(
            targets.expense_pct / 100, _build_ratio_sql("expenses", "ledger_sales")
        ),
        "roi_attainment": build_attainment_sql(roi, targets.roi_pct),
        "nps_attainment": _build_ratio_sql("nps", targets.nps),
        "retention": _build_ratio_sql("last_year_buyers", "buyers"),
        "satisfaction_attainment": _build_ratio_sql(
            "product_score", targets.product_score
        ),
        "ltv_growth": build_growth_sql("buyers"),
        "conversion_attainment": build_attainment_sql(
            conversion_rate, targets.conversion_pct
        ),
        "traffic_growth": _build_ratio_sql("this_month - last_month", "last_month"),
        "marketing_attainment": build_attainment_sql(
            marketing_roi, targets.marketing_roi_pct
        ),
        "area_attainment": _build_ratio_sql(sales_per_m2, targets.sales_per_m2),
        "turnover_attainment": _build_ratio_sql(
            _build_ratio_sql("cost", targets.inventory), targets.turnover
        ),
        "productivity_attainment": _build_ratio_sql(
            _build_ratio_sql("net", "headcount"), targets.sales_per_employee
        ),
    }
    metrics_sql = _SCORECARD_METRICS_SQL.format(
        home=namespace,
        last_year=settings.last_year,
        month=settings.as_of.month,
        delivery_days=targets.delivery_days,
    )
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in measures.items()
    )
    kpi_rows = [
        f"'{kpi}', {measure}, double({target_pct / 100}), '{tables}'"
        for kpi, measure, target_pct, tables in get_scorecard_definitions(targets)
    ]
    return (
        f"SELECT stack({len(kpi_rows)}, {', '.join(kpi_rows)})"
        f" AS (kpi, kpi_value, kpi_target, kpi_source) FROM (SELECT {select_list} FROM ({metrics_sql}))"
    )


def _build_ratio_sql(numerator: str | float, denominator: str | float) -> str:
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0)"
