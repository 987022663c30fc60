"""The twenty KPI reports. Each has a fixed grain and a final ``status`` column for its target.

Reports use the fact tables as is: duplicate rows and cancelled orders are included, rows with no
match in a required dimension are dropped, and dimension members with the same name are grouped
together. An undefined metric is null and does not meet its target.
"""

from tallyhouse.kpis.customers import (
    kpi_customer_ltv,
    kpi_customer_retention,
    kpi_nps,
    kpi_product_satisfaction,
)
from tallyhouse.kpis.digital import (
    kpi_conversion_rate,
    kpi_marketing_roi,
    kpi_traffic_growth,
)
from tallyhouse.kpis.finance import (
    kpi_branch_ebitda,
    kpi_branch_roi,
    kpi_expense_ratio,
    kpi_liquidity,
)
from tallyhouse.kpis.operations import (
    kpi_employee_productivity,
    kpi_inventory_turnover,
    kpi_sales_per_area,
)
from tallyhouse.kpis.sales import (
    kpi_average_ticket,
    kpi_channel_growth,
    kpi_gross_margin,
    kpi_on_time_delivery,
    kpi_product_pareto,
    kpi_sales_vs_budget,
)

# Ordered by business KPI number, starting at 1.
KPI_REPORTS = (
    kpi_sales_vs_budget,
    kpi_gross_margin,
    kpi_average_ticket,
    kpi_channel_growth,
    kpi_product_pareto,
    kpi_on_time_delivery,
    kpi_branch_ebitda,
    kpi_expense_ratio,
    kpi_branch_roi,
    kpi_liquidity,
    kpi_nps,
    kpi_customer_retention,
    kpi_product_satisfaction,
    kpi_customer_ltv,
    kpi_conversion_rate,
    kpi_traffic_growth,
    kpi_marketing_roi,
    kpi_sales_per_area,
    kpi_inventory_turnover,
    kpi_employee_productivity,
)
