"""Business targets and the reporting date, shared by every report, measure and job."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Targets:
    """Business targets and planning figures that are not stored in the warehouse."""

    monthly_budget: float = 25_000_000
    margin_pct: float = 25
    ticket_growth_pct: float = 10
    # A growth target applies to channels whose name contains the keyword (case-insensitive).
    channel_growth_pct: tuple[tuple[str, float], ...] = (("web", 15), ("tienda", 8))
    top_sales_pct: float = 80
    top_products_pct: float = 20
    delivery_days: int = 5
    on_time_pct: float = 95

    ebitda_pct: float = 15
    expense_pct: float = 20
    branch_investment: float = 500_000
    roi_pct: float = 25

    nps: float = 50
    retention_pct: float = 80
    min_surveys: int = 10
    product_score: float = 8
    ltv_growth_pct: float = 15

    conversion_band_pct: tuple[float, float] = (4, 6)
    conversion_pct: float = 5
    traffic_growth_pct: float = 15
    marketing_spend: float = 50_000
    marketing_roi_pct: float = 300

    branch_area_m2: int = 200
    sales_per_m2: float = 5_000
    inventory: float = 1_200_000
    turnover: float = 40
    sales_per_employee: float = 1_500


@dataclass(frozen=True)
class Settings:
    """All report inputs other than the data.

    ``as_of`` replaces the current date so that reruns are deterministic; it defaults to the date
    the default targets were calibrated. ``year`` selects the year for single-year KPI reports and
    defaults to the last full year. The budget is based on net sales with the discount applied once
    per sale; ``discount_per_unit`` makes the KPI reports apply it per unit instead.
    """

    as_of: date = date(2025, 11, 20)
    year: int | None = None
    targets: Targets = Targets()
    discount_per_unit: bool = False

    @property
    def last_year(self) -> int:
        return self.as_of.year - 1

    @property
    def report_year(self) -> int:
        return self.last_year if self.year is None else self.year


DEFAULTS = Settings()
