"""A small test warehouse that combines every data quality issue. All corrupt values are synthetic.

Keys are skewed: where possible, a third of the rows share one value. Amounts have low cardinality,
so ties and zero totals are common. Strings differ only by case, whitespace or Unicode
normalization form, and the calendar has gaps.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.rows import (
    CHANNELS,
    FIRST_DAY,
    LAST_DAY,
    UNKNOWN_KEY,
    LandingZone,
    make_calendar_rows,
    day,
)

SPELLING_VARIANTS = [
    "Añil",
    "añil",
    " Añil ",
    "Añil",
    "AÑIL  SUR",
    "añil sur",
    "",
    "𝒜ñil",
    "ｱ",
]
FLAGS = [True, True, True, False, None]
BIG_ID = 2**40


def write_edge_case_tables(landing: LandingZone, seed: int = 7) -> str:
    rng = Random(seed)
    choice = rng.choice

    def maybe_edge_case(edge_cases: list, default: object) -> object:
        return choice(edge_cases) if rng.random() < 0.08 else default

    def skewed_key(max_id: int, nullable: bool = False) -> int | None:
        default = 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)
        return maybe_edge_case(
            [UNKNOWN_KEY, BIG_ID, -1, *[None] * 2 * nullable], default
        )

    def random_date() -> date:
        default = FIRST_DAY + timedelta(rng.randint(0, (LAST_DAY - FIRST_DAY).days))
        return maybe_edge_case(
            [date(2024, 2, 29), date(2023, 2, 28), date(2024, 11, 21), LAST_DAY],
            default,
        )

    def make_date_key(value: date) -> int:
        return maybe_edge_case([UNKNOWN_KEY], day(value))

    def make_date_string(value: date) -> str | None:
        return maybe_edge_case(
            [None, "", "2025-02-30", f" {value}", "2025-1-5", "2031-01-01"], str(value)
        )

    def random_text(max_length: int) -> str:
        return maybe_edge_case(
            ["é" * max_length, "𝒜" * max_length, "x" * (max_length + 1)],
            choice(SPELLING_VARIANTS),
        )

    def make_order(fractional_prices: list[float]) -> dict:
        return {
            "order_number": maybe_edge_case(
                ["O1 ", "o1", "O" * 21], f"O{skewed_key(300)}"
            ),
            "product_id": skewed_key(30, nullable=True),
            "customer_id": skewed_key(45),
            "branch_id": skewed_key(6),
            "employee_id": skewed_key(15, nullable=True),
            "channel_id": skewed_key(5),
            "status_id": skewed_key(3),
            "quantity": maybe_edge_case(
                [None, 0, -2, 2_000_000_000], choice([1, 1, 2, 5])
            ),
            "unit_price": maybe_edge_case(
                [None, 0, -100, 10], choice([100, 200, *fractional_prices])
            ),
            "unit_cost": maybe_edge_case([0, -5, 300], choice([50, 75])),
            "unit_discount": maybe_edge_case(
                [None, -1, 50, 100, 250], choice([0, 0, 10])
            ),
        }

    def make_sale(index: int) -> dict:
        sale_date = random_date()
        return make_order([100.01]) | {
            "sale_id": BIG_ID + index**2,
            "sale_date_id": make_date_key(sale_date),
            "order_date_id": make_date_key(sale_date - timedelta(rng.randint(-1, 3))),
            "delivery_date_id": maybe_edge_case(
                [None], make_date_key(sale_date + timedelta(rng.randint(-2, 7)))
            ),
        }

    def make_feed_message(index: int) -> dict:
        sale_date = random_date()
        changed_at = datetime(
            2025, choice([1, 2, 4, 5]), choice([1, 28]), choice([0, 23])
        )
        return make_order([100.005, 100.0049, -0.004]) | {
            **maybe_edge_case(
                [{"order_number": None}, {"customer_id": None}, {"unit_cost": None}], {}
            ),
            "message_id": index**3,
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(hours=choice([0, 1, 24, 25, 120])),
            "sale_date": make_date_string(sale_date),
            "order_date": make_date_string(sale_date - timedelta(1)),
            "delivery_date": choice([None, make_date_string(sale_date + timedelta(3))]),
        }

    def make_finance_row(date_id: int, branch_id: int) -> dict:
        return {
            "date_id": date_id,
            "branch_id": branch_id,
            "total_sales": choice([0, -100, 100, 100, 1_000_000]),
            "expenses": choice([0, 15, 20]),
            "net_profit": choice([0, -15, 15, 16, 125_000]),
            "gross_margin_pct": choice([None, 33.33, -999.99]),
        }

    def make_survey_row() -> dict:
        score_columns = ("service_score", "product_score", "overall_score")
        return {
            "date_id": make_date_key(random_date()),
            "branch_id": skewed_key(6),
            "customer_id": skewed_key(45),
            "product_id": skewed_key(8, nullable=True),
            **{
                name: maybe_edge_case([0, -3, 11, 2**31 - 1], rng.randint(5, 10))
                for name in score_columns
            },
            "would_recommend": choice(FLAGS),
        }

    def make_web_row(date_id: int, channel_id: int) -> dict:
        return {
            "date_id": date_id,
            "channel_id": channel_id,
            "sessions": choice([0, -8, 100, 115, 120, 800, 2**31 - 1]),
            "conversions": choice([0, 1, 4, 6, 2**31 - 1]),
            "revenue": choice([None, 0, 50_000, 200_000]),
        }

    def make_event() -> dict:
        timestamp = datetime(2024, 3, 31, 12) + timedelta(
            minutes=15 * rng.randint(0, 100)
        )
        return {
            "event_id": rng.randint(1, 50),
            "ts": maybe_edge_case(
                [None, timestamp + timedelta(microseconds=1)], timestamp
            ),
            "user_id": skewed_key(8, nullable=True),
            "event_type": choice(["view", "purchase", "Purchase", None]),
            "value": maybe_edge_case(
                [None, float("nan"), float("inf"), float("-inf")], choice([1.5, -2.0])
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_dimension_row(
        index: int, id_column: str, code_column: str, flag_column: str
    ) -> dict:
        return {
            id_column: index or BIG_ID,
            code_column: maybe_edge_case(
                ["K1", "k1 ", "K2", " ", "K" * 51], f"K{index}"
            ),
            flag_column: choice(FLAGS),
        }

    def make_monthly_keys(max_id: int) -> list[tuple[int, int]]:
        dates = [
            maybe_edge_case([random_date()], random_date().replace(day=1))
            for _ in range(120)
        ]
        return sorted({(make_date_key(value), skewed_key(max_id)) for value in dates})

    return landing.put(
        dim_date=[
            row | {"month_name": maybe_edge_case([None, "m" * 21], "Mes")}
            for row in make_calendar_rows()
            if row["cal_day"] != row["cal_month"]
        ],
        dim_product=[
            make_dimension_row(n, "product_id", "sku", "product_active")
            | {
                "product_name": random_text(200),
                "category": choice(SPELLING_VARIANTS[:4]),
            }
            for n in range(40)
        ],
        dim_customer=[
            make_dimension_row(n, "customer_id", "customer_code", "customer_active")
            | {
                "customer_name": random_text(200),
                "segment": choice(["A", "A", "B", "a", None]),
                "customer_city": choice(["Sur", " sur", "", None]),
                "registered_on": choice([date(2020, 1, 1), date(2021, 1, 1), None]),
            }
            for n in range(60)
        ],
        dim_branch=[
            make_dimension_row(n, "branch_id", "branch_code", "branch_active")
            | {
                "branch_name": random_text(150),
                "branch_region": choice(SPELLING_VARIANTS[:3]),
            }
            for n in range(9)
        ],
        dim_employee=[
            make_dimension_row(n, "employee_id", "employee_code", "employee_active")
            | {"home_branch_id": skewed_key(8)}
            for n in range(25)
        ],
        dim_channel=[
            *CHANNELS,
            {"channel_name": "Portal WEB"},
            {"channel_name": "tienda web", "channel_type": None},
        ],
        fact_sales=[make_sale(index) for index in rng.sample(range(700), 700)],
        fact_finance=add_duplicates(
            [make_finance_row(*keys) for keys in make_monthly_keys(6)]
        ),
        fact_survey=[make_survey_row() for _ in range(300)],
        fact_web=add_duplicates([make_web_row(*keys) for keys in make_monthly_keys(5)]),
        order_feed=add_duplicates([make_feed_message(index) for index in range(400)]),
        events=add_duplicates([make_event() for _ in range(300)]),
    )
