"""Builders for small source tables used in tests. All names, codes and amounts are synthetic."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema import TABLES

FIRST_DAY = date(2022, 12, 20)
LAST_DAY = date(2025, 11, 20)
UNKNOWN_KEY = 9_000_000_001

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}


def day(value: str | date) -> int:
    """Return a date's surrogate key. Keys are scrambled so jobs cannot rely on key arithmetic."""
    ordinal = (
        date.fromisoformat(value) if isinstance(value, str) else value
    ).toordinal()
    return 5_000_000_000 + ordinal * 7919 % 10007


def make_calendar_rows(first: date = FIRST_DAY, last: date = LAST_DAY) -> list[dict]:
    dates = (first + timedelta(offset) for offset in range((last - first).days + 1))
    return [
        {
            "date_id": day(calendar_date),
            "calendar_date": calendar_date,
            "cal_year": calendar_date.year,
            "cal_half": (calendar_date.month + 5) // 6,
            "cal_quarter": (calendar_date.month + 2) // 3,
            "cal_month": calendar_date.month,
            "cal_day": calendar_date.day,
            "weekday_no": calendar_date.isoweekday() % 7 + 1,
        }
        for calendar_date in dates
    ]


def make_sale_row(
    iso_date: str = "2024-01-10", price: float | None = 100, **overrides: object
) -> dict:
    date_keys = dict.fromkeys(
        ["sale_date_id", "order_date_id", "delivery_date_id"], day(iso_date)
    )
    return {**date_keys, "unit_price": price, **overrides}


def make_fact_row(iso_date: str = "2024-01-01", **overrides: object) -> dict:
    """Build a row for the finance, survey or web fact table."""
    return {"date_id": day(iso_date), **overrides}


def message(
    message_id: int,
    order: str | None,
    iso_timestamp: str = "2025-01-10",
    **overrides: object,
) -> dict:
    event_time = datetime.fromisoformat(iso_timestamp)
    timestamps = {"changed_at": event_time, "received_at": event_time}
    return {"message_id": message_id, "order_number": order, **timestamps, **overrides}


_DEFAULT_KEYS = dict.fromkeys(
    [
        "product_id",
        "customer_id",
        "branch_id",
        "employee_id",
        "channel_id",
        "status_id",
    ],
    1,
)
_DEFAULT_AMOUNTS = {
    "quantity": 1,
    "unit_price": 100,
    "unit_cost": 60,
    "unit_discount": 0,
}

# Default column values for the n-th row of each table; tests can override them.
DEFAULT_ROW_FACTORIES: dict[str, Callable[[int], dict]] = {
    "dim_date": lambda n: {},
    "dim_product": lambda n: {
        "product_id": n,
        "sku": f"P{n}",
        "product_name": f"Producto {n}",
        "category": "Carnes",
        "subcategory": "Diario",
        "product_active": True,
    },
    "dim_customer": lambda n: {
        "customer_id": n,
        "customer_code": f"C{n}",
        "customer_name": f"Cliente {n}",
        "customer_type": "Hogar",
        "segment": "A",
        "customer_active": True,
    },
    "dim_branch": lambda n: {
        "branch_id": n,
        "branch_code": f"B{n}",
        "branch_name": f"Punto {n}",
        "branch_city": "Miralago",
        "branch_region": "Costa",
        "branch_type": "Local",
        "branch_active": True,
    },
    "dim_employee": lambda n: {
        "employee_id": n,
        "employee_code": f"E{n}",
        "employee_name": f"Persona {n}",
        "job_role": "Asesor",
        "home_branch_id": 1,
        "employee_active": True,
    },
    "dim_channel": lambda n: {
        "channel_id": n,
        "channel_code": f"H{n}",
        "channel_type": "Digital",
    },
    "dim_status": lambda n: {
        "status_id": n,
        "status_code": f"S{n}",
        "status_description": f"E{n}",
    },
    "fact_sales": lambda n: {
        "sale_id": n,
        "order_number": f"O{n}",
        **_DEFAULT_KEYS,
        **_DEFAULT_AMOUNTS,
    },
    "fact_finance": lambda n: {
        "branch_id": 1,
        "total_sales": 100,
        "total_cost": 60,
        "expenses": 15,
        "gross_profit": 40,
        "net_profit": 25,
    },
    "fact_survey": lambda n: {
        "survey_id": n,
        **_DEFAULT_KEYS,
        **dict.fromkeys(["service_score", "product_score", "overall_score"], 8),
    },
    "fact_web": lambda n: {
        "channel_id": 2,
        "sessions": 100,
        "unique_users": 70,
        "conversions": 5,
    },
    "order_feed": lambda n: {
        "sale_date": "2025-01-10",
        **_DEFAULT_KEYS,
        **_DEFAULT_AMOUNTS,
    },
    "events": lambda n: {"event_id": n, "user_id": 1, "event_type": "view"},
}

CHANNELS = [
    {"channel_name": "Tienda", "channel_type": "Presencial"},
    {"channel_name": "Portal WEB"},
    {"channel_name": "Aplicación"},
]


class LandingZone:
    """Source table directory seeded with a calendar, three rows per other dimension and empty facts."""

    def __init__(self, folder: Path):
        self._folder = folder
        self.path = str(folder)
        seed_rows = {
            name: [{}] * 3 if name.startswith("dim_") else [] for name in TABLES
        }
        self.put(
            **seed_rows | {"dim_date": make_calendar_rows(), "dim_channel": CHANNELS}
        )

    def put(self, **tables: Iterable[Mapping[str, object]]) -> str:
        """Overwrite the default file of each given table and return the landing zone path."""
        for table_name, rows in tables.items():
            self.put_file(table_name, "first", rows)
        return self.path

    def put_file(
        self,
        table_name: str,
        file_stem: str,
        rows: Iterable[Mapping[str, object]],
        omit: Iterable[str] = (),
    ) -> None:
        """Write one Parquet file for a table, excluding the columns in ``omit``."""
        records = [
            DEFAULT_ROW_FACTORIES[table_name](n) | dict(row)
            for n, row in enumerate(rows, start=1)
        ]
        columns = {
            field.name: _to_arrow_array(
                [row.get(field.name) for row in records], field.type
            )
            for field in TABLES[table_name].fields
            if field.name not in omit
        }
        table_dir = self._folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), table_dir / f"{file_stem}.parquet")


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type.startswith("decimal"):
        values = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(values, ARROW_TYPES[data_type])
