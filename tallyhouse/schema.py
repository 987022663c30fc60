"""Star schema definitions: the columns, types, defaults, keys and constraints of every table.

Parquet does not enforce these, so the loads, audits and star joins all rely on the definitions
here. Attribute names are unique across dimensions, so callers can reference an attribute without
specifying its table.
"""

from dataclasses import dataclass

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
PERCENT = "decimal(5,2)"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``check`` is a SQL predicate; null values pass it. ``default`` is a SQL value applied only when
    the column is missing from the source. ``dimension`` is the table a foreign key references.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    check: str | None = None
    default: str = "NULL"
    dimension: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. ``grows`` is false if its size does not scale with business volume."""

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    business_key: str | None = None
    grows: bool = True

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def primary_key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def unique_keys(self) -> list[list[str]]:
        return [self.primary_key] + ([[self.business_key]] if self.business_key else [])

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping from each foreign key column to the dimension it references."""
        return {field.name: field.dimension for field in self.fields if field.dimension}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def key_to(self, dimension: str) -> str | None:
        """Return the first foreign key to ``dimension``, e.g. the sale date among a sale's dates."""
        return next(
            (key for key, name in self.foreign_keys.items() if name == dimension), None
        )


def _id_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _link(name: str, dimension: str, required: bool = True) -> Field:
    return Field(name, "bigint", required=required, dimension=dimension)


def _text_field(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required=required, max_length=max_length)


def _one_based_int_field(name: str, max_value: int) -> Field:
    return Field(name, "int", required=True, check=f"{name} BETWEEN 1 AND {max_value}")


DIM_DATE = Table(
    "dim_date",
    (
        _id_field("date_id"),
        Field("calendar_date", "date", required=True),
        Field("cal_year", "int", required=True),
        Field("cal_half", "int", required=True),
        _one_based_int_field("cal_quarter", 4),
        _one_based_int_field("cal_month", 12),
        _text_field("month_name", 20),
        _one_based_int_field("cal_day", 31),
        Field("weekday_no", "int", required=True),
        _text_field("weekday_name", 15),
        Field("iso_week", "int"),
        Field("is_weekend", "boolean"),
        Field("is_holiday", "boolean", default="false"),
        _text_field("quarter_label", 10),
    ),
    business_key="calendar_date",
    grows=False,
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        _id_field("product_id"),
        _text_field("sku", 50, required=True),
        _text_field("product_name", 200, required=True),
        _text_field("category", 100, required=True),
        _text_field("subcategory", 100, required=True),
        _text_field("brand", 100),
        _text_field("product_line", 100),
        Field("product_active", "boolean", default="true"),
    ),
    business_key="sku",
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        _id_field("customer_id"),
        _text_field("customer_code", 20, required=True),
        _text_field("customer_name", 200, required=True),
        _text_field("customer_type", 50, required=True),
        _text_field("segment", 50),
        _text_field("customer_city", 100),
        _text_field("customer_region", 100),
        Field("registered_on", "date"),
        Field("customer_active", "boolean", default="true"),
    ),
    business_key="customer_code",
)

DIM_BRANCH = Table(
    "dim_branch",
    (
        _id_field("branch_id"),
        _text_field("branch_code", 10, required=True),
        _text_field("branch_name", 150, required=True),
        _text_field("address", 200),
        _text_field("branch_city", 100, required=True),
        _text_field("branch_region", 100, required=True),
        _text_field("branch_type", 50, required=True),
        Field("branch_active", "boolean", default="true"),
    ),
    business_key="branch_code",
)

DIM_EMPLOYEE = Table(
    "dim_employee",
    (
        _id_field("employee_id"),
        _text_field("employee_code", 15, required=True),
        _text_field("employee_name", 200, required=True),
        _text_field("job_role", 100, required=True),
        _text_field("department", 100),
        _link("home_branch_id", "dim_branch"),
        Field("hired_on", "date"),
        Field("employee_active", "boolean", default="true"),
    ),
    business_key="employee_code",
)

DIM_CHANNEL = Table(
    "dim_channel",
    (
        _id_field("channel_id"),
        _text_field("channel_code", 10, required=True),
        _text_field("channel_name", 50, required=True),
        _text_field("channel_type", 30),
    ),
    business_key="channel_code",
    grows=False,
)

DIM_STATUS = Table(
    "dim_status",
    (
        _id_field("status_id"),
        _text_field("status_code", 10, required=True),
        _text_field("status_description", 50, required=True),
        Field("is_final", "boolean", default="false"),
    ),
    business_key="status_code",
    grows=False,
)

FACT_SALES = Table(
    "fact_sales",
    (
        _id_field("sale_id"),
        _text_field("order_number", 20, required=True),
        _link("sale_date_id", "dim_date"),
        _link("order_date_id", "dim_date"),
        _link("delivery_date_id", "dim_date", required=False),
        _link("product_id", "dim_product"),
        _link("customer_id", "dim_customer"),
        _link("branch_id", "dim_branch"),
        _link("employee_id", "dim_employee", required=False),
        _link("channel_id", "dim_channel"),
        _link("status_id", "dim_status"),
        Field("quantity", "int", required=True, check="quantity > 0"),
        Field("unit_price", MONEY, required=True, check="unit_price >= 0"),
        Field("unit_cost", MONEY, required=True, check="unit_cost >= 0"),
        Field(
            "unit_discount",
            MONEY,
            default="0",
            check="unit_discount BETWEEN 0 AND unit_price",
        ),
    ),
    business_key="order_number",
)

FACT_FINANCE = Table(
    "fact_finance",
    (
        _link("date_id", "dim_date"),
        _link("branch_id", "dim_branch"),
        Field("total_sales", MONEY, required=True),
        Field("total_cost", MONEY, required=True),
        Field("expenses", MONEY, required=True),
        Field("gross_profit", MONEY, required=True),
        Field("net_profit", MONEY, required=True),
        Field("gross_margin_pct", PERCENT),
    ),
    key_width=2,
)

FACT_SURVEY = Table(
    "fact_survey",
    (
        _id_field("survey_id"),
        _link("date_id", "dim_date"),
        _link("branch_id", "dim_branch"),
        _link("customer_id", "dim_customer"),
        _link("product_id", "dim_product", required=False),
        _one_based_int_field("service_score", 10),
        _one_based_int_field("product_score", 10),
        _one_based_int_field("overall_score", 10),
        Field("would_recommend", "boolean"),
    ),
)

FACT_WEB = Table(
    "fact_web",
    (
        _link("date_id", "dim_date"),
        _link("channel_id", "dim_channel"),
        Field("sessions", "int", required=True),
        Field("unique_users", "int", required=True),
        Field("conversions", "int", required=True),
        Field("conversion_pct", PERCENT),
        Field("revenue", MONEY),
    ),
    key_width=2,
    grows=False,
)

ORDER_FEED = Table(
    "order_feed",
    (
        _id_field("message_id"),
        Field("order_number", "string"),
        Field("changed_at", "timestamp_ntz", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        Field("sale_date", "string"),
        Field("order_date", "string"),
        Field("delivery_date", "string"),
        Field("product_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("branch_id", "bigint"),
        Field("employee_id", "bigint"),
        Field("channel_id", "bigint"),
        Field("status_id", "bigint"),
        Field("quantity", "int"),
        Field("unit_price", "decimal(18,4)"),
        Field("unit_cost", "decimal(18,4)"),
        Field("unit_discount", "decimal(18,4)", default="0"),
        Field("remarks", "string"),
    ),
)

SITE_EVENTS = Table(
    "events",
    (
        _id_field("event_id"),
        Field("ts", "timestamp_ntz"),
        Field("user_id", "bigint"),
        Field("event_type", "string"),
        Field("value", "double"),
        Field("props", "string"),
    ),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_BRANCH,
    DIM_EMPLOYEE,
    DIM_CHANNEL,
    DIM_STATUS,
)
FACTS = (FACT_SALES, FACT_FINANCE, FACT_SURVEY, FACT_WEB)
WAREHOUSE_TABLES = DIMENSIONS + FACTS
TABLES = {table.name: table for table in (*WAREHOUSE_TABLES, ORDER_FEED, SITE_EVENTS)}

MONTH_COLUMNS = ("cal_year", "cal_month")
QUARTER_COLUMNS = ("cal_year", "cal_quarter")
