"""Calendar attributes for the date dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    dayofweek,
    element_at,
    format_string,
    lit,
    weekofyear,
    when,
)

# Month and weekday names as the dashboards show them, in Spanish; the week starts on Sunday.
MONTH_NAMES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]
WEEKDAY_NAMES = [
    "Domingo",
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
]

# Fixed-date public holidays, as MM-dd.
HOLIDAYS = ("01-01", "05-01", "07-20", "08-07", "12-08", "12-25")

SUNDAY, SATURDAY = 1, 7


def date_attributes(
    day: Column, holidays: tuple[str, ...] = HOLIDAYS
) -> dict[str, Column]:
    """Return all non-key ``dim_date`` columns, using the calendar year, not the ISO week year."""
    year = F.year(day)
    quarter = F.quarter(day)
    month = F.month(day)
    weekday = dayofweek(day)
    return {
        "calendar_date": day,
        "cal_year": year,
        "cal_half": when(quarter <= 2, 1).otherwise(2),
        "cal_quarter": quarter,
        "cal_month": month,
        "month_name": element_at(lit(MONTH_NAMES), month),
        "cal_day": dayofmonth(day),
        "weekday_no": weekday,
        "weekday_name": element_at(lit(WEEKDAY_NAMES), weekday),
        "iso_week": weekofyear(day),
        "is_weekend": weekday.isin(SUNDAY, SATURDAY),
        "is_holiday": date_format(day, "MM-dd").isin(list(holidays)),
        "quarter_label": format_string("Q%d-%d", quarter, year),
    }
