"""The order feed. Each message holds an order's whole state, and may come twice or out of turn."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from tallyhouse.operators.frames import alias_columns

RECENCY_COLUMNS = ("changed_at", "message_id")


def get_latest_per_order(
    feed: DataFrame, columns: Sequence[str], **others: Column
) -> DataFrame:
    """The ``columns`` of each order's most recent message, and other aggregates over all of them.

    A message without an order number belongs with no other, and comes through on its own. Being
    an aggregate and not a window, this reduces a much-changed order before the shuffle.
    """
    state = dict.fromkeys(
        name for name in (*RECENCY_COLUMNS, *columns) if name != "order_number"
    )
    on_its_own = when(isnull("order_number"), col("message_id"))
    return (
        feed.groupBy("order_number", on_its_own)
        .agg(F.max(struct(*state)).alias("latest"), *alias_columns(others))
        .select("order_number", "latest.*", *others)
    )
