from collections.abc import Iterator

import pytest

from tallyhouse.session import session_options


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use three shuffle partitions, so jobs span multiple partitions but small inputs run fast."""
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
