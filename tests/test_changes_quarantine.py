"""The change feed, the quarantine, and months as known later.

All names and amounts below are made up for the tests.
"""

import datetime as dt

import pytest

from starmart.plans.arrivals import revenue_as_known
from starmart.plans.mart import refresh
from starmart.sources.store import TableStore
from tests.test_mart_cases import  delivery


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch)


def test_later_versions_restate_months_already_known(spark):
    day = dt.date(2020, 1, 9)
    sales = [("s", 0, 1, 2, 10.0, day), ("s", 0, 1, 3, 15.0, dt.date(2020, 2, 1)), ("s", 0, 2, 1, 5.0, day), ("s", 0, 2, 1, 4.0, None), ("s", 0, 3, 1, 7.0, day)]
    at = lambda month, day=5: dt.datetime(2020, month, day)
    # Version (1, 2) is replayed late, sale 3 was never logged.
    logged = [("s", 0, 1, 2, at(1)), ("s", 0, 1, 3, at(3)), ("s", 0, 1, 2, at(4)), ("s", 0, 2, 1, at(3, 7)), ("s", 0, 9, 1, at(8))]
    keys = "source string, reseller_id bigint, transaction_id bigint, qty bigint"
    known = revenue_as_known(spark.createDataFrame(sales, f"{keys}, amount double, sold date"), spark.createDataFrame(logged, f"{keys}, arrived_at timestamp"))
    assert sorted(tuple(r) for r in known.collect()) == [
        ("202001", "202001", 1, 10.0),
        ("202001", "202002", 1, 10.0),
        ("202001", "202003", 1, 5.0),
        ("202002", "202003", 1, 15.0),
    ]
    assert revenue_as_known(spark.createDataFrame([], f"{keys}, amount double, sold date"), spark.createDataFrame([], f"{keys}, arrived_at timestamp")).count() == 0
