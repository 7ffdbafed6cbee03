"""Plan shape: small lookups broadcast, filters reach the scan, no Python UDFs."""

import tempfile

import pytest

from starmart.plans.mart import refresh
from starmart.sources.files import Sources
from starmart.sources.store import TableStore
from starmart.plans import reports, staging


@pytest.fixture(scope="module")
def mart(spark, small_dir):
    return refresh(Sources(spark, small_dir), TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))


def plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_feed_conformance_broadcasts_master_data(spark, mart, capsys):
    df = staging.staging_reseller_sales(
        mart.table("raw_reseller_flat_sales"), mart.table("dim_product"), mart.table("dim_channel"),
        mart.table("dim_sales_agent"), "quantity", False,
    )
    text = plan(df, capsys)
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_report_scan_prunes_columns_and_pushes_filters(spark, mart, capsys):
    text = plan(reports.reseller_commission_statement(mart.fact(), mart.table("dim_sales_agent")), capsys)
    assert "PushedFilters: [IsNotNull(sales_agent_key), Not(EqualTo(sales_agent_key,0))]" in text
    read = [line for line in text.splitlines() if "ReadSchema" in line and "sales_agent_key" in line][0]
    assert "customer_key" not in read and "product_key" not in read


def test_no_python_udf_in_the_load_plans(spark, mart, capsys):
    df = reports.revenue_commission_by_quarter_region_agent(
        mart.fact(), mart.table("dim_date"), mart.table("dim_geography"), mart.table("dim_sales_agent")
    )
    text = plan(df, capsys)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
