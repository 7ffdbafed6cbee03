"""Models and approximations, scored against exact or held-out values."""

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import reports
from starmart.plans.mart import LAYER_OF


def test_segments_hold_every_dated_customer_and_rise_with_spend(spark, small_dir):
    segments = jobs.customer_segments(spark, small_dir)
    buyers = jobs.stored_mart(spark, small_dir).fact().where("bought_date_key is not null")
    exact = buyers.groupBy("customer_key").agg(F.count(F.lit(1)).alias("frequency"))
    assert exact.exceptAll(segments.select("customer_key", "frequency")).isEmpty() and segments.count() == exact.count()
    logs = F.avg(F.signum("monetary") * F.log1p(F.abs("monetary"))).alias("spend")
    spend = [r.spend for r in segments.groupBy("segment").agg(logs).orderBy("segment").collect()]
    assert len(spend) == 4 and spend == sorted(spend)


def test_audit_counts_every_stored_table(spark, small_dir):
    mart = jobs.stored_mart(spark, small_dir)
    audit = {r.table_name: (r.layer, r.rows) for r in jobs.load_audit(spark, small_dir).collect()}
    assert set(audit) == set(LAYER_OF)
    assert audit["fact_sales"] == ("core", mart.fact().count())


def test_quantiles_stay_within_one_percent_of_rank(spark, small_dir):
    mart = jobs.stored_mart(spark, small_dir)
    amounts = {}
    names = {r.channel_key: r.channel_name for r in mart.table("dim_channel").collect()}
    for r in mart.fact().where("total_amount is not null").select("channel_key", "total_amount").collect():
        amounts.setdefault(names.get(r.channel_key), []).append(r.total_amount)
    found = reports.approx_amount_quantiles_by_channel(mart.fact(), mart.table("dim_channel")).collect()
    assert {r.channel_name for r in found} == set(amounts)
    for r in found:
        group = amounts[r.channel_name]
        assert r.rows == len(group)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # Equal amounts share a span of ranks, which has to reach q.
            below, upto = sum(a < value for a in group) / len(group), sum(a <= value for a in group) / len(group)
            assert value in group and below - 0.01 <= q <= upto + 0.01
