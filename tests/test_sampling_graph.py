"""Stratified sampling and connected components against brute force."""

import math
import random

from pyspark.sql import functions as F

from starmart.operators.graph import component_sizes, connected_components
from starmart.operators.sampling import stratified_sample


def test_sample_takes_exact_counts_per_stratum_with_nulls_and_copies(spark, scratch):
    rnd = random.Random(3)
    data = []
    for s in ["a", "b", None]:
        n = {"a": 1234, "b": 7, None: 250}[s]
        for i in range(n):
            data.append((s, i % 5, float(i % 3)))  # repeated whole rows on purpose
    df = spark.createDataFrame(data, "s string, g int, v double").repartition(5)
    path = f"{scratch}/rows"
    df.write.parquet(path)
    rows = spark.read.parquet(path)
    out = stratified_sample(rows, ["s"], one_in=100, seed=1, bucket_rows=3)
    counts = {r.s: r.n for r in out.groupBy("s").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"a": math.ceil(1234 / 100), "b": 1, None: 3}
    again = stratified_sample(spark.read.parquet(path), ["s"], one_in=100, seed=1, bucket_rows=3)
    assert sorted(map(repr, out.collect())) == sorted(map(repr, again.collect()))
    other = stratified_sample(spark.read.parquet(path), ["s"], one_in=100, seed=2, bucket_rows=3)
    assert sorted(map(repr, out.collect())) != sorted(map(repr, other.collect()))
    rnd.random()


def test_sample_never_repeats_a_row_more_than_it_occurs(spark, scratch):
    df = spark.createDataFrame([("x", 1)] * 300, "s string, v int")
    df.write.parquet(f"{scratch}/same")
    out = stratified_sample(spark.read.parquet(f"{scratch}/same"), ["s"], one_in=2, seed=0)
    assert out.count() == 150


def brute_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in links:
        if v is not None:
            by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    links = [(n, f"v{rnd.randrange(90)}") for n in nodes if rnd.random() < 0.8]
    links += [(n, f"w{rnd.randrange(60)}") for n in nodes if rnd.random() < 0.5]
    links += [("n005", None)]
    # A long chain, to need several rounds.
    links += [(f"n1{i:02d}", f"chain{i}") for i in range(10, 19)] + [(f"n1{i:02d}", f"chain{i-1}") for i in range(11, 20)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "id string")
    link_df = spark.createDataFrame(links, "id string, value string")
    got = {r.id: (r.component, r.component_size) for r in component_sizes(connected_components(node_df, link_df)).collect()}
    assert got == brute_components(nodes, links)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    from starmart.operators import graph

    n = 64
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "id string")
    links = spark.createDataFrame(
        [(f"n{i:03d}", f"v{i}") for i in range(n - 1)] + [(f"n{i + 1:03d}", f"v{i}") for i in range(n - 1)],
        "id string, value string",
    )
    write, stored = graph.stored, []
    monkeypatch.setattr(graph, "stored", lambda df, purpose: stored.append(df) or write(df, purpose))
    out = graph.connected_components(nodes, links)
    assert len(stored) <= 2 + 12  # nodes, links, and the labels of each round
    assert {r.component for r in out.collect()} == {"n000"}
