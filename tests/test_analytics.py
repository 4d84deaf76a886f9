"""Ranking, sketches, clusters, scoring, forecasting and dashboard edge cases.

Product names, prices and listings built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.operators import listings as L
from shelfprice.operators.approx import approx_distinct_products, approx_price_quantiles
from shelfprice.operators.clusters import match_edges, product_identity_clusters
from shelfprice.operators.forecast import forecast_backtest, price_forecast
from shelfprice.operators.prompts import complete_prompts
from shelfprice.operators.ranking import rank_within
from shelfprice.schemas import LISTING_SCHEMA
from shelfprice.sources import tables

DAY = dt.date(2026, 4, 20)


def test_rank_within_equals_a_window(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), (F.rand(7) * 50).cast("int").alias("v"), F.col("id").alias("k"))
    order = [F.col("v").desc(), F.col("k")]
    got = rank_within(df, ["g"], order, partitions=6).select("g", "k", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).select("g", "k", "rank")
    assert sorted(got.collect()) == sorted(want.collect())


def test_sketches_stay_within_their_error(spark, data_dir):
    obs = tables.observations(spark, os.path.join(data_dir, "sf0.1"))
    exact = {(r.scraped_date, r.source): r.n for r in
             obs.groupBy("scraped_date", "source").agg(F.count_distinct("sku").alias("n")).collect()}
    for r in approx_distinct_products(obs).collect():
        assert abs(r.distinct_skus - exact[(r.scraped_date, r.source)]) <= 0.05 * exact[(r.scraped_date, r.source)]
    prices = {}
    for r in obs.where(F.col("final_price").isNotNull()).select("scraped_date", "source", "final_price").collect():
        prices.setdefault((r.scraped_date, r.source), []).append(r.final_price)
    for r in approx_price_quantiles(obs).collect():
        values = sorted(prices[(r.scraped_date, r.source)])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_clusters_equal_union_find(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    ins, lst = tables.insights(spark, root), tables.listings(spark, root)
    edges = [(r.src, r.dst) for r in match_edges(ins, lst).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {f"{r.source}:{r.sku}": (r.cluster_id, r.cluster_size)
           for r in product_identity_clusters(ins, lst).collect()}
    assert got == want


def test_forecast_rules_and_backtest(spark, data_dir):
    lst = tables.listings(spark, os.path.join(data_dir, "sf0.01"))
    fc = price_forecast(lst)
    last = lst.where(F.col("final_price").isNotNull()).withColumn(
        "_n", F.row_number().over(Window.partitionBy("source", "sku").orderBy(F.col("scraped_date").desc()))
    ).where("_n = 1").select("source", "sku", "final_price", "regular_price")
    checked = fc.join(last, ["source", "sku"])
    held = checked.where(F.col("method") == "hold")
    assert held.where(F.col("forecast_price") != F.col("final_price")).count() == 0
    ends = checked.where(F.col("method") == "promotion_ends")
    assert ends.where(F.col("forecast_price") != F.col("regular_price")).count() == 0
    bt = forecast_backtest(lst).select(
        F.avg(F.abs(F.col("forecast_price") - F.col("actual_price"))).alias("f"),
        F.avg(F.abs(F.col("naive_price") - F.col("actual_price"))).alias("n")).first()
    assert bt.f <= bt.n


def listings(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(id=i + 1, source="home", sku=f"S{i}", name="n", final_price=None, scraped_date=DAY,
                 regular_price=None, discount_percent=None, promotion_text=None, stock_status=None, unit=None,
                 product_id=None, member_price=None, thumbnail_url=None, scraped_at=dt.datetime(2026, 4, 20, 19))
        d.update(r)
        full.append(tuple(d[f.name] for f in LISTING_SCHEMA.fields))
    return spark.createDataFrame(full, LISTING_SCHEMA)


def test_out_of_stock_vocabulary(spark):
    rows = listings(spark, [dict(stock_status=s) for s in ["OUT_OF_STOCK", "สินค้าหมด", "without limit", "IN_STOCK",
                                                           None, "out_of_stock"]])
    got = sorted(r.sku for r in L.out_of_stock(rows).collect())
    assert got == ["S0", "S1", "S2", "S5"]


def test_price_trend_skips_nulls_in_mean_but_counts_rows(spark):
    rows = listings(spark, [dict(final_price=Decimal("10.00")), dict(final_price=Decimal("10.01")), dict()])
    [r] = L.price_trend(rows).collect()
    assert (str(r.avg_price), r.products) == ("10.01", 3)


def test_prefix_compare_limits_before_filtering(spark):
    rows = []
    for i in range(25):
        far = i in (1, 3, 5, 7, 9)
        rows.append(dict(source="home", sku=f"H{i:02d}", name="Same prefix " + str(i),
                         final_price=Decimal(1000 - i)))
        rows.append(dict(source="rival", sku=f"R{i:02d}", name="Same prefix x" + str(i),
                         final_price=Decimal(1000 - i - (20 if far else 1))))
    df = listings(spark, rows)
    got = L.prefix_compare(df, limit=20).collect()
    # The 20 first pairs are H00 with its 20 dearest partners R00..R19, whose gaps are
    # i + 1 (or i + 20 for the far ones); the gap filter then keeps R00, R02, R04, R06, R08.
    assert sorted(r.rival_sku for r in got) == ["R00", "R02", "R04", "R06", "R08"]
    assert [r.rank for r in sorted(got, key=lambda r: r.gap)] == [1, 2, 3, 4, 5]
    assert L.prefix_compare(df, limit=None).count() > len(got)


def test_gap_limit_is_inclusive(spark):
    rows = listings(spark, [dict(source="home", sku="H1", name="Product AB 1", final_price=Decimal("20.00")),
                            dict(source="rival", sku="R1", name="Product AB 2", final_price=Decimal("10.00")),
                            dict(source="home", sku="H2", name="Other nameX", final_price=Decimal("20.01")),
                            dict(source="rival", sku="R2", name="Other nameY", final_price=Decimal("10.00"))])
    got = {(r.home_sku, r.position) for r in L.prefix_compare(rows).collect()}
    assert got == {("H1", "home_dearer")}


def test_complete_prompts_retries_once_and_keeps_errors(spark):
    prompts = spark.createDataFrame([("ok",), ("flaky",), ("broken",)], "prompt string")

    def client(text):
        if text == "broken":
            raise RuntimeError("model unavailable")
        if text == "flaky":
            client.calls = getattr(client, "calls", 0) + 1
            if client.calls == 1:
                raise TimeoutError("slow")
        return f"  reply to {text} \n"
    got = {r.prompt: (r.reply, r.error) for r in complete_prompts(prompts, client, partitions=1).collect()}
    assert got["ok"] == ("reply to ok", None)
    assert got["flaky"] == ("reply to flaky", None)
    assert got["broken"][0] is None and "model unavailable" in got["broken"][1]


def test_components_of_a_long_chain(spark):
    from shelfprice.operators.clusters import connected_components
    # A made-up chain h00 - r00 - h01 - r01 - ... plus a separate pair.
    edges = []
    for i in range(30):
        edges.append((f"home:h{i:02d}", f"rival:r{i:02d}"))
        if i < 29:
            edges.append((f"home:h{i + 1:02d}", f"rival:r{i:02d}"))
    edges.append(("home:zz", "rival:zz"))
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "src string, dst string"))
           .collect()}
    assert len(got) == 62
    assert {v for k, v in got.items() if "zz" not in k} == {"home:h00"}
    assert got["rival:zz"] == "home:zz"
