"""Product identities: connected components of the stored match pairs.

Every node starts with its own label (``source:sku``) and repeatedly takes the smallest
label among itself and its neighbours, then the label of that label (pointer jumping),
until no label changes. Each round is a join
and a partially aggregated ``min`` per node, so a product with many partners is
reduced on the map side; the state is checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.insights import parse_matches
from shelfprice.session import checkpoint_root


def match_edges(insights: DataFrame, listings: DataFrame, home: str = "home", rival: str = "rival") -> DataFrame:
    """Distinct undirected edges between node ids for every stored pair of known SKUs."""
    pairs = parse_matches(insights).select("home_sku", "rival_sku").distinct()
    homes = listings.where(F.col("source") == home).select(F.col("sku").alias("home_sku")).distinct()
    rivals = listings.where(F.col("source") == rival).select(F.col("sku").alias("rival_sku")).distinct()
    known = pairs.join(homes, "home_sku", "left_semi").join(rivals, "rival_sku", "left_semi")
    a = F.concat(F.lit(home + ":"), F.col("home_sku"))
    b = F.concat(F.lit(rival + ":"), F.col("rival_sku"))
    return known.select(a.alias("src"), b.alias("dst"))


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component) with the component named by its smallest node id."""
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        offered = both.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "offer"), "dst") \
            .select(F.col("src").alias("node"), "offer")
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("_new"))
        # Pointer jumping: also take the label of the node named by the new label, so long
        # chains collapse in a logarithmic number of rounds instead of one hop per round.
        via = updated.select(F.col("node").alias("_new"), F.col("_new").alias("_via"))
        jumped = updated.join(via, "_new", "left").select(
            "node", F.least("_new", F.coalesce("_via", "_new")).alias("label"), "_old").checkpoint()
        changed = jumped.where(F.col("label") < F.col("_old")).limit(1).count() > 0
        labels = jumped.drop("_old")
        if not changed or (max_rounds is not None and rounds >= max_rounds):
            return labels


def product_identity_clusters(insights: DataFrame, listings: DataFrame, home: str = "home",
                              rival: str = "rival") -> DataFrame:
    """One row per matched SKU: its identity cluster (smallest member 'source:sku') and size."""
    comps = connected_components(match_edges(insights, listings, home, rival))
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comps.join(sizes, "label")
    parts = F.split(F.col("node"), ":", 2)
    return out.select(parts[0].alias("source"), parts[1].alias("sku"), F.col("label").alias("cluster_id"),
                      "cluster_size")


def _clusters_sql() -> str:
    from shelfprice.operators.insights import PARSE_MATCHES_SQL
    return f"""
WITH RECURSIVE p AS ({PARSE_MATCHES_SQL}),
k AS (SELECT DISTINCT p.home_sku, p.rival_sku FROM p
      WHERE p.home_sku IN (SELECT sku FROM price_listings WHERE source = 'home')
        AND p.rival_sku IN (SELECT sku FROM price_listings WHERE source = 'rival')),
e AS (SELECT 'home:' || home_sku AS a, 'rival:' || rival_sku AS b FROM k
      UNION SELECT 'rival:' || rival_sku, 'home:' || home_sku FROM k),
reach(node, start) AS (SELECT DISTINCT a, a FROM e
                       UNION SELECT e.b, r.start FROM reach r JOIN e ON e.a = r.node),
c AS (SELECT node, min(start) AS cluster_id FROM reach GROUP BY node)
SELECT split_part(node, ':', 1) AS source, substring(node, strpos(node, ':') + 1) AS sku, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM c
"""


PRODUCT_IDENTITY_CLUSTERS_SQL = _clusters_sql()
