"""Graph analyses on the seller-to-buyer network, iterated as DataFrame
joins and aggregations with the state checkpointed between rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions import upper_trim
from mercado.operators.components import connected_components
from mercado.session import ensure_checkpoint_dir


def state_flow_edges(lines: DataFrame, merchants: DataFrame, orders: DataFrame,
                     buyers: DataFrame) -> DataFrame:
    """Weighted edges seller state -> buyer state (trimmed, upper-cased): the
    distinct orders linking a line of a seller in one state to an order of a
    buyer in the other.  Returns ``src, dst, weight``."""
    return (lines.select("order_id", "seller_id").distinct()
            .join(merchants.select("seller_id", upper_trim("seller_state").alias("src")), "seller_id")
            .join(orders.select("order_id", "customer_id").distinct(), "order_id")
            .join(buyers.select("customer_id", upper_trim("customer_state").alias("dst")),
                  "customer_id")
            .groupBy("src", "dst").agg(F.count_distinct("order_id").alias("weight")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank of ``edges`` (``src, dst, weight``).

    ``rank(v) = (1 - d) / N + d * (sum over u of rank(u) * w(u, v) / out(u)
    + dangling / N)``, where nodes without out-edges spread their rank evenly.
    Ranks start at ``1 / N`` and are iterated until no rank moves by ``tol``
    or more; each round's ranks are checkpointed, so the plan stays one round
    deep however many rounds run.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct()
             .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_has_out")),
                   "node", "left")
             .select("node", F.coalesce("_has_out", F.lit(False)).alias("has_out"))
             .checkpoint())
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_share")).checkpoint())
    n = max(nodes.count(), 1)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    moved = tol
    while moved >= tol:
        dangling = ranks.where(~F.col("has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flows = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                 .groupBy(F.col("dst").alias("node"))
                 .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in")))
        new_rank = F.lit((1 - damping) / n) + damping * (F.coalesce("_in", F.lit(0.0)) + dangling / n)
        updated = (ranks.join(flows, "node", "left")
                   .select("node", "has_out", new_rank.alias("rank"),
                           F.abs(new_rank - F.col("rank")).alias("_moved"))
                   .checkpoint())
        moved = updated.agg(F.coalesce(F.max("_moved"), F.lit(0.0))).first()[0]
        ranks = updated.drop("_moved")
    return ranks.drop("has_out")


def state_flow_pagerank(lines: DataFrame, merchants: DataFrame, orders: DataFrame,
                        buyers: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of states in the seller-to-buyer shipment network weighted by
    orders."""
    ranks = pagerank(state_flow_edges(lines, merchants, orders, buyers), damping)
    return ranks.select(F.col("node").alias("state"), "rank").orderBy(F.col("rank").desc(), "state")


def seller_buyer_components(lines: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Clusters of sellers linked through persons who bought from both; one
    row per seller with its component (smallest seller id), size and the
    persons who bought from any of its sellers."""
    ensure_checkpoint_dir(lines.sparkSession)
    bought = (lines.select("order_id", "seller_id").distinct()
              .join(orders.select("order_id", "customer_id").distinct(), "order_id")
              .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
              .select("seller_id", "customer_unique_id").dropna().distinct())
    # A person links all their sellers to the smallest and is counted there.
    least = F.min("seller_id").over(Window.partitionBy("customer_unique_id"))
    links = bought.select("seller_id", least.alias("least")).groupBy("seller_id", "least").agg(F.count("*").alias("n")).checkpoint()
    linked = connected_components(links.select(F.col("seller_id").alias("u"), F.col("least").alias("v")))
    labels = (lines.select("seller_id").distinct().join(linked.withColumnRenamed("node", "seller_id"), "seller_id", "left")
              .join(links.filter("seller_id = least").select("seller_id", "n"), "seller_id", "left")
              .select("seller_id", F.coalesce("component", "seller_id").alias("component"), "n"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"), F.coalesce(F.sum("n"), F.lit(0)).alias("persons"))
    return (labels.select("seller_id", "component").join(sizes, "component")
            .select("seller_id", "component", "size", "persons").orderBy("seller_id"))
