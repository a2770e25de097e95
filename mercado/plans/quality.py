"""Lifecycle checks on order timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_NAMES = (
    "purchase_missing", "approved_before_purchase", "carrier_before_approved",
    "delivered_before_purchase", "delivered_without_carrier", "delivered_status_no_date",
    "estimate_before_purchase",
)


def rules() -> list[tuple[str, F.Column]]:
    """Each rule fails an order row when its condition is true; comparisons
    with a NULL side never fail."""
    p = F.col("order_purchase_timestamp")
    a = F.col("order_approved_at")
    c = F.col("order_delivered_carrier_date")
    d = F.col("order_delivered_customer_date")
    e = F.col("order_estimated_delivery_date")
    conditions = (p.isNull(), a < p, c < a, d < p, d.isNotNull() & c.isNull(),
                  (F.col("order_status") == "delivered") & d.isNull(), e < p)
    return list(zip(RULE_NAMES, conditions))


REPEATED = "repeated_order_id"


def failed_rules(orders: DataFrame) -> DataFrame:
    """Distinct order rows that fail at least one rule, with the sorted list
    of the rules they fail."""
    rows = orders.distinct()
    repeated = (rows.groupBy("order_id").agg(F.count("*").alias("_rows"))
                .where(F.col("_rows") > 1).select("order_id", F.lit(True).alias("_repeated")))
    flagged = rows.join(repeated, "order_id", "left")
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules()]
    checks.append(F.when(F.col("_repeated"), F.lit(REPEATED)))
    failed = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return (flagged.withColumn("failed_rules", failed).drop("_repeated")
            .where(F.size("failed_rules") > 0))


def order_timestamp_checks(orders: DataFrame, quarantine: str | None = None) -> DataFrame:
    """One row per rule: distinct orders failing it and their share of all
    distinct order ids.  With ``quarantine`` the failing rows and their rules
    are written there first."""
    failing = failed_rules(orders)
    if quarantine is not None:
        failing.write.mode("overwrite").parquet(quarantine)
        failing = orders.sparkSession.read.parquet(quarantine)
    total = orders.select(F.count_distinct("order_id")).scalar()
    per_rule = (failing.select("order_id", F.explode("failed_rules").alias("rule"))
                .groupBy("rule").agg(F.count_distinct("order_id").alias("orders")))
    names = [*RULE_NAMES, REPEATED]
    all_rules = orders.sparkSession.createDataFrame([(n,) for n in names], "rule string")
    return (all_rules.join(per_rule, "rule", "left")
            .select("rule", F.coalesce("orders", F.lit(0)).alias("orders"))
            .withColumn("share", F.col("orders") / total)
            .orderBy("rule"))
