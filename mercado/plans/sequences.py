"""Categories that many persons buy one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchase_sequences(sales: DataFrame, products: DataFrame, percent: int = 2) -> DataFrame:
    """Sequences of two or more categories that at least ``percent`` % of all persons bought
    in this order, with ``follow_share``, the share of those who bought the steps before
    the last one.

    Sales at one time don't follow each other; others may lie between two steps."""
    bought = (sales.select("sale_id", "customer_unique_id", "product_id", "sold_at").distinct()
              .join(products.filter("product_category_name IS NOT NULL")
                    .select("product_id", F.col("product_category_name").alias("category")), "product_id")
              .groupBy("customer_unique_id", "sold_at").agg(F.collect_set("category").alias("categories")))
    persons = (bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_list(F.struct("sold_at", "categories"))).alias("s"))
               .select(F.col("s.categories").alias("sequence")).checkpoint())
    total = persons.count()
    least = -(-total * percent // 100)
    # Half a person less keeps the bound exact in floating point.
    found = PrefixSpan(minSupport=max(least - 0.5, 0.5) / max(total, 1), maxPatternLength=1_000_000).findFrequentSequentialPatterns(persons)
    single = (found.filter(F.forall("sequence", lambda step: F.size(step) == 1))
              .select(F.flatten("sequence").alias("steps"), F.col("freq").alias("persons")).checkpoint())
    before = single.select(F.col("steps").alias("first"), F.col("persons").alias("started"))
    return (single.filter(F.size("steps") > 1).withColumn("first", F.slice("steps", 1, F.size("steps") - 1))
            .join(before, "first")
            .select(F.array_join("steps", " > ").alias("sequence"), F.size("steps").alias("steps"), "persons",
                    (F.col("persons") / F.col("started")).alias("follow_share")))
