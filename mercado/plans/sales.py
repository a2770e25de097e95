"""Sales totals for dashboards and what made revenue grow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.functions import month_start, upper_trim

DIMENSIONS = ("month", "state", "category")


def _totals(rows: DataFrame, dimensions: tuple[str, ...], **sums: Column) -> DataFrame:
    """``sums`` for each choice of ``dimensions`` to total over; ``level`` has a bit
    for each of ``DIMENSIONS``, set where it is totalled over."""
    bits = [F.grouping(d).cast("int") if d in dimensions else F.lit(1) for d in DIMENSIONS]
    level = sum((bit * 2 ** (2 - i) for i, bit in enumerate(bits)), F.lit(0))
    cube = rows.cube(*dimensions).agg(level.alias("level"), *[c.alias(n) for n, c in sums.items()])
    return cube.select("level", *[d if d in dimensions else F.lit(None).cast("string").alias(d) for d in DIMENSIONS],
                       *sums)


def sales_cube(lines: DataFrame, orders: DataFrame, buyers: DataFrame, products: DataFrame) -> DataFrame:
    """Items, revenue, distinct orders and persons for every combination of purchase
    month, buyer state and category, and for all their subtotals.

    An order has one month and one state, so its distinct count adds up over both: only
    small grouped tables go through the cube, once with categories and once without.
    Persons are deduplicated per combination before they are counted."""
    known = (orders.select("order_id", "customer_id", "order_purchase_timestamp").distinct()
             .join(buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
             .select("order_id", F.col("customer_unique_id").alias("person"),
                     month_start("order_purchase_timestamp").alias("month"), upper_trim("customer_state").alias("state")))
    sold = (lines.select("order_id", "order_item_id", "product_id", "price").distinct()
            .join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left")
            .groupBy("order_id", "category").agg(F.count("*").alias("items"), F.sum("price").alias("revenue"))
            .join(known, "order_id"))
    cells = sold.groupBy(*DIMENSIONS).agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
    by_order = (sold.groupBy("order_id", "month", "state").agg(F.lit(1)).groupBy("month", "state")
                .agg(F.count("*").alias("orders")))
    persons = sold.select("person", *DIMENSIONS).distinct()

    none = F.lit(None).cast("long")
    parts = [
        _totals(cells, DIMENSIONS, items=F.sum("items"), revenue=F.sum("revenue"), persons=none,
                orders=F.when(F.grouping("category") == 0, F.sum("orders"))),
        _totals(by_order, DIMENSIONS[:2], items=none, revenue=none, persons=none, orders=F.sum("orders")),
        _totals(persons, DIMENSIONS, items=none, revenue=none, persons=F.count_distinct("person"), orders=none),
    ]
    columns = ["level", *DIMENSIONS, "items", "revenue", "orders", "persons"]
    rows = parts[0].select(columns).union(parts[1].select(columns)).union(parts[2].select(columns))
    total = lambda name: F.sum(name).alias(name)
    flags = [(F.col("level").bitwiseAND(2 ** (2 - i)) != 0).alias(f"all_{plural}")
             for i, plural in enumerate(("months", "states", "categories"))]
    return (rows.groupBy("level", *DIMENSIONS).agg(*map(total, ("items", "revenue", "orders", "persons")))
            .select(F.col("month").cast("date").alias("month"), "state", "category", *flags, "items",
                    F.col("revenue").cast("decimal(38,2)").alias("revenue"), "orders", "persons"))


def revenue_growth_drivers(lines: DataFrame, orders: DataFrame, products: DataFrame, base_year: int = 2017,
                           year: int = 2018, first_month: int = 1, last_month: int = 8) -> DataFrame:
    """Per category, the change of item revenue between the same months of two years,
    split into products sold more often, changed prices, new products and dropped ones.

    Per product, ``volume_effect`` is what the change in items would have brought at
    the old mean price; ``price_effect`` is the rest.  The parts add up exactly."""
    times = [F.make_date(F.lit(y), F.lit(m), F.lit(1)) for y in (base_year, year) for m in (first_month, last_month)]
    bought = F.col("order_purchase_timestamp")
    within = lambda start, last: (bought >= start) & (bought < F.add_months(last, 1))
    timed = (orders.filter(within(*times[:2]) | within(*times[2:])).select("order_id", "order_purchase_timestamp").distinct()
             .select("order_id", within(*times[2:]).alias("later")))
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)")
    sold = (lines.select("order_id", "order_item_id", "product_id", "price").distinct().join(timed, "order_id")
            .groupBy("product_id").agg(
                F.count_if(~F.col("later")).alias("q0"), F.count_if("later").alias("q1"),
                money(F.sum(F.when(~F.col("later"), F.col("price")))).alias("r0"),
                money(F.sum(F.when(F.col("later"), F.col("price")))).alias("r1")))
    # Whole cents, halves away from zero; r0 may be negative, q0 is not.
    change = F.col("r0").cast("decimal(20,2)") * 100 * (F.col("q1") - F.col("q0")).cast("decimal(15,0)")
    cents = F.call_function("div", F.abs(change) * 2 + F.col("q0"), F.col("q0") * 2)
    volume = (F.signum(change).cast("decimal(1,0)") * cents.cast("decimal(30,0)") / 100)
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    parts = sold.withColumn("volume", F.when(both, volume).otherwise(0).cast("decimal(38,2)"))
    total = lambda c, name: money(F.sum(c)).alias(name)
    return (parts.join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left")
            .groupBy("category").agg(
                total(F.col("r0"), "revenue_base"), total(F.col("r1"), "revenue"), total(F.col("volume"), "volume_effect"),
                total(F.when(both, F.col("r1") - F.col("r0") - F.col("volume")), "price_effect"),
                total(F.when(F.col("q0") == 0, F.col("r1")), "new_products"),
                total(F.when(F.col("q1") == 0, -F.col("r0")), "dropped_products")))
