"""Sellers: what they are paid, who is nearer to a buyer, how they were rated at a
sale, and which of them will stop selling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions import calendar_date, cents, month_start
from mercado.operators import great_circle_km, zip_centres

MONEY = "decimal(38,2)"


def _whole(c: Column) -> Column:
    return c.cast("decimal(18,0)")


def seller_payment_split(payments: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders, lines, goods with freight, and the share
    of what buyers paid.

    An order's payments are split over its lines in proportion to price and freight,
    in whole cents; the cents left over go to the first lines.  So the shares add up
    to all payments.  Payments of orders without lines have no seller."""
    paid = (payments.select("order_id", "payment_sequential", "payment_value").distinct()
            .groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid")))
    months = orders.select("order_id", month_start("order_purchase_timestamp").alias("month")).distinct()
    sold = (lines.select("order_id", "order_item_id", "seller_id", "price", "freight_value").distinct()
            .withColumn("goods", cents("price") + F.coalesce(cents("freight_value"), F.lit(0)))
            .join(paid, "order_id", "left").fillna(0, ["paid"]))

    order = Window.partitionBy("order_id")
    worth = F.sum("goods").over(order)
    share, whole = F.when(worth == 0, 1).otherwise(F.col("goods")), F.when(worth == 0, F.count("*").over(order)).otherwise(worth)
    product = _whole(F.col("paid")) * _whole(share)
    part = F.call_function("div", product - F.pmod(product, _whole(whole)), _whole(whole))
    left = F.col("paid") - F.sum("part").over(order)
    place = F.row_number().over(order.orderBy("order_item_id"))
    parts = (sold.withColumn("part", part).withColumn("left", left)
             .withColumn("part", F.col("part") + (place <= F.col("left")).cast("long")))

    by_order = parts.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("lines"), F.sum("goods").alias("goods"), F.sum("part").alias("paid"))
    unsold = paid.join(lines.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("string").alias("seller_id"), F.lit(0).alias("lines"), F.lit(0).alias("goods"), "paid")
    money = lambda name: (F.sum(F.col(name).cast("decimal(36,0)")) / 100).cast(MONEY).alias(name)
    return (by_order.union(unsold).join(months, "order_id", "left").groupBy("seller_id", "month").agg(
        F.count("*").alias("orders"), F.sum("lines").alias("lines"), money("goods"), money("paid")))


#: Pairs of a buyer and a seller that are measured at once.
_PAIRS = 1 << 20


def _on_sphere(places: pa.StructArray) -> np.ndarray:
    """Points of the unit sphere.  The straight line between two grows with their distance."""
    lat, lng = (np.radians(places.field(c).to_numpy(zero_copy_only=False)) for c in ("lat", "lng"))
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest of ``sellers`` for every one of ``buyers``, the first of equals.  Rows
    are many and mostly short, so the pairs of many rows are measured together."""
    for batch in batches:
        buyers, sellers = batch["buyers"].flatten(), batch["sellers"].flatten()
        buyer_at, seller_at = _on_sphere(buyers), _on_sphere(sellers)
        row = np.repeat(np.arange(len(batch)), batch["buyers"].value_lengths().to_numpy())
        lengths = batch["sellers"].value_lengths().to_numpy().astype(np.int64)
        size, first = lengths[row], (np.cumsum(lengths) - lengths)[row]
        slices = (np.cumsum(size) - 1) // _PAIRS
        for number in np.unique(slices):
            i, j = np.searchsorted(slices, [number, number + 1])
            begin = np.cumsum(size[i:j]) - size[i:j]
            buyer = np.repeat(np.arange(i, j), size[i:j])
            seller = np.arange(len(buyer)) + np.repeat(first[i:j] - begin, size[i:j])
            chord = ((buyer_at[:, buyer] - seller_at[:, seller]) ** 2).sum(axis=0)
            least = np.flatnonzero(chord == np.repeat(np.minimum.reduceat(chord, begin), size[i:j]))
            found = sellers.take(pa.array(seller[least[np.searchsorted(least, begin)]]))
            yield pa.record_batch({
                "product_id": batch["product_id"].take(pa.array(row[i:j])), "buyer_zip": buyers.field("zip")[i:j].cast(pa.int64()),
                "nearest_seller_id": found.field("seller_id"), "near_lat": found.field("lat"), "near_lng": found.field("lng")})


def nearer_seller_options(lines: DataFrame, orders: DataFrame, buyers: DataFrame, merchants: DataFrame,
                          locations: DataFrame, blocks: int = 64) -> DataFrame:
    """For every sold line, how far its seller is from the buyer, and the nearest seller
    of the same product, by great-circle distance between zip centres.

    Only places matter, so a product's sellers are reduced to one for each zip and its
    buyers to their zips, which are dealt over ``blocks`` tasks.  However often a
    product is sold, no task holds more than all zips on the sellers' side."""
    centres = zip_centres(locations).filter("lat IS NOT NULL AND lng IS NOT NULL")
    place = lambda side: centres.select(*[F.col(c).alias(f"{side}_{c}") for c in centres.columns])
    sold = (lines.select("order_id", "order_item_id", "product_id", "seller_id").distinct()
            .join(merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")), "seller_id")
            .join(place("seller"), "seller_zip"))
    bought = (sold.join(orders.select("order_id", "customer_id").distinct(), "order_id")
              .join(buyers.select("customer_id", F.col("customer_zip_code_prefix").alias("buyer_zip")), "customer_id")
              .join(place("buyer"), "buyer_zip"))
    sellers = (sold.groupBy("product_id", "seller_zip", "seller_lat", "seller_lng").agg(F.min("seller_id").alias("seller_id"))
               .groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(
                   "seller_id", F.col("seller_lat").alias("lat"), F.col("seller_lng").alias("lng")))).alias("sellers")))
    wanted = (bought.select("product_id", F.struct(
                  F.col("buyer_zip").alias("zip"), F.col("buyer_lat").alias("lat"), F.col("buyer_lng").alias("lng")).alias("buyer"))
              .distinct().groupBy("product_id", F.pmod(F.xxhash64("buyer.zip"), F.lit(blocks)).alias("block"))
              .agg(F.collect_list("buyer").alias("buyers")))
    nearest = wanted.join(sellers, "product_id").select("product_id", "buyers", "sellers").mapInArrow(
        _nearest, "product_id string, buyer_zip long, nearest_seller_id string, near_lat double, near_lng double")
    km = lambda side: great_circle_km(F.col("buyer_lat"), F.col("buyer_lng"), F.col(f"{side}_lat"), F.col(f"{side}_lng"))
    return (bought.join(nearest, ["product_id", "buyer_zip"]).withColumn("km", km("seller"))
            .select("order_id", "order_item_id", "product_id", "seller_id", "km", "nearest_seller_id",
                    F.least("km", km("near")).alias("nearest_km")))


def seller_rating_at_sale(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each partner sale with the number and mean score of the reviews that its seller had
    got before that day.

    Reviews are counted per seller and day first.  Running totals go over days, so a
    seller's many sales never meet in one task."""
    sales = sales.select("sale_id", "seller_id", "sold_at").distinct()
    scored = (reviews.join(sales.select("sale_id", "seller_id"), "sale_id")
              .groupBy("seller_id", calendar_date("review_creation_date").alias("day"))
              .agg(F.count("review_score").alias("n"), F.sum("review_score").alias("score")))
    days = sales.select("seller_id", calendar_date("sold_at").alias("day")).distinct()
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = days.join(scored, ["seller_id", "day"], "full").select(
        "seller_id", "day", F.sum("n").over(earlier).alias("reviews"), F.sum("score").over(earlier).alias("score"))
    return (sales.withColumn("day", calendar_date("sold_at")).join(so_far, ["seller_id", "day"], "left")
            .select("sale_id", "seller_id", "sold_at", F.coalesce("reviews", F.lit(0)).alias("reviews"),
                    F.try_divide(F.col("score"), F.col("reviews")).cast("double").alias("rating")))


CHURN_FEATURES = ("recent", "log_sales", "log_before", "log_month", "days_idle", "growth", "age", "first")


def seller_quarters(sales: DataFrame) -> DataFrame:
    """Per seller and calendar quarter with a sale: sales, what was known about the seller
    when the quarter ended, and whether the next quarter had no sale."""
    quarter = F.trunc(calendar_date("sold_at"), "quarter")
    end = F.add_months("quarter", 3)
    active = (sales.select("sale_id", "seller_id", "sold_at").distinct().withColumn("quarter", quarter)
              .groupBy("seller_id", "quarter").agg(
                  F.count("*").alias("sales"), F.max("sold_at").alias("last"),
                  F.count_if(F.datediff(end, "sold_at") <= 30).alias("month"),
                  F.count_distinct(calendar_date("sold_at")).alias("days")))
    seller = Window.partitionBy("seller_id").orderBy("quarter")
    before = lambda name: F.when(F.lag("quarter").over(seller) == F.add_months("quarter", -3), F.lag(name).over(seller)).otherwise(0)
    log = lambda c: F.log1p(c.cast("double"))
    following = F.lead("quarter").over(seller)
    return active.select(
        "seller_id", "quarter", "sales",
        (F.col("month") > 0).cast("double").alias("recent"), log(F.col("sales")).alias("log_sales"),
        log(before("sales")).alias("log_before"), log(F.col("month")).alias("log_month"),
        F.datediff(end, "last").cast("double").alias("days_idle"),
        (log(F.col("month") * 3) - log(F.col("sales"))).alias("growth"),
        log(F.months_between("quarter", F.min("quarter").over(seller))).alias("age"),
        F.lag("quarter").over(seller).isNull().cast("double").alias("first"),
        (following.isNull() | (following > end)).alias("churned"))


def seller_churn_risk(sales: DataFrame, model_path: str | None = None) -> DataFrame:
    """The probability that a seller active in a quarter sells nothing in the next one,
    for the last complete quarter and the one before it.

    A logistic regression learns from the quarters before those two, whose next quarter
    is over.  ``churned`` is what came true, NULL where that isn't known yet.  With no
    earlier quarter to learn from, the probability is one half."""
    quarters = seller_quarters(sales)
    latest = sales.agg(F.trunc(F.max("sold_at").cast("date"), "quarter").alias("latest")).first()["latest"]
    back = lambda months: F.add_months(F.lit(latest).cast("date"), -months)
    rows = quarters.filter(F.col("quarter").isin(back(3), back(6)))
    known = quarters.filter(F.col("quarter") < back(6)).withColumn("label", F.col("churned").cast("double"))
    if known.isEmpty():
        scored = rows.withColumn("p_churn", F.lit(0.5))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=0.01),
        ]).fit(known)
        if model_path:
            model.write().overwrite().save(model_path)
        scored = model.transform(rows).withColumn("p_churn", vector_to_array("probability")[1])
    return scored.select("seller_id", "quarter", "sales",
                         F.when(F.col("quarter") == back(6), F.col("churned")).alias("churned"), "p_churn")
