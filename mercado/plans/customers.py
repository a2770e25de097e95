"""People behind the orders: repeat buyers, recency-frequency-monetary
scores, monthly cohorts, identities and address histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions import clean_city, day_span, month_diff, month_start, upper_trim
from mercado.operators import global_position, grand_total
from mercado.session import ensure_checkpoint_dir

PURCHASE = "order_purchase_timestamp"
PERSON = "customer_unique_id"
MONEY = "decimal(38,2)"


def _person_orders(orders: DataFrame, buyers: DataFrame, timed: bool) -> DataFrame:
    # Copies of an order are equal rows; deduping the columns the callers use
    # is exact and keeps the scan to them.
    placed = orders.select("order_id", "customer_id", PURCHASE).distinct()
    if timed:
        placed = placed.where(F.col(PURCHASE).isNotNull())
    return placed.join(buyers, "customer_id")


def _paid_per_order(payments: DataFrame) -> DataFrame:
    return (payments.select("order_id", "payment_sequential", "payment_value").distinct()
            .groupBy("order_id").agg(F.sum("payment_value").alias("_paid")))


def _paid_per_person(person_orders: DataFrame, payments: DataFrame) -> DataFrame:
    pairs = person_orders.select(PERSON, "order_id").distinct()
    return (pairs.join(_paid_per_order(payments), "order_id", "left").groupBy(PERSON)
            .agg(F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY).alias("paid")))


def repeat_customers(orders: DataFrame, buyers: DataFrame, payments: DataFrame,
                     min_orders: int = 2) -> DataFrame:
    """Persons with at least ``min_orders`` distinct orders: count, first and
    last purchase, total paid and distinct states."""
    po = _person_orders(orders, buyers, timed=False)
    per_person = po.groupBy(PERSON).agg(
        F.count_distinct("order_id").alias("orders"),
        F.min(PURCHASE).alias("first_purchase"), F.max(PURCHASE).alias("last_purchase"),
        F.count_distinct("customer_state").alias("states"))
    repeat = per_person.where(F.col("orders") >= min_orders)
    paid = _paid_per_person(po.join(repeat.select(PERSON), PERSON, "left_semi"), payments)
    return (repeat.join(paid, PERSON, "left")
            .select(PERSON, "orders", "first_purchase", "last_purchase",
                    F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"), "states")
            .orderBy(PERSON))


def _score(df: DataFrame, value: str, descending: bool, name: str, people) -> DataFrame:
    order = [F.col(value).desc() if descending else F.col(value).asc(), F.col(PERSON).asc()]
    ranked = global_position(df.select(PERSON, value), order, "_pos")
    score = (F.call_function("div", F.col("_pos") * 5, people) + 1).cast("int")
    return ranked.select(PERSON, score.alias(name))


def rfm_table(orders: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency (whole days before the latest purchase), frequency and
    monetary value per person, before scoring."""
    po = _person_orders(orders, buyers, timed=True)
    reference = po.select(F.max(PURCHASE)).scalar()
    per_person = po.groupBy(PERSON).agg(F.max(PURCHASE).alias("_last"),
                                        F.count_distinct("order_id").alias("frequency"))
    return (per_person.join(_paid_per_person(po, payments), PERSON, "left")
            .select(PERSON, day_span(reference, F.col("_last")).alias("recency_days"),
                    "frequency", F.coalesce("paid", F.lit(0).cast(MONEY)).alias("monetary")))


def customer_rfm(orders: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person with 1-5 quintile
    scores from exact global positions (higher is better)."""
    ensure_checkpoint_dir(orders.sparkSession)
    base = rfm_table(orders, buyers, payments).checkpoint()
    people = base.select(F.count("*")).scalar()
    out = base
    for value, desc, name in (("recency_days", True, "r_score"), ("frequency", False, "f_score"),
                              ("monetary", False, "m_score")):
        out = out.join(_score(base, value, desc, name, people), PERSON)
    return out.orderBy(PERSON)


def cohort_retention(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Persons by first purchase month and how many of them buy in each
    later calendar month offset."""
    po = _person_orders(orders, buyers, timed=True)
    active = po.select(PERSON, month_start(PURCHASE).alias("_month")).distinct()
    cohorts = active.groupBy(PERSON).agg(F.min("_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    by_offset = (active.join(cohorts, PERSON)
                 .groupBy("cohort_month", month_diff("_month", "cohort_month").cast("int")
                          .alias("month_offset"))
                 .agg(F.count("*").alias("active")))
    return (by_offset.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention"))
            .orderBy("cohort_month", "month_offset"))


def person_identity_map(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person: their customer ids, distinct orders, zips and cleaned
    states, and whether they were seen in more than one state."""
    ids = buyers.groupBy(PERSON).agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        F.count_distinct("customer_zip_code_prefix").alias("zips"),
        F.count_distinct(upper_trim("customer_state")).alias("states"))
    order_counts = (buyers.select(PERSON, "customer_id").distinct()
                    .join(orders.select("customer_id", "order_id"), "customer_id")
                    .groupBy(PERSON).agg(F.count_distinct("order_id").alias("orders")))
    return (ids.join(order_counts, PERSON, "left")
            .select(PERSON, "customer_ids", F.coalesce("orders", F.lit(0)).alias("orders"),
                    "zips", "states", (F.col("states") > 1).alias("moved"))
            .orderBy(PERSON))


def person_address_history(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Versioned delivery addresses per person: a new version starts at every
    order whose address differs from the previous order's.

    No step gathers one person's orders in a task, so a person with a huge
    share of all orders costs no more than anyone else.  Rows get their
    global position in (person, purchase time, order id) order; each row
    meets its predecessor by an equi-join on position, which marks the rows
    that start a version.  The starts are numbered the same way, and a
    version's orders run from its start to the next start: the first row of
    every person is a start, so the next start also ends a person's last
    version."""
    po = _person_orders(orders, buyers, timed=True).select(
        PERSON, "order_id", PURCHASE,
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        clean_city("customer_city").alias("city"), upper_trim("customer_state").alias("state"))
    address = F.struct("zip_code_prefix", "city", "state")
    ranked = global_position(po, [F.col(PERSON), F.col(PURCHASE), F.col("order_id")], "_pos")
    previous = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col(PERSON).alias("_prev_person"),
                             address.alias("_prev_address"))
    is_start = (F.col("_prev_person").isNull() | (F.col("_prev_person") != F.col(PERSON))
                | ~F.col("_prev_address").eqNullSafe(address))
    starts = (ranked.join(previous, "_pos", "left").where(is_start)
              .select(PERSON, "_pos", PURCHASE, "zip_code_prefix", "city", "state"))
    numbered = global_position(starts, [F.col("_pos")], "_spos")
    first = numbered.groupBy(PERSON).agg(F.min("_spos").alias("_first"))
    following = numbered.select((F.col("_spos") - 1).alias("_spos"),
                                F.col(PERSON).alias("_next_person"), F.col("_pos").alias("_next_pos"),
                                F.col(PURCHASE).alias("_next_from"))
    total = grand_total(ranked, F.count("*"))
    same_person = F.coalesce(F.col("_next_person") == F.col(PERSON), F.lit(False))
    return (numbered.join(following, "_spos", "left").join(first, PERSON)
            .select(PERSON, (F.col("_spos") - F.col("_first") + 1).cast("int").alias("version"),
                    F.col(PURCHASE).alias("valid_from"),
                    F.when(same_person, F.col("_next_from")).alias("valid_to"),
                    "zip_code_prefix", "city", "state",
                    (F.coalesce("_next_pos", total) - F.col("_pos")).cast("long").alias("orders"),
                    (~same_person).alias("is_current"))
            .orderBy(PERSON, "version"))

