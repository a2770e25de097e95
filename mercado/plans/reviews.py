"""Reviews: scores against delivery outcome, response times, cleaned text,
frequent words and review ids shared by several orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.functions import day_span, fractional_hours, upper_trim
from mercado.functions.unicode import nfc
from mercado.operators import rank_within
from mercado.operators.ranking import group_median

DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def review_score_by_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean review score and the low and five-star shares per delivery
    outcome (not delivered, late, on time, early) of the reviewed order."""
    rows = (reviews.select("review_id", "order_id", "review_score").distinct()
            .join(orders.select("order_id", DELIVERED, ESTIMATED).distinct(), "order_id"))
    ahead = day_span(ESTIMATED, DELIVERED)
    outcome = (F.when(F.col(DELIVERED).isNull(), "not_delivered").when(ahead < 0, "late")
               .when(ahead > 0, "early").otherwise("on_time"))
    s = F.col("review_score")
    return (rows.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("reviews"), F.avg(s).cast("double").alias("avg_score"),
        F.avg(s.isin(1, 2).cast("int")).alias("low_share"),
        F.avg((s == 5).cast("int")).alias("five_share"))
        .orderBy("outcome"))


def state_review_scores(reviews: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per buyer state (trimmed, upper-cased): reviews, mean score and the
    shares of low (1-2) and five-star scores.  A review counts once per order
    it is attached to; reviews of orders without a known buyer are left
    out."""
    placed = orders.select("order_id", "customer_id").distinct()
    rows = (reviews.select("review_id", "order_id", "review_score").distinct()
            .join(placed, "order_id")
            .join(buyers.select("customer_id", upper_trim("customer_state").alias("state")),
                  "customer_id"))
    s = F.col("review_score")
    return (rows.groupBy("state").agg(
        F.count("*").alias("reviews"), F.avg(s).cast("double").alias("avg_score"),
        F.avg(s.isin(1, 2).cast("int")).alias("low_share"),
        F.avg((s == 5).cast("int")).alias("five_share"))
        .orderBy("state"))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review score: distinct review ids (each at its earliest answer),
    mean and median answer hours, share answered within a day, and the
    longest whole-day wait."""
    first = F.min_by(F.struct("review_score", "review_creation_date", "review_answer_timestamp"),
                     "review_answer_timestamp")
    per_id = (reviews.groupBy("review_id").agg(first.alias("r"))
              .select("review_id", "r.*")
              .withColumn("_hours", fractional_hours("review_answer_timestamp",
                                                     "review_creation_date")))
    stats = per_id.groupBy("review_score").agg(
        F.count("*").alias("reviews"), F.avg("_hours").alias("answer_hours_mean"),
        F.avg((F.col("_hours") < 24).cast("int")).alias("within_day_share"),
        F.max(day_span("review_answer_timestamp", "review_creation_date")).alias("max_days"))
    median = group_median(per_id, ["review_score"], "_hours", "answer_hours_median")
    return (stats.join(median, "review_score", "left")
            .select("review_score", "reviews", "answer_hours_mean", "answer_hours_median",
                    "within_day_share", "max_days")
            .orderBy("review_score"))


def clean_review_text(text: Column | str) -> Column:
    """NFC, every run of Unicode white space made one space, trimmed; NULL
    when no letter or digit is left.  Applying it twice changes nothing."""
    collapsed = F.trim(F.regexp_replace(nfc(text), r"(?U)\s+", " "))
    return F.when(collapsed.rlike(r"[\p{L}\p{N}]"), collapsed)


def review_text_clean(reviews: DataFrame) -> DataFrame:
    """One row per distinct (review_id, order_id) with cleaned title and
    message, message length in code points and a shouting flag."""
    one = reviews.groupBy("review_id", "order_id").agg(
        F.first("review_score").alias("review_score"),
        F.first("review_comment_title").alias("_t"), F.first("review_comment_message").alias("_m"))
    msg = F.col("message")
    letters = F.char_length(F.regexp_replace(msg, r"[^\p{L}]", ""))
    return (one.select("review_id", "order_id", "review_score",
                       clean_review_text("_t").alias("title"), clean_review_text("_m").alias("message"))
            .withColumn("message_chars", F.char_length(msg).cast("int"))
            .withColumn("shouting", F.when(msg.isNotNull(), (letters >= 3) & ~msg.rlike(r"\p{Ll}")))
            .orderBy("review_id", "order_id"))


def review_word_counts(reviews: DataFrame, n: int = 20) -> DataFrame:
    """Per review score, the ``n`` words found in most reviews, with their
    total uses; words are runs of letters after NFC and lower-casing."""
    msgs = (reviews.where(F.col("review_comment_message").isNotNull())
            .groupBy("review_id", "order_id").agg(
                F.first("review_score").alias("review_score"),
                F.first("review_comment_message").alias("_m")))
    words = msgs.select("review_score", "review_id", "order_id", F.explode(
        F.regexp_extract_all(F.lower(nfc("_m")), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    per_review = words.groupBy("review_score", "review_id", "order_id", "word").agg(
        F.count("*").alias("_uses"))
    per_word = per_review.groupBy("review_score", "word").agg(
        F.count("*").alias("reviews"), F.sum("_uses").alias("uses"))
    ranked = rank_within(per_word, ["review_score"],
                         [F.col("reviews").desc(), F.col("uses").desc(), F.col("word").asc()],
                         "rank", n)
    return (ranked.select("review_score", F.col("rank").cast("int").alias("rank"), "word",
                          "reviews", "uses")
            .orderBy("review_score", "rank"))


def shared_review_ids(reviews: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Review ids attached to two or more orders, the orders, how many
    persons placed them and whether that is one person with every order
    known."""
    pairs = reviews.select("review_id", "order_id").distinct()
    shared = (pairs.groupBy("review_id").agg(F.count("*").alias("orders"))
              .where(F.col("orders") >= 2))
    persons = (orders.select("order_id", "customer_id").distinct()
               .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
               .select("order_id", "customer_unique_id"))
    per_order = (pairs.join(shared.select("review_id"), "review_id", "left_semi")
                 .join(persons, "order_id", "left")
                 .groupBy("review_id", "order_id").agg(
                     F.collect_set("customer_unique_id").alias("_people")))
    return (per_order.groupBy("review_id").agg(
        F.count("*").alias("orders"), F.array_sort(F.collect_list("order_id")).alias("order_ids"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_people")))).cast("long").alias("persons"),
        F.min(F.size("_people") > 0).alias("_all_known"))
        .select("review_id", "orders", "order_ids", "persons",
                ((F.col("persons") == 1) & F.col("_all_known")).alias("same_person"))
        .orderBy("review_id"))
