"""Product recommendations from what persons buy soon before or after each other.

Products are neighbours if persons buy both within a few purchases.  A person's
candidates are the neighbours of what they have bought, so nobody is compared with
the whole catalog.  Work grows with the purchases, also for persons who buy a lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.operators import global_position, rank_within
from mercado.session import ensure_checkpoint_dir

PERSON, PRODUCT = "customer_unique_id", "product_id"


def first_purchases(purchases: DataFrame) -> DataFrame:
    """One row per person and product, at its first ``at``."""
    return purchases.groupBy(PERSON, PRODUCT).agg(F.min("at").alias("at"))


def product_neighbours(bought: DataFrame, sold: DataFrame, reach: int = 20, most: int = 100) -> DataFrame:
    """For each ``product`` the arrays ``neighbours`` and ``strengths`` of up to ``most``
    others that the same persons bought within ``reach`` different products.

    ``bought`` has ``person``, ``product`` and ``at``, ``sold`` each product's ``persons``.
    A person counts less the more they have bought, and a product's neighbours
    are relative to how many persons bought it."""
    person = Window.partitionBy("person")
    near = person.orderBy("at", "product").rowsBetween(-reach, reach)
    # Lists are dealt by product before they become pairs, which takes far less room.
    lists = (bought.select("product", F.collect_list("product").over(near).alias("near"), (1 / F.sqrt(F.count("*").over(person))).alias("weight"))
             .filter("product IS NOT NULL").repartition("product"))
    pairs = (lists.select("product", F.explode("near").alias("neighbour"), "weight").filter("neighbour != product")
             .groupBy("product", "neighbour").agg(F.sum("weight").alias("weight")))
    strong = pairs.join(sold, "product").withColumn("strength", F.col("weight") / F.col("persons"))
    return (rank_within(strong, ["product"], [F.desc("strength"), F.asc("neighbour")], "place", most)
            .groupBy("product").agg(F.collect_list(F.struct("neighbour", "strength")).alias("near"))
            .select("product", F.col("near.neighbour").alias("neighbours"), F.col("near.strength").alias("strengths")))


def best_neighbours(bought: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with the largest ``score`` for each ``person``, without those that
    they have bought: ``person``, ``neighbour``, ``score`` and ``rank``."""
    # A product that the person has bought has no strength in one place.
    lists = bought.join(neighbours, "product").select(
        "person", F.concat(F.array("product"), "neighbours").alias("neighbour"),
        F.concat(F.array(F.lit(None).cast("double")), "strengths").alias("strength")).repartition("person")
    scored = (lists.select("person", F.inline(F.arrays_zip("neighbour", "strength"))).groupBy("person", "neighbour")
              .agg(F.sum("strength").alias("score"), F.count_if(F.isnull("strength")).alias("own")).filter("own = 0").drop("own"))
    return rank_within(scored, ["person"], [F.desc("score"), F.asc("neighbour")], "rank", k)


def recommendations(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For every person of ``purchases`` (``customer_unique_id``, ``product_id``, ``at``) the
    arrays ``recommended``, ``scores`` and ``best_sellers`` of ``k`` products they haven't
    bought, best first; all others if there are fewer.

    Best sellers without a score fill up what neighbours leave free.  Persons and
    products are numbered, products in the order of their ids."""
    ensure_checkpoint_dir(purchases.sparkSession)
    first = first_purchases(purchases).checkpoint()
    products = global_position(first.groupBy(PRODUCT).agg(F.count("*").alias("persons")), [F.asc(PRODUCT)], "product").checkpoint()
    people = (first.filter(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(F.count("*").alias("size"))
              .withColumn("person", F.monotonically_increasing_id()).checkpoint())
    bought = (first.join(people, PERSON).join(products, PRODUCT, "left").select("person", "product", "at").checkpoint())

    # Among the first k + n best sellers, at most n are a person's own.
    longest = people.agg(F.max("size")).first()[0] or 0
    leading = products.orderBy(F.desc("persons"), F.asc(PRODUCT)).limit(k + longest)
    leading = leading.agg(F.array_sort(F.collect_list(F.struct((-F.col("persons")).alias("order"), "product", PRODUCT))).alias("leading")).checkpoint()
    places = leading.select(F.posexplode("leading").alias("place", "at")).select("place", F.col("at.product").alias("product"))
    own = bought.join(F.broadcast(places), "product").groupBy("person").agg(F.collect_list("place").alias("own"))
    own_places = F.coalesce("own", F.array().cast("array<int>"))
    wanted = F.sequence(F.lit(0), F.least(F.size(own_places) + k, F.size("leading")) - 1)
    best_sellers = F.transform(F.slice(F.array_except(wanted, own_places), 1, k), lambda i: F.get("leading", i)[PRODUCT])

    top = (best_neighbours(bought, product_neighbours(bought, products.select("product", "persons")), k)
           .join(products.select(F.col("product").alias("neighbour"), PRODUCT), "neighbour").groupBy("person")
           .agg(F.array_sort(F.collect_list(F.struct("rank", PRODUCT, "score"))).alias("top")))
    neighbours = F.coalesce(f"top.{PRODUCT}", F.array().cast("array<string>"))
    return (people.join(own, "person", "left").join(top, "person", "left").crossJoin(F.broadcast(leading))
            .select(PERSON, neighbours.alias("neighbours"), F.col("top.score").alias("scores"), best_sellers.alias("best_sellers"))
            .select(PERSON, F.slice(F.array_distinct(F.concat("neighbours", "best_sellers")), 1, k).alias("recommended"),
                    "scores", "best_sellers"))


def dated_purchases(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Who bought which product, and when.  Repeated rows of orders and lines count once."""
    # Dealt by order, rows lose their copies and meet without being dealt again.
    dated = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"))
    return (lines.select("order_id", PRODUCT).repartition("order_id").distinct()
            .join(dated.repartition("order_id").distinct(), "order_id")
            .join(buyers.select("customer_id", PERSON), "customer_id"))


def product_recommendations(orders: DataFrame, lines: DataFrame, buyers: DataFrame, k: int = 10) -> DataFrame:
    """``k`` products that each person hasn't bought yet, ranked from 1; ``score`` is NULL
    for best sellers that fill up the list."""
    return (recommendations(dated_purchases(orders, lines, buyers), k)
            .select(PERSON, F.posexplode("recommended").alias("place", PRODUCT), "scores")
            .select(PERSON, (F.col("place") + 1).alias("rank"), PRODUCT, F.get("scores", F.col("place")).alias("score")))


def held_out_hits(sales: DataFrame, k: int = 10) -> DataFrame:
    """Each person's last partner sale against ``k`` recommended products and best
    sellers, both made from all other sales.  Persons with one sale are left out."""
    sales = sales.select("sale_id", PERSON, PRODUCT, "sold_at").distinct()
    last = sales.groupBy(PERSON).agg(F.max(F.struct("sold_at", "sale_id", PRODUCT)).alias("last"))
    history = sales.join(last.select(F.col("last.sale_id").alias("sale_id")), "sale_id", "left_anti")
    found = recommendations(history.select(PERSON, PRODUCT, F.col("sold_at").alias("at")), k)
    holds = lambda products: F.array_contains(products, F.col(PRODUCT))
    return (found.join(last.select(PERSON, f"last.{PRODUCT}"), PERSON)
            .select(PERSON, PRODUCT, "recommended", "best_sellers", holds("recommended").alias("hit"),
                    holds("best_sellers").alias("best_seller_hit")))


def hit_shares(hits: DataFrame) -> DataFrame:
    """The share of persons whose last purchase each list holds."""
    share = lambda hit: F.avg(F.col(hit).cast("double"))
    return hits.agg(F.count("*").alias("persons"), share("hit").alias("hit_share"),
                    share("best_seller_hit").alias("best_seller_hit_share"))
