"""Products to recommend to each customer, learned from all customers' orders.

The score of a product for a customer is the learned chance of buying it next: the customer's
share of orders in the product's category, drawn towards that of all customers the fewer orders there
are, times the product's share of its category. Within a category, and among all categories that a customer never bought from,
this follows the order of popularity. So the best products lie at the top of a few ranked lists,
which end as soon as enough products are new to the customer; no other pairs are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.orders import current_rows
from orderlake.operators.ranking import global_row_number, top_k_per_group
from orderlake.session import checkpoint_root

PER_CUSTOMER = 10
#: How many orders of one's own weigh as much as everybody's habits.
PRIOR_ORDERS = 10.0


def known_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders whose customer and product have a current row: order_id, customer_id, product_id, _ingestion_time."""
    columns = ["customer_id", "product_id", "_ingestion_time"]
    return (current_rows(orders, "orders", columns).select("order_id", *columns)
            .join(customers.where("customer_id is not null").select("customer_id").distinct(), "customer_id", "left_semi")
            .join(products.where("product_id is not null").select("product_id").distinct(), "product_id", "left_semi"))


def recommended_products(bought: DataFrame, products: DataFrame, per_customer: int = PER_CUSTOMER,
                         prior_orders: float = PRIOR_ORDERS) -> DataFrame:
    """Per customer of `bought` (customer_id, product_id) the best products that they have not ordered.

    Columns: customer_id, rank from 1, product_id and score. `products` holds the current products (product_id, category).
    Products without orders count as ordered once, so they can be recommended, too. Equal scores go by product_id.
    """
    checkpoint_root(bought.sparkSession)
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    catalogue = (products.select("product_id", F.lower(F.trim(F.coalesce("category", F.lit("")))).alias("category"))
                 .join(sold, "product_id", "left").withColumn("sold", F.coalesce("sold", F.lit(0)) + 1))
    ranked = global_row_number(catalogue, [F.desc("sold"), F.asc("product_id")], "place")
    # Places within a category come from the numbers of its products at earlier places.
    ranked = ranked.withColumn("category_place", F.row_number().over(Window.partitionBy("category").orderBy("place"))).checkpoint()
    shares = ranked.groupBy("category").agg(F.sum("sold").alias("category_sold"))
    all_sold = ranked.agg(F.sum("sold")).first()[0] or 1

    mine = bought.join(ranked.select("product_id", "category"), "product_id").checkpoint()
    own = mine.select("customer_id", "product_id").distinct()
    needed = own.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))
    habits = mine.groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("in_category"))
    orders = mine.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))

    def top(lists: DataFrame, place: str, *keys: str) -> DataFrame:
        """The first products of each list, as many as it takes to find enough new ones."""
        places = lists.select("customer_id", *keys, F.explode(F.sequence(F.lit(1).cast("long"), F.col("owned") + per_customer)).alias("at"))
        listed = ranked.select("product_id", *keys, F.col(place).cast("long").alias("at"))
        return places.join(listed, [*keys, "at"]).select("customer_id", "product_id")

    candidates = (top(needed, "place").unionByName(top(habits.join(needed, "customer_id"), "category_place", "category")).distinct()
                  .join(own, ["customer_id", "product_id"], "left_anti"))
    scored = (candidates.join(ranked.select("product_id", "category", "sold"), "product_id").join(shares, "category")
              .join(orders, "customer_id").join(habits, ["customer_id", "category"], "left"))
    habit = (F.coalesce("in_category", F.lit(0)) + prior_orders * F.col("category_sold") / F.lit(all_sold)) / (F.col("orders") + prior_orders)
    scored = scored.select("customer_id", "product_id", (habit * F.col("sold") / F.col("category_sold")).alias("score"))
    best = top_k_per_group(scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], per_customer)
    return best.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def hit_rates(orders: DataFrame, products: DataFrame, per_customer: int = PER_CUSTOMER) -> DataFrame:
    """How often recommendations learned without each customer's latest order hold its product, beside random ones.

    One row: `customers` whose left-out product is new to them and who keep an earlier order, `hit_rate`, and
    `random_rate`, the share that as many products drawn at random from those not ordered would hit.
    """
    checkpoint_root(orders.sparkSession)
    order = F.struct("_ingestion_time", "order_id")
    last = orders.groupBy("customer_id").agg(F.max_by(F.struct("order_id", "product_id"), order).alias("l")).select("customer_id", "l.*").checkpoint()
    kept = orders.join(last.select("order_id"), "order_id", "left_anti").select("customer_id", "product_id").checkpoint()
    owned = kept.distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))
    asked = (last.select("customer_id", "product_id").join(kept, ["customer_id", "product_id"], "left_anti").join(owned, "customer_id"))
    found = recommended_products(kept, products, per_customer).select("customer_id", "product_id", F.lit(1.0).alias("hit"))
    return asked.join(found, ["customer_id", "product_id"], "left").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.coalesce("hit", F.lit(0.0))).alias("hit_rate"),
        F.avg(F.least(F.lit(1.0), per_customer / (F.lit(products.count()) - F.col("owned")))).alias("random_rate"))
