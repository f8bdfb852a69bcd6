"""Synthetic shop tables with the shop's distributions, generated by Spark at any scale.

Every random draw is a hash of ``(seed, purpose, row id)``, so the output is the same whatever
the partitioning. Rows come from ``spark.range``; sampling a customer or a product is an
equi-join on a drawn dense position, never a driver-side loop or a broadcast of the table.

Distributions: customers in 20 states with weights out of 112 (WI 38, CA 12, TX 9, NY and FL 6,
IL, PA and OH 4, MI, GA, NC, NJ and VA 3, the rest 2), gender 48/48/4, registration within four
years, age 18-70, stored value Gamma(2, 50); five categories with their own cost ranges and a
1.3-2.5 markup; buyers in tiers of 20/30/50% ordering at weights 3:2:1; order status 70% Completed,
10% Pending, 10% Shipped, 5% Cancelled, 5% Returned; 1-5 distinct products per order at
40/30/15/10/5%; quantity 1-3 at 70/20/10%; a discount of up to 30% of one unit on 30% of lines;
an acquisition record for 20% of orders. Subcategories, brands and channels are those of existing
products and campaigns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.dates import as_of_date
from shopsight.functions.ranking import with_global_position
from shopsight.session import work_dir
from shopsight.sources.schemas import SCHEMAS
from shopsight.sources.tables import read_table, table_path

# State codes and their weights (out of 112).
STATES = ("CA", "NY", "TX", "FL", "IL", "PA", "OH", "MI", "GA", "NC",
          "NJ", "VA", "WA", "AZ", "MA", "TN", "IN", "MO", "MD", "WI")
STATE_WEIGHTS = (12, 6, 9, 6, 4, 4, 4, 3, 3, 3, 3, 3, 2, 2, 2, 2, 2, 2, 2, 38)

# Range of unit costs in each category.
UNIT_COSTS = {"Electronics": (50, 800), "Clothing": (10, 150), "Home": (20, 300), "Sports": (15, 200),
              "Books": (8, 40)}

ORDER_STATUSES = (("Completed", 0.70), ("Pending", 0.10), ("Shipped", 0.10),
                  ("Cancelled", 0.05), ("Returned", 0.05))
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Apple Pay", "Google Pay")
ITEMS_PER_ORDER = ((1, 0.40), (2, 0.30), (3, 0.15), (4, 0.10), (5, 0.05))
QUANTITIES = ((1, 0.7), (2, 0.2), (3, 0.1))
BUYER_TIERS = ((3, 0.2), (2, 0.3), (1, 0.5))

# Invented names for synthetic people and places.
FIRST_NAMES = ("Alex", "Blake", "Casey", "Drew", "Emery", "Finley", "Gray", "Harper", "Indy",
               "Jordan", "Kai", "Logan", "Morgan", "Noel", "Oakley", "Parker", "Quinn", "Reese",
               "Sage", "Taylor")
LAST_NAMES = ("Adams", "Brooks", "Carter", "Diaz", "Evans", "Foster", "Garcia", "Hughes",
              "Ingram", "Jensen", "Kim", "Lopez", "Miller", "Nguyen", "Ortiz", "Patel", "Reed",
              "Shaw", "Turner", "Walsh")
CITIES = ("Springfield", "Riverton", "Lakeside", "Fairview", "Georgetown", "Salem", "Madison",
          "Franklin", "Clinton", "Arlington", "Ashland", "Dover", "Milton", "Newport", "Oxford")

U53 = float(2 ** 53)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed, a purpose tag and row keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(U53)


def pick(u: Column, values) -> Column:
    """Element of ``values`` chosen uniformly by the draw ``u``; NULL if there is none."""
    if not values:
        return F.lit(None).cast("string")
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def weighted(u: Column, choices) -> Column:
    """Value chosen by cumulative weights ``choices = ((value, weight), ...)``."""
    total = float(sum(w for _, w in choices))
    expr, acc = None, 0.0
    for value, w in choices[:-1]:
        acc += w / total
        expr = (F.when(u < acc, F.lit(value)) if expr is None
                else expr.when(u < acc, F.lit(value)))
    return expr.otherwise(F.lit(choices[-1][0]))


def between(u: Column, lo: float, hi: float, scale: int = 2) -> Column:
    return F.round(F.lit(lo) + u * F.lit(hi - lo), scale)


def synth_customers(spark: SparkSession, n: int, as_of: date | str, seed: int = 42) -> DataFrame:
    """``n`` customers with unique emails, weighted states and the shop's demographics."""
    d = as_of_date(as_of)
    base = spark.range(n).withColumnRenamed("id", "i")

    def u(tag: str) -> Column:
        return uniform(seed, f"customer.{tag}", "i")

    clv = -F.lit(50.0) * F.log(F.greatest(u("clv1") * u("clv2"), F.lit(1e-300)))
    out = base.select(
        (F.col("i") + 1).alias("customer_id"),
        F.concat(F.lit("customer"), (F.col("i") + 1).cast("string"), F.lit("@example.com"))
        .alias("email"),
        pick(u("first"), FIRST_NAMES).alias("first_name"),
        pick(u("last"), LAST_NAMES).alias("last_name"),
        F.date_sub(d, F.floor(u("reg") * 4 * 365).cast("int")).alias("registration_date"),
        F.date_sub(d, (F.lit(18 * 365) + F.floor(u("age") * 52 * 365)).cast("int"))
        .alias("birth_date"),
        weighted(u("gender"), (("Male", 48), ("Female", 48), ("Other", 4))).alias("gender"),
        pick(u("city"), CITIES).alias("city"),
        weighted(u("state"), tuple(zip(STATES, STATE_WEIGHTS))).alias("state"),
        F.lit("USA").alias("country"),
        F.round(clv, 2).cast("decimal(10,2)").alias("customer_lifetime_value"),
        d.cast("timestamp").alias("created_at"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["customers"].fields])


def labels(rows: DataFrame, column: str, by: str) -> dict[str, list[str]]:
    """The distinct values of a label column for each value of another one."""
    found = (rows.filter(F.col(column).isNotNull()).groupBy(by)
             .agg(F.sort_array(F.collect_set(column)).alias("values")))
    return {r[by]: r["values"] for r in found.collect()}


def synth_products(spark: SparkSession, n: int, as_of: date | str, like: DataFrame,
                   seed: int = 42) -> DataFrame:
    """``n`` products: category, subcategory, brand and cost by category, list price by markup.

    Subcategories and brands are drawn from those that the products in ``like`` have in the category.
    """
    names = list(UNIT_COSTS)
    subcategories, brands = (labels(like, c, "category") for c in ("subcategory", "brand"))
    base = spark.range(n).withColumnRenamed("id", "i")

    def u(tag: str) -> Column:
        return uniform(seed, f"product.{tag}", "i")

    category = pick(u("category"), names)
    sub = F.coalesce(*[F.when(category == c, pick(u("sub"), subcategories.get(c))) for c in names])
    brand = F.coalesce(*[F.when(category == c, pick(u("brand"), brands.get(c))) for c in names])
    lo = F.coalesce(*[F.when(category == c, F.lit(float(UNIT_COSTS[c][0]))) for c in names])
    hi = F.coalesce(*[F.when(category == c, F.lit(float(UNIT_COSTS[c][1]))) for c in names])
    cost = F.round(lo + u("cost") * (hi - lo), 2)
    with_cat = base.select("i", category.alias("category"), sub.alias("subcategory"),
                           brand.alias("brand"), cost.alias("cost"))
    out = with_cat.select(
        (F.col("i") + 1).alias("product_id"),
        F.concat_ws(" ", "brand", "subcategory", (F.col("i") + 1).cast("string"))
        .alias("product_name"),
        "category", "subcategory", "brand",
        F.col("cost").cast("decimal(10,2)").alias("cost_price"),
        F.round(F.col("cost") * between(u("markup"), 1.3, 2.5, 6), 2).cast("decimal(10,2)")
        .alias("list_price"),
        as_of_date(as_of).cast("timestamp").alias("created_at"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["products"].fields])


def synth_campaigns(spark: SparkSession, n: int, as_of: date | str, like: DataFrame,
                    seed: int = 42) -> DataFrame:
    """``n`` campaigns starting since 2020, lasting 7-89 days, with budgets and the channels of those
    in ``like``."""
    channels = [r.channel for r in like.filter("channel is not null").select("channel").distinct()
                .orderBy("channel").collect()]
    d = as_of_date(as_of)
    start0 = F.lit("2020-01-01").cast("date")
    base = spark.range(n).withColumnRenamed("id", "i")

    def u(tag: str) -> Column:
        return uniform(seed, f"campaign.{tag}", "i")

    start = F.date_add(start0, F.floor(u("start") * (F.datediff(d, start0) + 1)).cast("int"))
    out = base.select(
        (F.col("i") + 1).alias("campaign_id"),
        F.concat(F.lit("Campaign "), (F.col("i") + 1).cast("string")).alias("campaign_name"),
        start.alias("start_date"),
        F.date_add(start, (F.lit(7) + F.floor(u("days") * 83)).cast("int")).alias("end_date"),
        between(u("budget"), 1000, 50000).cast("decimal(10,2)").alias("budget"),
        pick(u("channel"), channels).alias("channel"))
    return out.select(*[F.col(f.name).cast(f.dataType)
                        for f in SCHEMAS["marketing_campaigns"].fields])


def _positions(df: DataFrame, key: str, name: str) -> DataFrame:
    return with_global_position(df, [F.asc(key)], name=name)


def synth_orders(customers: DataFrame, n: int, as_of: date | str, seed: int = 42) -> DataFrame:
    """``n`` orders of the given customers, sampled with replacement at tier weights 3:2:1.

    A tier is drawn first (probability proportional to its customers times its weight), then a
    customer uniformly inside the tier by dense position; the order joins its customer on that
    position. Dates fall between the later of registration and 2020-01-01 and ``as_of``.
    """
    spark = customers.sparkSession
    d = as_of_date(as_of)
    people = customers.select("customer_id", "registration_date").filter(
        F.col("customer_id").isNotNull())
    tiered = people.withColumn("tier", weighted(uniform(seed, "tier", "customer_id"),
                                                BUYER_TIERS))
    ranked = with_global_position(tiered, [F.asc("tier"), F.asc("customer_id")], name="pos")
    counts = {r["tier"]: r["n"] for r in tiered.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n")).collect()}  # at most three tiers
    tiers = sorted(counts)
    offsets, acc = {}, 0
    for tier in tiers:
        offsets[tier] = acc
        acc += counts[tier]
    mass = [(tier, counts[tier] * tier) for tier in tiers]
    orders = spark.range(n).withColumnRenamed("id", "i")
    tier = weighted(uniform(seed, "order.tier", "i"), tuple(mass))
    size = F.coalesce(*[F.when(tier == t, F.lit(counts[t])) for t in tiers])
    offset = F.coalesce(*[F.when(tier == t, F.lit(offsets[t])) for t in tiers])
    drawn = orders.select("i", (offset + F.floor(uniform(seed, "order.pick", "i") * size) + 1)
                          .cast("long").alias("pos"))
    joined = drawn.join(ranked.select("pos", "customer_id", "registration_date"), "pos")
    start = F.greatest(F.coalesce("registration_date", F.lit("2020-01-01").cast("date")),
                       F.lit("2020-01-01").cast("date"))
    span = F.greatest(F.datediff(d, start) + 1, F.lit(1))
    order_date = F.date_add(start, F.floor(uniform(seed, "order.date", "i") * span).cast("int"))

    def u(tag: str) -> Column:
        return uniform(seed, f"order.{tag}", "i")

    out = joined.select(
        (F.col("i") + 1).alias("order_id"), "customer_id", order_date.alias("order_date"),
        F.when(u("noship") >= 0.1, F.date_add(order_date, (F.lit(1) + F.floor(u("ship") * 9))
                                             .cast("int"))).alias("ship_date"),
        weighted(u("status"), ORDER_STATUSES).alias("order_status"),
        between(u("shipping"), 0, 25).cast("decimal(10,2)").alias("shipping_cost"),
        pick(u("payment"), PAYMENT_METHODS).alias("payment_method"),
        order_date.cast("timestamp").alias("created_at"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_headers"].fields])


def synth_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """One to five distinct products per order at list price, with an occasional discount.

    Each order draws twice as many product positions as it needs and keeps the first distinct
    ones, then joins the products on position.
    """
    catalogue = _positions(products.select("product_id", "list_price")
                           .filter(F.col("product_id").isNotNull()), "product_id", "pos")
    n_products = products.filter(F.col("product_id").isNotNull()).count()
    k = weighted(uniform(seed, "items.count", "order_id"), ITEMS_PER_ORDER)
    draws = F.transform(F.sequence(F.lit(1), k * 2),
                        lambda j: (F.floor(uniform(seed, "items.pick", F.col("order_id"), j)
                                           * n_products) + 1).cast("long"))
    picked = orders.select("order_id", "created_at",
                           F.slice(F.array_distinct(draws), 1, k).alias("picks"))
    slots = picked.select("order_id", "created_at",
                          F.posexplode("picks").alias("slot", "pos"))
    lines = slots.join(catalogue, "pos")

    def u(tag: str) -> Column:
        return uniform(seed, f"items.{tag}", "order_id", "slot")

    discount = F.when(u("hasdisc") >= 0.7,
                      F.round(F.col("list_price") * u("disc") * F.lit(0.3), 2)).otherwise(0)
    out = lines.select(
        (F.col("order_id") * 8 + F.col("slot")).alias("order_item_id"), "order_id", "product_id",
        weighted(u("qty"), QUANTITIES).alias("quantity"),
        F.col("list_price").alias("unit_price"), discount.alias("discount_amount"),
        "created_at")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_items"].fields])


def synth_acquisitions(orders: DataFrame, campaigns: DataFrame, seed: int = 42) -> DataFrame:
    """An acquisition record with a campaign and a cost for 20% of orders."""
    pool = _positions(campaigns.select("campaign_id").filter(F.col("campaign_id").isNotNull()),
                      "campaign_id", "pos")
    n_campaigns = campaigns.filter(F.col("campaign_id").isNotNull()).count()
    chosen = orders.filter(uniform(seed, "acq.keep", "order_id") >= 0.8).select(
        "order_id", "customer_id", "order_date",
        (F.floor(uniform(seed, "acq.campaign", "order_id") * n_campaigns) + 1).cast("long")
        .alias("pos"))
    out = chosen.join(pool, "pos").select(
        F.col("order_id").alias("acquisition_id"), "customer_id", "campaign_id",
        F.col("order_date").alias("acquisition_date"),
        between(uniform(seed, "acq.cost", "order_id"), 5, 100).cast("decimal(10,2)")
        .alias("acquisition_cost"))
    return out.select(*[F.col(f.name).cast(f.dataType)
                        for f in SCHEMAS["customer_acquisition"].fields])


def synthesize_shop_data(spark: SparkSession, target: str, as_of: date | str,
                         customers: DataFrame, products: DataFrame, campaigns: DataFrame,
                         orders_per_customer: int = 5, seed: int = 42) -> DataFrame:
    """Generate a shop as large as the given dimension tables; write its six tables to ``target``.

    Orders, lines and acquisitions refer to the generated customers, products and campaigns.

    Returns ``table_name, record_count`` of what was written.
    """
    n_customers, n_products, n_campaigns = customers.count(), products.count(), campaigns.count()
    tables = {
        "customers": synth_customers(spark, n_customers, as_of, seed),
        "products": synth_products(spark, n_products, as_of, products, seed),
        "marketing_campaigns": synth_campaigns(spark, n_campaigns, as_of, campaigns, seed),
    }
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(target, name))
    orders = synth_orders(read_table(spark, target, "customers"),
                          n_customers * orders_per_customer, as_of, seed)
    orders.write.mode("overwrite").parquet(table_path(target, "order_headers"))
    written = read_table(spark, target, "order_headers")
    tables = {
        "order_items": synth_order_items(written, read_table(spark, target, "products"), seed),
        "customer_acquisition": synth_acquisitions(
            written, read_table(spark, target, "marketing_campaigns"), seed),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(target, name))
    for name in ("customers", "products", "marketing_campaigns", "order_headers", "order_items",
                 "customer_acquisition"):
        counts.append((name, read_table(spark, target, name).count()))
    return spark.createDataFrame(counts, "table_name string, record_count bigint")


def synthesize_shop_data_job(spark: SparkSession, location: str) -> DataFrame:
    """Synthesize a shop over the customers, products and campaigns stored at ``location``."""
    from shopsight.plans.jobs import AS_OF

    return synthesize_shop_data(
        spark, work_dir(spark, "synthetic"), AS_OF,
        read_table(spark, location, "customers"), read_table(spark, location, "products"),
        read_table(spark, location, "marketing_campaigns"))
