"""Analytics layer and dashboard tables, built from the staging tables.

* ``fct_sales``           sales fact at transaction grain with line value and validity flags
* ``dim_products``        product dimension with department and importance tier
* ``dim_users``           user dimension: navigation profile plus purchase totals
* ``conversion_funnel``   view -> click -> purchase at user-day grain
* ``sales_by_period``     sales by period and category with the corrected query's measures
* ``product_performance`` units, revenue, mean price and buyers per product (unsold included)
* ``top_products_per_category`` the five best products by revenue in each category
* ``sales_drilldown``       sales from the grand total down to day and category, with buyers and median price
* ``daily_visitors_approx`` / ``product_reach_approx`` HLL-sketch distinct counts for dashboards

The category tree is a fixed ten-row vocabulary and is the only broadcast side chosen here; every other
join is left to Spark's size-based planning (AQE), which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import line_value
from tidewater.functions.tiers import corrected_tier
from tidewater.functions.timeparse import utc_date
from tidewater.operators.dedup import first_per_key
from tidewater.session import run_dir

# log2 of the number of HLL sketch buckets: relative standard error about 0.8%, and small groups are
# counted (practically) exactly while the sketch is still in its coupon-list mode.
HLL_LG_K = 14
# Size of the quantile sketches of prices: a median's rank is off by less than 1%.
PRICE_SKETCH = 800


def product_lookup(stg_products: DataFrame) -> DataFrame:
    """SKU and category of each product id (the smallest SKU among products sharing the id)."""
    return first_per_key(stg_products.filter(F.col("product_id").isNotNull()).select("product_id", "sku", "category"),
                         ["product_id"], [F.col("sku")])


def fct_sales(stg_transactions: DataFrame, stg_products: DataFrame) -> DataFrame:
    """One row per staged sale with its product."""
    by_id = product_lookup(stg_products)
    # Read back from a table, the lookup lets Spark split the best sellers' partitions of the join.
    spark, path = by_id.sparkSession, run_dir(by_id.sparkSession, "product_lookup")
    by_id.write.parquet(path)
    by_id = spark.read.parquet(path)
    joined = stg_transactions.join(by_id, "product_id", "left")
    return joined.select(
        "transaction_id", "transaction_day", "user_id", "product_id", "sku", "category", "quantity", "price",
        line_value(F.col("price"), F.col("quantity")).alias("line_value"),
        (F.col("price") > 0).alias("is_priced"),
        F.coalesce(F.col("quantity") > 0, F.lit(False)).alias("is_positive"),
        F.col("sku").isNotNull().alias("known_product"),
    )


def dim_products(stg_products: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Staged products with their department (exact category match) and importance tier."""
    tree = F.broadcast(category_tree.select("category", "department"))
    return stg_products.join(tree, "category", "left").select(
        "sku", "product_id", "product_name", "category", "department",
        corrected_tier(F.col("category")).alias("category_importance"), "list_price")


def user_days(stg_logs: DataFrame) -> DataFrame:
    """One row per identified user and UTC day with events: their span, the sessions begun and events by type."""
    et = F.col("event_type")
    return (stg_logs.filter(F.col("user_id").isNotNull())
            .groupBy("user_id", utc_date("ts").alias("day"))
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count_distinct(F.when(F.col("ts") == F.col("session_start"), F.col("session_start"))).alias("sessions"),
                 F.count_if(et == "view").alias("views"), F.count_if(et == "click").alias("clicks"),
                 F.count_if(et == "purchase").alias("purchases"), F.count_if(et == "signup").alias("signups"),
                 F.count_if(et == "error").alias("errors")))


def user_profiles(days: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per user seen in ``days`` (of :func:`user_days`) or in the sales fact."""
    events = ["views", "clicks", "purchases", "signups", "errors"]
    nav = days.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("sessions").alias("sessions"),
        F.count(F.lit(1)).alias("active_days"), *[F.sum(c).alias(c) for c in events])
    buys = (fct.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_if("is_positive").alias("orders"),
                 F.sum(F.when(F.col("is_priced") & F.col("is_positive"), F.col("line_value"))).alias("spend")))
    return nav.join(buys, "user_id", "full").select(
        "user_id", "first_seen", "last_seen",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["sessions", "active_days", *events, "orders"]],
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("spend"))


def dim_users(stg_logs: DataFrame, fct: DataFrame) -> DataFrame:
    """One row per identified user seen in the logs or the sales, with a behavioural profile."""
    return user_profiles(user_days(stg_logs), fct)


def conversion_funnel(stg_logs: DataFrame) -> DataFrame:
    """Per day, user-days reaching view, then a click after the first view, then a purchase after
    that first click; with step conversion rates.

    Each step is an aggregate of the previous one's first time joined back N:1 to that step's events,
    so no user-day's events are gathered in one place and no pairs are formed.
    """
    ev = (stg_logs.filter(F.col("user_id").isNotNull())
          .select("user_id", utc_date("ts").alias("day"), "event_type", "ts"))
    keys = ["user_id", "day"]
    first_view = ev.filter(F.col("event_type") == "view").groupBy(*keys).agg(F.min("ts").alias("_view"))
    first_click = (ev.filter(F.col("event_type") == "click").join(first_view, keys, "inner")
                   .filter(F.col("ts") > F.col("_view")).groupBy(*keys).agg(F.min("ts").alias("_click")))
    bought = (ev.filter(F.col("event_type") == "purchase").join(first_click, keys, "inner")
              .filter(F.col("ts") > F.col("_click")).select(*keys).distinct())
    steps = (first_view.select("day", F.lit(1).alias("_s"))
             .unionByName(first_click.select("day", F.lit(2).alias("_s")))
             .unionByName(bought.select("day", F.lit(3).alias("_s"))))
    per_day = steps.groupBy("day").agg(
        F.count_if(F.col("_s") == 1).alias("users_view"), F.count_if(F.col("_s") == 2).alias("users_click"),
        F.count_if(F.col("_s") == 3).alias("users_purchase"))
    days = ev.select("day").distinct()
    out = days.join(per_day, "day", "left")
    v, c, p = (F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in ("users_view", "users_click", "users_purchase"))
    return out.select(
        "day", v.alias("users_view"), c.alias("users_click"), p.alias("users_purchase"),
        F.when(v != 0, c.cast("double") / v.cast("double")).alias("click_rate"),
        F.when(c != 0, p.cast("double") / c.cast("double")).alias("purchase_rate"))


def period_start(day, period: str):
    """First day of the period holding ``day``: 'day', 'week' (Monday) or 'month'."""
    if period == "day":
        return day
    if period in ("week", "month"):
        return F.trunc(day, period)
    raise ValueError(f"unknown period {period!r}")


def sales_by_period(fct: DataFrame, period: str = "month") -> DataFrame:
    """Positive-quantity sales per period and product category, with the corrected query's measures.

    The fact already carries the staged category of its SKU, which is the dimension's category.
    """
    priced = F.col("price") > 0
    rows = fct.filter(F.col("quantity") > 0)
    g = rows.groupBy(period_start(F.col("transaction_day"), period).alias("period_start"), "category").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.when(priced, F.col("line_value"))).alias("_value"),
        F.sum(F.when(priced, F.col("quantity"))).alias("_pq"))
    value = F.coalesce(F.col("_value").cast("double"), F.lit(0.0))
    return g.select("period_start", "category", F.col("total_quantity").cast("bigint"),
                    value.alias("total_value"),
                    F.when(F.coalesce(F.col("_pq"), F.lit(0)) > 0, value / F.col("_pq").cast("double"))
                    .otherwise(F.lit(0.0)).alias("avg_ticket"))


def product_performance(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Per product: sales, units, revenue, mean priced unit price and distinct buyers (0 when unsold)."""
    priced = F.col("price") > 0
    per_sku = (fct.filter((F.col("quantity") > 0) & F.col("sku").isNotNull())
               .groupBy("sku")
               .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"),
                    F.sum(F.when(priced, F.col("line_value"))).alias("_revenue"),
                    F.sum(F.when(priced, F.col("quantity"))).alias("_pq"),
                    F.count_distinct("user_id").alias("buyers")))
    out = dim.select("sku", "product_name", "category").join(per_sku, "sku", "left")
    revenue = F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0))
    return out.select(
        "sku", "product_name", "category",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        revenue.alias("revenue"),
        F.when(F.coalesce(F.col("_pq"), F.lit(0)) > 0, revenue / F.col("_pq").cast("double")).alias("mean_price"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"))


def top_products_per_category(performance: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue per category (ties: smaller SKU).

    ``row_number() <= k`` is planned with a partial WindowGroupLimit, so each map task forwards at
    most ``k`` rows per category and a large category never gathers in one task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("sku").asc())
    return (performance.filter(F.col("category").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "sku", "product_name", "revenue"))


def _distinct_estimate(col: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def daily_visitors_approx(stg_logs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct identified visitors per UTC day.

    HLL sketches are built per task and merged after the shuffle, so a day's visitors never gather in
    one place; keeping ``hll_sketch_agg`` results instead of estimates allows rollups over days.
    """
    return (stg_logs.filter(F.col("user_id").isNotNull())
            .groupBy(utc_date("ts").alias("day"))
            .agg(_distinct_estimate("user_id", lg_k).alias("visitors")))


def product_reach_approx(stg_logs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per product: approximate distinct viewers and the exact number of identified views."""
    return (stg_logs.filter((F.col("event_type") == "view") & F.col("user_id").isNotNull()
                            & F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(_distinct_estimate("user_id", lg_k).alias("viewers"),
                 F.count(F.lit(1)).cast("bigint").alias("views")))


def sales_drilldown(fct: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of units by day, month and in all, each by category, department and in all.

    Buyers and median prices can't be added up from one level to the next, so the finest level keeps sketches of them,
    and all nine levels merge those: sales are read and shuffled once. Revenue counts priced sales only.
    """
    sales = fct.filter("is_positive").select("sku", "transaction_day", "user_id", "quantity", "price", "line_value")
    # Sales meet the products as one row for each product and day, so best sellers make no large partition of the join.
    price = F.when(F.col("price") > 0, F.col("price").cast("double"))
    daily = sales.groupBy("sku", "transaction_day").agg(
        F.sum("quantity").alias("units"), F.sum(F.when(F.col("price") > 0, F.col("line_value"))).alias("revenue"),
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("buyers"), F.kll_sketch_agg_double(price, PRICE_SKETCH).alias("prices"))
    finest = daily.join(products.select("sku", "category", "department"), "sku", "left").withColumn("month", F.trunc("transaction_day", "month"))
    times = {"day": ["transaction_day", "month"], "month": ["month"], "all": []}
    groups = {"category": ["department", "category"], "department": ["department"], "all": []}
    levels = finest.groupingSets([[*t, *g] for t in times.values() for g in groups.values()], "transaction_day", "month", "department", "category")

    def level(finer: str, coarser: str, names: tuple[str, str]) -> Column:
        return F.when(F.grouping(finer) == 0, names[0]).when(F.grouping(coarser) == 0, names[1]).otherwise("all")

    found = levels.agg(
        level("transaction_day", "month", ("day", "month")).alias("time_level"), level("category", "department", ("category", "department")).alias("product_level"),
        F.sum("units").alias("units"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"), F.kll_merge_agg_double("prices").alias("prices"))
    median = F.when(F.kll_sketch_get_n_double("prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
    return found.select(
        "time_level", F.coalesce("transaction_day", "month").alias("period_start"), "product_level", "department", "category",
        "units", "revenue", "buyers", median.alias("median_price"))
