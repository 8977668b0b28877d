"""Questions of the marketing team: when buyers return, what brought them, how prices compare with the list, which
products go together and which users are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.jsonpaths import string_at
from tidewater.functions.money import line_value
from tidewater.operators.asof import latest_before
from tidewater.operators.once import with_computed
from tidewater.operators.segments import group_centres, nearest

#: Products recommended beside each one.
RELATED = 10
#: What makes up a user's profile, and the number of segments that users fall into.
PROFILE = ["sessions", "active_days", "views", "clicks", "purchases", "orders", "spend"]
SEGMENTS = 5


def repeat_purchase_intervals(stg_transactions: DataFrame) -> DataFrame:
    """Days since the buyer's sale before, for each staged sale of units to a known buyer that has one.

    Sales are ordered within each day, and only a day's last sale is carried on to the next, so that a heavy buyer's
    sales aren't sorted in one task.
    """
    order = ["transaction_ts", "transaction_id"]
    sales = stg_transactions.filter((F.col("quantity") > 0) & F.col("user_id").isNotNull()).select("user_id", "transaction_day", *order)
    sale = F.struct(*order, "transaction_day")
    same_day = F.lag(sale).over(Window.partitionBy("user_id", "transaction_day").orderBy(*order))
    last = sales.groupBy("user_id", "transaction_day").agg(F.max(sale).alias("last"))
    carried = last.select(
        "user_id", "transaction_day", F.lag("last").over(Window.partitionBy("user_id").orderBy("transaction_day")).alias("carried")
    )
    found = sales.withColumn("before", same_day).join(carried, ["user_id", "transaction_day"])
    return found.withColumn("before", F.coalesce("before", "carried")).filter("before is not null").select(
        "user_id", "transaction_id", F.col("before.transaction_id").alias("previous_transaction_id"), "transaction_day",
        F.date_diff("transaction_day", "before.transaction_day").alias("days"),
    )


def revenue_by_channel(stg_transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly sales, buyers and revenue by the ``ref`` of the buyer's latest visit before each priced sale.

    The channel is null for guests and for buyers without such a visit.
    """
    sales = stg_transactions.filter("quantity > 0 and price > 0").select(
        "user_id", F.col("transaction_ts").alias("ts"), F.trunc("transaction_day", "month").alias("period_start"),
        line_value(F.col("price"), F.col("quantity")).alias("value"),
    )
    visits = with_computed(events.filter("user_id is not null and props is not null").select("user_id", "ts", "event_id", "props"), _p=F.expr("try_parse_json(props)"))
    visits = visits.select("user_id", "ts", "event_id", F.expr(string_at("_p", "$.ref")).alias("channel")).filter("channel is not null")
    credited = latest_before(sales, visits, key="user_id", at="ts", tie="event_id", value="channel")
    return credited.groupBy("period_start", "channel").agg(
        F.count("*").alias("sales"), F.count_distinct("user_id").alias("buyers"), F.sum("value").cast("double").alias("revenue")
    )


def list_price_periods(prices: DataFrame) -> DataFrame:
    """(sku, list_price, since, until) from one price for each SKU and drop day; until is the day of the next price."""
    following = F.lead("ingest_date").over(Window.partitionBy("sku").orderBy("ingest_date"))
    return prices.select("sku", "list_price", F.col("ingest_date").alias("since"), following.alias("until"))


def sales_vs_list_price(fct_sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Price of each sale of a known product beside the list price that was valid on its day; null before the first."""
    sales = fct_sales.filter("is_positive and sku is not null").select("transaction_id", "transaction_day", "sku", "price")
    periods = periods.withColumnRenamed("sku", "of")
    valid = (F.col("sku") == F.col("of")) & (F.col("transaction_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("transaction_day") < F.col("until")))
    ratio = F.when(F.col("list_price") != 0, F.col("price").cast("double") / F.col("list_price").cast("double"))
    return sales.join(periods, valid, "left").select("transaction_id", "transaction_day", "sku", "price", "list_price", ratio.alias("price_ratio"))


def product_buyers(fct_sales: DataFrame) -> DataFrame:
    """(user_id, sku) for each product that a known user bought, however often."""
    return fct_sales.filter("is_positive and user_id is not null and sku is not null").select("user_id", "sku").distinct()


def related_products(buyers: DataFrame) -> DataFrame:
    """For each product the ten that share most of its buyers, by the share of users of either who bought both.

    ``buyers`` (of :func:`product_buyers`) is read several times, so it should be a written table. Related products have
    two buyers in common at least. So the user with the most products needs to form no pairs: another one forms each
    pair that counts, and the two products tell by themselves whether that user bought both.
    """
    most = buyers.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    busiest = F.col("user_id") == (most.user_id if most else None)
    products = buyers.groupBy("sku").agg(F.count("*").alias("buyers"), F.max(busiest.cast("int")).alias("busiest"))
    bought = buyers.filter(~busiest).join(products.filter("buyers > 1"), "sku").select("user_id", F.struct("sku", "buyers", "busiest").alias("one"))
    others = bought.withColumnRenamed("one", "other")
    pairs = bought.join(others, "user_id").filter("one.sku < other.sku").groupBy("one", "other").agg(F.count("*").alias("shared"))
    pairs = pairs.withColumn("shared_buyers", F.expr("shared + one.busiest * other.busiest")).filter("shared_buyers > 1")
    both = pairs.withColumn("side", F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))))
    rated = both.select(
        F.col("side.one.sku").alias("sku"), F.col("side.other.sku").alias("related_sku"), "shared_buyers",
        (F.col("shared_buyers") / (F.col("one.buyers") + F.col("other.buyers") - F.col("shared_buyers"))).alias("strength"),
    )
    best = Window.partitionBy("sku").orderBy(F.desc("strength"), F.desc("shared_buyers"), "related_sku")
    ranked = rated.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= RELATED)
    return ranked.select("sku", "rank", "related_sku", "shared_buyers", "strength")


def user_profiles_scaled(dim_users: DataFrame) -> DataFrame:
    """user_id, spend and the profile of each user: logarithms of its measures with mean 0 and deviation 1.

    Measures that are equal for all users are left out.
    """
    logs = dim_users.select("user_id", F.col("spend").alias("spent"), *(F.log1p(c).alias(c) for c in PROFILE))
    spread = [f(c).alias(f"{name}_{c}") for c in PROFILE for name, f in (("mean", F.avg), ("deviation", F.stddev_pop), ("least", F.min), ("most", F.max))]
    known = logs.agg(*spread).first()
    varied = [c for c in PROFILE if known[f"least_{c}"] != known[f"most_{c}"]]
    scaled = [((F.col(c) - known[f"mean_{c}"]) / known[f"deviation_{c}"]).alias(f"scaled_{c}") for c in varied]
    return logs.select("user_id", F.col("spent").alias("spend"), *scaled)


def user_segments(profiles: DataFrame) -> DataFrame:
    """Each user's segment of users with similar profiles, from 1 for the highest mean spend to 5 at most.

    ``profiles`` (of :func:`user_profiles_scaled`) is read several times, so it should be a written table.
    """
    columns = [c for c in profiles.columns if c.startswith("scaled_")]
    centres = group_centres(profiles, columns, SEGMENTS) if columns else []
    if not len(centres):
        return profiles.select("user_id", F.lit(1).alias("segment"))
    placed = profiles.select("user_id", "spend", nearest(columns, centres)["group"].alias("group"))
    spends = placed.groupBy("group").agg(F.avg("spend").alias("spend")).orderBy(F.desc("spend"), "group").collect()
    numbers = F.create_map(*(F.lit(x) for number, r in enumerate(spends, 1) for x in (r.group, number)))
    return placed.select("user_id", numbers[F.col("group")].alias("segment"))
