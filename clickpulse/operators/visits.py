"""What visitors do over time: sessions and the way from a page view to a purchase.

One visitor, such as the empty one, may hold a large share of all lines.  Lines
are therefore summed per stretch of time, or per product and visitor, before
anything is put in order or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import metrics as M
from clickpulse.functions.numeric import floor_div

_WIDE = "decimal(20,0)"  # holds the difference of any two BIGINT times


def visitor_sessions(activity: DataFrame, timeout_ms: int) -> DataFrame:
    """One row per session: a visitor's lines without a gap of more than ``timeout_ms``.

    Lines in a block of ``timeout_ms + 1`` milliseconds are never further apart
    than the timeout, so sessions only begin between blocks, and a window over
    one row per visitor and block finds them.
    """
    cells = activity.groupBy("visitor", floor_div(F.col("ms"), timeout_ms + 1).alias("block"), "product").agg(
        F.min(F.struct("ms", "referrer")).alias("entry"), F.max("ms").alias("last"), *M.action_count_aggs()
    )
    blocks = cells.groupBy("visitor", "block").agg(F.min("entry.ms").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("visitor").orderBy("block")
    gap = F.col("first").cast(_WIDE) - F.lag("last").over(in_order).cast(_WIDE)
    starts = blocks.withColumn("start", F.when(F.coalesce(gap > timeout_ms, F.lit(True)), F.col("first")))
    placed = starts.select("visitor", "block", F.max("start").over(in_order).alias("session_start"))
    per_product = (
        cells.join(placed, ["visitor", "block"])
        .groupBy("visitor", "session_start", "product")
        .agg(F.min("entry").alias("entry"), F.max("last").alias("last"), *M.sum_count_aggs())
    )
    return per_product.groupBy("visitor", "session_start").agg(
        F.max("last").alias("session_end"),
        F.min("entry")["referrer"].alias("entry_referrer"),
        F.count(F.lit(1)).alias("products"),
        *M.sum_count_aggs(),
    )


def purchase_funnel(activity: DataFrame) -> DataFrame:
    """Per product, visitors who viewed it, then put it in the cart, then bought it.

    A step counts if it comes at the same time as the step before it, or later.
    ``all_buyers`` bought the product whatever they did before.
    """
    ms, pair = F.col("ms"), ["product", "visitor"]
    seen = activity.groupBy(*pair).agg(
        F.min(F.when(F.col("action") == "page_view", ms)).alias("first_view"),
        F.max(F.when(F.col("action") == "purchase", ms)).alias("last_purchase"),
    )
    carts = activity.where(F.col("action") == "add_to_cart").select(
        F.col("product").alias("cart_product"), F.col("visitor").alias("cart_visitor"), ms.alias("cart")
    )
    follows = (
        (F.col("product") == F.col("cart_product"))
        & (F.col("visitor") == F.col("cart_visitor"))
        & (F.col("cart") >= F.col("first_view"))
    )
    # An inner join can split a pair with very many cart times; a left join couldn't.
    first_carts = carts.distinct().join(seen, follows).groupBy(*pair).agg(F.min("cart").alias("first_cart"))
    steps = seen.join(first_carts, pair, "left")
    return steps.groupBy("product").agg(
        F.count("first_view").alias("viewers"),
        F.count("first_cart").alias("carters"),
        F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias("buyers"),
        F.count("last_purchase").alias("all_buyers"),
    )


def return_delays(sessions: DataFrame) -> DataFrame:
    """Per visitor, the number of sessions and the least, median and greatest time between one and the next."""
    in_order = Window.partitionBy("visitor").orderBy("session_start")
    delay = F.col("session_start").cast(_WIDE) - F.lag("session_end").over(in_order).cast(_WIDE)
    delays = sessions.select("visitor", delay.cast(_WIDE).alias("delay"))
    place = F.row_number().over(Window.partitionBy("visitor").orderBy(F.col("delay").asc_nulls_last()))
    n = F.count("delay").over(Window.partitionBy("visitor"))
    placed = delays.withColumn("median", F.when(place == floor_div(n + 1, 2), F.col("delay")))
    return placed.groupBy("visitor").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("delay").alias("min_delay_ms"),
        F.max("median").alias("median_delay_ms"), F.max("delay").alias("max_delay_ms"),
    )
