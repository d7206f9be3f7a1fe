"""What purchases tell: through which referrer buyers came, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.numeric import floor_div

INTERNAL = "Internal"
_BLOCK_MS = 3_600_000


def purchases_by_referrer(activity: DataFrame) -> DataFrame:
    """Purchases and buyers per product and the referrer of the buyer's latest arrival at the site.

    Lines are first reduced to a row for each visitor and millisecond.  The latest
    arrival is then looked for within an hour, and only hours are put in order over
    a visitor's whole time, so a visitor with very many lines is no single task's work.
    """
    block = floor_div(F.col("ms"), _BLOCK_MS).alias("block")
    moments = activity.groupBy("visitor", "ms", block).agg(
        F.min(F.when(F.col("referrer") != INTERNAL, F.col("referrer"))).alias("arrival"), F.max(F.col("action") == "purchase").alias("bought")
    )
    so_far = Window.partitionBy("visitor", "block").orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("visitor").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = moments.withColumn("latest", F.last("arrival", ignorenulls=True).over(so_far)).where("bought")
    hours = moments.groupBy("visitor", "block").agg(F.max_by("arrival", F.when(F.col("arrival").isNotNull(), F.col("ms"))).alias("last"))
    carried = hours.select("visitor", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    credited = within.join(carried, ["visitor", "block"]).select("visitor", "ms", F.coalesce("latest", "carried").alias("referrer"))
    bought = activity.where(F.col("action") == "purchase").groupBy("visitor", "ms", "product").agg(F.count(F.lit(1)).alias("n"))
    per_buyer = bought.join(credited, ["visitor", "ms"]).groupBy("product", "referrer", "visitor").agg(F.sum("n").alias("n"))
    return per_buyer.groupBy("product", "referrer").agg(F.sum("n").alias("purchase_count"), F.count(F.lit(1)).alias("buyers"))


def products_bought_together(activity: DataFrame) -> DataFrame:
    """Pairs of products with the number of visitors who bought both, and who bought each.

    Visitors who bought the same products count as one basket, so pairs are only
    made once for each different basket.
    """
    bought = activity.where(F.col("action") == "purchase").select("visitor", "product").distinct()
    baskets = bought.groupBy("visitor").agg(F.sort_array(F.collect_set("product")).alias("basket"))  # the catalogue at most
    alike = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    first = alike.select("basket", "n", F.posexplode("basket").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"), "n")
    both = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("buyers_both"))
    buyers = first.groupBy(F.col("product_a").alias("product")).agg(F.sum("n").alias("buyers"))
    named = lambda side: buyers.select(F.col("product").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}"))
    return both.join(named("a"), "product_a").join(named("b"), "product_b").select(
        "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b"
    )
