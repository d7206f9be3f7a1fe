"""Map the generic ``events`` feed onto log-line activity rows.

The feed has no product, so a stand-in is derived from its own columns: the action from ``event_type``, the visitor from
``user_id`` and the product from the ``k`` field of the JSON ``props``
(ten products).  Rows without a time or without ``k`` are dropped.  The
time is read as UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import parsing as P
from clickpulse.functions.numeric import floor_div

PRODUCTS = 10


def events_as_activity(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    ms = floor_div(micros, 1000)
    k = F.get_json_object(F.col("props"), "$.k").try_cast("int")
    action = (
        F.when(F.col("event_type") == "view", F.lit("page_view"))
        .when(F.col("event_type") == "click", F.lit("add_to_cart"))
        .otherwise(F.coalesce(F.col("event_type"), F.lit("")))
    )
    return (
        events.where(F.col("ts").isNotNull())
        .select(*[F.col(c) for c in keep], ms.alias("ms"), "event_id", "event_type", "user_id", k.alias("_k"))
        .where(F.col("_k").isNotNull())
        .select(
            *[F.col(c) for c in keep],
            P.hour_bucket(F.col("ms")).alias("timestamp_hour"),
            action.alias("action"),
            # The feed doesn't say where a visitor came from or which page it was.
            *(F.lit("").alias(name) for name in ("referrer", "prevPage", "page")),
            F.coalesce(F.concat(F.lit("Visitor-"), F.col("user_id").cast("string")), F.lit("")).alias("visitor"),
            F.concat(F.lit("Product-"), (F.col("_k") % PRODUCTS).cast("string")).alias("product"),
        )
    )
