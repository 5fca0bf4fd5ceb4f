"""Find the combinations of order attributes in which deliveries are late far more often than usual."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.plans.reports import ratio

ATTRIBUTES = (
    "shipping_mode", "market", "shipping_region", "shipping_country", "shipping_city",
    "customer_segment", "department_name", "category_name", "product_name", "payment_type",
)
MOST_CONDITIONS = 3
# A hotspot holds at least one line in SMALLEST_PART, and its late share lies at least
# one in SMALLEST_RISE above that of every broader segment.
SMALLEST_PART = 100
SMALLEST_RISE = 20


def late_delivery_hotspots(current: DataFrame) -> DataFrame:
    """Segments of one to three attribute values whose late share stands out from all broader ones.

    ``current``: stored lines with ``ATTRIBUTES`` (never NULL) and ``is_late``; lines where that is NULL don't count.
    A broader segment has one condition fewer; with a single condition it is all lines.  Shares are
    compared as exact fractions.  Attributes without a condition are NULL.

    A segment can't hold more lines than any of its values, so rare values are merged before segments are
    counted.  At most SMALLEST_PART values per attribute are frequent, which bounds what reaches the
    driver, and as many segments per set of attributes, which bounds the comparison.
    """
    lines = current.where("is_late IS NOT NULL").select(*ATTRIBUTES, (F.col("is_late") == 1).cast("long").alias("late"))
    total = lines.count()
    enough = F.col("lines") * SMALLEST_PART >= total
    singles = lines.groupingSets([[F.col(a)] for a in ATTRIBUTES], *ATTRIBUTES).agg(F.count("late").alias("lines"))
    frequent = singles.where(enough).collect()
    values = {a: [row[a] for row in frequent if row[a] is not None] for a in ATTRIBUTES}
    merged = lines.select("late", *[F.when(F.col(a).isin(values[a]), F.col(a)).alias(a) for a in ATTRIBUTES])
    merged = merged.groupBy(*ATTRIBUTES).agg(F.count("late").alias("n"), F.sum("late").alias("late"))

    sets = [list(s) for size in range(MOST_CONDITIONS + 1) for s in combinations(ATTRIBUTES, size)]
    segments = merged.groupingSets([[F.col(a) for a in s] for s in sets], *ATTRIBUTES).agg(
        F.sum("n").alias("lines"), F.sum("late").alias("late_lines"),
        (len(ATTRIBUTES) - F.bit_count(F.grouping_id())).alias("conditions"),
    )
    # Groups of merged rare values have fewer values than conditions.
    given = sum(F.col(a).isNotNull().cast("int") for a in ATTRIBUTES)
    key = F.array(*ATTRIBUTES)
    segments = segments.where(enough & (given == F.col("conditions"))).withColumn("segment", key)

    without = [F.when(F.col(a).isNotNull(), F.array(*[F.lit(None).cast("string") if b == a else F.col(b) for b in ATTRIBUTES])) for a in ATTRIBUTES]
    narrow = segments.select("*", F.explode(F.array_compact(F.array(*without))).alias("broader"))
    broad = segments.select(F.col("segment").alias("broader"), F.col("lines").alias("all_lines"), F.col("late_lines").alias("all_late"))
    n, late, all_n, all_late = (F.col(c).cast("decimal(17,0)") for c in ("lines", "late_lines", "all_lines", "all_late"))
    rises = (late * all_n - all_late * n) * SMALLEST_RISE >= n * all_n
    found = narrow.join(broad, "broader").groupBy(*ATTRIBUTES, "lines", "late_lines").agg(
        F.bool_and(rises).alias("rises"), F.max(ratio(F.col("all_late"), F.col("all_lines"))).alias("broader_share")
    )
    late_share = ratio(F.col("late_lines"), F.col("lines")).alias("late_share")
    return found.where("rises").select(*ATTRIBUTES, "lines", "late_lines", late_share, "broader_share")
