"""Remove the personal data of customers who no longer order from a stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.plans.order_lines import DIMENSION_BY_NAME, SENTINEL_TEXT, derived_columns
from lodestar.session import discard, materialize
from lodestar.sources.warehouse import TableSink, publish_tables

CUT_OFF_DAY = "2020-07-01"
_CUSTOMER = DIMENSION_BY_NAME["customer_dim"]
_WAREHOUSE = DIMENSION_BY_NAME["warehouse_dim"]
# Columns of a clean line that tell who is active and where.
ACTIVITY_COLUMNS = ("customer_id", "order_date", *_WAREHOUSE.attrs)
_REMOVED = ("first_name", "last_name", "street_wh", "zipcode_wh")
_COARSENED = ("latitude", "longitude")
_SHOWN = {_CUSTOMER.name: "full_name", _WAREHOUSE.name: "street_wh"}


def redact_inactive_customers(lines: DataFrame, sink: TableSink, cut_off: str = CUT_OFF_DAY) -> DataFrame:
    """Redact names and addresses that no customer with an order since ``cut_off`` uses.

    ``lines`` (``ACTIVITY_COLUMNS``; copies do no harm) are the clean lines behind the star in
    ``sink``.  Customers without an ID count as one customer.  Members of the customer dimension lose their
    names; addresses used by inactive customers only lose street and postal code and keep whole degrees.
    Keys, facts, other columns and other members stay, and members that become equal stay apart.

    A redacted address fits no line any more and is redacted again, to the same values, so a second run
    changes nothing.  Returns every member of both dimensions as stored, and whether it is redacted.
    """
    spark = lines.sparkSession
    # One row per customer and address: a busy customer is reduced before the join.
    used = materialize(lines.groupBy("customer_id", *_WAREHOUSE.attrs).agg(F.max("order_date").alias("last_order")))
    active = used.groupBy("customer_id").agg(F.max("last_order").alias("last_order"))
    active = materialize(active.where(F.col("last_order") >= F.lit(cut_off).cast("timestamp")).select("customer_id"))
    theirs = used.join(active, used["customer_id"].eqNullSafe(active["customer_id"]), "left_semi")
    in_use = {_CUSTOMER.name: active, _WAREHOUSE.name: theirs.select(*_WAREHOUSE.attrs).distinct()}

    members, flags = {}, {}
    for spec in (_CUSTOMER, _WAREHOUSE):
        kept = in_use[spec.name].withColumn("in_use", F.lit(True))
        stored = sink.read(spark, spec.name)
        same = [stored[c].eqNullSafe(kept[c]) for c in kept.columns if c != "in_use"]
        flagged = stored.join(kept, same, "left").select(*[stored[c] for c in spec.columns], F.isnull("in_use").alias("redacted"))
        new = {c: F.lit(SENTINEL_TEXT) for c in _REMOVED if c in spec.columns} | {c: F.round(c) for c in _COARSENED if c in spec.columns}
        changed = {c: F.when(F.col("redacted"), value).otherwise(F.col(c)) for c, value in new.items()}
        # Stored apart first, as a table can't be read while it is overwritten.
        flags[spec.name] = materialize(flagged.withColumns(changed).withColumns(derived_columns(spec)))
        members[spec.name] = flags[spec.name].select(*spec.columns)
    publish_tables(members, sink)
    discard(used)
    discard(active)

    def report(spec) -> DataFrame:
        now = sink.read(spark, spec.name).select(spec.key, _SHOWN[spec.name])
        return now.join(flags[spec.name].select(spec.key, "redacted"), spec.key).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("member_key"),
            F.col(_SHOWN[spec.name]).alias("personal_text"), "redacted",
        )

    return report(_CUSTOMER).unionByName(report(_WAREHOUSE))
