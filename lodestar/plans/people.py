"""Records of one person under several IDs, joined despite single spelling errors.

Records that may differ in one way get an equal key: letters of a name in sorted order for swapped
ones, a street without one letter for a lost one, an initial for a shortened name.  Each key links its
records to one of them, never all pairs, and linked records form a person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.graph import connected_components
from lodestar.session import materialize

_UNKNOWN = "-1"
FIELDS = ("first_name", "last_name", "street", "city", "zipcode")


def _without_one_letter(text: Column) -> Column:
    n = F.length(text)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n)))


def resolve_people(records: DataFrame) -> DataFrame:
    """Group records by person: record_id and person_id, the smallest record_id of the group.

    ``records``: record_id and the text columns of ``FIELDS``.  Two records are linked if all
    fields agree but for one error: two letters swapped in the last name, a letter missing from the street, the
    first name cut to its initial, or an unknown postal code.  Letter case never matters.  An unknown
    field (NULL, empty or '-1') is no sign of a match, so a record without a name or street stays alone.
    An initial that fits several people of one address joins none of them.
    """
    first, last, street, city, zipcode = (F.lower(F.trim(c)) for c in FIELDS)
    known = records.select("record_id", first.alias("first"), last.alias("last"), street.alias("street"), city.alias("city"), zipcode.alias("zip"))
    for c in ("first", "last", "street", "city"):
        known = known.where(F.col(c).isNotNull() & ~F.col(c).isin("", _UNKNOWN))
    # Unknown postal codes take part in the last rule only.
    coded = F.coalesce(~F.col("zip").isin("", _UNKNOWN), F.lit(False))
    known = materialize(known.withColumn("coded", coded))
    full = known.where("coded")
    letters = F.array_join(F.array_sort(F.split("last", "")), "").alias("key")
    whole = F.lit(True).alias("whole")

    swapped = full.select("record_id", F.concat_ws("\n", F.lit("last"), "first", letters, "street", "city", "zip").alias("key"), whole)
    ways = F.explode(F.concat(F.array(F.struct(F.col("street").alias("s"), whole)), F.transform(F.array_distinct(_without_one_letter(F.col("street"))), lambda s: F.struct(s.alias("s"), F.lit(False).alias("whole")))))
    lost = full.select("record_id", "first", "last", "city", "zip", ways.alias("w"))
    lost = lost.select("record_id", F.concat_ws("\n", F.lit("street"), "first", "last", "w.s", "city", "zip").alias("key"), "w.whole")
    uncoded = known.select("record_id", F.concat_ws("\n", F.lit("zip"), "first", "last", "street", "city").alias("key"), (~F.col("coded")).alias("whole"))

    # A key counts if some record bears it as it stands: others then link to that one.
    keys = materialize(swapped.unionByName(lost).unionByName(uncoded))
    hubs = keys.where("whole").groupBy("key").agg(F.min("record_id").alias("hub"))
    edges = keys.join(hubs, "key").where("record_id <> hub").select(F.col("record_id").alias("src"), F.col("hub").alias("dst"))

    place = ["last", "street", "city", "zip"]
    initial = F.substring("first", 1, 1)
    named = full.groupBy(*place, initial.alias("initial")).agg(
        F.min(F.when(F.length("first") > 1, F.col("first"))).alias("name"),
        F.max(F.when(F.length("first") > 1, F.col("first"))).alias("other"),
        F.min(F.when(F.length("first") > 1, F.col("record_id"))).alias("hub"),
    )
    cut = full.where(F.length("first") == 1).withColumn("initial", F.col("first")).join(named.where("name = other"), [*place, "initial"])
    edges = edges.unionByName(cut.select(F.col("record_id").alias("src"), F.col("hub").alias("dst")))
    groups = connected_components(records.select(F.col("record_id").alias("id")), edges)
    return groups.select(F.col("id").alias("record_id"), F.col("component").alias("person_id"))
