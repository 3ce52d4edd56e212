"""The JSON truck position feed: typed positions, rejects, and the feed's text format.

A value is ``{ "truckId": "...", "location": "lat,lon" }``.  Parsing uses
Spark's variant type, so field types are checked without a fixed schema:
truckId must be a non-empty JSON string and location a string of exactly two
plain decimal numbers (optional ASCII '-', digits, optional '.' and digits),
latitude within [-90, 90] and longitude within [-180, 180].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.functions.cities import strip_unicode_space
from haulage.operators.validation import first_failure
from haulage.sources.topics import distinct_records

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
POSITION_COLUMNS = ["partition", "offset", "ts", "truckId", "latitude", "longitude"]


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parsed_positions(position_feed: DataFrame) -> DataFrame:
    """Every record once with truckId, latitude, longitude and a reject ``reason``."""
    recs = distinct_records(position_feed.select("partition", "offset", "ts", "value"))
    v = F.try_parse_json("value")
    # The parser stops after the first JSON value.  Text after it shows when the
    # value stands inside an array and inside an object.
    listed = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    ended = F.try_parse_json(F.concat(F.lit('{"v":'), "value", F.lit(',"end":true}')))
    alone = (
        F.variant_get(listed, "$[0]", "variant").isNotNull()
        & F.variant_get(listed, "$[1]", "variant").isNull()
        & F.variant_get(ended, "$.end", "variant").isNotNull()
    )
    tid = F.variant_get(v, "$.truckId", "variant")
    loc = F.variant_get(v, "$.location", "variant")
    recs = recs.select(
        "partition",
        "offset",
        "ts",
        F.col("value").isNull().alias("_null"),
        F.coalesce(_json_type(v).startswith("OBJECT") & alone, F.lit(False)).alias("_obj"),
        (_json_type(tid) == "STRING").alias("_tid_str"),
        F.variant_get(v, "$.truckId", "string").alias("truckId"),
        (_json_type(loc) == "STRING").alias("_loc_str"),
        F.split(F.variant_get(v, "$.location", "string"), ",", -1).alias("_parts"),
    )
    lat_txt = strip_unicode_space(F.try_element_at("_parts", F.lit(1)))
    lon_txt = strip_unicode_space(F.try_element_at("_parts", F.lit(2)))
    recs = recs.withColumn("_lat_txt", lat_txt).withColumn("_lon_txt", lon_txt)
    lat = F.col("_lat_txt").try_cast("double")
    lon = F.col("_lon_txt").try_cast("double")
    two_numbers = (
        (F.size("_parts") == 2) & F.col("_lat_txt").rlike(PLAIN_DECIMAL) & F.col("_lon_txt").rlike(PLAIN_DECIMAL)
    )
    reason = first_failure(
        [
            ("null_value", F.col("_null")),
            ("bad_json", ~F.col("_obj")),
            ("bad_truck_id", ~F.coalesce(F.col("_tid_str"), F.lit(False)) | (F.col("truckId") == "")),
            ("bad_location", ~F.coalesce(F.col("_loc_str"), F.lit(False)) | ~two_numbers),
            ("out_of_range", (F.abs(lat) > 90) | (F.abs(lon) > 180)),
        ]
    )
    return recs.select(
        "partition",
        "offset",
        "ts",
        "truckId",
        F.when(two_numbers, lat).alias("latitude"),
        F.when(two_numbers, lon).alias("longitude"),
        reason.alias("reason"),
    )


def decode_positions(position_feed: DataFrame) -> DataFrame:
    """Valid positions: partition, offset, ts, truckId, latitude, longitude."""
    return parsed_positions(position_feed).where(F.col("reason").isNull()).select(*POSITION_COLUMNS)


def json_string(col: Column) -> Column:
    """``col`` as a JSON string literal, quotes included, escaped by Spark's JSON writer."""
    doc = F.to_json(F.struct(col.alias("s")))
    # doc is {"s":<literal>}: the literal sits between the 5-character prefix and the final brace.
    return F.substr(doc, F.lit(6), F.length(doc) - 6)


def coordinate_text(x: Column) -> Column:
    """At most two decimals, half-to-even on the exact binary value, no trailing zeros."""
    return F.call_function("format_number", x, F.lit("#.##"))


def encode_positions(positions: DataFrame) -> DataFrame:
    """The feed text of each position: partition, offset, value."""
    value = F.concat(
        F.lit('{ "truckId": '),
        json_string(F.col("truckId")),
        F.lit(', "location": "'),
        coordinate_text(F.col("latitude")),
        F.lit(","),
        coordinate_text(F.col("longitude")),
        F.lit('" }'),
    )
    return positions.select("partition", "offset", value.alias("value"))


def latest_positions(positions: DataFrame) -> DataFrame:
    """Last known position per truck: greatest ts, ties to greater partition, offset."""
    last = F.max_by(F.struct("ts", "latitude", "longitude"), F.struct("ts", "partition", "offset"))
    return positions.groupBy("truckId").agg(last.alias("p")).select(
        "truckId", "p.ts", "p.latitude", "p.longitude"
    )
