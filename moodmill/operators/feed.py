"""Raw feed parsing. Each row is a JSON status, a notice, a keep-alive or a malformed line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.instants import parse_zoned_timestamp
from moodmill.operators.geo import WORLD, Box
from moodmill.operators.lookup import with_column_no_pushdown
from moodmill.operators.statuses import ENGLISH, in_languages

# Read fields as variants to preserve their JSON types. With a string schema, the number 5 would
# be accepted as valid text.
PAYLOAD_SCHEMA = (
    "id variant, ts variant, user_id variant, text variant, lang variant, "
    "lon variant, lat variant, `delete` variant"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NOTICE_KEYS = ["delete", "limit", "error"]
STATUS_COLUMNS = ("status_id", "ts", "user_id", "text", "lang", "lon", "lat")


def _variant_to_long(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _variant_to_double(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    """Add ``record``, which is null unless the payload is exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the payload is wrapped
    in an array followed by a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"id":'), sentinel.cast("string"), F.lit("}]")
    )
    items = F.from_json(wrapped, f"array<struct<{PAYLOAD_SCHEMA}>>", STRICT_JSON)
    is_valid = (F.size("items") == 2) & (
        F.get("items", 1)["id"].try_cast("long") == sentinel
    )
    parsed = with_column_no_pushdown(lines, "items", items)
    return parsed.withColumn("record", F.when(is_valid, F.get("items", 0)))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind``, its status fields and the ``deleted_id`` of a delete notice.

    A ``status`` requires an integer id, a zoned ISO-8601 timestamp and text; its other fields are
    null if missing or of the wrong type. The other kinds are ``blank``, ``notice`` and
    ``malformed``, and their status fields should be ignored.
    """
    record = F.col("record")
    fields = F.struct(
        _variant_to_long(record["id"]).alias("status_id"),
        parse_zoned_timestamp(F.col("ts_text")).alias("ts"),
        _variant_to_long(record["user_id"]).alias("user_id"),
        _variant_to_string(record["text"]).alias("text"),
        _variant_to_string(record["lang"]).alias("lang"),
        _variant_to_double(record["lon"]).alias("lon"),
        _variant_to_double(record["lat"]).alias("lat"),
    )
    records = _with_parsed_record(lines).withColumn(
        "ts_text", record["ts"].try_cast("string")
    )
    typed = with_column_no_pushdown(records, "fields", fields).select("*", "fields.*")
    is_status = F.isnotnull("status_id") & F.isnotnull("ts") & F.isnotnull("text")
    has_notice_key = F.arrays_overlap(F.json_object_keys("payload"), F.lit(NOTICE_KEYS))
    kind = (
        F.when(is_status, "status")
        .when(F.col("payload").rlike(r"\A\s*\z"), "blank")
        .when(record.isNotNull() & has_notice_key, "notice")
        .otherwise("malformed")
    )
    target_id = _variant_to_long(F.try_variant_get(record["delete"], "$.id", "variant"))
    deleted_id = F.when(~is_status, target_id).alias("deleted_id")
    return typed.select(*lines.columns, kind.alias("kind"), *STATUS_COLUMNS, deleted_id)


def holds_status() -> Column:
    """Return whether a parsed line is a status."""
    return F.col("kind") == "status"


def line_outcome(languages: Sequence[str] = ENGLISH, box: Box = WORLD) -> Column:
    """Return a parsed line's ingestion outcome: ``published`` or the first rejection reason."""
    return (
        F.when(~holds_status(), F.col("kind"))
        .when(~in_languages(languages), "other_language")
        .when(F.col("lon").isNull() | F.col("lat").isNull(), "unlocated")
        .when(~box.holds_status(), "outside_box")
        .otherwise("published")
        .alias("outcome")
    )
