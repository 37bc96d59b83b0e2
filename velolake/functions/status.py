"""Station status JSON: the six-field message the producer publishes and the stream decodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names and types of one station status message.
STATUS_FIELDS = [
    ("station_id", "string"),
    ("num_bikes_available", "int"),
    ("num_docks_available", "int"),
    ("is_renting", "int"),
    ("last_reported", "bigint"),
    ("fetched_at", "bigint"),
]

STATUS_EVENT_SCHEMA = ", ".join(f"{n} {t}" for n, t in STATUS_FIELDS)
STATUS_FIELD_NAMES = [n for n, _ in STATUS_FIELDS]


def decode_status(value: Column | str) -> Column:
    """JSON text -> struct of the six fields.

    Text that is not exactly one JSON object gives NULL in every field; a missing field, a JSON null or a
    value of the wrong JSON type (``true`` for a count) gives NULL in that field.
    """
    value = F.col(value) if isinstance(value, str) else value
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    # The reader stops after the first object; as an element of a list, whatever follows it is an error.
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string, string>>", options)
    return F.when(F.size(alone) == 1, F.from_json(value, STATUS_EVENT_SCHEMA, options))


def encode_status(*fields: Column) -> Column:
    """The six fields -> JSON text with explicit ``null`` for absent values."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def event_time(last_reported: Column | str) -> Column:
    """Epoch seconds -> UTC instant (the event time of a report); NULL outside the years 1 to 9999."""
    c = F.col(last_reported) if isinstance(last_reported, str) else last_reported
    return F.timestamp_seconds(F.when(c.between(-62_135_596_800, 253_402_300_799), c))


# A string-typed station_id: the key followed by a quoted value.
_STRING_STATION_ID = r'"station_id"\s*:\s*"'


def station_id_of(value: Column | str, parsed: Column) -> Column:
    """The decoded ``station_id``, NULL unless the JSON value is a string.

    The JSON reader turns a number into its text for a string field; a station
    ID sent as a number is a wrong type and must decode to NULL like any other.
    """
    value = F.col(value) if isinstance(value, str) else value
    quoted = value.rlike(_STRING_STATION_ID)
    # With a second brace the quoted value may belong to an inner object, so the type of the outer one is looked up.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.station_id", "variant"))
    return F.when(F.when(F.locate("{", value, 2) == 0, quoted).otherwise(F.coalesce(kind == "STRING", quoted)), parsed)
