"""Network names from device blobs.

A device record holds a UTF-8 JSON object; the network name is the string
value of its top-level key ``kismet.device.base.name`` (one key that contains
dots).  Parsing is strict: the blob must be valid UTF-8 and exactly one JSON
object with double-quoted strings and nothing but white space after it.  When
the key repeats, the last occurrence counts (this needs
``spark.sql.variant.allowDuplicateKeys``, set by ``prepare_session``).
Anything else gives the text ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_KEY = "kismet.device.base.name"
MISSING_NAME = "NaN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blob_text(blob) -> Column:
    """The blob as text, or null when it is null or not valid UTF-8."""
    text = _col(blob).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parsed_blob(blob) -> Column:
    """The blob parsed as a variant array holding it (``[<blob>]``), or null when not strict JSON.

    Wrapping in brackets makes trailing text after the object a parse error
    (the variant parser otherwise stops at the closing brace).  Compute it once
    per record and pass it to the functions below, so a blob is parsed once.
    """
    text = _col(blob).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def blob_problem(blob, parsed=None) -> Column:
    """Why a blob is not one strict JSON object; null when it is."""
    text = _col(blob).cast("string")
    wrapped = parsed_blob(blob) if parsed is None else _col(parsed)
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    kind = F.schema_of_variant(first)
    return (
        F.when(_col(blob).isNull(), F.lit("blob is null"))
        .when(~F.is_valid_utf8(text), F.lit("blob is not valid UTF-8"))
        .when(F.trim(text) == F.lit(""), F.lit("blob is empty"))
        .when(wrapped.isNull(), F.lit("blob is not strict JSON (truncated, single-quoted or trailing text)"))
        .when(F.size(items) != 1, F.lit("blob holds more than one JSON value"))
        .when(~kind.startswith("OBJECT"), F.concat(F.lit("blob is a JSON "), F.lower(F.split(kind, "<")[0]),
                                                   F.lit(", not an object")))
    )


def text_value(blob, key: str, parsed=None) -> Column:
    """The text under a top-level key; null when missing, empty, not a string or the blob is unreadable."""
    wrapped = parsed_blob(blob) if parsed is None else _col(parsed)
    path = f"$[0]['{key}']"
    is_string = F.schema_of_variant(F.try_variant_get(wrapped, path, "variant")) == F.lit("STRING")
    text = F.try_variant_get(wrapped, path, "string")
    return F.when(blob_problem(blob, wrapped).isNull() & is_string & (text != F.lit("")), text)


def device_name(blob, parsed=None) -> Column:
    """The record's network name, ``NaN`` when missing, empty, not a string or unreadable."""
    return F.coalesce(text_value(blob, NAME_KEY, parsed), F.lit(MISSING_NAME))
