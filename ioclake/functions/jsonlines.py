"""JSON text helpers: telling one JSON object apart from other text, and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
STRICT = {"allowSingleQuotes": "false"}


def decode_object(text: Column, schema: T.DataType) -> Column:
    """JSON object text decoded with a schema; null where the text isn't exactly one object.

    That goes for truncated text, arrays, bare values, single quotes and any
    text beside the object; no task fails. Number and ``NaN`` tokens decode into
    string fields as their text.
    """
    # Only one whole object fits both into an array of one element and into a field of an
    # object: text after it closes or continues at most one of them.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT)
    field = T.StructType([T.StructField("object", schema), T.StructField(CORRUPT, T.StringType())])
    whole = F.from_json(
        F.when(F.size(alone) == 1, F.concat(F.lit('{"object":'), text, F.lit("}"))), field,
        {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", **STRICT},
    )
    return F.when(whole[CORRUPT].isNull(), whole["object"])


def text_is_json_object(text: Column) -> Column:
    """Whether text parses as one JSON object."""
    return decode_object(text, T.MapType(T.StringType(), T.StringType())).isNotNull()
