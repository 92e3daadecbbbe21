"""JSON encoding and decoding of probe messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voucherlake.schemas import EVENT_FIELDS

_MARK = "_mark"
# A JSON number as the grammar writes it.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def encode_events(df: DataFrame, fields: Sequence[str] = EVENT_FIELDS, name: str = "value") -> DataFrame:
    """Add ``name``: each row's ``fields`` as one UTF-8 JSON object.

    Null fields are written as JSON null rather than dropped, so the decoder
    sees every key.
    """
    return df.withColumn(name, F.to_json(F.struct(*[F.col(f) for f in fields]),
                                         {"ignoreNullFields": "false"}))


def _raw_number(payload: Column, key: str) -> Column:
    """The text of a top-level JSON number under ``key``, or empty text."""
    return F.regexp_extract(payload, '"' + key + r'"\s*:\s*(' + _JSON_NUMBER + r')\s*[,}]', 1)


def decode_events(payload: Column, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Decode a JSON object payload into a struct of text fields plus ``status``.

    ``status`` is ``ok`` for a JSON object and ``corrupt`` for anything else
    (empty, cut short, or not JSON), in which case every field is null.
    A string value is taken as is, a number as the text it was written
    with, and JSON null or a missing key gives null. Extra keys are ignored.
    """
    # Read as the first of two array elements. Text after the object, which the
    # parser would otherwise ignore, then keeps the second from being the hash.
    mark = F.xxhash64(payload).cast("string")
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*fields, _MARK]]))
    elements = F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"{_MARK}":"'), mark, F.lit('"}]')), schema,
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = F.get(elements, F.lit(0))
    ok = (F.coalesce((F.size(elements) == 2) & parsed.isNotNull() & (F.get(elements, F.lit(1))[_MARK] == mark), F.lit(False))
          & F.ltrim(payload, F.lit(" \t\r\n")).startswith("{"))
    out = []
    for f in fields:
        value = parsed[f]
        raw = _raw_number(payload, f)
        as_written = F.when((raw != "") & (raw.try_cast("double") == value.try_cast("double")), raw).otherwise(value)
        out.append(F.when(ok, as_written).alias(f))
    status = F.when(ok, F.lit("ok")).otherwise(F.lit("corrupt")).alias("status")
    return F.struct(status, *out)
