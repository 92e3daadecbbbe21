"""Null handling, text parsing and small predicates of the targeting rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space stripped around a number before it is read: the ASCII white
# space and separator controls, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, the
# EN QUAD..HAIR SPACE range, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK
# SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# Not-a-number in any letter case, with an optional sign.
_NAN = r"^[+-]?[nN][aA][nN]$"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DECIMAL_ONLY = _DECIMAL[:-1] + r"\z"  # with not even a line break behind it


def blank_to_null(c: Column, dtype: T.DataType | None = None) -> Column:
    """Empty text becomes null; for floating columns NaN becomes null.

    Zero, white space and the text "NaN" are kept, because only the empty
    string, a missing value and a floating NaN count as blank.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    if dtype is None or isinstance(dtype, T.StringType):
        return F.nullif(c, F.lit(""))
    return c


def blank_to_null_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`blank_to_null` by type to the named columns."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: blank_to_null(F.col(c), types[c]) for c in columns})


def worked_out_once(df: DataFrame, *columns: str) -> DataFrame:
    """``df``, with ``columns`` worked out once per row whatever is filtered on them later.

    The optimizer moves filters down to the scan and repeats there, for every
    mention of a column, the expression behind it: costly where texts are
    parsed. It moves none below a generator on whose output they depend.
    """
    others = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*others, F.inline(F.array(F.struct(*columns)))).select(*df.columns)


def trimmed(text: Column) -> Column:
    """Text without outer white space (see ``WHITE_SPACE``)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def number_from_trimmed(t: Column) -> Column:
    """Read already-trimmed text as a double: a decimal with optional sign and
    exponent, or ``nan`` in any case; anything else gives null."""
    return (F.when(t.rlike(_NAN), F.lit(float("nan")))
            .when(t.rlike(_DECIMAL), t.try_cast("double")))


def parse_coordinate(text: Column) -> Column:
    """Read a coordinate from text as a double.

    Outer white space is ignored; a decimal with optional sign and exponent
    is read as a number and ``nan`` in any case as NaN. Anything else,
    including null and empty text, gives null.
    """
    # Most texts are plain numbers, and trimming them costs more than reading them.
    return F.when(text.rlike(_DECIMAL_ONLY), text.try_cast("double")).otherwise(number_from_trimmed(trimmed(text)))


def reject_reason_from(lat_t: Column, lon_t: Column, lat: Column, lon: Column) -> Column:
    """Reject reason from trimmed texts and their parsed values."""
    missing = lat_t.isNull() | lon_t.isNull() | (lat_t == "") | (lon_t == "")
    return (F.when(missing, F.lit("missing_coordinate"))
            .when(lat.isNull() | lon.isNull(), F.lit("bad_coordinate")))


def coordinate_reject_reason(lat_text: Column, lon_text: Column) -> Column:
    """Why a pair of coordinate texts cannot be read, or null if both can.

    ``missing_coordinate`` when either side is null or empty after trimming,
    otherwise ``bad_coordinate`` when either side is not a number.
    """
    lat_t, lon_t = trimmed(lat_text), trimmed(lon_text)
    return reject_reason_from(lat_t, lon_t, number_from_trimmed(lat_t), number_from_trimmed(lon_t))


def age_in_band(age: Column, lo: Column, hi: Column) -> Column:
    """Inclusive age band; a null on any side fails."""
    return age.between(lo, hi) & age.isNotNull() & lo.isNotNull() & hi.isNotNull()


def gender_matches(gender: Column, target: Column) -> Column:
    """A campaign without a target gender takes everyone; otherwise exact match."""
    return target.isNull() | (gender.isNotNull() & (gender == target))


def domains_to_text(domains: Column) -> Column:
    """Distinct domains sorted by code point and joined with commas ("" if none)."""
    return F.coalesce(F.array_join(F.array_sort(F.array_distinct(domains)), ","), F.lit(""))


def with_ingest_time(df: DataFrame, name: str = "ts", at=None) -> DataFrame:
    """Stamp every row with one load time: ``at`` if given, else now."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, stamp)


def domain_key(domain: Column) -> Column:
    """Case-insensitive catalogue key: lower-cased, white space kept.

    Each character is lowered on its own, so a capital sigma gives the same
    letter at the end of a word as inside one.
    """
    return F.lower(F.replace(domain, F.lit("\u03a3"), F.lit("\u03c3")))


def edge_trimmed(text: Column) -> Column:
    """Text without spaces, tabs and line breaks at its ends; null if nothing is left."""
    return F.nullif(F.trim(text, F.lit(" \t\n\r")), F.lit(""))


def clean_phone(msisdn: Column) -> Column:
    """A phone number in its national form: trimmed, country prefix 84 or +84 replaced by 0."""
    number = edge_trimmed(msisdn)
    return F.when(number.rlike(r"^\+?84[0-9]{9}\z"), F.concat(F.lit("0"), F.right(number, F.lit(9)))).otherwise(number)


def clean_domain(domain: Column) -> Column:
    """A host name trimmed, without slashes at its end, in the letter case of catalogue keys."""
    return F.nullif(domain_key(F.rtrim(edge_trimmed(domain), F.lit("/"))), F.lit(""))


def degrees_within(text: Column, limit: float) -> Column:
    """A coordinate read from text; null if unreadable, not a number, or beyond ``limit`` degrees."""
    value = parse_coordinate(text)
    return F.when(value.between(-limit, limit), value)  # NaN sorts above every number
