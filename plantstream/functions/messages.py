"""Message encoding and decoding.

A message is a row ``(key binary, value binary, topic string)``; the value is
one UTF-8 JSON object.  Encoding keeps nulls as JSON null and timestamps with
all six fractional digits, so decoding with the same schema gives the row back.
Decoding never drops a message: bad payloads are labelled in ``_error``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps written with microseconds and an explicit UTC offset ('Z').
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_READ_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

# Field layout of a version-1 sensor payload; ts arrives as ISO-8601 text.
READING_PAYLOAD = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("battery", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

_CORRUPT = "_corrupt_payload"
# ISO-8601 date-time with a zone: Z or +hh:mm.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


# The token NaN where JSON expects a value.  What stands before it is looked at only once the
# letters are found; otherwise every character of a payload would cost a look back.
_NAN = r"NaN(?<=[:,\[]\s{0,99}NaN)(?=\s*[,}\]])"


def payload_object(value: Column, nan: str = "null") -> Column:
    """A payload as a variant; null unless the bytes are UTF-8 and hold one JSON object and
    nothing else.  The token NaN is read as the JSON value ``nan``."""
    # Within brackets, text after the object is an error or a second element.
    text = F.concat(F.lit("["), F.try_validate_utf8(value.cast("string")), F.lit("]"))
    # Most payloads have no such token, and text may hold these letters.
    parsed = F.coalesce(F.try_parse_json(text), F.try_parse_json(F.regexp_replace(text, _NAN, nan)))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    # A filter takes its argument once, where conditions on it would parse the text for each mention.
    single = F.filter(F.array(items), lambda i: (F.size(i) == 1) & F.schema_of_variant(F.get(i, 0)).startswith("OBJECT"))
    return F.get(F.get(single, 0), 0)


def encode_rows(df: DataFrame, topic: str, key: str | Column | None = None) -> DataFrame:
    """One message per row: key as decimal text bytes, value the row as JSON."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_WRITE_OPTIONS).cast("binary")
    if key is None:
        key_col = F.lit(None).cast("binary")
    else:
        k = F.col(key) if isinstance(key, str) else key
        key_col = k.cast("string").cast("binary")
    return df.select(key_col.alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def decode_json(value: Column, schema: T.StructType) -> Column:
    """Parse JSON bytes into a struct of ``schema`` (lenient: bad fields become null)."""
    return F.from_json(value.cast("string"), schema, JSON_READ_OPTIONS)


def _text_schema(schema: T.StructType) -> T.StructType:
    """Schema for the first parse: timestamps read as text, plus a corrupt-record field."""
    fields = [
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
        for f in schema.fields
    ]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType())])


def plain_payload(schema: T.StructType) -> str:
    """Pattern of a flat payload whose texts are quoted and whose numbers are not.  It runs through
    the payload once, without a step back."""
    is_text = {T.StringType(), T.TimestampType()}
    texts = "|".join(re.escape(f.name) for f in schema if f.dataType in is_text)
    names = "|".join(re.escape(f.name) for f in schema)
    quoted, bare = r'"[^"\\{}]*+"', r'[-+.\w]++'
    # Of the fields that are read, only texts may be quoted and only other ones bare; null fits all.
    kinds = [rf'"(?:{texts})"\s*+:\s*+(?:{quoted}|null\b)' if texts else "",
             rf'(?!"(?:{texts})"){quoted}\s*+:\s*+{bare}' if texts else rf"{quoted}\s*+:\s*+{bare}",
             rf'(?!"(?:{names})"){quoted}\s*+:\s*+{quoted}']
    return r"^\{(?:\s*+(?:" + "|".join(k for k in kinds if k) + r")\s*+(?:,|\}\z))++(?<=\})"


def _doubtful(text: Column, schema: T.StructType) -> Column:
    """Whether the lenient parse may misread a payload: it has a text without quotes or a number
    with them, something after its first closing brace, or an escaped field name.  That needn't
    be wrong, as it may lie in a field that isn't read."""
    is_text = {T.StringType(), T.TimestampType()}
    texts = "|".join(re.escape(f.name) for f in schema if f.dataType in is_text)
    numbers = "|".join(re.escape(f.name) for f in schema if f.dataType not in is_text)
    parts = [rf'"(?:{texts})"\s*:\s*(?:[^"\sn]|n(?!ull))' if texts else "",
             rf'"(?:{numbers})"\s*:\s*"' if numbers else ""]
    brace = F.locate("}", text)
    more = F.trim(F.substr(text, brace + 1), F.lit(" \t\r\n")) != ""
    escaped = F.contains(text, F.lit("\\u")) & text.rlike(r'\\u[^"]*"\s*:')
    # Most payloads are plain, which takes a fraction of the time to tell.
    return ~text.rlike(plain_payload(schema)) & (
        (brace == 0) | more | escaped | text.rlike("|".join(p for p in parts if p)))


def _of_kind(payload: Column, field: T.StructField) -> Column:
    """Whether a field of a payload, given as a variant, has the JSON kind of its type, or is
    null or absent."""
    kind = F.schema_of_variant(F.try_variant_get(payload, f"$['{field.name}']", "variant"))
    if field.dataType in (T.StringType(), T.TimestampType()):
        fits = kind == "STRING"
    elif field.dataType == T.LongType():
        fits = kind == "BIGINT"
    elif field.dataType == T.DoubleType():
        fits = ~kind.rlike("^(STRING|BOOLEAN|OBJECT|ARRAY)")
    else:
        fits = F.lit(True)
    return kind.isNull() | (kind == "VOID") | fits


def parse_payload(value: str | Column, schema: T.StructType = READING_PAYLOAD) -> Column:
    """First decoding step: the lenient JSON parse plus the byte-level checks.

    Select it as its own column and pass that column to ``finish_payload``; the
    parse then runs once per message instead of once per extracted field.
    """
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    parsed = F.from_json(text, _text_schema(schema),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                          "allowNonNumericNumbers": "true"})
    empty = raw.isNull() | (F.length(raw) == 0)
    # The parse is lenient about kinds of values and about text after the object, so what may be
    # wrong is parsed strictly as well.
    odd = _doubtful(text, schema)
    # Its verdict is reached here, for those few alone, so that finishing a payload stays cheap.
    unfit = lambda o: F.struct(*[(~_of_kind(o, f)).alias(f.name) for f in schema.fields])
    verdict = F.transform(F.array(payload_object(raw, "0")),
                          lambda o: F.struct(o.isNull().alias("broken"), unfit(o).alias("unfit")))
    strict = F.when(odd, F.get(verdict, 0))
    return F.struct(strict.alias("strict"), empty.alias("empty"), (~empty & ~F.is_valid_utf8(text)).alias("bad_utf8"),
                    F.when(~empty, parsed).alias("json"))


def finish_payload(parsed: str | Column, schema: T.StructType = READING_PAYLOAD) -> Column:
    """Second decoding step: typed fields plus ``_error``.

    ``_error`` is 'empty' for a null or zero-length payload, 'invalid_utf8' when
    the bytes are not UTF-8, 'malformed' when the text is not a JSON object, a
    field has the wrong type or a timestamp does not parse, else null.  On
    'malformed' only the offending fields are null when the object parses.
    """
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    j = p["json"]
    typed = {}
    bad_ts = F.lit(False)
    wrong = F.coalesce(p["strict"]["broken"], F.lit(False))
    for f in schema.fields:
        c = j[f.name]
        if isinstance(f.dataType, T.TimestampType):
            ts = F.when(c.rlike(ISO_TIMESTAMP), F.try_to_timestamp(c))
            typed[f.name] = ts
            bad_ts = bad_ts | (c.isNotNull() & ts.isNull())
        else:
            typed[f.name] = c
        unfit = F.coalesce(p["strict"]["unfit"][f.name], F.lit(False))
        typed[f.name] = F.when(~unfit, typed[f.name])
        wrong = wrong | unfit
    malformed = j.isNull() | wrong | j[_CORRUPT].isNotNull() | bad_ts
    error = (F.when(p["empty"], F.lit("empty"))
             .when(p["bad_utf8"], F.lit("invalid_utf8"))
             .when(malformed, F.lit("malformed")))
    usable = ~p["empty"] & ~p["bad_utf8"]
    out = [F.when(usable, typed[f.name]).alias(f.name) for f in schema.fields]
    return F.struct(*out, error.alias("_error"))


def decode_payload(value: str | Column, schema: T.StructType = READING_PAYLOAD) -> Column:
    """Struct of the decoded fields plus ``_error`` in one expression (see ``finish_payload``).

    For large inputs prefer ``parse_payload`` and ``finish_payload`` in two selects.
    """
    return finish_payload(parse_payload(value, schema), schema)


def key_text(key: str | Column = "key") -> Column:
    """Message key bytes as UTF-8 text."""
    k = F.col(key) if isinstance(key, str) else key
    return k.cast("string")
