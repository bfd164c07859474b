"""JSON encoding and decoding of clinical messages, as column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiowatch import schema as S

_CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = T.StructType(list(S.PAYLOAD_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())])
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def payload_text(value: Column) -> Column:
    """Message bytes read as UTF-8 text."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse payload text against the fixed message schema (permissive).

    Keys match exactly; extra keys are ignored; a field of the wrong JSON type
    becomes null while the rest of the object is kept.  The struct carries a
    ``_corrupt_record`` field that is set when any field failed.
    """
    return F.from_json(text, _DECODE_SCHEMA, _DECODE_OPTIONS)


def top_level(text: Column) -> Column:
    """The payload as an array whose first element maps its top-level keys to their values as text.

    A second element with the payload's own digest closes the array.  Only if it
    comes right after the first was the payload one whole JSON object, as no text
    can hold its own digest.
    """
    closed = F.concat(F.lit("["), text, F.lit(',{"'), F.md5(text), F.lit('":""}]'))
    return F.from_json(closed, "array<map<string,string>>", {"allowSingleQuotes": "false"})


def is_malformed(text: Column, objects: Column) -> Column:
    """True when the payload is not exactly one JSON object, whatever its fields hold; ``objects`` is its ``top_level``."""
    whole = (F.size(objects) == 2) & objects[0].isNotNull() & F.map_contains_key(objects[1], F.md5(text))
    return ~F.coalesce(whole, F.lit(False))


def payload_fields(parsed: Column, malformed: Column, text: Column, objects: Column) -> list[Column]:
    """The 14 payload columns; all null for a malformed payload.

    The parser also reads the quoted texts "NaN" and "Infinity" as numbers; only the
    bare tokens are, so a quoted one gives null.  It rewrites a number that stands
    where text belongs, such as 1.50; the text is the number as it was sent.
    """
    def value(field: T.StructField) -> Column:
        column = parsed[field.name]
        if isinstance(field.dataType, T.DoubleType):
            odd = F.isnan(column) | (F.abs(column) == float("inf"))
            bare = objects[0][field.name].startswith('"')  # the parser puts such tokens, not texts, in quotes
            return F.when(~malformed & (~odd | bare), column)
        if isinstance(field.dataType, T.StringType):
            column = F.when(column.rlike(r"^-?\d+(\.|[eE])[\d.eE+-]*$"), as_sent(column, F.lit(field.name), text)).otherwise(column)
        return F.when(~malformed, column)

    fields = {f.name: f for f in S.PAYLOAD_SCHEMA.fields}
    return [value(fields[c]).alias(c) for c in S.PAYLOAD_COLUMNS]


def as_sent(number: Column, key: Column, text: Column) -> Column:
    """The spelling in ``text`` of the number that the parser read for ``key``."""
    pattern = F.concat(F.lit('"'), key, F.lit(r'"\s*:\s*(-?\d[\d.eE+-]*)'))
    spellings = F.regexp_extract_all(text, pattern, F.lit(1))
    same = F.filter(spellings, lambda s: s.try_cast("double") == number.try_cast("double"))
    return F.coalesce(F.get(same, F.size(same) - 1), number)


def sent_texts(keys: list[str], text: Column, objects: Column, kinds: Column) -> Column:
    """For each key, the text or number that the payload holds for it, as text; null for anything else.

    A payload without a key is searched for the only one equal to it but for letter
    case.  ``objects`` is the payload's ``top_level`` and ``kinds`` its ``value_kinds``.
    """
    def name_of(key: Column) -> Column:
        alike = F.array_distinct(F.filter(F.map_keys(objects[0]), lambda k: F.lower(k) == F.lower(key)))
        return F.when(F.array_contains(alike, key), key).when(F.size(alike) == 1, F.get(alike, F.lit(0)))

    def text_of(name: Column) -> Column:
        value, kind = objects[0][name], kinds[name]
        # The parser puts the tokens NaN and Infinity in quotes.
        number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") & ~value.startswith('"')
        return F.when(kind == "STRING", value).when(number, as_sent(value, name, text))

    return F.transform(F.transform(F.array(*[F.lit(k) for k in keys]), name_of), text_of)


def value_kinds(text: Column) -> Column:
    """The type of each top-level value of the payload, by key."""
    return F.transform_values(F.from_json(text, "map<string,variant>"), lambda _, value: F.schema_of_variant(value))


def json_string(c: Column) -> Column:
    """JSON text of a string value (quoted and escaped, non-ASCII kept), or ``null``."""
    as_array = F.to_json(F.array(c))
    return F.when(c.isNull(), F.lit("null")).otherwise(as_array.substr(F.lit(2), F.length(as_array) - 2))


def json_number(c: Column) -> Column:
    """JSON text of a number; NaN and infinities as the tokens NaN, Infinity, -Infinity."""
    d = c.cast("double")
    text = c.cast("string")
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(d), F.lit("NaN"))
        .when(d == F.lit(float("inf")), F.lit("Infinity"))
        .when(d == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(text)
    )


def json_object(pairs: list[tuple[str, Column]]) -> Column:
    """Assemble one JSON object from (key, JSON value text) pairs, in order."""
    parts: list[Column] = []
    for i, (key, value_json) in enumerate(pairs):
        prefix = ("{" if i == 0 else ",") + _quote_key(key) + ":"
        parts += [F.lit(prefix), value_json]
    parts.append(F.lit("}") if pairs else F.lit("{}"))
    return F.concat(*parts)


def _quote_key(key: str) -> str:
    return json.dumps(key, ensure_ascii=False)
