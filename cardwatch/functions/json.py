"""Strict JSON decoding against a declared schema, and JSON encoding.

Decoding parses each payload once into a ``VARIANT`` (JVM side, no Python),
then checks every declared field's JSON type exactly:

* field names match case-sensitively; a missing field or a JSON ``null``
  decodes to null;
* ``int32`` accepts only integer literals that fit in 32 bits, ``text`` only
  JSON strings, ``number`` any JSON number;
* anything else (a number sent as text, a text sent as a number, an object
  where a scalar is declared) makes the record malformed, as does text that
  is not JSON or not a JSON object.

Undeclared fields are ignored.  :func:`lenient_fields` relaxes two of these rules for
records that the strict reading refused.  Spark's ``from_json`` is more forgiving (it
turns numbers into strings for string fields and may keep partial rows), so
it cannot tell these cases apart; the variant's exact type can.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schemas import SPARK_TYPES

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


#: The payload inside the variant that :func:`marked_json` gives.
PAYLOAD = "$[0]"


def marked_json(text: Column) -> Column:
    """Parse JSON text (or UTF-8 bytes) as the first of two array entries; the other is the text's hash.

    The parser stops after the first value, so text behind it would pass unseen.
    :func:`is_complete` accepts a payload only if its own hash and the end of the
    array follow it; no payload can imitate that.
    """
    return F.try_parse_json(F.concat(F.lit("["), text.cast("string"), F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_complete(marked: Column, text: Column) -> Column:
    """True when ``marked``, from :func:`marked_json`, holds the whole text as one JSON value."""
    return (F.try_variant_get(marked, "$[1]", "long") == F.xxhash64(text)) & get_field(marked, "$[2]").isNull()


def parse_json(text: Column) -> Column:
    """Parse JSON text (or UTF-8 bytes) into a variant; null when unparsable."""
    # the one-element array keeps the parse from being repeated for each use
    return F.get(F.transform(F.array(marked_json(text)), lambda v: F.when(is_complete(v, text), get_field(v, PAYLOAD))), 0)


def json_kind(v: Column) -> Column:
    """The variant's type name: OBJECT<...>, BIGINT, STRING, VOID for JSON null..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT<"), F.lit(False))


def is_json_null(v: Column) -> Column:
    """True when the value is absent or a JSON ``null``."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def get_field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind_matches(fv: Column, kind: str) -> Column:
    """True when the field is null/absent or has the declared JSON kind."""
    t = json_kind(fv)
    if kind in ("int32", "int64"):
        ok = (t == "BIGINT") & F.try_variant_get(fv, "$", SPARK_TYPES[kind].simpleString()).isNotNull()
    elif kind == "text":
        ok = t == "STRING"
    elif kind == "number":
        ok = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    else:
        raise ValueError(f"unknown JSON kind {kind!r}")
    return is_json_null(fv) | F.coalesce(ok, F.lit(False))


def object_fields(v: Column, names: Iterable[str], path: str = "$") -> Column:
    """The named fields of the object at ``path`` as a struct of variants; null if there is no object."""
    return F.try_variant_get(v, path, "struct<" + ", ".join(f"`{name}`: variant" for name in names) + ">")


def declared_fields(found: Column, fields: dict[str, str]) -> tuple[Column, dict[str, Column]]:
    """Check and convert declared fields, found by :func:`object_fields`.

    Returns ``(ok, values)``: ``ok`` is true when every declared field is
    null, absent or of its declared kind; ``values`` maps each field name to
    its typed value.
    """
    ok = F.lit(True)
    for name, kind in fields.items():
        ok = ok & kind_matches(found[name], kind)
    return ok, {name: F.try_variant_get(found[name], "$", SPARK_TYPES[kind].simpleString()) for name, kind in fields.items()}


#: Texts that a lenient reading takes for a number: a whole number, and any number as JSON writes it.
NUMBER_TEXTS = {
    "int32": r"\A-?[0-9]+\z",
    "number": r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
}


def lenient_fields(v: Column, fields: dict[str, str]) -> tuple[Column, dict[str, Column]]:
    """Like :func:`declared_fields`, for top-level names in any ASCII case and numbers sent as text."""
    entries = F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))
    ok = F.lit(True)
    values: dict[str, Column] = {}
    for name, kind in fields.items():
        same_name = lambda e: F.translate(e.key, string.ascii_uppercase, string.ascii_lowercase) == name
        fv = F.get(F.filter(entries, same_name), 0)["value"]
        spark_type = SPARK_TYPES[kind].simpleString()
        fits, value = kind_matches(fv, kind), F.try_variant_get(fv, "$", spark_type)
        if kind in NUMBER_TEXTS:
            text = F.when(json_kind(fv) == "STRING", F.try_variant_get(fv, "$", "string"))
            number = F.when(text.rlike(NUMBER_TEXTS[kind]), text.try_cast(spark_type))
            fits, value = fits | number.isNotNull(), F.when(text.isNull(), value).otherwise(number)
        ok = ok & fits
        values[name] = value
    return ok, values


def value_at(v: Column, path: str, kind: str, root: str = "$") -> Column:
    """The value at a path such as ``after->email``; null if a part is missing or the value is of another kind."""
    fv = get_field(v, root + "".join(f"['{name}']" for name in path.split("->")))
    return F.when(kind_matches(fv, kind), F.try_variant_get(fv, "$", SPARK_TYPES[kind].simpleString()))


def json_object(columns: dict[str, Column]) -> Column:
    """Encode named columns as a JSON object, writing nulls rather than omitting them."""
    return F.to_json(
        F.struct(*[c.alias(name) for name, c in columns.items()]),
        {"ignoreNullFields": "false"},
    )
