"""JSON access and the feed's casting rules, as built-in Column expressions.

Documents are held as Spark ``VARIANT`` values: parsed once in the JVM and
then read by path without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1
INT32_MAX = 2 ** 31 - 1

_TEXT_END = "end of gridledger text"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def json_path(*keys: str) -> str:
    """Variant path for nested keys; every key is quoted, so hyphens are safe."""
    parts = []
    for key in keys:
        escaped = key.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def field(v: Column, *keys: str, type_: str = "variant") -> Column:
    """Value at a key path, or NULL when a key is missing (keys match exactly)."""
    return F.try_variant_get(v, json_path(*keys), type_)


def as_string(v: Column, key: str) -> Column:
    """A key as text; JSON null or a missing key gives NULL, text is kept as is."""
    return F.variant_get(v, json_path(key), "string")


def strict_date(text: Column, key: str) -> Column:
    """``yyyy-MM-dd`` text as a date.  Any other shape or an impossible date fails the query."""
    # The shape check makes the fast string-to-date cast exactly yyyy-MM-dd.
    parsed = text.try_cast("date")
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(text.rlike(_DATE_SHAPE) & parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {key}: "), text))))


def strict_amount(text: Column, key: str) -> Column:
    """A number's text rounded half away from zero to a 64-bit integer.

    Surrounding white space is ignored and an exponent allowed; anything else,
    'true' and 'false' included, fails the query.
    """
    # Most amounts are whole; only the others need decimals.
    whole, rounded = text.try_cast("bigint"), text.try_cast("decimal(38,0)")
    return (F.when(text.isNull(), F.lit(None).cast("bigint"))
            .when(whole.isNotNull(), whole)
            .when(rounded.isNull(), F.raise_error(F.concat(F.lit(f"{key} is not a number: "), text)))
            .when(rounded.between(F.lit(LONG_MIN), F.lit(LONG_MAX)), rounded.cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{key} out of 64-bit range: "), text))))


def as_date(v: Column, key: str) -> Column:
    """A ``yyyy-MM-dd`` key as a date (see ``strict_date``); JSON null or a missing key gives NULL."""
    return strict_date(as_string(v, key), key)


def as_amount(v: Column, key: str = "value") -> Column:
    """A JSON number or numeric string as a 64-bit integer (see ``strict_amount``)."""
    return strict_amount(as_string(v, key), key)


def only_document(text: Column) -> Column:
    """The text's one JSON document as ``array<variant>``; NULL if the text is anything else.

    The JSON parser ignores what follows a complete value.  A closing mark after
    the text shows whether the parser got to its end.
    """
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_TEXT_END}"]'))),
                                "$", "array<variant>")
    whole = F.transform(F.array(wrapped), lambda w: F.when(
        (F.size(w) == 2) & (F.try_variant_get(F.get(w, F.lit(1)), "$", "string") == _TEXT_END), F.slice(w, 1, 1)))
    return whole[0]


def parse_document(text: Column) -> Column:
    """One document's text as a variant; text that is not exactly one document fails the query."""
    document = only_document(text)
    return F.when(text.isNull(), F.lit(None).cast("variant")).otherwise(
        F.coalesce(document[0], F.raise_error(F.lit("text is not one JSON document")).cast("variant")))
