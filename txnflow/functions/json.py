"""Lenient JSON reading and coercion of JSON values to the record types.

Text is parsed to Spark's VARIANT with ``from_json``.  That reader accepts bare
``NaN``, ``Infinity`` and ``-Infinity`` as numbers, and with
``spark.sql.variant.allowDuplicateKeys`` the last of repeated keys wins (see
:mod:`txnflow.session`).  The type of every JSON value stays visible through
``schema_of_variant``, so a JSON string ``"2.7"`` and a JSON number ``2.7`` can be
told apart, as the coercion rules need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.schema import RECORD_FIELDS, TEXT_FIELDS

# A text amount is a decimal number (optionally signed, optional exponent) or
# one of nan, inf, infinity in any case, optionally signed.
AMOUNT_TEXT_REGEX = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\z"
# A text item count is optionally signed digits.
COUNT_TEXT_REGEX = r"^[+-]?\d+\z"
# A line is blank when it is empty or holds only white space.
BLANK_REGEX = r"^(?U)\s*$"

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_lenient(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; null when the text is not exactly one JSON value.

    The reader stops after the first value, so the text is read as the first of
    two array elements: only if the second is found where it belongs did the text
    hold one value and nothing else.
    """
    text = _col(text)
    mark = F.xxhash64(text)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")), "variant", {"allowSingleQuotes": "false"})
    single = (F.try_variant_get(both, "$[1]", "bigint") == mark) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(single, F.try_variant_get(both, "$[0]", "variant"))


def variant_type(v: Column) -> Column:
    """The JSON type of a variant value: STRING, BIGINT, DECIMAL(..), DOUBLE, OBJECT<..>, VOID..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object, false otherwise (never null)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def member(v: Column, key: str) -> Column:
    """The member ``key`` of a JSON object as a variant; SQL null when absent.

    A member holding JSON null comes back as a variant null, which is not SQL null,
    so presence and null value stay distinguishable.
    """
    return F.try_variant_get(v, f"$['{key}']", "variant")


def string_member(v: Column, key: str) -> Column:
    """The member ``key`` when it is a JSON string, else null."""
    m = member(v, key)
    return F.when(variant_type(m) == "STRING", F.try_variant_get(m, "$", "string"))


def missing_keys(v: Column, required: list[str] = RECORD_FIELDS) -> Column:
    """The required keys absent from a JSON object, in ascending order."""
    flags = [F.when(member(v, k).isNull(), F.lit(k)) for k in sorted(required)]
    return F.filter(F.array(*flags), lambda k: k.isNotNull())


def coerce_text(m: Column, t: Column | None = None) -> Column:
    """A JSON string as is; JSON null (or absent) as null; any other value as its JSON text.

    ``t`` is the member's JSON type when already computed.
    """
    t = variant_type(m) if t is None else t
    return (
        F.when(m.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(m, "$", "string"))
        .otherwise(F.to_json(m))
    )


def coerce_amount(m: Column, t: Column | None = None) -> tuple[Column, Column]:
    """(value, ok) for an amount: numbers as doubles, numeric text parsed, null kept."""
    t = variant_type(m) if t is None else t
    as_text = F.try_variant_get(m, "$", "string")
    numeric = (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL") | t.isin(*INTEGER_TYPES)
    value = (
        F.when(numeric, F.try_variant_get(m, "$", "double"))
        .when((t == "STRING") & as_text.rlike(AMOUNT_TEXT_REGEX), as_text.try_cast("double"))
    )
    ok = m.isNull() | (t == "VOID") | value.isNotNull()
    return value, ok


def coerce_count(m: Column, t: Column | None = None) -> tuple[Column, Column]:
    """(value, ok) for an item count: integers as is, fractions truncated toward zero,
    text of optionally signed digits parsed; text such as ``"2.7"`` fails."""
    t = variant_type(m) if t is None else t
    as_text = F.try_variant_get(m, "$", "string")
    fractional = (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    value = (
        F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(m, "$", "bigint").try_cast("int"))
        .when(fractional, F.try_variant_get(m, "$", "double").try_cast("int"))
        .when((t == "STRING") & as_text.rlike(COUNT_TEXT_REGEX), as_text.try_cast("int"))
    )
    ok = m.isNull() | (t == "VOID") | value.isNotNull()
    return value, ok


def coerce_record(v: Column) -> tuple[list[Column], Column]:
    """Coerce a JSON object's eight record members.

    Returns the eight typed columns (named as the record fields) and a boolean
    column that is false when any member failed to convert.
    """
    cols: list[Column] = []
    oks: list[Column] = []
    for name in RECORD_FIELDS:
        m = member(v, name)
        if name in TEXT_FIELDS:
            cols.append(coerce_text(m).alias(name))
        elif name == "amount":
            value, ok = coerce_amount(m)
            cols.append(value.alias(name))
            oks.append(ok)
        else:
            value, ok = coerce_count(m)
            cols.append(value.alias(name))
            oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    return cols, all_ok
