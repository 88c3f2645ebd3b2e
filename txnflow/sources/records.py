"""Validating JSON objects as transaction records.

A JSON object becomes a record when it holds all eight record keys (a key whose
value is null counts as present) and every member converts to its record type.
The first failing rule names the rejection: ``not_json``, ``not_object``,
``missing_keys``, then ``bad_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json import INTEGER_TYPES, coerce_amount, coerce_count, coerce_text, is_object, member, variant_type
from txnflow.schema import RECORD_FIELDS, TEXT_FIELDS


def validate_objects(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """Validate the variant column ``value`` of each row as a transaction record.

    Output: ``keep`` columns, ``reason`` (null when accepted), ``missing_keys``
    (for a ``missing_keys`` rejection, else null) and the eight coerced fields
    (meaningful when accepted).
    """
    # Stage 1: the value, whether it is an object, and each record member once.
    v = F.col(value)
    staged = df.select(
        *keep,
        v.alias("_v"),
        is_object(v).alias("_obj"),
        *[member(v, f).alias(f"_m_{f}") for f in RECORD_FIELDS],
    )
    # Stage 2: the JSON type of each member once; coercion reads it several times.
    staged = staged.select(
        *keep, "_v", "_obj",
        *[F.col(f"_m_{f}") for f in RECORD_FIELDS],
        *[variant_type(F.col(f"_m_{f}")).alias(f"_t_{f}") for f in RECORD_FIELDS],
    )
    checks = []
    fields = []
    for f in RECORD_FIELDS:
        m, t = F.col(f"_m_{f}"), F.col(f"_t_{f}")
        if f in TEXT_FIELDS:
            fields.append(coerce_text(m, t).alias(f))
        elif f == "amount":
            val, ok = coerce_amount(m, t)
            fields.append(val.alias(f))
            checks.append(ok)
        else:
            val, ok = coerce_count(m, t)
            fields.append(val.alias(f))
            checks.append(ok)
    all_ok = checks[0]
    for ok in checks[1:]:
        all_ok = all_ok & ok
    absent = [F.when(F.col(f"_m_{f}").isNull(), F.lit(f)) for f in sorted(RECORD_FIELDS)]
    missing2 = F.filter(F.array(*absent), lambda k: k.isNotNull())
    staged = staged.select(
        *keep,
        "_v",
        "_obj",
        F.when(F.col("_obj"), missing2).alias("_missing"),
        F.when(F.col("_obj"), all_ok).alias("_ok"),
        *[F.when(F.col("_obj"), c).alias(f) for c, f in zip(fields, RECORD_FIELDS)],
    )
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~F.col("_obj"), F.lit("not_object"))
        .when(F.size("_missing") > 0, F.lit("missing_keys"))
        .when(~F.col("_ok"), F.lit("bad_type"))
    )
    return staged.select(
        *keep,
        reason.alias("reason"),
        F.when(reason == "missing_keys", F.col("_missing")).alias("missing_keys"),
        *RECORD_FIELDS,
    )


def record_columns() -> list[Column]:
    return [F.col(c) for c in RECORD_FIELDS]


def typed_records(rec: DataFrame) -> DataFrame:
    """The eight fields read with the record schema from rows that hold a JSON object in ``_v``.

    A missing key or JSON null gives null; a JSON string where a number is
    expected, or any fraction or string for ``item_count``, gives null for that
    field only; text fields holding other JSON values keep their JSON text.

    The fields come out of a generator, which filters on them do not pass: pushed below it,
    they would read every field from the JSON again for each of their conditions.
    """
    v = F.col("_v")
    cols = []
    for name in RECORD_FIELDS:
        m = member(v, name)
        t = variant_type(m)
        if name in TEXT_FIELDS:
            cols.append(coerce_text(m).alias(name))
        elif name == "amount":
            numeric = (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL") | t.isin(*INTEGER_TYPES)
            cols.append(F.when(numeric, F.try_variant_get(m, "$", "double")).alias(name))
        else:
            cols.append(F.when(t.isin(*INTEGER_TYPES), F.try_variant_get(m, "$", "int")).alias(name))
    return rec.select(*[c for c in rec.columns if not c.startswith("_")], F.inline(F.array(F.struct(*cols))))
