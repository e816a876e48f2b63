"""Validation and parsing of scoring request bodies (JSON objects of the ten measures).

The body is parsed once into a VARIANT, which keeps each value's JSON type, so the outcome of
every key (absent, JSON null, string/boolean/array/object, NaN or infinite, finite number) is
known without a Python UDF.  Bare ``NaN`` and ``Infinity`` are accepted as JSON numbers.

Outcome of a body, the first that applies:

``not_object``   not a complete JSON object (malformed, empty, ``null``, array, plain text, text
                 after the object, a repeated key)
``missing_key``  one of the feature keys is absent (names compared exactly)
``null_value``   a feature is JSON null
``non_numeric``  a feature is a string, boolean, array or object
``not_finite``   a feature is NaN or infinite
``ok``           every feature is a finite number; integers count
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = ("not_object", "missing_key", "null_value", "non_numeric", "not_finite", "ok")

_MESSAGES = {
    "not_object": "body is not a JSON object",
    "missing_key": "a feature key is missing",
    "null_value": "a feature is null",
    "non_numeric": "a feature is not a number",
    "not_finite": "a feature is NaN or infinite",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def parsed_body(body) -> Column:
    """The body as a VARIANT; null when it is not one well-formed JSON value.

    The parser stops after the first value and ignores what follows, so the body is parsed as the
    first element of an array whose second is the body's digest: only a complete value, with
    nothing after it, leaves the digest in second place.  An object that repeats a key is refused.
    """
    text = _col(body)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    parsed = F.from_json(wrapped, "variant", {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    complete = F.try_variant_get(parsed, "$[1]", "string") == F.md5(text)
    return F.when(complete, F.try_variant_get(parsed, "$[0]", "variant"))


_NUMERIC_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def with_record_fields(df: DataFrame, body: str, features: Sequence[str]) -> DataFrame:
    """Adds ``reason``, ``valid`` and one float column per feature, parsed from ``body``.

    The work is staged in three projections (parse once, look up each key once, classify each
    value once) so that no expensive expression is evaluated more than once per row; Catalyst
    keeps such projections apart instead of inlining a costly expression into every use.
    """
    keep = [F.col(f"`{c}`") for c in df.columns]
    parsed = df.select(*keep, parsed_body(F.col(body)).alias("__v"))
    # Parsed without error and opening with a brace: an object (no need to render its schema).
    is_object = F.col("__v").isNotNull() & F.col(f"`{body}`").rlike(r"^[ \t\n\r]*\{")
    looked_up = parsed.select(
        *keep,
        is_object.alias("__obj"),
        *[F.try_variant_get("__v", "$." + name, "variant").alias(f"__i{n}") for n, name in enumerate(features)],
    )
    classified = looked_up.select(
        *keep,
        "__obj",
        *[c for n in range(len(features)) for c in (
            F.col(f"__i{n}").isNull().alias(f"__miss{n}"),
            F.coalesce(F.is_variant_null(F.col(f"__i{n}")), F.lit(False)).alias(f"__null{n}"),
            F.schema_of_variant(F.col(f"__i{n}")).alias(f"__kind{n}"),
            F.try_variant_get(F.col(f"__i{n}"), "$", "double").alias(f"__num{n}"),
        )],
    )
    missing, json_null, non_numeric, not_finite, values = [], [], [], [], []
    for n, name in enumerate(features):
        kind, number = F.col(f"__kind{n}"), F.col(f"__num{n}")
        is_number = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")
        finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
        missing.append(F.col(f"__miss{n}"))
        json_null.append(F.col(f"__null{n}"))
        non_numeric.append(~F.col(f"__miss{n}") & ~F.col(f"__null{n}") & ~is_number)
        not_finite.append(is_number & ~finite)
        values.append(F.when(F.col("__obj") & is_number & finite, number.cast("float")).alias(name))
    reason = (
        F.when(~F.col("__obj"), F.lit("not_object"))
        .when(_any(missing), F.lit("missing_key"))
        .when(_any(json_null), F.lit("null_value"))
        .when(_any(non_numeric), F.lit("non_numeric"))
        .when(_any(not_finite), F.lit("not_finite"))
        .otherwise(F.lit("ok"))
    )
    return classified.select(*keep, reason.alias("reason"), *values).withColumn("valid", F.col("reason") == "ok")


def record_struct(body, features: Sequence[str]) -> Column:
    """struct<reason, valid, <feature> float...> describing one request body, as one expression.

    Convenient for small inputs; :func:`with_record_fields` computes the same columns with each
    expensive step evaluated once per row.
    """
    v = parsed_body(body)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing, json_null, non_numeric, not_finite, values = [], [], [], [], []
    for name in features:
        item = F.try_variant_get(v, "$." + name, "variant")
        kind = F.schema_of_variant(item)
        is_number = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")
        number = F.try_variant_get(item, "$", "double")
        finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
        missing.append(item.isNull())
        json_null.append(item.isNotNull() & F.is_variant_null(item))
        non_numeric.append(item.isNotNull() & ~F.is_variant_null(item) & ~is_number)
        not_finite.append(is_number & ~finite)
        values.append(F.when(is_object & is_number & finite, number.cast("float")).alias(name))
    reason = (
        F.when(~is_object, F.lit("not_object"))
        .when(_any(missing), F.lit("missing_key"))
        .when(_any(json_null), F.lit("null_value"))
        .when(_any(non_numeric), F.lit("non_numeric"))
        .when(_any(not_finite), F.lit("not_finite"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(reason.alias("reason"), (reason == "ok").alias("valid"), *values)


def reason_message(reason) -> Column:
    """A readable error message for a non-ok reason; null for ok."""
    r = _col(reason)
    out = F.lit(None).cast("string")
    for key, text in reversed(list(_MESSAGES.items())):
        out = F.when(r == key, F.lit(text)).otherwise(out)
    return out
