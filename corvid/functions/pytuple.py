"""Word-count lines in Python tuple notation, written and read back exactly.

A line is ``(<string literal>, <count>)`` as Python prints the tuple ``(word, count)``:

* the literal uses single quotes, or double quotes when the word holds ``'`` and no ``"``;
* backslash, the single quote (inside single quotes), tab, LF and CR are escaped as
  ``\\\\ \\' \\t \\n \\r``; other unprintable characters (Unicode categories C and Z except the
  plain space) as ``\\xhh``, ``\\uhhhh`` or ``\\Uhhhhhhhh``;
* the count is a non-negative decimal integer.

Both directions are built from native expressions.  Words without any character that needs an
escape, the usual case, skip the per-character path entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's repr prints as an escape: unprintable (categories C, Z) except space.
UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"
# Characters that force the per-character path when writing.
_NEEDS_ESCAPE = r"[\\'\p{C}\p{Z}&&[^ ]]|\\"

_ESCAPE = r"\\(?:[\\'\"tnr]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})"
_SINGLE = r"'((?:[^'\\\n\r]++|" + _ESCAPE + r")*+)'"
_DOUBLE = r"\"((?:[^\"\\\n\r]++|" + _ESCAPE + r")*+)\""
# A whole tuple line: literal in either quote, comma and one space, count without leading zeros.
TUPLE_LINE = r"^\((?:" + _SINGLE + "|" + _DOUBLE + r"), (0|[1-9][0-9]*)\)$"
# One unit of a literal's body: an escape sequence or a single character.
_BODY_UNIT = r"(?s)\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|.)|."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hex_escape(ch: Column) -> Column:
    code = F.ascii(ch)
    digits = F.lower(F.hex(code))
    return (
        F.when(code < 0x100, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
        .when(code < 0x10000, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
        .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0")))
    )


def python_str_literal(word) -> Column:
    """The word as Python's ``repr`` prints a ``str``, quotes included."""
    w = _col(word)
    use_double = w.contains("'") & ~w.contains('"')
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))

    def escape_char(ch: Column) -> Column:
        return (
            F.when(ch == "\\", F.lit("\\\\"))
            .when((ch == "'") & ~use_double, F.lit("\\'"))
            .when(ch == "\t", F.lit("\\t"))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch.rlike(UNPRINTABLE), _hex_escape(ch))
            .otherwise(ch)
        )

    slow = F.array_join(F.transform(F.regexp_extract_all(w, F.lit("(?s)."), 0), escape_char), "")
    body = F.when(w.rlike(_NEEDS_ESCAPE), slow).otherwise(w)
    return F.concat(quote, body, quote)


def python_tuple_line(word, count) -> Column:
    """``(word, count)`` as Python prints the tuple, e.g. ``('it''s', 3)`` becomes ``("it's", 3)``."""
    return F.concat(
        F.lit("("), python_str_literal(word), F.lit(", "), _col(count).cast("string"), F.lit(")")
    )


def clean_tuple_line(value) -> Column:
    """The line with one trailing CR dropped and surrounding spaces and tabs trimmed."""
    no_cr = F.regexp_replace(_col(value), r"\r\z", "")
    return F.regexp_replace(no_cr, r"^[ \t]+|[ \t]+$", "")


def _decode_body(body: Column) -> Column:
    def decode_unit(u: Column) -> Column:
        second = F.substring(u, 2, 1)
        # A leading byte-order mark fixes UTF-32 to big-endian, so that U+FEFF itself decodes.
        code_point = F.decode(
            F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.substring(u, 3, 8), 8, "0"))), "UTF-32"
        )
        return (
            F.when(F.length(u) == 1, u)
            .when(second == "t", F.lit("\t"))
            .when(second == "n", F.lit("\n"))
            .when(second == "r", F.lit("\r"))
            .when(second.isin("x", "u", "U"), code_point)
            .otherwise(second)
        )

    slow = F.array_join(F.transform(F.regexp_extract_all(body, F.lit(_BODY_UNIT), 0), decode_unit), "")
    return F.when(body.contains("\\"), slow).otherwise(body)


def parse_tuple_line(value) -> Column:
    """struct<valid boolean, word string, count bigint> of one cleaned tuple line.

    ``valid`` is false for anything that is not a tuple of a string literal and a non-negative
    integer as Python prints it (truncated lines, stripped quotes, bad escapes, counts that do not
    fit 64 bits); word and count are then null.  One expression, for use on small inputs; for
    tables use :func:`with_tuple_fields`.
    """
    line = _col(value)
    matches = line.rlike(TUPLE_LINE)
    single = F.regexp_extract(line, TUPLE_LINE, 1)
    double = F.regexp_extract(line, TUPLE_LINE, 2)
    body = F.when(line.startswith("('"), single).otherwise(double)
    count = F.regexp_extract(line, TUPLE_LINE, 3).try_cast("long")
    valid = matches & count.isNotNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, _decode_body(body)).alias("word"),
        F.when(valid, count).alias("count"),
    )


def with_tuple_fields(df: DataFrame, line: str) -> DataFrame:
    """Adds ``valid``, ``word`` and ``count`` parsed from the cleaned tuple line in ``line``.

    Validity is one match of the whole-line pattern; the literal and the count are then cut out
    with string functions (the count follows the last ", ").  Each step is its own projection, so
    expressions stay small enough for code generation and a later filter on ``valid`` pulls only
    the line pattern down to the scan, not the decoding.
    """
    keep = [F.col(f"`{c}`") for c in df.columns]
    text = F.col(f"`{line}`")
    cut = df.select(*keep, text.rlike(TUPLE_LINE).alias("__ok"), F.substring(text, F.lit(2), F.length(text) - 2).alias("__inner"))
    counted = cut.select(*keep, "__ok", "__inner", F.substring_index("__inner", ", ", -1).alias("__count_text"))
    literal = F.substring(F.col("__inner"), F.lit(1), F.length("__inner") - F.length("__count_text") - 2)
    split = counted.select(*keep, "__ok", literal.alias("__literal"), F.col("__count_text").try_cast("long").alias("__count"))
    valid = F.col("__ok") & F.col("__count").isNotNull()
    body = F.substring(F.col("__literal"), F.lit(2), F.length("__literal") - 2)
    return split.select(
        *keep,
        valid.alias("valid"),
        F.when(valid, _decode_body(body)).alias("word"),
        F.when(valid, F.col("__count")).alias("count"),
    )
