"""Column functions on small hand-built rows, including odd ones."""

import json
import math

import pytest
from pyspark.sql import functions as F

from corvid.functions import pytuple, records, timeparse, tokens
from corvid.sources.tables import MEASURES


def test_text_times_are_utc_whatever_the_session_zone(spark):
    rows = [
        ("2024-01-01T00:00:00Z", 0),
        ("2024-01-02 00:59:59", 0),
        ("2024-01-01T23:30:00-02:00", 1),
        ("2024-01-01T23:59:59.999Z", 23),
        (None, None),
        (" 2024-03-05 ", 0),
        ("1700000000000", 22),
        ("2024-01-01T10:00:00.123456789+05:30", 4),
    ]
    df = spark.createDataFrame(rows, "t string, expected int")
    got = df.select(timeparse.hour_utc(timeparse.parse_text_instant("t")).alias("h"), "expected").collect()
    assert [r.h for r in got] == [r.expected for r in got]


@pytest.mark.parametrize(
    "text", ["junk", "", "   ", "N/A", "unknown", "2024-02-31 10:00:00", "2024-13-01", "2024-01-01 25:00:00",
             "2024-01-01T10:00", "2024-01-01 10:00:00+0200", "99999999999999999999", "2024-1-1"]
)
def test_unreadable_times_are_null(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(timeparse.parse_text_instant("t").alias("ts")).first().ts is None


def test_calendar_fields(spark):
    df = spark.createDataFrame([("2024-01-07T23:30:00-02:00",)], "t string").select(
        timeparse.parse_text_instant("t").alias("ts")
    )
    r = df.select(
        timeparse.iso_weekday_utc("ts").alias("w"),
        timeparse.date_utc("ts").alias("d"),
        F.unix_micros(timeparse.hour_start_utc("ts")).alias("hs"),
    ).first()
    assert r.w == 1  # 2024-01-08 01:30 UTC is a Monday
    assert str(r.d) == "2024-01-08"
    assert r.hs == 1704675600 * 1_000_000


def test_tokenizer_modes_differ_as_documented(spark):
    lines = ["a b  a", "", " A\ta,", "it's b "]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    ws = [t for r in df.select(tokens.whitespace_tokens("v").alias("t")).collect() for t in r.t]
    sp = [t for r in df.select(tokens.space_tokens("v").alias("t")).collect() for t in r.t]
    from collections import Counter

    assert Counter(ws) == Counter({"A": 1, "a": 2, "a,": 1, "b": 2, "it's": 1})
    assert Counter(sp) == Counter({"": 4, "A\ta,": 1, "a": 2, "b": 2, "it's": 1})


def test_space_mode_drops_one_trailing_cr_and_keeps_other_controls(spark):
    df = spark.createDataFrame([("x \r",), ("\x0b﻿ y",), ("a\r\r",)], "v string")
    got = [r.t for r in df.select(tokens.space_tokens("v").alias("t")).collect()]
    assert got == [["x", ""], ["\x0b﻿", "y"], ["a\r"]]


def test_whitespace_mode_keeps_vertical_tab_and_bom_inside_tokens(spark):
    df = spark.createDataFrame([("﻿a\x0bb\fc d",)], "v string")
    assert df.select(tokens.whitespace_tokens("v").alias("t")).first().t == ["﻿a\x0bb", "c d"]


def test_blank_lines(spark):
    df = spark.createDataFrame([(x,) for x in ["", " ", "\t\x0b\f\r\n", " ", " x "]], "v string")
    assert [r.b for r in df.select(tokens.is_blank("v").alias("b")).collect()] == [True, True, True, False, False]


ODD_WORDS = ["a", "it's", '"x"', "\"it's\"", "home,", "", "a\tb", "a\\b", "(é)", "x\x0by", "﻿z", " ",
             "😀", "\x00", "a\nb\r", "​", "'", '"', "\U000e0001", "Ωμέγα", "雨"]


def test_tuple_lines_match_python_repr_and_read_back(spark):
    df = spark.createDataFrame([(w, i) for i, w in enumerate(ODD_WORDS)], "word string, n long")
    encoded = df.select("word", "n", pytuple.python_tuple_line("word", "n").alias("line"))
    for r in encoded.collect():
        assert r.line == repr((r.word, r.n))
    decoded = encoded.select("word", "n", pytuple.parse_tuple_line(pytuple.clean_tuple_line("line")).alias("p"))
    for r in decoded.collect():
        assert r.p["valid"] and r.p["word"] == r.word and r.p["count"] == r.n


@pytest.mark.parametrize(
    "line,expected",
    [
        ("('a', 1)", ("a", 1)),
        ("  ('b', 3)\t\r", ("b", 3)),
        ('("a\'", 2)', ("a'", 2)),
        ("('\\x41\\u00e9\\U0001f600', 7)", ("Aé😀", 7)),
        ("('a', 01)", None),
        ("('a,' 1)", None),
        ("a, 1", None),
        ("('a', -1)", None),
        ("('a\\q', 1)", None),
        ("('a', 1", None),
        ("(a, 1)", None),
        ("('a', 99999999999999999999)", None),
    ],
)
def test_tuple_line_validation(spark, line, expected):
    df = spark.createDataFrame([(line,)], "v string")
    p = df.select(pytuple.parse_tuple_line(pytuple.clean_tuple_line("v")).alias("p")).first().p
    if expected is None:
        assert not p["valid"] and p["word"] is None and p["count"] is None
    else:
        assert p["valid"] and (p["word"], p["count"]) == expected


def _python_reason(body):
    try:
        obj = json.loads(body)
    except Exception:
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    if any(k not in obj for k in MEASURES):
        return "missing_key"
    if any(obj[k] is None for k in MEASURES):
        return "null_value"
    if any(isinstance(obj[k], bool) or not isinstance(obj[k], (int, float)) for k in MEASURES):
        return "non_numeric"
    if any(not math.isfinite(obj[k]) for k in MEASURES):
        return "not_finite"
    return "ok"


def _body(**overrides):
    values = {m: 1.5 for m in MEASURES}
    values.update(overrides)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in values.items() if v is not ...) + "}"


BODIES = [
    _body(),
    _body(i=5),
    _body(i="null"),
    _body(i='"n/a"'),
    _body(i="NaN"),
    _body(i="Infinity"),
    _body(i="-Infinity"),
    _body(i="1e400"),
    _body(i="true"),
    _body(i="[1]"),
    _body(i='{"x": 1}'),
    _body(i=...),
    _body(I=2.0, i=...),
    _body(extra='"' + "x" * 5000 + '"'),
    '{"expAB_z": 1.0',
    "",
    "null",
    "[]",
    "{}",
    "plain text",
]


def test_request_reasons_agree_with_python_json(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = df.select("body", records.record_struct("body", MEASURES).alias("r")).collect()
    for row in got:
        assert row.r["reason"] == _python_reason(row.body), row.body[:80]
        assert row.r["valid"] == (row.r["reason"] == "ok")


def test_valid_request_values_are_narrowed_to_float(spark):
    df = spark.createDataFrame([(_body(i="0.1", q_r=7),)], "body string")
    r = df.select(records.record_struct("body", MEASURES).alias("r")).first().r
    import struct

    assert r["i"] == struct.unpack("f", struct.pack("f", 0.1))[0]
    assert r["q_r"] == 7.0


def test_staged_request_parser_agrees_with_python_json(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "id int, body string")
    got = records.with_record_fields(df, "body", MEASURES).orderBy("id").collect()
    for row in got:
        assert row.reason == _python_reason(row.body), row.body[:80]
        assert row.valid == (row.reason == "ok")
        if row.valid:
            assert all(row[m] is not None for m in MEASURES)


def test_staged_tuple_parser_agrees_with_the_single_expression(spark):
    # made-up lines: valid ones in both quote styles, and broken ones
    lines = [repr((w, i)) for i, w in enumerate(ODD_WORDS)] + [
        "('a', 01)", "('a,' 1)", "a, 1", "('a', -1)", "('a\\\\q', 1)", "('a', 1", "(a, 1)", "('a', 99999999999999999999)",
        "('a', 5), ('b', 6)", "('', 0)", "(\"\", 3)", "()", "(", "('x', )",
    ]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string")
    staged = {r.id: (r.valid, r.word, r["count"]) for r in pytuple.with_tuple_fields(df, "line").collect()}
    single = df.select("id", pytuple.parse_tuple_line("line").alias("p")).collect()
    for r in single:
        assert staged[r.id] == (r.p["valid"], r.p["word"], r.p["count"]), lines[r.id]


def test_strict_mode_fails_on_an_unreadable_time(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z",), (None,), ("junk",)], "t string")
    lenient = df.select(timeparse.parse_text_instant("t").alias("ts")).collect()
    assert [r.ts is None for r in lenient] == [False, True, True]
    with pytest.raises(Exception, match="unreadable time: junk"):
        df.select(timeparse.parse_text_instant("t", strict=True).alias("ts")).collect()


def test_extra_formats_are_tried_after_the_standard_ones(spark):
    df = spark.createDataFrame([("01/02/2024 10:30 +0000",), ("2024-01-01T05:00:00Z",)], "t string")
    hours = df.select(timeparse.hour_utc(timeparse.parse_text_instant("t", formats=["MM/dd/yyyy HH:mm Z"])).alias("h"))
    assert [r.h for r in hours.collect()] == [10, 5]
