"""Property tests over generated text: tuple lines and tokenizers against plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corvid.functions import pytuple, tokens

WORDS = st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=300)
LINES = st.lists(
    st.text(alphabet=st.sampled_from(list("ab é雨'\"\\\t\x0b\x0c\r\n﻿ ,")), max_size=30), min_size=1, max_size=200
)


def _python_escapes(word: str) -> bool:
    return any(not c.isprintable() and c != " " for c in word)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(words=WORDS)
def test_tuple_lines_round_trip_any_text(spark, words):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, word string")
    out = df.select(
        "i",
        "word",
        pytuple.python_tuple_line("word", "i").alias("line"),
        F.col("word").rlike(pytuple.UNPRINTABLE).alias("jvm_escapes"),
    )
    parsed = out.select("*", pytuple.parse_tuple_line(pytuple.clean_tuple_line("line")).alias("p")).collect()
    for r in parsed:
        assert r.p["valid"] and r.p["word"] == r.word and r.p["count"] == r.i
        # Python and the JVM may know different Unicode versions; where they agree on which
        # characters are unprintable, the line is exactly Python's repr.
        if r.jvm_escapes == _python_escapes(r.word):
            assert r.line == repr((r.word, r.i))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=LINES)
def test_tokenizers_match_their_definitions(spark, lines):
    import re

    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, v string")
    got = df.select("i", "v", tokens.whitespace_tokens("v").alias("ws"), tokens.space_tokens("v").alias("sp")).collect()
    for r in got:
        assert r.ws == [t for t in re.split("[ \t\n\r\f]+", r.v) if t]
        line = r.v[:-1] if r.v.endswith("\r") else r.v
        assert r.sp == line.split(" ")
