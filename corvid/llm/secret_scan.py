"""Finds credentials in texts: known shapes, and strings whose characters look random.

Known shapes are three patterns.  Beside them every long unbroken string is judged by the Shannon
entropy of a window that slides over it: for the class of characters that the string is made of,
some window must be more mixed than words, names and numbers are.  The entropy follows from the
counts of the characters in the window, and moving on by one changes two counts.  An allow-list
suppresses strings of harmless shapes.  Everything is a column expression; most texts have no
match and cost one search per pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known shapes in order, with their patterns.  The last number is the least length: of
#: the value (group 2) for assignments, of the whole match for the others.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHAPES = {"assign": (ASSIGN, 2, 6), "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
#: The same matches as those of the shapes with their least length, found without the short ones.
FASTER = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Character classes from narrow to wide, and the entropy in bits per character that some window
#: of a string in the class must exceed.  Of random strings of ``WINDOW`` characters less than one in
#: a hundred stays below: of 16 characters for the first two, of 32 or 36 for the next, of 62 or 64 for
#: the last.  Longer strings have more windows and are missed less.  What the allow-list takes comes
#: on top: of 20 random characters up to one string in 20, of 32 less than one in 100.
CLASSES = ((r"^[0-9a-f]+$", 2.89), (r"^[0-9A-F]+$", 2.89), (r"^[a-z0-9]+$", 3.34), (r"^[A-Z0-9]+$", 3.34), (r"^[A-Za-z0-9+/_-]+$", 3.64))
WINDOW = 20
#: Never reported by entropy: UUIDs, and words, numbers and paths, in whose parts no letter follows a digit.
#: Of random strings of letters and digits few are like that; the pattern never steps back, for long strings.
ALLOWED = (r"(?:[A-Za-z]*+[0-9]*+(?:[+/_-]++|$))++", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")

_SPAN = "struct<start: int, kind: int, end: int>"


def _no_spans() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _spans(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Spans of the leftmost matches that do not overlap, in characters.

    The pieces between the matches and the matches themselves add up to the places.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("piece"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), group).alias("value"),
    )
    begin = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["piece"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")).cast(_SPAN)
        more = F.when(F.length(x["value"]) >= least, F.array(span)).otherwise(_no_spans())
        return F.struct(end.alias("at"), F.concat(state["spans"], more).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, begin, step)["spans"]).otherwise(_no_spans())


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def window_entropy(string: Column) -> Column:
    """The largest Shannon entropy, in bits per character, of a window of ``WINDOW`` characters."""
    chars = F.split(string, "")
    alphabet = F.array_distinct(chars)
    numbers = F.transform(chars, lambda c: F.array_position(alphabet, c).cast("int"))
    moves = F.zip_with(numbers, F.concat(F.array_repeat(F.lit(0), WINDOW), F.slice(numbers, 1, F.greatest(F.size(numbers) - WINDOW, F.lit(0)))), lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    begin = F.struct(
        F.array_repeat(F.lit(0), F.size(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("n"), F.lit(0.0).alias("best")
    )

    def step(state: Column, move: Column) -> Column:
        counts, new, old = state["counts"], move["new"], move["old"]
        into = F.element_at(counts, new)
        out = F.when(old > 0, F.element_at(counts, F.greatest(old, F.lit(1)))).otherwise(0)
        change = _weight(into + 1) - _weight(into) + _weight(out - 1) - _weight(out)
        total = state["sum"] + F.when(new == old, 0.0).otherwise(change)
        moved = F.transform(counts, lambda c, k: c + (k + 1 == new).cast("int") - (k + 1 == old).cast("int"))
        n = state["n"] + 1
        entropy = F.log2(F.lit(float(WINDOW))) - total / WINDOW
        best = F.when(n >= WINDOW, F.greatest(state["best"], entropy)).otherwise(state["best"])
        return F.struct(moved.alias("counts"), total.alias("sum"), n.alias("n"), best.alias("best"))

    return F.aggregate(moves, begin, step)["best"]


def _is_random(string: Column) -> Column:
    limit = F.coalesce(*[F.when(string.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES])
    allowed = string.rlike("^(?:" + "|".join(ALLOWED) + ")$")
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(string) > limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of suspected secrets per document: ``doc_id``, ``base`` and ``added``.

    Both are arrays of ``start``, ``kind``, ``end`` in characters, the end exclusive, sorted by
    start.  ``base`` has the known shapes: kind 0 for assignments, 1 for access keys, 2 for hex
    strings.  ``added`` has kind 3, random strings that lie in no base span.  A null or empty text
    has none.  Every row comes back, repeated rows too; other columns are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    shapes = [_spans(text, FASTER.get(name, pattern), kind, group, least) for kind, (name, (pattern, group, least)) in enumerate(SHAPES.items())]
    strings = _spans(text, CANDIDATE, 3, 0, WINDOW)
    found = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text.alias("text"), F.array_sort(F.concat(*shapes)).alias("base"), strings.alias("strings"))
    outside = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
    random = F.filter(outside, lambda s: _is_random(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return found.select("doc_id", "base", F.when(F.size("strings") > 0, random).otherwise(F.col("strings")).alias("added"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(name) for name in (*SHAPES, "entropy")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
