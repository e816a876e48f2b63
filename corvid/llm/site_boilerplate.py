"""Removal of boilerplate lines by their frequency within a site.

A navigation bar or a licence line is common on one site and may be rare elsewhere, so a line is
judged against its own host: the pages of the host that contain it, divided by all pages of the
host.  Exact copies of a page count once, so that a page fetched many times does not turn its own
text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.stored import stored
from corvid.llm.working_columns import keeps_callers_columns

#: A line on more than this share of a host's pages is boilerplate.
RATIO = 0.1
#: On fewer pages than this a line is never boilerplate, however small the host.
LEAST_PAGES = 3


def _line_hash(line: Column) -> Column:
    return F.when(line.rlike(r"\S"), F.xxhash64(line))


def boilerplate_lines(pages: DataFrame, host: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The hashes of each host's boilerplate lines: ``host``, ``lines``.

    A page with L different lines adds L to the counts, so a host has at most (mean L) / ``ratio``
    boilerplate lines and each row stays small, whatever the number of pages.
    """
    hashes = F.array_compact(F.array_distinct(F.transform(F.split("text", "\n"), _line_hash)))
    distinct = (
        pages.where(F.col(host).isNotNull() & F.col("text").isNotNull())
        .select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), F.length("text").alias("size"), hashes.alias("lines"))
        .distinct()
    )
    distinct = stored(distinct, "page-lines")
    totals = distinct.groupBy("host").agg(F.count("*").alias("pages"))
    counts = distinct.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    common = counts.join(totals, "host").where(F.col("n") > ratio * F.col("pages"))
    return stored(common.groupBy("host").agg(F.collect_list("line").alias("lines")), "boilerplate")


@keeps_callers_columns
def remove_boilerplate(pages: DataFrame, host: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` without the boilerplate lines of their host in ``text``, and ``n_dropped_lines``.

    Lines end at a line feed and are compared exactly; blank lines are never boilerplate and stay.
    A page that consists of boilerplate only comes back with an empty text.  Pages without a host,
    and null or empty texts, stay as they are.  Repeated rows all come back.
    """
    common = boilerplate_lines(pages, host, ratio, least_pages).toDF("_host", "_common")
    split = pages.drop("n_dropped_lines").join(common, F.col(f"`{host}`") == F.col("_host"), "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_common", _line_hash(line)), F.lit(False)))
    cleaned = split.select("*", F.when(F.col("_common").isNotNull(), left).alias("_left"))
    content = F.exists("_left", lambda line: line.rlike(r"\S"))
    fewer = F.size("_left") < F.size(lines)
    text = F.when(fewer, F.when(content, F.array_join("_left", "\n")).otherwise("")).otherwise(F.col("text"))
    dropped = F.when(fewer, F.size(lines) - F.size("_left")).otherwise(0).cast("long")
    others = [text.alias(name) if name == "text" else F.col(f"`{name}`") for name in pages.columns if name != "n_dropped_lines"]
    return cleaned.select(*others, dropped.alias("n_dropped_lines"))
