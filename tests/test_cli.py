"""The command line runs the batch jobs with paths as arguments."""

import json

from corvid import cli


def test_hourly_counts_from_text_times(spark, sf001, capsys):
    cli.main(["hourly-counts", "--input", f"{sf001}/incident_docs.parquet", "--text-time"])
    lines = [json.loads(x) for x in capsys.readouterr().out.splitlines()]
    assert "rejected_times" in lines[0]
    counts = [x["N"] for x in lines[1:]]
    assert counts == sorted(counts, reverse=True) and len(counts) <= 25


def test_word_count_writes_and_ranks(spark, sf001, scratch, capsys):
    out = scratch("cli-wc")
    cli.main(["word-count", "--input", f"{sf001}/text_lines.parquet", "--output", out, "--mode", "space", "--top", "5"])
    ranks = [json.loads(x)["rank"] for x in capsys.readouterr().out.splitlines()]
    assert ranks == [1, 2, 3, 4, 5]
    assert spark.read.text(out).count() > 0


def test_text_time_histogram_reports_unreadable_times(spark, sf001, caplog):
    import logging

    from corvid.plans import hourly
    from corvid.sources.tables import read_table
    from pyspark.sql import functions as F

    with caplog.at_level(logging.WARNING, logger="corvid.plans.hourly"):
        histogram, rejected = hourly.run_incident_hour_histogram(spark, f"{sf001}/incident_docs.parquet")
    docs = read_table(spark, sf001, "incident_docs")
    expected = hourly.with_event_time(docs).where(F.col("cdatetime").isNotNull() & F.col("event_time").isNull()).count()
    assert rejected == expected > 0
    assert f"{expected} present time strings could not be read" in caplog.text
    assert sum(r.N for r in histogram.collect()) == docs.count()
