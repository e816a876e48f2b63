"""Streaming histograms and word counts: resume after a stop, and agree with batch."""

from pyspark.sql import functions as F

from corvid.plans import hourly, words
from corvid.sources.tables import read_table
from corvid.streaming import jobs


def _feed_in_two_parts(table, source):
    first, second = table.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(source)
    return second


def test_hourly_stream_resumes_without_recounting(spark, sf001, scratch):
    base = scratch("hourly-stream")
    calls = read_table(spark, sf001, "dispatch_calls")
    rest = _feed_in_two_parts(calls, f"{base}/in")
    args = (spark, f"{base}/in", f"{base}/ckpt", f"{base}/out")
    jobs.start_hourly_counts(*args, max_files=1).awaitTermination()
    midway = {r.hour: r.N for r in jobs.read_hourly_counts(spark, f"{base}/out").collect()}
    rest.repartition(2).write.mode("append").parquet(f"{base}/in")
    jobs.start_hourly_counts(*args, max_files=1).awaitTermination()
    final = jobs.read_hourly_counts(spark, f"{base}/out").collect()
    assert [tuple(r) for r in final] == [tuple(r) for r in hourly.call_hour_histogram(calls).collect()]
    assert all(final_n >= midway.get(h, 0) for h, final_n in ((r.hour, r.N) for r in final))


def test_clock_hour_stream_counts_every_timed_row(spark, sf001, scratch):
    base = scratch("clock-hour-stream")
    calls = read_table(spark, sf001, "dispatch_calls")
    rest = _feed_in_two_parts(calls, f"{base}/in")
    args = (spark, f"{base}/in", f"{base}/ckpt", f"{base}/out")
    jobs.start_calls_per_clock_hour(*args, max_files=1).awaitTermination()
    rest.repartition(2).write.mode("append").parquet(f"{base}/in")
    jobs.start_calls_per_clock_hour(*args, max_files=1).awaitTermination()
    got = jobs.read_calls_per_clock_hour(spark, f"{base}/out")
    expected = hourly.calls_per_clock_hour(calls)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.agg(F.sum("N")).first()[0] == calls.where(F.col("cdatetime").isNotNull()).count()


def test_word_count_stream_never_decreases_and_ends_at_batch(spark, sf001, scratch):
    base = scratch("word-stream")
    lines = read_table(spark, sf001, "text_lines")
    rest = _feed_in_two_parts(lines, f"{base}/in")
    args = (spark, f"{base}/in", f"{base}/ckpt", f"{base}/out")
    jobs.start_word_counts(*args, max_files=1).awaitTermination()
    rest.repartition(2).write.mode("append").parquet(f"{base}/in")
    jobs.start_word_counts(*args, max_files=1).awaitTermination()
    log = spark.read.parquet(f"{base}/out")
    assert log.select("batch_id").distinct().count() >= 4
    from pyspark.sql import Window

    previous = F.lag("count").over(Window.partitionBy("word").orderBy("batch_id"))
    assert log.withColumn("prev", previous).where(F.col("count") < F.col("prev")).count() == 0
    got = jobs.read_word_counts(spark, f"{base}/out")
    expected = words.word_counts(lines)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_top_words_stream_is_exact_after_many_batches(spark, sf001, scratch):
    base = scratch("top-stream")
    lines = read_table(spark, sf001, "text_lines")
    lines.repartition(6).write.parquet(f"{base}/in")
    jobs.start_top_words(spark, f"{base}/in", f"{base}/ckpt", f"{base}/out", max_files=1).awaitTermination()
    got = [tuple(r) for r in jobs.read_top_words(spark, f"{base}/out").collect()]
    expected = [tuple(r) for r in words.top_words(words.word_counts(lines)).collect()]
    assert got == expected


def test_word_counts_read_from_snapshots_and_the_log_after_them(spark, sf001, scratch):
    base = scratch("word-snapshots")
    lines = read_table(spark, sf001, "text_lines")
    lines.repartition(5).write.parquet(f"{base}/in")
    jobs.start_word_counts(spark, f"{base}/in", f"{base}/ckpt", f"{base}/out", max_files=1, snapshot_every=2).awaitTermination()
    from corvid.sources import storage

    assert sorted(storage.child_names(spark, f"{base}/out/_snapshots")) == ["upto=1", "upto=3"]
    got = jobs.read_word_counts(spark, f"{base}/out")
    expected = words.word_counts(lines)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
