"""Count files, text folders, delimited files and the incremental count table."""

import pytest
from pyspark.sql import functions as F

from corvid.plans import words
from corvid.sources.counts import read_count_tuples, read_counts_tsv, write_counts_tsv, write_counts_tuples
from tests.test_functions import ODD_WORDS


def test_tsv_is_unquoted_byte_ordered_and_reads_back(spark, scratch):
    # made-up words, including ones that start with quotes and non-ASCII letters
    counts = spark.createDataFrame(
        [(w, i + 1) for i, w in enumerate(['"x"', "'y", "b", "a,", "Ωμέγα", "雨", "Z", "ñ"])], "word string, count long"
    )
    folder = scratch("tsv")
    write_counts_tsv(counts.repartition(3), folder)
    lines = [r.value for r in spark.read.text(folder).orderBy(F.col("_metadata.file_name")).collect()]
    words_in_files = [line.rsplit("\t", 1)[0] for line in lines]
    assert words_in_files == sorted(words_in_files, key=lambda w: w.encode("utf-8"))
    assert '"x"\t1' in lines
    back = read_counts_tsv(spark, folder)
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        write_counts_tsv(counts, folder)


def test_tuple_files_round_trip_odd_words(spark, scratch):
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(ODD_WORDS)], "word string, count long")
    folder = scratch("tuples")
    write_counts_tuples(counts, folder)
    lines = {r.value for r in spark.read.text(folder).collect()}
    assert lines == {repr((w, i)) for i, w in enumerate(ODD_WORDS)}
    back = read_count_tuples(spark, folder)
    assert back.where(~F.col("valid")).count() == 0
    pairs = back.select("word", "count")
    assert pairs.exceptAll(counts).count() == 0 and counts.exceptAll(pairs).count() == 0


def test_word_count_job_refuses_an_existing_output(spark, sf001, scratch):
    folder = scratch("wc-out")
    words.count_words_to_tsv(spark, f"{sf001}/text_lines.parquet", folder).count()
    with pytest.raises(Exception):
        words.count_words_to_tsv(spark, f"{sf001}/text_lines.parquet", folder)


def test_incremental_counts_apply_each_increment_once(spark, sf001, scratch):
    root = scratch("wc-table")
    once = words.word_count_incremental(spark, sf001, table_root=root)
    twice = words.word_count_incremental(spark, sf001, table_root=root)
    full = words.word_counts(spark.read.parquet(f"{sf001}/text_lines.parquet"))
    assert twice.exceptAll(full).count() == 0 and full.exceptAll(twice).count() == 0
    assert once.exceptAll(twice).count() == 0


def test_an_interrupted_merge_loses_no_increment(spark, scratch):
    from corvid.sources import storage

    def counts(*rows):
        return spark.createDataFrame(rows, "word string, count long")

    root = scratch("wc-table-interrupted")
    counts(("lost", 1)).write.parquet(f"{root}/data-unfinished")  # a first write that stopped
    words.create_count_table(spark, root, counts(("a", 1)))
    # increment A stopped while it committed; B is merged, then A runs again, and once more
    storage.write_text(spark, f"{root}/versions/1", "")
    words.merge_increment(spark, root, counts(("a", 2), ("b", 1)), "B")
    for _ in range(2):
        table = words.merge_increment(spark, root, counts(("a", 4), ("c", 1)), "A")
        assert sorted(map(tuple, table.collect())) == [("a", 7), ("b", 1), ("c", 1)]


def test_documents_read_with_the_declared_schema(spark, scratch):
    import datetime as dt
    import os

    from corvid.sources.documents import read_documents
    from corvid.sources.tables import INCIDENT_DOCS

    folder = scratch("json-docs")
    os.makedirs(folder)
    # made-up documents: keys in any order, an unknown key, missing keys, offsets other than UTC
    with open(f"{folder}/docs.json", "w") as f:
        f.write('{"offense":"THEFT","doc_id":"a1","note":"extra","ingested_at":"2024-03-01T10:00:00.123456+02:00"}\n')
        f.write('{"doc_id":"a2","latitude":38.5,"ingested_at":"2024-03-01T23:30:00Z","district":"1"}\n')
        f.write('{"doc_id":"a2","latitude":38.5,"ingested_at":"2024-03-01T23:30:00Z","district":"1"}\n')
    rows = read_documents(spark, folder, INCIDENT_DOCS).select("doc_id", "district", "offense", "latitude", F.unix_micros("ingested_at").alias("t")).collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    first = dt.datetime(2024, 3, 1, 8, 0, 0, 123456, tzinfo=dt.timezone.utc)
    second = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    assert [tuple(r) for r in rows] == [
        ("a1", None, "THEFT", None, (first - epoch) // dt.timedelta(microseconds=1)),
        ("a2", "1", None, 38.5, (second - epoch) // dt.timedelta(microseconds=1)),
        ("a2", "1", None, 38.5, (second - epoch) // dt.timedelta(microseconds=1)),
    ]


def test_delimited_with_a_declared_schema_infers_nothing(spark, scratch):
    import os

    from corvid.sources.delimited import read_delimited

    folder = scratch("csv-declared")
    os.makedirs(folder)
    # made-up rows: a numeric-looking label stays text because the schema says so
    with open(f"{folder}/t.csv", "w") as f:
        f.write("obj_id;x;type\n1;0.5;7\n2;;STAR\n")
    df = read_delimited(spark, folder, schema="obj_id long, x double, type string")
    assert df.dtypes == [("obj_id", "bigint"), ("x", "double"), ("type", "string")]
    assert [tuple(r) for r in df.collect()] == [(1, 0.5, "7"), (2, None, "STAR")]
