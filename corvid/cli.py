"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m corvid``.

Examples::

    spark-submit corvid/cli.py hourly-counts --input /data/incident_docs.parquet --text-time
    spark-submit corvid/cli.py word-count --input /data/text_lines.parquet --output /out/wc --mode whitespace
    spark-submit corvid/cli.py select-models --input /data/sky_objects.parquet --output /out/models
    spark-submit corvid/cli.py score --input /data/scoring_requests.parquet --models /out/models --output /out/answers

Inputs are Parquet datasets with the columns the job reads; outputs must not exist yet unless
``--overwrite`` is given where offered.  The session comes from ``SparkSession.builder``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (``--conf`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _hourly(spark: SparkSession, args) -> None:
    from corvid.plans import hourly

    if args.text_time:
        histogram, rejected = hourly.run_incident_hour_histogram(spark, args.input, args.json_lines)
        print(json.dumps({"rejected_times": rejected}))
    else:
        histogram = hourly.call_hour_histogram(spark.read.parquet(args.input))
    for row in histogram.collect():
        print(json.dumps({"hour": row["hour"], "N": row["N"]}))


def _word_count(spark: SparkSession, args) -> None:
    from corvid.plans import words

    if args.mode == "whitespace":
        counts = words.count_words_to_tsv(spark, args.input, args.output, args.text_files)
    else:
        counts = words.count_words_to_tuples(spark, args.input, args.output, args.text_files)
    if args.top:
        for row in words.top_words(counts, args.top).collect():
            print(json.dumps({"rank": row["rank"], "word": row["word"], "count": row["count"]}, ensure_ascii=False))


def _top_words(spark: SparkSession, args) -> None:
    from corvid.plans import countfiles

    for row in countfiles.top_words_from_count_folder(spark, args.input, args.output, args.top).collect():
        print(json.dumps({"rank": row["rank"], "word": row["word"], "count": row["count"]}, ensure_ascii=False))


def _select_models(spark: SparkSession, args) -> None:
    from corvid.plans import training

    selection = training.run_model_selection(spark, args.input, args.output, overwrite=args.overwrite, delimited=args.delimited, for_requests=args.for_requests)
    for row in selection.report.collect():
        print(json.dumps({"model": row["model"], "max_depth": row["max_depth"], "max_bins": row["max_bins"], "auc": row["auc"]}))


def _score(spark: SparkSession, args) -> None:
    from corvid.plans import scoring
    from corvid.sources.models import load_model

    answers = scoring.score_requests(spark.read.parquet(args.input), load_model(spark, args.models, args.family))
    answers.write.mode("errorifexists").parquet(args.output)


def parser() -> argparse.ArgumentParser:
    """The argument parser of the command line."""
    p = argparse.ArgumentParser(prog="corvid", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    h = sub.add_parser("hourly-counts", help="records per UTC hour of day, busiest first")
    h.add_argument("--input", required=True)
    h.add_argument("--text-time", action="store_true", help="cdatetime is text (incident documents)")
    h.add_argument("--json-lines", action="store_true", help="with --text-time: the input is files of JSON lines")
    h.set_defaults(run=_hourly)

    w = sub.add_parser("word-count", help="word counts of text lines written as count files")
    w.add_argument("--input", required=True)
    w.add_argument("--output", required=True)
    w.add_argument("--mode", choices=("whitespace", "space"), default="whitespace")
    w.add_argument("--top", type=int, default=0, help="also print the k most frequent words")
    w.add_argument("--text-files", action="store_true", help="the input is text files, not a Parquet table")
    w.set_defaults(run=_word_count)

    t = sub.add_parser("top-words", help="the most frequent words of a folder of count files, the last line of a word winning")
    t.add_argument("--input", required=True)
    t.add_argument("--output", required=True, help="new folder for the parsed lines, invalid ones apart")
    t.add_argument("--top", type=int, default=50)
    t.set_defaults(run=_top_words)

    m = sub.add_parser("select-models", help="tune a tree and a forest, save them and print the report")
    m.add_argument("--input", required=True)
    m.add_argument("--output", required=True)
    m.add_argument("--overwrite", action="store_true")
    m.add_argument("--delimited", action="store_true", help="the input is ';'-separated files with a header")
    m.add_argument("--for-requests", action="store_true", help="use the measures alone, so that the models can score requests")
    m.set_defaults(run=_select_models)

    s = sub.add_parser("score", help="label scoring requests with a saved model store")
    s.add_argument("--input", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--family", choices=("rf", "dt"), default="rf")
    s.set_defaults(run=_score)
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the exit status."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"corvid {args.command}").getOrCreate()
    args.run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
