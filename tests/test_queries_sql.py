"""Every job that can be stated in SQL against its DuckDB statement, on two sets of tables."""

import pytest

from corvid.plans import collocations, countfiles, hourly, objects, precursors, scoring, wordindex, words
from corvid.streaming import bursts, jobs
from tests.compare import diff, duck_connection, duck_rows, spark_rows
from tests.conftest import TABLES, data_dir

CASES = [
    (hourly.hourly_counts_from_strings, hourly.INCIDENT_HOUR_HISTOGRAM_SQL),
    (hourly.hourly_counts_document_shape, hourly.INCIDENT_HOUR_HISTOGRAM_NESTED_SQL),
    (hourly.hourly_counts_distinct_docs, hourly.INCIDENT_HOUR_DISTINCT_DOCS_SQL),
    (hourly.hourly_counts_by_district, hourly.INCIDENT_DISTRICT_HOURS_SQL),
    (hourly.hourly_counts_by_offense, hourly.INCIDENT_OFFENSE_HOURS_SQL),
    (hourly.parse_incident_times_table, hourly.INCIDENT_TIMES_SQL),
    (hourly.incident_time_rejects, hourly.REJECTED_TIME_COUNTS_SQL),
    (hourly.repeated_incident_docs, hourly.REPEATED_DOCUMENTS_SQL),
    (hourly.hourly_counts_typed, hourly.CALL_HOUR_HISTOGRAM_SQL),
    (hourly.weekday_hour_counts, hourly.CALL_WEEKDAY_HOURS_SQL),
    (hourly.daily_counts, hourly.CALL_DAYS_SQL),
    (hourly.busiest_hour_per_district_table, hourly.BUSIEST_HOUR_PER_DISTRICT_SQL),
    (hourly.calls_against_usual_table, hourly.CALLS_AGAINST_USUAL_SQL),
    (words.file_keywords_table, words.FILE_KEYWORDS_SQL),
    (hourly.hourly_counts_by_call_type, hourly.CALL_TYPE_HOURS_SQL),
    (jobs.hourly_counts_stream, hourly.CALL_HOUR_HISTOGRAM_SQL),
    (jobs.calls_per_clock_hour_stream, hourly.CALLS_PER_CLOCK_HOUR_SQL),
    (hourly.hourly_counts_events, hourly.EVENT_HOUR_HISTOGRAM_SQL),
    (words.word_count_documents_space, words.MULTILINE_SPACE_WORD_COUNTS_SQL),
    (words.top_words_per_language_table, words.TOP_WORDS_PER_LANGUAGE_SQL),
    (words.word_count_whitespace, words.WHITESPACE_WORD_COUNTS_SQL),
    (words.word_count_space, words.SPACE_WORD_COUNTS_SQL),
    (words.counts_tsv_roundtrip, words.WHITESPACE_WORD_COUNTS_SQL),
    (words.counts_tuple_roundtrip, words.SPACE_WORD_COUNTS_SQL),
    (words.top_words_table, words.TOP_WORDS_SQL),
    (words.top_words_space, words.TOP_SPACE_WORDS_SQL),
    (words.singleton_words, words.SINGLETON_WORDS_SQL),
    (words.word_count_per_file, words.WORD_COUNTS_PER_FILE_SQL),
    (words.document_frequency_table, words.DOCUMENT_FREQUENCY_SQL),
    (words.top_words_per_file_table, words.TOP_WORDS_PER_FILE_SQL),
    (words.tokenizer_mode_differences, words.MODE_DIFFERENCES_SQL),
    (words.word_count_distinct_lines, words.DISTINCT_LINE_COUNTS_SQL),
    (words.word_count_incremental, words.WHITESPACE_WORD_COUNTS_SQL),
    (words.tokenize_whitespace, words.TOKENS_WHITESPACE_SQL),
    (words.tokenize_space, words.TOKENS_SPACE_SQL),
    (words.drop_blank_lines, words.NON_BLANK_LINES_SQL),
    (jobs.word_count_stream, words.WHITESPACE_WORD_COUNTS_SQL),
    (jobs.top_words_stream, words.TOP_WORDS_SQL),
    (countfiles.parse_count_tuples_table, countfiles.PARSED_COUNT_LINES_SQL),
    (countfiles.merged_word_counts, countfiles.MERGED_COUNTS_SQL),
    (countfiles.count_file_conflicts, countfiles.COUNT_CONFLICTS_SQL),
    (countfiles.top_words_from_count_files, countfiles.TOP_MERGED_WORDS_SQL),
    (objects.numeric_feature_columns, objects.FEATURE_COLUMNS_SQL),
    (objects.label_index, objects.LABEL_COUNTS_SQL),
    (objects.decode_labels_table, objects.DECODED_LABELS_SQL),
    (objects.feature_stddevs_table, objects.FEATURE_STDDEVS_SQL),
    (objects.scaled_features_table, objects.SCALED_FEATURES_SQL),
    (objects.train_test_split, objects.KEYED_SPLIT_SQL),
    (objects.roc_auc_by_feature, objects.EXACT_AUC_SQL),
    (objects.flag_invalid_objects_table, objects.FLAGGED_OBJECTS_SQL),
    (objects.feature_summary_by_class_table, objects.FEATURE_SUMMARY_SQL),
    (scoring.repeated_requests_table, scoring.REPEATED_REQUESTS_SQL),
    (collocations.word_collocations, collocations.COLLOCATIONS_SQL),
    (precursors.last_incident_before_call, precursors.LATEST_INCIDENT_SQL),
    (bursts.call_bursts, bursts.CALL_BURSTS_SQL),
    (wordindex.word_index, wordindex.WORD_INDEX_SQL),
]

ORDERED = {hourly.hourly_counts_events, hourly.hourly_counts_from_strings, hourly.hourly_counts_document_shape, hourly.hourly_counts_distinct_docs,
           hourly.hourly_counts_typed, jobs.hourly_counts_stream}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = f"{data_dir()}/{request.param}"
    return folder, duck_connection(folder, TABLES)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    got = spark_rows(job(spark, folder))
    expected = duck_rows(con, sql)
    extra, missing = diff(got, expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
    if job in ORDERED:
        assert got == expected
