"""Every job with check SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from lumenflow.plans import clicks, measurements, messages, streams, text, uploads
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_over

CASES = {
    "click_histogram": (clicks.click_histogram, clicks.CLICK_HISTOGRAM_SQL),
    "click_log_quarantine": (clicks.click_log_quarantine, clicks.CLICK_LOG_QUARANTINE_SQL),
    "parse_click_log": (clicks.parse_click_log, clicks.PARSE_CLICK_LOG_SQL),
    "drop_header_lines": (clicks.drop_header_lines, clicks.DROP_HEADER_LINES_SQL),
    "click_time_buckets": (clicks.click_time_buckets, clicks.CLICK_TIME_BUCKETS_SQL),
    "clicks_by_user_and_bucket": (clicks.clicks_by_user_and_bucket, clicks.CLICKS_BY_USER_AND_BUCKET_SQL),
    "clicks_by_date_and_bucket": (clicks.clicks_by_date_and_bucket, clicks.CLICKS_BY_DATE_AND_BUCKET_SQL),
    "clicks_by_time_of_day_events": (clicks.clicks_by_time_of_day_events, clicks.CLICKS_BY_TIME_OF_DAY_EVENTS_SQL),
    "click_histogram_stream": (streams.click_histogram_stream, clicks.CLICK_HISTOGRAM_SQL),
    "line_count": (text.line_count, text.LINE_COUNT_SQL),
    "mean_words_per_line": (text.mean_words_per_line, text.MEAN_WORDS_PER_LINE_SQL),
    "mergeable_word_mean_by_file": (text.mergeable_word_mean_by_file, text.MERGEABLE_WORD_MEAN_BY_FILE_SQL),
    "words_per_line": (text.words_per_line, text.WORDS_PER_LINE_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "word_count_single_file": (text.word_count_single_file, text.WORD_COUNT_SQL),
    "distinct_words": (text.distinct_words, text.DISTINCT_WORDS_SQL),
    "file_line_stats": (text.file_line_stats, text.FILE_LINE_STATS_SQL),
    "reconstruct_files": (text.reconstruct_files, text.RECONSTRUCT_FILES_SQL),
    "count_lines_on_arrival": (streams.count_lines_on_arrival, text.COUNT_LINES_PER_PATH_SQL),
    "mean_words_per_line_stream": (streams.mean_words_per_line_stream, text.MEAN_WORDS_STREAM_SQL),
    "word_count_stream": (streams.word_count_stream, text.WORD_COUNT_SQL),
    "count_lines_on_upload": (streams.count_lines_on_upload, streams.COUNT_LINES_ON_UPLOAD_SQL),
    "publish_file_arrivals": (streams.publish_file_arrivals, streams.PUBLISH_FILE_ARRIVALS_SQL),
    "count_notified_files": (streams.count_notified_files, streams.COUNT_NOTIFIED_FILES_SQL),
    "virginica_filtered_count": (measurements.virginica_filtered_count, measurements.VIRGINICA_FILTERED_COUNT_SQL),
    "drop_incomplete": (measurements.drop_incomplete, measurements.DROP_INCOMPLETE_SQL),
    "cast_features": (measurements.cast_features, measurements.CAST_FEATURES_SQL),
    "column_quartiles_exact": (measurements.column_quartiles_exact, measurements.COLUMN_QUARTILES_EXACT_SQL),
    "filter_iqr_outliers": (measurements.filter_iqr_outliers, measurements.FILTER_IQR_OUTLIERS_SQL),
    "index_labels": (measurements.index_labels, measurements.INDEX_LABELS_SQL),
    "train_test_split": (measurements.train_test_split, measurements.TRAIN_TEST_SPLIT_SQL),
    "cv_fold_assignment": (measurements.cv_fold_assignment, measurements.CV_FOLD_ASSIGNMENT_SQL),
    "training_fences": (measurements.training_fences, measurements.TRAINING_FENCES_SQL),
    "minmax_scale": (measurements.minmax_scale, measurements.MINMAX_SCALE_SQL),
    "naive_bayes_predictions": (measurements.naive_bayes_predictions, measurements.NAIVE_BAYES_PREDICTIONS_SQL),
    "naive_bayes_parameters": (measurements.naive_bayes_parameters, measurements.NAIVE_BAYES_PARAMETERS_SQL),
    "naive_bayes_cross_validated": (measurements.naive_bayes_cross_validated,
                                    measurements.NAIVE_BAYES_CROSS_VALIDATED_SQL),
    "parse_measurement_messages": (messages.parse_measurement_messages, messages.PARSE_MEASUREMENT_MESSAGES_SQL),
    "message_rejects": (messages.message_rejects, messages.MESSAGE_REJECTS_SQL),
    "replay_exports_to_topic": (messages.replay_exports_to_topic, messages.REPLAY_EXPORTS_TO_TOPIC_SQL),
    "click_quarantine_summary": (clicks.click_quarantine_summary, clicks.CLICK_QUARANTINE_SUMMARY_SQL),
    "file_word_index": (text.file_word_index, text.FILE_WORD_INDEX_SQL),
    "word_collocations": (text.word_collocations, text.WORD_COLLOCATIONS_SQL),
    "upload_audit": (uploads.upload_audit, uploads.UPLOAD_AUDIT_SQL),
    "export_file_stats": (messages.export_file_stats, messages.EXPORT_FILE_STATS_SQL),
    "daily_feature_drift": (messages.daily_feature_drift, messages.DAILY_FEATURE_DRIFT_SQL),
    "file_catalog": (streams.file_catalog, streams.FILE_CATALOG_SQL),
    "match_notices_to_uploads": (streams.match_notices_to_uploads, streams.MATCH_NOTICES_TO_UPLOADS_SQL),
    "late_click_lines": (clicks.late_click_lines, clicks.LATE_CLICK_LINES_SQL),
    "click_sessions": (clicks.click_sessions, clicks.CLICK_SESSIONS_SQL),
    "peak_concurrent_users": (clicks.peak_concurrent_users, clicks.PEAK_CONCURRENT_USERS_SQL),
    "user_retention": (clicks.user_retention, clicks.USER_RETENTION_SQL),
    "active_users": (clicks.active_users, clicks.ACTIVE_USERS_SQL),
    "message_reject_summary": (messages.message_reject_summary, messages.MESSAGE_REJECT_SUMMARY_SQL),
    "file_line_stats_stream": (streams.file_line_stats_stream, text.FILE_LINE_STATS_SQL),
}

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    data_dir, con = tables
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), con, sql)
