"""SQL statements (DuckDB dialect) of what some jobs return, by query name,
collected from the job modules; the tests compare the jobs with them."""

from trove.plans import corpora, flowers, messages, news, scores, streams, training_log

ORACLE_SQL: dict[str, str] = {
    "message_class_counts": messages.CLASS_COUNTS_BY_SOURCE_SQL,
    "label_index": messages.LABEL_CODES_SQL,
    "message_stream_late_counts": streams.LATE_MESSAGE_COUNTS_SQL,
    "training_run_watch": streams.TRAINING_RUN_STATUS_SQL,
    "random_split_messages": messages.RANDOM_SPLITS_SQL,
    "stratified_split_messages": messages.STRATIFIED_SPLITS_SQL,
    "kfold_assign_messages": messages.FOLD_ASSIGNMENTS_SQL,
    "message_dedup_keep_first": messages.FIRST_ARRIVALS_SQL,
    "confusion_counts": messages.KEYWORD_CONFUSION_SQL,
    "news_file_manifest": news.NEWS_MANIFEST_SQL,
    "news_category_shares": news.NEWS_SHARES_SQL,
    "score_matrix_profile": scores.MATRIX_PROFILE_SQL,
    "score_value_counts": scores.VALUE_COUNTS_SQL,
    "score_select_slices": scores.SELECT_SLICES_SQL,
    "score_reshape_transpose": scores.RESHAPE_TRANSPOSE_SQL,
    "score_insert_delete": scores.INSERT_DELETE_SQL,
    "score_insert_vectors": scores.INSERT_VECTORS_SQL,
    "score_concat_rows": scores.CONCAT_ROWS_SQL,
    "score_fill_nan": scores.FILL_NAN_SQL,
    "score_impute_column_mean": scores.IMPUTE_COLUMN_MEAN_SQL,
    "score_centered": scores.CENTERED_SQL,
    "score_row_stats": scores.ROW_STATS_SQL,
    "score_concat_columns": scores.CONCAT_COLUMNS_SQL,
    "score_split_and_stack": scores.SPLIT_AND_STACK_SQL,
    "score_cell_updates": scores.CELL_UPDATES_SQL,
    "message_prefix_match": messages.PREFIX_MATCHES_SQL,
    "summary_metrics": messages.KEYWORD_SUMMARY_SQL,
    "classification_report": messages.KEYWORD_REPORT_SQL,
    "message_length_histogram": messages.LENGTH_HISTOGRAM_SQL,
    "training_curves": training_log.TRAINING_CURVES_SQL,
    "flower_feature_vectors": flowers.FLOWER_VECTORS_SQL,
    "stopword_list_load": corpora.STOPWORD_WORDS_SQL,
}
