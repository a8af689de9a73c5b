"""Reference SQL for each query that has an exact result."""

from moodline.plans import (
    diagnostics,
    diagnostics_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)

EXPECTED_SQL = {
    text.analyze_corpus: text_sql.DOCUMENT_TERMS,
    text.tokenize_documents: text_sql.DOCUMENT_WORDS,
    text.stem_vocabulary: text_sql.WORD_STEMS,
    features.term_dictionary: features_sql.TERM_DICTIONARY,
    features.idf_table: features_sql.IDF_TABLE,
    features.tfidf_features: features_sql.TFIDF_FEATURES,
    features.training_vectors: features_sql.TRAINING_VECTORS,
    features.decode_training_vectors: features_sql.LABEL_TERM_WEIGHTS,
    features.message_vectors: features_sql.MESSAGE_VECTORS,
    features.class_priors: features_sql.CLASS_PRIORS,
    features.corpus_summary: features_sql.CORPUS_SUMMARY,
    features.cutoff_sweep: features_sql.CUTOFF_SWEEP,
    features.term_chi_square: features_sql.TERM_CHI_SQUARE,
    models.train_sentiment_model: models_sql.MODEL_PARAMETERS,
    models.score_messages: models_sql.MESSAGE_SCORES,
    models.score_three_classes: models_sql.THREE_CLASS_SCORES,
    models.backfill_scored_messages: models_sql.HOURLY_MESSAGES,
    models.update_model_incrementally: models_sql.UPDATED_PARAMETERS,
    models.rescore_after_retraining: models_sql.RESCORED_MESSAGES,
    models.semi_supervised_model: models_sql.ADAPTED_SCORES,
    diagnostics.polar_terms: diagnostics_sql.POLAR_TERMS,
    diagnostics.explain_predictions: diagnostics_sql.EXPLANATIONS,
    diagnostics.vocabulary_coverage: diagnostics_sql.VOCABULARY_COVERAGE,
    diagnostics.top_unknown_terms: diagnostics_sql.UNKNOWN_TERMS,
    diagnostics.term_drift: diagnostics_sql.TERM_DRIFT,
    diagnostics.compare_two_models: diagnostics_sql.MODEL_AGREEMENT,
    evaluation.evaluate_on_holdout: evaluation_sql.HOLDOUT_REPORT,
    evaluation.cross_validate_model: evaluation_sql.FOLD_PREDICTIONS,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_BINS,
    evaluation.tune_smoothing_and_cutoff: evaluation_sql.GRID_RESULTS,
    evaluation.compare_term_weightings: evaluation_sql.WEIGHTING_RESULTS,
    evaluation.compare_analyzers: evaluation_sql.ANALYZER_RESULTS,
    evaluation.learning_curve: evaluation_sql.LEARNING_CURVE,
    reports.sliding_counts_by_feed: reports_sql.FEED_WINDOWS,
    reports.sentiment_rollup: reports_sql.ROLLUP,
    reports.tag_sentiment: reports_sql.TAG_SENTIMENT,
    reports.trending_terms: reports_sql.TRENDING_TERMS,
    reports.sentiment_shift_alerts: reports_sql.SHIFT_ALERTS,
    reports.phrases_by_sentiment: reports_sql.COMMON_PHRASES,
    reports.propagate_tag_polarity: reports_sql.TAG_POLARITY,
    feeds.triage_statuses: feeds_sql.STATUS_OUTCOMES,
    feeds.frame_stream_records: feeds_sql.MESSAGE_LINES,
    feeds.parse_stream_messages: feeds_sql.PARSED_MESSAGES,
    feeds.shard_load: feeds_sql.SHARD_LOAD,
    snapshots.load_snapshots: snapshots_sql.SNAPSHOTS,
    snapshots.snapshot_hourly_trend: snapshots_sql.HOURLY_TREND,
    snapshots.snapshot_gaps: snapshots_sql.GAPS,
    snapshots.snapshot_lead_runs: snapshots_sql.LEAD_RUNS,
    streams.produce_messages: streams_sql.PRODUCED_MESSAGES,
    streams.run_sentiment_stream: streams_sql.WINDOW_SNAPSHOTS,
    streams.resume_sentiment_stream: streams_sql.RESUMED_WINDOWS,
    streams.statuses_to_sentiment_counts: streams_sql.STATUS_WINDOWS,
    streams.stream_classify_messages: streams_sql.CLASSIFIED_MESSAGES,
    streams.stream_event_time_counts: streams_sql.POSTING_WINDOWS,
    streams.stream_from_latest: streams_sql.SHARD_PROGRESS,
    streams.stream_upsert_hourly_totals: streams_sql.HOURLY_TOTALS,
    streams.stream_top_terms: streams_sql.TOP_TERMS,
    streams.stream_negative_bursts: streams_sql.NEGATIVE_BURSTS,
    streams.stream_model_refresh: streams_sql.DAILY_MODEL_LABELS,
    streams.stream_document_frequency: streams_sql.DOCUMENT_FREQUENCIES,
    streams.stream_feed_health: streams_sql.FEED_HEALTH,
    feeds.replay_archive_as_json: feeds_sql.REPLAYED_MESSAGES,
    snapshots.combine_site_snapshots: snapshots_sql.COMBINED_SERIES,
}
