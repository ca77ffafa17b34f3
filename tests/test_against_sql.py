"""Each query against its plain-SQL statement run by DuckDB on the same tables.

The ``odd`` folder holds NULLs, repeated rows and repeated keys in every
table, so it exercises the cleaning and collapsing rules hardest.
"""

import pytest

from loadcast.plans import baseline, cleaning, comparison, diagnostics, profiling, registry, reports, series
from tests.oracle import assert_same, duck, tables_dir

CASES = [
    (cleaning.build_clean_incidents, cleaning.CLEAN_INCIDENTS_SQL),
    (cleaning.work_trim_threshold, cleaning.WORK_TRIM_THRESHOLD_SQL),
    (cleaning.cleaning_stage_counts, cleaning.CLEANING_STAGE_COUNTS_SQL),
    (cleaning.incident_parse_quarantine, cleaning.INCIDENT_PARSE_QUARANTINE_SQL),
    (cleaning.round_to_hour, cleaning.ROUND_TO_HOUR_SQL),
    (series.hourly_workload_by_region, series.HOURLY_WORKLOAD_BY_REGION_SQL),
    (series.build_hourly_series, series.BUILD_HOURLY_SERIES_SQL),
    (series.split_hourly_series, series.SPLIT_HOURLY_SERIES_SQL),
    (series.series_bounds, series.SERIES_BOUNDS_SQL),
    (series.hourly_series_coverage, series.HOURLY_SERIES_COVERAGE_SQL),
    (series.densify_hours, series.DENSIFY_HOURS_SQL),
    (series.prepare_hourly_series, series.PREPARE_HOURLY_SERIES_SQL),
    (series.series_to_long, series.SERIES_TO_LONG_SQL),
    (series.calendar_features, series.CALENDAR_FEATURES_SQL),
    (series.future_frame, series.FUTURE_FRAME_SQL),
    (series.fill_forward_backward, series.FILL_FORWARD_BACKWARD_SQL),
    (series.resample_mean, series.RESAMPLE_MEAN_SQL),
    (series.floor_nonpositive, series.FLOOR_NONPOSITIVE_SQL),
    (series.lag_features, series.LAG_FEATURES_SQL),
    (baseline.holdout_split, baseline.HOLDOUT_SPLIT_SQL),
    (baseline.last_n_per_slot, baseline.LAST_N_PER_SLOT_SQL),
    (baseline.seasonal_baseline_forecast, baseline.SEASONAL_BASELINE_FORECAST_SQL),
    (baseline.seasonal_baseline_scores, baseline.SEASONAL_BASELINE_SCORES_SQL),
    (baseline.baseline_error_metrics, baseline.BASELINE_ERROR_METRICS_SQL),
    (baseline.baseline_timeline, baseline.BASELINE_TIMELINE_SQL),
    (baseline.baseline_backtest_job, baseline.BASELINE_BACKTEST_JOB_SQL),
    (baseline.workload_outlook_job, baseline.WORKLOAD_OUTLOOK_JOB_SQL),
    (baseline.baseline_shift_comparison, baseline.BASELINE_SHIFT_COMPARISON_SQL),
    (registry.latest_model_per_key, registry.LATEST_MODEL_PER_KEY_SQL),
    (registry.select_best_candidate, registry.SELECT_BEST_CANDIDATE_SQL),
    (registry.pending_fits, registry.PENDING_FITS_SQL),
    (registry.attach_saved_orders, registry.ATTACH_SAVED_ORDERS_SQL),
    (registry.run_report, registry.RUN_REPORT_SQL),
    (comparison.result_metrics, comparison.RESULT_METRICS_SQL),
    (comparison.complete_score_grid, comparison.COMPLETE_SCORE_GRID_SQL),
    (comparison.score_matrix, comparison.SCORE_MATRIX_SQL),
    (comparison.rank_models, comparison.RANK_MODELS_SQL),
    (comparison.model_podium, comparison.MODEL_PODIUM_SQL),
    (comparison.model_stats, comparison.MODEL_STATS_SQL),
    (comparison.compare_models_job, comparison.COMPARE_MODELS_JOB_SQL),
    (profiling.incidents_by_region, profiling.INCIDENTS_BY_REGION_SQL),
    (profiling.hourly_duration_means, profiling.HOURLY_DURATION_MEANS_SQL),
    (profiling.numeric_profile, profiling.NUMERIC_PROFILE_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.category_dictionary, profiling.CATEGORY_DICTIONARY_SQL),
    (profiling.one_hot_categories, profiling.ONE_HOT_CATEGORIES_SQL),
    (reports.export_file_audit, reports.EXPORT_FILE_AUDIT_SQL),
    (reports.zone_workload_report, reports.ZONE_WORKLOAD_REPORT_SQL),
    (diagnostics.centered_moving_average, diagnostics.CENTERED_MOVING_AVERAGE_SQL),
    (diagnostics.decompose_additive, diagnostics.DECOMPOSE_ADDITIVE_SQL),
    (diagnostics.decompose_multiplicative, diagnostics.DECOMPOSE_MULTIPLICATIVE_SQL),
    (diagnostics.autocorrelation, diagnostics.AUTOCORRELATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql_on_odd_tables(spark, query, sql):
    folder = tables_dir("odd")
    assert_same(query(spark, folder), duck(folder), sql)
