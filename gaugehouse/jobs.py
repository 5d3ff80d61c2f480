"""Registry of the jobs available from the CLI, grouped by area."""

from gaugehouse.models import (
    forecasts,
    level_shifts,
    rating_curves,
    regimes,
    suspect_levels,
)
from gaugehouse.plans.integrity import acceptance, diagnostics, violations
from gaugehouse.plans.lab import build
from gaugehouse.plans.landing import ingest, manifest, staging
from gaugehouse.plans.network import delivery, neighbours, quality, traffic
from gaugehouse.plans.rain import events, series, totals
from gaugehouse.plans.reporting import bulletins, certified, comparisons, stored, views
from gaugehouse.plans.river import floods, flow, response, sensors
from gaugehouse.plans.warehouse import dumps, readings, rebuild, release, rule_history
from gaugehouse.streaming import arrivals, closed_hours, landing, rainfall, situation

JOBS_BY_AREA = {
    "reporting": (
        certified.hourly_situation,
        certified.hourly_situation_audit,
        certified.hourly_situation_started_rules,
        certified.situation_distribution,
        certified.top_provinces_by_rain,
        certified.completeness_summary,
        certified.certified_results_publish,
        certified.hourly_rainfall,
        certified.station_directory,
        bulletins.daily_station_summary,
        bulletins.regional_situation_rollup,
        comparisons.quality_policy_impact,
        comparisons.report_as_received,
        stored.current_situation_publish,
        stored.report_incremental_refresh,
        stored.rule_change_report_refresh,
        stored.report_backfill,
        stored.report_backfill_resume,
        views.run_sql,
        views.report_window_sql,
    ),
    "warehouse": (
        dumps.sql_dump_export,
        dumps.sql_dump_restore,
        dumps.sql_dump_install,
        dumps.install_dump,
        readings.observation_load,
        release.quarantine_release,
        readings.rainfall_upsert,
        readings.level_upsert,
        rebuild.warehouse_rebuild,
        rebuild.strict_warehouse_rebuild,
        rebuild.rebuild_comparison,
        rule_history.rule_history_merge,
    ),
    "integrity": (
        acceptance.acceptance_suite,
        acceptance.dataset_profile,
        acceptance.row_counts,
        acceptance.observation_period,
        acceptance.quality_cases,
        diagnostics.rule_period_faults,
        diagnostics.report_lost_levels,
        diagnostics.join_fanout,
        diagnostics.wide_join_fanout,
        violations.primary_key_violations,
        violations.unique_violations,
        violations.orphan_references,
        violations.null_violations,
        violations.check_violations,
        violations.domain_violations,
        violations.grain_violations,
    ),
    "landing": (
        ingest.landing_ingest,
        ingest.landing_to_report,
        manifest.manifest_build,
        manifest.manifest_verify,
        staging.stage_raw_files,
        staging.stage_observations,
    ),
    "lab": (
        build.build_lab,
        build.lab_profile_build,
        build.lab_station_fill,
        build.lab_rainfall_fill,
        build.lab_level_fill,
    ),
    "rain": (
        events.rain_events,
        events.storm_tracks,
        series.rainfall_regular_grid,
        series.antecedent_rain_index,
        series.rain_map_fill,
        totals.rolling_rain_totals,
        totals.basin_areal_rainfall,
        totals.wettest_stations_per_basin,
    ),
    "river": (
        floods.over_bank_episodes,
        floods.situation_transitions,
        floods.rule_as_of_levels,
        flow.flow_duration_curve,
        flow.approx_discharge_quantiles,
        response.rain_to_level_lag,
        response.storm_level_response,
        sensors.level_sensor_checks,
        sensors.level_gap_interpolation,
        sensors.level_clipped_baseline,
        sensors.datum_mismatch_runs,
    ),
    "network": (
        delivery.station_availability,
        delivery.reporting_outages,
        delivery.arrival_delay_profile,
        neighbours.nearest_stations,
        neighbours.neighbour_rain_check,
        quality.quality_breakdown,
        quality.correction_audit,
        quality.review_sample,
        traffic.approx_reporting_stations,
        traffic.approx_heavy_senders,
    ),
    "streaming": (
        arrivals.stream_late_readings,
        arrivals.stream_contact_sessions,
        closed_hours.stream_closed_hours,
        landing.stream_landing_files,
        rainfall.stream_rainfall_ingest,
        rainfall.stream_hourly_rainfall,
        rainfall.stream_heavy_rain_windows,
        situation.stream_hourly_situation,
        situation.stream_latest_situation,
        situation.stream_over_bank_alerts,
    ),
    "models": (
        forecasts.level_forecast,
        forecasts.over_bank_risk,
        forecasts.river_outlook,
        level_shifts.level_shift_detection,
        level_shifts.level_shift_correction,
        rating_curves.rating_curve_fit,
        rating_curves.discharge_gap_fill,
        regimes.station_regime_clusters,
        suspect_levels.suspect_level_model,
    ),
}
JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
