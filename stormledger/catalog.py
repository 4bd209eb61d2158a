"""Registry of read-only queries, grouped by topic, for the CLI and notebooks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stormledger.learning import cause_group, profiles, service_time, weather_risk
from stormledger.model import queries as model_queries
from stormledger.reports import (
    backlog,
    calls,
    cause_tree,
    causes,
    crew_bases,
    estimates,
    geography,
    network,
    overview,
    quality,
    seasonality,
    service_times,
    severity,
    staging,
    storms,
    weather,
    weather_impact,
    worst_days,
)
from stormledger.sources import queries as source_queries

# A query takes a SparkSession, a folder path and optional keyword arguments.
Query = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "Raw deliveries": (
        source_queries.check_station_files,
        source_queries.unreadable_station_lines,
        source_queries.unpack_weather_archives,
        source_queries.unreadable_weather_archives,
        source_queries.read_municipality_lists,
        source_queries.refused_municipality_lists,
        staging.reconcile_staged_fields,
    ),
    "Tables of the model": (
        model_queries.build_municipality_dimension,
        model_queries.build_cause_dimension,
        model_queries.build_network_set_dimension,
        model_queries.first_call_per_occurrence,
        model_queries.build_occurrence_fact,
        model_queries.build_station_dimension,
        model_queries.build_daily_weather,
        model_queries.link_nearest_stations,
    ),
    "Data quality": (
        quality.audit_staged_outages,
        staging.audit_staged_weather,
        quality.interruption_match_rate,
        quality.publication_delays,
        quality.occurrence_completeness,
        quality.occurrence_scope_bias,
        quality.occurrence_column_profile,
        quality.preview_occurrences,
        overview.missing_value_profile,
        overview.overview_top_labels,
        calls.open_calls_by_year,
    ),
    "Where": (
        geography.dashboard_occurrence_counts,
        geography.top_municipalities,
        geography.top_municipalities_by_consumers,
        geography.top_network_set_names,
        geography.network_set_failure_rate,
        crew_bases.crew_base_locations,
    ),
    "When": (
        seasonality.interruptions_by_hour,
        seasonality.interruptions_by_month_of_year,
        seasonality.interruptions_by_year_month,
        seasonality.largest_october_interruptions,
        seasonality.cause_groups_october_vs_march,
        calls.monthly_call_volume,
    ),
    "Why": (
        causes.cause_group_shares,
        causes.top_specific_causes,
        seasonality.consumers_per_cause_group,
        cause_tree.cause_tree_monthly,
        cause_tree.cause_tree_ranking,
        cause_tree.cause_seasonal_index,
        cause_tree.cause_peak_month,
    ),
    "How long": (
        service_times.occurrence_service_times,
        service_times.service_time_summary,
        service_times.service_time_by_year,
        service_times.service_time_by_municipality,
        service_times.service_time_by_network_set,
        service_times.service_time_by_network_set_name,
        service_times.service_time_by_rain_band,
        service_times.persistently_slow_municipalities,
        backlog.prep_time_by_backlog,
        causes.service_time_by_cause_group,
        causes.service_time_by_specific_cause,
        calls.call_time_summary,
        calls.call_duration_bands,
        calls.longest_call_causes,
        calls.travel_time_outliers,
    ),
    "How severe": (
        severity.classify_interruption_severity,
        severity.severity_summary,
        severity.severe_impact_by_municipality,
        severity.largest_critical_interruptions,
        severity.infrastructure_ranking,
        worst_days.major_event_days,
        worst_days.peak_consumers_out,
    ),
    "The network": (
        network.feeder_recurrence,
        network.network_set_yearly_impact,
        network.network_set_code_history,
        network.linked_network_sets,
    ),
    "The weather": (
        weather.monthly_climate,
        weather.municipality_daily_rain,
        weather.nearest_station_coverage,
        weather.station_rain_coverage,
        weather.station_rain_gaps,
    ),
    "Weather and outages": (
        weather_impact.occurrence_day_weather,
        weather_impact.occurrence_day_rain,
        weather_impact.weather_match_losses,
        weather_impact.weather_occurrences_by_month,
        weather_impact.weather_share_by_municipality,
        weather_impact.weather_hotspot_months,
        weather_impact.weather_on_event_days,
        weather_impact.outage_rate_by_rain_band,
        weather_impact.outage_rate_by_gust_band,
        weather_impact.rain_outage_regression,
        storms.storm_clusters,
    ),
    "Estimates": (
        estimates.approx_service_time_percentiles,
        estimates.approx_distinct_occurrences,
        estimates.approx_severity_thresholds,
    ),
    "Learned models": (
        service_time.predict_service_time,
        cause_group.predict_missing_cause_group,
        weather_risk.predict_weather_outage_risk,
        profiles.municipality_outage_profiles,
    ),
}


def get_read_only_queries() -> dict[str, Query]:
    """Return all queries that do not modify the warehouse, keyed by name."""
    return {query.__name__: query for queries in TOPICS.values() for query in queries}
