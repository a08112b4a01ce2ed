"""Every query whose answer SQL can state, compared with its reference SQL over the same tables."""

from __future__ import annotations

import pytest

from tarmac.plans import airports, cleaning, csv_files, delays, deliveries, repairs, reports, streams
from tests.oracle import assert_same_rows

CASES = {
    "clean_flights": (cleaning.clean_flights, cleaning.CLEAN_FLIGHTS_SQL),
    "join_airlines": (cleaning.join_airlines, cleaning.JOIN_AIRLINES_SQL),
    "join_origin_airports": (cleaning.join_origin_airports, cleaning.JOIN_ORIGIN_AIRPORTS_SQL),
    "completed_flights": (cleaning.completed_flights, cleaning.COMPLETED_FLIGHTS_SQL),
    "column_medians": (cleaning.column_medians, cleaning.COLUMN_MEDIANS_SQL),
    "impute_median": (cleaning.impute_median, cleaning.IMPUTE_MEDIAN_SQL),
    "hemisphere_season": (cleaning.hemisphere_season, cleaning.HEMISPHERE_SEASON_SQL),
    "delay_label": (cleaning.delay_label, cleaning.DELAY_LABEL_SQL),
    "uppercase_columns": (cleaning.uppercase_columns, cleaning.UPPERCASE_COLUMNS_SQL),
    "flight_enrichment_coverage": (cleaning.flight_enrichment_coverage, cleaning.FLIGHT_ENRICHMENT_COVERAGE_SQL),
    "unmatched_codes": (cleaning.unmatched_codes, cleaning.UNMATCHED_CODES_SQL),
    "dimension_key_check": (cleaning.dimension_key_check, cleaning.DIMENSION_KEY_CHECK_SQL),
    "airport_profile": (airports.airport_profile, airports.AIRPORT_PROFILE_SQL),
    "airport_count": (airports.airport_count, airports.AIRPORT_COUNT_SQL),
    "destination_profile": (airports.destination_profile, airports.DESTINATION_PROFILE_SQL),
    "global_average_delay": (airports.global_average_delay, airports.GLOBAL_AVERAGE_DELAY_SQL),
    "flight_volume": (airports.flight_volume, airports.FLIGHT_VOLUME_SQL),
    "operational_summary": (airports.operational_summary, airports.OPERATIONAL_SUMMARY_SQL),
    "top_delayed_airports": (airports.top_delayed_airports, airports.TOP_DELAYED_AIRPORTS_SQL),
    "airport_map_points": (airports.airport_map_points, airports.AIRPORT_MAP_POINTS_SQL),
    "standardize_features": (airports.standardize_features, airports.STANDARDIZE_FEATURES_SQL),
    "delay_by_season_full": (reports.delay_by_season_full, reports.DELAY_BY_SEASON_FULL_SQL),
    "delay_by_airline_full": (reports.delay_by_airline_full, reports.DELAY_BY_AIRLINE_FULL_SQL),
    "ingest_flight_csv": (csv_files.ingest_flight_csv, csv_files.INGEST_FLIGHT_CSV_SQL),
    "quarantine_flight_csv": (csv_files.quarantine_flight_csv, csv_files.QUARANTINE_FLIGHT_CSV_SQL),
    "csv_header_map": (csv_files.csv_header_map, csv_files.CSV_HEADER_MAP_SQL),
    "delay_causes_by_airline": (reports.delay_causes_by_airline, reports.DELAY_CAUSES_BY_AIRLINE_SQL),
    "late_aircraft_knock_on": (reports.late_aircraft_knock_on, reports.LATE_AIRCRAFT_KNOCK_ON_SQL),
    "merge_flight_deliveries": (deliveries.merge_flight_deliveries, deliveries.MERGE_FLIGHT_DELIVERIES_SQL),
    "delay_wave": (delays.delay_wave, delays.DELAY_WAVE_SQL),
    "late_streaks": (delays.late_streaks, delays.LATE_STREAKS_SQL),
    "delay_rollup": (delays.delay_rollup, delays.DELAY_ROLLUP_SQL),
    "delay_patterns": (delays.delay_patterns, delays.DELAY_PATTERNS_SQL),
    "streaming_unique_flights": (streams.streaming_unique_flights, deliveries.MERGE_FLIGHT_DELIVERIES_SQL),
    "streaming_late_aircraft_alert": (streams.streaming_late_aircraft_alert, streams.LATE_AIRCRAFT_ALERT_SQL),
    "repair_airport_codes": (repairs.repair_airport_codes, repairs.REPAIR_AIRPORT_CODES_SQL),
    "late_delivery_report": (cleaning.late_delivery_report, cleaning.LATE_DELIVERY_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    query, sql = CASES[name]
    assert_same_rows(query(spark, data_dir), data_dir, sql)
