"""Mapping from each query expressible in SQL to its reference SQL statement."""

from trailmart.queries import (
    audits,
    audits_sql,
    dimensions,
    dimensions_sql,
    graphs,
    graphs_sql,
    layers,
    layers_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    visits,
    visits_sql,
)

DEFINITIONS = {
    layers.ingest_access_log: layers_sql.RAW_ROWS,
    layers.malformed_log_lines: layers_sql.MALFORMED_LINES,
    layers.date_mixed_format_logs: layers_sql.DATED_REQUESTS,
    layers.enrich_requests: layers_sql.DETAIL_ROWS,
    layers.filter_static_assets: layers_sql.REQUESTS_WITHOUT_ASSETS,
    layers.classify_requests: layers_sql.CLASSIFIED_ROWS,
    layers.load_star_table: layers_sql.STAR_ROWS,
    layers.reload_star_partitions: layers_sql.RELOADED_PARTITIONS,
    layers.restore_star_from_csv: layers_sql.RESTORED_STAR,
    layers.load_external_warehouse: layers_sql.WAREHOUSE_INVENTORY,
    dimensions.export_dimensions: dimensions_sql.EXPORTED_DIMENSIONS,
    dimensions.load_dimension_files: dimensions_sql.DIMENSIONS_WITH_FILES,
    dimensions.build_time_dimension: dimensions_sql.TIME_DIMENSION,
    dimensions.build_label_dimensions: dimensions_sql.LABEL_DIMENSIONS,
    dimensions.extend_dimensions: dimensions_sql.EXTENDED_DIMENSIONS,
    dimensions.extend_time_dimension: dimensions_sql.EXTENDED_TIME_DIMENSION,
    dimensions.rekey_star_topics: dimensions_sql.REKEYED_STAR,
    reports.export_pv_fact: reports_sql.PV_FACT,
    reports.hits_with_topic_total: reports_sql.HITS_WITH_TOPIC_TOTAL,
    reports.count_requests: reports_sql.REQUEST_COUNT,
    reports.count_hits_by_dimension: reports_sql.HITS_BY_DIMENSION,
    reports.publish_pv_reports: reports_sql.PV_REPORTS,
    reports.raw_log_to_reports: reports_sql.PV_REPORTS_FROM_LOG,
    reports.pv_by_device: reports_sql.PV_BY_DEVICE,
    reports.pv_by_topic: reports_sql.PV_BY_TOPIC,
    reports.pv_by_location: reports_sql.PV_BY_LOCATION,
    reports.pv_by_source: reports_sql.PV_BY_SOURCE,
    reports.pv_by_hour: reports_sql.PV_BY_HOUR,
    reports.top_topics: reports_sql.TOP_TOPICS,
    reports.top_hours: reports_sql.TOP_HOURS,
    reports.adhoc_sql: reports.SOURCE_BY_DEVICE_STATEMENT,
    maintenance.merge_late_log_lines: maintenance_sql.MERGED_REQUESTS,
    maintenance.restate_districts: maintenance_sql.DISTRICT_CHANGES,
    maintenance.refresh_daily_pv: maintenance_sql.DAILY_PV,
    maintenance.visitor_region_history: maintenance_sql.REGION_HISTORY,
    maintenance.archive_old_requests: maintenance_sql.REQUESTS_BY_TIER,
    visits.tag_hits_with_visits: visits_sql.VISIT_FACT,
    visits.publish_visit_lengths: visits_sql.VISIT_LENGTHS,
    visits.visit_lengths_without_last: visits_sql.VISIT_LENGTHS_WITHOUT_LAST,
    visits.raw_log_to_visits: visits_sql.VISITS_FROM_LOG,
    visits.visit_metrics_by_dimension: visits_sql.VISIT_METRICS_BY_DIMENSION,
    visits.visit_length_distribution: visits_sql.VISIT_LENGTH_DISTRIBUTION,
    visits.checkout_funnel: visits_sql.CHECKOUT_FUNNEL,
    visits.entry_exit_pages: visits_sql.ENTRY_EXIT_PAGES,
    visits.topic_transitions: visits_sql.TOPIC_TRANSITIONS,
    visits.top_visit_routes: visits_sql.TOP_VISIT_ROUTES,
    visits.frequent_topic_sets: visits_sql.FREQUENT_TOPIC_SETS,
    audits.reconcile_log_layers: audits_sql.LOG_LAYERS,
    audits.log_lateness_profile: audits_sql.LOG_LATENESS,
    audits.audit_star_keys: audits_sql.STAR_KEY_AUDIT,
    audits.lookup_misses: audits_sql.LOOKUP_MISSES,
    audits.audit_topic_rules: audits_sql.TOPIC_RULE_AUDIT,
    audits.suggest_topic_rules: audits_sql.SUGGESTED_TOPIC_RULES,
    audits.source_id_per_referer: audits_sql.SOURCES_PER_REFERER,
    audits.traffic_by_address_block: audits_sql.TRAFFIC_BY_ADDRESS_BLOCK,
    audits.hourly_status_and_bytes: audits_sql.HOURLY_STATUS_AND_BYTES,
    audits.broken_links: audits_sql.BROKEN_LINKS,
    audits.request_bursts: audits_sql.REQUEST_BURSTS,
    audits.concurrent_visits: audits_sql.CONCURRENT_VISITS,
    audits.cache_savings: audits_sql.CACHE_SAVINGS,
    traffic.daily_top_topics: traffic_sql.DAILY_TOP_TOPICS,
    traffic.daily_traffic_summary: traffic_sql.DAILY_TRAFFIC_SUMMARY,
    traffic.pv_uv_cube: traffic_sql.PV_UV_CUBE,
    traffic.hourly_pv_anomalies: traffic_sql.HOURLY_PV_ANOMALIES,
    traffic.explain_weekly_pv_change: traffic_sql.WEEKLY_PV_CHANGE,
    traffic.rolling_active_visitors: traffic_sql.ROLLING_ACTIVE_VISITORS,
    traffic.weekly_retention: traffic_sql.WEEKLY_RETENTION,
    traffic.visitor_profiles: traffic_sql.VISITOR_PROFILES,
    traffic.topic_affinity: traffic_sql.TOPIC_AFFINITY,
    traffic.referer_hosts: traffic_sql.REFERER_HOSTS,
    traffic.search_terms: traffic_sql.SEARCH_TERMS,
    traffic.source_attribution: traffic_sql.SOURCE_ATTRIBUTION,
    streams.stream_ingest_access_log: streams_sql.DATED_RAW_ROWS,
    streams.stream_load_star: layers_sql.STAR_ROWS,
    streams.stream_drop_repeated_requests: streams_sql.UNIQUE_REQUESTS,
    streams.stream_hourly_pv_uv: streams_sql.HOURLY_PV_UV,
    streams.stream_visits: streams_sql.LIVE_VISITS,
    streams.stream_error_alerts: streams_sql.ERROR_ALERTS,
    streams.stream_top_pages: streams_sql.TOP_PAGES,
    streams.stream_redirect_follow_ups: streams_sql.REDIRECT_FOLLOW_UPS,
    graphs.visitor_identity_clusters: graphs_sql.IDENTITY_CLUSTERS,
    graphs.click_depth_from_home: graphs_sql.CLICK_DEPTH,
    graphs.referer_chain_origins: graphs_sql.CHAIN_ORIGINS,
    graphs.similar_pages_by_audience: graphs_sql.SIMILAR_PAGES,
}
