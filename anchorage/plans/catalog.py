"""Every report of the library by name; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from anchorage.plans import analysis_reports as A
from anchorage.plans import reports as R
from anchorage.plans import snapshot_reports as X
from anchorage.plans import warehouse_reports as W

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    "trends_mart": R.trends_mart,
    "trends_mart_typed": R.trends_mart_typed,
    "trend_mart_by_snapshot": R.trend_mart_by_snapshot,
    "resolve_contains": R.resolve_contains,
    "join_trend_facts": R.join_trend_facts,
    "join_request_facts": R.join_request_facts,
    "trends_aggregate": R.trends_aggregate,
    "requests_aggregate": R.requests_aggregate,
    "first_per_group": R.first_per_group,
    "filter_trend_region": R.filter_trend_region,
    "gender_totals": R.gender_totals,
    "keyword_totals": R.keyword_totals,
    "top_keywords": R.top_keywords,
    "gender_stats": R.gender_stats,
    "gender_stats_json": R.gender_stats_json,
    "attach_gender_stats": R.attach_gender_stats,
    "mart_gender_consistency": R.mart_gender_consistency,
    "ordered_results": R.ordered_results,
    "age_years": R.age_years,
    "round_average": R.round_average,
    "encode_knot": R.encode_knot,
    "gender_label": R.gender_label,
    "load_regions": W.load_regions,
    "load_users": W.load_users,
    "load_trends": W.load_trends,
    "load_requests": W.load_requests,
    "load_lives": W.load_lives,
    "load_contains": W.load_contains,
    "load_warehouse": W.load_warehouse,
    "load_warehouse_append": W.load_warehouse_append,
    "load_snapshot_days": W.load_snapshot_days,
    "compact_warehouse": W.compact_warehouse,
    "erase_users": W.erase_users,
    "load_with_quarantine": W.load_with_quarantine,
    "trend_reach_by_period": W.trend_reach_by_period,
    "append_table": W.append_table,
    "run_sql": W.run_sql,
    "run_sql_file": W.run_sql_file,
    "row_count": W.row_count,
    "preview_table": W.preview_table,
    "scan_nodes": X.scan_nodes,
    "flatten_properties": X.flatten_properties,
    "match_lives_in": X.match_lives_in,
    "match_contains": X.match_contains,
    "match_requested": X.match_requested,
    "export_relationships": X.export_relationships,
    "export_batched": X.export_batched,
    "extract_snapshot": X.extract_snapshot,
    "reextract_same_date": X.reextract_same_date,
    "graph_to_mart": X.graph_to_mart,
    "csv_round_trip": X.csv_round_trip,
    "read_snapshot_date": X.read_snapshot_date,
    "validate_snapshot": A.validate_snapshot,
    "dangling_references": A.dangling_references,
    "repeated_requests": A.repeated_requests,
    "late_arrivals": A.late_arrivals,
    "dedupe_requests": A.dedupe_requests,
    "lookup_by_text": A.lookup_by_text,
    "stamp_load_date": A.stamp_load_date,
    "project_rename": A.project_rename,
    "typed_values": A.typed_values,
    "format_dates": A.format_dates,
    "daily_trend_requests": A.daily_trend_requests,
    "trend_region_reach": A.trend_region_reach,
    "trend_novelty": A.trend_novelty,
    "unmatched_search_texts": A.unmatched_search_texts,
    "approx_trend_reach": A.approx_trend_reach,
    "approx_top_texts": A.approx_top_texts,
    "approx_age_quantiles": A.approx_age_quantiles,
    "related_trends": A.related_trends,
    "trend_components": A.trend_components,
    "user_trend_rank": A.user_trend_rank,
    "request_sessions": A.request_sessions,
    "next_searches": A.next_searches,
    "trend_surges": A.trend_surges,
    "regional_interest": A.regional_interest,
    "publish_mart": A.publish_mart,
    "recommend_trends": A.recommend_trends,
    "suggest_phrases": A.suggest_phrases,
    "discover_trends": A.discover_trends,
    "predict_user_gender": A.predict_user_gender,
    "forecast_trend_requests": A.forecast_trend_requests,
}
