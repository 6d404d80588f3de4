"""Named query registry. Each query takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinstrata.analytics.changes import (
    asset_identity_history,
    market_as_of,
    mart_turnover,
    segment_transitions,
    sentiment_streaks,
    snapshot_changes,
)
from coinstrata.analytics.comovement import (
    approx_similar_assets,
    comovement_groups,
    return_correlations,
)
from coinstrata.analytics.currencies import implied_exchange_rates
from coinstrata.analytics.indices import (
    asset_beta,
    cap_weighted_index,
    capped_index_weights,
    category_performance,
    market_concentration,
)
from coinstrata.analytics.market import (
    approx_active_assets,
    approx_segment_quantiles,
    mart_history,
    segment_digest,
    segment_history,
    summary_history,
    top_assets,
    top_dominance,
    trend_liquidity_rollup,
)
from coinstrata.analytics.portfolios import (
    portfolio_attribution,
    portfolio_daily_value,
    portfolio_realized_gains,
    portfolio_value_at_risk,
)
from coinstrata.analytics.ranges import history_range_report
from coinstrata.analytics.series import (
    daily_asset_bars,
    daily_top_movers,
    filled_daily_prices,
    max_drawdown,
    new_all_time_highs,
    period_returns,
    rolling_volatility,
    smoothed_trend_signals,
)
from coinstrata.analytics.surveillance import manipulation_warnings
from coinstrata.analytics.venues import (
    tick_snapshot_deviation,
    venue_liquidity,
    venue_spreads,
)
from coinstrata.models.anomalies import quote_anomalies
from coinstrata.models.clusters import asset_clusters
from coinstrata.models.factors import market_factors
from coinstrata.models.forecast import price_forecast
from coinstrata.models.risk import strong_move_risk
from coinstrata.monitoring.feeds import approx_feed_latency
from coinstrata.monitoring.landing import (
    bronze_retention,
    check_bronze_formats,
    latest_raw_file,
)
from coinstrata.monitoring.runs import (
    failure_causes,
    failure_episodes,
    fetch_schedule_gaps,
    run_metadata_files,
    stage_reliability,
)
from coinstrata.plans.backfill import history_backfill
from coinstrata.plans.bronze import bronze_ingest, raw_json_as_sent
from coinstrata.plans.catch_up import scheduled_runs_resume
from coinstrata.plans.database_load import gold_database_publish, staging_database_load
from coinstrata.plans.end_to_end import market_end_to_end
from coinstrata.plans.file_archive import raw_file_archive
from coinstrata.plans.gold import (
    analytics_mart,
    gold_refresh,
    market_summary_view,
    segment_analysis,
    table_status,
)
from coinstrata.plans.mart_layout import mart_clustered_layout
from coinstrata.plans.quarantine import staging_quarantine
from coinstrata.plans.raw_archive import bronze_json_roundtrip, bronze_parquet_roundtrip
from coinstrata.plans.raw_import import raw_file_import
from coinstrata.plans.run_log import (
    recent_activity,
    refused_stage_reports,
    run_log_append,
)
from coinstrata.plans.silver import (
    conform_declared_types,
    dedup_quotes,
    silver_refresh,
    silver_transform,
)
from coinstrata.plans.upsert import staging_upsert
from coinstrata.quality.consistency import (
    check_field_consistency,
    check_lost_attributes,
)
from coinstrata.quality.constraints import (
    check_not_null,
    check_primary_key,
    check_rank_valid,
    check_type_bounds,
    numeric_coercion,
)
from coinstrata.quality.copies import raw_copy_reconciliation
from coinstrata.quality.lineage import record_lineage
from coinstrata.quality.listing import (
    failed_page_report,
    layer_validation,
    payload_schema_drift,
    source_market_pages,
)
from coinstrata.quality.plausibility import (
    check_freshness,
    check_price_range,
    check_rank_order,
    symbol_collisions,
)
from coinstrata.quality.scorecard import snapshot_scorecard
from coinstrata.streaming.alerts import stream_price_alerts
from coinstrata.streaming.layers import (
    stream_bronze_ingest,
    stream_gold_refresh,
    stream_staging_upsert,
)
from coinstrata.streaming.signals import stream_venue_outages, stream_venue_spreads
from coinstrata.streaming.ticks import (
    stream_feed_gaps,
    stream_tick_candles,
    stream_volume_spikes,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS: dict[str, tuple[Query, ...]] = {
    "Layers": (
        market_end_to_end,
        scheduled_runs_resume,
        bronze_ingest,
        bronze_json_roundtrip,
        bronze_parquet_roundtrip,
        raw_json_as_sent,
        raw_file_import,
        raw_file_archive,
        silver_refresh,
        silver_transform,
        conform_declared_types,
        dedup_quotes,
        history_backfill,
        staging_upsert,
        staging_quarantine,
        staging_database_load,
        analytics_mart,
        segment_analysis,
        market_summary_view,
        gold_refresh,
        gold_database_publish,
        table_status,
        mart_clustered_layout,
        run_log_append,
        refused_stage_reports,
        recent_activity,
    ),
    "Quality": (
        source_market_pages,
        failed_page_report,
        payload_schema_drift,
        layer_validation,
        numeric_coercion,
        check_primary_key,
        check_not_null,
        check_rank_valid,
        check_type_bounds,
        check_freshness,
        check_price_range,
        check_rank_order,
        symbol_collisions,
        check_field_consistency,
        check_lost_attributes,
        snapshot_scorecard,
        record_lineage,
        raw_copy_reconciliation,
    ),
    "Monitoring": (
        latest_raw_file,
        bronze_retention,
        check_bronze_formats,
        run_metadata_files,
        stage_reliability,
        failure_episodes,
        failure_causes,
        fetch_schedule_gaps,
        approx_feed_latency,
    ),
    "Market history": (
        mart_history,
        segment_history,
        summary_history,
        history_range_report,
        segment_digest,
        top_assets,
        top_dominance,
        trend_liquidity_rollup,
        approx_active_assets,
        approx_segment_quantiles,
        market_as_of,
        snapshot_changes,
        mart_turnover,
        asset_identity_history,
        segment_transitions,
        sentiment_streaks,
        implied_exchange_rates,
    ),
    "Prices and indices": (
        daily_asset_bars,
        period_returns,
        filled_daily_prices,
        rolling_volatility,
        max_drawdown,
        daily_top_movers,
        new_all_time_highs,
        smoothed_trend_signals,
        market_concentration,
        capped_index_weights,
        cap_weighted_index,
        asset_beta,
        category_performance,
        return_correlations,
        comovement_groups,
        approx_similar_assets,
    ),
    "Venues and portfolios": (
        venue_spreads,
        venue_liquidity,
        tick_snapshot_deviation,
        manipulation_warnings,
        portfolio_daily_value,
        portfolio_attribution,
        portfolio_realized_gains,
        portfolio_value_at_risk,
    ),
    "Streams": (
        stream_bronze_ingest,
        stream_staging_upsert,
        stream_gold_refresh,
        stream_tick_candles,
        stream_volume_spikes,
        stream_feed_gaps,
        stream_price_alerts,
        stream_venue_spreads,
        stream_venue_outages,
    ),
    "Models": (
        price_forecast,
        strong_move_risk,
        quote_anomalies,
        asset_clusters,
        market_factors,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for area in AREAS.values() for query in area
}
