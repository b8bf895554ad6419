"""Expected final results of the streaming queries, as DuckDB batch SQL over the full input."""

from tickvault.plans.ingestion_sql import PARSED_CTES, records_as_upserts_sql
from tickvault.plans.shared_sql import (
    POINTS_TO_APPEND,
    DISTINCT_CHANGES,
    DEDUPLICATED_NEW_POINTS,
    TREND_METRICS,
    build_sequential_apply_ctes,
    build_labelled_points_sql,
    build_history_replay_sql,
    build_series_sql,
)

APPENDED_POINTS = f"SELECT asset_id, data_source_id, ts, seq, close, volume, high, low FROM {POINTS_TO_APPEND}"

INGESTION_EFFECTS = f"""
WITH RECURSIVE {PARSED_CTES},
in_turn AS MATERIALIZED (
    FROM timely r ANTI JOIN records e
      ON e.asset_id = r.asset_id AND (e.seq, e.pos) < (r.seq, r.pos) AND e.fetched_at > r.fetched_at
),
{build_sequential_apply_ctes(records_as_upserts_sql("in_turn"))},
effects AS (
    SELECT asset_id, 'version' AS effect FROM opened
    UNION ALL BY NAME SELECT asset_id, 'late' AS effect FROM records ANTI JOIN in_turn USING (seq, pos)
    UNION ALL BY NAME SELECT asset_id, ts FROM new_chart_points
)
SELECT asset_id, count(*) FILTER (effect = 'version') AS versions_added,
       count(*) FILTER (effect = 'late') AS late_records, count(ts) AS points_added,
       max(ts) AS last_added_ts
FROM effects GROUP BY asset_id
"""

HISTORY_FROM_CHANGES = build_history_replay_sql(
    f"(FROM {DISTINCT_CHANGES} WHERE op IN ('upsert', 'delete'))"
)

LATEST_QUOTES = f"""
WITH {PARSED_CTES}
SELECT asset_id, source_id AS data_source_id, count(*) OVER w AS sightings, fetched_at, symbol,
       current_price, market_cap, circulating_supply
FROM records WINDOW w AS (PARTITION BY asset_id, source_id)
QUALIFY row_number() OVER (w ORDER BY fetched_at DESC, seq DESC, pos DESC) = 1
"""

TRENDS_WITH_COUNTS = f"""
SELECT asset_id, data_source_id, count(*) AS point_count, {TREND_METRICS}
FROM {build_series_sql()} GROUP BY asset_id, data_source_id HAVING count(*) >= 2
"""

FEED_BARS = f"""
SELECT asset_id, data_source_id, timezone('UTC', ts)::DATE AS trade_date, count(*) AS point_count,
       first(close ORDER BY ts) AS first_close, max(close) AS max_close, min(close) AS min_close,
       last(close ORDER BY ts) AS last_close, last(volume ORDER BY ts) AS last_volume
FROM {DEDUPLICATED_NEW_POINTS} WHERE isfinite(close) GROUP BY ALL
"""

LABELLED_FEED = f"""
SELECT seq, asset_id, data_source_id, ts, close, asset_state, version_seq, symbol,
       data_source_id IN (SELECT data_source_id FROM datasources) AS source_registered
FROM {build_labelled_points_sql("(SELECT DISTINCT ON (seq) * FROM new_points WHERE ts IS NOT NULL)", "seq")}
"""
