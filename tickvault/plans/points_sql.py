"""Expected results of the point queries, as DuckDB SQL."""

from tickvault.plans.shared_sql import (
    POINTS_TO_APPEND,
    BATCH_TIME,
    CURRENT,
    DAILY_CLOSES,
    MEDIAN_CLOSES,
    POSITION,
    PRICED_POINTS,
    build_end_of_day_versions_sql,
    finite_or_null,
    build_labelled_points_sql,
)

_KEY_COLUMNS = "asset_id, data_source_id, ts"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def _parse_bound_sql(column: str) -> str:
    return rf"""
        CASE WHEN {column} LIKE '0000%' THEN NULL
             WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d')
             THEN try_cast({column} || ' 00:00:00Z' AS TIMESTAMPTZ)
             WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\dT{_TIME_PATTERN}:[0-5]\d(\.\d{{1,6}})?')
             THEN try_cast({column} || 'Z' AS TIMESTAMPTZ)
             WHEN regexp_full_match(
                 {column}, '\d{{4}}-\d\d-\d\dT{_TIME_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_TIME_PATTERN})')
             THEN try_cast({column} AS TIMESTAMPTZ) END"""


def requested_points_sql(points: str) -> str:
    """Build a subquery joining each request to the unretracted ``points`` in its date range."""
    return f"""(
        FROM (SELECT *, {_parse_bound_sql("from_date")} AS lo, {_parse_bound_sql("to_date")} AS hi FROM series_requests)
        JOIN {points} USING (asset_id, data_source_id)
        WHERE NOT is_deleted
          AND (coalesce(from_date, '') = '' OR ts >= lo) AND (coalesce(to_date, '') = '' OR ts <= hi)
    )"""


APPENDED_POINTS = f"""
SELECT {_KEY_COLUMNS}, close, volume, high, low, {BATCH_TIME} AS ingested_at, false AS is_deleted
FROM {POINTS_TO_APPEND}
"""

POINTS_AFTER_RETRACTION = f"""
SELECT point_id, {_KEY_COLUMNS}, close, t.is_deleted OR hit IS NOT NULL AS is_deleted,
       NOT t.is_deleted AND hit IS NOT NULL AS newly_retracted
FROM timeseries t LEFT JOIN (SELECT DISTINCT {_KEY_COLUMNS}, true AS hit FROM retractions) USING ({_KEY_COLUMNS})
"""

COMPACTED_POINTS = f"""
SELECT {_KEY_COLUMNS}, point_id, ingested_at, is_deleted, close, volume, count(*) OVER w - 1 AS copies_dropped
FROM timeseries WINDOW w AS (PARTITION BY {_KEY_COLUMNS}) QUALIFY point_id = min(point_id) OVER w
"""

IGNORED_CORRECTIONS = f"""
WITH kept AS (
    SELECT {_KEY_COLUMNS}, 'stored' AS kept_from, is_deleted, close, volume FROM ({COMPACTED_POINTS})
    UNION ALL
    SELECT {_KEY_COLUMNS}, 'batch', false, close, volume FROM {POINTS_TO_APPEND}
)
SELECT DISTINCT seq, {_KEY_COLUMNS}, kept_from, is_deleted AS kept_is_retracted,
       {finite_or_null("k.close")} AS kept_close, {finite_or_null("n.close")} AS offered_close,
       {finite_or_null("k.volume")} AS kept_volume, {finite_or_null("n.volume")} AS offered_volume
FROM new_points n JOIN kept k USING ({_KEY_COLUMNS})
WHERE kept_close IS DISTINCT FROM offered_close OR kept_volume IS DISTINCT FROM offered_volume
"""

NUMBERED_SERIES = f"""
SELECT point_id, asset_id, data_source_id, {POSITION} AS pos, ts, close, volume, ingested_at
FROM timeseries WHERE NOT is_deleted
"""

POINTS_IN_RANGES = f"""
SELECT request_id, point_id, asset_id, data_source_id,
       row_number() OVER (PARTITION BY request_id ORDER BY ts, point_id) - 1 AS pos,
       ts, close, volume, ingested_at
FROM {requested_points_sql("timeseries")}
"""

LATEST_POINTS = f"""
SELECT asset_id, data_source_id, point_id, ts, close, volume, ingested_at,
       (max(trade_date) OVER (PARTITION BY data_source_id) - trade_date)::INTEGER AS days_behind
FROM {PRICED_POINTS}
QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id ORDER BY ts DESC, point_id DESC) = 1
"""

PROBED_PRICES = f"""
SELECT probe_id, data_source_id, asset_id,
       unnest(arg_max({{point_id: point_id, ts: ts, close: close}}, (ts, point_id)))
FROM probes JOIN {PRICED_POINTS} USING (asset_id) WHERE t IS NULL OR ts <= t
GROUP BY probe_id, data_source_id, asset_id
"""

LABELLED_POINTS = f"""
SELECT point_id, {_KEY_COLUMNS}, close, asset_state, version_seq, symbol, instrument_class,
       attributes['marketCap'] AS market_cap
FROM {build_labelled_points_sql("(FROM timeseries WHERE NOT is_deleted)", "point_id")}
"""

DAILY_BARS = f"""
SELECT asset_id, data_source_id, trade_date, count(*) AS point_count,
       first(close ORDER BY ts, point_id) AS first_close, max(close) AS max_close,
       min(close) AS min_close, last(close ORDER BY ts, point_id) AS last_close, max(ts) AS last_ts,
       last(volume ORDER BY ts, point_id) AS last_volume
FROM {PRICED_POINTS} GROUP BY ALL
"""

SERIES_GAPS = f"""
WITH runs AS (
    SELECT asset_id, data_source_id, trade_date - 1 AS gap_end,
           lag(trade_date) OVER (PARTITION BY asset_id, data_source_id ORDER BY trade_date) + 1
               AS gap_start
    FROM {DAILY_CLOSES} QUALIFY gap_start <= gap_end
)
SELECT asset_id, data_source_id, gap_start, gap_end, count(*)::INTEGER AS missing_days,
       count(*) FILTER (isodow(missing) <= 5)::INTEGER AS missing_weekdays
FROM (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS missing FROM runs)
GROUP BY ALL
"""

PRICE_SPIKES = f"""
SELECT point_id, {_KEY_COLUMNS}, close, lag(close) OVER w AS previous_close, lead(close) OVER w AS next_close
FROM {PRICED_POINTS} WINDOW w AS (PARTITION BY asset_id, data_source_id ORDER BY ts, point_id)
QUALIFY previous_close > 0 AND previous_close < 5 * next_close AND next_close < 5 * previous_close
    AND (close >= 5 * previous_close AND close >= 5 * next_close
         OR 5 * close <= previous_close AND 5 * close <= next_close)
"""

ORPHAN_SERIES = f"""
SELECT asset_id, data_source_id,
       CASE WHEN asset_id NOT IN (SELECT asset_id FROM assets) THEN 'unknown'
            WHEN c.seq IS NULL THEN 'closed' WHEN c.is_deleted THEN 'deleted' ELSE 'live' END
           AS asset_state,
       data_source_id IN (SELECT data_source_id FROM datasources) AS source_registered,
       point_count, first_ts, last_ts
FROM (
    SELECT asset_id, data_source_id, count(*) AS point_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM timeseries WHERE NOT is_deleted GROUP BY ALL
) LEFT JOIN {CURRENT} c USING (asset_id)
WHERE c.is_deleted IS NOT false OR data_source_id NOT IN (SELECT data_source_id FROM datasources)
"""

CONSOLIDATED_PRICES = f"""
SELECT v.asset_id, trade_date, seq AS version_seq, price_date, close,
       coalesce(source_count, 0) AS source_count
FROM {build_end_of_day_versions_sql("2024-01-01", "2024-06-30")} v
ASOF LEFT JOIN {MEDIAN_CLOSES} p ON v.asset_id = p.asset_id AND trade_date >= price_date
"""
