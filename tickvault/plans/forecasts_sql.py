"""DuckDB reference SQL for the forecast queries."""

from tickvault.plans.shared_sql import (
    PCT_CHANGE,
    ACTIVE_ASSETS,
    NEXT_CLOSE_FORECAST,
    POSITION,
    PRICED_POINTS,
    build_series_sql,
)

_NUMBERED = (
    f"(SELECT asset_id, data_source_id, close, {POSITION} AS pos FROM {PRICED_POINTS})"
)
_SERIES_PARTITION = "PARTITION BY asset_id, data_source_id"

FORECASTS = f"""
SELECT asset_id, data_source_id, 'linear_regression_on_recent_closes' AS method,
       count(*) AS points_used, round(last(close ORDER BY pos), 6) AS last_close,
       {NEXT_CLOSE_FORECAST} AS predicted_next_close
FROM {build_series_sql()} GROUP BY asset_id, data_source_id HAVING count(*) >= 5
"""

RECENT_FORECASTS = f"""
WITH recent AS (
    SELECT *, {POSITION} AS pos
    FROM (FROM {PRICED_POINTS} QUALIFY ts > max(ts) OVER ({_SERIES_PARTITION}) - INTERVAL 720 HOURS)
),
lines AS (
    SELECT asset_id, data_source_id, count(*) AS n, max(ts) AS last_ts,
           regr_intercept(close, pos) AS intercept, regr_slope(close, pos) AS slope
    FROM recent GROUP BY ALL HAVING n >= 5
)
SELECT asset_id, data_source_id, step::INTEGER AS steps_ahead, n AS points_used, last_ts,
       round(intercept + slope * (n - 1 + step), 6) AS predicted_close
FROM (SELECT *, unnest(generate_series(1, 7)) AS step FROM lines)
"""

BACKTEST = f"""
WITH tried AS (
    SELECT *, regr_intercept(close, pos) OVER w + regr_slope(close, pos) OVER w * pos - close AS miss,
           last(close) OVER w - close AS naive_miss
    FROM {_NUMBERED}
    WINDOW w AS ({_SERIES_PARTITION} ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT asset_id, data_source_id, count(*) AS forecast_count, round(avg(abs(miss)), 9) AS mae,
       round(sqrt(avg(miss * miss)), 9) AS rmse, round(avg(abs(naive_miss)), 9) AS naive_mae
FROM tried WHERE pos >= 5 GROUP BY ALL
"""


def _trimming_pass_sql(iteration: int) -> str:
    return f"""pass{iteration} AS (
        SELECT asset_id, data_source_id, pos, if(is_far, NULL, close) AS close,
               if(is_far, {iteration}, dropped_in) AS dropped_in
        FROM (
            SELECT *, abs(off) > greatest(3 * sqrt(avg(off * off) OVER w), avg(abs(close)) OVER w / 1e6)
                      AS is_far
            FROM (
                SELECT *, close - regr_intercept(close, pos) OVER ({_SERIES_PARTITION})
                                - regr_slope(close, pos) OVER ({_SERIES_PARTITION}) * pos AS off
                FROM pass{iteration - 1}
            )
            WINDOW w AS ({_SERIES_PARTITION})
        )
    )"""


ROBUST_FORECASTS = f"""
WITH pass0 AS (SELECT *, 0 AS dropped_in FROM {_NUMBERED}),
{", ".join(_trimming_pass_sql(iteration) for iteration in range(1, 11))}
SELECT asset_id, data_source_id, max(dropped_in) AS rounds, count(close) AS points_used,
       count(*) - count(close) AS points_dropped,
       round(regr_intercept(close, pos) + regr_slope(close, pos) * count(*), 6) AS predicted_next_close
FROM pass10 GROUP BY asset_id, data_source_id HAVING count(*) >= 5
"""

OVERVIEW = f"""
WITH figures AS (
    SELECT asset_id, data_source_id, count(*) AS n, if(count(*) > 1, round({PCT_CHANGE}, 4), NULL) AS pct_change,
           {NEXT_CLOSE_FORECAST} AS predicted_next_close
    FROM {build_series_sql()} GROUP BY asset_id, data_source_id
)
SELECT asset_id, data_source_id, symbol, instrument_class, name AS source_name,
       coalesce(n, 0) AS point_count, pct_change, predicted_next_close
FROM {ACTIVE_ASSETS} LEFT JOIN figures USING (asset_id) LEFT JOIN datasources USING (data_source_id)
"""
