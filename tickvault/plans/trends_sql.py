"""Expected results of the trend queries, as DuckDB SQL."""

from tickvault.plans.points_sql import requested_points_sql
from tickvault.plans.shared_sql import (
    POINTS_TO_APPEND,
    PCT_CHANGE,
    DAILY_CLOSES,
    DIRECTION,
    ACTIVE_ASSETS,
    MEDIAN_CLOSES,
    TREND_METRICS,
    build_end_of_day_versions_sql,
    build_series_sql,
)

_GROUP_BY_SERIES = "GROUP BY asset_id, data_source_id HAVING count(*) >= 2"

TRENDS = f"SELECT asset_id, data_source_id, {TREND_METRICS} FROM {build_series_sql()} {_GROUP_BY_SERIES}"

TRENDS_AFTER_APPEND = f"""
SELECT asset_id, data_source_id, count(seq) AS points_added, {TREND_METRICS}
FROM {build_series_sql(f"(FROM timeseries UNION ALL BY NAME SELECT *, false AS is_deleted FROM {POINTS_TO_APPEND})")}
{_GROUP_BY_SERIES}
"""

RANGE_TRENDS = f"""
SELECT request_id, count(*) AS point_count, {TREND_METRICS}
FROM {requested_points_sql(build_series_sql())} GROUP BY request_id HAVING count(*) >= 2
"""

MONTHLY_TRENDS = f"""
SELECT asset_id, data_source_id, date_trunc('month', timezone('UTC', ts))::DATE AS month_start,
       count(*) AS point_count, {TREND_METRICS}
FROM {build_series_sql()} GROUP BY asset_id, data_source_id, month_start HAVING count(*) >= 2
"""

ROLLING_TRENDS = f"""
WITH dated AS (SELECT *, timezone('UTC', ts)::DATE AS day FROM {build_series_sql()})
SELECT asset_id, data_source_id, trade_date, count(*) AS point_count, min(close) AS min_close,
       max(close) AS max_close, avg(close) AS avg_close, {PCT_CHANGE} AS pct_change, {DIRECTION} AS direction
FROM (SELECT DISTINCT asset_id, data_source_id, day AS trade_date FROM dated)
JOIN dated USING (asset_id, data_source_id)
WHERE day BETWEEN trade_date - 29 AND trade_date
GROUP BY asset_id, data_source_id, trade_date HAVING count(*) >= 2
"""

_CUTOFF = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"

TRENDS_AS_OF_CUTOFF = f"""
SELECT asset_id, data_source_id, point_count, coalesce(late, 0) AS late_points, period_end,
       avg_close, pct_change, direction
FROM (
    SELECT asset_id, data_source_id, count(*) AS point_count, {TREND_METRICS}
    FROM {build_series_sql()} WHERE ingested_at <= {_CUTOFF} {_GROUP_BY_SERIES}
) LEFT JOIN (
    SELECT asset_id, data_source_id, count(*) AS late
    FROM {build_series_sql()} WHERE ingested_at > {_CUTOFF} AND ts <= {_CUTOFF} GROUP BY ALL
) USING (asset_id, data_source_id)
"""


def _build_trends_with_counts_sql(points: str) -> str:
    return f"""(
        SELECT asset_id, data_source_id, count(*) AS n, {TREND_METRICS}
        FROM {build_series_sql(points)} GROUP BY asset_id, data_source_id
    )"""


RETRACTION_IMPACT = f"""
SELECT asset_id, data_source_id, b.n AS points_before, coalesce(a.n, 0) AS points_after,
       if(b.n > 1, b.avg_close, NULL) AS avg_close_before,
       if(a.n > 1, a.avg_close, NULL) AS avg_close_after,
       if(b.n > 1, b.pct_change, NULL) AS pct_change_before,
       if(a.n > 1, a.pct_change, NULL) AS pct_change_after,
       if(b.n > 1, b.direction, NULL) AS direction_before,
       if(a.n > 1, a.direction, NULL) AS direction_after
FROM {_build_trends_with_counts_sql("timeseries")} b
LEFT JOIN {_build_trends_with_counts_sql("(FROM timeseries ANTI JOIN retractions USING (asset_id, data_source_id, ts))")} a
USING (asset_id, data_source_id)
WHERE points_after < points_before
"""

PAIRED_TRENDS = f"""
WITH found AS ({TRENDS})
SELECT p.*,
       a.period_start AS a_period_start, a.period_end AS a_period_end, a.min_close AS a_min_close,
       a.max_close AS a_max_close, a.avg_close AS a_avg_close, a.pct_change AS a_pct_change,
       a.direction AS a_direction,
       b.period_start AS b_period_start, b.period_end AS b_period_end, b.min_close AS b_min_close,
       b.max_close AS b_max_close, b.avg_close AS b_avg_close, b.pct_change AS b_pct_change,
       b.direction AS b_direction
FROM pairs p
LEFT JOIN found a ON a.asset_id = asset_id_a AND a.data_source_id = p.data_source_id
LEFT JOIN found b ON b.asset_id = asset_id_b AND b.data_source_id = p.data_source_id
"""


def _build_aligned_pct_change_sql(close_column: str) -> str:
    first = f"arg_min({close_column}, trade_date)"
    last = f"arg_max({close_column}, trade_date)"
    return f"if(count(trade_date) >= 2, 100 * ({last} - {first}) / nullif({first}, 0), NULL)"


ALIGNED_COMPARISONS = f"""
WITH closes AS {DAILY_CLOSES},
common AS (
    SELECT pair_id, x.trade_date, x.close AS a, y.close AS b FROM pairs p
    JOIN closes x ON x.asset_id = asset_id_a AND x.data_source_id = p.data_source_id
    JOIN closes y ON y.asset_id = asset_id_b AND y.data_source_id = p.data_source_id
                 AND y.trade_date = x.trade_date
)
SELECT pair_id, count(trade_date) AS common_days, min(trade_date) AS first_date,
       max(trade_date) AS last_date, {_build_aligned_pct_change_sql("a")} AS a_pct_change,
       {_build_aligned_pct_change_sql("b")} AS b_pct_change,
       if(count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b), round(corr(a, b), 6), NULL)
           AS correlation
FROM pairs LEFT JOIN common USING (pair_id) GROUP BY pair_id
"""

TOP_MOVERS = f"""
WITH moves AS (
    SELECT asset_id, data_source_id, round({PCT_CHANGE}, 4) AS pct_change FROM {build_series_sql()}
    WHERE strftime(timezone('UTC', ts), '%Y-%m') = '2024-06' {_GROUP_BY_SERIES}
)
SELECT data_source_id, if(pct_change > 0, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY data_source_id, pct_change > 0 ORDER BY abs(pct_change) DESC, asset_id
       )::INTEGER AS place,
       asset_id, symbol, pct_change
FROM moves JOIN {ACTIVE_ASSETS} USING (asset_id) WHERE pct_change <> 0 QUALIFY place <= 10
"""

MARKET_BREADTH = f"""
WITH moves AS (SELECT asset_id, {PCT_CHANGE} AS change FROM {build_series_sql()} {_GROUP_BY_SERIES})
SELECT CASE grouping(instrument_class, region) WHEN 0 THEN 'region' WHEN 1 THEN 'class' ELSE 'total' END
           AS group_level,
       instrument_class, region, count(*) AS series_count, count(*) FILTER (change > 0) AS up_count,
       count(*) FILTER (change < 0) AS down_count,
       count(*) FILTER (coalesce(change, 0) = 0) AS flat_count, median(change) AS median_pct_change
FROM moves JOIN {ACTIVE_ASSETS} USING (asset_id)
GROUP BY ROLLUP (instrument_class, region) HAVING count(*) > 0
"""

MARKET_INDEX = f"""
WITH prices AS MATERIALIZED {MEDIAN_CLOSES},
members AS (
    SELECT eve + 1 AS trade_date, instrument_class, attributes['marketCap'] AS weight,
           earlier.close AS first_close, later.close AS next_close
    FROM (SELECT *, trade_date AS eve FROM {build_end_of_day_versions_sql("2024-01-01", "2024-06-29")}) v
    ASOF JOIN prices earlier ON v.asset_id = earlier.asset_id AND eve >= earlier.price_date
    ASOF JOIN prices later ON v.asset_id = later.asset_id AND eve + 1 >= later.price_date
)
SELECT *, 100 * product(growth) OVER (PARTITION BY instrument_class ORDER BY trade_date) AS index_level
FROM (
    SELECT trade_date, instrument_class, count(*) AS member_count, sum(weight) AS total_market_cap,
           exp(sum(weight * ln(next_close / first_close)) / sum(weight)) AS growth
    FROM members WHERE isfinite(weight) AND weight > 0 AND first_close > 0 AND next_close > 0
    GROUP BY ALL
)
"""
