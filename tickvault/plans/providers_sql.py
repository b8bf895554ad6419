"""Expected results of the provider queries, as DuckDB SQL."""

from tickvault.plans.shared_sql import DAILY_CLOSES

UPDATED_REGISTRY = """
SELECT *, false AS is_new FROM datasources
UNION ALL
SELECT data_source_id, name, source_type, base_url, requested_at, true
FROM source_registrations ANTI JOIN datasources USING (data_source_id)
QUALIFY row_number() OVER (PARTITION BY data_source_id ORDER BY seq) = 1
"""

SOURCE_LIST = "SELECT data_source_id, name FROM datasources"

REQUESTED_SOURCES = (
    "SELECT * FROM datasources SEMI JOIN series_requests USING (data_source_id)"
)

PROVENANCE = """
WITH versions AS (
    SELECT source_id AS data_source_id, count(*) AS versions
    FROM assets WHERE source_id IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT data_source_id, count(*) AS points, count(*) FILTER (is_deleted) AS retracted,
           count(DISTINCT asset_id) AS series, min(ts) AS first_ts, max(ts) AS last_ts,
           max(ingested_at) AS last_ingested_at
    FROM timeseries GROUP BY ALL
)
SELECT data_source_id, name IS NOT NULL AS is_registered, name,
       coalesce(versions, 0) AS version_count, coalesce(points, 0) AS point_count,
       coalesce(retracted, 0) AS retracted_count, coalesce(series, 0) AS series_count,
       first_ts, last_ts, last_ingested_at
FROM datasources FULL JOIN versions USING (data_source_id) FULL JOIN held USING (data_source_id)
"""

PROVIDER_GAPS = f"""
WITH closes AS {DAILY_CLOSES},
gaps AS (
    SELECT asset_id, a.data_source_id AS source_a, b.data_source_id AS source_b,
           if(a.close = b.close, 0, 200 * abs(a.close - b.close) / (abs(a.close) + abs(b.close))) AS gap
    FROM closes a JOIN closes b USING (asset_id, trade_date)
    WHERE a.data_source_id < b.data_source_id
)
SELECT asset_id, source_a, source_b, count(*) AS common_days, avg(gap) AS mean_gap_pct,
       max(gap) AS max_gap_pct
FROM gaps GROUP BY ALL
"""
