"""DuckDB reference SQL for the ingestion queries."""

from tickvault.plans.shared_sql import (
    BATCH_TIME,
    PCT_CHANGE,
    DIRECTION,
    DISTINCT_CHANGES,
    VERSION_FIELDS,
    DEDUPLICATED_NEW_POINTS,
    ORDER_BY_LATEST,
    NEXT_CLOSE_FORECAST,
    PRICE,
    build_sequential_apply_ctes,
    build_series_sql,
)


def _json_text_sql(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN {value} ->> '{path}' END"


def _json_number_sql(value: str, path: str) -> str:
    is_number = f"json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({value} ->> '{path}')::DOUBLE END"


# DuckDB's upper() maps characters one-to-one, so replace the sharp s (U+00DF) with "ss" first.
PARSED_CTES = f"""
bodies AS MATERIALIZED (
    SELECT DISTINCT ON (seq) *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM payloads
),
items AS MATERIALIZED (
    SELECT seq, asset_id, data_source_id, fetched_at, (i - 1)::INTEGER AS pos,
           listed[i] AS item, volumes[i] AS traded
    FROM (
        SELECT *, unnest(generate_series(1, len(listed))) AS i FROM (
            SELECT seq, asset_id, data_source_id, fetched_at,
                   if(asset_id IS NULL, json_extract(body, '$[*]'), json_extract(body, '$.prices[*]'))
                       AS listed,
                   json_extract(body, '$.total_volumes[*]') AS volumes
            FROM bodies
        )
    )
),
records AS MATERIALIZED (
    FROM (
        SELECT seq, pos, {_json_text_sql("item", "$.id")} AS asset_id,
               upper(replace({_json_text_sql("item", "$.symbol")}, 'ß', 'ss')) AS symbol,
               'crypto' AS instrument_class, {_json_text_sql("item", "$.name")} AS description,
               'Global' AS region, {_json_number_sql("item", "$.market_cap")} AS market_cap,
               {_json_number_sql("item", "$.circulating_supply")} AS circulating_supply,
               {_json_number_sql("item", "$.current_price")} AS current_price,
               data_source_id AS source_id, fetched_at
        FROM items WHERE items.asset_id IS NULL
    )
    WHERE asset_id IS NOT NULL AND symbol IS NOT NULL AND description IS NOT NULL
),
charted AS MATERIALIZED (
    SELECT seq, pos, asset_id, data_source_id, timezone('UTC', epoch_ms(ms::BIGINT)) AS ts,
           {_json_number_sql("item", "$[1]")} AS close, {_json_number_sql("traded", "$[1]")} AS volume
    FROM (SELECT *, {_json_number_sql("item", "$[0]")} AS ms FROM items)
    WHERE asset_id IS NOT NULL AND json_array_length(item) = 2
      AND ms = floor(ms) AND ms BETWEEN 0 AND 253402300799999
),
new_chart_points AS (
    SELECT asset_id, data_source_id, ts, close, volume, {BATCH_TIME} AS ingested_at,
           false AS is_deleted
    FROM charted ANTI JOIN timeseries USING (asset_id, data_source_id, ts)
    QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, ts ORDER BY seq, pos) = 1
),
loaded_points AS (FROM timeseries UNION ALL BY NAME FROM new_chart_points),
timely AS (
    FROM records r ANTI JOIN assets a ON a.asset_id = r.asset_id AND a.valid_from >= r.fetched_at
)"""


def records_as_upserts_sql(records: str) -> str:
    """Build SQL that converts snapshot records to upserts, numbered in arrival order after the max stored `seq`."""
    return f"""(
        SELECT * REPLACE (
                   (SELECT coalesce(max(seq), 0) FROM assets) + row_number() OVER (ORDER BY seq, pos)
                   AS seq
               ),
               'upsert' AS op, fetched_at AS effective_at,
               MAP {{'marketCap': market_cap, 'circulatingSupply': circulating_supply,
                     'currentPrice': current_price}} AS attributes
        FROM {records}
    )"""


LOADED_TABLES = (
    f"{PARSED_CTES}, {build_sequential_apply_ctes(records_as_upserts_sql('timely'))}"
)

SNAPSHOT_RECORDS = f"WITH {PARSED_CTES} SELECT * FROM records"

CHART_POINTS = f"WITH {PARSED_CTES} SELECT * FROM charted"

REJECTS = f"""
WITH {PARSED_CTES},
faults AS (
    SELECT seq, -1 AS pos, data_source_id, asset_id,
           CASE WHEN coalesce(payload, '') = '' THEN 'empty_body'
                WHEN NOT json_valid(payload) THEN 'invalid_json'
                WHEN json_type(body) <> if(asset_id IS NULL, 'ARRAY', 'OBJECT') THEN 'wrong_shape'
                WHEN json_type(body, '$.prices') NOT IN ('ARRAY', 'NULL') THEN 'wrong_shape'
           END AS reason
    FROM bodies
    UNION ALL
    SELECT seq, pos, data_source_id, asset_id, if(asset_id IS NULL, 'bad_record', 'bad_entry')
    FROM items ANTI JOIN records USING (seq, pos) ANTI JOIN charted USING (seq, pos)
)
SELECT seq, pos, data_source_id, if(asset_id IS NULL, 'snapshot', 'chart') AS kind, reason
FROM faults WHERE reason IS NOT NULL
"""

HISTORY_WITH_SNAPSHOTS = f"""
WITH RECURSIVE {LOADED_TABLES}
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY valid_from, seq) AS version_no,
       symbol, instrument_class, description, region, {PRICE} AS current_price, source_id,
       valid_from, valid_to, is_deleted
FROM merged
"""

NEW_CHART_POINTS = f"WITH {PARSED_CTES} SELECT * FROM new_chart_points"

LOAD_REPORT = f"""
WITH RECURSIVE {LOADED_TABLES},
registry AS (
    SELECT data_source_id, registered_at FROM datasources
    UNION ALL
    SELECT data_source_id, arg_min(requested_at, seq)
    FROM source_registrations ANTI JOIN datasources USING (data_source_id) GROUP BY ALL
),
afterwards (table_name, provider, is_live, moment) AS (
    SELECT 'datasources', data_source_id, true, registered_at FROM registry
    UNION ALL SELECT 'assets', source_id, valid_to IS NULL AND NOT is_deleted, valid_from FROM merged
    UNION ALL SELECT 'timeseries', data_source_id, NOT is_deleted, ts FROM loaded_points
),
earlier (table_name, provider) AS (
    SELECT 'datasources', data_source_id FROM datasources
    UNION ALL SELECT 'assets', source_id FROM assets
    UNION ALL SELECT 'timeseries', data_source_id FROM timeseries
)
SELECT table_name, provider,
       (SELECT count(*) FROM earlier e
        WHERE e.table_name = a.table_name AND e.provider IS NOT DISTINCT FROM a.provider) AS rows_before,
       count(*) AS rows_after, count(*) FILTER (is_live) AS live_rows, max(moment) AS latest_time
FROM afterwards a GROUP BY table_name, provider
"""

FIRST_LOAD = f"""
WITH RECURSIVE {PARSED_CTES}, {build_sequential_apply_ctes(records_as_upserts_sql("records"), "(FROM assets WHERE false)")},
versions AS (
    SELECT asset_id, last(symbol ORDER BY valid_from, seq) AS symbol,
           last(description ORDER BY valid_from, seq) AS description, count(*) AS n
    FROM opened GROUP BY asset_id
),
held AS (
    SELECT asset_id, count(DISTINCT (data_source_id, ts)) AS n, min(ts) AS first_ts, max(ts) AS last_ts
    FROM charted GROUP BY asset_id
)
SELECT asset_id, symbol, description, coalesce(versions.n, 0) AS version_count,
       coalesce(held.n, 0) AS point_count, first_ts, last_ts
FROM versions FULL JOIN held USING (asset_id)
"""

SERIES_REPORT = f"""
WITH {PARSED_CTES}
SELECT asset_id, data_source_id, count(*) AS point_count,
       count(*) FILTER (point_id IS NULL) AS points_added, max(ts) AS period_end,
       round({PCT_CHANGE}, 4) AS pct_change, {DIRECTION} AS direction, {NEXT_CLOSE_FORECAST} AS predicted_next_close
FROM {build_series_sql("loaded_points")} GROUP BY asset_id, data_source_id HAVING count(*) >= 2
"""

_ALL_CHANGES = f"""(
    SELECT seq - (1::BIGINT << 62) AS seq, op, effective_at, asset_id, {VERSION_FIELDS} FROM {records_as_upserts_sql("timely")}
    UNION ALL BY NAME
    FROM {DISTINCT_CHANGES} c
    ANTI JOIN assets a ON a.asset_id = c.asset_id AND (a.valid_from, a.seq) >= (effective_at, c.seq)
    WHERE op IN ('upsert', 'delete')
)"""

UPDATE_REPORT = f"""
WITH RECURSIVE {PARSED_CTES}, {build_sequential_apply_ctes(_ALL_CHANGES)},
flagged AS (
    SELECT p.*, r.ts IS NOT NULL AND NOT coalesce(is_deleted, false) AS is_hit
    FROM (
        FROM loaded_points UNION ALL BY NAME
        FROM {DEDUPLICATED_NEW_POINTS} ANTI JOIN loaded_points USING (asset_id, data_source_id, ts)
    ) p
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (seq) FROM retractions) r USING (asset_id, data_source_id, ts)
),
held AS (
    SELECT asset_id, count(*) FILTER (point_id IS NULL) AS added, count(*) FILTER (is_hit) AS retracted,
           avg(close) FILTER (isfinite(close) AND NOT is_hit AND is_deleted IS NOT true) AS avg_close
    FROM flagged GROUP BY asset_id
)
SELECT asset_id, coalesce(versions, 0) AS versions_added, coalesce(added, 0) AS points_added,
       coalesce(retracted, 0) AS points_retracted, is_deleted, symbol, source_id,
       {PRICE} AS current_price, avg_close
FROM (SELECT DISTINCT asset_id FROM merged) FULL JOIN held USING (asset_id)
LEFT JOIN (SELECT asset_id, count(*) AS versions FROM opened GROUP BY ALL) USING (asset_id)
LEFT JOIN (
    FROM merged WHERE valid_to IS NULL QUALIFY row_number() OVER (PARTITION BY asset_id {ORDER_BY_LATEST}) = 1
) USING (asset_id)
"""
