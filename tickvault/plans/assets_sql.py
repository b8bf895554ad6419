"""DuckDB reference SQL for the asset queries."""

from tickvault.plans.shared_sql import (
    CURRENT,
    ACTIVE_ASSETS,
    ORDER_BY_LATEST,
    PRICE,
    TRACKED_STATE,
    build_valid_at_predicate,
    finite_or_null,
)

_DETAIL_COLUMNS = f"""
    asset_id, seq, symbol, instrument_class, description, region,
    attributes['marketCap'] AS market_cap, {PRICE} AS current_price,
    coalesce(cardinality(attributes), 0)::INTEGER AS attribute_count, source_id, valid_from
"""
_VERSION_WINDOW = "WINDOW w AS (PARTITION BY asset_id ORDER BY valid_from, seq)"
_PROBED = f"""(
    SELECT p.*, a.* EXCLUDE (asset_id) FROM probes p LEFT JOIN assets a
      ON a.asset_id = p.asset_id AND if(t IS NULL, valid_to IS NULL, {build_valid_at_predicate("t")})
    QUALIFY row_number() OVER (PARTITION BY probe_id {ORDER_BY_LATEST}) = 1
)"""


def _versions_as_of_sql(date: str) -> str:
    return f"""(
        SELECT *, {TRACKED_STATE} AS state FROM assets WHERE {build_valid_at_predicate(f"TIMESTAMPTZ '{date} 00:00:00+00'")}
        QUALIFY row_number() OVER (PARTITION BY asset_id {ORDER_BY_LATEST}) = 1
    )"""


ASSET_LIST = """
SELECT asset_id, symbol, instrument_class FROM assets WHERE valid_to IS NULL AND NOT is_deleted
"""

CURRENT_VERSIONS = f"SELECT {_DETAIL_COLUMNS}, is_deleted FROM {CURRENT}"

VERSIONS_ON_MAY_FIRST = f"SELECT {_DETAIL_COLUMNS}, valid_to, is_deleted FROM {_versions_as_of_sql('2024-05-01')}"

PROBE_ANSWERS = (
    f"SELECT probe_id, {_DETAIL_COLUMNS}, valid_to FROM {_PROBED} WHERE NOT is_deleted"
)

PROBED_VERSIONS = f"""
SELECT probe_id, asset_id, t, seq, symbol, instrument_class, {PRICE} AS current_price, source_id,
       valid_from, valid_to, is_deleted
FROM {_PROBED}
"""

HISTORY_AUDIT = f"""
WITH paired AS (
    SELECT *, lead(valid_from) OVER w AS next_from, lead(is_deleted) OVER w AS next_deleted
    FROM assets {_VERSION_WINDOW}
)
SELECT asset_id, count(*) AS version_count, count(*) FILTER (valid_to IS NULL) AS open_count,
       count(*) FILTER (valid_to = valid_from) AS zero_length_count,
       count(*) FILTER (valid_to < valid_from) AS inverted_count,
       count(*) FILTER (valid_to < next_from) AS gap_count,
       count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS overlap_count,
       count(*) FILTER (is_deleted AND next_deleted) AS double_tombstone_count,
       open_count = 1 AND inverted_count + gap_count + overlap_count + double_tombstone_count = 0
           AS is_sound
FROM paired GROUP BY asset_id
"""

FIELD_CHANGES = f"""
WITH pairs AS (
    SELECT seq, asset_id, valid_from, lag(seq) OVER w AS old_seq
    FROM assets {_VERSION_WINDOW} QUALIFY old_seq IS NOT NULL
),
cells AS (
    SELECT seq, field_name, text, NULL::DOUBLE AS number
    FROM (SELECT * REPLACE (is_deleted::VARCHAR AS is_deleted) FROM assets)
    UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (symbol, instrument_class, description, region, is_deleted)
    )
    UNION ALL
    SELECT seq, 'attributes.' || unnest(map_keys(attributes)), NULL, unnest(map_values(attributes))
    FROM assets
),
earlier AS (SELECT pairs.seq, cells.* EXCLUDE (seq) FROM pairs JOIN cells ON cells.seq = old_seq),
later AS (FROM cells SEMI JOIN pairs USING (seq))
SELECT seq, field_name, asset_id, valid_from,
       CASE WHEN e.seq IS NULL THEN 'added' WHEN l.seq IS NULL THEN 'removed' ELSE 'modified' END
           AS change_type,
       e.text AS old_text, l.text AS new_text, e.number AS old_number, l.number AS new_number
FROM earlier e FULL JOIN later l USING (seq, field_name) JOIN pairs USING (seq)
WHERE change_type <> 'modified' OR e.text IS DISTINCT FROM l.text OR e.number IS DISTINCT FROM l.number
"""

LISTING_PERIODS = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (is_deleted) OVER w - is_deleted::INTEGER AS run FROM assets {_VERSION_WINDOW}
)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY run)::INTEGER AS period_no,
       min(valid_from) AS listed_from, max(valid_from) FILTER (is_deleted) AS delisted_at,
       count(*) FILTER (NOT is_deleted) AS version_count,
       last(symbol ORDER BY valid_from, seq) FILTER (NOT is_deleted) AS last_symbol
FROM marked GROUP BY asset_id, run HAVING version_count > 0
"""

UNIVERSE_DIFF = f"""
SELECT asset_id,
       CASE WHEN o.seq IS NULL THEN 'listed' WHEN n.seq IS NULL THEN 'delisted'
            WHEN o.state IS DISTINCT FROM n.state THEN 'changed' ELSE 'unchanged' END AS status,
       o.seq AS old_seq, o.symbol AS old_symbol, n.seq AS new_seq, n.symbol AS new_symbol
FROM (FROM {_versions_as_of_sql("2024-04-01")} WHERE NOT is_deleted) o
FULL JOIN (FROM {_versions_as_of_sql("2024-07-01")} WHERE NOT is_deleted) n USING (asset_id)
"""

DAILY_UNIVERSE = f"""
WITH midnights AS (
    SELECT d::DATE AS as_of_date, timezone('UTC', d) AS midnight
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) days(d)
),
answers AS (
    SELECT *, {finite_or_null("attributes['marketCap']")} AS cap
    FROM midnights JOIN assets ON {build_valid_at_predicate("midnight")}
    QUALIFY row_number() OVER (PARTITION BY as_of_date, asset_id {ORDER_BY_LATEST}) = 1
)
SELECT as_of_date, instrument_class, count(*) AS asset_count, count(cap) AS valued_count,
       sum(cap) AS total_market_cap
FROM answers WHERE NOT is_deleted GROUP BY ALL
"""

ATTRIBUTE_PROFILE = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY instrument_class) AS class_assets FROM {ACTIVE_ASSETS}),
entries AS (
    SELECT instrument_class, unnest(map_keys(attributes)) AS attribute_key, class_assets,
           unnest(map_values(attributes)) AS raw
    FROM sized
)
SELECT instrument_class, attribute_key, class_assets, count(*) AS present_count,
       count(v) AS valued_count, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM (SELECT *, {finite_or_null("raw")} AS v FROM entries) GROUP BY ALL
"""

SYMBOL_GROUPS = """
WITH RECURSIVE uses AS (SELECT DISTINCT asset_id, nullif(symbol, '') AS symbol FROM assets),
reach (asset_id, other) AS (
    SELECT asset_id, asset_id FROM uses
    UNION
    SELECT r.asset_id, b.asset_id
    FROM reach r JOIN uses a ON a.asset_id = r.other JOIN uses b ON b.symbol = a.symbol
)
SELECT r.asset_id, min(other) AS group_id, count(DISTINCT other) AS group_assets,
       count(DISTINCT symbol) AS group_symbols
FROM reach r JOIN uses u ON u.asset_id = r.other GROUP BY r.asset_id
"""
