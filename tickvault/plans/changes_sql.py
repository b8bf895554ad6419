"""DuckDB reference SQL for the change queries."""

from tickvault.plans.shared_sql import (
    CURRENT,
    DISTINCT_CHANGES,
    VERSION_FIELDS,
    PRICE,
    TRACKED_STATE,
    build_sequential_apply_ctes,
    build_history_replay_sql,
)


def _apply_changes_sql(ops: str) -> str:
    accepted = f"""(
        FROM {DISTINCT_CHANGES} c
        ANTI JOIN assets a ON a.asset_id = c.asset_id AND (a.valid_from, a.seq) >= (effective_at, c.seq)
        WHERE op IN ({ops})
    )"""
    return f"WITH RECURSIVE {build_sequential_apply_ctes(accepted)}"


MERGED_HISTORY = f"""
{_apply_changes_sql("'upsert', 'delete'")}
SELECT asset_id, valid_from, seq, valid_to, is_deleted, symbol, instrument_class, description,
       region, {PRICE} AS current_price, source_id
FROM merged
"""

OPENED_VERSIONS = f"""
{_apply_changes_sql("'upsert'")}
SELECT seq, asset_id, symbol, source_id, {PRICE} AS current_price, valid_from, valid_to, replaced_seq
FROM opened
"""

ADDED_TOMBSTONES = f"""
{_apply_changes_sql("'delete'")}
SELECT asset_id, seq, valid_from, is_deleted, replaced_seq AS closed_seq, symbol, instrument_class,
       description, region, source_id, {PRICE} AS current_price
FROM opened
"""

CHANGE_OUTCOMES = f"""
{_apply_changes_sql("'upsert', 'delete'")}
SELECT seq, c.asset_id, c.effective_at,
       coalesce(outcome, if(c.op IN ('upsert', 'delete'), 'late', 'invalid')) AS outcome
FROM {DISTINCT_CHANGES} c LEFT JOIN classified USING (seq)
"""


def _field_differs_sql(field: str) -> str:
    return f"CASE WHEN c.seq IS NOT NULL THEN i.state.{field} IS DISTINCT FROM c.state.{field} END"


UPSERT_PREVIEW = f"""
WITH incoming AS (
    SELECT asset_id, seq, {TRACKED_STATE} AS state FROM asset_changes WHERE op = 'upsert'
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY seq DESC) = 1
)
SELECT asset_id, i.seq AS change_seq, c.seq AS current_seq,
       CASE WHEN c.seq IS NULL THEN 'new' WHEN c.is_deleted THEN 'revived'
            WHEN i.state IS DISTINCT FROM c.state THEN 'changed' ELSE 'unchanged' END AS outcome,
       {_field_differs_sql("symbol")} AS symbol_differs, {_field_differs_sql("class")} AS instrument_class_differs,
       {_field_differs_sql("description")} AS description_differs, {_field_differs_sql("region")} AS region_differs,
       {_field_differs_sql("attributes")} AS attributes_differs
FROM incoming i LEFT JOIN (SELECT *, {TRACKED_STATE} AS state FROM {CURRENT}) c USING (asset_id)
"""

REBUILT_HISTORY = build_history_replay_sql(f"""(
    SELECT seq, if(is_deleted, 'delete', 'upsert') AS op, valid_from AS effective_at, asset_id, {VERSION_FIELDS}
    FROM assets
    UNION ALL BY NAME
    FROM {DISTINCT_CHANGES} ANTI JOIN assets USING (seq) WHERE op IN ('upsert', 'delete')
)""")

REPAIRED_HISTORY = """
SELECT *, old_valid_to IS DISTINCT FROM valid_to AS was_repaired FROM (
    SELECT seq, asset_id, valid_from, is_deleted, valid_to AS old_valid_to,
           lead(valid_from) OVER (PARTITION BY asset_id ORDER BY valid_from, seq) AS valid_to
    FROM assets
)
"""
