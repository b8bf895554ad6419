"""SQL fragments shared by the DuckDB reference queries in this package.

The queries favour clarity over efficiency (range joins, windows over entire keys, changes applied
sequentially), so that they validate the Spark queries independently rather than mirror them.
"""

BATCH_TIME = "TIMESTAMPTZ '2024-07-15 00:00:00+00'"
PRICE = "attributes['currentPrice']"
TRACKED_STATE = (
    "{symbol: symbol, class: instrument_class, description: description, region: region, "
    "attributes: list_sort(map_entries(attributes))}"
)
VERSION_FIELDS = "symbol, instrument_class, description, region, attributes, source_id"
ORDER_BY_LATEST = "ORDER BY valid_from DESC, seq DESC"

CURRENT = f"""(
    SELECT * FROM assets WHERE valid_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id {ORDER_BY_LATEST}) = 1
)"""
ACTIVE_ASSETS = f"(SELECT * FROM {CURRENT} WHERE NOT is_deleted)"

PRICED_POINTS = """(
    SELECT *, timezone('UTC', ts)::DATE AS trade_date FROM timeseries
    WHERE NOT is_deleted AND isfinite(close)
)"""
DAILY_CLOSES = f"""(
    SELECT asset_id, data_source_id, trade_date, last(close ORDER BY ts, point_id) AS close
    FROM {PRICED_POINTS} GROUP BY ALL
)"""
MEDIAN_CLOSES = f"""(
    SELECT asset_id, trade_date AS price_date, count(*) AS source_count,
           list(close ORDER BY close)[(count(*) + 1) // 2] / 2
           + list(close ORDER BY close)[count(*) // 2 + 1] / 2 AS close
    FROM {DAILY_CLOSES} GROUP BY asset_id, trade_date
)"""
POSITION = "row_number() OVER (PARTITION BY asset_id, data_source_id ORDER BY ts, point_id) - 1"

DEDUPLICATED_NEW_POINTS = """(
    SELECT * FROM new_points WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, data_source_id, ts ORDER BY seq) = 1
)"""
POINTS_TO_APPEND = f"(FROM {DEDUPLICATED_NEW_POINTS} ANTI JOIN timeseries USING (asset_id, data_source_id, ts))"

DISTINCT_CHANGES = f"""(
    SELECT DISTINCT ON (seq) * REPLACE (coalesce(effective_at, {BATCH_TIME}) AS effective_at)
    FROM asset_changes
)"""

_FIRST = "first(close ORDER BY ts, point_id)"
_LAST = "last(close ORDER BY ts, point_id)"
PCT_CHANGE = f"100 * ({_LAST} - {_FIRST}) / nullif({_FIRST}, 0)"
DIRECTION = f"CASE WHEN {PCT_CHANGE} > 0 THEN 'up' WHEN {PCT_CHANGE} < 0 THEN 'down' ELSE 'flat' END"
TREND_METRICS = f"""
    min(ts) AS period_start, max(ts) AS period_end, round(min(close), 6) AS min_close,
    round(max(close), 6) AS max_close, round(avg(close), 6) AS avg_close,
    round({PCT_CHANGE}, 4) AS pct_change, {DIRECTION} AS direction
"""
NEXT_CLOSE_FORECAST = """
    CASE WHEN count(*) >= 5 AND count(close) = count(*)
         THEN round(regr_intercept(close, pos) + regr_slope(close, pos) * count(*), 6) END
"""


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def build_series_sql(points: str = "timeseries") -> str:
    """Build a subquery of unretracted points with their series position and non-finite closes set to null."""
    return f"""(
        SELECT * REPLACE ({finite_or_null("close")} AS close), {POSITION} AS pos
        FROM {points} WHERE NOT is_deleted
    )"""


def build_valid_at_predicate(timestamp: str) -> str:
    """Build a predicate that checks whether a version's validity interval contains ``timestamp``."""
    return f"(valid_from <= {timestamp} AND coalesce(valid_to > {timestamp}, true))"


def build_end_of_day_versions_sql(first_date: str, last_date: str) -> str:
    """Build a subquery of each asset's version, unless deleted, as of the last microsecond of each ``trade_date``."""
    end_of_day = "timezone('UTC', trade_date + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)"
    return f"""(
        FROM (SELECT unnest(generate_series(DATE '{first_date}', DATE '{last_date}', INTERVAL 1 DAY))::DATE
                  AS trade_date)
        JOIN assets ON {build_valid_at_predicate(end_of_day)}
        QUALIFY row_number() OVER (PARTITION BY asset_id, trade_date {ORDER_BY_LATEST}) = 1 AND NOT is_deleted
    )"""


def build_labelled_points_sql(points: str, id_column: str) -> str:
    """Build a point-in-time join that adds the asset version's state, sequence number and fields to each point."""
    return f"""(
        SELECT p.*, a.seq AS version_seq, a.symbol, a.instrument_class, a.attributes,
               CASE a.is_deleted WHEN true THEN 'deleted' WHEN false THEN 'live' ELSE 'unknown' END
                   AS asset_state
        FROM {points} p LEFT JOIN assets a ON a.asset_id = p.asset_id AND {build_valid_at_predicate("ts")}
        QUALIFY row_number() OVER (PARTITION BY p.{id_column} ORDER BY valid_from DESC, a.seq DESC) = 1
    )"""


def build_sequential_apply_ctes(changes: str, initial_versions: str = CURRENT) -> str:
    """Build CTEs for ``WITH RECURSIVE`` that apply valid changes sequentially in time order.

    ``classified`` holds each change's outcome, ``opened`` the new versions, and ``merged`` the stored
    history with the new versions merged in.
    """
    return f"""
    steps AS MATERIALIZED (
        SELECT *, {TRACKED_STATE} AS state,
               row_number() OVER (PARTITION BY asset_id ORDER BY effective_at, seq) AS step
        FROM {changes}
    ),
    seeds AS MATERIALIZED (FROM {initial_versions}),
    walk AS (
        SELECT asset_id, 0::BIGINT AS step, {TRACKED_STATE} AS state, is_deleted, '' AS outcome
        FROM (SELECT DISTINCT asset_id FROM steps) LEFT JOIN seeds USING (asset_id)
        UNION ALL
        SELECT s.asset_id, s.step, s.state,
               CASE WHEN op = 'upsert' THEN false WHEN w.is_deleted IS NOT NULL THEN true END,
               CASE WHEN op = 'delete' THEN if(NOT w.is_deleted, 'deleted', 'ignored')
                    WHEN w.is_deleted IS NULL THEN 'new'
                    WHEN w.is_deleted THEN 'revived'
                    WHEN s.state IS NOT DISTINCT FROM w.state THEN 'unchanged'
                    ELSE 'changed' END
        FROM walk w JOIN steps s ON s.asset_id = w.asset_id AND s.step = w.step + 1
    ),
    classified AS (SELECT steps.*, outcome FROM steps JOIN walk USING (asset_id, step)),
    chain AS (
        SELECT asset_id, 0 AS step, seq, valid_from, is_deleted, struct_pack({VERSION_FIELDS}) AS fields
        FROM seeds
        UNION ALL
        SELECT asset_id, step, seq, effective_at, op = 'delete', struct_pack({VERSION_FIELDS})
        FROM classified WHERE outcome NOT IN ('ignored', 'unchanged')
    ),
    opened AS (
        SELECT * EXCLUDE (fields), unnest(fields) FROM (
            SELECT seq, asset_id, valid_from, lead(valid_from) OVER w AS valid_to, is_deleted,
                   if(is_deleted, lag(fields) OVER w, fields) AS fields,
                   lag(seq) OVER w AS replaced_seq
            FROM chain WINDOW w AS (PARTITION BY asset_id ORDER BY step) QUALIFY step > 0
        )
    ),
    merged AS (
        SELECT a.* REPLACE (coalesce(o.valid_from, a.valid_to) AS valid_to)
        FROM assets a LEFT JOIN opened o
          ON o.asset_id = a.asset_id AND o.replaced_seq = a.seq AND a.valid_to IS NULL
        UNION ALL BY NAME
        SELECT * EXCLUDE (replaced_seq) FROM opened
    )"""


def build_history_replay_sql(changes: str) -> str:
    """Build a query that replays valid changes onto an empty history and selects the main version columns."""
    return f"""
    WITH RECURSIVE {build_sequential_apply_ctes(changes, "(FROM assets WHERE false)")}
    SELECT seq, asset_id, valid_from, valid_to, is_deleted, symbol, {PRICE} AS current_price, source_id
    FROM opened
    """
