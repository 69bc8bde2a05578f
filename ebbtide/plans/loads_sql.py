"""DuckDB SQL equivalents of the queries in ``plans.loads``."""

from string import ascii_lowercase, ascii_uppercase

from ebbtide.plans.inputs_sql import (
    CLEAN_HOURLY,
    CLEAN_LINES,
    DAILY,
    HOURLY,
    LABELLED_DAYS,
    ROUTED_LINES,
    VALID_CODE,
    VALID_ROW,
    daily_rollup_sql,
    feature_table_sql,
    patched,
    retention,
)

_PARSED = """
domain_code, count_views, source_path AS file_path, ingested_at, event_timestamp, event_date"""

SILVER_CLEAN_LOAD = f"SELECT {_PARSED} FROM ({CLEAN_LINES})"

SILVER_QUARANTINE_LOAD = f"""
SELECT {_PARSED}, route AS dq_reason FROM ({ROUTED_LINES})
WHERE route IN ('invalid_domain', 'negative_views', 'null_timestamp')"""

_SUMMARY_AGGS = """
count(*) AS row_count, coalesce(sum(count_views), 0)::BIGINT AS total_views,
0::BIGINT AS stale_rows"""

FULL_REFRESH_REBUILD = f"""
SELECT 'clean' AS table_name, {_SUMMARY_AGGS} FROM ({SILVER_CLEAN_LOAD})
UNION ALL SELECT 'quarantine', {_SUMMARY_AGGS} FROM ({SILVER_QUARANTINE_LOAD})"""

GOLD_DAILY_ROLLUP = daily_rollup_sql(CLEAN_LINES)

GOLD_DAILY_PATCHED = patched(DAILY)

GOLD_CHURN_FEATURES = LABELLED_DAYS

GOLD_CHURN_RETENTION = retention(DAILY)

DAILY_MERGE_LATE_ROWS = daily_rollup_sql(f"{DAILY} UNION ALL BY NAME {CLEAN_HOURLY}")

DATE_RANGE_BACKFILL = daily_rollup_sql(f"""
SELECT * FROM ({CLEAN_HOURLY})
WHERE event_date BETWEEN DATE '2025-01-20' AND DATE '2025-02-02'
   OR ingested_at <= event_timestamp + INTERVAL 24 HOURS""")

QUARANTINE_REPLAY = f"""
SELECT domain_code, event_timestamp::DATE AS event_date, sum(count_views)::BIGINT AS count_views,
    count(*) FILTER (was_invalid) AS recovered_rows,
    coalesce(sum(count_views) FILTER (was_invalid), 0)::BIGINT AS recovered_views
FROM (
    SELECT count_views, event_timestamp, NOT {VALID_CODE} AS was_invalid,
        translate(trim(domain_code, ' ' || chr(9)), '{ascii_uppercase}', '{ascii_lowercase}')
            AS domain_code
    FROM ({HOURLY}))
WHERE {VALID_ROW} GROUP BY 1, 2"""

_NAMED_TABLES = {
    "bronze": f"SELECT value FROM ({ROUTED_LINES}) WHERE route <> 'dropped_prefix'",
    "clean": SILVER_CLEAN_LOAD,
    "quarantine": SILVER_QUARANTINE_LOAD,
    "quality_report": "SELECT 'one row' AS report",
    "daily": GOLD_DAILY_ROLLUP,
    "patched": patched(GOLD_DAILY_ROLLUP),
    "features": feature_table_sql(GOLD_DAILY_ROLLUP),
    "retention": retention(GOLD_DAILY_ROLLUP),
    "predictions": "FROM scored_days",
}
_NO_ROWS = (
    "SELECT 0::BIGINT AS count_views, 0 AS churn, NULL::DATE AS event_date WHERE false"
)

NAMED_TABLES_RUN = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, sum(count_views)::BIGINT AS total_views,
        sum(churn)::BIGINT AS churn_rows, min(event_date) AS first_date,
        max(event_date) AS last_date
    FROM (({table_sql}) UNION ALL BY NAME ({_NO_ROWS}))"""
    for table_name, table_sql in _NAMED_TABLES.items()
)
