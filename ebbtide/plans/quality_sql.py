"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from ebbtide.plans.inputs_sql import (
    CLEAN_HOURLY,
    CLEAN_LINES,
    HOURLY,
    ROUTED_LINES,
    RULE_OUTCOMES,
    VALID_CODE,
    VALID_ROW,
)

PARSE_LINES = f"""
SELECT value, source_path, domain_code, count_views, event_timestamp, route FROM ({ROUTED_LINES})"""

ROUTE_PARSED_ROWS = f"""
SELECT domain_code, count_views, file_path, event_timestamp,
    CASE WHEN dq_reason IS NOT NULL THEN 'quarantine'
         WHEN count_views IS NULL THEN 'neither'
         ELSE 'clean' END AS route,
    dq_reason
FROM (
    SELECT *, CASE WHEN domain_code IS NULL THEN 'null_domain'
                   WHEN NOT {VALID_CODE} THEN 'invalid_domain'
                   WHEN count_views < 0 THEN 'negative_views'
                   WHEN event_timestamp IS NULL THEN 'null_timestamp' END AS dq_reason
    FROM ({HOURLY}))"""

EXPECTATION_METRICS = f"""
SELECT rule, count(*) FILTER (holds) AS passed, count(ingest_date) - passed AS failed
FROM (VALUES ('valid_domain'), ('positive_views'), ('not_null_domain'), ('not_null_timestamp'))
    AS rules (rule)
LEFT JOIN ({RULE_OUTCOMES}) USING (rule)
GROUP BY rule"""

KEY_UNIQUENESS_CHECK = """
SELECT *, row_count = distinct_keys AS is_unique
FROM (
    SELECT 'daily_counts' AS table_name, count(*) AS row_count,
        count(DISTINCT (domain_code, event_date)) AS distinct_keys FROM daily_counts
    UNION ALL SELECT 'hourly_counts', count(*), count(DISTINCT (domain_code, event_timestamp))
        FROM hourly_counts
    UNION ALL SELECT 'scored_days', count(*), count(DISTINCT (domain_id, event_date))
        FROM scored_days)"""

STRICT_QUARANTINE = f"""
SELECT value, source_path, route AS dq_reason FROM ({ROUTED_LINES})
WHERE route NOT IN ('clean', 'dropped_prefix')"""

FILE_ROUTE_AUDIT = f"""
SELECT source_path, count(*) AS line_count,
    count(*) FILTER (route = 'dropped_prefix') AS dropped_prefix,
    count(*) FILTER (route = 'malformed_line') AS malformed_line,
    count(*) FILTER (route = 'invalid_domain') AS invalid_domain,
    count(*) FILTER (route = 'negative_views') AS negative_views,
    count(*) FILTER (route = 'null_timestamp') AS null_timestamp,
    count(*) FILTER (route = 'null_views') AS null_views,
    count(*) FILTER (route = 'clean') AS clean,
    coalesce(sum(count_views) FILTER (route = 'clean'), 0)::BIGINT AS clean_views
FROM ({ROUTED_LINES}) GROUP BY source_path"""

RUN_QUALITY_HISTORY = f"""
SELECT *, valid_rows / row_count AS valid_share,
    (sum(valid_rows) OVER (ORDER BY started_at, run_id))::BIGINT AS total_valid_rows
FROM (
    SELECT run_id, min(ingested_at) AS started_at, count(DISTINCT file_path) AS file_count,
        count(*) AS row_count, count(*) FILTER ({VALID_ROW}) AS valid_rows
    FROM ({HOURLY}) GROUP BY run_id)"""

LATE_RECORDS = f"""
SELECT domain_code, count_views, file_path, event_timestamp, ingested_at,
    (epoch_us(ingested_at) - epoch_us(event_timestamp)) // 1000000 AS delay_seconds
FROM ({CLEAN_HOURLY}) WHERE ingested_at > event_timestamp + INTERVAL 24 HOURS"""

MISSING_HOURS = f"""
SELECT event_date, len(present)::INT AS hours_present,
    [h FOR h IN range(24) IF NOT list_contains(present, h)]::INT[] AS absent_hours
FROM (
    SELECT event_timestamp::DATE AS event_date, list(DISTINCT hour(event_timestamp)) AS present
    FROM ({HOURLY}) WHERE event_timestamp IS NOT NULL GROUP BY 1)
WHERE len(present) < 24"""

HOURLY_OUTLIERS = f"""
SELECT domain_code, event_timestamp, file_path, count_views,
    total / n + 3 * sqrt((n * squares - total * total) / (n * (n - 1))) AS cutoff
FROM ({CLEAN_HOURLY})
JOIN (
    SELECT domain_code, count(*)::HUGEINT AS n, sum(count_views) AS total,
        sum(count_views::HUGEINT * count_views) AS squares
    FROM ({CLEAN_HOURLY}) GROUP BY domain_code) USING (domain_code)
WHERE n * count_views > total
  AND (n * count_views - total) * (n * count_views - total) * (n - 1)
      > 9 * n * (n * squares - total * total)"""

REDELIVERED_FILES = f"""
SELECT source_path,
    first(source_path) OVER (PARTITION BY stamp, lines ORDER BY arrived_at, source_path)
        AS original_path,
    len(lines) AS line_count
FROM (
    SELECT source_path, stamp, min(ingested_at) AS arrived_at, list(value ORDER BY value) AS lines
    FROM ({ROUTED_LINES}) WHERE stamp <> '' GROUP BY source_path, stamp)
QUALIFY source_path <> original_path"""

DAILY_ROLLUP_WITHOUT_COPIES = f"""
SELECT domain_code, event_date,
    sum(if(original_path IS NULL, lines.count_views, 0))::BIGINT AS count_views,
    sum(if(original_path IS NULL, 0, lines.count_views))::BIGINT AS duplicate_views
FROM ({CLEAN_LINES}) AS lines LEFT JOIN ({REDELIVERED_FILES}) USING (source_path)
GROUP BY domain_code, event_date"""
