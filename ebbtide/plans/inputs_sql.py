"""DuckDB SQL for the inputs shared across queries."""

VALID_CODE = r"regexp_full_match(domain_code, '[a-z]+(\.[a-z]+)*')"
VALID_ROW = f"{VALID_CODE} AND count_views >= 0 AND event_timestamp IS NOT NULL"

ROUTED_LINES = f"""
SELECT *, event_timestamp::DATE AS event_date,
    CASE WHEN starts_with(value, '""') THEN 'dropped_prefix'
         WHEN len(parts) < 4 THEN 'malformed_line'
         WHEN NOT {VALID_CODE} THEN 'invalid_domain'
         WHEN count_views < 0 THEN 'negative_views'
         WHEN event_timestamp IS NULL THEN 'null_timestamp'
         WHEN count_views IS NULL THEN 'null_views'
         ELSE 'clean' END AS route
FROM (
    SELECT value, source_path, make_timestamp(epoch_us(landed_at)) AS ingested_at,
        string_split(value, ' ') AS parts,
        parts[1] AS domain_code,
        CASE WHEN regexp_full_match(parts[3], '[+-]?[0-9]+')
             THEN try_cast(parts[3] AS BIGINT) END AS count_views,
        regexp_extract(source_path, 'projectviews-([0-9]{{8}}-[0-9]{{6}})', 1) AS stamp,
        try_strptime(stamp, '%Y%m%d-%H%M%S') AS event_timestamp
    FROM landed_lines)"""

CLEAN_LINES = f"SELECT * FROM ({ROUTED_LINES}) WHERE route = 'clean'"

HOURLY = """
SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at,
                  make_timestamp(epoch_us(event_timestamp)) AS event_timestamp)
FROM hourly_counts"""

CLEAN_HOURLY = (
    f"SELECT *, event_timestamp::DATE AS event_date FROM ({HOURLY}) WHERE {VALID_ROW}"
)

RULE_OUTCOMES = f"""
SELECT ingested_at::DATE AS ingest_date,
    unnest(['valid_domain', 'positive_views', 'not_null_domain', 'not_null_timestamp']) AS rule,
    unnest([{VALID_CODE}, count_views >= 0, domain_code IS NOT NULL, event_timestamp IS NOT NULL])
        AS holds
FROM ({HOURLY})"""

VALID_SCORES = "SELECT * FROM scored_days WHERE risk_score BETWEEN 0 AND 1"


def daily_rollup_sql(source_sql: str) -> str:
    """Build SQL that sums the views in ``source_sql`` by domain and day."""
    return f"""
    SELECT domain_code, event_date, sum(count_views)::BIGINT AS count_views
    FROM ({source_sql}) GROUP BY ALL"""


def patched(daily_sql: str, until: str = "max(event_date)") -> str:
    """Build SQL that zero-fills missing days from each domain's first date through ``until``."""
    return f"""
    WITH observed AS ({daily_sql}),
    spans AS (
        SELECT domain_code, min(event_date) AS first_day, {until} AS last_day
        FROM observed GROUP BY domain_code),
    calendar AS (
        SELECT domain_code,
            unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS event_date
        FROM spans)
    SELECT domain_code, event_date, coalesce(observed.count_views, 0) AS count_views,
        observed.count_views IS NULL AS is_missing
    FROM calendar LEFT JOIN observed USING (domain_code, event_date)"""


def feature_table_sql(daily_sql: str) -> str:
    """Build SQL that derives the feature table from ``daily_sql`` using the default churn rule."""
    offsets = range(1, 8)
    leads = ", ".join(
        f"lead(count_views, {n}) OVER days AS views_plus_{n}" for n in offsets
    )
    return f"""
    SELECT *, least({", ".join(f"views_plus_{n}" for n in offsets)}) AS min_views_future,
        avg_views_past_3d * 0.3::DOUBLE AS threshold, (min_views_future <= threshold)::INT AS churn
    FROM (
        SELECT domain_code, event_date, count_views,
            (sum(count_views) OVER past)::DOUBLE / count(*) OVER past AS avg_views_past_3d, {leads}
        FROM ({patched(daily_sql)})
        WINDOW days AS (PARTITION BY domain_code ORDER BY event_date),
            past AS (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
    WHERE avg_views_past_3d IS NOT NULL AND views_plus_1 IS NOT NULL"""


def retention(daily_sql: str) -> str:
    """Build SQL that derives the retention table from ``daily_sql``."""
    return f"""
    SELECT domain_code, event_date, count_views, churn,
        min(event_date) OVER (PARTITION BY domain_code) AS join_date
    FROM ({feature_table_sql(daily_sql)})"""


DAILY = "SELECT domain_code, event_date, count_views FROM daily_counts"
LABELLED_DAYS = feature_table_sql(DAILY)
