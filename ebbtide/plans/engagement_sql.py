"""DuckDB SQL equivalents of the queries in ``plans.engagement``."""

from ebbtide.plans.inputs_sql import CLEAN_HOURLY, DAILY, patched

_UNNEST_GRAINS = "unnest(['day', 'week', 'month']) AS grain"
_DAILY_TOTALS = (
    "SELECT event_date, sum(count_views)::BIGINT AS total FROM daily_counts GROUP BY 1"
)
_IS_SPIKE = (
    "coalesce(total > avg(total) OVER () + 3 * stddev_samp(total) OVER (), false)"
)

ENGAGEMENT_KPIS = f"""
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, sum(count_views)::BIGINT AS views
FROM (SELECT *, {_UNNEST_GRAINS} FROM daily_counts) GROUP BY ALL"""

ACTIVE_DOMAINS = f"""
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start,
    count(DISTINCT domain_code) FILTER (count_views > 0) AS domains
FROM (SELECT *, {_UNNEST_GRAINS} FROM ({CLEAN_HOURLY})) GROUP BY ALL"""

WEEKLY_GROWTH_ACCOUNTING = """
WITH active AS (
    SELECT DISTINCT domain_code, date_trunc('week', event_date)::DATE AS week_start,
        min(date_trunc('week', event_date)::DATE) OVER (PARTITION BY domain_code) AS first_week
    FROM daily_counts WHERE count_views > 0),
week_before AS (SELECT domain_code, week_start + 7 AS week_start, true AS was_active FROM active)
SELECT week_start, count(*) FILTER (first_week = week_start) AS new_domains,
    count(first_week) FILTER (was_active) AS retained_domains,
    count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returned_domains,
    count(*) FILTER (first_week IS NULL) AS lapsed_domains
FROM active FULL JOIN week_before USING (domain_code, week_start)
WHERE week_start <= (SELECT max(event_date) FROM daily_counts)
GROUP BY week_start"""

DAILY_SHARE = """
SELECT *, (sum(count_views) OVER (PARTITION BY event_date))::BIGINT AS total_views,
    count_views / nullif(total_views, 0) AS p_d
FROM daily_counts"""

DOMAIN_DIVERSITY = f"""
SELECT event_date, sum(p_d * p_d) AS hhi, 1 - hhi AS diversity
FROM ({DAILY_SHARE}) GROUP BY event_date"""

WEEKDAY_PROFILE = """
SELECT (isodow(event_date) - 1)::INT AS weekday, dayname(event_date) AS weekday_name,
    avg(count_views) AS avg_views
FROM daily_counts GROUP BY ALL ORDER BY weekday"""

STREAK_LENGTHS = """
SELECT *, (is_active * row_number() OVER (
    PARTITION BY domain_code, streak_group ORDER BY event_date))::INT AS streak_len
FROM (
    SELECT *, (count_views > 0)::INT AS is_active,
        count(*) FILTER (count_views <= 0) OVER (PARTITION BY domain_code ORDER BY event_date)
            AS streak_group
    FROM daily_counts)"""

CALENDAR_STREAKS = f"""
SELECT *, (sum(is_active) OVER (
    PARTITION BY domain_code, streak_group ORDER BY event_date))::INT AS streak_len
FROM (
    SELECT * EXCLUDE (is_missing), (count_views > 0)::INT AS is_active,
        count(*) FILTER (count_views <= 0) OVER (PARTITION BY domain_code ORDER BY event_date)
            AS streak_group
    FROM ({patched(DAILY)}))"""

STREAK_STATS = f"""
SELECT event_date, avg(streak_len) AS avg_streak,
    list_sort(list(streak_len))[(count(*) + 1) // 2] AS median_streak
FROM ({STREAK_LENGTHS}) GROUP BY event_date"""

ACTIVITY_SESSIONS = """
WITH active AS (
    SELECT *, event_date - 1 IS DISTINCT FROM
        lag(event_date) OVER (PARTITION BY domain_code ORDER BY event_date) AS is_start
    FROM daily_counts WHERE count_views > 0),
numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY domain_code ORDER BY event_date) AS session
    FROM active)
SELECT domain_code, min(event_date) AS start_date, max(event_date) AS end_date,
    count(*)::INT AS length_days, sum(count_views)::BIGINT AS views
FROM numbered GROUP BY domain_code, session"""

DATA_QUIRK_REPORT = f"""
WITH totals AS ({_DAILY_TOTALS}),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM totals)
SELECT 'sparsity_zero_views' AS kind, event_date::VARCHAR AS item, 0::DOUBLE AS value
    FROM totals WHERE total = 0
UNION ALL SELECT 'sparsity_missing_days', event_date::VARCHAR, NULL
    FROM calendar ANTI JOIN totals USING (event_date)
UNION ALL SELECT 'spikes', event_date::VARCHAR, total FROM totals QUALIFY {_IS_SPIKE}
UNION ALL SELECT 'seasonality', (isodow(event_date) - 1)::VARCHAR, avg(total)
    FROM totals GROUP BY ALL"""

EXPLORATION_RUN = f"""
SELECT event_date, total AS dau_views,
    (sum(total) OVER (PARTITION BY date_trunc('week', event_date)))::BIGINT AS wau_views,
    (sum(total) OVER (PARTITION BY date_trunc('month', event_date)))::BIGINT AS mau_views,
    diversity, {_IS_SPIKE} AS is_spike, avg_streak
FROM ({_DAILY_TOTALS})
JOIN ({DOMAIN_DIVERSITY}) USING (event_date)
JOIN ({STREAK_STATS}) USING (event_date)"""

DOMAIN_SPIKE_PEELING = """
WITH RECURSIVE peeling AS (
    SELECT domain_code, event_date, count_views, 0 AS round_no, NULL::DOUBLE AS cutoff,
        false AS is_spike
    FROM daily_counts
    UNION ALL
    SELECT domain_code, event_date, count_views, round_no + 1,
        total / n + 3 * sqrt(spread / (n * (n - 1))) AS new_cutoff,
        above > 0 AND above * above * (n - 1) > 9 * n * spread AS is_removed
    FROM (
        SELECT *, (count(*) OVER history)::HUGEINT AS n, sum(count_views) OVER history AS total,
            n * sum(count_views::HUGEINT * count_views) OVER history - total * total AS spread,
            n * count_views - total AS above
        FROM peeling WHERE NOT is_spike WINDOW history AS (PARTITION BY domain_code))
    QUALIFY bool_or(is_removed) OVER (PARTITION BY domain_code))
SELECT domain_code, event_date, count_views, round_no, cutoff FROM peeling WHERE is_spike"""

DOMAIN_TREND = """
SELECT event_date, count_views FROM daily_counts
WHERE domain_code = 'ylthane.m.d' ORDER BY event_date"""

DOMAIN_SPANS = """
SELECT domain_code, min(event_date) AS start_date, max(event_date) AS end_date,
    count(*) AS observed_days, end_date - start_date + 1 - observed_days AS missing_days
FROM daily_counts GROUP BY domain_code"""

FIND_GAPS = """
SELECT *, lag(event_date) OVER (PARTITION BY domain_code ORDER BY event_date) AS prev_date,
    (event_date - prev_date)::INT AS gap_days
FROM daily_counts QUALIFY gap_days > 1"""

MISSING_DATES_SUMMARY = f"""
SELECT domain_code, count(*) AS missing_count,
    list(event_date::VARCHAR ORDER BY event_date) AS missing_dates
FROM ({patched(DAILY)}) WHERE is_missing GROUP BY domain_code"""

DAILY_QUIRK_MITIGATION = f"""
WITH days AS (
    SELECT domain_code, event_date, count_views, coalesce(total, 0) = 0 AS is_outage
    FROM ({patched(DAILY)}) LEFT JOIN ({_DAILY_TOTALS}) USING (event_date)),
usual AS (
    SELECT domain_code, count(*)::HUGEINT AS n, sum(count_views) AS s,
        sum(count_views::HUGEINT * count_views) AS squares,
        avg(count_views) + 3 * stddev_samp(count_views) AS cutoff
    FROM days WHERE NOT is_outage GROUP BY domain_code),
capped AS (
    SELECT days.*, n * count_views - s AS excess,
        NOT is_outage AND excess > 0 AND excess * excess * (n - 1) > 9 * n * (n * squares - s * s)
            AS is_spike,
        CASE WHEN is_spike THEN cutoff WHEN NOT is_outage THEN count_views END AS views
    FROM days LEFT JOIN usual USING (domain_code)),
means AS (
    SELECT *, avg(views) OVER (PARTITION BY domain_code, isodow(event_date)) AS weekday_mean,
        avg(views) OVER (PARTITION BY domain_code) AS mean
    FROM capped)
SELECT domain_code, event_date, count_views, is_outage, is_spike,
    coalesce(views, weekday_mean) AS repaired_views,
    weekday_mean / nullif(mean, 0) AS weekday_factor,
    repaired_views / nullif(weekday_factor, 0) AS adjusted_views
FROM means"""
