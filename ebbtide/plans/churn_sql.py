"""DuckDB reference queries for ``plans.churn``."""

from ebbtide.plans.inputs_sql import (
    CLEAN_HOURLY,
    DAILY,
    LABELLED_DAYS,
    daily_rollup_sql,
    feature_table_sql,
    patched,
    retention,
)
from ebbtide.plans.loads_sql import DAILY_MERGE_LATE_ROWS

_LAST_DATE = "(SELECT max(event_date) FROM daily_counts)"
_WINDOWS = """
WINDOW days AS (PARTITION BY domain_code ORDER BY event_date),
    past AS (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"""
_PAST_MEAN = "(sum(count_views) OVER past)::DOUBLE / count(*) OVER past"

CHURN_RATE_BY_PERIOD = f"""
SELECT grain, period, count(*) AS labelled_rows, sum(churn)::BIGINT AS churn_rows,
    avg(churn) AS churn_rate
FROM (
    SELECT churn, unnest(['day', 'week', 'month', 'weekday']) AS grain,
        unnest([event_date::VARCHAR, date_trunc('week', event_date)::DATE::VARCHAR,
            date_trunc('month', event_date)::DATE::VARCHAR, (isodow(event_date) - 1)::VARCHAR])
            AS period
    FROM ({LABELLED_DAYS}))
GROUP BY grain, period"""

CHURN_FUNNEL = f"""
SELECT stage_days, count(age) AS observed_domains,
    count(*) FILTER (churn_so_far = 0) AS retained_domains,
    retained_domains / nullif(observed_domains, 0) AS retention_rate
FROM (VALUES (0), (7), (14), (30), (60), (90)) AS stages (stage_days)
LEFT JOIN (
    SELECT event_date - join_date AS age,
        sum(churn) OVER (PARTITION BY domain_code ORDER BY event_date) AS churn_so_far
    FROM ({retention(DAILY)})) ON age = stage_days
GROUP BY stage_days"""

SURVIVAL_CURVE = f"""
WITH exposed AS (
    SELECT (event_date - join_date)::INT AS tenure_days, churn,
        lead(churn) OVER days IS NULL AS is_last
    FROM ({retention(DAILY)})
    WINDOW days AS (PARTITION BY domain_code ORDER BY event_date)
    QUALIFY sum(churn) OVER days = churn),
steps AS (
    SELECT tenure_days, count(*) AS at_risk, count(*) FILTER (churn = 1) AS churned,
        count(*) FILTER (is_last AND churn = 0) AS censored
    FROM exposed GROUP BY tenure_days)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY tenure_days) AS survival
FROM steps WHERE churned + censored > 0"""

CHURN_EPISODES = f"""
SELECT domain_code, min(event_date) AS start_date, max(event_date) AS end_date,
    count(*)::INT AS length_days, sum(count_views)::BIGINT AS views
FROM (
    SELECT *, sum(1 - churn) OVER (PARTITION BY domain_code ORDER BY event_date) AS calm_days
    FROM ({LABELLED_DAYS}))
WHERE churn = 1 GROUP BY domain_code, calm_days"""

COHORT_MATRIX = f"""
SELECT date_trunc('week', join_date)::DATE AS cohort_week,
    ((event_date - join_date) // 7)::INT AS age_weeks,
    count(DISTINCT domain_code) AS domains,
    domains - count(DISTINCT domain_code) FILTER (churn = 1) AS retained_domains,
    retained_domains / domains AS retention_rate
FROM ({retention(DAILY)}) GROUP BY cohort_week, age_weeks"""

CHURN_LABELS_NEXT_MONTH = f"""
SELECT *, avg_views_past_3d * 0.3::DOUBLE AS threshold,
    (min_views_future <= threshold)::INT AS churn
FROM (
    SELECT domain_code, event_date, count_views, {_PAST_MEAN} AS avg_views_past_3d,
        min(count_views) OVER (days ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) AS min_views_future
    FROM ({patched(DAILY, until=_LAST_DATE)}) {_WINDOWS})
WHERE avg_views_past_3d IS NOT NULL AND event_date <= {_LAST_DATE} - 30"""

DOMAIN_OVERVIEW = f"""
SELECT domain_code, min(event_date) AS join_date, max(event_date) AS last_date,
    date_trunc('week', join_date)::DATE AS cohort_week,
    min(event_date) FILTER (churn = 1) AS first_churn_date,
    CASE WHEN first_churn_date <= join_date + 90 THEN true
         WHEN last_date >= join_date + 90 THEN false END AS early_churn,
    arg_max(count_views, event_date) AS count_views
FROM ({LABELLED_DAYS}) GROUP BY domain_code"""

NEXT_MONTH_OUTCOMES = f"""
WITH today AS (
    SELECT domain_code, event_date, count_views, {_PAST_MEAN} AS avg_views_past_3d
    FROM ({patched(DAILY, until=_LAST_DATE)}) {_WINDOWS}
    QUALIFY event_date = {_LAST_DATE} AND avg_views_past_3d > 0),
ahead AS (SELECT domain_code, event_date + unnest(range(1, 31))::INT AS event_date FROM today),
lows AS (
    SELECT domain_code, min(coalesce(count_views, 0)) AS low
    FROM ahead LEFT JOIN ({daily_rollup_sql(CLEAN_HOURLY)}) USING (domain_code, event_date) GROUP BY 1)
SELECT today.*, (low <= avg_views_past_3d * 0.3::DOUBLE)::INT AS actual_churn
FROM today JOIN lows USING (domain_code)"""

CHURN_RULE_SENSITIVITY = f"""
WITH variants AS (
    SELECT horizon_days, unnest([10, 30, 50]) AS factor_percent
    FROM (SELECT unnest([3, 7, 14, 30]) AS horizon_days)),
outlook AS (
    SELECT domain_code, {_PAST_MEAN} AS mean,
        list(count_views) OVER (days ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) AS ahead
    FROM ({patched(DAILY)}) {_WINDOWS}
    QUALIFY mean IS NOT NULL AND len(ahead) > 0),
judged AS (
    SELECT horizon_days, factor_percent, domain_code,
        list_min(ahead[1:horizon_days]) <= mean * (factor_percent / 100) AS is_churn
    FROM variants LEFT JOIN outlook ON true)
SELECT horizon_days, factor_percent, count(domain_code) AS labelled_rows,
    count(*) FILTER (is_churn) AS churn_rows,
    count(DISTINCT domain_code) FILTER (is_churn) AS churn_domains,
    churn_rows / nullif(labelled_rows, 0) AS churn_rate
FROM judged GROUP BY horizon_days, factor_percent"""

LABEL_CHANGES_AFTER_MERGE = f"""
SELECT domain_code, event_date, earlier.churn AS old_churn, later.churn AS new_churn,
    if(old_churn IS NULL, 'added', 'flipped') AS change_type
FROM ({feature_table_sql(DAILY_MERGE_LATE_ROWS)}) AS later
LEFT JOIN ({LABELLED_DAYS}) AS earlier USING (domain_code, event_date)
WHERE old_churn IS DISTINCT FROM new_churn"""

FEATURE_LEAKAGE_CHECK = f"""
WITH cells AS (
    UNPIVOT (SELECT churn, COLUMNS(* EXCLUDE (domain_code, event_date, churn))::VARCHAR
             FROM ({LABELLED_DAYS}))
    ON COLUMNS(* EXCLUDE (churn)) INTO NAME column_name VALUE amount),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY column_name 
                           ORDER BY amount::DOUBLE DESC, try_cast(amount AS BIGINT) DESC)
        + (count(*) OVER (PARTITION BY column_name, amount) - 1) / 2 AS mean_rank
    FROM cells),
summed AS (
    SELECT column_name, count(*) AS n, sum(churn) AS pos, sum(churn * mean_rank) AS rank_sum
    FROM ranked GROUP BY column_name),
names AS (
    SELECT unnest(['count_views', 'avg_views_past_3d', 'threshold', 'min_views_future']
        || ['views_plus_' || n FOR n IN range(1, 8)]) AS column_name)
SELECT column_name, regexp_matches(column_name, 'plus|future') AS looks_ahead,
    coalesce(n, 0) AS row_count,
    (rank_sum - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS roc_auc
FROM names LEFT JOIN summed USING (column_name)"""
