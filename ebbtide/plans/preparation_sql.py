"""DuckDB SQL equivalents of the queries in ``plans.preparation``."""

from ebbtide.plans.inputs_sql import HOURLY, LABELLED_DAYS

LABEL_DICTIONARY = """
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS label_id
FROM (
    SELECT DISTINCT unnest(['domain_code', 'file_path', 'run_id']) AS column_name,
        unnest([coalesce(text, 'None') FOR text IN [domain_code, file_path, run_id]]) AS label
    FROM hourly_counts)"""

ENCODE_LABELS = f"""
SELECT * REPLACE (
    dense_rank() OVER (ORDER BY coalesce(domain_code, 'None')) - 1 AS domain_code,
    dense_rank() OVER (ORDER BY file_path) - 1 AS file_path,
    dense_rank() OVER (ORDER BY run_id) - 1 AS run_id)
FROM ({HOURLY})"""

MODEL_INPUT_MATRIX = f"""
SELECT domain_code, event_date, dense_rank() OVER (ORDER BY domain_code) - 1 AS domain_id,
    count_views, avg_views_past_3d, threshold,
    year(event_date)::INT AS event_date_year,
    month(event_date)::INT AS event_date_month,
    day(event_date)::INT AS event_date_day,
    (isodow(event_date) - 1)::INT AS event_date_dayofweek,
    quarter(event_date)::INT AS event_date_quarter,
    (isodow(event_date) >= 6)::INT AS event_date_is_weekend,
    churn
FROM ({LABELLED_DAYS})"""

CLASS_BALANCE = f"""
SELECT count(*) FILTER (churn = 1) AS pos, count(*) FILTER (churn = 0) AS neg,
    neg / greatest(pos, 1) AS scale_pos_weight
FROM ({LABELLED_DAYS})"""

TIME_SPLIT = f"""
SELECT domain_code, event_date, churn, if(event_date >= cutoff, 'test', 'train') AS split
FROM (SELECT *, (SELECT max(event_date) - 28 FROM daily_counts) AS cutoff FROM ({LABELLED_DAYS}))
WHERE event_date NOT BETWEEN cutoff - 7 AND cutoff - 1"""
