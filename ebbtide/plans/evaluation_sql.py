"""DuckDB SQL equivalents of the queries in ``plans.evaluation``."""

from ebbtide.plans.inputs_sql import VALID_SCORES

_CURVE = f"""
SELECT *, (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
    sum(pos) OVER () AS all_pos, sum(neg) OVER () AS all_neg
FROM (
    SELECT risk_score AS threshold, sum(churn) AS pos, sum(1 - churn) AS neg
    FROM ({VALID_SCORES}) GROUP BY risk_score)
WINDOW falling AS (ORDER BY threshold DESC)"""

MODEL_EVALUATION_REPORT = f"""
WITH curve AS (
    SELECT *, tp / (tp + fp) AS p, coalesce(tp / nullif(all_pos, 0), 0) AS r,
        2 * p * r / (p + r + 1e-12) AS f1
    FROM ({_CURVE})),
best AS (
    SELECT max(f1) AS best_f1, min(threshold) AS argmax_threshold
    FROM curve WHERE f1 = (SELECT max(f1) FROM curve)),
chosen AS (
    SELECT *, coalesce((SELECT max(threshold) FROM curve WHERE threshold < argmax_threshold),
        argmax_threshold, 0.5) AS suggested
    FROM best)
SELECT coalesce(sum(pos + neg), 0)::BIGINT AS valid_rows, best_f1, argmax_threshold,
    suggested AS threshold,
    coalesce(sum(neg) FILTER (curve.threshold < suggested), 0)::BIGINT AS tn,
    coalesce(sum(neg) FILTER (curve.threshold >= suggested), 0)::BIGINT AS fp,
    coalesce(sum(pos) FILTER (curve.threshold < suggested), 0)::BIGINT AS fn,
    coalesce(sum(pos) FILTER (curve.threshold >= suggested), 0)::BIGINT AS tp,
    sum(pos * (all_neg - curve.fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc,
    sum(pos * p) / nullif(sum(pos), 0) AS average_precision
FROM chosen LEFT JOIN curve ON true
GROUP BY best_f1, argmax_threshold, suggested"""

WEEKLY_MODEL_METRICS = f"""
SELECT week_start, count(*) AS row_count, avg(churn) AS churn_rate,
    avg((risk_score >= 0.5)::INT) AS predicted_rate,
    (sum(churn * mean_rank) - sum(churn) * (sum(churn) + 1) / 2)
        / nullif(sum(churn) * sum(1 - churn), 0) AS roc_auc,
    avg(churn_share) FILTER (churn = 1) AS average_precision
FROM (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY risk_score)
            + (count(*) OVER (PARTITION BY week_start, risk_score) - 1) / 2 AS mean_rank,
        avg(churn) OVER (PARTITION BY week_start ORDER BY risk_score DESC) AS churn_share
    FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM ({VALID_SCORES})))
GROUP BY week_start"""

PR_CURVE = f"""
SELECT threshold, tp, fp, tp / (tp + fp) AS "precision",
    coalesce(tp / nullif(all_pos, 0), 1) AS recall
FROM ({_CURVE})
UNION ALL SELECT NULL, 0, 0, 1, 0"""

ROC_CURVE = f"""
SELECT threshold, tp, fp, fp / nullif(all_neg, 0) AS fpr, tp / nullif(all_pos, 0) AS tpr
FROM (
    SELECT threshold, tp, fp, all_pos, all_neg FROM ({_CURVE})
    WINDOW downwards AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER downwards = 1
        OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER downwards
    UNION ALL SELECT NULL, 0, 0, sum(churn), sum(1 - churn) FROM ({VALID_SCORES}))"""

SCORE_HISTOGRAM = f"""
SELECT bin, lo, hi, count(risk_score) AS n
FROM (
    SELECT range::INT AS bin, bin * 0.02::DOUBLE AS lo, (bin + 1) * 0.02::DOUBLE AS hi
    FROM range(50))
LEFT JOIN ({VALID_SCORES}) ON risk_score >= lo AND (risk_score < hi OR bin = 49)
GROUP BY ALL"""

SCORE_CALIBRATION = f"""
SELECT bin, lo, hi, count(risk_score) AS n, avg(risk_score) AS mean_score, avg(churn) AS churn_rate
FROM (
    SELECT range::INT AS bin, bin * 0.1::DOUBLE AS lo, (bin + 1) * 0.1::DOUBLE AS hi
    FROM range(10))
LEFT JOIN ({VALID_SCORES}) ON risk_score >= lo AND (risk_score < hi OR bin = 9)
GROUP BY ALL"""

SCORE_GAINS = f"""
SELECT DISTINCT ON (top_percent) top_percent, threshold, tp + fp AS flagged_rows, tp AS churn_rows,
    tp / nullif(all_pos, 0) AS recall,
    (tp / (tp + fp)) / nullif(all_pos / (all_pos + all_neg), 0) AS lift
FROM (SELECT range::INT AS top_percent FROM range(10, 101, 10))
JOIN ({_CURVE}) ON 100 * (tp + fp) >= top_percent * (all_pos + all_neg)
ORDER BY top_percent, threshold DESC"""

SCORE_PREVIEW = f"""
SELECT * EXCLUDE (scored_at) FROM ({VALID_SCORES})
ORDER BY risk_score DESC, domain_id, event_date, count_views, churn LIMIT 10"""

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(risk_score) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
LEFT JOIN ({VALID_SCORES}) ON churn = actual AND (risk_score >= 0.5)::INT = predicted
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT threshold, unnest(['0', '1']) AS label, unnest([tn, tp]) AS correct,
        unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
    FROM ({MODEL_EVALUATION_REPORT}) WHERE valid_rows > 0),
measures AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        support / sum(support) OVER () AS weight,
        sum(correct) OVER () / sum(support) OVER () AS accuracy
    FROM classes)
SELECT label, p AS "precision", r AS recall, f AS f1, support, threshold FROM measures
UNION ALL SELECT 'accuracy', accuracy, accuracy, accuracy, sum(support)::BIGINT, threshold
    FROM measures GROUP BY accuracy, threshold
UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, threshold
    FROM measures GROUP BY threshold
UNION ALL SELECT 'weighted_avg', sum(p * weight), sum(r * weight), sum(f * weight),
    sum(support)::BIGINT, threshold FROM measures GROUP BY threshold"""

RISK_WATCHLIST = f"""
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY risk_score DESC, domain_id))::INT
        AS risk_rank,
    domain_id, domain_code, risk_score
FROM (
    SELECT DISTINCT ON (domain_id, event_date) domain_id, event_date, risk_score
    FROM ({VALID_SCORES}) ORDER BY domain_id, event_date, scored_at DESC, risk_score DESC)
LEFT JOIN domain_registry USING (domain_id)
QUALIFY risk_rank <= 10"""

PREDICTION_TABLE_PUBLISH = """
SELECT domain_id, event_date, count_views, churn, risk_score, NULL::TIMESTAMP AS scored_at,
    domain_code AS domain_code_original,
    (risk_score >= 0.5 OR isnan(risk_score))::INT AS predicted_churn
FROM scored_days LEFT JOIN domain_registry USING (domain_id)"""
