"""Explicit schemas, which avoid schema inference jobs and allow reading empty tables."""

DAILY = "domain_code string, event_date date, count_views bigint"
BRONZE = "value string, source_path string, ingested_at timestamp"
CLEAN = (
    "domain_code string, count_views bigint, file_path string, ingested_at timestamp, "
    "event_timestamp timestamp, event_date date, run_id string"
)
QUARANTINE = f"{CLEAN}, dq_reason string"
LABEL_REVISIONS = (
    f"{DAILY}, min_views_future bigint, threshold double, churn int, revision int"
)
SPANS = "domain_code string, start_date date, end_date date"
RULE_COUNTS = (
    "run_id string, batch_id bigint, rule string, passed bigint, failed bigint"
)
DAILY_RULE_COUNTS = "ingest_date date, rule string, passed bigint, failed bigint"

# Input tables in a data directory, each stored as <name>.parquet.
INPUTS = {
    "landed_lines": "value string, source_path string, landed_at timestamp",
    "hourly_counts": (
        "domain_code string, count_views bigint, file_path string, ingested_at timestamp, "
        "event_timestamp timestamp, run_id string"
    ),
    "daily_counts": DAILY,
    "scored_days": (
        "domain_id bigint, event_date date, count_views bigint, churn int, risk_score double, "
        "scored_at timestamp"
    ),
    "domain_registry": "domain_id bigint, domain_code string",
}
