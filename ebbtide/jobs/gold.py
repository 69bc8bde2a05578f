"""Gold tables derived from the daily table. Each run overwrites them."""

import logging

from pyspark.sql import DataFrame

from ebbtide.operators.labels import DEFAULT_RULE, ChurnRule, add_churn_label
from ebbtide.operators.retention import build_retention_base
from ebbtide.operators.series import fill_gaps
from ebbtide.sources.tables import materialize

log = logging.getLogger(__name__)

DAILY = "daily"
PATCHED = "daily_patched"
FEATURES = "churn_features"
RETENTION = "retention"


def write_gap_filled(daily: DataFrame, root: str) -> DataFrame:
    """Overwrite the gap-filled daily table and log the number of gaps filled."""
    gap_filled = materialize(fill_gaps(daily), f"{root}/{PATCHED}")
    log.info("filled %d gaps", gap_filled.filter(gap_filled.days_absent == 1).count())
    return gap_filled


def write_features(
    patched: DataFrame, root: str, rule: ChurnRule = DEFAULT_RULE
) -> DataFrame:
    """Add churn labels to the gap-filled rows and overwrite the feature table."""
    return materialize(add_churn_label(patched, rule), f"{root}/{FEATURES}")


def write_retention(features: DataFrame, root: str) -> DataFrame:
    """Overwrite the dashboard's retention table of daily churn labels and join dates."""
    return materialize(build_retention_base(features), f"{root}/{RETENTION}")
