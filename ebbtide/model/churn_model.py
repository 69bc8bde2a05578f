"""A booster bundled with the artifacts needed to score new data."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.model.boosting import Booster
from ebbtide.operators.features import (
    add_calendar_features,
    get_latest_day_features,
    build_model_input,
)
from ebbtide.operators.labels import DEFAULT_RULE, ChurnRule
from ebbtide.sources import files
from ebbtide.sources.tables import scan_table

UNSEEN_ID = -1


@dataclass(frozen=True)
class ChurnModel:
    """A fitted booster, its domain ID dictionary, and the churn rule used to build its features."""

    booster: Booster
    dictionary: DataFrame
    rule: ChurnRule = DEFAULT_RULE

    def score_risk(self, features_df: DataFrame) -> DataFrame:
        """Return the features and ``risk_score`` for feature-table rows of known domains."""
        return self.booster.score(
            build_model_input(features_df, self.dictionary, self.rule)
        )

    def score_any(self, features_df: DataFrame) -> DataFrame:
        """Add ``risk_score`` and ``is_unseen``, encoding unknown domains as ``UNSEEN_ID``.

        Each domain's first day is dropped because it has no trailing mean to score with.
        """
        encoded_df = (
            features_df.dropna(subset=self.rule.baseline_column)
            .join(self.dictionary, "domain_code", "left")
            .withColumn("is_unseen", F.col("domain_id").isNull())
            .fillna({"domain_id": UNSEEN_ID})
        )
        scored_df = self.booster.score(add_calendar_features(encoded_df))
        return scored_df.select(*features_df.columns, "is_unseen", "risk_score")

    def score_latest(self, daily_df: DataFrame) -> DataFrame:
        """Score the latest day of each known domain in a daily table."""
        return self.score_risk(get_latest_day_features(daily_df, self.rule))

    def save(self, path: str) -> None:
        """Save the model to a new directory. Metadata is written last as a completion marker."""
        self.booster.ensemble.save(f"{path}/ensemble")
        self.dictionary.write.parquet(f"{path}/dictionary")
        metadata = {
            "features": self.booster.features,
            "rounds": self.booster.rounds,
            "rule": asdict(self.rule),
        }
        files.create_text(
            self.dictionary.sparkSession, f"{path}/model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        ensemble = GBTClassificationModel.load(f"{path}/ensemble")
        return cls(
            Booster(ensemble, tuple(metadata["features"]), metadata["rounds"]),
            scan_table(spark, f"{path}/dictionary"),
            ChurnRule(**metadata["rule"]),
        )
