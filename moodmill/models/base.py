"""Shared prediction and persistence helpers for classifiers."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.polarity import predicted_label, snap_log_odds_to_zero
from moodmill.sources.filesystem import Location

MODEL_FILE = "model.json"


def with_prediction(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add ``log_odds``, the natural log of P(pos) / P(neg), and the ``predicted`` label."""
    scored = df.withColumn("log_odds", log_odds)
    scored = scored.withColumn("log_odds", snap_log_odds_to_zero(F.col("log_odds")))
    return scored.withColumn("predicted", predicted_label(F.col("log_odds")))


@dataclass(frozen=True)
class DenseModel:
    """Base class for dense-vector classifiers, which are small enough to serialize as JSON."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        Location(spark, f"{path}/{MODEL_FILE}").write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at ``path``."""
        return cls(**Location(spark, f"{path}/{MODEL_FILE}").read_json())
