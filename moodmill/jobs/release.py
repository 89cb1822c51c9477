"""Model registry: saves every classifier version and promotes only significant improvements."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.models.word_model import WordModel
from moodmill.progress import report
from moodmill.sources.filesystem import Location, published

# McNemar's test at the 5% significance level, using the normal approximation.
CRITICAL_VALUE = 1.96
EVALUATION_FILE = "evaluation.json"
HISTORY_SCHEMA = (
    "version int, name string, n_correct long, gained long, lost long, promoted boolean"
)


class Evaluation(NamedTuple):
    """Test results for a model version, compared with the model serving at release time.

    ``gained`` counts the documents that only this version classified correctly, and ``lost`` those
    that only the serving model did.
    """

    version: int
    name: str
    n_correct: int
    gained: int | None
    lost: int | None
    promoted: bool


def _compare_models(
    candidate: WordModel, serving: WordModel | None, test_df: DataFrame
) -> tuple:
    """Count the candidate's correct predictions, gains and losses in one pass over ``test_df``."""
    correct = F.col("label") == F.col("predicted")
    if serving is None:
        return candidate.predict(test_df).filter(correct).count(), None, None
    baseline = serving.predict(
        test_df.select("label", "text", F.col("text").alias("copy"))
    )
    baseline = baseline.select(
        "label", F.col("copy").alias("text"), correct.alias("was_right")
    )
    baseline_correct = F.col("was_right")
    counts = map(
        F.count_if, [correct, correct & ~baseline_correct, baseline_correct & ~correct]
    )
    return tuple(candidate.predict(baseline).agg(*counts).first())


class ModelRegistry:
    """Versioned store for a classifier. The most recently promoted version is the serving model.

    A version's model and evaluation are committed in a single rename, so a failed release leaves
    the registry unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = f"{path}/versions"

    def evaluations(self) -> list[Evaluation]:
        """Return the evaluations of all versions, oldest first."""
        numbers = filter(str.isdigit, Location(self._spark, self._versions).names())
        files = (
            Location(self._spark, f"{self._versions}/{n}/{EVALUATION_FILE}")
            for n in numbers
        )
        return sorted(Evaluation(**file.read_json()) for file in files)

    def serving_version(self) -> int | None:
        """Return the latest promoted version, or None before the first release."""
        return max(
            (entry.version for entry in self.evaluations() if entry.promoted),
            default=None,
        )

    def serving_path(self) -> str | None:
        """Return the serving model's path for scoring jobs, or None before the first release."""
        version = self.serving_version()
        return version and f"{self._versions}/{version}/model"

    def release(
        self, name: str, fit: Callable[[], WordModel], test_df: DataFrame
    ) -> Evaluation:
        """Fit, evaluate and save the next version.

        Idempotent: if ``name`` has already been released, return its existing evaluation.
        """
        existing = {entry.name: entry for entry in self.evaluations()}
        if name in existing:
            return existing[name]
        candidate = fit()
        serving_path = self.serving_path()
        serving = serving_path and WordModel.load(self._spark, serving_path)
        n_correct, gained, lost = _compare_models(candidate, serving, test_df)
        promoted = serving is None or gained - lost > CRITICAL_VALUE * math.sqrt(
            gained + lost
        )
        evaluation = Evaluation(
            len(existing) + 1, name, n_correct, gained, lost, promoted
        )
        with published(
            self._spark, f"{self._versions}/{evaluation.version}"
        ) as staging:
            candidate.save(f"{staging}/model")
            Location(self._spark, f"{staging}/{EVALUATION_FILE}").write_json(
                evaluation._asdict()
            )
        report(
            f"Version {evaluation.version} ({name}): {'promoted' if promoted else 'rejected'}"
        )
        return evaluation

    def history(self) -> DataFrame:
        """Return one row per version, with a ``serving`` flag marking the current model."""
        versions = self._spark.createDataFrame(
            list(map(tuple, self.evaluations())), HISTORY_SCHEMA
        )
        return versions.withColumn(
            "serving", F.col("version") == F.lit(self.serving_version())
        )
