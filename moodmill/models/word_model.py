"""A linear classifier over binary bag-of-words features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.models.base import MODEL_FILE, with_prediction
from moodmill.operators.ordering import top_per_group
from moodmill.operators.vocabulary import Vocabulary, vectorize_binary
from moodmill.operators.word_counts import ClassSizes
from moodmill.sources.filesystem import Location, published


@dataclass(frozen=True)
class WordModel:
    """A linear model whose log-odds are ``bias`` plus the ``weight`` of each word present.

    Bernoulli Naive Bayes and logistic regression on word presence both take this form.
    """

    vocabulary: Vocabulary
    bias: float
    sizes: ClassSizes

    def score(self, features: DataFrame) -> DataFrame:
        """Score documents that are already vectorized into a ``present`` column."""
        summed = self.vocabulary.sum_present(features, {"log_odds": F.col("weight")})
        return with_prediction(summed, F.col("log_odds") + self.bias)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` by ``present``, ``log_odds`` and ``predicted``. Null counts as empty."""
        return self.score(vectorize_binary(docs, self.vocabulary))

    def explain(self, docs: DataFrame, k: int = 3) -> DataFrame:
        """Return each document's top ``k`` words by absolute weight, with their odds ratios."""
        features = vectorize_binary(docs, self.vocabulary)
        present = features.select("doc_id", F.explode("present").alias("idx"))
        order_by = [F.round(F.abs("weight"), 6).desc(), "idx"]
        top_words = top_per_group(
            self.vocabulary.join(present), ["doc_id"], order_by, k
        )
        return top_words.select(
            "doc_id", "place", "word", F.exp("weight").alias("odds_ratio")
        )

    def save(self, path: str) -> None:
        """Save the model and its vocabulary to a new directory."""
        table = self.vocabulary.table
        metadata = {
            "bias": self.bias,
            "sizes": self.sizes,
            "schema": table.schema.jsonValue(),
        }
        with published(table.sparkSession, path) as staging_path:
            self.vocabulary.write(f"{staging_path}/words")
            Location(table.sparkSession, f"{staging_path}/{MODEL_FILE}").write_json(
                metadata
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordModel":
        """Load the model saved at ``path``."""
        metadata = Location(spark, f"{path}/{MODEL_FILE}").read_json()
        words = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/words"
        )
        return cls(
            Vocabulary.of(words), metadata["bias"], ClassSizes(*metadata["sizes"])
        )
