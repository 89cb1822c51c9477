"""Tokenization and feature selection as ``pyspark.ml`` stages, for use with any classifier."""

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.text import tokenize_document
from moodmill.operators.vocabulary import count_vectorizer, vocabulary_from_counts
from moodmill.operators.word_counts import DEFAULT_RULE, SelectionRule, count_documents


class _BaseStage(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base pipeline stage that accepts params as keyword arguments and supports persistence."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class DocumentTokenizer(_BaseStage, Transformer):
    """Tokenizes the text in ``inputCol`` into ``outputCol``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), tokenize_document(F.col(self.getInputCol()))
        )


class FeatureWordSelector(_BaseStage, HasLabelCol, Estimator):
    """Selects feature words from the tokens in ``inputCol``, for labels 0 and 1.

    Fitting returns an MLlib ``CountVectorizerModel`` in binary mode. To exclude stop words, put a
    case-sensitive ``StopWordsRemover`` before this stage.
    """

    support = Param(
        Params._dummy(), "support", "the share of a class that must contain a word"
    )
    ratio = Param(
        Params._dummy(), "ratio", "how many times as common it must be in one class"
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(support=DEFAULT_RULE.support, ratio=DEFAULT_RULE.ratio)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        label = F.when(F.col(self.getLabelCol()) == 1, "pos").otherwise("neg")
        counts = count_documents(
            dataset.withColumn("label", label), F.col(self.getInputCol())
        )
        rule = SelectionRule(self.getOrDefault("support"), self.getOrDefault("ratio"))
        vocabulary, sizes = vocabulary_from_counts(counts, None, rule)
        sizes.require_both()
        words = vocabulary.require_words().word_list()
        vectorizer = count_vectorizer(dataset.sparkSession, words).setBinary(True)
        return vectorizer.setInputCol(self.getInputCol()).setOutputCol(
            self.getOutputCol()
        )
