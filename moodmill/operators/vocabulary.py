"""Vocabulary selection and binary bag-of-words vectorization."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.errors import EmptyVocabularyError
from moodmill.functions.literals import double_array
from moodmill.functions.text import split_document
from moodmill.functions.vectors import array_sum, binary_vector, sum_at
from moodmill.operators.lookup import (
    with_column_no_pushdown,
    collect_if_small,
    join_matches,
    lookup_join,
    estimate_word_table_bytes,
)
from moodmill.operators.ordering import number_rows
from moodmill.operators.word_counts import (
    DEFAULT_RULE,
    ClassSizes,
    SelectionRule,
    WordCounts,
    content_words,
    class_sizes_from_counts,
    word_frequencies,
)
from moodmill.workspace import cached, materialize

# Above this mean number of feature words per document, duplicate feature vectors are rare.
MAX_WORDS_TO_MERGE = 4


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of words and their numeric attributes, indexed by ``idx`` in UTF-8 byte order.

    A table measured to be small is collected into ``inline_words``, so documents are processed
    map-side. Otherwise it stays distributed and is joined.
    """

    table: DataFrame
    size: int
    inline_words: list[str] | None

    @classmethod
    def of(cls, words: DataFrame) -> "Vocabulary":
        """Materialize and index a DataFrame with one row per ``word``."""
        words = words.drop("idx")
        local = collect_if_small(words)
        if local is None:
            table = number_rows(words, ["word"], "idx").withColumn(
                "idx", F.col("idx").cast("int")
            )
            return cls(table, table.count(), None)
        local = local.sort_by("word").append_column(
            "idx", pa.array(range(len(local)), pa.int32())
        )
        return cls(
            words.sparkSession.createDataFrame(local),
            len(local),
            local["word"].to_pylist(),
        )

    def require_words(self) -> "Vocabulary":
        """Return this vocabulary, or raise ``EmptyVocabularyError`` if it is empty."""
        if not self.size:
            raise EmptyVocabularyError(
                "No word is frequent and one-sided enough to be a feature."
            )
        return self

    def with_column(self, name: str, value: Column) -> "Vocabulary":
        """Return a copy with a column added to the table."""
        return replace(self, table=self.table.withColumn(name, value))

    def with_values(self, name: str, values: Sequence[float]) -> "Vocabulary":
        """Return a copy with ``values`` added in index order. Large vocabularies use a join."""
        if self.inline_words is not None:
            return self.with_column(name, double_array(values)[F.col("idx")])
        value_table = pa.table(
            {"idx": pa.array(range(len(values)), pa.int32()), name: values}
        )
        joined = self.table.join(
            self.table.sparkSession.createDataFrame(value_table), "idx"
        )
        return replace(self, table=materialize(joined, "vocabulary"))

    def word_list(self) -> list[str]:
        """Return all words in index order, for models that need them in memory."""
        if self.inline_words is not None:
            return self.inline_words
        return (
            self.table.select("idx", "word")
            .toArrow()
            .sort_by("idx")["word"]
            .to_pylist()
        )

    def write(self, path: str) -> None:
        """Write the table to a new Parquet directory, for later use with ``Vocabulary.of``."""
        (
            self.table if self.inline_words is None else self.table.coalesce(1)
        ).write.parquet(path)

    def join(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the vocabulary table on ``idx``."""
        if self.inline_words is None:
            return lookup_join(
                df, self.table, ["idx"], estimate_word_table_bytes(self.table)
            )
        return df.join(F.broadcast(self.table), "idx")

    def _evaluate_inline(self, exprs: Sequence[Column]) -> list[list[float]]:
        """Evaluate ``exprs`` per word in index order. The table is local, so no Spark job runs."""
        rows = self.table.select(
            [expr.alias(f"v{i}") for i, expr in enumerate(exprs)]
        ).collect()
        return [[row[i] for row in rows] for i in range(len(exprs))]

    def totals(self, exprs: Sequence[Column]) -> list[float]:
        """Sum each expression over all words."""
        if self.inline_words is None:
            return list(self.table.agg(*map(F.sum, exprs)).first())
        return [math.fsum(column) for column in self._evaluate_inline(exprs)]

    def sum_present(
        self, features: DataFrame, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add a column per expression with its sum over each document's ``present`` words.

        Terms are added in index order, so documents with the same words get bit-identical sums.
        """
        if self.inline_words is None:
            entry = F.struct("idx", *(expr.alias(name) for name, expr in exprs.items()))
            matched = join_matches(
                features, F.col("present"), self.table, "idx", entry, "_terms"
            )
            sum_cols = {name: array_sum(F.col("_terms")[name]) for name in exprs}
            return matched.withColumns(sum_cols).drop("_terms")
        terms = zip(exprs, self._evaluate_inline(list(exprs.values())))
        return features.withColumns(
            {name: sum_at(F.col("present"), vals) for name, vals in terms}
        )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for callers without a custom list."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame(pa.table({"word": words}))


def vocabulary_from_counts(
    frequencies: DataFrame, stop_words: DataFrame | None, rule: SelectionRule
) -> tuple[Vocabulary, ClassSizes]:
    """Return the vocabulary selected by ``rule`` and the class sizes, computing the counts once."""
    with cached(frequencies):
        sizes = class_sizes_from_counts(frequencies)
        selected = frequencies.filter(rule.admits(WordCounts.plain(sizes)))
        return Vocabulary.of(content_words(selected, stop_words)), sizes


def select_vocabulary(
    train: DataFrame, stop_words: DataFrame, rule: SelectionRule = DEFAULT_RULE
) -> tuple[Vocabulary, ClassSizes]:
    """Return the vocabulary of ``train`` with document frequencies, and the class sizes."""
    return vocabulary_from_counts(word_frequencies(train), stop_words, rule)


def count_vectorizer(spark: SparkSession, words: Sequence[str]) -> CountVectorizerModel:
    """Like ``CountVectorizerModel.from_vocabulary``, without a JVM call for every word."""
    jwords = spark._jvm.java.util.regex.Pattern.compile("\n").split("\n".join(words))
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(jwords)
    )


def _with_binary_features(df: DataFrame, words: Sequence[str]) -> DataFrame:
    """Replace the tokens in ``text`` with ``features``, a binary MLlib vector over ``words``."""
    vectorizer = count_vectorizer(df.sparkSession, words).setBinary(True)
    return (
        vectorizer.setInputCol("text")
        .setOutputCol("features")
        .transform(df)
        .drop("text")
    )


def vectorize_binary(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``present``, the sorted indices of the vocabulary words it contains."""
    # No need to filter out short tokens: they never match a vocabulary word.
    tokenized = docs.withColumn("text", split_document(F.col("text")))
    if vocabulary.inline_words is None:
        encoded = join_matches(
            tokenized, F.col("text"), vocabulary.table, "word", F.col("idx"), "present"
        )
    elif vocabulary.inline_words:
        vectors = _with_binary_features(
            tokenized, vocabulary.inline_words
        ).withColumnRenamed("features", "present")
        encoded = with_column_no_pushdown(
            vectors, "present", F.unwrap_udt("present")["indices"]
        )
    else:
        encoded = tokenized.withColumn("present", F.array().cast("array<int>"))
    return encoded.drop("text")


def count_patterns(features: DataFrame, *by: str) -> DataFrame:
    """Group documents by the ``by`` columns and ``present``, and count them as ``n_docs``.

    Short texts often have identical feature vectors, so this greatly reduces the rows that an
    iterative fit scans on each pass.
    """
    return features.groupBy(*by, "present").agg(F.count("*").alias("n_docs"))


def build_examples(
    docs: DataFrame, vocabulary: Vocabulary, sizes: ClassSizes
) -> DataFrame:
    """Build examples with ``split``, ``label``, ``present``, MLlib ``features`` and ``n_docs``.

    Duplicate rows are aggregated only when the vectors are sparse enough to justify the shuffle.
    """
    docs = docs.select("split", "label", "text")
    if vocabulary.inline_words:
        tokenized = docs.withColumn("text", split_document(F.col("text")))
        examples = _with_binary_features(tokenized, vocabulary.inline_words)
    else:
        vector = binary_vector(F.col("present"), max(vocabulary.size, 1))
        examples = (
            vectorize_binary(docs, vocabulary)
            .withColumn("features", vector)
            .drop("present")
        )
    (total_doc_freq,) = vocabulary.totals([F.col("pos_df") + F.col("neg_df")])
    if total_doc_freq <= MAX_WORDS_TO_MERGE * sum(sizes):
        examples = examples.groupBy(examples.columns).agg(F.count("*").alias("n_docs"))
    else:
        examples = examples.withColumn("n_docs", F.lit(1).cast("long"))
    return examples.withColumn("present", F.unwrap_udt("features")["indices"])


def materialize_examples(
    corpus: DataFrame, vocabulary: Vocabulary, sizes: ClassSizes
) -> DataFrame:
    """Materialize ``build_examples`` so a corpus is vectorized once for training and evaluation."""
    return materialize(build_examples(corpus, vocabulary, sizes), "examples")
