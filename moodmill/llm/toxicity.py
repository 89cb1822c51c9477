"""Multi-label toxicity classification with a chain of linear classifiers.

Each category has a logistic regression model whose features are the words positively associated
with it and the predicted probabilities of the preceding categories. Training uses out-of-fold
probabilities, from models that have not seen the document, so that later models weight them
according to their accuracy on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.matrices import lists_to_matrix
from moodmill.llm.batches import numbers, text_batches
from moodmill.llm.documents import select_id_and_text
from moodmill.llm.ragged import lengths_to_offsets, parent_indices, run_starts
from moodmill.llm.sparse_logistic import Feature, fit_sparse_logistic, sigmoid
from moodmill.llm.words import NOT_ALPHANUMERIC, split_words
from moodmill.sources.filesystem import Location
from moodmill.workspace import materialize

# Cap term frequency so that length alone cannot get a text classified as toxic.
MAX_OCCURRENCES = 3
# Prefix stems such as "idio-" are also features, so that unseen inflections are recognised.
STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Training uses a random sample of at most ``max_rows`` labelled documents and ``max_bytes`` of
    text in total. Each model considers the ``max_words`` words most associated with its category.
    A word's L1 penalty is ``penalty`` divided by its log lift, so more indicative words are
    penalized less.
    """

    folds: int = 3
    max_rows: int = 20_000
    max_bytes: int = 128 * 1024 * 1024
    max_words: int = 1_000
    penalty: float = 3.0


def _terms(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct terms along with each token's term index and text index.

    Yields once for whole words, then once for each stem length.
    """
    words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    text_indices = parent_indices(words.counts)
    term_indices = encoded.indices.to_numpy()
    yield encoded.dictionary, term_indices, text_indices
    for length in STEM_LENGTHS:
        prefixes = pc.utf8_replace_slice(encoded.dictionary, length, 2**31, "-")
        is_longer = pc.greater(pc.utf8_length(encoded.dictionary), length)
        stems = pc.if_else(is_longer, prefixes, "").dictionary_encode()
        yield stems.dictionary, stems.indices.to_numpy()[term_indices], text_indices


def _word_features(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the text indices, vocabulary indices and values of all nonzero features."""
    keys = []
    for terms, term_indices, text_indices in _terms(texts):
        word_ids = (
            pc.index_in(terms, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()[term_indices]
        )
        keys.append((text_indices[word_ids >= 0] << 32) + word_ids[word_ids >= 0])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return *np.divmod(keys, 1 << 32), np.log2(1 + np.minimum(counts, MAX_OCCURRENCES))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies of words and stems by ``fold`` and ``labels``."""
    for docs in text_batches(batches):
        group_keys = np.column_stack(
            [docs["fold"].to_numpy(), lists_to_matrix(docs["labels"])]
        )
        _, first_rows, groups = np.unique(
            group_keys, axis=0, return_index=True, return_inverse=True
        )
        for terms, term_indices, text_indices in _terms(docs["text"]):
            occurrences = np.sort(
                term_indices.astype(np.int64) * len(docs) + text_indices
            )
            word_ids, rows = np.divmod(occurrences[run_starts(occurrences)], len(docs))
            keys, counts = np.unique(
                word_ids * len(docs) + first_rows[groups[rows]], return_counts=True
            )
            word_ids, rows = np.divmod(keys, len(docs))
            frequencies = docs.select(["fold", "labels"]).take(rows)
            frequencies = frequencies.append_column("word", terms.take(word_ids))
            yield frequencies.append_column("n_docs", pa.array(counts))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain.

    For each category, ``chain_weights`` holds the intercept followed by the weights of the
    preceding categories, and ``word_weights`` holds the weights of the vocabulary terms.
    """

    categories: list[str]
    vocabulary: list[str]
    chain_weights: list[list[float]]
    word_weights: list[list[float]]

    def _predict(self, texts: pa.Array) -> pa.Array:
        rows, word_ids, values = _word_features(
            texts, pa.array(self.vocabulary, pa.string())
        )
        inputs = [np.ones(len(texts))]
        for chain_weights, word_weights in zip(self.chain_weights, self.word_weights):
            word_margins = np.bincount(
                rows, np.array(word_weights)[word_ids] * values, len(texts)
            )
            inputs.append(sigmoid(word_margins + np.dot(chain_weights, inputs)))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.categories)
        return pa.ListArray.from_arrays(offsets, np.column_stack(inputs[1:]).ravel())

    def probabilities(self, text: Column) -> Column:
        """Return an array column of per-category probabilities. Null is scored as empty text."""

        def predict(texts: pa.Array) -> pa.Array:
            batches = text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._predict(batch["text"]) for batch in batches])

        return F.arrow_udf(predict, "array<double>")(F.make_valid_utf8(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``p_<category>`` for each row, regardless of id or other columns."""
        scores = self.probabilities(F.col("text"))
        score_columns = (
            scores[i].alias(f"p_{name}") for i, name in enumerate(self.categories)
        )
        return docs.select("doc_id", *score_columns)

    def drop(self, docs: DataFrame, category: str, threshold: float = 0.5) -> DataFrame:
        """Filter out rows whose probability for ``category`` exceeds ``threshold``."""
        scores = self.probabilities(F.col("text"))
        return docs.filter(scores[self.categories.index(category)] <= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityChain":
        return cls(**Location(spark, path).read_json())


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Sample documents with a pseudorandom ``rank``, a ``fold`` and ``labels`` (-1 if unknown)."""
    flags = [F.max((F.col(name).cast("int") > 0).cast("int")) for name in categories]
    doc_labels = labels.groupBy("doc_id").agg(
        F.array(*(F.coalesce(flag, F.lit(-1)) for flag in flags)).alias("labels")
    )
    docs = select_id_and_text(docs)
    doc_labels = doc_labels.filter(F.array_max("labels") >= 0).join(
        docs, "doc_id", "left_semi"
    )
    sampled_labels = (
        doc_labels.withColumn("rank", F.xxhash64("doc_id"))
        .orderBy("rank")
        .limit(settings.max_rows)
    )
    sample = docs.join(F.broadcast(sampled_labels), "doc_id").groupBy("rank", "labels")
    sample = sample.agg(F.max("text").alias("text"))
    # Assign duplicate texts to the same fold to avoid leakage into out-of-fold predictions.
    fold = F.pmod(F.xxhash64("text"), settings.folds)
    sample = sample.withColumns({"fold": fold, "size": F.octet_length("text")})
    sample = materialize(sample, "sample")
    ranks, sizes = numbers(
        sample.select("rank", "size").toArrow().sort_by("rank"), "rank", "size"
    )
    excess_ranks = ranks[np.cumsum(sizes) > settings.max_bytes]
    return (
        sample.filter(F.col("rank") < int(excess_ranks[0]))
        if len(excess_ranks)
        else sample
    )


def _select_words_by_chi_square(
    sample: DataFrame, totals: np.ndarray, max_words: int
) -> pa.Table:
    """Select the top words per ``category`` by chi-square, holding out each ``fold`` in turn.

    ``totals`` holds document counts by category, fold and label. The last fold is empty, so holding
    it out selects the words for the final model.
    """

    def count_training_docs(category: int, fold: int, label: int) -> Column:
        condition = (F.col("labels")[category] == label) & (F.col("fold") != fold)
        return F.sum(F.when(condition, F.col("n_docs")).otherwise(0))

    fold_stats = []
    for category, fold in product(*map(range, totals.shape[:2])):
        total_neg, total_pos = map(
            float, totals[category].sum(axis=0) - totals[category, fold]
        )
        n_neg = count_training_docs(category, fold, 0)
        n_pos = count_training_docs(category, fold, 1)
        cross_diff = n_pos * total_neg - n_neg * total_pos
        doc_freq = n_pos + n_neg
        lift = F.log((n_pos + 0.5) / (n_neg + 0.5) * (total_neg + 1) / (total_pos + 1))
        strength = F.try_divide(
            cross_diff, F.sqrt(doc_freq * (total_pos + total_neg - doc_freq))
        )
        fold_stats.append(
            F.struct(
                F.lit(category).alias("category"),
                F.lit(fold).alias("fold"),
                n_pos.alias("members"),
                lift.alias("lift"),
                strength.alias("strength"),
            )
        )
    schema = "fold long, labels array<int>, word string, n_docs long"
    counts = sample.mapInArrow(_count_document_frequencies, schema).filter(
        F.col("word") != ""
    )
    word_stats = counts.groupBy("word").agg(F.array(*fold_stats).alias("choices"))
    word_stats = word_stats.select("word", F.inline("choices"))
    word_rank = F.row_number().over(
        Window.partitionBy("category", "fold").orderBy(F.desc("strength"), "word")
    )
    ranked = word_stats.filter("members > 1 AND strength > 0 AND lift > 0").withColumn(
        "place", word_rank
    )
    return ranked.filter(F.col("place") <= max_words).toArrow().sort_by("place")


def _build_feature_columns(
    sample: DataFrame, ranks: np.ndarray, vocabulary: pa.Array
) -> list[Feature]:
    """Build a sparse feature column per word, with sample rows indexed in ``ranks`` order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in text_batches(batches):
            rows, word_ids, values = _word_features(docs["text"], vocabulary)
            columns = [
                docs["rank"].take(rows),
                word_ids.astype(np.int32),
                values.astype(np.float32),
            ]
            yield pa.record_batch(columns, ["rank", "word", "value"])

    entries = sample.select("rank", "text").mapInArrow(
        featurize, "rank long, word int, value float"
    )
    entries = entries.toArrow().sort_by([("word", "ascending"), ("rank", "ascending")])
    entry_ranks, word_ids, values = numbers(entries, "rank", "word", "value")
    rows = np.searchsorted(ranks, entry_ranks)
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(vocabulary)))
    return [
        Feature(rows[span], values[span]) for span in map(slice, offsets, offsets[1:])
    ]


def _fit_chain_classifier(
    features: list[Feature], labels: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the rows in ``train_mask``; return the weights and the probabilities for all rows."""
    train_features = [
        col._replace(
            rows=col.rows[train_mask[col.rows]], values=col.values[train_mask[col.rows]]
        )
        for col in features
    ]
    weights = fit_sparse_logistic(train_features, labels.astype(float))
    margins = np.zeros(len(labels))
    for i in np.flatnonzero(weights):
        margins[features[i].rows] += weights[i] * features[i].values
    return weights, sigmoid(margins)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``, in that order.

    A null label excludes a document from training for that category only. Conflicting labels
    resolve to 1, and duplicate documents count once. A category with no labels scores every text
    0.5, which passes the default threshold; a category with a single class always predicts it.

    Sampling, feature selection and feature extraction run on Spark. Only the resulting bounded
    sparse matrix is collected to the driver for the solver.
    """
    sample = _sample_labelled_documents(docs, labels, categories, settings)
    rows = sample.select("rank", "fold", "labels").toArrow().sort_by("rank")
    ranks, folds = numbers(rows, "rank", "fold")
    targets = pc.list_flatten(rows["labels"]).to_numpy().reshape(-1, len(categories)).T
    totals = np.zeros((len(categories), settings.folds + 1, 2))
    for category, target in enumerate(targets):
        np.add.at(totals[category], (folds[target >= 0], target[target >= 0]), 1)
    top_words = _select_words_by_chi_square(sample, totals, settings.max_words)
    vocabulary = top_words["word"].unique().sort()
    columns = _build_feature_columns(sample, ranks, vocabulary)

    all_rows = np.arange(len(ranks))
    chain_features = [Feature(all_rows, np.ones(len(ranks)))]
    chain_weights = []
    word_weights = []
    for category, target in enumerate(targets):
        out_of_fold = np.zeros(len(ranks))
        for fold in range(settings.folds + 1):
            fold_words = top_words.filter(
                (pc.field("category") == category) & (pc.field("fold") == fold)
            )
            word_ids = pc.index_in(fold_words["word"], value_set=vocabulary).to_numpy()
            features = [
                columns[word_id]._replace(penalty=settings.penalty / lift, signed=False)
                for word_id, lift in zip(word_ids, fold_words["lift"].to_numpy())
            ]
            train_mask = (target >= 0) & (folds != fold)
            weights, probabilities = _fit_chain_classifier(
                chain_features + features, target, train_mask
            )
            out_of_fold[folds == fold] = probabilities[folds == fold]
        chain_weights.append(weights[: len(chain_features)].tolist())
        word_weights.append(
            np.bincount(
                word_ids, weights[len(chain_features) :], len(vocabulary)
            ).tolist()
        )
        chain_features.append(Feature(all_rows, out_of_fold))
    return ToxicityChain(
        list(categories), vocabulary.to_pylist(), chain_weights, word_weights
    )
