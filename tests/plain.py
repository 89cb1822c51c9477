"""Simple, unoptimized reference implementations for validating the Spark results."""

import math
from collections import Counter

import numpy as np

from tests.handmade import read_rows


def message_tokens(value):
    raw = value.encode() if isinstance(value, str) else value or b""
    tokens = bytes(byte for byte in raw if byte < 128).decode().lower().split(" ")
    return [token for token in dict.fromkeys(tokens) if token]


def document_tokens(text):
    return [
        token.decode()
        for token in (text or "").encode().lower().split()
        if len(token) >= 3
    ]


def mood(value, lexicon):
    """Return the sentiment label of a text, given a set of (word, polarity) pairs."""
    tokens = message_tokens(value)
    margin = sum(
        ((t, "positive") in lexicon) - ((t, "negative") in lexicon) for t in tokens
    )
    return "neutral" if margin == 0 else "positive" if margin > 0 else "negative"


def filter_by_split(docs, split):
    return [doc for doc in docs if doc["split"] == split]


def vocabulary(train, stop_words):
    class_sizes = Counter(doc["label"] for doc in train)
    doc_freq = Counter(
        (w, doc["label"]) for doc in train for w in set(document_tokens(doc["text"]))
    )

    def is_feature_word(word):
        low, high = sorted([doc_freq[word, "pos"], doc_freq[word, "neg"]])
        return 0 < 2 * low <= high and any(
            doc_freq[word, c] >= size // 100 for c, size in class_sizes.items()
        )

    return sorted(
        filter(is_feature_word, {word for word, _ in doc_freq} - set(stop_words))
    )


def build_presence_matrix(docs, words):
    """Return the binary document-term matrix."""
    token_sets = [set(document_tokens(doc["text"])) for doc in docs]
    return np.array(
        [[word in tokens for word in words] for tokens in token_sets], float
    )


def get_binary_labels(docs):
    return np.array([doc["label"] == "pos" for doc in docs])


class VectorizedCorpus:
    """Binary document-term matrices for the train and test splits of a labeled table."""

    def __init__(self, data_dir, name):
        train, test = (
            filter_by_split(read_rows(data_dir, name), split)
            for split in ("train", "test")
        )
        self.words = vocabulary(
            train, [row["word"] for row in read_rows(data_dir, "stop_words")]
        )
        self.train, self.test = build_presence_matrix(
            train, self.words
        ), build_presence_matrix(test, self.words)
        self.train_pos = get_binary_labels(train)
        self.test_pos = get_binary_labels(test)

    def results(self, predicted_pos):
        """Return (tp, fn, fp, tn, accuracy) for predictions on the test split."""
        confusion = Counter(zip(self.test_pos, predicted_pos))
        counts = [
            confusion[actual, predicted]
            for actual in (True, False)
            for predicted in (True, False)
        ]
        return (*counts, np.mean(predicted_pos == self.test_pos))


def bernoulli_log_odds(train, is_pos, test):
    """Return the Bernoulli Naive Bayes log-odds for each row of the binary matrix ``test``."""

    def log_joint(class_rows):
        p = (class_rows.sum(axis=0) + 1) / (len(class_rows) + 2)
        return math.log(len(class_rows)) + test @ np.log(p) + (1 - test) @ np.log(1 - p)

    return log_joint(train[is_pos]) - log_joint(train[~is_pos])


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_logistic_regression(features, is_pos, penalty=1, penalize_intercept=False):
    """Return the optimal L2-regularized weights and intercept using Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = penalty * np.diag([1] * features.shape[1] + [penalize_intercept])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ w)
        w -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - is_pos) + ridge @ w
        )
    return w[:-1], w[-1]
