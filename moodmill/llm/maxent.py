"""Executor-side hashed maximum-entropy model that predicts the next token's *slot*.

Slots form a square matrix. One softmax selects the row, or class, and a second selects the slot
within that class. Their logits are the log slot frequencies plus one weight row per context slot.
The number of slots is fixed, so this component has a fixed size; word-level weights are in
``lm_words``. See Goodman (2001) and Mikolov et al. (2011).
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from moodmill.llm.ragged import lengths_to_offsets, fast_mod

# Lag of each feature's context slot: one bigram and two skip-grams.
FEATURES = (1, 2, 3)
TOKENS_PER_STEP = 2_048
DRAWS = 2
# Entries in each softmax's negative sampling table, which is filled in proportion to frequency.
SAMPLING_TABLE_SIZE = 4_096
CACHE_LINE_BYTES = 128
# A row's step size is LEARNING_RATE / (DAMPING + updates in this step + DECAY * previous updates).
LEARNING_RATE = 2.5
DAMPING = 20.0
DECAY = 0.05


class TokenBatch(NamedTuple):
    """A batch of tokenised texts: each token's word and slot, and the token count per text."""

    words: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    def before(self, field: str, lags: tuple[int, ...]) -> np.ndarray:
        """Return the words or slots at each lag, left-padding each text with the end token (0)."""
        values = getattr(self, field)
        starts = lengths_to_offsets(self.counts)[:-1]
        lagged = np.empty((len(lags), len(values)), values.dtype)
        for row, lag in zip(lagged, lags):
            row[lag:] = values[:-lag]
            for position in range(lag):
                row[starts[self.counts > position] + position] = 0
        return lagged


def _aligned_like(weights: np.ndarray) -> np.ndarray:
    """Allocate a cache-line-aligned array like ``weights``, as row fetches dominate the runtime."""
    buffer = np.empty(weights.nbytes + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        weights.shape, np.float32, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES
    )


@dataclass
class MaxEnt:
    """Slot model with one ``weights`` row per hashed feature and per-row update counts in ``uses``.

    ``biases`` has one row for each class's softmax over its slots, then one for the class softmax.
    """

    biases: np.ndarray
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, slot_masses: np.ndarray, rows_per_feature: int) -> "MaxEnt":
        """Create a model that predicts slots in proportion to the square matrix ``slot_masses``."""
        masses = np.vstack([slot_masses, slot_masses.sum(axis=1)])
        priors = masses / np.maximum(masses.sum(axis=1, keepdims=True), 1)
        biases = np.log(priors, out=np.full(priors.shape, -np.inf), where=priors > 0)
        n_rows = len(FEATURES) * rows_per_feature
        weights = np.zeros((n_rows, len(slot_masses)), np.float32)
        return cls(biases.astype(np.float32), weights, np.zeros(n_rows))

    def copy(self) -> "MaxEnt":
        """Return a trainable copy in new arrays that use NumPy's built-in dtype instances.

        An unpickled array has an equal but distinct dtype, which makes ``np.add.at`` far slower.
        """
        weights = _aligned_like(self.weights)
        update_counts = np.empty(len(self.uses))
        weights[:], update_counts[:] = self.weights, self.uses
        return MaxEnt(self.biases, weights, update_counts)

    @cached_property
    def _first_rows(self) -> np.ndarray:
        """The first softmax's weight row per feature and context slot. The others follow it."""
        width = self.weights.shape[1]
        n_rows = len(self.weights) // len(FEATURES)
        rows = np.arange(width**2) * (width + 1) % (n_rows - width)
        return rows + np.arange(len(FEATURES))[:, None] * n_rows

    def path(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax and target of every class decision, then of every slot decision."""
        width = self.weights.shape[1]
        softmaxes, targets = np.empty((2, 2, len(slots)), np.int64)
        softmaxes[0], softmaxes[1] = width, slots // width
        targets[0], targets[1] = softmaxes[1], fast_mod(slots, width)
        return softmaxes.ravel(), targets.ravel()

    def _choices(
        self, context: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weight row indices for each decision, followed by the ``path`` arrays."""
        softmaxes, targets = self.path(slots)
        rows = np.empty((len(FEATURES), 2, len(slots)), np.int64)
        for first_rows, context_slots, feature_rows in zip(
            self._first_rows, context, rows
        ):
            np.add(
                first_rows.take(context_slots),
                softmaxes.reshape(2, -1),
                out=feature_rows,
            )
        return rows.reshape(len(FEATURES), -1), softmaxes, targets

    @cached_property
    def _factors(self) -> np.ndarray:
        """Exponentiated weights, cached so that scoring only has to multiply them."""
        return np.exp(self.weights, out=_aligned_like(self.weights))

    def odds(self, context: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each decision's softmax, target and unnormalised probabilities in ``context``."""
        rows, softmaxes, targets = self._choices(context, slots)
        odds = np.exp(self.biases).take(softmaxes, axis=0)
        for feature_rows in rows:
            odds *= self._factors.take(feature_rows, axis=0)
        return softmaxes, targets, odds

    def log10_chances(self, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 probability of each token's slot given the preceding tokens in its text.

        Both softmaxes are normalised over all outcomes. Call this only after training is complete.
        """
        result = np.zeros(len(tokens.slots))
        context = tokens.before("slots", FEATURES)
        width = self.weights.shape[1]
        for start in range(0, len(result), TOKENS_PER_STEP):
            batch = slice(start, start + TOKENS_PER_STEP)
            _, targets, odds = self.odds(context[:, batch], tokens.slots[batch])
            totals = odds @ np.ones(width, np.float32)
            probs = (
                odds.take(np.arange(len(targets)) * width + targets).astype(float)
                / totals
            )
            result[batch] = np.log10(np.multiply(*probs.reshape(2, -1)))
        return result

    def _draw_table(self, rng: np.random.Generator) -> np.ndarray:
        """Build a negative sampling table with one row per softmax, unbiased in expectation."""
        cdf = np.cumsum(np.exp(self.biases, dtype=float), axis=1)
        quantiles = (
            np.arange(SAMPLING_TABLE_SIZE) + rng.random()
        ) / SAMPLING_TABLE_SIZE
        return np.array(
            [np.searchsorted(row, quantiles * row[-1]) for row in cdf], np.int16
        )

    def learn(self, tokens: TokenBatch) -> None:
        """Run one epoch of SGD over ``tokens`` using sampled softmax.

        Each target is contrasted with a few negatives sampled by frequency, so a step updates three
        weights instead of the whole row. The biases encode the same frequencies and cancel out, and
        the weights converge to those of the full softmax (Ma and Collins, 2018). Adjacent tokens
        share many rows, so they are processed in text order.
        """
        context = tokens.before("slots", FEATURES)
        rng = np.random.default_rng(len(tokens.slots))
        weights = self.weights.reshape(-1)
        width = self.weights.shape[1]
        sampling_table = self._draw_table(rng)
        for start in range(0, len(tokens.slots), TOKENS_PER_STEP):
            batch = slice(start, start + TOKENS_PER_STEP)
            rows, softmaxes, targets = self._choices(
                context[:, batch], tokens.slots[batch]
            )
            sample_idx = rng.integers(
                SAMPLING_TABLE_SIZE, size=(DRAWS, len(targets)), dtype=np.uint16
            )
            negatives = sampling_table.take(
                softmaxes * SAMPLING_TABLE_SIZE + sample_idx
            )
            weight_idx = rows[:, None] * width + np.vstack([targets, negatives])
            odds = np.exp(weights.take(weight_idx, mode="wrap").sum(axis=0))
            gradients = odds / -odds.sum(axis=0)
            gradients[0] += 1
            counts_before = self.uses.take(rows, mode="wrap")
            np.add.at(self.uses, rows.ravel(), 1.0)
            counts_after = self.uses.take(rows, mode="wrap")
            lr_divisor = (DAMPING + counts_after - (1 - DECAY) * counts_before).astype(
                np.float32
            )
            np.add.at(
                weights,
                weight_idx.ravel(),
                ((LEARNING_RATE / lr_divisor)[:, None] * gradients).ravel(),
            )
