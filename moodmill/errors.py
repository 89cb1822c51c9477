"""Exceptions for unrecoverable input errors."""


class InputError(ValueError):
    """The input is invalid for the requested operation."""


class MissingClassError(InputError):
    """The training data lacks positive or negative documents."""


class EmptyVocabularyError(InputError):
    """No word met the vocabulary selection criteria, so there are no features to train on."""


class OutOfOrderError(InputError):
    """A stream rewound to offsets or batches that were already consumed."""


class ConvergenceError(InputError):
    """An optimizer failed to converge within its iteration limit."""
