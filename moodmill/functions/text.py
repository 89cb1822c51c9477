"""Tokenizers for lexicon matching in messages and for document classification."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace other than the space character: codes 9 to 13.
OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"
MIN_TOKEN_BYTES = 3


def ascii_text(value: Column) -> Column:
    """Strip all non-ASCII bytes, including invalid UTF-8, from a string or binary column."""
    return F.regexp_replace(value.cast("string"), r"\P{ASCII}", "")


def split_message(value: Column) -> Column:
    """Split a message's lowercased ASCII text on spaces, keeping empty strings and duplicates.

    Lookups use these raw tokens, as deduplicating a few matches is cheaper than deduplicating all.
    """
    return F.split(F.lower(ascii_text(value)), " ")


def distinct_tokens(tokens: Column) -> Column:
    """Return the distinct non-empty tokens in first-seen order, or an empty array for null."""
    return F.coalesce(F.array_remove(F.array_distinct(tokens), ""), F.array())


def tokenize_message(value: Column) -> Column:
    """Return a message's distinct tokens. Splits on spaces only, so punctuation stays attached."""
    return distinct_tokens(split_message(value))


def can_match_message(word: Column) -> Column:
    """Return whether ``word`` could match a message token: ASCII with no spaces or uppercase."""
    return ~word.rlike(r"[ A-Z\P{ASCII}]")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_document(text: Column) -> Column:
    """Lowercase ASCII letters and split on ASCII whitespace, without filtering by token length."""
    # One translate normalizes case and whitespace, so the single-character split needs no regex.
    normalized = F.translate(
        F.coalesce(text, F.lit("")),
        ascii_uppercase + OTHER_WHITE_SPACE,
        ascii_lowercase + " " * len(OTHER_WHITE_SPACE),
    )
    return F.split(normalized, " ")


def is_document_token(token: Column, min_length: int = MIN_TOKEN_BYTES) -> Column:
    """Return whether ``token`` is at least ``min_length`` UTF-8 bytes long."""
    return F.octet_length(token) >= min_length


def tokenize_document(text: Column, min_length: int = MIN_TOKEN_BYTES) -> Column:
    """Return a document's tokens in order, including duplicates, or an empty array for null."""
    return F.filter(
        split_document(text), lambda token: is_document_token(token, min_length)
    )


def strip_to_word(token: Column) -> Column:
    """Extract a token's first word without surrounding punctuation or markup; empty if none."""
    return F.regexp_extract(token, r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*", 0)


def is_hashtag(token: Column) -> Column:
    """Return whether a message token is ``#`` followed by only letters, digits and underscores."""
    return token.startswith("#") & token.rlike(r"\A#[a-z0-9_]+\z")
