"""Build large literals without the per-element JVM calls that ``lit`` and ``isin`` make."""

import json
import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that need no escaping in a string literal under any SQL parser setting.
_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_#@.,!?+*-]*")


def _sql_string(word: str) -> str:
    return (
        f"'{word}'"
        if _SAFE_LITERAL_PATTERN.fullmatch(word)
        else f"CAST(X'{word.encode().hex()}' AS STRING)"
    )


def elements_in(array_column: str, words: Collection[str]) -> Column:
    """Filter the named array column to elements in ``words``, with one hash lookup per element."""
    in_list = ", ".join(map(_sql_string, sorted(words)))
    predicate = f"element IN ({in_list})" if words else "false"
    return F.expr(f"filter(`{array_column}`, element -> {predicate})")


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal that is parsed once, during plan optimization."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )
