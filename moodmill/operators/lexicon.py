"""Lexicon-based sentiment scoring: count each text's distinct positive and negative tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.literals import elements_in
from moodmill.functions.polarity import POLARITIES, hit_sum_aggregates
from moodmill.functions.text import can_match_message, split_message
from moodmill.operators.lookup import (
    collect_list_if_small,
    inline_matches,
    join_matches,
    lookup_join,
    estimate_word_table_bytes,
)
from moodmill.session import keys_frame


class Lexicon:
    """Positive and negative word lists, prepared for scoring.

    ``lexicon_df`` has a ``word`` and a ``polarity`` for each line of the lists. Words are not
    normalized. ``keep_empty`` enables legacy mode, where both lists contain the empty string, so an
    empty text, or one with a leading, trailing or double space, gets an extra hit per polarity.
    """

    def __init__(self, lexicon_df: DataFrame, keep_empty: bool = False):
        is_matchable = (F.col("word") != "") & can_match_message(F.col("word"))
        has_valid_polarity = F.col("polarity").isin(*POLARITIES)
        self._lines = lexicon_df.select("word", "polarity").filter(
            is_matchable & has_valid_polarity
        )
        if keep_empty:
            polarities_df = keys_frame(lexicon_df.sparkSession, "polarity", POLARITIES)
            self._lines = self._lines.unionByName(
                polarities_df.withColumn("word", F.lit(""))
            )
        self._lists = None
        collected = collect_list_if_small(self._lines)
        if collected is not None:
            pairs = list(
                zip(collected["word"].to_pylist(), collected["polarity"].to_pylist())
            )
            self._lists = [
                {word for word, p in pairs if p == polarity} for polarity in POLARITIES
            ]

    @property
    def is_inline(self) -> bool:
        """Whether the word lists are small enough to inline in the query plan, avoiding a join."""
        return self._lists is not None

    def _flags(self) -> DataFrame:
        """Return one row per word, with a 0/1 flag column for each polarity."""
        flags = [
            F.max((F.col("polarity") == p).cast("long")).alias(p) for p in POLARITIES
        ]
        return self._lines.groupBy("word").agg(*flags)

    def score_tokens(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add ``hit_words`` (distinct tokens found in the lexicon) and a hit count per polarity."""
        if not self.is_inline:
            entry = F.struct("word", *POLARITIES)
            matched = join_matches(
                df, tokens, self._flags(), "word", entry, "hit_words"
            )
            hits = {
                p: F.size(F.array_remove(f"hit_words.{p}", 0)).cast("long")
                for p in POLARITIES
            }
            return matched.withColumns({**hits, "hit_words": F.col("hit_words.word")})
        positive, negative = self._lists
        matched = inline_matches(df, tokens, positive | negative, "hit_words")
        n_positive = F.size(elements_in("hit_words", positive)).cast("long")
        # Derive the negative count by subtraction to avoid inlining a second large word list.
        n_both = F.size(elements_in("hit_words", positive & negative))
        n_negative = F.size("hit_words") - F.col("positive") + n_both
        return matched.withColumn("positive", n_positive).withColumn(
            "negative", n_negative
        )

    def score_in_parts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with partial hit counts, in one or more rows indexed by ``part``.

        Each input row has exactly one part 0, and its parts sum to its total hits. Input rows are
        not re-aggregated, so a streaming query can aggregate the result for any lexicon size.
        """
        tokens = split_message(F.col(text_col))
        other_cols = [name for name in df.columns if name != text_col]
        if self.is_inline:
            scored = self.score_tokens(df, tokens).withColumn("part", F.lit(0))
        else:
            parts = F.posexplode_outer(F.array_distinct(tokens)).alias("part", "word")
            words = df.select(*other_cols, parts)
            flags = self._flags()
            scored = lookup_join(
                words, flags, ["word"], estimate_word_table_bytes(flags), "left"
            )
            scored = scored.fillna(0, ["part", *POLARITIES])
            scored = scored.filter((F.col("part") == 0) | (F.greatest(*POLARITIES) > 0))
        return scored.select(*other_cols, "part", *POLARITIES)


def score_lexicon(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``positive`` and ``negative`` hit counts for a string or binary column.

    A word counts once per text, and for both polarities if it is in both lists. Nulls score zero.
    """
    return lexicon.score_tokens(df, split_message(F.col(text_col)))


def unpivot_polarity(scores: DataFrame, value_col: str = "hits") -> DataFrame:
    """Unpivot the two hit columns into ``polarity`` and ``value_col``, keeping zero counts."""
    id_cols = [name for name in scores.columns if name not in POLARITIES]
    return scores.unpivot(id_cols, list(POLARITIES), "polarity", value_col)


def polarity_totals(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_messages`` and total ``hits`` per group and ``polarity``."""
    totals = scores.groupBy(*by).agg(
        F.count("*").alias("n_messages"), *hit_sum_aggregates()
    )
    return unpivot_polarity(totals.fillna(0, list(POLARITIES)))


def compare_with_legacy_totals(messages: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Return each topic's ``hits`` alongside the legacy-mode count, ``hits_with_empty``."""
    scored = score_lexicon(messages, Lexicon(lexicon_df, keep_empty=True), "msg_value")
    totals = scored.groupBy("topic").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.array_contains("hit_words", "")).alias("n_empty"),
        *hit_sum_aggregates(),
    )
    hits = F.col("hits_with_empty") - F.col("n_empty")
    return unpivot_polarity(totals, "hits_with_empty").select(
        "topic", "polarity", "n_messages", hits.alias("hits"), "hits_with_empty"
    )


def lexicon_entries(lexicon_df: DataFrame) -> DataFrame:
    """Return distinct non-empty entries with ``n_lines``, ``in_both`` and ``matchable``."""
    counts = [F.count_if(F.col("polarity") == p).alias(p) for p in POLARITIES]
    words = lexicon_df.filter(F.col("word") != "").groupBy("word").agg(*counts)
    flags = {
        "in_both": F.least(*POLARITIES) > 0,
        "matchable": can_match_message(F.col("word")),
    }
    entries = unpivot_polarity(words.withColumns(flags), "n_lines").filter(
        F.col("n_lines") > 0
    )
    return entries.select("word", "polarity", "n_lines", *flags)


def unambiguous_entries(lexicon_df: DataFrame) -> DataFrame:
    """Return ``word`` and ``polarity`` for words that appear in exactly one list."""
    return (
        lexicon_entries(lexicon_df).filter(~F.col("in_both")).select("word", "polarity")
    )
