"""Extract a page's main text as the maximum-scoring subsequence of its words and tags.

Words have positive scores and tags negative ones, so the best contiguous span is where text is
dense and markup is sparse. Scores are learned from labelled pages: a word's score is the
probability that words in its context are main text, and a tag's penalty is higher the less often
it appears in main text. The method is from Pasternack and Roth (2009).
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.batches import text_batches
from moodmill.llm.html_tokens import BLOCK, LANDMARKS, VOID, Token, tokenize_html

# Penalty for a tag that never appears in main text, where a word that always does scores 1.
TAG_COST = 6.5
# Prior probability of main text by region, weighted as one observation of each feature.
PRIORS = {"inside": 0.99, "unmarked": 0.7, "outside": 0.01, "furniture": 0.01}
# Tags that have their own weight. All other tags share a single weight.
TAG_KINDS = {name: f"<{name}>" for name in (*BLOCK, *VOID, "a")}


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the slice with the largest positive sum (Kadane's algorithm), or the first if tied."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


def _word_counts(tokens: list[Token]) -> list[int]:
    return [len(token.text.split()) if token.text else 0 for token in tokens]


def _select_landmark_zones(tokens: list[Token], n_words: list[int]) -> tuple[str, ...]:
    """Return the zones of the most specific landmark with a title or over 20% of the words."""
    words_by_zone, zones_with_title = Counter(), set()
    for token, count in zip(tokens, n_words):
        if count and token.zone not in ("furniture", "form"):
            words_by_zone[token.zone] += count
            if token.kind == "title":
                zones_with_title.add(token.zone)
    for rank, zone in enumerate(LANDMARKS, 1):
        if zone in zones_with_title or 5 * words_by_zone[zone] > words_by_zone.total():
            return LANDMARKS[:rank]
    return ()


def _extract_features(
    tokens: list[Token], landmarks: tuple[str, ...]
) -> list[tuple[str, str]]:
    """Return each token's ``(region, kind)`` feature. Cardinality is a few hundred at most."""
    regions = {
        "furniture": "furniture",
        "form": "furniture",
        **dict.fromkeys(landmarks, "inside"),
    }
    default_region = "outside" if landmarks else "unmarked"
    return [
        (
            regions.get(zone, default_region),
            kind if text else TAG_KINDS.get(kind, "<inline>"),
        )
        for zone, kind, text, _ in tokens
    ]


def _expand_to_block_boundaries(tokens: list[Token], span: slice) -> slice:
    """Expand a span so that inline tags, such as links, do not truncate its first or last block."""
    boundaries = [
        i for i, token in enumerate(tokens) if not token.text and token.kind in BLOCK
    ]
    start = max((i for i in boundaries if i <= span.start), default=0)
    return slice(start, min((i for i in boundaries if i >= span.stop), default=None))


@dataclass(frozen=True)
class TokenWeights:
    """The probability that a token is main text, for each feature seen in training."""

    chances: dict[tuple[str, str], float] = field(default_factory=dict)

    def main_text(self, html: str) -> str:
        """Return the text of the highest-scoring span, excluding any boilerplate within it."""
        tokens = tokenize_html(html)
        n_words = _word_counts(tokens)
        landmarks = _select_landmark_zones(tokens, n_words)
        features = _extract_features(tokens, landmarks)
        probs = [self.chances.get(feature, PRIORS[feature[0]]) for feature in features]
        scores, in_boilerplate = [], False
        for token, count, (region, _), prob in zip(tokens, n_words, features, probs):
            # An ad must not split an article, so a run of boilerplate is penalized as a single
            # tag, and not at all if landmarks already delimit the article.
            skip_penalty = (
                token.text or region == "furniture" and (in_boilerplate or landmarks)
            )
            scores.append(prob * count if skip_penalty else TAG_COST * (prob - 1))
            in_boilerplate = region == "furniture"
        span = _expand_to_block_boundaries(tokens, find_max_subarray(scores))
        parts = []
        for token, (region, _), prob in zip(tokens[span], features[span], probs[span]):
            if not token.text:
                parts.append(" " if token.kind in BLOCK else "")
            elif prob >= 0.5 or region in ("inside", "unmarked"):
                parts.append(token.text)
        return " ".join("".join(parts).split())


def _label_main_text_runs(
    main_text: str, tokens: list[Token], n_words: list[int]
) -> list[bool]:
    """Label each token by whether it is a run of ``main_text``, matching longer runs first."""
    unmatched_words = Counter(main_text.split())
    is_main = [False] * len(tokens)
    for i in sorted(range(len(tokens)), key=n_words.__getitem__, reverse=True):
        words = Counter((tokens[i].text or "").split())
        if 2 * (words & unmatched_words).total() > words.total():
            is_main[i] = True
            unmatched_words.subtract(words)
    return is_main


def _iter_training_examples(
    html: str, main_text: str | None
) -> Iterator[tuple[tuple, bool, int]]:
    """Yield ``(feature, label, weight)`` for each tag and text run in a page.

    The weight is the word count for a text run and 1 for a tag.
    """
    tokens = tokenize_html(html)
    n_words = _word_counts(tokens)
    landmarks = _select_landmark_zones(tokens, n_words)
    if main_text is not None:
        labels = _label_main_text_runs(main_text, tokens, n_words)
    elif landmarks:
        labels = [token.zone in landmarks for token in tokens]
    else:
        return
    # Start tags inherit the label of the following text; other tags, that of the preceding text.
    for indices, is_start_tag in (
        (range(len(tokens)), False),
        (reversed(range(len(tokens))), True),
    ):
        nearest_label = False
        for i in indices:
            if n_words[i]:
                nearest_label = labels[i]
            elif tokens[i].opens == is_start_tag:
                labels[i] = nearest_label
    sample_weights = [
        count if token.text else 1 for token, count in zip(tokens, n_words)
    ]
    # Also emit the examples without landmarks, so the model generalizes to pages that have none.
    for active_landmarks in {landmarks, ()}:
        yield from zip(
            _extract_features(tokens, active_landmarks), labels, sample_weights
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, main_counts = Counter(), Counter()
    for pages in text_batches(batches):
        for html, main_text in zip(
            pages["text"].to_pylist(), pages["label"].to_pylist()
        ):
            for feature, is_main, weight in _iter_training_examples(html, main_text):
                totals[feature] += weight
                main_counts[feature] += weight * is_main
    if totals:
        columns = [
            *zip(*totals),
            list(totals.values()),
            [main_counts[key] for key in totals],
        ]
        yield pa.record_batch(
            list(map(pa.array, columns)), ["region", "kind", "seen", "in_main"]
        )


def fit_token_weights(
    pages: DataFrame, label_column: str | None = None
) -> TokenWeights:
    """Fit token weights on the ``html`` of all labelled pages.

    Labels come from the page's main text in ``label_column``, falling back to its markup if it has
    an ``<article>`` or similar landmark. Other pages are skipped. If no page is labelled, the
    weights default to the priors.
    """
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    labelled = pages.select(
        F.make_valid_utf8("html").alias("text"), label.alias("label")
    )
    counts = labelled.dropna(subset="text").mapInArrow(
        _count_features, "region string, kind string, seen long, in_main long"
    )
    sums = counts.groupBy("region", "kind").sum("seen", "in_main").collect()
    return TokenWeights(
        {
            (region, kind): (n_main + PRIORS[region]) / (n + 1)
            for region, kind, n, n_main in sums
        }
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Requires no shuffle. Character references are decoded, and whitespace and block boundaries
    collapse to a single space. A null or boilerplate-only page yields empty text. Ids and URLs pass
    through unchanged, including nulls and duplicates. Other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = [
                weights.main_text(html or "") for html in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = pages.select("page_id", "url", F.make_valid_utf8("html").alias("text"))
    return html_df.mapInArrow(extract_partition, html_df.schema)
