"""Detect licences in documents using the Dice coefficient of word bigrams, entirely in the JVM.

A licence may be a whole file, several paragraphs or one sentence, so each such *passage* is
compared with the templates. Three filters derived from the threshold prune nearly all comparisons
without introducing false negatives:

- Prefix filter: a document must contain at least one of a template's longest bigrams.
- Overlap filter: enough of a passage's bigrams must occur in some template.
- Length filter: a passage is compared only with templates of similar size.

A licence may also start and end at any word, so *windows* of words are compared too. Adding one of
a template's bigrams to a window never lowers their coefficient, and adding any other bigram never
raises it. The best windows therefore start and end on the boundaries of runs of template bigrams,
and only those windows are scored.
"""

import json
import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.errors import InputError
from moodmill.llm.license_templates import TEMPLATES
from moodmill.operators.lookup import with_column_no_pushdown, lookup_join

MIN_DICE = 0.8
# Prevents floating-point rounding from tightening a bound.
EPSILON = 1e-9
NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# Lines without words, such as empty comment lines in a source file header, end a paragraph.
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
SENTENCE_END = r"[.!?]\s|\n"
# Maps spelling variants to their canonical form.
SPELLINGS = {"licence": "license", "https": "http"}


def _normalize_words(text: Column) -> Column:
    """Split into lowercase alphanumeric words, ignoring layout, punctuation and comment markers."""
    text = F.lower(text)
    for variant, canonical in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.array_remove(F.split(text, NON_WORD_PATTERN), "")


def _map_adjacent_words(func) -> Column:
    """Apply ``func`` to each pair of adjacent elements in the ``words`` column."""
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    return F.zip_with(F.slice("words", 1, n_pairs), F.slice("words", 2, n_pairs), func)


def _hash_bigrams() -> Column:
    return _map_adjacent_words(lambda first, second: F.xxhash64(first, second))


def _to_sql_list(bigrams: Collection[int]) -> str:
    return ", ".join(f"{bigram}L" for bigram in sorted(bigrams))


def _count_matching_bigrams(bigrams: Collection[int]) -> Column:
    """Count elements of the ``bigrams`` column in the given set, using one hash lookup each."""
    return F.size(
        F.expr(f"filter(bigrams, bigram -> bigram IN ({_to_sql_list(bigrams)}))")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's ``license``, sizes and distinct bigrams (``wording``, longest first).

    For single-sentence templates, ``ending`` holds the last bigram.
    """
    templates_json = json.dumps(
        [{"license": license, "text": text} for license, text in templates]
    )
    rows = F.inline(
        F.from_json(F.lit(templates_json), "array<struct<license string, text string>>")
    )
    table = (
        spark.range(1, numPartitions=1)
        .select(rows)
        .withColumn("words", _normalize_words(F.col("text")))
    )
    bigrams_with_length = _map_adjacent_words(
        lambda first, second: F.struct(
            F.length(first) + F.length(second),
            F.xxhash64(first, second).alias("bigram"),
        )
    )
    return table.select(
        "license",
        F.size(F.split("text", PARAGRAPH_END)).alias("n_paragraphs"),
        F.array_distinct(F.sort_array(bigrams_with_length, asc=False)["bigram"]).alias(
            "wording"
        ),
        F.size("words").alias("n_words"),
        F.when(
            ~F.col("text").rlike(SENTENCE_END), F.get(F.reverse(_hash_bigrams()), 0)
        ).alias("ending"),
    )


class _TemplateIndex(NamedTuple):
    """The template ``table``, with the bigram sets and bounds used to prune comparisons.

    ``share`` is the minimum overlap ratio, ``every`` holds all template bigrams, and ``telling``
    holds the bigrams used by the prefix filter.
    """

    table: DataFrame
    rows: list
    share: float
    every: set[int]
    telling: set[int]


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> _TemplateIndex:
    if not 0 < min_dice <= 1:
        raise InputError("The Dice threshold must be above 0 and at most 1.")
    # In a match, the shared bigrams make up at least this fraction of each side.
    min_overlap = min_dice / (2 - min_dice) - EPSILON
    size = F.size("wording")
    table = _build_template_table(spark, templates).withColumn(
        "telling",
        F.slice("wording", 1, (size - F.ceil(min_overlap * size) + 1).cast("int")),
    )
    rows = table.collect()
    if not rows or not all(template.wording for template in rows):
        raise InputError("A licence scan needs templates, each of at least two words.")
    all_bigrams = {bigram for template in rows for bigram in template.wording}
    prefix_bigrams = {bigram for template in rows for bigram in template.telling}
    return _TemplateIndex(table, rows, min_overlap, all_bigrams, prefix_bigrams)


def _prefilter_documents(docs: DataFrame, prefix_bigrams: Collection[int]) -> DataFrame:
    """Return ``doc_id``, ``text`` and ordered ``bigrams`` for rows that pass the prefix filter."""
    tokenized = docs.select("doc_id", "text").withColumn(
        "words", _normalize_words(F.col("text"))
    )
    tokenized = with_column_no_pushdown(
        tokenized.withColumn("bigrams", _hash_bigrams()),
        "n",
        _count_matching_bigrams(prefix_bigrams),
    )
    return tokenized.filter("n > 0").select("doc_id", "text", "bigrams")


def _extract_passages(docs: DataFrame, max_paragraphs: int) -> DataFrame:
    """Return the distinct ``bigrams`` of each full text, paragraph span, line and sentence."""

    def build_paragraph_spans(length: int) -> Column:
        first_paragraphs = F.slice(
            "paragraphs", 1, F.greatest(F.size("paragraphs") - length + 1, F.lit(0))
        )
        return F.transform(
            first_paragraphs,
            lambda _, i: F.array_join(F.slice("paragraphs", i + 1, length), " "),
        )

    passage_arrays = [
        F.array("text"),
        F.split("text", "\n"),
        F.split("text", SENTENCE_END),
    ]
    passage_arrays += [
        build_paragraph_spans(length) for length in range(1, max_paragraphs + 1)
    ]
    passages = docs.withColumn("paragraphs", F.split("text", PARAGRAPH_END)).select(
        "doc_id", F.explode(F.array_distinct(F.concat(*passage_arrays))).alias("text")
    )
    tokenized = passages.select(
        "doc_id", _normalize_words(F.col("text")).alias("words")
    )
    return with_column_no_pushdown(
        tokenized, "bigrams", F.array_distinct(_hash_bigrams())
    ).drop("words")


def match_passages(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and best ``dice`` for each licence matched by a passage.

    A passage matches only its most similar template, provided their Dice coefficient is at least
    ``min_dice``. Ties are broken by licence name. ``templates`` holds ``(license, text)`` pairs,
    and each text must have at least two words.
    """
    table, template_rows, min_overlap, all_bigrams, prefix_bigrams = (
        _build_template_index(docs.sparkSession, templates, min_dice)
    )
    candidate_docs = _prefilter_documents(docs, prefix_bigrams).drop("bigrams")
    passages = _extract_passages(
        candidate_docs, max(template.n_paragraphs for template in template_rows)
    )
    size = F.size("bigrams")
    template_size = F.size("wording")
    passages = passages.filter(
        (size > 0) & (_count_matching_bigrams(all_bigrams) >= min_overlap * size)
    )

    # Join on power-of-two size buckets, replicating each template to every bucket in its range.
    min_size = template_size * min_overlap
    max_size = template_size / min_overlap
    size_buckets = F.sequence(F.floor(F.log2(min_size)), F.floor(F.log2(max_size)))
    table_bytes = sum(8 * len(template.wording) for template in template_rows) * (
        2 - 2 * math.log2(min_overlap)
    )
    pairs = lookup_join(
        passages.withColumn("size_class", F.floor(F.log2(size))),
        table.select("license", "wording", F.explode(size_buckets).alias("size_class")),
        ["size_class"],
        math.ceil(table_bytes),
    ).filter(size.between(min_size, max_size))
    dice = 2 * F.size(F.array_intersect("bigrams", "wording")) / (size + template_size)
    matches = with_column_no_pushdown(pairs, "dice", dice).filter(
        F.col("dice") >= min_dice
    )
    best_matches = matches.groupBy("doc_id", F.xxhash64("bigrams")).agg(
        F.min(F.struct(-F.col("dice"), "license", "dice")).alias("best")
    )
    return best_matches.groupBy("doc_id", "best.license").agg(
        F.max("best.dice").alias("dice")
    )


def _find_candidate_pairs(docs: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return text-template pairs with enough shared bigrams, and their positions as ``places``."""
    positions_sql = f"transform(bigrams, (bigram, i) -> if(bigram IN ({_to_sql_list(index.every)}), i, -1))"
    texts = _prefilter_documents(docs, index.telling).select(
        "doc_id",
        "bigrams",
        F.xxhash64("text").alias("text_key"),
        F.array_remove(F.expr(positions_sql), -1).alias("places"),
    )
    matched_bigrams = F.array_distinct(
        F.transform("places", lambda pos: F.get("bigrams", pos))
    )
    prefix_bigrams = F.expr(
        f"filter(held, bigram -> bigram IN ({_to_sql_list(index.telling)}))"
    )
    texts = with_column_no_pushdown(
        texts.withColumn("held", matched_bigrams), "anchors", prefix_bigrams
    )
    pairs = lookup_join(
        texts.withColumn("anchor", F.explode("anchors")),
        index.table.withColumn("anchor", F.explode("telling")),
        ["anchor"],
        sum(
            16 * len(template.wording) * len(template.telling)
            for template in index.rows
        ),
    )
    # The join emits one row per shared prefix bigram, so deduplicate by keeping the smallest hash.
    pairs = pairs.filter(
        (F.col("anchor") == F.array_min(F.array_intersect("anchors", "telling")))
        & (
            F.size(F.array_intersect("held", "wording"))
            >= index.share * F.size("wording")
        )
    )
    shared_positions = F.filter(
        "places", lambda pos: F.array_contains("wording", F.get("bigrams", pos))
    )
    return with_column_no_pushdown(pairs, "places", shared_positions)


def _find_matching_windows(
    pairs: DataFrame, min_overlap: float, min_dice: float
) -> DataFrame:
    """Return each candidate pair's matching windows, as ``start`` and ``end`` bigram positions."""
    template_size = F.size("wording")
    max_distance = F.ceil(F.col("n_words") / min_overlap).cast("int")

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.size("places") - 1),
            lambda i: ~F.get("places", i + step).eqNullSafe(F.get("places", i) + step),
        )

    def get_position(boundary_col: str, run_index: Column) -> Column:
        return F.get("places", F.get(boundary_col, run_index))

    def build_spans(first_run: Column) -> Column:
        def is_within_bounds(last_run: Column) -> Column:
            n_hits = F.get("lasts", last_run) - F.get("firsts", first_run) + 1
            distance = get_position("firsts", last_run) - get_position(
                "lasts", first_run
            )
            return (n_hits >= min_overlap * template_size) & (distance < max_distance)

        last_runs = F.sequence(
            first_run, F.least(first_run + max_distance, F.size("lasts") - 1)
        )
        start = get_position("firsts", first_run).alias("start")
        return F.transform(
            F.filter(last_runs, is_within_bounds),
            lambda last_run: F.struct(
                start, get_position("lasts", last_run).alias("end")
            ),
        )

    def score_span(span: Column) -> Column:
        start, end = span["start"], span["end"]
        bigrams = F.slice("bigrams", start + 1, end - start + 1)
        n_shared = F.size(F.array_intersect(bigrams, "wording"))
        # A notice ends with the licence name, so truncating it must not improve a window's score.
        min_size = F.when(~F.array_contains(bigrams, F.col("ending")), template_size)
        size = F.greatest(F.size(F.array_distinct(bigrams)), min_size)
        dice = 2 * n_shared / (size + template_size)
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            n_shared.alias("shared"),
            dice.alias("dice"),
        )

    runs = with_column_no_pushdown(
        with_column_no_pushdown(pairs, "firsts", find_run_boundaries(-1)),
        "lasts",
        find_run_boundaries(1),
    )
    matches = F.transform(
        "firsts",
        lambda _, first_run: F.filter(
            F.transform(build_spans(first_run), score_span),
            lambda window: window["dice"] >= min_dice,
        ),
    )
    return runs.select("doc_id", "text_key", "license", F.inline(F.flatten(matches)))


def _select_non_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Greedily select non-overlapping windows for each text, highest score first."""

    def append_if_disjoint(selected: Column, window: Column) -> Column:
        overlaps = F.exists(
            selected,
            lambda other: (other["start"] <= window["end"])
            & (window["start"] <= other["end"]),
        )
        return F.when(overlaps, selected).otherwise(F.concat(selected, F.array(window)))

    # A text may have very many windows, so resolve each group of overlapping windows separately.
    window_spec = Window.partitionBy("doc_id", "text_key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    sort_key = F.struct(
        -F.col("dice"), -F.col("shared"), "license", "end", -F.col("start")
    )
    overlap_groups = (
        windows.withColumn("opening", group_start)
        .withColumn("chain", F.max("opening").over(window_spec))
        .withColumn(
            "window",
            F.struct(sort_key.alias("rank"), "start", "end", "license", "dice"),
        )
        .groupBy("doc_id", "text_key", "chain")
        .agg(F.sort_array(F.collect_set("window")).alias("windows"))
    )
    return overlap_groups.select(
        "doc_id",
        F.inline(F.aggregate("windows", F.slice("windows", 1, 0), append_if_disjoint)),
    )


def match_windows(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and best ``dice`` for each licence matched by a word window.

    Related licences share most of their text, so only the best of overlapping windows is kept.
    Ties are broken by most shared bigrams, then by licence name.
    """
    index = _build_template_index(docs.sparkSession, templates, min_dice)
    windows = _find_matching_windows(
        _find_candidate_pairs(docs, index), index.share, min_dice
    )
    return (
        _select_non_overlapping_windows(windows)
        .groupBy("doc_id", "license")
        .agg(F.max("dice").alias("dice"))
    )


def _find_all_matches(
    docs: DataFrame, templates: Sequence[tuple[str, str]], min_dice: float
) -> DataFrame:
    """Return the ``match_licenses`` rows plus the best passage-only score as ``passage_dice``."""
    passages = match_passages(docs, templates, min_dice).withColumn(
        "passage_dice", F.col("dice")
    )
    windows = match_windows(docs, templates, min_dice).withColumn(
        "passage_dice", F.lit(0.0)
    )
    max_scores = (F.max(name).alias(name) for name in ("dice", "passage_dice"))
    return passages.unionByName(windows).groupBy("doc_id", "license").agg(*max_scores)


def match_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return the best ``dice`` per ``doc_id`` and ``license`` across passage and window matches."""
    return _find_all_matches(docs, templates, min_dice).drop("passage_dice")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and ``dice``, and sorted list of ``licenses``.

    If nothing matches, as with a null or empty text or a null id, ``license`` and ``dice`` are null
    and ``licenses`` is empty. Ties are broken by highest passage score, then by licence name. Rows
    with the same id get the same result, computed from all their texts. Other columns are ignored.
    Only ids and matches are shuffled.
    """
    sort_key = F.struct(-F.col("dice"), -F.col("passage_dice"), "license")
    doc_matches = (
        _find_all_matches(docs, templates, min_dice)
        .groupBy("doc_id")
        .agg(
            F.min_by("license", sort_key).alias("license"),
            F.max("dice").alias("dice"),
            F.sort_array(F.collect_list("license")).alias("licenses"),
        )
    )
    scanned = docs.select("doc_id").join(doc_matches, "doc_id", "left")
    return scanned.withColumn("licenses", F.coalesce("licenses", F.array()))
