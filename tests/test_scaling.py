"""Tests for partitioning of large or skewed data and for the reports' query plans."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from moodmill.operators import lookup, propagation, skew, trends
from moodmill.operators.authors import author_profiles
from moodmill.operators.geo import join_boxes
from moodmill.operators.lexicon import score_lexicon
from moodmill.operators.ordering import number_rows, preceding_max, running_sums
from moodmill.plans import (
    evaluation,
    feed,
    inputs,
    messages,
    statuses,
    unlabeled,
    word_lists,
)
from moodmill.session import temporary_settings
from moodmill.sources.tables import read_table, read_texts, table_path
from tests.comparison import assert_matches_sql
from tests.handmade import at, make_df, collect_sorted_rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffle partitions are not merged into one."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    pairs = [(max(1, i - 280), f"w{i * 7 % 300}") for i in range(300)]
    numbered_df = number_rows(
        make_df(spark, "n long, word string", pairs), [F.desc("n"), "word"], "idx"
    )
    expected = sorted(pairs, key=lambda pair: (-pair[0], pair[1]))
    assert [
        row[1:] for row in collect_sorted_rows(numbered_df.select("idx", "n", "word"))
    ] == expected


def test_running_aggregates_carry_across_blocks(spark, many_partitions):
    values = random.Random(1).choices(range(100), k=40)
    rows = [
        (group, step, value + group)
        for group in (0, 1)
        for step, value in enumerate(values)
    ]
    df = make_df(spark, "g long, step long, v long", rows)
    block = F.floor(F.col("step") / 7)
    with_sums_df = running_sums(df, block, ["step"], {"total": F.col("v")}, by=["g"])
    with_max_df = preceding_max(with_sums_df, ["g"], block, ["step"], "v", "best")
    actual = collect_sorted_rows(with_max_df.select("g", "step", "total", "best"))
    for group in (0, 1):
        group_values = [value + group for value in values]
        expected = list(
            zip(accumulate(group_values), [None, *accumulate(group_values, max)])
        )
        assert [row[2:] for row in actual if row[0] == group] == expected


def test_author_polarity_flips_are_counted_across_partitions(spark, many_partitions):
    rng = random.Random(2)
    polarities = (
        rng.choices([1, 0, -1], k=150) + [0] * 200 + rng.choices([1, 0, -1], k=150)
    )
    rows = [
        (i, 7, at(0), max(polarity, 0), max(-polarity, 0))
        for i, polarity in enumerate(polarities)
    ]
    schema = "status_id long, user_id long, ts timestamp, positive long, negative long"
    non_neutral = [polarity for polarity in polarities if polarity]
    flips = sum(prev != curr for prev, curr in zip(non_neutral, non_neutral[1:]))
    profiles = author_profiles(make_df(spark, schema, rng.sample(rows, len(rows))))
    assert collect_sorted_rows(profiles) == [
        (7, 500, non_neutral.count(1), non_neutral.count(-1), flips)
    ]


def test_spatial_join_is_exact_for_all_bounding_box_sizes(spark, any_table_size):
    rng, boxes = random.Random(3), []
    for box_id in range(120):
        west, south = rng.uniform(-200, 190), rng.uniform(-100, 90)
        width, height = (10 ** rng.uniform(-3, 2.6) for _ in range(2))
        boxes.append((box_id, None, west, south, west + width, south + height))
    corners = [(box[x], box[y]) for box in boxes for x in (2, 4) for y in (3, 5)]
    points = corners + [(math.nextafter(lon, math.inf), lat) for lon, lat in corners]
    points_df = make_df(spark, "lon double, lat double", points)
    assert collect_sorted_rows(
        join_boxes(points_df, make_df(spark, "watch_boxes", boxes))
    ) == sorted(
        (box_id, lon, lat)
        for box_id, _, west, south, east, north in boxes
        for lon, lat in points
        if west <= lon <= east and south <= lat <= north
    )


def test_propagation_with_more_words_than_can_be_broadcast(
    spark, awkward_dir, monkeypatch, capsys
):
    plans, materialize = [], propagation.materialize

    def record_plan_and_materialize(df, purpose):
        plans.append(get_query_plan(df, capsys))
        return materialize(df, purpose)

    monkeypatch.setattr(propagation, "MAX_COMMON_WORDS", 8)
    monkeypatch.setattr(propagation, "materialize", record_plan_and_materialize)
    scores = word_lists.propagate_word_polarity(spark, awkward_dir)
    assert_matches_sql(scores, awkward_dir, word_lists.PROPAGATED_POLARITY_SQL)
    assert not re.search(r"hashpartitioning\(status_id.*ENSURE_REQUIREMENTS", plans[-1])


def test_propagation_drops_stop_words_before_any_shuffle(spark, capsys):
    texts = make_df(
        spark, "status_id long, text string", [(1, "The good day"), (1, "The good day")]
    )
    tokens = propagation._content_tokens(
        texts, make_df(spark, "stop_words", [("the",)])
    )
    assert collect_sorted_rows(tokens) == [(1, ["good", "day"])]
    assert not re.search(
        r"Exchange\nInput.*(text|stopped)#", get_query_plan(tokens, capsys)
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def lopsided(spark, many_partitions):
    """Yield a skewed DataFrame (over half the rows have key 0) with auto-broadcast disabled."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        key = F.when(F.col("id") % 5 < 3, 0).when(F.col("id") % 5 == 3, F.col("id"))
        yield spark.range(4_000, numPartitions=32).withColumn("key", key)


def test_salt_count_scales_with_key_frequency(spark, lopsided):
    df = lopsided.dropna()
    salt_counts = dict(collect_sorted_rows(lookup._salts_by_key(df, ["key"])))
    assert salt_counts.pop(0) == 8 and set(salt_counts.values()) == {1}
    joined_df = lookup.salted_join(df, spark.range(4_000).toDF("key"), ["key"])
    assert joined_df.count() == 3_200 and max_partition_fraction(joined_df) < 0.45


def test_skewed_join_distributes_hot_and_null_keys(spark, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "BUSIEST_KEYS", 2)
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = skew.join_skewed(
        lopsided, skew.with_key_counts(lookup_df, lopsided, "key"), "key"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lopsided.join(lookup_df, "key", "left").select(joined_df.columns)
    )
    assert max_partition_fraction(joined_df) < 0.2


def test_global_bounding_box_is_written_by_multiple_tasks(spark, data_root, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        routed_df = statuses.route_statuses_to_boxes(
            spark, f"{data_root}/sf0.1", f"{tmp_path}/out"
        )
    hot_box_id = (
        routed_df.groupBy("box_id").count().orderBy(F.desc("count")).first().box_id
    )
    assert len(list(tmp_path.glob(f"out/box_id={hot_box_id}/*.parquet"))) > 3


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing an executor."""
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_propagation_recovers_from_executor_loss(spark, awkward_dir, monkeypatch):
    materialize = propagation.materialize

    def materialize_after_executor_loss(df, purpose):
        simulate_executor_loss(spark)
        return materialize(df, purpose)

    monkeypatch.setattr(propagation, "materialize", materialize_after_executor_loss)
    scores = word_lists.propagate_word_polarity(spark, awkward_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(scores, awkward_dir, word_lists.PROPAGATED_POLARITY_SQL)


def test_word_tables_are_collected_only_within_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_INLINE_WORDS", 2)
    monkeypatch.setattr(
        lookup, "MAX_BROADCAST_BYTES", 5_000 + 2 * lookup.WORD_ROW_BYTES
    )

    def collect_words(*words):
        return lookup.collect_list_if_small(
            make_df(spark, "word string", [(word,) for word in words])
        )

    assert collect_words("a", "x" * 4_999)["word"].to_pylist() == ["a", "x" * 4_999]
    assert collect_words("a", "b", "a", "a").num_rows == 2
    assert collect_words("a", "b", "c") is None
    assert collect_words("a", "x" * 5_000) is None


def test_join_matches_uses_skew_join_for_heavily_duplicated_text(spark, capsys):
    tokens = F.array(F.lit("hot"), F.greatest("id", F.lit(20_000)).cast("string"))
    df = spark.range(21_000)
    words = make_df(spark, "word string", [("hot",), ("20001",)])
    matched_df = lookup.join_matches(df, tokens, words, "word", F.col("word"), "found")
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with temporary_settings(spark, small_partition_conf):
        match_counts = Counter(tuple(row.found) for row in matched_df.collect())
    assert match_counts == {("hot",): 20_999, ("20001", "hot"): 1}
    assert "SortMergeJoin(skew=true)" in get_query_plan(matched_df, capsys)


def test_table_with_enough_input_splits_is_not_shuffled(
    spark, sample_dir, tmp_path, capsys
):
    reviews = read_table(spark, sample_dir, "reviews")
    one_file_per_core = reviews.repartition(spark.sparkContext.defaultParallelism)
    one_file_per_core.write.parquet(table_path(str(tmp_path), "reviews"))
    assert "Exchange" not in get_query_plan(
        read_texts(spark, str(tmp_path), "reviews"), capsys
    )


def test_scoring_avoids_shuffle_and_preserves_pushdown(spark, sample_dir, capsys):
    texts = read_table(spark, sample_dir, "statuses").where("lang = 'en'")
    scored_df = score_lexicon(texts, inputs.word_lists(spark, sample_dir)).where(
        "positive > negative"
    )
    predictions = inputs.naive_bayes(spark, sample_dir, "labeled_posts").predict(
        scored_df
    )
    plan = get_query_plan(
        predictions.where("predicted = 'pos'").select("status_id", "log_odds"), capsys
    )
    assert "Exchange" not in plan
    assert "EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<status_id:bigint,text:string,lang:string>" in plan
    assert plan.count("regexp_replace(") == plan.count("translate(") == 1


def test_feed_lines_are_parsed_once(spark, sample_dir, capsys):
    plan = get_query_plan(feed.approx_feed_delay_quantiles(spark, sample_dir), capsys)
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "report",
    [
        statuses.most_polar_statuses,
        statuses.trending_hashtag_polarity,
        evaluation.most_confident_errors,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, sample_dir, capsys, monkeypatch, report
):
    # Materializing the top-N rows would hide the ranking step from the final plan.
    monkeypatch.setattr(trends, "materialize", lambda df, purpose: df)
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(report(spark, sample_dir), capsys),
    )


@pytest.mark.parametrize(
    "report",
    [
        statuses.polarity_by_box,
        messages.polarity_spikes,
        evaluation.naive_bayes_roc_curve,
        evaluation.vocabulary_rule_sweep,
        unlabeled.vocabulary_drift,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, capsys, report):
    plan = get_query_plan(report(spark, sample_dir), capsys)
    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow|Pandas", plan)
