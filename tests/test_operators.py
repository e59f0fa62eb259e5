"""Compare skew-resistant operators with plain windows, joins and Python when a hot key holds a third of the rows."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import collect_column, pairs, table
from txnlake.operators import bloom, ordered, quantiles, ranking
from txnlake.operators.clipping import sigma_clip
from txnlake.operators.components import connected_components
from txnlake.operators.dedup import deduplicate_with_counts, keep_first
from txnlake.operators.joins import (
    broadcast_limit,
    join_on,
    key_row_count,
    lookup_join,
    salted_join,
)
from txnlake.operators.sampling import sample_per_group
from txnlake.operators.skew import with_bucket_index

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are null and a third of the values are identical."""
    rng = random.Random(7)

    def sample_value():
        return rng.choice(
            [
                Decimal("5.00"),
                Decimal("5.00"),
                None,
                *[Decimal(rng.randrange(10**7)) / 100] * 3,
            ]
        )

    rows = [
        (n, None if n % 3 == 0 else f"k{rng.randrange(400)}", sample_value())
        for n in rng.sample(range(NUM_ROWS), NUM_ROWS)
    ]
    return table(spark, "id long, key string, value decimal(12,2)", rows)


@pytest.fixture
def wide_shuffles(spark):
    """Simulate cluster shuffles: many partitions, no AQE coalescing and no automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in collect_tuples(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("scan", [ordered.scan_groups, ordered.scan_small_groups])
def test_group_scan_matches_plain_window(skewed, scan):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
        F.sum("value").over(window),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    actual_df = scan(
        skewed,
        ["key"],
        ["id"],
        place=ordered.position(),
        size=ordered.group_size(),
        total=ordered.running_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(skewed, how):
    counts_df = skewed.groupBy("key").count().filter("count > 9")
    assert_same_rows(
        collect_tuples(lookup_join(skewed, counts_df, ["key"], ["id"], how)),
        collect_tuples(join_on(skewed, counts_df, ["key"], how)),
    )


@pytest.mark.usefixtures("either_join")
def test_key_row_counts_do_not_change_lookup_join_result(skewed):
    max_id = F.max("id").alias("highest")
    actual_df = lookup_join(
        skewed, skewed.groupBy("key").agg(max_id, key_row_count()), ["key"], ["id"]
    )
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(join_on(skewed, skewed.groupBy("key").agg(max_id), ["key"])),
    )


@pytest.mark.usefixtures("wide_shuffles")
def test_hot_key_is_spread_across_partitions(skewed):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(join_on(skewed, counts_df, ["key"])) > 1 / 3
    assert largest_task_share(salted_join(skewed, counts_df, ["key"], ["id"])) < 0.1
    assert (
        largest_task_share(
            lookup_join(
                skewed, skewed.groupBy("key").agg(key_row_count()), ["key"], ["id"]
            )
        )
        < 0.1
    )
    assert (
        largest_task_share(
            ordered.scan_groups(
                skewed, ["key"], ["value", "id"], place=ordered.position()
            )
        )
        < 0.1
    )
    assert largest_task_share(ranking.exact_rank(skewed, "value", "id", "rank")) < 0.1


@pytest.mark.usefixtures("wide_shuffles")
@pytest.mark.parametrize(
    ("setting", "limit"),
    [("64MB", 64 << 20), ("10485760b", 10 << 20), ("300", 300), ("-1", -1)],
)
def test_broadcast_limit_reads_session_config(spark, setting, limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(spark) == limit


def test_bucket_search_can_be_planned_for_large_bucket_counts(spark):
    df = spark.range(8).withColumn("cuts", F.lit([1, 3, 3, 6]))
    bucketed_df = with_bucket_index(df, "cuts", "id", 2**28, "block").filter(
        F.col("block") >= 0
    )
    joined_df = bucketed_df.join(spark.range(5).toDF("block"), "block")
    assert collect_column(joined_df, "block", "id") == [0, 1, 1, 3, 3, 3, 4, 4]


def test_keep_first_prunes_rows_before_shuffle(skewed):
    plan = (
        keep_first(skewed, ["key"], ["id"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]


def test_incremental_deduplication_keeps_first_row_and_total_count(skewed):
    order_by = ["value", "id"]
    batches = [
        deduplicate_with_counts(
            skewed.filter(F.col("id") % 2 == parity), ["key"], order_by
        )
        for parity in (0, 1)
    ]
    merged_df = deduplicate_with_counts(
        batches[0].unionByName(batches[1]), ["key"], order_by
    )
    assert_same_rows(
        collect_tuples(merged_df.drop("copies")),
        collect_tuples(keep_first(skewed, ["key"], order_by)),
    )
    assert pairs(merged_df, "key", "copies") == pairs(
        skewed.groupBy("key").count(), "key", "count"
    )


def test_exact_rank_matches_global_window(skewed):
    expected_df = skewed.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("value")))
    )
    assert_same_rows(
        collect_tuples(ranking.exact_rank(skewed, "value", "id", "rank")),
        collect_tuples(expected_df),
    )


def test_only_top_n_with_ties_keeps_ties_at_cutoff(spark):
    df = table(
        spark,
        "name string, value int",
        [("d", 1), ("a", 9), ("c", 5), ("b", 5), ("e", None)],
    )
    assert pairs(
        ranking.top_n_rows(df, "value", "name", 2, "rank"), "name", "rank"
    ) == {"a": 1, "b": 2}
    assert pairs(ranking.top_n_with_ties(df, "value", 2, "rank"), "name", "rank") == {
        "a": 1,
        "b": 2,
        "c": 2,
    }
    assert (
        pairs(ranking.top_n_with_ties(df, "value", 5, "rank"), "name", "rank")["e"] == 5
    )


def values_by_key(df):
    groups = {}
    for key, value in collect_tuples(df.select("key", "value").dropna(subset="value")):
        groups.setdefault(key, []).append(value)
    return {key: sorted(values) for key, values in groups.items()}


@pytest.mark.usefixtures("either_join")
def test_group_quantiles_match_nearest_rank_method(skewed):
    fractions = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
        "last": Fraction(1),
    }
    expected = [
        (
            key,
            len(values),
            *[values[math.ceil(p * len(values)) - 1] for p in fractions.values()],
        )
        for key, values in values_by_key(skewed).items()
    ]
    actual_df = quantiles.group_quantiles(
        skewed.dropna(subset="value"), ["key"], "value", ["id"], fractions
    )
    assert_same_rows(collect_tuples(actual_df), expected)


def reference_sigma_clip(values, num_stddevs):
    inliers, iterations = values, 0
    while (
        max(inliers)
        > (
            threshold := statistics.fmean(inliers)
            + num_stddevs * statistics.pstdev(inliers)
        )
        + 1e-9
    ):
        inliers, iterations = [
            value for value in inliers if value <= threshold
        ], iterations + 1
    return len(values), len(values) - len(inliers), iterations, threshold


def test_sigma_clip_matches_reference_implementation(spark):
    rng = random.Random(3)
    groups = {
        "heavy tail": [rng.expovariate(1) for _ in range(3000)],
        "repeats": [float(round(rng.expovariate(0.5))) for _ in range(500)],
        "all equal": [0.1] * 50,
        "exactly on the cut": [1.0] * 9 + [7.3],
        "equal once clipped": [1.0] * 30 + [7.3],
        None: [4.0],
    }
    df = table(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    expected = [
        (key, *reference_sigma_clip(values, 3)) for key, values in groups.items()
    ]
    assert_same_rows(collect_tuples(sigma_clip(df, ["key"], "x", 3)), expected)


@pytest.mark.usefixtures("either_join")
def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 700)],
        (1, 2),
        (2, 1),
        (3, 3),
        (4, None),
    ]
    actual = pairs(
        connected_components(table(spark, "a long, b long", edges), "a", "b"),
        "node",
        "component",
    )
    assert actual == {2: 1} | dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )


@pytest.mark.usefixtures("either_join")
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).withColumn("key", F.md5(F.col("id").cast("string")))
    probed_df = bloom.probe_bloom_filter(
        keys_df,
        "key",
        bloom.build_bloom_filter(keys_df.filter("id < 20000"), "key"),
        "id",
        "found",
    )
    hits_df = probed_df.groupBy((F.col("id") < 20_000).alias("member")).agg(
        F.count_if("found").alias("n")
    )
    hits_by_membership = pairs(hits_df, "member", "n")
    assert hits_by_membership[True] == 20_000
    assert hits_by_membership[False] < 100


def test_sampling_treats_duplicate_rows_as_separate_candidates(spark):
    # Each group has 30 identical rows and 10 distinct ones, so on average 3 of 4 samples come from the identical rows.
    value_col = F.greatest(F.col("id") % 40, F.lit(29))
    df = spark.range(500 * 40).select(
        F.expr("id div 40 AS key"), value_col.alias("value")
    )
    sampled = collect_tuples(sample_per_group(df, ["key"], 4))
    assert_same_rows(
        collect_tuples(
            sample_per_group(df.orderBy(F.desc("value")).repartition(3), ["key"], 4)
        ),
        sampled,
    )
    assert Counter((rank, size) for _, _, rank, size in sampled) == {
        (rank, 40): 500 for rank in (1, 2, 3, 4)
    }
    assert (
        max(
            Counter(
                (key, value) for key, value, _, _ in sampled if value != 29
            ).values()
        )
        == 1
    )
    assert sum(value == 29 for _, value, _, _ in sampled) / len(
        sampled
    ) == pytest.approx(0.75, abs=0.03)
