"""Test operators against brute-force results, using small skewed data and large-table plans."""

import random
from collections import Counter
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.shuffles import get_shuffled_columns
from tillhouse.operators.baskets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    profile_from_counts,
    skew_join,
    key_profiles,
    build_bloom_filter,
    lookup_join,
    build_key_range_filter,
)
from tillhouse.operators.merge import upsert
from tillhouse.operators.near_match import find_fuzzy_matches
from tillhouse.operators.ordered import (
    WindowFrame,
    as_of_join,
    nearest_non_null,
    running_max,
    running_sum,
    with_quantile_scores,
    with_running_aggregates,
)

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def chance():
    return random.Random(5)


def get_max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(20_000).withColumn("key", key)


def test_profile_from_counts_is_sufficient_to_split_hot_key(spark):
    skewed_df = make_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    profile = profile_from_counts(counts_df, ["key"], "count")
    assert (profile.rows, max(profile.commonest.values())) == (20_000, 10_000)
    assert (
        get_max_partition_share(
            lookup_join(skewed_df, counts_df, "key", "left_semi", profile)
        )
        < 0.4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, chance, how):
    keys = [chance.choice([1, 1, 2, None, chance.randrange(50)]) for _ in range(300)]
    df = spark.createDataFrame([(key, "copy") for key in keys], "key int, note string")
    lookup_df = spark.createDataFrame(
        [(1, 1), (1, 2), (7, 3), (None, 4)], "key bigint, value int"
    )
    assert collect_rows(lookup_join(df, lookup_df, "key", how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_handles_hot_keys_on_either_side(spark, how):
    def make_df(value_col, key_counts):
        keys = Counter(key_counts).elements()
        return spark.createDataFrame(
            [(key, n % 2) for n, key in enumerate(keys)], ["key", value_col]
        )

    left = make_df(
        "a", {"both": 40, "left": 60, "right": 2, "lone": 50, "few": 1, None: 40}
    )
    right = make_df("b", {"both": 50, "left": 2, "right": 60, "unused": 50, None: 60})
    assert collect_rows(skew_join(left, right, "key", how)) == collect_rows(
        left.join(right, "key", how)
    )


def test_joins_distribute_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = make_skewed_df(spark)
    unique_df = spark.range(20_000).toDF("key")
    assert get_max_partition_share(skewed_df.join(unique_df, "key")) > 0.5
    assert get_max_partition_share(lookup_join(skewed_df, unique_df, "key")) < 0.15
    assert (
        get_max_partition_share(skew_join(unique_df, skewed_df, "key", "left")) < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("exact_copies", [False, True])
def test_skew_join_distributes_key_hot_in_one_partition_of_both_sides(
    spark, configure, how, exact_copies
):
    configure("spark.sql.shuffle.partitions", "16")
    key = F.when(F.col("id") < 1_000, 0).otherwise(F.col("id"))
    df = spark.range(16_000, numPartitions=8).select(key, key if exact_copies else "id")
    joined_df = skew_join(df.toDF("key", "a"), df.toDF("key", "b"), "key", how)
    assert joined_df.count() == 1_000_000 + 15_000
    assert get_max_partition_share(joined_df) < 0.25


def test_replication_factor_scales_with_key_frequency(spark, configure):
    configure("spark.sql.shuffle.partitions", "200")
    key = (
        F.when(F.col("id") < 200, -1)
        .when(F.col("id") < 2_200, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(20_000).select(key.alias("key"))
    assert sorted(key_profiles(df, "key")[0].pieces(df).values()) == [8, 80]


@pytest.mark.parametrize("count", [3, 300])
def test_key_range_filter_prunes_most_of_sorted_table(spark, tmp_path, count):
    ids_df = spark.range(500_000, numPartitions=1).select(
        F.format_string("ORD%07d", "id").alias("id")
    )
    malformed_df = spark.createDataFrame([(" ORD1",), ("ord1",)], ["id"])
    ids_df.union(malformed_df).coalesce(1).sortWithinPartitions("id").write.parquet(
        str(tmp_path / "ids")
    )
    keys_df = malformed_df.union(ids_df.filter(f"id >= 'ORD{500_000 - count:07d}'"))
    filtered_df = spark.read.parquet(str(tmp_path / "ids")).filter(
        build_key_range_filter(keys_df, "id")
    )
    assert len(filtered_df.collect()) == count + 2
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_bloom_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    filtered_df = build_bloom_filter(spark.range(0, 20_000, 10), "id")(
        spark.range(20_000)
    )
    assert filtered_df.filter("id % 10 = 0").count() == 2_000
    assert filtered_df.count() < 3_500 and not get_shuffled_columns(filtered_df)


def test_running_aggregates_distribute_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "32")
    result_df = with_running_aggregates(
        make_skewed_df(spark), ["key"], ["id"], sum=running_sum("id")
    )
    assert get_max_partition_share(result_df.filter("sum >= 0")) < 0.2


def test_running_aggregates_carry_across_partitions(spark, chance):
    keys = ["hot"] * 8 + ["a", "z", None]
    values = [None] * 20 + [-3, 5, 8]
    rows = [
        (chance.choice(keys), position, chance.choice(values))
        for position in range(300)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        sums = list(accumulate(preceding + ([] if value is None else [value])))
        aggregates = (sums[-1:], sorted(preceding)[-1:], preceding[-1:], following[:1])
        expected.append(
            (key, position, value, *(agg[0] if agg else None for agg in aggregates))
        )

    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        total=running_sum("value"),
        highest=running_max("value", WindowFrame.BEFORE),
        previous=nearest_non_null("value", WindowFrame.BEFORE),
        next=nearest_non_null("value", WindowFrame.AFTER),
    )
    assert collect_rows(result_df) == Counter(expected)


@pytest.mark.parametrize(
    "values", [[], [4], [2] * 9, [*range(10)], [0] * 30 + [*range(-3, 20)]]
)
def test_equal_values_get_equal_quantile_scores(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    expected = [
        (value, 1 + 5 * sum(v < value for v in values) // len(values))
        for value in values
    ]
    assert collect_rows(with_quantile_scores(df, 5, grade=F.col("value"))) == Counter(
        expected
    )


def test_as_of_join_selects_effective_version(spark):
    effective_versions = {
        ("a", 0): None,
        ("a", 1): 1,
        ("a", 4): 1,
        ("a", 9): 5,
        ("b", 9): None,
    }
    effective_versions |= {("a", None): None, (None, 9): None}
    df = spark.createDataFrame(list(effective_versions) * 2, "key string, at int")
    versions_df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", None), (None, 1)], ["key", "since"]
    )
    joined_df = as_of_join(df, versions_df, ["key"], "at", "since", "version")
    expected = {
        (*probe, valid_from): 2 for probe, valid_from in effective_versions.items()
    }
    assert collect_rows(joined_df, "key", "at", "version.since") == expected


def test_upsert_updates_batch_only_for_changed_rows(spark):
    schema = "id string, version int, city string, batch string"
    existing = [
        (key, 2, "Reno", "old") for key in ("same", "moved", "late", "idle", None)
    ]
    incoming = [
        ("same", 3, "Reno", "new"),
        ("moved", 3, "Provo", "new"),
        ("moved", 4, None, "new"),
        ("late", 1, "Provo", "new"),
        ("added", None, "Provo", "new"),
        (None, 9, "Provo", "new"),
    ]
    expected = Counter(
        [
            ("same", 3, "Reno", "old", None),
            ("moved", 4, None, "new", "updated"),
            ("late", 2, "Reno", "old", None),
            ("idle", 2, "Reno", "old", None),
            (None, 2, "Reno", "old", None),
            ("added", None, "Provo", "new", "inserted"),
        ]
    )
    merged_df, updates_df = (
        spark.createDataFrame(rows, schema) for rows in (existing, incoming)
    )
    for _ in range(2):
        merged_df = upsert(merged_df, updates_df, "id", ["version"], ["city"])
        assert collect_rows(merged_df) == expected


def test_connected_components_resolves_long_chains(spark, chance):
    chain = chance.sample(range(200), 200)
    star = list(range(300, 400))
    edges = [
        *zip(chain, chain[1:]),
        *((399, node) for node in star),
        (500, 500),
        (501, None),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(nodes)) for nodes in (chain, star) for node in sorted(nodes)[1:]
    ]
    assert collect_rows(components_df) == Counter(expected)


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_fuzzy_matching_finds_pairs_within_edit_distance_one(spark, chance):
    names = ("".join(chance.choices("ab😀", k=chance.randint(1, 4))) for _ in range(90))
    rows = [(key, chance.choice("xxxy"), name) for key, name in enumerate(names)] + [
        (90, "z", "a")
    ]
    expected = [
        (left[0], right[0], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and (distance := edit_distance(left[2], right[2])) <= 1
    ]
    accounts_df = spark.createDataFrame(rows, ["key", "town", "name"])
    matches_df = find_fuzzy_matches(accounts_df, "key", ["town"], "name")
    assert collect_rows(matches_df) == Counter(expected)


def test_fuzzy_matching_emits_each_pair_once_for_frequent_value(spark):
    df = spark.range(600).withColumns({"town": F.lit("x"), "name": F.lit("lee")})
    matches_df = find_fuzzy_matches(df, "id", ["town"], "name")
    assert matches_df.count() == matches_df.distinct().count() == 600 * 599 // 2


@pytest.fixture(params=[2, 6, 70], ids=lambda count: f"{count} large baskets")
def baskets(request, chance):
    small_baskets = [chance.sample(range(10), chance.randint(1, 4)) for _ in range(60)]
    return small_baskets + [
        chance.sample(range(request.param + 14), 9) for _ in range(request.param)
    ]


def make_basket_lines(spark, baskets):
    lines = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(
        [*lines, *lines[:9], (None, 1), (1, None)], "basket int, item int"
    )


def test_frequent_itemsets_match_brute_force(spark, baskets):
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, len(items) + 1)
        for itemset in combinations(sorted(items), size)
    )
    result_df = find_frequent_itemsets(
        make_basket_lines(spark, baskets), "basket", "item", support=4, giant_size=5
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 4]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_top_cooccurring_items_match_brute_force(spark, baskets):
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item in {item for item, _ in pair_counts}:
        ranked = sorted(
            (-n, right)
            for (left, right), n in pair_counts.items()
            if left == item and n >= 3
        )
        expected += [
            (item, rank, right, -n)
            for rank, (n, right) in enumerate(ranked[:3], start=1)
        ]
    result_df = find_top_cooccurring_items(
        make_basket_lines(spark, baskets),
        "basket",
        "item",
        support=3,
        k=3,
        giant_size=5,
    )
    assert collect_rows(result_df, "item", "rank", "other", "together") == Counter(
        expected
    )


def test_pair_counting_parallelism_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.session._ROWS_PER_TASK", 100)
    lines_df = make_basket_lines(
        spark, [range(start, start + 2) for start in range(0, 2_000, 2)]
    )
    itemsets_df = find_frequent_itemsets(lines_df, "basket", "item", support=1)
    rows_per_task = collect_rows(itemsets_df.select(F.input_file_name()))
    assert rows_per_task.total() == 1_000 and max(rows_per_task.values()) <= 100

    cooccurring_df = find_top_cooccurring_items(
        lines_df, "basket", "item", support=1, k=1
    )
    assert collect_rows(cooccurring_df, "item", "other") == Counter(
        (n, n ^ 1) for n in range(2_000)
    )
    assert len(cooccurring_df.inputFiles()) > 30
