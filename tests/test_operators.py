"""Compare distributed operators with brute-force results on data with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, collect_sorted_rows, settings
from tillhouse.operators import joins
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.histogram import compute_histograms
from tillhouse.operators.joins import anti_join_history
from tillhouse.operators.ranking import SortKey, with_dense_ranks, with_ntiles
from tillhouse.operators.running import compute_exact_medians, with_running_aggregates

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_skewed_df(spark, count):
    """Create a DataFrame where one group and one value each cover about half of the rows."""
    rng = random.Random(count)
    rows = [
        (
            row_id,
            rng.choice([0, 0, 0, 0, 1, 2, 5, 7]),
            rng.choice([3, 3, None, rng.randrange(-9, 9)]),
            Decimal(rng.randrange(-5, 40)) / 4 if row_id % 9 else None,
        )
        for row_id in range(count)
    ]
    return create_df(
        spark, rows, "id bigint, team int, units int, price decimal(18,4)"
    ).repartition(5)


@pytest.mark.parametrize(
    ("count", "partitions"), [(0, 8), (3, 8), (7, 8), (503, 1), (503, 23)]
)
def test_ntiles_match_builtin_ntile(spark, count, partitions):
    df = create_skewed_df(spark, count)
    orderings = {
        "cheap": [SortKey("price"), SortKey("id")],
        "many": [SortKey("units", True), SortKey("id")],
    }
    expected_df = df.select(
        "*",
        F.ntile(5).over(Window.orderBy(F.asc_nulls_last("price"), "id")),
        F.ntile(5).over(Window.orderBy(F.desc("units"), "id")),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert collect_sorted_rows(
            with_ntiles(df, orderings, 5)
        ) == collect_sorted_rows(expected_df)


def test_ntiles_are_computed_per_population(spark):
    df = create_skewed_df(spark, 300)
    ntiles_df = with_ntiles(
        df, {"tile": [SortKey("units", True), SortKey("id")]}, 4, population="team"
    )
    window = Window.partitionBy("team").orderBy(F.desc("units"), "id")
    assert collect_sorted_rows(ntiles_df) == collect_sorted_rows(
        df.withColumn("tile", F.ntile(4).over(window))
    )


def test_dense_ranks_match_builtin_dense_rank(spark):
    df = create_skewed_df(spark, 400)
    units = SortKey("units", True)
    price = SortKey("price", True)
    expected_df = df.select(
        "*",
        F.dense_rank().over(Window.orderBy(F.desc("units"), F.desc("price"))),
        F.dense_rank().over(Window.orderBy(F.desc("price"), F.desc("units"))),
    )
    ranked_df = with_dense_ranks(
        df, {"by_units": [units, price], "by_price": [price, units]}
    )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)


def test_dense_ranks_reject_orderings_on_different_columns(spark):
    with pytest.raises(ValueError, match="each of"):
        with_dense_ranks(
            create_skewed_df(spark, 3),
            {"a": [SortKey("units")], "b": [SortKey("price")]},
        )


@pytest.mark.parametrize("groups", [[], ["team"], ["team", "units"]])
def test_running_aggregates_match_window_functions(spark, groups):
    df = create_skewed_df(spark, 600)
    sparse_col = F.when(F.col("id") % 150 == 7, F.struct("id", "price"))
    running_df = with_running_aggregates(
        df, groups, ["id"], {"total": F.col("price")}, {"last": sparse_col}
    )
    window = Window.partitionBy(*groups).orderBy("id")
    expected_df = df.select(
        "*", F.sum("price").over(window), F.max(sparse_col).over(window)
    )
    assert sort_rows(running_df.collect()) == sort_rows(expected_df.collect())


def test_medians_are_exact(spark):
    df = create_skewed_df(spark, 500)
    prices = defaultdict(list)
    for row in df.dropna(subset="price").collect():
        prices[row.units].append(row.price)
    expected = [
        (units, min(p), statistics.median(p), max(p)) for units, p in prices.items()
    ]
    assert collect_sorted_rows(
        compute_exact_medians(df, ["units"], "price")
    ) == sort_rows(expected)


def test_histogram_edges_are_exact_and_last_bin_includes_maximum(spark):
    values = [(Decimal(step) / 10, 7, None) for step in range(31)]
    df = create_df(spark, values, "tenths decimal(9,1), constant int, missing int")
    bins = compute_histograms(df, df.columns, 30).orderBy("metric", "bin").collect()
    constant_bins, tenths_bins = bins[:30], bins[30:]
    assert [row["count"] for row in tenths_bins] == [1] * 29 + [2]
    assert [row["count"] for row in constant_bins] == [0] * 15 + [31] + [0] * 14
    assert (constant_bins[0].lower_edge, constant_bins[-1].upper_edge) == (6.5, 7.5)


def test_anti_join_history_is_null_safe(spark):
    history_df = create_df(
        spark, [(None, 1), ("a", None), ("a", None)], "x string, y int"
    )
    batch_df = create_df(
        spark, [(None, 1), (None, 2), ("a", None), ("a", 1)], "x string, y int"
    )
    assert collect_sorted_rows(anti_join_history(batch_df, history_df, ["x", "y"])) == [
        (None, 2),
        ("a", 1),
    ]


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100), 100)
    tags = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    tags += [(node, "hub") for node in range(200, 400)] + [(399, "spur"), (150, "spur")]
    tags += [(500, None), (501, None), (502, "alone")]
    roots_df = find_connected_components(
        create_df(spark, tags, "node int, tag string"), "node", "tag"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 150) for node in range(200, 400)
    ]
    assert collect_sorted_rows(roots_df) == expected


def generate_baskets(seed, sizes):
    rng = random.Random(seed)
    return [
        sorted(rng.sample(range(rng.choice([size + 3, 40])), size)) for size in sizes
    ]


def create_basket_lines_df(spark, baskets):
    """Create one row per basket item, duplicating the first item of each basket."""
    rows = [
        (f"basket {basket_id}", label)
        for basket_id, labels in enumerate(baskets)
        for label in [labels[0], *labels]
    ]
    return create_df(spark, rows, "basket string, label bigint")


def brute_force_itemsets(baskets, sizes, min_count):
    counts = Counter(
        s for labels in baskets for size in sizes for s in combinations(labels, size)
    )
    return sorted(
        (list(labels), count) for labels, count in counts.items() if count >= min_count
    )


def collect_labelled_itemsets(itemsets_df, encoded_baskets):
    labels = dict(encoded_baskets.labels.collect())
    return sorted(
        (sorted(map(labels.get, items)), count)
        for items, count in itemsets_df.collect()
    )
