"""Tests for lookup joins, global ordering and random sampling, including independence from partitioning."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from airside.operators import sampling
from airside.operators.encoding import CategoryCodes
from airside.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, get_broadcast_limit
from airside.plans.analyses.distribution import resampled_means
from airside.plans.data import samples
from airside.sources.tables import create_small_df
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture
def flights(spark):
    """Return flights with sparse IDs, where 10% are cancelled and 10% have a null cancellation flag."""
    cancelled_expr = (
        "CASE id % 10 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE 0 END AS cancelled"
    )
    return spark.range(5000).selectExpr("id * id AS flight_id", cancelled_expr)


def test_large_lookup_skips_broadcast_and_avoids_skew_from_hot_and_null_keys(
    spark, setting
):
    setting("spark.sql.adaptive.enabled", False)
    facts_df = spark.range(9000).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key"
    )
    lookup = Lookup.of(
        spark.range(5000).selectExpr("id AS key", "string(id) AS name"), ["key"]
    )
    broadcast_df = lookup.attach(facts_df, spread_by="id")

    setting(BROADCAST_LIMIT_SETTING, lookup.n_bytes - 1)
    shuffled_df = lookup.attach(facts_df, spread_by="id")

    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)
    assert (
        max(
            Counter(
                row[0]
                for row in shuffled_df.select(spark_partition_id(), "name").collect()
            ).values()
        )
        < 9000 / 6
    )


@pytest.mark.parametrize(
    ("text", "limit"),
    [("-1", 1 << 20), ("2048b", 2048), ("10MB", 10 << 20), ("1g", 1 << 30)],
)
def test_session_broadcast_limit_overrides_default(spark, setting, text, limit):
    assert get_broadcast_limit(spark) == 64 << 20

    setting(BROADCAST_LIMIT_SETTING, text)

    assert get_broadcast_limit(spark) == limit


def test_category_codes_use_code_point_order_and_one_code_for_unseen_values(spark):
    def make_carrier_df(*values):
        return create_small_df(spark, enumerate(values), "id int, carrier string")

    codes = CategoryCodes.fit(
        make_carrier_df("b", "B", "\U0001f6eb", "Ａ", "b", None), "carrier"
    )

    encoded_df = codes.encode(
        make_carrier_df("B", "b", "Ａ", "\U0001f6eb", "A", "b ", None),
        "number",
        spread_by="id",
    )
    assert [code for _, code in collect_sorted_rows(encoded_df, "id", "number")] == [
        0,
        1,
        2,
        3,
        4,
        4,
        None,
    ]


def test_sample_has_exact_size_and_is_independent_of_partitioning(setting, flights):
    def draw_sample(df, size, seed=1):
        return collect_sorted_rows(
            sampling.sample_rows(df, ["flight_id"], size, seed), "position", "flight_id"
        )

    sample = draw_sample(flights, 1000)
    setting("spark.sql.shuffle.partitions", 3)

    assert (
        draw_sample(flights.orderBy(desc("flight_id")).repartition(5), 1000)
        == sample
        != draw_sample(flights, 1000, seed=2)
    )
    assert [position for position, _ in sample] == list(range(1000))
    assert all(
        60 < n < 140
        for n in Counter(int(flight_id**0.5) // 500 for _, flight_id in sample).values()
    )
    assert (len(draw_sample(flights, 0)), len(set(draw_sample(flights, 9999)))) == (
        0,
        5000,
    )


def test_undersampling_keeps_all_positives_and_at_most_as_many_negatives(flights):
    def count_sampled_classes(df):
        return collect_sorted_rows(
            sampling.undersample(df, "cancelled", seed=1)
            .distinct()
            .groupBy("cancelled")
            .count()
        )

    assert count_sampled_classes(flights) == [(0, 500), (1, 500)]
    assert count_sampled_classes(
        flights.withColumn("cancelled", 1 - col("cancelled"))
    ) == [(0, 500), (1, 4000)]


def test_folds_are_stratified_by_class(flights):
    counts_df = (
        sampling.with_folds(flights.dropna(), "cancelled", seed=1, folds=3)
        .groupBy("cancelled", "fold")
        .count()
    )

    assert collect_sorted_rows(counts_df) == [
        (0, 1, 1334),
        (0, 2, 1333),
        (0, 3, 1333),
        (1, 1, 167),
        (1, 2, 167),
        (1, 3, 166),
    ]


def test_replicates_sample_subsets_uniformly(spark):
    df = create_small_df(
        spark,
        [(1, 10), (20, 20), (300, 30), (4000, 40), (5, None)],
        "flight_id long, x double",
    )

    pair_counts_df = (
        sampling.replicate_means(df, "x", replicates=3000, size=2, seed=1)
        .groupBy("members")
        .count()
    )
    full_sample_df = sampling.replicate_means(df, "x", replicates=2, size=75, seed=1)

    assert [n for _, n in collect_sorted_rows(pair_counts_df)] == pytest.approx(
        [500] * 6, abs=80
    )
    assert collect_sorted_rows(full_sample_df) == [
        (replicate, [1, 20, 300, 4000], 25) for replicate in (1, 2)
    ]


@pytest.fixture(scope="module")
def history(small_data):
    return pd.read_parquet(f"{small_data}/flights.parquet").set_index("flight_id")


def test_resampled_means(spark, small_data, history, tmp_path):
    means = resampled_means(spark, small_data, output=str(tmp_path)).toPandas()

    sampled_ids = np.stack(means.flight_ids)
    report = spark.read.parquet(f"{tmp_path}/normality_of_means").first()
    assert sorted(means.replicate_no) == list(range(1, 2001))
    assert sampled_ids.shape == (2000, 75) and (np.diff(sampled_ids) > 0).all()
    np.testing.assert_allclose(
        means.sample_mean,
        [history.arr_delay[ids].to_numpy().mean() for ids in sampled_ids],
    )
    assert report.mean == pytest.approx(
        history.arr_delay.mean(), abs=5 * history.arr_delay.std() / 150_000**0.5
    )
    assert report.n == 2000 and 0 < report.shapiro_w < 1


def test_sample_flights(spark, small_data, history):
    sample = samples.sample_flights(spark, small_data).toPandas().set_index("flight_id")

    assert (
        sorted(sample.pop("sample_pos")) == list(range(1, 10_001))
        and sample.index.is_unique
    )
    pd.testing.assert_frame_equal(sample, history.loc[sample.index, sample.columns])


def test_sample_city_days(spark, small_data, history):
    sample = (
        samples.sample_city_days(spark, small_data)
        .toPandas()
        .set_index(["dest_city_name", "fl_date"])
    )

    means = history.groupby(["dest_city_name", "fl_date"])[
        ["dep_delay", "arr_delay"]
    ].mean()
    assert 470 < len(sample) < 500 and sample.index.is_unique
    np.testing.assert_allclose(sample, means.loc[sample.index], equal_nan=False)


def test_train_test_split(spark, small_data, history):
    split = (
        samples.train_test_split(spark, small_data, test_share=0.2)
        .toPandas()
        .set_index("flight_id")
    )

    by_carrier = (
        (split.data_split == "test")
        .groupby(history.op_unique_carrier)
        .agg(["mean", "size"])
    )
    assert sorted(split.index) == sorted(history.index) and set(split.data_split) == {
        "train",
        "test",
    }
    assert (
        abs(by_carrier["mean"] - 0.2) < 5 * (0.2 * 0.8 / by_carrier["size"]) ** 0.5
    ).all()


def test_undersample_cancellations(spark, small_data, history):
    balanced = (
        samples.undersample_cancellations(spark, small_data)
        .toPandas()
        .set_index("flight_id")
    )

    assert len(balanced) == 2 * balanced.cancelled.sum() == 2 * history.cancelled.sum()
    assert (balanced.cancelled == history.cancelled[balanced.index]).all()
