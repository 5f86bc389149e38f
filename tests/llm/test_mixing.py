"""Test proportionate-fair mixing against a slot-by-slot simulation."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm import queries
from airside.llm.mixing import (
    MixTarget,
    build_balanced_target,
    mix_sources,
    select_mixed_documents,
    assign_period_slots,
)
from airside.sources.tables import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import physical_plan, collect_sorted_rows

DOC_SIZES_SCHEMA = "doc_id long, source string, n_chars long"


def simulate_slot_assignment(weights: list[int], n_slots: int) -> list[int]:
    """Return the stream assigned to each slot by earliest-deadline-first scheduling."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    slot_counts = Counter()
    assignments = []
    for slot in range(n_slots):
        eligible = [
            stream
            for stream, share in enumerate(shares)
            if share and math.floor(slot_counts[stream] / share) <= slot
        ]
        assignments.append(
            min(
                eligible,
                key=lambda stream: math.ceil(
                    (slot_counts[stream] + 1) / shares[stream]
                ),
            )
        )
        slot_counts[assignments[-1]] += 1
    return assignments


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any))
def test_every_stream_stays_within_one_block_of_its_share(weights):
    period = sum(weights)
    slots_by_stream = assign_period_slots(weights)

    assert sorted(
        (slot, i) for i, slots in enumerate(slots_by_stream) for slot in slots
    ) == [*enumerate(simulate_slot_assignment(weights, period))]
    for weight, slots in zip(weights, slots_by_stream):
        lags = [
            sum(slot < time for slot in slots) - Fraction(weight * time, period)
            for time in range(period)
        ]
        assert all(abs(lag) < 1 for lag in lags)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus with one dominant source and one document that spans many blocks."""
    rows = [
        (i, ["web", "web", "web", "books", "code", None][i % 6], i % 37)
        for i in range(900)
    ]
    return create_small_df(spark, [*rows, (900, "web", 999)], DOC_SIZES_SCHEMA)


def test_blocks_are_full_and_interleaved_as_simulated(corpus):
    weights = {None: 1, "books": 2, "code": 1, "web": 9}

    schedule = mix_sources(corpus, MixTarget(weights), block_size=50).toPandas()

    blocks = (
        schedule[schedule.selected]
        .groupby("slot")
        .agg({"source": "first", "length": "sum"})
    )
    assert list(blocks.index) == list(range(len(blocks))) and len(blocks) > 200
    assert list(blocks.source) == [
        list(weights)[stream]
        for stream in simulate_slot_assignment(list(weights.values()), len(blocks))
    ]
    assert (blocks.length != 50).sum() <= 1 and schedule[
        schedule.source == "web"
    ].selected.all()
    assert schedule.slot.between(schedule.release, schedule.deadline - 1).all()
    assert (
        schedule.groupby("doc_id").length.sum()
        == schedule.groupby("doc_id").n_chars.first() + 1
    ).all()
    sorted_schedule = schedule.sort_values(["slot", "block_offset"])
    assert (
        sorted_schedule.groupby("slot").length.cumsum() - sorted_schedule.length
        == sorted_schedule.block_offset
    ).all()


def test_schedule_is_independent_of_partitioning(corpus, setting):
    expected = collect_sorted_rows(mix_sources(corpus, MixTarget({"web": 1, None: 1})))
    setting("spark.sql.shuffle.partitions", 3)

    assert (
        collect_sorted_rows(
            mix_sources(corpus.repartition(5), MixTarget({"web": 1, None: 1}))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", -5),
        (2, "unweighted", 0),
        (3, None, 0),
    ]
    df = with_conflicting_columns(
        create_small_df(spark, rows, DOC_SIZES_SCHEMA), "Slot"
    )

    schedule_df = mix_sources(df, MixTarget({"a": 1, "absent": 5}), block_size=1)

    assert collect_sorted_rows(schedule_df, "source", "slot", "selected", "row") == [
        (None, None, False, "mine"),
        *[("a", slot, True, "mine") for slot in range(3)],
        ("unweighted", None, False, "mine"),
    ]
    assert collect_sorted_rows(
        select_mixed_documents(df, MixTarget({"a": 1}))
    ) == collect_sorted_rows(df.where("source = 'a'"))


def test_balanced_target_keeps_small_sources_in_full_and_pools_the_smallest(spark):
    sizes = {"huge": 6000, "large": 2500, "small": 1000, "tiny": 300, None: 200}
    df = create_small_df(
        spark,
        [(0, source, size - 1) for source, size in sizes.items()],
        DOC_SIZES_SCHEMA,
    )

    target = build_balanced_target(df, keep=0.5, max_sources=3)

    assert target == MixTarget(
        {"huge": 35_000, "large": 35_000, "small": 20_000, None: 10_000}, 5000
    )


def test_mixed_documents_are_returned_in_schedule_order(corpus):
    target = build_balanced_target(corpus, keep=0.5)

    mixed_ids = [
        row.doc_id
        for row in select_mixed_documents(corpus, target, block_size=50).collect()
    ]

    doc_starts_df = mix_sources(corpus, target, block_size=50).where(
        "selected AND doc_offset = 0"
    )
    assert mixed_ids == [
        row[2]
        for row in collect_sorted_rows(doc_starts_df, "slot", "block_offset", "doc_id")
    ]
    assert 400 < len(mixed_ids) < 550


def test_empty_input_returns_empty_schedule(spark):
    empty_df = create_small_df(spark, [], DOC_SIZES_SCHEMA)

    assert mix_sources(empty_df, build_balanced_target(empty_df)).count() == 0


def test_source_schedule_query_uses_only_builtin_functions(spark, tiny_data):
    schedule_df = queries.source_schedule(spark, tiny_data)

    assert schedule_df.where("doc_offset = 0").count() == 200
    assert not re.search(
        "Python|Arrow|ExistingRDD|SinglePartition", physical_plan(schedule_df)
    )
