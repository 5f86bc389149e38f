"""Tests for sharding with consistent hashing."""

import re
from collections import Counter

import pytest

from airside.llm import queries
from airside.llm.sharding import assign_shards, assign_slots, write_shards
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import physical_plan, read_rows, collect_sorted_rows


def test_slots_are_assigned_in_proportion_to_shard_weight():
    assert set(Counter(assign_slots(range(64))).values()) == {1024, 1025}
    assert Counter(assign_slots([7, 3, 7, 7], size=101)) == {3: 26, 7: 75}
    assert assign_slots([5, 1, 9], size=101) == assign_slots([9, 5, 1], size=101)


def test_removing_shard_reassigns_few_slots_from_other_shards():
    before = assign_slots(range(50))
    after = assign_slots([shard for shard in range(50) if shard != 20])

    assert sum(old not in (new, 20) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([1], 100), ([], 101), (range(9), 7), ([1], 2**31 - 1)]
)
def test_assign_slots_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        assign_slots(shards, size)


def test_assigns_shards_by_slot_without_shuffle_or_python_udf(spark):
    ids = [*range(3000), 5, None, None]
    docs_df = with_conflicting_columns(
        documents(spark, [None] * len(ids), ids), "Slot", "shard"
    )

    sharded_df = assign_shards(docs_df, range(4), size=101)

    shard_by_slot = assign_slots(range(4), size=101)
    rows = collect_sorted_rows(sharded_df, "doc_id", "slot", "shard", "row")
    assert len(rows) == len(ids) and len(set(rows)) == 3001
    assert all(
        shard_by_slot[slot] == shard and passthrough == "mine"
        for _, slot, shard, passthrough in rows
    )
    assert all(650 < size < 850 for size in Counter(row[2] for row in rows).values())
    assert not re.search(
        r"\bExchange|Python|Arrow|ExistingRDD", physical_plan(sharded_df)
    )


def test_shards_contain_each_document_exactly_once(spark, tiny_data, tmp_path):
    sharded_df = queries.document_shards(
        spark, tiny_data, n_shards=3, output=str(tmp_path)
    )

    expected = [
        (row["doc_id"], row["text"]) for row in read_rows(tiny_data, "documents")
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sorted(expected)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), range(3)), str(tmp_path)
        ).count()
        == 0
    )
