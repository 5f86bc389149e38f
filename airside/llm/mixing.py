"""Interleave sources by target weights with proportionate-fair scheduling (Pfair, Baruah et al. 1996).

Each source's documents are concatenated in random order into a *stream*, which is split into fixed-size blocks.
Block ``j`` of a stream with share ``w`` is released at slot ``floor(j / w)`` and is due before ``ceil((j + 1) / w)``.
Each slot goes to the released block with the earliest deadline, which keeps each stream less than one block from its
share in every prefix of the mix. With integer weights the schedule repeats every ``sum(weights)`` slots, so any
block's slot can be computed from a one-period lookup table without a global sort.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    shiftright,
    struct,
)

from airside.functions.constants import typed_literal
from airside.functions.randomness import DEFAULT_SEED, random_bits
from airside.session import shuffle_partitions

BLOCK_SIZE = 4096
# One period of the schedule is sent to every task as a literal, so the sum of the weights is capped.
MAX_PERIOD = 1_000_000
_SCHEDULE_COLUMNS = (
    "block",
    "release",
    "deadline",
    "slot",
    "block_offset",
    "doc_offset",
    "length",
    "selected",
)


@dataclass(frozen=True)
class MixTarget:
    """Integer mixing weights by source. The key None pools all unlisted and null sources.

    The mix ends after ``size`` units or, if no size is given, as soon as any stream is exhausted. A stream that is
    exhausted earlier leaves its slots empty; documents are never repeated.
    """

    weights: Mapping[str | None, int]
    size: int | None = None


def assign_period_slots(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each stream's blocks in one period. Deadline ties go to the lower stream index."""
    period = sum(weights)
    blocks_by_release = defaultdict(list)
    for stream, weight in enumerate(weights):
        for block in range(weight):
            blocks_by_release[block * period // weight].append(
                (-(-(block + 1) * period // weight), stream)
            )
    slots, ready_queue = [[] for _ in weights], []
    for slot in range(period):
        for block in blocks_by_release.pop(slot, ()):
            heapq.heappush(ready_queue, block)
        slots[heapq.heappop(ready_queue)[1]].append(slot)
    return slots


def _document_units(size: Column | str) -> Column:
    """Return a document's length in its stream: its size (0 if null or negative) plus one end-of-document marker."""
    return greatest(size, lit(0)).cast("long") + 1


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def build_balanced_target(
    documents: DataFrame,
    keep: float = 0.8,
    size: Column | str = "n_chars",
    max_sources: int = 1000,
) -> MixTarget:
    """Build a target that retains the fraction ``keep`` of the corpus, with weights as even as source sizes allow.

    Small sources are included in full and large ones are capped at a common size. Sources beyond the largest
    ``max_sources`` are pooled into one stream. Weights are rounded up to parts per 100,000.
    """
    totals = documents.groupBy("source").agg(
        F.sum(_document_units(size)).alias("units")
    )
    total_units = totals.agg(F.sum("units")).first()[0] or 0
    sizes = dict(
        totals.dropna().orderBy(desc("units"), "source").limit(max_sources).collect()
    )
    sizes[None] = total_units - sum(sizes.values())
    budget = remaining = math.ceil(total_units * keep)
    weights = {}
    for source in sorted(sizes, key=sizes.get):
        allocated = min(sizes[source], remaining // (len(sizes) - len(weights)))
        weights[source], remaining = (
            math.ceil(allocated * 100_000 / (budget or 1)),
            remaining - allocated,
        )
    return MixTarget(weights, budget)


def _with_stream_offsets(df: DataFrame, totals: Sequence[int]) -> DataFrame:
    """Add ``offset``, the cumulative units of the preceding rows in the stream, ordered by ``draw``.

    Each stream is range-partitioned on ``draw``, in proportion to its share of the corpus. Only the range totals
    are summed across tasks, so a dominant source does not cause skew.
    """
    target_ranges = 4 * shuffle_partitions(df.sparkSession)
    n_ranges = [
        math.ceil(target_ranges * total / (sum(totals) or 1)) for total in totals
    ]
    fraction = shiftright("draw", 11) / float(1 << 53) + 0.5
    bucketed = df.withColumn(
        "range",
        (fraction * typed_literal(n_ranges, "array<int>")[col("stream")]).cast("int"),
    )
    # Safe to collect: there are at most four ranges per shuffle partition, plus one per stream.
    sizes = {
        row[:2]: row[2]
        for row in bucketed.groupBy("stream", "range").sum("units").collect()
    }
    starts = [
        [0, *accumulate(sizes.get((stream, i), 0) for i in range(n))]
        for stream, n in enumerate(n_ranges)
    ]
    range_start = typed_literal(starts, "array<array<long>>")[col("stream")][
        col("range")
    ]
    window = (
        Window.partitionBy("stream", "range")
        .orderBy("draw", "units")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.withColumn(
        "offset", range_start + F.sum("units").over(window) - col("units")
    )


def _build_schedule(
    documents: DataFrame,
    target: MixTarget,
    size: Column | str,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Compute the schedule columns for :func:`mix_sources`, keeping the input columns in the struct ``row``."""
    if (
        block_size < 1
        or min(target.weights.values(), default=0) < 0
        or sum(target.weights.values()) > MAX_PERIOD
    ):
        raise ValueError(
            f"block_size must be positive; weights must not be negative nor add up to over {MAX_PERIOD}"
        )
    sources = sorted(source for source in target.weights if source is not None)
    stream = coalesce(
        array_position(typed_literal(sources, "array<string>"), col("source")), lit(0)
    ).cast("int")
    df = documents.select(
        struct("*").alias("row"),
        stream.alias("stream"),
        _document_units(size).alias("units"),
        random_bits("mix", seed, "doc_id", _document_units(size)).alias("draw"),
    )
    units_by_stream = dict(df.groupBy("stream").sum("units").collect())
    totals = [units_by_stream.get(stream, 0) for stream in range(len(sources) + 1)]
    weights = [
        target.weights.get(source, 0) if total else 0
        for source, total in zip([None, *sources], totals)
    ]
    period = sum(weights)
    slots = assign_period_slots(weights)

    def first_empty_slot(stream: int) -> int:
        n_periods, remainder = divmod(-(-totals[stream] // block_size), weights[stream])
        return n_periods * period + slots[stream][remainder]

    if target.size is None:
        n_slots = min(
            (
                first_empty_slot(stream)
                for stream, weight in enumerate(weights)
                if weight
            ),
            default=0,
        )
    else:
        n_slots = -(-target.size // block_size)

    offset, block = col("offset"), col("block")
    end = offset + col("units")
    blocks = explode(
        sequence(
            _integer_divide(offset, block_size), _integer_divide(end - 1, block_size)
        )
    )
    weight = nullif(typed_literal(weights, "array<long>")[col("stream")], lit(0))
    slot_in_period = typed_literal(slots, "array<array<int>>")[col("stream")][
        (block % weight).cast("int")
    ]
    slot = _integer_divide(block, weight) * period + slot_in_period
    segment_start = greatest(offset, block * block_size)
    return (
        _with_stream_offsets(df, totals)
        .withColumn("block", blocks)
        .select(
            "row",
            "block",
            _integer_divide(block * period, weight).alias("release"),
            _integer_divide((block + 1) * period + weight - 1, weight).alias(
                "deadline"
            ),
            slot.alias("slot"),
            (segment_start - block * block_size).alias("block_offset"),
            (segment_start - offset).alias("doc_offset"),
            (least(end, (block + 1) * block_size) - segment_start).alias("length"),
            coalesce(slot < n_slots, lit(False)).alias("selected"),
        )
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget,
    size: Column | str = "n_chars",
    block_size: int = BLOCK_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the full schedule: one row for each block that a document overlaps, with the document's columns.

    Each row places ``length`` units of the document, starting at ``doc_offset``, at ``block_offset`` in block number
    ``block`` of its stream. The block is assigned a ``slot`` with ``release <= slot < deadline``, and is
    ``selected`` if that slot is before the end of the mix. Existing columns with these names are replaced.

    ``size`` is the document length in characters or tokens; null and negative sizes count as 0. Duplicate rows are
    placed consecutively. A source with no weight gets null slots, and the weight of a source with no documents
    is redistributed among the rest.
    """
    input_columns = [
        name for name in documents.columns if name.lower() not in _SCHEDULE_COLUMNS
    ]
    schedule = _build_schedule(documents, target, size, block_size, seed)
    return schedule.select(
        *[col("row")[name].alias(name) for name in input_columns], *_SCHEDULE_COLUMNS
    )


def select_mixed_documents(
    documents: DataFrame,
    target: MixTarget,
    size: Column | str = "n_chars",
    block_size: int = BLOCK_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the documents that start in a block selected by :func:`mix_sources`, whole, unchanged and in mix order."""
    first_segments = _build_schedule(documents, target, size, block_size, seed).where(
        "selected AND doc_offset = 0"
    )
    return first_segments.orderBy("slot", "block_offset").select("row.*")
