"""Exact and approximate nearest-neighbour joins by Euclidean distance.

Candidates are partitioned into cells around k-means centroids, and any cell too large for a task is split
recursively. The centroids, one per thousands of candidates, are serialized with the tasks that assign points to
cells. Queries and indexed points are cogrouped by cell, both as compressed blocks.

A search first probes each query's home cell, which bounds its k-th distance. It then probes other cells that this
bound cannot prune (Lu et al. 2012), scanning only the groups of points within the bound:

* The approximate search probes a bounded number of cells, so its cost grows with the number of
  queries rather than with queries times candidates.
* The exact search probes them all. Its cells are large, so that a query is shuffled once for many such groups.

Points are rows with a unique ``id`` and a ``vector``; candidates also have an integer ``label``.
"""

import math
import threading
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    rint,
    row_number,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from airside.functions.randomness import random_below, random_fraction
from airside.operators import cell_tasks, point_blocks
from airside.operators.joins import Lookup
from airside.operators.point_blocks import POINTS_PER_BLOCK, BLOCK_SCHEMA
from airside.operators.reshape import union_all
from airside.operators.vector_blocks import TIE_DECIMALS
from airside.sources.tables import read_settings, save_settings, save_table
from airside.sources.workspace import (
    ScratchParts,
    materialize,
    release_shuffles,
    scratch_folder,
)

_SAMPLE_ROWS_PER_CENTRE = 32
# Every round reshuffles the indexed points, so the round size grows with the index to limit the number of rounds.
_MEMBERS_PER_ROUND_QUERY = 24
# An exact search runs fewer queries per round when they probe more than this many cells on average.
_PROBES_PER_ROUND_QUERY = 24
# An index with fewer cells shuffles too little to justify a garbage collection or waiting for the lock.
_LARGE_INDEX_CELLS = 128
# A large index is processed in this many chunks, so that only one chunk is duplicated on disk at a time.
_N_SEARCH_CHUNKS = 4
# Below this many indexed points, a search shuffles them all at once.
_MIN_MEMBERS_FOR_CHUNKED_SEARCH = 2_000_000

# Searches of large indexes run sequentially, so that only one has its probes on disk at a time.
_large_search_lock = threading.Lock()


@dataclass(frozen=True)
class CellSizes:
    """Limits on the amount of data per task.

    A cell is split into at most ``fanout`` subcells of about ``target`` points, until none has more than
    ``largest``. A task handles about ``visitors`` queries for one cell; more are split across tasks. Queries probe
    other cells in rounds of about ``wave`` queries, or more in a very large index, with one round on disk at a time.
    """

    target: int = 4096
    largest: int = 32_768
    fanout: int = 512
    visitors: int = 65_536
    wave: int = 1_000_000


DEFAULT_SIZES = CellSizes()
EXACT_SIZES = CellSizes(target=16_384, largest=131_072)


def _pack_points(
    points: DataFrame, payload: Column | str, cell: Column | str
) -> DataFrame:
    return points.select(col("id").cast("long"), "vector", payload, cell).mapInArrow(
        point_blocks.from_rows, BLOCK_SCHEMA
    )


def _unpack_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.mapInArrow(point_blocks.to_rows, point_blocks.POINT_SCHEMA)


def _count_points(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def _part() -> Column:
    """Return a block's chunk index. A cell's blocks share a chunk, except for the root cell, which holds all points."""
    return random_below(
        lit(_N_SEARCH_CHUNKS), "merge", 0, "cell", when(col("cell") == "", col("id"))
    )


def _top_k_per_group(
    df: DataFrame,
    k: int,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def _select_k_nearest(matches: DataFrame, k: int) -> DataFrame:
    return _top_k_per_group(
        matches, k, ["id"], [rint(col("distance") * 10.0**TIE_DECIMALS), "neighbour_id"]
    )


def _drop_excess_duplicates(blocks: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids of each distinct vector. Only rows with a frequent hash are shuffled."""
    hashed = _unpack_blocks(blocks).withColumn("hash", xxhash64("vector"))
    frequent_hashes = Lookup.of(
        hashed.groupBy("hash").count().where(col("count") > max_copies), ["hash"]
    )
    if not frequent_hashes.n_bytes:
        return blocks
    with_counts = frequent_hashes.attach(hashed, spread_by="id")
    capped = _top_k_per_group(
        with_counts.where(isnotnull("count")), max_copies, ["hash", "vector"], ["id"]
    ).drop("rank")
    return _pack_points(
        with_counts.where(isnull("count")).unionByName(capped), "label", "cell"
    )


def _batch_queries_by_cell(
    query_blocks: DataFrame, index_blocks: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split each cell's queries into batches and replicate the cell's indexed points to every ``batch``.

    Cells without queries are filtered out here, before the shuffle.
    """
    batch_counts = query_blocks.groupBy("cell").agg(
        ceil(F.sum("size") / batch_size).alias("batches")
    )
    batch_lookup = Lookup.of(batch_counts, ["cell"])
    assigned_batch = random_below(col("batches"), "batch", 0, "id")
    all_batches = explode(sequence(lit(0), col("batches") - 1))
    return (
        batch_lookup.attach(query_blocks, spread_by="id")
        .withColumn("batch", assigned_batch)
        .drop("batches"),
        batch_lookup.attach(index_blocks, spread_by="cell")
        .withColumn("batch", all_batches)
        .drop("batches"),
    )


def _salt_cells(points: DataFrame, salted_cells: Lookup, salt: Column) -> DataFrame:
    """Append ``salt`` to the cell key of points in ``salted_cells``. It must be null wherever ``parts`` is null."""
    with_salt = salted_cells.attach(points, spread_by="id").withColumn("part", salt)
    return with_salt.withColumn("cell", concat_ws("#", "cell", "part")).select(
        points.columns
    )


def _split_oversized_cells(
    points: DataFrame, oversized_cells: DataFrame, sizes: CellSizes
) -> DataFrame:
    """Compute the next level of centroids from a bounded sample of each oversized cell."""
    n_subcells = least(ceil(col("count") / sizes.target), lit(sizes.fanout))
    sample = (
        Lookup.of(oversized_cells, ["cell"])
        .attach(points, spread_by="id")
        .withColumns(
            {"parts": n_subcells, "draw": random_fraction("centres", 0, "cell", "id")}
        )
        .where(col("draw") * col("count") < col("parts") * _SAMPLE_ROWS_PER_CENTRE)
        .select("cell", "parts", "draw", "vector")
    )
    return materialize(
        sample.groupBy("cell").applyInArrow(
            cell_tasks.divide, cell_tasks.SUBCELL_SCHEMA
        )
    )


def _divisions(level: DataFrame) -> cell_tasks.CellSplits:
    by_cell = level.toArrow().sort_by("subcell").to_pandas().groupby("cell")
    return {
        cell: (group.subcell.tolist(), np.stack(group.centre))
        for cell, group in by_cell
    }


def _partition_into_cells(
    candidates: DataFrame, max_k: int, sizes: CellSizes, scratch: ScratchParts
) -> tuple[Iterable[DataFrame], list[DataFrame], Lookup | None]:
    """Return the blocks in chunks of whole cells (consume sequentially), the centroid levels and the salted cells."""

    def iter_chunks() -> Iterable[DataFrame]:
        if n_cells < _LARGE_INDEX_CELLS:
            yield scratch.rows
            return
        for chunk in scratch.drain():
            yield chunk
            release_shuffles(candidates.sparkSession)

    stored, levels, n_cells, previous_stats = (
        scratch.store([_pack_points(candidates, "label", lit(""))]),
        [],
        0,
        None,
    )
    blocks = _drop_excess_duplicates(stored, max_k)
    if blocks is not stored:
        blocks = scratch.store([blocks])
    while True:
        max_size = sizes.largest if levels else sizes.target
        oversized = (
            blocks.groupBy("cell")
            .agg(F.sum("size").alias("count"))
            .where(col("count") > max_size)
        )
        oversized_stats = oversized.agg(count("*"), F.sum("count")).first()
        if not oversized_stats[0]:
            return iter_chunks(), levels, None
        # If a whole level made no progress, the points are too close to separate, so salt their cells instead.
        if oversized_stats == previous_stats:
            salted_cells = Lookup.of(
                oversized.select(
                    "cell", ceil(col("count") / sizes.target).alias("parts")
                ),
                ["cell"],
            )
            salt = random_below(col("parts"), "part", 0, "id")
            salted_chunks = (
                _pack_points(
                    _salt_cells(_unpack_blocks(chunk), salted_cells, salt),
                    "label",
                    "cell",
                )
                for chunk in iter_chunks()
            )
            return salted_chunks, levels, salted_cells
        level = _split_oversized_cells(_unpack_blocks(blocks), oversized, sizes)
        splits = _divisions(level)
        n_cells += sum(len(subcells) for subcells, _ in splits.values())
        assign_subcells = partial(cell_tasks.send_home, splits, {}, POINTS_PER_BLOCK)
        blocks = scratch.store(
            chunk.mapInArrow(assign_subcells, BLOCK_SCHEMA) for chunk in iter_chunks()
        )
        levels = [*levels, level]
        previous_stats = oversized_stats


def _compact_blocks(
    spark: SparkSession, chunks: Iterable[DataFrame], path: str | None
) -> DataFrame:
    """Compact each cell into as few blocks as possible. Write them to ``path`` if given, otherwise checkpoint them."""

    def compact(chunk: DataFrame) -> DataFrame:
        return chunk.groupBy("cell").applyInArrow(point_blocks.merge, BLOCK_SCHEMA)

    if path is None:
        return union_all([materialize(compact(chunk)) for chunk in chunks])
    for chunk_index, chunk in enumerate(chunks):
        compact(chunk).write.parquet(
            path, mode="append" if chunk_index else "overwrite"
        )
    return spark.read.schema(BLOCK_SCHEMA).parquet(path)


@dataclass(frozen=True)
class NeighbourIndex:
    """An index for up to ``max_k`` neighbours: candidates partitioned into cells, and the centroids of each level.

    An oversized cell that cannot be split is salted by point id. ``dealt`` lists the salted cells.
    ``folder`` is where the indexed points were written during the build, if anywhere.
    """

    blocks: DataFrame
    levels: Sequence[DataFrame]
    max_k: int
    sizes: CellSizes = DEFAULT_SIZES
    dealt: Lookup | None = None
    folder: str | None = None

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        max_k: int,
        sizes: CellSizes = DEFAULT_SIZES,
        folder: str | None = None,
    ) -> "NeighbourIndex":
        """Build an index of the candidates. Passing the ``folder`` it will be saved in avoids copying its points.

        Ties go to the smaller id, so among identical vectors only the ``max_k`` smallest ids can ever be
        returned. Dropping the rest does not affect results and prevents duplicates from skewing one cell.
        """
        spark = candidates.sparkSession
        with ScratchParts(spark, _part(), _N_SEARCH_CHUNKS) as scratch:
            chunks, levels, salted_cells = _partition_into_cells(
                candidates, max_k, sizes, scratch
            )
            return cls(
                _compact_blocks(spark, chunks, folder and f"{folder}/members"),
                levels,
                max_k,
                sizes,
                salted_cells,
                folder,
            )

    @property
    def members(self) -> DataFrame:
        """The indexed points, each with its ``cell``."""
        return _unpack_blocks(self.blocks)

    def approximate(
        self, queries: DataFrame, k: int, n_probes: int | None = None
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its home cell and the ``n_probes`` cells nearest by centroid.

        Returns ``id``, ``neighbour_id``, its ``label``, the true ``distance`` and a 1-based ``rank``. No
        cell is empty, so probing at least ``k`` cells finds ``k`` neighbours if there are that many.
        ``n_probes`` defaults to :meth:`thorough_probes`.
        """
        return self._search(queries, k, max(n_probes or self.thorough_probes(), k))

    def thorough_probes(self) -> int:
        """Return a probe count that gives high recall. Indexes with more cells or levels need more probes."""
        return (
            math.ceil(1.5 * math.sqrt(self.levels[0].count())) * len(self.levels)
            if self.levels
            else 1
        )

    def exact(self, queries: DataFrame, k: int) -> DataFrame:
        """Find each query's exact ``k`` nearest neighbours, with the same output schema as :meth:`approximate`.

        Distances that agree to nine decimals are ties, which go to the smaller ``neighbour_id``.
        """
        return self._search(queries, k, None)

    def _search(self, queries: DataFrame, k: int, n_probes: int | None) -> DataFrame:
        if not 1 <= k <= self.max_k:
            raise ValueError(
                f"This index finds between 1 and {self.max_k} neighbours, not {k}"
            )
        query_blocks = _pack_points(queries, lit(float("inf")), lit(""))
        if not self.levels:
            return _select_k_nearest(self._visit(materialize(query_blocks), k), k)
        with _large_search_lock if self._is_large else nullcontext(), scratch_folder(
            queries.sparkSession
        ) as scratch_dir:
            matches = self._matches(query_blocks, k, n_probes, scratch_dir)
        return _select_k_nearest(matches, k)

    def _matches(
        self, query_blocks: DataFrame, k: int, n_probes: int | None, scratch_dir: str
    ) -> DataFrame:
        """Return each query's nearest neighbours in its home cell, plus points at least as near from other cells."""
        salt_counts = dict(self.dealt.rows.collect()) if self.dealt else {}
        routing_args = (
            self._divisions,
            salt_counts,
            min(POINTS_PER_BLOCK, self.sizes.visitors),
        )
        home_queries = save_table(
            query_blocks.mapInArrow(
                partial(cell_tasks.send_home, *routing_args), BLOCK_SCHEMA
            ),
            f"{scratch_dir}/homes",
        )
        home_results = save_table(
            self._visit(home_queries, k, hand_on=True), f"{scratch_dir}/at_home"
        )
        self._release_shuffles()
        bounded_queries = home_results.where(isnotnull("size")).select(
            home_queries.columns
        )
        route_probes = partial(
            cell_tasks.send_on, *routing_args, self._extent, n_probes
        )
        n_rounds = self._waves(home_queries)
        if n_probes is None and self._is_large:
            probe_counts = bounded_queries.mapInArrow(
                partial(cell_tasks.count_visits, *routing_args[:2], self._extent),
                "visits double",
            )
            total_probes = probe_counts.agg(F.sum("visits")).first()[0] or 0
            n_rounds = max(
                n_rounds, self._waves_for(total_probes / _PROBES_PER_ROUND_QUERY)
            )
        matches = [
            materialize(
                home_results.where(isnull("size")).select(
                    "id", "neighbour_id", "label", "distance"
                )
            )
        ]
        for round_index in range(n_rounds):
            probes = bounded_queries.where(
                random_below(lit(n_rounds), "wave", 0, "id") == round_index
            ).mapInArrow(route_probes, BLOCK_SCHEMA)
            saved_probes = save_table(probes, f"{scratch_dir}/visits")
            for in_chunk in self._searched_together:
                matches.append(
                    materialize(
                        replace(self, blocks=self.blocks.where(in_chunk))._visit(
                            saved_probes.where(in_chunk), k
                        )
                    )
                )
                self._release_shuffles()
        return union_all(matches)

    def _waves(self, query_blocks: DataFrame) -> int:
        return self._waves_for(_count_points(query_blocks))

    def _waves_for(self, n_queries: float) -> int:
        if n_queries <= self.sizes.wave:
            return 1
        return math.ceil(
            n_queries
            / max(
                self.sizes.wave, _count_points(self.blocks) / _MEMBERS_PER_ROUND_QUERY
            )
        )

    def _visit(
        self, query_blocks: DataFrame, k: int, hand_on: bool = False
    ) -> DataFrame:
        """Run :func:`cell_tasks.search` on the queries and indexed points of each probed cell."""

        def search_cell(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            return search(query_table, index_table)

        search = partial(cell_tasks.search, k=k, hand_on=hand_on)
        schema = (
            cell_tasks.MATCH_AND_BLOCK_SCHEMA if hand_on else cell_tasks.MATCH_SCHEMA
        )
        # Both sides share a lookup, so re-alias their columns to avoid an ambiguous self-join.
        left, right = (
            side.toDF(*side.columns)
            for side in _batch_queries_by_cell(
                query_blocks, self.blocks, self.sizes.visitors
            )
        )
        return (
            left.groupBy("cell", "batch")
            .cogroup(right.groupBy("cell", "batch"))
            .applyInArrow(search_cell, schema)
        )

    @cached_property
    def _divisions(self) -> cell_tasks.CellSplits:
        return {
            cell: split
            for level in self.levels
            for cell, split in _divisions(level).items()
        }

    @cached_property
    def _searched_together(self) -> list[Column]:
        """Block filters, one for each chunk of cells that a search shuffles at a time."""
        if (
            self._is_large
            and _count_points(self.blocks) >= _MIN_MEMBERS_FOR_CHUNKED_SEARCH
        ):
            return [_part() == chunk_index for chunk_index in range(_N_SEARCH_CHUNKS)]
        return [lit(True)]

    @cached_property
    def _extent(self) -> np.ndarray:
        """The minimum and maximum corners of the indexed points' bounding box."""
        corners = self.blocks.mapInArrow(cell_tasks.corners, "vector array<double>")
        ranges = (
            corners.select(posexplode("vector"))
            .groupBy("pos")
            .agg(F.min("col"), F.max("col"))
        )
        return np.array(sorted(ranges.collect()))[:, 1:].T

    @property
    def _is_large(self) -> bool:
        return (
            sum(len(subcells) for subcells, _ in self._divisions.values())
            >= _LARGE_INDEX_CELLS
        )

    def _release_shuffles(self) -> None:
        if self._is_large:
            release_shuffles(self.blocks.sparkSession)

    def save(self, folder: str) -> None:
        if folder != self.folder:
            save_table(self.blocks, f"{folder}/members")
        if self.dealt:
            save_table(self.dealt.rows, f"{folder}/dealt")
        for depth, level in enumerate(self.levels):
            save_table(level, f"{folder}/level_{depth}")
        layout = {"depth": len(self.levels), "dealt": bool(self.dealt)}
        settings = {**layout, "max_k": self.max_k, "sizes": vars(self.sizes)}
        save_settings(self.blocks.sparkSession, settings, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NeighbourIndex":
        settings = read_settings(spark, folder)
        levels = [
            spark.read.parquet(f"{folder}/level_{depth}")
            for depth in range(settings["depth"])
        ]
        members = spark.read.parquet(f"{folder}/members")
        # Earlier versions saved one row per point.
        blocks = (
            _pack_points(members, "label", "cell")
            if "vector" in members.columns
            else members
        )
        salted_cells = (
            Lookup.of(spark.read.parquet(f"{folder}/dealt"), ["cell"])
            if settings["dealt"]
            else None
        )
        return cls(
            blocks,
            levels,
            settings["max_k"],
            CellSizes(**settings["sizes"]),
            salted_cells,
        )


def majority_vote(neighbours: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return each query's most common neighbour label as ``prediction``, with its ``votes``. Ties go to the lowest."""
    vote_counts = neighbours.groupBy(*keys, "label").agg(
        count("*").cast("int").alias("votes")
    )
    top_label = max_by("label", shiftleft(col("votes").cast("long"), 32) - col("label"))
    return vote_counts.groupBy(*keys).agg(
        top_label.alias("prediction"), F.max("votes").alias("votes")
    )
