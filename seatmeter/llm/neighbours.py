"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard of vectors.

A few levels of vantage points partition the space into regions, and each region's vectors are distributed across trees
of bounded size. A query first searches the trees of its home region. Using the neighbours found there as a bound, it
then searches only the other regions that the triangle inequality cannot prune.

Each tree and each block of queries is serialized as one row. A task holds a group of query blocks (a "panel") in memory
and streams a subset of one region's trees (a "lane"). The numbers of panels and lanes scale with the region's load.
Neighbours found in one tree prune the search of the next, and a task emits only the top k per query for its whole lane.
The regions are broadcast; the trees and queries are not.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from seatmeter.llm.arrays import group_indices_by_label
from seatmeter.llm.tasks import (
    Results,
    Batches,
    apply_arrow_function,
    batch_by_size,
    map_shards,
    map_batches,
    required_shards,
    share,
    shuffle_partitions,
    stored,
)
from seatmeter.llm.vantage_tree import Nearest, Regions, VantageTree, pad_or_truncate
from seatmeter.session import create_local_dataframe

# Sizes are measured in vector components, so they bound memory regardless of dimensionality.
VALUES_PER_TREE = 2**18
NUMBERS_PER_QUERY_BLOCK = 2**16
VALUES_IN_SAMPLE = 2**23
BLOCKS_PER_PANEL = 128
TREES_PER_LANE = 64
RELAXATION = 2.0

_FEWEST_SAMPLED_PER_REGION = 16
_MOST_SAMPLED_PER_REGION = 128
_MAX_REGIONS = 2**13
# Sentinel region id of the index row that stores the regions instead of a tree.
_TOP = -1
# Each row is a tree or a block of queries. For queries, radii holds each query's search radius.
_BLOCK_SCHEMA = (
    "region int, number long, dimensions int, ids binary, points binary, radii binary"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VantageIndex:
    """A nearest-neighbour vector index. ``trees`` is an ordinary DataFrame that can be saved and reloaded.

    Input vectors need ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows with a null id are skipped,
    as are vectors that are null, empty or all zero, or that contain a null or non-finite value. Only vectors of the
    same dimensionality are compared. Duplicate rows are not removed.
    """

    trees: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        numbers_per_tree: int = VALUES_PER_TREE,
        max_sample_values: int = VALUES_IN_SAMPLE,
    ) -> Self:
        """Index all valid vectors, fitting the regions on a sample of at most ``max_sample_values`` components."""
        spark = vectors.sparkSession
        valid_df = _filter_valid_vectors(vectors)
        regions = _fit_regions(valid_df, numbers_per_tree, max_sample_values)
        region_col = apply_arrow_function(
            partial(_assign_regions, regions=share(spark, regions)),
            "int",
            col("embedding"),
        )
        # Materialize the row ids so that a retried task assigns vectors to the same shards.
        assigned_df = stored(
            valid_df.withColumns(
                {"region": region_col, "row": monotonically_increasing_id()}
            ),
            "vectors",
        )
        shard_ranges, n_trees = [], 0
        for region, n_values in sorted(
            assigned_df.groupBy("region").agg(F.sum(size("embedding"))).collect()
        ):
            shard_ranges.append(
                (region, n_trees, required_shards(n_values, numbers_per_tree))
            )
            n_trees += shard_ranges[-1][-1]
        sharded_df = assigned_df.join(
            broadcast(
                create_local_dataframe(
                    spark, shard_ranges, "region int, first int, trees int"
                )
            ),
            "region",
        )
        sharded_df = sharded_df.withColumn(
            "shard", col("first") + pmod(xxhash64("row"), "trees")
        )
        trees_df = map_shards(
            sharded_df.drop("trees"),
            max(n_trees, 1),
            _build_trees,
            _BLOCK_SCHEMA,
            ["vec_id", "row"],
        )
        regions_row = (
            _TOP,
            0,
            regions.points.shape[1],
            b"",
            regions.points.tobytes(),
            regions.radii.tobytes(),
        )
        return cls(
            stored(
                trees_df.union(
                    create_local_dataframe(spark, [regions_row], _BLOCK_SCHEMA)
                ),
                "trees",
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relaxation: float = RELAXATION,
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return up to ``k`` neighbours per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` (distance).

        The search is exact when ``relaxation`` is 1. A larger factor prunes more regions and subtrees, and the distance
        at each rank is then at most that factor times the true neighbour's. Scores are always exact, and ties go to the
        smaller id. Queries are deduplicated by id, keeping the smallest vector. An empty index or empty ``queries``
        returns no rows, and matches whose distance overflows a double are omitted.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("Both k and the relaxation have to be at least 1")
        regions = Regions(
            *_deserialize_blocks(self.trees.filter(col("region") == _TOP).collect())[1:]
        )
        tree_counts = dict(
            self.trees.filter(col("region") != _TOP).groupBy("region").count().collect()
        )
        route_fn = partial(
            _route_queries,
            regions=share(queries.sparkSession, regions),
            k=k,
            relaxation=relaxation,
        )
        search_fn = partial(
            _search_trees, k=k, relaxation=relaxation, skip_own_id=skip_own_id
        )

        def search_regions(df: DataFrame, at_home: bool) -> DataFrame:
            return self._visit(
                df, partial(route_fn, at_home=at_home), search_fn, tree_counts
            )

        deduplicated_df = stored(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding")),
            "queries",
        )
        home_matches_df = _top_k(
            search_regions(
                deduplicated_df.withColumn("reach", lit(np.inf)), at_home=True
            ),
            k,
        )
        if not len(regions.radii):
            return home_matches_df
        home_matches_df = stored(home_matches_df, "neighbours_at_home")
        radii_df = home_matches_df.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS reach"
        )
        bounded_df = stored(
            deduplicated_df.join(radii_df, "vec_id", "left").fillna(np.inf, "reach"),
            "bounded_queries",
        )
        return _top_k(
            home_matches_df.drop("rank").unionByName(
                search_regions(bounded_df, at_home=False)
            ),
            k,
        )

    def recall(
        self, queries: DataFrame, k: int = 10, relaxation: float = RELAXATION
    ) -> float:
        """Return recall@k for this ``relaxation`` against exact search, or 1.0 if there are no exact neighbours."""
        exact_df, approx_df = (
            self.search(queries, k, factor).select("query_id", "vec_id")
            for factor in (1, relaxation)
        )
        joined_df = exact_df.join(
            approx_df.distinct().withColumn("found", lit(1)), exact_df.columns, "left"
        )
        return joined_df.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    def _visit(
        self,
        queries: DataFrame,
        route_fn: Callable,
        search_fn: Callable,
        tree_counts: dict[int, int],
    ) -> DataFrame:
        """Search each query block from ``route_fn`` against all trees in its region. No other trees are shuffled."""
        spark = queries.sparkSession
        query_sizes = dict(
            map_batches(queries, route_fn, "region int, size long")
            .groupBy("region")
            .sum("size")
            .collect()
        )
        costs = {
            region: query_sizes[region] * tree_counts[region]
            for region in sorted(query_sizes.keys() & tree_counts.keys())
        }
        cost_per_task = required_shards(sum(costs.values()), shuffle_partitions(spark))
        grids, n_shards = [], 0
        for region, cost in costs.items():
            n_panels = required_shards(
                query_sizes[region], BLOCKS_PER_PANEL * NUMBERS_PER_QUERY_BLOCK
            )
            lanes_for_parallelism = min(
                round(cost / cost_per_task / n_panels), tree_counts[region]
            )
            n_lanes = max(
                lanes_for_parallelism,
                required_shards(tree_counts[region], TREES_PER_LANE),
            )
            grids.append((region, n_shards, n_panels, n_lanes))
            n_shards += n_panels * n_lanes
        grid_df = broadcast(
            create_local_dataframe(
                spark, grids, "region int, first int, panels int, lanes int"
            )
        )
        blocks_df = map_batches(queries, route_fn, f"{_BLOCK_SCHEMA}, size long").join(
            grid_df, "region"
        )
        blocks_df = blocks_df.withColumns(
            {
                "panel": pmod(xxhash64("number"), "panels"),
                "lane": _explode_range("lanes"),
            }
        )
        trees_df = self.trees.join(grid_df, "region")
        trees_df = trees_df.withColumns(
            {"panel": _explode_range("panels"), "lane": col("number") % col("lanes")}
        )
        sharded_df = blocks_df.unionByName(
            trees_df, allowMissingColumns=True
        ).withColumns(
            {
                "is_tree": isnull("size"),
                "shard": col("first") + col("panel") * col("lanes") + col("lane"),
            }
        )
        return map_shards(
            sharded_df,
            max(n_shards, 1),
            search_fn,
            _MATCH_SCHEMA,
            ["is_tree", "dimensions", "number"],
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark sorts NaN above infinity, so checking the largest magnitude catches all non-finite values.
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return df.filter(
        isnotnull("vec_id")
        & (magnitude > 0)
        & (magnitude < float("inf"))
        & has_no_nulls
    )


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _fit_regions(
    vectors: DataFrame, numbers_per_tree: int, max_sample_values: int
) -> Regions:
    """Fit roughly one region per lane of trees or per task, limited by the sample size."""
    n_vectors, n_values = vectors.agg(count("*"), F.sum(size("embedding"))).first()
    dimensions = required_shards(n_values, max(n_vectors, 1))
    n_trees = required_shards(n_values, numbers_per_tree)
    target_regions = max(
        shuffle_partitions(vectors.sparkSession), 2 * n_trees // TREES_PER_LANE
    )
    n_regions = min(
        target_regions,
        n_trees,
        max_sample_values // dimensions // _FEWEST_SAMPLED_PER_REGION,
        _MAX_REGIONS,
    )
    sample = [np.empty((0, dimensions))]
    levels = max(n_regions, 1).bit_length() - 1
    if levels:
        sample_size = min(
            _MOST_SAMPLED_PER_REGION << levels,
            max_sample_values // dimensions,
            n_vectors,
        )
        sample_table = (
            vectors.sample(sample_size / n_vectors, seed=0)
            .select(F.slice("embedding", 1, dimensions))
            .limit(sample_size)
            .toArrow()
        )
        sample += [
            pad_or_truncate(points, dimensions)
            for _, points in _group_by_dimensions(
                sample_table.column(0).combine_chunks()
            )
        ]
    return Regions.fit(np.vstack(sample), levels)


def _group_by_dimensions(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimensionality."""
    for dimensions, indices in group_indices_by_label(
        vectors.value_lengths().to_numpy()
    ):
        yield indices, vectors.take(indices).flatten().to_numpy().reshape(
            -1, dimensions
        )


def _assign_regions(vectors: pa.ListArray, regions: Broadcast) -> np.ndarray:
    region_ids = np.empty(len(vectors), np.int32)
    for indices, points in _group_by_dimensions(vectors):
        region_ids[indices] = regions.value.homes(points)
    return region_ids


def _serialize_block(
    region: int, number: int, ids: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> dict:
    arrays = {
        "ids": [ids.tobytes()],
        "points": [points.tobytes()],
        "radii": [radii.tobytes()],
    }
    return {
        "region": [region],
        "number": [number],
        "dimensions": [points.shape[1]],
        **arrays,
    }


def _deserialize_blocks(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated ids, points and radii of one or more rows with the same dimensionality."""
    ids, points, radii = (
        b"".join(row[name] for row in rows) for name in VantageTree._fields
    )
    return (
        np.frombuffer(ids, np.int64),
        np.frombuffer(points).reshape(-1, rows[0]["dimensions"]),
        np.frombuffer(radii),
    )


def _build_trees(number: int, vectors: Batches) -> Results:
    shard = pa.concat_batches(list(vectors))
    for indices, points in _group_by_dimensions(shard["embedding"]):
        yield _serialize_block(
            shard["region"][0].as_py(),
            number,
            *VantageTree.build(shard["vec_id"].to_numpy()[indices], points),
        )


def _route_queries(
    queries: pa.RecordBatch,
    regions: Broadcast,
    k: int,
    relaxation: float,
    at_home: bool,
) -> Results:
    """Yield query blocks for the home regions, or else for all others in range. ``size`` includes room for results."""
    for indices, points in _group_by_dimensions(queries["embedding"]):
        ids, radii = (queries[name].to_numpy()[indices] for name in ("vec_id", "reach"))
        query_size = points.shape[1] + 2 * k
        for region, query_indices in _queries_by_region(
            regions.value, points, radii / relaxation, at_home
        ):
            for block in map(
                np.array,
                batch_by_size(
                    query_indices.tolist(),
                    NUMBERS_PER_QUERY_BLOCK // query_size,
                    lambda _: 1,
                ),
            ):
                row = _serialize_block(
                    region, ids[block[0]], ids[block], points[block], radii[block]
                )
                yield row | {"size": [len(block) * query_size]}


def _queries_by_region(
    regions: Regions, points: np.ndarray, radii: np.ndarray, at_home: bool
) -> Iterable[tuple]:
    home_regions = regions.homes(points)
    if at_home:
        return group_indices_by_label(home_regions)
    return (
        (region, indices[home_regions[indices] != region])
        for region, indices in regions.within(points, radii)
    )


def _search_trees(
    _: int, pieces: Batches, k: int, relaxation: float, skip_own_id: bool
) -> Results:
    """Load the shard's query blocks, then search each subsequent tree for all queries of matching dimensionality."""
    search_states: list[Nearest] = []
    rows = (row for batch in pieces for row in batch.to_pylist())
    for (is_tree, dimensions), group in groupby(
        rows, itemgetter("is_tree", "dimensions")
    ):
        if not is_tree:
            for ids, points, radii in map(
                _deserialize_blocks,
                batch_by_size(group, NUMBERS_PER_QUERY_BLOCK, itemgetter("size")),
            ):
                search_states.append(Nearest(ids, points, k, skip_own_id, radii))
            continue
        for tree in (VantageTree(*_deserialize_blocks([row])) for row in group):
            for state in search_states:
                if state.queries.shape[1] == dimensions:
                    tree.search(state, relaxation)
    for state in search_states:
        yield dict(zip(("query_id", "vec_id", "score"), state.found(), strict=True))
