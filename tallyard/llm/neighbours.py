"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are encoded as binary codes and sharded by id, so duplicate vectors cannot cause skew. Query
blocks are replicated to every shard, where the multi-index retrieves all codes within a Hamming
radius and the candidates are re-ranked by exact inner product. The radius adapts per query: it
grows until any vector scoring above the current k-th best is very likely to fall within it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyard.llm import hamming_index
from tallyard.llm.hamming_index import (
    CODE_BITS,
    SUBSTRINGS,
    MultiIndex,
    hamming_distances,
    hamming_distance_stats,
    l2_normalize,
)
from tallyard.llm.tasks import (
    Batches,
    Columns,
    group_batches_by_key,
    map_batches,
    shuffle_partitions,
    store,
    with_computed_columns,
)

_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 20
_MIN_MARGIN = 1.0
_TASKS_PER_PARTITION = 16


class NeighbourIndex:
    """An approximate nearest neighbour index over rows of `vec_id` and `embedding`.

    The rotations are learned from at most `sample_rows` vectors. The same sample calibrates the
    radius margin so that a neighbour at the edge of the radius is found with probability
    `edge_recall`; recall is higher for closer neighbours. Each task holds about `shard_values`
    vector components at a time.

    A row is excluded from both queries and results if its id is null, or if its vector is null, is
    all zeros, contains a null or non-finite value, or does not have the most common dimension. Rows
    sharing an id are separate candidates, but are never returned for a query with that id. Other
    columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_rows: int = 4_096,
        edge_recall: float = 0.95,
        shard_values: int = 1 << 21,
        seed: int = 0,
    ) -> None:
        valid_df = _filter_valid_vectors(vectors)
        length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        self._length, self._row_count = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        self._rows_per_shard = max(shard_values // self._length, 1)
        sample_df = (
            self._of_right_length(valid_df)
            .orderBy(xxhash64(lit(seed), "vec_id", "embedding"))
            .limit(sample_rows)
        )
        sample = _to_matrix(
            sample_df.select("embedding").toArrow()["embedding"].combine_chunks(),
            self._length,
        )
        self._projection = hamming_index.learn_projection(sample, seed)
        self._margin = _calibrate_margin(sample, self._projection, edge_recall)
        self._rows = self._coded(valid_df)

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the approximate top `k` per query as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

        `queries` has the same columns as the indexed vectors. Ties are broken by ascending id.
        Duplicate queries are searched once, and different vectors sharing an id are ranked separately.
        A query with fewer than `k` candidates returns them all. The result is empty if the index or
        `queries` is empty.
        """
        return self._top(queries, k, partial(_probe_candidates, margin=self._margin))

    def recall(self, queries: DataFrame, k: int = 20) -> float:
        """Compute the recall@k of `search` against brute-force ground truth."""
        retrieved = (
            self.search(queries, k)
            .select("query_id", "vec_id", lit(1.0).alias("hit"))
            .distinct()
        )
        joined = self._top(queries, k, _all_candidates).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]

    def _of_right_length(self, df: DataFrame) -> DataFrame:
        return df.filter(size("embedding") == self._length)

    def _coded(self, valid_df: DataFrame) -> DataFrame:
        projection = self._projection
        length = self._length

        def encode(embeddings: pa.ListArray) -> Columns:
            return [
                list(
                    hamming_index.encode(
                        l2_normalize(_to_matrix(embeddings, length)), projection
                    )
                )
            ]

        return store(
            with_computed_columns(
                self._of_right_length(valid_df),
                ["embedding"],
                encode,
                "code array<smallint>",
            )
        )

    def _tiles(self, queries: DataFrame) -> DataFrame:
        """Build a `tile` from the rows of each (shard, query block) pair, evenly partitioned and sorted by tile."""
        spark = queries.sparkSession
        n_shards = max(math.ceil(self._row_count / self._rows_per_shard), 1)
        n_blocks = math.ceil(
            max(
                queries.count() / self._rows_per_shard,
                spark.sparkContext.defaultParallelism / n_shards,
            )
        )

        def hash_bucket(n_buckets: int) -> Column:
            return pmod(xxhash64("vec_id"), n_buckets)

        def explode_buckets(n_buckets: int) -> Column:
            return explode(sequence(lit(0), lit(n_buckets - 1)))

        index_df = self._rows.withColumn("shard", hash_bucket(n_shards)).withColumn(
            "block", explode_buckets(n_blocks)
        )
        query_df = queries.withColumn("block", hash_bucket(n_blocks)).withColumn(
            "shard", explode_buckets(n_shards)
        )
        combined = index_df.withColumn("is_query", lit(False)).unionByName(
            query_df.withColumn("is_query", lit(True))
        )
        tile = col("shard") * n_blocks + col("block")
        tiles = combined.withColumns(
            {"tile": tile, "variant": xxhash64("embedding")}
        ).drop("shard", "block")
        n_tasks = min(
            n_shards * n_blocks, _TASKS_PER_PARTITION * shuffle_partitions(spark)
        )
        return tiles.repartitionById(
            n_tasks, pmod("tile", n_tasks).cast("int")
        ).sortWithinPartitions("tile")

    def _top(
        self, queries: DataFrame, k: int, candidates: Callable[..., np.ndarray]
    ) -> DataFrame:
        tiles = self._tiles(self._coded(_filter_valid_vectors(queries).distinct()))
        search = partial(_search_tiles, length=self._length, k=k, candidates=candidates)
        shard_top_k = map_batches(
            tiles, search, "query_id long, variant long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id", "variant").orderBy(
            desc("score"), "vec_id"
        )
        ranked = shard_top_k.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


class _Shard:
    """One shard's ids, vectors and binary codes as NumPy arrays, with their multi-index."""

    def __init__(self, rows: pa.RecordBatch, length: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["embedding"], length)
        self.codes = np.array(_to_matrix(rows["code"], SUBSTRINGS))
        norms = np.linalg.norm(self.vectors, axis=1)
        self.shortest = norms.min()
        self.longest = norms.max()
        self.index = MultiIndex(self.codes)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products row-wise, as a matrix product may round identical rows differently and break ties."""
        return (self.vectors.take(rows, axis=0) * query).sum(axis=1)


def _search_tiles(
    batches: Batches, length: int, k: int, candidates: Callable[..., np.ndarray]
) -> Iterator[Columns]:
    for tile_batches in group_batches_by_key(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.all() or not is_query.any():
            continue
        shard = _Shard(tile.filter(~is_query), length)
        queries = tile.filter(is_query)
        vectors = _to_matrix(queries["embedding"], length)
        codes = np.array(_to_matrix(queries["code"], SUBSTRINGS))
        result_ids, result_scores = [], []
        for query_id, vector, code in zip(queries["vec_id"].to_numpy(), vectors, codes):
            rows = candidates(shard, query_id, vector, code, k)
            ids = shard.ids[rows]
            scores = shard.scores(rows, vector)
            top_k = np.flatnonzero(scores >= _kth_largest(scores, k))
            top_k = top_k[np.lexsort((ids[top_k], -scores[top_k]))[:k]]
            result_ids.append(ids[top_k])
            result_scores.append(scores[top_k])
        query_keys = queries.select(["vec_id", "variant"]).take(
            np.repeat(range(len(queries)), list(map(len, result_ids)))
        )
        yield *query_keys.columns, np.concatenate(result_ids), np.concatenate(
            result_scores
        )


def _probe_candidates(
    shard: _Shard,
    query_id: int,
    vector: np.ndarray,
    code: np.ndarray,
    k: int,
    margin: float,
) -> np.ndarray:
    ball = shard.index.ball_around(code)
    radius = SUBSTRINGS - 1
    norm = np.linalg.norm(vector)
    while True:
        rows = ball.within(radius)
        rows = rows[shard.ids[rows] != query_id]
        kth_score = _kth_largest(shard.scores(rows, vector), k)
        mean, stddev = hamming_distance_stats(
            kth_score / norm / (shard.longest if kth_score > 0 else shard.shortest)
        )
        required_radius = min(
            CODE_BITS, math.ceil(np.nan_to_num(mean + margin * stddev, nan=CODE_BITS))
        )
        if radius >= required_radius:
            return rows
        # Grow in small steps, because finding a better neighbour reduces the required radius.
        radius = min(
            required_radius, radius + (SUBSTRINGS if len(rows) < k else SUBSTRINGS // 2)
        )


def _all_candidates(shard: _Shard, query_id: int, *_: object) -> np.ndarray:
    return np.flatnonzero(shard.ids != query_id)


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def _calibrate_margin(
    sample: np.ndarray, projection: np.ndarray, edge_recall: float
) -> float:
    """Estimate the radius margin from the Hamming distance z-scores of true neighbours in the sample."""
    unit_vectors = l2_normalize(sample)
    codes = hamming_index.encode(unit_vectors, projection)
    z_scores = [[_MIN_MARGIN]]
    for query_index, cosines in enumerate(
        unit_vectors[:_CALIBRATION_QUERIES] @ unit_vectors.T
    ):
        nearest = np.argsort(-cosines)[1 : _CALIBRATION_NEIGHBOURS + 1]
        mean, stddev = hamming_distance_stats(cosines[nearest])
        z_scores.append(
            (hamming_distances(codes[nearest], codes[query_index]) - mean) / stddev
        )
    return max(float(np.quantile(np.concatenate(z_scores), edge_recall)), _MIN_MARGIN)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists("embedding", isnull)
    )
    return df.filter(
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)
