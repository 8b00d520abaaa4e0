"""Near-duplicate embedding detection: filter with binary codes, then verify in double precision.

1. Identical vectors are deduplicated, and each distinct vector is quantized into ``binary_codes``
   and correction factors.
2. Random-hyperplane LSH assigns the codes to buckets in several hash tables (Charikar, "Similarity
   Estimation Techniques from Rounding Algorithms", 2002). Bucket size stays stable as the input
   grows, and skewed buckets are split into tiles. This is the largest shuffle, so it carries codes
   instead of full vectors.
3. The cosine similarity of a pair is estimated in the first table where its codes collide. The pair
   is pruned if the upper confidence bound is below the threshold.
4. The vectors of the remaining candidate pairs are fetched once per tile and compared exactly. Each
   tile returns a link count and a component per vector, so pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from rollmatch.in_task import register_pickle_by_value
from rollmatch.llm.binary_codes import Codes, Quantizer, l2_normalize
from rollmatch.llm.columns import id_or_surrogate
from rollmatch.llm.text_arrays import Lists
from rollmatch.operators.components import connected_components
from rollmatch.operators.joins import broadcast_if_small, join_lookup
from rollmatch.session import measure, store, get_partition_count

register_pickle_by_value(__name__)

MIN_COSINE = 0.95
RECALL = 0.999
STANDARD_ERRORS = 4.0

BUCKET_ROWS = 256
TILE_ROWS = 512
# Target codes per task for the tile stages; the session's partition count is the minimum task count.
TASK_CODES = 1 << 18
# Allowed number of hyperplanes per table, so that the bucket key fits in a 32-bit integer.
KEY_BITS = range(4, 32)

_CLASS_KEYS = ["rec_no", "digest"]
_BUCKET_KEYS = ["dimension", "table", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "row", "column"]
_ENCODED_SCHEMA = (
    "rec_no bigint, digest bigint, dimension int, code binary, factors array<float>, "
)
_ENCODED_SCHEMA += "keys array<int>"
_CANDIDATE_SCHEMA = (
    "rec_no bigint, digest bigint, dimension int, table int, key int, row bigint, "
)
_CANDIDATE_SCHEMA += "column bigint, place bigint, partners binary"


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _binary_to_matrix(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), np.uint8).reshape(len(blobs), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return Lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_arrow()


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(roots)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    return roots


@dataclass
class _LshSearch:
    """Parameters and executor-side steps of one LSH search."""

    min_cosine: float
    standard_errors: float
    key_bits: int
    n_tables: int
    seed: int
    _quantizers: dict[int, Quantizer] = field(default_factory=dict)

    def _quantizer(self, dimension: int) -> Quantizer:
        if dimension not in self._quantizers:
            self._quantizers[dimension] = Quantizer(dimension, self.seed)
        return self._quantizers[dimension]

    def _keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        shape = (self.n_tables, unit_vectors.shape[1], self.key_bits)
        hyperplanes = np.random.default_rng([self.seed, *shape]).normal(size=shape)
        powers = 1 << np.arange(self.key_bits, dtype=np.int32)
        return np.stack(
            [(unit_vectors @ planes > 0) @ powers for planes in hyperplanes], axis=1
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in pc.unique(batch["dimension"]).to_pylist():
                rows = batch.filter(pc.equal(batch["dimension"], dimension))
                unit_vectors = l2_normalize(_lists_to_matrix(rows["embedding"]))
                codes = self._quantizer(dimension).encode(unit_vectors)
                yield pa.record_batch(
                    {
                        **{name: rows[name] for name in [*_CLASS_KEYS, "dimension"]},
                        "code": _matrix_to_binary(codes.bits),
                        "factors": _matrix_to_lists(codes.factors),
                        "keys": _matrix_to_lists(self._keys(unit_vectors)),
                    }
                )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows in a tile's candidate pairs, each with a ``partners`` adjacency bitmap."""
        dimension, row, column = (
            tile[name][0].as_py() for name in ("dimension", "row", "column")
        )
        left, right = (
            np.flatnonzero(tile["slice"].to_numpy() == slice_id)
            for slice_id in (row, column)
        )
        codes = Codes(
            _binary_to_matrix(tile["code"]).reshape(len(tile), 2, -1),
            _lists_to_matrix(tile["factors"]),
        )
        quantizer = self._quantizer(dimension)
        sides = (codes.take(left), codes.take(right))
        margins = self.standard_errors * quantizer.standard_errors(
            *sides, self.min_cosine
        )
        is_candidate = quantizer.estimates(*sides) + margins >= self.min_cosine
        left_idx, right_idx = np.nonzero(
            np.triu(is_candidate, 1) if row == column else is_candidate
        )
        pairs = np.stack([left[left_idx], right[right_idx]])
        for keys in _lists_to_matrix(tile["earlier"]).T:
            pairs = pairs[:, keys[pairs[0]] != keys[pairs[1]]]
        candidates = np.flatnonzero(np.bincount(pairs.ravel()))
        adjacency = np.zeros((len(candidates), len(candidates)), bool)
        adjacency[tuple(np.searchsorted(candidates, pairs))] = True
        return (
            tile.select([*_CLASS_KEYS, *_TILE_KEYS])
            .take(candidates)
            .append_column("place", pa.array(np.arange(len(candidates))))
            .append_column(
                "partners", _matrix_to_binary(np.packbits(adjacency, axis=1))
            )
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return each verified candidate with its link count and component ``root`` in this tile."""
        tile = tile.sort_by("place")
        unit_vectors = l2_normalize(_lists_to_matrix(tile["embedding"]))
        is_candidate = np.unpackbits(
            _binary_to_matrix(tile["partners"]), axis=1, count=len(tile)
        ).view(bool)
        is_linked = is_candidate & (unit_vectors @ unit_vectors.T >= self.min_cosine)
        is_linked = is_linked | is_linked.T
        return (
            tile.select(_CLASS_KEYS)
            .append_column("reached", pa.array(is_linked @ tile["copies"].to_numpy()))
            .append_column("root", tile["rec_no"].take(_component_roots(is_linked)))
            .filter(is_linked.any(1))
        )


def plan_lsh_tables(
    n_vectors: int, min_cosine: float, recall: float
) -> tuple[int, int]:
    """Return the hyperplanes per table for small buckets, and the table count for ``recall``."""
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    target_bits = math.ceil(math.log2(max(n_vectors, 1) / BUCKET_ROWS))
    key_bits = min(max(target_bits, KEY_BITS[0]), KEY_BITS[-1])
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** key_bits
    return key_bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _assign_tiles(encoded_df: DataFrame) -> DataFrame:
    """Explode codes across the LSH tables, and split skewed buckets into one tile per slice pair."""
    bucketed_df = encoded_df.selectExpr(
        "*", "posexplode(keys) AS (table, key)"
    ).selectExpr("* EXCEPT (keys)", "slice(keys, 1, table) AS earlier")
    slice_counts_df = bucketed_df.groupBy(_BUCKET_KEYS).agg(
        ceil(count("*") / TILE_ROWS).alias("n_slices")
    )
    skewed_df, (n_skewed,) = measure(slice_counts_df.where("n_slices > 1"), count("*"))
    return (
        bucketed_df.join(broadcast_if_small(skewed_df, n_skewed), _BUCKET_KEYS, "left")
        .fillna({"n_slices": 1})
        .selectExpr("*", "pmod(digest, n_slices) AS slice")
        .selectExpr("*", "explode(sequence(0, n_slices - 1)) AS other")
        .selectExpr(
            "*", "least(slice, other) AS row", "greatest(slice, other) AS column"
        )
        .drop("other", "n_slices")
    )


def _find_links(
    distinct_df: DataFrame, n_distinct: int, search: _LshSearch
) -> DataFrame:
    n_partitions = max(
        get_partition_count(distinct_df.sparkSession),
        n_distinct * search.n_tables // TASK_CODES,
    )
    encoded_df = store(distinct_df.mapInArrow(search.encode, _ENCODED_SCHEMA))
    candidates_df = (
        _assign_tiles(encoded_df)
        .repartition(n_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(
            lambda tile: search.screen(tile.sort_by("digest")), _CANDIDATE_SCHEMA
        )
    )
    links_schema = "rec_no bigint, digest bigint, reached bigint, root bigint"
    return store(
        candidates_df.join(
            distinct_df.select(*_CLASS_KEYS, "copies", "embedding"), _CLASS_KEYS
        )
        .repartition(n_partitions, *_TILE_KEYS)
        .groupBy(_TILE_KEYS)
        .applyInArrow(lambda tile: search.confirm(tile), links_schema)
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    standard_errors: float = STANDARD_ERRORS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine``;
    there are no false positives. A pair exactly at the threshold shares a bucket with probability
    ``recall``, and more similar pairs with higher probability. The upper confidence bound is
    ``standard_errors`` above the estimate; a value of 4 misses 3 in 100,000 pairs at the threshold.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the minimum id in the
    connected component, and ``kept`` is true for the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other. Rows that share
    an id form a single graph node, and a row with a null id gets a surrogate id above 2**62. Other
    columns are ignored, and empty input returns an empty result.
    """
    embedding = col("embedding")
    valid_embedding = when(_is_finite_nonzero(embedding), embedding)
    hashed_df = vectors.select(
        col("vec_id").cast("bigint"),
        id_or_surrogate("vec_id", embedding).alias("own_id"),
        valid_embedding.alias("embedding"),
    ).withColumns({"digest": xxhash64(embedding), "check": xxhash64(lit(1), embedding)})
    distinct_df, (n_distinct,) = measure(
        hashed_df.where(embedding.isNotNull())
        .groupBy("digest", "check", size(embedding).alias("dimension"), embedding)
        .agg(F.min("own_id").alias("rec_no"), count("*").alias("copies")),
        count("*"),
        keep=store,
    )
    lsh_params = plan_lsh_tables(n_distinct, min_cosine, recall)
    links_df = _find_links(
        distinct_df,
        n_distinct,
        _LshSearch(min_cosine, standard_errors, *lsh_params, seed),
    )
    edges_df = links_df.where("rec_no != root").selectExpr(
        "rec_no AS left_id", "root AS right_id"
    )
    lookup_df = (
        distinct_df.join(
            links_df.groupBy(_CLASS_KEYS).agg(F.sum("reached").alias("reached")),
            _CLASS_KEYS,
            "left",
        )
        .join(connected_components(edges_df.distinct()), "rec_no", "left")
        .drop("embedding")
    )
    component_id = coalesce("component_id", "rec_no", "own_id")
    return join_lookup(
        hashed_df.drop("embedding"), lookup_df, ["digest", "check"], "left"
    ).select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(reached, 0) AS n_links"),
        component_id.alias("component_id"),
        (component_id == col("own_id")).alias("kept"),
    )
