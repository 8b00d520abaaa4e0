"""Count the texts in each MinHash band bucket, using four bytes per hash.

Most buckets contain a single text, so a plain aggregation gains almost nothing from map-side
combining, and its hash table exceeds task memory. Instead, hashes are shuffled as arrays, one per
batch, band and hash range. The number of ranges scales with the input to keep each range small.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollmatch.in_task import register_pickle_by_value

register_pickle_by_value(__name__)

RANGE_HASHES = 250_000

_PACKED_TYPES = {
    "pos": "int",
    "part": "int",
    "hashes": "array<int>",
    "repeated": "array<int>",
    "repeats": "array<int>",
}


def _pack_band_hashes(
    batches: Iterator[pa.RecordBatch], n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into one row per band and hash range.

    ``hashes`` holds the distinct hashes, ``repeated`` those that occur more than once, and
    ``repeats`` the number of extra occurrences of each repeated hash.
    """
    bounds = np.linspace(-(2**31), 2**31, n_ranges + 1).astype(np.int64)
    range_ids = np.arange(n_ranges, dtype=np.int32)

    def split_by_range(values: np.ndarray, hashes: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(hashes, bounds).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values.astype(np.int32))

    for batch in filter(len, batches):
        bands = batch.column(0).flatten().to_numpy().reshape(len(batch), -1).T
        for pos, band in enumerate(bands):
            hashes, counts = np.unique(band, return_counts=True)
            repeated = hashes[counts > 1]
            repeats = counts[counts > 1] - 1
            list_arrays = map(
                split_by_range,
                (hashes, repeated, repeats),
                (hashes, repeated, repeated),
            )
            yield pa.record_batch(
                [np.full_like(range_ids, pos), range_ids, *list_arrays],
                list(_PACKED_TYPES),
            )


def _count_hashes_in_range(packed: pa.Table) -> pa.Table:
    hashes, repeated, repeats = (
        packed[name].combine_chunks().flatten().to_numpy()
        for name in ("hashes", "repeated", "repeats")
    )
    hashes, counts = np.unique(hashes, return_counts=True)
    np.add.at(counts, np.searchsorted(hashes, repeated), repeats)
    shared_hashes = hashes[counts > 1]
    pos = np.full_like(shared_hashes, packed["pos"][0].as_py())
    return pa.table({"pos": pos, "hash": shared_hashes, "count": counts[counts > 1]})


def count_shared_bands(bands: DataFrame, n_texts: int) -> DataFrame:
    """Return each ``hash`` shared by multiple texts in band ``pos``, with the text ``count``.

    ``bands`` must have one row per text and a single column holding its array of band hashes.
    """
    pack_fn = partial(
        _pack_band_hashes, n_ranges=max(math.ceil(n_texts / RANGE_HASHES), 1)
    )
    packed = bands.mapInArrow(pack_fn, ", ".join(map(" ".join, _PACKED_TYPES.items())))
    return packed.groupBy("pos", "part").applyInArrow(
        _count_hashes_in_range, "pos int, hash int, count long"
    )
