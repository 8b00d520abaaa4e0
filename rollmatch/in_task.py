"""Helpers for the few steps that run Python code on Spark executors."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BATCH_ROWS = 10_000


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition, holding one Arrow batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_arrow_batches(
    rows: Iterable[tuple], column_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Convert rows of 64-bit integers to Arrow record batches."""
    rows = iter(rows)
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], list(column_names)
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


register_pickle_by_value(__name__)
