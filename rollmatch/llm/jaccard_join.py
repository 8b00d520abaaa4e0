"""Near-duplicate text detection using an exact Jaccard similarity join over parity sketches.

1. Texts with identical shingle sets are deduplicated into one equivalence class.
2. Each class is sketched for its size band, and the segments are joined on their signatures.
   Each class skips as many of its most frequent signatures as the pigeonhole principle allows, so
   boilerplate alone never produces a candidate pair. Most classes have no candidates and stop here.
3. The classes that share a signature are assigned one leader, and all classes with the same leader
   form a *cell*. Every matching pair lies within a cell, and a text is shuffled to a few cells
   instead of once per signature.
4. A task prefilters each cell by Hamming distance, verifies the candidates on their shingles, and
   returns only links that merge two components. The full list of pairs is never materialized.

A cell that is too large for one task is first searched in overlapping slices, which connect a large
cluster of near duplicates in linear time. Members outside the cell's largest component are then
compared with every member, in tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from rollmatch.in_task import splitmix64, register_pickle_by_value
from rollmatch.llm.columns import id_or_surrogate, temp_column_names, clean_text_column
from rollmatch.llm.parity_sketch import ParitySketcher
from rollmatch.llm.text_arrays import Lists, run_starts, iter_slices
from rollmatch.llm.workers import tidy
from rollmatch.operators.components import connected_components
from rollmatch.operators.constraints import find_key_violations
from rollmatch.operators.joins import (
    broadcast_if_small,
    join_lookup,
    with_group_aggregates,
)
from rollmatch.session import measure, store, get_partition_count

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Bounds on task memory: a task holds one bin of signatures or one slice of a cell at a time.
SHINGLES_PER_BIN = 1 << 20
SHINGLES_PER_SLICE = 1 << 20
SLICE_TEXTS = 1_000
# Shingles per task in wide shuffles (about 100 MB of text), if the session has too few partitions.
TASK_SHINGLES = 1 << 24

_CLASS_KEYS = ["digest", "check"]
_CELL_KEYS = ["leader", "band"]
_PROFILE_SCHEMA = (
    "doc_id bigint, rec_no bigint, digest bigint, check bigint, n_shingles bigint, "
)
_PROFILE_SCHEMA += "band bigint, spares array<bigint>"
_BINNED_SCHEMA = "route bigint, bin bigint, tails array<int>, sketches array<bigint>"
# Sentinel sketch key for a signature whose sketches were routed to another task.
_ELSEWHERE = 0


def _hash_shingle_sets(shingle_sets: Lists) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit hashes of each shingle set."""
    rehashed = Lists(splitmix64(shingle_sets.values), shingle_sets.sizes)
    return shingle_sets.reduce(np.add).view(np.int64), rehashed.reduce(np.add).view(
        np.int64
    )


def _profile_texts(
    sketcher: ParitySketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[span] for batch in batches for span in iter_slices(batch["text"])
    ):
        shingle_sets = sketcher.shingle_sets(chunk["text"])
        skip_counts = [[] for _ in range(len(chunk))]
        for sig_batch in sketcher.signatures(shingle_sets):
            for row, skip_count in zip(
                sig_batch.rows.tolist(), sig_batch.spare.tolist()
            ):
                skip_counts[row].append(skip_count)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "rec_no": chunk["rec_no"],
                **dict(zip(_CLASS_KEYS, _hash_shingle_sets(shingle_sets))),
                "n_shingles": shingle_sets.sizes,
                "band": sketcher.band(shingle_sets.sizes),
                "spares": pa.array(skip_counts, pa.list_(pa.int64())),
            }
        )


def _batch_signatures(
    sketcher: ParitySketcher, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a batch's distinct shingle sets and the sketch key of each."""
    seen = set()
    signatures = [np.empty(0, np.uint64)]
    sketch_keys = [np.empty(0, np.int64)]
    for span in iter_slices(texts):
        shingle_sets = sketcher.shingle_sets(texts[span])
        digests, checksums = _hash_shingle_sets(shingle_sets)
        is_new = np.zeros(len(digests), bool)
        for row, class_key in enumerate(zip(digests.tolist(), checksums.tolist())):
            is_new[row] = class_key not in seen
            seen.add(class_key)
        for sig_batch in sketcher.signatures(
            shingle_sets.where(np.repeat(is_new, shingle_sets.sizes))
        ):
            signatures.append(sig_batch.lists.values)
            sketch_keys.append(
                np.repeat(
                    digests[sig_batch.rows] ^ sig_batch.bands, sig_batch.lists.sizes
                )
            )
    return np.concatenate(signatures), np.concatenate(sketch_keys)


def _bin_signatures(
    sketcher: ParitySketcher, n_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack signatures into arrays by batch and bin; a row each would be larger than the corpus.

    A signature that repeats within a batch is already known to be shared. Its sketches are sent to
    a salted partition key and one marker stays in the original bin, so that bin never receives the
    same signature twice from one batch.
    """

    def pack_bins(
        signatures: np.ndarray, sketch_keys: np.ndarray, salt: int
    ) -> pa.RecordBatch:
        bins = ((signatures >> 32) % n_bins).astype(np.min_scalar_type(n_bins))
        order = np.argsort(bins, kind="stable")
        starts = run_starts(bins[order])
        bin_ids = bins[order[starts]].astype(np.int64)
        sizes = np.diff(starts, append=len(order))
        return pa.record_batch(
            {
                "route": (bin_ids + salt) % n_bins,
                "bin": bin_ids,
                "tails": Lists(signatures[order].astype(np.int32), sizes).to_arrow(),
                "sketches": Lists(sketch_keys[order], sizes).to_arrow(),
            }
        )

    for batch in batches:
        signatures, sketch_keys = _batch_signatures(sketcher, batch["text"])
        order = np.argsort(signatures)
        starts = run_starts(signatures[order])
        counts = np.diff(starts, append=len(order))
        is_repeated = np.empty(len(order), bool)
        is_repeated[order] = np.repeat(counts > 1, counts)
        markers = signatures[order[starts[counts > 1]]]
        sentinels = np.full(len(markers), _ELSEWHERE)
        yield pack_bins(
            np.r_[signatures[~is_repeated], markers],
            np.r_[sketch_keys[~is_repeated], sentinels],
            0,
        )
        yield pack_bins(
            signatures[is_repeated],
            sketch_keys[is_repeated],
            int(signatures.sum() % n_bins),
        )


def _filter_shared_signatures(binned: pa.Table) -> pa.Table:
    """Keep the signatures in one ``route`` group that occur in more than one sketch."""
    low_bits, sketch_keys = (
        binned[name].combine_chunks() for name in ("tails", "sketches")
    )
    signatures = np.repeat(binned["bin"].to_numpy() << 32, low_bits.value_lengths())
    signatures |= low_bits.flatten().to_numpy().view(np.uint32)
    order = np.argsort(signatures)
    signatures = signatures[order]
    sketch_keys = sketch_keys.flatten().to_numpy()[order]
    postings = Lists(sketch_keys, np.diff(run_starts(signatures), append=len(order)))
    is_shared = np.repeat(
        postings.reduce(np.minimum) != postings.reduce(np.maximum), postings.sizes
    )
    mask = is_shared & (sketch_keys != _ELSEWHERE)
    return pa.table({"signature": signatures[mask], "sketch": sketch_keys[mask]})


def _tasks_for(rows: DataFrame, n_shingles: int) -> int:
    return max(get_partition_count(rows.sparkSession), n_shingles // TASK_SHINGLES)


def _shared_signatures(
    texts: DataFrame, sketcher: ParitySketcher, n_shingles: int
) -> DataFrame:
    """Return distinct ``(signature, sketch)`` pairs for signatures shared by multiple sketches."""
    n_partitions = _tasks_for(texts, n_shingles)
    n_bins = max(n_shingles // SHINGLES_PER_BIN, 2 * n_partitions)
    # Partition keys depend on batch contents, so sort the rows to keep task retries deterministic.
    return store(
        texts.sortWithinPartitions("rec_no", "text")
        .select("text")
        .mapInArrow(tidy(partial(_bin_signatures, sketcher, n_bins)), _BINNED_SCHEMA)
        .repartition(n_partitions, "route")
        .groupBy("route")
        .applyInArrow(_filter_shared_signatures, "signature bigint, sketch bigint")
        .distinct()
    )


def _cell_members(classes: DataFrame, shared_signatures: DataFrame) -> DataFrame:
    """Return the members of each cell, with the cell size as ``n_members``.

    A signature's leader is the class with the most active (not skipped) signatures, since it is
    likely to lead the other members' remaining signatures too. A pair belongs to the band of its
    larger set, so a signature that occurs only in classes from lower bands is dropped.
    """
    sketches = classes.selectExpr(
        "*", "posexplode(spares) AS (step, spare)"
    ).selectExpr(
        "rec_no",
        "digest ^ (band + step) AS sketch",
        "band + step AS band",
        "step",
        "spare",
    )
    sketch_window = Window.partitionBy("sketch", "rec_no")
    active_signatures = store(
        with_group_aggregates(
            shared_signatures, ["signature"], count("*").alias("holders")
        )
        .join(sketches, "sketch")
        .withColumn(
            "place",
            row_number().over(sketch_window.orderBy(desc("holders"), "signature")),
        )
        .where("place > spare")
        .withColumn(
            "weight", shiftleft(count("*").over(sketch_window), 32) + F.hash("sketch")
        )
        .select("signature", "band", "rec_no", "step", "weight")
    )
    leaders = (
        active_signatures.groupBy("signature", "band")
        .agg(
            max_by("rec_no", "weight").alias("leader"),
            expr("count(*) > 1 AND min(step) = 0 AS has_pair"),
        )
        .where("has_pair")
    )
    members = (
        join_lookup(active_signatures, leaders, ["signature", "band"])
        .select(*_CELL_KEYS, "rec_no")
        .distinct()
    )
    return with_group_aggregates(members, _CELL_KEYS, count("*").alias("n_members"))


def _slice_count(n_texts: Column) -> Column:
    texts_per_slice = greatest(lit(SHINGLES_PER_SLICE) / F.pow(lit(2), "band"), lit(2))
    return ceil(n_texts / least(texts_per_slice, lit(SLICE_TEXTS)))


def _assign_slice(n_texts: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("rec_no", "leader", lit(seed)), _slice_count(n_texts))


def _assign_overlapping_slices(members: DataFrame) -> DataFrame:
    """Hash each member of a large cell to two slices so they overlap; a small cell is one slice."""
    cell_size = col("n_members")
    slice_pair = array_distinct(
        array(_assign_slice(2 * cell_size, 0), _assign_slice(2 * cell_size, 1))
    )
    slice_id = explode(
        when(_slice_count(cell_size) > 1, slice_pair).otherwise(array(lit(0)))
    )
    return members.select(
        *_CELL_KEYS,
        slice_id.alias("row"),
        lit(0).alias("column"),
        lit(True).alias("is_probe"),
        col("rec_no").alias("label"),
        "text",
    )


def _unresolved_members(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members of sliced cells that still span multiple components under ``links``."""
    sliced = members.where(_slice_count(col("n_members")) > 1)
    labelled = store(
        sliced.join(connected_components(links), "rec_no", "left").select(
            *sliced.columns, coalesce("component_id", "rec_no").alias("label")
        )
    )
    largest_components = (
        labelled.groupBy(*_CELL_KEYS, "label")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(F.max(struct("count", "label")).alias("largest"))
    )
    return (
        join_lookup(labelled, largest_components, _CELL_KEYS)
        .withColumn("n_outside", expr("n_members - largest.count"))
        .withColumn("is_outside", expr("label != largest.label"))
        .where("n_outside > 0")
        .drop("largest")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Tile each cell: members outside its largest component (rows) by all members (columns)."""
    n_outside = col("n_outside")
    n_members = col("n_members")

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("is_probe")
        )

    rows, columns = (
        sequence(lit(0), _slice_count(n) - 1) for n in (n_outside, n_members)
    )
    member_tiles = transform(
        rows, lambda row: make_tile(row, _assign_slice(n_members), False)
    )
    probe_tiles = transform(
        columns, lambda column: make_tile(_assign_slice(n_outside), column, True)
    )
    tiles = when(col("is_outside"), concat(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    return members.select(*_CELL_KEYS, inline(tiles), "label", "text")


def _search(placed: DataFrame, sketcher: ParitySketcher, n_shingles: int) -> DataFrame:
    """Return a spanning forest of each slice's or tile's links, as ``left_id`` and ``right_id``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_probe", "descending"), ("label", "ascending")])
        shingle_sets = sketcher.shingle_sets(tile["text"])
        merges = sketcher.merges(
            shingle_sets, tile["label"].to_numpy(), tile["is_probe"].to_numpy().sum()
        )
        edges = np.array(list(merges), np.int64).reshape(-1, 2)
        return pa.table({"left_id": edges[:, 0], "right_id": edges[:, 1]})

    tile_keys = [*_CELL_KEYS, "row", "column"]
    tiles = placed.repartition(_tasks_for(placed, n_shingles), *tile_keys).groupBy(
        tile_keys
    )
    return store(tiles.applyInArrow(search_tile, "left_id bigint, right_id bigint"))


def _find_links(
    texts: DataFrame,
    members: DataFrame,
    sketcher: ParitySketcher,
    has_duplicate_ids: bool,
) -> DataFrame:
    """Return a subset of the links within cells that yields the same connected components."""

    def join_texts(rows: DataFrame, n_rows: int) -> DataFrame:
        joined = texts.join(broadcast_if_small(rows, n_rows), "rec_no")
        # Duplicate rows would all hash to the same slice, so deduplicate them first to avoid skew.
        return joined.distinct() if has_duplicate_ids else joined

    is_sliced = _slice_count(col("n_members")) > 1
    band_size = expr("shiftleft(1L, int(band))")
    members, (n_rows, n_sliced, n_shingles) = measure(
        members, count("*"), count_if(is_sliced), F.sum(band_size), keep=store
    )
    links = _search(
        _assign_overlapping_slices(join_texts(members, n_rows)), sketcher, n_shingles
    )
    if n_sliced == 0:
        return links
    total_tile_shingles = F.sum(2 * band_size * _slice_count(col("n_outside")))
    unresolved, (n_rows, n_shingles) = measure(
        _unresolved_members(members, links), count("*"), total_tile_shingles, keep=store
    )
    return links.union(
        _search(_assign_tiles(join_texts(unresolved, n_rows)), sketcher, n_shingles)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or all its words as one shingle if it has fewer.
    Two texts are linked if their Jaccard similarity is at least ``percent``, and ``component_id``
    is the smallest id in the connected component. No link is missed, but shingles are compared by
    64-bit hashes. Below about 70 percent the sketches lose selectivity and the join slows sharply.

    A null, empty or blank text has no shingles and matches nothing. Texts are never truncated.
    Rows that share an id are treated as one document with the links of all its texts. A row with
    a null id uses a surrogate id above 2**62. Other columns are ignored, and empty input gives an
    empty result.
    """
    sketcher = ParitySketcher(shingle_words, percent)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        id_or_surrogate("doc_id", clean_text_column()).alias("rec_no"),
        clean_text_column().alias("text"),
    )
    profiles = texts.mapInArrow(
        tidy(partial(_profile_texts, sketcher)), _PROFILE_SCHEMA
    )
    profiles, (n_shingles,) = measure(profiles, F.sum("n_shingles"), keep=store)
    classes = store(
        profiles.where("n_shingles > 0")
        .groupBy(*_CLASS_KEYS, "band", "spares")
        .agg(F.min("rec_no").alias("rec_no"))
    )
    members = _cell_members(classes, _shared_signatures(texts, sketcher, n_shingles))
    has_duplicate_ids = not find_key_violations(profiles, ["rec_no"]).isEmpty()
    components = connected_components(
        _find_links(texts, members, sketcher, has_duplicate_ids)
    )
    groups = classes.join(components, "rec_no", "left").select(
        *_CLASS_KEYS, coalesce("component_id", "rec_no").alias("component_id")
    )
    return join_lookup(profiles, groups, _CLASS_KEYS, "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "rec_no").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows with that id and identical text are deduplicated to one.
    """
    groups = find_near_duplicate_groups(
        docs.select(
            id_or_surrogate("doc_id", clean_text_column()).alias("doc_id"), "text"
        ),
        shingle_words,
        percent,
    )
    (key_col,) = temp_column_names(docs, "key")
    is_canonical = expr("bool_or(doc_id = component_id) AS stays")
    id_stats = groups.groupBy(col("doc_id").alias(key_col)).agg(
        is_canonical, count("*").alias("n_rows")
    )
    flagged_ids, (n_flagged, n_repeated) = measure(
        id_stats.where("NOT stays OR n_rows > 1"),
        count("*"),
        count_if("stays"),
        keep=store,
    )
    join_condition = id_or_surrogate("doc_id", clean_text_column()) == col(key_col)
    unflagged_docs = docs.join(
        broadcast_if_small(flagged_ids.select(key_col), n_flagged),
        join_condition,
        "left_anti",
    )
    if n_repeated == 0:
        return unflagged_docs
    repeated_ids = broadcast_if_small(
        flagged_ids.where("stays").select(key_col), n_repeated
    )
    deduplicated_docs = docs.join(
        repeated_ids, join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unflagged_docs.union(deduplicated_docs)
