"""Order MinHash: text fingerprints whose similarity decreases as edit distance grows.

Each k-mer (a sequence of k tokens) is tagged with its occurrence number, so repeats are distinct.
Each fingerprint entry takes the first few k-mers of a random permutation, sorts them by position in
the text and hashes that tuple (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing
for the edit distance", 2019). Moving a passage therefore changes entries that plain MinHash would
leave unchanged.

The k-mers are hashed once onto a hash ring, and each entry's permutation traverses the ring from a
different offset, so all entries share a single sort. Everything runs in the JVM, row by row and
without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    col,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rollmatch.functions.arithmetic import prevent_inlining
from rollmatch.llm.columns import let, temp_column_names, clean_text_column

# Matches a word (split up if very long), or one character of a script written without spaces.
WORD_TOKEN_PATTERN = r"[^\s⺀-힯]{1,24}|\S"
CHARACTER_TOKEN_PATTERN = r"(?s)."

ENTRY_HEX_DIGITS = 8

# Each k-mer is packed into one integer for fast sorting: hash in the high bits, position in the low.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _sort_ascending(values: Column) -> Column:
    return prevent_inlining(sort_array(values))


def _pack_hash_and_position(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(
        place.bitwiseAND(_POSITION_MASK)
    )


def _kmer_hashes(tokens: Column, k: int) -> Column:
    """Return one hash per k-mer. Fewer than k tokens, including none, count as a single k-mer."""
    return transform(
        sequence(lit(0), greatest(size(tokens) - k, lit(0))),
        lambda start: xxhash64(*(get(tokens, start + offset) for offset in range(k))),
    )


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeat in a sorted k-mer array with its occurrence number."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        hash_bits = kmer.bitwiseAND(~_POSITION_MASK)

        def matches_previous(offset: Column) -> Column:
            return get(kmers, index - offset) >= hash_bits

        def count_previous(n_bits: int) -> Column:
            return aggregate(
                lit([1 << bit for bit in reversed(range(n_bits))]),
                lit(0),
                lambda acc, stride: when(
                    matches_previous(acc + stride), acc + stride
                ).otherwise(acc),
            )

        occurrence = when(
            matches_previous(lit(8)), count_previous(_POSITION_BITS)
        ).otherwise(count_previous(3))
        rehashed = _pack_hash_and_position(xxhash64(hash_bits, occurrence), kmer)
        return when(matches_previous(lit(1)), rehashed).otherwise(kmer)

    return transform(kmers, rehash_if_repeated)


def _ring_successor_indices(ring: Column, n_entries: int) -> Column:
    """Return the index of the next k-mer on the sorted ring for each evenly spaced offset."""
    spacing = (1 << 64) // n_entries
    starts = array(*(lit(entry * spacing - (1 << 63)) for entry in range(n_entries)))
    bits = sequence(floor(log2(size(ring) + 0.5)).cast("int"), lit(0))

    def binary_search(strides: Column, start: Column) -> Column:
        return aggregate(
            strides,
            lit(0),
            lambda acc, stride: when(
                get(ring, acc + stride - 1) < start, acc + stride
            ).otherwise(acc),
        )

    return let(
        transform(bits, lambda bit: call_function("shiftleft", lit(1), bit)),
        lambda strides: transform(starts, lambda start: binary_search(strides, start)),
    )


def _fingerprint_entry(
    hashes: Column, ring: Column, start_idx: Column, tuple_size: int
) -> Column:
    """Hash the ``tuple_size`` k-mers starting at ``start_idx`` on the ring, in text order."""
    positions = [
        ring[(start_idx + i) % size(ring)].bitwiseAND(_POSITION_MASK)
        for i in range(tuple_size)
    ]
    return aggregate(
        sort_array(array(*positions)),
        lit(0).cast("bigint"),
        lambda acc, position: xxhash64(acc, hashes[position]),
    )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    k: int = 2,
    tuple_size: int = 2,
    n_entries: int = 64,
    token_pattern: str = WORD_TOKEN_PATTERN,
) -> DataFrame:
    """Add ``output_col``, a fingerprint of ``text_col``: ``n_entries`` hashes of 8 hex digits each.

    Edits are measured in tokens, the matches of ``token_pattern``; by default whitespace is only a
    separator. Each entry covers ``tuple_size`` k-mers, wrapping around the ring if the text has
    fewer. Identical texts, and therefore duplicate rows, have identical fingerprints. Null, empty
    and blank texts all share one fingerprint. Repeated k-mers do not tie, because each is tagged
    with its occurrence number. Other columns pass through, and empty input returns an empty result.
    """
    if min(k, tuple_size, n_entries) < 1:
        raise ValueError("k, the tuple size and the number of entries must be positive")
    temp_cols = temp_column_names(docs, "hashes", "kmers", "ring")
    hashes, kmers, ring = map(col, temp_cols)
    token_array = regexp_extract_all(clean_text_column(text_col), lit(token_pattern), 0)
    entries = transform(
        _ring_successor_indices(ring, n_entries),
        lambda start_idx: lpad(
            F.hex(
                shiftrightunsigned(
                    _fingerprint_entry(hashes, ring, start_idx, tuple_size), 32
                )
            ),
            ENTRY_HEX_DIGITS,
            "0",
        ),
    )
    return (
        docs.withColumn(
            temp_cols[0],
            prevent_inlining(let(token_array, lambda tokens: _kmer_hashes(tokens, k))),
        )
        .withColumn(
            temp_cols[1], _sort_ascending(transform(hashes, _pack_hash_and_position))
        )
        .withColumn(temp_cols[2], _sort_ascending(_rehash_repeated_kmers(kmers)))
        .withColumn(output_col, array_join(entries, ""))
        .drop(*temp_cols)
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching entries in two fingerprints, or null if either is null."""

    def match_fraction(left: Column, right: Column) -> Column:
        def entries_match(pos: Column) -> Column:
            return substring(left, pos, ENTRY_HEX_DIGITS) == substring(
                right, pos, ENTRY_HEX_DIGITS
            )

        positions = sequence(lit(1), length(left), lit(ENTRY_HEX_DIGITS))
        return (
            array_size(F.filter(positions, entries_match))
            * ENTRY_HEX_DIGITS
            / length(right)
        )

    # Cast to binary, which unlike a string can be sliced at any offset without scanning from the start.
    return zip_with(
        array(first.cast("binary")), array(second.cast("binary")), match_fraction
    )[0]
