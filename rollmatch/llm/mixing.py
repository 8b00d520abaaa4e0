"""Training data mixing that apportions fixed-size token blocks by the Sainte-Laguë method.

Each source's documents are shuffled and concatenated into a token stream, which is repeated up to
the allowed number of passes and split into fixed-size blocks. Each block of the mix is a seat,
allocated to the source with the highest quotient ``target / (2 * seats + 1)``. The method is house
monotone (adding seats never reduces a source's allocation), so each shard takes the next range of
seats and gets integer quotas close to the overall proportions. A source fills its quotas with
consecutive blocks, starting at one chosen by the seed. It therefore completes one pass over its
documents before starting the next, and splits only a few of them.

The plan is a DataFrame with one row per source. Each document's blocks are computed from its
offset, at a cost that is independent of the block size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rollmatch.functions.arithmetic import prevent_inlining
from rollmatch.functions.literals import create_literal_df
from rollmatch.llm.apportionment import water_filling_levels, sainte_lague, capped_share
from rollmatch.llm.columns import (
    count_at_most,
    let,
    temp_column_names,
    clean_text_column,
)
from rollmatch.llm.corpus import partition_by_row_count
from rollmatch.llm.offsets import HashOrderedOffsets
from rollmatch.operators.joins import broadcast_if_small, join_lookup
from rollmatch.operators.sequences import with_row_number
from rollmatch.session import measure, store

# A mapping of source to weight, or an expression over ``source``, ``source_size`` and
# ``source_no``, which is the source's 1-based rank in code point order, with nulls last.
Weights = Mapping[str | None, float] | Column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCKS_PER_TARGET = 256

_SOURCE_PLAN_COLUMNS = ("source_size", "target", "block_tokens", "quotas")


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text counts as 0."""
    return regexp_count(clean_text_column(), lit(WORD_PATTERN)).cast("bigint")


def _compute_source_targets(
    source_sizes: DataFrame, weights: Weights, scale: float, max_repeats: int
) -> DataFrame:
    """Compute each source's token ``target`` and the ``cap`` that ``max_repeats`` puts on it."""
    source_sizes, (n_sources, n_tokens) = measure(
        source_sizes, count("*"), F.sum("source_size"), keep=store
    )
    sorted_sizes = partition_by_row_count(source_sizes, n_sources).orderBy(
        asc_nulls_last("source")
    )
    sources = with_row_number(sorted_sizes, "source_no")
    if isinstance(weights, Mapping):
        weights_df = create_literal_df(
            source_sizes.sparkSession, weights.items(), source="string", votes="double"
        )
        sources = join_lookup(sources, weights_df, ["source"], "left")
        weights = col("votes")
    sources = partition_by_row_count(sources, n_sources).withColumns(
        {
            "votes": zeroifnull(weights.cast("double")),
            "cap": col("source_size") * max_repeats,
        }
    )
    if not sources.where("votes < 0").isEmpty():
        raise ValueError("weights must not be negative")
    (level,) = water_filling_levels(sources, [scale * n_tokens])
    return sources.withColumn("target", capped_share(lit(level)))


def _plan(
    sources: DataFrame, n_shards: int, block_size: int | None, seed: int
) -> DataFrame:
    """Compute each source's block ``quotas`` per shard and their ``bounds`` in its token stream."""
    target = col("target")
    aggregates = (
        count("*"),
        F.sum(target.cast("decimal(38,6)")),
        F.min(nullifzero(target)),
    )
    sources, (n_sources, n_tokens, min_target) = measure(
        sources, *aggregates, keep=store
    )
    block_size = block_size or max(int(min_target // BLOCKS_PER_TARGET), 1)
    n_blocks = round(n_tokens / block_size)
    cumulative_blocks = [
        n_blocks * (shard + 1) // n_shards for shard in range(n_shards)
    ]
    parties = sources.selectExpr(
        "source_no AS party",
        "target AS votes",
        f"(cap + {block_size - 1}) div {block_size} AS cap",
    )
    apportioned = sainte_lague(parties, n_sources, cumulative_blocks).withColumnRenamed(
        "party", "source_no"
    )

    cumulative_seats = array_prepend("seats", lit(0).cast("bigint"))
    blocks_per_pass = expr(f"greatest(source_size div {block_size}, 1)")
    start_offset = pmod(xxhash64(lit(seed), "source"), blocks_per_pass) * block_size
    return (
        partition_by_row_count(sources, n_sources)
        .join(apportioned, "source_no")
        .select(
            "source",
            "source_size",
            "target",
            lit(block_size).cast("bigint").alias("block_tokens"),
            transform(
                "seats", lambda n_seats, shard: n_seats - cumulative_seats[shard]
            ).alias("quotas"),
            transform(
                cumulative_seats,
                lambda n_seats: start_offset + least(n_seats * block_size, "cap"),
            ).alias("bounds"),
        )
    )


def _block_overlaps(
    plan: Column, offset: Column, size: Column, max_repeats: int, n_shards: int
) -> Column:
    """Return a document's overlaps with each shard's blocks, ordered by pass and then position."""

    def find_shard(token_offset: Column) -> Column:
        shard = count_at_most(plan.bounds, token_offset, n_shards + 1) - 1
        return least(greatest(shard, lit(0)), lit(n_shards - 1))

    def get_pass_overlaps(pass_no: Column, start: Column) -> Column:
        return transform(
            sequence(find_shard(start), find_shard(start + size - 1)),
            lambda shard: struct(
                pass_no.alias("pass_no"),
                shard.alias("shard"),
                greatest(plan.bounds[shard] - start, lit(0)).alias("start"),
                least(plan.bounds[shard + 1] - start, size).alias("end"),
            ),
        )

    # The block range starts partway through the first pass, so it may extend into one extra pass.
    passes = F.filter(lit(list(range(max_repeats + 1))), lambda _: size > 0)
    overlaps = transform(
        passes,
        lambda n: let(
            n * plan.source_size + offset, lambda start: get_pass_overlaps(n, start)
        ),
    )
    return F.filter(flatten(overlaps), lambda piece: piece.start < piece.end)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    scale: float = 1.0,
    max_repeats: int = 1,
    n_shards: int = 8,
    block_tokens: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's token allocation in a mix of ``scale`` times the corpus size.

    ``size`` is a document's token count. Any number of sources are mixed in proportion to
    ``weights``, and unlisted sources have weight 0. Each ``target`` is capped at ``max_repeats``
    times its ``source_size``, and the excess is redistributed to the other sources by weight.
    ``quotas`` holds the number of ``block_tokens``-sized blocks that a source contributes to each
    shard; only the block in which it reaches its cap is shorter. Targets are met to within about
    one block. The default block size is the smallest nonzero target divided by
    ``BLOCKS_PER_TARGET``, and at least one token.

    ``taken`` is the number of tokens sampled from a document, and ``pieces`` lists their ranges:
    ``pass_no``, ``shard``, ``start`` and ``end`` (exclusive). Results are deterministic for a given
    seed, regardless of the cluster.

    A null source is treated as a separate source. A null or empty text has size 0 and contributes
    nothing, and a very long one spans multiple blocks. Duplicate rows count as separate documents,
    and tied quotients favour the source that sorts first. Existing columns named like the output
    columns are overwritten and others pass through. Empty input gives an empty result.
    """
    if (
        scale < 0
        or min(max_repeats, n_shards, 1 if block_tokens is None else block_tokens) < 1
    ):
        raise ValueError(
            "the scale must not be negative; repeats, shards and blocks start at 1"
        )
    sized_docs = docs.withColumn(
        "size", prevent_inlining(greatest(size.cast("bigint"), lit(0)))
    )
    source = col("source").cast("string")
    size = col("size")
    offsets = HashOrderedOffsets(
        sized_docs, source, xxhash64(lit(seed), "doc_id", size), size
    )
    sources = _compute_source_targets(
        offsets.totals().toDF("source", "source_size"), weights, scale, max_repeats
    )
    cells_per_row = 2 * n_shards + 12 + zeroifnull(octet_length("source")) / 8
    plans = _plan(sources, n_shards, block_tokens, seed)
    plans, (n_sources, n_cells) = measure(
        plans, count("*"), F.sum(cells_per_row), keep=store
    )
    plans = partition_by_row_count(plans, n_sources * n_shards)
    wrapped_bounds = transform("bounds", lambda bound: try_mod(bound, "source_size"))
    split_points = plans.select("source", explode(wrapped_bounds)).toDF("group", "cut")

    temp_cols = temp_column_names(sized_docs, "plan", "offset")
    plan, offset = map(col, temp_cols)
    plans = broadcast_if_small(plans.select(struct("*").alias(temp_cols[0])), n_cells)
    zero = lit(0).cast("bigint")
    return (
        offsets.with_rough_offsets(temp_cols[1], split_points)
        .join(plans, source.eqNullSafe(plan.source))
        .withColumns({name: plan[name] for name in _SOURCE_PLAN_COLUMNS})
        .withColumn(
            "pieces",
            prevent_inlining(
                _block_overlaps(plan, offset, size, max_repeats, n_shards)
            ),
        )
        .withColumn(
            "taken",
            aggregate("pieces", zero, lambda acc, piece: acc + piece.end - piece.start),
        )
        .drop(*temp_cols)
    )


def extract_mixed_texts(mixed: DataFrame) -> DataFrame:
    """Extract the texts of a mix sized by ``word_count``, one row per contiguous span in each pass.

    A fully sampled document keeps its text, once per pass. Otherwise ``text`` is trimmed to the
    span, preserving the whitespace inside it. Documents that contribute no tokens are dropped.
    """
    pieces = col("pieces")

    def is_span_boundary(before: Column, after: Column) -> Column:
        return ~(
            before.pass_no.eqNullSafe(after.pass_no)
            & before.end.eqNullSafe(after.start)
        )

    first_pieces = F.filter(
        pieces, lambda piece, i: is_span_boundary(get(pieces, i - 1), piece)
    )
    last_pieces = F.filter(
        pieces, lambda piece, i: is_span_boundary(piece, get(pieces, i + 1))
    )
    spans = zip_with(
        first_pieces, last_pieces, lambda first, last: first.withField("end", last.end)
    )
    (span_col,) = temp_column_names(mixed, "stretch")
    start = col(span_col).start
    length = col(span_col).end - col(span_col).start
    words_with_whitespace = regexp_extract_all(
        clean_text_column(), lit(rf"\G\s*+{WORD_PATTERN}"), 0
    )
    excerpt = array_join(
        F.slice(words_with_whitespace, (start + 1).cast("int"), length.cast("int")), ""
    )
    text = when(length < col("size"), regexp_replace(excerpt, r"\A\s+", ""))
    return (
        mixed.withColumn(span_col, explode(spans))
        .withColumns({"text": coalesce(text, "text"), "taken": length})
        .drop(span_col, "pieces")
    )
