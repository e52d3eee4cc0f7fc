"""Mix sources to target weights in token blocks, using only built-in Spark functions.

1. Concatenate each source's documents in pseudorandom order and pack them into fixed-length blocks.
2. Sample how many of each output shard's slots go to each source. The sample is multinomial, conditioned on the
   per-source totals: each source gets one ticket per block it contributes, and a global permutation maps tickets to
   slots. Independent sampling would miss the targets and exceed the repetition limit.
3. Number each source's draws across shards and map them to its blocks with a pseudorandom permutation, reseeded for
   each pass. No block repeats until every block has been used once.
4. Join slots to blocks on the block index.

Tokens are words, i.e. runs of characters other than ASCII whitespace. The plan is computed from document sizes alone;
``build_mixed_blocks`` and ``build_mixed_documents`` then join in the text. No task collects all of a source's documents
or the full list of sources, so each host in a crawl can be its own source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnan,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gatewind.llm.rows import deduplicate_by_key, row_hash, unique_column_name
from gatewind.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from gatewind.operators.ordered import add_running_totals
from gatewind.operators.relational import broadcast_if_small, estimated_size_bytes
from gatewind.session import checkpoint

_SWAP_ROUNDS = 32

# Batch size for distributing a source's tickets across tasks.
_BUNDLE_SIZE = 1024


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The output has ``budget`` times the input tokens and uses each at most ``max_passes`` times."""

    budget: float = 1.0
    max_passes: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sources`` holds each source's weight, source_size and target. ``sizes`` has one row per input row. ``pieces`` has
    one row per document span in a block: shard, slot, pass_no, block_offset, first_token and tokens.
    """

    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (tokens sampled) and source for each input row."""
        token_counts = self.pieces.groupBy("row_no").agg(F.sum("tokens").alias("taken"))
        joined = (
            self.sizes.join(self.sources, "pool")
            .join(token_counts.hint("merge"), "row_no", "left")
            .fillna(0, ["taken"])
        )
        return joined.select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a deterministic plan for mixing documents by ``source``, according to ``weights`` (source, weight).

    The budget is split across sources by weight. Each target is capped at ``max_passes`` times the source's size, and
    the excess is redistributed to the other sources. Targets are met to the token, so a source's last block in a pass
    or in the mix may be partial. Null is a valid source, sources without a positive weight are excluded, and multiple
    weights for a source are summed. Duplicate rows count as separate documents. Only doc_id, source and text affect
    what is sampled.
    """
    sort_key = xxhash64(lit(config.seed), "doc_id", "text").alias("draw")
    size = word_count("text").alias("size")
    doc_stats = documents.select(
        _document_key(documents).alias("document"), _source_join_key(), sort_key, size
    )
    sizes = checkpoint(doc_stats.withColumn("row_no", monotonically_increasing_id()))
    sources = checkpoint(_compute_source_targets(sizes, weights, config))
    sources_bytes, total_tickets = sources.agg(
        estimated_size_bytes(repeat("pool", 2)), F.sum("tickets")
    ).first()
    slots = _assign_slots(sources, total_tickets or 1, config)
    pieces = slots.join(
        _pack_into_blocks(sizes, config).hint("merge"), ["pool", "block"]
    )
    num_tokens = least("tokens", col("block_size") - col("block_offset"))
    output_cols = (
        "shard",
        "slot",
        "pass_no",
        "block_offset",
        "row_no",
        "document",
        "size",
        "first_token",
        "tokens",
    )
    pieces = (
        pieces.withColumn("tokens", num_tokens)
        .filter(col("tokens") > 0)
        .select(*output_cols)
    )
    return MixPlan(broadcast_if_small(sources, sources_bytes), sizes, pieces)


def assign_cyclic_weights(documents: DataFrame, max_weight: int = 3) -> DataFrame:
    """Assign weights 1 to ``max_weight`` round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct().withColumn("count", lit(1))
    indexed = _with_prefix_sum(sources, asc_nulls_last("source"), "count", "place")
    return indexed.select("source", (col("place") % max_weight + 1).alias("weight"))


def build_mixed_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the training blocks, with columns shard, slot, source and the ``tokens`` array."""
    piece = struct("shard", "slot", "block_offset", "first_token", "tokens")
    sampled = plan.pieces.groupBy("row_no", "document").agg(
        collect_list(piece).alias("pieces")
    )
    joined = _join_documents(
        documents.select(_document_key(documents).alias("document"), "source", "text"),
        sampled,
        "document",
        plan,
    )
    tokenized = joined.select(
        "source",
        "pieces",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
    )
    span = struct(
        "block_offset",
        _slice_words(col("words"), col("first_token"), col("tokens")).alias("words"),
    )
    by_block = tokenized.select("source", "words", inline("pieces")).groupBy(
        "shard", "slot", "source"
    )
    return by_block.agg(
        flatten(sort_array(collect_list(span))["words"]).alias("tokens")
    )


def build_mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix with the columns of ``documents``, one row for each time a document is sampled.

    A document sampled in full during a pass is returned unchanged. A partially sampled document yields one row per
    sampled block, with ``text`` set to that span and its original whitespace preserved.
    """
    key_col, spans_col, excerpt_col = (
        unique_column_name(documents, name)
        for name in ("document", "stretches", "excerpt")
    )
    span = struct("first_token", "tokens")
    by_pass = plan.pieces.groupBy("row_no", "document", "size", "pass_no")
    sampled = by_pass.agg(
        when(F.sum("tokens") < col("size"), collect_list(span)).alias(spans_col)
    )
    sampled = sampled.select(col("document").alias(key_col), spans_col)
    joined = _join_documents(
        documents.withColumn(key_col, _document_key(documents)), sampled, key_col, plan
    )

    def extract_spans(words: Column) -> Column:
        return transform(
            spans_col,
            lambda x: array_join(_slice_words(words, x.first_token, x.tokens), ""),
        )

    # Wrap the words in a single-element array so the text is tokenized once rather than once per span.
    excerpts = transform(
        array(
            regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
        ),
        extract_spans,
    )[0]
    texts = when(isnull(spans_col), array("text")).otherwise(excerpts)
    return (
        joined.withColumn(excerpt_col, explode(texts))
        .withColumn("text", col(excerpt_col))
        .drop(key_col, spans_col, excerpt_col)
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``size - 1``, using the swap-or-not shuffle.

    Each round pairs up the indexes by reflecting them about a random pivot, and a hash bit decides whether each pair
    is swapped.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(lit(list(range(_SWAP_ROUNDS))), index.cast("long"), swap_or_not)


def _document_key(documents: DataFrame) -> Column:
    return struct("doc_id", row_hash(documents).alias("hash"))


def _join_documents(
    documents: DataFrame, sampled: DataFrame, key_col: str, plan: MixPlan
) -> DataFrame:
    """Join each sampled row to its document, deduplicating the documents first if needed."""
    if not plan.sizes.groupBy("document").count().filter(col("count") > 1).isEmpty():
        # Rebuild the key so the join gets its own shuffle, which lets Spark split skewed partitions.
        documents = deduplicate_by_key(documents, [key_col]).withColumn(
            key_col, struct(f"{key_col}.doc_id", f"{key_col}.hash")
        )
    return documents.join(sampled.hint("merge"), key_col)


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("+"), "source"), lit("")).alias("pool")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode. Spark would otherwise size partitions by the input and use too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    return F.slice(words, start.cast("int") + 1, length.cast("int"))


def _with_prefix_sum(
    df: DataFrame, order_by: Column | str, value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` as ``output_col``."""
    with_totals = add_running_totals(
        df.withColumn("group", lit(0)), ["group"], [order_by], [value_col]
    )
    return with_totals.select(
        *df.columns, (col(f"{value_col}_so_far") - col(value_col)).alias(output_col)
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with its token target and ticket range."""
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        _exact_sum(col("weight")).alias("weight")
    )
    sources = (
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "pool", "left")
    )
    sources = checkpoint(sources.fillna(0.0, ["weight"]))
    size = col("source_size")
    quota = col("quota")
    block_len = config.block_tokens
    target = least(
        (size * config.max_passes).cast("double"),
        col("weight") * _solve_tokens_per_weight(sources, config),
    )
    targets = sources.withColumn("target", target).withColumn(
        "quota", F.round("target").cast("long")
    )
    num_tickets = _div(quota, size) * _div(size + block_len - 1, block_len) + _div(
        quota % size + block_len - 1, block_len
    )
    source = when(col("pool") != "", substr("pool", lit(2)))
    targets = targets.withColumns(
        {"tickets": when(size > 0, num_tickets).otherwise(0), "source": source}
    )
    return _with_prefix_sum(targets, "pool", "tickets", "first_ticket")


def _exact_sum(weight: Column) -> Column:
    """Sum as decimals with 18 fractional digits, so that the result is independent of row order, unlike with doubles."""
    return F.sum(weight.cast("decimal(38, 18)")).cast("double")


def _solve_tokens_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for the tokens per unit of weight by water-filling: raise the rate until no more sources hit their cap."""
    weight = col("weight")
    cap = col("source_size") * config.max_passes
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        remaining_tokens = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_tokens, _exact_sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _pack_into_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per document and block it overlaps."""
    with_offsets = add_running_totals(
        sizes.filter(col("size") > 0),
        ["pool"],
        ["draw", "document", "row_no"],
        ["size"],
    )
    end = col("size_so_far")
    start = col("size_so_far") - col("size")
    block_len = config.block_tokens
    doc_blocks = with_offsets.withColumn(
        "block", explode(sequence(_div(start, block_len), _div(end - 1, block_len)))
    )
    span_start = greatest(start, col("block") * block_len)
    span_end = least(end, (col("block") + 1) * block_len)
    return doc_blocks.withColumns(
        {
            "block_offset": span_start % block_len,
            "first_token": span_start - start,
            "tokens": span_end - span_start,
        }
    )


def _count_slots_per_shard(
    sources: DataFrame, total_tickets: int, config: MixConfig
) -> DataFrame:
    """Return the count and sorted list of the slots assigned to each source in each shard."""
    first = col("first_ticket")
    last = col("first_ticket") + col("tickets") - 1
    batches = sources.filter(first <= last).withColumn(
        "bundle", explode(sequence(first, last, lit(_BUNDLE_SIZE)))
    )
    batch_tickets = sequence("bundle", least(col("bundle") + _BUNDLE_SIZE - 1, last))
    tickets = _repartition_for_explode(batches, "bundle").withColumn(
        "ticket", explode(batch_tickets)
    )
    permuted = tickets.withColumn(
        "place", permute(col("ticket"), lit(total_tickets), lit(config.seed))
    )
    shard = _div(col("place"), config.shard_blocks)
    slot = col("place") % config.shard_blocks
    grouped = permuted.groupBy("pool", "source_size", "quota", shard.alias("shard"))
    return grouped.agg(
        count("*").alias("count"), sort_array(collect_list(slot)).alias("slots")
    )


def _assign_slots(
    sources: DataFrame, total_tickets: int, config: MixConfig
) -> DataFrame:
    """Assign each shard's slots a source, pass, block and the number of tokens to take from that block."""
    counts = add_running_totals(
        _count_slots_per_shard(sources, total_tickets, config),
        ["pool"],
        ["shard"],
        ["count"],
    )
    slots = _repartition_for_explode(counts, "pool", "shard").select(
        "*", posexplode("slots").alias("rank", "slot")
    )
    size = col("source_size")
    block_len = config.block_tokens
    draw_idx = col("count_so_far") - col("count") + col("rank")
    num_blocks = _div(size + block_len - 1, block_len)
    slots = slots.withColumns(
        {"pass_no": _div(draw_idx, num_blocks), "turn": draw_idx % num_blocks}
    )
    slots = slots.withColumn("key", xxhash64(lit(config.seed), "pool", "pass_no"))
    position = col("turn")
    num_full_blocks = _div(size, block_len)
    # A source's partial block stays last in every pass, so token offsets can be computed without a running sum.
    permuted = permute(position, num_full_blocks, col("key"))
    remaining_tokens = (
        least(size, col("quota") - col("pass_no") * size) - position * block_len
    )
    block = when(position < num_full_blocks, permuted).otherwise(position)
    block_size = least(remaining_tokens, lit(block_len))
    return slots.select(
        "shard",
        "slot",
        "pool",
        "pass_no",
        block.alias("block"),
        block_size.alias("block_size"),
    )
