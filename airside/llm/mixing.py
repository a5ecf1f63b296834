"""Mix sources to target weights, in fixed-size blocks apportioned by the Sainte-Lague method.

Tokens are delimited by ASCII whitespace. Each source is allocated a whole number of blocks, which
is split into integer quotas per shard before any blocks are selected. The source's documents then
form a circular sequence in seeded order, and consecutive blocks are taken from a seeded offset,
wrapping around as needed. Every token in a source is thus equally likely to be sampled, and few
documents are split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.measures import zero_if_null, total
from airside.llm.apportionment import compute_capped_shares, apportion_sainte_lague
from airside.llm.spans import total_span_length
from airside.llm.text import word_count
from airside.operators.numbering import KEY_BLOCKS, with_row_number, with_running_total
from airside.sources.storage import checkpoint_to_shared_folder


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus's tokens, each used up to ``max_epochs`` times.

    Each source is hashed into ``arcs`` buckets that are sorted in parallel, so that no task holds a
    whole source. Use at least one bucket per gigabyte of the largest source. Like the seed, the
    bucket count affects which blocks are selected, but not how many.
    """

    scale: float = 1.0
    max_epochs: int = 1
    shards: int = 1
    block_tokens: int = 64
    seed: int = 0
    arcs: int = 4096


class MixPlan(NamedTuple):
    """The quota of ``blocks`` per ``source`` and ``shard``, and the spans selected per document.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
    the tokens ``taken``, the ``pieces`` (shard, start, stop) that hold them, and the input ``row``.
    """

    quotas: DataFrame
    documents: DataFrame

    def whole_documents(self) -> DataFrame:
        """Repeat each input row as often as it was sampled, rounding partial copies half up."""
        copies = F.round(F.try_divide("taken", "size")).cast("int")
        return self.documents.select(F.inline(F.array_repeat("row", copies)))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint_to_shared_folder(docs.select("source").distinct())
    ranked = with_row_number(sources, "rank", [F.asc_nulls_last("source")])
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` by the ``weight`` of each ``source``, treating null as its own source.

    Sources without a positive weight contribute nothing, and multiple weights for a source are
    summed. Null texts have no tokens, and duplicate rows count as separate documents. The result
    depends only on the rows and the config, not on partitioning.
    """
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    bucketed_docs = docs.select(
        "doc_id",
        _source_join_key(),
        F.pmod(doc_hash, F.lit(config.arcs)).alias("arc"),
        doc_hash.alias("draw"),
        word_count("text").alias("size"),
        F.struct("*").alias("row"),
    )
    buckets = checkpoint_to_shared_folder(
        bucketed_docs.groupBy("party", "arc").agg(F.sum("size").alias("arc_size"))
    )
    sources = _apportion_sources(buckets, weights, config)

    bucket_start = F.sum("arc_size").over(_preceding_rows_window(["party"], ["arc"]))
    buckets = buckets.withColumn("arc_start", zero_if_null(bucket_start)).join(
        sources, "party"
    )
    offset_in_bucket = F.sum("size").over(
        _preceding_rows_window(["party", "arc"], ["draw", "doc_id"])
    )
    documents = (
        bucketed_docs.join(buckets, ["party", "arc"])
        .withColumn("offset", F.col("arc_start") + zero_if_null(offset_in_bucket))
        .withColumn("pieces", _split_document(config))
        .withColumn("taken", total_span_length("pieces"))
        .select(
            "doc_id",
            "party.source",
            "size",
            "source_size",
            "target",
            "taken",
            "pieces",
            "row",
        )
    )
    turns = sources.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(config.shards - 1)))
    )
    turn = F.col("turn")
    blocks = (_first_block(turn + 1, config) - _first_block(turn, config)).alias(
        "blocks"
    )
    return MixPlan(
        turns.select("party.source", _shard_for_turn(turn, config), blocks), documents
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("party")


def _preceding_rows_window(partition_by: list[str], order_by: list[str]) -> Window:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apportion_sources(
    buckets: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, token ``target`` and allocated block count (``seats``).

    ``earlier_seats`` is the total number of blocks allocated to the preceding sources.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = buckets.groupBy("party").agg(F.sum("arc_size").alias("source_size"))
    weight = F.greatest("weight", F.lit(0))
    capacity = F.col("source_size") * config.max_epochs
    weighted = sizes.join(source_weights, "party", "left").withColumn("weight", weight)
    sources = checkpoint_to_shared_folder(weighted.withColumn("capacity", capacity))

    [target] = compute_capped_shares(
        sources, [config.scale * sources.agg(total("source_size")).head()[0]]
    )
    n_blocks = round(sources.agg(total(target)).head()[0] / config.block_tokens)
    allocation_cols = {
        "weight": target,
        "capacity": F.ceil(capacity / config.block_tokens),
    }
    parties = sources.withColumns({"target": target, **allocation_cols})
    allocated = checkpoint_to_shared_folder(
        apportion_sainte_lague(parties, "party", n_blocks)
    )

    key_block = F.pmod(F.xxhash64("party"), F.lit(KEY_BLOCKS))
    cumulative = with_running_total(
        allocated, "earlier_seats", F.col("seats"), key_block, ["party"]
    )
    return checkpoint_to_shared_folder(
        cumulative.withColumn("earlier_seats", F.expr("earlier_seats - seats"))
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _shard_for_turn(turn: Column, config: MixConfig) -> Column:
    """Return the shard at position ``turn`` in a source's round-robin order.

    Remainder blocks go to the first turns, one each. Each source starts where the previous one
    stopped, so that shard totals differ by at most one block.
    """
    return ((F.col("earlier_seats") + turn) % config.shards).cast("int").alias("shard")


def _first_block(turn: Column, config: MixConfig) -> Column:
    n_blocks = F.col("seats")
    return turn * _div(n_blocks, config.shards) + F.least(
        turn, n_blocks % config.shards
    )


def _turn_for_token(token_offset: Column, config: MixConfig) -> Column:
    """Return the round-robin turn for a token offset within the sampled range."""
    block = _div(token_offset, config.block_tokens)
    n_blocks = F.col("seats")
    per_shard = _div(n_blocks, config.shards)
    remainder = n_blocks % config.shards
    turn = _div(block, per_shard + 1)
    return F.when(turn < remainder, turn).otherwise(
        _div(block - remainder, F.greatest(per_shard, F.lit(1)))
    )


def _split_document(config: MixConfig) -> Column:
    """Return a document's spans within its source's sampled range, split by epoch and shard."""
    source_size = F.col("source_size")
    block_size = config.block_tokens
    n_starts = F.greatest(F.ceil(source_size / block_size), F.lit(1))
    sample_start = (
        F.pmod(F.xxhash64(F.lit(config.seed), "party"), n_starts) * block_size
    )
    sample_length = F.least(
        F.col("seats") * block_size, source_size * config.max_epochs
    )

    def build_epoch_spans(epoch: Column) -> Column:
        doc_start = epoch * source_size + F.col("offset") - sample_start
        start = F.greatest(doc_start, F.lit(0))
        stop = F.least(doc_start + F.col("size"), sample_length)

        def build_shard_span(turn: Column) -> Column:
            low, high = (
                _first_block(turn + step, config) * block_size for step in (0, 1)
            )
            return F.struct(
                _shard_for_turn(turn, config),
                (F.greatest(start, low) - doc_start).alias("start"),
                (F.least(stop, high) - doc_start).alias("stop"),
            )

        turns = F.sequence(
            _turn_for_token(start, config), _turn_for_token(stop - 1, config)
        )
        return F.when(start < stop, F.transform(turns, build_shard_span)).otherwise(
            F.array()
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(config.max_epochs)), build_epoch_spans)
    )
