"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

Services often log the whole conversation again after every reply, so its early turns would be
trained on many times. Each conversation prefix gets a rolling 128-bit hash, and an anti-join drops
the conversations that match a prefix of a longer one. Deduplication shuffles only digests; the
texts are shuffled once, for rendering. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from touchline.llm.corpus import alias_passthrough_columns, text_or_empty
from touchline.llm.running import with_exclusive_prefix_sums
from touchline.operators.skew import broadcast_if_small, adaptive_skew_join
from touchline.storage.scratch import materialize_as_parquet

TURNS_PER_PART = 4096
_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape turn markers in `text` by inserting a space, so a message can't inject a turn."""
        for marker in (self.opening, self.closing):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render `conversations(conv_id, turn, role, text)`, dropping prefixes of longer ones.

    Returns `conv_id`, `part`, `n_turns`, `text` and `trained_spans`: the end-exclusive character
    ranges of the trained role's messages, including their closing markers. Each conversation yields
    one row, unless it exceeds `turns_per_part` turns. It is then split into parts, numbered from 0,
    so that no single task has to hold all of it.

    Duplicate conversations resolve to the lowest `conv_id`. Turn numbers are used only for ordering;
    null sorts as -1, and ties are broken by a digest of role and text. Duplicate rows count once.
    Null roles become "unknown" and null text becomes empty. Rows with a null `conv_id` are dropped.
    """
    turns = _with_parts(_prepare_turns(conversations), turns_per_part)
    prefixes = materialize_as_parquet(_compute_prefix_hashes(turns, turns_per_part))
    part_starts = prefixes.where(col("before.length") % turns_per_part == 0)
    retained_parts = adaptive_skew_join(
        part_starts.select(*_PART_KEY),
        _find_maximal_conversations(prefixes),
        ["conv_id"],
        "semi",
    )

    header = concat(lit(template.opening), template.defused(col("role")), lit("\n"))
    body = concat(template.defused(col("text")), lit(template.closing))
    rendered = struct(
        "turn",
        "digest",
        concat(header, body, lit("\n")).alias("text"),
        when(col("role") == template.trained_role, length(header)).alias(
            "trained_from"
        ),
    )
    grouped = turns.groupBy(*_PART_KEY).agg(
        sort_array(collect_set(rendered)).alias("turns")
    )
    return grouped.join(retained_parts, _PART_KEY, "semi").select(
        *_PART_KEY,
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        _compute_training_spans(col("turns")).alias("trained_spans"),
    )


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    turns = alias_passthrough_columns(
        conversations, "conv_id", "turn", "role", "text"
    ).select(
        col("conv_id").cast("long").alias("conv_id"),
        coalesce(col("turn").cast("long"), lit(-1)).alias("turn"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    digest = unhex(
        sha2(concat_ws(":", length("role"), "role", "text"), 256).substr(1, 32)
    )
    return turns.where("conv_id IS NOT NULL").withColumn("digest", digest)


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part`. Only conversations exceeding `turns_per_part` rows need sorting."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize_as_parquet(
        turn_counts.where(col("count") > turns_per_part).select("conv_id")
    )
    long_conv_ids = broadcast_if_small(long_conv_ids, long_conv_ids.count())
    turns_to_sort = adaptive_skew_join(
        turns.select(*_TURN_KEY), long_conv_ids, ["conv_id"], "semi"
    ).distinct()
    overflow_turns = materialize_as_parquet(
        _assign_part_numbers(
            materialize_as_parquet(turns_to_sort), turns_per_part
        ).where("part > 0")
    )
    overflow_turns = broadcast_if_small(overflow_turns, overflow_turns.count())
    return adaptive_skew_join(turns, overflow_turns, _TURN_KEY, "left").fillna(
        0, ["part"]
    )


def _assign_part_numbers(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each distinct turn a `part`, bucketing to avoid skew from many turns or many ties."""
    sort_columns = {
        "stretch": expr(f"turn DIV {turns_per_part:d}"),
        "tie": struct("turn", F.hex("digest").substr(1, 3)),
        "order": struct("turn", "digest"),
    }
    turns = turns.withColumns(sort_columns)
    turns = with_exclusive_prefix_sums(
        turns, ["conv_id"], ["stretch", "tie"], "order", position=lit(1)
    )
    return turns.selectExpr(*_TURN_KEY, f"position DIV {turns_per_part:d} AS part")


def _compute_prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute the prefix length and hash excluding (`before`) and including (`prefix`) each turn.

    The rolling hash uses two running sums of terms derived from each turn's digest and position.
    """
    ordered_digests = sort_array(collect_set(struct("turn", "digest")))["digest"]
    parts = turns.groupBy(*_PART_KEY).agg(ordered_digests.alias("digests"))
    exploded = parts.select(*_PART_KEY, posexplode("digests").alias("place", "digest"))
    position = col("part") * turns_per_part + col("place")
    terms = {
        half: xxhash64(lit(half), position, "digest").cast("decimal(20, 0)")
        for half in ("low", "high")
    }

    def build_prefix(extra_turns: int) -> Column:
        sums = {half: col(half) + extra_turns * term for half, term in terms.items()}
        hashes = (xxhash64(total).alias(half) for half, total in sums.items())
        return struct((position + extra_turns).alias("length"), *hashes)

    prefix_sums = with_exclusive_prefix_sums(
        exploded, ["conv_id"], ["part"], "place", **terms
    )
    return prefix_sums.select(
        *_PART_KEY, build_prefix(0).alias("before"), build_prefix(1).alias("prefix")
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the lowest `conv_id` of each distinct conversation that is not a prefix of another."""
    full_hashes = prefixes.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    proper_prefixes = prefixes.select(col("before").alias("prefix")).distinct()
    deduplicated = full_hashes.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    return deduplicated.join(proper_prefixes, "prefix", "anti").select("conv_id")


def _compute_training_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["length"] + length(turn["text"])
        span = struct(
            (acc["length"] + turn["trained_from"]).alias("start"),
            (end - 1).alias("end"),
        )
        spans = when(turn["trained_from"].isNull(), acc["spans"])
        spans = spans.otherwise(concat(acc["spans"], array(span)))
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]
