"""Format conversations as training windows within a token budget, using only the DataFrame API.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Prefix sums of token counts give each
turn an offset, and turns that start in the same chunk (the ``cell`` column) form a window. A short
conversation is shuffled once and formatted in one task. A long one is summed in blocks of
``TURNS_PER_STRETCH`` turns and grouped by chunk, so no task holds more than one block of its turns.
Both paths produce the same windows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.llm.documents import build_lookup, text_of
from fraudsieve.llm.prefix_sums import add_prefix_sums
from fraudsieve.operators.joins import join_lookups

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn template overhead: two special tokens, the role and two newlines.
TEMPLATE_TOKENS = 5

# Approximates a subword token: up to four letters, up to three digits, or any other non-whitespace character.
TOKEN_ESTIMATE = r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]"

TURNS_PER_STRETCH = 4096
TURN_ORDER = ("place", "role", "text", "tokens")


def escape(text: Column) -> Column:
    """Insert an extra backslash between ``<`` and ``|`` so that text can't inject a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(
    turns_df: DataFrame,
    budget: int = 1024,
    history: int = 256,
    tokens: Column | None = None,
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn`` (a position), ``role`` and ``text`` into windows of complete turns.

    Each window contains the conversation's leading system turn, if any, up to ``history`` tokens of
    preceding turns, and then its new turns. Every turn is new in exactly one window. ``tokens`` is
    the token count of a row's text and defaults to an estimate. Output columns:

    - ``conv_id`` and ``position``: the conversation and the sort key of its windows
    - ``text``: ``n_turns`` turns, of which the first ``n_repeated`` appeared in an earlier window
    - ``loss_spans``: ``start`` (zero-based, in code points) and ``length`` of the new assistant texts
    - ``n_tokens``: the window's token count
    - ``over_budget``: a single turn plus the system turn exceeds ``budget``; it isn't truncated
    - ``is_long``: the conversation has more than ``TURNS_PER_STRETCH`` turns, so it spans multiple tasks

    Null texts and roles are treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null positions sort last, ties are broken by role and text, and duplicate rows count as separate
    turns. Empty input produces no windows. Other columns are ignored unless ``tokens`` references them.
    """
    if budget < 1 or history < 0:
        raise ValueError("budget must be positive, and history must not be negative")
    escaped_df = _escape_turns(turns_df, tokens)
    short_df = _group_turns_into_chunks(
        _add_offsets_single_task(escaped_df.filter("NOT is_long")), budget, history
    )
    long_df = _group_turns_into_chunks(
        _add_offsets_distributed(escaped_df.filter("is_long")), budget, history
    )
    chunks_df = short_df.withColumn("is_long", F.lit(False)).union(
        long_df.withColumn("is_long", F.lit(True))
    )

    # Only the last turn of a chunk can exceed the available budget. If it does, it gets its own window.
    fits_sql = "turn.start + turn.tokens <= fresh[0].start + room"
    spans_sql = f"array(filter(fresh, turn -> {fits_sql}), filter(fresh, turn -> NOT ({fits_sql})))"
    windows_df = (
        chunks_df.withColumn(
            "fresh",
            F.expr("filter(turns, turn -> turn.start >= cell * (room - history))"),
        )
        .withColumn(
            "span",
            F.expr(
                f"explode(if(size(turns) = 0, array(turns), filter({spans_sql}, s -> size(s) > 0)))"
            ),
        )
        .withColumn("position", F.expr("coalesce(get(span, 0).start, 0)"))
        .withColumn(
            "reach", F.expr(f"position - least(history, room - {_sum('span.tokens')})")
        )
        .withColumn(
            "earlier",
            F.expr(
                "filter(turns, turn -> turn.start >= reach AND turn.start < position)"
            ),
        )
        .withColumn(
            "shown",
            F.expr(
                "concat(filter(array(system), turn -> turn IS NOT NULL), earlier, span)"
            ),
        )
        .withColumn(
            "n_repeated", F.expr("if(position = 0, 0, size(shown) - size(span))")
        )
    )
    return windows_df.select(
        "conv_id",
        "is_long",
        "position",
        F.array_join("shown.written", "").alias("text"),
        F.size("shown").alias("n_turns"),
        "n_repeated",
        _loss_spans().alias("loss_spans"),
        F.expr(_sum("shown.tokens")).alias("n_tokens"),
    ).withColumn("over_budget", F.col("n_tokens") > budget)


def parse_new_turns() -> Column:
    """Parse the ``role`` and ``text`` of each new turn from a window's text."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = turn.substr(
            F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(TURN_END)
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    rendered_turns = F.split("text", re.escape(TURN_START))
    return F.transform(
        F.filter(rendered_turns, lambda _, idx: idx > F.col("n_repeated")), parse_turn
    )


def extract_loss_texts() -> Column:
    """Return the unescaped text of each loss span in a window."""
    return F.transform(
        "loss_spans",
        lambda span: unescape(F.col("text").substr(span["start"] + 1, span["length"])),
    )


def _escape_turns(turns_df: DataFrame, tokens: Column | None) -> DataFrame:
    """Escape each turn and count its tokens. ``conversation`` wraps ``conv_id`` as a null-safe join key."""
    token_count = (
        F.regexp_count(text_of(), F.lit(TOKEN_ESTIMATE)) if tokens is None else tokens
    )
    join_key = F.struct("conv_id").alias("conversation")
    escaped_df = turns_df.select(
        "conv_id",
        join_key,
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("place"),
        text_of("role").alias("role"),
        escape(text_of()).alias("text"),
        (F.greatest(token_count.cast("long"), F.lit(0)) + TEMPLATE_TOKENS).alias(
            "tokens"
        ),
    )
    long_df = (
        turns_df.groupBy("conv_id")
        .count()
        .filter(f"count > {TURNS_PER_STRETCH}")
        .select(join_key, "count")
    )
    joined_df = join_lookups(
        escaped_df, build_lookup(long_df, "conversation"), row_id=("conv_id", "place")
    )
    return joined_df.withColumn("is_long", F.isnotnull("count")).drop("count")


def _add_offsets_single_task(rows: DataFrame) -> DataFrame:
    """Add each turn's token offset (``start``) and its conversation's ``total`` tokens and ``system`` turn."""
    window_spec = Window.partitionBy("conv_id").orderBy(*TURN_ORDER)
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        rows.select("conv_id", *TURN_ORDER)
        .repartition("conv_id")
        .select(
            "*",
            (F.sum("tokens").over(running_frame) - F.col("tokens")).alias("start"),
            F.sum("tokens").over(full_frame).alias("total"),
            F.first(F.when(F.col("role") == "system", _turn_struct(F.lit(-1))))
            .over(full_frame)
            .alias("system"),
        )
    )


def _add_offsets_distributed(rows: DataFrame) -> DataFrame:
    """Add the same columns as ``_add_offsets_single_task``, scaling to conversations of any length."""
    # Ordering among non-system turns doesn't matter here, so null out their text to avoid shuffling it.
    system_cols = (
        F.when(F.col("role") == "system", F.col(name)).alias(name)
        for name in ("text", "tokens")
    )
    first_turn = F.min(F.struct("place", "role", *system_cols)).alias("first")
    first_turns_df = (
        rows.groupBy("conversation").agg(first_turn).select("conversation", "first.*")
    )
    system_df = first_turns_df.filter("role = 'system'").select(
        "conversation", _turn_struct(F.lit(-1)).alias("system")
    )
    return add_prefix_sums(
        rows,
        "conversation",
        F.expr(f"place div {TURNS_PER_STRETCH}"),
        TURN_ORDER,
        "tokens",
        system_df,
    )


def _turn_struct(start: Column) -> Column:
    rendered = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "text", F.lit(TURN_END)
    ).alias("written")
    return F.struct(
        start.cast("long").alias("start"),
        "tokens",
        F.expr("role = 'assistant' AS target"),
        rendered,
    )


def _group_turns_into_chunks(rows: DataFrame, budget: int, history: int) -> DataFrame:
    """Collect the ``turns`` of each chunk, including turns from the previous chunk that may serve as history.

    Offsets exclude the system turn. The chunk stride is the available budget (``room``) minus ``history``
    tokens, and the last chunk takes all remaining turns that fit its budget.
    """
    system_tokens = "coalesce(system.tokens, 0)"
    stride = "(room - history)"
    last_chunk = f"greatest(total - {system_tokens} - history - 1, 0) div {stride}"
    overlaps_next = f"own < {last_chunk} AND start + history >= (own + 1) * {stride}"
    assigned_df = (
        rows.withColumn(
            "room",
            F.expr(
                f"if({system_tokens} < {budget}, {budget} - {system_tokens}, {budget})"
            ),
        )
        .withColumns(
            {
                "history": F.expr(f"least({history}, room div 2)"),
                "start": F.expr(f"start - {system_tokens}"),
            }
        )
        .withColumn(
            "own", F.expr(f"least(greatest(start, 0) div {stride}, {last_chunk})")
        )
        .withColumn(
            "cell",
            F.expr(f"explode(if({overlaps_next}, array(own, own + 1), array(own)))"),
        )
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.when(F.col("start") >= 0, _turn_struct(F.col("start"))))
    )
    chunk_groups = assigned_df.groupBy("conv_id", "cell", "room", "history")
    return chunk_groups.agg(
        sorted_turns.alias("turns"), F.first("system").alias("system")
    )


def _sum(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0L, (so_far, number) -> so_far + number)"


def _loss_spans() -> Column:
    header_len = len(f"{TURN_START}assistant\n")
    span_sql = f"named_struct('start', walk.chars + {header_len}, 'length', length(turn.written) - {header_len + len(TURN_END)})"
    return F.expr(f"""aggregate(
            shown,
            named_struct('chars', 0, 'spans', cast(array() AS array<struct<start: int, length: int>>)),
            (walk, turn) -> named_struct(
                'chars', walk.chars + length(turn.written),
                'spans', if(turn.target AND turn.start >= position, array_append(walk.spans, {span_sql}), walk.spans)),
            walk -> walk.spans)""")
