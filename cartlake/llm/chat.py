"""Split conversations into training windows within a token budget, using only SQL functions.

A turn is formatted as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Special tokens in
the text are escaped with a backslash after their first character. Strings that already look escaped
are escaped again, so every text round-trips exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    instr,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from cartlake.llm.columns import (
    extract_substrings,
    let,
    prefix_scan,
    text_or_empty,
    total,
)
from cartlake.operators.joins import skew_join
from cartlake.operators.ranking import with_group_rank
from cartlake.sources.scratch import materialize

TOKEN_BUDGET = 2_048
HISTORY_TURNS = 2
HISTORY_TOKENS = 512
TURNS_PER_BLOCK = 256
MARKER_TOKENS = 4

END_OF_TURN = "</s>\n"

# Matches what follows the first character of the special tokens <|, <s>, </s>, [INST] and [/INST].
_CONTROL_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    """Escape special tokens in the text."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_LOOKAHEAD}", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the ``role`` and original ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = url_decode(regexp_extract(formatted_turn, r"^<\|([^|]*)", 1))
        text = unescape(substr(formatted_turn, instr(formatted_turn, "\n") + 1))
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        F.filter(split(formatted, END_OF_TURN), lambda part: part != ""), parse_turn
    )


def extract_targets(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by a window's loss mask."""
    return transform(
        extract_substrings(formatted, loss_spans), lambda target: unescape(target)
    )


def build_chat_windows(
    turns: DataFrame,
    budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
    history_tokens: int = HISTORY_TOKENS,
    tokens: Column | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    A window holds as many new turns as ``budget`` allows. They are prefixed with the initial
    system turn, if any, and the most recent preceding turns within both history limits.
    ``tokens`` gives the token count of a text; the default estimate is four bytes per token.

    Each window has a ``conv_id``, ``first_turn`` (the zero-based index of its first new turn), the
    turn counts ``n_repeated`` and ``n_new``, ``n_tokens``, ``text``, and ``loss_spans`` (the start
    and end offsets, in code points, of each new assistant text). Repeated turns are never targets.

    Turns are never truncated or dropped: an oversized turn gets its own window, flagged
    ``over_budget``. Null texts and roles are treated as empty, and rows with a null ``conv_id``
    form one conversation. Rows are ordered by ``turn``, nulls first, then by role and text;
    duplicate rows count as separate turns. Other columns are ignored, and empty input produces no
    windows. Conversations are processed in blocks of ``turns_per_block``, each starting a new
    window, so they can be arbitrarily long.
    """
    text = text_or_empty()
    token_count = (
        ceil(octet_length(text) / 4) if tokens is None else coalesce(tokens, lit(0))
    )
    keyed_turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("key"),
        "turn",
        text_or_empty("role").alias("role"),
        text.alias("text"),
        (token_count + MARKER_TOKENS).cast("int").alias("tokens"),
    )
    turn = struct("turn", "role", "text", "tokens")
    blocks = (
        _assign_blocks(keyed_turns, turns_per_block, history_turns)
        .groupBy("key", "block")
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            count_if("lent").alias("lent"),
        )
    )
    turn_tokens = col("turns.tokens")
    n_context = col("lent").cast("int")
    blocks_with_sums = blocks.withColumns(
        {
            "sums": prefix_scan(array_prepend(turn_tokens, 0)),
            "pinned": (col("turns")[0]["role"] == "system").cast("int"),
        }
    )
    window_bounds = _compute_window_bounds(
        col("sums"), col("pinned"), n_context, budget, history_turns, history_tokens
    )

    def build_window(bounds: Column) -> Column:
        system_turn = F.slice("turns", 1, least("pinned", bounds["history"]))
        recent_turns = F.slice(
            "turns", bounds["history"] + 1, bounds["end"] - bounds["history"]
        )
        return struct(
            (col("block") * turns_per_block + bounds["start"] - n_context).alias(
                "first_turn"
            ),
            (bounds["end"] - bounds["start"]).alias("n_new"),
            concat(system_turn, recent_turns).alias("shown"),
        )

    return _format_windows(
        blocks_with_sums.select(
            "key.conv_id", inline(transform(window_bounds, build_window))
        ),
        budget,
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute checksums to verify that the windows contain every turn and target exactly once.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` over each turn's newline-terminated role
    and text, ``loss_chars`` and ``loss_sha256`` over the concatenated targets, ``formatted_chars``
    and ``n_windows``. SHA-256 does not support partial aggregation, so unlike
    :func:`build_chat_windows` this requires each conversation to fit in memory.
    """
    text = col("text")
    new_turns = F.slice(parse_turns(text), col("n_repeated") + 1, col("n_new"))
    lines = transform(
        new_turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    targets = extract_targets(text, col("loss_spans"))
    parsed_window = struct("first_turn", lines.alias("lines"), targets.alias("targets"))
    all_lines = flatten("read.lines")
    loss_text = array_join(flatten("read.targets"), "")
    return (
        windows.groupBy("conv_id")
        .agg(
            sort_array(collect_list(parsed_window)).alias("read"),
            F.sum(length(text)).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            size(all_lines).cast("long").alias("n_turns"),
            sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            size("read").cast("long").alias("n_windows"),
        )
    )


def _assign_blocks(
    turns: DataFrame, turns_per_block: int, history_turns: int
) -> DataFrame:
    """Assign each turn a ``block`` and replicate context turns to later blocks, flagged ``lent``.

    Only conversations longer than one block need their turns ranked, which is done per range.
    """
    turn_counts = turns.groupBy("key").agg(count("*").alias("size"))
    long_convs = materialize(
        turn_counts.filter(col("size") > turns_per_block), "long-conversations"
    )
    short_conv_turns = skew_join(turns, long_convs, ["key"], "anti").withColumns(
        {"block": lit(0).cast("long"), "lent": lit(False)}
    )
    long_conv_turns = skew_join(turns, long_convs, ["key"], "inner")
    long_conv_turns = materialize(
        long_conv_turns.withColumn("row", monotonically_increasing_id()), "long-turns"
    )
    ranked = with_group_rank(
        long_conv_turns, "key", ["turn", "role", "text", "row"], "rank"
    )

    position = col("rank") - 1
    last_position = col("size") - 1
    context_end = when(position > 0, position + history_turns)
    source_block, last_block = (
        call_function("div", index, lit(turns_per_block))
        for index in (position, least(context_end, last_position))
    )
    exploded = ranked.withColumn("block", explode(sequence(source_block, last_block)))
    return short_conv_turns.union(
        exploded.withColumn("lent", col("block") != source_block).select(
            short_conv_turns.columns
        )
    )


def _compute_window_bounds(
    prefix_sums: Column,
    n_pinned: Column,
    first_new: Column,
    budget: int,
    max_turns: int,
    max_tokens: int,
) -> Column:
    """Compute each window's ``history``, ``start`` and ``end`` indices from token prefix sums."""
    n_turns = size(prefix_sums) - 1

    def count_tokens(history_start: Column, end: Column) -> Column:
        return (
            prefix_sums[least(n_pinned, history_start)]
            + prefix_sums[end]
            - prefix_sums[history_start]
        )

    def open_window(start: Column) -> Column:
        earliest = least(start, greatest(n_pinned, start - max_turns))
        valid_starts = F.filter(
            sequence(earliest, start),
            lambda h: (prefix_sums[start] - prefix_sums[h] <= max_tokens)
            & (count_tokens(h, start + 1) <= budget),
        )
        history_start = coalesce(get(valid_starts, 0), start)
        return array(struct(history_start.alias("history"), start.alias("start")))

    def add_turn(windows: Column, turn_index: Column) -> Column:
        current = element_at(windows, -1)
        has_content = turn_index > greatest(current["start"], n_pinned)
        is_full = has_content & (
            count_tokens(current["history"], turn_index + 1) > budget
        )
        return when(is_full, concat(windows, open_window(turn_index))).otherwise(
            windows
        )

    def close_windows(windows: Column) -> Column:
        def with_end(window: Column, i: Column) -> Column:
            return window.withField(
                "end", coalesce(get(windows, i + 1)["start"], n_turns)
            )

        return transform(windows, with_end)

    return aggregate(
        sequence(first_new, n_turns - 1),
        open_window(first_new),
        add_turn,
        close_windows,
    )


def _format_windows(windows: DataFrame, budget: int) -> DataFrame:
    """Format each window's ``shown`` turns and compute loss spans for the new assistant turns."""
    turns = col("shown")
    n_repeated = size(turns) - col("n_new")

    def format_turn(turn: Column) -> Column:
        marker = concat(lit("<|"), url_encode(turn["role"]), lit("|>\n"))
        return array(marker, escape(turn["text"]), lit(END_OF_TURN))

    def get_loss_spans(end_offsets: Column) -> Column:
        def get_span(turn: Column, i: Column) -> Column:
            bounds = struct(
                end_offsets[3 * i].alias("start"), end_offsets[3 * i + 1].alias("end")
            )
            return when((i >= n_repeated) & (turn["role"] == "assistant"), bounds)

        return F.filter(transform(turns, get_span), lambda span: isnotnull(span))

    parts = col("parts")
    n_tokens = total(turns["tokens"])
    return windows.withColumn("parts", flatten(transform(turns, format_turn))).select(
        "conv_id",
        "first_turn",
        n_repeated.alias("n_repeated"),
        "n_new",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        array_join(parts, "").alias("text"),
        let(
            prefix_scan(transform(parts, lambda part: length(part))), get_loss_spans
        ).alias("loss_spans"),
    )
