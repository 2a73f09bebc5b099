"""Conversations as training windows with a loss mask.

Turns are written in a template that marks who speaks::

    <|im_start|>role
    text<|im_end|>

A conversation that exceeds the budget becomes several windows.  Running sums
of its turns' tokens decide where they are cut, always between turns.  Every
window begins with the system turn and repeats some of the turns before it, so
that the model sees what it answers.  Only assistant texts that are new in a
window are under the loss mask, so each counts once.

The template's control strings may occur inside texts.  They all begin with
``<|``, so a backslash after the ``<`` takes their effect away, and one more is
added where there are some already; reading removes one again.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 4096
HISTORY_TOKENS = 1024

_START, _END = "<|im_start|>", "<|im_end|>"
#: Bytes that the template adds to role and text, two line breaks among them.
TEMPLATE_BYTES = len(_START) + len(_END) + 2


def _escape(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*)\|', r'<\\$1|')"


def _unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*)\|', r'<$1|')"


def _turns(conversations: DataFrame, token_col: str | None) -> DataFrame:
    """Turns in their order with running token counts.

    ``at`` counts the tokens of earlier turns, the leading system turn not
    among them, and ``room`` is what a window has for new turns.
    """
    counted = "cast(null as long)" if token_col is None else f"greatest(1, bigint(`{token_col}`))"
    named = conversations.selectExpr(
        "conv_id",
        "turn",
        # A role stands on a line of its own.
        f"replace(replace({_escape('coalesce(role, %s)' % repr(''))}, '%', '%25'), '\\n', '%0A') as role",
        f"{_escape('coalesce(text, %s)' % repr(''))} as text",
        f"{counted} as tokens",
    ).withColumn("tokens", F.expr(f"coalesce(tokens, {TEMPLATE_BYTES} + octet_length(role) + octet_length(text))"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ordered = named.withColumn("place", F.row_number().over(order)).withColumn(
        "system_tokens", F.first(F.expr("if(role = 'system', tokens, 0)")).over(order)
    )
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return ordered.withColumn("at", F.coalesce(before, F.lit(0)) - F.when(F.col("place") > 1, F.col("system_tokens")).otherwise(0))


def format_conversations(
    conversations: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    token_col: str | None = None,
) -> DataFrame:
    """Training windows of conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    One row for each window: ``conv_id``, ``window`` (ascending, with gaps),
    ``text``, ``new_from`` (where new turns begin) and ``loss`` (start and end
    of every text under the loss mask), all in code points.

    ``token_col`` names a column with the number of tokens of each turn as
    written in the template.  Without it, or where it is null, a turn counts
    as many tokens as it has UTF-8 bytes.  No byte-level tokenizer gives more,
    so windows stay within their budget in any language.

    Turns are never cut; one that exceeds the budget has a window of its own.
    Null texts and roles are empty.  Turns with the same number follow each
    other in the order of role and text, repeated rows stay repeated, and rows
    with a null ``conv_id`` form one conversation.  Other columns are ignored.
    """
    turns = _turns(conversations, token_col).withColumn(
        "room", F.expr(f"greatest(1, {window_tokens} - {history_tokens} - system_tokens)")
    )
    # A turn that starts in one stretch of `room` tokens and ends in another has a window of its own.
    turns = turns.withColumn(
        "window", F.expr("bigint(if(place = 1 and system_tokens > 0, 0, 2 * (at div room) + int(at div room != (at + tokens - 1) div room)))")
    ).withColumn("conv_id", F.struct("conv_id"))
    windows = turns.groupBy("conv_id", "window").agg(
        F.min("place").alias("first"), F.min("at").alias("begins"), F.max("system_tokens").alias("system_tokens")
    )
    later = windows.where("first > 1")
    system = turns.where("place = 1 and system_tokens > 0").select("conv_id", "place", "role", "text")
    # Earlier turns within reach lie in at most two stretches of `history_tokens`.
    reach = later.withColumn(
        "stretch", F.explode(F.expr(f"sequence((begins - {history_tokens}) div {history_tokens}, begins div {history_tokens})"))
    )
    history = (
        turns.where("place > 1 or system_tokens = 0")
        .withColumn("stretch", F.expr(f"at div {history_tokens}"))
        .drop("window", "system_tokens")
        .join(reach, ["conv_id", "stretch"])
        .where(f"place < first and at >= begins - {history_tokens}")
    )
    columns = ["conv_id", "window", "place", "role", "text"]
    parts = (
        turns.select(*columns, F.lit(True).alias("new"))
        .union(history.select(*columns, F.lit(False)))
        .union(later.join(system, "conv_id").select(*columns, F.lit(False)))
    )
    listed = parts.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "new"))).alias("turns")
    )
    head = f"length('{_START}') + length(t.role) + 1"
    written = f"'{_START}' || t.role || '\\n' || t.text || '{_END}\\n'"
    spans = f"""aggregate(turns,
        named_struct('at', 0, 'new_from', 0, 'loss', cast(array() as array<struct<start: int, end: int>>)),
        (s, t) -> named_struct(
            'at', s.at + length({written}),
            'new_from', if(t.new, s.new_from, s.at + length({written})),
            'loss', if(t.new and t.role = 'assistant', s.loss || array(named_struct(
                'start', s.at + {head}, 'end', s.at + {head} + length(t.text))), s.loss)))"""
    return listed.selectExpr(
        "conv_id.conv_id", "window", f"array_join(transform(turns, t -> {written}), '') as text", f"{spans} as spans"
    ).select("conv_id", "window", "text", "spans.new_from", "spans.loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations behind formatted windows, one row for each.

    ``turns`` are all turns with role and text as they were given, and
    ``learned`` are the texts under the loss mask; ``formatted_chars`` is the
    length of all windows.
    """
    body = f"substr(t, instr(t, '\\n') + 1, length(t) - instr(t, '\\n') - length('{_END}\\n'))"
    role = "replace(replace(substring_index(t, '\\n', 1), '%0A', '\\n'), '%25', '%')"
    turns = f"""transform(slice(split(substr(text, new_from + 1), r'<\\|im_start\\|>'), 2, 1000000000),
        t -> struct({_unescape(role)} as role, {_unescape(body)} as text))"""
    learned = f"transform(loss, l -> {_unescape('substr(text, l.start + 1, l.end - l.start)')})"
    read = windows.selectExpr("conv_id", "window", f"{turns} as turns", f"{learned} as learned", "length(text) as chars")
    return (
        read.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"), F.sum("chars").alias("chars"))
        .selectExpr(
            "conv_id", "flatten(transform(w, x -> x.turns)) as turns", "flatten(transform(w, x -> x.learned)) as learned",
            "chars as formatted_chars",
        )
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up what came out.

    ``turns_sha256`` covers role and text of every turn, a line break behind
    each; ``loss_sha256`` covers all text under the loss mask.
    """
    loss = "array_join(learned, '')"
    return read_windows(format_conversations(conversations)).selectExpr(
        "conv_id",
        "bigint(size(turns)) as n_turns",
        "sha2(array_join(transform(turns, t -> t.role || '\\n' || t.text || '\\n'), ''), 256) as turns_sha256",
        f"bigint(length({loss})) as loss_chars",
        f"sha2({loss}, 256) as loss_sha256",
        "bigint(formatted_chars) as formatted_chars",
    )
