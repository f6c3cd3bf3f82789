"""Formatting conversations as training texts, with a mask of what to learn.

A conversation becomes one text. Its template is::

    <turn>ROLE<says>TEXT<also>TEXT</turn><turn>ROLE<says>TEXT</turn>

Neighbouring turns of one role are merged into one, with ``<also>`` between
their texts. Wherever a control string or a backslash stands in a text or role, a
backslash breaks it up, so texts can't end a turn or begin one, and the
conversation can be read back exactly.

Everything runs as DataFrame expressions. Turns are first joined in segments
of bounded length, which spreads a long conversation over tasks, and then the
segments are joined in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, SAYS, ALSO, CLOSE = "<turn>", "<says>", "<also>", "</turn>"

#: A backslash goes behind each match.
ESCAPED = r"\\|<(?=(?:turn|says|also|/turn)>)"

#: Turn numbers that one segment spans.
SEGMENT_TURNS = 64

SPANS = "array<struct<start:bigint,end:bigint>>"


def escape(text: Column) -> Column:
    """Break up the control strings of a text."""
    return F.regexp_replace(text, ESCAPED, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def join_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Join the ``part`` structs of each key in their order. A part has the
    role it begins with (``first``) and ends with (``last``), its ``body``, and
    ``spans`` of the body; so has the result."""
    listed = parts.groupBy(*keys).agg(F.array_sort(F.collect_list("part")).alias("parts"))

    def with_lead(part: Column, place: Column) -> Column:
        before = F.get("parts", place - 1)
        turn = F.concat(F.lit(CLOSE + OPEN), part.first, F.lit(SAYS))
        lead = F.when(place == 0, "").when(before.last == part.first, ALSO).otherwise(turn)
        return F.struct(lead.alias("lead"), part.body.alias("body"), part.spans.alias("spans"))

    def add_spans(done: Column, part: Column) -> Column:
        at = done.at + F.length(part.lead)
        moved = F.transform(part.spans, lambda s: F.struct((s.start + at).alias("start"), (s.end + at).alias("end")))
        return F.struct((at + F.length(part.body)).alias("at"), F.concat(done.spans, moved).alias("spans"))

    led = listed.select(*keys, F.get("parts", F.lit(0)).first.alias("first"), F.element_at("parts", -1).last.alias("last"), F.transform("parts", with_lead).alias("led"))
    begun = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
    return led.select(
        *keys, "first", "last",
        F.array_join(F.transform("led", lambda p: F.concat(p.lead, p.body)), "").alias("body"),
        F.aggregate("led", begun, add_spans, lambda done: done.spans).alias("spans"),
    )


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``text``, and ``loss_spans``, the
    places of the texts of ``learned_role``, in code points of ``text``, end
    exclusive.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    A NULL text or role is empty, turns without a number come first, turns of
    one number follow in order of role and text, and repeated rows are turns of
    their own. NULL conversation ids make one conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    length = F.length(escape(F.col("text"))).cast("bigint")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), length.alias("end")))
    spans = F.when(F.col("role") == learned_role, whole).otherwise(F.array().cast(SPANS))
    shown = escape(F.col("role"))
    part = F.struct("turn", shown.alias("first"), shown.alias("last"), escape(F.col("text")).alias("body"), spans.alias("spans"))
    segment = F.floor(F.col("turn") / SEGMENT_TURNS).alias("segment")
    segments = join_parts(rows.select("conv_id", segment, part.alias("part")), "conv_id", "segment")
    joined = join_parts(segments.select("conv_id", F.struct("segment", "first", "last", "body", "spans").alias("part")), "conv_id")
    opening = F.concat(F.lit(OPEN), "first", F.lit(SAYS))
    moved = F.transform("spans", lambda s: F.struct((s.start + F.length(opening)).alias("start"), (s.end + F.length(opening)).alias("end")))
    return joined.select("conv_id", F.concat(opening, "body", F.lit(CLOSE)).alias("text"), moved.alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    blocks = F.split(text, CLOSE, -1)

    def read(block: Column) -> Column:
        parts = F.split(block, SAYS, 2)
        role = F.substring(F.get(parts, F.lit(0)), len(OPEN) + 1, 2**31 - 1)
        return F.transform(F.split(F.get(parts, F.lit(1)), ALSO, -1), lambda said: F.struct(unescape(role).alias("role"), unescape(said).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), read))


def learned_text(text: Column, spans: Column) -> Column:
    """What stands under the mask, one text behind the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(text.substr((s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")
