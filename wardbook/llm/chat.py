"""Chat formatting: conversations as one training text each, with the spans that count for the loss.

Turn rows are collected and sorted per conversation, neighbouring turns of one
role are merged into one block, and the text is put together with Spark
expressions only. The template is

    <|im_start|>ROLE\\nTEXT<|im_end|>\\n

with ``<|im_next|>`` between the texts of turns that were merged. Texts and
roles may hold any of these strings: in them each ``<|`` is written ``<\\|`` and
each ``<\\`` is written ``<\\\\`` (and a line end in a role ``<\\n``), so a template
mark never occurs inside a text and ``unescape`` gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT = "<|im_start|>", "<|im_end|>", "<|im_next|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted text, and loss_spans.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.
    Turns follow ``turn`` (null first), equal ones role and text; repeated rows
    stay. A null text or role counts as empty. Rows without conv_id form one
    conversation. ``loss_spans`` lists (start, length) in code points of
    ``formatted``: the escaped texts of the assistant, in order.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    edge = lambda t, i, step: F.coalesce(F.try_element_at("turns", i + F.lit(1 + step)).getField("role") != t.role, F.lit(True))
    previous = lambda t, i: F.when(i == 0, F.lit(True)).otherwise(edge(t, i, -1))
    # Each turn gives three parts: what precedes its text, the text, and what follows it.
    parts = F.transform("turns", lambda t, i: F.struct(
        F.when(previous(t, i), F.concat(F.lit(START), escape_role(t.role), F.lit("\n"))).otherwise(F.lit(NEXT)).alias("before"),
        escape(t.text).alias("text"),
        F.when(edge(t, i, 1), F.lit(END + "\n")).otherwise(F.lit("")).alias("after"),
        (t.role == "assistant").alias("learned")))
    pieces = turns.select("conv_id", parts.alias("parts"))
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p.before, p.text, p.after)), "")
    return pieces.select("conv_id", formatted.alias("formatted"), loss_spans("parts").alias("loss_spans"))


def loss_spans(parts: str) -> Column:
    """(start, length) of each learned text, by one fold whose state is a position and the spans so far."""
    empty = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    def step(state: Column, part: Column) -> Column:
        begin = state.at + F.length(part.before)
        size = F.length(part.text).cast("long")
        span = F.struct(begin.cast("long").alias("start"), size.alias("length"))
        return F.struct((begin + size + F.length(part.after)).cast("long").alias("at"),
                        F.when(part.learned, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans"))
    return F.aggregate(parts, empty, step, lambda state: state.spans)


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted texts back: conv_id, turns (role, text) as they were, and the loss text, all unescaped."""
    blocks = F.filter(F.split("formatted", r"<\|im_end\|>\n", -1), lambda b: b != "")
    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit("<\\n"), F.lit("\n")))
        body = F.substr(block, F.length(head) + 2)
        return F.transform(F.split(body, r"<\|im_next\|>", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int")))), "")
    return formatted.select("conv_id", F.flatten(F.transform(blocks, turns_of)).alias("turns"),
                            learned.alias("loss_text"), "formatted")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and return sizes and digests per conversation."""
    back = parse_conversations(format_conversations(conversations))
    script = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(script, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
