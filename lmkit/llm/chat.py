"""Chat formatting with a loss mask, in Spark expressions only.

Template: a message is ``<|im_start|>role\\n``, its texts and ``<|im_end|>\\n``.
Neighbouring turns of one role share a message, with ``<|im_sep|>`` between
their texts. Every control string starts with ``<|`` and a letter; inside
texts and roles ``<|`` is written ``<||``, so no text can form one and reading
back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, BREAK = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|im_break|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def running_totals(frame: DataFrame, values: str, name: str, block: int = 256) -> DataFrame:
    """Add the running totals of the array of longs ``values`` as ``name``.

    An array that grows by one value a time is copied each time, so totals are
    taken within blocks first and over the blocks' last totals then.
    """

    def totals(array: Column) -> Column:
        def add(sums: Column, value: Column) -> Column:
            return F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + value))

        return F.aggregate(array, F.array().cast("array<bigint>"), add)

    starts = F.sequence(F.lit(1), F.size(values), F.lit(block))
    within = frame.withColumn("_within", F.transform(starts, lambda start: totals(F.slice(values, start, block))))
    blocks = within.withColumn("_blocks", totals(F.transform("_within", lambda sums: F.element_at(sums, -1))))
    before = F.slice(F.concat(F.array(F.lit(0).cast("long")), "_blocks"), 1, F.size("_within"))
    shifted = F.zip_with("_within", before, lambda sums, start: F.transform(sums, lambda value: value + start))
    return blocks.withColumn(name, F.flatten(shifted)).drop("_within", "_blocks")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, an array of
    ``(start, length)`` in code points (start from 0), one for each assistant
    text in order. Turns are ordered by turn, then role and text, nulls first.
    Null roles and texts count as empty, repeated rows as turns of their own,
    a null conv_id as one conversation; other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def role(i: Column) -> Column:
        return F.get("turns", i)["role"]

    def opening(role: Column) -> Column:
        return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))

    # A message starts where the role changes and holds the texts up to the next start.
    changes = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: ~role(i).eqNullSafe(role(i - 1)))

    def message(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        return F.struct(
            role(start).alias("role"),
            opening(role(start)).alias("opening"),
            F.transform(F.slice("turns", start + 1, end - start), lambda t: escape(t["text"])).alias("texts"),
        )

    messages = ordered.withColumn("starts", changes).select("conv_id", F.transform("starts", message).alias("messages"))

    def places(m: Column, k: Column) -> Column:
        """Each text of a message with the length of the markup since the text before it."""
        first = F.length(m["opening"]) + F.when(k > 0, len(END)).otherwise(0)
        return F.transform(
            m["texts"],
            lambda text, i: F.struct(
                (m["role"] == "assistant").alias("learned"),
                F.when(i == 0, first).otherwise(len(SEPARATOR)).alias("markup"),
                F.length(text).cast("long").alias("length"),
            ),
        )

    texts = messages.select(
        "conv_id",
        F.array_join(
            F.transform("messages", lambda m: F.concat(m["opening"], F.array_join(m["texts"], SEPARATOR), F.lit(END))), ""
        ).alias("formatted"),
        F.flatten(F.transform("messages", places)).alias("texts"),
    )
    ends = running_totals(texts.withColumn("lengths", F.transform("texts", lambda t: t["markup"] + t["length"])), "lengths", "ends")
    spans = F.zip_with(
        "texts", "ends", lambda t, end: F.struct(t["learned"].alias("learned"), (end - t["length"]).alias("start"), t["length"].alias("length"))
    )
    return ends.select(
        "conv_id",
        "formatted",
        F.transform(
            F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))
        ).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    messages = F.filter(F.split(formatted, "<\\|im_end\\|>\n"), lambda m: m != "")

    def turns_of(message: Column) -> Column:
        head = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(BREAK), F.lit("\n")))
        texts = F.split(F.substr(message, F.length(head) + 2), "<\\|im_sep\\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns_of))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    texts = F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    return F.array_join(texts, "")
