"""Rendering chat logs for training, once per conversation. It uses built-in functions only.

Many services log the whole history again with each new turn, so most logged conversations are
snapshots of a longer one. A rolling hash names every prefix of every conversation. An anti-join
then keeps the conversations whose last hash is no other's proper prefix. Only they are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.frames import with_row_numbers
from worklens.operators.joins import join_lookup
from worklens.sources.scratch import materialise

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

# The rolling hash has two halves of 64 bits.
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """What stands before a turn's role, between role and text, and after the text."""

    before_role: str
    before_text: str
    after_text: str

    def render(self, turn: Column) -> Column:
        """One turn as text."""
        before_role, before_text, after_text = map(
            F.lit, (self.before_role, self.before_text, self.after_text)
        )
        return F.concat(
            before_role, turn["role"], before_text, turn["text"], after_text
        )


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def render_maximal_chats(
    turns: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Render the conversations, given as ``conv_id``, ``turn``, ``role`` and ``text``, that no
    other continues.

    The result has ``conv_id``, ``part``, the conversation's ``n_turns``, the number of equal
    conversations as ``n_copies``, and the ``text``. Of equal conversations the lowest id stays.
    One of more than ``part_turns`` turns is rendered in several rows, numbered from 0, so that no
    row or task has to hold it.

    Turn numbers only give the order: null comes first, and ties go by a hash of role and text.
    Repeated rows count once. A null text is empty, a null role is ``unknown``, and the rows without
    an id are one conversation. Texts are never changed or cut, and other columns are ignored.
    """
    turns = _split_into_parts(turns, part_turns)
    prefixes = materialise(_prefix_hashes(turns, part_turns))
    prefix = ["n_turns", *_HASH_HALVES]
    lowest = F.struct(F.min("conversation.conv_id").alias("conv_id")).alias(
        "conversation"
    )
    ends = (
        prefixes.filter("is_last")
        .groupBy(*prefix)
        .agg(lowest, F.count("*").alias("n_copies"))
    )
    continued = prefixes.filter("NOT is_last").select(*prefix).distinct()
    maximal = ends.join(continued, prefix, "left_anti")

    part = F.explode(F.expr(f"sequence(0L, (n_turns - 1) div {part_turns})")).alias(
        "part"
    )
    parts = maximal.select("conversation", part, "n_turns", "n_copies")
    in_order = F.sort_array(F.collect_set(F.struct("turn", "digest", "role", "text")))
    return (
        turns.join(parts, ["conversation", "part"])
        .groupBy(*parts.columns)
        .agg(F.array_join(F.transform(in_order, template.render), "").alias("text"))
        .select("conversation.conv_id", "part", "n_turns", "n_copies", "text")
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """The turns with a ``digest``, and the ``part`` of their ``conversation`` that they are in."""
    # Inside a struct, a null id joins like any other.
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    content = F.concat_ws(":", F.octet_length("role"), "role", "text")
    turns = turns.withColumn("digest", F.substring(F.sha2(content, 256), 1, 32))
    whole = turns.withColumn("part", F.lit(0).cast("long"))
    sizes = turns.groupBy("conversation").count()
    oversized = materialise(
        sizes.filter(F.col("count") > part_turns).select("conversation")
    )
    if oversized.isEmpty():
        return whole

    cut = join_lookup(turns, oversized, ["conversation"], "left_semi").distinct()
    cut = with_row_numbers(cut, "conversation", ["turn", "digest"], "part")
    cut = cut.withColumn("part", F.expr(f"part div {part_turns}"))
    return join_lookup(whole, oversized, ["conversation"], "left_anti").unionByName(cut)


def _prefix_hashes(turns: DataFrame, part_turns: int) -> DataFrame:
    """The hash of the first ``n_turns`` of each conversation, and whether it ``is_last``.

    It is the running XOR of the turns, each hashed with its position. So it can be taken within
    each part, and then be combined with the total of the parts before.
    """
    keys = ["conversation", "part"]
    in_part = Window.partitionBy(*keys).orderBy("turn", "digest")
    n_turns = (F.col("part") * part_turns + F.row_number().over(in_part)).alias(
        "n_turns"
    )
    terms = (
        turns.select(*keys, "turn", "digest")
        .repartition(*keys)
        .distinct()
        .select("*", n_turns)
    )
    terms = terms.withColumns(
        {h: F.xxhash64(F.lit(h), "n_turns", "digest") for h in _HASH_HALVES}
    )

    parts = Window.partitionBy("conversation").orderBy("part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    before = {half: F.bit_xor(F.bit_xor(half)).over(earlier) for half in _HASH_HALVES}
    carried = terms.groupBy(*keys).agg(
        F.max(F.max("n_turns"))
        .over(Window.partitionBy("conversation"))
        .alias("all_turns"),
        *(
            F.zeroifnull(total).alias(f"{half}_before")
            for half, total in before.items()
        ),
    )
    running = terms.withColumns(
        {half: F.bit_xor(half).over(in_part) for half in _HASH_HALVES}
    )
    return running.join(carried, keys).select(
        "conversation",
        "n_turns",
        *(
            F.col(half).bitwiseXOR(F.col(f"{half}_before")).alias(half)
            for half in _HASH_HALVES
        ),
        (F.col("n_turns") == F.col("all_turns")).alias("is_last"),
    )
