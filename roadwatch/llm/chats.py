"""Chat logs rendered for training, without snapshots of longer conversations.

Logs often hold one conversation many times, each snapshot with a few more
turns.  Every prefix of a conversation gets a hash: the sum of its turns' hashes,
each taken with the turn's position.  A conversation whose whole hash is also the
hash of a shorter part of another is a snapshot of it, and an anti-join drops it.
Of equal conversations the one with the smallest id stays.

A conversation may hold any share of all turns, so no task ever sees it whole.  The
turns are sorted across tasks into blocks.  Positions and hashes are summed within
each block and then carried over from block to block.  Only conversations that a
border between blocks cuts need the second step, at most one per border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import stored

#: A rendered part ends with the turn that reaches a multiple of this many characters.
PART_CHARS = 1_000_000
#: First characters of a text that help to deal turns of one number to tasks.
SORT_CHARS = 100
#: A prefix hash has four sums of 32-bit numbers, which 2**31 turns can't overflow.
SUMS = ("sum0", "sum1", "sum2", "sum3")


def _turn_text(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n"))


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """(conv, block, seq, chars, digest, said) of every distinct turn.

    ``seq`` rises with the order of turns, also from block to block.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = _turn_text(role, text)
    return (
        turns.distinct()
        .repartitionByRange("conv", "turn", "role", F.left("text", F.lit(SORT_CHARS)))
        .sortWithinPartitions("conv", "turn", "role", "text")
        .select(
            "conv",
            F.spark_partition_id().alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            F.char_length(said).cast("long").alias("chars"),
            F.unhex(F.sha2(F.concat(F.sha2(role, 256), F.sha2(text, 256)), 256)).alias("digest"),
            said.alias("said"),
        )
    )


def _carried(blocks: DataFrame, totals: tuple[str, ...]) -> DataFrame:
    """(conv, block, more, and ``<total>_before`` of each total) of the blocks of
    conversations that have several; ``more`` says that another one follows."""
    by_block = Window.partitionBy("conv").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        "conv",
        "block",
        F.lag("block").over(by_block).isNotNull().alias("continued"),
        F.lead("block").over(by_block).isNotNull().alias("more"),
        *(F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"{t}_before") for t in totals),
    )
    return carried.filter("continued OR more").drop("continued")


def _prefixes(said: DataFrame, part_chars: int) -> DataFrame:
    """(conv, block, seq, n_turns, stretch, last, hash) of the prefix that each turn ends.

    ``stretch`` is the number of whole ``part_chars`` before the turn.
    """
    blocks = said.groupBy("conv", "block").agg(F.count("*").alias("turns"), F.sum("chars").alias("chars"))
    places = stored(_carried(blocks, ("turns", "chars")), "chat-places")
    in_block = Window.partitionBy("conv", "block").orderBy("seq")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = lambda total: F.coalesce(F.col(f"{total}_before"), F.lit(0))

    hashes = [F.xxhash64(F.lit(k), F.col("n_turns"), F.col("digest")) for k in range(2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    summed = stored(
        said.drop("said")
        .join(places, ["conv", "block"], "left")
        .withColumn("n_turns", F.row_number().over(in_block) + before("turns"))
        .select(
            "conv",
            "block",
            "seq",
            "n_turns",
            F.floor((F.sum("chars").over(so_far) - F.col("chars") + before("chars")) / part_chars).alias("stretch"),
            (F.lead("seq").over(in_block).isNull() & ~F.coalesce("more", F.lit(False))).alias("last"),
            F.col("more").isNotNull().alias("cut"),
            *(F.sum(half).over(so_far).alias(name) for name, half in zip(SUMS, halves, strict=True)),
        ),
        "chat-sums",
    )
    totals = summed.filter("cut").groupBy("conv", "block").agg(*(F.max(s).alias(s) for s in SUMS))
    carried = stored(_carried(totals, SUMS).drop("more"), "chat-carried")
    return summed.join(carried, ["conv", "block"], "left").select(
        "conv", "block", "seq", "n_turns", "stretch", "last",
        F.struct(*((F.col(s) + before(s)).alias(s) for s in SUMS)).alias("hash"),
    )


def render_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """(id, n_turns, n_copies, rendered, part) of every maximal conversation.

    Most conversations are one row with ``part`` 0.  Longer ones have a row for about
    every ``part_chars`` characters, numbered from 0, that ends with a whole turn;
    ``n_turns`` and ``n_copies`` are those of the whole conversation.

    ``turns`` has a row per turn; rows that repeat one count once, and turns of one
    number are ordered by role and text.  ``n_copies`` counts the conversations of
    exactly these turns.  Null roles and texts are rendered, and compared, as empty;
    turns without an id make up one conversation of that id; a null turn number
    comes first.
    """
    given = turns.select(
        # a struct is never null, so that it joins, and this one sorts a null id last
        F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id")).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.col(role_col).alias("role"),
        F.col(text_col).alias("text"),
    )
    said = stored(_sorted_turns(given), "chat-turns")
    prefixes = _prefixes(said, part_chars)

    # where the later parts of long conversations start in each block
    starts = prefixes.filter("stretch > 0").groupBy("conv", "block", "stretch").agg(F.min("seq").alias("seq"))
    number = F.dense_rank().over(Window.partitionBy("conv").orderBy("stretch"))
    starts = stored(starts.select("conv", "block", "seq", number.alias("part")), "chat-parts")

    whole = prefixes.filter("last").groupBy("hash")
    first = whole.agg(F.min("conv").alias("conv"), F.max("n_turns").alias("n_turns"), F.count("*").alias("n_copies"))
    shorter = prefixes.filter("NOT last").select("hash").distinct()
    n_parts = starts.groupBy("conv").agg(F.max("part").alias("last_part"))
    part = F.explode(F.sequence(F.lit(0), F.coalesce("last_part", F.lit(0)))).alias("part")
    maximal = stored(
        first.join(shorter, "hash", "left_anti")
        .join(n_parts, "conv", "left")
        .select("conv", part, F.col("n_turns").cast("int").alias("n_turns"), "n_copies"),
        "chat-maximal",
    )

    in_block = starts.groupBy("conv", "block").agg(F.collect_list(F.struct("seq", "part")).alias("starts"))
    reached = F.filter("starts", lambda start: start["seq"] <= F.col("seq"))
    part = F.coalesce(F.array_max(F.transform(reached, lambda start: start["part"])), F.lit(0))
    ordered = F.sort_array(F.collect_list(F.struct("seq", "said")))
    return (
        said.select("conv", "block", "seq", "said")
        .join(in_block, ["conv", "block"], "left")
        .select("conv", part.alias("part"), "seq", "said")
        .join(maximal, ["conv", "part"])
        .groupBy("conv", "part")
        .agg(F.max("n_turns").alias("n_turns"), F.max("n_copies").alias("n_copies"), ordered.alias("turns"))
        .select(
            F.col("conv.id").alias(id_col),
            "n_turns",
            "n_copies",
            F.array_join(F.col("turns.said"), "").alias("rendered"),
            "part",
        )
    )
