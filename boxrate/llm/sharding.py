"""Reproducible shuffles: every row gets a shard and a slot from its row number alone.

A Feistel network permutes the row numbers. It works on the next power of two, and
results beyond the number of rows are permuted again until they fall below it
(cycle walking), which gives a permutation of exactly the rows. Any reader can
compute where a row went, or which row lies in a slot, without a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxrate.llm.scratch import stored

ROUNDS = 6
#: Walks end after two steps on average; one this long is less likely than a hardware fault, and raises an error.
LONGEST_WALK = 64
_WITHIN_PARTITION = (1 << 33) - 1


def text_shards(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``; others are ignored), with the size and CRC-32 of its text.

    The size is the bytes of the text (none for null) and one. Numbers of rows in any
    two shards differ by one at most; slots count from 0 without gaps. Repeated rows
    and null ids get places of their own.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = with_shards(sized, ["doc_id", "size", "text_crc32"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def with_shards(rows: DataFrame, order: list[str], shards: int, seed: int) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, by their global row numbers in the given order."""
    numbered, count = with_row_numbers(rows, order)
    place = permuted(F.col("row_number"), count, seed)
    return numbered.withColumn("place", place).select(*rows.columns, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))


def with_row_numbers(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a ``row_number`` from 0 in the given order, and how many there are.

    Sorted partitions are numbered on their own and then moved by the rows before
    them; the table of these offsets has a row per partition.
    """
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("own_number", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("own_number", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("part", "before")
    numbered = ordered.withColumn("part", part).join(F.broadcast(before), "part")
    number = F.col("before") + F.col("own_number").bitwiseAND(F.lit(_WITHIN_PARTITION))
    return numbered.select(*rows.columns, number.alias("row_number")), ordered.count()


def permuted(number: Column, count: int, seed: int, back: bool = False) -> Column:
    """The place of row ``number`` among ``count`` rows; with ``back``, the row at that place."""
    bits = max(2, (count - 1).bit_length())
    low = bits // 2
    low_mask, high_mask = F.lit((1 << low) - 1).cast("long"), F.lit((1 << bits - low) - 1).cast("long")
    rounds = F.array(*(F.lit(r) for r in (reversed(range(ROUNDS)) if back else range(ROUNDS))))

    def turn(x: Column, r: Column) -> Column:
        """One half changes by a hash of the other, so that the same step undoes it."""
        high_change = F.shiftleft(F.xxhash64(x.bitwiseAND(low_mask), r, F.lit(seed)).bitwiseAND(high_mask), low)
        low_change = F.xxhash64(F.shiftright(x, low), r, F.lit(seed)).bitwiseAND(low_mask)
        return x.bitwiseXOR(F.when(r % 2 == 0, high_change).otherwise(low_change))

    def step(x: Column) -> Column:
        return F.aggregate(rounds, x, turn)

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), step(number.cast("long")), lambda x, _: F.when(x < count, x).otherwise(step(x)))
    return F.transform(F.array(walked), lambda x: F.when(x < count, x).otherwise(F.raise_error(F.lit("no place found for a row")).cast("long")))[0]
