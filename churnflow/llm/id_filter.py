"""Rows that may have one of many ids, told apart before a join so that the others need not be shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # 64 bits each: 8 MB, whatever the number of ids


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a ``key`` in ``ids``, and those that surely have none.

    The ids are hashed into a bitmap of fixed size. With very many ids more of
    the others pass for members, so what follows must be a join; it only saves less.
    """
    place = F.pmod(F.xxhash64(key), F.lit(WORDS * 64))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    # One row for each word of the bitmap, in order, gathered into a single array.
    words = ids.sparkSession.range(WORDS).withColumnRenamed("id", "word").join(words, "word", "left")
    bitmap = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))),
                                   lambda w: w["bits"]).alias("__bitmap"))
    word = F.get("__bitmap", (F.shiftrightunsigned(place, 6)).cast("int"))
    member = F.coalesce(F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 1, F.lit(False))
    return tuple(rows.join(F.broadcast(bitmap), found).select(*rows.columns) for found in (member, ~member))
