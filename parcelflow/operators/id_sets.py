"""Sets of row ids as bitmaps, one per block of neighbouring ids.

Row ids are dense within a run, so 32,768 of them fit a bitmap of 4 KB. Each task
builds the bitmaps of its own rows and only bitmaps are exchanged. They show which
blocks can hold a repeated id or an id without a parent; just the rows of those
blocks are then compared id by id. Sound tables have no such block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.session import checkpoint_dir

BYTES = 4096


def id_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """(*keys, block, n, ids): number of rows and set of ``idg`` per block; NULL ids are left out."""
    return (rows.where(F.col("idg").isNotNull())
            .groupBy(*keys, F.bitmap_bucket_number("idg").alias("block"))
            .agg(F.count(F.lit(1)).alias("n"), F.bitmap_construct_agg(F.bitmap_bit_position("idg")).alias("ids")))


def positions(ids: Column) -> Column:
    """The positions set in a bitmap, ascending."""
    def byte(i: Column) -> Column:
        return F.conv(F.hex(F.substring(ids, i + 1, F.lit(1))), 16, 10).cast("int")

    filled = F.filter(F.transform(F.sequence(F.lit(0), F.lit(BYTES - 1)), lambda i: F.struct(i.alias("i"), byte(i).alias("b"))),
                      lambda s: s["b"] > 0)
    bits = F.sequence(F.lit(0), F.lit(7))
    return F.flatten(F.transform(filled, lambda s: F.transform(
        F.filter(bits, lambda bit: F.getbit(s["b"], bit) == 1), lambda bit: s["i"] * 8 + bit)))


def _in_blocks(rows: DataFrame, blocks: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with ``_listed``, true for those whose block is listed in ``blocks`` (*keys, block)."""
    blocks = blocks.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("block").alias("_b"),
                           F.lit(True).alias("_listed"))
    same = F.bitmap_bucket_number(rows["idg"]) == F.col("_b")
    for key in keys:
        same = same & (rows[key] == F.col(f"_b_{key}"))
    return rows.join(blocks, same, "left").drop("_b", *[f"_b_{k}" for k in keys])


def repeated_ids(rows: DataFrame, *keys: str) -> DataFrame:
    """(*keys, idg, n): the ids that more than one row has, with the number of rows."""
    checkpoint_dir(rows.sparkSession)
    crowded = id_blocks(rows, *keys).where(F.col("n") > F.bitmap_count("ids")).checkpoint()
    return (_in_blocks(rows.select(*keys, "idg"), crowded, *keys).where("_listed")
            .groupBy(*keys, "idg").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def rows_without_parent(children: DataFrame, parents: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``children`` (repeats kept) whose keys and ``idg`` no row of ``parents`` has.

    Rows with a NULL among them have no parent.
    """
    checkpoint_dir(children.sparkSession)
    known = id_blocks(parents, *keys).select(*keys, "block", "ids", F.lit(True).alias("parent"))
    used = id_blocks(children, *keys).select(*keys, "block", "ids", F.lit(False).alias("parent"))
    nothing = F.lit(bytes(BYTES))
    both = known.unionByName(used).groupBy(*keys, "block").agg(
        F.bitmap_count(F.bitmap_or_agg("ids")).alias("all"),
        F.bitmap_count(F.bitmap_or_agg(F.when(F.col("parent"), F.col("ids")).otherwise(nothing))).alias("known"))
    open_blocks = both.where(F.col("all") > F.col("known")).checkpoint()
    incomplete = F.col("idg").isNull()
    for key in keys:
        incomplete = incomplete | F.col(key).isNull()
    doubtful = _in_blocks(children, open_blocks, *keys).where(F.col("_listed") | incomplete).drop("_listed")
    near = _in_blocks(parents.select(*keys, "idg"), open_blocks, *keys).where("_listed").drop("_listed")
    return doubtful.join(near, [*keys, "idg"], "left_anti").select(*children.columns)
