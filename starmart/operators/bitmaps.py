"""A bitmap of keys that keeps rows which cannot match out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 24  # 2 MB, whatever the number of keys


def _slot(columns: tuple[str, ...], bits: int):
    return F.pmod(F.xxhash64(*columns), F.lit(bits)) + 1


def bitmap_of(keys: DataFrame, *columns: str, bits: int = BITMAP_BITS) -> DataFrame:
    """The hashes of ``keys`` as a bitmap of fixed size, so it can be broadcast."""
    slot = _slot(columns, bits)
    return (
        keys.select(F.bitmap_bucket_number(slot).alias("bitmap_part"), F.bitmap_bit_position(slot).alias("bit"))
        .groupBy("bitmap_part")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )


def flag_possible(df: DataFrame, bitmap: DataFrame, *columns: str, bits: int = BITMAP_BITS) -> DataFrame:
    """Add ``possible``: false only where the row's key is not in the bitmap,
    which was made with as many ``bits``."""
    slot = _slot(columns, bits)
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (bit % 8).cast("int")) == 1
    return (
        df.withColumn("bitmap_part", F.bitmap_bucket_number(slot))
        .join(F.broadcast(bitmap), "bitmap_part", "left")
        .withColumn("possible", F.coalesce(is_set, F.lit(False)))
        .drop("bitmap_part", "bitmap")
    )
