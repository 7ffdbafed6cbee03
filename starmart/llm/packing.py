"""Packing of tokenised documents into training sequences.

Documents longer than a sequence are cut.  Pieces above a third of the
capacity fit at most twice into a sequence and are matched greedily; smaller
ones then go to the gap that they fill best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import map_texts, stored, with_package
from starmart.llm.vocabulary import text_tokens

#: Pieces that one task packs.  Each pack leaves about one sequence part full.
PACKED_AT_ONCE = 10_000

PIECE = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32 of its ids) for each piece of a document."""
    width = 4 * capacity
    return [(i, at // 4, len(ids[at : at + width]) // 4, zlib.crc32(ids[at : at + width])) for i, at in enumerate(range(0, len(ids), width))]


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``; no bin holds more than ``capacity``."""
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    split = next((n for n, i in enumerate(order) if 3 * lengths[i] <= capacity), len(order))
    bins: list[list[int]] = []
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free places
    free = 0  # bit g: some bin has g free places

    def put(b: int, gap: int) -> None:
        nonlocal free
        gaps[gap].append(b)
        free |= 1 << gap

    # Each large piece, longest first, takes the longest partner that fits.
    rest = order[:split][::-1]
    sizes = [lengths[i] for i in rest]
    while rest:
        one, used = rest.pop(), sizes.pop()
        own = [one]
        if (at := bisect_right(sizes, capacity - used) - 1) >= 0:
            own.append(rest.pop(at))
            used += sizes.pop(at)
        bins.append(own)
        put(len(bins) - 1, capacity - used)

    # Each small piece, longest first, goes where it leaves the least room.
    for i in order[split:]:
        if fits := free >> lengths[i]:
            gap = lengths[i] + (fits & -fits).bit_length() - 1
            b = gaps[gap].pop()
            if not gaps[gap]:
                free &= ~(1 << gap)
            bins[b].append(i)
        else:
            b, gap = len(bins), capacity
            bins.append([i])
        put(b, gap - lengths[i])
    return bins


def _pack_shards(capacity: int):
    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        numbers, offsets = [0] * len(lengths), [0] * len(lengths)
        for number, own in enumerate(pack(lengths, capacity)):
            at = 0
            for i in own:
                numbers[i], offsets[i] = (key[0].as_py() << 32) + number, at
                at += lengths[i]
        return table.drop_columns(["shard"]).append_column("sequence_id", pa.array(numbers, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    return work


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence.

    A document is its tokens and then ``end_id``, so a null or empty text is
    one token.  Repeated rows are packed each; other columns of ``docs`` play
    no part.  Pieces are dealt at random to shards of about 10,000, so no task
    grows with the corpus and each shard has every length to choose from.
    """
    end = end_id.to_bytes(4, "little")
    pieces = map_texts(docs, lambda text: (cut(text_tokens(tokenizer)(text) + end, capacity),), f"pieces {PIECE}")
    pieces = stored(pieces.select("doc_id", F.inline("pieces")), "pieces")
    shards = -(-pieces.count() // PACKED_AT_ONCE) or 1
    # Where a piece is stored deals it out, so repeated ids spread as well.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    dealt = pieces.select("*", F.pmod(place, F.lit(shards)).alias("shard"))
    kinds = {f.name: f.dataType.simpleString() for f in pieces.schema}
    result = ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", sequence_id long, offset long"
    return with_package(dealt).groupBy("shard").applyInArrow(_pack_shards(capacity), result)
