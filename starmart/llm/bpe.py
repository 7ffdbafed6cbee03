"""Byte-level BPE encoding and decoding, with long unsplit text cut in parts.

A tokenizer first splits a text into pieces and then merges bytes within each.
A piece can be as long as its text, such as a run of letters without a space.
Such pieces are cut into leaves that any task may encode; neighbours are then
joined in a tree.  Only tokens near a join can be wrong.  So the tokens around
it are encoded again, in a window that grows until its first token is that of
the left side and its last that of the right.  Every two neighbours in the
result have then been seen side by side in a true encoding, which makes the
whole one true.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import ROW_KEY, map_texts, with_package, with_row_key
from starmart.llm.vocabulary import ENCODED_AT_ONCE, REMEMBERED

#: Bytes of a piece that one leaf holds; longer pieces are cut.
LEAF = 1 << 15
#: Tokens on each side of a join that are encoded again at first.
WINDOW = 4

#: A run with or without spaces that may be one long piece.  Looking back
#: makes the search start once in each run.
LONG_RUN = rf"(?<!\S)\S{{{LEAF}}}|(?<!\s)\s{{{LEAF}}}"

#: A space that belongs to the word behind it.
BEFORE_WORD = re.compile(r" (?=\S)")

#: New words of one text that are worth remembering, in characters.
REMEMBERED_TEXT = 1 << 20

KEY = ["doc_id", *ROW_KEY]


class ByteBpe:
    """A byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._known: dict[str, bytes] = {}
        self._cut = re.compile(f"({'|'.join(map(re.escape, sorted(self._special, key=len, reverse=True)))})")

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, each with the space before it."""
        for start in range(0, len(words), ENCODED_AT_ONCE):
            part = words[start : start + ENCODED_AT_ONCE]
            made = self._tokenizer.encode_batch_fast([f" {w}" for w in part], add_special_tokens=False)
            self._known.update((w, array("I", x.ids).tobytes()) for w, x in zip(part, made, strict=True))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the library gives them.

        A piece that a space begins goes on with what follows the space, and no
        piece goes past one.  So a text is that of its words, each with the
        space before it, and words met before are not encoded again.
        """
        if any(special in text for special in self._special):
            return self._whole(text)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        first, *words = text.split(" ")
        # A space before white space belongs to that, so such words are joined
        # to the one before.
        new = {w for w in words if w not in self._known}
        if any(not w or w[0].isspace() for w in new):
            first, *words = BEFORE_WORD.split(text)
            new = {w for w in words if w not in self._known}
        if sum(map(len, new)) > REMEMBERED_TEXT:
            return self._whole(text)
        self._learn(list(new))
        return np.concatenate([self._whole(first), np.frombuffer(b"".join(map(self._known.__getitem__, words)), "<u4")])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def encode_bytes(self, piece: str) -> np.ndarray:
        """Ids of a part of a piece, in the tokenizer's letters for bytes."""
        return np.array([t.id for t in self._tokenizer.model.tokenize(piece)], "<u4")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of two neighbouring parts of one piece as one part."""
        size = WINDOW
        while True:
            a, b = left[-size:], right[:size]
            again = self.encode_bytes("".join(map(self._tokenizer.id_to_token, [*a.tolist(), *b.tolist()])))
            starts = len(a) == len(left) or again[0] == a[0]
            ends = len(b) == len(right) or again[-1] == b[-1]
            if starts and ends:
                return np.concatenate([left[: len(left) - len(a)], again, right[len(b) :]])
            size *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Ids of one piece from those of its leaves, joined two by two."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def pieces(self, text: str):
        """What the text consists of, in order: ids of special tokens and the
        pieces between them, in letters for bytes."""
        for i, part in enumerate(self._cut.split(text) if self._special else [text]):
            if i % 2:
                yield self._special[part]
            else:
                yield from (piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(part))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One tokenizer for each file and Python worker."""
    return ByteBpe(path)


def _leaves(path: str):
    """Cut texts: ids of whatever needs no cutting, and leaves of long pieces."""

    def work(batches):
        bpe = byte_bpe(path)
        for batch in batches:
            for i in range(batch.num_rows):
                rows, ids = [], []
                for piece in bpe.pieces(batch.column("text")[i].as_py()):
                    if isinstance(piece, str) and len(piece) > LEAF:
                        rows += [(np.concatenate(ids).tobytes(), 0, None)] if ids else []
                        ids, part = [], len(rows)
                        rows += [(None, part, piece[at : at + LEAF]) for at in range(0, len(piece), LEAF)]
                    else:
                        ids.append(bpe.encode_bytes(piece) if isinstance(piece, str) else np.array([piece], "<u4"))
                rows += [(np.concatenate(ids).tobytes(), 0, None)] if ids else []
                key = [pa.array([batch.column(c)[i].as_py()] * len(rows), batch.schema.field(c).type) for c in KEY]
                found = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([*key, pa.array(range(len(rows)), pa.int64()), *found], names=[*KEY, "place", "ids", "part", "leaf"])

    return work


def _encode_leaves(path: str):
    def work(batches):
        bpe = byte_bpe(path)
        for batch in batches:
            made = [ids if leaf is None else bpe.encode_bytes(leaf).tobytes() for ids, leaf in zip(batch.column("ids").to_pylist(), batch.column("leaf").to_pylist(), strict=True)]
            yield batch.drop_columns(["ids", "leaf"]).append_column("ids", pa.array(made, pa.binary()))

    return work


def _join_leaves(path: str):
    """Join the leaves of one text."""

    def work(table: pa.Table) -> pa.Table:
        bpe, pieces = byte_bpe(path), {}
        for row in table.sort_by("place").select(["place", "part", "whole", "ids"]).to_pylist():
            pieces.setdefault(("whole", row["place"]) if row["whole"] else ("part", row["part"]), []).append(np.frombuffer(row["ids"], "<u4"))
        ids = np.concatenate([bpe.join_all(parts) for parts in pieces.values()])
        made = {"ids": pa.array([ids.tobytes()], pa.binary()), "decoded": pa.array([bpe.decode(ids)], pa.string())}
        return pa.table({"doc_id": table.column("doc_id").slice(0, 1), **made})

    return work


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: ``doc_id``, its token ``ids`` as little-endian
    unsigned 32-bit integers, and the text ``decoded`` from them.

    Ids are those of the tokenizers library without added special tokens;
    special strings inside a text become their tokens.  A null text counts as
    empty and has no tokens.  Repeated rows are encoded each, and other columns
    of ``docs`` play no part.
    """
    rows = with_row_key(docs).select(F.col("doc.doc_id").alias("doc_id"), *ROW_KEY, F.coalesce("doc.text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    long = F.col("text").rlike(LONG_RUN)

    def whole(text: str) -> tuple[bytes, str]:
        ids = byte_bpe(tokenizer).encode(text)
        return ids.tobytes(), byte_bpe(tokenizer).decode(ids)

    short = map_texts(rows.where(~long), whole, "ids binary, decoded string")
    keys = f"doc_id {kind}, row_file long, row_index long, place long"
    leaves = with_package(rows.where(long)).mapInArrow(_leaves(tokenizer), f"{keys}, ids binary, part long, leaf string")
    leaves = leaves.withColumn("whole", F.col("leaf").isNull()).repartition(*KEY, "place")
    encoded = leaves.mapInArrow(_encode_leaves(tokenizer), f"{keys}, part long, whole boolean, ids binary")
    joined = encoded.groupBy(*ROW_KEY).applyInArrow(_join_leaves(tokenizer), f"doc_id {kind}, ids binary, decoded string")
    return short.unionByName(joined)
