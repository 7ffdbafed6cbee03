"""Helpers the corpus operators share: row keys, stored tables and per-text maps."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.bitmaps import bitmap_of as bitmap_of, flag_possible as flag_possible
from starmart.sources.store import folder as folder, stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

#: Where a row is stored.  It tells rows apart whose ids repeat or are null.
ROW_KEY = ["row_file", "row_index"]

TEXTS_AT_ONCE = 256


@lru_cache(maxsize=1)
def _send_package(application: str) -> None:
    package = Path(__file__).parents[1]
    name = f"{tempfile.mkdtemp(prefix='run-')}/{package.name}"
    SparkSession.active().sparkContext.addPyFile(shutil.make_archive(name, "zip", package.parent, package.name))


def with_package(df: DataFrame) -> DataFrame:
    """``df``, once its executors have this package: they need not have it
    installed to run the operators' Python functions."""
    _send_package(df.sparkSession.sparkContext.applicationId)
    return df


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows come straight from files, else stored first.

    Whoever needs a row's key more than once calls this before.
    """
    try:
        docs.select("_metadata.file_path")
        return docs
    except AnalysisException:
        return stored(docs, "rows")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` as one record column ``doc`` beside its row key.

    The record keeps the input's columns apart from whatever an operator adds.
    """
    key = [F.xxhash64("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_index")]
    return in_files(docs).select(F.struct("*").alias("doc"), *key)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row keys are in ``kept``, unchanged."""
    return with_row_key(docs).join(kept.select(*ROW_KEY), ROW_KEY, "left_semi").select("doc.*")


def map_texts(
    docs: DataFrame, function: Callable[..., tuple], result: str, columns: tuple[str, ...] = ("doc_id",), text: str = "text", with_columns: bool = False
) -> DataFrame:
    """Apply ``function`` to every whole text; a null text counts as empty.

    With ``with_columns`` it also receives the values of ``columns``.  Returns ``columns`` and the fields that ``result`` declares.  Texts go
    through Python a few hundred at a time, so memory stays bounded.
    """
    wanted = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).alias("text_"))
    head = docs.select(*columns)
    fields = docs.sparkSession.createDataFrame([], result).schema
    schema = type(fields)([*head.schema.fields, *fields.fields])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        kinds = [out.field(i).type for i in range(len(columns), len(out))]
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                given = [part.column(len(columns)).to_pylist(), *(part.column(i).to_pylist() for i in range(len(columns)) if with_columns)]
                found = list(zip(*map(function, *given), strict=True))
                made = [pa.array(v, kind) for v, kind in zip(found, kinds, strict=True)]
                kept = [part.column(i).cast(out.field(i).type) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*kept, *made], schema=out)

    return with_package(wanted).mapInArrow(work, schema)
