"""A versioned table store on plain Parquet.

Each table lives in ``<root>/<layer>/<name>/``.  A write goes to a fresh data
folder ``v<seq>-<token>``; only after the Spark job has finished and the new
data has passed its checks is a commit record ``_commits/<seq>.json`` created
atomically.  Readers open the data folder named by the highest commit record,
so they always see a table whole, either as before or as after a write, never
half written, and reading a table while its next version is written is safe.

A write that stops before its commit leaves an unreferenced data folder that
no reader looks at; a rerun takes a new folder.  The store assumes one writer
per table at a time.

Tables can also be filed by an integer value such as the sale month: the
commit record then names one folder per value, and a new version may carry
folders of earlier versions (or, for a clone, of another store's table) over
unchanged, so an upsert rewrites only the values it touches.  Old versions
stay readable until ``retire`` drops them.

Several tables can change as one: the versions written through
``within(release)`` stay out of every other reader's sight until ``release()``
creates that release's file, which shows all of them at once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.fs import FileSystem

COMMITS = "_commits"
RELEASES = "_releases"
# Folder-name column of tables filed by value; it never appears in the files.
VALUE_COLUMN = "__value"
# Half of what tables store is text of random hexadecimal digits (their hashed
# keys), which zstd packs into half the space that Spark's default needs.
COMPRESSION = "zstd"
# Values whose files a task keeps open at once, instead of sorting its rows.
OPEN_FILES = 100
# Data folders and commit records written by this process.
_WRITTEN: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Raises when the session names none; a machine-local folder would not
    survive the loss of an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the cluster's shared folder."""
    return f"{shared_root(spark)}/starmart/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps read files instead of repeating the work, also after an
    executor is lost.
    """
    path = folder(df.sparkSession, purpose)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gathered_by(df: DataFrame, value: Column) -> DataFrame:
    """``df`` with the rows of a ``value`` in few tasks, for a write that files
    them by it.  Only columns that later steps use are shuffled, so keys are
    best hashed and names looked up after this."""
    return df.withColumn(VALUE_COLUMN, value).hint("rebalance", VALUE_COLUMN).drop(VALUE_COLUMN)


def write_without_sorting(spark: SparkSession) -> None:
    """Let tasks that write a few values each keep a file open for each value;
    sorting their rows first would spill large tasks to disk."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(key, "0") == "0":
        spark.conf.set(key, str(OPEN_FILES))


class TableStore:
    """Tables of one warehouse, grouped in layers (``raw``, ``staging``, ``core``)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_publish: Callable[[str, str, int], None] | None = None,
        release: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self.on_publish = on_publish
        self.current_release = release
        self._shown = {None, release}
        write_without_sorting(spark)

    # -- locations -------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _commit_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/{COMMITS}"

    def _commits(self, layer: str, name: str) -> dict[int, tuple[str, str | None]]:
        """File name and release (None: none) of every commit record by number."""
        found = {}
        for file in self.fs.list_names(self._commit_dir(layer, name)):
            number, _, release = file.removesuffix(".json").partition("@")
            if file.endswith(".json") and number.isdigit():
                found[int(number)] = (file, release or None)
        return found

    def _visible(self, release: str | None) -> bool:
        if release not in self._shown and self.fs.exists(f"{self.root}/{RELEASES}/{release}.json"):
            self._shown.add(release)
        return release in self._shown

    def versions(self, layer: str, name: str) -> list[int]:
        """Numbers of the versions that this store's readers may see."""
        return sorted(n for n, (_, release) in self._commits(layer, name).items() if self._visible(release))

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    def commit_record(self, layer: str, name: str, version: int | None = None) -> dict:
        commits = self._commits(layer, name)
        visible = [n for n in sorted(commits, reverse=True) if version in (None, n) and self._visible(commits[n][1])]
        if not visible:
            raise FileNotFoundError(f"table {layer}.{name} does not exist, or not in version {version}")
        return json.loads(self.fs.read_text(f"{self._commit_dir(layer, name)}/{commits[visible[0]][0]}"))

    def _next_version(self, layer: str, name: str) -> tuple[int, str]:
        """Number and new data folder of a table's next version."""
        number = max(self._commits(layer, name), default=0) + 1
        data = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
        _WRITTEN.add(f"{self.table_dir(layer, name)}/{data}")
        return number, data

    def _commit(self, layer: str, name: str, record: dict) -> None:
        release = f"@{self.current_release}" if self.current_release else ""
        path = f"{self._commit_dir(layer, name)}/{record['version']:08d}{release}.json"
        self.fs.write_text_atomic(path, json.dumps(record))
        _WRITTEN.add(path)
        if self.on_publish is not None:
            self.on_publish(layer, name, record["version"])

    # -- releases ----------------------------------------------------------
    def within(self, release: str) -> "TableStore":
        """This store, writing versions that only it sees until their release."""
        return TableStore(self.spark, self.root, self.on_publish, release)

    def written_in(self, release: str, layer: str, name: str) -> bool:
        """Whether the table's newest version was written in ``release``."""
        commits = self._commits(layer, name)
        return bool(commits) and commits[max(commits)][1] == release

    def release(self, details: dict) -> None:
        """Show all versions of this store's release to every reader, at once."""
        self.fs.write_text_atomic(f"{self.root}/{RELEASES}/{self.current_release}.json", json.dumps(details))

    def releases(self, prefix: str = "") -> list[str]:
        """Names of finished releases, in order."""
        return [n.removesuffix(".json") for n in self.fs.list_names(f"{self.root}/{RELEASES}") if n.startswith(prefix)]

    def release_details(self, release: str) -> dict:
        return json.loads(self.fs.read_text(f"{self.root}/{RELEASES}/{release}.json"))

    def unfinished(self, layer: str, name: str) -> list[str]:
        """Releases that wrote the table and have not been finished."""
        return sorted({r for _, r in self._commits(layer, name).values() if r and not self._visible(r)})

    def retire(self, layer: str, name: str) -> list[str]:
        """Drop all versions but the current one.

        Only folders written by this process are removed.  Returns the other
        outdated ones, which their owner has to remove.
        """
        base, record = self.table_dir(layer, name), self.commit_record(layer, name)
        used = [rel for part in record.get("parts", {}).values() for rel in _folders(part)] or [record["data"]]

        def unused(folder: str) -> list[str]:
            """The outdated folders in ``folder``, as large as they come."""
            if folder in used:
                return []
            if not any(f.startswith(f"{folder}/") for f in used):
                return [folder]
            return [f for inner in self.fs.list_names(f"{base}/{folder}") for f in unused(f"{folder}/{inner}") if not inner.startswith("_")]

        outdated = [f for name_ in self.fs.list_names(base) if name_ != COMMITS for f in unused(name_)]
        own = [f for f in outdated if f"{base}/{f.split('/', 1)[0]}" in _WRITTEN]
        records = [f"{COMMITS}/{file}" for number, (file, _) in self._commits(layer, name).items() if number != record["version"]]
        for path in [f"{base}/{f}" for f in own] + [f"{base}/{f}" for f in records if f"{base}/{f}" in _WRITTEN]:
            self.fs.remove(path)
        return [f"{base}/{f}" for f in outdated if f not in own]

    # -- reads -----------------------------------------------------------
    def schema(self, layer: str, name: str) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.commit_record(layer, name)["schema"]))

    def read(self, layer: str, name: str, version: int | None = None, values: list | None = None) -> DataFrame:
        """The table as of its latest (or the given) committed version.

        For a table filed by value, ``values`` restricts the read to the
        folders of those values (text, or None for the null value).
        """
        rec = self.commit_record(layer, name, version)
        schema = T.StructType.fromJson(json.loads(rec["schema"]))
        base = self.table_dir(layer, name)
        if "parts" not in rec:
            return self.spark.read.schema(schema).parquet(f"{base}/{rec['data']}")
        parts = rec["parts"]
        wanted = parts.values() if values is None else [parts[_value_key(v)] for v in values if _value_key(v) in parts]
        paths = [_resolve(base, rel) for part in wanted for rel in _folders(part)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name) if self.exists(layer, name) else None

    def _streams(self, layer: str, name: str, applied: dict[str, int] | None) -> dict[str, int]:
        before = self.commit_record(layer, name).get("streams", {}) if self.exists(layer, name) else {}
        return before | (applied or {})

    # -- writes ----------------------------------------------------------
    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        meta: dict | Callable[[], dict] | None = None,
        applied: dict[str, int] | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``layer.name`` and return it read back.

        ``validate`` receives the written data and may raise to refuse it; the
        previous version then stays current.  With ``partition_by`` each value
        gets its own folder; rows are rebalanced by the partition columns, so
        each writer holds few values and adaptive execution splits a large
        value over as many writers as its size needs.  ``gathered`` says that
        each task of ``df`` holds few values already.  ``meta`` (or what it
        returns after the write) is kept in the commit record.  So is ``applied``, the last micro-batch taken from each
        stream, which later versions carry on.
        """
        seq, data = self._next_version(layer, name)
        path = f"{self.table_dir(layer, name)}/{data}"
        schema = df.schema
        writer_df = df
        if partition_by:
            writer_df = df if gathered else df.hint("rebalance", *partition_by)
            writer = writer_df.write.partitionBy(*partition_by)
        else:
            writer = writer_df.write
        writer.option("compression", COMPRESSION).mode("errorifexists").parquet(path)
        # Partition columns come back last, so keep the written order explicit.
        written = self.spark.read.schema(_reorder_for_read(schema, partition_by)).parquet(path)
        written = written.select(*schema.fieldNames())
        if validate is not None:
            validate(written)
        record = {
            "version": seq,
            "data": data,
            "schema": _reorder_for_read(schema, partition_by).json(),
            "partition_by": list(partition_by or []),
            "meta": dict((meta() if callable(meta) else meta) or {}),
            "streams": self._streams(layer, name, applied),
        }
        self._commit(layer, name, record)
        return self.read(layer, name).select(*schema.fieldNames())

    def publish_by_value(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        value: Column,
        carry: dict[str, str] | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        meta: dict | None = None,
        applied: dict[str, int] | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the next version, filed in one folder per distinct
        integer ``value`` (for example a sale month).

        Folders listed in ``carry`` (value text -> folder of an earlier
        version) become part of the new version without being rewritten, so
        a change to a few values rewrites only their folders.  The value is
        kept out of the files; the table's columns are exactly ``df``'s.
        ``gathered`` says that each task of ``df`` holds few values, as when
        it reads a table filed by the same value: then nothing is shuffled.
        """
        seq, data = self._next_version(layer, name)
        parts = dict(carry or {}) | self._write_by_value(layer, name, data, df, value, gathered)
        return self._commit_parts(layer, name, seq, data, df.schema, parts, validate, meta, applied)

    def _write_by_value(self, layer: str, name: str, data: str, df: DataFrame, value: Column, gathered: bool = False) -> dict[str, str]:
        """Write ``df`` to ``data``; the folder of each value, relative to the table."""
        base = self.table_dir(layer, name)
        filed = (df if gathered else gathered_by(df, value)).withColumn(VALUE_COLUMN, value.cast("bigint"))
        filed.write.option("compression", COMPRESSION).partitionBy(VALUE_COLUMN).mode("errorifexists").parquet(f"{base}/{data}")
        folders = [f for f in self.fs.list_names(f"{base}/{data}") if f.startswith(VALUE_COLUMN + "=")]
        return {_value_key(_folder_value(f)): f"{data}/{f}" for f in folders}

    def _commit_parts(self, layer, name, seq, data, schema, parts, validate=None, meta=None, applied=None) -> DataFrame:
        record = {"version": seq, "data": data, "schema": schema.json(), "parts": parts, "meta": dict(meta or {})}
        record["streams"] = self._streams(layer, name, applied)
        if validate is not None:
            paths = [_resolve(self.table_dir(layer, name), rel) for part in parts.values() for rel in _folders(part)]
            validate(self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema))
        self._commit(layer, name, record)
        return self.read(layer, name)

    def upsert_by_value(
        self,
        layer: str,
        name: str,
        batch: DataFrame,
        keys: list[str],
        value,
        meta: dict | None = None,
        applied: dict[str, int] | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Upsert ``batch`` on ``keys`` into a table filed by ``value`` (a
        function from a DataFrame to its integer value Column).

        The batch is computed and written once.  Only the folders of values
        that occur in it, or that hold a stored row with one of its keys, lose
        those rows and are written again beside the batch's; all others are
        carried over.  Finding them scans only the key and value columns of
        the stored table.  Stored rows with a null key are never replaced.
        ``gathered`` is as in ``publish_by_value``, for the batch.
        """
        from starmart.operators.incremental import keys_of, without_keys

        base = self.table_dir(layer, name)
        record = self.commit_record(layer, name) if self.exists(layer, name) else {"parts": {}}
        seq, data = self._next_version(layer, name)
        target = self.read(layer, name) if self.exists(layer, name) else None
        if target is not None:
            batch = batch.select(*target.columns)
        new = self._write_by_value(layer, name, f"{data}/new", batch, value(batch), gathered)
        old = record.get("parts")
        if target is None or not new:
            if old is None:  # an empty batch for a table that is not yet filed by value
                old = self._write_by_value(layer, name, f"{data}/kept", target, value(target))
            return self._commit_parts(layer, name, seq, data, batch.schema, {**old, **new}, None, meta, applied)
        arrived = self.spark.read.schema(batch.schema).parquet(*[f"{base}/{folder}" for folder in new.values()])
        batch_keys = keys_of(arrived, keys)
        if old is None or set(new) >= set(old):
            affected, carry = target, {}
        else:
            holding = target.select(*keys, value(target).alias("__v")).join(batch_keys, keys, "left_semi")
            touched = set(new) | {_value_key(r[0]) for r in holding.select("__v").distinct().collect()}
            affected = self.read(layer, name, values=[_folder_key_value(v) for v in touched])
            carry = {v: folder for v, folder in old.items() if v not in touched}
        left, in_place = without_keys(affected, batch_keys, keys)
        kept = self._write_by_value(layer, name, f"{data}/kept", left, value(left), in_place and old is not None)
        parts = carry | kept | {v: [kept[v], folder] if v in kept else folder for v, folder in new.items()}
        return self._commit_parts(layer, name, seq, data, batch.schema, parts, None, meta, applied)

    def derive_by_value(
        self, layer: str, name: str, inputs: list[tuple[str, str]], build: Callable[..., DataFrame], value, basis: str = "", as_is: tuple[str, str] | None = None
    ) -> DataFrame:
        """Bring a table up to date that ``build`` computes from ``inputs``.

        All of them are filed by the same value, and a row's value is that of
        the input row it comes from.  The commit record notes which folders
        each value was computed from, so only values whose folders changed
        since are read and written.  Another ``basis`` (whatever else ``build``
        depends on) recomputes every value; if nothing changed, no version is
        written.  The rows of table ``as_is``, which has all of the result's
        columns, are part of it too: its folders are named, not copied.
        """
        now: dict[str, list] = {}
        for source in [*inputs, *([as_is] if as_is else [])]:
            for v, part in self.commit_record(*source)["parts"].items():
                now.setdefault(v, [basis]).append([source[1], *_folders(part)])
        stored = self.commit_record(layer, name) if self.exists(layer, name) else {}
        before, parts = stored.get("meta", {}).get("built_from", {}), stored.get("parts", {})
        carry = {v: part for v, part in parts.items() if v in now and now[v] == before.get(v)}
        if stored and set(carry) == set(now) == set(parts):
            return self.read(layer, name)
        changed = [_folder_key_value(v) for v in now if v not in carry]
        rows = build(*[self.read(*source, values=changed) for source in inputs])
        seq, data = self._next_version(layer, name)
        written = self._write_by_value(layer, name, data, rows, value(rows), gathered=True)
        for v, part in self.commit_record(*as_is)["parts"].items() if as_is else []:
            if v not in carry:
                shared = [_resolve(self.table_dir(*as_is), folder) for folder in _folders(part)]
                written[v] = [*_folders(written.get(v, [])), *shared]
        return self._commit_parts(layer, name, seq, data, rows.schema, carry | written, meta={"built_from": now})

    def share(self, layer: str, name: str, df: DataFrame, source: tuple[str, str], validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Publish ``df``, some columns of the whole table ``source``, without
        copying data: the commit record names the folder of that table's
        current version.  ``validate`` is as in ``publish``."""
        record = self.commit_record(*source)
        if "parts" in record:
            raise ValueError(f"{'.'.join(source)} is filed by value")
        seq, _ = self._next_version(layer, name)
        shared = {_value_key(None): _resolve(self.table_dir(*source), record["data"])}
        return self._commit_parts(layer, name, seq, None, df.schema, shared, validate)

    def clone(self, layer: str, name: str, source: "TableStore") -> DataFrame:
        """Make ``layer.name`` of this store a copy of the same table in
        ``source`` without copying data: the new commit record names the
        source's folders.  Later upserts here write new folders here and never
        touch the source.  Only tables filed by value can be cloned."""
        rec = source.commit_record(layer, name)
        if "parts" not in rec:
            raise ValueError(f"{layer}.{name} is not filed by value")
        base = source.table_dir(layer, name)
        there = {k: [_resolve(base, rel) for rel in _folders(part)] for k, part in rec["parts"].items()}
        parts = {k: folders if len(folders) > 1 else folders[0] for k, folders in there.items()}
        seq, _ = self._next_version(layer, name)
        self._commit(layer, name, {"version": seq, "data": None, "schema": rec["schema"], "parts": parts, "meta": dict(rec.get("meta", {}))})
        return self.read(layer, name)


def _folders(part: str | list[str]) -> list[str]:
    """The folders that hold one value: one, or two after an upsert."""
    return [part] if isinstance(part, str) else part


def _resolve(base: str, folder: str) -> str:
    """A folder of a commit record: relative to the table, or absolute when
    it belongs to a cloned table."""
    return folder if folder.startswith("/") or ":" in folder.split("/", 1)[0] else f"{base}/{folder}"


def _value_key(v) -> str:
    return "null" if v is None else str(int(v))


def _folder_key_value(key: str):
    return None if key == "null" else int(key)


def _folder_value(folder: str):
    text = folder.split("=", 1)[1]
    return None if text == "__HIVE_DEFAULT_PARTITION__" else int(text)


def _reorder_for_read(schema: T.StructType, partition_by: list[str] | None) -> T.StructType:
    if not partition_by:
        return schema
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[c] for c in partition_by]
    return T.StructType(data + parts)
