"""Small file-system helpers over Hadoop's FileSystem API.

They work for every file system the cluster can reach (local, HDFS, object
stores), which Python's own file functions cannot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def remove(self, path: str) -> None:
        """Delete a file or a folder with all it holds."""
        p, fs = self._path(path)
        fs.delete(p, True)

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_text_atomic(self, path: str, text: str) -> None:
        """Create ``path`` holding ``text`` so that readers see all or nothing.

        The text goes to a hidden temporary name first and is then renamed,
        which is atomic on HDFS and local disks; on object stores the single
        upload on close is itself atomic.  An existing ``path`` is an error.
        """
        p, fs = self._path(path)
        parent = p.getParent()
        fs.mkdirs(parent)
        tmp = self._jvm.org.apache.hadoop.fs.Path(parent, "." + p.getName() + ".tmp-" + _token())
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p) or not fs.rename(tmp, p):
            raise FileExistsError(f"{path} already exists")

    def qualify(self, path: str) -> str:
        p, fs = self._path(path)
        return str(fs.makeQualified(p).toString())


def _token() -> str:
    import uuid

    return uuid.uuid4().hex[:12]
