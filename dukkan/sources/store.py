"""A versioned folder of tables: the unit of publishing.

Parquet files cannot be updated in place, so a job that changes tables writes the whole
set of changed tables into a new version folder and writes a completion marker last.
Readers see only complete versions, so a failed or half-written job is never visible, and
older versions are never touched.  Tables a version does not rewrite are read from the
latest earlier version that has them.

Every attempt to write a version gets its own folder, so a retried or restarted job
never overwrites or deletes files an earlier attempt left behind; only the attempt that
writes the marker counts.

Layout::

    <root>/v=00000001.<attempt>/<table>/part-*.parquet
    <root>/v=00000001.<attempt>/_COMPLETE
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMPLETE"
#: Pieces of a growing table that are merged into a larger one.
PIECES = 16
#: Tables of one version that are written at the same time.
WRITES = 8


class Store:
    """Versioned tables under ``root``, shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, str] = {}
        self._tables: dict[int, list[str]] = {}

    # -- file system helpers (Hadoop FileSystem, so any shared store works) --
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return path.getFileSystem(conf), jvm

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def _write_text(self, path: str, text: str) -> None:
        fs, jvm = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(path), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str:
        fs, jvm = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(path))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def _complete(self, version: int | None = None) -> dict[int, str]:
        """Complete versions (or only ``version``, without listing the others) and the folder of the
        attempt that completed each."""
        fs, jvm = self._fs()
        name = "v=*" if version is None else f"v={version:08d}.*"
        found: dict[int, str] = {}
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/{_MARKER}")) or []:
            name = status.getPath().getParent().getName()
            number = int(name[2:].split(".")[0])
            folder = f"{self.root}/{name}"
            if number not in found or folder < found[number]:
                found[number] = folder
        return found

    def done(self, version: int) -> bool:
        """Whether ``version`` is complete."""
        return bool(self._complete(version))

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return sorted(self._complete())

    def _version_dir(self, version: int) -> str:
        """The folder of a complete version, or of this process's attempt at writing it."""
        complete = self._complete(version)
        if version in complete:
            return complete[version]
        if version not in self._attempts:
            self._attempts[version] = f"{self.root}/v={version:08d}.{uuid.uuid4().hex}"
        return self._attempts[version]

    def begin(self) -> int:
        """Reserve the next version number.  Nothing is visible until ``commit``."""
        done = self.versions()
        return (done[-1] + 1) if done else 1

    def write(self, version: int, name: str, df: DataFrame) -> DataFrame:
        """Write one table into an uncommitted version and return it read back from the
        files, which also cuts the lineage of whatever produced it."""
        path = f"{self._version_dir(version)}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, version: int, names: list[str]) -> int:
        """Make a version visible by writing its completion marker, last."""
        self._write_text(f"{self._version_dir(version)}/{_MARKER}",
                         json.dumps({"tables": sorted(set(names))}))
        return version

    def publish(self, tables: dict[str, DataFrame], version: int | None = None) -> int:
        """Write ``tables`` as a new version and return its number.

        With an explicit ``version`` (a stream's batch id, say) a version that is already
        complete is left alone, so replaying the same batch is a no-op.
        """
        if version is None:
            version = self.begin()
        elif self.done(version):
            return version
        self._version_dir(version)  # one folder for all tables
        with ThreadPool(WRITES) as pool:
            pool.starmap(lambda name, df: self.write(version, name, df), tables.items())
        return self.commit(version, list(tables))

    def tables_in(self, version: int, folder: str | None = None) -> list[str]:
        """Tables written in a complete version (read once from its marker).  A caller that
        knows the version's ``folder`` spares the search for it."""
        if version not in self._tables:
            marker = f"{folder or self._version_dir(version)}/{_MARKER}"
            self._tables[version] = json.loads(self._read_text(marker))["tables"]
        return self._tables[version]

    def append(self, version: int, name: str, rows: DataFrame,
               merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Publish ``rows`` as what ``version`` adds to a table that grows by one piece a version.

        Every ``PIECES`` pieces are merged into a larger one, and ``PIECES`` of those again, so a version
        rewrites few old rows and a reader opens few pieces.  ``merge`` drops rows that later ones
        replace.  Versions count from 1 without gaps; a complete one is left alone."""
        if self.done(version):
            return
        self.write(version, name, rows)
        names, size = [name], 1
        while version % (size * PIECES) == 0:
            folders = {version: self._version_dir(version)}
            for older in range(version - size * (PIECES - 1), version, size):
                folders |= self._complete(older)
            merged = self.spark.read.parquet(*[f"{f}/{names[-1]}" for f in folders.values()])
            size *= PIECES
            names.append(f"{name}.{size}")
            self.write(version, names[-1], merge(merged))
        self.commit(version, names)

    def read_all(self, name: str, after: int = 0) -> DataFrame | None:
        """All rows of a table that every version adds to, or those of versions ``after`` one; None
        when there are none."""
        complete, paths = self._complete(), []
        version = max(complete, default=0)
        while version > after:
            size = 1
            if version in complete:
                tables = self.tables_in(version, complete[version])
                while f"{name}.{size * PIECES}" in tables and version - size * PIECES >= after:
                    size *= PIECES
                if name in tables:
                    piece = name if size == 1 else f"{name}.{size}"
                    paths.append(f"{complete[version]}/{piece}")
            version -= size
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest complete version)."""
        for v, folder in sorted(self._complete().items(), reverse=True):
            if (version is None or v <= version) and name in self.tables_in(v, folder):
                return self.spark.read.parquet(f"{folder}/{name}")
        raise KeyError(f"table {name} is in no complete version under {self.root}")

    def has(self, name: str) -> bool:
        try:
            self.read(name)
            return True
        except KeyError:
            return False

    def latest(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

