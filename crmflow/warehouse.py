"""Stored tables that replace rows and schema without ever being half-written.

Each table is a folder of numbered versions, ``<location>/<name>/v00000001``.
A build writes a new version folder; Spark's ``_SUCCESS`` marker makes it the
current one. Readers always take the newest successful version, so a failed
or interrupted build leaves the previous table readable, and a schema change
simply arrives with the next version. A version can also be written without the
marker and published later, so that several tables change together. One writer
per table is assumed. Old versions are kept; ``superseded`` lists them for the
operator of the warehouse, who decides how long they stay.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{8})$")
SUCCESS_MARKER = "_SUCCESS"
RELEASES = "_releases"


def has_output(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has finished."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS_MARKER}")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class MissingTableError(LookupError):
    """The named table has no successfully written version."""


@dataclass(frozen=True)
class StoredTable:
    name: str
    path: str
    n_rows: int
    n_columns: int


class TableStore:
    """Named Parquet tables below one warehouse location (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._written: set[str] = set()  # version folders made through this object

    # -- file system access through the session's Hadoop configuration
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _last_release(self) -> tuple[int, list[str]]:
        """Number and table folders of the newest release, one small file below ``_releases``."""
        fs, folder = self._fs_path(f"{self.location}/{RELEASES}")
        numbers = [int(n) for st in (fs.listStatus(folder) if fs.exists(folder) else [])
                   if (n := st.getPath().getName()).isdigit()]
        if not numbers:
            return 0, []
        stream = fs.open(self._fs_path(f"{self.location}/{RELEASES}/{max(numbers):08d}")[1])
        try:
            return max(numbers), bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()

    def _mark(self, folders: list[str]) -> None:
        for folder in folders:
            fs, marker = self._fs_path(f"{self.location}/{folder}/{SUCCESS_MARKER}")
            if not fs.exists(marker):
                fs.create(marker, True).close()

    def _versions(self, name: str) -> list[tuple[int, str, bool]]:
        fs, p = self._fs_path(f"{self.location}/{name}")
        if not fs.exists(p):
            return []
        released = self._last_release()[1]
        out = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and st.isDirectory():
                vpath = st.getPath().toString()
                ok = f"{name}/{m.group()}" in released or fs.exists(self._fs_path(f"{vpath}/{SUCCESS_MARKER}")[1])
                out.append((int(m.group(1)), vpath, ok))
        return sorted(out)

    def current_path(self, name: str) -> str:
        good = [v for v in self._versions(name) if v[2]]
        if not good:
            raise MissingTableError(f"table {name} has no stored version in {self.location}")
        return good[-1][1]

    def exists(self, name: str) -> bool:
        return any(v[2] for v in self._versions(name))

    def read(self, name: str) -> DataFrame:
        """Current rows of a table; also registered as a temporary view of that name."""
        df = self.spark.read.parquet(self.current_path(name))
        df.createOrReplaceTempView(name)
        return df

    def superseded(self, name: str) -> list[str]:
        """Folders of all versions but the current one."""
        current = self.current_path(name)
        return [path for _, path, _ in self._versions(name) if path != current]

    def remove_superseded(self, name: str) -> list[str]:
        """Delete the old versions of a table that this object wrote itself; return those left to the operator."""
        left = []
        for path in self.superseded(name):
            if "/".join(path.split("/")[-2:]) in self._written:
                fs, folder = self._fs_path(path)
                fs.delete(folder, True)
            else:
                left.append(path)
        return left

    def publish(self, tables: list[StoredTable]) -> None:
        """Make versions that were written with ``publish=False`` the current ones, all at once.

        A release file that names them all is renamed into place, which readers go
        by; then each version gets its own marker, or at the next release if this stops.
        """
        number, before = self._last_release()
        self._mark(before)
        folders = ["/".join(table.path.split("/")[-2:]) for table in tables]
        fs, aside = self._fs_path(f"{self.location}/{RELEASES}/.{uuid.uuid4().hex}")
        stream = fs.create(aside, False)
        stream.write(bytearray("\n".join(folders).encode()))
        stream.close()
        if not fs.rename(aside, self._fs_path(f"{self.location}/{RELEASES}/{number + 1:08d}")[1]):
            raise RuntimeError(f"release {number + 1} exists already in {self.location}: is there another writer?")
        self._mark(folders)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              publish: bool = True) -> StoredTable:
        """Store ``df`` as the new version of ``name``; rows are counted during the write."""
        versions = self._versions(name)
        number = (versions[-1][0] + 1) if versions else 1
        path = f"{self.location}/{name}/v{number:08d}"
        obs = Observation(f"store_{name}_{uuid.uuid4().hex[:8]}")
        writer = (df.observe(obs, F.count(F.lit(1)).alias("n_rows")).write.mode("errorifexists")
                  .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(publish).lower()))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.add(f"{name}/v{number:08d}")
        return StoredTable(name, path, int(obs.get["n_rows"]), len(df.columns))
