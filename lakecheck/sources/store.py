"""Versioned table storage on a shared folder.

Plain Parquet folders cannot be overwritten while they are being read, and
they keep no history.  :class:`TableStore` therefore writes every change of a
table as a new version folder ``<root>/<table>/v<N>`` and reads the latest one.
Old versions stay readable, which gives history, diffs between versions and
safe reruns: a rerun writes the same rows into a newer version instead of
mutating what another job may be reading.

Writes are Spark jobs that commit through Spark's output committer, so a lost
executor only re-runs its tasks; a version folder becomes visible to
:meth:`TableStore.read` only once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecheck.session import job_folder


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job_name: str) -> TableStore:
        """A store in a fresh folder of the session's shared checkpoint folder."""
        return cls(spark, job_folder(spark, job_name))

    # -- paths -----------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def _committed(self, name: str) -> list[tuple[int, str]]:
        """(version, kind) of committed folders: kind 'v' replaces, 'a' appends."""
        return sorted((number, kind) for number, kind, done in self._found(name) if done)

    def _found(self, name: str) -> list[tuple[int, str, bool]]:
        """(version, kind, committed) of all of the table's folders."""
        fs, jvm = self._fs()
        table_dir = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not fs.exists(table_dir):
            return []
        found = []
        for status in fs.listStatus(table_dir):
            leaf = status.getPath().getName()
            if leaf[:1] in ("v", "a") and leaf[1:].isdigit():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(leaf[1:]), leaf[0], done))
        return found

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        return [v for v, _ in self._committed(name)]

    def _folders(self, name: str, version: int) -> list[str]:
        """Folders whose union is the table at ``version``: the last full write, then appends."""
        chain = [(v, kind) for v, kind in self._committed(name) if v <= version]
        if not chain or chain[-1][0] != version:
            raise KeyError(f"table {name!r} has no committed version {version} in {self.root}")
        start = max((i for i, (_, kind) in enumerate(chain) if kind == "v"), default=0)
        return [f"{self.root}/{name}/{kind}{v}" for v, kind in chain[start:]]

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version}"

    # -- writes ----------------------------------------------------------
    def _next_version(self, name: str) -> int:
        """A number above every folder of the table, also above one that a stopped write left unfinished."""
        existing = [number for number, _, _ in self._found(name)]
        return max(existing, default=-1) + 1

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's contents by writing ``df`` as a new version; return it read back."""
        version = self._next_version(name)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.root}/{name}/v{version}")
        return self.read(name, version)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows as a new version; only the new rows are written."""
        if not self.versions(name):
            return self.write(name, df)
        version = self._next_version(name)
        df.write.mode("errorifexists").format("parquet").save(f"{self.root}/{name}/a{version}")
        return self.read(name, version)

    # -- reads -----------------------------------------------------------
    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read the latest (or a given) committed version of a table."""
        if version is None:
            existing = self.versions(name)
            if not existing:
                raise KeyError(f"table {name!r} has no committed version in {self.root}")
            version = existing[-1]
        return self.spark.read.parquet(*self._folders(name, version))

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))
