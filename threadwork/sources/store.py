"""A versioned table store: publish several tables together, all or nothing.

Parquet has no multi-table transaction. Each publish writes every table into a
new version folder ``<root>/v00000007/<table>`` and only then writes the
marker ``_COMMITTED`` holding the manifest. Readers take the newest version
with a marker, so they see the previous complete version until the marker
exists. A version may also carry tables, or parts of a table, by the paths
they are already stored at, so a change to one table does not rewrite the
others and an append writes only the new rows.
A run that stops midway leaves a folder without marker, which
readers ignore; the next run picks a higher version number and never writes
into it. Versions are immutable. The store assumes a single writer at a time.

File-system calls go through Hadoop's ``FileSystem``, so the root may be on
any file system the cluster can reach.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadwork import schema as S

MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v(\d{8})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    # -- listing ---------------------------------------------------------
    def _version_dirs(self) -> list[int]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                found.append(int(m.group(1)))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def committed(self) -> list[int]:
        return [v for v in self._version_dirs()
                if self._fs.exists(self._path(f"{self.version_path(v)}/{MARKER}"))]

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def manifest(self, version: int | None = None) -> dict:
        v = self.latest() if version is None else version
        stream = self._fs.open(self._path(f"{self.version_path(v)}/{MARKER}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    # -- reading ---------------------------------------------------------
    def table_paths(self, table: str, version: int | None = None) -> list[str]:
        """Where a table of a version is stored: its own folder and/or carried parts."""
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        carried = self.manifest(v).get("paths", {})
        return list(carried.get(table, [f"{self.version_path(v)}/{table}"]))

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(*self.table_paths(table, version))

    def has(self, table: str, version: int | None = None) -> bool:
        v = self.latest() if version is None else version
        return v is not None and table in self.manifest(v)["tables"]

    def read_forum(self, version: int | None = None) -> S.Forum:
        return S.Forum(**{t: self.read(t, version) for t in S.FORUM_TABLES})

    def _files(self, part: str) -> list[str]:
        return [f.getPath().toString() for f in self._fs.listStatus(self._path(part))
                if f.getPath().getName()[0] not in "_."]

    def files(self, table: str, version: int | None = None) -> list[str]:
        """Every data file of a table; versions share the files that did not change."""
        return [f for part in self.table_paths(table, version) for f in self._files(part)]

    def split_files(self, table: str, ids: DataFrame) -> tuple[list[str], list[str]]:
        """The newest version's files of a table with none of the ``ids``, and those with some.

        Parts whose files all have none are given as a whole. Only the id
        column is read, and file names are all that reaches the driver.
        """
        hit = self.read(table).select("id", F.col("_metadata.file_name").alias("file"))
        names = {r["file"] for r in hit.join(ids, "id", "left_semi").select("file").distinct().collect()}
        without, having = [], []
        for part in self.table_paths(table):
            files = self._files(part)
            own = [f for f in files if f.rsplit("/", 1)[-1] in names]
            having += own
            without += [f for f in files if f not in set(own)] if own else [part]
        return without, having

    # -- writing ---------------------------------------------------------
    def publish(self, tables: dict[str, DataFrame], meta: dict | None = None,
                carried: dict[str, list[str]] | None = None) -> int:
        """Write the tables as one new version and commit it; return its number.

        ``carried`` lists, per table, parts already stored elsewhere that the
        version refers to instead of writing them again: an unchanged table
        is carried whole, and a table that is also in ``tables`` is the
        carried parts plus the newly written rows (an append). Carried paths
        must not be changed afterwards.
        """
        existing = self._version_dirs()
        version = (existing[-1] if existing else 0) + 1
        base = self.version_path(version)
        paths = {name: list(parts) for name, parts in (carried or {}).items()}
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
            if name in paths:
                paths[name].append(f"{base}/{name}")
        counts = {name: self.spark.read.parquet(*paths.get(name, [f"{base}/{name}"])).count()
                  for name in set(tables) | set(paths)}
        body = json.dumps({"version": version, "tables": counts, "paths": paths,
                           "meta": meta or {}}, sort_keys=True)
        out = self._fs.create(self._path(f"{base}/{MARKER}"), False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        return version

    def change(self, replaced: dict[str, DataFrame] | None = None,
               added: dict[str, DataFrame] | None = None, meta: dict | None = None,
               kept: dict[str, list[str]] | None = None) -> int:
        """Publish the newest version with some tables replaced or added to.

        Everything else is carried over: other tables, and all recorded
        values that ``meta`` does not name. Of the tables in ``kept`` only the
        given parts are.
        """
        replaced, before = replaced or {}, self.manifest()
        carried = {t: self.table_paths(t) for t in before["tables"] if t not in replaced} | (kept or {})
        return self.publish({**replaced, **(added or {})}, meta={**before["meta"], **(meta or {})},
                            carried=carried)

    def next_ids(self) -> dict[str, int]:
        """The recorded next id by table; empty for a store without versions."""
        return {} if self.latest() is None else dict(self.manifest()["meta"].get("next_ids", {}))

    def create_tables(self) -> int:
        """Publish the five forum tables empty, with their declared types."""
        return self.publish({name: self.spark.createDataFrame([], sch)
                             for name, sch in S.FORUM_SCHEMAS.items()},
                            meta={"next_ids": {"posts": 2, "comments": 2}})

    def counts(self, version: int | None = None) -> dict[str, int]:
        return dict(self.manifest(version)["tables"])


def open_forum_store(spark: SparkSession, root: str, forum: S.Forum) -> TableStore:
    """The store at ``root``, ready for changes.

    A store without versions first gets a copy of ``forum``, so that later
    versions do not depend on files outside the store, and the next post and
    comment ids.
    """
    store = TableStore(spark, root)
    if store.latest() is None:
        following = {t: (getattr(forum, t).agg(F.max("id")).first()[0] or 0) + 1
                     for t in ("posts", "comments")}
        store.publish(forum.tables(), meta={"next_ids": following})
    return store
