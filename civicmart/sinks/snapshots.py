"""Replace a table, or some partitions of it, without deleting anything.

A write never overwrites in place.  Each write goes to a new version folder and
is published by a small commit file under ``_commits``; readers take the latest
committed version.  So:

* a rerun replaces the previous run's rows, and no row of an earlier run
  survives in what readers see, even when a partition's rows vanish;
* a job that fails before its commit leaves the previous version in force;
* files that an earlier run wrote are never removed by this code.

``replace_table`` versions the whole table (marts, the requests table, exports).
``replace_partitions`` versions each value of a key column independently (one
folder per load in the raw backup, one per run in the check history): writing a
load replaces that load only.  Readers open only the folders that the latest commit
of each key names.

Commit files are metadata written and listed through the Hadoop file system of
the session (the same one Spark writes the data with), so they cost no Spark job.
A commit file is written under a temporary name and renamed into place.  Every
``MANIFEST_EVERY`` commits of a keyed store, the writer also publishes a manifest
with the latest version of every key, so a reader opens one manifest and the few
commits after it however long the store's history is.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions.concurrency import run_all

_COMMIT_NAME = re.compile(r"^\d{20}-[0-9a-f]{8}\.json$")
_MANIFEST_NAME = re.compile(r"^manifest-(\d{20}-[0-9a-f]{8})\.json$")
MANIFEST_EVERY = 16
# Characters that Spark writes as %XX in folder names.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def new_version() -> str:
    """A version id that sorts in write order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class _Fs:
    """The Hadoop file system of a path, as seen by the session."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, text: str):
        return self._jvm.org.apache.hadoop.fs.Path(text)

    def write_text(self, path: str, text: str) -> None:
        tmp = self.path(f"{path}.tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(tmp, self.path(path)):
            raise OSError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_names(self, folder: str) -> list[str]:
        p = self.path(folder)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]


def _commit(
    spark: SparkSession, path: str, version: str, schema: T.StructType, parts: Sequence[str] = (), emptied: Sequence[str] = ()
) -> None:
    body = json.dumps({"version": version, "schema": schema.jsonValue(), "parts": list(parts), "emptied": list(emptied)})
    _Fs(spark, path).write_text(f"{path}/_commits/{version}.json", body)


def _commit_names(spark: SparkSession, path: str) -> list[str]:
    names = _Fs(spark, path).list_names(f"{path}/_commits")
    return sorted(n for n in names if _COMMIT_NAME.match(n))


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: list[str] | None = None,
) -> str:
    """Write ``df`` as the new current version of the table at ``path``.

    With ``partition_by`` the files are laid out one folder per value; rows are
    range-partitioned on the partition column and ``cluster_by`` so that a large
    value is split over several tasks, and sorted within each file so readers can
    skip row groups.
    """
    version = new_version()
    target = f"{path}/version={version}"
    if partition_by is not None:
        order = [partition_by] + list(cluster_by or [])
        out = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
        out.write.partitionBy(partition_by).mode("errorifexists").parquet(target)
    else:
        df.write.mode("errorifexists").parquet(target)
    _commit(df.sparkSession, path, version, df.schema)
    return target


def current_version(spark: SparkSession, path: str) -> tuple[str, T.StructType] | None:
    """(version, schema) of the latest commit of a table, or None if never written."""
    names = _commit_names(spark, path)
    if not names:
        return None
    meta = json.loads(_Fs(spark, path).read_text(f"{path}/_commits/{names[-1]}"))
    return meta["version"], T.StructType.fromJson(meta["schema"])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed version of the table at ``path``, columns in written order."""
    found = current_version(spark, path)
    if found is None:
        raise FileNotFoundError(f"no committed table at {path}")
    version, schema = found
    df = spark.read.schema(schema).parquet(f"{path}/version={version}")
    return df.select(*schema.fieldNames())


def publish_together(tables: dict[str, DataFrame], path: str, allowed: bool = True) -> str:
    """Write several tables to one new version of ``path``; return its folder.

    With ``allowed`` one commit puts all of them in force at once; without it the
    previous version stays in force and the new one is only kept apart.
    """
    spark = next(iter(tables.values())).sparkSession
    version = new_version()
    folder = f"{path}/version={version}"
    run_all({name: (lambda df=df, name=name: df.write.parquet(f"{folder}/{name}")) for name, df in tables.items()})
    if allowed:
        _commit(spark, path, version, T.StructType())
    return folder


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables written under ``folder``."""
    return sorted(_Fs(spark, folder).list_names(folder.rstrip("/")))


def _folder_name(key: str, value: str) -> str:
    """The folder Spark writes the rows of a key value to."""
    return f"{key}=" + _ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", value)


def replace_partitions(df: DataFrame, path: str, key: str, owned: Sequence[str] = (), options: dict[str, str] | None = None) -> str:
    """Write the rows of every ``key`` value in ``df`` as that value's new version.

    ``owned`` lists values that this write replaces even when ``df`` has no row of them; they are
    empty from then on.  Other values not in ``df`` keep their current version.  ``key`` must be a
    string column.  The values written are read from this write's own folder, not the data.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    version = new_version()
    target = f"{path}/data/_version={version}"
    df.write.options(**(options or {})).partitionBy(key).mode("errorifexists").parquet(target)
    written = [name for name in _Fs(spark, path).list_names(target) if name.startswith(f"{key}=")]
    emptied = [name for name in (_folder_name(key, value) for value in owned) if name not in written]
    _commit(spark, path, version, df.schema, written, emptied)
    _maybe_write_manifest(spark, path)
    return version


def _latest_parts(spark: SparkSession, path: str) -> tuple[dict[str, str], dict | None, list[str]]:
    """(latest version per key folder, last schema json, commit names after the newest manifest)."""
    fs = _Fs(spark, path)
    names = fs.list_names(f"{path}/_commits")
    manifests = sorted(n for n in names if _MANIFEST_NAME.match(n))
    latest: dict[str, str] = {}
    schema = None
    since = ""
    if manifests:
        meta = json.loads(fs.read_text(f"{path}/_commits/{manifests[-1]}"))
        latest, schema = meta["latest"], meta["schema"]
        since = _MANIFEST_NAME.match(manifests[-1]).group(1)
    pending = sorted(n for n in names if _COMMIT_NAME.match(n) and n[:-5] > since)
    for name in pending:
        meta = json.loads(fs.read_text(f"{path}/_commits/{name}"))
        schema = meta["schema"]
        latest |= dict.fromkeys(meta["parts"], meta["version"])
        for part in meta["emptied"]:
            latest.pop(part, None)
    return latest, schema, pending


def _maybe_write_manifest(spark: SparkSession, path: str) -> None:
    latest, schema, pending = _latest_parts(spark, path)
    if len(pending) < MANIFEST_EVERY:
        return
    _Fs(spark, path).write_text(
        f"{path}/_commits/manifest-{pending[-1][:-5]}.json", json.dumps({"latest": latest, "schema": schema})
    )


def read_partitions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Every key value's latest committed rows, with ``key`` read back from the folder names."""
    latest, schema_json, _ = _latest_parts(spark, path)
    if schema_json is None:
        raise FileNotFoundError(f"no committed partitions at {path}")
    schema = T.StructType.fromJson(schema_json)
    if not latest:
        return spark.createDataFrame([], schema)
    read_schema = T.StructType([f for f in schema.fields if f.name != key] + [T.StructField(key, T.StringType())])
    folders = [f"{path}/data/_version={version}/{part}" for part, version in sorted(latest.items())]
    return spark.read.schema(read_schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.fieldNames())
