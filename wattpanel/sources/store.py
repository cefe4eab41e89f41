"""Stored tables and run folders on shared storage.

Parquet has no transactions and a path cannot be overwritten while it is read, so every
write goes to a new folder, and a numbered manifest lists the folders that make up each
table. Publishing renames one finished manifest into place, which switches all its tables
together. A write that stops halfway leaves the last manifest as it was, so reruns after a
stop are safe.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid
import weakref
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

STORE_CONF = "spark.wattpanel.store.dir"
#: Tries to publish while others publish to the same store.
PUBLISH_ATTEMPTS = 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    Only a local-mode session without that setting gets a fresh scratch folder of its
    own; on a cluster the setting is required, since machine-local folders are not
    visible to other executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        conf = tempfile.mkdtemp(prefix="wattpanel-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def materialize(df: DataFrame, name: str = "layer", compression: str = "snappy") -> DataFrame:
    """Compute `df` once into Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint but runs the plan a single time,
    and the read-back carries file statistics that adaptive execution can use."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/wattpanel-layers/{name}-{uuid.uuid4().hex}"
    df.write.mode("error").option("compression", compression).parquet(path)
    layer = spark.read.parquet(path)
    _layers[layer] = path
    return layer


#: Folder of each layer that this process stored and still refers to.
_layers: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def drop_layer(layer: DataFrame) -> None:
    """Delete the folder of a DataFrame that `materialize` returned, once no later step reads it.

    Anything else, such as a table that is only read, is left alone."""
    path = _layers.pop(layer, None)
    if path:
        fs, folder = _fs(layer.sparkSession, path)
        fs.delete(folder, True)


def store_root(spark: SparkSession) -> str:
    """Root of stored tables: `spark.wattpanel.store.dir`, else a folder beside the checkpoints."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    root = base.rstrip("/") + "/wattpanel-store"
    spark.conf.set(STORE_CONF, root)
    return root


def landing_store(spark: SparkSession, purpose: str, landing: str) -> TableStore:
    """The lasting store that a purpose has for one landing folder."""
    folder = hashlib.sha256(landing.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{store_root(spark).rstrip('/')}/{purpose}-{folder}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (works on any shared store)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, jpath = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []


class TableStore:
    """Versioned Parquet tables under one root: raw/, stage/, mart/ and runs/.

    A table consists of one folder, or of one folder for each slice, so that an update need only
    write the slices that it touches. The manifest maps table -> slice -> folder."""

    SLICE = "store_slice"
    WHOLE = ""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self.pending: dict[str, dict[str, str]] = {}
        self._written: set[str] = set()

    def _manifest(self) -> tuple[int, dict[str, dict[str, str]]]:
        """Number and content of the last published manifest."""
        folder = f"{self.root}/_manifests"
        numbers = [int(n[:-5]) for n in list_names(self.spark, folder) if n.endswith(".json") and n[:-5].isdigit()]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(read_text(self.spark, f"{folder}/{max(numbers):012d}.json"))

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])

    def _new_folder(self, name: str) -> str:
        return f"{name}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def exists(self, name: str) -> bool:
        return name in self._manifest()[1]

    def read(self, name: str, slices: list[str] | None = None) -> DataFrame | None:
        """A stored table, or only the named slices of it; None if there are none."""
        parts = self._manifest()[1].get(name, {})
        folders = [f for k, f in sorted(parts.items()) if slices is None or k in slices]
        return self._load(folders) if folders else None

    def read_pending(self, name: str) -> DataFrame | None:
        """A table as it will be after `publish()`."""
        if name not in self.pending:
            return self.read(name)
        folders = [f for _, f in sorted(self.pending[name].items())]
        return self._load(folders) if folders else None

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", publish: bool = True) -> DataFrame:
        """Write a new version and (unless publish=False) switch readers to it; returns the
        written rows read back, which cuts the lineage for later steps.

        mode 'overwrite' replaces the content (also with an empty result); 'append' adds
        rows to the current content; 'truncate' replaces it unless the batch is empty,
        in which case the stored table is left unchanged. With publish=False the version
        is recorded in `pending` and made current by `publish()`.
        """
        if mode == "append":
            stored = self.read(name)
            if stored is not None:
                df = stored.unionByName(df.select(*stored.columns))
        folder = self._new_folder(name)
        df.write.mode("error").parquet(f"{self.root}/{folder}")
        self._written.add(folder)
        written = self._load([folder])
        if mode == "truncate" and written.isEmpty():
            stored = self.read(name)
            return stored if stored is not None else written
        self.pending[name] = {self.WHOLE: folder}
        if publish:
            self.publish([name])
        return written

    def write_slices(self, df: DataFrame, name: str, slice_by: Column, publish: bool = True) -> None:
        """Replace the slices of a table that `df` has rows for; all of them become current together."""
        folder = self._new_folder(name)
        sliced = df.withColumn(self.SLICE, slice_by).hint("rebalance", self.SLICE)
        sliced.write.mode("error").partitionBy(self.SLICE).parquet(f"{self.root}/{folder}")
        names = [n for n in list_names(self.spark, f"{self.root}/{folder}") if n.startswith(f"{self.SLICE}=")]
        new = {n.split("=", 1)[1]: f"{folder}/{n}" for n in names}
        self._written.update(new.values())
        self.pending[name] = self._manifest()[1].get(name, {}) | new
        if publish:
            self.publish([name])

    def publish(self, names: list[str] | None = None) -> list[str]:
        """Make pending versions current, all at once; returns the table names switched."""
        names = sorted(self.pending if names is None else names)
        if not names:
            return names
        for _ in range(PUBLISH_ATTEMPTS):
            number, tables = self._manifest()
            tables.update({n: self.pending[n] for n in names})
            draft = f"{self.root}/_manifests/draft-{uuid.uuid4().hex}"
            write_text(self.spark, draft, json.dumps(tables, sort_keys=True))
            fs, source = _fs(self.spark, draft)
            _, target = _fs(self.spark, f"{self.root}/_manifests/{number + 1:012d}.json")
            if not fs.exists(target) and fs.rename(source, target):
                break  # else another writer was faster: its tables join the next manifest
        else:
            raise RuntimeError(f"other writers keep publishing to {self.root}")
        for n in names:
            del self.pending[n]
        return names

    def drop_replaced(self) -> None:
        """Delete folders that this object wrote and that are neither current nor pending any more.

        For loops that replace their own output; whoever still reads an older version must be done."""
        tables = [*self._manifest()[1].values(), *self.pending.values()]
        for folder in self._written - {f for parts in tables for f in parts.values()}:
            fs, path = _fs(self.spark, f"{self.root}/{folder}")
            fs.delete(path, True)
            self._written.discard(folder)


def stored_snapshots(spark: SparkSession, root: str, name: str) -> list[str]:
    """Finished snapshots of a name in all run folders, the latest first."""
    runs = sorted(list_names(spark, f"{root.rstrip('/')}/runs"), reverse=True)
    paths = [f"{root.rstrip('/')}/runs/{run}/snapshots/{name}" for run in runs]
    return [path for path in paths if path_exists(spark, f"{path}/_SUCCESS")]


class RunFolder:
    """A folder per run for snapshots and reports: <root>/runs/<run_id>/..."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.run_id = run_id or datetime.now(timezone.utc).strftime("run_%Y%m%d_%H%M%S_%f_") + uuid.uuid4().hex[:6]
        self.path = f"{(root or store_root(spark)).rstrip('/')}/runs/{self.run_id}"

    def snapshot(self, df: DataFrame, name: str) -> str:
        """Parquet snapshot of a DataFrame under the run folder."""
        path = f"{self.path}/snapshots/{name}"
        df.write.mode("overwrite").parquet(path)
        return path

    def report(self, df: DataFrame, name: str, fmt: str = "csv") -> str:
        """A QA or model table as CSV (with header) or JSON lines under the run folder."""
        path = f"{self.path}/reports/{name}"
        writer = df.coalesce(1).write.mode("overwrite")
        if fmt == "json":
            writer.json(path)
        else:
            writer.option("header", True).csv(path)
        return path

    def text(self, name: str, content: str) -> str:
        path = f"{self.path}/text/{name}"
        write_text(self.spark, path, content)
        return path

    def json(self, name: str, payload: dict) -> str:
        return self.text(name, json.dumps(payload, indent=2, sort_keys=True, default=str))
