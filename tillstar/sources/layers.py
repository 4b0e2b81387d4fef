"""Stored warehouse layers with atomic step commits.

Parquet has no transactions, so a warehouse keeps a small commit log next
to its layers. Every write goes to a fresh folder; the folder becomes part
of its layer only when a commit record naming it is published. A commit
record is written to a temporary name and renamed to the next sequence
number, which is atomic on HDFS and local file systems and refuses to
overwrite an existing record. Readers take the newest record, so a
half-written folder is never read, and a restarted load sees exactly which
steps finished. All file access goes through the Hadoop FileSystem of the
session, so the same code runs against local disk, HDFS or an object store.

Layers are appended (a new folder joins the list) or replaced (the list is
set to the new folder). A layer may be partitioned by one column; then the
list names the folder of every value, and single values can be replaced
while all others stay as they are. Folders dropped by a replace are left in
place: the store never deletes data it did not write in the same run.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# How stored tables are written, whatever the session says. Generated code that is too
# long for the JVM to compile runs in smaller pieces; rows go to the files of their
# partition values without being sorted by them; a join looks up its smaller side in
# memory, if each piece of it is small, instead of sorting both; and rows sorted before
# small tables are joined to them are written in that order.
WRITING = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.EliminateSorts",
}


@contextmanager
def writing(spark: SparkSession):
    """Apply the settings of ``WRITING`` inside, and the session's own again afterwards."""
    before = {name: spark.conf.get(name, None) for name in WRITING}
    for name, value in WRITING.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class HadoopFiles:
    """Minimal file operations through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return self._fs(p).exists(self._path(p))

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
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

    def publish_text(self, p: str, text: str) -> bool:
        """Write ``text`` to ``p`` atomically; False if ``p`` already exists."""
        fs = self._fs(p)
        target = self._path(p)
        if fs.exists(target):
            return False
        tmp = self._path(f"{p}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(fs.rename(tmp, target))


def checkpoint_id(files: HadoopFiles, checkpoint: str) -> str:
    """The id that a running stream has written into its checkpoint folder."""
    return json.loads(files.read_text(f"{checkpoint}/metadata"))["id"]


@dataclass
class Catalog:
    """The published state of a warehouse: layer folders, schemas and finished steps."""

    version: int = 0
    layers: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    steps: list[str] = field(default_factory=list)
    meta: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"layers": self.layers, "schemas": self.schemas, "steps": self.steps, "meta": self.meta})


class LayerStore:
    """Parquet layers under ``root`` with a commit log in ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)
        self._log = f"{self.root}/_commits"
        self.catalog = self._load()
        # Called with the step names just before each commit; raising there
        # stops a load between writing a step's folders and publishing them.
        self.before_commit = None
        self._rebuilding = False

    def _load(self) -> Catalog:
        names = [n for n in self.files.list_names(self._log) if n.endswith(".json")]
        if not names:
            return Catalog()
        latest = max(names, key=lambda n: int(n.split(".")[0]))
        data = json.loads(self.files.read_text(f"{self._log}/{latest}"))
        return Catalog(int(latest.split(".")[0]), data["layers"], data["schemas"], data["steps"], data.get("meta", {}))

    def refresh(self) -> None:
        self.catalog = self._load()

    # Reading -------------------------------------------------------------

    def has(self, layer: str) -> bool:
        return layer in self.catalog.schemas

    def read(self, layer: str, values: list | None = None) -> DataFrame:
        """The committed rows of a layer; of a partitioned one only those with the given partition ``values``."""
        parts = self.catalog.layers.get(layer, [])
        if values is not None:
            parts = [p for p in parts if self.value(p) in {str(v) for v in values}]
        return self.read_parts(layer, parts)

    def read_tagged(self, layer: str, tag: str) -> DataFrame:
        """The committed rows of ``layer`` written under ``tag`` (one batch's rows)."""
        return self.read_parts(layer, self.tagged(layer, tag))

    def tagged(self, layer: str, tag: str) -> list[str]:
        """The committed parts of ``layer`` written under ``tag``."""
        return [p for p in self.catalog.layers.get(layer, []) if p.split("/")[1].startswith(f"run={tag}-")]

    def read_parts(self, layer: str, parts: list[str]) -> DataFrame:
        """The rows of some parts of a layer (none, with its schema, for an empty list)."""
        schema = T.StructType.fromJson(json.loads(self.catalog.schemas[layer]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if parts[0].split("/")[-1].split("=")[0] in schema.names:
            reader = reader.option("basePath", f"{self.root}/{layer}")
        return reader.parquet(*[f"{self.root}/{p}" for p in parts]).select(*schema.names)

    @staticmethod
    def value(part: str) -> str | None:
        """The partition value that a part holds; None for a layer without partitions."""
        folders = part.split("/")
        return folders[2].split("=", 1)[1] if len(folders) > 2 else None

    def done(self, step: str) -> bool:
        return step in self.catalog.steps

    # Writing -------------------------------------------------------------

    def write(self, layer: str, df: DataFrame, tag: str = "all", partition_by: str | None = None, row_group: int | None = None) -> list[str]:
        """Write ``df`` to a fresh folder of ``layer`` and return its parts; not visible until committed."""
        folder = f"{layer}/run={tag}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if row_group is not None:
            writer = writer.option("parquet.block.size", row_group)
        with writing(df.sparkSession):
            (writer if partition_by is None else writer.partitionBy(partition_by)).parquet(f"{self.root}/{folder}")
        if partition_by is None:
            return [folder]
        return [f"{folder}/{n}" for n in sorted(self.files.list_names(f"{self.root}/{folder}")) if "=" in n]

    def commit(
        self,
        appends: dict[str, tuple[list[str], T.StructType]] | None = None,
        replaces: dict[str, tuple[list[str], T.StructType]] | None = None,
        steps: list[str] | None = None,
        meta: dict | None = None,
        values: dict[str, list] | None = None,
    ) -> None:
        """Publish parts, finished steps and metadata in one atomic commit record.

        ``values`` names, for a partitioned layer in ``replaces``, the partition
        values that the new parts stand in for; other values keep their parts.
        """
        if self.before_commit is not None:
            self.before_commit(steps or [])
        cat = self.catalog
        layers = {k: list(v) for k, v in cat.layers.items()}
        schemas = dict(cat.schemas)
        for layer, (parts, schema) in (appends or {}).items():
            layers.setdefault(layer, []).extend(parts)
            schemas[layer] = schema.json()
        for layer, (parts, schema) in (replaces or {}).items():
            replaced = None if values is None or layer not in values else {str(v) for v in values[layer]}
            kept = [p for p in layers.get(layer, []) if replaced is not None and self.value(p) not in replaced]
            layers[layer] = kept + parts
            schemas[layer] = schema.json()
        new = Catalog(
            cat.version + (not self._rebuilding), layers, schemas, cat.steps + [s for s in (steps or []) if s not in cat.steps],
            {**cat.meta, **(meta or {})},
        )
        if self._rebuilding:
            self.catalog = new
            return
        self.files.mkdirs(self._log)
        if not self.files.publish_text(f"{self._log}/{new.version:010d}.json", new.to_json()):
            raise RuntimeError(f"another writer committed version {new.version} of {self.root}")
        self.catalog = new

    def start_over(self) -> None:
        """Forget all layers and steps for a rebuild; readers keep the old ones until :meth:`publish`."""
        self.catalog = Catalog(self.catalog.version)
        self._rebuilding = True

    def publish(self) -> None:
        """Put everything committed since :meth:`start_over` in place of the old layers, in one commit."""
        self._rebuilding = False
        self.commit()

    @contextmanager
    def one_commit(self):
        """Publish all commits made inside together at the end, or none of them if one fails."""
        before, self._rebuilding = self.catalog, True
        try:
            yield
        except BaseException:
            self.catalog, self._rebuilding = before, False
            raise
        if self.catalog is before:
            self._rebuilding = False
        else:
            self.publish()

    def append(self, layer: str, df: DataFrame, step: str | None = None) -> None:
        self.commit(appends={layer: (self.write(layer, df), df.schema)}, steps=[step] if step else None)

    def replace(self, layer: str, df: DataFrame, step: str | None = None) -> None:
        self.commit(replaces={layer: (self.write(layer, df), df.schema)}, steps=[step] if step else None)

    def path(self, relative: str) -> str:
        return f"{self.root}/{relative}"


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new folder for a job's stored layers under the session's checkpoint directory.

    Uses ``spark.checkpoint.dir``, the shared folder a cluster names for
    lineage cuts. A local session without one gets a temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored layers")
        import tempfile

        base = tempfile.mkdtemp(prefix="tillstar-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def landed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe when an executor is lost."""
    path = scratch_root(df.sparkSession, "step")
    with writing(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
