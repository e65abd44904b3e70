"""Stored layer tables in the session catalog.

Two write rules exist. Bronze and silver keep their schema: a write whose
columns or types differ is refused before anything is touched, so the old rows
stay. Gold and predictions are dropped and recreated, accepting a new schema.
Both record the written row count with an ``Observation`` during the write, so
no second pass over the data is needed to report it.

Every write goes to a new folder. The table points to it only once it is complete, so a
write that dies leaves the old rows in place, and what it left behind blocks no later one.
The folders of earlier versions stay, as readers may still use them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class SchemaMismatchError(ValueError):
    """A write would change a stored table's columns or types."""


@dataclass(frozen=True)
class Workspace:
    """A namespace in the session catalog that holds one set of layer tables."""

    spark: SparkSession
    namespace: str
    table_format: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "stationlab") -> "Workspace":
        """A new, uniquely named namespace, so concurrent runs never share tables."""
        ws = cls(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")
        ws.ensure()
        return ws

    def ensure(self) -> None:
        """Create the namespace when missing; repeating it is harmless."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")

    def table(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.namespace}`.`{name}`")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def location(self) -> str:
        """Folder of the namespace, where side files such as saved models go."""
        rows = self.spark.sql(f"DESCRIBE NAMESPACE EXTENDED `{self.namespace}`").collect()
        for row in rows:
            if row[0].strip().lower() == "location":
                return row[1]
        raise RuntimeError(f"namespace {self.namespace} has no location")

    def path(self, name: str) -> str:
        return f"{self.location().rstrip('/')}/{name}"


def schema_difference(stored, new) -> str | None:
    """Describe how two schemas differ in column names, order or types; None if equal."""
    a = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    b = [(f.name, f.dataType.simpleString()) for f in new.fields]
    if a == b:
        return None
    names_a, names_b = [n for n, _ in a], [n for n, _ in b]
    missing = [n for n in names_a if n not in names_b]
    extra = [n for n in names_b if n not in names_a]
    parts = []
    if missing:
        parts.append(f"missing columns {missing}")
    if extra:
        parts.append(f"new columns {extra}")
    retyped = [
        f"{n}: {ta} -> {dict(b)[n]}" for n, ta in a if n in dict(b) and dict(b)[n] != ta
    ]
    if retyped:
        parts.append(f"changed types {retyped}")
    if not parts:
        parts.append(f"column order {names_a} -> {names_b}")
    return "; ".join(parts)


def _write_version(ws: Workspace, name: str, df: DataFrame) -> tuple[str, int]:
    """Write the rows to a folder of their own; returns the folder and the row count."""
    path = ws.path(f"{name}-{uuid.uuid4().hex}")
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(ws.table_format).save(path)
    return path, int(obs.get["rows"])


def overwrite_table(ws: Workspace, name: str, df: DataFrame) -> int:
    """Replace a table's rows, refusing any change of schema. Returns the row count."""
    if not ws.exists(name):
        return replace_table(ws, name, df)
    diff = schema_difference(ws.read(name).schema, df.schema)
    if diff:
        raise SchemaMismatchError(f"refusing to overwrite {ws.table(name)}: {diff}")
    path, rows = _write_version(ws, name, df)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    ws.spark.sql(f"ALTER TABLE {ws.table(name)} SET LOCATION '{quoted}'")
    ws.spark.catalog.refreshTable(ws.table(name))
    return rows


def replace_table(ws: Workspace, name: str, df: DataFrame) -> int:
    """Put a new table with new rows and schema in a table's place. Returns the row count."""
    path, rows = _write_version(ws, name, df)
    ws.spark.sql(f"DROP TABLE IF EXISTS {ws.table(name)}")
    ws.spark.catalog.createTable(ws.table(name), path=path, source=ws.table_format, schema=df.schema)
    return rows


def append_table(ws: Workspace, name: str, df: DataFrame) -> int:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("append").format(ws.table_format).saveAsTable(ws.table(name))
    return int(obs.get["rows"])


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for materialised intermediates, as the cluster names it.

    ``spark.checkpoint.dir`` when set; otherwise a folder under the session's
    warehouse directory, which the tables already require to be shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later actions read the checkpoint instead of recomputing the plan, and a
    lost executor costs a re-read, not a recomputation from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
