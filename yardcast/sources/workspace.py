"""The directory in shared storage where a job stores its tables."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from yardcast.schema import Schema, to_ddl
from yardcast.session import overriding

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, for data that must survive executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="yardcast-"))
    return sc.getCheckpointDir()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


@dataclass(frozen=True)
class Workspace:
    """A directory of named Parquet tables.

    Jobs write only to their own named subdirectories and never overwrite the root directory.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Workspace:
        """Open a workspace at ``root``, by default a new path under the checkpoint directory."""
        if root is None:
            root = (
                f"{get_checkpoint_dir(spark).rstrip('/')}/yardcast-{uuid.uuid4().hex}"
            )
        return cls(spark, str(root).rstrip("/"))

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Workspace]:
        """Yield a temporary workspace. It is deleted on exit, so do not read its tables later."""
        workspace = cls.open(spark)
        try:
            yield workspace
        finally:
            fs, root_path = resolve_hadoop_path(spark, workspace.root)
            fs.delete(root_path, True)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists on the workspace's file system."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        return fs.exists(path)

    def list(self, name: str) -> Sequence[str]:
        """List the names of the entries directly under the named directory."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def put(self, name: str, content: bytes) -> None:
        """Atomically write a small new file."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        temp_path = path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            stream.write(content)
        if not fs.rename(temp_path, path):
            raise OSError(f"{self.path(name)} could not be written")

    def get(self, name: str) -> bytes:
        """Read the contents of a small file."""
        fs, path = resolve_hadoop_path(self.spark, self.path(name))
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def claim(self, name: str, provenance: Mapping[str, str]) -> None:
        """Record the provenance of the named output, or raise if a previous run's differs."""
        fs, path = resolve_hadoop_path(self.spark, self.path(f"_{name}_origin.json"))
        if not fs.exists(path) or not fs.getFileStatus(path).getLen():
            with closing(fs.create(path)) as stream:
                stream.write(json.dumps(provenance).encode())
            return
        stored_provenance = json.loads(self.get(path.getName()))
        if changed_keys := [
            key for key in provenance if stored_provenance.get(key) != provenance[key]
        ]:
            raise ValueError(
                f"{self.root} holds {name} from another {' and '.join(changed_keys)}; use a new folder"
            )

    def is_complete(self, name: str) -> bool:
        """Return whether the named table was fully written, based on its ``_SUCCESS`` marker."""
        return self.exists(f"{name}/_SUCCESS")

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> None:
        """Write a table, overwriting any existing table of the same name."""
        writer = df.write.option("partitionOverwriteMode", "static").options(**options)
        writer.partitionBy(*partition_by).parquet(self.path(name), mode="overwrite")
        log.info("wrote %s", self.path(name))

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read a table from this workspace."""
        return (
            self.spark.read.schema(to_ddl(schema))
            .parquet(self.path(name))
            .selectExpr(*schema)
        )

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str | int,
    ) -> DataFrame:
        """Write a table and read it back, so downstream steps start from durable files."""
        self.write(name, df, partition_by, **options)
        return self.read(name, dict(df.dtypes))

    def settle(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint a step of a long job with zstd compression, and clean up its shuffle files."""
        with overriding(self.spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
            return self.save(
                name, df, compression="zstd", **{"parquet.block.size": 2**24}
            )
