"""Session helpers: a shared work folder for checkpoints and job outputs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "lendscope.output.dir"
_ROOT_CONF = "lendscope.checkpoint.root"


def build_local_session(app_name: str = "lendscope", cores: str = "*",
                        shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "12g")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a fresh
    temporary folder is created and registered. On a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_ROOT_CONF, None)
    if root:
        return root
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="lendscope-work-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    spark.conf.set(_ROOT_CONF, root)
    return root


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for job outputs: ``lendscope.output.dir`` if set, else beside the checkpoints."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "/lendscope-output"
        spark.conf.set(OUTPUT_CONF, root)
    return "/".join([root.rstrip("/"), *parts])


def source_key(data_dir: str) -> str:
    """Short name of a data folder, so that outputs of different sources lie apart."""
    return hashlib.sha1(data_dir.encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it from there.

    For wide rows that are read several times: unlike after ``cut_lineage``, a job reads only the columns it uses.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/stored-rows/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
