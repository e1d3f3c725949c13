"""Spark session settings the engine relies on, and where it keeps tables it writes."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: instants are computed in UTC, and adaptive execution re-plans
# joins (broadcasting a side only once its measured size is under the threshold), merges
# small shuffle partitions and splits skewed ones at run time. Rows travel to Python and back in
# batches of few bytes: an executor holds several copies of one for each of its tasks.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "candlestack", **conf) -> SparkSession:
    """Create or reuse a session with the engine's settings; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by jobs that are not given an explicit path, and checkpoints that cut long
    lineages, live below it, so they survive the loss of any executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        # Local mode runs every executor in this process, so a fresh local folder is shared.
        root = tempfile.mkdtemp(prefix="candlestack-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _file(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write one line of ASCII text to a small file, in place of what it held."""
    files, target = _file(spark, path)
    out = files.create(target, True)
    out.writeBytes(text)
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The text of a small file; empty if there is no such file."""
    files, target = _file(spark, path)
    if not files.exists(target):
        return ""
    stream = files.open(target)
    text = stream.readLine()
    stream.close()
    return text or ""


def remove_own_table(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with ``new_table_path`` and no longer needs."""
    files, target = _file(spark, path)
    files.delete(target, True)


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one table written in this run, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/candlestack/{name}-{uuid.uuid4().hex[:12]}"
