"""Warehouse tables in a shared folder: keyed upserts and idempotent appends.

The warehouse root comes from the session: ``spark.lmkit.warehouse`` when
set, otherwise ``<spark.checkpoint.dir>/lmkit-warehouse``; tables live under
``v<library version>/in-<input digest>/`` there. Both must name a
folder every executor can reach (HDFS, object store, shared file system). A
machine-local folder is only suitable for local-mode tests. Tables are plain
Parquet folders, so any Spark job can read them.

Writers are safe to rerun:

- :func:`append_new` appends only rows whose key is not in the table yet;
- :func:`upsert` replaces rows by key and inserts new keys, rewriting only
  the hash buckets that received changes.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException

from lmkit import __version__
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.lmkit.warehouse"
BUCKET_COLUMN = "_bucket"
#: Removes the files of a query's shuffles when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a fresh scratch folder,
    as tests do; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lmkit-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        # Pin the warehouse root: later calls see the context's checkpoint
        # folder, which Spark places in a new sub-folder of this one.
        if not spark.conf.get(WAREHOUSE_CONF, None):
            spark.conf.set(WAREHOUSE_CONF, folder + "/lmkit-warehouse")
        return folder
    return None


def warehouse_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Root folder for persisted tables. When ``tables_dir`` is given the
    tables of that input live in their own sub-folder, so runs over different
    inputs never mix rows."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        ck = checkpoint_dir(spark)
        root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        if not ck:
            raise RuntimeError(
                "No shared folder for tables: set spark.checkpoint.dir or "
                f"{WAREHOUSE_CONF} to a folder all executors can reach"
            )
        root = ck.rstrip("/") + "/lmkit-warehouse"
    # Table layouts and stream state belong to a library version; a new
    # version never reads what an older one wrote.
    root = f"{root.rstrip('/')}/v{__version__}"
    if tables_dir:
        tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        root = f"{root}/in-{tag}"
    return root


def table_location(spark: SparkSession, tables_dir: str | None, name: str) -> str:
    return f"{warehouse_root(spark, tables_dir)}/{name}"


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist yet."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolving the schema lists the files now
        return df
    except AnalysisException:
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder (reliable, shared
    storage) so that later writes may replace the data it was read from."""
    if not checkpoint_dir(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
    return df.checkpoint(eager=True)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` and return a scan of what was written. The
    shuffles behind it leave the disk at once: later steps read the table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, None)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        writer.parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF) if before is None else conf.set(SHUFFLE_CLEANUP_CONF, before)
    # An empty input writes no data files; the known schema still reads it.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rows of ``df`` whose ``keys`` are not in the table yet; a rerun
    with the same input appends nothing. Returns the rows appended."""
    spark = df.sparkSession
    existing = read_table(spark, path)
    fresh = df.dropDuplicates(keys)
    if existing is not None:
        fresh = fresh.join(existing.select(*keys).distinct(), keys, "left_anti")
        fresh = cut_lineage(fresh)
    fresh.write.mode("append").parquet(path)
    return fresh


def upsert(df: DataFrame, path: str, keys: list[str], buckets: int = 64) -> DataFrame:
    """Merge ``df`` into the table at ``path`` by ``keys``: new keys are
    inserted, existing keys replaced. The table is partitioned into hash
    buckets of the key and only buckets that receive rows are rewritten
    (dynamic partition overwrite), each by as many tasks as the session's
    shuffle partitions allow. Rerunning with the same input leaves the table's
    rows unchanged. Returns a scan of the whole table."""
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    incoming = df.withColumn(BUCKET_COLUMN, bucket)
    existing = read_table(spark, path)
    if existing is None:
        merged = incoming
    else:
        touched = incoming.select(BUCKET_COLUMN).distinct()
        kept = (
            existing.join(F.broadcast(touched), BUCKET_COLUMN, "left_semi")
            .join(incoming.select(*keys), keys, "left_anti")
        )
        merged = cut_lineage(kept.unionByName(incoming.select(*kept.columns)))
    per_bucket = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
    part = F.pmod(F.xxhash64(*keys, F.lit("part")), F.lit(per_bucket))
    (
        merged.repartition(BUCKET_COLUMN, part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )
    return spark.read.schema(merged.schema).parquet(path).drop(BUCKET_COLUMN)


def input_signature(spark: SparkSession, tables_dir: str, names, extra: str = "") -> str:
    """Digest of the input tables' files by path, size and modification time,
    so a file rewritten in place counts as a new input. Summed up by Spark."""
    from lmkit.sources.tables import load

    parts = [extra]
    for name in names:
        files = load(spark, tables_dir, name).select(
            F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
        )
        summed = files.distinct().agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{summed[0]}:{summed[1]}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()


def reuse_or_build(spark: SparkSession, tables_dir: str, name: str, inputs, build, extra: str = "") -> DataFrame:
    """The warehouse table ``name`` as built from the present input files (and
    ``extra`` parameters); built now if it is not there. Each state of the
    inputs has its own folder, so results read earlier stay readable."""
    path = table_location(spark, tables_dir, f"{name}/{input_signature(spark, tables_dir, inputs, extra)}")
    # The mark is written last: a job lost on the way leaves a table that is rebuilt.
    if read_table(spark, path + "-complete") is not None:
        stored = read_table(spark, path)
        if stored is not None:
            return stored
    written = overwrite(build(), path)
    overwrite(spark.createDataFrame([(name,)], "name string"), path + "-complete")
    return written


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path for one run's files, in the shared warehouse folder."""
    return f"{warehouse_root(spark)}/runs/{name}-{uuid.uuid4().hex}"
