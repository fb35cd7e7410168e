"""Versioned stage storage, previews and partitioned publishing.

A stored stage is a folder of committed versions.  ``write_stage`` writes a
new version next to the old ones and Spark's commit marks it complete with
``_SUCCESS``; ``read_stage`` reads the newest complete version.  Writing the
same stage again therefore replaces its result (no doubled or stale rows),
and a write that fails half-way leaves the previous version readable.

Paths are Hadoop paths, so the same code runs on a local disk, HDFS or an
object store.  The working folder of a job is taken from the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version-"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; required for stored stages."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable working folder for one job over given inputs (reruns reuse it)."""
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/promolift/{job}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    p, fs = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Complete versions of a stage, oldest first."""
    p, fs = _fs(spark, target)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def write_stage(df: DataFrame, target: str) -> str:
    """Store ``df`` as the new current version of the stage at ``target``."""
    version = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{target.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_stage(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version of the stage at ``target``."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{versions[-1]}")


def write_tagged(df: DataFrame, target: str, tag: str) -> str:
    """Store ``df`` as a new version labelled ``tag`` (e.g. the load period it merged).

    The labels of committed versions form the ledger of what a stored table
    has absorbed: a version only counts once Spark's commit wrote ``_SUCCESS``,
    so a table and its ledger entry appear together or not at all.
    """
    if "." in tag or "/" in tag:
        raise ValueError(f"tag must not contain '.' or '/': {tag!r}")
    version = f"{VERSION_PREFIX}{time.time_ns():020d}.{tag}"
    path = f"{target.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_tags(spark: SparkSession, target: str) -> list[str]:
    """Labels of the committed tagged versions of a stored table, oldest first."""
    return [v.split(".", 1)[1] for v in committed_versions(spark, target) if "." in v]


def stored_parts(spark: SparkSession, target: str) -> list[str]:
    """Names of the parts of a table that is stored as one stage for each load."""
    p, fs = _fs(spark, target)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def read_parts(spark: SparkSession, target: str, parts: list[str]) -> DataFrame | None:
    """The newest complete version of each part, or None when nothing is stored."""
    newest = [(part, committed_versions(spark, f"{target}/{part}")) for part in parts]
    paths = [f"{target}/{part}/{versions[-1]}" for part, versions in newest if versions]
    return spark.read.parquet(*paths) if paths else None


def read_newest_rows(spark: SparkSession, target: str, keys: list[str]) -> DataFrame | None:
    """Rows of all versions of a stage, for each key only those of the newest version that has it.

    A version then needs to hold only the keys that changed.
    """
    versions = committed_versions(spark, target)
    if not versions:
        return None
    rows = spark.read.parquet(*[f"{target}/{v}" for v in versions])
    columns = rows.columns
    named = rows.withColumn("_version", F.regexp_extract("_metadata.file_path", f"/({VERSION_PREFIX}[^/]+)/", 1))
    newest = named.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.max("_version").alias("_newest"))
    on = [named[k].eqNullSafe(newest[f"_key_{k}"]) for k in keys]
    return named.join(newest, [*on, named["_version"] == newest["_newest"]], "left_semi").select(*columns)


def read_stage_or(spark: SparkSession, target: str, empty: DataFrame) -> DataFrame:
    """The newest committed version, or ``empty`` when nothing is stored yet."""
    if committed_versions(spark, target):
        return read_stage(spark, target)
    return empty


def store_and_reload(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write a stage and continue from the stored copy (cuts the lineage)."""
    return spark.read.parquet(write_stage(df, target))


def preview_stage(
    df: DataFrame,
    columns: list[str] | None = None,
    ids: list[str] | None = None,
    years: list[int] | None = None,
    limit: int = 1000,
) -> DataFrame:
    """First rows of a stage in series order, optionally for chosen ids and years.

    An empty or missing list means no filter.  Filters are plain predicates,
    so they reach the Parquet scan of a stored stage.
    """
    out = df
    if ids:
        out = out.where(F.col("id").isin(list(ids)))
    if years:
        out = out.where(F.col("year").isin(list(years)))
    order = [F.col(c).asc_nulls_last() for c in ("id", "year", "week", "category")]
    out = out.orderBy(*order).limit(limit)
    return out.select(*columns) if columns else out


def publish_by_year(df: DataFrame, target: str) -> None:
    """Write ``df`` partitioned by year, replacing only the years it contains.

    Dynamic partition overwrite leaves every other year's folder untouched; a
    NULL year lands in Spark's default partition and reads back as NULL.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(target)
    )
