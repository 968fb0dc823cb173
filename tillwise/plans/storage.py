"""Small helpers for jobs that keep tables in a folder: existence checks and the
replace-by-partition write used to upsert without rewriting untouched data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, in name order."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(jpath)
    return sorted(f.getPath().toString() for f in found or [])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(jpath, True)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of ``path`` present in ``df`` (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def has_partitions(spark: SparkSession, path: str, partition_col: str) -> bool:
    """True when the partitioned table at ``path`` holds at least one partition."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{partition_col}=*")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0
