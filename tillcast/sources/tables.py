"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import new_work_dir

#: What one task of a capped write copies at a time, as stored.
WRITER_BYTES = 256 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def whole_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the version folders under ``path`` that were written to their end."""
    names = [n for n in subfolders(spark, path) if n[:1] == "v" and n[1:].isdigit()]
    return [int(n[1:]) for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")]


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:08d}"


def replace_table(df: DataFrame, path: str, max_writers: int | None = None, key: str | None = None) -> DataFrame:
    """Replace the Parquet table at ``path``, and return it as written.

    The rows go to a new version folder beside the old one, and readers take the
    newest folder that is whole.  So the old table can be read until the new one
    stands, and stays if the write breaks off.  Old versions are left in place.

    ``max_writers`` caps the number of concurrent writing tasks (a downstream
    store that takes few connections).  The rows are first stored with full
    parallelism and then copied by that many tasks at a time, in as many turns
    as keep each task's share at ``WRITER_BYTES`` or so.  Without a cap every
    partition writes its own file.  With a ``key`` the rows are first dealt by
    it, for inputs whose partitions differ much in size.
    """
    spark = df.sparkSession
    if key:
        df = df.repartition(key)
    target = version_path(path, max(whole_versions(spark, path), default=0) + 1)
    if max_writers:
        write_in_turns(df, target, max_writers)
    else:
        write_parquet(df, target)
    return read_replaced(spark, path)


def write_in_turns(df: DataFrame, path: str, max_writers: int, writer_bytes: int = WRITER_BYTES) -> None:
    """Write ``df`` to a new Parquet table with at most ``max_writers`` tasks at a time.

    Only the last turn marks the table as whole.
    """
    spark = df.sparkSession
    staged = new_work_dir(spark, "staged")
    df.write.option("compression", "zstd").parquet(staged)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getLen(), f.getPath().toString()) for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
    turns = min(len(files), 1 + sum(size for size, _ in files) // (max_writers * writer_bytes))
    for turn in range(turns):
        # Every turn takes files of all sizes.
        rows = spark.read.schema(df.schema).parquet(*[name for _, name in files[turn::turns]]).coalesce(max_writers)
        whole = str(turn == turns - 1).lower()
        rows.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", whole).parquet(path)
    fs.delete(folder, True)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The newest whole version of a table written by ``replace_table``."""
    versions = whole_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no whole table under {path}")
    return spark.read.parquet(version_path(path, versions[-1]))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
