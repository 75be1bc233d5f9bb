"""Intermediate tables of one operator run, kept on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.sources.store import new_folder


class Scratch:
    """Folder of one run for tables that several later steps read.

    Writing a table cuts its lineage, so a lost executor re-reads files instead of
    repeating earlier steps. ``drop`` removes tables this run wrote and no longer needs;
    the tables behind a returned DataFrame stay, as Spark reads them later."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_folder(spark, name)
        self._paths: dict[str, str] = {}

    def keep(self, name: str, df: DataFrame, compression: str = "zstd") -> DataFrame:
        """Write ``df`` under ``name`` and return a read of the written table."""
        path = f"{self.root}/{name}"
        df.write.option("compression", compression).parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(conf).delete(path, True)
