"""Parquet datasets stored under one directory as ``<name>.parquet`` files or subdirectories."""

from pyspark.sql import DataFrame, SparkSession

from siltgate.sources.files import Files


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def dataset_files(data_dir: str, name: str) -> Files:
    """Return a workflow source that streams the dataset's files in place."""
    return Files(name, f"{data_dir}/{name}.parquet", "parquet")
