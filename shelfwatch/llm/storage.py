"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps then start from the table: a lost executor costs a re-read,
    not a re-computation, and steps that use the table twice compute it once.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
