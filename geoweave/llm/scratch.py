"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoweave.session import scratch_dir


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor repeats none of the work
    before them, and rows with generated ids keep those ids.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
