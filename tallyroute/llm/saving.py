"""Persist a fitted model's bounded-size arrays as Parquet, so one job can fit the model and later jobs can apply it."""

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write flat arrays as the list columns of a single Parquet row. The path must not already exist."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        for name, values in arrays.items()
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, pa.Array]:
    """Read the arrays written by ``write_arrays``, keyed by name."""
    table = spark.read.parquet(path).toArrow()
    return {name: table[name][0].values for name in table.column_names}
