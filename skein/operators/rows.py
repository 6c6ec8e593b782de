"""User row functions: map every row, or route each row to one of several outputs.

A row function is written with Column expressions (it receives the DataFrame and returns
columns), so it runs inside generated code.  Only logic that columns cannot express should
use ``map_batches``, which hands Arrow record batches to Python, one batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, fn: Callable[[DataFrame], Mapping[str, Column]], keep: list[str] | None = None) -> DataFrame:
    """Apply a row function returning named columns; ``keep`` columns pass through first."""
    columns = fn(df)
    return df.select(*(keep or []), *[c.alias(name) for name, c in columns.items()])


def route_rows(df: DataFrame, router: Callable[[DataFrame], Column], outputs: list[str],
               route_column: str = "route") -> DataFrame:
    """Tag each row with the output its router picks; a route outside ``outputs`` is an error."""
    route = router(df)
    checked = F.when(route.isin(outputs), route).otherwise(
        F.raise_error(F.concat(F.lit("row routed to an unknown output: "), F.coalesce(route, F.lit("NULL")))))
    return df.withColumn(route_column, checked)


def split_routes(df: DataFrame, outputs: list[str], route_column: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per output of a routed frame (persist it first when using several)."""
    return {name: df.where(F.col(route_column) == name).drop(route_column) for name in outputs}


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a Python function to Arrow record batches, partition by partition."""

    from skein.session import ship_package

    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)
