"""Helpers for small in-memory datasets, such as settings or audit events."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Records = Iterable[Mapping | Sequence]


def create_literal_df(
    spark: SparkSession, rows: Records, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, embedding them in the query plan.

    Using Arrow gives Spark exact size statistics and avoids Python workers on the executors.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def to_parquet_bytes(rows: Records, schema: StructType) -> bytes:
    """Serialize tuples or mappings to Parquet bytes that Spark can read with ``schema``."""
    buffer = pa.BufferOutputStream()
    pq.write_table(_to_arrow_table(rows, schema), buffer)
    return buffer.getvalue().to_pybytes()


def read_parquet_column(content: bytes, name: str) -> list:
    """Read one column from the bytes of a small Parquet file."""
    return pq.ParquetFile(pa.BufferReader(content)).read([name])[name].to_pylist()


def _to_arrow_table(rows: Records, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
