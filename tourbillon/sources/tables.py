"""Reading and writing shop tables.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Raw tables are read with fixed schemas.  Derived tables are replaced as a
whole on every write; fact tables are partitioned by year so that year
filters prune files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourbillon.sources import schemas

# Derived tables written with a partition column.
PARTITION_COLUMNS = {
    "fact_orders": "year",
    "fact_order_items": "year",
    "fact_events": "year",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table; raw and log tables get their declared schema."""
    schema = schema or schemas.ALL_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Full scans of the five raw shop tables, keyed by table name."""
    return {name: read_table(spark, root, name) for name in schemas.RAW_TABLES}


def is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_warehouse(spark: SparkSession, root: str, names: Iterable[str],
                   empty_schemas: Mapping[str, T.StructType] | None = None
                   ) -> dict[str, DataFrame]:
    """Read derived tables; a table that was never written reads as empty.

    Only a missing path is forgiven; any other read error propagates.  The
    empty frame takes its schema from ``empty_schemas`` so that reports built
    on it still resolve.
    """
    out = {}
    for name in names:
        try:
            df = spark.read.parquet(table_path(root, name))
            if empty_schemas and name in empty_schemas:
                df = df.select(*[F.col(f.name).cast(f.dataType) for f in empty_schemas[name]])
            out[name] = df
        except AnalysisException as err:
            if not is_missing_path(err) or not empty_schemas or name not in empty_schemas:
                raise
            out[name] = spark.createDataFrame([], empty_schemas[name])
    return out


def write_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Replace each derived table; facts are partitioned by year."""
    for name, df in tables.items():
        writer = df.write.mode("overwrite")
        if name in PARTITION_COLUMNS:
            writer = writer.partitionBy(PARTITION_COLUMNS[name])
        writer.parquet(table_path(root, name))


def seed_table(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write ``catalog`` to ``path`` if no row is stored there; return the stored table.

    A missing table counts as empty; a table with rows is left as it is.
    """
    try:
        if not spark.read.schema(catalog.schema).parquet(path).isEmpty():
            return spark.read.schema(catalog.schema).parquet(path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
    catalog.write.mode("overwrite").parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeated and null-keyed rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name.lower()).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'products' AS table_name, count(*)::BIGINT AS row_count FROM products
UNION ALL SELECT 'customers', count(*)::BIGINT FROM customers
UNION ALL SELECT 'shop_orders', count(*)::BIGINT FROM shop_orders
UNION ALL SELECT 'order_items', count(*)::BIGINT FROM order_items
UNION ALL SELECT 'web_events', count(*)::BIGINT FROM web_events
"""
