"""Loading shop tables by name from a folder of Parquet (or headed CSV) files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.schemas import SCHEMAS, SHOP_TABLES


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema requires; ``table`` is what is stored."""

    def __init__(self, message: str, table: DataFrame):
        super().__init__(message)
        self.table = table


def _path(data_dir: str, name: str, fmt: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    The stored columns are checked against the declaration first (a metadata-only
    read), so a missing column raises instead of silently turning into nulls.
    Raises ``FileNotFoundError`` when the table is absent.
    """
    schema = SCHEMAS[name]
    path = _path(data_dir, name, fmt)
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    try:
        stored = reader.format(fmt).load(path) if fmt != "csv" else reader.csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    stored_cols = {c.lower() for c in stored.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in stored_cols]
    if missing:
        raise MissingColumnError(f"{name}: missing declared columns {missing}", stored)
    if fmt == "csv":
        # By header name, not by position: columns may come in any order.
        return stored.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).format(fmt).load(path)


class ShopTables(Mapping):
    """Lazily loaded catalog of shop tables; absent tables raise ``KeyError``.

    Tables are read on first access, so a job only scans what it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 names: Iterable[str] = SHOP_TABLES):
        self.spark, self.data_dir, self.fmt = spark, data_dir, fmt
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in self._names:
                raise KeyError(name)
            try:
                self._cache[name] = read_table(self.spark, self.data_dir, name, self.fmt)
            except FileNotFoundError as exc:
                raise KeyError(name) from exc
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self):
        return len(self._names)


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                names: Iterable[str] = SHOP_TABLES) -> dict[str, DataFrame]:
    """Read every present table eagerly into a dict; absent tables are skipped."""
    out = {}
    for name in names:
        try:
            out[name] = read_table(spark, data_dir, name, fmt)
        except FileNotFoundError:
            continue
    return out


def load_report(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                names: Iterable[str] = SHOP_TABLES, register_views: bool = True) -> DataFrame:
    """One row per expected table: whether it was found, its stored rows and declared columns.

    Present tables are registered as temporary views under their names so later
    SQL in the same session can use them. Row counts are one global count per
    table, computed as a single union of per-table counts.
    """
    counts = []
    absent = []
    for name in names:
        try:
            df = read_table(spark, data_dir, name, fmt)
        except FileNotFoundError:
            absent.append(name)
            continue
        if register_views:
            df.createOrReplaceTempView(name)
        counts.append(df.select(
            F.lit(name.lower()).alias("table_name"), F.lit(True).alias("present"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(SCHEMAS[name])).cast("int").alias("column_count")))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("present", T.BooleanType()),
        T.StructField("row_count", T.LongType()), T.StructField("column_count", T.IntegerType())])
    missing = spark.createDataFrame(
        [(n.lower(), False, None, len(SCHEMAS[n])) for n in absent], schema)
    result = missing
    for c in counts:
        result = result.unionByName(c)
    return result
