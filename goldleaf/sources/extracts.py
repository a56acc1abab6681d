"""Reading the raw extracts and turning them into bronze rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.sources.schemas import RAW_SCHEMAS

# A NULL marker that never occurs in the data.  CSV readers then keep the
# difference between an empty field (NULL) and a quoted empty one ('').
_UNUSED_NULL_MARKER = "\u0000<null>\u0000"


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_extract(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 validate: bool = True) -> DataFrame:
    """Read one extract with its declared schema.

    Parquet columns are matched by name and must hold the declared types;
    ``validate`` checks that against the file footer before anything runs,
    which costs one small Spark job.  Without it the declared schema is
    applied on read, and a column stored with another type fails the scan.
    CSV fields bind by position after a header line; a value that does not
    parse as its declared type fails the read instead of becoming NULL.
    """
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("escape", '"')
            .option("nullValue", _UNUSED_NULL_MARKER)
            .option("enforceSchema", True)
            .csv(path)
        )
    if fmt == "parquet" and not validate:
        return spark.read.schema(schema).parquet(path)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        declared = {f.name: f.dataType for f in schema.fields}
        found = {f.name: f.dataType for f in df.schema.fields}
        for name, dtype in declared.items():
            if name not in found:
                raise ValueError(f"{path}: column {name} is missing")
            if found[name] != dtype and not _widens(found[name], dtype):
                raise ValueError(f"{path}: column {name} is {found[name].simpleString()}, "
                                 f"declared {dtype.simpleString()}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    raise ValueError(f"unsupported extract format: {fmt}")


def _widens(found: T.DataType, declared: T.DataType) -> bool:
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(found, ints) and isinstance(declared, ints):
        return ints.index(type(found)) <= ints.index(type(declared))
    return isinstance(found, T.TimestampType) and isinstance(declared, T.TimestampNTZType)


def to_bronze(df: DataFrame) -> DataFrame:
    """Remove trailing spaces from every text value; change nothing else.

    The source systems pad text to a fixed width, so trailing spaces carry
    no meaning.  Leading spaces, case and inner spaces stay for cleansing
    to judge, and an all-space value becomes empty text, not NULL.
    """
    return df.select(*[
        F.rtrim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def files_state(spark: SparkSession, *paths: str) -> DataFrame:
    """``path``, ``length`` and ``changed_at`` of the files under some paths, without reading them."""
    return spark.read.format("binaryFile").load(list(paths)).select(
        "path", "length", F.col("modificationTime").alias("changed_at"))


def read_bronze(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None,
                fmt: str = "parquet", validate: bool = True) -> dict[str, DataFrame]:
    """Bronze rows of the named extracts (all six by default), read on the fly."""
    wanted = list(names) if names is not None else list(RAW_SCHEMAS)
    tables = {}
    for name in wanted:
        raw = read_extract(spark, extract_path(source_dir, name, fmt), RAW_SCHEMAS[name], fmt, validate)
        tables[name] = to_bronze(raw)
    return tables
