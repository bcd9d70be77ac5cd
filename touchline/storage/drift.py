"""Read Parquet files with schema drift in their columns and numeric types.

Spark's `mergeSchema` accepts new columns but rejects an integer column that some files store as
floats, which is what pandas writes whenever a value is missing.
"""

from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    flatten,
    isnan,
    lit,
    pandas_udf,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    sha2,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from touchline.operators.unions import union_by_name
from touchline.storage.filesystem import (
    ArrowFileSystemCache,
    configure_listing_parallelism,
)
from touchline.storage.scratch import checkpoint


def read_with_schema_drift(
    spark: SparkSession, path: str, schema: str, path_patterns: Mapping[str, str] = {}
) -> DataFrame:
    """Read all Parquet files under `path`, which may be a glob, matching columns by name.

    Columns in `schema` take its types and order. Other columns follow, sorted by name, with the
    widest type found. Missing columns and NaNs become null. A partition directory such as
    `gameweek=3` supplies that column for files that lack it.

    `path_patterns` maps columns to regexes that capture their value from the file path. These
    values always take precedence, and files whose path does not match every regex are skipped.
    """
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    configure_listing_parallelism(spark)
    files = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    ).select("path")
    for pattern in path_patterns.values():
        files = files.where(col("path").rlike(pattern))

    dfs = []
    for globs, partition_columns in _group_files_by_schema(files):
        df = spark.read.parquet(*globs, recursiveFileLookup=True)
        columns = {
            field.name: _cast_field(field, types.get(field.name)) for field in df.schema
        }
        partition_patterns = {
            name: f".*/{name}=([^/]*)/"
            for name in partition_columns
            if name not in columns
        }
        for name, pattern in (partition_patterns | dict(path_patterns)).items():
            columns[name] = (
                _extract_partition_value(df, pattern)
                .cast(types.get(name, "string"))
                .alias(name)
            )
        dfs.append(df.select(*columns.values()))
    if not dfs:
        raise FileNotFoundError(f"no Parquet files below {path}")
    combined = union_by_name(dfs)
    declared_columns = [name for name in types if name in combined.columns]
    return combined.select(
        *map(
            _quoted_column,
            [*declared_columns, *sorted(set(combined.columns) - set(declared_columns))],
        )
    )


def _group_files_by_schema(files: DataFrame) -> list[tuple[list[str], list[str]]]:
    """Return the file globs and partition column names for each distinct schema.

    Executors read and compare the footers. A directory whose files share a schema gets one glob.
    """

    @pandas_udf("string")
    def read_signatures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fs_cache = ArrowFileSystemCache()
        for paths in batches:
            yield paths.map(lambda path: _read_schema_signature(*fs_cache.locate(path)))

    escaped_path = regexp_replace("path", r"([\\\[\]{}*?])", r"\\$1")
    file_schemas = checkpoint(
        files.select(
            escaped_path.alias("file"),
            regexp_replace(escaped_path, "[^/]+$", "").alias("folder"),
            sha2(read_signatures("path"), 256).alias("schema"),
        )
    )
    directories = file_schemas.groupBy("folder").agg(
        (F.min("schema") == F.max("schema")).alias("agrees")
    )
    globs = collect_set(expr("if(agrees, folder || '*.parquet', file)"))
    partition_columns = flatten(
        collect_set(regexp_extract_all("folder", lit(r"/(\w+)=")))
    )
    schema_groups = (
        file_schemas.join(directories, "folder")
        .groupBy("schema")
        .agg(globs, partition_columns)
    )
    return [row[1:] for row in sorted(schema_groups.collect())]


def _read_schema_signature(filesystem: pyarrow.fs.FileSystem, path: str) -> str:
    schema = pyarrow.parquet.read_schema(path, filesystem=filesystem)
    return repr(sorted((field.name, str(field.type)) for field in schema))


def _extract_partition_value(df: DataFrame, pattern: str) -> Column:
    encoded = regexp_extract(df.metadataColumn("_metadata")["file_path"], pattern, 1)
    value = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(~value.isin("", "__HIVE_DEFAULT_PARTITION__"), value)


def _quoted_column(name: str) -> Column:
    return col("`{}`".format(name.replace("`", "``")))


def _cast_field(field: StructField, target_type: DataType | None) -> Column:
    value = _quoted_column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        value = when(~isnan(value), value)
        if isinstance(target_type, IntegralType):
            error_message = concat(lit(f"{field.name} should be whole but is "), value)
            value = when(value != rint(value), raise_error(error_message)).otherwise(
                value
            )
    return value.cast(target_type or field.dataType).alias(field.name)
