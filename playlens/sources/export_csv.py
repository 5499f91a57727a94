"""Import of the raw store export from CSV files, with damaged records set aside.

Each file has a header with the export's column names, in order.  Fields are plain, or wrapped in double quotes with
inner ones doubled; wrapped text may hold commas and line breaks, and every other character stays as it is.  Blank
fields and the usual marks for "not available" are null.

Damaged records are those with a field too few or too many, without ``app_id``, or with a number field that holds other
text or exceeds its type.  They go to a quarantine with the file that they came from, and their neighbours stay whole.

As a record may span lines, a file is read by one task: large exports should come as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.sources.catalog_csv import NULL_TEXTS
from playlens.sources.tables import STORE_EXPORT_SCHEMA

_OPTIONS = {
    "header": "true", "enforceSchema": "false", "multiLine": "true", "mode": "PERMISSIVE", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "columnNameOfCorruptRecord": "_record",
}
_NUMBER = r"\A\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*\z"
_WHOLE = r"\A\s*(-?[0-9]+)(\.0+)?\s*\z"


def _typed(text: Column, dtype: T.DataType) -> Column:
    """A field's value; null where the text has another form or exceeds the type."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(_NUMBER), F.trim(text)).try_cast(dtype)
        return F.when(F.abs(value) < float("inf"), value)
    return F.when(text.rlike(_WHOLE), F.regexp_extract(text, _WHOLE, 1)).try_cast(dtype)


def parse_export_csv(spark: SparkSession, files: str) -> DataFrame:
    """Typed rows of all records of the ``files``, with ``damaged``, and for damaged ones their ``file`` and ``record``."""
    texts = T.StructType([*(T.StructField(f.name, T.StringType()) for f in STORE_EXPORT_SCHEMA), T.StructField("_record", T.StringType())])
    read = spark.read.schema(texts).options(**_OPTIONS).csv(files).withColumn("_file", F.col("_metadata.file_path"))
    columns, damaged = [], F.col("_record").isNotNull()
    for field in STORE_EXPORT_SCHEMA:
        text = F.when(~F.col(field.name).isin(*NULL_TEXTS), F.col(field.name))
        value = _typed(text, field.dataType)
        columns.append(value.alias(field.name))
        if isinstance(field.dataType, T.NumericType):
            damaged = damaged | (text.isNotNull() & value.isNull())
    damaged = damaged | columns[0].isNull()
    record = F.coalesce("_record", F.to_csv(F.struct(*STORE_EXPORT_SCHEMA.names), {"escape": '"'}))
    return read.select(*columns, damaged.alias("damaged"), F.when(damaged, F.col("_file")).alias("file"), F.when(damaged, record).alias("record"))


def import_export_csv(spark: SparkSession, files: str, path: str) -> DataFrame:
    """Write the records of the ``files`` under ``path`` in one pass, and return the good ones as written.

    ``path`` holds one table, parted by ``damaged``; ``quarantined`` reads the damaged records.
    """
    parse_export_csv(spark, files).write.partitionBy("damaged").parquet(path)
    return _written(spark, path).where("NOT damaged").select(*STORE_EXPORT_SCHEMA.names)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The damaged records of an import: ``file, record``."""
    return _written(spark, path).where("damaged").select("file", "record")


def _written(spark: SparkSession, path: str) -> DataFrame:
    kind = T.StructType([*STORE_EXPORT_SCHEMA, *(T.StructField(c, T.StringType()) for c in ("file", "record")), T.StructField("damaged", T.BooleanType())])
    return spark.read.schema(kind).parquet(path)
