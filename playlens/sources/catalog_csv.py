"""Import of a catalogue file that arrives as CSV text, one record per row.

A record has the fields of ``game_profiles`` after ``line_no``, in order.  A field is plain, or wrapped in double
quotes with inner ones doubled; wrapped text may hold commas and line breaks.  Blank fields and the usual marks for
"not available" are null.  Header records give no row.

Damaged records are set aside: null records, another form or number of fields, no ``app_id``, or a number field with other
text or with a value that its type can't hold.  Repeated records and ids stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.session import work_path
from playlens.sources.tables import GAME_PROFILES_SCHEMA, read_table

FIELDS = [f for f in GAME_PROFILES_SCHEMA.fields if f.name != "line_no"]
# Texts that stand for a missing value.
NULL_TEXTS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive repeats keep the pattern engine's stack flat on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD = r"\A" + _FIELD + r"(?:," + _FIELD + r"){" + str(len(FIELDS) - 1) + r"}\z"
_INTEGER = r"\A\s*+(-?[0-9]++)(?:\.0++)?\s*+\z"
_NUMBER = r"\A\s*+(-?[0-9]++(?:\.[0-9]++)?)\s*+\z"
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _unwrapped(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """The field's value; null where the text has another form or exceeds the type."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE), text.try_cast(dtype))
    pattern = _NUMBER if isinstance(dtype, T.DoubleType) else _INTEGER
    value = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1)).try_cast(dtype)
    return F.when(F.abs(value) < float("inf"), value) if isinstance(dtype, T.DoubleType) else value


def parse_records(records: DataFrame) -> DataFrame:
    """Typed fields of each (``record_no``, ``record``) row, with ``damaged``; headers are left out."""
    # The leading comma gives every field, also an empty first one, a match of its own.
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(f",({_FIELD})"), F.lit(1))
    # Headers are told by the text itself, as a filter on fields would split every record once more.
    header = (F.startswith("record", F.lit("app_id,")) | F.startswith("record", F.lit('"app_id",'))) & F.col("record").rlike(_RECORD)
    split = records.where(~F.coalesce(header, F.lit(False)))
    split = split.withColumn("_fields", F.when(F.col("record").rlike(_RECORD), F.transform(fields, _unwrapped)))
    texts = split.select("record_no", "record", F.transform(
        "_fields", lambda t: F.when(~t.isin(*NULL_TEXTS), t)).alias("_texts"))
    columns, damaged = [], F.col("_texts").isNull()
    for i, field in enumerate(FIELDS):
        text = F.col("_texts")[i]
        columns.append(_typed(text, field.dataType).alias(field.name))
        if isinstance(field.dataType, T.NumericType):
            damaged = damaged | (text.isNotNull() & F.col(field.name).isNull())
    parsed = texts.select("record_no", "record", "_texts", *columns)
    return parsed.withColumn("damaged", damaged | F.col("app_id").isNull()).drop("_texts")


def import_catalog_csv(records: DataFrame, path: str) -> DataFrame:
    """Write good records as typed rows and damaged ones as text under ``path``; return the typed rows.

    Records are parsed once, into one table, as a filter on ``damaged`` would parse them again.
    """
    parse_records(records).withColumn("record", F.when(F.col("damaged"), F.col("record"))).write.parquet(f"{path}/parsed")
    parsed = records.sparkSession.read.parquet(f"{path}/parsed")
    parsed.where("damaged").select("record_no", "record").write.parquet(f"{path}/quarantine")
    return parsed.where("NOT damaged").drop("record", "damaged")


def import_catalog_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return import_catalog_csv(read_table(spark, root, "catalog_csv"), work_path(spark, "catalog_csv"))
