"""Explicit schemas of the raw tables and a reader for them.

Reading with a fixed schema avoids inference passes and makes a changed
upstream type fail loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STORE_EXPORT_SCHEMA = _schema(
    ("app_id", _L), ("name", _S), ("release_date", _S), ("estimated_owners", _S), ("peak_ccu", _L),
    ("price", _D), ("user_score", _I), ("metacritic", _I), ("positive", _L), ("negative", _L),
    ("avg_playtime", _D), ("median_playtime", _D), ("achievements", _L), ("recommendations", _L),
    ("developers", _S), ("publishers", _S), ("genres", _S), ("categories", _S), ("tags", _S),
    ("windows", _S), ("mac", _S), ("linux", _S), ("website", _S), ("supported_languages", _S), ("about", _S),
)

GAME_PROFILES_SCHEMA = _schema(
    ("line_no", _L), ("app_id", _L), ("name", _S), ("release_date", T.DateType()), ("release_year", _I),
    ("estimated_owners", _S), ("estimated_revenue", _D), ("price", _D), ("peak_ccu", _L),
    ("user_score", _I), ("metacritic", _I), ("positive", _L), ("negative", _L), ("avg_playtime", _D),
    ("median_playtime", _D), ("achievements", _L), ("recommendations", _L), ("developers", _S),
    ("publishers", _S), ("genres", _S), ("categories", _S), ("tags", _S), ("windows", _I), ("mac", _I),
    ("linux", _I), ("website", _S),
)

PRICE_RESPONSES_SCHEMA = _schema(
    ("response_id", _L), ("app_id", _L), ("requested_at", T.TimestampType()), ("landed_at", T.TimestampType()),
    ("status_code", _I), ("body", _S),
)

SHOPPER_PROFILES_SCHEMA = _schema(
    ("shopper_id", _L), ("gender", _S), ("age", _I), ("annual_income_k", _I), ("spending_score", _I),
)

CATALOG_CSV_SCHEMA = _schema(("record_no", _L), ("record", _S))

SCHEMAS = {
    "catalog_csv": CATALOG_CSV_SCHEMA,
    "store_export": STORE_EXPORT_SCHEMA,
    "game_profiles": GAME_PROFILES_SCHEMA,
    "price_responses": PRICE_RESPONSES_SCHEMA,
    "shopper_profiles": SHOPPER_PROFILES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its fixed schema.

    Column order follows the schema, so later projections do not depend on
    the physical file layout.  Unused columns are pruned at the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
