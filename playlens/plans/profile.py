"""Profiling and cleaning of the raw store export.

Profiles run over every export line, repeats included.  Column statistics are
computed on a long ``(column_name, value)`` form so one grouped pass covers
all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.stats import round_half_even
from playlens.operators.filters import filter_missing
from playlens.operators.quantiles import exact_quantiles
from playlens.sources.store_export import clean_store_export
from playlens.sources.tables import read_table

NUMERIC_COLUMNS = ("peak_ccu", "price", "user_score", "metacritic", "positive", "negative", "avg_playtime",
                   "median_playtime", "achievements", "recommendations")
TEXT_COLUMNS = ("name", "release_date", "estimated_owners", "developers", "publishers", "genres", "categories",
                "tags", "windows", "mac", "linux", "website", "supported_languages", "about")
DESCRIPTIVE_COLUMNS = ("developers", "publishers", "genres", "categories", "tags")

_CLEAN_SQL_NAME = (
    "CASE WHEN contains(name, 'Playtest') THEN regexp_replace(replace(name, 'Playtest', ''), '^\\s+|\\s+$', '', 'g') "
    "ELSE name END"
)
CLEAN_SQL = f"""
WITH clean AS (
  SELECT app_id, {_CLEAN_SQL_NAME} AS name,
    coalesce(try_strptime(release_date, '%b %d, %Y'), try_strptime(release_date, '%d %b, %Y'),
             try_strptime(release_date, '%Y-%m-%d'), try_strptime(release_date, '%b %Y'))::DATE AS release_date,
    estimated_owners, peak_ccu, price, user_score, metacritic, positive, negative, avg_playtime, median_playtime,
    achievements, recommendations, developers, publishers, genres, categories, tags,
    CASE windows WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS windows,
    CASE mac WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS mac,
    CASE linux WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS linux,
    website,
    CASE WHEN coalesce(developers, '') = '' AND coalesce(publishers, '') = '' THEN 0 ELSE 1 END AS published
  FROM store_export)"""


def clean_store_export_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_store_export(spark, root)


CLEAN_STORE_EXPORT_SQL = CLEAN_SQL + """
SELECT * FROM clean
"""


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: type and null count, with table totals repeated on every row."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                      for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = ", ".join(f"'{c}', '{types[c]}', _n{i}" for i, c in enumerate(cols))
    total_nulls = " + ".join(f"_n{i}" for i in range(len(cols)))
    long = row.selectExpr("_rows", f"({total_nulls}) AS _nulls",
                          f"stack({len(cols)}, {stack}) AS (column_name, data_type, null_count)")
    cells = F.col("_rows") * len(cols)
    return long.select(
        "column_name", "data_type", F.col("null_count").cast("long").alias("null_count"),
        F.col("_rows").alias("row_count"), F.lit(len(cols)).alias("column_count"), cells.alias("cell_count"),
        round_half_even(F.try_divide(F.col("_nulls") * 100.0, cells), 1).alias("missing_pct"),
    )


def profile_store_export_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_table(read_table(spark, root, "store_export"))


def _unpivot(df: DataFrame, cols, value_type: str) -> DataFrame:
    return df.select(*[F.col(c).cast(value_type) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")


def describe_numeric(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column."""
    long = _unpivot(df, cols, "double")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, spread=True).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], ["column_name"])
    return names.join(stats, "column_name", "left").join(qs, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def describe_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_numeric(read_table(spark, root, "store_export"))


DESCRIBE_NUMERIC_SQL = """
WITH l AS (UNPIVOT (SELECT peak_ccu::DOUBLE AS peak_ccu, price::DOUBLE AS price, user_score::DOUBLE AS user_score,
                           metacritic::DOUBLE AS metacritic, positive::DOUBLE AS positive, negative::DOUBLE AS negative,
                           avg_playtime::DOUBLE AS avg_playtime, median_playtime::DOUBLE AS median_playtime,
                           achievements::DOUBLE AS achievements, recommendations::DOUBLE AS recommendations
                    FROM store_export)
           ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM l GROUP BY column_name
"""


def describe_categorical(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Filled count, distinct count, most frequent value and missing share of text columns."""
    long = _unpivot(df, cols, "string")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("c").alias("non_null"), F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.struct("value", "c"), F.struct(-F.col("c"), F.col("value"))).alias("_top"))
    lines = df.agg(F.count(F.lit(1)).alias("_lines"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], ["column_name"])
    joined = names.join(per_col, "column_name", "left").crossJoin(F.broadcast(lines))  # one-row line count
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("long")
    return joined.select(
        "column_name", non_null.alias("non_null"), F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.col("_top.value").alias("top_value"), F.col("_top.c").alias("top_count"),
        round_half_even(F.try_divide((F.col("_lines") - non_null) * 100.0, F.col("_lines")), 1).alias("missing_pct"),
    )


def describe_categorical_job(spark: SparkSession, root: str) -> DataFrame:
    return describe_categorical(read_table(spark, root, "store_export"))


DESCRIBE_CATEGORICAL_SQL = """
WITH l AS (UNPIVOT (SELECT name, release_date, estimated_owners, developers, publishers, genres, categories, tags,
                           windows, mac, linux, website, supported_languages, about FROM store_export)
           ON COLUMNS(*) INTO NAME column_name VALUE value)
, c AS (SELECT column_name, value, count(*) AS c FROM l GROUP BY 1, 2)
, p AS (SELECT column_name, sum(c)::BIGINT AS non_null, count(*) AS "distinct", arg_min(value, (-c, value)) AS top_value,
               max(c) AS top_count FROM c GROUP BY 1)
, n(column_name) AS (VALUES ('name'), ('release_date'), ('estimated_owners'), ('developers'), ('publishers'),
    ('genres'), ('categories'), ('tags'), ('windows'), ('mac'), ('linux'), ('website'), ('supported_languages'),
    ('about'))
SELECT n.column_name, coalesce(non_null, 0) AS non_null, coalesce("distinct", 0) AS "distinct", top_value, top_count,
       round_even(100.0 * ((SELECT count(*) FROM store_export) - coalesce(non_null, 0))
                  / (SELECT count(*) FROM store_export) * 10, 0) / 10 AS missing_pct
FROM n LEFT JOIN p USING (column_name)
"""


def duplicate_lines(df: DataFrame, key: str = "app_id") -> DataFrame:
    """Lines repeating an earlier line in every column, and lines repeating an id.

    Lines are told apart by a digest of 128 bits, so their texts aren't shuffled.
    """
    lines = df.agg(F.count(F.lit(1)).alias("_lines"), F.count_distinct(F.col(key)).alias("_ids"))
    # Hashes pass over nulls, so the places of a line's nulls are hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    digest = df.select(F.xxhash64(nulls, *df.columns).alias("_a"), F.xxhash64(*reversed(df.columns), nulls).alias("_b"))
    distinct = digest.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    row = lines.crossJoin(distinct)  # one-row aggregates
    return row.select((F.col("_lines") - F.col("_distinct")).alias("duplicate_lines"),
                      (F.col("_lines") - F.col("_ids")).alias("duplicate_ids"))


def duplicate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_lines(read_table(spark, root, "store_export"))


DUPLICATE_LINES_SQL = """
SELECT (SELECT count(*) FROM store_export) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_export))
         AS duplicate_lines,
       (SELECT count(*) FROM store_export) - (SELECT count(DISTINCT app_id) FROM store_export) AS duplicate_ids
"""


def iqr_outliers(df: DataFrame, cols=NUMERIC_COLUMNS, k: float = 1.5) -> DataFrame:
    """Values outside the interquartile fences of each numeric column."""
    long = _unpivot(df, cols, "double")
    qs = exact_quantiles(long, ["column_name"], "value", {"q1": 0.25, "q3": 0.75}, spread=True).drop("n")
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("column_name", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower"),
                       (F.col("q3") + k * iqr).alias("upper"))
    marked = long.join(F.broadcast(fences), "column_name", "left")  # one row per column
    counts = marked.groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outliers"),
        F.count_if(F.col("value").isNull()).alias("_nulls"), F.count(F.lit(1)).alias("_lines"))
    return fences.join(counts, "column_name", "right").select(
        "column_name", "q1", "q3", "iqr", "lower", "upper", "outliers",
        round_half_even(F.try_divide(F.col("_nulls") * 100.0, F.col("_lines")), 1).alias("missing_pct"))


def iqr_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return iqr_outliers(read_table(spark, root, "store_export"))


IQR_OUTLIERS_SQL = """
WITH src AS (SELECT peak_ccu::DOUBLE AS peak_ccu, price::DOUBLE AS price,
                           user_score::DOUBLE AS user_score, metacritic::DOUBLE AS metacritic,
                           positive::DOUBLE AS positive, negative::DOUBLE AS negative,
                           avg_playtime::DOUBLE AS avg_playtime, median_playtime::DOUBLE AS median_playtime,
                           achievements::DOUBLE AS achievements, recommendations::DOUBLE AS recommendations
                    FROM store_export)
, l AS (UNPIVOT src ON COLUMNS(*) INTO NAME column_name VALUE value)
, q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1)
, f AS (SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, q1, q3, iqr, lower, upper,
       count(*) FILTER (WHERE value < lower OR value > upper) AS outliers,
       round_even(100.0 * ((SELECT count(*) FROM store_export) - count(*)) / (SELECT count(*) FROM store_export)
                  * 10, 0) / 10 AS missing_pct
FROM l JOIN f USING (column_name) GROUP BY ALL
"""


def lines_to_enrich(df: DataFrame) -> DataFrame:
    return filter_missing(df, DESCRIPTIVE_COLUMNS).select("app_id", "name", "release_date")


def lines_to_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    return lines_to_enrich(read_table(spark, root, "store_export"))


LINES_TO_ENRICH_SQL = """
SELECT app_id, name, release_date FROM store_export
WHERE developers IS NULL AND publishers IS NULL AND genres IS NULL AND categories IS NULL AND tags IS NULL
"""
