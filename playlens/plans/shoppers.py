"""Statistics of the customer survey: distributions, box plots, correlations, t-test.

Gender text is trimmed and compared without case; ``female`` and ``male``
become ``Female`` and ``Male`` and any other value its own title-cased group.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens import defaults
from playlens.functions.lists import strip_spaces
from playlens.functions.stats import guarded_corr, round_half_even
from playlens.operators.classify import right_closed_bins
from playlens.operators.quantiles import exact_quantiles
from playlens.sources.tables import read_table

VARIABLES = ("age", "annual_income_k", "spending_score")


def normalize_gender(c: str = "gender"):
    folded = F.lower(strip_spaces(F.col(c)))
    return F.when(folded == "female", "Female").when(folded == "male", "Male").otherwise(F.initcap(folded))


def shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shopper_profiles").withColumn("gender", normalize_gender())


GENDER_SQL = """
WITH sh AS (SELECT * REPLACE (CASE WHEN lower(trim(gender)) = 'female' THEN 'Female'
                                   WHEN lower(trim(gender)) = 'male' THEN 'Male'
                                   ELSE upper(lower(trim(gender))[1]) || lower(trim(gender))[2:] END AS gender)
            FROM shopper_profiles)"""


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from minimum to maximum; the last bin is closed; empty bins show 0."""
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("total"))
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    def lower(b):
        return F.col("lo") + (b - 1) * F.col("width")

    staged = values.crossJoin(F.broadcast(bounds))  # one-row bounds
    guess = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)).cast("int")
    staged = staged.withColumn("bin", F.when(F.col("width") == 0, 1).otherwise(guess))
    # Align with the published edges: lower <= v < upper, the last bin also takes hi.
    staged = staged.withColumn("bin", F.when((F.col("bin") > 1) & (F.col("v") < lower(F.col("bin"))),
                                             F.col("bin") - 1).otherwise(F.col("bin")))
    staged = staged.withColumn("bin", F.when((F.col("bin") < bins) & (F.col("v") >= lower(F.col("bin") + 1))
                                             & (F.col("width") > 0), F.col("bin") + 1).otherwise(F.col("bin")))
    counts = staged.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.crossJoin(F.broadcast(bounds)).where((F.col("width") > 0) | (F.col("bin") == 1))  # one-row bounds
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin", lower(F.col("bin")).alias("lower"), (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.try_divide(F.coalesce("count", F.lit(0)).cast("double"), F.col("total") * F.col("width")).alias("density"),
    ).where(F.col("lower").isNotNull())


def spending_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return histogram(read_table(spark, root, "shopper_profiles"), "spending_score", 20)


SPENDING_HISTOGRAM_SQL = """
WITH v AS (SELECT spending_score::DOUBLE AS v FROM shopper_profiles WHERE spending_score IS NOT NULL)
, b AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS total, (max(v) - min(v)) / 20 AS width FROM v)
, g AS (SELECT range::INT AS bin, lo + (range - 1) * width AS lower, lo + range * width AS upper, width, total, hi
        FROM b, range(1, 21) WHERE width > 0 OR range = 1)
SELECT bin, lower, upper, count(v.v) AS count,
       CASE WHEN width > 0 THEN count(v.v) / (total * width) END AS density
FROM g LEFT JOIN v ON (g.width = 0) OR (v.v >= g.lower AND (v.v < g.upper OR (g.bin = 20 AND v.v = g.hi)))
GROUP BY bin, lower, upper, width, total
"""


def box_stats(df: DataFrame, col: str, by: str, k: float = 1.5) -> DataFrame:
    """Per group: quartiles, whiskers at the furthest values within the fences, outlier count."""
    rows = df.where(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("v"))
    qs = exact_quantiles(rows, [by], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = qs.withColumns({"_lo": F.col("q1") - k * F.col("iqr"), "_hi": F.col("q3") + k * F.col("iqr")})
    joined = rows.join(F.broadcast(fences.select(by, "_lo", "_hi")), by)  # one row per group
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"))
    return qs.join(whiskers, by).select(by, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def income_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(shoppers(spark, root), "annual_income_k", "gender")


INCOME_BOX_STATS_SQL = GENDER_SQL + """
, r AS (SELECT gender, annual_income_k::DOUBLE AS v FROM sh WHERE gender IS NOT NULL AND annual_income_k IS NOT NULL)
, q AS (SELECT gender, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM r GROUP BY gender)
SELECT q.gender, n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN r USING (gender) GROUP BY ALL
"""


def density_curve(df: DataFrame, col: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Values are first counted per ``(group, value)``; each distinct value is
    joined to its group's grid points (an equi-join on the group), so the work
    grows with the distinct values, not with the square of the rows.
    """
    rows = df.where(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("v"))
    stats = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                                 F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    start, end = F.col("lo") - 3 * F.col("h"), F.col("hi") + 3 * F.col("h")
    grid = grid.withColumn("x", start + (end - start) * F.col("point") / (points - 1))
    counts = rows.groupBy(by, "v").agg(F.count(F.lit(1)).alias("w"))
    pairs = grid.join(counts, by)
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = pairs.groupBy(by, "point", "x", "n", "h").agg(F.sum(F.col("w") * F.exp(-z * z / 2)).alias("_s"))
    dens = dens.withColumn("density", F.col("_s") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
    return dens.crossJoin(F.broadcast(total)).select(  # one-row total
        by, F.col("point").cast("int").alias("point"), "x", "density",
        (F.col("density") * F.col("n") / F.col("_all")).alias("scaled_density"))


def spending_density_job(spark: SparkSession, root: str) -> DataFrame:
    return density_curve(shoppers(spark, root), "spending_score", "gender")


SPENDING_DENSITY_SQL = GENDER_SQL + """
, r AS (SELECT gender, spending_score::DOUBLE AS v FROM sh WHERE gender IS NOT NULL AND spending_score IS NOT NULL)
, s AS (SELECT gender, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
               stddev_samp(v) * pow(count(*), -0.2) AS h FROM r GROUP BY gender HAVING count(*) >= 2 AND stddev_samp(v) > 0)
, g AS (SELECT gender, n, h, range AS point, (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) * range / 199 AS x
        FROM s, range(0, 200))
SELECT g.gender, point::INT AS point, x,
       sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (n * h * sqrt(2 * pi())) * n / (SELECT count(*) FROM r)
         AS scaled_density
FROM g JOIN r USING (gender) GROUP BY g.gender, point, x, n, h
"""


def corr_matrix(df: DataFrame, cols=VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair, each over rows where both are present."""
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs.append(F.count_if(both).alias(f"_n{i}{j}"))
            if i == j:
                r = F.when((F.count_if(both) >= 2) & (F.stddev_samp(x) > 0), F.lit(1.0))
            else:
                r = guarded_corr(x, y)
            aggs.append(r.alias(f"_r{i}{j}"))
            pairs.append((a, b, f"_n{i}{j}", f"_r{i}{j}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', {n}, {r}" for a, b, n, r in pairs)
    return row.selectExpr(f"stack({len(pairs)}, {stack}) AS (var1, var2, n, r)").select(
        "var1", "var2", F.col("n").cast("long").alias("n"), F.col("r").cast("double").alias("r"))


def shopper_corr_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return corr_matrix(read_table(spark, root, "shopper_profiles"))


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        r = f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
             f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) END")
    return f"SELECT '{a}' AS var1, '{b}' AS var2, count(*) FILTER (WHERE {both}) AS n, ({r})::DOUBLE AS r FROM shopper_profiles"


SHOPPER_CORR_MATRIX_SQL = "\nUNION ALL\n".join(_corr_sql(a, b) for a in VARIABLES for b in VARIABLES)


def _t_pvalue_frame(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """p-value of the group coefficient of a 0/1 regression: the pooled two-sample t-test."""
    schema = T.StructType([T.StructField("t_fit", T.DoubleType()), T.StructField("p_value", T.DoubleType())])
    data = VectorAssembler(inputCols=["is_a"], outputCol="features").transform(rows)
    groups = rows.groupBy("is_a").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.var_pop("y"), F.lit(0.0)).alias("var")).collect()  # two rows
    if len(groups) < 2 or sum(g["n"] for g in groups) < 3 or not any(g["var"] > 0 for g in groups):
        values = [(None, None)]  # a group is empty, or nothing varies within the groups
    else:
        model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0).fit(data)
        values = [(float(model.summary.tValues[0]), float(model.summary.pValues[0]))]
    return spark.createDataFrame(values, schema)


def t_test(df: DataFrame, metric: str, by: str, a: str, b: str) -> DataFrame:
    """Two-sided pooled-variance t-test of ``metric`` between groups ``a`` and ``b``.

    Group sizes, means and variances come from one grouped pass; the p-value
    comes from a least-squares fit of the metric on a 0/1 group indicator,
    whose coefficient t-statistic equals the pooled t.
    """
    rows = df.where(F.col(metric).isNotNull() & F.col(by).isin(a, b)).select(
        F.col(metric).cast("double").alias("y"), F.when(F.col(by) == a, 1.0).otherwise(0.0).alias("is_a"))
    stats = rows.agg(
        F.count_if(F.col("is_a") == 1).alias("n_a"), F.count_if(F.col("is_a") == 0).alias("n_b"),
        F.avg(F.when(F.col("is_a") == 1, F.col("y"))).alias("mean_a"),
        F.avg(F.when(F.col("is_a") == 0, F.col("y"))).alias("mean_b"),
        F.var_samp(F.when(F.col("is_a") == 1, F.col("y"))).alias("var_a"),
        F.var_samp(F.when(F.col("is_a") == 0, F.col("y"))).alias("var_b"))
    df_ = F.col("n_a") + F.col("n_b") - 2
    s2 = F.try_divide((F.col("n_a") - 1) * F.coalesce("var_a", F.lit(0.0)) + (F.col("n_b") - 1)
                      * F.coalesce("var_b", F.lit(0.0)), df_.cast("double"))
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"),
                     F.sqrt(s2 * (F.lit(1.0) / F.col("n_a") + F.lit(1.0) / F.col("n_b"))))
    fit = _t_pvalue_frame(df.sparkSession, rows)
    row = stats.withColumns({"t": t, "df": df_.cast("long")}).crossJoin(fit)  # one-row test result
    return row.select("n_a", "n_b", "mean_a", "mean_b", "t", "df", "p_value",
                      (F.col("p_value") < 0.05).alias("significant"))


def spending_t_test_job(spark: SparkSession, root: str) -> DataFrame:
    return t_test(shoppers(spark, root), "spending_score", "gender", "Female", "Male")


def group_summary(rows: DataFrame, by: str, metric: str) -> DataFrame:
    """Per group of ``by``: mean, exact median and sample deviation to 2 decimals, min, max, count.

    Rows with a null group or a null metric are left out.
    """
    rows = rows.where(F.col(by).isNotNull() & F.col(metric).isNotNull())
    stats = rows.groupBy(by).agg(
        F.avg(metric).alias("_mean"), F.stddev_samp(metric).alias("_std"),
        F.min(metric).alias("min"), F.max(metric).alias("max"), F.count(F.lit(1)).alias("count"))
    med = exact_quantiles(rows, [by], metric, {"_median": 0.5}).drop("n")
    return stats.join(med, by).select(
        by, round_half_even("_mean", 2).alias("mean"), round_half_even("_median", 2).alias("median"),
        round_half_even("_std", 2).alias("std"), "min", "max", "count")


def age_group_spending(df: DataFrame) -> DataFrame:
    rows = df.select(right_closed_bins("age", defaults.AGE_GROUPS).alias("age_group"), "spending_score")
    return group_summary(rows, "age_group", "spending_score")


def age_group_spending_job(spark: SparkSession, root: str) -> DataFrame:
    return age_group_spending(read_table(spark, root, "shopper_profiles"))


AGE_GROUP_SPENDING_SQL = """
WITH r AS (SELECT CASE WHEN age > 18 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '31-45'
                       WHEN age > 45 AND age <= 60 THEN '46-60' WHEN age > 60 THEN '60+' END AS age_group,
                  spending_score FROM shopper_profiles)
SELECT age_group, round_even(avg(spending_score) * 100, 0) / 100 AS mean,
       round_even(median(spending_score) * 100, 0) / 100 AS median,
       round_even(stddev_samp(spending_score) * 100, 0) / 100 AS std, min(spending_score) AS min,
       max(spending_score) AS max, count(*) AS count
FROM r WHERE age_group IS NOT NULL AND spending_score IS NOT NULL GROUP BY age_group
"""


def gender_spending(df: DataFrame) -> DataFrame:
    """Spending-score summary per normalised gender."""
    return group_summary(df.select(normalize_gender().alias("gender"), "spending_score"), "gender", "spending_score")


def gender_spending_job(spark: SparkSession, root: str) -> DataFrame:
    return gender_spending(read_table(spark, root, "shopper_profiles"))


GENDER_SPENDING_SQL = GENDER_SQL + """
SELECT gender, round_even(avg(spending_score) * 100, 0) / 100 AS mean,
       round_even(median(spending_score) * 100, 0) / 100 AS median,
       round_even(stddev_samp(spending_score) * 100, 0) / 100 AS std, min(spending_score) AS min,
       max(spending_score) AS max, count(*) AS count
FROM sh WHERE gender IS NOT NULL AND spending_score IS NOT NULL GROUP BY gender
"""
