"""Genre and tag reports: facet sizes, pairs, co-occurrence, quality and engagement.

Members are taken as written (case and spaces count).  A game counts once for
each member occurrence unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.lists import ordered_pairs
from playlens.functions.stats import pct, round_half_even
from playlens.operators.quantiles import exact_quantiles
from playlens.operators.relational import explode_members, member_counts, top_n
from playlens.plans.base import CATALOG_SQL, scoped

FACETS = ("genres", "categories", "tags")


def facet_summary(games: DataFrame) -> DataFrame:
    """Per list column: distinct member count and the dominant member."""
    parts = None
    for facet in FACETS:
        counts = member_counts(games.select(facet), facet, "member", "occ").withColumn("facet", F.lit(facet))
        parts = counts if parts is None else parts.unionByName(counts)
    summary = parts.groupBy("facet").agg(
        F.count(F.lit(1)).alias("distinct_members"),
        F.min_by(F.struct("member", "occ"), F.struct(-F.col("occ"), F.col("member"))).alias("_dom"),
    )
    facets = games.sparkSession.createDataFrame([(f,) for f in FACETS], ["facet"])
    return facets.join(summary, "facet", "left").select(
        "facet", F.coalesce("distinct_members", F.lit(0)).cast("long").alias("distinct_members"),
        F.col("_dom.member").alias("dominant"), F.col("_dom.occ").alias("dominant_count"),
    )


def facet_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return facet_summary(scoped(spark, root))


FACET_SUMMARY_SQL = CATALOG_SQL + """
, m AS (SELECT 'genres' AS facet, unnest(genres) AS member FROM scoped
        UNION ALL SELECT 'categories', unnest(categories) FROM scoped
        UNION ALL SELECT 'tags', unnest(tags) FROM scoped)
, c AS (SELECT facet, member, count(*) AS occ FROM m GROUP BY facet, member)
, r AS (SELECT facet, count(*) AS distinct_members, arg_min(member, (-occ, member)) AS dominant,
               max(occ) AS dominant_count FROM c GROUP BY facet)
, f(facet) AS (VALUES ('genres'), ('categories'), ('tags'))
SELECT f.facet, coalesce(distinct_members, 0) AS distinct_members, dominant, dominant_count
FROM f LEFT JOIN r USING (facet)
"""


def mono_vs_multi_genre(games: DataFrame) -> DataFrame:
    size = F.size("genres")
    kind = F.when(size == 1, "mono").when(size >= 2, "multi")
    rows = games.where(F.col("metacritic") > 0).select(kind.alias("kind"), "metacritic").where(F.col("kind").isNotNull())
    return rows.groupBy("kind").agg(F.count(F.lit(1)).alias("games"), F.avg("metacritic").alias("mean_score"))


def mono_vs_multi_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return mono_vs_multi_genre(scoped(spark, root))


MONO_VS_MULTI_GENRE_SQL = CATALOG_SQL + """
SELECT CASE WHEN len(genres) = 1 THEN 'mono' ELSE 'multi' END AS kind, count(*) AS games,
       avg(metacritic) AS mean_score
FROM scoped WHERE metacritic > 0 AND len(genres) >= 1 GROUP BY 1
"""


def _pair_counts(lists: DataFrame, col: str, a: str, b: str, weight: str) -> DataFrame:
    pairs = lists.select(F.explode(ordered_pairs(col)).alias("_p"))
    return pairs.groupBy(F.col("_p.first").alias(a), F.col("_p.second").alias(b)).agg(F.count(F.lit(1)).alias(weight))


def genre_pairs(games: DataFrame, n: int = 5) -> DataFrame:
    """Most frequent pairs of genre positions on the same game (list sorted, repeats kept)."""
    counts = _pair_counts(games.select("genres"), "genres", "first", "second", "games")
    return top_n(counts, n, [F.desc("games"), F.asc("first"), F.asc("second")])


def genre_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_pairs(scoped(spark, root))


PAIRS_SQL = """
SELECT p.first AS first, p.second AS second, count(*) AS {w}
FROM (SELECT unnest(flatten(list_transform(range(1, len(s)),
        lambda i: list_transform(range(i + 1, len(s) + 1), lambda j: {{'first': s[i], 'second': s[j]}})))) AS p
      FROM (SELECT list_sort({col}) AS s FROM {src}) WHERE len(s) >= 2)
GROUP BY 1, 2
"""

GENRE_PAIRS_SQL = CATALOG_SQL + f"""
, c AS ({PAIRS_SQL.format(w='games', col='genres', src='scoped')})
SELECT * FROM c ORDER BY games DESC, first, second LIMIT 5
"""


def pair_quality(games: DataFrame, n_pairs: int = 5, min_count: int = 5) -> DataFrame:
    """Mean critic score of the games holding both genres of each top pair."""
    top = genre_pairs(games, n_pairs).select("first", "second")
    # Pairs (a, b), a <= b, of distinct members a game holds, including (a, a).
    distinct = F.array_sort(F.array_distinct(F.col("genres")))
    held = games.select("metacritic", distinct.alias("_d")).select("metacritic", "_d", F.explode("_d").alias("first"))
    held = held.select(
        "metacritic", "first", F.explode(F.filter("_d", lambda y: y >= F.col("first"))).alias("second"))
    joined = held.join(F.broadcast(top), ["first", "second"], "left_semi")
    stats = joined.groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("metacritic") > 0).alias("_rated"),
        F.avg(F.when(F.col("metacritic") > 0, F.col("metacritic"))).alias("_mean"),
    )
    stats = stats.where((F.col("games") >= min_count) & (F.col("_rated") > 0))
    return stats.select("first", "second", "games", round_half_even("_mean", 1).alias("mean_score"))


def pair_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_quality(scoped(spark, root))


PAIR_QUALITY_SQL = CATALOG_SQL + f"""
, c AS ({PAIRS_SQL.format(w='games', col='genres', src='scoped')})
, t AS (SELECT first, second FROM c ORDER BY games DESC, first, second LIMIT 5)
, j AS (SELECT t.first, t.second, s.metacritic FROM t JOIN scoped s
        ON list_contains(s.genres, t.first) AND list_contains(s.genres, t.second))
SELECT first, second, count(*) AS games,
       round_even(avg(metacritic) FILTER (WHERE metacritic > 0) * 10, 0) / 10 AS mean_score
FROM j GROUP BY first, second HAVING count(*) >= 5 AND count(*) FILTER (WHERE metacritic > 0) > 0
"""


def tag_cooccurrence(games: DataFrame, vocab: int = 30, n: int = 100) -> DataFrame:
    """Weighted co-occurrence edges among the most frequent tags."""
    counts = member_counts(games.select("tags"), "tags", "tag", "occ")
    top = top_n(counts, vocab, [F.desc("occ"), F.asc("tag")])
    vocab_row = top.agg(F.collect_list("tag").alias("_vocab"))  # at most ``vocab`` tags
    cut = games.select("tags").crossJoin(F.broadcast(vocab_row)).select(
        F.filter("tags", lambda t: F.array_contains(F.col("_vocab"), t)).alias("tags"))
    edges = _pair_counts(cut, "tags", "tag1", "tag2", "weight")
    return top_n(edges, n, [F.desc("weight"), F.asc("tag1"), F.asc("tag2")])


def tag_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_cooccurrence(scoped(spark, root))


TAG_COOCCURRENCE_SQL = CATALOG_SQL + """
, occ AS (SELECT unnest(tags) AS tag FROM scoped)
, v AS (SELECT list(tag) AS vocab FROM (SELECT tag, count(*) AS n FROM occ GROUP BY tag ORDER BY n DESC, tag LIMIT 30))
, cut AS (SELECT list_filter(tags, lambda t: list_contains(vocab, t)) AS tags FROM scoped, v)
, c AS (""" + PAIRS_SQL.format(w="weight", col="tags", src="cut") + """)
SELECT first AS tag1, second AS tag2, weight FROM c ORDER BY weight DESC, tag1, tag2 LIMIT 100
"""


def _rated_members(games: DataFrame, col: str, out: str) -> DataFrame:
    rated = games.where(F.col("metacritic") > 0).select(col, "metacritic")
    return explode_members(rated, col, out, keep=("metacritic",))


def best_quality_tag(games: DataFrame, min_count: int = 10) -> DataFrame:
    per_tag = _rated_members(games, "tags", "tag").groupBy("tag").agg(
        F.avg("metacritic").alias("mean_score"), F.count(F.lit(1)).alias("rated_games"))
    return top_n(per_tag.where(F.col("rated_games") >= min_count), 1, [F.desc("mean_score"), F.asc("tag")])


def best_quality_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return best_quality_tag(scoped(spark, root))


BEST_QUALITY_TAG_SQL = CATALOG_SQL + """
, t AS (SELECT unnest(tags) AS tag, metacritic FROM scoped WHERE metacritic > 0)
SELECT tag, avg(metacritic) AS mean_score, count(*) AS rated_games FROM t GROUP BY tag HAVING count(*) >= 10
ORDER BY mean_score DESC, tag LIMIT 1
"""


def emerging_tags(games: DataFrame, pivot_year: int = 2020, min_gain: float = 2.0) -> DataFrame:
    """Tags whose share of games grew by more than ``min_gain`` points across ``pivot_year``."""
    dated = games.where(F.col("release_year").isNotNull()).select(
        (F.col("release_year") >= pivot_year).alias("recent"), "tags")
    totals = dated.agg(F.count_if("recent").alias("_n_recent"), F.count_if(~F.col("recent")).alias("_n_before"))
    per_tag = explode_members(dated, "tags", "tag", keep=("recent",)).groupBy("tag").agg(
        F.count_if("recent").alias("_recent"), F.count_if(~F.col("recent")).alias("_before"))
    per_tag = per_tag.where((F.col("_recent") > 0) & (F.col("_before") > 0))
    joined = per_tag.crossJoin(F.broadcast(totals))  # one-row totals
    shares = joined.select(
        "tag", pct("_before", "_n_before").alias("share_before"), pct("_recent", "_n_recent").alias("share_recent"))
    shares = shares.withColumn("gain", F.col("share_recent") - F.col("share_before"))
    return shares.where(F.col("gain") > min_gain)


def emerging_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return emerging_tags(scoped(spark, root))


EMERGING_TAGS_SQL = CATALOG_SQL + """
, d AS (SELECT release_year >= 2020 AS recent, tags FROM scoped WHERE release_year IS NOT NULL)
, n AS (SELECT count(*) FILTER (WHERE recent) AS nr, count(*) FILTER (WHERE NOT recent) AS nb FROM d)
, t AS (SELECT tag, count(*) FILTER (WHERE recent) AS r, count(*) FILTER (WHERE NOT recent) AS b
        FROM (SELECT unnest(tags) AS tag, recent FROM d) GROUP BY tag)
, s AS (SELECT tag, 100.0 * b / nb AS share_before, 100.0 * r / nr AS share_recent FROM t, n WHERE r > 0 AND b > 0)
SELECT tag, share_before, share_recent, share_recent - share_before AS gain FROM s
WHERE share_recent - share_before > 2
"""


def tag_engagement(games: DataFrame, min_count: int = 10, n: int = 15) -> DataFrame:
    active = games.where(F.col("median_playtime") > 0).select("tags", "median_playtime")
    members = explode_members(active, "tags", "tag", keep=("median_playtime",))
    per_tag = exact_quantiles(members, ["tag"], "median_playtime", {"_median": 0.5}).withColumnRenamed("n", "games")
    top = top_n(per_tag.where(F.col("games") >= min_count), n, [F.desc("_median"), F.asc("tag")])
    return top.select("tag", "games", round_half_even(F.col("_median") / 60.0, 1).alias("median_hours"))


def tag_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_engagement(scoped(spark, root))


TAG_ENGAGEMENT_SQL = CATALOG_SQL + """
, t AS (SELECT unnest(tags) AS tag, median_playtime FROM scoped WHERE median_playtime > 0)
, s AS (SELECT tag, count(*) AS games, median(median_playtime) AS med FROM t GROUP BY tag HAVING count(*) >= 10
        ORDER BY med DESC, tag LIMIT 15)
SELECT tag, games, round_even(med / 60.0 * 10, 0) / 10 AS median_hours FROM s
"""


def genre_quality(games: DataFrame, min_count: int = 10, n: int = 15) -> DataFrame:
    members = _rated_members(games, "genres", "genre")
    stats = members.groupBy("genre").agg(F.avg("metacritic").alias("mean_score"))
    medians = exact_quantiles(members, ["genre"], "metacritic", {"median_score": 0.5}).withColumnRenamed(
        "n", "rated_games")
    joined = stats.join(medians, "genre").where(F.col("rated_games") >= min_count)
    return top_n(joined, n, [F.desc("mean_score"), F.asc("genre")]).select(
        "genre", "mean_score", "median_score", "rated_games")


def genre_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_quality(scoped(spark, root))


GENRE_QUALITY_SQL = CATALOG_SQL + """
, g AS (SELECT unnest(genres) AS genre, metacritic FROM scoped WHERE metacritic > 0)
SELECT genre, avg(metacritic) AS mean_score, median(metacritic) AS median_score, count(*) AS rated_games
FROM g GROUP BY genre HAVING count(*) >= 10 ORDER BY mean_score DESC, genre LIMIT 15
"""


def top_tags(games: DataFrame, n: int = 15) -> DataFrame:
    counts = member_counts(games.select("tags"), "tags", "tag", "occurrences")
    return top_n(counts, n, [F.desc("occurrences"), F.asc("tag")])


def top_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return top_tags(scoped(spark, root))


TOP_TAGS_SQL = CATALOG_SQL + """
SELECT tag, count(*) AS occurrences FROM (SELECT unnest(tags) AS tag FROM scoped) GROUP BY tag
ORDER BY occurrences DESC, tag LIMIT 15
"""
