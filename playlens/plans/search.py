"""Search of game titles and store descriptions by words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens import defaults
from playlens.operators.word_index import search_index, write_index
from playlens.session import work_path
from playlens.sources.tables import read_table


def index_export(spark: SparkSession, root: str, path: str) -> None:
    """Write the word index of the store export's titles and descriptions."""
    write_index(read_table(spark, root, "store_export"), path, "app_id", "name", "about")


def search_games(spark: SparkSession, path: str, query: str) -> DataFrame:
    """Every game that matches ``query`` in a written index, with its relevance."""
    return search_index(spark, path, query).toDF("app_id", "name", "score")


def search_games_job(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, "game_search")
    index_export(spark, root, path)
    return search_games(spark, path, defaults.SEARCH_QUERY)


SEARCH_GAMES_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS doc, * FROM (SELECT DISTINCT app_id, name, about FROM store_export)
), words AS (
  SELECT doc, app_id, name, lower(unnest(list_concat(regexp_extract_all(coalesce(name, ''), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'),
                                                    regexp_extract_all(coalesce(about, ''), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')))) AS word
  FROM docs
), lengths AS (SELECT doc, count(*) AS l FROM words GROUP BY doc
), totals AS (SELECT count(*) AS n_docs, avg(l) AS a FROM lengths
), hits AS (
  SELECT doc, app_id, name, word, count(*) AS f FROM words
  WHERE word IN (SELECT unnest(string_split('{defaults.SEARCH_QUERY}', ' '))) GROUP BY ALL
), held AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM hits
), scored AS (
  SELECT app_id, name, sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
  FROM held JOIN lengths USING (doc), totals GROUP BY doc, app_id, name
)
SELECT app_id, arg_max({{'name': name}}, (score, name)).name AS name, max(score) AS score FROM scored GROUP BY app_id
"""
