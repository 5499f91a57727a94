"""Price refresh jobs: parse landed responses, refresh catalogue prices, report.

Prices are kept in the currency the store quoted; nothing is converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlens.plans.base import CATALOG_SQL
from playlens.session import work_path
from playlens.sources.catalog import load_catalog
from playlens.sources.prices import latest_quotes, newest_first, parse_responses, parsed_responses, refresh
from playlens.sources.tables import read_table


def parse_price_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return parsed_responses(spark, root)


PARSED_SQL = """
, resp AS (SELECT DISTINCT ON (response_id) * FROM price_responses)
, j AS (SELECT *, try(json(body)) AS js FROM resp)
, e AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js -> ('$."' || app_id::VARCHAR || '"') END AS entry FROM j)
, resp_parsed AS (
  SELECT response_id, app_id, requested_at,
    CASE WHEN status_code <> 200 THEN 'http_error'
         WHEN body IS NULL OR js IS NULL OR json_type(js) <> 'OBJECT' THEN 'bad_body'
         WHEN entry IS NULL OR coalesce(entry ->> '$.success', '') <> 'true' THEN 'not_found'
         WHEN coalesce(entry ->> '$.data.is_free', '') = 'true' THEN 'free'
         WHEN json_type(entry, '$.data.price_overview.final') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'priced'
         ELSE 'no_price' END AS outcome,
    entry
  FROM e)
, quoted AS (
  SELECT response_id, app_id, requested_at, outcome,
         CASE outcome WHEN 'free' THEN 0.0 WHEN 'priced' THEN (entry ->> '$.data.price_overview.final')::DOUBLE / 100 END
           AS quote,
         CASE WHEN outcome = 'priced' THEN coalesce(entry ->> '$.data.price_overview.currency', 'EUR') END AS currency
  FROM resp_parsed)"""

PARSE_PRICE_RESPONSES_SQL = "WITH base AS (SELECT 1)" + PARSED_SQL + """
SELECT * FROM quoted
"""


def refreshed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with the newest quotes; a response that landed twice can't change which one is newest."""
    responses = parse_responses(read_table(spark, root, "price_responses"), dedupe=False)
    return refresh(load_catalog(spark, root), latest_quotes(responses))


def refresh_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh prices, write the refreshed catalogue, and return the price changes."""
    refreshed = refreshed_catalog(spark, root)
    path = work_path(spark, "refreshed_catalog")
    refreshed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("app_id", "old_price", "price", "currency", "refreshed")


REFRESH_SQL = CATALOG_SQL + PARSED_SQL + """
, best AS (SELECT app_id, arg_max({'quote': quote, 'currency': currency}, (requested_at, response_id)) AS q
           FROM quoted WHERE quote IS NOT NULL GROUP BY app_id)
, refreshed AS (SELECT c.app_id, c.price AS old_price, CASE WHEN b.q IS NOT NULL THEN b.q.quote ELSE c.price END AS price,
                       b.q.currency AS currency, b.q IS NOT NULL AS refreshed
                FROM catalog c LEFT JOIN best b USING (app_id))"""

REFRESH_PRICES_SQL = REFRESH_SQL + """
SELECT * FROM refreshed
"""


def refresh_report(refreshed: DataFrame) -> DataFrame:
    return refreshed.agg(
        F.count_if(F.col("price").isNotNull()).alias("priced"),
        F.count_if(F.col("price") == 0).alias("free"),
        F.count_if(F.col("price").isNull()).alias("missing"),
    )


def price_refresh_report_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_report(refreshed_catalog(spark, root))


PRICE_REFRESH_REPORT_SQL = REFRESH_SQL + """
SELECT count(price) AS priced, count(*) FILTER (WHERE price = 0) AS free, count(*) FILTER (WHERE price IS NULL) AS missing
FROM refreshed
"""


def missing_prices(refreshed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Games still without a price, with their fetch attempts and the last outcome."""
    missing = refreshed.where(F.col("price").isNull()).select("app_id")
    per_game = parsed.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("outcome", newest_first()).alias("last_outcome"))
    joined = missing.join(per_game, "app_id", "left")
    return joined.select("app_id", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_outcome")


def missing_price_games_job(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_responses(spark, root)
    return missing_prices(refresh(load_catalog(spark, root), latest_quotes(parsed)), parsed)


MISSING_PRICE_GAMES_SQL = REFRESH_SQL + """
, per AS (SELECT app_id, count(*) AS attempts, arg_max(outcome, (requested_at, response_id)) AS last_outcome
          FROM quoted GROUP BY app_id)
SELECT r.app_id, coalesce(per.attempts, 0) AS attempts, per.last_outcome
FROM refreshed r LEFT JOIN per USING (app_id) WHERE r.price IS NULL
"""


def price_history(quotes: DataFrame) -> DataFrame:
    """Spans of time in which a game's price and currency stayed the same, numbered per game."""
    order = Window.partitionBy("app_id").orderBy("requested_at", "response_id")
    offer = F.struct("quote", "currency")
    # The first quote has none before it; a quote itself is never null, so null means just that.
    changed = F.lag("quote").over(order).isNull() | ~F.lag(offer).over(order).eqNullSafe(offer)
    spans = quotes.where(F.col("quote").isNotNull()).withColumn("_new", changed.cast("int"))
    spans = spans.withColumn("span", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    spans = spans.groupBy("app_id", "span").agg(
        F.min("quote").alias("price"), F.min("currency").alias("currency"), F.min("requested_at").alias("valid_from"),
        F.count(F.lit(1)).alias("quotes"))
    following = F.lead("valid_from").over(Window.partitionBy("app_id").orderBy("span"))
    return spans.select("app_id", "span", "price", "currency", "valid_from", following.alias("valid_to"), "quotes")


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return price_history(parsed_responses(spark, root))


PRICE_HISTORY_SQL = "WITH base AS (SELECT 1)" + PARSED_SQL + """
, q AS (SELECT *, lag(quote) OVER w AS before, lag(currency) OVER w AS currency_before FROM quoted
        WHERE quote IS NOT NULL WINDOW w AS (PARTITION BY app_id ORDER BY requested_at, response_id))
, s AS (SELECT *, sum((before IS NULL OR before <> quote OR currency_before IS DISTINCT FROM currency)::INT)
                  OVER (PARTITION BY app_id ORDER BY requested_at, response_id) AS span FROM q)
, g AS (SELECT app_id, span, min(quote) AS price, min(currency) AS currency, min(requested_at) AS valid_from,
               count(*) AS quotes FROM s GROUP BY app_id, span)
SELECT app_id, span::INT AS span, price, currency, valid_from,
       lead(valid_from) OVER (PARTITION BY app_id ORDER BY span) AS valid_to, quotes
FROM g
"""


def store_price_index(quotes: DataFrame) -> DataFrame:
    """Price level per week, chained from the same games' price changes; weeks run from Monday, 00:00 UTC.

    A quote holds until the next one.  So a game is not repeated for every week: it enters where a price starts to
    hold and leaves where it ends, and the number of games in between is a running sum over the weeks.
    """
    monday = F.lit("1970-01-05").cast("date")
    week = F.floor((F.floor(F.unix_seconds("requested_at") / 86400) - 4) / 7).cast("int")  # counted from that Monday, in any time zone
    # A filter on quotes would be moved below the parsing of responses and parse each of them again, so nulls go here.
    newest = F.when(F.col("quote").isNotNull(), newest_first())
    ends = quotes.where("requested_at is not null").withColumn("week", week).groupBy("app_id", "week").agg(
        F.max_by(F.struct("quote", "currency"), newest).alias("now")).where("now is not null")
    order = Window.partitionBy("app_id").orderBy("week")
    ends = ends.withColumns({"last": F.lag("now").over(order), "next_week": F.lead("week").over(order)})
    both = F.coalesce((F.col("now.quote") > 0) & (F.col("last.quote") > 0) & F.col("now.currency").eqNullSafe(F.col("last.currency")), F.lit(False))
    change = F.when(both, F.log("now.quote") - F.log("last.quote"))
    holds = (F.col("now.quote") > 0).cast("long")

    def entry(at, step, counted, moved, quoted=False):
        return F.struct(at.cast("int").alias("week"), F.lit(quoted).alias("quoted"), step.alias("step"), counted.cast("long").alias("counted"), moved.alias("moved"))

    none = F.lit(None).cast("double")
    entries = F.array(entry(F.col("week"), F.lit(0).cast("long"), both, change, quoted=True), entry(F.col("week") + 1, holds, F.lit(0), none),
                      entry(F.col("next_week"), -holds, F.lit(0), none))
    weekly = ends.select(F.inline(entries)).where("week is not null").groupBy("week").agg(
        F.max("quoted").alias("quoted"), F.sum("step").alias("step"), F.sum("counted").alias("counted"), F.count_if(F.col("moved") > 0).alias("raised"),
        F.count_if(F.col("moved") < 0).alias("cut"), F.coalesce(F.sum("moved"), F.lit(0.0)).alias("moved"))
    # One row per week from here on: these windows are bounded by the length of the history.
    order = Window.orderBy("week")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weekly = weekly.withColumns({
        "last_week": F.max(F.when(F.col("quoted"), F.col("week"))).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "until": F.coalesce(F.lead("week").over(order) - 1, F.col("week"))}).where("week <= last_week")
    changes = ("step", "counted", "raised", "cut", "moved")
    weeks = weekly.withColumn("_week", F.explode(F.sequence("week", "until")))  # weeks in which nothing happened, too
    weeks = weeks.select(F.col("_week").alias("week"), *[F.when(F.col("_week") == F.col("week"), F.col(c)).otherwise(0).alias(c) for c in changes])
    weeks = weeks.withColumn("games", (F.sum("step").over(upto) + F.col("counted")).cast("long"))
    weeks = weeks.withColumn("level", F.when(F.col("games") > 0, F.col("moved") / F.col("games")).otherwise(0.0))
    return weeks.select(F.date_add(monday, F.col("week") * 7).alias("week_start"), "games", "raised", "cut",
                        F.exp("level").alias("ratio"), (100.0 * F.exp(F.sum("level").over(upto))).alias("price_index"))


def store_price_index_job(spark: SparkSession, root: str) -> DataFrame:
    """The weekly price index; a response that landed twice can't change a week's last quote."""
    return store_price_index(parse_responses(read_table(spark, root, "price_responses"), dedupe=False))


STORE_PRICE_INDEX_SQL = "WITH base AS (SELECT 1)" + PARSED_SQL + """
, q AS (SELECT *, date_trunc('week', requested_at AT TIME ZONE 'UTC')::DATE AS week FROM quoted WHERE quote IS NOT NULL AND requested_at IS NOT NULL)
, weeks AS (SELECT unnest(generate_series((SELECT min(week) FROM q), (SELECT max(week) FROM q), INTERVAL 7 DAY))::DATE AS week)
, ends AS (SELECT w.week, app_id, arg_max({'price': quote, 'currency': currency}, (requested_at, response_id)) AS s
           FROM weeks w JOIN q ON q.week <= w.week GROUP BY ALL)
, pairs AS (SELECT b.week, b.s.price AS now, a.s.price AS before FROM ends a JOIN ends b ON a.app_id = b.app_id AND b.week = a.week + 7
            WHERE a.s.price > 0 AND b.s.price > 0 AND a.s.currency IS NOT DISTINCT FROM b.s.currency)
, r AS (SELECT w.week, count(now) AS games, count(*) FILTER (WHERE now > before) AS raised, count(*) FILTER (WHERE now < before) AS cut,
               coalesce(avg(ln(now / before)), 0) AS level FROM weeks w LEFT JOIN pairs p ON p.week = w.week GROUP BY w.week)
SELECT week AS week_start, games, raised, cut, exp(level) AS ratio, 100 * exp(sum(level) OVER (ORDER BY week)) AS price_index
FROM r
"""
