"""Store price responses: parsing, keyed refresh of catalogue prices.

A landed response is one fetch of a game's store details.  Its body is a JSON
object keyed by the requested id; a good entry carries ``success`` and
``data.price_overview.final`` in minor units.  Parsing keeps one row per
``response_id`` (a redelivered copy counts once) with the outcome and quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sources.tables import read_table

ENTRY_SCHEMA = (
    "struct<success: boolean, data: struct<is_free: boolean, "
    "price_overview: struct<final: double, currency: string>>>"
)
DEFAULT_CURRENCY = "EUR"

# The format itself: neither single quotes nor numbers such as NaN.
_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

OUTCOMES = ("http_error", "bad_body", "not_found", "free", "priced", "no_price")


def parse_responses(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per response: outcome, quote in major units, and currency.

    A response landed twice counts once; ``dedupe=False`` skips that step for
    callers whose result does not change with repeated rows.  Copies go after
    parsing, when rows are small.  Only the entry of the requested game is
    parsed in full, so whatever stands under other keys does no harm.
    """
    # The parser stops after the first value.  Before a second one in an array, a body counts with all its text.
    text = F.when(F.col("status_code") == 200, F.concat(F.lit("["), "body", F.lit(", {}]")))
    parsed = F.from_json(text, "array<map<string, string>>", _JSON)
    entry = F.from_json(F.try_element_at(F.col("_body"), F.col("app_id").cast("string")), ENTRY_SCHEMA, _JSON)
    staged = responses.withColumn("_all", parsed).withColumn("_body", F.when(F.size("_all") == 2, F.col("_all")[0])).withColumn("_entry", entry)
    final = F.col("_entry.data.price_overview.final")
    outcome = (
        F.when(F.col("status_code") != 200, "http_error")
        .when(F.col("body").isNull() | F.col("_body").isNull(), "bad_body")
        .when(F.col("_entry").isNull() | ~F.coalesce(F.col("_entry.success"), F.lit(False)), "not_found")
        .when(F.coalesce(F.col("_entry.data.is_free"), F.lit(False)), "free")
        .when(final.isNotNull(), "priced")
        .otherwise("no_price")
    )
    staged = staged.withColumn("outcome", outcome)
    quote = F.when(F.col("outcome") == "free", F.lit(0.0)).when(F.col("outcome") == "priced", final / 100.0)
    currency = F.when(
        F.col("outcome") == "priced",
        F.coalesce(F.col("_entry.data.price_overview.currency"), F.lit(DEFAULT_CURRENCY)),
    )
    quotes = staged.select("response_id", "app_id", "requested_at", "outcome", quote.alias("quote"),
                           currency.alias("currency"))
    return quotes.dropDuplicates(["response_id"]) if dedupe else quotes


def newest_first() -> Column:
    """Ordering key of responses: the latest request wins, then the larger id."""
    return F.struct(F.col("requested_at"), F.col("response_id"))


def latest_quotes(parsed: DataFrame) -> DataFrame:
    """The newest non-null quote per game (map-side partial aggregation per key)."""
    # A filter on quotes would be moved below the parsing of responses and parse each of them again, so nulls go here.
    newest = F.when(F.col("quote").isNotNull(), newest_first())
    best = F.max_by(F.struct("quote", "currency", "requested_at", "response_id"), newest)
    return parsed.groupBy("app_id").agg(best.alias("_q")).where("_q is not null").select(
        "app_id", F.col("_q.quote").alias("price"), F.col("_q.currency").alias("currency"),
        F.col("_q.requested_at").alias("requested_at"), F.col("_q.response_id").alias("response_id"))


def refresh(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Overwrite prices that have a quote (0.0 counts); never add or remove games.

    Adds ``old_price``, ``currency`` and ``refreshed``.  Quotes hold at most one
    row per game, so the left join keeps the catalogue's row count.
    """
    q = quotes.select("app_id", F.col("price").alias("_quote"), F.col("currency").alias("_currency"))
    joined = catalog.join(q, "app_id", "left")
    refreshed = F.col("_quote").isNotNull()
    return joined.withColumns({
        "old_price": F.col("price"),
        "price": F.when(refreshed, F.col("_quote")).otherwise(F.col("price")),
        "currency": F.col("_currency"),
        "refreshed": refreshed,
    }).drop("_quote", "_currency")


def parsed_responses(spark: SparkSession, root: str) -> DataFrame:
    return parse_responses(read_table(spark, root, "price_responses"))
