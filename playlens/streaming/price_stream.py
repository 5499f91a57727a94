"""Current store price per game from price responses arriving as a stream.

Responses are parsed as they land and reduced per game to the newest quote (latest ``requested_at``, then larger
``response_id``) by a streaming aggregation whose state lives in the checkpoint.  Each micro-batch adds its changed
games to a price table, which is merged on reading.

Batches come in generations of ``GENERATION`` each.  The last batch of a generation merges it with the merged table of
the one before, down to one row per game, and then marks it as complete.  A reader takes the last complete
generation and the few batches after it, however long the stream has been running.

The reduction is a maximum, so rows may repeat without harm: a late response requested before the current quote
never replaces it, a redelivered copy changes nothing, and a batch that runs again after a failure simply adds its rows
once more.  Nothing is ever overwritten under a reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.sources.prices import latest_quotes, newest_first, parse_responses
from playlens.sources.tables import PRICE_RESPONSES_SCHEMA

GENERATION = 32
PRICES = "app_id long, price double, currency string, requested_at timestamp, response_id long"


def quote_updates(stream: DataFrame) -> DataFrame:
    """Streaming newest-quote-per-game aggregation (state: one row per game).

    No state is kept per response: the newest-quote maximum already ignores
    a redelivered copy, so the stream skips the per-response deduplication.
    """
    return latest_quotes(parse_responses(stream, dedupe=False))


def _rows(spark: SparkSession, path: str, schema: str = PRICES) -> DataFrame:
    """The table at ``path``; without rows if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _complete(spark: SparkSession, table: str, generation: int) -> bool:
    return not _rows(spark, f"{table}/complete/{generation}", "generation long").isEmpty()


def _last_complete(spark: SparkSession, table: str) -> int:
    """The last complete generation, or -1: generations end in order, so doubling steps and then halving find it."""
    low, step = -1, 1
    while _complete(spark, table, low + step):
        low, step = low + step, step * 2
    high = low + step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if _complete(spark, table, middle) else (low, middle)
    return low


def _newest(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("price", "currency", "requested_at", "response_id"), newest_first())
    return rows.groupBy("app_id").agg(best.alias("_b")).select("app_id", "_b.*")


def _through(spark: SparkSession, table: str, generation: int) -> DataFrame:
    """Newest quotes of a generation's batches and all before them."""
    return _newest(_rows(spark, f"{table}/merged/{generation - 1}").union(_rows(spark, f"{table}/batches/{generation}")))


def upsert_batch(table: str, per_generation: int = GENERATION):
    """``foreachBatch`` sink: add the batch's changed games, and merge when a generation ends."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, generation = batch.sparkSession, batch_id // per_generation
        ends = (batch_id + 1) % per_generation == 0
        if ends and _complete(spark, table, generation):
            return  # this batch was merged before the stream stopped
        batch.write.mode("append").parquet(f"{table}/batches/{generation}")
        if ends:
            _through(spark, table, generation).write.mode("append").parquet(f"{table}/merged/{generation}")
            mark = spark.range(generation, generation + 1, numPartitions=1).withColumnRenamed("id", "generation")
            mark.write.mode("append").parquet(f"{table}/complete/{generation}")
    return write


def current_prices(spark: SparkSession, table: str) -> DataFrame:
    """The newest quote of each game."""
    return _through(spark, table, _last_complete(spark, table) + 1)


def start_price_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1,
                       per_generation: int = GENERATION):
    """Start the stream over ``landing`` until the available files are processed.

    ``per_generation`` must stay the same for a table once it has batches.
    """
    stream = (
        spark.readStream.schema(PRICE_RESPONSES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    return (
        quote_updates(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(table, per_generation))
        .trigger(availableNow=True)
        .start()
    )
