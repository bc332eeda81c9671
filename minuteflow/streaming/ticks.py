"""Minute bars from single trades, stored or arriving as a stream.

Trades have ticker, time, trade_id and price.  A streamed trade may come at any time, twice or long after its minute:
each batch adds the trades that the trade table lacks, and bars are always drawn from the table.  So a bar never depends on
the order of arrival, and no watermark has to decide when a trade is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from minuteflow.operators.snapshots import BarTable

TRADE = ["ticker", "time", "trade_id", "price"]
# Trades are stored under a folder name made from the ticker, since an empty name cannot be one.
STORED_TRADE = "ticker string, Date string, symbol string, time timestamp, trade_id long, price double"


def valid_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with a ticker, a time and a price."""
    known = F.col("ticker").isNotNull() & F.col("time").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    return trades.where(known).select(*TRADE).distinct()


def minute_bars(trades: DataFrame) -> DataFrame:
    """One bar per ticker and minute with a trade: first, highest, lowest and last price and the number of trades.

    First and last go by time, then trade_id, then price.  Tickers are told apart as they stand.  Trades without
    ticker, time or price are left out, and equal ones count once.
    """
    place = F.struct("time", "trade_id", "price")
    minutes = valid_trades(trades).groupBy("ticker", F.window("time", "1 minute").alias("minute")).agg(
        F.min(place)["price"].alias("Open"), F.max("price").alias("High"), F.min("price").alias("Low"),
        F.max(place)["price"].alias("Close"), F.count(F.lit(1)).alias("Volume"))
    return minutes.select("ticker", F.unix_seconds("minute.start").alias("Timestamp"), "Open", "High", "Low", "Close", "Volume")


def start_trade_stream(trades: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store every streamed trade once in the table at `root`.

    A batch is compared with stored trades of its own tickers and days only.  It is one snapshot named after the
    batch, so a batch repeated after a failure changes nothing.
    """
    spark = trades.sparkSession
    table = BarTable(spark, root)
    if not table.exists():
        table = BarTable.create(spark, root, spark.createDataFrame([], STORED_TRADE).schema)
    key = ["ticker", "Date", "time", "trade_id", "price"]

    def take(batch: DataFrame, batch_id: int) -> None:
        name = f"{checkpoint} {batch_id}"
        if table.holds(name):
            return
        new = valid_trades(batch).select(F.concat(F.lit("_"), "ticker").alias("ticker"), F.to_date("time").cast("string").alias("Date"),
                                         F.col("ticker").alias("symbol"), "time", "trade_id", "price")
        held = table.read_files(table.files_of_days(new.select("ticker", "Date").distinct()))
        table.replace(None, new.join(held.select(*key), key, "left_anti"), name)

    writer = trades.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars of all trades that a stream has stored so far."""
    return minute_bars(BarTable(spark, root).read().drop("ticker").withColumnRenamed("symbol", "ticker"))


# Reference SQL (DuckDB) of the bars over a relation `trades`.
MINUTE_BARS_SQL = """
WITH known AS (SELECT DISTINCT ticker, time, trade_id, price FROM trades
               WHERE ticker IS NOT NULL AND time IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
placed AS (SELECT *, CAST(epoch(date_trunc('minute', time)) AS BIGINT) AS "Timestamp" FROM known)
SELECT ticker, "Timestamp", first(price ORDER BY time, trade_id, price) AS "Open", max(price) AS High, min(price) AS Low,
       last(price ORDER BY time, trade_id, price) AS "Close", count(*) AS Volume
FROM placed GROUP BY ticker, "Timestamp"
"""
