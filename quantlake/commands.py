"""The batch analyses as commands: ``python -m quantlake COMMAND ...`` (``-h`` lists them).

Each command reads the candle lake and prints lines of text. ``run_command`` returns those lines
as a table instead.
"""

from __future__ import annotations

import argparse
import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake.functions.time import TIMEFRAME_ALIASES, TIMEFRAME_SECONDS
from quantlake.operators import anomalies, inventory
from quantlake.plans import candles, lake
from quantlake.session import use_utc
from quantlake.sources.lake import scan_lake, try_scan_coin_year


def year(text: str) -> int:
    if not re.fullmatch("[0-9]{4}", text):
        raise argparse.ArgumentTypeError(f"{text!r} isn't a year of four digits")
    return int(text)


def percent(text: str) -> float:
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        raise argparse.ArgumentTypeError(f"{text!r} isn't a percentage such as 2 or 0.5")
    return float(text)


def parser(lake_root: str | None = None) -> argparse.ArgumentParser:
    """The commands and their arguments; ``lake_root`` is where the lake is by default."""
    commands = argparse.ArgumentParser(prog="quantlake", description="Analyses of one-minute candles in a lake.")
    found = commands.add_subparsers(dest="command", required=True)

    def add(name: str, does: str, *arguments: tuple[str, dict], reads_lake: bool = True) -> None:
        command = found.add_parser(name, help=does, description=does)
        for argument, settings in arguments:
            command.add_argument(argument, **settings)
        if reads_lake:
            command.add_argument("--lake", default=lake_root, required=lake_root is None, help="folder of the lake (default: QUANTLAKE_LAKE)")

    coin, of_year = ("coin", {"help": "for example BTC"}), ("year", {"type": year})
    add("ingest", "load landed CSV files into the lake", ("landing", {"help": "folder of the files"}), ("lake", {}), ("coins", {"nargs": "*"}), reads_lake=False)
    add("preview", "the first 20 candles of a coin and year", coin, of_year)
    add("analytics", "the year's extremes of price, change and volatility", coin, of_year)
    add("anomaly_detection", "how many returns are beyond a threshold", coin, of_year, ("percent", {"type": percent}), ("timeframe", {"choices": [*TIMEFRAME_SECONDS, *TIMEFRAME_ALIASES]}))
    add("correlation", "how the daily prices of coins move together", of_year, ("lake", {}), ("coins", {"nargs": "+"}), reads_lake=False)
    return commands


def _numbered(lines: DataFrame, *order: str) -> DataFrame:
    """Lines of a report that a person reads, numbered in order."""
    return lines.select(F.row_number().over(Window.orderBy(*order)).alias("line_no"), "line")


def run_command(spark: SparkSession, words: list[str], lake_root: str | None = None) -> DataFrame:
    """What the command prints, as ``command, line_no, line``. Missing or malformed arguments end
    in ``SystemExit`` after a usage message. A coin and year without data prints nothing."""
    given = parser(lake_root).parse_args(words)
    use_utc(spark)
    if given.command == "ingest":
        rows = lake.ingest_all_coins(spark, given.landing, given.lake, given.coins or lake.DEFAULT_COINS)
        counts = rows.groupBy("coin", "year").agg(F.count("*").alias("n"))
        lines = _numbered(counts.withColumn("line", F.format_string("%s %d: %d candles", "coin", "year", "n")), "coin", "year")
    elif given.command == "correlation":
        rows = scan_lake(spark, given.lake, given.coins, [given.year])
        lines = _numbered(candles.correlation_lines(candles.correlate(rows)), "coin_a", "coin_b")
    else:
        rows = try_scan_coin_year(spark, given.lake, given.coin, given.year)
        if given.command == "analytics":
            lines = candles.summary_lines(rows).select("line_no", "line")
        elif given.command == "anomaly_detection":
            lines = _numbered(candles.anomaly_lines(anomalies.count_anomalies(rows, given.timeframe, given.percent)), "coin")
        else:
            first = inventory.preview_candles(rows)
            lines = _numbered(first.withColumn("line", F.concat_ws(" ", *first.columns)), "timestamp")
    return lines.select(F.lit(given.command).alias("command"), "line_no", "line")


def main(words: list[str] | None = None) -> None:
    """Run a command and print its lines."""
    lake_root = os.environ.get("QUANTLAKE_LAKE")
    parser(lake_root).parse_args(words)  # refuse bad arguments before Spark starts
    import sys

    for row in run_command(SparkSession.builder.appName("quantlake").getOrCreate(), words or sys.argv[1:], lake_root).orderBy("line_no").toLocalIterator():
        print(row.line)
