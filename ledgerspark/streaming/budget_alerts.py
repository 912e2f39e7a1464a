"""Alerts for series that spent more than their plan for the year, raised while lines stream in.

Each micro-batch adds its lines to the stored ones and then looks for series that went over
budget. Lines arrive in the order of ``loaded_at``, so only the latest instant can still be
incomplete: its alerts wait for the next batch, or for the end of the stream. An alert is
written once and never changed; a batch repeated after a failure writes only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_keys
from ledgerspark.operators.outlook import first_over_budget
from ledgerspark.schema import MONEY_SUM
from ledgerspark.sources import ledger_lines
from ledgerspark.streaming.ledger_stream import read_landing

ALERTS = f"lineup string, plan {MONEY_SUM.simpleString()}, alerted_at timestamp, spend_then {MONEY_SUM.simpleString()}"


def raise_alerts(spark: SparkSession, root: str, budgets: DataFrame, year: int, complete: bool = False) -> None:
    """Write the alerts that are due and not yet written; with ``complete``, those of the latest instant too."""
    lines = ledger_lines.valid_lines(spark, f"{root}/lines")
    due = first_over_budget(lines, budgets, year)
    if not complete:
        latest = spark.read.schema(ledger_lines.SCHEMA).parquet(f"{root}/lines").agg(F.max("loaded_at")).first()[0]
        due = due.where(F.col("alerted_at") < F.lit(latest))
    written = spark.read.schema(ALERTS).parquet(f"{root}/alerts").select("lineup", F.lit(True).alias("written"))
    new = join_keys(due, written, ["lineup"], "left").where("written is null")
    new.select("lineup", "plan", "alerted_at", "spend_then").write.mode("append").parquet(f"{root}/alerts")


def run_alert_stream(
    spark: SparkSession, landing: str, root: str, budgets: DataFrame, year: int, max_files_per_trigger: int | None = None
) -> None:
    """Process every file now in ``landing`` and stop; a later call resumes from the checkpoint.

    ``budgets`` has lineup and plan, the result of ``year_budgets``.
    """
    spark.createDataFrame([], ALERTS).write.mode("append").parquet(f"{root}/alerts")

    def process(batch: DataFrame, _: int) -> None:
        ledger_lines.add_lines(batch, f"{root}/lines")
        raise_alerts(spark, root, budgets, year)

    writer = read_landing(spark, landing, max_files_per_trigger).writeStream.foreachBatch(process)
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def alert_report(spark: SparkSession, root: str, budgets: DataFrame, year: int) -> DataFrame:
    """Every alert beside today's spend, once all lines have arrived.

    An alert counts as withdrawn when restated lines brought the spend back within the plan.
    """
    raise_alerts(spark, root, budgets, year, complete=True)
    in_year = ledger_lines.current_ledger(spark, f"{root}/lines").where(F.year("period") == year)
    today = in_year.groupBy("lineup").agg(F.sum("actual").cast(MONEY_SUM).alias("spend_now"))
    alerts = spark.read.schema(ALERTS).parquet(f"{root}/alerts")
    over = F.coalesce(F.col("spend_now") > F.col("plan"), F.lit(False))
    return join_keys(alerts, today, ["lineup"], "left").select("*", (~over).alias("withdrawn"))
