"""The current ledger and the per-lineup tables derived from it.

Restatements and late postings arrive as later files. For each posting key
(the eight dimensions plus the month, NULL equal to NULL) the current ledger
keeps only the lines of the most recently loaded file that carries the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.schema import DIMENSIONS, MONEY_SUM, POSTING_KEY


def merge_restated_actuals(clean: DataFrame) -> DataFrame:
    """Upsert restated and late lines into one current row per posting key.

    ``clean`` is the output of ``ingest_actuals``. Two aggregations: per
    (key, file) the sum, line count and load time; then per key the file
    with the latest ``loaded_at`` (ties: greatest ``file_name``) via
    ``max_by``. Lines of older files for the key drop out of every total.
    ``ingest_actuals`` has put the lines of a key into one partition, so
    neither step shuffles them again.
    """
    per_file = clean.groupBy(*POSTING_KEY, "file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("actual").cast(MONEY_SUM).alias("actual"),
        F.count(F.lit(1)).alias("line_count"),
    )
    # this step sorts, and the lineup and month alone settle most comparisons of two keys
    winner = per_file.groupBy("lineup", "period", *[c for c in DIMENSIONS if c != "lineup"]).agg(
        F.max_by(
            F.struct("actual", "line_count", "file_name", "loaded_at"),
            F.struct("loaded_at", "file_name"),
        ).alias("w")
    )
    return winner.select(
        *POSTING_KEY,
        F.col("w.actual").alias("actual"),
        F.col("w.line_count").alias("line_count"),
        F.col("w.file_name").alias("file_name"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def monthly_series(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One spend value per (lineup, period) of the current ledger.

    ``actual`` sums non-NULL amounts (NULL if all are NULL); ``postings``
    counts ledger rows. Site and profile play no part, so a lineup that moves
    site stays one series. Months without rows are absent, not zero.
    """
    return ledger.groupBy(*by, "lineup", "period").agg(
        F.sum("actual").cast(MONEY_SUM).alias("actual"),
        F.count(F.lit(1)).alias("postings"),
    )


def observed_series(monthly: DataFrame) -> DataFrame:
    """Monthly series rows with a non-NULL actual, as the forecast work uses them."""
    return monthly.filter(F.col("actual").isNotNull())


def attach_dimensions(ledger: DataFrame) -> DataFrame:
    """Dimension values of each lineup's latest current-ledger row.

    Latest means greatest period, then latest ``loaded_at``, then the
    smallest profile, site, line_item, budget_unit, body, institutions and
    token (code point order, NULLs last). One ``min_by`` per lineup.
    """
    tie_break = ["profile", "site", "line_item", "budget_unit", "body", "institutions", "token"]
    order = F.struct(
        (-F.unix_date("period")).alias("p"),
        (-F.unix_micros("loaded_at")).alias("l"),
        *[F.struct(F.col(c).isNull(), F.col(c)).alias(c) for c in tie_break],
    )
    others = [d for d in DIMENSIONS if d != "lineup"]
    picked = ledger.groupBy("lineup").agg(F.min_by(F.struct(*others), order).alias("d"))
    return picked.select(*[F.col(f"d.{d}").alias(d) if d != "lineup" else F.col("lineup") for d in DIMENSIONS])


def current_bases(bases: DataFrame) -> DataFrame:
    """Each lineup's latest revenue and cost base (a NULL revision still wins)."""
    picked = bases.groupBy("lineup").agg(
        F.max_by(F.struct("revenue_base", "cost_base", "updated_at"), "updated_at").alias("b")
    )
    return picked.select("lineup", "b.revenue_base", "b.cost_base", "b.updated_at")


def latest_forecasts(saved: DataFrame) -> DataFrame:
    """For each lineup, the rows of the latest run that covers it.

    The latest run has the greatest ``run_at`` (ties: greater ``run_id``)
    among the runs containing the lineup; older runs are ignored even for
    months the latest run lacks. A lineup has a handful of runs of twelve
    months, so the per-lineup window is small; the following de-duplication
    reuses its partitioning and adds no shuffle.
    """
    per_lineup = Window.partitionBy("lineup")
    latest = F.max(F.struct("run_at", "run_id")).over(per_lineup)
    tagged = saved.withColumn("_latest", latest)
    chosen = tagged.filter(
        (F.col("run_at") == F.col("_latest.run_at")) & (F.col("run_id") == F.col("_latest.run_id"))
    )
    return chosen.dropDuplicates(["lineup", "period"]).select("lineup", "period", "forecast", "run_id")
