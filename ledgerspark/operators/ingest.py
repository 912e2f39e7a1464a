"""Validation of raw extract lines: clean ledger, quarantine and load quality.

A raw line is *blank* when its eight dimensions, date text and amount text
are all NULL (trailing empty lines of an export). A non-blank line is
*bad_date* when its date text is NULL or not a real calendar date, else
*bad_amount* when its amount text is present but not a well-formed amount,
else *ok*. Lines are identified by ``(file_name, line_no)``; a line loaded
twice is an identical copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import is_blank, parse_amount, parse_period, valid_amount
from ledgerspark.schema import DIMENSIONS, POSTING_KEY

LINE_KEY = ["file_name", "line_no"]
RAW_HEAD = ["file_name", "line_no", "loaded_at"]

OK, BLANK, BAD_DATE, BAD_AMOUNT = "ok", "blank", "bad_date", "bad_amount"


def line_status(text_col: str = "actual_text") -> Column:
    """Validation status of a raw line whose amount text is in ``text_col``."""
    return (
        F.when(is_blank(*DIMENSIONS, "date_text", text_col), F.lit(BLANK))
        .when(parse_period("date_text").isNull(), F.lit(BAD_DATE))
        .when(~valid_amount(text_col), F.lit(BAD_AMOUNT))
        .otherwise(F.lit(OK))
    )


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; repeated loads are identical copies."""
    return raw.dropDuplicates(LINE_KEY)


def parse_lines(raw: DataFrame, text_col: str = "actual_text", measure: str = "actual") -> DataFrame:
    """Add ``status``, ``period`` (first of month) and the parsed ``measure``."""
    return (
        raw.withColumn("status", line_status(text_col))
        .withColumn("period", parse_period("date_text"))
        .withColumn(measure, parse_amount(text_col))
    )


def ingest_actuals(raw: DataFrame) -> DataFrame:
    """The clean ledger: every distinct, non-blank line that parses.

    ``period`` is the first day of the posting month and ``actual`` a
    decimal(18,2) (NULL when the amount text is NULL). Dimensions are kept
    exactly as delivered. Restated lines stay separate rows here; the current
    ledger (``merge_restated_actuals``) resolves them.
    """
    # a blank line has no date, so these two tests find what ``line_status`` calls ok
    valid = raw.where(parse_period("date_text").isNotNull() & valid_amount("actual_text"))
    period, actual = parse_period("date_text").alias("period"), parse_amount("actual_text").alias("actual")
    return distinct_postings(valid.select(*RAW_HEAD, *DIMENSIONS, period, actual))


def distinct_postings(valid: DataFrame) -> DataFrame:
    """Each valid line once, with all lines of a lineup and month in one partition.

    Lines are placed by lineup and month, which copies of a line share. So one shuffle serves this
    step, the sums per posting key that follow it, in ``merge_restated_actuals`` for one, and the
    monthly series, however the currency codes of its postings are spelled.
    """
    return valid.repartition("lineup", "period").dropDuplicates([*LINE_KEY, *POSTING_KEY])


def quarantined_actuals(raw: DataFrame, text_col: str = "actual_text") -> DataFrame:
    """Distinct non-blank lines that fail validation, raw columns plus ``reason``."""
    lines = distinct_lines(raw).withColumn("reason", line_status(text_col))
    return lines.filter(F.col("reason").isin(BAD_DATE, BAD_AMOUNT)).select(
        *RAW_HEAD, *DIMENSIONS, "date_text", text_col, "reason"
    )


def load_quality_by_file(raw: DataFrame, text_col: str = "actual_text") -> DataFrame:
    """Per extract file: lines, repeats, blank, bad-date, bad-amount and null-amount counts.

    Copies are collapsed by a partial aggregation on the line key, then a
    second, much smaller aggregation counts per file.
    """
    per_line = raw.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("loaded_at").alias("loaded_at"),
        F.max(line_status(text_col)).alias("status"),
        F.max(F.col(text_col).isNull()).alias("null_amount"),
    )
    status = F.col("status")
    return per_line.groupBy("file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.sum("copies").cast("bigint").alias("lines"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_lines"),
        F.count_if(status == BLANK).alias("blank_lines"),
        F.count_if(status == BAD_DATE).alias("bad_date_lines"),
        F.count_if(status == BAD_AMOUNT).alias("bad_amount_lines"),
        F.count_if((status == OK) & F.col("null_amount")).alias("null_amount_lines"),
    )


def write_classified(raw: DataFrame, path: str, text_col: str = "actual_text", measure: str = "actual") -> tuple[DataFrame, DataFrame]:
    """Parse raw lines once and write them by status; return the valid and the quarantined ones.

    ``path`` gets a folder per status, so each of the two reads only its own files.
    """
    parsed = parse_lines(distinct_lines(raw), text_col, measure)
    parsed.write.mode("errorifexists").partitionBy("status").parquet(path)
    written = raw.sparkSession.read.schema(parsed.schema).parquet(path)
    bad = written.where(F.col("status").isin(BAD_DATE, BAD_AMOUNT))
    return written.where(F.col("status") == OK), bad.select(
        *RAW_HEAD, *DIMENSIONS, "date_text", text_col, F.col("status").alias("reason")
    )


def ingest_plans(raw: DataFrame) -> DataFrame:
    """The current plan of raw plan lines, see ``current_plans``."""
    return current_plans(parse_lines(raw, "plan_text", "plan"))


def current_plans(parsed: DataFrame) -> DataFrame:
    """The current plan: one row per (lineup, period) from parsed plan lines.

    Lines are validated like actuals (``plan_text`` holds the amount); NULL
    plans are ignored. The winning line has the latest ``loaded_at``, then the
    smallest ``line_no``, then the smallest ``file_name``: a revised file
    replaces an earlier plan and within one file the first line wins. The
    pick is a ``min_by`` aggregate, so a lineup with many plan lines is
    combined map-side; copies of a line cannot change the winner.
    """
    planned = parsed.filter((F.col("status") == OK) & F.col("plan").isNotNull())
    carried = ["plan"] + [d for d in DIMENSIONS if d != "lineup"] + ["file_name", "loaded_at"]
    order = F.struct(
        (-F.unix_micros("loaded_at")).alias("newest"),
        F.col("line_no"),
        F.col("file_name"),
    )
    best = planned.groupBy("lineup", "period").agg(
        F.min_by(F.struct(*carried), order).alias("w")
    )
    return best.select("lineup", "period", *[F.col(f"w.{c}").alias(c) for c in carried])
