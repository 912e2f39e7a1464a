"""Feature, forest and scorecard jobs over every eligible series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import features as feat
from ledgerspark.operators import forecast as fc
from ledgerspark.operators import timeline
from ledgerspark.operators.joins import join_keys
from ledgerspark.plans import inputs
from ledgerspark.plans.inputs import LedgerInputs
from ledgerspark.schema import FEATURES
from ledgerspark.session import materialize, run_folder
from ledgerspark.sources.sinks import write_forecasts, write_timeline


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.training_features(inputs.observed(spark, folder))


def causal_training_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.training_features(inputs.observed(spark, folder), causal=True)


def eligible_series(spark: SparkSession, folder: str) -> DataFrame:
    return feat.eligible_series(inputs.observed(spark, folder))


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return feat.chronological_split(feat.training_features(inputs.observed(spark, folder)))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).select("lineup", "period", "time_index", "role")


def future_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return feat.future_calendar(feat.eligible_series(inputs.observed(spark, folder)))


def _shared_observed(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Observed monthly series written once, for jobs that read them from several branches."""
    return materialize(inputs.observed(spark, folder), f"{run_folder(spark, job)}/observed")


def _future(observed: DataFrame) -> DataFrame:
    return feat.future_features(observed, feat.eligible_series(observed))


def future_features(spark: SparkSession, folder: str) -> DataFrame:
    return _future(_shared_observed(spark, folder, "future_features"))


def forecast_series(observed: DataFrame) -> DataFrame:
    """Twelve forecast months for every eligible series of ``observed``, a stored table."""
    history = feat.chronological_split(feat.training_features(observed)).where("role = 'train'")
    predicted = fc.fit_predict(fc.scoring_rows(history, _future(observed))).where("role = 'future'")
    return predicted.select("lineup", "period", F.col("prediction").alias("forecast"))


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feat.latest_rows(inputs.observed(spark, folder)).select("lineup", "period", "actual", "recency")


def naive_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return fc.naive_accuracy(_split(spark, folder))


def _predictions(spark: SparkSession, folder: str, holdout: bool, future: bool) -> DataFrame:
    observed = _shared_observed(spark, folder, "forest") if future else inputs.observed(spark, folder)
    split = feat.chronological_split(feat.training_features(observed))
    if not holdout:
        split = split.filter(F.col("role") == "train")
    rows = fc.scoring_rows(split, _future(observed) if future else None)
    return fc.fit_predict(rows)


def holdout_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    preds = _predictions(spark, folder, holdout=True, future=False)
    return preds.filter(F.col("role") == "holdout").select("lineup", "period", "actual", "prediction")


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_accuracy(holdout_fit_predict(spark, folder))


def forecast_future(spark: SparkSession, folder: str) -> DataFrame:
    preds = _predictions(spark, folder, holdout=False, future=True)
    return preds.filter(F.col("role") == "future").select("lineup", "period", F.col("prediction").alias("forecast"))


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return fc.scorecard_from_predictions(_predictions(spark, folder, holdout=True, future=True))


def portfolio_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return fc.portfolio_scorecard(model_scorecard(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str, run_id: int = 1001) -> DataFrame:
    saved = inputs.read_table(spark, folder, "saved_forecasts")
    return fc.forecast_backtest(saved, inputs.observed(spark, folder), run_id)


def forecast_all_series(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The batch forecast job, end to end.

    Builds features, fits one forest per eligible series, forecasts twelve
    months, attaches current plans and dimensions, and writes: the timeline
    CSV (ISO dates, ordered by lineup then period), the timeline with the 26
    feature columns, all forecast rows as one CSV dataset, and the per-series
    scorecard. The forest output is written once and every later step reads
    it back, so the models are fitted once and a lost executor does not
    refit them. Returns the timeline.
    """
    out = out_dir or run_folder(spark, "forecast_all_series")
    src = LedgerInputs(spark, folder, out)
    observed = src.observed
    features = feat.training_features(observed)
    split = feat.chronological_split(features)
    future = _future(observed)
    predictions = materialize(fc.fit_predict(fc.scoring_rows(split, future)), f"{out}/predictions")

    forecast = predictions.filter(F.col("role") == "future").select(
        "lineup", "period", F.col("prediction").alias("forecast")
    )
    with_plan = timeline.attach_plan(forecast, src.plans)
    tl = materialize(timeline.build_timeline(observed, with_plan, src.dimensions), f"{out}/timeline_table")
    write_timeline(tl, f"{out}/timeline", order=("lineup", "period", "row_type"))

    hist_features = features.select("lineup", "period", F.lit("actual").alias("row_type"), *FEATURES)
    fut_features = future.select("lineup", "period", F.lit("forecast").alias("row_type"), *FEATURES)
    feature_rows = hist_features.unionByName(fut_features)
    wide = join_keys(tl, feature_rows, ["lineup", "period", "row_type"], "left")
    write_timeline(wide, f"{out}/timeline_with_features", with_features=True)
    write_forecasts(forecast, f"{out}/forecasts")
    fc.scorecard_from_predictions(predictions).write.mode("errorifexists").parquet(f"{out}/scorecard")
    return tl
