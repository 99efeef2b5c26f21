"""End-to-end job that scores the churn risk of active players directly from the warehouse."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from attrition.columns import LOG_DATE_COL, USER_ID_COL
from attrition.features.cleaning import Cleaner
from attrition.functions.dates import Period
from attrition.jobs.scoring import score_to_files
from attrition.jobs.staged_load import LoadSettings, extract_sample, extract_sources
from attrition.modelling.classifiers import BoostedTrees, Classifier
from attrition.modelling.metrics import classification_metrics
from attrition.modelling.training import TrainingSet
from attrition.modelling.validation import Holdout
from attrition.operators.cohort import build_active_sample
from attrition.operators.dataset import build_dataset
from attrition.operators.lookback import build_regular_ranges
from attrition.operators.oversampling import Oversampling
from attrition.operators.records import union_by_name
from attrition.runtime import (
    map_concurrently,
    map_concurrently_by_key,
    materialize,
    run_concurrently,
)
from attrition.sources.tables import Warehouse

logger = logging.getLogger(__name__)


class ActiveScores(NamedTuple):
    """The active players' uncleaned dataset, their saved predictions, and the model's holdout ROC AUC."""

    dataset: DataFrame
    predictions: DataFrame
    holdout_auc: float | None


def score_active_players(
    warehouse: Warehouse,
    scoring_day: date,
    output_folder: str,
    settings: LoadSettings = LoadSettings(),
    *,
    classifier: Classifier = BoostedTrees(),
    oversampling: Oversampling = Oversampling(),
) -> ActiveScores:
    """Train a churn model on the labelled cohort and score the players active on the scoring day.

    Writes `model` and `predictions` under the output folder. The active players are scored with the
    saved model, so nothing is fitted on their dataset.
    """
    training_df, active_df = build_cohort_and_active_datasets(
        warehouse, scoring_day, settings
    )
    cleaner_model = Cleaner().fit(training_df)
    cleaned_df = materialize(cleaner_model.transform(training_df))

    def evaluate_holdout() -> float | None:
        holdout_predictions = Holdout.split(
            cleaned_df, oversampling=oversampling
        ).predict(classifier)
        return classification_metrics(holdout_predictions).first().roc_auc

    def fit_and_score() -> DataFrame:
        model = TrainingSet.prepare(cleaned_df, oversampling=oversampling).fit(
            classifier
        )
        model.after(cleaner_model).save(f"{output_folder}/model")
        return score_to_files(
            active_df, f"{output_folder}/model", f"{output_folder}/predictions"
        )

    holdout_auc, predictions = run_concurrently(evaluate_holdout, fit_and_score)
    logger.info(
        "Scored the players active on %s; hold-out ROC AUC: %s",
        scoring_day,
        holdout_auc,
    )
    return ActiveScores(active_df, predictions, holdout_auc)


def build_cohort_and_active_datasets(
    warehouse: Warehouse, scoring_day: date, settings: LoadSettings = LoadSettings()
) -> list[DataFrame]:
    """Build and materialize the labelled cohort and active player datasets, with the same model features.

    A player may appear in both, with different anchor dates. Events are aggregated once for both, over the
    data window extended through the scoring day; the cohort's logs are then filtered to the original window.
    """
    window = settings.data_window
    if scoring_day < window.start:
        raise ValueError(
            f"The scoring day {scoring_day} lies before the data window, which starts on {window.start}"
        )
    extended_window = Period(
        window.start, max(window.end, scoring_day + timedelta(days=1))
    )
    tables = (
        warehouse.accounts,
        warehouse.game_events,
        warehouse.level_snapshots,
        warehouse.payment_log,
    )
    samples = [
        extract_sample(warehouse, settings),
        build_active_sample(*tables, scoring_day, settings.cohort),
    ]
    cohort_df, active_df = map_concurrently(materialize, samples)
    lazy_sources = extract_sources(
        warehouse,
        union_by_name([cohort_df, active_df]),
        replace(settings, data_window=extended_window),
    )
    sources = map_concurrently_by_key(
        lambda name: materialize(lazy_sources[name].drop("reg_country_name")),
        lazy_sources,
    )

    def build_for_period(sample: DataFrame, period: Period) -> DataFrame:
        filtered_logs = {
            name: df.filter(period.contains(LOG_DATE_COL))
            for name, df in sources.items()
            if LOG_DATE_COL in df.columns
        }
        wide_df = build_dataset(
            sample, sources | filtered_logs, build_regular_ranges(less=False)
        )
        return materialize(
            wide_df.withColumn(USER_ID_COL, col(USER_ID_COL).cast("string"))
        )

    return run_concurrently(
        lambda: build_for_period(cohort_df, window),
        lambda: build_for_period(active_df, extended_window),
    )
