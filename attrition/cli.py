"""Command line for the jobs. Paths may be on any file system that Spark can reach."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from attrition.features.cleaning import Cleaner, build_minimal_cleaner
from attrition.features.preparation import Preparation
from attrition.functions.dates import Period
from attrition.jobs.active_players import score_active_players
from attrition.jobs.cleaning import clean_file
from attrition.jobs.end_to_end import predict_churn, tune_and_predict_churn
from attrition.jobs.extraction import Ranges, extract, extract_folder
from attrition.jobs.scoring import score_to_files, train_from_file
from attrition.jobs.staged_load import TABLES, LoadSettings, StagedLoad
from attrition.modelling.classifiers import BoostedTrees, Logistic
from attrition.modelling.metrics import threshold_curve
from attrition.modelling.model import ChurnModel
from attrition.modelling.scorecard import Scorecard
from attrition.modelling.search import BOOSTING_GRID
from attrition.operators.cohort import CohortRules
from attrition.operators.dataset import StaticRows
from attrition.operators.lookback import (
    DayRange,
    get_anchor_date_bounds,
    ranges_from_bounds,
    build_period_ranges,
    build_regular_ranges,
)
from attrition.operators.oversampling import Oversampling
from attrition.runtime import materialize
from attrition.selection.methods import KINDS, MOST_INFORMATIVE, Selector
from attrition.selection.ranking import INFORMATION_VALUE_BOUNDS
from attrition.session import create_local_session, create_submit_session
from attrition.sources.datasets import PARQUET, read_dataset, write_dataset
from attrition.sources.filesystem import require_path_absent
from attrition.sources.folders import SAMPLE
from attrition.sources.tables import Warehouse

_DATE_RANGE_ARG = {"nargs": 2, "type": date.fromisoformat, "metavar": ("START", "END")}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill, audit and export the nine staging tables."""
    warehouse = _open_warehouse(spark, args)
    settings = _build_load_settings(args)
    job = StagedLoad(
        warehouse,
        args.output,
        settings,
        export=args.export,
        partition_by_day=args.partition_by_day,
    )
    job.run(args.start_with)
    job.report().orderBy("step").show()


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build datasets from the train and test folders of sources, or one dataset from one folder."""
    options = {
        name: getattr(args, name)
        for name in ("sample", "static_rows", "strict", "multiline")
    }
    if args.one_folder:
        output = (
            args.output.rstrip("/").removesuffix(PARQUET) + PARQUET
            if args.parquet
            else args.output
        )
        extract_folder(spark, args.sources, output, _ranges(args), **options)
    else:
        extract(
            spark,
            args.sources,
            args.output,
            _ranges(args),
            parquet=args.parquet,
            **options,
        )


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the impossible values of a stored dataset by its own statistics."""
    clean_file(
        spark,
        args.dataset,
        args.output,
        build_minimal_cleaner(round_missing_age=args.round_missing_age),
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare an uncleaned dataset, select features, fit boosted trees, and save it all as one model."""

    def select(selector: Selector) -> list[str]:
        options = {
            "correlation": {"threshold": args.threshold},
            "mutual_information": {"count": args.top},
        }
        return selector.select(args.select, **options.get(args.select, {}))

    options = {
        "preparation": _build_preparation(args),
        "oversampling": _build_oversampling(args),
    }
    train_from_file(
        spark,
        args.dataset,
        args.model,
        _build_classifier(args),
        select=args.select and select,
        **options,
    )


def scorecard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a weight-of-evidence scorecard on an uncleaned dataset, and save it as a readable table."""
    dataset = materialize(read_dataset(spark, args.dataset))
    Scorecard.fit(
        dataset, information=args.information, model=Logistic(args.penalty)
    ).save(args.output)


def thresholds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a saved model's precision, recall and F1 at every threshold, on labelled players it has not seen."""
    require_path_absent(spark, args.output)
    curve = threshold_curve(
        _load_model(spark, args).score(read_dataset(spark, args.dataset))
    )
    write_dataset(curve.orderBy("threshold"), args.output, "none").filter(
        "is_best"
    ).show()


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score an uncleaned dataset with a saved model, and write classes and probabilities."""
    score_to_files(
        read_dataset(spark, args.dataset), _load_model(spark, args), args.output
    )


def active(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn churn from the warehouse's labelled cohort, and score the players who are active on a day."""
    warehouse = _open_warehouse(spark, args)
    day = args.scoring_day or args.as_of
    options = {
        "classifier": _build_classifier(args),
        "oversampling": _build_oversampling(args),
    }
    score_active_players(
        warehouse, day, args.output, _build_load_settings(args), **options
    )


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the whole chain from source folders to predictions, with validation."""
    options = {
        "classifier": _build_classifier(args),
        "preparation": _build_preparation(args),
    }
    predict_churn(
        spark, args.sources, args.output, **options, **_pipeline_options(args)
    )


def tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the chain from stored datasets to predictions, with a parameter search."""
    tune_and_predict_churn(
        spark,
        args.datasets,
        args.output,
        grid=_model_parameters(args),
        **_pipeline_options(args),
    )


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="attrition", description=__doc__)
    root.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    commands = root.add_subparsers(required=True, metavar="command")
    switch = {"action": argparse.BooleanOptionalAction, "default": True}

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(path)
        return options

    options = command(load, "warehouse", "output")
    _add_warehouse_options(options)
    options.add_argument(
        "--start-with", choices=TABLES, default=TABLES[0], help="resume a stopped load"
    )
    options.add_argument("--export", **switch, help="write each table as text too")
    options.add_argument(
        "--partition-by-day",
        action="store_true",
        help="store each day in a folder of its own",
    )

    options = command(build, "sources", "output")
    options.add_argument(
        "--one-folder",
        action="store_true",
        help="`sources` holds the files, not train and test",
    )
    options.add_argument(
        "--sample", default=SAMPLE, help="the name of the source that lists the players"
    )
    options.add_argument(
        "--static-rows",
        type=StaticRows,
        default=StaticRows.FIRST,
        metavar="{first,every,matched}",
    )
    spans = options.add_mutually_exclusive_group()
    spans.add_argument("--days", type=int, default=7, help="days per look-back range")
    spans.add_argument(
        "--listed",
        nargs="+",
        type=day_span,
        metavar="FIRST:LAST",
        help="ranges; the anchor is day 1",
    )
    spans.add_argument(
        "--period",
        **_DATE_RANGE_ARG,
        help="share out the days of this period, both ends included",
    )
    spans.add_argument(
        "--anchor-period",
        action="store_true",
        help="share out the period that the anchors span",
    )
    options.add_argument(
        "--ranges", type=int, default=4, help="number of look-back ranges"
    )
    options.add_argument(
        "--less", **switch, help="add the means of the days after all ranges"
    )
    options.add_argument(
        "--more", **switch, help="add the means of the days before all ranges"
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on a missing or malformed date"
    )
    options.add_argument(
        "--multiline",
        **switch | {"default": None},
        help="fields hold line breaks; default: find out",
    )

    command(clean, "dataset", "output").add_argument("--round-missing-age", **switch)

    options = command(train, "dataset", "model")
    options.add_argument(
        "--select", choices=KINDS, help="how to select features; default: keep all"
    )
    options.add_argument(
        "--top",
        type=int,
        default=MOST_INFORMATIVE,
        help="features kept by mutual information",
    )
    _add_preparation_options(options, clusters=0, components=0)
    _add_training_options(options, threshold=0.01)

    options = command(scorecard, "dataset", "output")
    limits = {
        "nargs": 2,
        "type": float,
        "default": INFORMATION_VALUE_BOUNDS,
        "metavar": ("MIN", "MAX"),
    }
    options.add_argument(
        "--information",
        **limits,
        help="information values to keep; default: %(default)s",
    )
    options.add_argument(
        "--penalty",
        type=float,
        default=Logistic.penalty,
        help="on the squared coefficients",
    )

    for job in (score, thresholds):
        options = command(job, "dataset", "model", "output")
        options.add_argument(
            "--scorecard", action="store_true", help="the model is a saved scorecard"
        )

    options = command(active, "warehouse", "output")
    options.add_argument(
        "--scoring-day",
        type=date.fromisoformat,
        help="the active players' anchor; default: --as-of",
    )
    _add_warehouse_options(options)
    _add_training_options(options)

    options = command(predict, "sources", "output")
    _add_preparation_options(options, clusters=4, components=3)
    _add_training_options(options, threshold=0.02)

    _add_training_options(
        command(tune, "datasets", "output"), threshold=0.01, search=True
    )
    for job in (build, predict, tune):
        commands.choices[job.__name__].add_argument(
            "--parquet", action="store_true", help="keep datasets as Parquet"
        )
    return root


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("attrition").setLevel(logging.INFO)
    with (
        create_local_session(args.local)
        if args.local
        else create_submit_session(f"attrition {args.job.__name__}")
    ) as spark:
        args.job(spark, args)


def day_span(text: str) -> tuple[int, int]:
    first, last = map(int, text.split(":"))
    return first, last


def _add_warehouse_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--catalog",
        action="store_true",
        help="the warehouse is a catalog database, not a folder",
    )
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the warehouse's date",
    )
    options.add_argument(
        "--churn-window",
        **_DATE_RANGE_ARG,
        help="default: the 30 days that ended 30 days before --as-of",
    )
    options.add_argument(
        "--data-window",
        **_DATE_RANGE_ARG,
        help="default: the year that ended 30 days before --as-of",
    )
    options.add_argument(
        "--levels", nargs=2, type=int, default=(1, 100), metavar=("MIN", "MAX")
    )


def _add_preparation_options(
    options: argparse.ArgumentParser, *, clusters: int, components: int
) -> None:
    options.add_argument(
        "--clusters", type=int, default=clusters, help="k-means flags to add"
    )
    options.add_argument(
        "--components",
        type=int,
        default=components,
        help="components of the weak features to add",
    )
    options.add_argument(
        "--weak-threshold",
        type=float,
        default=0.05,
        help="a weak feature correlates by less",
    )
    options.add_argument(
        "--exclude",
        nargs="+",
        default=(),
        metavar="NAME",
        help="columns or families not to clean",
    )


def _add_training_options(
    options: argparse.ArgumentParser,
    *,
    threshold: float | None = None,
    search: bool = False,
) -> None:
    for name, default in asdict(BoostedTrees()).items():
        how = (
            {"nargs": "+", "default": BOOSTING_GRID.get(name, (default,))}
            if search
            else {"default": default}
        )
        options.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            **how,
            help="default: %(default)s",
        )
    if threshold is not None:
        options.add_argument(
            "--threshold",
            type=float,
            default=threshold,
            help="least correlation of a kept feature",
        )
    options.add_argument(
        "--ratio",
        type=float,
        default=Oversampling.ratio,
        help="minority to majority, once balanced",
    )
    options.add_argument(
        "--tolerance",
        type=float,
        default=0.0,
        help="allow approximate neighbours, such as 0.05",
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return (Warehouse.from_catalog if args.catalog else Warehouse.from_folder)(
        spark, args.warehouse
    )


def _build_load_settings(args: argparse.Namespace) -> LoadSettings:
    latest = LoadSettings.latest(args.as_of)
    churn_window = (
        Period(*args.churn_window) if args.churn_window else latest.cohort.window
    )
    data_window = Period(*args.data_window) if args.data_window else latest.data_window
    return replace(
        latest, cohort=CohortRules(churn_window, *args.levels), data_window=data_window
    )


def _load_model(
    spark: SparkSession, args: argparse.Namespace
) -> ChurnModel | Scorecard:
    return (Scorecard if args.scorecard else ChurnModel).load(spark, args.model)


def _ranges(args: argparse.Namespace) -> Ranges:
    def of_sample(sample: DataFrame) -> Sequence[DayRange]:
        if args.period or args.anchor_period:
            spans = build_period_ranges(
                *args.period or get_anchor_date_bounds(sample), args.ranges
            )
        else:
            spans = build_regular_ranges(args.days, args.ranges, less=False, more=False)
        bounds = args.listed or [(span.first, span.last) for span in spans]
        return ranges_from_bounds(bounds, less=args.less, more=args.more)

    return of_sample


def _build_preparation(args: argparse.Namespace) -> Preparation:
    counts = {"clusters": args.clusters, "components": args.components}
    return Preparation(
        Cleaner(exclude=args.exclude),
        **counts,
        weak_threshold=args.weak_threshold,
        seed=args.seed,
    )


def _pipeline_options(args: argparse.Namespace) -> dict:
    return {
        "threshold": args.threshold,
        "oversampling": _build_oversampling(args),
        "parquet": args.parquet,
    }


def _model_parameters(args: argparse.Namespace) -> dict:
    return {name: getattr(args, name) for name in asdict(BoostedTrees())}


def _build_classifier(args: argparse.Namespace) -> BoostedTrees:
    return BoostedTrees(**_model_parameters(args))


def _build_oversampling(args: argparse.Namespace) -> Oversampling:
    return Oversampling(args.ratio, tolerance=args.tolerance)
