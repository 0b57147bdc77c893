"""Command-line interface for the jobs. A command exits with an error if its job fails."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.ml import Estimator, classification
from pyspark.sql import DataFrame, SparkSession

from seesaw import defaults
from seesaw.jobs import (
    archive,
    daily,
    exports,
    features,
    landing,
    model_choice,
    play_files,
    prediction,
    training,
)
from seesaw.jobs.compaction import compact_by_season
from seesaw.jobs.comparison import compare_models
from seesaw.jobs.feature_store import run_backfill, run_daily_refresh
from seesaw.jobs.market import run_market_backtest
from seesaw.jobs.tuning import run_successive_halving, run_random_search
from seesaw.models.boosting import HalvingStage, default_stages, validation_curve
from seesaw.models.model import Model
from seesaw.models.progress import SearchPaused
from seesaw.models.search import TRIALS
from seesaw.models.settings import (
    BASELINES,
    ENSEMBLES,
    SETTINGS_BY_KIND,
    Boosting,
    Settings,
)
from seesaw.operators.betting import DEFAULT_WAGER
from seesaw.operators.metrics import HEADLINE_METRICS
from seesaw.operators.splits import split_by_time
from seesaw.session import build_session
from seesaw.sources.arrivals import read_quarantined_files
from seesaw.sources.feeds import read_feed
from seesaw.sources.tables import compact, overwrite_table, read_table
from seesaw.streaming import monitors, stores

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 1000
MODEL_FAMILIES = {"baseline": BASELINES, "ensemble": ENSEMBLES}
EXPORTS = {
    "games": exports.export_game_lists,
    "box-scores": exports.export_box_scores,
    "labels": exports.export_labels,
}
STREAMS = {
    "schedule": stores.maintain_schedule,
    "labels": stores.maintain_labels,
    "form": stores.maintain_form,
    "completion": monitors.watch_completion,
    "scorecard": monitors.watch_predictions,
}

OPTIONS = {
    "--data": {"required": True, "help": "folder that holds the feeds"},
    "--output": {"required": True, "help": "folder to write to"},
    "--table": {
        "required": True,
        "help": "a table that a job has written, or a path ending in .parquet",
    },
    "--files": {"required": True, "help": "a landing folder of CSV files"},
    "--from-feed": {
        "action": "store_true",
        "help": "take --files as a data folder, and read its play_files feed",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day to take as today, like 2024-03-15",
    },
    "--threshold": {
        "type": int,
        "default": defaults.LEAD_THRESHOLD,
        "help": "the lead that both teams must reach",
    },
    "--season-type": {
        "default": defaults.REGULAR_SEASON,
        "help": "the part of the season, such as Playoffs",
    },
    "--include-today": {
        "action": "store_true",
        "help": "take today's games as well as yesterday's",
    },
    "--features": {
        "nargs": "+",
        "help": "columns to train on; by default all numeric and boolean ones but ids",
    },
    "--exclude": {"nargs": "+", "default": (), "help": "columns not to train on"},
    "--buckets": {
        "type": int,
        "help": "buckets of teams per season in a new form store; by default from its size",
    },
    "--model": {"required": True, "help": "the folder of a saved model"},
    "--store": {
        "help": "the folder of the daily update; predict keeps one in its output folder by default"
    },
    "--metric": {
        "choices": HEADLINE_METRICS,
        "default": "roc_auc",
        "help": "the validation score that ranks models",
    },
}


def _import_feeds(spark: SparkSession, args: Namespace) -> None:
    """Append a landing folder's CSV files to the feeds in the output folder."""
    landing.append_to_feeds(spark, args.files, args.output, args.season_type)


def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Load landed CSV files into typed, labelled tables partitioned by season."""
    if args.from_feed:
        file_dfs = (
            read_feed(spark, args.files, feed)
            for feed in ("landed_files", "play_files")
        )
    else:
        file_dfs = landing.read_landing_folder(spark, args.files)
    landing.import_tables(*file_dfs, args.output, args.season_types, args.threshold)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive seasons of games, plays and box scores."""
    archive.archive_seasons(
        spark, args.data, args.output, args.seasons, args.redo, args.season_type
    )


def _archive_sample(spark: SparkSession, args: Namespace) -> None:
    """Archive one season's game list and the plays of its first games."""
    archive.archive_first_games(
        spark, args.data, args.output, args.season, args.games, args.season_type
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export game lists, box scores or labels as CSV."""
    options = {"season_type": args.season_type} if args.what == "games" else {}
    EXPORTS[args.what](spark, args.data, args.output, **options)


def _read_play_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_feed(spark, args.files, "play_files")
        if args.from_feed
        else landing.read_landing_folder(spark, args.files)[1]
    )


def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest play-by-play CSV files into a plays table and quarantine malformed lines."""
    play_files.ingest_files(_read_play_files(spark, args), args.output)


def _label_files(spark: SparkSession, args: Namespace) -> None:
    """Label every play-by-play CSV file."""
    play_files.label_and_export(
        _read_play_files(spark, args), args.output, args.threshold
    )


def _daily_update(spark: SparkSession, args: Namespace) -> None:
    """Label the latest complete games and merge them into the store."""
    options = args.as_of, args.include_today, args.threshold, args.season_type
    daily.run_daily_update(spark, args.data, args.output, *options)


def _daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily update and refresh the stored form and matchup features."""
    options = (
        args.as_of,
        args.include_today,
        args.threshold,
        args.season_type,
        args.buckets,
    )
    run_daily_refresh(spark, args.data, args.output, *options)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the stored form, features and labels from all unprocessed feed files, regardless of row age."""
    run_backfill(spark, args.data, args.output, args.threshold, args.buckets)


def _compact_feeds(spark: SparkSession, args: Namespace) -> None:
    """Compact the five raw feeds into season partitions, dropping duplicates and superseded fetches."""
    compact_by_season(spark, args.data, args.output).orderBy("feed", "season").show(
        MAX_DISPLAY_ROWS
    )


def _damaged_files(spark: SparkSession, args: Namespace) -> None:
    """List the feed files quarantined by the job that writes to this output folder."""
    read_quarantined_files(spark, args.output).select("path", "reason").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _compact_table(spark: SparkSession, args: Namespace) -> None:
    """Merge the incremental writes of the keyed table in the output folder into its partitions."""
    compact(spark, args.output)


def _write_context(spark: SparkSession, args: Namespace) -> None:
    """Write each game's rest, travel, absence, lead history and head-to-head features."""
    features.write_context(spark, args.data, args.output, args.threshold)


def _write_team_form(spark: SparkSession, args: Namespace) -> None:
    """Write the table of rolling team form."""
    features.write_team_form(spark, args.data, args.output, args.windows)


def _write_training_table(spark: SparkSession, args: Namespace) -> None:
    """Write the training table of pre-game matchup features and labels."""
    features.write_training_table(
        spark, args.data, args.output, args.threshold, args.context
    )


def _table(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.table)
        if args.table.endswith(".parquet")
        else read_table(spark, args.table)
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train classifiers, select the best on the validation set, evaluate it on the test set and save it."""
    candidates = [
        settings
        for family, members in MODEL_FAMILIES.items()
        if family in args.families
        for settings in members
    ]
    if args.early_stopping:
        overrides = {"early_stopping": True, "patience": args.patience}
        candidates = [
            (
                replace(settings, **overrides)
                if isinstance(settings, Boosting)
                else settings
            )
            for settings in candidates
        ]
    option_names = (
        "label",
        "date_column",
        "tune",
        "trials",
        "full_search",
        "metric",
        "features",
        "exclude",
    )
    options = {name: getattr(args, name) for name in option_names}
    selection = model_choice.train_and_select(
        _table(spark, args), args.output, candidates=candidates, **options
    )
    selection.comparison().show()


def _select_features(df: DataFrame, args: Namespace) -> list[str]:
    return model_choice.select_feature_columns(
        df, features=args.features, exclude=args.exclude
    )


def _parse_candidate(text: str) -> tuple[str, Callable[[], Settings | Estimator]]:
    """Parse ``NAME=KIND[:JSON]`` into a name and a factory, as MLlib estimators cannot be built before the session starts."""
    name, _, spec = text.partition("=")
    kind, _, params_json = spec.partition(":")
    model_cls = SETTINGS_BY_KIND.get(kind) or getattr(classification, kind, None)
    if model_cls is None:
        raise ArgumentTypeError(
            f"{kind!r} is neither one of {list(SETTINGS_BY_KIND)} nor a classifier of MLlib"
        )
    return name, partial(model_cls, **json.loads(params_json or "{}"))


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Train and save the named models, and rank them on the validation set."""
    df = _table(spark, args)
    candidates = {name: factory() for name, factory in args.models}
    compare_models(
        df, _select_features(df, args), candidates, args.output, args.metric
    ).leaderboard().show()


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune a tree model with cross-validated random search and save the best. Rerun to resume an interrupted search."""
    df = _table(spark, args)
    options = (args.trials, args.folds, args.max_fits, not args.own_leaf_sizes)
    try:
        run_random_search(
            df,
            _select_features(df, args),
            args.output,
            SETTINGS_BY_KIND[args.kind],
            *options,
        ).trials.show(MAX_DISPLAY_ROWS)
    except SearchPaused as exc:
        log.info("%s", exc)


def _parse_stage(text: str) -> HalvingStage:
    return HalvingStage(*map(int, text.split("x")))


def _successive_halving(spark: SparkSession, args: Namespace) -> None:
    """Tune a boosted model by successive halving within a round budget, then test the best model once and save it."""
    df = _table(spark, args)
    run_successive_halving(
        df, _select_features(df, args), args.output, args.stages
    ).table(spark).show(MAX_DISPLAY_ROWS)


def _write_loss_curve(spark: SparkSession, args: Namespace) -> None:
    """Write a saved boosted model's train and validation loss after each round."""
    curve_df = validation_curve(
        Model.load(spark, args.model), split_by_time(_table(spark, args))
    )
    overwrite_table(curve_df, args.output).filter("is_best").show()


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train a model for each month on all earlier games, and score the month with it."""
    df = _table(spark, args)
    models_dir = f"{args.output}/models"
    scores_df = training.retrain_each_month(
        df, _select_features(df, args), args.first_month, args.as_of, models_dir
    )
    overwrite_table(scores_df, f"{args.output}/scores")


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest bets on the latest games with a model trained on the earliest."""
    df = _table(spark, args)
    training.backtest_latest_games(df, _select_features(df, args), args.output)


def _market_backtest(spark: SparkSession, args: Namespace) -> None:
    """Settle the logged predictions as bets at the bookmakers' best prices."""
    run_market_backtest(spark, args.data, args.output, args.confidence, args.stake)
    read_table(spark, f"{args.output}/report").show()


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score tomorrow's games with a saved model."""
    options = args.as_of, args.update, args.store, args.season_type, args.threshold
    prediction.predict_tomorrow(
        spark, args.data, args.model, args.output, *options
    ).show()


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Score tomorrow's games with a saved model, and report their rest, travel, absences and missing features."""
    options = args.as_of, args.store, args.season_type, args.threshold
    prediction.serve_tomorrow(
        spark, args.data, args.model, args.output, *options
    ).show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a store from the feed files that have landed since its last run."""
    options = {"buckets": args.buckets} if args.what == "form" else {}
    STREAMS[args.what](spark, args.data, args.output, args.files_per_batch, **options)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="seesaw",
        description="Will both teams lead by five? Labels, features and models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *shared_flags: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in (*shared_flags, "--output"):
            subparser.add_argument(flag, **OPTIONS[flag])
        return subparser

    add_command("import", _import_feeds, "--files", "--season-type")

    subparser = add_command(
        "import-tables", _import_tables, "--files", "--from-feed", "--threshold"
    )
    subparser.add_argument(
        "--season-types",
        nargs="+",
        help="the parts of the season to import; by default all",
    )

    subparser = add_command("archive", _archive, "--data", "--season-type")
    subparser.add_argument("--seasons", nargs="+", default=defaults.SEASONS)
    subparser.add_argument(
        "--redo", action="store_true", help="archive finished seasons again"
    )

    subparser = add_command("trial", _archive_sample, "--data", "--season-type")
    subparser.add_argument("--season", required=True)
    subparser.add_argument("--games", type=int, default=archive.SAMPLE_GAME_COUNT)

    add_command("export", _export, "--data", "--season-type").add_argument(
        "what", choices=EXPORTS
    )
    add_command("ingest-files", _ingest_files, "--files", "--from-feed")
    add_command("label-files", _label_files, "--files", "--from-feed", "--threshold")

    daily_flags = "--data", "--as-of", "--include-today", "--threshold", "--season-type"
    add_command("daily-update", _daily_update, *daily_flags)
    add_command("daily-refresh", _daily_refresh, *daily_flags, "--buckets")
    add_command("backfill", _backfill, "--data", "--threshold", "--buckets")
    add_command("compact-feeds", _compact_feeds, "--data")
    add_command("damaged-files", _damaged_files)
    add_command("compact", _compact_table)

    subparser = add_command("team-form", _write_team_form, "--data")
    subparser.add_argument(
        "--windows", type=int, nargs="+", default=defaults.MEAN_WINDOWS
    )

    add_command("context", _write_context, "--data", "--threshold")

    subparser = add_command(
        "training-table", _write_training_table, "--data", "--threshold"
    )
    subparser.add_argument(
        "--context",
        action="store_true",
        help="add the context features to the matchup features",
    )

    subparser = add_command(
        "train", _train, "--table", "--features", "--exclude", "--metric"
    )
    subparser.add_argument("--label", default=defaults.LABEL)
    subparser.add_argument("--date-column", default="game_date")
    subparser.add_argument(
        "--families", nargs="+", choices=MODEL_FAMILIES, default=list(MODEL_FAMILIES)
    )
    subparser.add_argument(
        "--tune", action="store_true", help="search for the settings of the tree models"
    )
    subparser.add_argument(
        "--trials", type=int, default=TRIALS, help="settings to try per tree model"
    )
    subparser.add_argument(
        "--full-search",
        action="store_true",
        help="tune without the race or shared leaf sizes",
    )
    subparser.add_argument(
        "--early-stopping",
        action="store_true",
        help="end untuned boosting once it stops improving",
    )
    subparser.add_argument(
        "--patience", type=int, default=1, help="rounds without improvement that end it"
    )

    subparser = add_command(
        "compare", _compare, "--table", "--features", "--exclude", "--metric"
    )
    help_text = """NAME=KIND[:JSON], like 'small=random_forest:{"trees": 50}' or tree=DecisionTreeClassifier"""
    subparser.add_argument(
        "--models", required=True, nargs="+", type=_parse_candidate, help=help_text
    )

    subparser = add_command("tune", _tune, "--table", "--features", "--exclude")
    subparser.add_argument("kind", choices=[settings.kind for settings in ENSEMBLES])
    subparser.add_argument("--trials", type=int, default=TRIALS, help="settings to try")
    subparser.add_argument("--folds", type=int, default=defaults.FOLDS)
    subparser.add_argument("--max-fits", type=int, help="pause after so many new fits")
    subparser.add_argument(
        "--own-leaf-sizes",
        action="store_true",
        help="fit each leaf size of a forest apart",
    )

    subparser = add_command(
        "race", _successive_halving, "--table", "--features", "--exclude"
    )
    help_text = "settings and rounds of each stage, like 50x5 10x25 2; a bare number gives the settings their own rounds"
    subparser.add_argument(
        "--stages",
        nargs="+",
        type=_parse_stage,
        default=default_stages(),
        help=help_text,
    )

    add_command("curve", _write_loss_curve, "--table", "--model")

    subparser = add_command(
        "retrain", _retrain, "--table", "--as-of", "--features", "--exclude"
    )
    subparser.add_argument(
        "--first-month",
        required=True,
        type=date.fromisoformat,
        help="any day of that month",
    )

    add_command("backtest", _backtest, "--table", "--features", "--exclude")

    subparser = add_command("market-backtest", _market_backtest, "--data")
    subparser.add_argument(
        "--confidence",
        type=float,
        default=DEFAULT_WAGER.confidence,
        help="the probability to beat",
    )
    subparser.add_argument("--stake", type=float, default=DEFAULT_WAGER.stake)

    prediction_flags = (
        "--data",
        "--model",
        "--as-of",
        "--store",
        "--season-type",
        "--threshold",
    )
    add_command("serve", _serve, *prediction_flags)
    subparser = add_command("predict", _predict, *prediction_flags)
    subparser.add_argument(
        "--no-update",
        dest="update",
        action="store_false",
        help="do not run the daily update first",
    )

    subparser = add_command("stream", _stream, "--data", "--buckets")
    subparser.add_argument("what", choices=STREAMS)
    subparser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seesaw").setLevel(logging.INFO)
    args.run(build_session(), args)
