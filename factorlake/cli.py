"""Command-line interface for the batch jobs that read an input directory and maintain a data lake."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import product

from factorlake import schemas
from factorlake.config import (
    DEFAULT_FEATURES,
    DEFAULT_TRAINING,
    FeatureConfig,
    RateCycle,
    TrainingConfig,
)
from factorlake.operators.cleaning import require_rows
from factorlake.operators.factors import WIDE_FACTORS, unpacked_factors
from factorlake.operators.identifiers import resolved_companies
from factorlake.operators.screening import screen_factors
from factorlake.plans import features, fundamentals, landing, modelling, tuning
from factorlake.plans.end_to_end import STAGES, PipelineRun
from factorlake.plans.feature_days import IncrementalFeatureTable
from factorlake.plans.lake import Lake
from factorlake.queries.inputs import Inputs
from factorlake.session import get_session
from factorlake.sources.bronze_files import read_bronze
from factorlake.sources.shares import read_shares
from factorlake.sources.tables import read_table

Options = argparse.Namespace


def _build_feature_config(options: Options) -> FeatureConfig:
    return FeatureConfig(benchmark=options.benchmark, extend_tail=options.extend_tail)


def _build_training_config(options: Options) -> TrainingConfig:
    cycle = RateCycle() if options.cyclical_rate else None
    overrides = {
        name: getattr(options, name)
        for name in ("epochs", "shards", "dropout", "classify")
    }
    return TrainingConfig(rate_cycle=cycle, **overrides)


def _cmd_land(lake: Lake, inputs: Inputs, options: Options) -> None:
    """Ingest the latest fetched document for each given company, defaulting to the watchlist."""
    requests = options.companies or inputs["watchlist"]
    outcomes = landing.land_documents(
        lake, requests, inputs["fact_documents"], *inputs.lookups()
    )
    lake.publish_report("fetch_outcomes", outcomes).groupBy("outcome").count().show()


def _prices(lake: Lake, inputs: Inputs, options: Options) -> None:
    """Ingest the latest price bars for the universe and the benchmark."""
    if options.files:
        landing.land_price_files(lake, options.files, _build_feature_config(options))
    else:
        landing.land_prices(
            lake,
            inputs["price_bars"],
            inputs["universe"],
            _build_feature_config(options),
        )


def _cmd_shares(lake: Lake, inputs: Inputs, _options: Options) -> None:
    """Publish the universe's current share counts as CSV."""
    landing.publish_shares(lake, inputs["universe"], inputs["quote_snapshots"])


def _bronze(lake: Lake, _inputs: Inputs, options: Options) -> None:
    """Rebuild the bronze table from raw documents for the given CIKs, or for all companies."""
    if options.files:
        fundamentals.clean_files(
            lake, options.files, options.companies or None
        ).groupBy("outcome").count().show()
    elif options.companies:
        fundamentals.refresh_bronze(lake, lake.raw.read(), options.companies)
    else:
        fundamentals.build_bronze(lake, lake.raw.read())


def _cmd_bronze_files(lake: Lake, _inputs: Inputs, options: Options) -> None:
    """Build bronze rows separately for each JSON document in a directory, regardless of file name."""
    fundamentals.build_bronze_from_files(lake, options.folder)


def _silver(lake: Lake, inputs: Inputs, options: Options) -> None:
    """Combine bronze rows into the silver table for the given companies, or for all companies."""
    companies = None
    if options.companies:
        companies = resolved_companies(
            landing.resolve_requests(lake, options.companies, *inputs.lookups())
        )
    bronze = (
        read_bronze(lake.spark, options.files) if options.files else lake.bronze.read()
    )
    fundamentals.build_silver(
        lake, bronze, companies, options.daily, options.clip_outliers
    )


def _features(lake: Lake, inputs: Inputs, options: Options) -> None:
    """Build the feature table from the silver table, the price store and the shares file."""
    silver = require_rows(
        fundamentals.read_silver(lake), "There is no silver table yet. Build it first."
    )
    shares = read_shares(lake.spark, options.shares or lake.shares_path)
    features.build_features(
        lake,
        silver,
        lake.prices.read(),
        inputs["universe"],
        shares,
        _build_feature_config(options),
    )


def _cmd_features_as_filed(lake: Lake, inputs: Inputs, options: Options) -> None:
    """Build point-in-time features (no look-ahead) from raw documents, the price store and dated share counts."""
    tables = (
        lake.raw.read(),
        lake.prices.read(),
        inputs["universe"],
        inputs["quote_snapshots"],
    )
    features.build_point_in_time_features(lake, *tables, _build_feature_config(options))


def _cmd_append(lake: Lake, inputs: Inputs, options: Options) -> None:
    """Append one numbered batch of price bars to the incremental feature table."""
    silver = require_rows(
        fundamentals.read_silver(lake), "There is no silver table yet. Build it first."
    )
    shares = read_shares(lake.spark, lake.shares_path)
    table = IncrementalFeatureTable(
        lake, silver, inputs["universe"], shares, _build_feature_config(options)
    )
    table.append(read_table(lake.spark, options.bars, schemas.CLOSES), options.delivery)


def _cmd_factors(lake: Lake, inputs: Inputs, _options: Options) -> None:
    """Build the wide factor table from the feature table."""
    features.build_factor_table(lake, lake.features.read(), inputs["macro_series"])


def _cmd_screen(lake: Lake, _inputs: Inputs, _options: Options) -> None:
    """Report each factor's rank correlation with the return and its weight in a ridge regression on all factors."""
    factors_df = unpacked_factors(read_table(lake.spark, lake.factors_path))
    lake.publish_report("factor_correlations", screen_factors(factors_df, WIDE_FACTORS))
    linear_model = modelling.fit_linear_model(factors_df, WIDE_FACTORS)
    lake.publish_report(
        "factor_weights", modelling.factor_weights(lake.spark, linear_model)
    )


def _cmd_tune(lake: Lake, _inputs: Inputs, options: Options) -> None:
    """Grid-search the given dropout and learning-rate schedule (on/off) on validation dates and save the best model."""
    base_config = _build_training_config(options)
    grid = product((0.0, base_config.dropout), (None, base_config.rate_cycle))
    candidates = dict.fromkeys(
        replace(base_config, dropout=dropout, rate_cycle=cycle)
        for dropout, cycle in grid
    )
    tuning.tune_model(lake.features.read(), list(candidates), lake.model_path)


def _cmd_train(lake: Lake, _inputs: Inputs, options: Options) -> None:
    """Train the network on the feature table and save it with its scaler."""
    modelling.train_model(
        lake.features.read(),
        lake.model_path,
        _build_training_config(options),
        options.split,
    )


def _cmd_predict(lake: Lake, _inputs: Inputs, options: Options) -> None:
    """Score a feature table with the saved model."""
    source = options.features or lake.features.read()
    target = options.out or lake.predictions_path
    modelling.score(lake.spark, source, lake.model_path, target, options.latest)


def _cmd_inventory(lake: Lake, _inputs: Inputs, _options: Options) -> None:
    """List the lake's Parquet files with their row counts."""
    landing.publish_inventory(lake, lake.root).orderBy("relative_path").show(
        truncate=False
    )


def _cmd_run(lake: Lake, inputs: Inputs, options: Options) -> None:
    """Run all stages in order. Pass the id of an interrupted run to resume it."""
    tables = (
        inputs.fetches(),
        inputs["price_bars"],
        inputs["universe"],
        inputs.shares(),
    )
    PipelineRun(
        lake,
        options.run_id,
        *tables,
        _build_feature_config(options),
        _build_training_config(options),
    ).run(options.until)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="factorlake", description=__doc__)
    parser.add_argument("--inputs", required=True, help="folder of the input tables")
    parser.add_argument(
        "--lake", required=True, help="folder of the tables to maintain"
    )
    parser.add_argument(
        "--benchmark",
        default=DEFAULT_FEATURES.benchmark,
        help="ticker of the benchmark",
    )
    parser.add_argument(
        "--extend-tail", action="store_true", help="go on after a company's last report"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[Lake, Inputs, Options], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        return subparser

    add_command("land", _cmd_land).add_argument(
        "companies", nargs="*", help="tickers or CIKs"
    )
    add_command("prices", _prices).add_argument(
        "--files", help="read this folder of <symbol>.parquet files instead"
    )
    add_command("shares", _cmd_shares)
    bronze = add_command("bronze", _bronze)
    bronze.add_argument("companies", nargs="*", help="CIKs")
    bronze.add_argument("--files", help="read this folder of JSON documents instead")
    add_command("bronze-files", _cmd_bronze_files).add_argument("folder")
    silver = add_command("silver", _silver)
    silver.add_argument("companies", nargs="*", help="tickers or CIKs")
    silver.add_argument(
        "--files", help="read this folder of per-company Parquet files instead"
    )
    silver.add_argument("--daily", action="store_true", help="one row per calendar day")
    silver.add_argument(
        "--clip-outliers",
        action="store_true",
        help="winsorize within each fiscal period",
    )
    add_command("features", _features).add_argument(
        "--shares", help="shares CSV to use instead of the lake's"
    )
    add_command("features-as-filed", _cmd_features_as_filed)
    append = add_command("append", _cmd_append)
    append.add_argument(
        "delivery", type=int, help="its number; a finished one is not applied again"
    )
    append.add_argument("bars", help="Parquet table of the delivered bars")
    add_command("factors", _cmd_factors)
    add_command("screen", _cmd_screen)
    train = add_command("train", _cmd_train)
    train.add_argument("--split", choices=["random", "time"], default="random")
    predict = add_command("predict", _cmd_predict)
    predict.add_argument(
        "--features", help="feature table to score instead of the lake's"
    )
    predict.add_argument(
        "--out", help="where to write instead of the lake's prediction table"
    )
    predict.add_argument(
        "--latest", action="store_true", help="only each ticker's newest complete row"
    )
    add_command("inventory", _cmd_inventory)
    run = add_command("run", _cmd_run)
    run.add_argument("run_id")
    run.add_argument("--until", choices=STAGES, default=STAGES[-1])
    for command in (train, add_command("tune", _cmd_tune), run):
        command.add_argument("--epochs", type=int, default=DEFAULT_TRAINING.epochs)
        command.add_argument(
            "--shards",
            type=int,
            default=DEFAULT_TRAINING.shards,
            help="tasks that train at once",
        )
        command.add_argument("--dropout", type=float, default=DEFAULT_TRAINING.dropout)
        command.add_argument("--cyclical-rate", action="store_true")
        command.add_argument(
            "--classify",
            action="store_true",
            help="learn the direction, not the return",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorlake").setLevel(logging.INFO)
    spark = get_session()
    options.job(Lake(spark, options.lake), Inputs(spark, options.inputs), options)
