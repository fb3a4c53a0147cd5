"""Command-line interface for the matchday pipeline, model studies, hyperparameter tuning and predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from touchline.models.search import DEFAULT_TRIALS
from touchline.models.settings import Splits
from touchline.operators.features import (
    CORRECTED_FEATURE_CONFIG,
    STANDARD_FEATURE_CONFIG,
)
from touchline.plans import studies, tuning
from touchline.plans.features import FEATURE_EXPORT, export_features
from touchline.plans.matchday import MatchdayInputs, run_matchday
from touchline.plans.rollover import SEARCHES, Production, adopt, retrain_for_season
from touchline.plans.workspace import Workspace
from touchline.queries.catalog import get_all_queries
from touchline.session import build_session
from touchline.sources.season_files import FILE_PREFIX

_VARIANTS = {
    "three_way": studies.three_way_variants,
    "two_way": studies.two_way_variants,
}
_SEARCHES = {search.name: search for search in SEARCHES}


def _open_workspace(arguments: argparse.Namespace) -> Workspace:
    return Workspace(build_session(), arguments.workspace, arguments.retention)


def _resolve_splits(workspace: Workspace, arguments: argparse.Namespace) -> Splits:
    overrides = {split.name: getattr(arguments, split.name) for split in fields(Splits)}
    return replace(
        Production.of(workspace).splits,
        **{name: tuple(seasons) for name, seasons in overrides.items() if seasons},
    )


def _matchday(arguments: argparse.Namespace) -> None:
    """Refresh results, merge fixtures, update features, train with the production settings, and print the forecasts."""
    workspace = _open_workspace(arguments)
    if arguments.landing:
        inputs = MatchdayInputs.from_landing(
            workspace, arguments.landing, arguments.prefix
        )
    else:
        inputs = MatchdayInputs.read(workspace.spark, arguments.tables)
    feature_config = (
        CORRECTED_FEATURE_CONFIG if arguments.corrected else STANDARD_FEATURE_CONFIG
    )
    forecasters = Production.of(workspace).forecasters
    forecasts = run_matchday(
        workspace,
        inputs,
        arguments.run_id,
        feature_config,
        forecasters,
        arguments.protect_results,
    )
    newest_first = forecasts.orderBy(
        ["match_date", "league", "row_no"], ascending=[False, True, True]
    )
    for row in newest_first.select(
        "league", "match_date", "three_way_line", "two_way_line"
    ).take(arguments.show):
        print(
            f"{row.league} {row.match_date}\n  {row.three_way_line}\n  {row.two_way_line}"
        )
    print(f"{forecasts.count()} forecasts in {workspace.forecasts.locations()[-1]}")


def _export(arguments: argparse.Namespace) -> None:
    """Write the workspace's feature table as one CSV folder per league."""
    workspace = _open_workspace(arguments)
    export_features(workspace)
    print(workspace.path(FEATURE_EXPORT))


def _study(arguments: argparse.Namespace) -> None:
    """Compare a model's variants on the test seasons of the workspace's feature table."""
    workspace = _open_workspace(arguments)
    splits = _resolve_splits(workspace, arguments)
    forecaster = getattr(Production.of(workspace).forecasters, arguments.model)
    variants = _VARIANTS[arguments.model](forecaster.settings, splits)
    studies.compare_variants(workspace, arguments.model, variants, splits).show()


def _tune(arguments: argparse.Namespace) -> None:
    """Run or resume a model's hyperparameter search and print the best settings."""
    workspace = _open_workspace(arguments)
    search = _SEARCHES[arguments.model]
    splits = _resolve_splits(workspace, arguments)
    trials = tuning.tune(workspace, search, arguments.trials, splits)
    print(tuning.load_best_settings(workspace, search))
    if arguments.adopt:
        adopt(workspace, splits, trials, [search])


def _rollover(arguments: argparse.Namespace) -> None:
    """Advance the season splits, adopt the best hyperparameters, and evaluate and retrain both models."""
    workspace = _open_workspace(arguments)
    trials = (
        workspace.spark.read.parquet(arguments.log)
        if arguments.log
        else tuning.read_trial_logs(workspace, SEARCHES)
    )
    retrain_for_season(workspace, arguments.new_season, trials)
    workspace.table("rollover/test_summary").read().show()


def _dead_versions(arguments: argparse.Namespace) -> None:
    """List a table's folders that are no longer referenced by its latest commits."""
    for folder in (
        _open_workspace(arguments)
        .table(arguments.table)
        .dead_versions(arguments.retention or 1)
    ):
        print(folder)


def _query(arguments: argparse.Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    result = get_all_queries()[arguments.name](build_session(), arguments.tables)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, needs_workspace: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if needs_workspace:
            subparser.add_argument(
                "--workspace",
                required=True,
                help="the folder that holds the jobs' tables",
            )
            subparser.add_argument(
                "--retention",
                type=int,
                help="how many of each table's commits must stay readable",
            )
        return subparser

    matchday = add_command("matchday", _matchday)
    source = matchday.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="a folder of Parquet input tables")
    source.add_argument("--landing", help="a folder of raw CSV and JSON files")
    matchday.add_argument(
        "--run-id", required=True, help="give the id of a stopped run to resume it"
    )
    matchday.add_argument(
        "--prefix",
        default=FILE_PREFIX,
        help="what precedes the season in the names of landed files",
    )
    matchday.add_argument(
        "--corrected", action="store_true", help="use the corrected standings and form"
    )
    matchday.add_argument(
        "--protect-results",
        action="store_true",
        help="let no fixture overwrite a result",
    )
    matchday.add_argument(
        "--show", type=int, default=20, help="how many forecasts to print"
    )
    add_command("export", _export)
    study = add_command("study", _study)
    tune = add_command("tune", _tune)
    for subparser in (study, tune):
        subparser.add_argument("model", choices=_SEARCHES)
        for split in fields(Splits):
            subparser.add_argument(
                f"--{split.name}",
                nargs="+",
                metavar="SEASON",
                help="instead of the adopted seasons",
            )
    tune.add_argument("--trials", type=int, default=DEFAULT_TRIALS)
    tune.add_argument(
        "--adopt",
        action="store_true",
        help="use the best settings and these seasons from now on",
    )
    rollover = add_command("rollover", _rollover)
    rollover.add_argument("new_season", help="such as 27-28")
    rollover.add_argument(
        "--log", help="a Parquet log of trials, instead of the workspace's own searches"
    )
    add_command("dead-versions", _dead_versions).add_argument(
        "table", help="such as store or features"
    )
    query = add_command("query", _query, needs_workspace=False)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument(
        "--tables", required=True, help="a folder of Parquet input tables"
    )
    query.add_argument("--output", help="a new folder for the whole result as Parquet")
    query.add_argument(
        "--show", type=int, default=20, help="how many rows to print otherwise"
    )
    add_command("list", _list, needs_workspace=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.handler(arguments)
