"""Command-line interface. Run ``python -m buyerlens <job> ...`` or pass the same arguments to ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buyerlens.functions.parsing import DEFAULT_DATE_FORMATS, date_format_to_regex
from buyerlens.operators.filters import FILTER_COLUMNS, View, build_views_table
from buyerlens.operators.kmeans import KMeansSettings
from buyerlens.plans.intake import publish_master, publish_master_from_files
from buyerlens.plans.labelled import LabelledClients
from buyerlens.plans.maintenance import MasterStore
from buyerlens.plans.reporting import (
    publish_panels,
    publish_recommendations,
    publish_reports,
)
from buyerlens.plans.results import load_results
from buyerlens.plans.scoring import union_listing_feeds, score_delivery
from buyerlens.plans.training import (
    TrainingSettings,
    is_stale,
    retrain_when_stale,
    get_source_watermarks,
    train,
)
from buyerlens.schema import CLIENT_FEED_SCHEMA, LISTING_FEED_SCHEMA, SchemaError
from buyerlens.sources.csv_files import CLIENTS, PROPERTIES, read_csv_folders
from buyerlens.sources.feeds import read_listings, read_parquet, read_sources
from buyerlens.sources.streams import stream_csv_folders, stream_table
from buyerlens.streaming.refresh import refresh, refresh_from_files
from buyerlens.streaming.upkeep import maintain_master_table
from buyerlens.support.session import start_session

_SOURCE_HELP = "folder with clients.csv and properties.csv, or with buyers_raw.parquet and listings_raw.parquet"
_DATES_HELP = "the forms that dates may have, in order, such as '{day}.{month}.{year}' '{day} {month_name} {year}'"


def _build_training_settings(args: argparse.Namespace) -> TrainingSettings:
    kmeans_settings = KMeansSettings(seed=args.seed, starts=args.starts)
    return TrainingSettings(
        k=args.k, kmeans=kmeans_settings, date_forms=args.date_forms
    )


def _validate_date_format(form: str) -> str:
    try:
        date_format_to_regex(form)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return form


def _build_views(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.views:
        return read_parquet(spark, args.views)
    return build_views_table(
        spark,
        View(
            **{
                name: getattr(args, name)
                for name in (*FILTER_COLUMNS, "chosen_segment", "top_n")
            }
        ),
    )


def _read_source_tables(spark: SparkSession, args: argparse.Namespace):
    return read_sources(spark, args.source, multi_line=not args.single_line_csv)


def _train(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train on a source folder and publish the results."""
    source_dfs = _read_source_tables(spark, args)
    results = train(
        *source_dfs,
        args.results,
        _build_training_settings(args),
        get_source_watermarks(*source_dfs),
    )
    results.summary.show(truncate=40)
    return f"Results published in {args.results}"


def _retrain(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train only if the sources are newer than the published results."""
    outcome = retrain_when_stale(
        *_read_source_tables(spark, args), args.results, _build_training_settings(args)
    )
    if outcome.error:
        raise outcome.error
    return (
        f"Results published in {args.results}"
        if outcome.stale
        else "The results are up to date"
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> str:
    """Check whether the sources are newer than the published results."""
    stale = is_stale(
        spark, args.results, get_source_watermarks(*_read_source_tables(spark, args))
    )
    return (
        "The results are stale; run retrain" if stale else "The results are up to date"
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> str:
    """Ingest new deliveries and, if there are any, retrain on the full history."""
    published = refresh(
        spark,
        args.source,
        args.checkpoint,
        args.results,
        _build_training_settings(args),
    )
    return (
        f"Results published in {args.results}"
        if published
        else "Nothing new has arrived"
    )


def _refresh_csv(spark: SparkSession, args: argparse.Namespace) -> str:
    """Ingest new client and property CSV files and, if they contain records, retrain on the full history."""
    csv_files = stream_csv_folders(
        spark, {CLIENTS: args.clients, PROPERTIES: args.properties}
    )
    published = refresh_from_files(
        csv_files, args.checkpoint, args.results, _build_training_settings(args)
    )
    return (
        f"Results published in {args.results}"
        if published
        else "Nothing new has arrived"
    )


def _adopt_labels(spark: SparkSession, args: argparse.Namespace) -> str:
    """Publish results and a model from manually assigned labels instead of clustering."""
    labelled_clients = LabelledClients.build(
        *_read_source_tables(spark, args), read_parquet(spark, args.labels)
    )
    labelled_clients.publish(args.results, with_model=True)
    return f"Results published in {args.results}"


def _score(spark: SparkSession, args: argparse.Namespace) -> str:
    """Assign the clients in a source folder to the published segments, using current and historical purchases."""
    clients_df, listings_df = _read_source_tables(spark, args)
    history_dfs = [
        read_listings(spark, folder, not args.single_line_csv)
        for folder in args.history
    ]
    purchases_df = union_listing_feeds(*history_dfs, listings_df)
    scores_df = score_delivery(
        clients_df, purchases_df, args.results, args.output, args.date_forms
    )
    caveat = (
        ""
        if history_dfs
        else "; without --history, only the purchases in the source were counted"
    )
    return f"{scores_df.count()} scored clients published in {args.output}{caveat}"


def _report(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the dashboard reports for a table of saved views or for the given filter settings."""
    reports = publish_reports(args.results, _build_views(spark, args), args.output)
    return f"{len(reports)} reports published in {args.output}"


def _panels(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the dashboard's filter options, segment options and formatted cards."""
    publish_panels(args.results, _build_views(spark, args), args.output)
    return f"Choices and cards published in {args.output}"


def _recommend(spark: SparkSession, args: argparse.Namespace) -> str:
    """Recommend available listings from a source folder to the clients in the published results."""
    listings_df = read_listings(
        spark, args.source, not args.single_line_csv, ordered=True
    )
    recommendations_df = publish_recommendations(
        load_results(spark, args.results).segmented, listings_df, args.output
    )
    return f"{recommendations_df.count()} recommendations published in {args.output}"


def _master(spark: SparkSession, args: argparse.Namespace) -> str:
    """Build the master table from a source folder."""
    master_df = publish_master(
        *_read_source_tables(spark, args), args.output, args.date_forms
    )
    return f"{master_df.count()} clients published in {args.output}"


def _master_from_csv(spark: SparkSession, args: argparse.Namespace) -> str:
    """Build the master table from two folders of CSV files whose schemas may differ."""
    csv_files = read_csv_folders(
        spark, {CLIENTS: args.clients, PROPERTIES: args.properties}
    )
    master_df = publish_master_from_files(csv_files, args.output, args.date_forms)
    return f"{master_df.count()} clients published in {args.output}"


def _merge(spark: SparkSession, args: argparse.Namespace) -> str:
    """Merge one named delivery into a stored master table."""
    changed = MasterStore(spark, args.store).merge(
        *_read_source_tables(spark, args), args.delivery
    )
    return (
        f"Master table updated in {args.store}"
        if changed
        else f"{args.delivery} was merged before"
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> str:
    """Incrementally update a stored master table from new client and listing Parquet files."""
    clients_stream = stream_table(spark, args.clients, CLIENT_FEED_SCHEMA)
    listings_stream = stream_table(spark, args.listings, LISTING_FEED_SCHEMA)
    return f"{maintain_master_table(clients_stream, listings_stream, args.store, args.checkpoint).count()} clients in {args.store}"


def _parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument("--source", required=True, help=_SOURCE_HELP)
    source_args.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no CSV field holds a line break; skips the scan for one",
    )
    results_args = argparse.ArgumentParser(add_help=False)
    results_args.add_argument(
        "--results", required=True, help="folder of the published training results"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", required=True, help="folder to publish in")
    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store",
        required=True,
        help="folder of the stored client, portfolio and master tables",
    )
    checkpoint_args = argparse.ArgumentParser(add_help=False)
    checkpoint_args.add_argument(
        "--checkpoint",
        required=True,
        help="folder that records which files have been read",
    )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("--clients", required=True, help="folder of client CSV files")
    csv_args.add_argument(
        "--properties", required=True, help="folder of property CSV files"
    )
    view_args = argparse.ArgumentParser(add_help=False)
    view_args.add_argument(
        "--views", help="Parquet table of saved views; replaces the settings below"
    )
    for name in (*FILTER_COLUMNS, "chosen_segment"):
        view_args.add_argument(f"--{name.replace('_', '-')}")
    view_args.add_argument(
        "--top-n", type=int, help="number of regions to show, 5 to 15"
    )
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--date-forms",
        nargs="+",
        type=_validate_date_format,
        default=DEFAULT_DATE_FORMATS,
        help=_DATES_HELP,
    )
    training_args = argparse.ArgumentParser(add_help=False, parents=[date_args])
    training_args.add_argument(
        "--k", type=int, default=TrainingSettings.k, help="number of clusters"
    )
    training_args.add_argument(
        "--starts",
        type=int,
        default=KMeansSettings.starts,
        help="K-Means starts for each k",
    )
    training_args.add_argument("--seed", type=int, default=KMeansSettings.seed)

    parser = argparse.ArgumentParser(
        prog="buyerlens", description="Buyer segmentation on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=list(parents),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_job("train", _train, source_args, results_args, training_args)
    add_job("retrain", _retrain, source_args, results_args, training_args)
    add_job("status", _status, source_args, results_args)
    add_job("master", _master, source_args, output_args, date_args)
    add_job("master-from-csv", _master_from_csv, csv_args, output_args, date_args)
    add_job(
        "refresh-csv",
        _refresh_csv,
        csv_args,
        checkpoint_args,
        results_args,
        training_args,
    )
    add_job("report", _report, results_args, output_args, view_args)
    add_job("panels", _panels, results_args, output_args, view_args)
    add_job("recommend", _recommend, source_args, results_args, output_args)

    score_parser = add_job(
        "score", _score, source_args, results_args, output_args, date_args
    )
    score_parser.add_argument(
        "--history",
        nargs="+",
        default=[],
        help="earlier source folders, whose purchases count too",
    )

    adopt_labels_parser = add_job(
        "adopt-labels", _adopt_labels, source_args, results_args
    )
    adopt_labels_parser.add_argument(
        "--labels", required=True, help="Parquet table of the clients' groups"
    )

    refresh_parser = add_job(
        "refresh", _refresh, checkpoint_args, results_args, training_args
    )
    refresh_parser.add_argument(
        "--source",
        required=True,
        help="folder with clients/delivery=<n> and listings/delivery=<n>",
    )

    merge_parser = add_job("merge", _merge, source_args, store_args)
    merge_parser.add_argument(
        "--delivery",
        required=True,
        help="the delivery's name; a name is merged only once",
    )

    follow_parser = add_job("follow", _follow, checkpoint_args, store_args)
    follow_parser.add_argument(
        "--clients", required=True, help="folder into which client files arrive"
    )
    follow_parser.add_argument(
        "--listings", required=True, help="folder into which listing files arrive"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. A missing source, column or result is reported without a traceback."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("buyerlens").setLevel(logging.INFO)
    try:
        print(args.run(start_session(), args))
    except (FileNotFoundError, SchemaError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
