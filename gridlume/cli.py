"""Carbon intensity and carbon-free share of electricity grids, analysed on Spark.

Paths may be on any Hadoop file system. Master, memory and spark.checkpoint.dir come from spark-submit.
"""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlume.defaults import COMPARED_COUNTRIES, DATABASE, FOCUS_DATASET
from gridlume.jobs.ingest import ingest
from gridlume.jobs.ledger import DownloadIngestor
from gridlume.jobs.merge import ReadingStore
from gridlume.jobs.publish import default_document_store, publish, read_results
from gridlume.jobs.run_times import export_run_times, summarise_run_times
from gridlume.jobs.serve import monthly_dashboard, yearly_dashboard
from gridlume.jobs.timing import benchmark_queries
from gridlume.plans.catalogue import (
    discover_queries,
    get_query_options,
    get_query_summary,
)
from gridlume.runtime import temporary_work
from gridlume.sources import tables
from gridlume.sources.documents import ConnectorStore, DocumentStore
from gridlume.sources.formats import FORMATS, write_files
from gridlume.streaming.ingest import SOURCE_HEADERS, CsvIngest, read_csv_stream

_PREVIEW_ROWS = 20
_OPTION_HELP = {
    "destination": "folder for the tables, models and stream state that the query writes; otherwise they are not kept",
    "every": "keep running at this interval, such as '1 minute'; otherwise catch up and end",
}


@contextmanager
def _spark_session(args: argparse.Namespace) -> Iterator[SparkSession]:
    """Yield a SparkSession for one command and clean up its intermediate tables on exit."""
    spark = (
        SparkSession.builder.appName("gridlume")
        .config("spark.ui.enabled", args.ui)
        # Capturing the Python call site of every expression makes plan construction much slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )
    with temporary_work(spark):
        yield spark


def _preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=False)


def _output_result(df: DataFrame, name: str, args: argparse.Namespace) -> None:
    """Write or preview a result. Each has its own subdirectory, so overwrites affect nothing else in ``--output``."""
    if args.output:
        write_files(df, f"{args.output}/{name}", args.output_format)
    else:
        _preview(df)


def _documents(args: argparse.Namespace, results_path: str) -> DocumentStore:
    if args.connector:
        return ConnectorStore(args.connector, args.database)
    return default_document_store(results_path, args.database)


def _ingest(args: argparse.Namespace) -> None:
    """Convert downloaded CSV files into one dataset per country."""
    with _spark_session(args) as spark:
        downloads_df = (
            DownloadIngestor(spark, args.source).landed()
            if args.landed
            else spark.read.parquet(args.source)
        )
        _preview(ingest(downloads_df, args.destination, args.formats))


def _intake(args: argparse.Namespace) -> None:
    """Record new downloads in a ledger and upsert each file's latest content into the landing table."""
    with _spark_session(args) as spark:
        run_no = DownloadIngestor(spark, args.destination).run(
            spark.read.parquet(args.source)
        )
        print("no new downloads" if run_no is None else f"recorded as run {run_no}")


def _follow(args: argparse.Namespace) -> None:
    """Stream incoming CSV files from a directory, loading each line exactly once."""
    with _spark_session(args) as spark:
        CsvIngest(
            read_csv_stream(spark, args.source, args.headers, args.multi_line),
            args.destination,
        ).run(args.every)


def _merge(args: argparse.Namespace) -> None:
    """Merge the feed into the current readings table, performing the initial load on the first run."""
    with _spark_session(args) as spark:
        store = ReadingStore(spark, args.destination)
        if not store.is_loaded():
            store.load(tables.readings(spark, args.source))
        store.merge(tables.read_feed(spark, args.source))
        if args.output:
            write_files(store.read(), f"{args.output}/current_readings", "parquet")


def _publish(args: argparse.Namespace) -> None:
    """Publish yearly statistics, monthly means and rankings."""
    with _spark_session(args) as spark:
        document_store = _documents(args, args.destination)
        publish(
            spark,
            args.source,
            args.destination,
            args.format,
            args.focus,
            document_store,
            args.datasets,
        )
        _preview(read_results(spark, args.destination))


def _dashboard(args: argparse.Namespace) -> None:
    """Serve a dashboard's time series from the published collections."""
    with _spark_session(args) as spark:
        document_store = _documents(args, args.source)
        if args.grain == "yearly":
            series_df = yearly_dashboard(
                spark, document_store, args.countries, args.between
            )
        else:
            series_df = monthly_dashboard(spark, document_store, args.between)
        _output_result(
            series_df.orderBy("panel", "label", "timestamp"),
            f"{args.grain}_series",
            args,
        )


def _time(args: argparse.Namespace) -> None:
    """Benchmark both standard queries on each storage format."""
    with _spark_session(args) as spark:
        timings = []
        for file_format in list(args.formats) * args.repeats:
            timings += benchmark_queries(spark, args.source, file_format, args.focus)
        run_times_df = export_run_times(spark, timings, args.destination)
        _preview(summarise_run_times(run_times_df).orderBy("query_no", "slowdown"))


def _query(args: argparse.Namespace) -> None:
    """Run one of the named queries."""
    options = {name: getattr(args, name) for name in get_query_options(args.query)}
    with _spark_session(args) as spark:
        _output_result(
            args.query(spark, args.source, **options), args.query.__name__, args
        )


def _list(_args: argparse.Namespace) -> None:
    """Show the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28} {get_query_summary(query)}")


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="folder in which to save the result by name; otherwise some rows are shown",
    )
    parser.add_argument("--output-format", choices=FORMATS, default="parquet")


def _add_document_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--connector",
        help="Spark format of a document database; JSON folders if left out",
    )
    parser.add_argument(
        "--database", default=DATABASE, help="database of the dashboards' collections"
    )


def _add_query_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    """Expose a query's keyword parameter as a CLI option, inferring its type from the default value."""
    if isinstance(default, tuple):
        argument_kwargs = {"nargs": "+"}
    elif isinstance(default, datetime):
        argument_kwargs = {"type": datetime.fromisoformat}
    else:
        argument_kwargs = {"type": str if default is None else type(default)}
    help_text = _OPTION_HELP.get(name, "default: %(default)s")
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=help_text,
        **argument_kwargs,
    )


def _add_named_queries(parent_parser: argparse.ArgumentParser) -> None:
    subparsers = parent_parser.add_subparsers(
        required=True, metavar="name", help="see the list command"
    )
    for name, query in discover_queries().items():
        formatter = argparse.RawDescriptionHelpFormatter
        command = subparsers.add_parser(
            name, description=inspect.getdoc(query), formatter_class=formatter
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--source", required=True, help="data folder with the input tables"
        )
        _add_output_options(command)
        for option, default in get_query_options(query).items():
            _add_query_option(command, option, default)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridlume", description=__doc__)
    parser.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    downloads_help = "Parquet table of downloads"
    datasets_help = "base folder of the country datasets"
    focus_help = "dataset whose months are ranked"

    command = add_command(
        "ingest",
        _ingest,
        source=downloads_help,
        destination="folder that gets data/ and quarantine/",
    )
    command.add_argument(
        "--formats",
        nargs="+",
        choices=FORMATS,
        default=FORMATS,
        help="formats to write",
    )
    command.add_argument(
        "--landed",
        action="store_true",
        help="the source is a folder that the intake command keeps",
    )

    add_command(
        "intake",
        _intake,
        source=downloads_help,
        destination="folder of the ledger and the landing table",
    )

    command = add_command(
        "follow",
        _follow,
        source="folder to watch",
        destination="folder of the table and the progress",
    )
    command.add_argument("--every", help=_OPTION_HELP["every"])
    command.add_argument(
        "--headers",
        nargs="+",
        default=SOURCE_HEADERS,
        help="the files' header line, field by field",
    )
    command.add_argument(
        "--multi-line",
        action="store_true",
        help="trust the quotes, so cells may hold line breaks",
    )

    command = add_command(
        "merge",
        _merge,
        source="data folder with readings and feed",
        destination="folder of the store",
    )
    command.add_argument(
        "--output",
        help="folder in which to save the merged readings as a plain Parquet table",
    )

    command = add_command(
        "publish",
        _publish,
        source=datasets_help,
        destination="folder in which the results are replaced",
    )
    command.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="which copy of the datasets to read",
    )
    command.add_argument(
        "--datasets",
        nargs="+",
        default=(),
        help="read only these, and fail if one is absent",
    )
    command.add_argument(
        "--focus",
        help=f"{focus_help}; by default the first one named, or else {FOCUS_DATASET}",
    )
    _add_document_store_options(command)

    command = add_command(
        "dashboard", _dashboard, source="folder to which the results were published"
    )
    command.add_argument("grain", choices=["yearly", "monthly"])
    command.add_argument(
        "--countries",
        nargs="+",
        default=COMPARED_COUNTRIES,
        help="those of the yearly dashboard",
    )
    command.add_argument(
        "--between",
        nargs=2,
        type=datetime.fromisoformat,
        metavar="TIME",
        help="ends included",
    )
    _add_document_store_options(command)
    _add_output_options(command)

    command = add_command(
        "time",
        _time,
        source=datasets_help,
        destination="folder in which the timing file is replaced",
    )
    command.add_argument(
        "--formats",
        nargs="+",
        choices=FORMATS,
        default=FORMATS,
        help="formats to compare",
    )
    command.add_argument(
        "--repeats", type=int, default=3, help="how often each format is timed"
    )
    command.add_argument("--focus", default=FOCUS_DATASET, help=focus_help)

    _add_named_queries(add_command("query", _query))
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(args)
