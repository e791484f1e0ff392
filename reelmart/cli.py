"""Load, check and query a warehouse of movie-catalogue dumps."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.scores import TOP_MOVIES
from reelmart.jobs import discover_jobs, get_job_summary
from reelmart.operators.sampling import Sample
from reelmart.plans.backfill import backfill
from reelmart.plans.bronze import reload_dumps
from reelmart.plans.daily import run_daily, run_per_delivery
from reelmart.plans.dated_run import LAYERS, RunOptions, run_layers
from reelmart.plans.merged_gold import merge_gold, publish_tables, purge_stale
from reelmart.plans.silver_load import refresh_silver
from reelmart.plans.steps import StepFailed
from reelmart.plans.strict_silver import Catalogue
from reelmart.plans.text_silver import rebuild_text_tables
from reelmart.plans.top_rated import refresh_top_rated
from reelmart.session import build_session
from reelmart.sources.datasets import CREDITS, PEOPLE, RATINGS, TITLES
from reelmart.sources.folders import Folder
from reelmart.sources.landing import (
    LINES_SCHEMA,
    ByHeader,
    LandedFiles,
    LandedLines,
    Landing,
)
from reelmart.sources.text_files import export_csv
from reelmart.sources.warehouse import CurrentWarehouse, DatedWarehouse
from reelmart.streaming.gold import LivePopularity
from reelmart.streaming.ingest import ingest_lines, monitor_load
from reelmart.streaming.runner import dump_stream, table_stream
from reelmart.streaming.silver import (
    count_outcomes,
    link_credits,
    route_ratings,
    track_most_complete_titles,
)

log = logging.getLogger(__name__)

_FLOWS = {"current": CurrentWarehouse, "dated": DatedWarehouse}
_STREAMS = ("lines", "load-monitor", "titles", "ratings", "credits", "popularity")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except StepFailed as exc:
        log.error("stopped at %s; run the same command again to finish", exc.step)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    root, day, data, output = (ArgumentParser(add_help=False) for _ in range(4))
    root.add_argument("--root", required=True, help="the warehouse's folder")
    today = datetime.now(UTC).date()
    day.add_argument(
        "--date", type=date.fromisoformat, default=today, help="default: today in UTC"
    )
    data.add_argument("--data", required=True, help="a folder of <table>.parquet")
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    output.add_argument(
        "--output", metavar="FOLDER", help="write the whole result there instead"
    )
    output.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    output.add_argument(
        "--single-file", action="store_true", help="one task writes one CSV file"
    )

    dated = add_command("run", _run, root, day, _build_landing_options(required=False))
    dated.add_argument("--layer", choices=(*LAYERS, "all"), default="all")
    dated.add_argument(
        "--incremental", action="store_true", help="keep all other dates"
    )
    dated.add_argument(
        "--no-date-filter", action="store_true", help="clean every date in bronze"
    )
    dated.add_argument(
        "--split-exports", action="store_true", help="write CSV in parallel parts"
    )
    dated.add_argument(
        "--no-resume", action="store_true", help="redo all of a stopped run"
    )
    dated.add_argument(
        "--by-header", action="store_true", help="match columns by their names"
    )
    dated.add_argument(
        "--sample", type=float, metavar="FRACTION", help="load only so many lines"
    )
    dated.add_argument(
        "--seed", type=int, default=0, help="which lines the sample draws"
    )
    add_command("backfill", _backfill, root, output)

    daily = add_command(
        "daily", _daily, root, day, _build_landing_options(required=True)
    )
    daily.add_argument(
        "--per-delivery", action="store_true", help="one run per changed file"
    )
    daily.add_argument(
        "--publish", action="store_true", help="publish the gold tables afterwards"
    )
    add_command("init", _init, root)
    bronze = add_command(
        "load-bronze", _load_bronze, root, day, _build_landing_options(required=True)
    )
    bronze.add_argument(
        "--only-changed", action="store_true", help="skip files loaded before"
    )
    silver = add_command("load-silver", _load_silver, root)
    silver.add_argument(
        "--text-tables", action="store_true", help="also rebuild the untyped ones"
    )
    add_command("load-gold", _load_gold, root, day)
    add_command("top-rated", _top_rated, root).add_argument(
        "--top-n", type=int, default=TOP_MOVIES
    )
    add_command("purge", _purge, root)
    add_command("publish", _publish, root)

    sql = add_command("sql", _sql, root, output)
    sql.add_argument("statement")
    sql.add_argument("--flow", choices=_FLOWS, default="current")
    stream = add_command("stream", _stream, root, data, output)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    jobs = list(discover_jobs())
    add_command("job", _job, data, output).add_argument(
        "name", choices=jobs, metavar="name"
    )
    add_command("jobs", _jobs).add_argument(
        "name", nargs="?", choices=jobs, metavar="name"
    )
    return parser


def _build_landing_options(*, required: bool) -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--landing", required=required, help="a folder of *.tsv.gz dumps"
    )
    return options


def _run(arguments: Namespace) -> None:
    """Dated flow: process one day's files through bronze, silver and gold."""
    options = RunOptions(
        arguments.date,
        arguments.layer,
        incremental=arguments.incremental,
        date_filter=not arguments.no_date_filter,
        split_exports=arguments.split_exports,
        sample=(
            None
            if arguments.sample is None
            else Sample(arguments.sample, arguments.seed)
        ),
    )
    if "bronze" in options.layers and not arguments.landing:
        raise SystemExit("reelmart run: the bronze layer needs --landing")
    warehouse = DatedWarehouse(_get_session(), arguments.root)
    landing = _landing(arguments) if arguments.landing else None
    if landing and arguments.by_header:
        landing = ByHeader(landing)
    run_layers(warehouse, options, landing, resume=not arguments.no_resume)


def _backfill(arguments: Namespace) -> None:
    """Dated flow: rebuild silver and gold for the dates whose bronze files have changed."""
    _output_result(
        backfill(DatedWarehouse(_get_session(), arguments.root)), "backfill", arguments
    )


def _daily(arguments: Namespace) -> None:
    """Current flow: reload changed files, rebuild silver and merge gold."""
    if arguments.per_delivery:
        run_per_delivery(_get_current_warehouse(arguments), _landing(arguments))
    else:
        run_daily(
            _get_current_warehouse(arguments), _landing(arguments), arguments.date
        )
    if arguments.publish:
        _publish(arguments)


def _init(arguments: Namespace) -> None:
    """Current flow: create any missing layers and tables."""
    _get_current_warehouse(arguments).create(*LAYERS)


def _load_bronze(arguments: Namespace) -> None:
    """Current flow: overwrite bronze with each dataset's latest file."""
    warehouse = _get_current_warehouse(arguments)
    landing = _landing(arguments)
    reload_dumps(
        warehouse, landing, arguments.date, only_changed=arguments.only_changed
    )


def _load_silver(arguments: Namespace) -> None:
    """Current flow: rebuild silver from bronze and log invalid rows."""
    warehouse = _get_current_warehouse(arguments)
    refresh_silver(warehouse)
    if arguments.text_tables:
        rebuild_text_tables(warehouse)


def _load_gold(arguments: Namespace) -> None:
    """Current flow: merge silver into the popularity, genre ranking and director tables."""
    warehouse = _get_current_warehouse(arguments)
    merge_gold(warehouse, Catalogue.stored(warehouse), arguments.date)


def _top_rated(arguments: Namespace) -> None:
    """Current flow: rebuild the table of top-rated movies per genre."""
    warehouse = _get_current_warehouse(arguments)
    refresh_top_rated(warehouse, Catalogue.stored(warehouse), arguments.top_n)


def _purge(arguments: Namespace) -> None:
    """Current flow: delete stale gold rows left by the last merge."""
    purge_stale(_get_current_warehouse(arguments)).groupBy("table_name").count().show()


def _publish(arguments: Namespace) -> None:
    """Current flow: copy the gold tables to <root>/published as plain Parquet."""
    warehouse = _get_current_warehouse(arguments)
    publish_tables(warehouse, list(warehouse.gold))


def _sql(arguments: Namespace) -> None:
    """Query a warehouse; its tables are named <layer>_<table>."""
    spark = _get_session()
    _FLOWS[arguments.flow](spark, arguments.root).register_views()
    _output_result(spark.sql(arguments.statement), "result", arguments)


def _stream(arguments: Namespace) -> None:
    """Run a streaming query on data that arrived since its last run and show the output table."""
    spark = _get_session()
    root = arguments.root
    batch_size = arguments.files_per_batch
    read_stream = partial(
        dump_stream, spark, arguments.data, files_per_batch=batch_size
    )
    match arguments.name:
        case "lines":
            lines = table_stream(
                spark, arguments.data, "landed_lines", LINES_SCHEMA, batch_size
            )
            table = ingest_lines(
                lines, LandedLines.at(spark, arguments.data).manifest, root
            )
        case "load-monitor":
            table = monitor_load(read_stream(CREDITS), root)
        case "titles":
            table = track_most_complete_titles(read_stream(TITLES), root)
        case "ratings":
            table = count_outcomes(*route_ratings(read_stream(RATINGS), root))
        case "credits":
            table = link_credits(read_stream(CREDITS), read_stream(PEOPLE), root)
        case "popularity":
            live = LivePopularity(spark, root)
            live.follow(
                read_stream(RATINGS), Catalogue.latest(spark, arguments.data).movies
            )
            table = live.ranking.read()
    _output_result(table, arguments.name, arguments)


def _job(arguments: Namespace) -> None:
    """Run a built-in job on a data folder."""
    _output_result(
        discover_jobs()[arguments.name](_get_session(), arguments.data),
        arguments.name,
        arguments,
    )


def _jobs(arguments: Namespace) -> None:
    """List the built-in jobs, or describe one."""
    if arguments.name:
        print(inspect.getdoc(discover_jobs()[arguments.name]))
        return
    for name, job in discover_jobs().items():
        print(f"{name:28}{get_job_summary(job)}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_current_warehouse(arguments: Namespace) -> CurrentWarehouse:
    return CurrentWarehouse(_get_session(), arguments.root)


def _landing(arguments: Namespace) -> Landing:
    return LandedFiles.scan(_get_session(), arguments.landing, arguments.date)


def _output_result(result: DataFrame, name: str, arguments: Namespace) -> None:
    if not arguments.output:
        result.show(arguments.show, truncate=60)
    elif arguments.format == "csv":
        export_folder = Folder(result.sparkSession, arguments.output)
        export_csv(result, export_folder, name, single_file=arguments.single_file)
    else:
        result.write.parquet(f"{arguments.output}/{name}.parquet")
