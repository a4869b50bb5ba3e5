"""The command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.application import Application, Folders, Settings
from tillcast.jobs.maintenance import compact_promotions
from tillcast.operators.csv_intake import check_headers
from tillcast.plans import get_all_plans
from tillcast.rules import Rules
from tillcast.schemas import RECEIPTS, WEATHER
from tillcast.session import build_session
from tillcast.sources.dropped_files import read_dropped_files, watch_dropped_files
from tillcast.sources.file_streams import Inbox, watch_parquet, watch_text
from tillcast.sources.parquet_files import ROWS_PER_FILE
from tillcast.streaming import receipts, service_periods, weather, word_sketches, words
from tillcast.streaming.base import StreamJob
from tillcast.streaming.csv_drops import CsvIngestionJob

log = logging.getLogger("tillcast")

_FEED_SCHEMAS = {"receipts": RECEIPTS, "weather": WEATHER}
_STREAM_JOBS = {
    "enrichment": receipts.LiveEnrichment,
    "order-stats": receipts.LiveOrderStats,
    "deduplication": receipts.ReceiptDeduplication,
    "promotion-matches": receipts.PromotionMatches,
    "service-periods": service_periods.ServicePeriods,
    "promotion-switches": weather.PromotionSwitches,
    "weather-upserts": weather.WeatherUpserts,
    "arrival-words": words.ArrivalWordCounts,
    "sending-words": words.SendingWordCounts,
    "word-totals": words.RunningWordTotals,
    "top-words": words.SlidingTopWords,
    "frequent-words": word_sketches.FrequentWords,
    "vocabulary": word_sketches.VocabularyGrowth,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. A failure is logged and gives 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except (FileNotFoundError, ValueError, PySparkException, Py4JJavaError) as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        log.info(
            "Interrupted; a stream resumes from its checkpoint when it is started again"
        )
        return 130
    return 0


def _run(args: argparse.Namespace) -> None:
    """Enrich CSV files of receipts with weather, then stream the result to the promotion output."""
    _build_application(build_session(), args).run(
        args.receipts, args.weather, args.every
    )


def _enrich(args: argparse.Namespace) -> None:
    """Run only the batch enrichment."""
    _build_application(build_session(), args).run_batch(args.receipts, args.weather)


def _promote(args: argparse.Namespace) -> None:
    """Run only the promotion stream, on the files that the enrichment has handed over."""
    _build_application(build_session(), args).run_stream(args.every)


def _compact(args: argparse.Namespace) -> None:
    """Copy the promotion stream's committed CSV files into a Parquet table by month."""
    output = Folders.under(args.output).promotions
    compact_promotions(
        build_session(), output, f"{args.output}/compacted", args.rows_per_file
    ).show()


def _words(args: argparse.Namespace) -> None:
    """Count the words of the text files that arrive in a folder, anew for each second of arrival or each file."""
    spark, folder = build_session(), args.output
    job = (
        words.FileWordCounts(spark, folder)
        if args.per_file
        else words.ArrivalWordCounts(spark, folder, args.seconds)
    )
    job.run(watch_text(spark, _build_inbox(args.inbox, args)), every=args.every)


def _headers(args: argparse.Namespace) -> None:
    """Write a report on the header of every CSV file in a folder, without loading any."""
    check_headers(
        read_dropped_files(build_session(), args.folder), _FEED_SCHEMAS[args.feed]
    ).write.parquet(args.output)


def _intake(args: argparse.Namespace) -> None:
    """Load the untrusted CSV files that arrive in a folder, with a quarantine and a ledger."""
    spark = build_session()
    lines = watch_dropped_files(spark, _build_inbox(args.inbox, args))
    CsvIngestionJob(spark, args.output, _FEED_SCHEMAS[args.feed]).run(
        lines, every=args.every
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a stream job on the Parquet files that arrive in a folder."""
    spark = build_session()
    job = _build_stream_job(spark, args)
    if len(args.inbox) != len(job.inputs):
        raise ValueError(
            f"{args.job} takes {len(job.inputs)} --inbox, not {len(args.inbox)}"
        )
    streams = (
        watch_parquet(spark, _build_inbox(path, args), schema)
        for path, schema in zip(args.inbox, job.inputs)
    )
    job.run(*streams, every=args.every)


def _plan(args: argparse.Namespace) -> None:
    """Run a ready-made plan on a folder of Parquet tables."""
    result = get_all_plans()[args.name](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _plans(_: argparse.Namespace) -> None:
    """List the ready-made plans."""
    for name, plan in get_all_plans().items():
        print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")


def _build_application(spark: SparkSession, args: argparse.Namespace) -> Application:
    given = {
        field.name: getattr(args, field.name)
        for field in fields(Settings)
        if field.name in args
    }
    return Application(
        spark, Folders.under(args.output), Settings(rules=_build_rules(args), **given)
    )


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_type = _STREAM_JOBS[args.job]
    if job_type in (receipts.LiveEnrichment, receipts.LiveOrderStats):
        return job_type(
            spark, args.output, _build_weather_reader(spark, args), _build_rules(args)
        )
    if job_type in (receipts.PromotionMatches, weather.PromotionSwitches):
        return job_type(spark, args.output, _build_rules(args))
    job = job_type(spark, args.output)
    if job_type is weather.WeatherUpserts:
        read_weather = _build_weather_reader(spark, args)
        job.start_from(read_weather())
    return job


def _build_weather_reader(
    spark: SparkSession, args: argparse.Namespace
) -> Callable[[], DataFrame]:
    if not args.weather:
        raise ValueError(f"{args.job} needs --weather")
    return lambda: spark.read.schema(WEATHER).parquet(args.weather)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(args.year, args.decimals, args.min_temperature, args.promo_temperature)


def _build_inbox(path: str, args: argparse.Namespace) -> Inbox:
    return Inbox(path, args.files_per_batch, args.delete_consumed, args.archive)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Receipts, weather and text feeds on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[argparse.Namespace], None], *options: Callable
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for add_options in options:
            add_options(sub)
        return sub

    add(_run, _batch_options, _rule_options, _stream_options, _application_folder)
    add(_enrich, _batch_options, _rule_options, _application_folder)
    add(_promote, _rule_options, _stream_options, _application_folder)

    command = add(_compact, _application_folder)
    _add_setting(
        command, "--rows-per-file", ROWS_PER_FILE, "most rows in a Parquet file"
    )

    command = add(_words, _stream_options, _job_folders)
    command.add_argument("--inbox", required=True, help="folder to watch")
    _add_setting(command, "--seconds", 1, "length of the slots counted")
    command.add_argument(
        "--per-file", action="store_true", help="count each file on its own instead"
    )

    command = add(_headers)
    command.add_argument("--folder", required=True, help="folder of dropped files")
    command.add_argument(
        "--feed",
        choices=_FEED_SCHEMAS,
        default="receipts",
        help="what the files hold (%(default)s)",
    )
    command.add_argument(
        "--output", required=True, help="new folder for the report as Parquet"
    )

    command = add(_intake, _stream_options, _job_folders)
    command.add_argument("--inbox", required=True, help="folder to watch")
    command.add_argument(
        "--feed",
        choices=_FEED_SCHEMAS,
        default="receipts",
        help="what the files hold (%(default)s)",
    )

    command = add(_stream, _rule_options, _stream_options, _job_folders)
    command.add_argument(
        "job", choices=_STREAM_JOBS, metavar="job", help="one of %(choices)s"
    )
    command.add_argument(
        "--inbox",
        required=True,
        action="append",
        help="folder to watch; receipts, then weather if it takes both",
    )
    command.add_argument(
        "--weather",
        help="stored Parquet weather for enrichment, order-stats and weather-upserts",
    )

    command = add(_plan)
    command.add_argument(
        "name",
        choices=get_all_plans(),
        metavar="name",
        help="one of those that `tillcast plans` lists",
    )
    command.add_argument(
        "--tables",
        required=True,
        help="folder with receipts.parquet, weather.parquet and so on",
    )
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    add(_plans)
    return parser


def _add_setting(
    parser: argparse.ArgumentParser, flag: str, default: float, meaning: str
) -> None:
    parser.add_argument(
        flag, type=type(default), default=default, help=f"{meaning} (%(default)s)"
    )


def _batch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--receipts", required=True, help="CSV file or folder of receipts"
    )
    parser.add_argument(
        "--weather", required=True, help="CSV file or folder of weather readings"
    )
    parser.add_argument(
        "--multiline-input",
        action="store_true",
        help="allow line ends inside quoted fields",
    )
    for flag, default, meaning in (
        ("--parquet-files", Settings.parquet_files, "enriched Parquet files"),
        ("--csv-files", Settings.csv_files, "CSV files handed to the stream"),
    ):
        parser.add_argument(
            flag,
            type=_file_count,
            default=default,
            help=f"{meaning}, or 'per-task' (%(default)s)",
        )


def _file_count(text: str) -> int | None:
    if text == "per-task":
        return None
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("give a positive number or 'per-task'")
    return int(text)


def _rule_options(parser: argparse.ArgumentParser) -> None:
    _add_setting(parser, "--year", Rules.year, "year of the receipts to process")
    _add_setting(
        parser, "--decimals", Rules.decimals, "decimals to which positions must agree"
    )
    _add_setting(
        parser,
        "--min-temperature",
        Rules.min_temperature,
        "keep readings above this many degrees",
    )
    _add_setting(
        parser,
        "--promo-temperature",
        Rules.promo_temperature,
        "run the promotion above this many degrees",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help="keep watching at this interval, such as '1 second', until interrupted",
    )
    parser.add_argument(
        "--delete-consumed",
        action="store_true",
        help="have Spark delete files it has consumed",
    )
    _add_setting(
        parser,
        "--files-per-batch",
        Settings.files_per_batch,
        "most files in a micro-batch",
    )


def _application_folder(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder with enriched, handover, promotions and checkpoint",
    )


def _job_folders(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    parser.add_argument(
        "--archive", help="have Spark move the files it has consumed below this folder"
    )
