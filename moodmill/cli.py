"""The command line: one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from moodmill.errors import InputError
from moodmill.jobs import archive, catch_up, classify, counting, feed
from moodmill.jobs.release import ModelRegistry
from moodmill.models.bernoulli import fit_bernoulli_nb
from moodmill.operators.corpus import held_out, training
from moodmill.operators.geo import WORLD, Box
from moodmill.operators.lexicon import Lexicon
from moodmill.operators.statuses import ENGLISH, filter_language
from moodmill.operators.vocabulary import english_stop_words
from moodmill.plans import REPORT_MODULES
from moodmill.session import get_session
from moodmill.sources.feed_capture import CAPTURE_FORMATS
from moodmill.sources.filesystem import Location
from moodmill.sources.tables import read_path
from moodmill.sources.text_files import read_labeled_corpus, read_lexicon, read_lines
from moodmill.sources.topics import DEFAULT_TOPIC, FolderLog, select_topic
from moodmill.streaming.runner import RunOptions

LOG_HELP = "a folder of messages, or kafka://host:port[?option=value&...]"
FORMAT_HELP = "a feed_lines table, or text files of JSON lines (default: %(default)s)"
DURATION_HELP = "stop after this many seconds; 0 for no limit (default: %(default)s)"


def get_reports() -> dict[str, Callable]:
    """The ready-made reports by name."""
    modules = [import_module(f"moodmill.plans.{name}") for name in REPORT_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the wanted statuses of a feed capture as messages."""
    feed.ingest_feed(
        spark,
        args.source,
        args.sink,
        args.output,
        languages=args.languages,
        box=Box(*args.box),
        topic=args.topic,
        options=RunOptions(args.follow, args.duration),
        capture_format=args.format,
        shard=args.shard,
    )


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the positive and negative words of a topic for every 10 seconds."""
    counting.count_polarity(
        spark,
        args.source,
        args.positive,
        args.negative,
        args.output,
        topic=args.topic,
        duration=args.duration,
        follow=args.follow,
        by_arrival=args.by_arrival,
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work off a backlog of messages in rate-limited batches, keeping a ledger of offsets."""
    catch_up.catch_up(
        spark,
        args.source,
        Lexicon(read_lexicon(spark, args.positive, args.negative)),
        args.output,
        args.rate_limit,
        topic=args.topic,
        starting_offsets=dict(args.start or []),
        duration=args.duration,
    )


def _chart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a count history into the two series of a chart."""
    counting.export_chart_series(spark, args.counts, args.output)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recount a folder of messages and correct the count history where it differs."""
    messages = select_topic(FolderLog(args.source).read_messages(spark), args.topic)
    lexicon = Lexicon(read_lexicon(spark, args.positive, args.negative))
    counting.backfill_history(messages, lexicon, args.output)


def _load_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    return read_lines(spark, path, "word") if path else english_stop_words(spark)


def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit Naive Bayes and logistic regression to a corpus, and evaluate both."""
    stop_words = _load_stop_words(spark, args.stop_words)
    classify.classify_corpus(
        spark,
        args.corpus,
        args.method,
        args.output,
        stop_words,
        args.penalize_intercept,
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a new version of Naive Bayes, and serve it if it clearly beats the serving one."""
    corpus = read_labeled_corpus(spark, args.corpus)
    fit = partial(
        fit_bernoulli_nb, training(corpus), _load_stop_words(spark, args.stop_words)
    )
    ModelRegistry(spark, args.output).release(args.name, fit, held_out(corpus))


def _label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a table of statuses with a saved bag-of-words model."""
    statuses = filter_language(
        read_path(spark, args.statuses, "statuses"), args.languages
    )
    model_path = ModelRegistry(spark, args.model).serving_path() or args.model
    archive.score_archive(statuses, model_path, args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed capture into the status archive."""
    target = archive.StatusArchive(spark, args.output)
    if args.start_from:
        target.start_from(read_path(spark, args.start_from, "statuses"))
    target.merge(read_path(spark, args.capture, "feed_lines"), args.capture_number)
    if args.compact:
        target.compact()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made report over a data folder and write its result as Parquet."""
    report = get_reports()[args.name]
    kept = {"output": args.keep} if args.keep else {}
    if kept and "output" not in inspect.signature(report).parameters:
        raise InputError(f"{args.name} has no tables or models to keep.")
    Location(spark, args.output).require_new()
    report(spark, args.data, **kept).write.parquet(args.output)


def _seconds(text: str) -> float | None:
    return float(text) or None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodmill", description="Measure the polarity of text."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__[1:].replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.add_argument(
            "--output", required=True, help="the folder that the job writes to"
        )
        added.set_defaults(run=run)
        return added

    ingest = command(_ingest)
    ingest.add_argument("source", help="the feed capture")
    ingest.add_argument("sink", help=LOG_HELP)
    ingest.add_argument(
        "--format", choices=CAPTURE_FORMATS, default="parquet", help=FORMAT_HELP
    )
    ingest.add_argument(
        "--shard", type=int, default=0, help="one per producer of a folder log"
    )
    ingest.add_argument(
        "--box",
        nargs=4,
        type=float,
        default=WORLD,
        metavar=Box._fields,
        help="default: the world",
    )

    count = command(_count)
    count.add_argument("source", help=LOG_HELP)
    count.add_argument(
        "--by-arrival", action="store_true", help="count per batch, not per window"
    )

    backlog = command(_catch_up)
    backlog.add_argument("source", help="a folder of messages")
    backlog.add_argument(
        "--rate-limit", type=int, required=True, help="per shard and batch"
    )
    backlog.add_argument(
        "--start", nargs=2, type=int, action="append", metavar=("SHARD", "OFFSET")
    )

    command(_chart).add_argument(
        "counts", help="the output folder of count or backfill"
    )

    backfill = command(_backfill)
    backfill.add_argument("source", help="a folder of messages")

    fit = command(_classify)
    release = command(_release)
    for job in (fit, release):
        job.add_argument(
            "corpus", help="the folder with train-pos.txt and the three other files"
        )
        job.add_argument(
            "--stop-words", help="a word list; by default Spark's English one"
        )
    release.add_argument(
        "name", help="names the release; a second run of it does nothing"
    )
    fit.add_argument("method", choices=classify.METHODS)
    fit.add_argument(
        "--penalize-intercept", action="store_true", help="as LIBLINEAR does"
    )

    label = command(_label)
    label.add_argument("statuses", help="a table of statuses")
    label.add_argument(
        "model", help="a model saved by classify, or the output folder of release"
    )

    merge = command(_merge)
    merge.add_argument("capture", help="a table of feed lines")
    merge.add_argument(
        "--capture-number", type=int, default=0, help="raise it if line ids restart"
    )
    merge.add_argument(
        "--start-from", help="a table of statuses to fill a new archive with"
    )
    merge.add_argument(
        "--compact", action="store_true", help="rewrite it for faster reading"
    )

    report = command(_report)
    report.add_argument(
        "name", choices=sorted(get_reports()), metavar="NAME", help="%(choices)s"
    )
    report.add_argument("data", help="the folder that holds the input tables")
    report.add_argument(
        "--keep", help="a folder for the report's own tables, model or checkpoint"
    )

    for job in (ingest, label):
        job.add_argument(
            "--languages", nargs="+", default=ENGLISH, help="tags (default: en)"
        )
    for job in (ingest, count, backfill, backlog):
        job.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    for job in (count, backfill, backlog):
        job.add_argument("--positive", required=True, help="the positive word list")
        job.add_argument("--negative", required=True, help="the negative word list")
    for job in (ingest, count):
        job.add_argument(
            "--follow", action="store_true", help="wait for new input at the end"
        )
    for job in (ingest, count, backlog):
        duration = None if job is ingest else counting.DEFAULT_DURATION_SECONDS
        job.add_argument(
            "--duration", type=_seconds, default=duration, help=DURATION_HELP
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job that the arguments name, on ``spark`` or on a session of its own."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(spark or get_session("moodmill"), args)
    except (InputError, FileNotFoundError, FileExistsError) as problem:
        raise SystemExit(f"moodmill: {problem}") from problem
