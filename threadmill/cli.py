"""Run batch jobs, streams and named queries over dumps of a threaded forum."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.keywords import DEFAULT_KEYWORDS
from threadmill.jobs import archive, ingest
from threadmill.jobs.hourly_profile import write_hourly_profile
from threadmill.jobs.keyword_depth import write_keyword_depth
from threadmill.jobs.merge import StoredComments, StoredRatings
from threadmill.jobs.recommender import (
    publish_model,
    refresh_model,
    write_recommendations,
)
from threadmill.operators.decoding import decode_lines
from threadmill.operators.ratings import RATING_FIELDS, materialize_ratings
from threadmill.operators.training import AlsSettings
from threadmill.operators.walks import MAX_DEPTH
from threadmill.operators.word_lists import WordLists
from threadmill.plans.catalog import QUERIES
from threadmill.session import build_session, clone_session
from threadmill.sources.dumps import (
    FILE_ORDER,
    read_dump,
    read_numbered_dump,
    stream_dump,
)
from threadmill.sources.filesystem import Location
from threadmill.sources.models import FactorModel, load_model
from threadmill.sources.results import RESULT_FORMATS, write_result
from threadmill.sources.scratch import scratch_scope
from threadmill.sources.tables import (
    COMMENTS,
    MODEL_SETTING,
    SCHEMAS,
    SUBMISSIONS,
    ForumTables,
    union_sources,
    stream_table,
)
from threadmill.streaming.archive import StreamingArchive
from threadmill.streaming.events import FirstHourReplies, KeywordAlerts
from threadmill.streaming.keyword_depth import StreamingKeywordDepth
from threadmill.streaming.model_refresh import StreamingModel
from threadmill.streaming.outbox import RequestOutbox
from threadmill.streaming.totals import (
    StreamingHourlyProfile,
    StreamingKeywordCounts,
    StreamingRatings,
)

log = logging.getLogger("threadmill")

_DUMP_HELP = "JSON-lines files, plain or gzip: a file, folder or glob"
_ARGUMENTS = {
    "dumps": {"nargs": "+", "help": _DUMP_HELP},
    "comments": {"help": _DUMP_HELP},
    "submissions": {"help": _DUMP_HELP},
    "output": {"help": "folder to write to"},
    "archive": {"help": "a folder written by deliver"},
    "tables": {"help": "folder of forum tables"},
    "model": {
        "help": "a model folder written by recommend, or a folder of forum tables"
    },
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name shown by the list command",
    },
    "author": {"nargs": "?", "help": "whom to recommend to"},
    "n": {"nargs": "?", "type": int, "default": 10, "help": "how many communities"},
    "line_inbox": {"help": "folder in which dump files arrive"},
    "comment_inbox": {"help": "folder in which Parquet files of comments arrive"},
    "submission_inbox": {"help": "folder in which Parquet files of submissions arrive"},
    "request_inbox": {"help": "folder in which Parquet files of requests arrive"},
    "--format": {"choices": RESULT_FORMATS, "default": "parquet"},
    "--layout": {"choices": ("tables", "years"), "default": "tables"},
    "--model": {
        "help": "a folder written by recommend or train, in place of the saved tables"
    },
    "--words": {
        "nargs": "+",
        "default": DEFAULT_KEYWORDS,
        "help": "literal words to look for",
    },
    "--max-depth": {
        "type": int,
        "default": MAX_DEPTH,
        "help": "steps before a walk is given up",
    },
    "--whole-body": {
        "action": "store_true",
        "help": "let comments of several lines match too",
    },
    "--requests": {
        "help": "Parquet table of requests, to answer in place of one author"
    },
    "--rank": {
        "type": int,
        "default": AlsSettings.rank,
        "help": "length of the factor vectors",
    },
    "--retrain": {"action": "store_true", "help": "train even if a saved model exists"},
    "--year": {"type": int, "default": archive.DEFAULT_YEAR},
    "--years": {"type": int, "nargs": "+", "default": archive.ARCHIVE_YEARS},
    "--strict": {"action": "store_true", "help": "fail if any line is faulty"},
    "--shards": {"type": int, "help": "keys over which an hour of one thread is split"},
    "--interval": {
        "help": "such as '1 minute'; without it, take in what is there and stop"
    },
}

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("hourly-profile", "dumps", "output", "--format")
def _hourly_profile(spark: SparkSession, args: Namespace) -> None:
    """Find the best time to post: the mean score per UTC hour."""
    write_hourly_profile(spark, args.dumps, args.output, args.format)


@_command(
    "keyword-depth",
    "dumps",
    "output",
    "--words",
    "--max-depth",
    "--whole-body",
    "--format",
)
def _keyword_depth(spark: SparkSession, args: Namespace) -> None:
    """Measure the depth at which keywords appear in reply threads."""
    write_keyword_depth(
        spark,
        args.dumps,
        args.output,
        args.words,
        args.max_depth,
        not args.whole_body,
        args.format,
    )


@_command(
    "recommend",
    "comments",
    "submissions",
    "output",
    "author",
    "n",
    "--requests",
    "--rank",
    "--retrain",
)
def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Recommend communities, training and saving a model unless the output folder has one."""
    if args.requests:
        requests = spark.read.schema(SCHEMAS["recommendation_requests"]).parquet(
            args.requests
        )
    else:
        requests = spark.createDataFrame(
            [(args.author, args.n)], "author string, n int"
        )
    settings = AlsSettings(rank=args.rank)
    write_recommendations(
        spark,
        args.comments,
        args.submissions,
        args.output,
        requests,
        settings,
        args.retrain,
    )


@_command("train", "tables", "output", "--rank")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on forum tables and publish it as the latest version in the output folder."""
    ratings = materialize_ratings(ForumTables(spark, args.tables).posts)
    publish_model(ratings, args.output, AlsSettings(rank=args.rank))


@_command("refresh-model", "dumps", "model", "output")
def _refresh_model(spark: SparkSession, args: Namespace) -> None:
    """Continue training a saved model on the dumps; the output folder may be the model folder."""
    posts = decode_lines(read_dump(spark, args.dumps), RATING_FIELDS)
    refresh_model(
        materialize_ratings(posts), _load_saved_model(spark, args), args.output
    )


@_command("archive-year", "dumps", "output", "--year")
def _archive_year(spark: SparkSession, args: Namespace) -> None:
    """Extract one year's lines into one gzip file."""
    archive.archive_year(spark, args.dumps, args.output, args.year)


@_command("archive-years", "comments", "submissions", "output", "--years")
def _archive_years(spark: SparkSession, args: Namespace) -> None:
    """Split both dumps into yearly archives, resuming where an earlier run stopped."""
    dumps = {COMMENTS: args.comments, SUBMISSIONS: args.submissions}
    archive.archive_years(spark, dumps, args.output, args.years)


@_command("deliver", "dumps", "output", "--years")
def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Add new dump files to a yearly archive; fail if a known file name has different content."""
    archive.merge_delivery(read_dump(spark, args.dumps), args.output, args.years)


@_command("compact", "archive", "--years")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive's delivered files into one file per year."""
    archive.compact_archive(spark, args.archive, args.years)


@_command("ingest", "comments", "submissions", "output", "--layout")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode both dumps into the tables that queries read, or one table partitioned by year."""
    if args.layout == "tables":
        ingest.store_forum_tables(_read_dumps(spark, args), args.output, FILE_ORDER)
    else:
        ingest.ingest_lines(_read_dumps(spark, args), args.output)


@_command("validate", "comments", "submissions", "output", "--strict")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the dumps and quarantine invalid lines."""
    ingest.validate_lines(_read_dumps(spark, args), args.output, args.strict)


@_command("merge-comments", "dumps", "output")
def _merge_comments(spark: SparkSession, args: Namespace) -> None:
    """Upsert a crawl into stored comments, keeping the latest fetch of each comment."""
    StoredComments(spark, args.output).merge(
        read_numbered_dump(spark, args.dumps), FILE_ORDER
    )


@_command("merge-ratings", "dumps", "output")
def _merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Add a dump's posts to stored ratings, skipping posts that were already counted."""
    StoredRatings(spark, args.output).merge(read_dump(spark, args.dumps))


@_command("query", "query", "tables", "output", "--format", "--model")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of forum tables and write its result."""
    Location(spark, args.output).require_absent()
    if args.model:
        spark = clone_session(spark, {MODEL_SETTING: args.model})
    write_result(QUERIES[args.query](spark, args.tables), args.output, args.format)


@_command("stream-hourly-profile", "line_inbox", "output", "--interval")
def _stream_hourly_profile(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the hourly score profile."""
    lines = stream_dump(spark, args.line_inbox)
    return StreamingHourlyProfile(spark, args.output).start(lines, args.interval)


@_command("stream-archive", "line_inbox", "output", "--years", "--interval")
def _stream_archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Route incoming lines into yearly archives."""
    lines = stream_dump(spark, args.line_inbox)
    return StreamingArchive(spark, args.output, args.years).start(lines, args.interval)


@_command("stream-keyword-counts", "comment_inbox", "output", "--words", "--interval")
def _stream_keyword_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count comments that contain a keyword, per day and community."""
    job = StreamingKeywordCounts(spark, args.output, args.words)
    return job.start(_read_comment_stream(spark, args), args.interval)


@_command(
    "stream-keyword-depth",
    "comment_inbox",
    "output",
    "--words",
    "--max-depth",
    "--interval",
)
def _stream_keyword_depth(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the keyword depth histogram."""
    job = StreamingKeywordDepth(spark, args.output, args.words, args.max_depth)
    return job.start(_read_comment_stream(spark, args), args.interval)


@_command("stream-keyword-alerts", "comment_inbox", "tables", "output", "--interval")
def _stream_keyword_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Emit one alert per word list and matching comment."""
    word_lists = WordLists.prepare(ForumTables(spark, args.tables).keyword_lists)
    job = KeywordAlerts(spark, args.output, word_lists)
    return job.start(_read_comment_stream(spark, args), args.interval)


@_command("stream-ratings", "comment_inbox", "submission_inbox", "output", "--interval")
def _stream_ratings(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update the rating table."""
    return StreamingRatings(spark, args.output).start(
        *_read_post_streams(spark, args), args.interval
    )


@_command(
    "stream-first-hour",
    "comment_inbox",
    "submission_inbox",
    "output",
    "--shards",
    "--interval",
)
def _stream_first_hour(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Collect comments posted within an hour of their submission."""
    job = FirstHourReplies(spark, args.output, args.shards)
    return job.start(*_read_post_streams(spark, args), args.interval)


@_command(
    "stream-model", "comment_inbox", "submission_inbox", "model", "output", "--interval"
)
def _stream_model(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update the saved model's factors as new posts arrive."""
    model = _load_saved_model(spark, args)
    job = StreamingModel(spark, args.output, model, AlsSettings(rank=model.rank()))
    return job.start(*_read_post_streams(spark, args), args.interval)


@_command("stream-requests", "request_inbox", "model", "output", "--interval")
def _stream_requests(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Serve recommendation requests from the saved model and write responses to an outbox."""
    requests = stream_table(
        spark, args.request_inbox, SCHEMAS["recommendation_requests"]
    )
    outbox = RequestOutbox(spark, args.output, _load_saved_model(spark, args))
    return outbox.start(requests, args.interval)


def _read_dumps(spark: SparkSession, args: Namespace) -> DataFrame:
    dumps = (
        read_numbered_dump(spark, path) for path in (args.comments, args.submissions)
    )
    return union_sources(*dumps)


def _load_saved_model(spark: SparkSession, args: Namespace) -> FactorModel:
    return load_model(spark, args.model) or ForumTables(spark, args.model).model


def _read_comment_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_table(spark, args.comment_inbox, SCHEMAS["forum_comments"])


def _read_post_streams(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    submissions = stream_table(
        spark, args.submission_inbox, SCHEMAS["forum_submissions"]
    )
    return _read_comment_stream(spark, args), submissions


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="threadmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0
    if args.command == "recommend" and (args.author is None) == (args.requests is None):
        parser.error("recommend needs either an author or --requests")

    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"threadmill {args.command}")
    try:
        with scratch_scope(spark):
            if stream := args.run(spark, args):
                stream.awaitTermination()
    except (FileExistsError, FileNotFoundError, ingest.InvalidLinesError) as exc:
        log.error("%s", exc)
        return 1
    return 0
