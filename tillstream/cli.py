"""Run the streaming services, or any batch job on a data folder.

Every option can also come from the environment: --ttl-seconds from TILLSTREAM_TTL_SECONDS, and so
on. Database credentials come only from TILLSTREAM_JDBC_USER and TILLSTREAM_JDBC_PASSWORD.
"""

import argparse
import inspect
import json
import logging
import os
import secrets
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import catalog, defaults, schemas
from tillstream.operators import alerts, history, positions, publishing, report
from tillstream.session import build_session
from tillstream.sources import tables
from tillstream.sources.report_tables import JdbcReport, ReportTable
from tillstream.sources.scratch import tidy
from tillstream.sources.store import list_superseded_folders
from tillstream.sources.topic import open_topic
from tillstream.streaming.alerts import remove_expired_alerts
from tillstream.streaming.history import log_history_size
from tillstream.streaming.publisher import publish
from tillstream.streaming.report import refresh_report_from_workspace
from tillstream.streaming.runner import await_all_termination
from tillstream.streaming.system import System
from tillstream.workspace import Workspace

Args = argparse.Namespace

OPTIONS = {
    "topic": {"required": True, "help": "kafka://host:port/name, or a Parquet folder"},
    "sales": {
        "required": True,
        "help": "Parquet file or folder with the checkout's sales",
    },
    "data": {"required": True, "help": "folder with the input tables"},
    "out": {
        "required": True,
        "help": "folder for stores and saved positions; reuse it to resume",
    },
    "every": {"help": "keep running, with a batch this often, such as '10 seconds'"},
    "commits": {
        "help": "Parquet table of positions; readers skip what their group has read"
    },
    "alerts-group": {
        "default": defaults.ALERTS_CONSUMER,
        "help": "the alert reader's group there",
    },
    "history-group": {
        "default": defaults.HISTORY_CONSUMER,
        "help": "the loader's group there",
    },
    "partitions": {
        "type": int,
        "default": defaults.TOPIC_PARTITIONS,
        "help": "of a folder topic",
    },
    "threshold": {
        "type": float,
        "default": defaults.HIGH_VALUE_THRESHOLD,
        "help": "alert above this amount",
    },
    "ttl-seconds": {
        "type": int,
        "default": defaults.ALERT_TTL_SECONDS,
        "help": "life of an alert",
    },
    "alert-clock": {
        "choices": ("arrival", "wall"),
        "default": "arrival",
        "help": "count an alert's life from its message's arrival, or from when it is written",
    },
    "refresh-seconds": {
        "type": int,
        "default": defaults.REFRESH_SECONDS,
        "help": "report cadence",
    },
    "as-of": {"help": "an ISO time to use instead of now"},
    "jdbc-url": {"help": "keep the report in this database instead of in Parquet"},
    "jdbc-table": {
        "default": JdbcReport.table,
        "help": "the report's table in that database",
    },
    "rows": {
        "type": int,
        "default": 1,
        "help": "how many to make; with --every, per second",
    },
    "seed": {"type": int, "help": "make the same transactions again"},
    "id": {"help": "show only this transaction"},
    "show": {"type": int, "default": 50, "help": "rows to print"},
}


def publish_sales(spark: SparkSession, args: Args) -> None:
    """Publish new checkout sales, resuming from the checkpoint in the output folder."""
    purchases = tables.stream_parquet(spark, args.sales, schemas.PURCHASES_SCHEMA)
    _publish(spark, args, publishing.to_transactions(purchases), "publisher")


def generate(spark: SparkSession, args: Args) -> None:
    """Publish synthetic sales with the default distribution, for load tests."""
    seed = secrets.randbits(63) if args.seed is None else args.seed
    if args.every:
        rate_stream = (
            spark.readStream.format("rate").option("rowsPerSecond", args.rows).load()
        )
        numbered_rows = rate_stream.selectExpr(
            "value AS row_no", "`timestamp` AS vendido_em"
        )
    else:
        numbered_rows = publishing.add_sale_timestamps(
            spark.range(args.rows).toDF("row_no")
        )
    _publish(
        spark, args, publishing.generate_transactions(numbered_rows, seed), "generator"
    )


def raise_alerts(spark: SparkSession, args: Args) -> None:
    """Write an alert and a feed line for each high-value message, and remove expired alerts."""
    await_all_termination(_build_system(spark, args).start("alerts"))


def load_history(spark: SparkSession, args: Args) -> None:
    """Merge every message into the history store."""
    topic = open_topic(spark, args.topic)
    workspace = Workspace(spark, args.out)
    system = System(
        topic, workspace, every=args.every, starts=_load_starting_offsets(spark, args)
    )
    await_all_termination(system.start("history"))
    log_history_size(system.workspace)


def refresh_report(spark: SparkSession, args: Args) -> None:
    """Refresh the revenue report from the history once."""
    refresh_report_from_workspace(
        Workspace(spark, args.out), _open_report_table(spark, args), args.as_of
    )


def run_system(spark: SparkSession, args: Args) -> None:
    """Run the alerts, history and report services together."""
    target = _open_report_table(spark, args)
    system = _build_system(
        spark, args, target=target, refresh_seconds=args.refresh_seconds
    )
    system.run(args.as_of)
    system.counts().show()


def show_alerts(spark: SparkSession, args: Args) -> None:
    """Print the active alerts, newest first."""
    as_of = args.as_of or datetime.now(UTC)
    stored_alerts = Workspace(spark, args.out).alerts.read().drop("position")
    if args.id is not None:
        stored_alerts = stored_alerts.filter(
            F.col("chave") == alerts.KEY_PREFIX + args.id
        )
    active_alerts = alerts.with_remaining_ttl(
        alerts.filter_active(stored_alerts, as_of), as_of
    )
    active_alerts.orderBy(F.desc("written_at")).show(args.show, truncate=False)


def show_history(spark: SparkSession, args: Args) -> None:
    """Print documents from the history store."""
    documents = Workspace(spark, args.out).history.read()
    if args.id is not None:
        documents = documents.filter(F.col("id_transacao") == args.id)
    history.flatten(documents).select("id_transacao", "doc").show(
        args.show, truncate=False
    )


def show_report(spark: SparkSession, args: Args) -> None:
    """Print the revenue report, highest revenue first."""
    report.sort_by_revenue(_open_report_table(spark, args).read()).show(
        args.show, truncate=False
    )


def run_sql(spark: SparkSession, args: Args) -> None:
    """Query the views alertas, feed, transacoes, quarantine and faturamento_por_categoria."""
    Workspace(spark, args.out).create_views()
    spark.sql(args.query).show(args.show, truncate=False)


def compact(spark: SparkSession, args: Args) -> None:
    """Compact the stores, drop expired alerts and list superseded folders. Stop the consumers first."""
    workspace = Workspace(spark, args.out)
    remove_expired_alerts(workspace.alerts, args.as_of or datetime.now(UTC))
    for store in (
        workspace.alerts,
        workspace.history,
        workspace.quarantine,
        workspace.report,
    ):
        store.compact()
        for folder in list_superseded_folders(spark, store.path):
            print(folder)


def run_job(spark: SparkSession, args: Args) -> None:
    """Run a job on a data folder, and save its result in the output folder."""
    job = catalog.discover_jobs()[args.name]
    settings = dict(args.settings)
    if "out_dir" in inspect.signature(job).parameters:
        settings["out_dir"] = args.out
    with tidy(spark):
        result = job(spark, args.data, **settings)
        Workspace(spark, args.out).save(f"results/{args.name}", result).show(args.show)


_STREAM_OPTIONS = ("topic", "out", "every")
_CONSUMER_OPTIONS = (*_STREAM_OPTIONS, "commits", "alerts-group", "history-group")
_ALERT_OPTIONS = ("threshold", "ttl-seconds", "alert-clock")
_JDBC_OPTIONS = ("jdbc-url", "jdbc-table")

COMMANDS = {
    "publish": (publish_sales, ("sales", *_STREAM_OPTIONS, "partitions")),
    "generate": (generate, (*_STREAM_OPTIONS, "partitions", "rows", "seed")),
    "alerts": (raise_alerts, (*_CONSUMER_OPTIONS, *_ALERT_OPTIONS)),
    "history": (load_history, _CONSUMER_OPTIONS),
    "report": (refresh_report, ("out", *_JDBC_OPTIONS, "as-of")),
    "system": (
        run_system,
        (
            *_CONSUMER_OPTIONS,
            *_ALERT_OPTIONS,
            *_JDBC_OPTIONS,
            "refresh-seconds",
            "as-of",
        ),
    ),
    "show-alerts": (show_alerts, ("out", "id", "as-of", "show")),
    "show-history": (show_history, ("out", "id", "show")),
    "show-report": (show_report, ("out", *_JDBC_OPTIONS, "show")),
    "sql": (run_sql, ("out", "show")),
    "compact": (compact, ("out", "as-of")),
    "job": (run_job, ("data", "out", "show")),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            env_value = os.environ.get("TILLSTREAM_" + option.upper().replace("-", "_"))
            overrides = (
                {} if env_value is None else {"default": env_value, "required": False}
            )
            subparser.add_argument(f"--{option}", **(OPTIONS[option] | overrides))
    subparsers.choices["sql"].add_argument("query", help="in Spark SQL")
    job_parser = subparsers.choices["job"]
    job_parser.add_argument(
        "name",
        choices=catalog.discover_jobs(),
        metavar="NAME",
        help="see the command 'jobs'",
    )
    job_parser.add_argument(
        "settings", nargs="*", type=_parse_setting, metavar="SETTING=VALUE"
    )
    subparsers.add_parser("jobs", help="List the jobs with their settings.")
    return parser


def list_jobs() -> None:
    for name, job in catalog.discover_jobs().items():
        settings = (f"{key}={value}" for key, value in catalog.settings(name).items())
        print(name, *settings)
        print("   ", job.__doc__.splitlines()[0])


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        list_jobs()
        return
    if args.command == "job":
        unknown_settings = (
            dict(args.settings).keys() - catalog.settings(args.name).keys()
        )
        if unknown_settings:
            parser.error(
                f"{args.name} has no setting {', '.join(sorted(unknown_settings))}"
            )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = build_session()
    with _graceful_shutdown(spark):
        args.run(spark, args)


@contextmanager
def _graceful_shutdown(spark: SparkSession) -> Iterator[None]:
    """Stop streaming queries gracefully on Ctrl+C. They resume from their checkpoints on restart."""
    previous_handler = signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        yield
    except KeyboardInterrupt:
        for query in spark.streams.active:
            query.stop()
        raise SystemExit("Stopped.") from None
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _publish(
    spark: SparkSession, args: Args, transactions: DataFrame, checkpoint_name: str
) -> None:
    topic = open_topic(spark, args.topic, args.partitions)
    sent_count = publish(
        transactions,
        topic,
        Workspace(spark, args.out).checkpoint(checkpoint_name),
        args.every,
    )
    print(f"{sent_count} messages sent")


def _build_system(spark: SparkSession, args: Args, **settings) -> System:
    return System(
        open_topic(spark, args.topic),
        Workspace(spark, args.out),
        threshold=args.threshold,
        ttl_seconds=args.ttl_seconds,
        every=args.every,
        wall_clock=args.alert_clock == "wall",
        expire=True,
        starts=_load_starting_offsets(spark, args),
        **settings,
    )


def _load_starting_offsets(spark: SparkSession, args: Args) -> dict[str, DataFrame]:
    if not args.commits:
        return {}
    commits = tables.read_parquet(spark, args.commits, schemas.COMMITS_SCHEMA)
    groups = {"alerts": args.alerts_group, "history": args.history_group}
    return {
        consumer: positions.get_committed_offsets(commits, group)
        for consumer, group in groups.items()
    }


def _open_report_table(spark: SparkSession, args: Args) -> ReportTable:
    if not args.jdbc_url:
        return Workspace(spark, args.out).report
    env_vars = {"user": "TILLSTREAM_JDBC_USER", "password": "TILLSTREAM_JDBC_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return JdbcReport(spark, args.jdbc_url, args.jdbc_table, credentials)
