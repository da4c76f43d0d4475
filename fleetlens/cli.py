"""The command line: one command for each job that an operator schedules or starts by hand."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.times import as_utc, scoring_start, training_start
from fleetlens.operators.hosts import filter_heartbeats
from fleetlens.plans import (
    analysis,
    ingestion,
    reconciliation,
    refinement,
    rescoring,
    retention,
    scoring,
    training,
    transfer,
)
from fleetlens.policy import ForestParams
from fleetlens.reports import charts, incidents
from fleetlens.session import build_session
from fleetlens.sources import schemas
from fleetlens.sources.documents import (
    DocumentStore,
    correction_table,
    quarantine_table,
    read_documents,
)
from fleetlens.sources.place import Place
from fleetlens.sources.plain_alerts import PlainAlertTable
from fleetlens.sources.scores import ScoreExport
from fleetlens.sources.stores import Stores
from fleetlens.sources.table import Table
from fleetlens.streaming.runner import Runner, read_stream
from fleetlens.streaming.scoring import close_open_minutes, stream_scores

log = logging.getLogger(__name__)

_PLACE_HELP = """A PLACE is a Parquet folder, or JSON like {"path": "/out", "format": "csv", "options":
{"sep": ";"}}. Leave out the path for a connector whose options name the table. @FILE reads the JSON
from a file, which keeps passwords off the command line."""


class Commands:
    """The commands, with what they share: the session, the clock, the documents and the stores."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self._spark, self._args = spark, args
        self._stores = Stores.under(
            spark, args.root, dict(args.alert_store), args.scores
        )
        self._source = args.documents or Place(f"{args.root}/documents")
        self._params = ForestParams(n_trees=args.trees, seed=args.seed)
        self._indices = DocumentStore(spark, self._source)
        self._corrections = correction_table(spark, f"{args.root}/corrections")

    def _now(self) -> datetime:
        return self._args.now or datetime.now(timezone.utc)

    def _documents(self, day: date | None = None) -> DataFrame:
        return read_documents(self._spark, self._source, day)

    def _tables(self) -> dict[str, Table]:
        own = {"documents": self._indices.table, "corrections": self._corrections}
        in_files = {name: table for name, table in own.items() if table.editions}
        return in_files | self._stores.tables()

    def ingest(self) -> None:
        """Load feed lines into the daily indices. Changes to stored documents wait for merge."""
        lines = self._spark.read.schema(schemas.FEED).parquet(self._args.feed)
        quarantine = quarantine_table(self._spark, f"{self._args.root}/quarantine")
        ingestion.ingest_feed(lines, self._indices, quarantine, self._corrections)

    def merge(self) -> None:
        """Upsert the waiting corrections, and any feed's valid lines, into the daily indices."""

        def rescore(delivered: DataFrame) -> None:
            stores, today = self._stores, self._now().date()
            changes = rescoring.rescore_changed_minutes(
                delivered,
                self._indices.read(),
                stores.models.versions(),
                stores.scores,
                today,
            )
            log.info(
                "score documents: %s", dict(changes.groupBy("change").count().collect())
            )

        if self._args.feed:
            lines = self._spark.read.schema(schemas.FEED).parquet(self._args.feed)
            ingestion.enqueue_corrections(lines, self._corrections)
        prepare = rescore if self._args.rescore else None
        ingestion.merge_corrections(self._corrections, self._indices, prepare)

    def train(self) -> None:
        """Purge old alerts and train the active hosts on the last 30 days."""
        run = training.train_fleet(
            self._documents(),
            self._stores,
            self._now(),
            self._params,
            self._args.full_retention,
        )
        log.info(
            "training run: %s", dict(run.report.groupBy("outcome").count().collect())
        )
        if self._args.report:
            run.report.write.parquet(self._args.report)

    def resume(self) -> None:
        """Fit the models that an earlier training run did not deliver."""
        final = training.resume_training(
            self._documents(),
            self._stores.models,
            self._args.run_start,
            self._now(),
            self._params,
        )
        log.info("models: %s", dict(final.groupBy("action").count().collect()))

    def recalibrate(self) -> None:
        """Reset the models' offsets from the last 30 days without regrowing trees."""
        reset = refinement.recalibrate_offsets(
            self._documents(), self._stores.models, self._now()
        )
        log.info("reset %d offsets", reset.count())

    def score(self) -> None:
        """Score the last five minutes, store score documents and raise alerts."""
        run = scoring.score_fleet(self._documents(), self._stores, self._now())
        if self._args.report:
            run.report.write.parquet(self._args.report)

    def deliver(self) -> None:
        """Send the last five minutes' alerts to existing tables that have no sample key."""
        now = self._now()
        receipts = f"{self._args.root}/receipts"
        alerts = scoring.recent_alerts(
            self._documents(), self._stores.models.versions(), now
        ).rows
        transfer.deliver_plain_alerts(alerts, dict(self._args.targets), now, receipts)

    def catch_up(self) -> None:
        """Add the score documents that the last 30 days are missing."""
        added = scoring.catch_up_scores(self._documents(), self._stores, self._now())
        log.info("added %d score documents", added.count())

    def monitor(self) -> None:
        """Score the documents that arrive in a folder, until stopped or drained."""

        def listed_hosts() -> DataFrame:
            # Just after midnight yesterday's list still counts, while today's fills up.
            moments = {
                when.date(): when for when in (scoring_start(self._now()), self._now())
            }
            lists = (
                filter_heartbeats(self._documents(day), when)
                for day, when in moments.items()
            )
            return reduce(DataFrame.unionByName, lists)

        arrivals = read_stream(self._spark, self._args.inbox, schemas.DOCUMENTS)
        runner = Runner(f"{self._args.root}/monitor", drain=self._args.drain)
        sinks = {
            name: PlainAlertTable(
                self._spark, place, f"{self._args.root}/monitor_receipts/{name}"
            )
            for name, place in self._args.plain_table
        }
        stream_scores(
            arrivals, runner, listed_hosts, self._stores, sinks
        ).awaitTermination()
        if runner.drain:
            close_open_minutes(runner, listed_hosts, self._stores, sinks)

    def dashboard(self) -> None:
        """Write one host's stored scores and anomalies, by default of the last 30 days."""
        host = self._args.host
        start = self._args.start or training_start(self._now())
        stored = self._stores.scores.read(start, host)
        charts.score_history(stored, host, start, self._now()).write.parquet(
            self._args.out
        )

    def similar(self) -> None:
        """Write the three most similar earlier incidents of each one in the stored documents."""
        found = incidents.find_incidents(
            self._documents(), self._stores.models.versions()
        )
        incidents.similar_incidents(found).write.parquet(self._args.out)

    def analyze(self) -> None:
        """Fit and score named hosts in-sample, and write the tables behind their charts."""
        hosts, out = self._args.hosts, self._args.out
        chart = analysis.analyze_hosts(
            self._documents(), hosts, self._now(), self._params
        )
        for table in (chart.lines, chart.points, chart.counts, chart.views):
            table().write.parquet(f"{out}/{table.__name__}")

    def export(self) -> None:
        """Publish the score documents of all or some run days as JSON in daily folders."""
        documents = self._stores.scores.table.read(self._args.day)
        ScoreExport(self._spark, self._args.out).publish(documents)

    def transfer(self) -> None:
        """Hand all metric and score documents to outside storage; fail if any come back changed."""
        tables = [
            (self._documents(), schemas.DOCUMENTS, self._args.metrics_to),
            (self._stores.scores.read(), schemas.SCORE_DOCUMENTS, self._args.scores_to),
        ]
        if sum(transfer.transfer_table(*table).differences.count() for table in tables):
            raise SystemExit("what was read back differs from what was written")

    def tidy(self) -> None:
        """Apply retention to all stores, compact the scores, and repair the alert stores."""
        retention.apply_retention(self._stores, self._now())
        self._stores.scores.compact()
        first, *others = self._stores.alerts.values()
        # On the way out the first store gathers every alert; on the way back it passes them on.
        for other in [*others, *others[:-1]]:
            reconciliation.repair_alert_stores(first, other)

    def adopt(self) -> None:
        """Give the stores that other tools have laid out a new edition in the jobs' own layout."""
        scores = self._stores.scores
        for name, table in self._tables().items():
            (scores if name == "scores" else table).adopt()

    def locate(self) -> None:
        """Print the folder of each store's current edition, and point any views at them."""
        for name, table in self._tables().items():
            print(name, table.path)
            if self._args.views and table.partitions():
                table.expose(f"{self._args.views}.{name}")

    def expired(self) -> None:
        """Print the superseded and abandoned editions of the stores, for housekeeping to remove."""
        for table in filter(
            None, [*self._tables().values(), self._stores.scores.ahead]
        ):
            for folder in table.editions.superseded() + table.editions.abandoned():
                print(folder)


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _place(text: str) -> Place:
    text = Path(text[1:]).read_text().strip() if text.startswith("@") else text
    if text.startswith("jdbc:"):
        return Place(None, "jdbc", {"url": text, "dbtable": "alerts"})
    return (
        Place(**{"path": None, **json.loads(text)})
        if text.startswith("{")
        else Place(text)
    )


def _named_place(text: str) -> tuple[str, Place]:
    name, place = text.split("=", 1)
    return name, _place(place)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--root", required=True, help="folder of the stores")
    shared.add_argument(
        "--documents", type=_place, metavar="PLACE", help="default: ROOT/documents"
    )
    shared.add_argument(
        "--scores", type=_place, metavar="PLACE", help="default: ROOT/scores"
    )
    named = {
        "action": "append",
        "default": [],
        "type": _named_place,
        "metavar": "NAME=PLACE",
    }
    shared.add_argument(
        "--alert-store",
        **named,
        help="repeat it for each store (default: two folders in ROOT)",
    )
    shared.add_argument(
        "--now", type=_time, help="ISO time to run as of (default: the clock)"
    )
    shared.add_argument("--seed", type=int, default=ForestParams.seed)
    shared.add_argument("--trees", type=int, default=ForestParams.n_trees)

    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Commands], None]) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = choices.add_parser(
            name, parents=[shared], help=run.__doc__, epilog=_PLACE_HELP
        )
        added.set_defaults(run=run)
        return added

    command(Commands.ingest).add_argument("feed", help="Parquet table of feed lines")
    merge = command(Commands.merge)
    merge.add_argument("feed", nargs="?", help="Parquet table of feed lines")
    merge.add_argument(
        "--rescore", action="store_true", help="revise the score history to match"
    )
    train = command(Commands.train)
    train.add_argument("--report", help="new folder for the outcome of each host")
    train.add_argument(
        "--full-retention",
        action="store_true",
        help="also drop old scores and replaced models",
    )
    command(Commands.resume).add_argument(
        "run_start", type=_time, help="when that run began"
    )
    command(Commands.recalibrate)
    command(Commands.score).add_argument(
        "--report", help="new folder for the outcome of each host"
    )
    deliver = command(Commands.deliver)
    deliver.add_argument("targets", nargs="+", type=_named_place, metavar="NAME=PLACE")
    command(Commands.catch_up)
    monitor = command(Commands.monitor)
    monitor.add_argument(
        "inbox", help="folder in which Parquet files of documents arrive"
    )
    monitor.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )
    monitor.add_argument(
        "--plain-table", **named, help="send alerts to these five-column tables instead"
    )
    dashboard = command(Commands.dashboard)
    dashboard.add_argument("host")
    dashboard.add_argument("--start", type=_time, help="ISO time")
    dashboard.add_argument("--out", required=True, help="new folder for the table")
    command(Commands.similar).add_argument(
        "--out", required=True, help="new folder for the table"
    )
    analyze = command(Commands.analyze)
    analyze.add_argument("hosts", nargs="+")
    analyze.add_argument("--out", required=True, help="new folder for the chart tables")
    export = command(Commands.export)
    export.add_argument("out", help="folder of the export")
    export.add_argument(
        "--day", action="append", help="ISO date; repeat it for several"
    )
    handover = command(Commands.transfer)
    handover.add_argument(
        "metrics_to", type=_place, help="new PLACE for the metric documents"
    )
    handover.add_argument(
        "scores_to", type=_place, help="new PLACE for the score documents"
    )
    command(Commands.tidy)
    command(Commands.adopt)
    command(Commands.locate).add_argument(
        "--views", help="catalog database to keep views in"
    )
    command(Commands.expired)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    args.run(Commands(build_session(), args))
