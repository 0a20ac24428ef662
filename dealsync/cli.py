"""The command line: one subcommand per job.

``--data`` is a folder of input tables, which is only read. ``--state`` is where the jobs keep the
sheet, the mark, the staging table and the audit from run to run.

The commands that follow a feed are streams. Each takes the files that have landed since its last
run and ends, or with ``--every`` keeps polling.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealsync.jobs.change_log import write_change_log
from dealsync.jobs.delivery import Courier, Pacing
from dealsync.jobs.grid_sync import GridTargets, sync_grids
from dealsync.jobs.incremental_sync import run_incremental_sync
from dealsync.jobs.normalize import OutputNames, normalize_files
from dealsync.jobs.publish import (
    BATCH_ROWS,
    export_sheet,
    read_edited_export,
    write_batches,
)
from dealsync.jobs.range_sync import sync_range
from dealsync.jobs.record_sync import StoredState, sync_records, build_table_extractors
from dealsync.jobs.sheet_edits import merge_edits
from dealsync.jobs.sheet_sync import SyncOptions
from dealsync.jobs.staging_load import load_history
from dealsync.plans.audit_log import ERROR
from dealsync.plans.completeness import missed_deals
from dealsync.schema import SchemaError
from dealsync.session import build_session, ensure_repeatable_read
from dealsync.sinks.endpoint import HttpSink
from dealsync.sinks.outbox import Outbox
from dealsync.sinks.stored import JournaledSink
from dealsync.sources import branches
from dealsync.sources.delimited import read_folder, stream_folder
from dealsync.sources.tables import read_raw_table, read_table, stream_table
from dealsync.storage.audit_store import Audits
from dealsync.storage.exports import write_csv, write_json
from dealsync.storage.recorder import RunReport
from dealsync.storage.staging import (
    CatalogStagingTable,
    JdbcStagingTable,
    FolderStagingTable,
    Staging,
)
from dealsync.storage.store import Table, TableStore
from dealsync.storage.target import HighWaterMark, SheetTarget
from dealsync.streaming.audit import RUN_COUNTS_TABLE, follow_runs
from dealsync.streaming.feed import (
    CHANGE_LOG_TABLE,
    STAGE_COUNTS_TABLE,
    count_stages,
    log_changes,
)
from dealsync.streaming.intake import (
    HISTORY_TABLE,
    LEDGER_TABLE,
    QUARANTINE_TABLE,
    take_in_exports,
)
from dealsync.streaming.sync import (
    LATEST_DEALS_TABLE,
    SKIPPED_ROWS_TABLE,
    sync_staging_feed,
    track_branch_rows,
)

_INTERVAL = {
    "metavar": "INTERVAL",
    "help": "keep polling at this interval, such as '5 minutes'",
}


class Commands:
    """The subcommands; each method's docstring is its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def sync(self) -> RunReport:
        """Upsert the branches' deals of a date range into the sheet."""
        args = self.args
        options = SyncOptions(args.start_date, args.end_date, dry_run=args.dry_run)
        audit = self._audits().production
        done = sync_range(
            self._catalog(), self._views(), self._target(), audit, options
        )
        if args.batches and done.plan:
            write_batches(done.plan, args.batches, args.batch_size)
        return done.report

    def deliver(self) -> RunReport:
        """Sync a date range in acknowledged batches, after those that an earlier run left open."""
        courier = self._courier()
        if self.args.abandon:
            with courier.target.exclusively():
                courier.outbox.abandon()
        options = SyncOptions(self.args.start_date, self.args.end_date)
        return courier.sync_range(self._catalog(), self._views(), options).report

    def resume_delivery(self) -> RunReport:
        """Send the batches that a failed delivery left open, without reading any branch."""
        return self._courier().resume()

    def missed_deals(self) -> None:
        """Write the deals with rows that a sync of the date range would pass over."""
        dates = branches.DateRange.until_today(self.args.start_date, self.args.end_date)
        history = branches.extract(self._views(), self._catalog())
        write_csv(missed_deals(history, self._target().read(), dates), self.args.output)

    def sync_grids(self) -> None:
        """Upsert the branches' deals into the sheets that are kept as raw grids."""
        sheets = read_table(self.spark, self.args.data, "grid_sheets")
        targets = GridTargets(
            self.spark, f"{self.args.state}/grids", self._if_given("grid_rows")
        )
        rows = branches.extract(self._views(), self._catalog())
        if refused := sync_grids(sheets, rows, targets, self._audits().production):
            raise SchemaError(
                f"{refused} sheets have wrong headers; the audit names them"
            )

    def sync_staging(self) -> RunReport:
        """Upsert the staging rows above the high-water mark into the sheet; audited as TEST."""
        mark = HighWaterMark(self.spark, f"{self.args.state}/mark")
        options = SyncOptions(
            reset_mark=self.args.reset_mark, dry_run=self.args.dry_run
        )
        audit = self._audits().test
        given = self._given_staging()
        staging = self._staging_table() if given is None else given
        return run_incremental_sync(
            staging, self._target(), mark, audit, options
        ).report

    def sync_records(self) -> RunReport:
        """Merge generic records into their state; always dry outside the environment PROD."""
        args = self.args
        extractors = build_table_extractors(
            read_table(self.spark, args.data, "prospect_records")
        )
        state = StoredState(
            self.spark, f"{args.state}/records", self._if_given("prospect_state")
        )
        done = sync_records(
            extractors, state, self._audits(), args.environment, args.dry_run
        )
        return done.report

    def normalize(self) -> None:
        """Turn a folder of raw exports into a history, a quarantine and a report."""
        args = self.args
        names = OutputNames(args.history_name, args.rejected_name, args.report_name)
        normalize_files(read_folder(self.spark, args.input), args.output, names)

    def load_history(self) -> None:
        """Load a folder of history files into the staging table, and report on it."""
        args = self.args
        files = read_folder(self.spark, args.input)
        load_history(
            files, self._staging_table(), args.output, args.reset, detect_utf8=True
        )

    def resume_load(self) -> None:
        """Finish a load of the staging table that died, without reading its files again."""
        print(
            "The load is finished"
            if self._staging_table().resume()
            else "No load is unfinished"
        )

    def check_staging(self) -> None:
        """Print the staging table's columns and its number of rows; fail if it is missing."""
        print(facts := self._staging_table().describe())
        if facts.warning:
            print(facts.warning)

    def reset_staging(self) -> None:
        """Empty the staging table, or create it. The mark and the sheet stay as they are."""
        self._staging_table().reset()

    def change_log(self) -> None:
        """Write what each staging row of the finished loads should do to the sheet."""
        given = self._given_staging()
        rows = (
            ensure_repeatable_read(self._staging_table().read_complete())
            if given is None
            else given
        )
        write_change_log(rows, self.args.output)

    def export(self) -> None:
        """Write the sheet as CSV under its visible header."""
        export_sheet(self._target().read(), self.args.output)

    def import_sheet(self) -> None:
        """Merge an export that its users have edited into the sheet; no deal is lost."""
        merged = merge_edits(
            read_edited_export(self.spark, self.args.input), self._target()
        )
        if merged.refused_copies:
            raise SchemaError(
                "the export wasn't taken in, since its header was changed"
            )

    def compact_audit(self) -> None:
        """Write each table of the production audit as one folder."""
        Audits(self.spark, f"{self.args.state}/audit").production.compact()

    def follow_staging(self) -> None:
        """Upsert staging rows into the sheet as they land; each batch is audited as TEST."""
        start = partial(
            sync_staging_feed, target=self._target(), audit=self._audits().test
        )
        self._follow("staging", self._feed("staging_operations"), start)

    def follow_changes(self) -> None:
        """Log how each landing staging row differs from the last version of its deal."""
        self._follow(
            "changes", self._feed("staging_operations"), log_changes, CHANGE_LOG_TABLE
        )

    def follow_stages(self) -> None:
        """Keep count of the versions seen in each stage, and of the deals that now stand there."""
        self._follow(
            "stages", self._feed("staging_operations"), count_stages, STAGE_COUNTS_TABLE
        )

    def follow_branches(self) -> None:
        """Keep each deal's latest row as branch rows land, however late or often."""
        start = partial(track_branch_rows, sources=self._catalog())
        self._follow(
            "branches",
            self._feed("branch_operations"),
            start,
            LATEST_DEALS_TABLE,
            SKIPPED_ROWS_TABLE,
        )

    def follow_audit(self) -> None:
        """Keep each run's counts and state as its audit calls land."""
        self._follow("audit", self._feed("audit_calls"), follow_runs, RUN_COUNTS_TABLE)

    def follow_exports(self) -> None:
        """Normalise the raw exports that land in a folder, each once."""
        files = stream_folder(self.spark, self.args.input)
        self._follow(
            "exports",
            files,
            take_in_exports,
            HISTORY_TABLE,
            QUARANTINE_TABLE,
            LEDGER_TABLE,
        )

    def _follow(
        self,
        name: str,
        feed: DataFrame,
        start: Callable[..., StreamingQuery],
        *results: Table,
    ) -> None:
        """Run a stream under a lease, so that a scheduler can't start it beside itself."""
        store = TableStore(self.spark, f"{self.args.state}/streams/{name}")
        with store.exclusively():
            query = start(feed, store=store, every=self.args.every)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        if self.args.output:
            for table in results:
                write_json(store.read(table), f"{self.args.output}/{table.name}")

    def _feed(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.args.data, table)

    def _catalog(self) -> list[branches.BranchSource]:
        return branches.load_catalog(
            read_table(self.spark, self.args.data, "branch_sources")
        )

    def _views(self) -> branches.ViewReader:
        if self.args.jdbc_hosts:
            hosts = json.loads(self.args.jdbc_hosts.read_text())
            return branches.make_jdbc_view_reader(
                self.spark, {int(group): hosts[group] for group in hosts}
            )
        if self.args.view_folder:
            return branches.make_parquet_view_reader(self.spark, self.args.view_folder)
        return branches.make_table_view_reader(
            read_table(self.spark, self.args.data, "branch_operations")
        )

    def _courier(self) -> Courier:
        args, target = self.args, self._target()
        headers = json.loads(args.headers.read_text()) if args.headers else {}
        sink = JournaledSink(
            target, HttpSink(args.url, headers).send if args.url else None
        )
        outbox = Outbox(self.spark, f"{args.state}/outbox")
        pacing = Pacing(args.batch_size, args.pause)
        return Courier(target, sink, outbox, self._audits().production, pacing)

    def _given_staging(self) -> DataFrame | None:
        is_named = self.args.staging_table or self.args.staging_jdbc
        return None if is_named else self._if_given("staging_operations")

    def _staging_table(self) -> Staging:
        args = self.args
        path = f"{self.args.state}/staging"
        if args.staging_jdbc:
            return JdbcStagingTable(
                self.spark, path, json.loads(args.staging_jdbc.read_text())
            )
        if args.staging_table:
            return CatalogStagingTable(
                self.spark, f"{path}-{args.staging_table}", args.staging_table
            )
        return FolderStagingTable(self.spark, path)

    def _target(self) -> SheetTarget:
        return SheetTarget(
            self.spark, f"{self.args.state}/target", self._if_given("target_sheet")
        )

    def _audits(self) -> Audits:
        return Audits(
            self.spark, f"{self.args.state}/audit", self._if_given("audit_processes")
        )

    def _if_given(self, table: str) -> DataFrame | None:
        try:
            return (
                read_raw_table(self.spark, self.args.data, table)
                if self.args.data
                else None
            )
        except FileNotFoundError:
            return None


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealsync", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable[[Commands], object], *folders: str
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        sub = subcommands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        sub.set_defaults(method=method)
        for folder in folders:
            sub.add_argument(folder, required=True, metavar="FOLDER")
        return sub

    sync = command(Commands.sync, "--data", "--state")
    sync.add_argument(
        "--batches", metavar="FOLDER", help="also write the changes as batches"
    )

    deliver = command(Commands.deliver, "--data", "--state")
    deliver.add_argument(
        "--abandon", action="store_true", help="give up the open batches first"
    )
    resume = command(Commands.resume_delivery, "--state")
    resume.set_defaults(batch_size=BATCH_ROWS)
    missed = command(Commands.missed_deals, "--data", "--state", "--output")

    for sub in (sync, deliver, missed):
        sub.add_argument("--start-date", metavar="YYYYMMDD", help="default: today")
        sub.add_argument("--end-date", metavar="YYYYMMDD", help="default: today")
    for sub in (sync, deliver):
        sub.add_argument("--batch-size", type=_positive, default=BATCH_ROWS)
    for sub in (deliver, resume):
        sub.add_argument("--url", help="post each batch there before it is stored")
        sub.add_argument(
            "--headers", type=Path, help="JSON of the HTTP headers to send"
        )
        sub.add_argument(
            "--pause", type=float, default=Pacing.pause_seconds, metavar="SECONDS"
        )
    for sub in (
        sync,
        deliver,
        missed,
        command(Commands.sync_grids, "--data", "--state"),
    ):
        views = sub.add_mutually_exclusive_group()
        views.add_argument(
            "--jdbc-hosts", type=Path, help="JSON of JDBC options per host group"
        )
        views.add_argument(
            "--view-folder", help="read the views from <folder>/<database>/<view>"
        )

    staged = command(Commands.sync_staging, "--state")
    staged.add_argument(
        "--reset-mark", action="store_true", help="read the feed from its start"
    )

    records = command(Commands.sync_records, "--data", "--state")
    records.add_argument("--environment", help="default: TEST")

    normalize = command(Commands.normalize, "--input", "--output")
    for name, default in vars(OutputNames()).items():
        normalize.add_argument(f"--{name}-name", default=default)

    history = command(Commands.load_history, "--input", "--state", "--output")
    history.add_argument(
        "--reset", action="store_true", help="empty the staging table first"
    )

    change_log = command(Commands.change_log, "--state", "--output")
    export = command(Commands.export, "--state", "--output")
    edits = command(Commands.import_sheet, "--input", "--state")
    command(Commands.compact_audit, "--state")

    live_sync = command(Commands.follow_staging, "--data", "--state")
    live_sync.add_argument("--every", **_INTERVAL)
    live_sync.set_defaults(output=None)
    for job, source in (
        (Commands.follow_changes, "--data"),
        (Commands.follow_stages, "--data"),
        (Commands.follow_branches, "--data"),
        (Commands.follow_audit, "--data"),
        (Commands.follow_exports, "--input"),
    ):
        ending = command(job, source, "--state").add_mutually_exclusive_group()
        ending.add_argument("--every", **_INTERVAL)
        ending.add_argument(
            "--output", metavar="FOLDER", help="write its tables there as JSON"
        )

    upkeep = [
        command(job, "--state")
        for job in (
            Commands.resume_load,
            Commands.check_staging,
            Commands.reset_staging,
        )
    ]
    for sub in (staged, history, change_log, *upkeep):
        place = sub.add_mutually_exclusive_group()
        place.add_argument(
            "--staging-table", metavar="NAME", help="a table of Spark's catalog"
        )
        place.add_argument(
            "--staging-jdbc", type=Path, help="JSON of JDBC options, with dbtable"
        )
    for sub in (sync, staged, records):
        sub.add_argument(
            "--dry-run", action="store_true", help="store nothing but the audit"
        )
    for sub in (staged, change_log, export, edits, resume):
        sub.add_argument("--data", metavar="FOLDER")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command; the exit status is 1 if its audit ends in the state ERROR."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealsync").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    report = args.method(Commands(spark, args))
    return int(report is not None and report.state == ERROR)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)
