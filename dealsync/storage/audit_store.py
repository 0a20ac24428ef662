"""Storage for the audit tables: processes, runs and run detail blocks."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from dealsync.functions.dates import BUSINESS_TIMEZONE, format_business_time
from dealsync.operators.numbering import number_rows
from dealsync.plans import audit_detail, audit_log, processes
from dealsync.schema import INPUT_SCHEMAS
from dealsync.session import checkpoint, run_concurrently, create_small_df
from dealsync.storage.recorder import RunRecorder
from dealsync.storage.store import Table, TableStore, TableWrite

log = logging.getLogger(__name__)

# Many jobs share the audit tables, so writers wait for the lock instead of failing immediately.
LOCK_TIMEOUT_SECONDS = 3600.0

PRODUCTION, TEST = "PROD", "TEST"

_PROCESSES_TABLE = Table("procesos", INPUT_SCHEMAS["audit_processes"])
_RUNS_TABLE = Table(
    "ejecucion",
    "run_id bigint, id_ejecucion bigint, id_proceso bigint, fecha_inicio string, "
    "fecha_fin string, resumen string, estado string",
    sorted_by="run_id",
)
_LAST_RUN_TABLE = Table("last_run", "id_ejecucion bigint")
_LOG_BLOCKS_TABLE = Table(
    "log_procesos", "id_ejecucion bigint, orden_bloque int, detalle string"
)
_UNRESOLVED_TABLE = Table(
    "unresolved", "run_id bigint, process_name string", sorted_by="run_id"
)


class AuditStore:
    """Persists each run exactly once, atomically with its detail blocks and any new process.

    ``registry`` seeds the processes table before the first write. Timestamps are written in the
    time zone ``zone``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        registry: DataFrame | None = None,
        block_chars: int = audit_detail.BLOCK_CHARS,
        zone: str = BUSINESS_TIMEZONE,
    ) -> None:
        audit_detail.validate_block_limit(block_chars)
        self.spark = spark
        self._store = TableStore(spark, path)
        self._processes = replace(_PROCESSES_TABLE, origin=registry)
        self._block_chars = block_chars
        self._zone = zone

    def processes(self) -> DataFrame:
        return self._store.read(self._processes)

    def runs(self) -> DataFrame:
        """Return one row per run with its process, local start and end times, summary and state."""
        return self._store.read(_RUNS_TABLE)

    def blocks(self) -> DataFrame:
        """Return the detail blocks of the runs whose detail was retained."""
        return self._store.read(_LOG_BLOCKS_TABLE)

    def unresolved(self) -> DataFrame:
        """Return the runs that were rejected because their process is unknown."""
        return self._store.read(_UNRESOLVED_TABLE)

    def runs_with_block_counts(self) -> DataFrame:
        runs = self.runs()
        block_counts = (
            self.blocks().groupBy("id_ejecucion").agg(count("*").alias("n_blocks"))
        )
        joined = runs.join(block_counts, "id_ejecucion", "left").fillna(0, ["n_blocks"])
        return joined.select(*runs.columns, "n_blocks")

    def register_processes(self, runs: DataFrame) -> DataFrame:
        """Register new processes where allowed and return ``runs`` with process ids resolved."""
        with self._store.exclusively(LOCK_TIMEOUT_SECONDS):
            resolved, registry_write = self._resolve(runs)
            self._store.commit(registry_write)
        return resolved

    def persist(self, runs: DataFrame, calls: DataFrame) -> None:
        """Persist the audit records for a batch of runs, skipping runs already processed."""
        with self._store.exclusively(LOCK_TIMEOUT_SECONDS):
            stored_ids, rejected_ids = (
                self._store.look_up(table, runs.select("run_id")).select("run_id")
                for table in (_RUNS_TABLE, _UNRESOLVED_TABLE)
            )
            (resolved, registry_write), hot_keys, last_id = run_concurrently(
                self.spark,
                lambda: self._resolve(
                    runs.join(stored_ids.union(rejected_ids), "run_id", "left_anti")
                ),
                lambda: audit_log.find_hot_runs(calls),
                self._last_id,
            )
            is_unresolved = col("resolution") == processes.UNRESOLVED
            unresolved_runs = resolved.where(is_unresolved).select(
                "run_id", "process_name"
            )
            outcomes = checkpoint(
                audit_log.summarize_runs(
                    resolved.where(~is_unresolved), calls, hot_keys
                )
            )
            outcomes = number_rows(
                outcomes, ["run_id"], "id_ejecucion", start=last_id + 1
            )

            detailed_runs = outcomes.where("keep_detail")
            entries = audit_detail.build_run_entries(
                detailed_runs, calls, hot_keys, self._zone
            )
            blocks = audit_detail.blocks(entries, hot_keys, self._block_chars)
            new_last_id = coalesce(F.max("id_ejecucion"), lit(last_id)).alias(
                "id_ejecucion"
            )
            self._store.commit(
                registry_write,
                self._append_runs(outcomes),
                self._store.replace(_LAST_RUN_TABLE, outcomes.agg(new_last_id)),
                self._append_blocks(
                    hot_keys.join(
                        blocks, detailed_runs.select("run_id", "id_ejecucion")
                    )
                ),
                self._store.append(_UNRESOLVED_TABLE, unresolved_runs),
            )
        if n_unresolved := self.unresolved().count():
            log.warning(
                "%d runs have no known process and are not stored", n_unresolved
            )

    def retry_unresolved(self) -> None:
        """Clear the unresolved table so that the next ``persist`` can retry those runs."""
        with self._store.exclusively(LOCK_TIMEOUT_SECONDS):
            self._store.commit(self._store.replace(_UNRESOLVED_TABLE))

    def persist_run(
        self, run: RunRecorder, process_id: int | None = None, may_register: bool = True
    ) -> int:
        """Idempotently persist one finished run and return its ``id_ejecucion``.

        Uses ``process_id`` if given, otherwise looks up the process by name. An unknown process is
        registered, or raises ``LookupError`` if ``may_register`` is false.
        """
        report = run.report()
        with self._store.exclusively(LOCK_TIMEOUT_SECONDS):
            stored_id, last_id, (process_id, new_processes) = run_concurrently(
                self.spark,
                partial(self._stored_id, run.run_id),
                self._last_id,
                partial(self._process_for, run, process_id, may_register),
            )
            if stored_id is not None:
                return stored_id

            execution_id = last_id + 1
            ids = {
                "run_id": run.run_id,
                "id_ejecucion": execution_id,
                "id_proceso": process_id,
            }
            id_columns = {
                name: lit(value).cast("bigint") for name, value in ids.items()
            }
            outcome = report.outcome.withColumns(id_columns)
            writes = [
                self._append_runs(outcome),
                self._store.replace(_LAST_RUN_TABLE, outcome.select("id_ejecucion")),
            ]
            if report.keep_detail:
                entries = audit_log.entries(report.calls)
                entries = audit_detail.add_run_boundary_entries(
                    entries, report.outcome, self._zone
                )
                blocks = audit_detail.blocks(entries, report.hot, self._block_chars)
                writes.append(self._append_blocks(blocks.withColumns(id_columns)))
            if new_processes or not self._store.holds(self._processes):
                new_processes_df = create_small_df(
                    self.spark, new_processes, _PROCESSES_TABLE.schema
                )
                writes.append(self._store.append(self._processes, new_processes_df))
            self._store.commit(*writes)
        return execution_id

    def compact(self) -> None:
        """Compact each table into one folder. Small folders are also merged on write."""
        for table in (
            self._processes,
            _RUNS_TABLE,
            _LOG_BLOCKS_TABLE,
            _UNRESOLVED_TABLE,
        ):
            self._store.compact(table)

    def _process_for(
        self, run: RunRecorder, process_id: int | None, may_register: bool
    ) -> tuple[int, list[dict[str, object]]]:
        """Return the run's process id and the registry row to insert, if the process is new."""
        if process_id is not None:
            return process_id, []
        existing_id = max_id = None
        if self._processes.origin is not None or self._store.holds(self._processes):
            matching_id = when(col("nombre_proceso") == run.process, col("id_proceso"))
            existing_id, max_id = (
                self.processes().agg(F.min(matching_id), F.max("id_proceso")).first()
            )
        if existing_id is not None:
            return existing_id, []
        if not may_register:
            raise LookupError(f"the process {run.process} is not registered")
        new_id = max(max_id or 0, 0) + 1
        row = dict(
            id_proceso=new_id,
            nombre_proceso=run.process,
            descripcion_proceso=run.purpose,
        )
        return new_id, [row]

    def _stored_id(self, run_id: int) -> int | None:
        """Return the run's ``id_ejecucion``, or ``None`` if it has not been persisted."""
        if not self._store.holds(_RUNS_TABLE):
            return None
        lookup_keys = create_small_df(self.spark, [{"run_id": run_id}], "run_id bigint")
        matches = (
            self._store.look_up(_RUNS_TABLE, lookup_keys)
            .where(col("run_id") == run_id)
            .collect()
        )
        return matches[0].id_ejecucion if matches else None

    def _last_id(self) -> int:
        """Return the maximum ``id_ejecucion``, scanning the runs if ``last_run`` is missing."""
        for table in (_LAST_RUN_TABLE, _RUNS_TABLE):
            if self._store.holds(table):
                return (
                    self._store.read(table).agg(F.max("id_ejecucion")).first()[0] or 0
                )
        return 0

    def _resolve(self, runs: DataFrame) -> tuple[DataFrame, TableWrite]:
        registry = self.processes()
        new_processes = processes.build_new_processes(runs, registry)
        registry_write = self._store.append(
            self._processes, new_processes.select(registry.columns)
        )
        return (
            processes.resolve_process_ids(runs, registry, new_processes),
            registry_write,
        )

    def _append_blocks(self, blocks: DataFrame) -> TableWrite:
        return self._store.append(
            _LOG_BLOCKS_TABLE, blocks.select("id_ejecucion", "orden_bloque", "detalle")
        )

    def _append_runs(self, outcomes: DataFrame) -> TableWrite:
        runs = outcomes.select(
            "run_id",
            "id_ejecucion",
            "id_proceso",
            format_business_time("started_at", self._zone).alias("fecha_inicio"),
            format_business_time("ended_at", self._zone).alias("fecha_fin"),
            "resumen",
            "estado",
        )
        return self._store.append(_RUNS_TABLE, runs)


class Audits:
    """Separate production and test audit stores, so test runs never appear in production."""

    def __init__(
        self, spark: SparkSession, path: str, registry: DataFrame | None = None
    ) -> None:
        self.production = AuditStore(spark, path, registry)
        self.test = AuditStore(spark, f"{path.rstrip('/')}-test", registry)

    def of(self, environment: str | None) -> AuditStore:
        """Return the audit store for an environment."""
        return (
            self.production
            if normalize_environment(environment) == PRODUCTION
            else self.test
        )


def normalize_environment(environment: str | None) -> str:
    """Trim and uppercase an environment name, defaulting to TEST if it is missing or blank."""
    return (environment or "").strip().upper() or TEST
