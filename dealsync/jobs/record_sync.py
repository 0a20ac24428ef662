"""Generic extract, transform, plan and apply job that serves as a template for new syncs."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, lit

from dealsync.functions.text import has_content
from dealsync.jobs.auditing import audited_run
from dealsync.operators.numbering import number_rows
from dealsync.plans.audit_log import MANDATORY_METRICS
from dealsync.plans.records import (
    get_latest_planned_records,
    plan_records,
    tidy_records,
)
from dealsync.plans.sync import INSERT, NOOP, UPDATE
from dealsync.schema import INPUT_SCHEMAS
from dealsync.session import checkpoint_with_metrics, run_concurrently, create_small_df
from dealsync.storage.audit_store import PRODUCTION, Audits, normalize_environment
from dealsync.storage.recorder import RunRecorder, RunReport
from dealsync.storage.store import Table, TableStore

PROCESS = "SYNC_PROSPECTOS"
PURPOSE = "Keeps the state of generic records current"

Transformer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Extractor:
    """Extracts one source's records: the rows of ``read()`` that match ``source_name``.

    If ``source_name`` is None, it extracts every source present in those rows.
    """

    source_name: str | None
    read: Callable[[], DataFrame]


class Loader(Protocol):
    """Storage interface for entity state."""

    def exclusively(self) -> AbstractContextManager[None]:
        """Hold an exclusive lock from load to apply to prevent lost updates between runs."""

    def load(self, ids: DataFrame | None = None) -> DataFrame:
        """Return ``entity_id`` and ``payload`` for all entities, or at least those in ``ids``."""

    def apply(self, entities: DataFrame) -> None:
        """Upsert the new ``payload`` of the given entities."""


class StoredState:
    """Loader that stores state in a directory, using ``origin`` as the initial state."""

    def __init__(
        self, spark: SparkSession, path: str, origin: DataFrame | None = None
    ) -> None:
        self._store = TableStore(spark, path)
        self._table = Table(
            "state", INPUT_SCHEMAS["prospect_state"], ("entity_id",), origin
        )

    def exclusively(self) -> AbstractContextManager[None]:
        return self._store.exclusively()

    def load(self, ids: DataFrame | None = None) -> DataFrame:
        if ids is None or not self._store.is_indexed(self._table):
            return self._store.read(self._table)
        return self._store.look_up(self._table, ids)

    def apply(self, entities: DataFrame) -> None:
        self._store.commit(self._store.upsert(self._table, entities))


@dataclass(frozen=True)
class RecordSyncResult:
    """Result of a record sync; ``plan`` has one row per record."""

    plan: DataFrame
    metrics: Mapping[str, int]
    report: RunReport


def build_table_extractors(records: DataFrame) -> list[Extractor]:
    """Return extractors that cover every source in ``records``, however many there are."""
    return [Extractor(None, lambda: records)]


def sync_records(
    extractors: Sequence[Extractor],
    loader: Loader,
    audit_stores: Audits,
    environment: str | None = None,
    dry_run: bool = False,
    transformer: Transformer = tidy_records,
    process_name: str = PROCESS,
) -> RecordSyncResult:
    """Apply each entity's latest record to the state, and audit the plan for all records.

    Outside PROD, every run is a dry run regardless of ``dry_run`` and uses the test audit store.
    A dry run ends with a warning. Failures are audited as ERROR and re-raised.
    """
    environment = normalize_environment(environment)
    is_dry_run = dry_run or environment != PRODUCTION
    audit = audit_stores.of(environment)
    with loader.exclusively(), audited_run(audit, process_name, PURPOSE) as run:
        run.metrics.update(dict.fromkeys(MANDATORY_METRICS, 0))
        run.info(
            f"environment={environment}, dry run asked for={dry_run}, dry run={is_dry_run}"
        )
        try:
            records = transformer(_extract_records(audit.spark, extractors, run))
            plan, counts = _materialize_and_count(
                plan_records(records, loader.load(records.select("entity_id")))
            )
            tasks = [lambda: _audit_plan(plan, counts, run)]
            if is_dry_run:
                run.warning("Dry run: the state was not written")
                run.set_metric("warnings", 1)
            else:
                tasks.append(lambda: loader.apply(_get_changed_entities(plan)))
            run_concurrently(audit.spark, *tasks)
        except Exception:
            run.set_metric("errors", 1)
            raise
    return RecordSyncResult(plan, dict(run.metrics), run.report())


def _extract_records(
    spark: SparkSession, extractors: Sequence[Extractor], run: RunRecorder
) -> DataFrame:
    """Union the records of all extractors; those with the same reader share a single scan."""
    names_by_reader = defaultdict(list)
    for extractor in extractors:
        names_by_reader[extractor.read].append(extractor.source_name)
    source_dfs = (
        read() if None in names else read().where(col("source_name").isin(names))
        for read, names in names_by_reader.items()
    )
    empty_df = create_small_df(spark, [], INPUT_SCHEMAS["prospect_records"])
    records = reduce(DataFrame.unionByName, source_dfs, empty_df)

    # Add a zero count for each named source so it gets audit lines even if it has no records.
    zero_counts = (
        {"source_name": e.source_name, "n": 0}
        for e in extractors
        if e.source_name is not None
    )
    source_counts, (n_sources, n_records) = checkpoint_with_metrics(
        records.select("source_name", lit(1).alias("n"))
        .union(create_small_df(spark, zero_counts, "source_name string, n int"))
        .groupBy("source_name")
        .agg(F.sum("n").alias("n")),
        n_sources=count("*"),
        n_records=F.sum("n"),
    )
    numbered = number_rows(source_counts, ["source_name"], "seq")
    for template in (
        "[SOURCE_START] source=%s",
        "[SOURCE_SUMMARY] source=%s extraidos=%d",
    ):
        line = format_string(template, "source_name", "n")
        run.details(numbered.withColumn("line", line), n_sources)
    run.set_metric("extraidos", n_records or 0)
    return records


def _materialize_and_count(plan: DataFrame) -> tuple[DataFrame, Row]:
    """Checkpoint the plan and count its records per action, overall and with an entity ID."""
    action = col("sync_action")
    actions = (INSERT, UPDATE, NOOP)
    return checkpoint_with_metrics(
        plan,
        total=count("*"),
        **{a: count_if(action == a) for a in actions},
        **{
            f"named_{a}": count_if((action == a) & has_content("entity_id"))
            for a in actions[:2]
        },
    )


def _audit_plan(plan: DataFrame, counts: Row, run: RunRecorder) -> None:
    """Audit the plan. Metrics count all records, but only those with an entity ID can be listed."""
    run.metrics.update(
        procesados=counts.total,
        noop=counts[NOOP],
        inserts=counts[INSERT],
        updates=counts[UPDATE],
    )
    action = col("sync_action")
    auditable_changes = plan.where((action != NOOP) & has_content("entity_id")).drop(
        "payload"
    )
    numbered = number_rows(auditable_changes, [action == INSERT, "record_no"], "seq")
    run.upserted(numbered, counts[f"named_{UPDATE}"], counts[f"named_{INSERT}"])


def _get_changed_entities(plan: DataFrame) -> DataFrame:
    latest_records = get_latest_planned_records(
        plan.select("entity_id", "record_no", "payload")
    )
    return latest_records.where("payload IS NOT NULL").drop("record_no")
