"""Production sync job: syncs the deals in a date range from all branches."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from dealsync.jobs.auditing import audited_run
from dealsync.jobs.sheet_sync import (
    PROCESS,
    PURPOSE,
    SyncOptions,
    SyncPlan,
    compute_plan,
)
from dealsync.operators.tallies import ObservedCounts
from dealsync.plans.audit_log import SOURCE_ERROR_TAG
from dealsync.plans.sync import (
    INSERT,
    NOOP,
    SYNC_ORDER,
    UPDATE,
    branch_recency,
    filter_to_source_branches,
)
from dealsync.session import (
    checkpoint_with_metrics,
    count_input_files,
    create_small_df,
    ensure_repeatable_read,
)
from dealsync.sources.branches import (
    BranchSource,
    DateRange,
    ViewReader,
    group_by_host_group,
    extract,
)
from dealsync.storage.audit_store import AuditStore
from dealsync.storage.recorder import RunRecorder, RunReport, describe
from dealsync.storage.target import SheetTarget

log = logging.getLogger(__name__)

_ACTION_COLUMNS = {"inserts": INSERT, "updates": UPDATE, "noops": NOOP}
_COUNTS_SCHEMA = "extracted bigint, inserts bigint, updates bigint, noops bigint"


@dataclass(frozen=True)
class RangeSyncResult:
    """Result of a range sync.

    ``extracted`` holds the row count of each source read. ``plan`` is None if no source was read.
    """

    dates: DateRange
    extracted: Mapping[str, int]
    plan: SyncPlan | None
    report: RunReport


def sync_range(
    sources: Sequence[BranchSource],
    read_views: ViewReader,
    target: SheetTarget,
    audit: AuditStore,
    options: SyncOptions = SyncOptions(),
) -> RangeSyncResult:
    """Upsert the latest row of every deal in the date range, which defaults to today.

    If a source can't be read, its entire host group is skipped and the run ends with a warning. If
    no sources remain, the run ends in the ERROR state and writes nothing. Any other failure is
    audited and re-raised. The write is atomic, so an interrupted run can safely be rerun.
    """
    if options.reset_mark:
        raise ValueError("only the incremental sync has a mark to reset")
    date_range = DateRange.until_today(options.start_date, options.end_date)

    with target.exclusively(), audited_run(audit, PROCESS, PURPOSE) as run:
        source_counts, plan = plan_range(
            run, sources, read_views, date_range, target, options
        )
        if plan and not options.dry_run:
            plan.write_to(target)
    return RangeSyncResult(date_range, source_counts, plan, run.report())


def plan_range(
    run: RunRecorder,
    sources: Sequence[BranchSource],
    read_views: ViewReader,
    date_range: DateRange,
    target: SheetTarget,
    options: SyncOptions,
) -> tuple[dict[str, int], SyncPlan | None]:
    """Return the row count per readable source and the sync plan, recording both in ``run``."""
    _log_source_start(run, sources, date_range, options)
    source_counts, plan = _plan_skipping_failed_sources(
        run, sources, read_views, date_range, target
    )
    run.set_metric("extraidos", sum(source_counts.values()))
    for source in sources:
        if source.source_db in source_counts:
            run.detail(
                f"[SOURCE_SUMMARY] host_group={source.host_group} "
                f"sucursal={source.sucursal_origen} database={source.source_db} "
                f"extraidos={source_counts[source.source_db]}"
            )
    if plan is None:
        run.mark_error(
            "No source could be read" if sources else "The catalog lists no source"
        )
    else:
        plan.record_in(run)
    return source_counts, plan


def daily_schedule(days: Iterable[str]) -> Iterator[SyncOptions]:
    """For each yyyyMMdd day, yield its daily sync, then its evening year-to-date backfill."""
    for day in days:
        yield SyncOptions(day, day)
        yield SyncOptions(f"{day[:4]}0101", day)


def summarize_by_source(
    spark: SparkSession, sources: Sequence[BranchSource], result: RangeSyncResult
) -> DataFrame:
    """Return one row per source with its read status, extracted row count and action counts."""
    rows = (
        {
            "source_db": source.source_db,
            "host_group": source.host_group,
            "source_state": "OK" if source.source_db in result.extracted else "FAILED",
            "extracted": result.extracted.get(source.source_db, 0),
        }
        for source in sources
    )
    schema = "source_db string, host_group int, source_state string, extracted bigint"
    source_status = create_small_df(spark, rows, schema)
    empty_actions = create_small_df(spark, [], "source_db string, sync_action string")
    count_exprs = (
        count_if(col("sync_action") == action).alias(name)
        for name, action in _ACTION_COLUMNS.items()
    )
    action_counts = (
        (result.plan.actions if result.plan else empty_actions)
        .groupBy("source_db")
        .agg(*count_exprs)
    )
    summary = source_status.join(action_counts, "source_db", "left").fillna(0)
    return summary.withColumn("run_state", lit(result.report.state))


def summarize_by_run(
    spark: SparkSession, results: Iterable[RangeSyncResult]
) -> DataFrame:
    """Return one row per run with its date range, counts and resulting sheet row count."""
    rows = (
        {
            "run_no": run_no,
            "start_date": result.dates.start,
            "end_date": result.dates.end,
            "extracted": sum(result.extracted.values()),
            **{
                name: result.plan.count(action) if result.plan else 0
                for name, action in _ACTION_COLUMNS.items()
            },
            "target_rows": result.plan
            and result.plan.sheet.n_rows + result.plan.count(INSERT),
        }
        for run_no, result in enumerate(results, 1)
    )
    schema = f"run_no int, start_date string, end_date string, {_COUNTS_SCHEMA}"
    return create_small_df(spark, rows, f"{schema}, target_rows bigint")


def _log_source_start(
    run: RunRecorder,
    sources: Sequence[BranchSource],
    date_range: DateRange,
    options: SyncOptions,
) -> None:
    run.info("Dry run: the sheet is not written" if options.dry_run else "Range sync")
    range_origin = "PARAMETROS" if options.start_date else "DEFAULT_HOY"
    run.detail(
        f"[RANGO_CARGA] campo=fechaprereserva desde={date_range.start} hasta={date_range.end} origen={range_origin}"
    )
    for host_group, group_sources in group_by_host_group(sources).items():
        databases = ",".join(source.source_db for source in group_sources)
        run.detail(
            f"[SOURCE_START] {_format_host_group(host_group, group_sources)} databases={databases}"
        )


def _plan_skipping_failed_sources(
    run: RunRecorder,
    sources: Sequence[BranchSource],
    read_views: ViewReader,
    date_range: DateRange,
    target: SheetTarget,
) -> tuple[dict[str, int], SyncPlan | None]:
    """Plan all sources at once; on failure, probe each host group and retry the readable ones."""
    while sources:
        try:
            return _plan_with_source_counts(
                ensure_repeatable_read(extract(read_views, sources, date_range)),
                sources,
                date_range,
                target,
            )
        except Exception:
            errors_by_group = dict(
                _find_unreadable_groups(sources, read_views, date_range)
            )
            if not errors_by_group:
                raise
        for message in errors_by_group.values():
            log.error(message)
            run.warning(message)
            run.detail(message)
        sources = [
            source for source in sources if source.host_group not in errors_by_group
        ]
    return {}, None


def _plan_with_source_counts(
    rows: DataFrame,
    sources: Sequence[BranchSource],
    date_range: DateRange,
    target: SheetTarget,
) -> tuple[dict[str, int], SyncPlan]:
    n_rows = None
    if date_range.start == date_range.end and count_input_files(rows):
        # One day is a small subset of the views: checkpoint it so that the count, the lookup and
        # the plan share a single scan.
        rows, (n_rows,) = checkpoint_with_metrics(rows, n_rows=count("*"))
    source_counter = ObservedCounts(rows, "source_db", len(sources))
    existing_rows = filter_to_source_branches(
        target.rows_for(rows, n_rows, all_versions=True), sources
    )
    plan = compute_plan(
        source_counter.observed,
        existing_rows,
        target.size,
        branch_recency(),
        SYNC_ORDER,
    )
    return {source.source_db: 0 for source in sources} | source_counter.counts(
        plan.n_rows
    ), plan


def _find_unreadable_groups(
    sources: Sequence[BranchSource], read_views: ViewReader, date_range: DateRange
) -> Iterator[tuple[int, str]]:
    for host_group, group_sources in group_by_host_group(sources).items():
        try:
            extract(read_views, group_sources, date_range).write.format("noop").mode(
                "append"
            ).save()
        except Exception as error:
            yield host_group, f"{SOURCE_ERROR_TAG} {_format_host_group(host_group, group_sources)} error={describe(error)}"


def _format_host_group(host_group: int, sources: Sequence[BranchSource]) -> str:
    return f"host_group={host_group} sucursales={','.join(s.sucursal_origen for s in sources)}"
