"""Recording of audit events and metrics during a job run."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dealsync.operators.skew import HotKeys, get_hot_key_threshold
from dealsync.plans import audit_detail, audit_log
from dealsync.session import create_small_df

_CALL_SCHEMA = (
    "run_id bigint, call_id bigint, kind string, body string, entries array<string>"
)
_OUTCOME_SCHEMA = "run_id bigint, started_at timestamp, ended_at timestamp, resumen string, estado string"

# Placeholder run id used within a report. Keeping it constant lets Spark reuse its generated code
# across runs.
_CURRENT_RUN_ID = 0

# Each entity DataFrame gets its own call id range, split into at most _MAX_SLICES slices.
_IDS_PER_FRAME = 1 << 44
_MAX_SLICES = 10_000


@dataclass(frozen=True)
class RunReport:
    """A finished run, with its single-row ``outcome`` and all of its recorded ``calls``."""

    state: str
    summary: str
    keep_detail: bool
    outcome: DataFrame
    calls: DataFrame
    hot: HotKeys

    def trail(self) -> DataFrame:
        """Return every audit ``entry`` with its ``tag`` and its ``entry_no`` within that tag."""
        boundary_entries = [("RESUMEN", self.summary), ("FIN", self.state)]
        boundary_df = create_small_df(
            self.calls.sparkSession,
            (
                {"tag": tag, "entry_no": 1, "entry": entry}
                for tag, entry in boundary_entries
            ),
            "tag string, entry_no bigint, entry string",
        )
        entries = audit_detail.numbered(audit_log.entries(self.calls), self.hot)
        return entries.selectExpr("section AS tag", "entry_no", "entry").unionByName(
            boundary_df
        )


class RunRecorder:
    """Collects one run's messages, metrics and changed entities.

    Entities stay in DataFrames regardless of volume. Each DataFrame must have ``count`` rows, each
    with a non-blank ``entity_id`` and a ``seq`` from 1 to ``count``. Updates also need ``changes``,
    an array of strings.
    """

    def __init__(self, spark: SparkSession, process: str, purpose: str = "") -> None:
        if not process:
            raise ValueError("a run needs the name of its process")
        self.run_id = uuid.uuid4().int >> 65
        self.process = process
        self.purpose = purpose
        self.metrics: dict[str, int] = {}
        self._spark = spark
        self._started_at = datetime.now(UTC)
        self._counts = dict.fromkeys(audit_log.COUNT_COLUMNS, 0)
        self._marked: str | None = None
        self._messages: list[tuple[str, str]] = []
        self._entities: list[DataFrame] = []
        self._call_ids: list[range] = []
        self._report: RunReport | None = None

    def set_metric(self, name: str, value: int) -> None:
        self.metrics[name] = value

    def add_metric(self, name: str, amount: int = 1) -> None:
        self.set_metric(name, self.metrics.get(name, 0) + amount)

    def info(self, message: str) -> None:
        self._messages.append(("info", message))

    def detail(self, line: str) -> None:
        """Record a detail line, conventionally prefixed with a tag in square brackets."""
        self._messages.append(("detail", line))

    def details(self, lines: DataFrame, count: int) -> None:
        """Record detail lines in bulk from a DataFrame with ``seq`` and ``line`` columns."""
        self._add_entities(lines, count, "detail", body="line", entries="array()")

    def warning(self, message: str) -> None:
        self._messages.append(("warning", message))
        self._counts["warnings"] += 1

    def error(self, message: str) -> None:
        """Record a non-fatal error. The run ends in the warning state unless marked otherwise."""
        self._messages.append(("error", message))
        self._counts["errors"] += 1

    def inserted(self, entities: DataFrame, count: int) -> None:
        self._add_entities(
            entities, count, "insert", body="NULL", entries="array(entity_id)"
        )

    def updated(self, entities: DataFrame, count: int) -> None:
        self._add_entities(
            entities, count, "update", body="entity_id", entries="changes"
        )

    def deleted(self, entities: DataFrame, count: int) -> None:
        self._add_entities(
            entities, count, "delete", body="NULL", entries="array(entity_id)"
        )

    def upserted(self, entities: DataFrame, n_updates: int, n_inserts: int) -> None:
        """Record upserted entities. Updates must precede inserts in ``seq`` order."""
        self.updated(entities.where(f"seq <= {n_updates}"), n_updates)
        renumbered = entities.selectExpr(f"seq - {n_updates} AS seq", "entity_id")
        self.inserted(renumbered.where("seq > 0"), n_inserts)

    def mark_success(self) -> None:
        self._marked = audit_log.SUCCESS

    def mark_warning(self) -> None:
        self._marked = audit_log.WARNING

    def mark_error(self, message: str, cause: BaseException | None = None) -> None:
        """Record an error and set the run's state to ERROR. Later ``mark_*`` calls override it."""
        self.error(f"{message} | {describe(cause)}" if cause else message)
        self._marked = audit_log.ERROR

    def report(self) -> RunReport:
        """Finalize the run and return its report, which is cached for subsequent calls."""
        self._report = self._report or self._finish()
        return self._report

    def _finish(self) -> RunReport:
        has_warnings_or_errors = self._counts["warnings"] or self._counts["errors"]
        state = self._marked or (
            audit_log.WARNING if has_warnings_or_errors else audit_log.SUCCESS
        )
        summary_metrics = [*sorted(self.metrics.items()), *self._counts.items()]
        summary = ", ".join(f"{name}={value}" for name, value in summary_metrics)
        outcome = {
            "run_id": _CURRENT_RUN_ID,
            "started_at": self._started_at.isoformat(),
            "ended_at": datetime.now(UTC).isoformat(),
            "resumen": summary,
            "estado": state,
        }
        messages = (
            {"run_id": _CURRENT_RUN_ID, "call_id": call_id, "kind": kind, "body": body}
            for call_id, (kind, body) in enumerate(self._messages)
        )
        call_dfs = [
            create_small_df(self._spark, messages, _CALL_SCHEMA),
            *self._entities,
        ]
        return RunReport(
            state,
            summary,
            keep_detail=state != audit_log.SUCCESS or any(self._counts.values()),
            outcome=create_small_df(self._spark, [outcome], _OUTCOME_SCHEMA),
            calls=reduce(DataFrame.unionByName, call_dfs),
            hot=self._slicing(),
        )

    def _slicing(self) -> HotKeys:
        """Derive a large run's split points from its known call id ranges, without a scan."""
        threshold = get_hot_key_threshold(self._spark)
        if sum(map(len, self._call_ids)) <= threshold:
            return HotKeys(("run_id",), "call_id")
        slice_size = (
            max(threshold // 4, max(map(len, self._call_ids)) // _MAX_SLICES) + 1
        )
        split_points = tuple(
            float(call_id) for ids in self._call_ids for call_id in ids[::slice_size]
        )
        return HotKeys(("run_id",), "call_id", condition="true", cuts=split_points)

    def _add_entities(
        self, df: DataFrame, count: int, kind: str, body: str, entries: str
    ) -> None:
        if not count:
            return
        first_id = (len(self._entities) + 1) * _IDS_PER_FRAME
        if f"{kind}s" in self._counts:
            self._counts[f"{kind}s"] += count
        self._call_ids.append(range(first_id, first_id + count))
        self._entities.append(
            df.selectExpr(
                f"{_CURRENT_RUN_ID}L AS run_id",
                f"seq - 1 + {first_id} AS call_id",
                f"'{kind}' AS kind",
                f"string({body}) AS body",
                f"{entries} AS entries",
            )
        )


def describe(error: BaseException) -> str:
    """Format an exception as its type and message, stripping any JVM stack trace."""
    message = str(error).partition("\n\tat ")[0].strip()
    return f"{type(error).__name__}: {message}"
