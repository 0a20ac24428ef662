"""Context manager for audit logging of job runs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from dealsync.storage.audit_store import AuditStore
from dealsync.storage.recorder import RunRecorder

log = logging.getLogger(__name__)


@contextmanager
def audited_run(
    audit: AuditStore, process: str, purpose: str = ""
) -> Iterator[RunRecorder]:
    """Yield a recorder and persist its audit log on exit. Exceptions are recorded and re-raised."""
    recorder = RunRecorder(audit.spark, process, purpose)
    try:
        yield recorder
    except Exception as exc:
        recorder.mark_error("The run was aborted", exc)
        try:
            audit.persist_run(recorder)
        except Exception:
            log.exception("the audit of a failed %s run could not be stored", process)
        raise
    execution_id = audit.persist_run(recorder)
    log.info(
        "%s run %d: %s, %s",
        process,
        execution_id,
        recorder.report().state,
        recorder.report().summary,
    )
