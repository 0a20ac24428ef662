"""A file-based lease that allows only one writer at a time."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from dealsync.storage.folders import HadoopFolder

LEASE_SECONDS = 300.0


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the lease on the same tables."""


@contextmanager
def lease(
    folder: HadoopFolder,
    wait_seconds: float = 0.0,
    lease_seconds: float = LEASE_SECONDS,
) -> Iterator[None]:
    """Lock ``folder`` exclusively, or raise ``AlreadyRunningError`` after ``wait_seconds``.

    Each run creates its own lease file and proceeds only if it then finds no other unexpired one.
    A heartbeat thread renews the file, so the lease expires on its own if the run is killed.
    """
    lease_id = uuid.uuid4().hex
    deadline = time.monotonic() + wait_seconds
    while not _try_acquire_lease(folder, lease_id, lease_seconds):
        if time.monotonic() >= deadline:
            raise AlreadyRunningError(f"another run holds {folder.path}")
        time.sleep(random.uniform(0.2, 1.0))

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 5):
            folder.touch(lease_id)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        folder.remove_file(lease_id)


def _try_acquire_lease(
    folder: HadoopFolder, lease_id: str, lease_seconds: float
) -> bool:
    folder.touch(lease_id)
    now = folder.changed_at(lease_id)
    renewal_times = (
        folder.changed_at(name) or 0 for name in folder.names() if name != lease_id
    )
    if all(now - renewed_at > lease_seconds for renewed_at in renewal_times):
        return True
    folder.remove_file(lease_id)
    return False
