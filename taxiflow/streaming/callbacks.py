"""Per-row delivery: hand each row of a stream to a caller's function on the executors.

``foreach`` is the slow path (one Python call per row) and is at-least-once: after a
failure, the rows of the interrupted epoch are handed over again. A callback should
therefore be idempotent per (partition, epoch), as ``JsonLinesWriter`` is.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone


def _as_text(value) -> str:
    """Times as UTC text: Spark hands them over in the worker's own zone, without naming it."""
    return value.astimezone(timezone.utc).isoformat() if isinstance(value, datetime) else str(value)


class JsonLinesWriter:
    """Row callback that appends each row as one JSON line to a file per partition and epoch.

    ``folder`` must be a path every executor can write with plain file I/O (a mounted
    shared file system); an epoch replayed after a failure rewrites its own file.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._out = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        os.makedirs(self.folder, exist_ok=True)
        self._path = os.path.join(self.folder, f"rows-{epoch_id:08d}-{partition_id:05d}.jsonl")
        self._out = open(self._path + ".tmp", "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        self._out.write(json.dumps(row.asDict(), default=_as_text, ensure_ascii=False) + "\n")

    def close(self, error) -> None:
        if self._out is None:
            return
        self._out.close()
        if error is None:
            os.replace(self._path + ".tmp", self._path)
