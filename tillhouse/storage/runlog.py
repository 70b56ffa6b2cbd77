"""Job run logs, stored as sequentially numbered JSON entries."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Folder

logger = logging.getLogger(__name__)


class RunLog:
    """A log directory with one small JSON file per entry, numbered from 1.

    Entries are written on the driver without executors, so failures can be logged too. Incremental
    jobs also use this as a commit log: load *n* is committed once entry *n* exists, and until then
    a rerun retries load *n*.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._lock = threading.Lock()

    def _numbers(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return [int(stem) for stem in stems if stem.isdigit()]

    @staticmethod
    def _file(number: int) -> str:
        return f"{number:010d}.json"

    def next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def commit(self, number: int, **facts: Any) -> dict[str, Any]:
        """Write entry ``number``. Fails if another writer has already committed it."""
        entry = {"entry_no": number, "logged_at": datetime.now(timezone.utc), **facts}
        entry_json = json.dumps(entry, default=_as_text)
        self._folder.create_text(self._file(number), entry_json + "\n")
        logger.info("%s: %.1000s", self.path.rsplit("/", 1)[-1], entry_json)
        return json.loads(entry_json)

    def append(self, **facts: Any) -> dict[str, Any]:
        """Write the next entry. This method is thread-safe."""
        with self._lock:
            return self.commit(self.next_number(), **facts)

    def entry(self, number: int) -> dict[str, Any]:
        """Return entry ``number``, or an empty dict if it has not been written."""
        filename = self._file(number)
        return (
            json.loads(self._folder.read_text(filename))
            if self._folder.has(filename)
            else {}
        )

    def last(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the log is empty."""
        return self.entry(self.next_number() - 1)

    def entries(self) -> list[dict[str, Any]]:
        return [self.entry(number) for number in self._numbers()]

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Lazily read the entries from newest to oldest."""
        return map(self.entry, reversed(self._numbers()))

    def read(self, schema: str) -> DataFrame:
        """Read the entries as a DataFrame with the given schema."""
        return self.spark.read.schema(schema).json(self.path)

    @contextmanager
    def step(self, **labels: Any) -> Iterator[dict[str, Any]]:
        """Log a block's status and duration, along with any details it adds to the yielded dict."""
        details: dict[str, Any] = {}
        start_time = time.monotonic()
        outcome = {"status": "interrupted"}
        try:
            yield details
            outcome = {"status": "succeeded"}
        except Exception as error:
            outcome = {"status": "failed", "error": f"{type(error).__name__}: {error}"}
            raise
        finally:
            elapsed_seconds = round(time.monotonic() - start_time, 3)
            self.append(**{**labels, **details, **outcome, "seconds": elapsed_seconds})


def _as_text(value: Any) -> str:
    return value.isoformat() if hasattr(value, "isoformat") else str(value)
