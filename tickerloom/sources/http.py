"""Fetching a table of URLs on the executors, with retries and one rate limit for the cluster."""

from __future__ import annotations

import logging
import math
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, Protocol
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.sources.responses import MIN_ERROR_STATUS, TOO_MANY_REQUESTS
from tickerloom.workers import map_batches

# Takes the request's row, the try's number from 1 and a timeout in seconds. Returns the status and
# the body, or raises if no answer came.
Fetcher = Callable[[Mapping[str, Any], int, float], tuple[int, str | None]]

_REQUESTS_PER_BATCH = 256

_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "tries": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "error": pa.string(),
        "body": pa.string(),
        "is_last_try": pa.bool_(),
    }
)

log = logging.getLogger(__name__)


class Clock(Protocol):
    """The two functions of the ``time`` module that fetching uses."""

    def time(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


@dataclass(frozen=True)
class FetchPolicy:
    """How patiently and how fast to fetch.

    Attributes:
        timeout: Seconds to wait for an answer.
        tries: The most tries per URL.
        wait: Seconds to wait after the first failed try; after the n-th, n times as long.
        calls_per_minute: A limit for all tasks together, retries included.
        tasks: The number of tasks that fetch; by default, the cluster's number of cores.
        threads: The calls that each task may have open at once.
        final_statuses: Answers that another try would not change.
        pause_folder: A shared folder through which a task that is told to slow down makes all wait.
    """

    timeout: float = 15
    tries: int = 3
    wait: float = 10
    calls_per_minute: float | None = None
    tasks: int | None = None
    threads: int = 8
    final_statuses: tuple[int, ...] = ()
    pause_folder: str | None = None

    def __post_init__(self) -> None:
        amounts = (
            self.timeout,
            self.tries,
            self.calls_per_minute,
            self.tasks,
            self.threads,
        )
        if self.wait < 0 or any(
            amount is not None and amount <= 0 for amount in amounts
        ):
            raise ValueError(f"{self} has a setting that is not positive")


PAGE_POLICY = FetchPolicy()
FEED_POLICY = FetchPolicy(
    timeout=30,
    tries=4,
    calls_per_minute=5,
    tasks=4,
    threads=1,
    final_statuses=(400, 401, 403, 404, 410),
)


@dataclass(frozen=True)
class HttpFetcher:
    """The default fetcher. Its headers are not passed on when a server redirects."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(
        self, request: Mapping[str, Any], attempt: int, timeout: float
    ) -> tuple[int, str]:
        # URLs come from a feed, and urllib would as readily open a file on the executor.
        if urlsplit(request["url"]).scheme not in ("http", "https"):
            raise ValueError(f"Not a web address: {request['url']}")
        call = urllib.request.Request(request["url"])
        for name, value in self.headers.items():
            call.add_unredirected_header(name, value)
        try:
            answer = urllib.request.urlopen(call, timeout=timeout)
        except urllib.error.HTTPError as refusal:
            answer = refusal
        except urllib.error.URLError as failure:
            if isinstance(failure.reason, TimeoutError):
                raise failure.reason from failure
            raise
        with answer:
            charset = answer.headers.get_content_charset("utf-8")
            return answer.status, answer.read().decode(charset, "replace")


def fetch_urls(
    requests: DataFrame, fetcher: Fetcher, policy: FetchPolicy, clock: Clock = time
) -> DataFrame:
    """Fetch each row's ``url``, and return the row once for every try, with its outcome.

    The new columns are ``tries`` (so far), ``fetched_at``, ``http_status``, ``body``, ``is_last_try``
    and ``error``, which is null, 'http_error', 'timeout' or 'no_answer'. No failure of the fetcher
    fails the job. Every action on the result fetches again, so write it out once.
    """
    tasks = policy.tasks or requests.sparkSession.sparkContext.defaultParallelism

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = _RateLimitedClient(
            fetcher, policy, clock, TaskContext.get().partitionId() % tasks, tasks
        )
        with ThreadPoolExecutor(policy.threads) as pool:
            run_all = pool.map if policy.threads > 1 else map
            for batch in batches:
                for start in range(0, len(batch), _REQUESTS_PER_BATCH):
                    step = batch.slice(start, _REQUESTS_PER_BATCH)
                    outcomes = list(run_all(caller.fetch, step.to_pylist()))
                    added = pa.RecordBatch.from_pylist(
                        [one for tries in outcomes for one in tries],
                        _FETCH_RESULT_SCHEMA,
                    )
                    step = step.take(
                        [row for row, tries in enumerate(outcomes) for _ in tries]
                    )
                    names = step.column_names + added.column_names
                    yield pa.record_batch(step.columns + added.columns, names=names)

    schema = StructType([*requests.schema, *from_arrow_schema(_FETCH_RESULT_SCHEMA)])
    return map_batches(requests.repartition(tasks, "url"), fetch, schema)


class _RateLimitedClient:
    """Makes the calls of one task.

    A rate limit cuts the clock into slots of one call each, which the tasks own in rotation. No
    task has to ask another, and one that is run again cannot cause a burst.
    """

    def __init__(
        self, fetcher: Fetcher, policy: FetchPolicy, clock: Clock, task: int, tasks: int
    ) -> None:
        self._fetcher = fetcher
        self._policy = policy
        self._clock = clock
        self._task, self._tasks = task, tasks
        self._last_slot = -1
        self._lock = threading.Lock()

    def fetch(self, request: Mapping[str, Any]) -> list[dict[str, Any]]:
        outcomes = []
        for attempt in range(1, self._policy.tries + 1):
            outcome = self._try(request, attempt)
            wait = self._policy.wait * attempt
            status = outcome.get("http_status")
            is_last = (
                not outcome["error"]
                or attempt == self._policy.tries
                or status in self._policy.final_statuses
            )
            outcomes.append(outcome | {"is_last_try": is_last})
            if status == TOO_MANY_REQUESTS:
                self._announce_pause(wait)
            if is_last:
                break
            self._clock.sleep(wait)
        return outcomes

    def _announce_pause(self, seconds: float) -> None:
        """A pause is an empty file, named after the millisecond at which it ends."""
        if self._policy.pause_folder:
            file_system, folder = files.resolve_arrow_path(self._policy.pause_folder)
            file_system.create_dir(folder)
            file_system.open_output_stream(
                f"{folder}/{math.ceil(1000 * (self._clock.time() + seconds))}"
            ).close()

    def _pause_left(self) -> float:
        if not self._policy.pause_folder:
            return 0
        file_system, folder = files.resolve_arrow_path(self._policy.pause_folder)
        pauses = file_system.get_file_info(FileSelector(folder, allow_not_found=True))
        return max(
            (int(pause.base_name) / 1000 - self._clock.time() for pause in pauses),
            default=0,
        )

    def _await_turn(self) -> None:
        while True:
            if self._policy.calls_per_minute:
                self._await_slot(60 / self._policy.calls_per_minute)
            if (pause := self._pause_left()) <= 0:
                return
            self._clock.sleep(pause)

    def _try(self, request: Mapping[str, Any], attempt: int) -> dict[str, Any]:
        self._await_turn()
        outcome = {"tries": attempt, "fetched_at": round(self._clock.time() * 1e6)}
        try:
            status, body = self._fetcher(request, attempt, self._policy.timeout)
            error = None if status < MIN_ERROR_STATUS else "http_error"
        except TimeoutError:
            return outcome | {"error": "timeout"}
        except Exception as failure:
            log.warning("No answer from %s: %r", request["url"], failure)
            return outcome | {"error": "no_answer"}
        return outcome | {"http_status": status, "body": body, "error": error}

    def _await_slot(self, slot_seconds: float) -> None:
        with self._lock:
            earliest = max(
                math.ceil(self._clock.time() / slot_seconds), self._last_slot + 1
            )
            slot = self._last_slot = earliest + (self._task - earliest) % self._tasks
        self._clock.sleep(max(slot * slot_seconds - self._clock.time(), 0))
