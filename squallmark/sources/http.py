"""A distributed HTTP source: a table of requests in, a table of attempts out."""

import heapq
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import islice
from typing import Any
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squallmark.session import add_package_to_worker_path
from squallmark.sources.transport import (
    KeepAliveTransport,
    Response,
    Request,
    Transport,
)

ATTEMPT_COLUMNS = (
    "attempt int, received_at timestamp, status int, error string, body string"
)
MIN_ERROR_STATUS = 400
_ATTEMPTS_PER_BATCH = 256
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)


@dataclass(frozen=True)
class RetryPolicy:
    """How often to ask, how long to wait, and which refusals are not worth asking again."""

    max_attempts: int = 3
    first_wait_seconds: int = 2
    timeout_seconds: float = 10
    final_statuses: tuple[int, ...] = (400, 401, 403, 404, 422)
    max_redirects: int = 30
    # A service that asks for a longer pause than this is not asked again in this run.
    longest_pause_seconds: float = 900

    def wait_before(self, attempt: int) -> int:
        """Seconds to wait before an attempt: none for the first, then doubling."""
        return 0 if attempt == 1 else self.first_wait_seconds * 2 ** (attempt - 2)

    def allows(self, attempt: int, after: int | None) -> bool:
        """Whether this attempt is made after a reply with that status, or after no reply."""
        settled = after is not None and (
            after < MIN_ERROR_STATUS or after in self.final_statuses
        )
        return attempt <= self.max_attempts and not settled


DEFAULT_RETRIES = RetryPolicy()


class Clock:
    """Real time. A task's waits and time stamps all come from its clock."""

    def now(self) -> float:
        """Seconds since the epoch."""
        return time.time()

    def sleep_until(self, moment: float) -> None:
        """Return no earlier than ``moment``."""
        time.sleep(max(0.0, moment - self.now()))


@dataclass(frozen=True, order=True)
class _ScheduledAttempt:
    due: float
    attempt: int
    request: Request = field(compare=False)


class _AttemptQueue:
    """A task's next attempts. New requests go ahead while failed ones sit out their waits."""

    def __init__(self, requests: Iterable[Request]) -> None:
        self._new = (_ScheduledAttempt(0, 1, request) for request in requests)
        self._retries: list[_ScheduledAttempt] = []

    def add(self, retry: _ScheduledAttempt) -> None:
        heapq.heappush(self._retries, retry)

    def next_at(self, moment: float) -> _ScheduledAttempt | None:
        is_retry_due = self._retries and self._retries[0].due <= moment
        if not is_retry_due and (turn := next(self._new, None)):
            return turn
        return heapq.heappop(self._retries) if self._retries else None


@dataclass(frozen=True)
class HttpSource:
    """Sends requests from ``tasks`` parallel tasks, which share ``requests_per_second`` evenly.

    Jobs store the replies after about ``requests_per_commit``, which is all that a stop can lose.
    """

    retries: RetryPolicy = DEFAULT_RETRIES
    tasks: int = 8
    requests_per_second: float = float("inf")
    open_transport: Callable[[], Transport] = KeepAliveTransport
    start_clock: Callable[[], Clock] = Clock
    requests_per_commit: int = 20_000

    def fetch(self, requests: DataFrame, keys: Sequence[str]) -> DataFrame:
        """One row per attempt at each request's ``url``: its ``keys`` and ``ATTEMPT_COLUMNS``.

        A failure becomes a row, never an error, so it cannot stop other requests. Every action on
        the result asks again: write it to a table and work from there.
        """
        add_package_to_worker_path(requests.sparkSession)
        schema = StructType(
            [*requests.select(*keys).schema, *StructType.fromDDL(ATTEMPT_COLUMNS)]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            attempts = self.attempts(
                row for batch in batches for row in batch.to_pylist()
            )
            while chunk := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

        return requests.repartition(self.tasks, *keys).mapInArrow(
            fetch_partition, schema
        )

    def attempts(self, requests: Iterable[Request]) -> Iterator[dict[str, Any]]:
        """One task's work: each attempt in turn, no sooner than its wait and the rate allow.

        ``Retry-After`` prolongs a request's wait, and with "too many requests" it pauses them all.
        """
        clock = self.start_clock()
        turns = _AttemptQueue(requests)
        spacing = self.tasks / self.requests_per_second
        next_slot = clock.now()
        with closing(self.open_transport()) as transport:
            while turn := turns.next_at(max(clock.now(), next_slot)):
                clock.sleep_until(max(turn.due, next_slot))
                next_slot = clock.now() + spacing
                reply, error = self._ask(transport, turn.request)
                ended, retry = clock.now(), turn.attempt + 1
                pause = _parse_retry_after(reply, ended)
                if pause <= self.retries.longest_pause_seconds:
                    if reply.status == HTTPStatus.TOO_MANY_REQUESTS:
                        next_slot = max(next_slot, ended + pause)
                    if self.retries.allows(retry, after=reply.status):
                        due = ended + max(pause, self.retries.wait_before(retry))
                        turns.add(_ScheduledAttempt(due, retry, turn.request))
                yield {
                    **turn.request,
                    "attempt": turn.attempt,
                    "received_at": datetime.fromtimestamp(ended, UTC),
                    "status": reply.status,
                    "error": error,
                    "body": reply.body,
                }

    def _ask(
        self, transport: Transport, request: Request
    ) -> tuple[Response, str | None]:
        """The reply at the end of any redirects, or else why there is none."""
        try:
            for _ in range(self.retries.max_redirects + 1):
                reply = Response(*transport.get(request, self.retries.timeout_seconds))
                if reply.status not in _REDIRECT_STATUSES or not reply.header(
                    "Location"
                ):
                    return reply, None
                target = urljoin(request["url"], reply.header("Location"))
                request = {"first_url": request["url"], **request, "url": target}
            error = "redirects"
        except TimeoutError:
            error = "timeout"
        except (OSError, HTTPException):
            error = "connection"
        except Exception as failure:
            # A transport is anyone's code. Whatever it raises concerns this request only.
            error = type(failure).__name__
        return Response(None, None), error


def _parse_retry_after(reply: Response, now: float) -> float:
    """The pause that ``Retry-After`` states, as seconds or as a date; 0 if there is none."""
    stated = (reply.header("Retry-After") or "").strip()
    try:
        return (
            int(stated)
            if stated.isdigit()
            else parsedate_to_datetime(stated).timestamp() - now
        )
    except ValueError:
        return 0
