"""Executor-side HTTP client that sends GET requests on a bounded thread pool."""

import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from http.client import HTTPConnection, HTTPResponse, HTTPSConnection
from itertools import groupby
from ssl import SSLEOFError
from urllib.error import HTTPError
from urllib.parse import quote, urlencode, urlsplit, urlunsplit

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HttpGetter = Callable[[str, float], str]

_CONNECTION_CLASSES = {"http": HTTPConnection, "https": HTTPSConnection}
_CHUNK_BYTES = 64 * 1024
_MAX_BUFFERED_RESPONSES = 256


def _read_text(response: HTTPResponse, deadline: float) -> str:
    body = bytearray()
    while chunk := response.read1(_CHUNK_BYTES):
        body += chunk
        if time.monotonic() > deadline:
            raise TimeoutError("no complete answer within the timeout")
    body += response.read()
    return body.decode(response.headers.get_content_charset("utf-8"))


def http_get(url: str, timeout: float) -> str:
    """GET ``url`` and return its body as text. The timeout also aborts a slowly streamed body."""
    if urlsplit(url).scheme not in _CONNECTION_CLASSES:
        raise ValueError(f"not an HTTP address: {url}")
    deadline = time.monotonic() + timeout
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return _read_text(response, deadline)


class Session:
    """Thread-safe equivalent of ``http_get`` that pools keep-alive connections.

    Redirects and proxied requests fall back to ``http_get``.
    """

    def __init__(self):
        self._idle: dict[tuple[str, str], list[HTTPConnection]] = {}
        self._proxied = set(urllib.request.getproxies())

    def get(self, url: str, timeout: float) -> str:
        scheme, host, path, query, _ = urlsplit(url)
        if scheme not in _CONNECTION_CLASSES or scheme in self._proxied:
            return http_get(url, timeout)
        deadline = time.monotonic() + timeout
        idle_connections = self._idle.setdefault((scheme, host), [])
        try:
            connection = idle_connections.pop()
        except IndexError:
            connection = _CONNECTION_CLASSES[scheme](host, timeout=timeout)
        try:
            response = self._ask(
                connection, urlunsplit(("", "", path or "/", query, ""))
            )
            text = _read_text(response, deadline) if response.status < 300 else None
        except Exception:
            connection.close()
            raise
        if text is not None:
            idle_connections.append(connection)
            return text
        connection.close()
        if response.status < 400:
            return http_get(url, timeout)
        raise HTTPError(url, response.status, response.reason, response.headers, None)

    @staticmethod
    def _ask(connection: HTTPConnection, target: str) -> HTTPResponse:
        """Send a request, retrying once if the server had closed the idle connection."""
        was_open = connection.sock is not None
        try:
            connection.request("GET", target, headers={"User-Agent": "quoteyard"})
            return connection.getresponse()
        except (ConnectionError, SSLEOFError):
            if not was_open:
                raise
            connection.close()
            return Session._ask(connection, target)

    def close(self) -> None:
        for idle_connections in self._idle.values():
            while idle_connections:
                idle_connections.pop().close()


def answer_requests(
    batches: Iterable[pa.RecordBatch],
    get: HttpGetter | None,
    threads: int,
    timeout: float,
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's ``url`` with its ``params`` and add a ``body`` or an ``error_message``."""
    session = Session()
    get = get or session.get

    def fetch(request: dict) -> tuple[str | None, str | None]:
        try:
            url = quote(request["url"], safe=":/%[]@")
            query = urlencode(sorted(request["params"] or ()))
            return get(f"{url}?{query}" if query else url, timeout), None
        except Exception as error:
            return None, repr(error)

    with closing(session), ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                chunk = batch.slice(offset, _MAX_BUFFERED_RESPONSES)
                bodies, errors = zip(
                    *pool.map(fetch, chunk.select(["url", "params"]).to_pylist())
                )
                chunk = chunk.append_column("body", pa.array(bodies, pa.string()))
                yield chunk.append_column(
                    "error_message", pa.array(errors, pa.string())
                )


def _has_rows(body: str | None, block_name: str) -> bool:
    try:
        # NaN and Infinity are not valid JSON; parsing them with ``int`` rejects them.
        rows = json.loads(body, parse_constant=int)[block_name]["data"]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return isinstance(rows, list) and bool(rows)


def answer_waves(
    batches: Iterable[pa.RecordBatch],
    get: HttpGetter | None,
    threads: int,
    timeout: float,
    seconds: float,
) -> Iterator[pa.RecordBatch]:
    """Run ``answer_requests`` in sequential waves over rows that are sorted by ``turn``.

    Once a wave returns a page without rows, later waves are skipped for that ``run_id``. After
    ``seconds`` have elapsed, no wave other than the first is started. Unsent requests are omitted
    from the output.
    """
    final_wave_by_run: dict[str, int] = {}

    def iter_eligible_requests() -> Iterator[pa.RecordBatch]:
        deadline, last_started_wave = time.monotonic() + seconds, 0
        for batch in batches:
            waves, run_ids = batch["turn"].to_pylist(), batch["run_id"].to_pylist()
            for wave, indices in groupby(range(batch.num_rows), waves.__getitem__):
                if time.monotonic() < deadline:
                    last_started_wave = wave
                if eligible := [
                    i
                    for i in indices
                    if wave <= final_wave_by_run.get(run_ids[i], last_started_wave)
                ]:
                    yield batch.take(eligible)

    for responses in answer_requests(iter_eligible_requests(), get, threads, timeout):
        for page in responses.select(
            ["run_id", "turn", "block_name", "body"]
        ).to_pylist():
            if not _has_rows(page["body"], page["block_name"]):
                final_wave_by_run[page["run_id"]] = page["turn"]
        yield responses
