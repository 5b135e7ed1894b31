"""Test crawls, per-security bar loads and chunked fetches against an in-process fake exchange."""

import json
from dataclasses import dataclass, field, replace

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from quoteyard.plans.live_loads import backfill_security_history, crawl_securities
from quoteyard.sources.answers import fetch_missing_responses
from quoteyard.sources.http import answer_waves
from quoteyard.sources.transport import HttpTransport, Transport
from quoteyard.spec import Field, TableSpec
from tests.support import Stopped, frame, values


@dataclass
class CountingTransport:
    """Records the request count of each fetch and raises ``Stopped`` after ``stop_at`` fetches."""

    transport: Transport
    stop_at: int | None = None
    sizes: list[int] = field(default_factory=list)

    def fetch(self, requests):
        if len(self.sizes) == self.stop_at:
            raise Stopped()
        self.sizes.append(requests.count())
        return self.transport.fetch(requests)


class CountingMultiBatchTransport(CountingTransport):
    """A ``CountingTransport`` that also accepts multiple request batches in one call."""

    def fetch_waves(self, requests):
        self.fetch(requests)
        return self.transport.fetch_waves(requests)


@pytest.fixture
def wire(tmp_path):
    """Record the URLs executors actually request; time out those containing all given substrings."""
    log_path = tmp_path / "sent"
    log_path.touch()

    class RequestRecorder:
        def to(self, transport, failing_substrings=None):
            original_get = transport.get

            def get(url, timeout):
                with log_path.open("a") as log_file:
                    log_file.write(f"{url}\n")
                if failing_substrings and all(
                    part in url for part in failing_substrings
                ):
                    raise TimeoutError("slow")
                return original_get(url, timeout)

            return HttpTransport(get=get)

        @property
        def sent(self):
            return log_path.read_text().splitlines()

    return RequestRecorder()


def ranges(*rows):
    records = [dict(zip(("secid", "first_day", "last_day"), row)) for row in rows]
    return frame("secid string, first_day date, last_day date", records)


def parse_offsets(urls):
    return sorted(int(url.rpartition("start=")[2]) for url in urls)


@pytest.mark.parametrize("data", ["[]", "[[NaN]]", '"text"', "null", "[[1]"])
def test_pagination_finishes_current_batch_then_stops_on_empty_or_malformed_page(data):
    def get(url, timeout):
        # The malformed response bodies are synthetic test data.
        return '{"securities": {"data": ' + (data if url == "2" else "[[1]]") + "}}"

    base_request = {"run_id": "run", "block_name": "securities", "params": None}
    requests = pa.Table.from_pylist(
        [base_request | {"url": str(n), "turn": n // 2} for n in range(8)]
    )
    responses = answer_waves(
        requests.to_batches(3), get, threads=2, timeout=1, seconds=600
    )
    assert pa.Table.from_batches(list(responses))["url"].to_pylist() == list("0123")


def test_restart_fetches_only_chunks_without_stored_responses(target, wire):
    fields = (
        Field("n", "bigint", required=True),
        *map(Field, ("url", "body", "error_message")),
    )
    response_log = target.log(TableSpec("answers", fields, ("n",)))

    def fetch(urls, body, stop_at=None):
        rows = [{"url": url} for url in urls]
        transport = CountingTransport(
            wire.to(HttpTransport(get=lambda url, timeout: body)), stop_at
        )
        requests_df = frame("url string, params map<string,string>", rows)
        fetch_missing_responses(
            requests_df, transport, response_log, ["url"], chunk_size=2
        )
        return sorted(transport.sizes)

    with pytest.raises(StreamingQueryException, match="Stopped"):
        fetch("abbcdef", "first", stop_at=2)
    assert fetch("abcdefg", "second") == [1, 2]
    assert fetch("abcdefg", "third") == []
    ordered_bodies = [body for _, body in values(response_log.read(), "n", "body")]
    assert ordered_bodies == 4 * ["first"] + 3 * ["second"]
    assert sorted(wire.sent) == list("abcdefg")
