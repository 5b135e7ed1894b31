"""Tests for exports, parameterized SQL, JDBC and HTTP. None of them access the network."""

import io
import json
import time
from datetime import date, datetime
from decimal import Decimal
from email.message import Message

import pytest
from pyspark.errors import AnalysisException
from quoteyard.sources import http
from quoteyard.sources.adhoc_sql import run_sql
from quoteyard.sources.export import FORMATS, export, read_export
from tests.support import frame, values

# Synthetic values that text format readers and writers are likely to mishandle.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded ",
    '"',
    '""',
    'a"b',
    "a,b",
    "\\",
    'a\\"',
    "\\N",
    "007",
]
EDGE_CASE_STRINGS += [
    "null",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "end\r",
    "\n",
    "#note",
    "\t",
    "Общество 💰",
    "\0",
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    precise_values = {
        "at": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "figure": Decimal("12345678901234567.0000000001"),
        "rate": 0.1,
    }
    records = [
        {"text": t, "data": t and t.encode() * 40, "last": t, **precise_values}
        for t in EDGE_CASE_STRINGS
    ]
    columns_ddl = "at timestamp_ntz, figure decimal(38,10), rate float, data binary"
    df = frame(f"text string, {columns_ddl}, last string", [*records, {}])
    path = str(tmp_path / "out")
    export(df, path, file_format)
    assert values(read_export(spark, path, file_format, df.schema)) == values(df)


def test_exports_include_all_column_names_and_never_overwrite(tmp_path):
    df = frame("a int, b string", [{"a": 1}, {"a": 2}]).repartition(2)
    for file_format in FORMATS:
        export(df, str(tmp_path / file_format), file_format)
    assert all(
        part.read_text().startswith("a,b\n") for part in tmp_path.glob("csv/part-*")
    )
    lines = [
        line
        for part in tmp_path.glob("json/part-*")
        for line in part.read_text().splitlines()
    ]
    assert [json.loads(line) for line in sorted(lines)] == [
        {"a": 1, "b": None},
        {"a": 2, "b": None},
    ]
    with pytest.raises(AnalysisException):
        export(df, str(tmp_path / "csv"), "csv")


@pytest.mark.parametrize(
    "text", ["it's", "%", "' OR 1 = 1 --", ":other", "${env:HOME}"]
)
def test_sql_parameters_are_bound_as_literals(spark, text):
    """The SQL injection payloads are synthetic test data."""
    names_df = frame("name string", [{"name": text}, {"name": "other"}])
    query = "SELECT name FROM names WHERE name = :name"
    assert values(
        run_sql(spark, query, {"names": names_df}, {"name": text}), "name"
    ) == [text]


def test_http_get_decodes_times_out_and_rejects_non_http_schemes(monkeypatch):
    def urlopen(url, timeout):
        response = io.BytesIO("тело".encode("cp1251"))
        response.headers = Message()
        response.headers["Content-Type"] = "text/html; charset=windows-1251"
        time.sleep(0.02)
        return response

    monkeypatch.setattr(http.urllib.request, "urlopen", urlopen)
    assert http.http_get("https://x.example/", timeout=5) == "тело"
    with pytest.raises(TimeoutError):
        http.http_get("https://x.example/", timeout=0.01)
    with pytest.raises(ValueError):
        http.http_get("file:///anything", timeout=5)


@pytest.fixture
def sockets(monkeypatch):
    """Patch the HTTP client to use in-memory fake sockets and return the list of opened sockets."""
    opened_sockets = []

    class FakeSocket:
        dropped = False

        def sendall(self, request):
            self.path = request.split()[1]

        def makefile(self, mode):
            status = {b"/missing": 404, b"/moved": 302}.get(self.path, 200)
            header = f"HTTP/1.1 {status} Why\r\nContent-Length: {len(self.path)}\r\n\r\n".encode()
            return io.BytesIO(b"" if self.dropped else header + self.path)

        def close(self):
            self.dropped = True

    def connect(connection):
        connection.sock = FakeSocket()
        opened_sockets.append(connection.sock)

    monkeypatch.setattr(http.HTTPConnection, "connect", connect)
    monkeypatch.setattr(http.urllib.request, "getproxies", dict)
    return opened_sockets


def test_session_reuses_connection_and_reconnects_when_dropped(sockets):
    session = http.Session()
    assert [session.get(f"http://x.example/a?n={n}", 5) for n in (1, 2)] == [
        "/a?n=1",
        "/a?n=2",
    ]
    assert len(sockets) == 1
    sockets[0].dropped = True
    assert session.get("http://x.example/b", 5) == "/b"
    assert session.get("http://y.example", 5) == "/"
    session.close()
    assert [socket.dropped for socket in sockets] == [True] * 3


def test_session_raises_http_errors_and_delegates_redirects(sockets, monkeypatch):
    monkeypatch.setattr(http, "http_get", lambda url, timeout: "followed")
    session = http.Session()
    with pytest.raises(http.HTTPError, match="404"):
        session.get("http://x.example/missing", 5)
    assert session.get("http://x.example/moved", 5) == "followed"
