"""Tests for search store delivery using stub transports. No network connections are opened."""

import io
import json
import ssl
from urllib.error import HTTPError

import pytest

from tapeline import schemas
from tapeline.jobs.charts import deliver_chart_documents
from tapeline.jobs.indexes import deliver_signals
from tapeline.sinks import transports
from tapeline.sinks.bulk import RequestLimits
from tapeline.sinks.search_client import DeliveryError, SearchClient
from tapeline.sinks.search_store import RemoteChartStore, SearchStore
from tapeline.sinks.transports import HttpTransport, Response, SpoolTransport
from tests.support import (
    MARKET_OPEN,
    make_df,
    collect_sorted_rows,
    make_ticks_from_closes,
)

BULK_ITEMS = ["a\n1", "b\n2", "c\n3"]


class StubTransport:
    """Transport that records each request and returns or raises the given responses in order."""

    def __init__(self, *responses):
        self.replies, self.sent = list(responses), []

    def send(self, method, path, body, content_type):
        self.sent.append((method, path, body))
        response = self.replies.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


def make_bulk_response(*statuses):
    return Response(
        200,
        json.dumps(
            {"items": [{"index": {"status": status}} for status in statuses]}
        ).encode(),
    )


def make_search_client(*responses):
    return SearchClient(StubTransport(*responses), attempts=3, pause_seconds=0)


def read_spooled_documents(spool_dir):
    lines = [
        json.loads(line)
        for file in spool_dir.glob("requests/*")
        for line in file.read_text().splitlines()
    ]
    return [
        (action["index"], document) for action, document in zip(lines[::2], lines[1::2])
    ]


@pytest.fixture
def documents(spark):
    rows = [
        ("a.fr" if n < 5 else "b.fr", "12-02-2024 09:00:00.000", float(n), MARKET_OPEN)
        for n in range(7)
    ]
    return make_df(spark, rows, schemas.CHART_DOCUMENTS)


def test_retries_only_failed_items():
    client = make_search_client(
        make_bulk_response(201, 429, 503),
        make_bulk_response(200, 429),
        make_bulk_response(201),
    )
    assert client.store(BULK_ITEMS) == [0, 1, 2]
    assert [body for _, _, body in client.transport.sent] == [
        b"a\n1\nb\n2\nc\n3\n",
        b"b\n2\nc\n3\n",
        b"c\n3\n",
    ]


def test_retries_on_connection_error_or_throttling():
    assert make_search_client(
        ConnectionError(), Response(429), make_bulk_response(201, 201, 201)
    ).store(BULK_ITEMS) == [2, 2, 2]


@pytest.mark.parametrize(
    "reply", [TimeoutError(), ConnectionResetError(), Response(504), Response(500)]
)
def test_does_not_retry_items_without_ids_after_ambiguous_failure(reply):
    client = (
        SearchStore(make_search_client(reply, make_bulk_response(201, 201, 201)))
        .without_ids()
        .client
    )
    with pytest.raises(DeliveryError, match="may or may not"):
        client.store(BULK_ITEMS)
    assert len(client.transport.sent) == 1


def test_retries_items_without_ids_after_definite_failure():
    store = SearchStore(
        make_search_client(
            ConnectionRefusedError(),
            make_bulk_response(201, 429, 201),
            make_bulk_response(201),
        )
    )
    assert store.without_ids().client.store(BULK_ITEMS) == [1, 2, 1]


@pytest.mark.parametrize(
    "replies, message",
    [
        ([make_bulk_response(201, 400, 201)], "refused"),
        ([Response(401)], "refused"),
        ([make_bulk_response(201)], "1 of 3"),
        (
            [
                make_bulk_response(201, 201, 429),
                make_bulk_response(429),
                make_bulk_response(429),
            ],
            "failed 3 times",
        ),
    ],
)
def test_raises_on_non_retryable_error_or_exhausted_retries(replies, message):
    with pytest.raises(DeliveryError, match=message):
        make_search_client(*replies).store(BULK_ITEMS)


def test_creates_index_only_if_missing():
    client = make_search_client(Response(200), Response(404), Response(200))
    client.create_index("a.fr", {})
    client.create_index("ö/b", {"last_price": "float"})
    assert [request[:2] for request in client.transport.sent] == [
        ("HEAD", "a.fr"),
        ("HEAD", "%C3%B6%2Fb"),
        ("PUT", "%C3%B6%2Fb"),
    ]
    make_search_client(
        Response(404), Response(400, b"resource_already_exists_exception")
    ).create_index("a.fr", {})
    with pytest.raises(DeliveryError, match="403"):
        make_search_client(Response(403)).create_index("a.fr", {})


def test_http_transport_verifies_certificate_and_omits_password_from_repr(monkeypatch):
    def fake_urlopen(request, timeout, context):
        assert (request.full_url, request.method) == (
            "https://store.invalid/_bulk",
            "POST",
        )
        assert request.get_header("Authorization") == "Basic bWU6bWFkZS11cA=="
        assert context.verify_mode == ssl.CERT_REQUIRED
        raise HTTPError(request.full_url, 429, "busy", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(transports, "urlopen", fake_urlopen)
    # Dummy credentials for this test.
    transport = HttpTransport("https://store.invalid/", "me", "made-up")
    assert transport.send("POST", "_bulk", b"", "application/x-ndjson") == (
        429,
        b"later",
    )
    assert "made-up" not in repr(transport)


def test_delivers_all_documents_within_request_limits(tmp_path, documents):
    store = SearchStore(
        SearchClient(SpoolTransport(tmp_path.as_uri())), RequestLimits(documents=2)
    )
    delivery_stats = deliver_chart_documents(documents, store)
    assert collect_sorted_rows(
        delivery_stats, "index_name", "doc_count", "retry_count"
    ) == [("a.fr", 5, 0), ("b.fr", 2, 0)]
    assert sorted(action["_id"] for action, _ in read_spooled_documents(tmp_path)) == [
        f"12-02-2024 09:00:00.000_{n}.0" for n in range(7)
    ]
    assert all(
        file.read_text().count("\n") <= 4 for file in tmp_path.glob("requests/*")
    )
    assert sorted(
        json.loads(file.read_text())["path"] for file in tmp_path.glob("indexes/*")
    ) == ["a.fr", "b.fr"]


def test_counts_retries_and_fails_job_when_retries_are_exhausted(documents):
    class FlakyTransport:
        """Transport that rejects the document with price 6 once with HTTP 429, then accepts it."""

        turned_away = False

        def send(self, method, path, body, content_type):
            statuses = [
                429 if b":6.0" in line and not self.turned_away else 201
                for line in (body or b"").splitlines()[1::2]
            ]
            self.turned_away |= 429 in statuses
            return Response(
                200,
                json.dumps(
                    {"items": [{"index": {"status": status}} for status in statuses]}
                ).encode(),
            )

    delivery_stats = deliver_chart_documents(
        documents, SearchStore(SearchClient(FlakyTransport(), pause_seconds=0))
    )
    assert collect_sorted_rows(delivery_stats, "index_name", "retry_count") == [
        ("a.fr", 0),
        ("b.fr", 1),
    ]
    with pytest.raises(Exception, match="failed 1 times"):
        RemoteChartStore(
            SearchStore(SearchClient(FlakyTransport(), attempts=1))
        ).upsert(documents)


def test_signals_use_deterministic_ids_for_idempotent_delivery(spark, tmp_path):
    deliver_signals(
        make_ticks_from_closes(spark, {"A.FR": [1.0, 2.0]}),
        SearchStore(SearchClient(SpoolTransport(tmp_path.as_uri()))),
    )
    [(action, document)] = read_spooled_documents(tmp_path)
    assert action == {"_index": "ema_data", "_id": "A.FR_2024-02-12 09:05:00"}
    assert (document["timestamp"], document["symbol"], document["type"]) == (
        "2024-02-12 09:05:00",
        "A.FR",
        "E",
    )
