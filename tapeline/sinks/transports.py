"""Transports for search stores that implement the Elasticsearch bulk API."""

from __future__ import annotations

import base64
import hashlib
import json
import ssl
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyarrow.fs import FileSystem


class Response(NamedTuple):
    status: int
    body: bytes = b""


class Transport(Protocol):
    """Sends one request. Must be picklable for use on executors, and raise ``OSError`` if the store is unreachable."""

    def send(
        self, method: str, path: str, body: bytes | None, content_type: str
    ) -> Response: ...


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over HTTP(S). TLS certificates are always verified, against ``ca_file`` if provided."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    ca_file: str | None = None
    timeout_seconds: float = 60

    def send(
        self, method: str, path: str, body: bytes | None, content_type: str
    ) -> Response:
        request = Request(
            f"{self.url.rstrip('/')}/{path}",
            body,
            {"Content-Type": content_type},
            method=method,
        )
        if self.user is not None:
            credentials = base64.b64encode(
                f"{self.user}:{self.password or ''}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {credentials}")
        ssl_context = ssl.create_default_context(cafile=self.ca_file)
        try:
            with urlopen(
                request, timeout=self.timeout_seconds, context=ssl_context
            ) as response:
                return Response(response.status, response.read())
        except HTTPError as error:
            return Response(error.code, error.read())


@dataclass(frozen=True)
class SpoolTransport:
    """Simulates a store by writing each request to a file in a shared folder, for dry runs and later replay.

    Files are named by content hash, so a retried task overwrites the same file.
    """

    folder_uri: str

    def send(
        self, method: str, path: str, body: bytes | None, content_type: str
    ) -> Response:
        if method == "HEAD":
            return Response(HTTPStatus.NOT_FOUND)
        if method == "PUT":
            self._keep(
                "indexes",
                json.dumps({"path": path, "body": json.loads(body)}).encode(),
                "json",
            )
            return Response(HTTPStatus.OK)
        self._keep("requests", body, "ndjson")
        items = [{"index": {"status": HTTPStatus.CREATED}}] * (body.count(b"\n") // 2)
        return Response(HTTPStatus.OK, json.dumps({"items": items}).encode())

    def _keep(self, kind: str, content: bytes, extension: str) -> None:
        fs, root = FileSystem.from_uri(self.folder_uri)
        fs.create_dir(f"{root}/{kind}")
        with fs.open_output_stream(
            f"{root}/{kind}/{hashlib.sha256(content).hexdigest()}.{extension}"
        ) as file:
            file.write(content)
