"""HTTP transport layer for sending a single request and reading its response."""

import base64
import zlib
from collections.abc import Mapping
from http.client import HTTPConnection, HTTPSConnection
from typing import Any, NamedTuple, Protocol
from urllib.parse import SplitResult, unquote, urlsplit
from urllib.request import getproxies, proxy_bypass

Request = Mapping[str, Any]

_DEFAULT_HEADERS = {"Accept": "application/json", "Accept-Encoding": "gzip, deflate"}
_AUTO_DETECT_WBITS = zlib.MAX_WBITS | 32


class Response(NamedTuple):
    """The status, body and headers of an HTTP response."""

    status: int | None
    body: str | None
    headers: Mapping[str, str] = {}

    def header(self, name: str) -> str | None:
        """Look up a header value by case-insensitive name."""
        return {key.lower(): value for key, value in self.headers.items()}.get(
            name.lower()
        )


class Transport(Protocol):
    """Sends one task's requests. Implement this to sign requests or adapt another protocol."""

    def get(
        self, request: Request, timeout: float
    ) -> Response | tuple[int, str | None]:
        """Fetch ``request["url"]`` and return the response, or raise if none is received.

        A redirected request also has the original URL in ``first_url``, whose host may differ.
        """

    def close(self) -> None:
        """Release any connections."""


class KeepAliveTransport:
    """Sends GET requests over one persistent connection per host, using the environment's proxies.

    Compressed responses are decompressed. ``headers`` may contain credentials, so they are not
    forwarded on cross-origin redirects.
    """

    def __init__(self, headers: Mapping[str, str] | None = None) -> None:
        self._own_headers = dict(headers or {})
        self._connections: dict[tuple[str, str], HTTPConnection] = {}

    def get(self, request: Request, timeout: float) -> Response:
        url = urlsplit(request["url"])
        original_url = urlsplit(request.get("first_url", request["url"]))
        origin, proxy = url[:2], _proxy_for(url)
        if origin not in self._connections:
            self._connections[origin] = _connect(url, proxy, timeout)
        target = f"{url.path or '/'}?{url.query}".removesuffix("?")
        headers = _DEFAULT_HEADERS | (
            self._own_headers if origin == original_url[:2] else {}
        )
        if proxy and url.scheme == "http":
            target = f"http://{url.netloc}{target}"
            headers = headers | _proxy_headers(proxy)
        try:
            self._connections[origin].request("GET", target, headers=headers)
            raw_response = self._connections[origin].getresponse()
            content, response = raw_response.read(), Response(
                raw_response.status, None, dict(raw_response.headers)
            )
        except Exception:
            self._connections.pop(origin).close()
            raise
        if content and (response.header("Content-Encoding") or "").lower() in (
            "gzip",
            "deflate",
        ):
            content = zlib.decompress(content, _AUTO_DETECT_WBITS)
        return response._replace(body=content.decode("utf-8", errors="replace"))

    def close(self) -> None:
        for connection in self._connections.values():
            connection.close()


def _connect(
    url: SplitResult, proxy: SplitResult | None, timeout: float
) -> HTTPConnection:
    connection_cls = {"http": HTTPConnection, "https": HTTPSConnection}[url.scheme]
    connection = connection_cls(
        (proxy or url).netloc.rpartition("@")[2], timeout=timeout
    )
    if proxy and url.scheme == "https":
        connection.set_tunnel(url.hostname, url.port, _proxy_headers(proxy))
    return connection


def _proxy_for(url: SplitResult) -> SplitResult | None:
    address = getproxies().get(url.scheme)
    if not address or proxy_bypass(url.netloc):
        return None
    return urlsplit(address if "://" in address else f"http://{address}")


def _proxy_headers(proxy: SplitResult) -> dict[str, str]:
    if proxy.username is None:
        return {}
    credentials = f"{unquote(proxy.username)}:{unquote(proxy.password or '')}"
    return {
        "Proxy-Authorization": f"Basic {base64.b64encode(credentials.encode()).decode()}"
    }
