"""A stub HTTP source backed by a handler function, with no network calls or real sleeps."""

from functools import partial
from urllib.parse import parse_qsl, urlsplit

from squallmark.sources import http
from tests.building import make_timestamp


class FakeClock(http.Clock):
    def __init__(self):
        self.time = make_timestamp(21).timestamp()

    def now(self):
        return self.time

    def sleep_until(self, deadline):
        self.time = max(self.time, deadline)


class StubTransport:
    """A transport that passes each request's query parameters to a handler function."""

    def __init__(self, handler):
        self.answer = handler

    def get(self, request, timeout):
        return self.answer(dict(parse_qsl(urlsplit(request["url"]).query)))

    def close(self):
        pass


def source(handler, **settings):
    transport_factory = partial(StubTransport, handler)
    return http.HttpSource(
        open_transport=transport_factory, start_clock=FakeClock, **settings
    )
