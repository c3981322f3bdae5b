"""Network clients. Each call handles one request and returns failures as results instead of raising."""

import re
import time
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import HTTPCookieProcessor, OpenerDirector, Request, build_opener

from postsieve import __version__
from postsieve.sources.feeds import Feed
from postsieve.sources.fetches import SOCKET_MESSAGES

# Maps dnspython exception names to the status recorded in the DNS log.
DNS_STATUS = {
    "NXDOMAIN": "resolved but no entry",
    "NoNameservers": "answer refused",
    "NoAnswer": "no answer section",
    "LifetimeTimeout": "timeout",
}


class Response(NamedTuple):
    http_status: int | None = None
    body: bytes | None = None
    messages: tuple[str, ...] = ()


HttpGet = Callable[[str, Mapping[str, str]], Response]
"""Sends a GET request with extra headers, persisting cookies across calls."""


@dataclass(frozen=True)
class TokenHandshake:
    """Fetch handler for sites that require a token from their start page in a request header."""

    start_url: str
    token_pattern: str
    token_header: str
    data_url: str

    def __call__(self, http_get: HttpGet) -> Response:
        page = http_get(self.start_url, {}).body or b""
        token = re.search(self.token_pattern, page.decode(errors="replace"))
        return (
            http_get(
                self.data_url, {self.token_header: token[1], "Referer": self.start_url}
            )
            if token
            else Response()
        )


def _opener_with_cookies() -> OpenerDirector:
    return build_opener(HTTPCookieProcessor())


@dataclass(frozen=True)
class FeedClient:
    """Client that fetches a feed once. Feeds whose ``src`` is a name rather than a URL are dispatched to ``handlers``."""

    timeout_s: float = 3
    attempts: int = 150
    """Maximum number of attempts per request. Only timeouts are retried."""
    retry_pause_s: float = 1
    handlers: Mapping[str, Callable[[HttpGet], Response]] = field(default_factory=dict)
    new_opener: Callable[[], OpenerDirector] = _opener_with_cookies

    def __call__(self, feed: Feed) -> Response:
        if feed.feed_type == "ws":
            return self._listen(feed.src)
        opener = self.new_opener()
        if feed.src in self.handlers:
            return self.handlers[feed.src](
                lambda url, headers: self._get(opener, url, headers)
            )
        ajax_headers = {
            "Accept": "application/json",
            "X-Requested-With": "XMLHttpRequest",
        }
        return self._get(
            opener, feed.src, ajax_headers if feed.feed_type == "json" else {}
        )

    def _get(
        self, opener: OpenerDirector, url: str, headers: Mapping[str, str]
    ) -> Response:
        if not url.startswith(("http://", "https://")):
            return Response()
        request = Request(
            url, headers={"User-Agent": f"postsieve/{__version__}", **headers}
        )
        for attempt in range(self.attempts):
            time.sleep(self.retry_pause_s if attempt else 0)
            try:
                return self._send(opener, request)
            except (OSError, HTTPException) as error:
                if not isinstance(getattr(error, "reason", error), TimeoutError):
                    break
        return Response()

    def _send(self, opener: OpenerDirector, request: Request) -> Response:
        try:
            response = opener.open(request, timeout=self.timeout_s)
        except HTTPError as error_response:
            response = error_response
        with response:
            return Response(response.status, response.read())

    def _listen(self, url: str) -> Response:
        import websocket

        try:
            with closing(
                websocket.create_connection(url, timeout=self.timeout_s)
            ) as socket:
                frames = [socket.recv_data()[1] for _ in range(SOCKET_MESSAGES)]
        except (OSError, websocket.WebSocketException):
            return Response()
        return Response(
            messages=tuple(frame.decode(errors="replace") for frame in frames)
        )


@dataclass(frozen=True)
class DnsClient:
    """Client that runs a single DNS query with dnspython and returns its status and records."""

    nameservers: tuple[str, ...] = ()
    port: int = 53
    timeout_s: float = 20

    @cached_property
    def _resolver(self):
        from dns.resolver import Resolver

        resolver = Resolver(configure=not self.nameservers)
        resolver.port = self.port
        resolver.nameservers = list(self.nameservers or resolver.nameservers)
        return resolver

    def __call__(self, name: str, rdtype: str) -> tuple[str | None, list[str] | None]:
        from dns.exception import DNSException

        try:
            answer = self._resolver.resolve(f"{name}.", rdtype, lifetime=self.timeout_s)
        except DNSException as error:
            return DNS_STATUS.get(type(error).__name__), None
        return "ok", [record.to_text().split()[-1] for record in answer]
