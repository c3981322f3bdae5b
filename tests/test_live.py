"""Tests for feed polling and DNS resolution with stubbed network clients. All responses and the token are synthetic."""

import io
from collections import Counter
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from postsieve.live.clients import FeedClient, Response, TokenHandshake
from postsieve.live.polling import Pacing
from postsieve.plans import dns, live
from postsieve.sources.feeds import Feed
from postsieve.sources.tables import TableReader
from tests.support.rows import assert_same_rows, at, write_tables


@dataclass(frozen=True)
class CallCounter:
    """Call counter backed by a file, because clients run in other processes."""

    path: Path

    def note(self, call: str) -> int:
        with self.path.open("a") as file:
            file.write(call + "\n")
        return self.counts()[call]

    def counts(self) -> Counter:
        return Counter(self.path.read_text().splitlines())


def test_fetches_static_feeds_once_and_polls_rotating_feeds_until_stop_condition(
    spark, tmp_path
):
    calls = CallCounter(tmp_path / "calls")

    def fake_client(feed):
        call_count = calls.note(feed.src)
        return {
            "plain": Response(200, b"plain.test"),
            "down": Response(),
            "socket": Response(messages=("a", "b", "Dsocket.test")),
            "steady": Response(200, b"same.test"),
            "drying": (
                Response(200, b"first.test") if call_count == 1 else Response(503, b"")
            ),
        }[feed.src]

    (tmp_path / "own.txt").write_text("own.test")
    feeds = [
        (1, "plain", "list"),
        (2, "down", "json"),
        (3, "socket", "ws"),
        (4, str(tmp_path / "own.txt"), "file"),
    ]
    feeds += [(5, "steady", "list", None, True), (6, "drying", "list", None, True)]
    data_dir = write_tables(tmp_path / "data", feeds=feeds, suffix_rules=[(1, "test")])
    payloads_df = live.feed_fetch_live(
        spark, data_dir, str(tmp_path / "out"), fake_client, Pacing(pause_s=0)
    )
    assert_same_rows(
        payloads_df.select("feed_id", "round_no", "http_status", "body"),
        [
            (1, 1, 200, b"plain.test"),
            (2, 1, None, None),
            (3, 1, None, None),
            (4, 1, None, b"own.test"),
        ]
        + [(5, n, 200, b"same.test") for n in range(1, 6)]
        + [(6, 1, 200, b"first.test"), (6, 2, 503, b"")],
    )
    frames_df = TableReader(spark, str(tmp_path / "out"))["socket_frames"].join(
        payloads_df.drop("body"), "payload_id"
    )
    assert_same_rows(
        frames_df.select("feed_id", "seq", "body"),
        [(3, 0, "a"), (3, 1, "b"), (3, 2, "Dsocket.test")],
    )
    assert calls.counts() == {
        "plain": 1,
        "down": 1,
        "socket": 1,
        "steady": 5,
        "drying": 2,
    }


def test_resolves_each_name_once_and_derives_mx_verdicts(spark, tmp_path):
    calls = CallCounter(tmp_path / "calls")
    dns_responses = {
        "a.test MX": ("ok", ["MX.test."]),
        "b.test MX": ("ok", ["mx.test."]),
        "c.test MX": ("timeout", None),
        "d.test MX": (None, None),
        "mx.test A": ("ok", ["100.64.0.1"]),
        "d.test A": ("ok", ["10.0.0.1"]),
    }

    def fake_client(name, rdtype):
        calls.note(f"{name} {rdtype}")
        return dns_responses[f"{name} {rdtype}"]

    data_dir = write_tables(
        tmp_path / "data",
        published_lines=[(at(), "domains.txt", f"{name}.test") for name in "aAbcd"],
    )
    live.dns_resolve_live(spark, data_dir, str(tmp_path / "out"), fake_client)
    verdicts_df = dns.mx_verdicts(spark, str(tmp_path / "out")).select("host", "reason")
    assert_same_rows(
        verdicts_df,
        [
            ("a.test", "mx_ok"),
            ("b.test", "mx_ok"),
            ("c.test", "mx_error"),
            ("d.test", "no_address"),
        ],
    )
    assert calls.counts() == dict.fromkeys(dns_responses, 1)


def page(body: bytes):
    return addinfourl(io.BytesIO(body), {}, "", 200)


@pytest.mark.parametrize(
    ("outcomes", "response"),
    [
        (
            [TimeoutError(), URLError(TimeoutError()), page(b"late")],
            Response(200, b"late"),
        ),
        ([TimeoutError()] * 3, Response()),
        ([URLError(ConnectionRefusedError())], Response()),
        ([HTTPError("", 404, "", {}, io.BytesIO(b"gone"))], Response(404, b"gone")),
    ],
)
def test_only_timeouts_are_retried(outcomes, response):
    opener = Mock(**{"open.side_effect": outcomes})
    client = FeedClient(attempts=3, retry_pause_s=0, new_opener=lambda: opener)
    assert client(Feed(1, "https://feed.example/", "list")) == response
    assert client(Feed(2, "file:///not/fetched", "list")) == Response()
    assert opener.open.call_count == len(outcomes)


def test_handshake_sends_start_page_token_in_header():
    opener = Mock(
        **{"open.side_effect": [page(b'<input value="made-up">'), page(b"u@a.test")]}
    )
    handshake = TokenHandshake(
        "https://site.example/", 'value="(.+?)"', "Token", "https://site.example/new"
    )
    client = FeedClient(handlers={"Site": handshake}, new_opener=lambda: opener)
    assert client(Feed(1, "Site", "custom")) == Response(200, b"u@a.test")
    assert opener.open.call_args.args[0].get_header("Token") == "made-up"
