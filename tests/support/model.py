"""Brute-force reference models for jobs that SQL cannot express. Each job's method returns its expected rows."""

import csv
import hashlib
import html
import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from functools import cached_property
from itertools import accumulate, combinations, groupby
from math import ceil
from statistics import mean
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import regex

from postsieve.plans.lists import LARGEST_LIST, LARGEST_LIST_FORK
from postsieve.plans.sql import statement
from postsieve.plans.trials import EXAMPLE_PROPOSALS
from postsieve.sources.tables import SCHEMAS
from tests.support.rows import collect_tuples

ALLOWLIST_TYPES = {"whitelist", "whitelist_file"}
GREYLIST_TYPES = {"greylist", "greylist_file"}
CURATED_TYPES = {"file"} | ALLOWLIST_TYPES | GREYLIST_TYPES
LINE_LIST_TYPES = {"list"} | CURATED_TYPES
HOST_SOURCE_TYPES = {"list", "file", "json", "html", "ws", "custom"}
ALLOWED_VALUES = {
    "type": ["free", "paid", "forwarding"],
    "signup_verification": ["none", "email", "mobile", "payment", "other"],
}


def group_by_key(items, key) -> defaultdict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def lines(text: str) -> list[tuple[int, str]]:
    return list(enumerate(re.split("\r\n|\r|\n", text), 1))


def strip(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def get_content_lines(text: str) -> list[tuple[int, str]]:
    return [
        (n, strip(line)) for n, line in lines(text) if strip(line)[:1] not in ("", "#")
    ]


def sha1(host: str) -> str | None:
    return hashlib.sha1(host.encode()).hexdigest() if all(host.split(".")) else None


def to_ascii_name(name: str | None) -> str:
    with suppress(UnicodeError):
        return (name or "").lower().encode("idna").decode()
    return ""


def well_formed(host: str) -> bool:
    """Validate host syntax by trying every split of the text after the first label into dot-prefixed groups."""
    first, dot, rest = host.partition(".")
    suffix, boundaries = dot + rest, {0}
    for start, character in enumerate(suffix):
        if start in boundaries and character == ".":
            boundaries.update(range(start + 3, start + 65))
    return (
        bool(
            re.fullmatch("[a-z0-9-]{1,63}", first) and re.fullmatch("[a-z.-]+", suffix)
        )
        and len(suffix) in boundaries
    )


def good_name(name: str) -> bool:
    first, *others = name.split(".")
    lengths_valid = (
        1 <= len(first) <= 255
        and others
        and all(2 <= len(label) <= 64 for label in others)
    )
    return bool(
        lengths_valid
        and first == first.strip("-")
        and re.fullmatch("[A-Za-z0-9.-]+", name)
    )


def normal(entry: str) -> str:
    return entry.lower().strip(" .,;@")


def find_host_candidates(text: str) -> list[str]:
    return re.findall(r"""(?ai)["'\s>]([a-z0-9.-]{1,63}\.[a-z-]{2,63})["'\s<]""", text)


def parse_strict_json(text: str | None):
    """Return the parsed value, or ``...`` if the text is not valid JSON."""
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return ...


def json_strings(text: str) -> list[str] | None:
    match parse_strict_json(text.removeprefix("\N{BYTE ORDER MARK}")):
        case []:
            return None
        case {"domains": content} | content:
            pass
    match content:
        case list():
            return [item for item in content if type(item) is str and item != ""]
        case {"email": str(address)} if host_match := re.fullmatch(
            r".+?@?([a-z0-9.-]{1,128})", address
        ):
            return [host_match[1]]
    return None


def extract_page_matches(
    text: str, patterns: list | None, always_decode: bool = False
) -> list[str]:
    first, *rest = patterns or [
        r"(?i)<option[^>]*>@?([a-z0-9.&#;+-]+)\s*(\(PW\))?</option>"
    ]
    pattern = re.compile("(?!)")
    with suppress(re.error, TypeError):
        pattern = re.compile(first, re.ASCII)
    matches = [match[min(1, pattern.groups)] or "" for match in pattern.finditer(text)]
    if rest:
        return extract_page_matches("\n".join(matches), rest, always_decode)
    return (
        list(map(html.unescape, matches))
        if always_decode or pattern.groups > 1
        else matches
    )


def compiles(pattern: str | None) -> bool:
    with suppress(re.error, TypeError):
        return bool(re.compile(pattern))
    return False


def parse_csv_fields(line: str) -> list[str]:
    """Parse a CSV line, returning no fields if an unclosed quote consumes the appended sentinel line."""
    records = list(csv.reader([line + "\n", "next\n"]))
    return records[0] if len(records) == 2 else []


def is_one_edit_apart(a: str, b: str) -> bool:
    prefix_length = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def rank_values(values) -> list[tuple[str, int]]:
    return [(value, rank) for rank, value in enumerate(sorted(values), 1)]


class InputTables:
    """Access to a data folder's Parquet tables as in-memory rows or through DuckDB views."""

    def __init__(self, folder: str):
        self.folder = folder
        self.duck = duckdb.connect()
        self.duck.execute("SET GLOBAL TimeZone = 'UTC'")
        for name in SCHEMAS:
            self.duck.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def sql(self, name: str) -> list[tuple]:
        return collect_tuples(self.duck.cursor().sql(statement(name)).to_arrow_table())

    def table(self, name: str, *key_columns: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        deduplicated = {
            tuple(row[column] for column in key_columns): row for row in rows
        }
        return [SimpleNamespace(**deduplicated[key]) for key in sorted(deduplicated)]

    def published(self, file_name: str) -> set[str]:
        return {
            entry
            for name, _, _, entry, _ in self.sql("release_entries")
            if name == file_name
        }

    @cached_property
    def listed(self) -> set[str]:
        return self.published("domains.txt")

    @cached_property
    def mail_reasons(self) -> dict[str, str]:
        return {host: reason for host, _, reason, _ in self.sql("mail_verdicts")}

    def takes_mail(self, host: str) -> bool:
        return self.mail_reasons.get(host) in ("mx_ok", "own_address")


class ParsingModel(InputTables):
    @cached_property
    def feeds(self) -> dict[int, SimpleNamespace]:
        return {feed.feed_id: feed for feed in self.table("feeds", "feed_id")}

    @cached_property
    def rules(self) -> set[tuple[str, str]]:
        return {
            (rule, kind)
            for rule, kind, section in self.sql("typed_suffix_rules")
            if section == "public"
        }

    def registrable(self, host: str) -> bool:
        labels = host.split(".")
        suffix_starts = {
            kind: [
                n + offset
                for n in range(len(labels))
                if (".".join(labels[n:]), kind) in self.rules and n + offset >= 0
            ]
            for kind, offset in (("exception", 1), ("normal", 0), ("wildcard", -1))
        }
        start = min(
            suffix_starts["exception"]
            or suffix_starts["normal"] + suffix_starts["wildcard"],
            default=0,
        )
        return start > 0 and labels[start - 1] != ""

    def valid(self, entries, suffix_check=None) -> list[str]:
        return [
            host
            for host in map(normal, entries)
            if well_formed(host) and (suffix_check or self.registrable)(host)
        ]

    @cached_property
    def payloads(self) -> list[SimpleNamespace]:
        frames = group_by_key(
            self.table("socket_frames", "payload_id", "seq"),
            lambda frame: frame.payload_id,
        )
        payloads = self.table("payloads", "feed_id", "round_no", "payload_id")
        for p in payloads:
            p.feed = self.feeds.get(p.feed_id)
            p.type = p.feed and p.feed.feed_type
            p.status, p.text = self._decode(
                p, [frame.body for frame in frames[p.payload_id][:3]]
            )
            p.entries = self._entries(p) if p.status == "ok" else None
            p.hosts, p.via = self.valid(p.entries or []), "parser"
            if p.entries is not None and not p.hosts:
                p.hosts, p.via = self.valid(find_host_candidates(p.text)), "fallback"
            hash_text = (p.text or "").lower() if p.type == "sha1" else ""
            p.hashes = [
                line for _, line in lines(hash_text) if re.match("[0-9a-f]{40}", line)
            ]
        return payloads

    @staticmethod
    def _decode(p, messages: list) -> tuple[str, str | None]:
        if p.type not in HOST_SOURCE_TYPES | LINE_LIST_TYPES | {"sha1"}:
            return "unknown_type" if p.feed else "unknown_feed", None
        if p.body is None and p.type.endswith("file") and not p.feed.ignore_not_exists:
            return "missing", None
        charset = {"sha1": "ascii", "custom": "utf-8"}.get(
            p.type, p.feed.encoding or "utf-8"
        )
        try:
            is_complete = len(messages) == 3 and None not in messages
            text = (
                "\n".join(messages if is_complete else [])
                if p.type == "ws"
                else (p.body or b"").decode(charset)
            )
        except (UnicodeError, LookupError):
            return "undecodable", None
        return "ok" if text else "empty", text

    @staticmethod
    def _entries(p) -> list[str] | None:
        raw_lines = [line for _, line in lines(p.text)]
        parsers = {
            "json": lambda: json_strings(p.text),
            "html": lambda: extract_page_matches(p.text, p.feed.patterns),
            "sha1": list,
            "ws": lambda: next(
                (line[1:].split(",") for line in raw_lines if line[:1] == "D"), []
            ),
            "custom": lambda: [
                line.partition("@")[2] for line in raw_lines if "@" in line
            ],
        }
        return parsers.get(
            p.type, lambda: [line for _, line in get_content_lines(p.text)]
        )()

    def readable(self, feed_types: set[str]) -> list[SimpleNamespace]:
        return [p for p in self.payloads if p.type in feed_types and p.status == "ok"]

    def payload_decode(self):
        return [(p.payload_id, p.status, p.text) for p in self.payloads]

    def list_entries(self):
        return [
            (p.payload_id, *line)
            for p in self.readable(LINE_LIST_TYPES)
            for line in get_content_lines(p.text)
        ]

    def json_entries(self):
        return [
            (p.payload_id, p.entries is not None, p.entries)
            for p in self.readable({"json"})
        ]

    def html_entries(self):
        return [
            (p.payload_id, *entry)
            for p in self.readable({"html"})
            for entry in enumerate(p.entries, 1)
        ]

    def address_entries(self):
        non_empty_lines = [
            (p, n, line)
            for p in self.readable({"custom"})
            for n, line in lines(p.text)
            if line
        ]
        return [
            (p.payload_id, n, line.partition("@")[2] if "@" in line else None)
            for p, n, line in non_empty_lines
        ]

    def hash_entries(self):
        return [
            (*key, n)
            for key, n in Counter(
                (p.feed_id, digest) for p in self.payloads for digest in p.hashes
            ).items()
        ]

    def registered_parser_entries(self):
        for p in (p for p in self.payloads if p.type == "csv" and p.body):
            with suppress(ValueError):
                (_, header), *records = [
                    (n, parse_csv_fields(line))
                    for n, line in lines(p.body.decode(p.feed.encoding or "utf-8"))
                ]
                column = header.index("domain")
                yield from (
                    (p.payload_id, n, fields[column])
                    for n, fields in records
                    if any(fields[column : column + 1])
                )

    def entry_validate(self):
        for entry, count in Counter(
            entry for p in self.payloads for entry in p.entries or []
        ).items():
            status = (
                "valid"
                if self.valid([entry])
                else "bad_suffix" if well_formed(normal(entry)) else "bad_syntax"
            )
            yield entry, normal(entry), status, count

    def payload_hosts(self):
        return [
            (p.payload_id, host, p.feed_id, p.via, n)
            for p in self.payloads
            for host, n in Counter(p.hosts).items()
        ]

    def page_host_harvest(self):
        matches = [
            (host, page.page_id)
            for page in self.table("pages", "page_id")
            for host in self.valid(find_host_candidates(page.html or ""))
        ]
        return [
            (host, len(rows), len(set(rows)), rows[0][1])
            for host, rows in group_by_key(matches, lambda m: m[0]).items()
        ]

    def feed_health_check(self):
        outcomes = [
            (p.feed_id, *self._health(p), p.fetched_at) for p in self.payloads if p.feed
        ]
        for key, rows in group_by_key(outcomes, lambda row: row[:2]).items():
            yield *key, len(rows), sum(row[2] for row in rows), max(
                row[3] for row in rows
            )

    def _health(self, p) -> tuple[str, int]:
        reasons = [
            ("skipped", p.type in CURATED_TYPES - {"greylist"}),
            ("ok" if p.text else "no_response", p.type == "ws"),
            ("no_response", p.http_status is None),
            ("http_error", (p.http_status or 0) >= 400),
            ("empty", not p.body),
            (
                "unknown_type",
                p.type not in ("list", "greylist", "json", "html", "sha1"),
            ),
            ("no_hosts", p.status == "empty"),
            ("unparsable", p.entries is None),
        ]
        for reason, applies in reasons:
            if applies:
                return reason, 0
        entries = (
            extract_page_matches(p.text, p.feed.patterns, always_decode=True)
            if p.type == "html"
            else p.entries
        )
        matches = (
            p.hashes
            if p.type == "sha1"
            else self.valid(entries, sha1)
            or self.valid(find_host_candidates(p.text), sha1)
        )
        return "ok" if matches else "no_hosts", len(matches)


class CollectionModel(ParsingModel):
    @cached_property
    def polls(self) -> dict[tuple[int, int], list]:
        return group_by_key(
            (p for p in self.payloads if p.type in HOST_SOURCE_TYPES),
            lambda p: (p.feed_id, p.poll_id),
        )

    @staticmethod
    def hosts_in(payloads) -> set[str]:
        return {host for p in payloads for host in p.hosts}

    def stop(self, poll: list) -> tuple[str, int | None, list]:
        for n, p in enumerate(poll, 1):
            if not p.hosts or (
                n > 4 and self.hosts_in(poll[:n]) == self.hosts_in(poll[: n - 4])
            ):
                return "converged" if p.hosts else "no_hosts", p.round_no, poll[:n]
        return "open", None, poll

    @cached_property
    def counted(self) -> list:
        return [
            p
            for poll in self.polls.values()
            for p in (self.stop(poll)[2] if poll[0].feed.scrape else poll)
        ]

    @cached_property
    def sets(self) -> dict[int, set[str]]:
        by_feed = group_by_key(
            (p for p in self.counted if p.hosts), lambda p: p.feed_id
        )
        return {
            feed_id: self.hosts_in(payloads)
            for feed_id, payloads in sorted(by_feed.items())
        }

    @cached_property
    def named(self) -> set[str]:
        return self.hosts_in(self.counted)

    @cached_property
    def allowed(self) -> set[str]:
        return self.hosts_in(self.readable(ALLOWLIST_TYPES | {"sha1"}))

    @cached_property
    def grey(self) -> set[str]:
        return self.hosts_in(self.readable(GREYLIST_TYPES))

    def payloads_by(self, key_func, payloads=None) -> dict:
        """Group payloads by ``key_func(payload, host)``, including each payload once per host occurrence."""
        pairs = (
            (p, host)
            for p in (self.counted if payloads is None else payloads)
            for host in p.hosts
        )
        return {
            key: [p for p, _ in group]
            for key, group in group_by_key(pairs, lambda pair: key_func(*pair)).items()
        }

    def scrape_stop_rounds(self):
        for key, poll in self.polls.items():
            if poll[0].feed.scrape:
                reason, round_no, included = self.stop(poll)
                hosts = self.hosts_in(included)
                yield *key, reason, round_no, len(included), len(hosts), len(
                    self.hosts_in(poll) - hosts
                )

    def stream_scrape_stop(self):
        stops = {
            key: self.stop(poll)
            for key, poll in self.polls.items()
            if poll[0].feed.scrape
        }
        return [
            (*key, reason, round_no, sorted(self.hosts_in(included)))
            for key, (reason, round_no, included) in stops.items()
        ]

    def stream_first_seen(self):
        for host, payloads in self.payloads_by(
            lambda p, host: host, self.readable(HOST_SOURCE_TYPES)
        ).items():
            if host not in self.listed:
                yield host, *min(
                    (p.fetched_at, p.payload_id, p.feed_id) for p in payloads
                )

    def feed_hosts(self):
        for key, payloads in self.payloads_by(
            lambda p, host: (p.feed_id, host)
        ).items():
            yield *key, len(payloads), min(p.fetched_at for p in payloads), max(
                p.fetched_at for p in payloads
            )

    def override_lists(self):
        return [
            (h, h in self.allowed, h in self.grey, h in self.allowed & self.grey)
            for h in self.allowed | self.grey
        ]

    def feed_found_added(self):
        seen = set()
        for feed_id in (
            feed_id
            for feed_id, feed in self.feeds.items()
            if feed.feed_type in HOST_SOURCE_TYPES
        ):
            hosts = [
                host for p in self.counted if p.feed_id == feed_id for host in p.hosts
            ]
            yield feed_id, len(hosts), len(set(hosts)), len(set(hosts) - seen), len(
                seen := seen | set(hosts)
            )

    def host_provenance(self):
        for host, payloads in self.payloads_by(lambda p, host: host).items():
            first = min((p.feed_id, p.round_no, p.payload_id) for p in payloads)
            managed = any(p.feed.is_external is False for p in payloads)
            yield host, *first, len({p.feed_id for p in payloads}), managed, all(
                p.via == "fallback" for p in payloads
            )

    def feed_overlap(self):
        for (a, hosts_a), (b, hosts_b) in combinations(self.sets.items(), 2):
            if overlap := len(hosts_a & hosts_b):
                yield a, b, overlap, len(hosts_a - hosts_b), len(
                    hosts_b - hosts_a
                ), overlap / len(hosts_a | hosts_b)

    def feed_quality_scorecard(self):
        for feed_id, hosts in self.sets.items():
            exclusive = hosts.difference(
                *(other for other_id, other in self.sets.items() if other_id != feed_id)
            )
            no_mail = {host for host in hosts if not self.takes_mail(host)}
            allowed = hosts & self.allowed
            counts = map(
                len,
                (
                    hosts,
                    allowed,
                    hosts & self.grey,
                    no_mail,
                    exclusive,
                    exclusive - no_mail - allowed - self.grey,
                ),
            )
            yield feed_id, *counts, len(allowed) / len(hosts), len(no_mail) / len(hosts)

    def feed_lead_time(self):
        lags_by_feed = defaultdict(list)
        for rows in group_by_key(self.feed_hosts(), lambda row: row[1]).values():
            for feed_id, _, _, first_seen, _ in rows if len(rows) > 1 else []:
                lags_by_feed[feed_id].append(first_seen - min(row[3] for row in rows))
        for feed_id, lags in lags_by_feed.items():
            seconds = sorted(lag // timedelta(seconds=1) for lag in lags)
            n = len(lags)
            yield feed_id, n, lags.count(timedelta()), seconds[
                ceil(n / 2) - 1
            ], seconds[ceil(9 * n / 10) - 1]

    def feed_outages(self):
        polls = sorted(
            (f, min(p.fetched_at for p in poll), n, not self.hosts_in(poll))
            for (f, n), poll in self.polls.items()
        )
        runs = [list(run) for _, run in groupby(polls, lambda poll: (poll[0], poll[3]))]
        for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
            feed_id, started_at, poll_id, failed = run[0]
            if failed and len(run) >= 3:
                yield feed_id, poll_id, started_at, len(run), (
                    next_run[0][1] if next_run[0][0] == feed_id else None
                )

    def allowlist_mx_health(self):
        for host, allowed, greylisted, _ in self.override_lists():
            if not self.takes_mail(host) and not re.fullmatch(
                r"example\.(com|org|net)", host
            ):
                yield host, allowed, greylisted, self.mail_reasons.get(
                    host, "not_looked_up"
                )


class BuildModel(CollectionModel):
    @cached_property
    def built(self) -> set[str]:
        return self.named - self.allowed - self.grey

    @staticmethod
    def as_list(hosts):
        return [(host, rank, sha1(host)) for host, rank in rank_values(hosts)]

    def list_build(self):
        return self.as_list(self.built)

    def build_feed_report(self):
        included = [
            *self.counted,
            *(p for p in self.payloads if p.type not in HOST_SOURCE_TYPES),
        ]
        by_feed = group_by_key(
            sorted(included, key=lambda p: (p.fetched_at, p.payload_id)),
            lambda p: p.feed_id,
        )
        for feed_id, feed in self.feeds.items():
            outcomes = [self._outcome(p) for p in by_feed[feed_id]]
            success_times = [
                p.fetched_at for p in by_feed[feed_id] if self._outcome(p) == "ok"
            ]
            fallbacks = outcomes.count("fallback")
            counts = (
                len(outcomes),
                fallbacks,
                len(outcomes) - fallbacks - len(success_times),
            )
            yield feed_id, feed.src, *counts, (
                outcomes[-1] if outcomes else "not_fetched"
            ), max(success_times, default=None)

    @staticmethod
    def _outcome(p) -> str:
        outcomes = [
            (p.status, p.status != "ok"),
            (
                "bad_pattern",
                p.type == "html" and not all(map(compiles, p.feed.patterns or [])),
            ),
            ("unusable", p.entries is None),
            ("ok" if p.hashes else "no_result", p.type == "sha1"),
            ("no_result", not p.hosts),
            ("fallback", p.via == "fallback"),
        ]
        return next((outcome for outcome, applies in outcomes if applies), "ok")

    def feed_settings_trial(self):
        html_feed_ids = [
            feed_id for feed_id, feed in self.feeds.items() if feed.feed_type == "html"
        ]
        statuses = ["ok", "ok", "bad_pattern", "ok", "unknown_charset"]
        for proposal_no, (proposal, status) in enumerate(
            zip(EXAMPLE_PROPOSALS, statuses), 1
        ):
            trial = type(self)(self.folder)
            for feed_id in html_feed_ids:
                vars(trial.feeds[feed_id]).update(
                    {name: value for name, value in vars(proposal).items() if value}
                )
            for feed_id in html_feed_ids:
                old, new = (model.sets.get(feed_id, set()) for model in (self, trial))
                parsed_count = sum(
                    p.feed_id == feed_id and p.via == "parser"
                    for p in trial.payloads
                    if p.hosts
                )
                counts = [parsed_count, len(new), len(new - old), len(old - new)]
                yield proposal_no, feed_id, status, *(
                    counts if status == "ok" else [None] * 4
                )

    def hash_list_build(self):
        host_hashes = set(map(sha1, self.named))
        feed_hashes = {digest for _, digest, _ in self.hash_entries()}
        hashes = (host_hashes | feed_hashes) - {
            None,
            *map(sha1, self.allowed | self.grey),
        }
        return [
            (digest, rank, digest in host_hashes, digest in feed_hashes)
            for digest, rank in rank_values(hashes)
        ]

    def source_map_publish(self):
        groups = sorted(self.payloads_by(lambda p, host: (p.feed.src, host)).items())
        counts = {
            p.payload_id: Counter(set(p.hosts) if p.feed.scrape else p.hosts)
            for p in self.counted
        }
        copies = [
            max(counts[p.payload_id][host] for p in payloads)
            for (_, host), payloads in groups
        ]
        return [
            (*key, ":".join(key), n, line_no)
            for (key, _), n, line_no in zip(
                groups, copies, accumulate(copies, initial=1)
            )
        ]

    def list_build_mx_verified(self):
        verified = dict(rank_values(filter(self.takes_mail, self.built)))
        return [(host, host in verified, verified.get(host)) for host in self.built]

    def list_build_keep_grey(self):
        return [
            (host, host in self.grey, *rest)
            for host, *rest in self.as_list(self.named - self.allowed)
        ]

    def list_build_add_grey(self):
        return [
            (host, host in self.grey, *rest)
            for host, *rest in self.as_list(self.built | self.grey)
        ]

    def list_build_single_feed(self):
        return self.as_list(
            self.hosts_in(p for p in self.counted if p.feed.src == LARGEST_LIST)
        )

    def list_build_skip_feeds(self):
        included = (
            p
            for poll in self.polls.values()
            for p in (poll[:1] if poll[0].feed.scrape else poll)
        )
        hosts = self.hosts_in(
            p for p in included if p.feed.src not in (LARGEST_LIST, LARGEST_LIST_FORK)
        )
        return self.as_list(hosts - self.allowed - self.grey)

    def list_build_from_files(self):
        return self.as_list(
            self.named
            - self.hosts_in(self.readable({"whitelist_file", "greylist_file", "sha1"}))
        )

    def plain_files(self) -> dict[str, tuple[int, bytes]]:
        """Return the entry count and content of each exported file, keyed by file name."""
        verified = set(filter(self.takes_mail, self.built))
        files = {}
        source_map = [
            (src, host)
            for src, host, _, copies, _ in self.source_map_publish()
            for _ in range(copies)
        ]
        strict_map = [pair for pair in source_map if pair[0] != "greylist"] + [
            ("greylist", h) for h in self.grey
        ]
        for stem, added, pairs in (
            ("domains", set(), source_map),
            ("domains_strict", self.grey, strict_map),
        ):
            hashes = {row[0] for row in self.hash_list_build()} | set(
                map(sha1, added)
            ) - {None}
            exports = {stem: self.built | added, f"{stem}_sha1": hashes}
            exports |= (
                {f"{stem}_mx": verified | added} if verified != self.built else {}
            )
            for name, values in exports.items():
                files[f"{name}.txt"] = len(values), "\n".join(sorted(values))
                files[f"{name}.json"] = len(values), json.dumps(sorted(values))
            files[f"{stem}_source_map.txt"] = len(pairs), "".join(
                f"{src}:{host}\n" for src, host in sorted(pairs)
            )
        return {
            name: (entry_count, text.encode())
            for name, (entry_count, text) in files.items()
        }

    def plain_files_export(self):
        for name, (entry_count, content) in self.plain_files().items():
            yield name, entry_count, len(content), hashlib.sha256(content).hexdigest()

    def list_build_incremental(self):
        for host, payloads in self.payloads_by(lambda p, host: host).items():
            if host in self.built:
                yield host, min(p.fetched_at for p in payloads), max(
                    p.fetched_at for p in payloads
                ), len(payloads)

    def release_diff(self):
        hashes = {row[0] for row in self.hash_list_build()}
        for kind, old, new in (
            ("host", self.listed, self.built),
            ("hash", self.published("domains_sha1.txt"), hashes),
        ):
            yield from (
                (kind, value, "added" if value in new else "removed")
                for value in old ^ new
            )

    def list_publish_if_changed(self):
        changes = Counter((kind, change) for kind, _, change in self.release_diff())
        counts = [
            changes[kind, change]
            for kind in ("host", "hash")
            for change in ("added", "removed")
        ]
        no_mx_count = sum(not self.takes_mail(host) for host in self.built)
        return [
            (
                len(self.built),
                len(self.hash_list_build()),
                no_mx_count,
                *counts,
                any(counts),
            )
        ]


class CatalogueModel(ParsingModel):
    @cached_property
    def documents(self) -> dict:
        return {
            file.file_id: parse_strict_json(file.body)
            for file in self.table("catalogue_files", "file_id")
        }

    def catalogue_import(self):
        for file_id, document in self.documents.items():
            for service, fields in document.items() if type(document) is dict else ():
                if type(fields) is dict:
                    arrays, scalars = map(fields.get, ("hosts", "mx_hosts")), map(
                        fields.get, ALLOWED_VALUES
                    )
                    names = [
                        (
                            [x for x in array if type(x) is str]
                            if type(array) is list
                            else None
                        )
                        for array in arrays
                    ]
                    yield file_id, service, *names, *(
                        value if type(value) is str else None for value in scalars
                    )

    def catalogue_errors(self):
        for file_id, document in self.documents.items():
            if type(document) is not dict:
                yield file_id, None, (
                    "bad_json" if document is ... else "not_object"
                ), None, None
                continue
            results = {
                service: self._check_service(fields)
                for service, fields in document.items()
            }
            yield from (
                (file_id, service, error, None, None)
                for service, (errors, _) in results.items()
                for error in errors
            )
            elements = [
                (service, field, pos, item)
                for service, (_, fields) in results.items()
                for field in fields
                for pos, item in enumerate(document[service][field], 1)
            ]
            for occurrences in group_by_key(
                elements, lambda element: (element[1], repr(element[3]))
            ).values():
                item = occurrences[0][3]
                error = (
                    "not_string"
                    if type(item) is not str
                    else "duplicate" if good_name(item) else "bad_name"
                )
                yield from (
                    (file_id, s, error, field, pos)
                    for s, field, pos, _ in occurrences[error == "duplicate" :]
                )

    @staticmethod
    def _check_service(fields) -> tuple[list[str], list[str]]:
        """Return service-level errors and the array fields whose elements need validation."""
        match fields:
            case {"hosts": list()} if type(fields.get("mx_hosts", [])) is not list:
                return ["mx_not_list"], ["hosts"]
            case {"hosts": list()}:
                invalid = [
                    name
                    for name, choices in ALLOWED_VALUES.items()
                    if (fields.get(name) or choices[0]) not in choices
                ]
                errors = [f"unknown_{name.split('_')[-1]}" for name in invalid]
                return errors, [
                    field for field in ("hosts", "mx_hosts") if field in fields
                ]
        return ["no_hosts" if type(fields) is dict else "service_not_object"], []

    def host_file_errors(self):
        entries = [
            (p.payload_id, *line)
            for p in self.readable(CURATED_TYPES)
            for line in get_content_lines(p.text)
        ]
        return [row for row in entries if not good_name(row[2])]

    def data_files_verify(self):
        catalogue_error_counts = Counter(row[0] for row in self.catalogue_errors())
        host_file_error_counts = Counter(row[0] for row in self.host_file_errors())
        rows = [
            ("catalogue", file_id, catalogue_error_counts[file_id])
            for file_id in self.documents
        ]
        rows += [
            (
                "host_file",
                p.payload_id,
                host_file_error_counts[p.payload_id] + (p.text is None),
            )
            for p in self.payloads
            if p.type in CURATED_TYPES
        ]
        return [(*row, row[2] == 0) for row in rows]

    def catalogue_upsert(self):
        def drop_nulls(array):
            return [name for name in array or [] if name is not None]

        catalogue = {
            s.service: (
                drop_nulls(s.hosts),
                drop_nulls(s.mx_hosts),
                s.service_type,
                s.signup_verification,
                0,
            )
            for s in self.table("services", "service")
        }
        for edit in self.table("service_edits", "edited_at", "edit_id"):
            updates = [edit.service_type or None, edit.signup_verification or None]
            if any(
                value not in (None, *choices)
                for value, choices in zip(updates, ALLOWED_VALUES.values())
            ):
                continue
            parsed_hosts = [
                strip(line) for _, line in lines(edit.host_lines or "") if strip(line)
            ]
            entry = (
                drop_nulls(edit.hosts) + parsed_hosts,
                drop_nulls(edit.mx_hosts),
                *updates,
                1,
            )
            if old := catalogue.get(edit.service):
                entry = (
                    {*old[0], *entry[0]},
                    {*old[1], *entry[1]},
                    updates[0] or old[2],
                    updates[1] or old[3],
                    old[4] + 1,
                )
            catalogue[edit.service] = entry
        return [
            (service, sorted(hosts), sorted(servers), *rest)
            for service, (hosts, servers, *rest) in catalogue.items()
        ]

    stream_catalogue_upsert = catalogue_upsert


class Model(BuildModel, CatalogueModel):
    def host_idna_hash(self):
        for host, *_ in self.sql("host_signups"):
            try:
                yield host, host.encode("idna").decode(), hashlib.sha1(
                    host.encode("idna")
                ).hexdigest()
            except UnicodeError:
                yield host, None, None

    def hash_list_resolve(self):
        signup_counts = (
            self.duck.cursor()
            .sql(statement("host_signups"))
            .select("host", "signups")
            .fetchall()
        )
        candidates = [
            (host, "signups", signups, None) for host, signups in signup_counts
        ]
        candidates += [
            (row.name.removesuffix("."), "dns", 0, None)
            for row in self.table("dns_lookups", "lookup_id")
        ]
        for row in self.table("services", "service"):
            candidates += [
                (host, "catalogue", 0, row.service) for host in row.hosts or []
            ]
        candidates_by_hash = group_by_key(
            candidates, lambda name: sha1(to_ascii_name(name[0]))
        )
        for digest in self.published("domains_sha1.txt") - {
            sha1(to_ascii_name(host)) for host in self.listed
        }:
            if re.fullmatch("[0-9a-f]{40}", digest):
                hosts, origins, signups, services = (
                    list(zip(*candidates_by_hash[digest])) or [()] * 4
                )
                service = min(
                    (name for name in services if name is not None), default=None
                )
                yield digest, to_ascii_name(hosts[0]) if hosts else None, sorted(
                    set(origins)
                ), sum(signups), service

    def signup_screen_hashed(self):
        published = self.published("domains_sha1.txt")
        hashes = {
            host: digest
            for host, _, digest in self.host_idna_hash()
            if digest in published
        }
        return [
            (signup_id, host, hashes[host])
            for signup_id, _, host, _ in self.sql("signup_verdicts")
            if host in hashes
        ]

    def signup_screen_overrides(self):
        hosts_by_verdict = {
            "malformed": {None},
            "grey": self.grey,
            "allowed": self.allowed,
            "throwaway": self.listed,
        }
        for signup_id, _, host, _ in self.sql("signup_verdicts"):
            verdict = next(
                (name for name, hosts in hosts_by_verdict.items() if host in hosts),
                "unknown",
            )
            yield signup_id, host, verdict, host in self.listed and verdict != "throwaway"

    def lookalike_hosts(self):
        providers_by_length = group_by_key(
            {row[-1] for row in self.sql("service_hosts")}, len
        )
        for host, _, signups, _ in self.sql("host_signups"):
            candidates = [
                p
                for delta in (-1, 0, 1)
                for p in providers_by_length[len(host) + delta]
            ]
            if host not in candidates:
                yield from (
                    (host, p, signups, host in self.listed)
                    for p in candidates
                    if is_one_edit_apart(host, p)
                )

    def operator_clusters(self):
        shared_servers = {row[-1] for row in self.sql("service_servers")}
        usable = {row[0] for row in self.sql("address_checks") if row[-1]}
        addresses = {
            row[0]: row[-1]
            for row in self.sql("current_lookups")
            if row[1] == "A" and row[0] in usable
        }
        component_by_node = {}
        for host, server in (
            edge for edge in self.sql("server_links") if edge[1] not in shared_servers
        ):
            nodes = [
                ("host", host),
                ("server", server),
                *(("ip", ip) for ip in addresses.get(server, ())),
            ]
            merged = set().union(
                *(component_by_node.get(node, {node}) for node in nodes)
            )
            component_by_node.update(dict.fromkeys(merged, merged))
        for (kind, host), nodes in component_by_node.items():
            if kind == "host":
                members = {name for kind, name in nodes if kind == "host"}
                yield host, min(members), len(members), len(members & self.listed)

    def host_risk_propagation(self):
        edges = self.sql("server_links")
        trusted = {row[-1] for row in self.sql("service_hosts")}
        by_host = group_by_key(edges, lambda edge: edge[0])
        by_server = group_by_key(edges, lambda edge: edge[1])
        roles = {
            host: (
                "listed"
                if host in self.listed
                else "trusted" if host in trusted else "open"
            )
            for host in by_host
        }
        risk = {host: float(role == "listed") for host, role in roles.items()}
        for _ in range(10):
            server_risk = {
                server: mean(risk[host] for host, _ in group)
                for server, group in by_server.items()
            }
            risk |= {
                host: mean(server_risk[s] for _, s in group)
                for host, group in by_host.items()
                if roles[host] == "open"
            }
        return [(host, role, risk[host]) for host, role in roles.items()]

    @cached_property
    def source_sets(self) -> dict[str, set[str]]:
        return {
            src: {row[1] for row in rows}
            for src, rows in sorted(
                group_by_key(self.sql("source_claims"), lambda r: r[0]).items()
            )
        }

    def feed_trust_scores(self):
        trust = dict.fromkeys(self.source_sets, 1.0)
        for _ in range(10):
            host_scores = sum(
                (
                    Counter(dict.fromkeys(hosts, trust[src]))
                    for src, hosts in self.source_sets.items()
                ),
                Counter(),
            )
            means = {
                src: mean(host_scores[host] for host in hosts)
                for src, hosts in self.source_sets.items()
            }
            trust = {src: score / max(means.values()) for src, score in means.items()}
        return [
            (src, len(hosts), trust[src]) for src, hosts in self.source_sets.items()
        ]

    def feed_cover_order(self):
        uncovered = set(self.listed)
        for step in range(1, len(self.source_sets) + 1):
            src = max(
                self.source_sets, key=lambda src: len(self.source_sets[src] & uncovered)
            )
            if newly_covered := self.source_sets[src] & uncovered:
                uncovered -= newly_covered
                yield step, src, len(newly_covered), len(self.listed - uncovered)
