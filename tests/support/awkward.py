"""Small test tables covering edge cases. All data, including the malformed bytes, is synthetic."""

import hashlib
import json
from itertools import count

from postsieve.plans.lists import LARGEST_LIST
from tests.support.rows import at

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
CURATED_LIST_URL = "https://raw.forge.example/keepers/static/main/lists/by_hand.txt"
EXTERNAL_LIST_URL = "https://lists.example:8443/a"


def _sha1(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


FEEDS = [
    (1, "grey", "greylist"),
    (2, "grey.txt", "greylist_file", None, None, None, None, True),
    (3, "allow", "whitelist", None, True),
    (4, "allow.txt", "whitelist_file", None, None, "latin-1", None, False),
    (5, "own.txt", "file"),
    (6, LARGEST_LIST, "list", True),
    (7, CURATED_LIST_URL, "list", False),
    (8, EXTERNAL_LIST_URL, "list", True, None, "utf-16"),
    (9, EXTERNAL_LIST_URL, "list", None, None, "KOI8-R"),
    (10, "it's ${odd}\\", "list", None, None, "no-such-charset"),
    (11, "hashes", "sha1", True, None, "utf-8"),
    (12, EXTERNAL_LIST_URL + "/b", "json"),
    (13, "pages", "html", None, None, None, []),
    (
        14,
        "chain",
        "html",
        None,
        None,
        None,
        ["(?s)<ul>(.*?)</ul>", r"[a-z&#;0-9]+\.test"],
    ),
    (15, "broken", "html", None, None, None, ["(unclosed", None, "x?"]),
    (16, "named", "html", None, None, None, [r"<i>(?P<the_host>.+)?(!)?</i>"]),
    (17, "rotating", "list", None, True),
    (18, "socket", "ws", None, None, "utf-16"),
    (19, "addresses", "custom", None, True, "latin-1"),
    (20, "table", "csv"),
    (21, "Upper", "LIST"),
    (22, "idle", "json"),
]

SUFFIX_RULES = list(
    enumerate(
        [
            "// rules",
            "",
            "test",
            "com",
            f"{NBSP}ZZ  trailing text",
            "co.zz",
            "co.zz",
            "*.xw",
            "!registry.xw",
            "*.deep.registry.xw",
            "øy.zz",
            "it's.zz",
            "// ===BEGIN PRIVATE DOMAINS===",
            "dyn.test",
            "test",
            "private",
        ]
    )
)

_HOSTS = [
    "# comment",
    "a.test",
    "A.TEST.",
    " @b.test; ",
    f"{NBSP}c.co.zz\N{IDEOGRAPHIC SPACE}",
    "\N{KELVIN SIGN}.test",
    "co.zz",
    "x.y.xw",
    "y.xw",
    "registry.xw",
    "e..mpty.test",
    "e.mpty..test",
    "a.mail2.test",
    "x.private",
    "sub.good.test",
    "good.test",
    "both.test",
    "grey.test",
    "local.test",
    "tëst.test",
    "a.test # note",
    "one.test\N{LINE SEPARATOR}two.test\x0bthree.test",
    "x" * 63 + ".test",
    "x" * 64 + ".test",
    "x." + "y" * 63 + ".test",
    "x." + "y" * 64 + ".test",
    "x." + "y" * 63 + ".a." + "y" * 63 + ".test",
    "x" + ".a" * 300 + ".test",
]
_JSON_BODIES = [
    '["j.test", 7, null, "", ["n.test"], "domains", "\\u006a2.test", "nl.test\\n", "\'q\\"\\\\"]',
    BOM + '{"domains": ["bom.test"]}',
    BOM + BOM + '["twice.test"]',
    '{"domains": [], "spare": "spare.test"}',
    '{"domains": ["first.test"], "domains": {"email": "u@last.test"}}',
    '{"domains": null, "email": "u@never.test"}',
    '{"domains": "[\\"text.test\\"]"}',
    '{"email": "Box@Mixed.test"}',
    '{"email": "u@tail.test\\n"}',
    '{"email": "u\\r@cr.test"}',
    '{"email": 5}',
    '[{"name": "inner.test"}]',
    "[ ]",
    "{}",
    '["trailing.test"] x',
    '["a.test"],"end"',
    '["a.test"],"end"]',
    "['single.test']",
    '["comma.test",]',
    '"bare.test"',
    " ",
]
_CSV_BODIES = [
    'id,"domain",domain\n1,a.test,x\r2,"b,""c"""\r\n3,\n4\n\n5,open.test,"oops\n6, Padded.test \n7,in"side\n8,""',
    "Domain\nnone.test",
    '"domain\nopen.test',
]


def _make_payloads() -> list[tuple]:
    ids = count(1)

    def make_row(
        feed_id: int, body: str | bytes | None, status: int | None = 200
    ) -> tuple:
        n = next(ids)
        return (
            n,
            n,
            feed_id,
            1,
            at(n % 5, microseconds=n),
            status,
            body.encode() if isinstance(body, str) else body,
        )

    def make_poll_rows(
        feed_id: int, poll_id: int, *bodies: str | None, step: int = 1
    ) -> list[tuple]:
        return [
            (
                next(ids),
                poll_id,
                feed_id,
                1 + n * step,
                at(1, hours=23, minutes=20 * n),
                200,
                body and body.encode(),
            )
            for n, body in enumerate(bodies)
        ]

    hash_lines = [
        _sha1("hidden.test").upper(),
        _sha1("good.test"),
        _sha1("grey.test") + " ",
        " " + _sha1("x"),
        "abc",
    ]
    rows = [
        *(
            make_row(18, body, None)
            for body in (None, b"Dignored.test", None, None, None, None)
        ),
        make_row(1, "grey.test\nboth.test\nonly-grey.test\ng..rey.test"),
        make_row(1, "<p>Guarded by <b>shield.test</b></p>", 503),
        make_row(2, None, None),
        *make_poll_rows(
            3,
            900,
            "",
            "good.test\nBOTH.test\nexample.com\nno_name\n-lead.test\nDigit2.x2y.test",
        ),
        make_row(4, "# füll\nlocal.test".encode("latin-1"), None),
        make_row(4, None, None),
        *(
            make_row(5, body, None)
            for body in (BOM + "own.test\rmine.test", b"", b"\xff\xfe", None)
        ),
        make_row(6, "\r\n".join(_HOSTS)),
        make_row(6, "0.0.0.0 f1.test f2.test f3.test\tf4.test"),
        make_row(6, b"\xed\xa0\x80 surrogate.test "),
        make_row(7, "a.test\nkept.test\nkept.test\n"),
        make_row(8, "a.test\nwide.test".encode("utf-16")),
        make_row(8, b"\xff\xfea"),
        make_row(8, b"\xff\xfe"),
        make_row(9, "# список\na.test\na.test\na.test".encode("koi8-r")),
        make_row(10, "a.test"),
        make_row(10, None),
        make_row(11, "\n".join(hash_lines * 2) + "\n# checked against b.test today"),
        make_row(11, _sha1("y") + " é"),
        make_row(11, "nothing"),
        *(make_row(12, text) for text in _JSON_BODIES),
        make_row(
            13,
            "<option>@o.test (PW)</option><OPTION x>p&#46;test</OPTION><option>q&period;test</option>",
        ),
        make_row(13, "<option>random</option><footer>footer.test</footer>"),
        make_row(14, "out.test <ul>\n<li>in.test<li>&#101;nt.test</ul>"),
        make_row(15, "<b>rescued.test</b>"),
        make_row(
            16, "<i></i>\n<i>n&amp;m\r&notit;&#x1F600;&#0;&#150;</i>\n<i>named.test</i>"
        ),
        *make_poll_rows(
            17,
            901,
            *["r1.test\nr1.test"] * 4,
            "r2.test",
            *["r1.test"] * 4,
            "missed.test",
            step=3,
        ),
        *make_poll_rows(17, 902, "r3.test", None, "late.test"),
        *make_poll_rows(17, 903, "", "unreached.test"),
        *make_poll_rows(17, 904, "r1.test", "r4.test", "r4.test", step=0),
        *make_poll_rows(19, 901, "u@c1.test\nno at\n\n \nv@w@C2.test\nu@", "ü@c3.test"),
        *(make_row(20, text) for text in (*_CSV_BODIES, None, b"\xff")),
        make_row(21, "upper.test"),
        make_row(99, "stranger.test"),
        *(
            (
                next(ids),
                950 + n,
                7,
                1,
                at(10 + n // 2),
                500,
                b"" if n != 3 else b"a.test",
            )
            for n in range(8)
        ),
    ]
    return rows + rows[::3]


def _make_socket_frames() -> list[tuple]:
    bodies = {
        1: {5: "hello", 2: "x\rDs1.test, S2.test,,", 9: "Dsecond.test", 12: None},
        2: {1: "Dshort.test", 2: "b"},
        3: {1: "Dnull.test", 2: None, 3: "c", 4: "d"},
        4: {1: "a", 2: " Dlate.test", 3: "see 'seen.test'", 4: "Dfourth.test"},
        5: {1: "", 2: "", 3: "D"},
        999: {1: "a", 2: "b", 3: "Dorphan.test"},
    }
    return [
        (payload_id, seq, at(), body)
        for payload_id, frames in bodies.items()
        for seq, body in frames.items()
    ] * 2


def _make_dns_lookups() -> list[tuple]:
    addresses = """
        0.1.2.3 10.0.0.1 127.0.0.1 169.254.0.1 172.31.255.255 192.0.0.8 192.0.2.1 192.168.0.1 198.19.0.1
        198.51.100.1 203.0.113.9 224.0.0.1 255.255.255.255 01.2.3.4 1.2.3 1.2.3.256 ::1 x
        172.32.0.0 192.0.0.9 223.255.255.255"""
    answers = [
        ("A.test.", "MX", "timeout", None),
        ("a.test", "MX", "ok", ["MX.pool.test.", "mx.pool.test", None, "down.test."]),
        *(
            (host, "MX", "ok", ["mx.pool.test."])
            for host in (
                "kept.test",
                "c.co.zz",
                "back.test",
                "sibling.test",
                "grey.test",
            )
        ),
        ("chain1.test", "MX", "ok", ["twin.test.", "in.post.test."]),
        ("chain2.test", "MX", "ok", ["down.test.", "far.test."]),
        ("chain3.test", "MX", "ok", ["far.test."]),
        ("alone.test", "MX", "ok", ["spoilt.test."]),
        ("honest.test", "MX", "ok", ["in.post.test.", "in2.post.test."]),
        ("post.test", "MX", "ok", ["in.post.test."]),
        ("good.test", "MX", "ok", [".", "in.post.test."]),
        ("both.test", "MX", "ok", ["LOCALHOST."]),
        ("j.test", "MX", None, ["ignored.test."]),
        ("o.test", "MX", "ok", []),
        ("mine.test", "MX", "no answer section", None),
        ("twodots.test..", "MX", "ok", ["x.."]),
        *(
            (name, "A", "ok", ["100.64.0.1", "100.64.0.1", None])
            for name in ("mx.pool.test.", "twin.test", "j.test", "mine.test")
        ),
        ("spoilt.test", "A", "ok", ["100.64.0.1", "10.0.0.1"]),
        ("in.post.test", "A", "ok", ["100.64.0.2"]),
        ("down.test", "A", "ok", ["100.64.0.3"]),
        ("down.test", "A", "answer refused", ["100.64.0.3"]),
        ("ranges.test", "A", "ok", [*addresses.split(), "1.2.3.4\n", ""]),
        ("a.test", "TXT", "ok", ["text"]),
    ]
    rows = [
        (n, name, rdtype, at(2), status, records)
        for n, (name, rdtype, status, records) in enumerate(answers)
    ]
    return [*rows, *rows[:5], (99, "a.test", "MX", at(1), "ok", ["outdated.test."])]


def _make_published_lines() -> list[tuple]:
    domains = [
        "a.test",
        "a.test\r",
        "kept.test",
        "c.co.zz",
        "co.zz",
        "back.test",
        "honest.test",
        "UP.test",
        "e..mpty.test",
    ]
    domains += ["x.a.test", "orphan.test", "", f" {NBSP}"]
    source_map_lines = [f"{EXTERNAL_LIST_URL}:a.test"] * 2 + [
        f"{LARGEST_LIST}:{host}" for host in ("a.test", "honest.test", "good.test")
    ]
    source_map_lines += [
        f"{CURATED_LIST_URL}:kept.test",
        f"{EXTERNAL_LIST_URL}:kept.test",
        "https://raw.forge.example/a/b:back.test",
        "it's:c.co.zz",
    ]
    source_map_lines += ["no colon", ":x.a.test", "nothing:"]
    files = {
        (at(0), "domains.txt"): ["back.test", "gone.test", "a.test"],
        (at(2), "domains_mx.txt"): ["a.test"],
        (at(2, hours=6), "domains.txt"): ["gone.test ", "a.test", "a.test"],
        (at(5), "domains.txt"): domains,
        (at(5), "domains_strict.txt"): ["a.test", "grey.test", "kept.test"],
        (at(5), "domains_mx.txt"): ["a.test", "stale.test"],
        (at(5), "domains_sha1.txt"): [
            *map(_sha1, ("a.test", "hidden.test", "xn--tst-jma.test")),
            _sha1("kept.test").upper(),
        ],
        (at(5), "domains_source_map.txt"): source_map_lines,
        (at(5), "notes.txt"): ["a:b"],
    }
    return [(*file_key, line) for file_key, lines in files.items() for line in lines]


def _make_signups() -> list[tuple]:
    hosts = """
        a.test gone.test back.test grey.test good.test both.test hidden.test sibling.test post.test honest.test up.test
        y.x.a.test y.a.test x.a.test z.co.zz a.y.xw y.xw xw x.deep.registry.xw a..test x.øy.zz x.it's.zz x.private
        pots.test pos.test posst.test posttest pöst.test ost.test post.tesx TËST.test xn--tst-jma.test"""
    emails = [f"User@{host}" for host in hosts.split()]
    emails += [
        None,
        "",
        "plain",
        "u@",
        "u@ .;",
        "@post.test",
        " U @@Post.Test, ",
        "u@post.test\t",
        "u@b@a.test",
    ]
    emails += [
        "u@tëst\N{IDEOGRAPHIC FULL STOP}test",
        "u@" + "x" * 64 + ".test",
        "u@" + "ü" * 60,
    ]
    rows = [
        (n, n % 2, n % 7 or None, at(hours=6 * (n % 26) - 6), at(n % 9), email, None)
        for n, email in enumerate(emails * 3)
    ]
    domain_histories = [
        ("post.test", "a.test"),
        ("a.test", ""),
        ("gone.test",),
        ("back.test",),
        ("", "a.test"),
    ]
    rows += [
        (
            500 + 2 * n + k,
            3,
            n,
            at(microseconds=-1),
            at(5 - k),
            f"u@{host}",
            "2001:db8::1",
        )
        for n, history in enumerate(domain_histories)
        for k, host in enumerate(history)
    ]
    # Two sessions that merge only through a late-arriving sign-up, and a third that starts one microsecond too late.
    minutes = [0, 10, 20, 30, 40, 60, 70, 80, 90, 50, *[100.00000002] * 5]
    rows += [
        (
            600 + n,
            n % 3,
            None,
            at(hours=23, minutes=minute),
            at(9 if minute == 50 else n % 2 * 4),
            "u@a.test",
            "100.64.0.9",
        )
        for n, minute in enumerate(minutes)
    ]
    return rows + rows[::4]


SERVICES = [
    (
        "Post",
        ["post.test", "POST.test", None, "pöst.tes"],
        ["IN.post.test", "in2.post.test"],
        "free",
        "none",
    ),
    ("Also", ["post.test", "a.test", "grey.test"], ["in2.post.test"], "paid", "none"),
    (
        "Relay",
        ["r.test", "r.test", "", "good.test"],
        ["in.post.test", None],
        "forwarding",
        "",
    ),
    ("Bare", None, None, "odd", None),
]

_EDITS = [
    (
        1,
        at(3),
        "Post",
        ["new.test", None, ""],
        f" piped.test\r\n{NBSP}\rpost.test",
        None,
        "paid",
        None,
    ),
    (2, at(1), "Post", None, None, ["in3.post.test"], "forwarding", "email"),
    (3, at(3), "Post", [], "", [], "", ""),
    (4, at(4), "Post", ["lost.test"], None, None, "Free", None),
    (5, at(1), "Once", ["b.test", "a.test"], "b.test", ["m.test", "m.test"]),
    (6, at(2), "Twice", ["b.test", "b.test"], None, None, "free"),
    (7, at(2), "Twice", None, None, None, "paid"),
    (8, at(5), "Never", ["n.test"], None, None, "free", "sms"),
    (9, at(0), "post "),
    (10, at(6), "Bare"),
]

_DOCUMENTS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '"{}"',
    '{"a": {"hosts": []}} {}',
    BOM + "{}",
    '{"a": {"hosts": ["x.test"]}, "b": {"hosts": ["y.test"]}, "a": {"hosts": 1, "hosts": ["y.test"], "type": 1e400}}',
    json.dumps(
        {
            "": {
                "hosts": [
                    "a.test",
                    "A.test",
                    "a.test",
                    5,
                    None,
                    ["a.test"],
                    "-a.test",
                    "-a.test",
                    "a.test\n",
                    "a.b",
                    "5",
                ]
            },
            'q"\\.ü': {
                "hosts": ["b.test"],
                "mx_hosts": ["a.test", "a.test"],
                "type": "Free",
                "signup_verification": ["none"],
            },
            "text": "{}",
            "nothing": None,
            "no hosts": {"hosts": "[]", "mx_hosts": ["c.test", 1], "type": "odd"},
            "null mx": {"hosts": ["b.test", "d.test"], "mx_hosts": None, "type": "odd"},
            "later": {
                "hosts": ["d.test"],
                "mx_hosts": ["c.test"],
                "type": True,
                "signup_verification": "0",
                "extra": 1,
            },
            **{
                f"blank {n}": {"hosts": [], "type": blank}
                for n, blank in enumerate([None, False, 0, -0.0, "", [], {}])
            },
        },
        indent=1,
    ),
]


def _make_reports() -> list[tuple]:
    domains = [
        "a.test",
        "a.test",
        "a.test",
        "kept.test",
        "back.test",
        "orphan.test",
        "A.test",
        "good.test",
        "UP.test",
        "%s $1",
    ]
    bodies = [
        f"### Domain name\n\n{domain}\n\n### Source list\n\n{EXTERNAL_LIST_URL}\n\n### Details\n\nNone."
        for domain in domains
    ]
    bodies += [
        None,
        "",
        "### Domain name\n\n\n### Source list\n\nsomewhere",
        f"Hello\r\n### Domain name{NBSP}\r\n\r\n kept.test{NBSP}\r\n\r\n### Domain name\r\nsecond.test",
        "x\r### Domain name\na.test",
        "### domain name\na.test\n#### Source list\nx",
        "### Source list\n \n### Domain name\na.test\nkept.test\n",
        "### Domain name\n ",
    ]
    return [
        (n, at((7 - n) % 5), n % 3 or None, body) for n, body in enumerate(bodies)
    ] * 2


TABLES = {
    "feeds": FEEDS,
    "suffix_rules": SUFFIX_RULES,
    "payloads": _make_payloads(),
    "socket_frames": _make_socket_frames(),
    "dns_lookups": _make_dns_lookups(),
    "published_lines": _make_published_lines(),
    "signups": _make_signups(),
    "services": SERVICES,
    "service_edits": _EDITS + _EDITS[3:6],
    "catalogue_files": [(n, at(), body) for n, body in enumerate(_DOCUMENTS)],
    "reports": _make_reports(),
    "pages": [
        (2, None, "edge.test <b>A.test</b> 'a.test' b.test c.test co.zz\n"),
        (1, None, '".a.test"'),
        (3, "u", None),
    ],
}
