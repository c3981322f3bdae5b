"""Hostname normalisation, syntax validation, extraction from free text and hashing."""

from postsieve.functions.sql import literal

# Leading and trailing punctuation found around hosts in feeds and manual input.
TRIM_CHARACTERS = " .,;@"
# A host delimited by quotes, whitespace or tags.
HOST_IN_TEXT_REGEX = r"""(?i)["'\s>]([a-z0-9.-]{1,63}\.[a-z-]{2,63})["'\s<]"""
# Hostnames in curated files: either case, digits anywhere, no leading or trailing hyphen in the first label.
CURATED_NAME_REGEX = (
    r"\A[A-Za-z0-9](?:[A-Za-z0-9-]{0,253}[A-Za-z0-9])?(?:\.[A-Za-z0-9-]{2,64})++\z"
)

_HOST_FORMAT_REGEX = r"\A[a-z0-9-]{1,63}+\.[a-z.-]{2,}+\z"


def normalise(entry: str) -> str:
    return f"btrim(lower({entry}), {literal(TRIM_CHARACTERS)})"


def after_first_at(address: str) -> str:
    """Return the substring after the first ``@``; null if there is no ``@``."""
    return f"if(contains({address}, '@'), substring({address}, instr({address}, '@') + 1), NULL)"


def extract_email_host(address: str) -> str:
    """Extract the normalised host of an email address; null if it has none."""
    return f"nullif({normalise(after_first_at(address))}, '')"


def extract_email_local_part(address: str) -> str:
    """Extract the lowercased text before the first ``@``."""
    return f"lower(substring_index({address}, '@', 1))"


def has_host_syntax(host: str) -> str:
    r"""Whether the whole host matches ``[a-z0-9-]{1,63}(\.[a-z.-]{2,63})+``.

    That pattern is ambiguous, since a dot may start a group or lie within one, and matching it
    recurses once per group, so a long junk line could overflow an executor's stack. Here a linear
    pattern checks the characters, which settles every host whose tail fits in one group. For longer
    ones a fold over the labels tracks the lengths that the last group can have, its dot included.
    """
    next_sizes = "transform(if(array_max(sizes) >= 3, array_append(sizes, 0), sizes), n -> n + 1 + length(label))"
    has_valid_suffix = rf"""aggregate(
        split(substring({host}, instr({host}, '.') + 1), r'\.'),
        array(64),
        (sizes, label) -> filter({next_sizes}, n -> n <= 64),
        sizes -> exists(sizes, n -> n >= 3))"""
    return f"({host} RLIKE {literal(_HOST_FORMAT_REGEX)} AND (octet_length({host}) <= 65 OR {has_valid_suffix}))"


def is_valid_curated_name(name: str) -> str:
    return f"({name} RLIKE {literal(CURATED_NAME_REGEX)})"


def has_empty_label(host: str) -> str:
    return f"contains(concat('.', {host}, '.'), '..')"


def host_sha1(host: str) -> str:
    """Return the SHA-1 hash used to publish an ASCII host; null if the host has an empty label."""
    return f"if({has_empty_label(host)}, NULL, sha1({host}))"


def extract_hosts_from_text(text: str) -> str:
    """Extract all candidate hosts from free text. Each match consumes both of its delimiters."""
    return f"regexp_extract_all({text}, {literal(HOST_IN_TEXT_REGEX)}, 1)"


def normalise_dns_name(name: str) -> str:
    """Lowercase a DNS name and remove its trailing dot."""
    return f"lower(if(endswith({name}, '.'), left({name}, length({name}) - 1), {name}))"
