"""Detection of publicly routable IPv4 addresses."""

from ipaddress import IPv4Network

from postsieve.functions.sql import literal, is_in

# Private, loopback, link-local, documentation, benchmarking, multicast and reserved ranges.
NON_PUBLIC_NETWORKS = (
    "0.0.0.0/8",
    "10.0.0.0/8",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.168.0.0/16",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "224.0.0.0/4",
    "240.0.0.0/4",
)
# Anycast addresses inside those ranges that are globally reachable.
PUBLIC_EXCEPTIONS = ("192.0.0.9", "192.0.0.10")

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED_QUAD = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def is_public_ipv4(address: str) -> str:
    """Check whether the address is a publicly routable dotted quad without leading zeros."""
    in_special_range = " OR ".join(
        f"(number >= {int(network[0])}L AND number <= {int(network[-1])}L)"
        for network in map(IPv4Network, NON_PUBLIC_NETWORKS)
    )
    return rf"""CASE
        WHEN {is_in(address, PUBLIC_EXCEPTIONS)} THEN true
        WHEN {address} RLIKE {literal(_DOTTED_QUAD)} THEN aggregate(
            split({address}, r'\.'), 0L,
            (number, octet) -> number * 256 + CAST(octet AS int),
            number -> NOT ({in_special_range}))
        ELSE false END"""
