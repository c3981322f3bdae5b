"""Public-suffix rules for finding the registrable domain of a host."""

import hashlib
from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Iterable
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.hosts import has_host_syntax
from postsieve.functions.sql import literal, is_in
from postsieve.functions.text import SPACE
from postsieve.scale.joins import JoinSide, lookup
from postsieve.scale.stages import pin

# Maximum number of lines to compile into SQL: about twenty times the size of the Public Suffix List.
MAX_RULES = 200_000
PRIVATE_SECTION = "===BEGIN PRIVATE DOMAINS==="

_IS_PRIVATE_SECTION_START = f"contains(line, {literal(PRIVATE_SECTION)})"
_FIRST_WORD = f"lower(regexp_extract(line, {literal(f'[^{SPACE}]+')}, 0))"
_RULE = rf"regexp_replace({_FIRST_WORD}, r'\A(!|\*\.)', '') AS rule"
_KIND = f"""CASE
    WHEN {_FIRST_WORD} = '' OR startswith({_FIRST_WORD}, '//') THEN NULL
    WHEN startswith({_FIRST_WORD}, '!') THEN 'exception'
    WHEN startswith({_FIRST_WORD}, '*.') THEN 'wildcard'
    ELSE 'normal' END AS kind"""


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse the numbered lines of a public-suffix file into distinct ``rule``, ``kind`` and ``section`` rows."""
    private_section_start = (
        lines.where(_IS_PRIVATE_SECTION_START).agg(F.min("line_no")).scalar()
    )
    return (
        lines.withColumn("marker", private_section_start)
        .selectExpr(
            _RULE, _KIND, "if(line_no > marker, 'private', 'public') AS section"
        )
        .where("kind IS NOT NULL")
        .distinct()
    )


class Suffixes(ABC):
    """Matcher for public-section rules. The longest matching exception takes precedence, then the longest suffix."""

    def split(self, hosts: DataFrame) -> DataFrame:
        """Add the ``suffix`` and the ``registrable`` domain of each ``host``; either may be null."""
        label = f"substring_index({_suffix_plus_one('host', '_labels')}, '.', 1)"
        suffix = "substring_index(host, '.', -_labels)"
        return self._with_labels(hosts).selectExpr(
            *hosts.columns,
            f"{suffix} AS suffix",
            f"concat(nullif({label}, ''), '.', {suffix}) AS registrable",
        )

    def judge(self, hosts: DataFrame) -> DataFrame:
        """Add the validation ``status`` of each ``host``: ``bad_syntax``, ``bad_suffix`` or ``valid``."""
        status = f"""CASE
            WHEN NOT {has_host_syntax("host")} THEN 'bad_syntax'
            WHEN registrable IS NULL THEN 'bad_suffix'
            ELSE 'valid' END"""
        return self.split(hosts).selectExpr(*hosts.columns, f"{status} AS status")

    @abstractmethod
    def digest(self) -> str:
        """Return a hash of the rules for change detection."""

    @abstractmethod
    def _with_labels(self, hosts: DataFrame) -> DataFrame:
        """Add ``_labels``, the number of labels in the public suffix of each ``host``; null if no rule matches."""


class SuffixTable(Suffixes):
    """Matcher for rule sets too large to compile. Joins the candidate suffixes of each distinct host to the rules."""

    def __init__(self, rules: DataFrame):
        self._rules = JoinSide.of(rules.select("rule", "kind"))
        (self._depth,) = self._rules.table.selectExpr(
            "coalesce(max(size(split(rule, '[.]'))), 1)"
        ).first()

    def digest(self) -> str:
        return str(
            self._rules.table.selectExpr("bit_xor(xxhash64(rule, kind))").first()[0]
        )

    def _with_labels(self, hosts: DataFrame) -> DataFrame:
        hosts = pin(hosts)
        depths = f"explode(sequence(1, least(size(split(host, '[.]')), {self._depth}))) AS depth"
        candidates = hosts.select("host").dropna().distinct().selectExpr("host", depths)
        candidates = candidates.selectExpr(
            "*", "substring_index(host, '.', -depth) AS rule"
        )
        label_count = """coalesce(
            max(if(kind = 'exception', depth - 1, NULL)),
            max(CASE WHEN kind = 'normal' THEN depth WHEN rule != host THEN depth + 1 END)) AS _labels"""
        return lookup(
            hosts,
            lookup(candidates, self._rules, "rule", "inner")
            .groupBy("host")
            .agg(F.expr(label_count)),
            "host",
        )


class SuffixRules(Suffixes):
    """Public-section rules compiled into one hash-set lookup per rule kind and label count.

    Matching needs no join or shuffle and also works on array elements, so a payload can be parsed,
    validated and, if necessary, searched within the task that reads it.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        rules = sorted(set(rules))
        self._digest = hashlib.sha256(ascii(rules).encode()).hexdigest()
        rule_counts_by_tld = Counter(rule.rpartition(".")[2] for rule, _ in rules)
        # Fast path: most hosts have a TLD whose only rule is the TLD itself, and need just one lookup.
        self._plain_top_levels = []
        self._rules = defaultdict(list)
        for rule, kind in rules:
            if kind == "normal" and rule_counts_by_tld[rule] == 1:
                self._plain_top_levels.append(rule)
            else:
                self._rules[kind, rule.count(".") + 1].append(rule)

    @classmethod
    def load(cls, lines: DataFrame) -> Suffixes:
        """Compile the rules in a file's numbered lines, falling back to ``SuffixTable`` above ``MAX_RULES`` lines."""
        parsed_lines = lines.selectExpr(
            "line_no", _RULE, _KIND, f"{_IS_PRIVATE_SECTION_START} AS opens_private"
        )
        rows = parsed_lines.take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            return SuffixTable(parse_rules(lines).where("section = 'public'"))
        last_public_line = min(
            (row.line_no for row in rows if row.opens_private), default=inf
        )
        return cls(
            (row.rule, row.kind)
            for row in rows
            if row.kind and row.line_no <= last_public_line
        )

    def digest(self) -> str:
        return self._digest

    def suffix_labels(self, host: str) -> str:
        """Return a SQL expression for the number of labels in the host's public suffix; null if no rule matches."""
        cases = []
        for (kind, label_count), rules in self._rules.items():
            suffix = f"substring_index({host}, '.', {-label_count})"
            condition = is_in(suffix, rules) + (
                f" AND {suffix} != {host}" if kind == "wildcard" else ""
            )
            length = label_count + {"exception": -1, "normal": 0, "wildcard": 1}[kind]
            cases.append((kind == "exception", length, condition))
        has_plain_tld = is_in(
            f"substring_index({host}, '.', -1)", self._plain_top_levels
        )
        branches = " ".join(
            f"WHEN {condition} THEN {length}"
            for _, length, condition in sorted(cases, reverse=True)
        )
        return f"CASE WHEN {has_plain_tld} THEN 1 {branches} END"

    def is_registrable(self, host: str) -> str:
        """Return a SQL predicate that checks whether the host is a registrable domain or a subdomain of one."""
        return f"coalesce(NOT startswith({_suffix_plus_one(host, self.suffix_labels(host))}, '.'), false)"

    def is_valid_host(self, host: str) -> str:
        """Return the SQL predicate that every listed, allowlisted or greylisted host must satisfy."""
        return f"({has_host_syntax(host)} AND {self.is_registrable(host)})"

    def _with_labels(self, hosts: DataFrame) -> DataFrame:
        return hosts.selectExpr("*", f"{self.suffix_labels('host')} AS _labels")


def _suffix_plus_one(host: str, label_count: str) -> str:
    """Return a SQL expression for the host's last ``label_count`` labels plus the preceding one (empty if absent)."""
    return f"substring_index(concat('.', {host}), '.', -1 - {label_count})"
