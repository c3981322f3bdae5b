"""Compute the host, hash and feed aggregates that a build needs in a single pass over a harvest."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postsieve.functions.hosts import host_sha1
from postsieve.functions.sql import exprs, string_array
from postsieve.operators.harvest import OUTCOMES, Harvest
from postsieve.operators.lists import HASH_FLAG_AGGREGATES, is_listed, set_digest
from postsieve.scale.joins import union_all
from postsieve.scale.stages import pin_measured
from postsieve.sources.feeds import Feeds

LIST_KINDS = ("host", "hash")
_FLAGS = ("named", "allowed", "grey")
_PAYLOAD_COLUMNS = ("fetched_at", "payload_id", "outcome")
# String or struct aggregates would force a sort of all hosts and hashes, so the outcome and sort key are numeric.
_PAYLOAD_SORT_KEY = f"unix_micros(fetched_at) * {2**64}BD + payload_id"
_FEED_AGGREGATES = (
    "count(payload_id) AS payloads",
    "count_if(outcome = 'fallback') AS fallbacks",
    "count_if(outcome NOT IN ('ok', 'fallback')) AS failed",
    f"max_by(array_position({string_array(OUTCOMES)}, outcome), {_PAYLOAD_SORT_KEY}) AS outcome_no",
    "max(if(outcome = 'ok', fetched_at, NULL)) AS last_ok_at",
)


@dataclass(frozen=True)
class Ledger:
    """Materialised aggregates with one row per ``kind`` (host, hash or feed) and ``value``."""

    feeds: Feeds
    rows: DataFrame
    digests: Mapping[str, str]
    """The ``set_digest`` of the listed values for each kind in ``LIST_KINDS``."""

    @classmethod
    def of(cls, harvest: Harvest, keep_grey: bool = False) -> "Ledger":
        """Deduplicate mentions and payloads in one shuffle, then aggregate hashes and feeds in a much smaller one."""
        feed_key_expr = "array(struct('feed' AS kind, string(feed_id) AS value))"
        keys_expr = f"concat({feed_key_expr}, transform(hosts, host -> struct('host' AS kind, host AS value)))"
        payloads = harvest.counted(harvest.feeds, once=False)
        mentions = payloads.selectExpr(
            *_PAYLOAD_COLUMNS, *harvest.meanings(), f"inline({keys_expr})"
        )
        payload_cols = exprs(
            *(
                f"if(kind = 'feed', {column}, NULL) AS {column}"
                for column in _PAYLOAD_COLUMNS
            )
        )
        flag_aggs = exprs(*(f"max({flag}) AS {flag}" for flag in _FLAGS))
        with_hash_expr = f"stack(2, kind, value, 'hash', if(kind = 'host', {host_sha1('value')}, NULL)) AS (kind, value)"
        default_flags = [f"false AS {flag}" for flag in _FLAGS]
        entries = union_all(
            mentions.groupBy("kind", "value", *payload_cols)
            .agg(*flag_aggs)
            .selectExpr(*_PAYLOAD_COLUMNS, *_FLAGS, with_hash_expr),
            harvest.feed_hashes().selectExpr(
                "'hash' AS kind", "sha1 AS value", "true AS fed", *default_flags
            ),
            harvest.feeds.table(payloads.sparkSession).selectExpr(
                "'feed' AS kind", "string(feed_id) AS value"
            ),
        ).fillna({"fed": False})
        totals = (
            entries.where("value IS NOT NULL")
            .groupBy("value", "kind")
            .agg(*exprs(*HASH_FLAG_AGGREGATES, *_FEED_AGGREGATES))
        )
        digests = {
            kind: set_digest("value", f"kind = '{kind}' AND {is_listed(keep_grey)}")
            for kind in LIST_KINDS
        }
        return cls(harvest.feeds, *pin_measured(totals, **digests))

    def listed(self, kind: str) -> int:
        """Return the number of listed values of the given kind."""
        return int(self.digests[kind].partition(":")[0])

    def pool(self) -> DataFrame:
        """Return one row per ``host`` with its ``named`` (reported as disposable), ``allowed`` and ``grey`` flags."""
        return self.rows.where("kind = 'host'").selectExpr("value AS host", *_FLAGS)

    def hashes(self) -> DataFrame:
        """Return one row per ``sha1`` with the same flags as ``pool``, plus ``from_host`` and ``from_hash_feed``."""
        return self.rows.where("kind = 'hash'").selectExpr(
            "value AS sha1", *_FLAGS, "from_host", "from_hash_feed"
        )

    def feed_report(self) -> DataFrame:
        """Return each feed's total, fallback and failed payload counts, latest ``outcome`` and ``last_ok_at``."""
        outcome_expr = f"coalesce(element_at({string_array(OUTCOMES)}, int(outcome_no)), 'not_fetched') AS outcome"
        totals = self.rows.where("kind = 'feed'").selectExpr(
            "*", "try_cast(value AS bigint) AS feed_id", outcome_expr
        )
        report = self.feeds.with_src(totals)
        return report.select(
            "feed_id", "src", "payloads", "fallbacks", "failed", "outcome", "last_ok_at"
        )
