"""Dry runs of proposed feed settings against the stored payloads."""

import codecs
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.patterns import pattern_error
from postsieve.functions.sql import exprs
from postsieve.operators.harvest import Harvest
from postsieve.scale.joins import union_all
from postsieve.scale.stages import pin, run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches
from postsieve.sources.suffixes import Suffixes, SuffixRules
from postsieve.sources.tables import TableReader

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("parsed", "hosts", "gained", "lost")


@dataclass(frozen=True)
class Proposal:
    """Proposed overrides for a feed's pattern chain, charset or both."""

    patterns: Sequence[str | None] | None = None
    encoding: str | None = None

    def objection(self) -> tuple[str, str] | None:
        """Return ``(status, reason)`` if the proposal is invalid, otherwise ``None``."""
        if error := next(filter(None, map(pattern_error, self.patterns or ())), None):
            return "bad_pattern", error
        try:
            codecs.lookup("utf-8" if self.encoding is None else self.encoding)
        except (LookupError, ValueError) as error:
            return "unknown_charset", str(error)
        return None

    def applied_to(self, feeds: Feeds) -> Feeds:
        overrides = {
            name: value for name, value in vars(self).items() if value is not None
        }
        return replace(
            feeds, members=tuple(replace(feed, **overrides) for feed in feeds)
        )


# Examples: two page layouts, a charset, and two invalid proposals that demonstrate rejection.
EXAMPLE_PROPOSALS = (
    Proposal(patterns=[r"<(?:button|span)\s[^>]{,40}>([^<]+)<"]),
    Proposal(patterns=[r"<ul>((?:.|\n)+)</ul>", "@(?P<host>[a-z0-9.-]+)"]),
    Proposal(patterns=["<td>@([^<]+"]),
    Proposal(encoding="iso-8859-15"),
    Proposal(encoding="no-such-charset"),
)


def feed_settings_trial(
    spark: SparkSession,
    data_dir: str,
    proposals: Sequence[Proposal] = EXAMPLE_PROPOSALS,
    feed_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Dry-run each proposal, numbered from 1, and report what each feed would parse, gain and lose.

    Defaults to all HTML feeds. A rejected proposal is logged with its reason and has null counts.
    """
    if not proposals:
        raise ValueError("There is no proposal to try.")
    tables = TableReader(spark, data_dir)
    feeds_df = tables["feeds"]
    selected_df = feeds_df.where(
        feeds_df.feed_type == "html"
        if feed_ids is None
        else feeds_df.feed_id.isin(*feed_ids)
    )
    feeds, suffixes = run_concurrently(
        lambda: Feeds.load(selected_df),
        lambda: SuffixRules.load(tables["suffix_rules"]),
    )
    frames_df = tables["socket_frames"] if feeds.of_type("ws") else None
    fetches = Fetches.of(feeds, tables["payloads"].where(feeds.condition), frames_df)
    baseline_df = pin(Harvest.of(fetches, suffixes).feed_sets())

    def evaluate(number: int, proposal: Proposal) -> DataFrame:
        status, reason = proposal.objection() or ("ok", None)
        df = selected_df.selectExpr(
            f"{number} AS proposal", "feed_id", f"'{status}' AS status"
        )
        if reason is not None:
            log.warning("Proposal %d is rejected: %s", number, reason)
            return df.selectExpr(
                "*", *(f"bigint(NULL) AS {column}" for column in _COUNT_COLUMNS)
            )
        counts_df = _compare_with_baseline(
            replace(fetches, feeds=proposal.applied_to(feeds)), suffixes, baseline_df
        )
        return (
            df.join(counts_df, "feed_id", "left")
            .fillna(0, _COUNT_COLUMNS)
            .select(*df.columns, *_COUNT_COLUMNS)
        )

    return union_all(
        *run_concurrently(
            *(partial(evaluate, *args) for args in enumerate(proposals, 1))
        )
    )


def _compare_with_baseline(
    fetches: Fetches, suffixes: Suffixes, baseline_df: DataFrame
) -> DataFrame:
    harvest = Harvest.of(fetches, suffixes)
    hosts_df = (
        harvest.sightings(once=False)
        .selectExpr("feed_id", "host", "true AS proposed")
        .union(baseline_df.selectExpr("*", "false"))
        .groupBy("feed_id", "host")
        .agg(
            *exprs(
                "max(proposed) AS hosts",
                "min(proposed) AS gained",
                "NOT max(proposed) AS lost",
            )
        )
    )
    parsed_df = (
        harvest.payloads.where("via = 'parser' AND size(hosts) > 0")
        .select("feed_id", "payload_id")
        .distinct()
    )
    flags_df = union_all(hosts_df, parsed_df.selectExpr("feed_id", "true AS parsed"))
    return flags_df.groupBy("feed_id").agg(
        *exprs(*(f"count_if({column}) AS {column}" for column in _COUNT_COLUMNS))
    )
