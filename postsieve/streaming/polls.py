"""The stop rule from ``operators.scrape``, implemented as a stateful aggregation per poll.

A *fetch* is identified by a payload's ``round_no`` and ``payload_id``. A poll's state lists its fetches and the hosts
first seen in each. This stores every host once and is enough to recompute the decision when a fetch arrives out of order.
"""

import json
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postsieve.operators.scrape import MAX_STALE_ROUNDS, POLL_KEY

POLL_EVENT_SCHEMA = "feed_id bigint, poll_id bigint, round_no int, payload_id bigint, barren boolean, host string"
DECISION_SCHEMA = "feed_id bigint, poll_id bigint, stop_reason string, stop_round int, hosts array<string>"

# Pickle the state update function by value, so executors do not need to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_poll_events(payloads_df: DataFrame) -> DataFrame:
    """Reduce payloads to poll events: one row per fetch with a null ``host``, and one for each host's first fetch."""
    fetch_expr = "struct(round_no, payload_id, size(hosts) = 0 AS barren) AS turn"
    return (
        payloads_df.selectExpr(
            *POLL_KEY, fetch_expr, "explode(array_append(hosts, NULL)) AS host"
        )
        .groupBy(
            *POLL_KEY,
            "host",
            F.expr("if(host IS NULL, turn.payload_id, NULL) AS own_turn")
        )
        .agg(F.expr("min(turn) AS turn"))
        .select(*POLL_KEY, "turn.*", "host")
    )


def decide_polls(news: DataFrame) -> DataFrame:
    """Emit the current stop decision for each poll that has events in a micro-batch."""
    return news.groupBy(POLL_KEY).applyInPandasWithState(
        _update_poll_state,
        DECISION_SCHEMA,
        "turns string",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _update_poll_state(
    poll: tuple, news: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    hosts_by_fetch = (
        {tuple(fetch): hosts for fetch, hosts in json.loads(state.get[0])}
        if state.exists
        else {}
    )
    for events_pdf in news:
        for *fetch, host in zip(
            events_pdf["round_no"],
            events_pdf["payload_id"],
            events_pdf["barren"],
            events_pdf["host"],
        ):
            hosts_by_fetch.setdefault(tuple(fetch), []).extend(
                [host] if pd.notna(host) else []
            )

    fetches = []
    seen_hosts = set()
    stale_rounds = 0
    decision = None
    for fetch, hosts in sorted(hosts_by_fetch.items()):
        round_no, _, has_no_hosts = fetch
        new_hosts = set(hosts) - seen_hosts
        seen_hosts |= new_hosts
        stale_rounds = 0 if new_hosts else stale_rounds + 1
        fetches.append((fetch, list(new_hosts)))
        if decision is None and (has_no_hosts or stale_rounds == MAX_STALE_ROUNDS):
            decision = (
                "no_hosts" if has_no_hosts else "converged",
                round_no,
                sorted(seen_hosts),
            )
        # A late fetch can reset the stale round count, but nothing after a fetch with no hosts can affect the decision.
        if has_no_hosts:
            break
    state.update((json.dumps(fetches),))
    row = (*poll, *(decision or ("open", None, sorted(seen_hosts))))
    yield pd.DataFrame(
        [row], columns=[*POLL_KEY, "stop_reason", "stop_round", "hosts"], dtype=object
    )
