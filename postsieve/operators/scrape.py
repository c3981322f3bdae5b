"""Stopping criteria for polling a site that rotates its hosts.

A poll's payloads are ordered by ``round_no`` and then ``payload_id``. The poll stops at the first payload
that has no hosts (``no_hosts``), or after ``patience`` consecutive payloads that add no new hosts
(``converged``). Otherwise it remains ``open``. There is no limit on its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.sql import EMPTY_STRING_ARRAY, exprs, let
from postsieve.scale.joins import JoinSide, lookup

MAX_STALE_ROUNDS = 4
MAX_POLL_ROWS = 1_000
MAX_POLL_HOSTS = 100_000

POLL_KEY = ["feed_id", "poll_id"]
_ROUND_SORT_KEY = "struct(round_no, payload_id)"


def mark_stops(
    payloads: DataFrame,
    patience: int = MAX_STALE_ROUNDS,
    max_poll_rows: int = MAX_POLL_ROWS,
) -> DataFrame:
    """Deduplicate payloads and add their poll's ``stop_reason`` and ``stop_round``, plus a ``used`` flag.

    The input requires a ``hosts`` array and is read more than once. Normal-sized polls take one shuffle
    and a fold each. Larger ones are processed separately, without collecting a whole poll in one task.
    """
    long_polls = (
        payloads.groupBy(POLL_KEY)
        .agg(
            F.expr(
                f"count(*) > {max_poll_rows} OR sum(size(hosts)) > {MAX_POLL_HOSTS} AS long"
            )
        )
        .where("long")
        .select(POLL_KEY)
    )
    if long_polls.isEmpty():
        return _mark_short_polls(payloads, patience)
    long_polls = JoinSide.of(long_polls)
    short_poll_rows, long_poll_rows = (
        lookup(payloads, long_polls, POLL_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return _mark_short_polls(short_poll_rows, patience).unionByName(
        _mark_long_polls(long_poll_rows, patience)
    )


def _mark_short_polls(payloads: DataFrame, patience: int) -> DataFrame:
    value_columns = [
        column
        for column in payloads.columns
        if column not in (*POLL_KEY, "round_no", "payload_id")
    ]
    sorted_payloads_expr = f"sort_array(collect_set(struct(round_no, payload_id, {', '.join(value_columns)})))"
    stale_count_expr = "if(size(seen) = size(poll.seen), poll.stale + 1, 0)"
    reason_expr = f"CASE WHEN size(hosts) = 0 THEN 'no_hosts' WHEN {stale_count_expr} = {patience} THEN 'converged' ELSE 'open' END"
    next_state_expr = let(
        "seen",
        "array_union(poll.seen, hosts)",
        f"struct(seen AS seen, {stale_count_expr} AS stale, poll.used + 1 AS used, {reason_expr} AS reason)",
    )
    stop_expr = f"""aggregate(
        payloads.hosts,
        struct({EMPTY_STRING_ARRAY} AS seen, 0 AS stale, 0 AS used, 'open' AS reason),
        (poll, hosts) -> if(poll.reason = 'open', {next_state_expr}, poll),
        poll -> struct(poll.used AS used, poll.reason AS reason,
                       if(poll.reason = 'open', NULL, payloads[poll.used - 1].round_no) AS round_no))"""
    return (
        payloads.groupBy(POLL_KEY)
        .agg(F.expr(f"{sorted_payloads_expr} AS payloads"))
        .selectExpr("*", f"{stop_expr} AS stop")
        .selectExpr(*POLL_KEY, "stop", "posexplode(payloads)")
        .selectExpr(
            *POLL_KEY,
            "col.*",
            "stop.reason AS stop_reason",
            "stop.round_no AS stop_round",
            "pos < stop.used AS used",
        )
    )


def _mark_long_polls(payloads: DataFrame, patience: int) -> DataFrame:
    first_occurrences = (
        payloads.selectExpr(
            *POLL_KEY, f"{_ROUND_SORT_KEY} AS turn", "explode(hosts) AS host"
        )
        .groupBy(*POLL_KEY, "host")
        .agg(F.expr("min(turn) AS turn"))
        .selectExpr(*POLL_KEY, "turn", "false AS barren", "true AS fresh")
    )
    payload_flags = (
        payloads.selectExpr(
            *POLL_KEY,
            f"{_ROUND_SORT_KEY} AS turn",
            "size(hosts) = 0 AS barren",
            "false AS fresh",
        )
        .unionByName(first_occurrences)
        .groupBy(*POLL_KEY, "turn")
        .agg(*exprs("max(barren) AS barren", "max(fresh) AS fresh"))
    )

    # Stale runs within a range partition are detected locally. A run that spans partitions ends near the start
    # of one and consists only of boundary rows, so the per-poll window needs only those rows to detect it.
    partition_window = "PARTITION BY feed_id, poll_id, slice ORDER BY turn"
    poll_window = "PARTITION BY feed_id, poll_id ORDER BY turn"

    def has_converged(window: str) -> str:
        return f"count_if(NOT fresh) OVER ({window} ROWS {patience - 1} PRECEDING) = {patience}"

    stop_points = (
        payload_flags.repartitionByRange(*POLL_KEY, "turn")
        .selectExpr("*", "spark_partition_id() AS slice")
        .selectExpr(
            "*",
            f"barren OR {has_converged(partition_window)} AS stops",
            f"row_number() OVER ({partition_window}) < {patience} AS at_head",
            f"lead(turn, {patience - 1}) OVER ({partition_window}) IS NULL AS at_tail",
        )
        .selectExpr(
            "*",
            f"stops AND count_if(stops) OVER ({partition_window}) = 1 AS stops_first",
        )
        .where("stops_first OR at_head OR at_tail")
        .selectExpr("*", f"at_head AND {has_converged(poll_window)} AS stops_across")
        .where("stops OR stops_across")
        .groupBy(POLL_KEY)
        .agg(
            F.expr(
                "min(struct(turn, if(barren, 'no_hosts', 'converged') AS reason)) AS stop"
            )
        )
    )
    return lookup(
        payloads.dropDuplicates([*POLL_KEY, "payload_id"]), stop_points, POLL_KEY
    ).selectExpr(
        *payloads.columns,
        "coalesce(stop.reason, 'open') AS stop_reason",
        "stop.turn.round_no AS stop_round",
        f"stop IS NULL OR {_ROUND_SORT_KEY} <= stop.turn AS used",
    )


def summarise_polls(marked_payloads: DataFrame) -> DataFrame:
    """Return each poll's stop point, payload and host counts up to that point, and number of missed hosts."""
    group_keys = [*POLL_KEY, "stop_reason", "stop_round"]
    return (
        marked_payloads.selectExpr(
            *group_keys, "used", "posexplode_outer(hosts) AS (pos, host)"
        )
        .groupBy(*group_keys, "host")
        .agg(
            *exprs(
                "max(used) AS found",
                "count_if(used AND coalesce(pos, 0) = 0) AS payloads_led",
            )
        )
        .groupBy(group_keys)
        .agg(
            *exprs(
                "sum(payloads_led) AS rounds_used",
                "count_if(host IS NOT NULL AND found) AS hosts",
                "count_if(host IS NOT NULL AND NOT found) AS hosts_missed",
            )
        )
    )


def get_poll_decisions(marked_payloads: DataFrame) -> DataFrame:
    """Return each poll's stop point and the sorted hosts collected up to that point."""
    group_keys = [*POLL_KEY, "stop_reason", "stop_round"]
    return (
        marked_payloads.where("used")
        .selectExpr(*group_keys, "explode_outer(hosts) AS host")
        .groupBy(group_keys)
        .agg(F.expr("sort_array(collect_set(host)) AS hosts"))
    )
