"""Burst detection: sessionise sign-ups by client IP, splitting on inactivity gaps."""

from pyspark.sql import DataFrame

from postsieve.functions.sql import exprs
from postsieve.functions.times import period_start
from postsieve.scale.joins import lookup

MAX_GAP_SECONDS = 600
MIN_SIGNUPS = 5
BURST_SCHEMA = "client_ip string, started_at timestamp, ended_at timestamp, signups bigint, hosts bigint, sites bigint"


def find_bursts(signups: DataFrame) -> DataFrame:
    """Return one row per burst in deduplicated sign-ups. A gap of exactly ``MAX_GAP_SECONDS`` does not end a burst.

    Sign-ups are pre-aggregated into time buckets of that length. A bucket cannot contain a burst-ending gap, so bursts
    are detected on buckets, and even the busiest client's window partition has one row per bucket, not per sign-up.
    """
    bucketed_signups = signups.selectExpr(
        "*", f"{period_start('signed_up_at', MAX_GAP_SECONDS)} AS slot"
    )
    window = "PARTITION BY client_ip ORDER BY slot"
    burst_buckets = (
        bucketed_signups.groupBy("client_ip", "slot")
        .agg(
            *exprs(
                "min(signed_up_at) AS first",
                "max(signed_up_at) AS last",
                "count(*) AS signups",
            )
        )
        .selectExpr(
            "*", f"unix_micros(first) - unix_micros(lag(last) OVER ({window})) AS pause"
        )
        .selectExpr(
            "*",
            f"max(if(pause <= {MAX_GAP_SECONDS * 10**6}, NULL, first)) OVER ({window}) AS started_at",
        )
        .selectExpr(
            "client_ip",
            "slot",
            "started_at",
            "sum(signups) OVER (PARTITION BY client_ip, started_at) AS size",
        )
        .where(f"size >= {MIN_SIGNUPS}")
    )
    return (
        lookup(bucketed_signups, burst_buckets, ["client_ip", "slot"], "inner")
        .groupBy("client_ip", "started_at")
        .agg(
            *exprs(
                "max(signed_up_at) AS ended_at",
                "count(*) AS signups",
                "count(DISTINCT host) AS hosts",
                "count(DISTINCT site_id) AS sites",
            )
        )
    )
