"""Asking all the DNS questions that mail verdicts on a set of hosts need, and no others."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

from postsieve.functions.hosts import normalise_dns_name
from postsieve.operators.dns import get_latest_answers, build_mail_routes
from postsieve.scale.stages import pin

DnsResolver = Callable[[DataFrame], DataFrame]
"""Takes distinct (``name``, ``rdtype``) rows and returns their answers in the DNS log schema."""


def resolve_mail_records(hosts: DataFrame, resolver: DnsResolver) -> DataFrame:
    """Resolve the MX records of the hosts, then the A records of their targets.

    Each name is queried once, even if many hosts share it. The MX answers are checkpointed so that the A
    queries stay consistent with them if a task is retried.
    """

    def resolve_names(df: DataFrame, name_expr: str, rdtype: str) -> DataFrame:
        queries = df.selectExpr(
            f"{name_expr} AS name", f"'{rdtype}' AS rdtype"
        ).distinct()
        return resolver(queries).select(
            "lookup_id", "name", "rdtype", "looked_up_at", "status", "records"
        )

    mx_answers = pin(resolve_names(hosts, normalise_dns_name("host"), "MX"))
    return mx_answers.union(
        resolve_names(build_mail_routes(mx_answers), "explode(targets)", "A")
    )


def make_log_resolver(dns_log: DataFrame) -> DnsResolver:
    """Create a resolver backed by the latest answers in a DNS log. Queries missing from the log return no rows."""
    return lambda queries: get_latest_answers(dns_log).join(queries, ["name", "rdtype"])


def make_network_resolver(
    client: Callable[[str, str], tuple], num_threads: int = 10
) -> DnsResolver:
    """Create a resolver that calls a client such as ``DnsClient``, with ``num_threads`` concurrent queries per task."""

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                answers = list(pool.map(client, batch["name"], batch["rdtype"]))
                resolved = batch.join(
                    pd.DataFrame(
                        answers, columns=["status", "records"], index=batch.index
                    )
                )
                yield resolved.assign(looked_up_at=pd.Timestamp.now("UTC"))

    def resolve(queries: DataFrame) -> DataFrame:
        # Query rows are small but slow to process, so fix the partition count to prevent size-based coalescing.
        num_partitions = queries.sparkSession.sparkContext.defaultParallelism
        schema = "name string, rdtype string, status string, records array<string>, looked_up_at timestamp"
        answers = queries.repartition(num_partitions, "name").mapInPandas(
            resolve_partition, schema
        )
        return answers.selectExpr(
            "*",
            "shiftrightunsigned(xxhash64(name, rdtype, looked_up_at), 1) AS lookup_id",
        )

    return resolve
