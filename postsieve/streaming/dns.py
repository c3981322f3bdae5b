"""Keeping mail verdicts current as DNS answers arrive."""

from pyspark.sql import DataFrame

from postsieve.operators.dns import (
    ANSWER_SCHEMA,
    address_checks,
    validate_routes,
    build_mail_routes,
    with_normalised_names,
)
from postsieve.scale.stages import pin, run_concurrently
from postsieve.storage.folders import Folder
from postsieve.storage.tables import KeyedTable
from postsieve.streaming.runner import StreamJob


class TrackMxVerdicts(StreamJob):
    """Maintains the latest DNS answer per name and record type, and revalidates the hosts affected by a change."""

    source = "dns_lookups"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.answers = KeyedTable(folder / "answers", ANSWER_SCHEMA, ["name", "rdtype"])
        # Maps each name to every host that has ever routed mail to it. A stale entry at worst causes a redundant revalidation.
        self.dependents = KeyedTable(
            folder / "dependents", "name string, host string", ["name", "host"]
        )
        verdict_schema = (
            "host string, reason string, valid boolean, checked_at timestamp"
        )
        self.verdicts = KeyedTable(folder / "verdicts", verdict_schema, ["host"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.answers.keep_best(
            with_normalised_names(batch_df), "max", "looked_up_at, lookup_id", batch_id
        )

        def read_answers(rdtype: str, names_df: DataFrame) -> DataFrame:
            return self.answers.read(before=batch_id + 1, matching=names_df).where(
                f"rdtype = '{rdtype}'"
            )

        def revalidate_hosts() -> None:
            dependents_df = self.dependents.read(
                before=batch_id,
                matching=changes_df.where("rdtype = 'A'").select("name"),
            )
            hosts_df = (
                changes_df.where("rdtype = 'MX'")
                .select("name")
                .union(dependents_df.select("host"))
            )
            routes_df = pin(build_mail_routes(read_answers("MX", hosts_df)))
            checks_df = address_checks(
                read_answers("A", routes_df.selectExpr("explode(targets) AS name"))
            )
            self.verdicts.upsert(validate_routes(routes_df, checks_df), batch_id)

        dependencies_df = build_mail_routes(changes_df).selectExpr(
            "explode(targets) AS name", "host"
        )
        run_concurrently(
            revalidate_hosts, lambda: self.dependents.upsert(dependencies_df, batch_id)
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()
