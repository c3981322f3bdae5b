"""Incremental list build that merges new and changed polls into a stored host table instead of rebuilding it."""

from collections.abc import Mapping
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs, literal, is_in
from postsieve.functions.times import timestamp_literal, utc_day
from postsieve.operators.harvest import Harvest
from postsieve.operators.lists import build_hash_list, host_list
from postsieve.operators.payloads import extract_valid_hosts
from postsieve.operators.scrape import POLL_KEY
from postsieve.plans.file_sets import FileSet
from postsieve.scale.joins import JoinSide, lookup
from postsieve.scale.stages import pin, run_concurrently
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches, read_with_suffixes
from postsieve.sources.suffixes import Suffixes
from postsieve.sources.tables import TableReader
from postsieve.storage.folders import Folder, VersionedDirectory
from postsieve.storage.tables import KeyedTable, AppendOnlyTable, hash_bucket_expr

DAYS_PER_BATCH = 14
_LOAD_KEY = [*POLL_KEY, "batch_no"]
_HOST_SCHEMA = "host string, first_seen timestamp, last_seen timestamp, sightings bigint, allowed boolean, grey boolean"
_HOST_MERGE_FUNCTIONS = {
    "first_seen": "min",
    "last_seen": "max",
    "sightings": "sum",
    "allowed": "max",
    "grey": "max",
}


class HostStore:
    """Persistent host and hash aggregates over all polls loaded so far.

    Each poll is loaded in full. It is reloaded if its payloads, its feed's settings or the suffix rules change,
    replacing its previous contributions. When a feed is removed, the contributions of its polls are retracted.
    A batch commits by recording its polls as its last step. The other tables are read only up to the last committed
    batch, so writes from an interrupted batch are never visible.
    """

    def __init__(self, folder: Folder):
        self.hosts = _IncrementalAggregate(
            folder / "hosts", _HOST_SCHEMA, _HOST_MERGE_FUNCTIONS
        )
        self.hashes = _IncrementalAggregate(
            folder / "feed_hashes", "sha1 string, named boolean", {"named": "max"}
        )
        loaded_polls_schema = (
            "poll_id bigint, feed_id bigint, digest bigint, batch_no int"
        )
        self.loaded_polls = KeyedTable(
            folder / "loaded_polls", loaded_polls_schema, ["poll_id", "feed_id"]
        )
        self.releases = VersionedDirectory(folder / "lists")

    def catch_up(
        self,
        fetches: Fetches,
        suffixes: Suffixes,
        days_per_batch: int = DAYS_PER_BATCH,
        stop_after: int | None = None,
    ) -> int:
        """Load new and changed polls, batched by UTC start date, and return the number of batches processed."""
        self._forget_other_feeds(fetches, suffixes)
        pending_polls = pin(self._pending(fetches, suffixes))
        time_bounds = exprs(
            "unix_micros(min(began)) AS began", "unix_micros(max(ended)) AS ended"
        )
        days = sorted(
            pending_polls.groupBy(*exprs(f"unix_date({utc_day('began')}) AS day"))
            .agg(*time_bounds)
            .collect()
        )
        if stop_after is not None:
            # Cap the batch size so that a run that stops early leaves some days for the next run.
            days_per_batch = min(
                days_per_batch, ceil(len(days) / (stop_after + 1)) or 1
            )
        batches = list(batched(days, days_per_batch))[:stop_after]
        for batch in batches:
            # Filter on the batch's time range so the scan can skip other days.
            start_ts = timestamp_literal(batch[0].began)
            end_ts = timestamp_literal(max(day.ended for day in batch))
            batch_payloads = fetches.payloads.where(
                f"fetched_at >= {start_ts} AND fetched_at <= {end_ts}"
            )
            batch_polls = pending_polls.where(
                is_in(f"unix_date({utc_day('began')})", (day.day for day in batch))
            )
            parsed = extract_valid_hosts(
                Fetches(fetches.feeds, batch_payloads), suffixes
            )
            # Use an inner join: Spark would push a semi join below the parsing, which could shuffle payload bodies.
            self._merge(
                Harvest.store(
                    fetches.feeds,
                    lookup(parsed, batch_polls.select(POLL_KEY), POLL_KEY, "inner"),
                ),
                batch_polls,
            )
        return len(batches)

    def publish(self) -> DataFrame:
        """Publish the host and hash list files from the stored tables, and return the host list."""
        next_batch_no = self.loaded_polls.versions.next_number()
        pool = pin(
            self.hosts.totals.read(before=next_batch_no).selectExpr(
                "*", "sightings > 0 AS named"
            )
        )
        hashes = build_hash_list(
            pool, self.hashes.totals.read(before=next_batch_no)
        ).selectExpr("sha1 AS value")
        files = FileSet.sort(
            {
                "domains": host_list(pool).selectExpr("host AS value"),
                "domains_sha1": hashes,
            }
        )
        with self.releases.writing() as folder:
            files.write(folder)
        return host_list(pool).select("host", "first_seen", "last_seen", "sightings")

    def _forget_other_feeds(self, fetches: Fetches, suffixes: Suffixes) -> None:
        """Retract the polls of removed feeds by reloading them as empty and deleting them from ``loaded_polls``."""
        orphaned_polls = self.loaded_polls.read().where(
            f"NOT {fetches.feeds.known().condition}"
        )
        if not orphaned_polls.isEmpty():
            empty_harvest = Harvest.of(
                Fetches(fetches.feeds, fetches.payloads.limit(0)), suffixes
            )
            self._merge(
                empty_harvest,
                pin(
                    orphaned_polls.selectExpr(
                        *POLL_KEY,
                        "digest",
                        "digest AS loaded_digest",
                        "true AS deleted",
                    )
                ),
            )

    def _pending(self, fetches: Fetches, suffixes: Suffixes) -> DataFrame:
        """Return polls with a new or changed ``digest``. Only WebSocket bodies, which consist of frames, can change."""
        feeds = fetches.feeds.known()
        columns = [*POLL_KEY, "fetched_at"]
        payloads = fetches.payloads.where(feeds.condition)
        is_websocket = feeds.of_type("ws").condition
        immutable_digests = payloads.where(f"NOT {is_websocket}").selectExpr(
            *columns, "xxhash64(payload_id) AS digest"
        )
        ws_digests = payloads.where(is_websocket).selectExpr(
            *columns, "xxhash64(payload_id, body)"
        )
        agg_exprs = exprs(
            "bit_xor(digest) AS digest",
            "min(fetched_at) AS began",
            "max(fetched_at) AS ended",
        )
        settings = feeds.choose(lambda feed: literal(feed.reading))
        poll_digest = F.expr(
            f"xxhash64(digest, {settings}, {literal(suffixes.digest())})"
        )
        polls = (
            immutable_digests.union(ws_digests)
            .distinct()
            .groupBy(POLL_KEY)
            .agg(*agg_exprs)
            .withColumn("digest", poll_digest)
        )
        loaded_digests = self.loaded_polls.read().selectExpr(
            *POLL_KEY, "digest AS loaded_digest"
        )
        return polls.join(loaded_digests, POLL_KEY, "left").where(
            "NOT digest <=> loaded_digest"
        )

    def _merge(self, harvest: Harvest, polls: DataFrame) -> None:
        batch_no = self.loaded_polls.versions.next_number()
        changed_polls = polls.where("loaded_digest IS NOT NULL").select(POLL_KEY)
        stale_loads = current_loads = None
        if not changed_polls.isEmpty():
            loads = self.loaded_polls.read(before=batch_no).select(_LOAD_KEY)
            stale_loads, current_loads = (
                JoinSide.of(loads.join(changed_polls, POLL_KEY, how))
                for how in ("left_semi", "left_anti")
            )
        seen_exprs = (
            f"if(named, fetched_at, NULL) AS {prefix}_seen"
            for prefix in ("first", "last")
        )
        hosts = harvest.mentions(once=True).selectExpr(
            "*", *seen_exprs, "bigint(named) AS sightings"
        )
        hashes = harvest.feed_hashes().selectExpr("*", "true AS named")
        run_concurrently(
            lambda: self.hosts.add(hosts, batch_no, stale_loads, current_loads),
            lambda: self.hashes.add(hashes, batch_no, stale_loads, current_loads),
        )
        self.loaded_polls.upsert(
            polls.selectExpr("*", f"{batch_no} AS batch_no"), batch_no
        )


class _IncrementalAggregate:
    """Running ``totals`` keyed by the schema's first column, stored with the contribution of each poll load."""

    def __init__(self, folder: Folder, schema: str, merge_functions: Mapping[str, str]):
        self._key = schema.split()[0]
        self._merges = merge_functions
        self.totals = KeyedTable(folder / "totals", schema, [self._key])
        contribution_schema = f"{schema}, feed_id bigint, poll_id bigint, batch_no int"
        self._contributions = AppendOnlyTable(
            folder / "by_poll",
            contribution_schema,
            hash_bucket_expr(folder.spark, self._key),
        )

    def add(
        self,
        df: DataFrame,
        batch_no: int,
        stale_loads: JoinSide | None,
        current_loads: JoinSide | None,
    ) -> None:
        """Merge a batch into the totals, recomputing the keys affected by ``stale_loads`` from ``current_loads``."""
        by_poll = self._combined(df, *POLL_KEY).selectExpr(
            "*", f"{batch_no} AS batch_no"
        )
        new_rows = self._contributions.append(by_poll, batch_no).select(
            self.totals.columns
        )
        previous_totals = self.totals.read(
            before=batch_no, matching=new_rows.select(self._key)
        )
        if stale_loads is None:
            self.totals.upsert(
                self._combined(new_rows.union(previous_totals)), batch_no
            )
            return
        stale_rows = lookup(
            self._contributions.read(batch_no), stale_loads, _LOAD_KEY, "left_semi"
        )
        affected_keys = JoinSide.of(stale_rows.select(self._key).distinct())
        affected_rows = lookup(
            self._contributions.read(batch_no, near=affected_keys.table),
            affected_keys,
            self._key,
            "left_semi",
        )
        current_rows = lookup(
            affected_rows, current_loads, _LOAD_KEY, "left_semi"
        ).select(self.totals.columns)
        totals = self._combined(
            new_rows.union(
                lookup(previous_totals, affected_keys, self._key, "left_anti")
            ).union(current_rows)
        )
        changes = totals.selectExpr("*", "true AS stands").join(
            affected_keys.table, self._key, "full"
        )
        self.totals.upsert(
            changes.selectExpr("*", "stands IS NULL AS deleted"), batch_no
        )

    def _combined(self, df: DataFrame, *group_columns: str) -> DataFrame:
        agg_exprs = exprs(
            *(f"{func}({column}) AS {column}" for column, func in self._merges.items())
        )
        return df.groupBy(self._key, *group_columns).agg(*agg_exprs)


def list_build_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Update the stored host table in batches and publish the list from it.

    After the first batch, the job simulates a restart by reopening the store and resuming from its persisted state.
    """
    folder = Folder.for_job(spark, "host-store", out_dir)
    fetches, suffixes = read_with_suffixes(TableReader(spark, data_dir), Feeds.known)
    if HostStore(folder).catch_up(fetches, suffixes, days_per_batch, stop_after=1):
        HostStore(folder).catch_up(fetches, suffixes, days_per_batch)
    return HostStore(folder).publish()
