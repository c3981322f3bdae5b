"""Streaming jobs for sign-up screening, hourly counts and burst detection."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from postsieve.functions.sql import exprs
from postsieve.functions.times import period_start, utc_day
from postsieve.operators.bursts import (
    BURST_SCHEMA,
    MAX_GAP_SECONDS,
    MIN_SIGNUPS,
    find_bursts,
)
from postsieve.operators.signups import screen, filter_throwaway, with_host
from postsieve.scale.joins import JoinSide, lookup, union_all
from postsieve.scale.stages import pin
from postsieve.sources.releases import Release
from postsieve.storage.folders import Folder
from postsieve.storage.tables import KeyedTable, AppendOnlyTable
from postsieve.streaming.runner import StreamJob
from postsieve.streaming.state import BatchLog

ReleaseProvider = Callable[[], Release]
"""Called once per batch, so that a new release takes effect without a restart."""

_SIGNUP_SCHEMA = "signup_id bigint, site_id bigint, signed_up_at timestamp, host string"


class _SignupJob(StreamJob):
    """Deduplicates by ``signup_id``, however late a duplicate arrives, and extracts each address's ``host``.

    Seen IDs are held in the state store, so deduplication does not read the output of earlier batches.
    """

    source = "signups"
    _columns = ("signup_id", "site_id", "signed_up_at")

    def __init__(self, folder: Folder, release_provider: ReleaseProvider):
        self.folder = folder
        self.newest_release = release_provider

    def admit(self, stream_df: DataFrame) -> DataFrame:
        return with_host(stream_df, *self._columns).dropDuplicates(["signup_id"])


class ScreenSignups(_SignupJob):
    """Appends each sign-up's verdict exactly once, using the latest release at processing time."""

    def __init__(self, folder: Folder, release_provider: ReleaseProvider):
        super().__init__(folder, release_provider)
        self.verdicts = BatchLog(
            folder / "verdicts",
            f"{_SIGNUP_SCHEMA}, verdict string, released_at timestamp",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.screen_new(batch_df, batch_id)

    def screen_new(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        release = self.newest_release()
        screened_df = screen(batch_df, release).selectExpr(
            "*", f"{release.released_at} AS released_at"
        )
        return self.verdicts.append(screened_df, batch_id)

    def result(self) -> DataFrame:
        return self.verdicts.read()


class CountSignupsHourly(_SignupJob):
    """Maintains verdict counts per UTC hour. A late sign-up updates the counts for its event-time hour."""

    _COUNTED = ("throwaway", "grey", "malformed")

    def __init__(self, folder: Folder, release_provider: ReleaseProvider):
        super().__init__(folder, release_provider)
        self.screening = ScreenSignups(folder, release_provider)
        schema = "hour_start timestamp, signups bigint, throwaway bigint, grey bigint, malformed bigint"
        self.hours = KeyedTable(folder / "hours", schema, ["hour_start"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = self.screening.screen_new(batch_df, batch_id).selectExpr(
            f"{period_start('signed_up_at', 3600)} AS hour_start",
            "1L AS signups",
            *(
                f"bigint(verdict = '{verdict}') AS {verdict}"
                for verdict in self._COUNTED
            ),
        )
        existing_df = self.hours.read(
            before=batch_id, matching=increments_df.select("hour_start")
        )
        sum_exprs = exprs(
            *(f"sum({column}) AS {column}" for column in ("signups", *self._COUNTED))
        )
        self.hours.upsert(
            increments_df.unionByName(existing_df)
            .groupBy("hour_start")
            .agg(*sum_exprs),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "*", "throwaway / signups AS throwaway_share"
        )


class DetectBursts(_SignupJob):
    """Tracks bursts of throwaway sign-ups per client IP. A late sign-up may extend or merge bursts.

    For each client, a batch recomputes only the time range that its sign-ups can affect.
    """

    _columns = (*_SignupJob._columns, "client_ip")
    # A session too short to be stored as a burst falls entirely within this interval of any sign-up that extends it.
    _REACH = f"INTERVAL {(MIN_SIGNUPS - 1) * MAX_GAP_SECONDS} SECONDS"

    def __init__(self, folder: Folder, release_provider: ReleaseProvider):
        super().__init__(folder, release_provider)
        self.log = AppendOnlyTable(
            folder / "throwaway_signups",
            f"{_SIGNUP_SCHEMA}, client_ip string",
            utc_day("signed_up_at"),
        )
        self.bursts = KeyedTable(
            folder / "bursts", BURST_SCHEMA, ["client_ip", "started_at"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch: with an empty domain list Spark could skip it, and its IDs would never reach the state store.
        with_ip_df = pin(batch_df.where("client_ip IS NOT NULL"))
        new_signups_df = self.log.append(
            filter_throwaway(with_ip_df, self.newest_release()), batch_id
        )
        range_exprs = exprs(
            f"min(signed_up_at) - {self._REACH} AS since",
            f"max(signed_up_at) + {self._REACH} AS until",
        )
        time_ranges_df = new_signups_df.groupBy("client_ip").agg(*range_exprs)
        affected_bursts_df = pin(
            lookup(
                self.bursts.read(
                    before=batch_id, matching=new_signups_df.select("client_ip")
                ),
                time_ranges_df,
                "client_ip",
                "inner",
            )
            .where("ended_at >= since AND started_at <= until")
            .select("client_ip", "started_at", "ended_at")
        )
        recomputed_bursts_df = find_bursts(
            self._signups_around(time_ranges_df.union(affected_bursts_df), batch_id)
        )
        # Delete each affected burst unless a recomputed burst has the same start time.
        changes_df = (
            union_all(recomputed_bursts_df, affected_bursts_df.drop("ended_at"))
            .groupBy("client_ip", "started_at")
            .agg(
                *exprs(
                    *(
                        f"max({column}) AS {column}"
                        for column in ("ended_at", "signups", "hosts", "sites")
                    )
                )
            )
        )
        self.bursts.upsert(
            changes_df.selectExpr("*", "signups IS NULL AS deleted"), batch_id
        )

    def _signups_around(self, time_ranges_df: DataFrame, batch_id: int) -> DataFrame:
        """Read each client's logged sign-ups from the earliest start to the latest end of its time ranges."""
        client_ranges = JoinSide.of(
            time_ranges_df.groupBy("client_ip").agg(
                *exprs("min(since) AS since", "max(until) AS until")
            )
        )
        days_expr = f"explode(sequence(unix_date({utc_day('since')}), unix_date({utc_day('until')}))) AS day"
        day_starts_df = client_ranges.table.selectExpr(days_expr).selectExpr(
            "timestamp_seconds(day * 86400L) AS signed_up_at"
        )
        signups_df = self.log.read(before=batch_id + 1, near=day_starts_df)
        return lookup(signups_df, client_ranges, "client_ip", "inner").where(
            "signed_up_at >= since AND signed_up_at <= until"
        )

    def result(self) -> DataFrame:
        return self.bursts.read()
