"""The stored service catalogue, edited by batch runs or by a stream.

Both apply each edit once, with the effect it would have had in the order of editing, not of arrival. A catalogue that
is not stored yet starts from ``services``, or empty without them. Either can read what the other has stored, but each
remembers the applied edits in its own way, and so refuses to edit the other's folder.
"""

from pyspark.sql import DataFrame

from postsieve.functions.times import utc_week
from postsieve.operators.catalogue import (
    CATALOGUE_COLUMNS,
    ENTRY_SCHEMA,
    FLAT_ENTRY_SCHEMA,
    validate_edits,
    edits_to_entries,
    assemble_entries,
    services_to_entries,
    merge_entries,
    flatten_entries,
)
from postsieve.sources.tables import SCHEMAS
from postsieve.storage.folders import Folder
from postsieve.storage.tables import KeyedTable, AppendOnlyTable
from postsieve.streaming.runner import StreamJob
from postsieve.streaming.state import BatchLog, KeyedState

_VALIDATED_EDIT_SCHEMA = f"{SCHEMAS['service_edits']}, reason string"
_STATE = "state"
_INITIAL_BATCH_ID = -1


class _BaseCatalogue:
    edits: AppendOnlyTable | BatchLog

    def __init__(self, folder: Folder):
        self.folder = folder
        self.entries = KeyedTable(folder / "catalogue", ENTRY_SCHEMA, ["service"])

    def rejected(self) -> DataFrame:
        """Return the edits that failed validation, with the rejection ``reason``."""
        return self.edits.read().where("reason IS NOT NULL")

    def result(self) -> DataFrame:
        return self.entries.read().select(CATALOGUE_COLUMNS)


class StoredCatalogue(_BaseCatalogue):
    """Batch catalogue. Each run merges its edits into the existing entries of the affected services."""

    def __init__(self, folder: Folder, services: DataFrame | None = None):
        super().__init__(folder)
        self.edits = AppendOnlyTable(
            folder / "edits", _VALIDATED_EDIT_SCHEMA, utc_week("edited_at")
        )
        if services is not None and self.entries.versions.latest() is None:
            self.entries.upsert(services_to_entries(services), 0)

    def apply(self, edits_df: DataFrame) -> None:
        """Apply new edits. An interrupted run is overwritten by the next one, so its edits must be resubmitted."""
        if (self.folder / _STATE).exists():
            raise ValueError(
                f"The catalogue in {self.folder.path} is edited by a stream."
            )
        # Version 0 is the initial catalogue, so run n writes version n + 1.
        run_number = max(0, self.entries.versions.next_number() - 1)
        processed_edits_df = self.edits.earlier_rows(
            edits_df, "edit_id", before=run_number
        )
        new_edits_df = validate_edits(edits_df).join(
            processed_edits_df, "edit_id", "left_anti"
        )
        updates_df = edits_to_entries(self.edits.append(new_edits_df, run_number))
        existing_df = self.entries.read(
            before=run_number + 1, matching=updates_df.select("service")
        )
        self.entries.upsert(
            merge_entries(updates_df.unionByName(existing_df)), run_number + 1
        )


class UpsertCatalogue(_BaseCatalogue, StreamJob):
    """Streaming catalogue. Edit IDs, names and entries are in the state store, so a batch accesses only edited services."""

    source = "service_edits"

    def __init__(self, folder: Folder, services: DataFrame | None = None):
        super().__init__(folder)
        self.edits = BatchLog(folder / "edits", _VALIDATED_EDIT_SCHEMA)
        self.state = KeyedState(
            folder / _STATE,
            f"{FLAT_ENTRY_SCHEMA}, batch_id bigint",
            _merge_entry_parts,
            self.entries,
        )
        catalogue_exists = self.entries.versions.latest() is not None
        if catalogue_exists and not (folder / _STATE).exists():
            raise ValueError(f"The catalogue in {folder.path} is edited by batch runs.")
        if services is not None and not catalogue_exists:
            self._offer(services_to_entries(services), _INITIAL_BATCH_ID)

    def admit(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["edit_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._offer(
            edits_to_entries(self.edits.append(validate_edits(batch_df), batch_id)),
            batch_id,
        )

    def _offer(self, entries_df: DataFrame, batch_id: int) -> None:
        # Write all rows for a service to the same file, so that readers never see a partial edit.
        self.state.offer(
            flatten_entries(entries_df)
            .selectExpr("*", f"{batch_id}L AS batch_id")
            .repartition("service")
        )


def _merge_entry_parts(pieces: DataFrame) -> DataFrame:
    """Assemble entries, deduplicating names globally and other fields per batch so that replays are idempotent."""
    scoped_df = pieces.selectExpr("*", "if(field = 'entry', batch_id, NULL) AS scope")
    return assemble_entries(
        scoped_df.dropDuplicates(["service", "field", "name", "scope"])
    )
