"""Jobs for manually maintained data: the service catalogue and the host lists."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import catalogue, catalogue_documents, data_files
from postsieve.scale.joins import union_all
from postsieve.scale.ordering import NumberedRows
from postsieve.scale.stages import (
    pin,
    pin_measured,
    ensure_parallelism,
    run_concurrently,
)
from postsieve.sources.feeds import Feeds
from postsieve.sources.fetches import Fetches
from postsieve.sources.local_files import with_local_file
from postsieve.sources.releases import Release
from postsieve.sources.tables import SCHEMAS, TableReader
from postsieve.storage.folders import Folder, VersionedDirectory
from postsieve.storage.tables import create_empty_df, save_table
from postsieve.streaming.catalogue import StoredCatalogue

log = logging.getLogger(__name__)

_CATALOGUE_KIND_EXPR = "'catalogue' AS kind"


def _read_document_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_files.parse_document_members(
        ensure_parallelism(TableReader(spark, data_dir)["catalogue_files"])
    )


def catalogue_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse submitted catalogue documents into typed rows.

    The rows are written to ``services``. Files that are not JSON objects are rejected entirely and written to
    ``quarantine``.
    """
    out_folder = Folder.for_job(spark, "import", out_dir)
    members = pin(_read_document_members(spark, data_dir))
    malformed_files = members.where("file_error IS NOT NULL").select(
        "file_id", "file_error", "rejected_body"
    )
    services, _ = run_concurrently(
        lambda: save_table(data_files.parse_services(members), out_folder / "services"),
        lambda: save_table(
            malformed_files.toDF("file_id", "reason", "body"), out_folder / "quarantine"
        ),
    )
    return services


def catalogue_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in each catalogue document, so authors can fix them all at once."""
    return data_files.catalogue_errors(_read_document_members(spark, data_dir))


def host_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of manually maintained host lists that are not valid host names, with their line numbers."""
    errors = data_files.host_file_errors(
        Fetches.read(TableReader(spark, data_dir), data_files.hand_kept)
    )
    return errors.where("error = 'bad_name'").drop("error")


@dataclass(frozen=True)
class Verification:
    verdicts: DataFrame
    errors: DataFrame
    all_valid: bool


def verify_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    check_catalogues: bool = True,
    check_host_files: bool = True,
) -> Verification:
    """Validate the catalogue documents and/or host lists in the input tables, and write all errors to ``errors``."""
    tables, checks = TableReader(spark, data_dir), []
    if check_catalogues:
        errors = catalogue_errors(spark, data_dir)
        checks.append(
            (
                tables["catalogue_files"].selectExpr(_CATALOGUE_KIND_EXPR, "file_id"),
                errors.selectExpr(_CATALOGUE_KIND_EXPR, "*"),
            )
        )
    if check_host_files:
        checks.append(_check_host_lists(Fetches.read(tables, data_files.hand_kept)))
    return _verify(checks, Folder.for_job(spark, "verify", out_dir))


def verify_local_files(
    spark: SparkSession,
    catalogue_file: str | None = None,
    host_file: str | None = None,
    out_dir: str | None = None,
) -> Verification:
    """Like ``verify_files``, but validate a catalogue document and/or host list of any size from the given paths."""
    checks = []
    if catalogue_file is not None:
        file_key_exprs = _CATALOGUE_KIND_EXPR, "-1L AS file_id"
        errors = data_files.validate_catalogue_file(Folder(spark, catalogue_file))
        checks.append(
            (
                spark.range(1).selectExpr(*file_key_exprs),
                errors.selectExpr(*file_key_exprs, "*"),
            )
        )
    if host_file is not None:
        empty_fetches = Fetches(Feeds(()), create_empty_df(spark, SCHEMAS["payloads"]))
        checks.append(
            _check_host_lists(
                with_local_file(empty_fetches, "file", Folder(spark, host_file))
            )
        )
    return _verify(checks, Folder.for_job(spark, "verify", out_dir))


def _check_host_lists(host_lists: Fetches) -> tuple[DataFrame, DataFrame]:
    file_key_exprs = "'host_file' AS kind", "payload_id AS file_id"
    files = (
        host_lists.payloads
        if host_lists.parts is None
        else union_all(host_lists.payloads, host_lists.parts)
    )
    errors = data_files.host_file_errors(host_lists)
    return files.selectExpr(*file_key_exprs), errors.selectExpr(
        *file_key_exprs, "* EXCEPT (payload_id)"
    )


def _verify(
    checks: list[tuple[DataFrame, DataFrame]], out_folder: Folder
) -> Verification:
    """Save the errors and summarise them per file. Each check is a ``(files, errors)`` pair of DataFrames."""
    if not checks:
        raise ValueError("Choose catalogues, host files or both.")
    files, errors = zip(*checks)
    saved_errors = save_table(union_all(*errors), out_folder / "errors")
    verdicts = data_files.summarise_validation(union_all(*files), saved_errors)
    verdicts, metrics = pin_measured(verdicts, invalid="count_if(NOT valid)")
    return Verification(verdicts, saved_errors, all_valid=metrics["invalid"] == 0)


def data_files_verify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the error count and validation status of each manually maintained file."""
    return verify_files(spark, data_dir, out_dir).verdicts


def catalogue_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    edits: DataFrame | None = None,
) -> DataFrame:
    """Upsert pending edits into the stored catalogue, and save it as JSON Lines in ``services``.

    ``edits`` defaults to the ``service_edits`` table. Edits with an unknown value are written to
    ``rejected_edits``. A missing catalogue is treated as empty.
    """
    tables = TableReader(spark, data_dir)
    out_folder = Folder.for_job(spark, "catalogue", out_dir)
    stored_catalogue = StoredCatalogue(out_folder, tables.or_empty("services"))
    stored_catalogue.apply(tables["service_edits"] if edits is None else edits)
    services, _ = run_concurrently(
        lambda: save_table(stored_catalogue.result(), out_folder / "services", "json"),
        lambda: save_table(stored_catalogue.rejected(), out_folder / "rejected_edits"),
    )
    return services


def catalogue_table_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid names, duplicate names and unknown values in the current catalogue, regardless of its size."""
    return data_files.validate_catalogue_table(TableReader(spark, data_dir)["services"])


def catalogue_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalogue_dir: str | None = None,
) -> DataFrame:
    """Write the catalogue as the one document ``catalogue.json``, in the form that people edit and hand in.

    The catalogue is the ``services`` table, or the one that edits have left in the folder ``edited_in``.
    """
    stored_catalogue = (
        None if catalogue_dir is None else StoredCatalogue(Folder(spark, catalogue_dir))
    )
    services = (
        TableReader(spark, data_dir)["services"]
        if stored_catalogue is None
        else stored_catalogue.result().drop("edits")
    )
    members = catalogue_documents.services_to_members(services)
    with VersionedDirectory(
        Folder.for_job(spark, "catalogue-document", out_dir)
    ).writing() as folder:
        catalogue_documents.write_document(members, folder / "catalogue.json")
    return members.rows.select("service", "position", "entry")


def edit_document(
    spark: SparkSession,
    document_path: str,
    edits: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply edits to a catalogue document, save it as ``catalogue.json`` in ``out_dir``, and return its entries.

    All that the edits do not touch is kept, and the file at ``document`` itself is never changed. A later run with the
    same ``out_dir`` edits what the last one saved instead. Edits that cannot be applied go to ``rejected_edits``.
    """
    versions = VersionedDirectory(Folder.for_job(spark, "catalogue-document", out_dir))
    latest = versions.latest()
    members = catalogue_documents.read_document(
        Folder(spark, document_path) if latest is None else latest / "catalogue.json"
    )
    edited, rejected = catalogue_documents.apply_member_edits(members, edits)
    with versions.writing() as folder:
        catalogue_documents.write_document(edited, folder / "catalogue.json")
        rejected.write.parquet((folder / "rejected_edits").path)
    return _entries(edited)


def edit_in_place(
    spark: SparkSession,
    document_path: str,
    edits: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Like ``edit_document``, but atomically replace the file at ``document_path`` as the final step.

    Only ``rejected_edits`` is written to ``out_dir``.
    """
    file = Folder(spark, document_path)
    edited, rejected = catalogue_documents.apply_member_edits(
        catalogue_documents.read_document(file), edits
    )
    save_table(
        rejected, Folder.for_job(spark, "catalogue-edits", out_dir) / "rejected_edits"
    )
    catalogue_documents.write_document(edited, file)
    return _entries(edited)


def _entries(edited: NumberedRows) -> DataFrame:
    return catalogue_documents.parse_entry_fields(
        edited.rows.select("service", "position", "change", "entry")
    )


@dataclass(frozen=True)
class StageResult:
    number: int
    valid: bool
    errors: DataFrame
    """Validation errors in the saved file, each with its ``stage`` and whether that stage ``introduced`` it."""


def edit_and_verify(
    spark: SparkSession,
    document_path: str,
    batches: Iterable[DataFrame],
    out_dir: str | None = None,
) -> Iterator[StageResult]:
    """Validate a catalogue file before any edits (stage 0), and again after applying each batch of edits in place.

    Validation errors do not block or roll back edits. Batches are applied lazily, as the caller requests each stage.
    Each stage's ``errors`` and ``rejected_edits`` are written under ``stage=N`` in ``out_dir``.
    """
    out_folder = Folder.for_job(spark, "catalogue-stages", out_dir)
    previous_errors = None
    for stage, edits in enumerate(chain([None], batches)):
        stage_dir = (out_folder / f"stage={stage}").path
        if edits is not None:
            edit_in_place(spark, document_path, edits, stage_dir)
        result = verify_local_files(
            spark, catalogue_file=document_path, out_dir=stage_dir
        )
        log.info(
            "After stage %d, %s is %s.",
            stage,
            document_path,
            "valid" if result.all_valid else "invalid",
        )
        errors = result.errors.selectExpr(
            f"{stage} AS stage", "* EXCEPT (kind, file_id)"
        )
        yield StageResult(
            stage,
            result.all_valid,
            data_files.flag_new_errors(errors, previous_errors or errors),
        )
        previous_errors = errors


def catalogue_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between the catalogue and the published lists.

    A listed provider host blocks legitimate users; an anonymous service missing from the strict list is a coverage gap.
    """
    tables = TableReader(spark, data_dir)
    return catalogue.find_list_conflicts(tables["services"], Release.read(tables))
