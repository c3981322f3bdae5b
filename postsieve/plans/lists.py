"""Common variants of the list build, each returning the output relevant to that variant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.hosts import host_sha1
from postsieve.plans.build import BuildOptions, BuildResult, build_lists
from postsieve.storage.folders import Folder, releasing_steps

# The largest third-party list and its fork: the default feeds to inspect in isolation or to exclude.
LARGEST_LIST = "https://raw.forge.example/tozemi/burnlist/main/hosts.txt"
LARGEST_LIST_FORK = "https://raw.forge.example/jarechi/burnlist-fork/main/hosts.txt"


def _publish(
    spark: SparkSession, data_dir: str, out_dir: str | None, **options
) -> BuildResult:
    return build_lists(spark, data_dir, out_dir, BuildOptions(quiet=True, **options))


def _with_hashes(build: BuildResult, *columns: str, name: str = "domains") -> DataFrame:
    return build.files[name].selectExpr(
        "value AS host", *columns, "position", f"{host_sha1('value')} AS sha1"
    )


def list_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sorted list of all hosts from the feeds, excluding allowlisted and greylisted hosts."""
    return _with_hashes(_publish(spark, data_dir, out_dir))


def hash_list_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the default build and return its hash list, which lets sites screen without storing plaintext hosts."""
    hashes = _publish(spark, data_dir, out_dir).files["domains_sha1"]
    return hashes.selectExpr("value AS sha1", "position", "from_host", "from_hash_feed")


def build_feed_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the default build and return its feed report, so that no source fails silently."""
    return _publish(spark, data_dir, out_dir).feed_report


def source_map_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the default build with the source map required for triage, and return the map's lines and positions."""
    lines = (
        _publish(spark, data_dir, out_dir, source_map=True)
        .files["domains_source_map"]
        .where("copy = 1")
    )
    return lines.selectExpr("src", "value AS host", "line", "copies", "position")


def list_build_mx_verified(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    list_no_mx: bool = False,
) -> DataFrame:
    """Run the build with an additional list of only the MX-verified hosts, and return each host's MX status."""
    build = _publish(spark, data_dir, out_dir, verify_mx=True, list_no_mx=list_no_mx)
    verified = build.files[
        "domains_mx" if "domains_mx" in build.files.sizes else "domains"
    ]
    failed = build.pool.where("no_mx").selectExpr("host", "false", "bigint(NULL)")
    return verified.selectExpr(
        "value AS host", "true AS has_mx", "position AS mx_position"
    ).union(failed)


def list_build_keep_grey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a strict build that excludes only allowlisted hosts, for sites that also block anonymous providers."""
    return _with_hashes(_publish(spark, data_dir, out_dir, keep_grey=True), "grey")


def list_build_add_grey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both the default list and a strict list that includes the greylist, and return the strict list."""
    return _with_hashes(
        _publish(spark, data_dir, out_dir, add_grey=True), "grey", name="domains_strict"
    )


def list_build_single_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    src: str = LARGEST_LIST,
) -> DataFrame:
    """Publish all hosts from a single source, without overrides, to evaluate it in isolation."""
    return _with_hashes(_publish(spark, data_dir, out_dir, only_src=src))


def list_build_skip_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_src: Sequence[str] = (LARGEST_LIST, LARGEST_LIST_FORK),
    scrape: bool = False,
) -> DataFrame:
    """Publish the list without the ``skip_src`` sources, by default using only each rotating site's first fetch."""
    return _with_hashes(
        _publish(spark, data_dir, out_dir, skip_src=skip_src, scrape=scrape)
    )


def list_build_from_files(
    spark: SparkSession, data_dir: str, file_folder: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the list with user-supplied host, allowlist and greylist files instead of the remote override lists."""
    return _with_hashes(_publish(spark, data_dir, out_dir, file_folder=file_folder))


def plain_files_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all build outputs to ``out_dir`` as plain files suitable for static hosting.

    Returns each file's entry count, along with its size and SHA-256 as read back from the destination.
    """
    target = Folder.for_job(spark, "plain-files", out_dir)
    with releasing_steps(spark):
        build = _publish(
            spark,
            data_dir,
            None,
            add_grey=True,
            verify_mx=True,
            source_map=True,
            export_to=target.path,
        )
    return build.files.describe(target)


def list_publish_if_changed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily build, verify MX records and diff against the last release. ``changed`` is true if it published."""
    return build_lists(spark, data_dir, out_dir, BuildOptions(verify_mx=True)).summary
