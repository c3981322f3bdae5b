"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postsieve.storage.folders import Folder
from postsieve.storage.tables import create_empty_df

SCHEMAS = {
    "feeds": (
        "feed_id bigint, src string, feed_type string, is_external boolean, scrape boolean, "
        "encoding string, patterns array<string>, ignore_not_exists boolean"
    ),
    "payloads": (
        "payload_id bigint, poll_id bigint, feed_id bigint, round_no int, fetched_at timestamp, "
        "http_status int, body binary"
    ),
    "socket_frames": "payload_id bigint, seq int, received_at timestamp, body string",
    "suffix_rules": "line_no bigint, line string",
    "dns_lookups": (
        "lookup_id bigint, name string, rdtype string, looked_up_at timestamp, status string, "
        "records array<string>"
    ),
    "published_lines": "released_at timestamp, file_name string, line string",
    "signups": (
        "signup_id bigint, site_id bigint, account_id bigint, signed_up_at timestamp, "
        "received_at timestamp, email string, client_ip string"
    ),
    "services": (
        "service string, hosts array<string>, mx_hosts array<string>, service_type string, "
        "signup_verification string"
    ),
    "service_edits": (
        "edit_id bigint, edited_at timestamp, service string, hosts array<string>, host_lines string, "
        "mx_hosts array<string>, service_type string, signup_verification string"
    ),
    "catalogue_files": "file_id bigint, submitted_at timestamp, body string",
    "reports": "report_id bigint, opened_at timestamp, reporter_id bigint, body string",
    "pages": "page_id bigint, url string, html string",
}


@dataclass(frozen=True)
class TableReader:
    """Reader for a data folder with one Parquet file or folder per table, e.g. ``tables["signups"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it does not exist."""
        return (
            self[name]
            if Folder(self.spark, self.path(name)).exists()
            else create_empty_df(self.spark, SCHEMAS[name])
        )
