"""Line-level deduplication: remove long lines shared by many documents from all but the one with the highest id.

Lines are split on LF. A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased, and keys are
identified by a 128-bit hash. The index stores neither keys nor hashes. In each shard, a minimal perfect hash maps a
key to a slot in three arrays: its fingerprint, its document frequency, and the highest id among its documents.

Key hashes are shuffled to their shards and probed against these arrays to find the line numbers to drop. As a result,
individual lines are never shuffled or joined, no task holds more than one shard, and a shard with a hot key is
replicated in proportion to its load.

Null or empty text is treated as one empty line. A document counts once per key, however often the key occurs in it,
and those lines are all kept or all dropped. If every line is dropped, the text becomes empty. See ``corpus`` for how
other edge cases are handled.
"""

import json
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs
from postsieve.llm.batches import Batches, split_batches, groups, map_batches, iter_rows
from postsieve.llm.corpus import stored, select_texts
from postsieve.llm.id_filter import with_bloom_membership
from postsieve.llm.perfect_hash import PerfectHash
from postsieve.scale.joins import lookup, union_all
from postsieve.storage.folders import Folder, VersionedDirectory
from postsieve.storage.tables import get_current_version_path

# Approximate maximum number of keys per shard. Each shard replica handles up to twice as many probes.
SHARD_KEYS = 2**18
_BLOCK_BYTES = 2**22
_PROBE_SCHEMA = "doc_id bigint, high bigint, low bigint, line_numbers array<int>"
_SHARD_SCHEMA = "shard bigint, bits binary, level_bytes array<int>, fingerprints binary, counts binary, last_ids binary"
_METADATA_FILE = "index.json"


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of a corpus's line keys with at least ``min_chars`` code points, using about 14 bytes per key."""

    shards: DataFrame
    n_shards: int
    min_chars: int

    def save(self, path: str) -> None:
        """Write the index as a new version under ``path`` so that later jobs can reuse it."""
        with VersionedDirectory(
            Folder(self.shards.sparkSession, path)
        ).writing() as folder:
            self.shards.write.parquet((folder / "shards").path)
            folder.mark(
                _METADATA_FILE,
                json.dumps({"n_shards": self.n_shards, "min_chars": self.min_chars}),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        folder = Folder(spark, get_current_version_path(spark, path))
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet((folder / "shards").path),
            **json.loads(folder.note(_METADATA_FILE)),
        )


def index_lines(docs: DataFrame, min_chars: int = 40) -> LineIndex:
    """Build a reusable line index, for trying several thresholds or removing the same boilerplate from new documents."""
    return _index(_build_probes(select_texts(docs), min_chars), min_chars)


def remove_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Remove each common line from every document that contains it, except the one with the highest id.

    A line is common if its key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. Returns one row per document: ``doc_id``, the original ``n_lines``, the zero-based ``dropped`` line
    numbers, and the ``kept`` text.
    """
    corpus = select_texts(docs)
    probes = _build_probes(corpus, min_chars)
    return _remove_lines(
        corpus, _find_lines_to_drop(probes, _index(probes, min_chars), min_documents)
    )


def remove_indexed_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = 5
) -> DataFrame:
    """Like ``remove_common_lines``, but with a prebuilt index. Unindexed keys have a false positive rate of 2**-32."""
    corpus = select_texts(docs)
    return _remove_lines(
        corpus,
        _find_lines_to_drop(
            _build_probes(corpus, index.min_chars), index, min_documents
        ),
    )


def _build_probes(corpus: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and distinct key, with both halves of the key's hash and its line numbers."""
    encoded = corpus.selectExpr("doc_id", "binary(text) AS text")
    return stored(
        map_batches(encoded, partial(_hash_keys, min_chars), _PROBE_SCHEMA),
        "line_probes",
    )


def _index(probes: DataFrame, min_chars: int) -> LineIndex:
    n_shards = probes.count() // SHARD_KEYS + 1
    keys = probes.groupBy("high", "low").agg(
        *exprs("count(*) AS documents", "max(doc_id) AS last_id")
    )
    by_shard = _repartition_by_index(
        keys.selectExpr("*", f"pmod(high, {n_shards}) AS shard"), n_shards, "shard"
    )
    shards = map_batches(
        by_shard.sortWithinPartitions("shard"), _build_shards, _SHARD_SCHEMA
    )
    return LineIndex(stored(shards, "line_index"), n_shards, min_chars)


def _find_lines_to_drop(
    probes: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the line numbers to drop per document. ``desk`` identifies a shard replica, which sorts before its probes."""
    probes = probes.selectExpr("*", f"pmod(high, {index.n_shards}) AS shard")
    replica_counts = stored(
        probes.groupBy("shard").agg(
            F.expr(f"count(*) div {2 * SHARD_KEYS} + 1 AS copies")
        ),
        "shard_loads",
    )
    (n_replicas,) = replica_counts.selectExpr("coalesce(sum(copies), 1)").first()
    replicas = lookup(index.shards, replica_counts, "shard", "inner").selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS copy"
    )
    salted_probes = lookup(probes, replica_counts, "shard").selectExpr(
        "*", "pmod(xxhash64(doc_id, low), copies) AS copy"
    )
    combined = union_all(replicas, salted_probes).selectExpr(
        "* EXCEPT (copies)", f"copy * {index.n_shards} + shard AS desk"
    )
    by_replica = _repartition_by_index(
        combined, n_replicas, "shard + copy"
    ).sortWithinPartitions("desk", F.col("bits").isNull())
    matches = map_batches(
        by_replica,
        partial(_probe_shards, min_documents),
        "doc_id bigint, line_numbers array<int>",
    )
    dropped = F.expr("sort_array(flatten(collect_list(line_numbers))) AS dropped")
    return stored(matches.groupBy("doc_id").agg(dropped), "dropped_lines")


def _repartition_by_index(
    rows: DataFrame, n_partitions: int, index_expr: str
) -> DataFrame:
    return rows.repartitionById(
        n_partitions, F.expr(f"int(({index_expr}) % {n_partitions})")
    )


def _remove_lines(corpus: DataFrame, dropped: DataFrame) -> DataFrame:
    """Remove the ``dropped`` lines, using a Bloom filter to shuffle only the documents that may be affected."""
    probed = with_bloom_membership(corpus, dropped)
    candidates = probed.where("among").join(dropped.hint("merge"), "doc_id", "left")
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return (
        union_all(probed.where("NOT among"), candidates)
        .selectExpr("*", r"split(text, '\n') AS lines")
        .selectExpr(
            "doc_id",
            "bigint(size(lines)) AS n_lines",
            "coalesce(dropped, array()) AS dropped",
            rf"if(dropped IS NULL, text, array_join({kept_lines_expr}, '\n')) AS kept",
        )
    )


def _hash_keys(min_chars: int, batches: Batches):
    for block in split_batches(batches, _BLOCK_BYTES):
        doc_ids, hashes, line_numbers = [], [], []
        for doc_id, text in iter_rows(block):
            lines_by_key = defaultdict(list)
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                # A code point has at most four bytes, so long keys need no decoding.
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    lines_by_key[xxhash.xxh3_128_digest(key)].append(line_number)
            doc_ids += [doc_id] * len(lines_by_key)
            hashes += lines_by_key
            line_numbers += lines_by_key.values()
        high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        yield doc_ids, high, low, line_numbers


def _build_shards(batches: Batches):
    for shard_id, shard_batches in groups(batches, "shard"):
        keys = pa.concat_batches(list(shard_batches))
        high, low = _get_hash_halves(keys)
        perfect_hash = PerfectHash.of(high, low)
        slot_order = np.argsort(perfect_hash.slots(high, low))
        counts = keys["documents"].to_numpy()
        last_ids = keys["last_id"].to_numpy()
        count_dtype = np.min_scalar_type(counts.max()).newbyteorder("<")
        arrays = _fingerprints(low), counts.astype(count_dtype), last_ids.astype("<i8")
        yield [shard_id], [perfect_hash.bits.tobytes()], [perfect_hash.level_bytes], *(
            [array[slot_order].tobytes()] for array in arrays
        )


def _probe_shards(min_documents: int, batches: Batches):
    for _, replica_batches in groups(batches, "desk"):
        shard = None
        for probes in replica_batches:
            if probes["bits"][0].is_valid:
                shard = _Shard(probes[:1].to_pylist()[0])
                probes = probes[1:]
            if shard is not None:
                duplicates = probes.filter(
                    shard.is_common_elsewhere(probes, min_documents)
                )
                yield duplicates["doc_id"], duplicates["line_numbers"]


class _Shard:
    def __init__(self, row: dict):
        self.perfect = PerfectHash(
            np.frombuffer(row["bits"], np.uint8), row["level_bytes"]
        )
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self.last_ids = np.frombuffer(row["last_ids"], "<i8")
        self.counts = np.frombuffer(
            row["counts"], f"<u{len(row['counts']) // len(self.last_ids)}"
        )

    def is_common_elsewhere(
        self, probes: pa.RecordBatch, min_documents: int
    ) -> np.ndarray:
        high, low = _get_hash_halves(probes)
        slots = self.perfect.slots(high, low)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(low))
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.last_ids[slots] != probes["doc_id"].to_numpy())
        )


def _get_hash_halves(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["high"].to_numpy().view(np.uint64), rows["low"].to_numpy().view(
        np.uint64
    )


def _fingerprints(low: np.ndarray) -> np.ndarray:
    return low.astype("<u4")
