"""Merkle manifests: a root hash that commits to every row of a dataset, with a short inclusion proof per row.

Each source has a tree over its rows. The roots of these trees, the *subroots*, are the leaves of a top-level tree.
Instead of pointers, nodes store the interval of leaf ranks they cover. A leaf's ancestors are the nodes whose
intervals contain its rank, so a single join finds them on all levels. The children of an ancestor that do not contain
the rank are the siblings used in the proof. Text is hashed where it is read, before any shuffle.

Every row is a leaf, including duplicates and rows with a null id. Leaves are sorted by source and id, ascending with
nulls first, and ties are broken by digest. Null and empty fields hash differently. Columns not listed in the fields
are ignored. An empty table has no root and no proofs.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.sql import exprs
from postsieve.llm.corpus import stored
from postsieve.scale.joins import JoinSide, lookup, union_all
from postsieve.scale.ordering import number_rows
from postsieve.storage.folders import Folder, VersionedDirectory
from postsieve.storage.tables import get_current_version_path, create_empty_df

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Maximum number of leaves per join key in the range join. Wider nodes are replicated to every bucket they overlap.
BUCKET_LEAVES = 2**16
_NODE_SCHEMA = "level int, lo bigint, hi bigint, digest binary, children array<struct<lo: bigint, hi: bigint, digest: binary>>"
_METADATA_FILE = "manifest.json"


@dataclass(frozen=True)
class Forest:
    """Merkle trees over consecutive ranges of ranked leaves. Intervals are half-open: ``[lo, hi)``."""

    leaves: DataFrame
    """Leaf nodes: ``rank``, the ``leaf`` digest, the tree's interval as ``tree_lo`` and ``tree_hi``, and label columns."""
    nodes: DataFrame
    """Internal nodes: one-based ``level``, ``lo``, ``hi``, ``digest``, and ``children`` as (lo, hi, digest) structs."""
    arity: int
    height: int

    @classmethod
    def grow(cls, leaves: DataFrame, arity: int) -> "Forest":
        """Build the trees bottom-up by hashing groups of ``arity`` nodes. A tree's last group is hashed even if partial."""
        (max_tree_size,) = leaves.selectExpr(
            "coalesce(max(tree_hi - tree_lo), 0)"
        ).first()
        nodes = leaves.selectExpr(
            "tree_lo",
            "tree_hi",
            "rank AS lo",
            "rank + 1 AS hi",
            "unhex(leaf) AS digest",
        )
        parent_aggs = exprs(
            "min(lo) AS lo",
            "max(hi) AS hi",
            "sort_array(collect_list(struct(lo, hi, digest))) AS children",
        )
        levels = []
        while arity ** len(levels) < max_tree_size:
            level = len(levels) + 1
            non_roots = nodes.where("hi - lo < tree_hi - tree_lo")
            parents = non_roots.groupBy(
                "tree_lo",
                "tree_hi",
                F.expr(f"(lo - tree_lo) div {arity**level} AS run"),
            )
            digest = f"unhex(sha2({_concat_digests('children')}, 256)) AS digest"
            nodes = stored(
                parents.agg(*parent_aggs).selectExpr("*", digest), "merkle_level"
            )
            levels.append(
                nodes.selectExpr(f"{level} AS level", "lo", "hi", "digest", "children")
            )
        return cls(
            leaves,
            union_all(create_empty_df(leaves.sparkSession, _NODE_SCHEMA), *levels),
            arity,
            len(levels),
        )

    def tops(self) -> DataFrame:
        """Return the first leaf of each tree, with the tree's root digest as ``top``."""
        nodes = self.nodes.selectExpr(
            "lo AS tree_lo", "hi AS tree_hi", "lower(hex(digest)) AS top"
        )
        first_leaves = self.leaves.where("rank = tree_lo").join(
            nodes.hint("merge"), ["tree_lo", "tree_hi"], "left"
        )
        return first_leaves.withColumn("top", F.coalesce("top", "leaf"))

    def with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Add a ``proof`` column to the given leaves, with the ``left`` and ``right`` sibling digests at each level."""
        spans = f"array({', '.join(f'{self.arity**level}L' for level in range(self.height + 1))})"
        bucket_width = f"least({spans}[level], {BUCKET_LEAVES})"
        leaf_levels = (
            leaves.selectExpr(
                "rank", f"posexplode(filter({spans}, span -> span < tree_hi - tree_lo))"
            )
            .selectExpr("rank", "pos + 1 AS level")
            .selectExpr("*", f"rank div {bucket_width} AS bucket")
        )
        buckets = f"explode(sequence(lo div {bucket_width}, (hi - 1) div {bucket_width})) AS bucket"
        bucketed_nodes = self.nodes.selectExpr("level", "lo", "hi", "children", buckets)
        ancestors = leaf_levels.join(
            bucketed_nodes.hint("merge"), ["level", "bucket"]
        ).where("lo <= rank AND rank < hi")
        left, right = (
            _concat_digests(f"filter(children, child -> child.{condition})")
            for condition in ("hi <= rank", "lo > rank")
        )
        steps = ancestors.selectExpr(
            "rank", "level", f"struct({left} AS left, {right} AS right) AS step"
        )
        proofs = steps.groupBy("rank").agg(
            F.expr("sort_array(collect_list(struct(level, step))).step AS proof")
        )
        leaves_with_proofs = leaves.join(proofs.hint("merge"), "rank", "left")
        return leaves_with_proofs.withColumn(
            "proof", F.expr("coalesce(proof, array())")
        )


@dataclass(frozen=True)
class Manifest:
    root: str | None
    fields: tuple[str, ...]
    sources: Forest
    """One tree per source. Leaves are labelled with ``doc_id`` and ``source``."""
    crown: Forest
    """The top-level tree over the subroots. Leaves are labelled with ``source`` and that source's ``first_rank``."""

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """Return the given leaves (default: ``sources.leaves``) with their ``subroot``, ``root`` and full ``proof``."""
        lower_proofs = self.sources.with_proofs(
            self.sources.leaves if leaves is None else leaves
        )
        upper_proofs = self.crown.with_proofs(self.crown.leaves)
        upper_proofs = upper_proofs.selectExpr(
            "first_rank AS tree_lo", "leaf AS subroot", "proof AS upper_proof"
        )
        proof_columns = {
            "root": F.lit(self.root).cast("string"),
            "proof": F.concat("proof", "upper_proof"),
        }
        return (
            lookup(lower_proofs, upper_proofs, "tree_lo")
            .withColumns(proof_columns)
            .drop("tree_lo", "tree_hi", "upper_proof")
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Return the ``proofs``, each with a ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

        Each manifest entry is checked against the row with the same digest or, failing that, a modified row with the
        same id (the smallest digest if there are several). If neither exists, ``folded_root`` is null and it fails.
        """
        actual_leaves = stored(
            _hash_leaves(docs, self.fields).select("doc_id", "leaf").distinct(),
            "found_leaves",
        )
        key_expr = "coalesce(string(doc_id), '') AS key"
        intact = actual_leaves.selectExpr("leaf", "leaf AS intact")
        altered = (
            self._unlisted(actual_leaves)
            .groupBy(F.expr(key_expr))
            .agg(F.expr("min(leaf) AS altered"))
        )
        entries = self.sources.leaves.selectExpr("*", key_expr)
        for table, join_key in ((intact, "leaf"), (altered, "key")):
            entries = lookup(entries, JoinSide(table, fits_broadcast=False), join_key)
        entries = entries.selectExpr(
            *self.sources.leaves.columns, "coalesce(intact, altered) AS found_leaf"
        )
        recomputed = self.proofs(stored(entries, "audited_leaves")).withColumn(
            "folded_root", F.expr(root_from_proof("found_leaf"))
        )
        return recomputed.selectExpr("*", "folded_root <=> root AS verified")

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source`` and ``leaf`` for rows added or modified since the manifest was built."""
        return self._unlisted(_hash_leaves(docs, self.fields)).select(
            "doc_id", "source", "leaf"
        )

    def save(self, path: str) -> None:
        """Write the manifest as a new version under ``path``. Proofs are derived from the intervals, so are not stored."""
        forests = {"sources": self.sources, "crown": self.crown}
        with VersionedDirectory(
            Folder(self.sources.leaves.sparkSession, path)
        ).writing() as folder:
            for name, forest in forests.items():
                forest.leaves.write.parquet((folder / name / "leaves").path)
                forest.nodes.write.parquet((folder / name / "nodes").path)
            shapes = {
                name: [forest.arity, forest.height] for name, forest in forests.items()
            }
            folder.mark(
                _METADATA_FILE,
                json.dumps(
                    {"root": self.root, "fields": self.fields, "shapes": shapes}
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        folder = Folder(spark, get_current_version_path(spark, path))
        metadata = json.loads(folder.note(_METADATA_FILE))
        forests = {
            name: Forest(
                *(
                    spark.read.parquet((folder / name / table).path)
                    for table in ("leaves", "nodes")
                ),
                *shape,
            )
            for name, shape in metadata["shapes"].items()
        }
        return cls(metadata["root"], tuple(metadata["fields"]), **forests)

    def _unlisted(self, actual_leaves: DataFrame) -> DataFrame:
        expected_leaves = JoinSide(
            self.sources.leaves.select("leaf").distinct(), fits_broadcast=False
        )
        return lookup(actual_leaves, expected_leaves, "leaf", "left_anti")


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, arity: int = 3
) -> Manifest:
    """Build a manifest for rows with ``doc_id`` and ``source``. Parents hash their children's SHA-256 hex digests.

    A leaf hashes the row's ``fields``, each encoded as its byte length, a colon and its text, or as "-" if null.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least two children.")
    digests = stored(
        _hash_leaves(docs, fields).selectExpr(
            "*", "coalesce('+' || source, '') AS tree"
        ),
        "leaf_digests",
    )
    ranked = number_rows(digests, "tree", "doc_id", "leaf").rows.selectExpr(
        "*", "position - 1 AS rank"
    )
    tree_bounds = ranked.groupBy("tree").agg(
        *exprs("min(rank) AS tree_lo", "max(rank) + 1 AS tree_hi")
    )
    sources = Forest.grow(
        stored(lookup(ranked, tree_bounds, "tree").drop("tree", "position"), "leaves"),
        arity,
    )

    subroots = number_rows(
        sources.tops().selectExpr("source", "tree_lo AS first_rank", "top AS leaf"),
        "first_rank",
    )
    top_tree_exprs = (
        "position - 1 AS rank",
        "0L AS tree_lo",
        f"{subroots.count}L AS tree_hi",
    )
    # Materialise first, or Spark constant-folds these bounds and a later join on them is left without join keys.
    top_tree = Forest.grow(
        stored(
            subroots.rows.selectExpr("* EXCEPT (position)", *top_tree_exprs), "subroots"
        ),
        arity,
    )
    return Manifest(
        top_tree.tops().first().top if subroots.count else None,
        tuple(fields),
        sources,
        top_tree,
    )


def root_from_proof(leaf: str, proof: str = "proof") -> str:
    """Return a SQL expression that recomputes the Merkle root from a leaf and its proof."""
    return f"aggregate({proof}, {leaf}, (digest, step) -> sha2(step.left || digest || step.right, 256))"


def _hash_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    values = (f"string(`{field}`)" for field in fields)
    length_prefixed = ", ".join(
        f"coalesce(octet_length({value}) || ':' || {value}, '-')" for value in values
    )
    leaf = f"sha2(concat({length_prefixed}), 256) AS leaf"
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(source) AS source", leaf)


def _concat_digests(nodes: str) -> str:
    return (
        f"lower(hex(aggregate({nodes}, X'', (joined, node) -> joined || node.digest)))"
    )
