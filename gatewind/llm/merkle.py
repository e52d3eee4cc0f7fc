"""Build a Merkle manifest of a corpus: a root hash that commits to every row, and a short inclusion proof per row.

Digests are lowercase hex SHA-256, and a parent's digest is the hash of its children's concatenated hex digests. Each
language's rows, sorted by doc_id, form the leaves of a binary tree. Each level is built by hashing the nodes below in
pairs, with an unpaired last node hashed alone, until one node remains. These per-language roots, the *subroots*, are
sorted by language and form the leaves of a top-level tree, which yields the root.

Nodes store the interval of leaf ranks they cover rather than references to other nodes. A node's ancestors are the
nodes whose intervals contain its own, and its sibling's interval is its parent's minus its own. Level ``n`` has one
interval per bucket of ``2 ** n`` ranks, so these containment joins become equi-joins on level and bucket.

Levels are processed in bands of ``BAND_LEVELS`` to avoid skew. No grouping or join key has more than 256 nodes, even
though half the corpus may share an ancestor, and the data shuffled per row does not grow with the tree height.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gatewind.llm.rows import quoted_columns
from gatewind.operators.ordered import add_running_totals
from gatewind.operators.relational import semi_join, left_join_skewed
from gatewind.session import new_work_dir, checkpoint_to_parquet
from gatewind.sources.files import HadoopDirectory

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BAND_LEVELS = 8

# Per-language tree IDs are "+" followed by the language, or "" for null, which preserves the sort order.
_TOP_TREE_ID = "*"
_NODES_SCHEMA = "tree string, size long, level int, first long, end long, digest string"
_MANIFEST_FILE = "manifest.json"


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf digest and proof. It matches the manifest if and only if the row is unchanged."""

    def apply_step(digest: Column, step: Column) -> Column:
        return sha2(concat_ws("", step["left"], digest, step["right"]), 256)

    return aggregate(proof, leaf, apply_step)


def build_manifest(
    documents: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = FIELDS,
    extra_cols: Sequence[str] = (),
) -> "Manifest":
    """Hash the ``fields`` of every document and write the manifest to a new directory.

    ``path`` defaults to a subdirectory of the shared work directory. The text is read once and never shuffled. Null is
    treated as its own language and sorts first, as does a null doc_id. Rows with the same ID are ordered by digest,
    and duplicate rows become separate leaves. Empty input produces a manifest with no root. Other columns do not affect
    the digests; those listed in ``extra_cols`` are stored with the leaves in the ``carried`` struct.
    """
    spark = documents.sparkSession
    path = path or new_work_dir(spark, "manifest")
    tree_id = coalesce(concat(lit("+"), "lang"), lit(""))
    extra_exprs = (
        [struct(*quoted_columns(documents.select(*extra_cols))).alias("carried")]
        if extra_cols
        else []
    )
    hashed = documents.select(
        tree_id.alias("tree"),
        "doc_id",
        "lang",
        leaf_digest(fields).alias("digest"),
        *extra_exprs,
    )
    with_row_ids = checkpoint_to_parquet(
        hashed.withColumn("copy", monotonically_increasing_id()), "leaves"
    )
    leaves = _write_and_reload(
        _build_leaves(with_row_ids, ["doc_id", "digest", "copy"]).drop("copy"),
        f"{path}/leaves",
    )
    num_rows, max_tree_size, num_trees = leaves.agg(
        count("*"), F.max("size"), count_if(col("first") == 0)
    ).first()

    subroots = _build_tree_nodes(
        leaves, max_tree_size or 1, f"{path}/nodes/languages"
    ).filter(_is_root())
    top_inputs = subroots.select(
        col("tree").alias("subtree"), lit(_TOP_TREE_ID).alias("tree"), "digest"
    )
    top_leaves = _write_and_reload(
        _build_leaves(top_inputs, ["subtree"]), f"{path}/subroots"
    )
    root = (
        _build_tree_nodes(top_leaves, num_trees or 1, f"{path}/nodes/top")
        .filter(_is_root())
        .agg(F.max("digest"))
        .first()[0]
    )
    metadata = {
        "root": root,
        "rows": num_rows,
        "height": (max(max_tree_size or 1, num_trees) - 1).bit_length(),
        "fields": fields,
    }
    HadoopDirectory(spark, path).write_json(_MANIFEST_FILE, metadata)
    return Manifest.open(spark, path)


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest, with its root hash, row count, maximum tree height and hashed fields."""

    spark: SparkSession
    path: str
    root: str | None
    rows: int
    height: int
    fields: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest. The metadata file is written last, so an interrupted build cannot be opened."""
        return cls(
            spark, path, **HadoopDirectory(spark, path).read_json(_MANIFEST_FILE)
        )

    def leaves(self) -> DataFrame:
        """Return the level-0 nodes, one per document, with doc_id and lang."""
        return self.spark.read.parquet(f"{self.path}/leaves")

    def nodes(self) -> DataFrame:
        """Return all nodes: tree, size (the tree's leaf count), level, the rank interval [first, end) and digest."""
        node_dirs = [
            f"{self.path}/{name}"
            for name in HadoopDirectory(self.spark, self.path).names()
            if name != _MANIFEST_FILE
        ]
        return self.spark.read.schema(_NODES_SCHEMA).parquet(
            *node_dirs, recursiveFileLookup=True
        )

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return each document's inclusion ``proof``, with doc_id, lang, leaf, subroot, root and ``carried`` if any.

        A proof has one step per level, from the leaf through the subroot to the root. Each step holds the sibling's
        digest in ``left`` or ``right``; both are null if the node has no sibling.

        If ``doc_ids`` is given, only those documents get proofs, and only the nodes along their paths are joined.
        Duplicate IDs count once, a null ID matches documents with a null doc_id, and unknown IDs produce no rows.
        """
        leaves, nodes = self.leaves(), self.nodes()
        if doc_ids is not None:
            leaves = checkpoint_to_parquet(
                semi_join(leaves, doc_ids.to(leaves.select("doc_id").schema), "doc_id"),
                "chosen-leaves",
            )
            nodes = checkpoint_to_parquet(self._along_paths(leaves), "path-nodes")
        non_roots = nodes.filter(~_is_root())
        band_proofs = checkpoint_to_parquet(
            _build_band_proofs(non_roots, _build_proof_steps(non_roots, nodes)),
            "proof-stretches",
        )
        empty_proof = array().cast(band_proofs.schema["proof"].dataType)
        subroots = self.spark.read.parquet(f"{self.path}/subroots")
        root_proof = subroots.filter(col("first") == 0).select(
            "tree", "size", empty_proof.alias("proof")
        )
        subroots = subroots.join(
            self._descend(band_proofs, root_proof), ["tree", "first"]
        )

        tree_sizes = self.leaves().filter(col("first") == 0).select("tree", "size")
        subroot_proofs = subroots.select(
            col("subtree").alias("tree"), col("digest").alias("subroot"), "proof"
        )
        leaf_proofs = self._descend(
            band_proofs,
            checkpoint_to_parquet(
                subroot_proofs.join(tree_sizes, "tree"), "subroot-proofs"
            ),
        )
        with_proofs = leaves.join(leaf_proofs, ["tree", "first"]).withColumn(
            "root", lit(self.root).cast("string")
        )
        return with_proofs.withColumnRenamed("digest", "leaf").drop(
            "tree", "size", "level", "first", "end"
        )

    def verify(self, documents: DataFrame, root: str) -> DataFrame:
        """Check each document's proof against ``root``, returning doc_id, leaf and ``verified``.

        Only the root has to be trusted. Unlike ``changes``, this detects a modified row even if the manifest files were
        modified to match. Rows missing from the manifest fail verification, and duplicate rows each get a result.
        """
        input_leaves = checkpoint_to_parquet(
            documents.select("doc_id", leaf_digest(self.fields).alias("leaf")),
            "presented-leaves",
        )
        results = (
            self.proofs(input_leaves)
            .groupBy("leaf")
            .agg(bool_or(compute_root_from_proof("leaf") == root).alias("verified"))
        )
        return left_join_skewed(input_leaves, results, ["leaf"]).fillna(
            {"verified": False}
        )

    def _along_paths(self, leaves: DataFrame) -> DataFrame:
        """Return the given leaves, their ancestors, the siblings of both, and the entire top-level tree."""
        nodes = self.nodes()
        parent_bucket = _bucket(col("first"), col("level") + 1).alias("parent")
        leaf_levels = leaves.withColumn(
            "level", explode(sequence(lit(0), lit(self.height)))
        )
        parent_keys = leaf_levels.select("tree", "level", parent_bucket).distinct()
        path_nodes = semi_join(
            nodes.select("*", parent_bucket), parent_keys, *parent_keys.columns
        ).drop("parent")
        return path_nodes.union(nodes.filter(col("tree") == _TOP_TREE_ID))

    def _descend(self, band_proofs: DataFrame, root_proofs: DataFrame) -> DataFrame:
        """Extend each tree's root proof downward, one band at a time, into leaf proofs keyed by (tree, first)."""
        proofs, first = None, col("first")
        for level in reversed(range(0, self.height + BAND_LEVELS, BAND_LEVELS)):
            # Each tree enters the loop at the lowest band in which its root is the only node.
            lower_bound = 1 << level - BAND_LEVELS if level else 0
            new_roots = root_proofs.filter(
                col("size").between(lower_bound + 1, 1 << level)
            ).drop("size")
            level_proofs = new_roots.withColumn("first", lit(0).cast("long"))
            if proofs is not None:
                segments = band_proofs.filter(col("level") == level).select(
                    "tree", "first", col("proof").alias("own")
                )
                keyed_segments = segments.withColumn(
                    "block", _bucket(first, lit(level + BAND_LEVELS))
                )
                ancestor_proofs = proofs.withColumn(
                    "block", _bucket(first, lit(level + BAND_LEVELS))
                ).drop("first")
                extended = keyed_segments.join(
                    ancestor_proofs, ["tree", "block"]
                ).withColumn("proof", concat("own", "proof"))
                level_proofs = level_proofs.unionByName(extended.drop("own", "block"))
            proofs = level_proofs
        return proofs

    def changes(self, documents: DataFrame) -> DataFrame:
        """Diff ``documents`` against the manifest, returning each doc_id whose rows were added, removed or altered."""
        recorded = self.leaves().select("doc_id", "digest", lit(-1).alias("sign"))
        current = documents.select(
            "doc_id", leaf_digest(self.fields).alias("digest"), lit(1).alias("sign")
        )
        net_counts = (
            recorded.union(current)
            .groupBy("doc_id", "digest")
            .agg(F.sum("sign").alias("sign"))
        )
        change_type = (
            when(F.min("sign") > 0, "added")
            .when(F.max("sign") < 0, "removed")
            .otherwise("altered")
        )
        return (
            net_counts.filter(col("sign") != 0)
            .groupBy("doc_id")
            .agg(change_type.alias("change"))
        )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_root() -> Column:
    return col("end") - col("first") == col("size")


def _bucket(rank: Column, level: Column) -> Column:
    return call_function("shiftright", rank, level)


def _build_leaves(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Rank the rows within each tree to form its leaves, without collecting a whole tree in one task."""
    ranked = add_running_totals(
        rows.withColumn("one", lit(1)), ["tree"], order_by, ["one"]
    )
    renamed = ranked.withColumnsRenamed(
        {"one_so_far": "end", "one_total": "size"}
    ).drop("one")
    return renamed.withColumns({"first": col("end") - 1, "level": lit(0)})


def _build_tree_nodes(leaves: DataFrame, max_tree_size: int, path: str) -> DataFrame:
    """Write each tree's internal nodes, with one shuffle per band, and return all nodes including the leaves."""
    nodes = band = leaves.select("tree", "size", "level", "first", "end", "digest")
    for level in range(0, (max_tree_size - 1).bit_length(), BAND_LEVELS):
        band = _write_and_reload(
            _build_next_band(band.filter((col("level") == level) & ~_is_root()), level),
            f"{path}-{level}",
        )
        nodes = nodes.union(band)
    return nodes


def _build_next_band(base_nodes: DataFrame, level: int) -> DataFrame:
    """Compute the nodes of the next ``BAND_LEVELS`` levels, stopping at each tree's root."""

    def hash_pairs(digests: Column) -> Column:
        pair_starts = sequence(lit(1), size(digests), lit(2))
        return transform(
            pair_starts,
            lambda start: sha2(array_join(F.slice(digests, start, 2), ""), 256),
        )

    def add_level(levels: Column, _: Column) -> Column:
        return array_append(levels, hash_pairs(element_at(levels, -1)))

    ordered_digests = sort_array(collect_list(struct("first", "digest")))[
        "digest"
    ].alias("digests")
    block = _bucket(col("first"), lit(level + BAND_LEVELS))
    blocks = base_nodes.groupBy("tree", "size", block).agg(
        F.min("first").alias("start"), ordered_digests
    )
    initial_levels = array("digests").cast("array<array<string>>")
    levels = aggregate(array_repeat(lit(0), BAND_LEVELS), initial_levels, add_level)
    rows = blocks.select(
        "tree", "size", "start", posexplode(levels).alias("climb", "digests")
    )
    width = call_function("shiftleft", lit(1).cast("long"), col("climb") + level)
    rows = rows.filter((col("climb") > 0) & (width < 2 * col("size")))
    first = col("start") + col("place") * width
    return rows.select("*", posexplode("digests").alias("place", "digest")).select(
        "tree",
        "size",
        (col("climb") + level).alias("level"),
        first.alias("first"),
        least(first + width, "size").alias("end"),
        "digest",
    )


def _attach_ancestors(
    nodes: DataFrame, candidates: DataFrame, levels: Column
) -> DataFrame:
    """Join each node to the candidate that contains it at each of ``levels``, added as the ``ancestor`` struct."""
    keyed_nodes = nodes.withColumn("above", explode(levels)).withColumn(
        "bucket", _bucket(col("first"), col("above"))
    )
    bucket = _bucket(col("first"), col("level")).alias("bucket")
    keyed_candidates = candidates.select(
        "tree", col("level").alias("above"), bucket, struct("*").alias("ancestor")
    )
    is_contained = (col("ancestor.first") <= col("first")) & (
        col("end") <= col("ancestor.end")
    )
    return keyed_nodes.join(keyed_candidates, ["tree", "above", "bucket"]).filter(
        is_contained
    )


def _build_proof_steps(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each child's key and proof ``step``: the digest of the sibling covering the rest of the parent's interval."""
    key_cols = ["tree", "level", "first", "end"]
    with_parents = _attach_ancestors(
        children.select(*key_cols), parents.select(*key_cols), array(col("level") + 1)
    )
    is_left_child = col("first") == col("ancestor.first")
    right_range = array("end", "ancestor.end")
    left_range = array("ancestor.first", "first")
    sibling_ranges = with_parents.select(
        *key_cols,
        is_left_child.alias("is_first"),
        when(is_left_child, right_range).otherwise(left_range).alias("rest"),
    )
    siblings = children.select(
        "tree", "level", array("first", "end").alias("rest"), "digest"
    )
    side_conditions = {"left": ~col("is_first"), "right": col("is_first")}
    step = struct(
        *[
            when(condition, col("digest")).alias(side)
            for side, condition in side_conditions.items()
        ]
    )
    return sibling_ranges.join(siblings, ["tree", "level", "rest"], "left").select(
        *key_cols, step.alias("step")
    )


def _build_band_proofs(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """For each node on a band's lowest level, collect its proof step and those of its ancestors within the band."""
    level = col("level")
    base_nodes = nodes.filter(level % BAND_LEVELS == 0).select(
        "tree", "level", "first", "end"
    )
    with_ancestors = _attach_ancestors(
        base_nodes, steps, sequence(level, level + BAND_LEVELS - 1)
    )
    ordered_steps = sort_array(collect_list(struct("above", "ancestor.step")))["step"]
    return with_ancestors.groupBy("tree", "level", "first").agg(
        ordered_steps.alias("proof")
    )
