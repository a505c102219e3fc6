"""Document fingerprints as Merkle trees over sections and paragraphs.

Each line is a paragraph, and a section ends after blank lines or before a Markdown heading.
Paragraphs are split into sentences so that a single long paragraph still has branches. Each node is
the SHA-256 of its level and its children's hashes. Every split removes exactly one known character,
so the tree uniquely identifies the text: roots are equal if and only if the texts are, and an edit
changes only the hashes on its path to the root.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squallmark.functions.evaluation import let, evaluate_once
from squallmark.operators.joins import large
from squallmark.operators.versions import get_earliest_per_key

SECTION_BREAK = r"\n(?:(?<=\n\n|\n\r\n)(?![\r\n])|(?=#{1,6} ))"
PARAGRAPH_BREAK = "\n"
SENTENCE_BREAK = r" (?<=[.!?] )"


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree. Null is treated as empty text, which has one empty paragraph.

    The root has a ``hash`` and ``sections``, each section has a ``hash`` and ``paragraphs``, and
    each paragraph has a ``hash`` and the hashes of its ``sentences``. All hashes are lowercase hex.
    """

    def build_paragraph(line: Column) -> Column:
        sentences = F.transform(
            F.split(line, SENTENCE_BREAK), lambda leaf: _hash("text", leaf)
        )
        return let(sentences, lambda leaves: _build_node("sentences", leaves, leaves))

    def build_section(lines: Column) -> Column:
        paragraphs = F.transform(F.split(lines, PARAGRAPH_BREAK), build_paragraph)
        return let(
            paragraphs, lambda nodes: _build_node("paragraphs", nodes, nodes["hash"])
        )

    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), SECTION_BREAK), build_section
    )
    return let(sections, lambda nodes: _build_node("sections", nodes, nodes["hash"]))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the Merkle ``tree`` of each full ``text`` and its root hash, ``fingerprint``.

    Preserves all rows and other columns, and requires no shuffle. Null text is treated as empty.
    """
    trees_df = docs.withColumn("tree", evaluate_once(merkle_tree(F.col("text"))))
    return trees_df.withColumn("fingerprint", F.col("tree.hash"))


def dice_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Compute the Dice coefficient of two trees' node sets: 1 only if equal, 0 if disjoint."""

    def compute_dice(hash_sets: Column) -> Column:
        n_shared = F.size(F.array_intersect(hash_sets[0], hash_sets[1]))
        return 2 * n_shared / (F.size(hash_sets[0]) + F.size(hash_sets[1]))

    return let(
        F.array(_collect_hashes(left_tree), _collect_hashes(right_tree)), compute_dice
    )


def find_first_difference(left_tree: Column, right_tree: Column) -> Column:
    """Return the zero-based ``section``, ``paragraph`` and ``sentence`` where trees first differ.

    Descends into the first mismatching child at each level. Returns null for equal trees.
    """

    def descend(
        left: Column, right: Column, levels: list[str], path: list[Column]
    ) -> Column:
        level, *sublevels = levels
        left, right = left[f"{level}s"], right[f"{level}s"]
        if not sublevels:
            return F.struct(*path, _first_mismatch_index(left, right).alias(level))
        return let(
            _first_mismatch_index(left["hash"], right["hash"]),
            lambda i: descend(
                F.get(left, i), F.get(right, i), sublevels, [*path, i.alias(level)]
            ),
        )

    location = descend(left_tree, right_tree, ["section", "paragraph", "sentence"], [])
    return F.when(left_tree["hash"] != right_tree["hash"], location)


def compare_texts(df: DataFrame, other_cols: list[str]) -> DataFrame:
    """Fingerprint ``text`` and compare it with each text column in ``other_cols``.

    Adds or replaces ``fingerprint`` and, for each column, ``<name>_fingerprint``, ``near_<name>``
    (from ``dice_similarity``) and ``<name>_differs_at`` (from ``find_first_difference``).
    Preserves all rows and other columns, and requires no shuffle. Null text is treated as empty.
    """
    trees = F.transform(F.array("text", *other_cols), merkle_tree)
    trees_df = df.select(
        F.struct("*").alias("row"), evaluate_once(trees).alias("trees")
    )
    base_tree = F.col("trees")[0]
    row = F.col("row").withField("fingerprint", base_tree["hash"])
    for index, name in enumerate(other_cols, 1):
        other_tree = F.col("trees")[index]
        row = (
            row.withField(f"{name}_fingerprint", other_tree["hash"])
            .withField(f"near_{name}", dice_similarity(base_tree, other_tree))
            .withField(
                f"{name}_differs_at", find_first_difference(base_tree, other_tree)
            )
        )
    return trees_df.select(row.alias("row")).select("row.*")


def locate_edits(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Find the paragraphs ``removed`` or ``added`` between two fingerprinted snapshots.

    Requires only ``doc_id`` and ``tree``. Returns ``doc_id``, ``change`` and the zero-based
    ``section`` and ``paragraph`` indices in the snapshot containing the paragraph. Only the changed
    sections of documents with different root hashes are expanded. Moves are not reported as edits.
    A document missing from one snapshot is reported as entirely removed or added. Null ids are
    dropped, and rows that share an id are deduplicated by keeping the smallest root hash.
    """

    def prepare_snapshot(snapshot: DataFrame, alias: str) -> DataFrame:
        valid_df = snapshot.select("doc_id", "tree").dropna()
        return large(
            get_earliest_per_key(valid_df, ["doc_id"], ["tree.hash"]).withColumnRenamed(
                "tree", alias
            )
        )

    sections = (
        prepare_snapshot(before_df, "removed")
        .join(prepare_snapshot(after_df, "added"), "doc_id", "full")
        .filter(~F.col("removed.hash").eqNullSafe(F.col("added.hash")))
        .unpivot("doc_id", ["removed", "added"], "change", "node")
        .select(
            "doc_id", "change", F.posexplode("node.sections").alias("section", "node")
        )
    )
    paragraphs = _find_unmatched_nodes(sections, ["section"]).select(
        "doc_id",
        "change",
        "section",
        F.posexplode("node.paragraphs").alias("paragraph", "node"),
    )
    return _find_unmatched_nodes(paragraphs, ["section", "paragraph"]).drop("node")


def _find_unmatched_nodes(nodes: DataFrame, order_cols: list[str]) -> DataFrame:
    """Return the nodes left after matching a document's two versions one-to-one by node hash."""
    hash_window = Window.partitionBy("doc_id", "node.hash")
    version_window = Window.partitionBy("doc_id", "node.hash", "change")
    other_version_count = F.count("*").over(hash_window) - F.count("*").over(
        version_window
    )
    is_unmatched = (
        F.row_number().over(version_window.orderBy(*order_cols)) > other_version_count
    )
    return nodes.withColumn("surplus", is_unmatched).filter("surplus").drop("surplus")


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_node(level: str, children: Column, hashes: Column) -> Column:
    return F.struct(
        _hash(level, F.concat_ws("", hashes)).alias("hash"), children.alias(level)
    )


def _collect_hashes(tree: Column) -> Column:
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    levels = [
        tree["sections"]["hash"],
        paragraphs["hash"],
        F.flatten(paragraphs["sentences"]),
    ]
    return F.array_distinct(F.concat(F.array(tree["hash"]), *levels))


def _first_mismatch_index(left_hashes: Column, right_hashes: Column) -> Column:
    matches = F.zip_with(
        left_hashes, right_hashes, lambda left, right: left.eqNullSafe(right)
    )
    return F.coalesce(F.array_position(matches, False) - 1, F.lit(0)).cast("int")
