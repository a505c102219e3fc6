from hashlib import sha256
from itertools import product

from squallmark.llm.fingerprints import compare_texts, locate_edits, with_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    collect_tuples,
    with_clashing_columns,
)

REPORT = "Title\nFirst. Second!\n\nThird\nFourth\n# Notes\nFifth"


def hash_node(level, *children):
    return sha256(f"{level}:{''.join(children)}".encode()).hexdigest()


def hash_paragraph(*sentences):
    return hash_node(
        "sentences", *[hash_node("text", sentence) for sentence in sentences]
    )


def test_merkle_root_is_built_from_sections_paragraphs_and_sentences(spark):
    root = hash_node(
        "sections",
        hash_node(
            "paragraphs",
            hash_paragraph("Title"),
            hash_paragraph("First.", "Second!"),
            hash_paragraph(""),
        ),
        hash_node("paragraphs", hash_paragraph("Third"), hash_paragraph("Fourth")),
        hash_node("paragraphs", hash_paragraph("# Notes"), hash_paragraph("Fifth")),
    )
    assert collect_tuples(
        with_fingerprints(documents(spark, [(1, REPORT)])), "fingerprint"
    ) == [(root,)]


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    fragments = ["", "a", ". ", "\n", "\r\n", "# "]
    rows = [*EDGE_CASE_ROWS, *enumerate(map("".join, product(fragments, repeat=4)))]
    rows.append((0, random_text(1, 50_000).replace("a ", ".\n")))
    result = with_fingerprints(with_clashing_columns(documents(spark, rows)))
    pairs = [
        (text or "", root)
        for text, root in collect_tuples(result, "text", "fingerprint")
    ]
    assert len(pairs) == len(rows)
    assert len(set(pairs)) == len(dict(pairs)) == len({root for _, root in pairs})


def test_compare_texts_reports_similarity_and_first_difference(spark):
    rows = [
        (1, REPORT, REPORT),
        (2, REPORT, REPORT.replace("Second", "2nd")),
        (3, REPORT, f"{REPORT}\nSixth"),
        (4, "a\nb", "b\na"),
        (5, REPORT, "Unrelated"),
        (6, None, ""),
    ]
    pairs = spark.createDataFrame(rows, "id int, text string, new string")
    result = compare_texts(with_clashing_columns(pairs), ["new"])
    assert collect_tuples(result, "id", "near_new", "new_differs_at.*") == [
        (1, 1.0, None, None, None),
        (2, 2 * 15 / (19 + 19), 0, 1, 1),
        (3, 2 * 17 / (19 + 21), 2, 2, 0),
        (4, 2 * 4 / (6 + 6), 0, 0, 0),
        (5, 0.0, 0, 0, 0),
        (6, 1.0, None, None, None),
    ]


def test_locates_edits_without_text_column(spark):
    before = [
        (1, REPORT),
        (1, REPORT),
        (2, REPORT),
        (3, "a\nb\nb"),
        (4, "gone"),
        (None, "x"),
    ]
    after = [(1, REPORT), (2, REPORT.replace("Fourth", "4th")), (3, "b\na"), (5, None)]
    snapshots = (
        with_fingerprints(documents(spark, rows)).drop("text")
        for rows in (before, after)
    )
    assert collect_tuples(locate_edits(*snapshots)) == [
        (2, "added", 1, 1),
        (2, "removed", 1, 1),
        (3, "removed", 0, 2),
        (4, "removed", 0, 0),
        (5, "added", 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = with_fingerprints(documents(spark, []))
    assert (
        collect_tuples(empty_df)
        == collect_tuples(locate_edits(empty_df, empty_df))
        == []
    )
