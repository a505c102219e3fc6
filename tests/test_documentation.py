from pathlib import Path

from squallmark.plans.catalogue import PLANS


def test_query_docs_are_up_to_date():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    expected_rows = [f"| `{name}` | {plan.__doc__} |" for name, plan in PLANS.items()]
    assert [row for row in expected_rows if row not in query_docs] == []
