import pytest

from squallmark.errors import MissingTableError
from squallmark.sources.inputs import Inputs


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, str(tmp_path))


def test_reads_manually_maintained_tables_from_csv_and_json(inputs, tmp_path):
    (tmp_path / "locations.csv").write_text(
        'location,latitude,longitude\n"Ash, ""East""",1.5,\n'
    )
    (tmp_path / "workspaces.json").write_text('{"client_id": 1, "channels": ["web"]}\n')
    assert inputs["locations"].collect() == [('Ash, "East"', 1.5, None)]
    assert inputs["workspaces"].first().channels == ["web"]


@pytest.mark.parametrize(
    "text",
    [
        "location,longitude,latitude\nAsh,1,2\n",
        "location,latitude,longitude\nAsh,north,2\n",
    ],
    ids=["swapped columns", "no number"],
)
def test_malformed_csv_raises_error(inputs, tmp_path, text):
    (tmp_path / "locations.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        inputs["locations"].collect()


def test_missing_table_raises_unless_optional(inputs):
    assert inputs.optional("anomaly_thresholds").collect() == []
    with pytest.raises(MissingTableError, match="workspaces"):
        inputs["workspaces"]
    with pytest.raises(MissingTableError, match="web_sessions"):
        inputs.stream("web_sessions")
