"""JSON parsing that is stricter than Spark's defaults."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The key is randomized so that input data cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse JSON with ``from_json``, rejecting single quotes, NaN and Infinity."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_with_sentinel(text: str, fields: str | None = None) -> Column:
    """Parse the text and a trailing sentinel as a two-object array for ``extract_complete_object``.

    The objects are structs if ``fields`` is given, otherwise maps from keys to raw strings.
    """
    element_type = (
        f"struct<{fields}, {_END_SENTINEL} string>" if fields else "map<string,string>"
    )
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"here"}}]'))
    return parse_json_strict(wrapped_json, f"array<{element_type}>")


def extract_complete_object(array_col: str) -> Column:
    """Return the first parsed object, or null unless the input was exactly one JSON object.

    Spark's parser stops after one value and ignores trailing content. Finding the sentinel as the
    second element confirms that there was none.
    """
    is_complete = (F.array_size(array_col) == 2) & F.get(array_col, 1)[
        _END_SENTINEL
    ].isNotNull()
    return F.when(is_complete, F.get(array_col, 0))


def deduplicate_keys(map_col: str) -> Column:
    """Keep the last entry for each key of a parsed map, as parsing with a typed schema would."""
    keys = F.map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduped_map = F.map_from_entries(
        F.filter(F.map_entries(map_col), is_last_occurrence)
    )
    return F.when(F.array_distinct(keys) == keys, F.col(map_col)).otherwise(deduped_map)
