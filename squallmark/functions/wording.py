"""Human-readable formatting for names, metric values and changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats with two, zero and up to four decimal places, respectively.
MONEY, COUNT, ANY_METRIC = "#,##0.00", "#,##0", "#,##0.####"


def format_name(name: Column) -> Column:
    """Replace underscores with spaces in a channel or metric name."""
    return F.translate(name, "_", " ")


def format_change(change: Column) -> Column:
    """Format a relative change as "up 4.0%", "down 4.0%" or "level", preserving nulls."""
    magnitude = F.format_number(F.abs(change) * 100, 1)
    direction = F.when(change > 0, "up ").otherwise("down ")
    return F.when(magnitude == "0.0", "level").otherwise(
        F.concat(direction, magnitude, F.lit("%"))
    )


def parenthesize(text: Column) -> Column:
    """Wrap the text in parentheses, preserving nulls."""
    return F.concat(F.lit("("), text, F.lit(")"))


def format_metric(
    label: Column | str, value: Column, pattern: str, change: Column
) -> Column:
    """Format a metric, e.g. "spend 1,200.00 (up 4.0%)"; null if the value is null."""
    formatted_value = F.call_function("format_number", value, F.lit(pattern))
    text = F.concat_ws(
        " ", F.lit(label), formatted_value, parenthesize(format_change(change))
    )
    return F.when(value.isNotNull(), text)
