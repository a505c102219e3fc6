"""Exceptions for expected job failures."""


class SquallmarkError(Exception):
    """Base class for job failures that an operator can act on."""


class InvalidRowsError(SquallmarkError, ValueError):
    """A batch failed a data quality check or does not match the table schema; nothing was written."""


class MissingTableError(SquallmarkError, LookupError):
    """A required table is missing from the input directory."""


class UnknownRunError(SquallmarkError, LookupError):
    """The requested digest run is not in the run calendar."""


class ConvergenceError(SquallmarkError, ArithmeticError):
    """An iterative fit did not converge within the iteration limit."""
