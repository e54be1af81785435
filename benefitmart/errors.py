"""Exceptions that abort a job before it modifies a table."""


class BenefitMartError(Exception):
    """Base class for errors that require operator action."""


class NoDeliveriesError(BenefitMartError, FileNotFoundError):
    """A directory contains no readable input files."""


class UnreadableDeliveryError(BenefitMartError):
    """An input file is empty, truncated or not Parquet, or has a name that Spark would ignore."""


class HeaderError(BenefitMartError, ValueError):
    """A file has conflicting column names or is missing a required column."""


class InvalidPeriodError(BenefitMartError, ValueError):
    """A batch contains rows without a valid month, so the partitions to overwrite cannot be determined."""


class TableError(BenefitMartError):
    """A table is missing, or its layout makes the operation unsafe."""


class RowCountError(BenefitMartError):
    """The output row counts do not reconcile with the input row count."""
