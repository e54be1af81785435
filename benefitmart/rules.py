"""Configurable business rules."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Settings for the uplift, load validation and landing area naming conventions.

    Attributes:
        uplift_since: First month (``yyyymm``) to which the uplift applies.
        uplift_factor: Multiplier applied to totals from that month onward.
        min_month_share: A load skips any month whose incoming payment count is below this fraction of the stored
            count. With 0, every delivered month overwrites the stored one regardless of row count.
        repair_local_formats: Parse values such as ``600,00`` or ``07/2026`` in extracts instead of rejecting them.
        excluded_tokens: Path substrings that identify dimensions, backups or logs rather than deliveries.
        reduced_marker: Path substring that identifies pre-aggregated files, which take precedence over raw extracts.
        extract_suffix: File name suffix of a monthly raw extract.
        slice_suffix: Suffix that follows the month in a slice's file name.
    """

    uplift_since: int = 202607
    uplift_factor: Decimal = Decimal("1.1504")
    min_month_share: Decimal = Decimal(0)
    repair_local_formats: bool = False
    excluded_tokens: tuple[str, ...] = (
        "dimens",
        "dim_",
        "populacao",
        "unificado",
        "_delta_log",
        ".checkpoint",
    )
    reduced_marker: str = "redz"
    extract_suffix: str = "_fato.parquet"
    slice_suffix: str = "_fato_redz.parquet"

    def value_rules(self) -> list:
        """Return the rules that affect fact values, in a serializable form for recording alongside the output."""
        return [self.uplift_since, str(self.uplift_factor), self.repair_local_formats]

    def slice_name(self, period: int) -> str:
        """Return the file name of a month's slice."""
        return f"{period:06d}{self.slice_suffix}"


DEFAULT_RULES = Rules()
