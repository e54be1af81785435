"""Build and maintain a monthly fact table of benefit payments on Spark."""

from benefitmart.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
