"""Extract visible text, declared language and URL components from web pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# An unclosed comment or script consumes the rest of the page, as it does in a browser, which avoids rescanning.
_NON_TEXT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z)|[^<>]*+>)"
)
_ENTITY_PATTERN = r"&#?\w{1,10};"
_LANGUAGE_CODE_PATTERN = r"""\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    r"(?i)<html\b[^<>]*?[\s:]lang" + _LANGUAGE_CODE_PATTERN,
    r"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent" + _LANGUAGE_CODE_PATTERN,
)
_HOST_PATTERN = r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*+)"
# Matches the registered domain, allowing for common country-code second-level domains such as co.uk.
_REGISTERED_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+))$"
)


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and character references from HTML."""
    return regexp_replace(
        regexp_replace(html, _NON_TEXT_PATTERN, " "), _ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the primary language code from the root element, else a Content-Language meta tag, else null."""
    codes = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    return lower(coalesce(*codes))


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or null if the URL has none."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def extract_registered_domain(host: Column) -> Column:
    """The registered domain, such as ``example.co.uk``; the host itself if it has none."""
    return coalesce(
        nullif(regexp_extract(host, _REGISTERED_DOMAIN_PATTERN, 1), lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null if the host has none."""
    return nullif(regexp_extract(host, r"\.([a-z][a-z0-9-]*+)$", 1), lit(""))
