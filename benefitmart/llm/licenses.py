"""Detect licences by matching digests of canonicalised text, loosely following the SPDX matching guidelines.

Documents and known licences are normalised the same way and joined on their SHA-256 digests. Matching the whole text
detects licence files; matching each whole paragraph and line detects embedded headers and notices. Matching is exact,
so a licence with a changed or added clause is not reported as the original. Everything runs as Spark expressions,
without shuffling the texts.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from benefitmart import storage
from benefitmart.llm.frames import broadcast_if_small
from benefitmart.llm.license_texts import known_licenses

# Applied after spaces and hyphens are removed, so variants such as "sub-license" need no entry.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_COMMENT_MARKS = r"[^\p{L}\p{N}\n©(]*+"
# Require a symbol or year after "copyright", since a wrapped licence line may start with "copyright notice".
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{]y)|©|\(c\) *+\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)][ \t]"
_LINE_START = rf"(?md)^{_COMMENT_MARKS}(?:{_COPYRIGHT}|{_LIST_NUMBER})"


def canonicalize_lines(text: Column) -> Column:
    """Normalise case and spelling, and strip copyright lines, list numbers, punctuation and spaces. Keep newlines."""
    lines = replace(replace(lower(text), lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    stripped = regexp_replace(
        regexp_replace(lines, _LINE_START, ""), r"[^\p{L}\p{N}&\n]++", ""
    )
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        stripped,
    )


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(license, text)`` catalogue. Union it with :func:`read_catalogue` to add licences."""
    identifiers, texts = zip(*known_licenses())
    return spark.createDataFrame(pa.table({"license": identifiers, "text": texts}))


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``(license, text)`` rows from a directory of ``<identifier>.txt`` files, such as the SPDX licence list."""
    files_df = spark.read.text(
        storage.escape_glob(directory), wholetext=True, pathGlobFilter="*.txt"
    )
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return files_df.select(
        regexp_replace(file_name, r"\.txt$", "").alias("license"),
        col("value").alias("text"),
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per ``key`` with only ``canonical_digest``, ``text_license``, ``licenses`` and ``matches``.

    ``text_license`` is the licence matching the whole text, or null. ``licenses`` lists all detected licences, sorted.
    ``matches`` has one ``(license, scope, position)`` for each licence and scope (text, paragraph or line), with the
    1-based position of the first match. A null text is treated as empty and has no licence. Rows with the same key,
    including null, are aggregated and reported with their minimum digest.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    lookup_df = catalogue.select(
        "license", _remove_newlines(canonicalize_lines(col("text"))).alias("unit")
    ).dropna()
    lookup_df = (
        lookup_df.filter(col("unit") != "")
        .select("license", sha2("unit", 256).alias("digest"))
        .distinct()
    )

    canonical_df = docs.select(
        col(key).alias("key"),
        canonicalize_lines(coalesce(text, lit(""))).alias("lines"),
    )
    units_by_scope = {
        "text": array("lines"),
        "paragraph": split(btrim("lines", lit("\n")), r"\n\n+"),
        "line": split("lines", r"\n"),
    }
    scopes = explode(
        map_from_arrays(lit(list(units_by_scope)), array(*units_by_scope.values()))
    ).alias("scope", "units")
    units_df = canonical_df.select("key", scopes).select(
        "key", "scope", posexplode("units").alias("position", "unit")
    )
    digests_df = units_df.select(
        "key",
        "scope",
        "position",
        sha2(_remove_newlines(col("unit")), 256).alias("digest"),
    )

    is_full_text = col("scope") == "text"
    is_match = col("license").isNotNull()
    matches_df = (
        digests_df.join(broadcast_if_small(lookup_df), "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("key", "license", "scope")
        .agg(F.min("digest").alias("digest"), (F.min("position") + 1).alias("position"))
    )
    return matches_df.groupBy(col("key").alias(key)).agg(
        F.min(when(is_full_text, col("digest"))).alias("canonical_digest"),
        F.min(when(is_full_text, col("license"))).alias("text_license"),
        sort_array(collect_set("license")).alias("licenses"),
        sort_array(
            collect_list(when(is_match, struct("license", "scope", "position")))
        ).alias("matches"),
    )


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))
