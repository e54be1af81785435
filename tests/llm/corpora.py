"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = {
    "en": """the of and to in that with this from they have were which their would there about people through should
        water house garden morning little small great world school friend letter hello thought while where without
        state still list title stone best last less loss store team street spring idea radio riot""".split(),
    "de": """der die das und nicht sich auch werden zwischen schön über müssen können straße wasser haus garten morgen
        klein groß welt schule freund brief gedanke während ohne zeit mensch leben arbeit zeitung gemeinsam""".split(),
    "fr": """le la les des que pour dans avec être très déjà maison jardin matin petit grand monde école ami lettre
        pensée pendant sans temps homme vie travail journal ensemble beaucoup toujours aujourd'hui château""".split(),
}

# Inputs that commonly break text processing, from null to a single 200,000-character word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Same text twice",
    "Same text twice",
    "İSTANBUL ÄÖÜ ß no\xa0break\N{EM SPACE}em\x00nul \x1fus ▁mark e\N{COMBINING ACUTE ACCENT} 🧪 日本語のテキスト",
    "1 2 3 $$$ ### ||| <|endoftext|> <s>",
    "line\r\nline\r\n\r\nline\nline\n \n \n",
    "a" * 200_000,
    "l33t." * 4_000,
    "very long text of few words " * 8_000,
]


def generate_text(seed: int, n_words: int = 120, language: str = "en") -> str:
    """Generate a text of random words from the language's vocabulary."""
    return " ".join(random.Random(seed).choices(VOCABULARY[language], k=n_words))


def make_document_table(
    texts: Sequence[str | None], **columns: Sequence | pa.Array
) -> pa.Table:
    """Build an Arrow table of documents. Defaults to ids from 0, English and one source; override via ``columns``."""
    defaults = {
        "doc_id": (range(len(texts)), pa.int64()),
        "text": (texts, pa.string()),
        "lang": (["en"] * len(texts), pa.string()),
        "source": (["web"] * len(texts), pa.string()),
    }
    arrays = {
        name: pa.array(columns.pop(name, values), dtype)
        for name, (values, dtype) in defaults.items()
    }
    return pa.table(arrays | columns)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence | pa.Array
) -> DataFrame:
    """Return the result of :func:`make_document_table` as a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(make_document_table(texts, **columns)).coalesce(2)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column's values, or tuples for multiple columns, ordered by ``doc_id``."""
    rows = df.select("doc_id", *columns).toArrow().sort_by("doc_id").to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def write_corpus(
    folder: Path,
    docs: pa.Table,
    labels: Sequence[tuple] = (),
    pages: Sequence[tuple] = (),
) -> str:
    """Write documents, ``(doc_id, toxic)`` labels and ``(page_id, url, html)`` pages to Parquet; return the folder."""
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    page_schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )
    pq.write_table(docs, folder / "documents.parquet")
    for name, rows, schema in (
        ("labels", labels, label_schema),
        ("pages", pages, page_schema),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
