"""Language identification uses the text, falling back on markup, TLD and host when it is ambiguous."""

import pytest
from pyspark.sql.functions import col

from benefitmart.llm import pages, queries
from benefitmart.llm.language_id import identify_languages, train_text_model
from benefitmart.sources.datasets import Datasets
from tests.llm.corpora import VOCABULARY, collect_by_id, documents, generate_text
from tests.samples import frame

# Appears equally often in the training text of all three languages.
NEUTRAL_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(1, 3000, language)[:12_000] + f" {NEUTRAL_WORD}" * 50
        for language in VOCABULARY
    ]
    return train_text_model(
        documents(spark, [*texts, "unlabelled"], lang=[*VOCABULARY, None])
    )


def run_language_id(spark, model, cases, *columns, **options):
    texts, hosts, declared = zip(*cases)
    docs = documents(spark, texts, source=hosts, lang=declared)
    return collect_by_id(
        identify_languages(
            docs, model, host=col("source"), declared=col("lang"), **options
        ),
        *columns,
    )


def test_identifies_language_of_held_out_documents(spark, datasets):
    docs = Datasets(spark, datasets["sf0.01"]).read("documents")
    model = train_text_model(docs.where(~queries.held_out(4)))
    predictions = identify_languages(
        docs.where(queries.held_out(4)), model, host=col("source")
    ).toPandas()
    assert (predictions.language == predictions.lang).mean() > 0.99
    assert predictions.kept.mean() > 0.99


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 30, 0])
def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, max_broadcast_bytes
):
    host_pages = [
        (generate_text(seed, 40, lang), f"www.{lang}-site.example", None)
        for seed in range(40)
        for lang in VOCABULARY
    ]
    cases = {
        (NEUTRAL_WORD, None, "fr"): "fr",
        (NEUTRAL_WORD, "unseen.de", None): "de",
        (NEUTRAL_WORD, "www.fr-site.example", None): "fr",
        (NEUTRAL_WORD, "new.de-site.example", None): "de",
        (NEUTRAL_WORD, "www.en-site.example", None): "en",
        (generate_text(1, 30), "www.de-site.example", "fr"): "en",
    }
    actual = run_language_id(
        spark,
        model,
        [*cases, *host_pages],
        "language",
        "kept",
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert actual[: len(cases)] == [(language, True) for language in cases.values()]


def test_downweights_declared_language_used_by_pages_in_all_languages(spark, model):
    templated_pages = [
        (generate_text(seed, 40, language), None, "en")
        for seed in range(60)
        for language in VOCABULARY
    ]
    (_, en_confidence), (_, de_confidence), *_ = run_language_id(
        spark,
        model,
        [(NEUTRAL_WORD, None, "en"), (NEUTRAL_WORD, None, "de"), *templated_pages],
        "language",
        "confidence",
    )
    assert en_confidence < 0.5 < 0.8 < de_confidence


def test_rejects_unknown_languages_unaccepted_languages_and_missing_text(spark, model):
    texts = [
        "Это текст на языке, которого модель не знает",
        generate_text(1, language="de"),
        None,
        "12 345 !",
        generate_text(1),
    ]
    actual = run_language_id(
        spark,
        model,
        [(text, None, None) for text in texts],
        "text_language",
        "kept",
        accepted={"en"},
    )
    assert actual == [
        ("und", False),
        ("de", False),
        (None, False),
        (None, False),
        ("en", True),
    ]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    html = [
        "<HTML dir=ltr LANG='pt-BR'><script>var t='</p>x'</script><!-- no --><p>ol&aacute; <b>mundo",
        '<html><meta content="de-AT" http-equiv="Content-Language"><style>p{}</style>a < b<!-- open',
        None,
    ]
    df = frame(spark, html=html).select(
        pages.extract_visible_text(col("html")),
        pages.extract_declared_language(col("html")),
    )
    actual = [(text and text.split(), language) for text, language in df.collect()]
    assert actual == [(["ol", "mundo"], "pt"), (["a", "<", "b"], "de"), (None, None)]


def test_extracts_host_registered_domain_and_tld_from_url(spark):
    urls = [
        "HTTPS://user@News.Example.co.uk:8080/a.de?b",
        "http://a.b.example.org",
        "http://10.0.0.1/",
        "junk",
        None,
    ]
    host = pages.extract_host(col("url"))
    assert frame(spark, url=urls).select(
        host, pages.extract_registered_domain(host), pages.extract_tld(host)
    ).collect() == [
        ("news.example.co.uk", "example.co.uk", "uk"),
        ("a.b.example.org", "example.org", "org"),
        ("10.0.0.1", "10.0.0.1", None),
        (None, None, None),
        (None, None, None),
    ]
