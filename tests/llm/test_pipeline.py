"""Test the pipeline end to end on synthetic data, and every stage and query on edge-case and empty tables."""

import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

import corpus_pipeline
from benefitmart.llm import queries
from benefitmart.llm.fertility import apply_bands, compute_baselines, measure_texts
from benefitmart.llm.imatch import build_lexicon, fingerprint_texts
from benefitmart.llm.language_id import identify_languages, train_text_model
from benefitmart.llm.licenses import scan_licenses
from benefitmart.llm.lm_scoring import score_texts, train_language_model
from benefitmart.llm.mixing import Mixture, count_words, mix_sources
from benefitmart.llm.piece_encoding import encode_pieces
from benefitmart.llm.sharding import assign_shards
from benefitmart.llm.simhash import add_simhash
from benefitmart.llm.toxicity import score_toxicity, train_toxicity_model
from benefitmart.sources.datasets import Datasets
from benefitmart.workspace import materialize
from tests.compare import get_selected_cases, side_by_side
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    generate_text,
    write_corpus,
)
from tests.samples import collect_sorted_rows

# Names that collide with operator output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = """shard slot order rows placement _block SCORE n_tokens piece_ids n_words kept script language confidence
    predicted fingerprint simhash component_id id key path tokens epoch origin licenses c0 a.b `q`""".split()
STAGES = dict(corpus_pipeline.STAGES)
QUERIES = [
    queries.document_shards,
    queries.language_model_scores,
    queries.dropout_pieces,
    queries.fertility_verdicts,
    queries.identified_languages,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.document_licenses,
    queries.training_mix,
]
# Row-preserving operators, each keyed by a column it overwrites.
OPERATORS = {
    "slot": lambda docs: assign_shards(docs, "doc_id", [1, 2]),
    "n_tokens": lambda docs: score_texts(
        docs, train_language_model(docs), max_broadcast_bytes=0
    ),
    "piece_ids": encode_pieces,
    "kept": lambda docs: apply_bands(
        measure_texts(docs), compute_baselines(measure_texts(docs))
    ),
    "confidence": lambda docs: identify_languages(
        docs, train_text_model(docs), max_broadcast_bytes=0
    ),
    "predicted": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs.selectExpr("doc_id", "0 toxic"))
    ),
    "fingerprint": lambda docs: fingerprint_texts(docs, build_lexicon(docs)),
    "simhash": add_simhash,
    "epoch": lambda docs: mix_sources(
        docs, Mixture(), [docs.lang], count_words(docs.text) + 1
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed) for seed in (1, 1, 2, 3, 4, 5))]
    docs = make_document_table(
        texts,
        doc_id=[*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None, -(2**63)],
        lang=[None, "en", "en"] * 6,
        source=["web", None] * 9,
        tags=pa.array([[("a", 1)], None] * 9, pa.map_(pa.string(), pa.int32())),
        **{name: ["mine"] * len(texts) for name in CONFLICTING_COLUMNS},
    )
    labels = [(0, 0), (0, 0), (3, None), (None, 1), (50, 0), (5, 0), (404, 1)]
    pages = [
        (None, None, None),
        *[(1, "", "")] * 2,
        (2, "http://", "<" * 50_000),
        (3, "//a.de", "<script " * 9_000),
    ]
    edge_case_folder = write_corpus(tmp_path_factory.mktemp("odd"), docs, labels, pages)
    return {
        "odd": edge_case_folder,
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), docs.slice(0, 0)),
    }


def check_stage(spark, folder, docs, name):
    result = materialize(STAGES[name](spark, docs, folder))
    assert result.isEmpty() == docs.isEmpty()
    if name != "encoding":
        assert result.dtypes == docs.dtypes
        assert set(map(repr, result.collect())) <= set(map(repr, docs.collect()))


def check_query(spark, folder, docs, query):
    output_ids, input_ids = (
        set(collect_sorted_rows(df, "doc_id"))
        for df in (materialize(query(spark, folder)), docs)
    )
    assert (
        output_ids <= input_ids
        if query is queries.training_mix
        else output_ids == input_ids
    )


def check_operator(spark, folder, docs, column):
    result = OPERATORS[column](docs).toArrow()
    assert Counter(result["text"].to_pylist()) == Counter(
        text for (text,) in docs.select("text").collect()
    )
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    assert "mine" not in result[column].to_pylist()
    assert all(
        set(result[name].to_pylist()) <= {"mine"}
        for name in ("a.b", "`q`", "c0", "order", "path", "key")
    )


def check_license_scan(spark, folder, docs, _):
    assert not any(
        licenses for (licenses,) in collect_sorted_rows(scan_licenses(docs), "licenses")
    )


CASES = {
    **{f"stage {name}": (check_stage, name) for name in STAGES},
    **{f"query {query.__name__}": (check_query, query) for query in QUERIES},
    **{f"operator for {column}": (check_operator, column) for column in OPERATORS},
    "operator for licenses": (check_license_scan, None),
}


@pytest.fixture(scope="module")
def outcomes(spark, folders, request):
    def run_case(case, data):
        check, target = CASES[case]
        check(
            spark,
            folders[data],
            Datasets(spark, folders[data]).read("documents"),
            target,
        )

    tasks = {
        (params["case"], params["data"]): partial(run_case, **params)
        for params in get_selected_cases(request)
    }
    with side_by_side(tasks) as futures:
        yield futures


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("case", CASES)
def test_handles_nulls_duplicates_long_texts_column_conflicts_and_empty_input(
    outcomes, case, data
):
    outcomes[case, data].result()


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    # The insults are synthetic test data.
    clean = [generate_text(seed, 400) for seed in range(120)]
    toxic = [f"{generate_text(seed, 400)} useless dimwit" for seed in range(200, 240)]
    toxic += [f"{generate_text(300, 400)} u$eless d 1 m w i t"]
    unidentifiable = [
        None,
        "404 - 500",
        " ".join(random.Random(0).choices(["где", "когда", "почему"], k=30)),
    ]
    duplicates = [clean[0], f"{clean[1]} hello", clean[2].upper()]
    texts = [*clean, *toxic, *duplicates, *unidentifiable]
    languages = [None if text in unidentifiable else "en" for text in texts]
    sources = ["rare" if doc_id < 20 else "hot" for doc_id in range(len(texts))]
    labels = [(doc_id, int(doc_id >= 120)) for doc_id in range(160)]
    folder = write_corpus(
        tmp_path, make_document_table(texts, lang=languages, source=sources), labels
    )

    docs, ids_by_stage = Datasets(spark, folder).read("documents"), []
    for stage in STAGES.values():
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_by_stage[:3] == [
        list(range(164)),
        [*range(120), 161, 162, 163],
        list(range(120)),
    ]
    assert Counter(doc_id < 20 for doc_id in ids_by_stage[3]) == {True: 40, False: 56}
    assert docs.select("piece_ids").distinct().count() == len(ids_by_stage[3])
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(docs)
