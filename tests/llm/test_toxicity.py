"""Check Viterbi decoding against exhaustive search and toxicity scores against held-out labels. The insults are synthetic."""

import random
from itertools import permutations, product

import numpy as np
import pytest

from benefitmart.llm import queries
from benefitmart.llm.arrays import to_code_points
from benefitmart.llm.char_model import HISTORY_BITS, SYMBOL_BITS, symbol_table
from benefitmart.llm.deobfuscation import deobfuscate, build_lattice, restore_texts
from benefitmart.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.samples import frame

INSULTS = ["dimwit", "useless", "buffoon", "slob"]
OBFUSCATED_INSULTS = {
    "d1mw1t": "dimwit",
    "D!MW!7": "dimwit",
    "u$3l3$$": "useless",
    "d i m w i t": "dimwit",
    "d ! m w ! t": "dimwit",
    "d!!!mwit": "dimwit",
    "s.l.0.b": "slob",
    "b - u - f - f - o - o - n": "buffoon",
    "dim-wit": "dimwit",
    "use\N{ZERO WIDTH SPACE}less": "useless",
    "bufffooooon": "buffoon",
    "uselessssss": "useless",
    "sl000b!!": "slob!!",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    true_labels = [i % 5 == 0 for i in range(1000)]
    texts = [
        " ".join([generate_text(seed, 40), *rng.sample(INSULTS, 2 * is_toxic)])
        for seed, is_toxic in enumerate(true_labels)
    ]
    noisy_labels = [int(is_toxic or rng.random() < 0.01) for is_toxic in true_labels]
    return train_toxicity_model(
        documents(spark, texts),
        frame(spark, doc_id=list(range(1000)), toxic=noisy_labels),
    )


def reference_min_cost_decode(word, char_model):
    candidates, costs = build_lattice(to_code_points(f"{word}\n"))

    def compute_path_cost(path):
        total = sum(costs[position, choice] for position, choice in enumerate(path))
        history = 0
        for code_point in decode_path(path):
            symbol = int(symbol_table()[code_point])
            if ngram := history << SYMBOL_BITS | symbol:
                total += char_model.cost(np.array([ngram]))[0]
            history = ngram % (1 << HISTORY_BITS) if symbol else 0
        return total

    def decode_path(path):
        return [
            candidates[position, choice]
            for position, choice in enumerate(path)
            if candidates[position, choice] >= 0
        ]

    paths = product(*(np.flatnonzero(np.isfinite(row)) for row in costs))
    return "".join(map(chr, decode_path(min(paths, key=compute_path_cost))))[:-1]


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(1)
    words = [
        "st" + "".join(rng.choices("sleoot1137$!", k=rng.randint(1, 5)))
        for _ in range(60)
    ] + ["s l 0 b"]
    assert restore_texts(words, model.characters) == [
        reference_min_cost_decode(word, model.characters) for word in words
    ]


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    plain = [
        generate_text(5000),
        "hello, little school! it was 1999 (or 2000): $45, 3.5%",
        "garden-house\n\n x",
    ]
    texts = [
        *(f"The {obfuscated} there" for obfuscated in OBFUSCATED_INSULTS),
        *plain,
        None,
    ]
    expected = [
        *(f"the {word} there" for word in OBFUSCATED_INSULTS.values()),
        *plain,
        "",
    ]
    assert (
        collect_by_id(
            deobfuscate(documents(spark, texts), model.characters), "restored"
        )
        == expected
    )


def test_restores_insult_at_any_offset_in_long_letter_spaced_text(model):
    letters = generate_text(3, 100).replace(" ", "")
    sentences = [
        " ".join(f"{letters[-offset:]}gardendimwitgarden{letters}")
        for offset in range(1, 200)
    ]
    assert all(
        "dimwit" in restored.split()
        for restored in restore_texts(sentences, model.characters)
    )


def test_restores_insult_with_any_number_of_repeated_letters(model):
    assert (
        restore_texts([f"sl{'o' * n}b" for n in (100, 126, 1000)], model.characters)
        == ["slob"] * 3
    )


def test_detects_obfuscated_insult_in_long_text(spark, model):
    toxic = [
        f"{generate_text(1, 5000)} {obfuscated}" for obfuscated in OBFUSCATED_INSULTS
    ]
    clean = [generate_text(1, 5000), *EDGE_CASE_TEXTS]
    scored = collect_by_id(
        score_toxicity(documents(spark, toxic + clean), model), "predicted", "score"
    )
    assert [predicted for predicted, _ in scored] == [1] * len(toxic) + [0] * len(clean)
    assert [score for _, score in scored[len(toxic) :]] == pytest.approx(
        [model.leak] * len(clean)
    )


def test_fitting_on_small_sample_recovers_term_strengths(spark):
    texts = [f"{generate_text(i, 10)} {'slob' * (i % 4 == 0)}" for i in range(800)]
    labels = frame(
        spark, doc_id=list(range(800)), toxic=[int(i % 4 == 0) for i in range(800)]
    )
    model = train_toxicity_model(documents(spark, texts), labels, max_fit_entries=200)
    insult_strength, *spurious_strengths = model.strengths
    assert 0.9 < insult_strength < 200 / 202
    assert spurious_strengths == pytest.approx([0] * len(spurious_strengths))


def test_stems_generalize_to_unseen_forms_but_whole_word_terms_do_not(spark):
    forms = [
        f"nitwit{vowel}{consonant}"
        for vowel, consonant in product("aeiou", "bcdfghklmnpr")
    ]
    texts = [generate_text(seed, 10) for seed in range(600)]
    texts += [
        f"{generate_text(seed, 10)} {word}"
        for seed, word in enumerate([*forms, *["slob"] * 40], 600)
    ]
    labels = frame(spark, doc_id=list(range(700)), toxic=[0] * 600 + [1] * 100)
    model = train_toxicity_model(documents(spark, texts), labels)
    scored = score_toxicity(
        documents(spark, ["the nitwitz", "the slob", "the slobber", "the nit"]), model
    )
    assert collect_by_id(scored, "predicted") == [1, 1, 0, 0]
    assert {"nitwit*", "slob"} <= set(model.terms.to_pylist())


def train_model(spark, clean, toxic, **options):
    labels = frame(
        spark,
        doc_id=list(range(len(clean + toxic))),
        toxic=[0] * len(clean) + [1] * len(toxic),
    )
    return train_toxicity_model(documents(spark, clean + toxic), labels, **options)


def test_learns_rare_insult_despite_many_stronger_terms(spark):
    stronger_terms = [*map("".join, permutations("bcdfghjklmnpqrtvwxyz", 4))]
    toxic = [
        " ".join([generate_text(seed, 10), *words])
        for seed, words in enumerate([stronger_terms] * 5 + [["slob"]] * 4)
    ]
    model = train_model(spark, [generate_text(seed, 10) for seed in range(400)], toxic)
    assert {"slob", *stronger_terms} <= set(model.terms.to_pylist())
    assert collect_by_id(
        score_toxicity(documents(spark, ["the slob", "the garden"]), model), "predicted"
    ) == [1, 0]


def test_fits_all_sampled_terms_when_term_count_exceeds_max_fit_entries(spark):
    words = [*map("".join, permutations("bcdfghjk", 4))]
    groups = [set(words[start::168]) for start in range(168)]
    toxic = [
        " ".join([str(i), "slob", *sorted(group)]) for i, group in enumerate(groups * 4)
    ]
    model = train_model(
        spark,
        [generate_text(seed, 10) for seed in range(4000)],
        toxic,
        max_fit_entries=1000,
    )
    terms = set(model.terms.to_pylist())
    assert {len(group & terms) for group in groups} == {0, 10}
    assert collect_by_id(
        score_toxicity(documents(spark, ["the slob", "the garden"]), model), "predicted"
    ) == [1, 0]


def test_training_deduplicates_texts_using_majority_label(spark):
    clean = [generate_text(seed, 10) for seed in range(200)]
    toxic = [f"{generate_text(seed, 10)} slob" for seed in range(20)]
    baseline = train_model(spark, clean, [*toxic, "the slob of quimbleton"])
    with_duplicates = train_model(
        spark,
        [*clean, *[clean[0]] * 50],
        [*toxic, *["the slob of quimbleton"] * 100, clean[0]],
    )
    assert with_duplicates.terms.to_pylist() == baseline.terms.to_pylist()
    assert [*with_duplicates.strengths, with_duplicates.leak] == pytest.approx(
        [*baseline.strengths, baseline.leak]
    )


def test_scores_are_zero_without_valid_labels(spark):
    docs = documents(spark, ["slob", None])
    model = train_toxicity_model(
        docs, frame(spark, doc_id=[0, None, 9], toxic=[None, 1, 1])
    )
    assert collect_by_id(score_toxicity(docs, model), "score") == [0, 0]


def test_precision_and_recall_on_held_out_documents(spark, datasets):
    labels = spark.read.parquet(f"{datasets['sf0.1']}/labels.parquet")
    predictions = (
        queries.toxicity_scores(spark, datasets["sf0.1"])
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    true_positives = (predictions.predicted & predictions.toxic).sum()
    assert true_positives / predictions.predicted.sum() > 0.9
    assert true_positives / predictions.toxic.sum() > 0.9
