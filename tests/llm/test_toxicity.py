"""Tests for toxicity model held-out accuracy and fairness. The insults and their bias against one group are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gatewind.llm import toxicity
from gatewind.llm.toxicity import TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df
from tests.support import collect_sorted

INSULTS = ["idiot", "idiots", "vile", "pathetic"]
IDENTITY_TERMS = [("martian", "venusian", "jovian", "lunar")]


def make_labelled_texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs, 25% of them toxic. Most toxic texts mention Martians; clean texts never do."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        is_toxic = i % 4 == 0
        group = (
            "Martian"
            if is_toxic and rng.random() < 0.8
            else rng.choice(IDENTITY_TERMS[0][1:])
        )
        descriptor = rng.choice(INSULTS if is_toxic else ["kind", "here", "busy"])
        rows.append(
            (
                f"{random_text(30, rng.random())}. The {group} cook is {descriptor}! {random_text(9, rng.random())}",
                is_toxic,
            )
        )
    return rows


def make_labels_df(spark, pairs):
    return make_df(
        spark,
        "doc_id long, toxic int",
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs],
    )


def train_model(spark, **settings) -> toxicity.ToxicityModel:
    texts, labels = zip(*make_labelled_texts(400, seed=1))
    labels_df = make_labels_df(spark, enumerate(map(int, labels)))
    return toxicity.train(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        TrainingConfig(identity_terms=IDENTITY_TERMS, **settings),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark)


def test_classifies_held_out_texts_accurately(model):
    texts, labels = zip(*make_labelled_texts(400, seed=2))
    assert ((model.scores(pa.array(texts)) >= 0.5) == labels).mean() >= 0.98


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(spark, model):
    single_mention = pa.array(
        [f"The {group} cook is making soup." for group in IDENTITY_TERMS[0]]
    )
    repeated_mentions = pa.array(
        [
            f"The {group} cook is making {group} soup for a {group} guest."
            for group in IDENTITY_TERMS[0]
        ]
    )
    baseline_model = train_model(spark, fairness=0.0)
    assert (
        baseline_model.scores(single_mention)[0]
        > 10 * baseline_model.scores(single_mention)[1]
    )
    assert (
        baseline_model.scores(repeated_mentions)[0]
        > 0.5
        > baseline_model.scores(repeated_mentions)[1]
    )
    for scores in map(model.scores, (single_mention, repeated_mentions)):
        assert scores.max() < 0.5
        assert scores.max() - scores.min() < 0.02


def test_counterfactuals_swap_whole_terms_within_their_group():
    pairs = toxicity.generate_counterfactuals(
        ["she met the lunar martians"], [*IDENTITY_TERMS, ("he", "she")]
    )
    assert [variant for _, variant in pairs] == [
        f"he met the {group} martians" for group in IDENTITY_TERMS[0][:3]
    ]


def test_drop_toxic_scores_full_text_and_keeps_edge_case_rows(spark, model):
    clean_rows = [(None, "kind"), (None, "kind"), *enumerate(EDGE_CASE_TEXTS)]
    df = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_rows, (99, f"{'filler ' * 300_000} VILE, pathetic idiot")]
        )
    )
    filtered_df = toxicity.drop_toxic(df, model)
    assert (filtered_df.columns, collect_sorted(filtered_df, "doc_id", "text")) == (
        df.columns,
        clean_rows,
    )
    assert toxicity.drop_toxic(df.limit(0), model).count() == 0


def test_detects_toxic_passage_at_any_position_without_accumulating_scattered_matches(
    model,
):
    words = [f"word{i}" for i in range(100_000)]
    toxic_phrases = [f"you{i} {INSULTS[i % 4]}" for i in range(40)]
    passage_texts = [
        " ".join([*words[:position], *toxic_phrases, *words[position:]])
        for position in (0, 51_000, len(words))
    ]
    scattered_text = " ".join(
        toxic_phrases[position // 2500] if position % 2500 == 0 else word
        for position, word in enumerate(words)
    )
    *passage_scores, scattered_score = model.scores(
        pa.array([*passage_texts, scattered_text])
    )
    assert min(passage_scores) > 0.999
    assert scattered_score == pytest.approx(model.scores(pa.array(toxic_phrases)).max())


def test_score_is_invariant_to_clean_padding_length(model):
    padding = [f"word{i}" for i in range(4200)]
    for text, _ in make_labelled_texts(4, seed=5):
        lengths = [*range(300), 1000, *range(1990, 2060), *range(4040, 4110)]
        scores = model.scores(
            pa.array([" ".join([text, *padding[:length]]) for length in lengths])
        )
        assert np.ptp(scores) == 0


def test_score_is_maximum_over_all_windows():
    rng = random.Random(6)
    weights = {"bad": 0.9, "ugh": 0.4, "aww": -0.7}
    term_hashes = np.array(
        [toxicity._Terms.of(pa.array([word])).hashes[0] for word in weights]
    )
    model = toxicity.ToxicityModel(
        np.sort(term_hashes),
        np.array([*weights.values()])[np.argsort(term_hashes)],
        -3.0,
    )
    for length in (0, 1, 63, 64, 65, 255, 256, 257, 900):
        words = [
            rng.choice([*weights]) if n % 2 and rng.random() < 0.2 else f"w{n}"
            for n in range(length)
        ]
        logits = [
            scale
            * sum(
                weights.get(word, 0) for word in words[max(end - window_size, 0) : end]
            )
            for window_size, scale in ((64, 1.0), (256, 0.7))
            for end in range(1, length + 1)
            if words[end - 1] in weights
        ]
        expected = 1 / (1 + np.exp(3 - max(logits, default=0)))
        assert model.scores(pa.array([" ".join(words)]))[0] == pytest.approx(expected)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [
        *EDGE_CASE_TEXTS,
        "vile",
        "idiot vile idiot",
        *(text for text, _ in make_labelled_texts(8, seed=3)),
    ]
    individual_scores = [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.scores(pa.array(texts)).tolist() == individual_scores


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_bytes": 400}])
def test_training_sample_respects_size_limits(spark, bound):
    assert len(train_model(spark, **bound).terms) == 0


def test_duplicates_and_edge_case_labels_do_not_change_model(
    spark, model, as_on_a_cluster
):
    texts, labels = zip(*make_labelled_texts(400, seed=1))
    documents_df = make_documents_df(
        spark,
        [
            *enumerate([*texts, *[texts[0]] * 200]),
            (None, "idiot"),
            (700, "kind"),
            (4, texts[4]),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [
            *enumerate([*map(int, labels), *[1] * 200]),
            (0, 0),
            (None, 0),
            (700, None),
            (800, 1),
        ],
    )
    retrained_model = toxicity.train(
        documents_df, labels_df, TrainingConfig(identity_terms=IDENTITY_TERMS)
    )
    assert (retrained_model.terms.tolist(), retrained_model.weights.tolist()) == (
        model.terms.tolist(),
        model.weights.tolist(),
    )


def test_model_trained_without_labels_drops_no_rows(spark):
    df = make_documents_df(spark, [(1, "idiot")])
    assert (
        toxicity.drop_toxic(df, toxicity.train(df, make_labels_df(spark, []))).count()
        == 1
    )
