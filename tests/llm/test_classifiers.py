"""The insults and threats in these tests are synthetic and do not target anyone."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderlake.llm import abuse_lexicon, corpus, queries
from tenderlake.llm.abuse_lexicon import Lexicon
from tenderlake.llm.attention import GatedAttention, TrainingSettings
from tenderlake.llm.classifier import SampleLimits, sample_labelled_texts
from tenderlake.llm.passages import extract_passage_features
from tenderlake.llm.quality import fit_quality
from tenderlake.llm.toxicity import ToxicityModel, fit_toxicity
from tenderlake.llm.transducers import Arc, ArcTable, Transducer, compose
from tests.llm.made_up import EDGE_CASE_ROWS, documents, labels, generate_text, words


def assess(model, *texts):
    (assessments,) = model.assess([pa.array(texts)])
    return assessments.to_pylist()


def generate_text_with_noise(seed, position):
    """Generate synthetic text with a run of spam inserted at the given word position."""
    parts = words(seed, 700)
    return " ".join(parts[:position] + ["BUY!!"] * 70 + parts[position:])


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (n, generate_text(n, 770) if n % 2 else generate_text_with_noise(n, 7 * n))
        for n in range(80)
    ]
    return fit_quality(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(80)])
    )


@pytest.fixture(scope="module")
def toxicity_model():
    return ToxicityModel()


def test_composed_transducers_chain_outputs_and_multiply_weights():
    running_sum = Transducer(
        0, lambda total, digit: Arc((total + digit) % 3, total + digit, 2.0)
    )
    increase_detector = Transducer(
        0, lambda prev, value: Arc(value, value > prev, float(value))
    )
    table = ArcTable(compose(running_sum, increase_detector), [0, 1, 2], bool)
    assert table.run(np.array([1, 1, 0, 2, 1])).tolist() == [2, 4, 0, 8, 0]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("A calm and friendly note.", []),
        ("What an idiot.", [1]),
        ("You are an IDIOT!", [3]),
        ("You’re a total moron", [4.5]),
        ("You are not an idiot.", [0.3]),
        ("Not really, you idiot.", [3]),
        ("They said you are an idiot.", [0.45]),
        ('The word "idiot" is rude. You idiot.', [0.15, 3]),
        ('"Go away." You idiot.', [3]),
        ("I will hurt you.", [5]),
        ("You deserve to die.", [5]),
        ("I would never hurt you.", [0.5]),
        ("Kill the process. You can restart it.", []),
        ("The battery will die soon.", []),
        ("Thank you. Idiot proof designs help.", [1]),
    ],
)
def test_clauses_are_weighted_by_pattern(toxicity_model, text, weights):
    (assessment,) = assess(toxicity_model, text)
    assert [clause["weight"] for clause in assessment["clauses"]] == pytest.approx(
        weights
    )
    if sum(weights) != 1:
        assert (assessment["score"] >= 0.5) == (sum(weights) > 1)


def test_scope_does_not_leak_into_next_text():
    model = ToxicityModel(Lexicon(["zorb*"]))
    _, second = assess(model, "they said you are not", "Fine. Zorbling")
    assert second["clauses"] == [{"number": 1, "weight": 1.0}]


def test_lexicon_learns_stems_and_ignores_words_from_duplicated_text(spark):
    def generate_toxic_text(seed):
        return " ".join(
            [generate_text(seed, 60), *(f"zorb{suffix}" for suffix in words(-seed, 4))]
        )

    texts = [generate_toxic_text(n) for n in [*range(1, 20), *[1] * 20]] + [
        generate_text(n, 60) for n in range(40, 140)
    ]
    labels_df = labels(spark, [(n, int(n < 39)) for n in range(len(texts))])
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert model.lexicon.insults == ("zorb*",)
    unseen, cleaned = assess(model, generate_toxic_text(999), generate_text(1, 60))
    assert unseen["score"] > 0.5 > cleaned["score"]


def fit_toxicity_model(spark, toxic_texts, clean_texts):
    labels_df = labels(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    return fit_toxicity(
        documents(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )


@pytest.mark.parametrize("equal", [True, False])
def test_insults_are_learned_despite_heavily_duplicated_long_text(spark, equal):
    # Synthetic text of 1,500 random-letter words that appear in no other text.
    letters = np.random.default_rng(1).choice(list("bcdfghjklmnpqrstvw"), (1500, 9))
    long_text = " ".join(map("".join, letters))
    duplicates = [long_text if equal else f"{long_text} {n}" for n in range(60)]
    insult_texts = [f"{generate_text(n, 20)} You zorb." for n in range(3)]
    model = fit_toxicity_model(
        spark, duplicates + insult_texts, [generate_text(n, 60) for n in range(117)]
    )
    assert "zorb" in model.lexicon.insults
    if equal:
        assert model.lexicon.insults == ("zorb",)
    insult, harmless = assess(model, "You zorb.", generate_text(999, 60))
    assert insult["score"] > 0.5 > harmless["score"]


@pytest.mark.parametrize("fetched", [1, 2, 2000])
def test_set_cover_selects_term_whose_gain_increases(spark, monkeypatch, fetched):
    monkeypatch.setattr(abuse_lexicon, "_TERMS_PER_FETCH", fetched)
    # Synthetic insults. The gain of "vex" is too low until selecting "zob" has already
    # incurred the penalty for matching the clean text.
    counts = {"zob": 12, "vex": 4, "gak": 3, "wug": 2}
    toxic_texts = [
        f"{word} {n}" for word, count in counts.items() for n in range(count)
    ]
    model = fit_toxicity_model(spark, toxic_texts, ["zob vex " * 5])
    assert model.lexicon.insults == ("zob", "vex", "gak", "wug")


def test_no_insult_is_learned_from_a_single_text(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 20)), (2, generate_text(2, 20)), (3, None)]
    )
    assert (
        fit_toxicity(docs_df, labels(spark, [(1, 1), (2, 0), (3, 1)])).lexicon.insults
        == ()
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    settings = TrainingSettings(encoding_units=4, attention_units=3)
    shapes = [layer.shape for layer in GatedAttention.untrained(5, settings)]
    network = GatedAttention(*(rng.normal(size=shape) for shape in shapes))
    bags = (np.array([0, 1, 4, 9]), rng.normal(size=(9, 5)))
    targets = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - targets - network.forward(*bags).scores)).mean()

    for layer, gradient in zip(network, network.gradient(*bags, targets)):
        for index in np.ndindex(layer.shape):
            base_loss = compute_loss()
            layer[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            layer[index] -= 1e-7


def test_passages_cover_each_text_without_gaps_or_overlap():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    offsets, features, starts, sizes = extract_passage_features(pa.array(texts))
    assert np.isfinite(features).all()
    for text, first, stop in zip(texts, offsets, offsets[1:]):
        assert [0, *sizes[first:stop].cumsum()] == [
            *starts[first:stop],
            len(text.encode()),
        ]


@pytest.mark.parametrize("place", [0, 300, 700])
def test_noisy_passage_gets_highest_attention(quality_model, place):
    text = generate_text_with_noise("unseen", place)
    noisy, clean = assess(quality_model, text, generate_text("unseen", 770))
    assert noisy["score"] < 0.5 < clean["score"]
    assert sum(passage["attention"] for passage in noisy["passages"]) == pytest.approx(
        1
    )
    top_passage = max(noisy["passages"], key=lambda passage: passage["attention"])
    assert "BUY!!" in text[top_passage["start_byte"] :][: top_passage["n_bytes"]]


@pytest.mark.parametrize("fitted", ["quality_model", "toxicity_model"])
def test_edge_case_rows_are_scored_and_filtered(
    request, odd_documents, no_documents, fitted
):
    model = request.getfixturevalue(fitted)
    scores = [assess(model, text or "")[0]["score"] for _, text in EDGE_CASE_ROWS]
    assert all(0 <= score <= 1 for score in scores) and scores[1] == scores[2] < 0.5
    actual = model.score(odd_documents).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in actual] == pytest.approx(scores)

    filtered_df = model.keep(odd_documents, label=0)
    assert filtered_df.columns == odd_documents.columns
    expected = [row for row, score in zip(EDGE_CASE_ROWS, scores) if score < 0.5]
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(expected)
    assert model.score(no_documents).collect() == []


def test_without_valid_labels_quality_is_neutral_and_toxicity_rules_apply(
    spark, odd_documents
):
    invalid_labels_df = labels(spark, [(1, None), (None, 1), (2, 7), (999, 0)])
    assert (
        assess(fit_quality(odd_documents, invalid_labels_df), "Any text.")[0]["score"]
        == 0.5
    )
    assert (
        assess(fit_toxicity(odd_documents, invalid_labels_df), "You idiot.")[0]["score"]
        > 0.5
    )


def test_sample_respects_limits(spark):
    docs_df = documents(spark, [(n, "x" * 10) for n in range(200)] * 2)
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(200)] * 2)
    sample_df = sample_labelled_texts(
        docs_df, labels_df, SampleLimits(documents_per_label=30)
    )
    assert Counter(sample_df.select("label", "weight").collect()) == {
        (1, 1.0): 20,
        (0, 6.0): 30,
    }
    assert (
        sample_labelled_texts(docs_df, labels_df, SampleLimits(total_bytes=255)).count()
        == 25
    )


@pytest.mark.parametrize(
    ("query", "split"),
    [
        (queries.quality_scores, corpus.QUALITY_LABELS),
        (queries.toxicity_scores, corpus.TOXICITY_LABELS),
    ],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, sample_dir, tmp_path, query, split
):
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    scored_pdf = query(spark, sample_dir).toPandas().set_index("doc_id").sort_index()
    is_held_out = [
        crc32(b"%d" % doc_id) % split.modulus == split.remainder
        for doc_id in labels_pdf.doc_id
    ]
    assert scored_pdf.held_out[labels_pdf.doc_id].tolist() == is_held_out
    held_out_pdf = labels_pdf[is_held_out]
    assert (
        scored_pdf.predicted[held_out_pdf.doc_id].to_numpy()
        == held_out_pdf[split.column]
    ).mean() >= 0.97

    labels_pdf.loc[is_held_out, split.column] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_pdf = (
        query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert np.allclose(rescored_pdf.score, scored_pdf.score)
