"""Score document toxicity by matching clauses against an abuse grammar."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderlake.llm import arrays
from tenderlake.llm.abuse_grammar import TRIGGERS, TokenKind, abuse_grammar
from tenderlake.llm.abuse_lexicon import Lexicon, learn_insults
from tenderlake.llm.attention import sigmoid
from tenderlake.llm.classifier import Classifier, SampleLimits, sample_labelled_texts
from tenderlake.llm.transducers import ArcTable
from tenderlake.llm.words import WordEncoder

# Added to the token count so that a weak match in a short text does not get a high abuse density.
_SMOOTHING_TOKENS = 50
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel(Classifier):
    """Runs the abuse grammar over every clause and converts the match weights to a probability.

    `clauses` lists the `number` and `weight` of each matched clause, `abuse` is the total weight,
    and `n_tokens` counts words and punctuation marks. Texts with no match, including null and empty
    texts, get the minimum score. The defaults work without labelled data.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    # The intercept (log-odds with no abuse), then the coefficients for abuse total and density.
    calibration: tuple[float, ...] = (-3.5, 2.0, 2.0)
    grammar: ArcTable = field(default_factory=abuse_grammar)

    schema = (
        "score double, abuse double, n_tokens long,"
        " clauses array<struct<number long, weight double>>"
    )

    def assess(self, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """Score each batch, producing one struct per text that conforms to `schema`."""
        encoder = WordEncoder(self.lexicon.classify)
        for texts in batches:
            offsets, kinds = arrays.from_lists(encoder.encode(texts))
            text_indices, clause_numbers, weights = self._matched_clauses(
                offsets, kinds
            )
            abuse = np.bincount(text_indices, weights, len(texts)).astype(float)
            n_tokens = np.diff(offsets)
            clauses = arrays.to_structs(number=clause_numbers, weight=weights)
            yield arrays.to_structs(
                score=sigmoid(
                    _calibration_features(abuse, n_tokens) @ self.calibration
                ),
                abuse=abuse,
                n_tokens=n_tokens,
                clauses=arrays.to_lists(
                    text_indices.searchsorted(np.arange(len(offsets))), clauses
                ),
            )

    def _matched_clauses(
        self, offsets: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each matched clause's text index, position within that text and weight."""
        kinds = np.insert(kinds, offsets[1:], TokenKind.STOP)
        bounds = np.append(0, np.flatnonzero(kinds == TokenKind.STOP) + 1)
        first_clauses = bounds.searchsorted(offsets + np.arange(len(offsets)))
        trigger_positions = np.flatnonzero(np.isin(kinds, TRIGGERS))
        clauses = np.unique(bounds.searchsorted(trigger_positions, "right") - 1)
        lengths = bounds[clauses + 1] - bounds[clauses]
        match_weights = self.grammar.run(
            kinds[arrays.concat_ranges(bounds[clauses], lengths)]
        )
        weights = np.add.reduceat(
            match_weights, arrays.lengths_to_offsets(lengths)[:-1]
        )
        clauses = clauses[weights > 0]
        weights = weights[weights > 0]
        text_indices = first_clauses.searchsorted(clauses, "right") - 1
        return text_indices, clauses - first_clauses[text_indices], weights


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Learn additional insults and calibrate on `sample_labelled_texts`; label 1 means toxic."""
    sample_df = sample_labelled_texts(documents, labels, limits)
    model = ToxicityModel(Lexicon(learn_insults(sample_df)))
    scored_df = model.score(sample_df).select("doc_id", "abuse", "n_tokens")
    training_table = (
        scored_df.join(sample_df.drop("text"), "doc_id").toArrow().sort_by("doc_id")
    )
    abuse, n_tokens, targets, weights = (
        training_table[name].to_numpy()
        for name in ("abuse", "n_tokens", "label", "weight")
    )
    if len(set(targets)) < 2:
        return model
    coefs = _calibrate(
        _calibration_features(abuse, n_tokens), targets, weights, model.calibration
    )
    return replace(model, calibration=coefs)


def _calibration_features(abuse: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    density = 100 * abuse / (n_tokens + _SMOOTHING_TOKENS)
    return np.column_stack([np.ones(len(abuse)), np.log1p(abuse), np.log1p(density)])


def _calibrate(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    prior: tuple[float, ...],
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards `prior`.

    The abuse coefficients are kept non-negative, so more abuse never lowers the score.
    """
    coefs = np.array(prior)
    weights = weights / weights.mean()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + _PRIOR_STRENGTH * (
            coefs - prior
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        free_indices = np.flatnonzero((coefs != 0) | (gradient < 0))
        ridge_hessian = hessian[
            np.ix_(free_indices, free_indices)
        ] + _PRIOR_STRENGTH * np.eye(len(free_indices))
        step = np.linalg.solve(ridge_hessian, gradient[free_indices])
        coefs[free_indices] -= step / max(1.0, np.abs(step).max())
        coefs[1:] = np.maximum(coefs[1:], 0)
    return tuple(coefs.tolist())
