"""Lexicon for the abuse grammar: built-in word lists and insults learned from labelled data."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tenderlake.llm.abuse_grammar import TokenKind
from tenderlake.llm.batches import store
from tenderlake.sources.scratch import create_local_df

# Built-in words for each token kind: English first, then German, French and Spanish.
_BUILT_IN_WORDS = {
    TokenKind.PERSON: "you your you're you'll yourself him her them dich euch toi vous usted eres",
    TokenKind.INSULT: """asshole bastard bitch clown cretin disgusting dumb idiot idiots imbecile jerk
        loser losers moron morons pathetic scum stupid trash worthless
        arschloch dummkopf trottel abruti connard crétin imbécile estúpido idiota imbécil""",
    TokenKind.INTENSIFIER: "absolute complete damn filthy fucking total utter verdammter maldito",
    TokenKind.HARM: "hurt kill murder punch shoot stab strangle torture töte töten tuer matar",
    TokenKind.INTENT: "deserve deserves gonna hope must should will sollst mérites mereces",
    TokenKind.FATE: "burn dead die hanged killed rot shot suffer sterben crever mourir morir",
    TokenKind.NEGATOR: """ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't
        wouldn't kein keine nicht nie jamais pas nunca""",
    TokenKind.REPORTING: """called calls claimed claims quoted reported said says shouted told wrote
        nannte sagte dit traité dijo llamó""",
    TokenKind.PAUSE: ", but however aber sondern mais pero sino",
}
_SENTENCE_TERMINATORS = ".!?;\n"
_QUOTES = '"“”„«»'
# Words (letters with inner apostrophes) in Python and Spark regex syntax. Tokens add punctuation.
_WORD = r"[^\W\d_]+(?:'[^\W\d_]+)*"
_SPARK_WORD = r"\p{L}+(?:'\p{L}+)*+"
_TOKEN_PATTERN = re.compile(
    rf"(?<![^\s(])([{_QUOTES}])|({_WORD}|[,{_SENTENCE_TERMINATORS}{_QUOTES}])"
)

# A learned term is a whole word, or a stem of one of these lengths with a trailing `*` wildcard.
_STEM_LENGTHS = range(4, 9)
# Assume a toxic text contains one insult per this many words, with a minimum of one.
_WORDS_PER_INSULT = 100
_CLEAN_PENALTY = 2.0
_MIN_GAIN = 1.2
# Number of terms collected to the driver per fetch. Does not affect which terms are learned.
_TERMS_PER_FETCH = 2000


class Lexicon:
    """Maps words to token kinds. Built-in words take precedence over learned `insults`."""

    def __init__(self, insults: Iterable[str] = ()):
        self.insults = tuple(insults)
        self._stems = tuple(term[:-1] for term in self.insults if term.endswith("*"))
        kinds = (
            dict.fromkeys(self.insults, TokenKind.INSULT)
            | {
                word: kind
                for kind, words in _BUILT_IN_WORDS.items()
                for word in words.split()
            }
            | dict.fromkeys(_SENTENCE_TERMINATORS, TokenKind.STOP)
            | dict.fromkeys(_QUOTES, TokenKind.CLOSING_QUOTE)
        )
        self._kinds = {word: int(kind) for word, kind in kinds.items()}

    def classify(self, words: list[str]) -> pa.ListArray:
        """Tokenize each input string and return its token kinds."""
        token_lists = (
            _TOKEN_PATTERN.findall(word.lower().replace("’", "'")) for word in words
        )
        kinds = [[self._kind(*token) for token in tokens] for tokens in token_lists]
        return pa.array(kinds, pa.list_(pa.int32()))

    def _kind(self, opening_quote: str, token: str) -> int:
        if opening_quote:
            return TokenKind.OPENING_QUOTE
        default_kind = (
            TokenKind.INSULT if token.startswith(self._stems) else TokenKind.WORD
        )
        return self._kinds.get(token, default_kind)


def learn_insults(sample_df: DataFrame) -> list[str]:
    """Learn a small set of words and stems that cover toxic texts while avoiding clean ones.

    `sample_df` comes from `sample_labelled_texts`. Texts are deduplicated per label, and Spark counts
    each term per text. Greedy set cover then scores all terms by marginal gain, so ordinary words
    that appear in many near duplicates of one toxic text cannot displace real insults.
    """
    class_weights = dict(sample_df.select("label", "weight").distinct().collect())
    if len(class_weights) < 2:
        return []
    deduped_df = sample_df.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id"))
    doc_ids, labels = zip(
        *sorted(deduped_df.select("doc_id", "label").collect()), strict=True
    )
    doc_index_df = create_local_df(
        sample_df.sparkSession, enumerate(doc_ids), "number int, doc_id long"
    )
    coverage_df = _compute_term_coverage(
        sample_df.join(broadcast(doc_index_df), "doc_id")
    )
    terms_df = coverage_df.groupBy("term").agg(
        sort_array(collect_list(struct("number", "explained"))).alias("uses"),
        F.sum(col("label") * col("explained")).alias("ceiling"),
    )
    # Safe to prune: a term's coverage of toxic texts bounds its gain, whatever is selected first.
    candidates_df = store(terms_df.filter(col("ceiling") >= _MIN_GAIN).drop("ceiling"))
    return _greedy_cover(
        candidates_df,
        np.where(labels, 1.0, -_CLEAN_PENALTY * class_weights[0] / class_weights[1]),
    )


def _compute_term_coverage(sample_df: DataFrame) -> DataFrame:
    """Compute the fraction (0 to 1) of each text's toxicity that each of its terms would explain."""
    normalized_text = replace(lower("text"), lit("’"), lit("'"))
    repartitioned_df = sample_df.repartition(
        sample_df.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    tokenized_df = repartitioned_df.withColumn(
        "words", regexp_extract_all(normalized_text, lit(_SPARK_WORD), 0)
    )
    expected_insults = greatest(size("words") / _WORDS_PER_INSULT, lit(1.0))
    words_df = tokenized_df.withColumn("expected", expected_insults).withColumn(
        "word", explode("words")
    )
    word = col("word")
    stems = [
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms_df = words_df.withColumn("term", explode(array(word, *stems))).dropna(
        subset="term"
    )
    coverage = 1 - exp(-count("*") / col("expected"))
    grouped = terms_df.groupBy("number", "label", "expected", "term")
    return grouped.agg(coverage.alias("explained")).drop("expected")


def _greedy_cover(terms_df: DataFrame, doc_weights: np.ndarray) -> list[str]:
    """Greedily select terms by coverage weighted by `doc_weights` until none reaches `_MIN_GAIN`."""
    selected_terms = []
    while True:
        best = _collect_top_terms(
            terms_df.filter(~col("term").isin(selected_terms)), doc_weights
        )
        new_terms, doc_weights = _select_cover_terms(best, doc_weights)
        if not new_terms:
            return selected_terms
        selected_terms += new_terms


def _collect_top_terms(terms_df: DataFrame, doc_weights: np.ndarray) -> pa.Table:
    """Score all terms against the residual document weights and collect the top terms by gain."""
    weights_array = split(lit(",".join(map(repr, doc_weights.tolist()))), ",").cast(
        "array<double>"
    )
    gain = aggregate(
        "uses",
        lit(0.0),
        lambda acc, posting: acc
        + weights_array[posting["number"]] * posting["explained"],
    )
    scored_df = terms_df.withColumns(
        {"gain": gain, "breadth": -F.length(rtrim("term", lit("*")))}
    )
    best = (
        scored_df.orderBy(desc("gain"), "breadth", "term")
        .limit(_TERMS_PER_FETCH)
        .toArrow()
    )
    # Ties on gain go to the first term, so sort the most specific terms first.
    return best.sort_by([("breadth", "ascending"), ("term", "ascending")])


def _select_cover_terms(
    best: pa.Table, doc_weights: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Select terms while no unfetched term can score higher; return them and the residual weights."""
    postings = best["uses"].combine_chunks()
    term_indices = postings.value_parent_indices().to_numpy()
    doc_indices, coverage = (
        values.to_numpy() for values in postings.flatten().flatten()
    )
    cutoff_gain = (
        best["gain"].to_numpy().min() if len(best) == _TERMS_PER_FETCH else -np.inf
    )
    residual_weights = doc_weights.copy()
    selected = []
    while len(selected) < len(best):
        gains = np.bincount(term_indices, residual_weights[doc_indices] * coverage)
        gains[selected] = 0
        # A gain can increase by at most the clean-text penalties already incurred by selected terms.
        unfetched_bound = (
            cutoff_gain + np.maximum(residual_weights - doc_weights, 0).sum()
        )
        if gains.max() < _MIN_GAIN or (selected and gains.max() <= unfetched_bound):
            break
        selected.append(gains.argmax())
        mask = term_indices == selected[-1]
        residual_weights[doc_indices[mask]] *= 1 - coverage[mask]
    return [best["term"][index].as_py() for index in selected], residual_weights
