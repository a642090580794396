"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalized, deobfuscated text.

A text's *load* is the sum of its match weights per hundred words, excluding matches inside an exception phrase. Its
score is ``1 - exp(-load)``. Interpreted as a probability, this is a noisy-OR model, which allows terms and weights to
be learned from labels in any language. Scoring requires no shuffle.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, xxhash64

from tapeline.llm.frames import (
    map_batches,
    map_texts,
    iter_row_blocks,
    to_utf8_bytes,
    workspace,
)
from tapeline.storage.scratch import materialize

# Maps lowercase Cyrillic and Greek letters to the Latin letters that they or their uppercase forms resemble.
HOMOGLYPHS = dict(
    zip("авекмнорстухѕіјԁ" + "αβεικνορτυχ", "abekmhopctyxsijd" + "abeikvoptux")
)
# The soft hyphen and zero-width characters, which can split a word invisibly.
INVISIBLE = dict.fromkeys(map(chr, [0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]), "")
# Maps leetspeak digits and symbols to the letters that they replace.
LEET_SUBSTITUTIONS = dict(zip("0134578@$", "oieastbas"))

DEOBFUSCATION_TABLE = str.maketrans(HOMOGLYPHS | INVISIBLE | LEET_SUBSTITUTIONS)
HOMOGLYPH_PATTERN = re.compile(f"[{''.join(HOMOGLYPHS | INVISIBLE)}]+")
LEET_PATTERN = re.compile(r"[0-9@$]+")
WORD = re.compile(r"[^\W_]+")

# Smoothing term added to every word count, so that a single match does not dominate a very short text.
DAMPING_WORDS = 50
# The load of a text with no matches (the noisy-OR leak term), which accounts for toxicity outside the lexicon.
BASE_LOAD = 0.01
# Weights are non-negative, so a negative prior mean keeps a new term at zero unless the data strongly supports it.
NEW_TERM_PRIOR = -1.0
STEM_LENGTHS = (5, 7)
MAX_LEXICON_CHARACTERS = 2**22


class Lexicon(NamedTuple):
    """Weighted words or phrases, and benign exception phrases that contain them. A trailing ``*`` is a wildcard."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Default lexicon of common English insults, with their benign uses as exceptions.
SEED_LEXICON = Lexicon(
    dict.fromkeys(
        ["bastard*", "cretin*", "idiot*", "imbecile*", "moron*", "scum", "scumbag*"],
        1.0,
    )
    | dict.fromkeys(
        [
            "disgusting",
            "dumb",
            "jerk",
            "loser*",
            "pathetic",
            "stupid",
            "trash",
            "worthless",
        ],
        0.5,
    ),
    [
        "dumb luck",
        "idiot proof",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "trash bag*",
        "trash can*",
    ],
)


def normalize_words(text: str) -> list[str]:
    """Split a text into lowercase words, replacing homoglyphs and leetspeak with plain letters.

    Accents are preserved because they distinguish words. Numbers not adjacent to a letter are also preserved.
    """

    def decode_leet(match: re.Match) -> str:
        before = text[match.start() - 1 : match.start()]
        after = text[match.end() : match.end() + 1]
        return (
            match[0].translate(DEOBFUSCATION_TABLE)
            if after.isalpha() or (before.isalpha() and match[0].isdigit())
            else match[0]
        )

    text = unicodedata.normalize("NFKC", text).casefold()
    if not text.isascii():
        text = HOMOGLYPH_PATTERN.sub(
            lambda match: match[0].translate(DEOBFUSCATION_TABLE), text
        )
    return WORD.findall(LEET_PATTERN.sub(decode_leet, text))


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, *, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``, else 0) and the sorted matching ``terms``.

    Each row is scored independently on its full text. A text that is null, empty or has no matches scores just under
    0.01. Existing columns of the same names are replaced.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    automaton = _broadcast_automaton(docs.sparkSession, terms, lexicon.exceptions)

    def score_texts(texts):
        rates = [_match_rates(automaton.value, text) for text in texts]
        loads = np.array(
            [
                sum(weights[term] * rate for term, rate in term_rates.items())
                for term_rates in rates
            ]
        )
        return {
            "score": -np.expm1(-BASE_LOAD - loads),
            "terms": [sorted(terms[t] for t in term_rates) for term_rates in rates],
        }

    result = map_texts(score_texts, "score double, terms array<string>", "text")
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {"score": result["score"], "predicted": predicted, "terms": result["terms"]}
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed: Lexicon = SEED_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    regularization: float = 0.2,
) -> Lexicon:
    """Extend and reweight a lexicon using the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    The training sample is the ``max_examples`` labelled ids with the smallest hashes. Label rows containing nulls are
    ignored, and an id with conflicting labels is treated as toxic. Up to ``max_terms`` words and stems that are much
    more frequent in toxic examples are added to the seed. Weights are fitted jointly, so a word gains no weight merely
    by co-occurring with toxic terms; ``regularization`` shrinks them towards the seed weights, or to zero for new
    terms. Returns the seed if the sample does not contain both classes.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    with workspace(docs.sparkSession):
        texts = docs.select("doc_id", "text").join(
            broadcast(sample.limit(max_examples)), "doc_id"
        )
        examples = materialize(
            texts.select("toxic", to_utf8_bytes("text").cast("string").alias("text"))
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return seed
        terms = sorted(
            {
                *seed.weights,
                *_select_discriminative_terms(
                    examples, class_counts[True], class_counts[False], max_terms
                ),
            }
        )
        rates = _term_rates_column(
            _broadcast_automaton(docs.sparkSession, terms, seed.exceptions)
        )
        # Deduplicate: identical examples hash to the same key and are counted once.
        entries = examples.select(
            xxhash64("text", "toxic").alias("example"), "toxic", inline(rates)
        ).distinct()
        table = entries.toArrow().sort_by(
            [("example", "ascending"), ("term", "ascending")]
        )
    priors = np.array([seed.weights.get(term, NEW_TERM_PRIOR) for term in terms])
    weights = _fit_noisy_or_weights(
        *(column.to_numpy() for column in table.columns), priors, regularization
    ).round(3)
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        seed.exceptions,
    )


def _broadcast_automaton(
    spark: SparkSession, terms: Sequence[str], exceptions: Sequence[str]
) -> Broadcast:
    """Broadcast an automaton mapping each normalized phrase to its length and term index (None for exceptions)."""
    if sum(map(len, [*terms, *exceptions])) > MAX_LEXICON_CHARACTERS:
        raise ValueError(
            f"a lexicon is broadcast, and may have {MAX_LEXICON_CHARACTERS} characters at most"
        )
    automaton = ahocorasick.Automaton()
    for term_id, phrase in [
        *enumerate(terms),
        *((None, phrase) for phrase in exceptions),
    ]:
        if words := normalize_words(phrase):
            pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
            automaton.add_word(pattern, (len(pattern), term_id))
    automaton.make_automaton()
    return spark.sparkContext.broadcast(automaton)


def _match_rates(automaton: ahocorasick.Automaton, raw_text: bytes) -> dict[int, float]:
    """Return each term's smoothed frequency per hundred words, excluding matches inside exception phrases."""
    words = normalize_words(raw_text.decode(errors="replace"))
    matches = list(automaton.iter(" ".join(["", *words, ""]))) if len(automaton) else []
    excluded = {
        pos
        for end, (length, term) in matches
        if term is None
        for pos in range(end - length, end)
    }
    counts = Counter(
        term
        for end, (length, term) in matches
        if not excluded.issuperset(range(end - length, end))
    )
    return {
        term: 100 * count / (len(words) + DAMPING_WORDS)
        for term, count in counts.items()
    }


def _term_rates_column(automaton: Broadcast) -> Column:
    def match_texts(texts):
        return {
            "rates": [
                list(_match_rates(automaton.value, text).items()) for text in texts
            ]
        }

    return map_texts(match_texts, "rates array<struct<term int, rate double>>", "text")[
        "rates"
    ]


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Return words and stems at least three times as frequent in toxic examples, ranked by precision-weighted share."""

    def count_terms(batches):
        for block in iter_row_blocks(batches, 2**21):
            toxic = Counter()
            clean = Counter()
            shares = Counter()
            for is_toxic, raw_text in zip(block["toxic"], block["text"]):
                words = normalize_words(raw_text.decode(errors="replace"))
                terms = set(words)
                terms.update(
                    [
                        f"{word[:n]}*"
                        for n in STEM_LENGTHS
                        for word in terms
                        if len(word) > n
                    ]
                )
                (toxic if is_toxic else clean).update(terms)
                if is_toxic:
                    shares.update(
                        dict.fromkeys(terms, 10**6 // (len(words) + DAMPING_WORDS))
                    )
            terms = list(toxic.keys() | clean.keys())
            counters = {"toxic": toxic, "clean": clean, "share": shares}
            yield {"term": terms} | {
                name: [counts.get(term, 0) for term in terms]
                for name, counts in counters.items()
            }

    texts = examples.select("toxic", to_utf8_bytes("text").alias("text"))
    counts = map_batches(
        texts, count_terms, "term string, toxic long, clean long, share long"
    )
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "share"))
    )
    toxic, clean = col("toxic"), col("clean")
    candidates = totals.filter(
        (toxic >= 2)
        & (toxic * n_clean >= 3 * clean * n_toxic)
        & F.length("term").between(2, 64)
    )
    top_terms = candidates.orderBy(
        (col("share") * toxic / (toxic + clean + 1)).desc(), "term"
    ).limit(max_terms)
    return [row.term for row in top_terms.collect()]


def _fit_noisy_or_weights(
    example_ids: np.ndarray,
    is_toxic: np.ndarray,
    term_ids: np.ndarray,
    rates: np.ndarray,
    priors: np.ndarray,
    regularization: float,
) -> np.ndarray:
    """Fit weights by expectation maximization over a sparse rate matrix, with a Gaussian prior on each weight."""
    linear_coef = np.bincount(term_ids, rates, len(priors)) - regularization * priors
    rows = np.unique(example_ids[is_toxic], return_inverse=True)[1]
    term_ids = term_ids[is_toxic]
    rates = rates[is_toxic]
    weights = np.maximum(priors, 0.1)
    for _ in range(300):
        scores = -np.expm1(-BASE_LOAD - np.bincount(rows, weights[term_ids] * rates))
        expected_counts = weights * np.bincount(
            term_ids, rates / scores[rows], len(priors)
        )
        weights = (
            np.sqrt(linear_coef**2 + 4 * regularization * expected_counts) - linear_coef
        ) / (2 * regularization)
    return weights
