"""Weak supervision for text quality: labelling functions and a label model that learns their accuracy from agreement."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

from daytrail.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    to_code_points,
    decode_utf8,
    run_start_mask,
    mix64,
    split_words,
    window_hashes,
)

GOOD, ABSTAIN, JUNK = 1, 0, -1

_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(5))
# Punctuation found in ordinary prose.
_PROSE_PUNCTUATION = ".,;:!?'\"()-‘’“”«»–—…¿¡"
# Code point ranges treated as word characters: accents, vowel signs, and punctuation of scripts written without spaces.
_MARK_RANGES = [
    (0x0300, 0x036F),
    (0x0591, 0x05C7),
    (0x064B, 0x065F),
    (0x0900, 0x109F),
    (0x3000, 0x303F),
    (0xFF01, 0xFF1F),
]
# Smoothing pseudocount of ordinary words added to each text, so that very short texts do not get extreme ratios.
PRIOR_WORDS = 4


class TextProfile:
    """Text features for the labelling functions and the scorer. Words are split on whitespace and keep their case."""

    def __init__(self, texts: list[bytes]) -> None:
        self.words = split_words(texts, WHITESPACE_SPLIT_TABLE)
        word_ids = self.words.codes
        self.owners = self.words.owners()
        code_points, bounds = to_code_points(decode_utf8(self.words.vocabulary))
        classes = _character_classes()[code_points]
        self.classes = np.bitwise_or.reduceat(classes, bounds[:-1])[word_ids]
        self.first_class = classes[bounds[:-1]][word_ids]
        self.last_class = classes[bounds[1:] - 1][word_ids]
        self.marks = np.add.reduceat(
            classes >= _PUNCTUATION, bounds[:-1], dtype=np.int32
        )[word_ids]

        text_word_keys = self.owners * len(bounds) + word_ids
        self.stutters = ~run_start_mask(text_word_keys)
        sorted_keys = np.sort(text_word_keys)
        run_starts = np.flatnonzero(run_start_mask(sorted_keys))
        self._distinct_owners = self.owners[run_starts]
        self._uses = np.diff(run_starts, append=len(word_ids))
        trigram_hashes = window_hashes(mix64(text_word_keys), 3)
        order = np.argsort(trigram_hashes)
        is_run_start = run_start_mask(trigram_hashes[order])
        self.echoes = np.empty(len(word_ids), bool)
        self.echoes[order] = ~(is_run_start & np.roll(is_run_start, -1))

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Return each text's mean of a per-word value, smoothed with ``PRIOR_WORDS`` zeros."""
        counts = self.words.counts
        return np.bincount(self.owners, word_values, len(counts)) / (
            counts + PRIOR_WORDS
        )

    def commonest_share(self) -> np.ndarray:
        """Return the fraction of each text's words that are repeats of its most frequent word."""
        max_counts = np.ones(len(self.words.counts), np.int64)
        np.maximum.at(max_counts, self._distinct_owners, self._uses)
        return (max_counts - 1) / (self.words.counts + PRIOR_WORDS)

    def monotony(self) -> np.ndarray:
        """Return 1 - log(distinct words) / log(total words) for each text, which is nearly independent of length."""
        distinct_counts = np.bincount(
            self._distinct_owners, minlength=len(self.words.counts)
        )
        return 1 - np.log(distinct_counts + PRIOR_WORDS) / np.log(
            self.words.counts + PRIOR_WORDS
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good if the measure is at most ``good_up_to``, junk if it is at least ``junk_from``, or else abstains."""

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good_up_to: float
    junk_from: float

    def votes(self, profile: TextProfile) -> np.ndarray:
        """Return one vote per text, abstaining on texts with no words."""
        scores = self.measure(profile)
        conditions = [
            profile.words.counts == 0,
            scores >= self.junk_from,
            scores <= self.good_up_to,
        ]
        return np.select(conditions, [ABSTAIN, JUNK, GOOD], ABSTAIN).astype(np.int8)


# These heuristics are language-independent, and each common kind of junk triggers several of them.
LABELLING_FUNCTIONS = (
    LabellingFunction(
        "words with symbols",
        lambda profile: profile.mean(profile.classes >= _SYMBOL),
        0.05,
        0.25,
    ),
    LabellingFunction(
        "words with piled marks",
        lambda profile: profile.mean(profile.marks > 1),
        0.08,
        0.35,
    ),
    LabellingFunction(
        "words without letters",
        lambda profile: profile.mean(profile.classes & (_SMALL | _CAPITAL) == 0),
        0.08,
        0.3,
    ),
    LabellingFunction(
        "words in capitals",
        lambda profile: profile.mean(profile.classes & (_SMALL | _CAPITAL) == _CAPITAL),
        0.1,
        0.35,
    ),
    LabellingFunction(
        "words that end in no letter",
        lambda profile: profile.mean(profile.last_class > _CAPITAL),
        0.3,
        0.5,
    ),
    LabellingFunction(
        "words said twice", lambda profile: profile.mean(profile.stutters), 0.05, 0.25
    ),
    LabellingFunction(
        "repeated phrases", lambda profile: profile.mean(profile.echoes), 0.2, 0.6
    ),
    LabellingFunction("one dominant word", TextProfile.commonest_share, 0.12, 0.25),
    LabellingFunction("poor vocabulary", TextProfile.monotony, 0.15, 0.25),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labelling function's per-class accuracy (Dawid and Skene, 1979)."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Fit a label model by expectation-maximisation on distinct vote patterns and their counts, without ground truth.

    The initial values and a weak prior assume that good text is rarely labelled junk, which breaks the symmetry
    between the two classes.
    """
    prior_acc_good = 0.98
    prior_acc_junk = 0.6
    prior_weight = 5
    model = LabelModel(
        0.8,
        np.full(votes.shape[1], prior_acc_good),
        np.full(votes.shape[1], prior_acc_junk),
    )
    for _ in range(iterations):
        good_counts = counts * model.posterior(votes)
        junk_counts = counts - good_counts
        model = LabelModel(
            (good_counts.sum() + 0.8 * prior_weight) / (counts.sum() + prior_weight),
            (good_counts @ (votes == GOOD) + prior_acc_good * prior_weight)
            / (good_counts @ (votes != ABSTAIN) + prior_weight),
            (junk_counts @ (votes == JUNK) + prior_acc_junk * prior_weight)
            / (junk_counts @ (votes != ABSTAIN) + prior_weight),
        )
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    classes = np.full(len(characters), _SYMBOL, np.uint8)
    for first, last in _MARK_RANGES:
        classes[first : last + 1] = _SMALL
    classes[np.char.isalpha(characters)] = _SMALL
    classes[np.char.isupper(characters)] = _CAPITAL
    classes[np.char.isdigit(characters)] = _DIGIT
    classes[list(map(ord, _PROSE_PUNCTUATION))] = _PUNCTUATION
    return classes
