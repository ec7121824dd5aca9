"""Estimate how hard a value is to guess from its minimum-cost segmentation into known patterns.

An attacker tries words, dates, repeats and keyboard walks long before random strings (Wheeler,
2016). The cost of a match, in bits, is log2 of the number of guesses needed to reach it. Dynamic
programming finds the segmentation with the lowest total cost, using brute force for the gaps.
"""

import heapq
import re
import string
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import cached_property
from itertools import groupby, islice, pairwise
from math import inf, log2
from operator import attrgetter
from typing import NamedTuple

import ahocorasick

# Common passwords and placeholders, roughly in the order an attacker would try them.
COMMON_WORDS = """
    password 123456 admin secret changeme test qwerty letmein welcome default example none null
    true false root user guest pass token key login master dragon monkey iloveyou sunshine princess
    football baseball shadow superman hello freedom whatever trustno1 spring summer autumn winter
    your my here the new old api string value dummy sample placeholder redacted required optional
""".split()

# Cost of encoding a match's pattern type. This keeps coincidental matches from looking cheap.
BITS_PER_MATCH = log2(5)

# US keyboard layout, unshifted and shifted. Each row starts half a key right of the one above.
_KEYBOARD_ROWS = "1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"
_SHIFTED_KEYBOARD_ROWS = "!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?"
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (-1, 0), (1, -1), (-1, 1)}

_LEET_SUBSTITUTIONS = "@4310$57", "aaeiosst"
_NORMALISATION_TABLE = str.maketrans(
    string.ascii_uppercase + _LEET_SUBSTITUTIONS[0],
    string.ascii_lowercase + _LEET_SUBSTITUTIONS[1],
)
_CHARSETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation + " ",
)
_OTHER_CHARSET_SIZE = 100

_YEARS = range(1940, 2040)
_DATE_FORMATS = {
    re.compile(rf"(?=({pattern}))", re.ASCII): formats
    for pattern, formats in {
        r"\d{4}": ["%Y"],
        r"\d{6}": ["%d%m%y", "%m%d%y", "%y%m%d"],
        r"\d{8}": ["%d%m%Y", "%m%d%Y", "%Y%m%d"],
        r"\d\d[-./]\d\d[-./]\d{4}": ["%d%m%Y", "%m%d%Y"],
        r"\d{4}[-./]\d\d[-./]\d\d": ["%Y%m%d"],
    }.items()
}
_MAX_REPEAT_UNIT_LENGTH = 16
_MIN_WALK_LENGTH = 3
_FIRST_BOUND_AT = 512


class PatternMatch(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


def bits_per_character(value: str) -> float:
    """Return the brute-force cost per character, based on the character sets the value uses."""
    chars = set(value)
    size = sum(len(charset) for charset in _CHARSETS if not chars.isdisjoint(charset))
    return log2(max(size + _OTHER_CHARSET_SIZE * bool(chars.difference(*_CHARSETS)), 1))


def _is_date(text: str, date_format: str) -> bool:
    try:
        return datetime.strptime(re.sub(r"\D", "", text), date_format).year in _YEARS
    except ValueError:
        return False


def _match_dates(
    value: str, pattern: re.Pattern, formats: list[str]
) -> Iterator[PatternMatch]:
    guesses = len(_YEARS) * (1 if formats == ["%Y"] else 365 * len(formats))
    for match in pattern.finditer(value):
        if any(_is_date(match[1], date_format) for date_format in formats):
            yield PatternMatch("date", *match.span(1), log2(guesses))


def _find_true_runs(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end of each maximal run of true flags."""
    start = 0
    for flag, run in groupby(flags):
        end = start + sum(1 for _ in run)
        if flag:
            yield start, end
        start = end


def _keyboard_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0],
        _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1],
    )
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 else None


def _match_walks(
    value: str, step_fn: Callable, num_directions: int
) -> Iterator[PatternMatch]:
    """Yield keyboard walks or alphabetic sequences. Each change of direction adds to the cost."""
    start, turns, prev_step = 0, 0, None
    for end, pair in enumerate(pairwise(value), 2):
        step = step_fn(*pair)
        if step is None:
            start, turns = end - 1, 0
        elif step != prev_step:
            turns += 1
        prev_step = step
        if (length := end - start) >= _MIN_WALK_LENGTH:
            yield PatternMatch(
                "walk",
                start,
                end,
                log2(len(_KEY_POSITIONS) / 2 * length) + turns * log2(num_directions),
            )


class GuessCostEstimator:
    """Estimates guess cost using `COMMON_WORDS` followed by `ranked_words`, most likely first."""

    def __init__(self, ranked_words: Iterable[str] = ()):
        self._words = [*COMMON_WORDS, *ranked_words]
        self._longest_stump = max(2 * _MAX_REPEAT_UNIT_LENGTH, *map(len, self._words))

    @cached_property
    def _dictionary(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rank, word in enumerate(self._words, 1):
            if (normalised := word.translate(_NORMALISATION_TABLE)) not in automaton:
                automaton.add_word(normalised, (word, rank))
        automaton.make_automaton()
        return automaton

    def _known_words(self, value: str) -> Iterator[PatternMatch]:
        """Yield dictionary matches.

        Capitalised and all-caps forms cost one extra bit. Other variants cost one extra bit per
        substituted character.
        """
        for last_index, (word, rank) in self._dictionary.iter(
            value.translate(_NORMALISATION_TABLE)
        ):
            start = last_index + 1 - len(word)
            matched_text = value[start : last_index + 1]
            substitutions = sum(
                expected != actual for expected, actual in zip(word, matched_text)
            )
            if matched_text in (word.capitalize(), word.upper()):
                substitutions = min(substitutions, 1)
            yield PatternMatch(
                "word", start, last_index + 1, log2(rank) + substitutions
            )

    def _repeats(self, value: str, period: int) -> Iterator[PatternMatch]:
        for start, end in _find_true_runs(
            a == b for a, b in zip(value, islice(value, period, None))
        ):
            if end - start >= period:
                unit_bits = self.bits(value[start : start + period]) - BITS_PER_MATCH
                for repeats in range(2, (end - start) // period + 2):
                    yield PatternMatch(
                        "repeat",
                        start,
                        start + repeats * period,
                        unit_bits + log2(repeats),
                    )

    def _matches_by_end(self, value: str) -> Iterator[PatternMatch]:
        periods = range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1)
        return heapq.merge(
            self._known_words(value),
            *(
                _match_dates(value, pattern, formats)
                for pattern, formats in _DATE_FORMATS.items()
            ),
            *(self._repeats(value, period) for period in periods),
            _match_walks(value, _keyboard_step, len(_ADJACENT_KEY_OFFSETS)),
            _match_walks(value, _alphabet_step, 2),
            key=attrgetter("end"),
        )

    def matches(self, value: str) -> list[PatternMatch]:
        """Return all pattern matches in the value, excluding brute force. Matches may overlap."""
        return list(self._matches_by_end(value))

    def _cheapest_endings(self, value: str) -> Iterator[tuple[float, PatternMatch]]:
        """Yield each prefix's minimum cost and the last match of its optimal segmentation.

        Runtime is linear in the length and the match count. Only one cost is stored per character.
        """
        matches = self._matches_by_end(value)
        char_bits = bits_per_character(value)
        costs = array("d", [0])
        match = next(matches, None)
        # The best start of a brute-force segment does not depend on its end, so track only that one.
        brute_start, brute_base_cost = 0, inf
        for end in range(1, len(value) + 1):
            if (base_cost := costs[end - 1] - (end - 1) * char_bits) < brute_base_cost:
                brute_start, brute_base_cost = end - 1, base_cost
            candidates = []
            while match and match.end == end:
                candidates.append(match)
                match = next(matches, None)
            brute_match = PatternMatch(
                "brute force", brute_start, end, (end - brute_start) * char_bits
            )
            best = min(
                [*candidates, brute_match], key=lambda m: costs[m.start] + m.bits
            )
            costs.append(costs[best.start] + best.bits + BITS_PER_MATCH)
            yield costs[end], best

    def segment(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation of the value."""
        best_matches = [match for _, match in self._cheapest_endings(value)]
        segments, end = [], len(value)
        while end:
            segments.append(best_matches[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses needed to find the value."""
        last = deque(self._cheapest_endings(value), maxlen=1)
        return last[0][0] if last else 0.0

    def takes_at_least(self, value: str, min_bits: float) -> bool:
        """Check whether the value costs at least `min_bits`, exiting early if a prefix proves it.

        Truncating the value breaks at most one match, and brute-forcing the remaining fragment has
        a bounded cost. The prefix's cost minus that penalty is a lower bound for the full value.
        """
        prefix_length = _FIRST_BOUND_AT
        while 2 * prefix_length < len(value):
            prefix = value[:prefix_length]
            truncation_penalty = (
                BITS_PER_MATCH + self._longest_stump * bits_per_character(prefix)
            )
            if self.bits(prefix) - truncation_penalty >= min_bits:
                return True
            prefix_length *= 4
        return self.bits(value) >= min_bits
