"""Password strength estimation by minimum-cost pattern segmentation (based on Wheeler, 2016).

A value is segmented into words, dates, repeats, sequences, keyboard walks and brute-force spans. Costs are
log10 guess counts, which makes them additive, and dynamic programming over positions finds the minimum total.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

# Common words in passwords and placeholders, most likely first.
COMMON_WORDS = """
    password admin secret test example changeme your my the here token key api none null true false default
    user root guest login pass word change me insert enter replace sample dummy placeholder redacted hidden
    required optional string value empty unknown todo incorrect invalid wrong missing expired reset welcome
    letmein master hello love iloveyou dragon monkey shadow sunshine princess football baseball superman
    summer winter spring autumn
""".split()
# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Maps common leetspeak characters back to letters.
LEET_SUBSTITUTIONS = str.maketrans("4@3105$7", "aaeiosst")

# Cost of each additional segment, since an attacker must also guess how the patterns are combined.
SEGMENT_PENALTY = 0.5
MAX_WORD_LENGTH = 24
MAX_REPEAT_UNIT_LENGTH = 32

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
# Maps each date format to its number of likely dates.
_DATE_PATTERN_GUESSES = {
    re.compile(_YEAR): 120,
    re.compile(rf"{_YEAR}([-./]?){_MONTH}\1{_DAY}"): 365 * 120,
    re.compile(rf"{_DAY}([-./]?){_MONTH}\1(?:{_YEAR}|\d\d)"): 365 * 120,
    re.compile(rf"{_MONTH}([-./]?){_DAY}\1(?:{_YEAR}|\d\d)"): 365 * 120,
}
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_REPEAT_UNIT_LENGTH}}}?)\1+", re.DOTALL)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def build_word_ranks(corpus_words: list[str]) -> dict[str, int]:
    """Rank words in guessing order: common words first, then corpus words in the given order."""
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *corpus_words]), 1)
    }


def find_min_cost_segmentation(
    value: str, word_ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of ``value`` in log10 guesses, and its segments. Runs in time linear in its length."""
    matches_by_end = defaultdict(list)
    for segment in find_pattern_matches(value, word_ranks):
        matches_by_end[segment.end].append(segment)

    costs = [-SEGMENT_PENALTY]
    last_segments = [None]
    brute_force = Segment("brute_force", 0, 0, 0.0)
    for end, character in enumerate(value, 1):
        if costs[end - 1] < costs[brute_force.start] + brute_force.cost:
            brute_force = Segment("brute_force", end - 1, end - 1, 0.0)
        brute_force = Segment(
            "brute_force",
            brute_force.start,
            end,
            brute_force.cost + character_cost(character),
        )
        best = min(
            [*matches_by_end[end], brute_force],
            key=lambda segment: costs[segment.start] + segment.cost,
        )
        costs.append(costs[best.start] + best.cost + SEGMENT_PENALTY)
        last_segments.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end])
        end = segments[-1].start
    return max(costs[-1], 0.0), segments[::-1]


def character_cost(character: str) -> float:
    """Return the log10 brute-force cost of a character's class: 10 digits, 26 letters or 33 symbols."""
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def find_pattern_matches(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    return chain(
        _words(value, word_ranks),
        _match_dates(value),
        _match_repeats(value, word_ranks),
        _match_sequences(value),
        _match_keyboard_walks(value),
    )


def _words(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(value)):
        if value[start] in "_- .":
            yield Segment("separator", start, start + 1, 0.0)
        for end in range(start + 2, min(start + MAX_WORD_LENGTH, len(value)) + 1):
            token = value[start:end]
            lowered = token.lower()
            if rank := word_ranks.get(lowered) or 4 * word_ranks.get(
                lowered.translate(LEET_SUBSTITUTIONS), 0
            ):
                has_common_casing = token.isupper() or token.istitle()
                case_variants = (
                    1
                    if token == lowered
                    else 2 if has_common_casing else 2 ** len(token)
                )
                yield Segment("word", start, end, math.log10(rank * case_variants))


def _match_dates(value: str) -> Iterator[Segment]:
    for start in range(len(value)):
        for pattern, guesses in _DATE_PATTERN_GUESSES.items():
            if match := pattern.match(value, start):
                yield Segment("date", start, match.end(), math.log10(guesses))


def _match_repeats(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT_PATTERN.finditer(value):
        unit_cost, _ = find_min_cost_segmentation(match[1], word_ranks)
        yield Segment(
            "repeat",
            *match.span(),
            unit_cost + math.log10(len(match[0]) // len(match[1])),
        )


def _match_sequences(value: str) -> Iterator[Segment]:
    for direction in (1, -1):
        start = 0
        for i in range(1, len(value)):
            if ord(value[i]) - ord(value[i - 1]) != direction:
                start = i
            elif (length := i + 1 - start) >= 3:
                yield Segment(
                    "sequence",
                    start,
                    i + 1,
                    character_cost(value[start]) + math.log10(2 * length),
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the first key, the length, and the direction at each turn."""
    start, turns, direction = 0, 0, None
    for i in range(1, len(value)):
        prev_pos = _KEY_POSITIONS.get(value[i - 1])
        curr_pos = _KEY_POSITIONS.get(value[i])
        offset = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if offset not in _ADJACENT_KEY_OFFSETS:
            start, turns, direction = i, 0, None
            continue
        turns = turns + (offset != direction)
        direction = offset
        if (length := i + 1 - start) >= 3:
            cost = math.log10(len(_KEY_POSITIONS) * length) + turns * math.log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield Segment("keyboard_walk", start, i + 1, cost)
