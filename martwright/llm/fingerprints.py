"""Document fingerprints by randomised edit embedding.

All texts walk over their characters by the same coin flips: at every step a text shows its current
character and, by a coin that depends on step and character alone, moves on or stays. Two walks
that an edit has driven apart soon meet again, so texts with few edits between them show the same
character at most steps: edit distance has become Hamming distance. A fingerprint keeps a sample of
the steps, four bits for each. Bands of sampled steps find candidates, ``likeness`` verifies them.

Steps are sampled evenly within each doubling of their number, so short and long texts compare by the
same steps. Texts walk in stretches of ``STRETCH`` characters, all stretches of a batch side by side.
"""

from __future__ import annotations

from functools import cache
from itertools import zip_longest

import numpy as np

from martwright.llm.text import code_points

STRETCH = 16_384
#: Steps that are sampled from each doubling; a stretch ends after three steps a character at the latest.
PER_DOUBLING = 64
COINS = 4_096
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
BANDS, BAND_STEPS = 16, 5


@cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Coins by step and character, sampled steps, how many steps each stands for, and their characters' digits."""
    rng = np.random.default_rng(20_240_229)
    coins = rng.integers(0, 2, (COINS, 256), dtype=np.int64)
    coins[:, 0] = 0  # the end of a stretch is never left
    steps, stands_for, low = [np.arange(PER_DOUBLING)], [np.ones(PER_DOUBLING)], PER_DOUBLING
    while low < 3 * STRETCH:
        steps.append(np.sort(low + rng.permutation(low)[:PER_DOUBLING]))
        stands_for.append(np.full(PER_DOUBLING, low / PER_DOUBLING))
        low *= 2
    digits = DIGITS[rng.integers(0, 16, (sum(map(len, steps)), 256))]
    digits[:, 0] = ord(" ")
    return coins, np.concatenate(steps), np.concatenate(stands_for), digits


def fingerprints(texts: list[str]) -> list[str]:
    """A fingerprint for each text: hexadecimal digits, a dot between stretches; empty for empty text."""
    coins, sampled, _, digits = _draws()
    flat, starts = code_points(texts)
    codes = ((flat * np.uint32(2_654_435_761)) >> np.uint32(12)) % np.uint32(255) + np.uint32(1)
    sizes = np.diff(starts)
    per_text = -(-sizes // STRETCH)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = np.repeat(starts[:-1], per_text) + number * STRETCH
    end = np.minimum(begin + STRETCH, np.repeat(starts[1:], per_text))
    stretched = np.insert(codes.astype(np.uint8), end, 0)  # an end mark after each stretch
    at = begin + np.arange(len(begin))
    shown = np.full((len(begin), len(sampled)), ord(" "), np.uint8)
    walking, sample = np.arange(len(begin)), 0
    for step in range(3 * STRETCH):
        if step % 64 == 0:
            on = stretched[at] != 0
            at, walking = at[on], walking[on]
            if not len(at):
                break
        seen = stretched[at]
        if sampled[sample] == step:
            shown[walking, sample] = digits[sample][seen]
            sample += 1
        at += coins[step % COINS][seen]
    pieces = [row.tobytes().decode().rstrip() for row in shown]
    stops = np.cumsum(per_text)
    return [".".join(pieces[a:b]) for a, b in zip(stops - per_text, stops)]


def likeness(one: str, other: str) -> float:
    """The estimated share of steps at which two texts show the same; 1 for equal texts."""
    if one == other:
        return 1.0
    same = total = 0.0
    for a, b in zip_longest(one.split("."), other.split("."), fillvalue=""):
        size, both = max(len(a), len(b)), min(len(a), len(b))
        stands_for = _draws()[2][:size]
        equal = np.frombuffer(a[:both].encode(), np.uint8) == np.frombuffer(b[:both].encode(), np.uint8)
        same += float(stands_for[:both][equal].sum())
        total += float(stands_for.sum())
    return same / total


def bands(fingerprint: str) -> set[str]:
    """Keys of which texts that are nearly alike share at least one: their digits at a few random steps.

    Every stretch has bands of its own, so texts that agree in any of them can meet. The steps are drawn from the last
    whole doubling of a stretch, and from the one before it for texts that just passed it. A last stretch too short for
    that has none, unless it is the only one.
    """
    keys, stretches = set(), fingerprint.split(".")
    if len(stretches[0]) < 2 * PER_DOUBLING:
        return {stretches[0]}
    for number, shown in enumerate(stretches):
        last = len(shown) // PER_DOUBLING
        for level in (last, last - 1) if last >= 2 else ():
            rng = np.random.default_rng(level)
            for band, places in enumerate(rng.integers(0, level * PER_DOUBLING, (BANDS, BAND_STEPS)).tolist()):
                keys.add(f"{number}:{level}:{band}:" + "".join(shown[p] for p in places))
    return keys
