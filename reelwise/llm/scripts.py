"""Unicode script (writing system) detection for letters."""

import sys

import numpy as np

# The main Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES)
NO_LETTER = OTHER_SCRIPT + 1


def split_by_script(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split words before every letter whose script differs from the previous letter's.

    Return the segments' offsets, letter counts and scripts. A script is an index into `SCRIPT_RANGES`,
    `OTHER_SCRIPT`, or `NO_LETTER` for a word without letters.
    """
    script_lookup = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        for low, high in ranges:
            script_lookup[low : high + 1] = script
    letter_positions = np.flatnonzero(np.strings.isalpha(code_points.view("U1")))
    scripts = script_lookup[code_points[letter_positions]]
    changes = np.flatnonzero(scripts[1:] != scripts[:-1])
    in_same_word = offsets.searchsorted(
        letter_positions[changes], "right"
    ) == offsets.searchsorted(letter_positions[changes + 1], "right")
    split_points = letter_positions[changes[in_same_word] + 1]
    segment_offsets = np.insert(
        offsets, offsets.searchsorted(split_points), split_points
    )
    first_letters = letter_positions.searchsorted(segment_offsets)
    n_letters = np.diff(first_letters)
    return (
        segment_offsets,
        n_letters,
        np.where(
            n_letters > 0,
            np.append(scripts, np.uint8(0))[first_letters[:-1]],
            NO_LETTER,
        ),
    )
