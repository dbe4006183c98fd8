"""Default character pairs for users who do not supply their own table."""

import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps hostname characters to visually similar hostname characters.
ASCII_HOMOGLYPHS = {
    "a": ["4"],
    "b": ["6", "8"],
    "e": ["3"],
    "g": ["6", "9", "q"],
    "i": ["1", "j", "l"],
    "j": ["i"],
    "l": ["1", "i"],
    "n": ["m", "r"],
    "o": ["0"],
    "p": ["q"],
    "q": ["9", "g"],
    "r": ["n"],
    "s": ["5", "z"],
    "t": ["7", "f"],
    "u": ["v"],
    "v": ["u"],
    "x": ["k"],
    "y": ["j"],
    "z": ["2", "s"],
    "0": ["o"],
    "1": ["l"],
    "2": ["z"],
    "3": ["e"],
    "4": ["a"],
    "5": ["s"],
    "6": ["b"],
    "7": ["t"],
    "8": ["b"],
    "9": ["g", "q"],
}
# Maps Latin letters to their Cyrillic and Greek homoglyphs.
UNICODE_HOMOGLYPHS = {
    "a": ["а", "α"],
    "c": ["с"],
    "e": ["е"],
    "i": ["і", "ι"],
    "j": ["ј"],
    "k": ["κ"],
    "o": ["о", "ο"],
    "p": ["р", "ρ"],
    "s": ["ѕ"],
    "u": ["υ"],
    "v": ["ν"],
    "x": ["х", "χ"],
    "y": ["у"],
}
# US keyboard rows and their horizontal offsets from the top row, in key widths.
KEYBOARD_ROWS = (
    ("1234567890-", 0.0),
    ("qwertyuiop", 0.25),
    ("asdfghjkl", 0.5),
    ("zxcvbnm", 1.0),
)
# Maximum horizontal distance between neighbours, in key widths: same row, adjacent rows, and home row to digit row.
MAX_KEY_DISTANCES = (1.0, 1.5, 0.5)


def _confusable_pairs() -> Iterator[tuple[str, str]]:
    for original, substitutes in [
        *ASCII_HOMOGLYPHS.items(),
        *UNICODE_HOMOGLYPHS.items(),
    ]:
        yield from ((original, substitute) for substitute in substitutes)
    # Accented, full-width and styled forms that decompose to a lowercase ASCII letter or digit plus combining marks.
    for character in map(chr, range(0x80, 0x20000)):
        base, *accents = unicodedata.normalize("NFKD", character)
        if (
            base.isascii()
            and (base.islower() or base.isdigit())
            and all(map(unicodedata.combining, accents))
        ):
            yield base, character


def _keyboard_pairs(max_distances: Sequence[float]) -> Iterator[tuple[str, str]]:
    positions = {
        key: (row, offset + column)
        for row, (keys, offset) in enumerate(KEYBOARD_ROWS)
        for column, key in enumerate(keys)
    }
    positions["_"] = positions["-"]
    for key, (row, column) in positions.items():
        for other_key, (other_row, other_column) in positions.items():
            row_distance = abs(row - other_row)
            in_range = (
                row_distance < len(max_distances)
                and abs(column - other_column) <= max_distances[row_distance]
            )
            if (
                other_key != key
                and in_range
                and (row_distance < 2 or 0 in (row, other_row))
            ):
                yield key, other_key


def default_char_pairs(
    spark: SparkSession, max_distances: Sequence[float] = MAX_KEY_DISTANCES
) -> DataFrame:
    """Build a ``char_pairs`` table of confusable characters and keyboard neighbours within ``max_distances``."""
    pairs = [("confusable", *pair) for pair in _confusable_pairs()]
    pairs += [("keyboard", *pair) for pair in _keyboard_pairs(max_distances)]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), names=["kind", "original", "substitute"])
    )
