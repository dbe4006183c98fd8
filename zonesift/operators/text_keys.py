"""Blocking keys that turn fuzzy string matching into equi-joins.

Each scheme adds a ``key`` column, with several rows per string, such that matching strings share at least one key.
A shared key only identifies a candidate pair, so the joined rows must then be verified exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    overlay,
    sequence,
    split,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from zonesift.functions.expressions import (
    char_bitmask,
    min_missing_chars,
    swap_adjacent_chars,
)
from zonesift.operators.sizes import measure_size
from zonesift.operators.skew import fits_broadcast

MAX_LENGTH_DIFFERENCE = 2
# Any edit distance below one fifth of the longer label's length counts as a typo.
CHARACTERS_PER_EDIT = 5
# Up to this length, that ratio allows at most one edit.
SINGLE_EDIT_LENGTH = 2 * CHARACTERS_PER_EDIT
BUDGET_COLUMNS = ("growth", "edits", "rest")


def with_substring_keys(
    df: DataFrame, text: Column, widths: Sequence[int]
) -> DataFrame:
    """Add a hashed join key for each byte n-gram of ``text`` with the given ``widths``, for substring matching.

    Unlike characters, bytes can be sliced without scanning from the start, so this scales to strings of any length.
    """
    width = col("width")
    last_start = when(width > 0, length("bytes") - width + 1).otherwise(1)
    return (
        df.withColumn("bytes", text.cast("binary"))
        .withColumn("width", explode(lit(list(widths))))
        .where(last_start > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(*df.columns, xxhash64(substring("bytes", "start", width)).alias("key"))
    )


def with_typo_keys(df: DataFrame, role: str, exact_if_short: bool = False) -> DataFrame:
    """Add blocking keys for ``target_label`` or ``suspect_label``, so that labels differing by a typo share a key.

    Each label is exploded by ``growth``, the allowed length difference (suspect minus target). ``edits`` is the
    maximum edit distance that still counts as a typo for labels of those lengths.

    Short labels have segments of one or two characters, which match a fixed fraction of all labels. That is fine for a
    small watchlist. When both sides are large, ``exact_if_short`` avoids it at the cost of generating more keys.
    """
    label = col(f"{role}_label")
    length_diff = col("growth")
    target_length = length(label) if role == "target" else length(label) - length_diff
    longer_length = target_length + greatest(length_diff, lit(0))
    ratio_edits = ((longer_length - 1) / CHARACTERS_PER_EDIT).cast("int")
    # A transposition (two edits) or a single insertion or deletion counts as a typo at any label length.
    base_edits = 2 - F.abs(length_diff)
    budgets = (
        df.withColumn(f"{role}_letters", char_bitmask(label))
        .withColumn(
            "growth",
            explode(sequence(lit(-MAX_LENGTH_DIFFERENCE), lit(MAX_LENGTH_DIFFERENCE))),
        )
        .withColumns(
            {
                "edits": greatest(ratio_edits, base_edits),
                "key": xxhash64(target_length, length_diff),
                "rest": label,
            }
        )
        .where((col("edits") >= F.abs(length_diff)) & (target_length >= 0))
    )
    if not exact_if_short:
        return refine_typo_keys(budgets, role)
    is_short = longer_length <= SINGLE_EDIT_LENGTH
    short_labels = budgets.where(is_short)
    long_labels = budgets.where(~is_short)
    return refine_typo_keys(long_labels, role).unionByName(
        _single_edit_keys(short_labels, role)
    )


def _single_edit_keys(budgets: DataFrame, role: str) -> DataFrame:
    """Generate keys that two labels share only if they are equal or differ by one edit or transposition.

    For different lengths, deleting one character from the longer label must yield the shorter. Labels of equal length
    must either match after deleting the same position from both, or differ by an adjacent transposition.
    """
    label = col(f"{role}_label")
    length_diff = col("growth")
    pos = col("place")
    is_shorter = length_diff > 0 if role == "target" else length_diff < 0
    # Position 0 encodes the unchanged label, and a negative position encodes a transposition at that index.
    first_pos = when(
        length_diff == 0, least(1 - length(label), lit(0)) if role == "target" else 0
    ).otherwise(1)
    positions = when(is_shorter, array(lit(0))).otherwise(
        sequence(first_pos, length(label))
    )
    deletion = overlay(label, lit(""), pos, 1)
    variant = (
        when(pos > 0, deletion)
        .when(pos < 0, swap_adjacent_chars(label, -pos))
        .otherwise(label)
    )
    substitution_pos = when((length_diff == 0) & (pos > 0), pos).otherwise(0)
    keys = budgets.withColumn("place", explode(positions))
    return keys.withColumn("key", xxhash64("key", substitution_pos, variant)).drop(
        "place"
    )


def refine_typo_keys(keys: DataFrame, role: str) -> DataFrame:
    """Make each key more selective by hashing in one segment of ``rest``, then remove that segment from ``rest``.

    The target is split into ``edits`` + 1 segments, so at least one is unedited. Some unedited segment has no more
    edits before it than segments before it, and likewise after it, which limits its candidate positions in the
    suspect (Li, Deng, Wang and Feng, "Pass-Join", 2011). The remainders of two matching strings still match, so
    this step can be repeated on hot keys.
    """
    length_diff, max_edits, remainder = map(col, BUDGET_COLUMNS)
    segment = col("segment")
    start = col("start")
    width = col("width")
    target_length = (
        length(remainder) if role == "target" else length(remainder) - length_diff
    )
    segment_start = (segment * target_length / (max_edits + 1)).cast("int")
    segment_end = ((segment + 1) * target_length / (max_edits + 1)).cast("int")
    segments = keys.withColumn("segment", explode(sequence(lit(0), max_edits)))
    segments = segments.withColumns(
        {"start": segment_start, "width": segment_end - segment_start}
    )
    if role == "suspect":
        min_start = start + greatest(-segment, length_diff - (max_edits - segment))
        max_start = start + least(segment, length_diff + (max_edits - segment))
        segments = segments.withColumn(
            "start", explode(sequence(min_start, max_start))
        ).where(start >= 0)
    return segments.withColumns(
        {
            "key": xxhash64("key", segment, substring(remainder, start + 1, width)),
            "rest": concat(
                F.left(remainder, start), substr(remainder, start + width + 1)
            ),
        }
    ).drop("segment", "start", "width")


def with_typo_verdict(candidates: DataFrame, char_pairs: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs within their edit budget, with ``edit_distance`` and ``is_typo`` added.

    A typo is a keyboard-adjacent substitution, an adjacent transposition, a single insertion or deletion, or a small
    edit distance relative to the label length. Identical labels also count.
    """
    keyboard_pairs = char_pairs.where(
        (col("kind") == "keyboard")
        & (length("original") == 1)
        & (length("substitute") == 1)
    ).select(concat("original", "substitute"))
    if fits_broadcast(char_pairs.sparkSession, measure_size(char_pairs.coalesce(1))):
        keyboard_pairs = broadcast(keyboard_pairs)

    target = col("target_label")
    suspect = col("suspect_label")
    length_diff = col("growth")
    max_edits = col("edits")
    distance = col("edit_distance")
    edit_pos = col("slip")
    char_matches = zip_with(
        split(target, ""), split(suspect, ""), lambda left, right: left == right
    )
    similar_pairs = (
        candidates.where(
            (min_missing_chars("target_letters", "suspect_letters") <= max_edits)
            & (min_missing_chars("suspect_letters", "target_letters") <= max_edits)
        )
        .drop("key", "rest")
        # The third argument is a threshold: levenshtein exits early and returns -1 once the distance exceeds it.
        .withColumn(
            "edit_distance", call_function("levenshtein", target, suspect, max_edits)
        )
        .where(distance >= 0)
        .distinct()
        .withColumn("slip", array_position(char_matches, False).cast("int"))
    )
    is_adjacent_key = concat(
        substring(target, edit_pos, 1), substring(suspect, edit_pos, 1)
    ).isin(keyboard_pairs)
    return similar_pairs.withColumn(
        "is_typo",
        (distance * CHARACTERS_PER_EDIT < greatest(length(target), length(suspect)))
        | ((distance == 1) & ((length_diff != 0) | is_adjacent_key))
        | (
            (distance == 2)
            & (length_diff == 0)
            & (suspect == swap_adjacent_chars(target, edit_pos))
        ),
    )
