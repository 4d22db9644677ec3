"""Edit distance over Unicode code points, implemented with built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    concat,
    floor,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    log2,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    when,
    zip_with,
)

from caskwork.llm.documents import bind_once

# The band of 2 * MAX_EDITS + 1 diagonals plus a carry bit must fit in a signed 32-bit integer.
MAX_EDITS = 14
PREFIX_CHARS = 12


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the longest common prefix of two strings using binary search."""

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        candidate_len = prefix_len + call_function("shiftleft", lit(1), bit)
        return when(
            F.left(left, candidate_len) == F.left(right, candidate_len), candidate_len
        ).otherwise(prefix_len)

    def binary_search(max_len: Column) -> Column:
        bits = sequence(floor(log2(max_len + 1)).cast("int"), lit(0), lit(-1))
        return least(aggregate(bits, lit(0), extend_prefix), max_len)

    return bind_once(least(length(left), length(right)), binary_search)


def bigram_sketch(text: Column) -> Column:
    """Build a 64-bit sketch in which each character bigram toggles the bit selected by its hash."""

    def build_masks(chars: Column) -> Column:
        def bigram_to_mask(char: Column, next_char: Column) -> Column:
            return call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                F.hash(char, next_char).bitwiseAND(63),
            )

        return zip_with(chars, F.slice(chars, 2, size(chars)), bigram_to_mask)

    return aggregate(
        bind_once(split(text, ""), build_masks),
        lit(0).cast("bigint"),
        lambda acc, mask: acc.bitwiseXOR(mask),
    )


def may_be_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Prefilter a pair by its bigram sketches, returning false only if the distance must exceed ``max_edits``.

    Each edit removes at most two bigrams and adds at most two, so it flips at most four bits.
    """
    return bit_count(left.bitwiseXOR(right)) <= 4 * max_edits


def is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the number of edits must be from 0 to {MAX_EDITS}")

    def is_within_threshold(prefix_len: Column, suffix_len: Column | int) -> Column:
        substrings = (
            substr(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
            for text in (left, right)
        )
        # Prepend a sentinel so neither array is empty.
        a, b = (split(concat(lit("^"), substring), "") for substring in substrings)
        return (
            bind_once(
                a,
                lambda left_chars: bind_once(
                    b,
                    lambda right_chars: _banded_edit_distance(
                        left_chars, right_chars, max_edits
                    ),
                ),
            )
            <= max_edits
        )

    def compare(prefix_len: Column) -> Column:
        # Dropping equal-length suffixes never increases the distance, and the leading characters rule out most pairs.
        suffix_len = least(length(left), length(right)) - prefix_len - PREFIX_CHARS
        return (
            (suffix_len <= 0) | is_within_threshold(prefix_len, suffix_len)
        ) & is_within_threshold(prefix_len, 0)

    return (F.abs(length(left) - length(right)) <= max_edits) & bind_once(
        common_prefix_length(left, right), compare
    )


def _banded_edit_distance(
    left_chars: Column, right_chars: Column, max_edits: int
) -> Column:
    """Compute edit distance with the banded Myers bit-vector algorithm (Hyyrö 2003), exact up to ``max_edits``.

    Bit t represents the cell t - max_edits rows below the main diagonal of the DP matrix. ``plus`` and ``minus``
    flag vertical deltas of +1 and -1 from the cell above. The distance is tracked along the diagonal ending in the
    last cell. It never decreases along that diagonal, so updates are skipped once it exceeds ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    length_diff = size(left_chars) - size(right_chars)

    def update_state(state: Column, diagonal_zero: Column) -> Column:
        horizontal_plus = state.minus.bitwiseOR(
            bitwise_not(diagonal_zero.bitwiseOR(state.plus))
        )
        horizontal_minus = diagonal_zero.bitwiseAND(state.plus)
        shifted = shiftright(diagonal_zero, 1)
        return struct(
            horizontal_minus.bitwiseOR(bitwise_not(shifted.bitwiseOR(horizontal_plus)))
            .bitwiseAND(band_mask)
            .alias("plus"),
            shifted.bitwiseAND(horizontal_plus).alias("minus"),
            (state.distance + 1 - getbit(diagonal_zero, max_edits + length_diff)).alias(
                "distance"
            ),
        )

    def step(state: Column, index: Column) -> Column:
        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(state.plus) + state.plus).bitwiseXOR(
                state.plus
            )
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(state.minus)
                .bitwiseAND(band_mask)
            )

        match_bits = (
            get(left_chars, index + t - max_edits)
            .eqNullSafe(right_chars[index])
            .cast("int")
            * 2**t
            for t in range(2 * max_edits + 1)
        )
        next_state = bind_once(
            bind_once(sum(match_bits), compute_diagonal_zero),
            lambda bits: update_state(state, bits),
        )
        return when(state.distance > max_edits, state).otherwise(next_state)

    # A diagonal starting to the right of the origin first crosses cells above the matrix, each costing one.
    initial_distance = greatest(length_diff, lit(0)).alias("distance")
    initial_state = struct(
        lit(band_mask >> max_edits << max_edits).alias("plus"),
        lit(0).alias("minus"),
        initial_distance,
    )
    return aggregate(
        sequence(lit(0), size(right_chars) - 1), initial_state, step
    ).distance
