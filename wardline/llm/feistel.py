"""A keyed permutation of mixed-radix numbers, as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from wardline.functions.binding import let

_ROUNDS = 10
_SHIFT_DIGITS = 14


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed, format-preserving bijection to an array of digits, each less than its radix.

    Uses a Feistel network whose halves are the even and odd positions. Each round shifts every digit of one half,
    modulo its radix, by a truncated SHA-256 of the key and the other half. The output always fits the format, so no
    cycle walking is needed, and the length is not limited by any integer type.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_digits(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                digest = sha2(concat_ws("|", seed, position), 256)
                shift = conv(substring(digest, 1, _SHIFT_DIGITS), 16, 10).cast("long")
                shifted_digit = pmod(
                    digit - shift if inverse else digit + shift, radices[position]
                ).cast("int")
                return when((position + round_index) % 2 == 0, shifted_digit).otherwise(
                    digit
                )

            return transform(state, shift_digit)

        fixed_half = F.filter(
            state, lambda _, position: (position + round_index) % 2 == 1
        )
        return let(
            concat_ws(
                "|", key, round_index, radices.cast("string"), fixed_half.cast("string")
            ),
            shift_digits,
        )

    round_indices = list(range(_ROUNDS))
    return aggregate(
        lit(round_indices[::-1] if inverse else round_indices),
        digits.cast("array<int>"),
        apply_round,
    )
