"""A keyed permutation of mixed-radix digit vectors, as a column expression.

The digits at even and odd indices form the two halves of an alternating Feistel network. Each round
shifts one half, digit by digit, by a keyed hash of the other. Every round is invertible, so distinct
inputs never map to the same output. This is not a certified cipher such as FF1, and formats with a
small domain are vulnerable to enumeration.
"""

from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
)

from touchline.llm.corpus import let

NUM_ROUNDS = 10
# The round message grows with the vector and is hashed for every digit. Above this many digits, the
# message is hashed once and replaced by its digest, keeping the runtime linear in the vector length.
MAX_SHORT_VECTOR_LENGTH = 256


def permute(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Permute the vector `digits`, each below its radix; `tweak` varies the permutation."""
    key_digest = lit(sha256(key.encode()).hexdigest())
    rounds, sign = (range(NUM_ROUNDS)[::-1], -1) if inverse else (range(NUM_ROUNDS), 1)

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
        parts = (key_digest, tweak, radices, round_index, fixed_half)
        round_message = concat_ws("|", *(part.cast("string") for part in parts))

        def shift_digit(message: Column, digit: Column, i: Column) -> Column:
            shift_hex = sha2(concat_ws("|", message, i.cast("string")), 256).substr(
                1, 15
            )
            shifted = pmod(
                digit + sign * conv(shift_hex, 16, 10).cast("long"), radices[i]
            )
            return when((i + round_index) % 2 == 0, shifted.cast("int")).otherwise(
                digit
            )

        return let(
            when(
                size(state) > MAX_SHORT_VECTOR_LENGTH, sha2(round_message, 256)
            ).otherwise(round_message),
            lambda message: transform(
                state, lambda digit, i: shift_digit(message, digit, i)
            ),
        )

    return aggregate(lit(list(rounds)), digits.cast("array<int>"), apply_round)
