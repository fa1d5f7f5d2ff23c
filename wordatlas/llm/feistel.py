"""Keyed permutations of finite domains (Black and Rogaway, 2002), as Spark expressions."""

import hashlib
import string
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    pmod,
    sha2,
    shiftright,
    struct,
    translate,
    when,
)

from wordatlas.functions.arrays import long_array
from wordatlas.llm.columns import let

_ROUNDS = 10
_CONV_DIGITS = string.digits + string.ascii_uppercase


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network whose round function is SHA-256 of the key, a tweak and the other half.

    Different tweaks give unrelated permutations. Set ``inverse`` to decrypt.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if not self.key:
            raise ValueError("the key must not be empty")

    def permute(
        self,
        left: Column,
        right: Column,
        left_size: Column,
        right_size: Column,
        tweak: Column,
    ) -> Column:
        """Permute a pair of integers within ``[0, left_size) x [0, right_size)``.

        The new pair is in the ``left`` and ``right`` fields of the returned struct.
        """
        key_digest = lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds, sign = (
            (range(_ROUNDS)[::-1], -1) if self.inverse else (range(_ROUNDS), 1)
        )

        def apply_round(state: Column, round_index: Column) -> Column:
            updates_left = round_index % 2 == 0
            other_half = when(updates_left, state.right).otherwise(state.left)
            digest = sha2(
                concat_ws(":", key_digest, round_index, other_half, state.tweak), 256
            )
            offset = sign * conv(F.left(digest, lit(15)), 16, 10).cast("bigint")
            left = state.withField("left", pmod(state.left + offset, state.left_size))
            right = state.withField(
                "right", pmod(state.right + offset, state.right_size)
            )
            return when(updates_left, left).otherwise(right)

        domain_tweak = concat_ws(":", tweak, left_size, right_size)
        initial_state = struct(left, right, left_size, right_size, domain_tweak).cast(
            "struct<left: long, right: long, left_size: long, right_size: long, tweak: string>"
        )
        return aggregate(long_array(rounds), initial_state, apply_round)

    def permute_number(
        self, number: Column, high: int, low: int, tweak: Column
    ) -> Column:
        """Permute an integer within ``[0, high * low)``."""
        left = call_function("div", number.cast("bigint"), lit(low))
        pair = self.permute(left, number % low, lit(high), lit(low), tweak)
        return let(pair, lambda halves: halves.left * low + halves.right)

    def permute_symbols(
        self, symbols: Column, tweak: Column, alphabet: str = string.digits
    ) -> Column:
        """Apply format-preserving encryption to a string of up to 36 digits or 24 letters.

        The result has the same length and alphabet as the input.
        """
        base = len(alphabet)
        digits = _CONV_DIGITS[: len(alphabet)]
        powers = long_array(base**n for n in range(61) if base**n <= 2**60)

        def parse_half(half: Column) -> Column:
            return conv(concat(lit("0"), half), base, 10)

        def format_half(value: Column, length: Column) -> Column:
            return lpad(conv(value.cast("string"), 10, base), length, lit("0"))

        def permute_digits(text: Column) -> Column:
            lengths = shiftright(F.length(text), 1), shiftright(F.length(text) + 1, 1)
            halves = parse_half(F.left(text, lengths[0])), parse_half(
                F.right(text, lengths[1])
            )
            pair = self.permute(
                *halves, *(get(powers, length) for length in lengths), tweak
            )
            left_len, right_len = lengths
            return let(
                pair,
                lambda p: concat(
                    format_half(p.left, left_len), format_half(p.right, right_len)
                ),
            )

        return translate(
            let(translate(symbols, alphabet, digits), permute_digits), digits, alphabet
        )
