"""A keyed permutation of short symbol sequences, implemented as a column expression.

This is a Feistel network with symbol-wise addition. Its two halves are the symbols at even and odd
indices; each round shifts one half by amounts derived from the key and the other half. Every round
is invertible, so distinct inputs never collide, regardless of the radix at each index.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from placetally.llm.columns import let

ROUNDS = 10


def derive_subkey(key: str, purpose: str) -> str:
    """Derive an independent subkey for ``purpose``. Only subkeys appear in query plans."""
    return hmac.new(key.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def permute(
    symbols: Column, radices: Column, key: str, inverse: bool = False
) -> Column:
    """Permute arrays of integers whose element ``i`` lies in ``range(radices[i])``."""
    round_order = list(range(ROUNDS))[:: -1 if inverse else 1]

    def apply_network(radices: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_active(index: Column) -> Column:
                return (index + round_number) % 2 == 0

            def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
                shift = pmod(xxhash64(digest, index), radices[index]).cast("int")
                shifted = pmod(
                    symbol - shift if inverse else symbol + shift, radices[index]
                )
                return when(is_active(index), shifted).otherwise(symbol)

            fixed_half = F.filter(state, lambda _, index: ~is_active(index))
            message = concat(array(round_number), radices, fixed_half).cast(
                "array<string>"
            )
            return let(
                sha2(concat_ws(",", lit(key), message), 256),
                lambda digest: transform(
                    state, lambda s, index: shift_symbol(digest, s, index)
                ),
            )

        return aggregate(lit(round_order), symbols.cast("array<int>"), apply_round)

    return let(radices.cast("array<int>"), apply_network)
