"""Keyed, format-preserving permutations of integer ranges and strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

# Small domains need more rounds than the four that suffice for a block cipher.
NUM_ROUNDS = 12


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network using keyed SHAKE-256 (Black and Rogaway, 2002), or its ``inverse``.

    Each domain size and ``tweak`` selects a separate permutation. Every permutation is a single
    cycle, so it has no fixed points unless the domain has only one value.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Map ``value`` in ``[0, size)`` to the next in a keyed cycle (previous if ``inverse``)."""
        context = hashlib.shake_256(hashlib.sha256(self.key).digest())
        context.update(f"{tweak}/{size:x}".encode())
        position = _encipher(context, value, size, backwards=False)
        step = -1 if self.inverse else 1
        return _encipher(context, (position + step) % size, size, backwards=True)

    def permute_each(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``symbols`` as one mixed-radix integer, preserving each position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _encipher(context, value: int, size: int, backwards: bool) -> int:
    """Apply the network on the smallest square domain covering ``size``, with cycle walking."""
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_idx: int, half: int) -> int:
        state = context.copy()
        state.update(f"/{round_idx}/{half:x}".encode())
        return int.from_bytes(state.digest(modulus.bit_length() // 8 + 9), "big")

    while True:
        left, right = divmod(value, modulus)
        if backwards:
            for round_idx in reversed(range(NUM_ROUNDS)):
                left, right = (right - round_function(round_idx, left)) % modulus, left
        else:
            for round_idx in range(NUM_ROUNDS):
                left, right = right, (left + round_function(round_idx, right)) % modulus
        value = left * modulus + right
        if value < size:
            return value
