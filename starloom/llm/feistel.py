"""Keyed permutations over integer domains of arbitrary size.

A Feistel network permutes the smallest perfect-square domain that contains the target domain, and
cycle walking reapplies it until the result is in range (Black and Rogaway, "Ciphers with arbitrary
finite domains", 2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

_ROUNDS = 10


class FeistelCipher:
    """A permutation determined by a secret `key`, tweak and domain size; `inverse` decrypts."""

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("pseudonyms need a key")
        self._key = hashlib.sha256(key.encode()).digest()
        self._inverse = inverse

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute an integer within the range [0, `size`)."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}:{size}:".encode())

        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d:%d" % (round_idx, half))
            # Extra digest bytes make the modulo bias negligible.
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(_ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def fields(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Permute a record as one mixed-radix integer; `domains` lists each field's valid values."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, idx = divmod(rank, len(domain))
            permuted.append(domain[idx])
        return permuted[::-1]
