"""Keyed permutations of an integer range, using a Feistel network with cycle walking (Black and Rogaway 2002)."""

import hashlib
import hmac
from collections.abc import Callable
from dataclasses import dataclass, field
from math import isqrt

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by the key, tweak and domain size. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self):
        if len(self.key) < 16:
            raise ValueError("A key needs at least 16 bytes")

    def permute(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute a valid ``value`` below ``domain_size``, cycle walking until the result is in range and valid."""
        modulus = isqrt(domain_size - 1) + 1
        subkey = hmac.digest(self.key, f"{tweak}:{domain_size:x}".encode(), "sha256")
        n_bytes = modulus.bit_length() // 8 + 9

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(
                    subkey + bytes([round_idx]) + half.to_bytes(n_bytes)
                ).digest(n_bytes)
            )

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(_ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size and is_valid(value):
                return value
