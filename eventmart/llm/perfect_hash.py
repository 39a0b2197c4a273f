"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from array import array
from collections.abc import Iterable
from itertools import count

from xxhash import xxh3_64_intdigest


class MinimalPerfectHash:
    """Maps n distinct byte strings to unique slots from 0 to n - 1 without storing the keys.

    A first hash assigns keys to buckets. Each bucket, largest first, gets a seed for a second hash
    that maps its keys to free slots. A single-key bucket stores its slot directly.
    """

    def __init__(self, keys: Iterable[bytes]):
        distinct_keys = set(keys)
        self._size = max(1, len(distinct_keys))
        buckets: list[list[bytes]] = [[] for _ in range(self._size)]
        for key in distinct_keys:
            buckets[xxh3_64_intdigest(key) % self._size].append(key)

        # One entry per bucket: a seed, or the bitwise complement of a slot.
        self._displacements = array("i", [0]) * self._size
        free_slots = set(range(self._size))
        for bucket, bucket_keys in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(bucket_keys) > 1:
                self._displacements[bucket] = self._place(bucket_keys, free_slots)
            elif bucket_keys:
                self._displacements[bucket] = ~free_slots.pop()

    def slot(self, key: bytes) -> int:
        """Return a key's slot. Unknown keys also map to a slot, so callers must verify a match."""
        displacement = self._displacements[xxh3_64_intdigest(key) % self._size]
        if displacement < 0:
            return ~displacement
        return xxh3_64_intdigest(key, displacement) % self._size

    def _place(self, keys: list[bytes], free_slots: set[int]) -> int:
        """Find a seed that maps the keys to distinct free slots, and reserve those slots."""
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in keys}
            if len(slots) == len(keys) and slots <= free_slots:
                free_slots -= slots
                return seed
