"""Size-bounded memoization caches for the inner loops of a task."""

from __future__ import annotations

from collections.abc import Callable, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate overhead of a dictionary entry with two small objects, excluding the key's characters.
_ENTRY_BYTES = 160


class MemoCache(dict):
    """Memoize `compute(key)` as `cache[key]`. A hit costs one dictionary lookup; the cache is cleared when full."""

    def __init__(self, compute: Callable, max_bytes: int = 80 << 20):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._n_bytes = 0

    def __missing__(self, key: Sized):
        if self._n_bytes > self._max_bytes:
            self.clear()
            self._n_bytes = 0
        self._n_bytes += _ENTRY_BYTES + 2 * len(key)
        value = self[key] = self._compute(key)
        return value


class BatchMemoCache:
    """A vectorized `MemoCache` from strings or bytes to bytes. Each call looks up or computes an array of distinct keys.

    Entries are stored in Arrow arrays, which use a fifth of the memory of a dictionary. When full, the cache evicts
    the least frequently used half.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 20 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self.keys = self._values = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def __call__(self, keys: pa.Array) -> pa.Array:
        binary_keys = keys.cast(pa.large_binary())
        batch_indices = pc.index_in(self.keys, binary_keys).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[batch_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self.keys) + np.arange(len(misses))
            self._values = pa.concat_arrays(
                [self._values, self._compute(keys.take(misses))]
            )
            self.keys = pa.concat_arrays([self.keys, binary_keys.take(misses)])
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        values = self._values.take(cache_indices)
        while self.keys.nbytes + self._values.nbytes > self._max_bytes:
            most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self.keys, self._values, self._uses = (
                self.keys.take(most_used),
                self._values.take(most_used),
                self._uses[most_used] // 2,
            )
        return values
