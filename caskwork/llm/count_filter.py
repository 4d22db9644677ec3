"""Log-frequency Bloom filter (Talbot and Osborne 2007) for approximate counting without storing keys."""

from typing import NamedTuple

import numpy as np

from caskwork.llm.buffers import combine
from caskwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

BITS_PER_ENTRY = 10
BITS_PER_PROBE = 4
MAX_LEVEL = 63


class CountFilter(NamedTuple):
    """Bloom filter that stores each key's *level*, the bit length of its count.

    A key is inserted once per level, and lookups probe successive levels until the first miss. Levels are never
    underestimated; about 2% are overestimated by one. All bits of a probe fall within a single 64-bit cell.
    """

    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountFilter":
        levels = np.frexp(counts)[1]
        count_filter = cls(
            np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, "<u8")
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(count_filter.cells, *count_filter._probe(keys, level))
        return count_filter

    def levels(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            cell_indices, masks = self._probe(keys[active_indices], level)
            active_indices = active_indices[self.cells[cell_indices] & masks == masks]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def _probe(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = combine(combine(keys, np.uint64(level)), keys)
        shifts = np.arange(58, 58 - 6 * BITS_PER_PROBE, -6).astype(np.uint64)[:, None]
        bits = np.uint64(1) << (combine(hashes, keys) >> shifts & np.uint64(63))
        cell_indices = (hashes >> np.uint64(32)) * np.uint64(
            len(self.cells)
        ) >> np.uint64(32)
        return cell_indices.view(np.int64), np.bitwise_or.reduce(bits)


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's range: 0, 1, 2.5, 5.5 and so on."""
    return np.append(0, (3 * 2.0 ** np.arange(MAX_LEVEL) - 1) / 2)[levels]
