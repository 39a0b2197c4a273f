"""Per-task computation for the near-duplicate embedding search.

A *tile* compares two chunks of a bucket, or one chunk with itself. Its size is bounded, and its
pairs exist only as matrices inside the task: the output has at most one row per vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eventmart.llm import binary_codes
from eventmart.llm.binary_codes import SIDES
from eventmart.llm.groups import UnionFind

CODES_SCHEMA = ", ".join(
    f"{side}_code array<long>, {side}_factor float" for side in SIDES
)
EDGES_SCHEMA = "node long, n_links long, root long"

_VALUES_PER_BLOCK = 2**18


def codes_of(vectors: pa.ListArray) -> pa.StructArray:
    """Return both sides' codes and correction factors for finite, nonzero vectors of any length."""
    lengths = vectors.value_lengths().to_numpy()
    batches = []
    for length in np.unique(lengths):
        scaled, norms = _rescale_vectors(vectors.filter(lengths == length))
        fields = {}
        for side in SIDES:
            codes, factors = binary_codes.quantize(scaled / norms[:, None], side)
            offsets = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
            fields[f"{side}_code"] = pa.ListArray.from_arrays(offsets, codes.ravel())
            fields[f"{side}_factor"] = factors
        batches.append(pa.StructArray.from_arrays(fields.values(), list(fields)))
    return pa.concat_arrays(batches).take(
        np.argsort(np.argsort(lengths, kind="stable"))
    )


@dataclass(frozen=True)
class TileSearch:
    """Finds the pairs in a tile whose cosine similarity is at least ``threshold``.

    Attributes:
        deviations: The width of the confidence bound, in standard deviations of an estimate.
        masks: The bitmask that selects each band's code bits.
    """

    threshold: float
    deviations: float
    masks: np.ndarray

    def undecided_rows(self, tile: pa.Table) -> pa.Table:
        """Return the rows in candidate pairs, i.e. pairs that the binary codes cannot rule out."""
        return tile.take(np.union1d(*self._undecided_pairs(tile)))

    def links(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact cosine similarity. Requires ``vector`` and ``copies``.

        Returns each matched ``node`` with its edge count and its component's ``root`` in this tile.
        """
        left, right = self._undecided_pairs(tile)
        is_match = (
            _cosine_similarities(
                *_rescale_vectors(tile["vector"].combine_chunks()), left, right
            )
            >= self.threshold
        )
        left, right = left[is_match], right[is_match]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find = UnionFind(len(nodes))
        union_find.join(left, right)
        edges = pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[union_find.roots]}
        )
        return edges.filter(n_links > 0)

    def _undecided_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the candidate pairs that no other tile will count."""
        band = tile["band"][0].as_py()
        dimensions = tile["dimensions"][0].as_py()
        nodes, cliques, chunks = (
            tile[name].to_numpy() for name in ("node", "clique", "chunk")
        )
        codes = {
            side: _to_matrix(tile[f"{side}_code"].combine_chunks()) for side in SIDES
        }
        side_indices, estimates = [], []
        for side in SIDES:
            indices = np.flatnonzero(chunks == tile[f"{side}_chunk"][0].as_py())
            quantized = codes[side][indices], tile[f"{side}_factor"].to_numpy()[indices]
            side_indices.append(indices)
            estimates.append(binary_codes.reconstruct(*quantized, dimensions, side))
        is_candidate = binary_codes.may_reach_threshold(
            *estimates, self.threshold, self.deviations
        )
        left, right = (
            indices[pos] for indices, pos in zip(side_indices, np.nonzero(is_candidate))
        )

        is_canonical = (chunks[left] != chunks[right]) | (nodes[left] < nodes[right])
        should_compare = is_canonical & (cliques[left] != cliques[right])
        left = left[should_compare]
        right = right[should_compare]
        # Deduplicate across bands: a pair belongs to the first band in which it collides.
        band_codes = codes["left"][:, : self.masks.shape[1]]
        for mask in self.masks[: band if len(left) else 0]:
            is_new = ((band_codes[left] ^ band_codes[right]) & mask).any(axis=1)
            left, right = left[is_new], right[is_new]
        return left, right


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Power-of-two scaling loses no precision."""
    matrix = _to_matrix(vectors).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1)


def _cosine_similarities(
    vectors: np.ndarray, norms: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(left))
    block_size = max(1, _VALUES_PER_BLOCK // vectors.shape[1])
    for start in range(0, len(left), block_size):
        block = slice(start, start + block_size)
        dot_products[block] = np.einsum(
            "ij,ij->i", vectors[left[block]], vectors[right[block]]
        )
    return dot_products / (norms[left] * norms[right])
