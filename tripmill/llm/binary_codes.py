"""Binary quantization of vectors to 64-bit codes, and multi-index hashing for Hamming radius search."""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, comb, log2

import numpy as np

CODE_BITS = 64


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes unit vectors as binary codes. Each bit indicates a side of a learned hyperplane through ``centre``."""

    centre: np.ndarray
    projection: np.ndarray

    def __call__(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits((unit_vectors - self.centre) @ self.projection > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


def fit_quantizer(
    unit_vectors: np.ndarray, num_iterations: int = 30
) -> BinaryQuantizer:
    """Fit by iterative quantization (Gong and Lazebnik, 2011): rotate the PCA axes to minimize quantization error."""
    centre = unit_vectors.mean(axis=0)
    principal_axes = np.linalg.eigh(
        (unit_vectors - centre).T @ (unit_vectors - centre)
    )[1][:, -CODE_BITS:]
    projected = (unit_vectors - centre) @ principal_axes
    target = np.random.default_rng(0).normal(size=(principal_axes.shape[1], CODE_BITS))
    for _ in range(num_iterations):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = projected.T @ np.sign(projected @ rotation)
    return BinaryQuantizer(centre, principal_axes @ rotation)


class MultiIndexHashTables:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012), with one hash table per code substring.

    For n codes, each substring has about log2(n) bits, giving roughly one code per bucket.
    """

    def __init__(self, codes: np.ndarray):
        num_tables = ceil(CODE_BITS / max(log2(len(codes) + 1), 4))
        self._tables = []
        for start_bit, end_bit in pairwise(
            CODE_BITS * i // num_tables for i in range(num_tables + 1)
        ):
            key_space = np.arange(1 << (end_bit - start_bit))
            keys = (codes >> start_bit).astype(np.int64) & key_space[-1]
            row_ids = np.argsort(keys)
            bucket_offsets = np.searchsorted(
                keys[row_ids], np.arange(len(key_space) + 1)
            )
            masks = np.argsort(np.bitwise_count(key_space), kind="stable")
            self._tables.append(
                (
                    start_bit,
                    end_bit - start_bit,
                    masks,
                    bucket_offsets,
                    row_ids,
                    codes[row_ids],
                )
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``code``.

        A budget of ``radius + 1`` bits is split across the tables, and each is probed at distances below its budget.
        By the pigeonhole principle, a code that matches in no table differs in more than ``radius`` bits.
        """
        matches = []
        for i, (start_bit, width, masks, bucket_offsets, row_ids, codes) in enumerate(
            self._tables
        ):
            bit_budget = (radius + 1 + i) // len(self._tables)
            probes = masks[: sum(comb(width, k) for k in range(bit_budget))] ^ (
                int(code) >> start_bit
            ) % len(masks)
            starts = bucket_offsets[probes]
            sizes = bucket_offsets[probes + 1] - starts
            candidate_indices = np.repeat(
                starts - sizes.cumsum() + sizes, sizes
            ) + np.arange(sizes.sum())
            matches.append(
                row_ids[
                    candidate_indices[
                        np.bitwise_count(codes[candidate_indices] ^ code) <= radius
                    ]
                ]
            )
        matches = np.sort(np.concatenate(matches))
        return matches[np.diff(matches, prepend=-1) > 0]
