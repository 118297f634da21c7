"""Prefix filtering with token-combination signatures. Similar sets always share a signature.

Implements the partitioned k-wise filter of Wang et al., "Local Similarity Search for Unstructured
Text" (2016). Tokens are sorted by ascending frequency and divided into frequency classes. A
signature is one token of class 1, two of class 2, and so on, so that frequent tokens generate fewer
candidate pairs.

If two sets share no signature, their prefixes share at most k - 1 tokens of class k. Each further
token of that class is then missing from the other set, and is said to *cover* one mismatch. A
prefix is extended until it covers more mismatches than the similarity threshold allows.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from salesprep.llm.shingles import ShingleSet

_SIGNATURE_MASK = (1 << 63) - 1


@dataclass(frozen=True)
class PrefixScheme:
    """A Jaccard threshold and the maximum frequency of each token class except the last."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def signatures(self, shingle_set: ShingleSet) -> dict[int, int]:
        """Return the set's signatures, each mapped to its overlap upper bound (*reach*).

        Sets that overlap in n tokens share a signature whose bound is at least n in both. A set
        with too many tokens unique to it cannot meet the threshold and gets no signatures.
        """
        min_overlap = math.ceil(self.threshold * shingle_set.size)
        if not 0 < min_overlap <= len(shingle_set.shared):
            return {}
        token_classes = (
            np.searchsorted(self.class_limits, shingle_set.frequencies) + 1
        ).tolist()
        bound_by_signature: dict[int, int] = {}
        # A pair uses the partition count of its smaller set, so also cover smaller set sizes.
        size_levels = range(min_overlap.bit_length(), shingle_set.size.bit_length() + 1)
        for partition_count in {self._parts(1 << level - 1) for level in size_levels}:
            # Tokens unique to this set come first in the prefix, and each covers one mismatch.
            overlap_bound = len(shingle_set.shared)
            partitions = defaultdict(list)
            for token, k in zip(shingle_set.shared.tolist(), token_classes):
                k, previous_tokens = (
                    (k, partitions[k, token % partition_count])
                    if partition_count and k > 1
                    else (1, [])
                )
                for combination in combinations(previous_tokens, k - 1):
                    signature = sum(combination, token) & _SIGNATURE_MASK
                    bound_by_signature[signature] = max(
                        overlap_bound, bound_by_signature.get(signature, 0)
                    )
                overlap_bound -= len(previous_tokens) >= k - 1
                previous_tokens.append(token)
                if overlap_bound < min_overlap:
                    break
        return bound_by_signature

    def _parts(self, size: int) -> int:
        """Return the number of partitions per frequent class for sets of at least ``size`` tokens.

        Tokens combine only within a partition, so the signature count is linear rather than
        polynomial in prefix length. However, each partition has k - 1 tokens that cover no
        mismatch. If the set is too small or the threshold too low for that overhead, return 0,
        which makes every token its own signature.
        """
        partition_count = math.ceil((1 - self.threshold) * size / 2) | 1
        overhead_tokens = partition_count * sum(range(len(self.class_limits) + 1))
        return partition_count if overhead_tokens < self.threshold * size else 0
