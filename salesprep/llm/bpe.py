"""Linear-time byte-level BPE encoding and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
running BPE on the pair's bytes alone gives the same two tokens. The encoder therefore greedily
takes the longest token compatible with the previous one, and backtracks when there is none. Each
prefix has exactly one such sequence, so no position is visited twice.
"""

import base64
import os
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from math import inf
from sys import getsizeof

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from salesprep.llm.arrays import segment_offsets
from salesprep.llm.per_text import annotate
from salesprep.llm.pieces import SPLIT_PATTERN, split_pieces
from salesprep.shipping import distribute_library

# Memory limit for each cache in a Python worker, and the dict overhead per entry.
_MEMO_BYTES = 64 << 20
_ENTRY_BYTES = 56

# Size of the token pair cache. It is prime so that pairs sharing a token do not collide.
_PAIR_SLOTS = 2_097_143

_OUTPUT_TYPES = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}


class _BoundedCache(dict):
    """A memoization cache that is cleared when it exceeds its memory limit."""

    def __init__(self, function: Callable) -> None:
        self._function, self._bytes = function, 0

    def __missing__(self, key: object) -> object:
        if self._bytes > _MEMO_BYTES:
            self.clear()
            self._bytes = 0
        result = self[key] = self._function(key)
        self._bytes += _ENTRY_BYTES + getsizeof(key) + getsizeof(result)
        return result


class _TokenPairCache:
    """A fixed-size, direct-mapped cache of boolean results for token pairs.

    Each entry takes 8 bytes, versus over 100 in a dict. A collision evicts the existing entry.
    """

    def __init__(self, predicate: Callable[[int], bool]) -> None:
        self._predicate = predicate
        self._slots = array("q", [-1]) * _PAIR_SLOTS

    def __getitem__(self, pair: int) -> bool:
        slot = pair % _PAIR_SLOTS
        entry = self._slots[slot]
        if entry >> 1 != pair:
            entry = self._slots[slot] = pair << 1 | self._predicate(pair)
        return entry & 1 == 1


class Vocabulary:
    """BPE token ranks and a pre-tokenization pattern. Rank is both token id and merge order."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Vocabulary":
        """Load one base64 token and rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as vocab_file:
            entries = filter(None, map(bytes.split, vocab_file))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self) -> tuple:
        """Pickle only the ranks and pattern. Each worker builds its own automaton and caches."""
        return Vocabulary, (self.ranks, self.pattern)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id; null for unassigned ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special token strings are treated as ordinary text."""
        pieces = split_pieces(texts, self.pattern)
        distinct = pieces.values.dictionary_encode()
        packed = list(map(self._pieces.__getitem__, np.asarray(distinct.dictionary)))
        offsets = segment_offsets(np.fromiter(map(len, packed), np.int64)) // 4
        ids = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
        by_piece = ids.take(distinct.indices)
        return pa.ListArray.from_arrays(
            by_piece.offsets.take(pieces.offsets), by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes; null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = segment_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    @cached_property
    def _pieces(self) -> _BoundedCache:
        return _BoundedCache(_BacktrackingEncoder(self.ranks).encode)


class _BacktrackingEncoder:
    """Encodes one pre-tokenized piece. Bytes are stored as Latin-1 as the automaton needs str."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._rank = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._text = {rank: token for token, rank in self._rank.items()}
        self._longest, self._id_count = max(map(len, ranks)), max(self._text) + 1
        self._merges = _BoundedCache(self._merges_of)
        self._compatible = _TokenPairCache(self._is_compatible)

        # Each trie node stores the tokens along its path as (id, length) pairs, longest first.
        self._automaton = ahocorasick.Automaton()
        prefixes = {
            token[:end] for token in self._rank for end in range(1, len(token) + 1)
        }
        for prefix in sorted(prefixes, key=len):
            exact_match = (
                ((self._rank[prefix], len(prefix)),) if prefix in self._rank else ()
            )
            self._automaton.add_word(
                prefix, exact_match + self._automaton.get(prefix[:-1], ())
            )

    def encode(self, piece: str) -> bytes:
        """Return the token ids of a piece, packed as 32-bit integers."""
        data = piece.encode().decode("latin-1")
        automaton = self._automaton
        compatible = self._compatible
        id_count = self._id_count
        ids, backtrack_stack, position = [], [], 0
        while position < len(data):
            lookahead = data[position : position + self._longest]
            candidates = iter(
                automaton.get(lookahead[: automaton.longest_prefix(lookahead)])
            )
            while candidates:
                for token, length in candidates:
                    if not ids or compatible[ids[-1] * id_count + token]:
                        ids.append(token)
                        backtrack_stack.append((position, candidates))
                        position, candidates = position + length, None
                        break
                else:
                    ids.pop()
                    position, candidates = backtrack_stack.pop()
        return array("i", ids).tobytes()

    def _is_compatible(self, pair: int) -> bool:
        """Replay the merges of two adjacent tokens and check that none crosses their boundary."""
        left, right = divmod(pair, self._id_count)
        left_merges = self._merges[left]
        right_merges = self._merges[right]
        if not left_merges or not right_merges:
            return False
        left_index = right_index = 0
        while True:
            left_rank, _, left_suffix = left_merges[left_index]
            right_rank, right_prefix, _ = right_merges[right_index]
            boundary_rank = self._rank.get(left_suffix + right_prefix, inf)
            # Rank ties are broken in favour of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_index += 1
            elif left_rank < inf:
                left_index += 1
            else:
                return True

    def _merges_of(self, token: int) -> list[tuple[float, str, str]]:
        """Return the merge steps that build a token, as (next merge rank, first part, last part).

        The list is empty for a token unreachable by merges, which can only match a whole piece.
        """
        parts, steps = list(self._text[token]), []
        while True:
            pair_ranks = [
                self._rank.get(first + second, inf) for first, second in pairwise(parts)
            ]
            min_rank = min(pair_ranks, default=inf)
            steps.append((min_rank, parts[0], parts[-1]))
            if min_rank == inf:
                return steps if len(parts) == 1 else []
            index = pair_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("n_tokens", "token_ids"),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text and add the columns listed in ``outputs``.

    Supported outputs are ``n_tokens``, ``token_ids`` (an array), ``packed_ids`` (the same ids as
    little-endian 32-bit integers) and ``decoded`` (the ids decoded back to bytes).

    Null or empty text has no tokens. Texts and pieces are never truncated. Output columns overwrite
    existing columns of the same name; other columns and duplicate rows are preserved. Empty input
    produces empty output.
    """

    def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        converters = {
            "n_tokens": pc.list_value_length,
            "token_ids": lambda ids: ids,
            "packed_ids": lambda ids: [
                row.astype("<u4").tobytes() for row in np.asarray(ids)
            ],
            "decoded": vocabulary.decode,
        }
        return [converters[name](ids) for name in outputs]

    schema = ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)
    return annotate(docs, vocabulary, encode_batch, schema, text_column)


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into ``decoded``, a binary column since partial text may be invalid UTF-8.

    The result is null if the list is null or contains a null or unknown id. An existing ``decoded``
    column is overwritten; other columns and duplicate rows are preserved.
    """
    distribute_library(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_vocabulary.value.decode, batches)

    return docs.withColumn("decoded", decode(ids_column))
