import hashlib
import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken

from salesprep.llm import bpe, queries
from salesprep.llm.bpe import Vocabulary, decode_tokens, encode_texts
from salesprep.llm.pieces import SPLIT_PATTERN, split_pieces
from salesprep.sources.inline import inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    by_id,
    read_rows,
    make_texts_df,
    with_conflicting_columns,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def generate_random_texts(
    count, fragments=(*"'' \n\t\xa0\x1c\x85stremvld1²é抹🍰.", "'ll", "'re", "  ")
):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def expected_token_ids(vocabulary, texts):
    encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [encoder.encode_ordinary(text) for text in texts]


def test_split_pieces_matches_regex_findall():
    texts = generate_random_texts(20_000)
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert split_pieces(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(name):
    vocabulary = Vocabulary.load(name)
    characters = (
        chr(code_point)
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = generate_random_texts(3000) + [f"a{c}'s 1{c} \n\n{c}" for c in characters]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_token_ids(
        vocabulary, texts
    )


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_random_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(25)})
    rng.shuffle(tokens)
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {t: rank for rank, t in enumerate(tokens, 256)}, r"[ab]+|\s"
    )
    texts = generate_random_texts(300, ("a", "b", "aa", "ab", "bbb", " "))

    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_token_ids(
        vocabulary, texts
    )


def test_pair_cache_collisions_do_not_affect_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_PAIR_SLOTS", 7)
    texts = generate_random_texts(300)

    encoded = Vocabulary(vocabulary.ranks).encode(pa.array(texts))

    assert encoded.to_pylist() == expected_token_ids(vocabulary, texts)


def test_pair_lookups_scale_linearly_with_piece_length(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 5000)
    encoder = bpe._BacktrackingEncoder(vocabulary.ranks)
    lookup_counts = []

    class LookupCounter(dict):
        def __missing__(self, pair, cache=encoder._compatible):
            lookup_counts[-1] += 1
            return cache[pair]

    encoder._compatible = LookupCounter()
    for repeats in (1000, 10_000):
        lookup_counts.append(0)
        encoder.encode("=" * repeats + "-=" * repeats)
    assert lookup_counts[1] < 11 * lookup_counts[0]


def test_edge_case_and_very_long_texts_round_trip(spark, vocabulary):
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, VERY_LONG_TEXT]]
    docs = with_conflicting_columns(
        make_texts_df(spark, [*EDGE_CASE_TEXTS, VERY_LONG_TEXT]), "token_ids", "decoded"
    )

    rows = by_id(decode_tokens(encode_texts(docs, vocabulary), vocabulary))

    assert [row.token_ids for row in rows] == expected_token_ids(vocabulary, texts)
    assert [bytes(row.decoded).decode() for row in rows] == texts
    assert {(row.Fields, row["a.b"]) for row in rows} == {("mine", "mine")}


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [50256]]
    tokens_df = inline_table(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = [row.decoded for row in by_id(decode_tokens(tokens_df, vocabulary))]
    assert decoded == [b"ab", b"", None, None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        Vocabulary({b"a": 0})


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample, public_encoder):
    def build_expected_row(doc):
        token_ids = public_encoder.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = queries.encode_and_decode(spark, str(sample))
    assert by_id(result_df) == sorted(
        map(build_expected_row, read_rows(sample, "documents"))
    )
