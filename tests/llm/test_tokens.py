"""Compare token counts and alignments with the tokenizer libraries' output for whole texts."""

import json
import random
from base64 import b32encode
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from cohortlens.llm.alignment import (
    Aligner,
    align_tokens,
    count_links,
    score_links,
    with_group_ids,
)
from cohortlens.llm.encoders import TokenizerFile
from cohortlens.llm.memo import BatchMemoizer
from cohortlens.llm.pieces import (
    LONG_RUN_BYTES,
    TokenBoundaries,
    to_byte_arrays,
    find_unmergeable_byte_pairs,
    split,
)
from cohortlens.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    document_token_counts,
    read_table,
    token_alignments,
)
from cohortlens.llm.token_counts import count_tokens
from cohortlens.operators.placement import BROADCAST_SETTING
from cohortlens.session import PARTITIONS_SETTING, temporary_settings
from tests.llm.corpus import documents, get_physical_plan, words, write_corpus

WORD_TOKENIZER = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\r\n\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000\u2581\0",
    *"aZ7.,!\"')/:é😀你\u0301\ufffd",
    *[
        "  ",
        "the",
        " the",
        "'s",
        "'ll",
        "...",
        "\r\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ],
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    max_size=5,
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "a\u2581b",
    "<|endoftext|> <s>",
    "😀 你好",
    "x" * 30_000,
    " " * 5000,
    "tie",
    "tie",
]


@cache
def library(name, plain_specials=False):
    content = TokenizerFile.read(name).content
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=content)
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


@cache
def encoder(name, plain_specials=False):
    return TokenizerFile.read(name).load(plain_specials)


@cache
def byte_meanings():
    """Map the ByteLevel alphabet to bytes. Placeholders for non-printable bytes sort last, in byte order."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    return dict(zip(alphabet, [*printable, *sorted(set(range(256)) - set(printable))]))


def reference_token_ids(name, text):
    if name.endswith(".model"):
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def plain_groups(text):
    """Compute reference alignment groups from both full token sequences, without using anchors."""
    if not text:
        return []
    a_encoding = library(BYTE_TOKENIZER, True).encode(
        f" {text}", add_special_tokens=False
    )
    b_tokenizer = library(PIECE_TOKENIZER)
    b_ids = b_tokenizer.encode(text)
    a_bytes = [bytes(map(byte_meanings().get, token)) for token in a_encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (
        dict(zip(accumulate(map(len, raw)), ids))
        for raw, ids in ((a_bytes, a_encoding.ids), (b_bytes, b_ids))
    )
    groups = [([], [])]
    for end in sorted({*a_ends, *b_ends}):
        for side, ends in zip(groups[-1], (a_ends, b_ends)):
            side += [ends[end]] if end in ends else []
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


@pytest.fixture(scope="module")
def corpus(spark, data_dir, tmp_path_factory):
    texts = [
        row.text
        for row in read_table(spark, str(data_dir / "sf0.001"), "documents").collect()
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(words(random.Random(0), 50_000))]
    return (
        write_corpus(tmp_path_factory.mktemp("tokens"), documents=enumerate(texts)),
        texts,
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER])
@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.sampled_from([3, 16, 1000]))
def test_splitting_at_safe_boundaries_preserves_tokens(name, texts, chunk_bytes):
    expected = [reference_token_ids(name, text) for text in texts]
    batch = pa.array(texts, pa.string())
    assert encoder(name).lengths(batch, chunk_bytes).tolist() == list(
        map(len, expected)
    )
    assert encoder(name).ids(batch, chunk_bytes).to_arrow().to_pylist() == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PIECE_TOKENIZER])
@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, *"revlsのーンは的一ов=-_+"])
        | st.characters(codec="utf-8")
    ).map("".join)
)
def test_splitting_at_every_unmergeable_pair_preserves_tokens(name, text):
    assert encoder(name).ids(
        pa.array([text]), stretch=1
    ).values.tolist() == reference_token_ids(name, text)


@pytest.mark.parametrize("script", ["han", "kana", "encoded"])
def test_long_text_without_whitespace_is_tokenized_in_small_pieces(script):
    rng = random.Random(1)
    text = {
        "han": "".join(
            map(chr, rng.choices([*range(0x4E00, 0x5200), ord("。")], k=30_000))
        ),
        "kana": "".join(map(chr, rng.choices(range(0x3041, 0x30FD), k=30_000))),
        "encoded": b32encode(rng.randbytes(50_000)).decode(),
    }[script]
    for name in (BYTE_TOKENIZER, PIECE_TOKENIZER):
        chunks = split(
            to_byte_arrays(pa.array([text])), encoder(name).boundaries, 20_000
        )
        assert (
            max(to_byte_arrays(pieces).lengths.max() for pieces, _ in chunks)
            < 2 * LONG_RUN_BYTES
        )
        assert encoder(name).lengths(pa.array([text]), 20_000).tolist() == [
            len(reference_token_ids(name, text))
        ]
    assert aligner(5).align(pa.array([text]))["groups"].to_pylist() == [
        written(plain_groups(text))
    ]


def test_unmergeable_pairs_are_character_boundaries_unspanned_by_a_complete_vocabulary():
    vocabulary = [*(bytes([byte]) for byte in range(256)), b"abc"]
    unmergeable = find_unmergeable_byte_pairs(pa.array(vocabulary))
    assert [unmergeable[*pair.encode()] for pair in ("ab", "bc", "ba", "ac", "é")] == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert find_unmergeable_byte_pairs(pa.array(vocabulary[1:])) is None


def test_long_text_is_split_into_chunks_of_similar_byte_size():
    texts = ["one", "two words, " * 1000, None, "x" * 700]
    chunks = [
        pieces.to_pylist()
        for pieces, _ in split(
            to_byte_arrays(pa.array(texts)), TokenBoundaries(" ", ","), 500
        )
    ]
    assert "".join(map("".join, chunks)) == "".join(filter(None, texts))
    assert chunks[0][:4] == ["one", "two", " words", ","] and chunks[-1] == ["x" * 700]
    assert all(abs(len("".join(pieces)) - 500) < 10 for pieces in chunks[:-2])


def test_uses_only_boundaries_that_are_safe_for_the_tokenizer_config():
    def load_with_overrides(**overrides):
        content = json.dumps(
            json.loads(TokenizerFile.read(BYTE_TOKENIZER).content) | overrides
        ).encode()
        return TokenizerFile("changed.json", content).load()

    flags = dict.fromkeys(
        ["single_word", "lstrip", "rstrip", "normalized", "special"], False
    )
    phrase_encoder = load_with_overrides(
        added_tokens=[{"id": 50256, "content": "St. John", **flags}]
    )
    assert phrase_encoder.ids(pa.array(["St. John"])).values.tolist() == [50256]
    assert (
        load_with_overrides(
            normalizer={"type": "Strip", "strip_left": True, "strip_right": True}
        ).boundaries
        == TokenBoundaries()
    )
    ignore_merges_model = json.loads(TokenizerFile.read(BYTE_TOKENIZER).content)[
        "model"
    ] | {"ignore_merges": True}
    assert (
        load_with_overrides(model=ignore_merges_model).boundaries.seams is None
        and phrase_encoder.boundaries.seams is not None
    )
    assert phrase_encoder.ids(pa.array(["St. John"]), stretch=1).values.tolist() == [
        50256
    ]
    truncation_encoder = load_with_overrides(
        truncation={
            "direction": "Right",
            "max_length": 1,
            "strategy": "LongestFirst",
            "stride": 0,
        }
    )
    assert truncation_encoder.lengths(pa.array(["qzqzqz"]))[0] == len(
        reference_token_ids(BYTE_TOKENIZER, "qzqzqz")
    )
    assert (
        encoder(PIECE_TOKENIZER).boundaries == TokenBoundaries(" ")
        and " " in encoder(BYTE_TOKENIZER).boundaries.blanks
    )
    with pytest.raises(ValueError, match="a .json or a .model"):
        TokenizerFile.read("ranks.txt")


@pytest.mark.parametrize(
    ("changes", "is_split"),
    [
        ({}, True),
        (
            {"normalizer": {"type": "NFKD"}, "pre_tokenizer": {"type": "Whitespace"}},
            True,
        ),
        ({"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}, True),
        (
            {
                "normalizer": {
                    "type": "Replace",
                    "pattern": {"String": " "},
                    "content": "",
                }
            },
            False,
        ),
        ({"pre_tokenizer": None}, False),
    ],
)
def test_long_text_is_split_into_words_when_tokenizer_drops_whitespace(
    changes, is_split
):
    content = json.dumps(
        json.loads(TokenizerFile.read(WORD_TOKENIZER).content) | changes
    ).encode()
    word_encoder = TokenizerFile("words.json", content).load()
    text = "".join(random.Random(2).choices(FRAGMENTS, k=60_000))
    max_piece_bytes = max(
        to_byte_arrays(pieces).lengths.max()
        for pieces, _ in split(
            to_byte_arrays(pa.array([text])), word_encoder.boundaries
        )
    )
    assert (max_piece_bytes < LONG_RUN_BYTES) == is_split
    assert (
        word_encoder.ids(pa.array([text])).values.tolist()
        == Tokenizer.from_buffer(content).encode(text).ids
    )


def test_memoizer_recomputes_only_keys_evicted_by_more_frequent_keys():
    computed_keys = []
    memoizer = BatchMemoizer(
        lambda keys: computed_keys.extend(keys.to_pylist())
        or pa.compute.utf8_upper(keys),
        entries=2,
    )
    for keys in ("aab", "bca", "", "cab"):
        assert (
            "".join(memoizer(pa.array(list(keys), pa.string())).to_pylist())
            == keys.upper()
        )
    assert "".join(computed_keys) == "abcc"


def test_token_counts_match_library_without_shuffle(spark, corpus):
    corpus_dir, texts = corpus
    lengths = [len(reference_token_ids(BYTE_TOKENIZER, text)) for text in texts]
    report_df = document_token_counts(spark, corpus_dir)
    expected = [
        (doc_id, len((text or "").encode()), lengths[doc_id], lengths[doc_id] > 512)
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(report_df.collect()) == expected
    assert "Exchange" not in get_physical_plan(report_df)
    piece_counts_df = count_tokens(
        read_table(spark, corpus_dir, "documents"), TokenizerFile.read(PIECE_TOKENIZER)
    )
    expected = [
        (doc_id, len(reference_token_ids(PIECE_TOKENIZER, text)))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(piece_counts_df.select("doc_id", "n_tokens").collect()) == expected


@cache
def aligner(memo_windows):
    return Aligner(
        encoder(BYTE_TOKENIZER, True), encoder(PIECE_TOKENIZER), memo_windows
    )


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, st.sampled_from([0, 5, 10_000]))
def test_memoized_window_alignment_matches_whole_text_alignment(texts, memo_windows):
    actual = aligner(memo_windows).align(pa.array(texts, pa.string()))
    assert actual["groups"].to_pylist() == [
        written(plain_groups(text)) for text in texts
    ]


def test_alignment_report_matches_reference_link_counts(spark, corpus):
    corpus_dir, texts = corpus
    groups = list(map(plain_groups, texts))
    links = [[(a[-1], b[-1]) for a, b in doc_groups] for doc_groups in groups]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    expected = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups[doc_id]) for side in (0, 1)),
            len(groups[doc_id]),
            len(links[doc_id]),
            sum(counts[link] == max_counts[link[1]] for link in links[doc_id]),
            sum(counts[link] for link in links[doc_id]),
            (
                sha256(written(groups[doc_id]).encode()).hexdigest()
                if groups[doc_id]
                else ""
            ),
        )
        for doc_id in range(len(texts))
    ]
    assert sorted(token_alignments(spark, corpus_dir).collect()) == expected
    assert not groups[texts.index("a\u2581b")]


def test_group_ids_and_cross_corpus_scores_with_swapped_tokenizers(spark):
    texts = ["the cat", "the unbelievable 😀", None]
    tokenizers = map(TokenizerFile.read, (PIECE_TOKENIZER, BYTE_TOKENIZER))
    aligned_df = align_tokens(
        documents(spark, enumerate(texts)).coalesce(1), *tokenizers
    )
    rows = sorted(
        with_group_ids(
            score_links(aligned_df, count_links(aligned_df.where("doc_id = 0")))
        ).collect()
    )
    assert [[(group.b, group.a) for group in row.group_ids] for row in rows] == list(
        map(plain_groups, texts)
    )
    assert [(row.n_best, row.count_sum) for row in rows] == [(2, 2), (1, 1), (0, 0)]


def test_counts_above_broadcast_threshold_fall_back_to_join_with_same_scores(spark):
    rows = [(doc_id, f"the cat {doc_id % 7}") for doc_id in range(200)]
    rows += [(0, "the cat 0"), (None, "the the"), (7, None), (900, "zoo")]
    tokenizers = map(TokenizerFile.read, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned_df = align_tokens(documents(spark, rows).coalesce(1), *tokenizers)
    aligned_df = spark.createDataFrame(
        aligned_df.selectExpr("*", "'own' AS number", "-1 AS n_best").toArrow()
    )
    counts_df = count_links(aligned_df.where("doc_id < 900"))
    broadcast_scores_df = score_links(aligned_df, counts_df)
    with temporary_settings(spark, {BROADCAST_SETTING: "0", PARTITIONS_SETTING: "16"}):
        join_scores_df = score_links(aligned_df, counts_df).select(
            *broadcast_scores_df.columns
        )
        assert "ArrowEvalPython" in get_physical_plan(
            broadcast_scores_df
        ) and "ArrowEvalPython" not in get_physical_plan(join_scores_df)
        assert sorted(join_scores_df.collect(), key=str) == sorted(
            broadcast_scores_df.collect(), key=str
        )
        assert score_links(aligned_df.limit(0), counts_df).isEmpty()
