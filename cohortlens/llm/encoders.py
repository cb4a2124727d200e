"""Wrappers for public tokenizers, loaded per task and applied to batches of texts.

The tokenizer libraries are slow per byte and need about 100x a text's size in memory to encode it. Texts are therefore
split at boundaries that are provably safe given the tokenizer's config and vocabulary, repeated pieces are encoded only
once, and the library receives batches of roughly equal byte size. The resulting tokens are identical to those of the
unsplit text. If no boundary can be proven safe, texts are encoded without splitting.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence, Sized
from dataclasses import dataclass, replace
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from cohortlens.llm.memo import BatchMemoizer
from cohortlens.llm.pieces import (
    STRETCH_BYTES,
    TokenBoundaries,
    to_byte_arrays,
    find_unmergeable_byte_pairs,
    split,
)
from cohortlens.llm.ragged import Ragged
from cohortlens.llm.words import iter_chunks

BATCH_BYTES = 1 << 15

_SPACE_MARKER = "\u2581"
# Prepended to a piece that starts mid-word, so that SentencePiece's prefix space cannot merge with it.
_GUARD_CHAR = "\n"
# Suffixes that the standard byte-level regex matches as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Tokenizer steps that process the text on either side of a whitespace boundary independently.
_LOCAL_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenizerFile:
    """An in-memory tokenizer file. It is serialized with the job, so executors do not need a local copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a `tokenizers` `.json` file or a `sentencepiece` `.model` file, by default from `$TOKENIZER_DIR`."""
        if not name.endswith((".json", ".model")):
            raise ValueError(f"A tokenizer is a .json or a .model file, not {name}")
        return cls(
            name,
            Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes(),
        )

    def load(self, plain_specials: bool = False) -> "Encoder":
        """Create an encoder for one task. With `plain_specials`, special token strings are encoded as ordinary text."""
        if self.name.endswith(".json"):
            return _JsonEncoder(self.content, plain_specials)
        return _SentencePieceEncoder(self.content)


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text. Null and empty texts are returned as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


class Encoder(ABC):
    """Encodes full texts without BOS/EOS tokens, truncation or padding. Nulls are treated as empty strings."""

    boundaries = TokenBoundaries()
    adds_space = False

    def __init__(self):
        self._lengths, self._ids = BatchMemoizer(self._piece_lengths), BatchMemoizer(
            self._piece_ids
        )

    def lengths(self, texts: pa.Array, stretch: int = STRETCH_BYTES) -> np.ndarray:
        """Return the token count of each text without extracting the token ids."""
        token_counts = np.zeros(len(texts), np.int64)
        for pieces, piece_counts in self._pieces(texts, stretch):
            token_counts += (
                Ragged.from_lengths(self._lengths(pieces).to_numpy(), piece_counts)
                .sums()
                .astype(np.int64)
            )
        return token_counts

    def ids(self, texts: pa.Array, stretch: int = STRETCH_BYTES) -> Ragged:
        """Return the token ids of each text."""
        id_chunks = [np.zeros(0, np.int32)]
        token_counts = np.zeros(len(texts), np.int64)
        for pieces, piece_counts in self._pieces(texts, stretch):
            tokens = Ragged.from_arrow(self._ids(pieces))
            id_chunks.append(tokens.values)
            token_counts += np.diff(tokens.offsets[piece_counts.cumsum()], prepend=0)
        return Ragged.from_lengths(np.concatenate(id_chunks), token_counts)

    @abstractmethod
    def spellings(self) -> pa.LargeBinaryArray:
        """Return the byte sequence that each token id represents."""

    @abstractmethod
    def _encode(self, pieces: pa.Array) -> Sequence[Sized]:
        """Encode a batch of pieces and return the library's native result for each."""

    def _ids_in(self, encoded: Sized) -> list[int]:
        return encoded

    def _pieces(
        self, texts: pa.Array, stretch: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        return split(
            to_byte_arrays(add_prefix_space(texts) if self.adds_space else texts),
            self.boundaries,
            stretch,
        )

    def _batches(self, pieces: pa.Array) -> Iterator[Sequence[Sized]]:
        return (
            self._encode(pieces[batch]) for batch in iter_chunks(pieces, BATCH_BYTES)
        )

    def _piece_lengths(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                map(len, chain.from_iterable(self._batches(pieces))),
                np.int64,
                len(pieces),
            )
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        id_batches = (list(map(self._ids_in, batch)) for batch in self._batches(pieces))
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in id_batches]
        )


class _JsonEncoder(Encoder):
    def __init__(self, content: bytes, plain_specials: bool):
        super().__init__()
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = plain_specials
        config = json.loads(content)
        self.boundaries = (
            TokenBoundaries(" \t\r\n")
            if _drops_whitespace(config)
            else _byte_level_boundaries(config)
        )
        if self.boundaries.stops:
            self.boundaries = replace(
                self.boundaries, seams=_byte_level_seams(config, self.spellings())
            )

    def spellings(self) -> pa.LargeBinaryArray:
        # A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
        printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        substitutes = count(0x100)
        byte_decoder = {
            byte if byte in printable_bytes else next(substitutes): byte
            for byte in range(256)
        }
        vocab = (
            self._library.id_to_token(token_id) or ""
            for token_id in range(self._library.get_vocab_size())
        )
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in vocab
        ]
        return pa.array(token_bytes, pa.large_binary())

    def _encode(self, pieces: pa.Array) -> Sequence[Sized]:
        return self._library.encode_batch_fast(
            pieces.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
        )

    def _ids_in(self, encoded: tokenizers.Encoding) -> list[int]:
        return encoded.ids


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        super().__init__()
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._entries = self._library.id_to_piece(
            list(range(self._library.get_piece_size()))
        )
        self.adds_space = self._library.normalize("a") == f"{_SPACE_MARKER}a"
        self._lone_space, self._shield_ids = [], len(self._library.encode(_GUARD_CHAR))
        if self._never_merges_into_a_space():
            unmergeable_pairs = (
                None
                if any(_GUARD_CHAR in token for token in self._entries)
                else find_unmergeable_byte_pairs(self.spellings())
            )
            self.boundaries, self._lone_space = TokenBoundaries(
                " ", seams=unmergeable_pairs
            ), [self._library.piece_to_id(_SPACE_MARKER)]

    def spellings(self) -> pa.LargeBinaryArray:
        token_bytes = (
            (
                bytes.fromhex(token[3:5])
                if self._library.is_byte(token_id)
                else token.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, token in enumerate(self._entries)
        )
        return pa.array(token_bytes, pa.large_binary())

    def _encode(self, pieces: pa.Array) -> Sequence[Sized]:
        """Encode pieces. If the library adds a prefix space, strip one leading space and guard mid-word pieces."""
        inputs = (
            pc.utf8_slice_codeunits(pieces, int(self.adds_space))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        mid_word_indices = (
            pc.indices_nonzero(pc.invert(pc.starts_with(pieces, " "))).to_pylist()
            if self.adds_space
            else []
        )
        for index in mid_word_indices:
            inputs[index] = _GUARD_CHAR + pieces[index].as_py()
        encoded = (
            [
                ids or self._lone_space
                for ids in self._library.encode(inputs, num_threads=1)
            ]
            if inputs
            else []
        )
        for index in mid_word_indices:
            encoded[index] = encoded[index][self._shield_ids :]
        return encoded

    def _never_merges_into_a_space(self) -> bool:
        """Return whether the model preserves characters, merges by rank, and has only leading spaces in its tokens."""
        probe_text = (
            f"  {''.join(map(chr, chain(range(1, 0xD800), range(0xE000, 0x10000))))}  "
        )
        return (
            self._library.normalize(probe_text)
            == f" {probe_text}".replace(" ", _SPACE_MARKER)
            and all(
                score.is_integer()
                for score in self._library.get_score(list(range(len(self._entries))))
            )
            and _SPACE_MARKER in self._entries
            and not any(
                _SPACE_MARKER in token.lstrip(_SPACE_MARKER) for token in self._entries
            )
        )


def _drops_whitespace(config: dict) -> bool:
    """Return whether the tokenizer first splits on whitespace and discards it, encoding each word independently."""
    normalizer = config.get("normalizer") or {"normalizers": []}
    pre_tokenizer = config.get("pre_tokenizer") or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        first_step in _WHITESPACE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            for token in config.get("added_tokens") or []
        )
    )


def _byte_level_boundaries(config: dict) -> TokenBoundaries:
    """Return the boundaries at which the standard byte-level regex always splits.

    The regex separates letters, digits, whitespace and punctuation.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    uses_standard_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_standard_regex
        or config.get("normalizer")
        or any(token["rstrip"] for token in added_tokens)
    ):
        return TokenBoundaries()
    whitespace, punctuation = (
        (" ", "") if pre_tokenizer["add_prefix_space"] else (" \t\r\n", '!"),./:;?')
    )
    excluded_chars = dict.fromkeys(
        map(ord, "".join(token["content"] for token in added_tokens))
    )
    return TokenBoundaries(
        whitespace.translate(excluded_chars), punctuation.translate(excluded_chars)
    )


def _byte_level_seams(config: dict, vocab: pa.LargeBinaryArray) -> np.ndarray | None:
    """Return the byte pairs that are safe to split between. No piece may start with a contraction.

    Returns None unless the model encodes word fragments the same way as whole words.
    """
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    uses_word_boundaries = any(
        map(
            model.get,
            ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
        )
    )
    if (
        "merges" not in model
        or uses_word_boundaries
        or any(token["single_word"] for token in added_tokens)
    ):
        return None
    atomic_tokens = pa.array(
        [*_CONTRACTIONS, *(token["content"] for token in added_tokens)]
    ).cast(vocab.type)
    if (
        unmergeable_pairs := find_unmergeable_byte_pairs(
            pa.concat_arrays([vocab, atomic_tokens])
        )
    ) is not None:
        unmergeable_pairs[:, ord("'")] = False
    return unmergeable_pairs
