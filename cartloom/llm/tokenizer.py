"""Byte-level BPE encoding of full texts, tokenizing each distinct word once per block."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from cartloom.llm.arrays import to_binary_array, lengths_to_offsets, concatenate_ranges
from cartloom.llm.blocks import TextBlock

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODER_BLOCK_BYTES = 1 << 21
LONG_WORD_BYTES = 512
# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in the vocabulary; the rest map, in order, to code points from 256.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
IS_WORD_START_BYTE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), UNICODE_SPACE_LEAD_BYTES
)


class Vocabulary(NamedTuple):
    """A tokenizer's JSON definition and its token-to-id mappings for regular and added tokens."""

    definition: str
    ids: dict[bytes, int]
    added_ids: dict[str, int]


def read_tokenizer(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer from JSON, defaulting to the one in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Other tokenizer types are rejected, because their tokens do
    not exactly cover the text and are not guaranteed to end at whitespace.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_bpe(config):
        raise ValueError(
            f"{file} is not a plain byte-level BPE tokenizer with ids in merge order"
        )

    remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_ids
    }
    return Vocabulary(definition, ids, added_ids)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    matches_whitespace = (
        token["lstrip"] or token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    if (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(matches_whitespace)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


class Encoder:
    """Encodes full texts to the same ids as the tokenizers library, several times faster.

    A byte-level tokenizer always starts a new token at the last space or newline before a word,
    so texts are split there and words are deduplicated before encoding. With ids in merge order,
    tiktoken applies the same merges. It handles very long words poorly, so only those fall back
    to tokenizers.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._definition, ids, added_ids = vocabulary
        self._by_rank = Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ids,
            special_tokens=added_ids,
        )
        token_to_id = ids | {
            token.encode(): token_id for token, token_id in added_ids.items()
        }
        self.token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self.token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of valid UTF-8 texts into concatenated token ids and per-text offsets."""
        is_boundary = _find_word_boundaries(block)
        is_boundary[block.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(block.units, word_offsets).dictionary_encode()
        _, offsets_buffer, data = words.dictionary.buffers()
        dict_offsets = np.frombuffer(
            offsets_buffer, np.int32, len(words.dictionary) + 1
        )
        ids = self._encode_each(
            TextBlock(
                np.frombuffer(data or b"", np.uint8, dict_offsets[-1]), dict_offsets
            )
        )

        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), dict_offsets
        )
        codes = words.indices.to_numpy().astype(np.intp)
        lengths = np.diff(token_offsets)[codes]
        token_idx = concatenate_ranges(token_offsets[codes], lengths)
        return (
            ids[token_idx],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, block.bounds)],
        )

    def _encode_each(self, words: TextBlock) -> np.ndarray:
        """Return the concatenated token ids of the words.

        A word that starts at a word boundary can safely follow any other in one tokenizer call.
        """
        is_long = np.diff(words.bounds) > LONG_WORD_BYTES
        is_batch_start = (
            ~_find_word_boundaries(words)[words.bounds[:-1]]
            | is_long
            | np.roll(is_long, 1)
        )
        is_batch_start[:1] = True
        raw_bytes = words.units.tobytes()
        id_chunks = [np.zeros(0, "<u4")]
        for start, end in pairwise([*np.flatnonzero(is_batch_start), len(is_long)]):
            text = raw_bytes[words.bounds[start] : words.bounds[end]].decode()
            if is_long[start]:
                encoding = self._plain.encode(text, add_special_tokens=False)
                id_chunks.append(np.array(encoding.ids, "<u4"))
            else:
                id_chunks.append(
                    self._by_rank.encode_to_numpy(text, allowed_special="all")
                )
        return np.concatenate(id_chunks)

    @cached_property
    def _plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_boundaries(block: TextBlock) -> np.ndarray:
    """Return a mask of byte positions where a space or newline directly precedes a word."""
    units = block.units
    is_boundary = np.zeros(len(block.units) + 1, bool)
    whitespace_idx = np.flatnonzero(
        (units[:-1] == ord(" ")) | (units[:-1] == ord("\n"))
    )
    is_boundary[whitespace_idx] = IS_WORD_START_BYTE[units[whitespace_idx + 1]]
    is_boundary[block.bounds - 1] = False
    return is_boundary
