"""Batched byte-level BPE tokenization that encodes each distinct word once per batch."""

import json
import sys
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tablewatch.llm.arrays import to_binary_array, to_flat_bytes, counts_to_offsets
from tablewatch.llm.words import SPACE

# The split regex used by the ByteLevel pre-tokenizer.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_WORD_BYTES = 2048


class ByteBpe:
    """Encoder matching ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``, but several times faster.

    A space after a non-whitespace character is always a token boundary, so texts are split into words there. BPE
    merges use ``tiktoken``, except for very long words, where only ``tokenizers`` is reliably fast. The tokenizer file
    is read once, on the driver. Raises ``ValueError`` for any other tokenizer type.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer whose ids follow its merges"
            )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _byte_alphabet()
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._special
        }
        vocab = self._ranks | {
            token.encode(): rank for token, rank in self._special.items()
        }
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._may_end_blank = np.zeros(256, bool)
        self._may_end_blank[
            [
                char.encode()[-1]
                for char in map(chr, range(sys.maxunicode))
                if char.isspace()
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        data, text_offsets = to_flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), text_offsets
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode adjacent words in one call when no token can span them, then split the ids using token byte lengths."""
        data, offsets = to_flat_bytes(words)
        is_long = np.append(np.diff(offsets) > LONG_WORD_BYTES, False)
        chunk_bounds = np.flatnonzero(
            ~self._safe_cuts(data)[offsets] | is_long | np.roll(is_long, 1)
        )
        ids = np.concatenate(
            [
                self._ids(data[offsets[start] : offsets[end]], is_long[start])
                for start, end in pairwise(chunk_bounds)
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        before_space = np.flatnonzero(data[1:] == SPACE)
        is_boundary[before_space + 1] = ~self._may_end_blank[data[before_space]]
        return is_boundary

    def _ids(self, data: np.ndarray, is_long: bool) -> np.ndarray:
        text = data.tobytes().decode()
        if is_long:
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._merger.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and merge_ids == sorted(merge_ids)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 back to space and non-printable bytes, in byte order. Other bytes are plain Latin-1."""
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))
