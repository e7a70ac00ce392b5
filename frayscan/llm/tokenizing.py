"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frayscan.llm.batches import map_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_TOKENIZER_BYTES = 128 << 20

# Pre-tokenization regex that a byte-level BPE tokenizer applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches any character other than Latin, basic Greek and Cyrillic letters and common punctuation, whose character
# classes are stable across Unicode versions.
_UNCOMMON_CHAR_PATTERN = re.compile(r"[^\t\n\r\x20-\x7E\xA1-ɏΑ-џ‐-‧]")
_CHUNK_CHARS = 2000


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `piece`, `start`, `length` and `ids` (packed as little-endian uint32).

    `eos_id` is appended to each document's token ids, so a null or empty text yields only that id. Only documents
    longer than `max_tokens` are split: the first chunk holds the remainder and all others are full. Every input row
    is chunked independently, including duplicates and rows with a null id. `tokenizer_file` is a `tokenizers` JSON
    file local to the driver.
    """
    if Path(tokenizer_file).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor")
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        TokenEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    eos = np.array([eos_id], TOKEN_ID_DTYPE)

    def tokenize_batch(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            ids = np.concatenate(
                [encoder_bc.value.encode(text.decode(errors="replace")), eos],
                dtype=TOKEN_ID_DTYPE,
            )
            spans = pairwise(
                [
                    0,
                    *range(
                        len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens
                    ),
                ]
            )
            yield (
                [
                    (index, start, end - start, ids[start:end].tobytes())
                    for index, (start, end) in enumerate(spans)
                ],
            )

    schema = "pieces array<struct<piece int, start long, length long, ids binary>>"
    return map_texts(docs.select("doc_id", "text"), tokenize_batch, schema).select(
        "doc_id", F.inline("pieces")
    )


class TokenEncoder:
    """Encode text as token ids using a `tokenizers` definition, without adding special tokens.

    `tokenizers` spends most of its time tracking token offsets. For a plain byte-level BPE, `tiktoken` applies the
    same merges several times faster, so it is the fast path for texts on which the two are known to agree. Workers
    load each backend lazily.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(Tokenizer.from_str(definition).to_str())
        self._special = [token["content"] for token in config["added_tokens"]]
        self._ranks = _extract_byte_level_ranks(config)

    def encode(self, text: str) -> np.ndarray:
        if self._ranks and self._is_ordinary(text):
            return self._merger.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _is_ordinary(self, text: str) -> bool:
        """Check for common characters only, no special tokens, and no word or whitespace too long for `tiktoken`."""
        chunks = (
            text[end - _CHUNK_CHARS : end]
            for end in range(_CHUNK_CHARS, len(text), _CHUNK_CHARS)
        )
        return not (
            _UNCOMMON_CHAR_PATTERN.search(text)
            or any(token in text for token in self._special)
            or any(" " not in chunk or chunk.isspace() for chunk in chunks)
        )


def _extract_byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids increase in merge order; otherwise return None."""
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok["use_regex"]
        and not pre_tok["add_prefix_space"]
    )
    has_extras = any(
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or has_extras
        or config["normalizer"]
    ):
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if any(
        vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged_tokens)
    ):
        return None
    # The vocabulary stores visible bytes as themselves and remaps the rest, in order, to code points from U+0100 up.
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }
    if not char_to_byte.keys() <= vocab.keys():
        return None
    return {
        bytes(map(char_to_byte.__getitem__, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
