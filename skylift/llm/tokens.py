"""Encode texts as token ids using a ``tokenizers`` definition file.

Plain byte-level BPE vocabularies use ``tiktoken``, which produces the same ids several times
faster. All other tokenizers fall back to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken slows down or overflows its stack on very long runs of a single character class.
_MAX_RUN_LENGTH = 2000


@dataclass(frozen=True)
class Encoder:
    """A tokenizer whose definition is serialised with tasks, so executors don't need the file."""

    definition: str
    ranks: dict[bytes, int] | None
    added_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | None = None) -> Encoder:
        """Load a ``tokenizers`` file. Defaults to the 50k byte-level BPE in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        definition = file.read_text(encoding="utf-8")
        config = json.loads(definition)
        added_tokens = tuple(
            token["content"] for token in config.get("added_tokens", [])
        )
        return cls(definition, _extract_merge_ranks(config, added_tokens), added_tokens)

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text, matching ``tokenizers`` with ``add_special_tokens=False``."""
        if (
            self.ranks
            and _has_short_runs(text)
            and not any(t in text for t in self.added_tokens)
        ):
            return np.array(self._fast.encode_ordinary(text), TOKEN_ID_DTYPE)
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


def _has_short_runs(text: str) -> bool:
    """Return whether every full chunk of ``_MAX_RUN_LENGTH`` characters has at least two words."""
    starts = range(0, len(text) - _MAX_RUN_LENGTH + 1, _MAX_RUN_LENGTH)
    return all(
        len(text[start : start + _MAX_RUN_LENGTH].split(None, 1)) == 2
        for start in starts
    )


def _extract_merge_ranks(
    config: dict, added_tokens: tuple[str, ...]
) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_bpe = (
        "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
    )
    if not is_plain_bpe:
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None

    # Byte-level BPE stores printable bytes as is and maps the rest to code points from U+0100 up.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(unprintable, 0x100))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
