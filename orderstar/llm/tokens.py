"""Token ids of a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How text is split before merging in this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to ids, as the tokenizers library gives them without special tokens.

    The file's vocabulary lists merged tokens in the order of their merges, so ids serve as merge ranks; that lets
    the faster tiktoken library do the work. Special tokens written in a text are ordinary text. Texts with a run of
    white space that is too long for tiktoken go to the tokenizers library.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    byte = _byte_names()
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode
