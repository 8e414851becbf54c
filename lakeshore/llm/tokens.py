"""Byte-level BPE token ids from a tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The split rule of byte-level BPE: contractions, then runs of letters, digits or other
# characters with an optional leading space, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=4)
def load_encoding(path: str | None = None) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file (JSON).

    `path` defaults to the 50k vocabulary in the folder that TOKENIZER_DIR names. Merges must
    stand in the order of their ids, which makes ids serve as merge ranks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in content["model"]["merges"]]
    ids = [vocabulary[m.replace(" ", "")] for m in merges]
    if ids != sorted(ids):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    characters = _byte_characters()
    ranks = {bytes(characters[c] for c in token): i
             for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str | None, encoding: tiktoken.Encoding) -> np.ndarray:
    """Ids of a text; a special token's string in the text becomes its id. Null is empty."""
    if not text:
        return np.zeros(0, np.uint32)
    if any(s in text for s in encoding.special_tokens_set):
        return np.array(encoding.encode(text, allowed_special="all"), np.uint32)
    return np.array(encoding.encode_ordinary(text), np.uint32)
