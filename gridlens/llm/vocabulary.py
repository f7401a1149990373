"""Byte-level BPE vocabularies, loaded once per Python process from a file that the caller names."""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files in JSON write each byte: printable ones as themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """Encoding without special tokens, from a rank file or from a tokenizer's JSON file."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        letters, special = _byte_letters(), {t["content"] for t in model.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in t): n for t, n in model["model"]["vocab"].items() if t not in special}
    else:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
