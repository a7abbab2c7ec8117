"""What the encoders take from a tokenizer's JSON file: byte names, vocabulary, merges and special tokens."""

from __future__ import annotations

import json
import os
from functools import cache


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@cache
def byte_names() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(other)}


def special_tokens(tokenizer: dict) -> dict[str, int]:
    """Special tokens, which an encoder finds in a text before anything else."""
    return {t["content"]: t["id"] for t in tokenizer["added_tokens"]}


@cache
def parsed(text: str) -> dict:
    """The file's content, parsed once in each worker."""
    return json.loads(text)
