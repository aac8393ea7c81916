"""Byte-level BPE from a public rank file (one base64 token and its id per line)."""

from __future__ import annotations

import base64
import functools

import tiktoken

#: How this vocabulary family splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str) -> bytes:
    """The rank file's content, to be sent to the tasks: executors need not see the file."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer. The end of a text is the id after all ranks; ``encode_ordinary`` takes its name in a
    text for ordinary text, ``encode`` with ``allowed_special="all"`` for that token."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    found = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={END_OF_TEXT: len(found)}, mergeable_ranks=found)
