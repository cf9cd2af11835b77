"""Byte-level BPE encoders over public vocabulary files."""

from __future__ import annotations

import base64
import functools
import json
import os

#: How the texts are cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_dir(given: str | None = None) -> str:
    """The folder of vocabulary files: the one given, else that of TOKENIZER_DIR."""
    return given or os.environ["TOKENIZER_DIR"]


@functools.cache
def ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def encoder(folder: str, name: str):
    """A function from a text to its ids, as the ``tokenizers`` library gives them for ``name``.json.

    The rank file of the same vocabulary gives the same ids several times
    faster; only texts that hold the string of a special token go through the JSON file.
    """
    import tiktoken

    path = os.path.join(folder, f"{name}.json")
    with open(path, encoding="utf-8") as file:
        special = [x["content"] for x in json.load(file)["added_tokens"]]
    fast = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(os.path.join(folder, f"{name}.tiktoken")), special_tokens={})

    @functools.cache
    def whole():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(path)

    def encode(text: str) -> list[int]:
        if any(x in text for x in special):
            return whole().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode
