"""A byte-level BPE vocabulary file as a fast encoder."""

from __future__ import annotations

import json
import os
from functools import cache

import regex
import tiktoken

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space longer than this is encoded by itself: the search for the end of a piece goes as deep as it is long.
_LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file in JSON whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    special = {token["content"]: token["id"] for token in stated["added_tokens"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    letters = {chr(byte): byte for byte in shown}
    letters |= {chr(256 + i): byte for i, byte in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(letters[c] for c in token): i for token, i in stated["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str, special: bool = False) -> list[int]:
    """The ids of a text, whatever the length of its white space; ``special`` tokens count as such only if asked for."""
    allowed = "all" if special else set()
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The last one of the run belongs to what follows it.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode(text[start : run.start()], allowed_special=allowed, disallowed_special=())
        ids += encoding._encode_single_piece(text[run.start() : end])
        start = end
    return ids + encoding.encode(text[start:], allowed_special=allowed, disallowed_special=())
