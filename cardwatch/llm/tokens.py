"""Token ids of texts by a byte-level rank file, for texts of any kind and length."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: The split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern means it, in runs too long for the pattern's look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{10000,}")


@lru_cache(maxsize=2)
def load_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer from the contents of a rank file: a base64 token and its id on every line."""
    table = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, in which special tokens have no meaning.

    The pattern takes a run of white space before a word as one piece, without its
    last character.  Matching a very long run exhausts the matcher's stack, so such
    a run is encoded as that piece directly.
    """
    parts, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_ordinary(text[start : run.start()]), encoding._encode_single_piece(text[run.start() : end])]
        start = end
    parts.append(encoding.encode_ordinary(text[start:]))
    return np.concatenate([np.array(part, np.uint32) for part in parts])
