"""Byte-level BPE token ids of whole documents."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# How byte-level BPE cuts a text into words: endings, letters, digits, other signs, white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: visible Latin-1 signs stand for themselves,
    the other bytes, in order, for the characters from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def load_encoding(tokenizer_file: str):
    """An encoder that gives the ids of the ``tokenizers`` file at ``tokenizer_file``.

    Its vocabulary lists merged tokens in merge order, so ids serve as merge ranks.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def _library(tokenizer_file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def document_ids(texts: Iterable[str | None], tokenizer_file: str, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text (null: empty), closed by ``end_id``, as little-endian uint32."""
    encoding = load_encoding(tokenizer_file)
    for text in texts:
        try:
            ids = encoding.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:
            # Its search for words gives up on white space of about a million characters.
            ids = _library(tokenizer_file).encode(text, add_special_tokens=False).ids
        yield np.append(ids, end_id).astype("<u4")
