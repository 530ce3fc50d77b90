"""Token ids of a public byte-level vocabulary, fast enough for whole corpora."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's merges split text before they apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space after white space, or at the end, can belong to the token before it.
_JOINED = re.compile(r"\s(?: |\Z)")


class Encoder:
    """Encodes texts as ordinary text: strings that look like special tokens have no special meaning."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. A space before a word always starts a token, so each different word is encoded once."""
        out: list[np.ndarray | None] = [None] * len(texts)
        plain = []
        for i, text in enumerate(texts):
            if _JOINED.search(text):
                out[i] = self.encode(text)
            else:
                plain.append(i)
        if not plain:
            return out
        words = pc.split_pattern(pa.array([texts[i] for i in plain], pa.large_string()), " ")
        ends = words.offsets.to_numpy()[1:]
        coded = words.flatten().dictionary_encode()
        known = coded.dictionary
        ids = self.encode(" " + " ".join(known.to_pylist()))
        # Where each word's ids end: a token's bytes tell how far it reaches.
        reach = np.cumsum(self.lengths[ids])
        word_ends = np.searchsorted(reach, np.cumsum(pc.binary_length(known).to_numpy() + 1)) + 1
        word_starts = np.concatenate([[0], word_ends[:-1]])
        index = coded.indices.to_numpy()
        start, count = word_starts[index], (word_ends - word_starts)[index]
        stops = np.cumsum(count)
        flat = ids[np.repeat(start - stops + count, count) + np.arange(stops[-1])]
        first = 0
        for i, end in zip(plain, ends):
            # The first word has no space before it.
            tail = flat[stops[first]:stops[end - 1]]
            out[i] = np.concatenate([self.encode(texts[i].split(" ", 1)[0]), tail])
            first = end
        return out


@lru_cache(maxsize=2)
def encoder(folder: str) -> Encoder:
    """The encoder of ``byte_bpe_50k.tiktoken`` in ``folder``; each Python worker loads it once."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class FileEncoder:
    """Encodes texts as the tokenizer file ``byte_bpe_50k.json`` does by default: the strings of its added tokens are those tokens."""

    def __init__(self, folder: str):
        self.path, self.plain, self.tokenizer = os.path.join(folder, "byte_bpe_50k.json"), encoder(folder), None
        with open(self.path, encoding="utf-8") as file:
            added = [t["content"] for t in json.load(file)["added_tokens"]]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Only texts that hold an added token need the file's own, slower tokenizer."""
        special = [i for i, text in enumerate(texts) if self.added.search(text)]
        if not special:
            return self.plain.encode_all(texts)
        self.tokenizer = self.tokenizer or Tokenizer.from_file(self.path)
        plain = list(texts)
        for i in special:
            plain[i] = ""
        out = self.plain.encode_all(plain)
        for i in special:
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=2)
def file_encoder(folder: str) -> FileEncoder:
    """The encoder of ``byte_bpe_50k.json`` in ``folder``; each Python worker loads it once."""
    return FileEncoder(folder)


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or what the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
