"""Token ids of whole texts, for tasks on the executors."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words that a worker remembers before it starts afresh.
REMEMBERED = 200_000


# A text can be encoded in parts that are cut before a space between two other
# characters: no token of the vocabulary reaches over such a cut.
CUT = re.compile(r"(?<=\S) (?=\S)")
# A space beside other white space, where tokens do reach over it.
RUN = re.compile(r" \s|\s ")


class TextEncoder:
    """Ids exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    ``folder`` holds ``<name>.json`` and the same vocabulary as ranks in
    ``<name>.tiktoken``. Texts are encoded word by word, and words are
    remembered. Texts with a special token's string go through the tokenizer
    whole. With ``plain``, such strings are ordinary text, so no text can hold
    the id. An encoder takes up to 100 MB, so a task makes its own and drops
    it at its end.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k", plain: bool = False):
        self.path = os.path.join(folder, f"{name}.json")
        self.special = []
        if not plain:
            with open(self.path, encoding="utf-8") as f:
                self.special = [t["content"] for t in json.load(f)["added_tokens"]]
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens_word[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.words: dict[str, bytes] = {}

    @cached_property
    def whole(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """An array of unsigned 32-bit ids for each text; NULL is empty."""
        split = [self._words(t or "") for t in texts]
        self._learn({w for words in split if words for w in words[1:]})
        out = []
        for text, words in zip(texts, split):
            if words is None:
                ids = np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
            else:
                first = np.array(self.fast.encode_ordinary(words[0]), dtype="<u4").tobytes()
                ids = np.frombuffer(first + b"".join(map(self.words.__getitem__, words[1:])), dtype="<u4")
            out.append(ids)
        return out

    def _words(self, text: str) -> list[str] | None:
        """The parts of a text, without the space before each but the first; None if it must be encoded whole."""
        if any(s in text for s in self.special):
            return None
        return CUT.split(text) if text[:1] == " " or text[-1:] == " " or RUN.search(text) else text.split(" ")

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > REMEMBERED:
            self.words = {}
        new = [w for w in words if w not in self.words]
        # Parts with a space of their own are encoded one by one, all others at once.
        for w in [w for w in new if " " in w]:
            self.words[w] = np.array(self.fast.encode_ordinary(" " + w), dtype="<u4").tobytes()
        new = [w for w in new if " " not in w]
        if new:
            ids = np.array(self.fast.encode_ordinary(" " + " ".join(new)), dtype="<u4")
            cuts = np.append(np.flatnonzero(self.opens_word[ids]), len(ids)) * 4
            data = ids.tobytes()
            self.words.update((w, data[a:b]) for w, a, b in zip(new, cuts.tolist(), cuts[1:].tolist()))
