"""The vocabulary of a byte-level BPE tokenizer file, and ids of whole texts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import tiktoken

#: How a byte-level BPE splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the pattern above can't match in one go: it takes a stack as long as the run.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_bpe_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[str, int]:
    """Printable characters that stand for the 256 bytes in a vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Ids of tokens by their bytes, and ids of added tokens by their text. Ids rise
    in the order of merges, so that merging needs nothing else."""

    tokens: dict[bytes, int]
    special: dict[str, int]
    _encoding: tiktoken.Encoding | None = field(default=None, repr=False)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        content = json.loads(Path(path).read_text())
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        to_byte = _byte_characters()
        entries = content["model"]["vocab"].items()
        return cls({bytes(to_byte[c] for c in token): i for token, i in entries if token not in special}, special)

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "special": self.special, "_encoding": None}

    def _ready(self) -> tiktoken.Encoding:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("text", pat_str=WORD_PATTERN, mergeable_ranks=self.tokens, special_tokens=self.special)
        return self._encoding

    def encode(self, text: str) -> list[int]:
        """Ids of a text; where the text of an added token occurs, it is that token."""
        return self._in_parts(text, lambda part: self._ready().encode(part, allowed_special="all"))

    def merger(self) -> Callable[[str], list[int]]:
        """Ids of a piece of text that holds no added token."""
        return lambda text: self._in_parts(text, self._ready().encode_ordinary)

    def _in_parts(self, text: str, encode: Callable[[str], list[int]]) -> list[int]:
        """Ids of a text, with very long white space merged as the one piece that it is."""
        ids: list[int] = []
        start = 0
        for run in _LONG_SPACE.finditer(text):
            # The last white space belongs to what follows, unless that is an added token.
            end = run.end() - (run.end() < len(text) and not any(text.startswith(t, run.end()) for t in self.special))
            ids += encode(text[start : run.start()])
            ids += self._ready()._encode_single_piece(text[run.start() : end].encode())
            start = end
        return ids + encode(text[start:]) if start else encode(text)

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id; ids without a token have none."""
        found = [b""] * (1 + max([*self.tokens.values(), *self.special.values()], default=-1))
        for token, i in self.tokens.items():
            found[i] = token
        for text, i in self.special.items():
            found[i] = text.encode()
        return found
