"""Byte-pair vocabularies: ranks, pre-token splitting, and which tokens may stand side by side.

A token sequence is the byte-pair encoding of its text exactly when every
neighbouring pair of tokens encodes to itself.  The transducer in
:mod:`fretewise.llm.byte_bpe` and the prefix counts in
:mod:`fretewise.llm.token_counts` both rest on that property, so they decide
each boundary from two tokens instead of replaying all merges of a text.
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import regex

#: The pre-token pattern of byte-level vocabularies, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary stored as JSON text."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def ranks_of(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the content of a rank file (base64 and id a line) or of a tokenizer JSON file."""
    if vocabulary.lstrip()[:1] != b"{":
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    plain, data = printable_bytes(), json.loads(vocabulary)
    special = {t["content"] for t in data.get("added_tokens", ())}
    return {bytes(map(plain.__getitem__, t)): i for t, i in data["model"]["vocab"].items() if t not in special}


class Vocabulary:
    """Ranks, a trie over the token bytes, and the test of neighbouring tokens.

    ``halves`` holds the two tokens that a token's last merge joined; single
    bytes have none.  Every token of a byte-pair vocabulary is made by a merge
    of two lower ranks, so the table is filled in the order of the ranks.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.child: dict[int, int] = {}  # node * 256 + byte: node; the root is 0
        self.token_at: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        nodes = 1
        for rank, token in sorted(self.tokens.items()):
            node = 0
            for byte in token:
                step = node * 256 + byte
                if step not in self.child:
                    self.child[step] = nodes
                    nodes += 1
                node = self.child[step]
            self.token_at[node] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if left < rank and right < rank and self.fits(left, right):
                    self.halves[rank] = left, right
                    self.joined[left, right] = rank
                    break
        self.inner = {step >> 8 for step in self.child}  # nodes that some longer token passes

    def fits(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' text is just these two tokens.

        Merges run in the order of their ranks.  Going back from the last one,
        the two tokens at the border are split again and again; the border
        holds if none of the pairs that met there had a merge whose turn came
        before one of the two grew further.
        """
        turn = 1 << 40
        while True:
            if self.joined.get((left, right), turn) < turn:
                return False
            if left > right and left in self.halves or right not in self.halves:
                if left not in self.halves:
                    return True
                turn, left = left, self.halves[left][1]
            else:
                turn, right = right + 1, self.halves[right][0]


def read_vocabulary(path: str) -> bytes:
    """Content of a vocabulary file (a few MB at most, fixed by the vocabulary), to be sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary_of(content: bytes) -> Vocabulary:
    """The vocabulary of a file's content, built once in each Python worker."""
    return Vocabulary(ranks_of(content))
