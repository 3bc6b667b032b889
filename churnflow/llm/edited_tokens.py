"""Token counts that follow edits without encoding whole texts again.

Byte-level BPE never merges across pre-tokens (words, numbers, runs of signs
or space).  Each document keeps a segment tree over its pre-tokens with sums
of characters and tokens.  An edit finds its place by descending the tree,
splits and encodes the text from just before the edit until the old pre-tokens
fit again, and updates the sums above.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer splits text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_COUNTS = 500_000

Edit = tuple[int, int, str]


class TokenCounter:
    """Tokens of single pre-tokens under one vocabulary, remembered."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.encoding = tiktoken.Encoding("counts", pat_str=PRE_TOKEN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PRE_TOKEN)
        self.counts: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.counts.get(piece)
        if n is None:
            n = len(self.encoding.encode_ordinary(piece))
            if len(piece) < 64:
                if len(self.counts) >= KEPT_COUNTS:
                    self.counts.clear()
                self.counts[piece] = n
        return n


class TokenTree:
    """Sums of characters and tokens over a text's pre-tokens, in a binary tree.

    Node 1 is the root, nodes 2n and 2n+1 lie below n, and the leaves fill the
    last level; unused leaves are 0.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        level = np.zeros((2, self.width), np.int64)
        level[0, : len(chars)], level[1, : len(tokens)] = chars, tokens
        levels = [level]
        while level.shape[1] > 1:
            level = level[:, ::2] + level[:, 1::2]
            levels.append(level)
        self.chars, self.tokens = (
            [0, *np.concatenate([x[k] for x in reversed(levels)]).tolist()] for k in (0, 1)
        )

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if place - before >= self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        more, other = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more
            self.tokens[node] += other
            node //= 2


def plant(text: str, counter: TokenCounter) -> TokenTree:
    pieces = counter.split.findall(text)
    return TokenTree(list(map(len, pieces)), list(map(counter.count, pieces)))


def edit(text: str, tree: TokenTree, change: Edit, counter: TokenCounter) -> tuple[str, int]:
    """Replace ``text[start:stop]`` and bring the tree up to date.

    Returns the new text and how many characters were encoded again.
    """
    start, stop, new = change
    length = tree.chars[1]
    edited = text[:start] + new + text[stop:]
    # Two pre-tokens before the edit may read differently now: a run of space
    # is split with regard to the character after it.
    leaf, origin = tree.find(start) if start < length else (tree.width, length)
    first = leaf
    for _ in range(2):
        if origin:
            first, origin = tree.find(origin - 1)
    grown, fixed = len(new) - (stop - start), start + len(new)
    tokens, end, last = 0, origin, tree.width
    for piece in counter.split.finditer(edited, origin):
        tokens += counter.count(piece[0])
        end = piece.end()
        if end >= fixed:
            old = end - grown
            if old >= length:
                break
            last, begin = tree.find(old)
            if begin == old and last > first:
                break
            last = tree.width
    if end - grown >= length or end >= len(edited):
        last = tree.width
    if first >= tree.width:
        first = tree.width - 1
    for touched in range(first + 1, last):
        if tree.chars[touched + tree.width]:
            tree.set(touched, 0, 0)
    tree.set(first, end - origin, tokens)
    return edited, end - origin


#: Personal data and what stands in for it.
PERSONAL = (
    (r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+", "[email]"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "[address]"),
    (r"\+\d{1,3} \(\d{2,4}\) \d{3}-\d{4}\b", "[phone]"),
    (r"\b\d{16}\b", "[card]"),
)
_PERSONAL = re.compile("|".join(f"({pattern})" for pattern, _ in PERSONAL))


def mask_personal_data(text: str) -> list[Edit]:
    """Edits that replace e-mail and network addresses, phone and card numbers."""
    return [(m.start(), m.end(), PERSONAL[m.lastindex - 1][1]) for m in _PERSONAL.finditer(text)]


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def edited_token_counts(
    docs: DataFrame, ranks_path: str, edits: Callable[[str], list[Edit]] = mask_personal_data
) -> DataFrame:
    """Tokens of every whole text before and after its edits.

    ``edits`` lists a text's changes (start, stop, replacement) in order and
    without overlap.  Returns ``doc_id``, ``n_tokens``, ``n_edits``,
    ``n_tokens_edited`` and ``n_chars_encoded``, the characters that the edits
    made it encode again.  A null text counts as empty: 0 tokens.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks.value)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                changes = edits(text)
                if changes:
                    tree = plant(text, counter)
                    before, again = tree.total, 0
                    for change in reversed(changes):
                        text, encoded = edit(text, tree, change, counter)
                        again += encoded
                    rows.append((before, len(changes), tree.total, again))
                else:
                    total = sum(map(counter.count, counter.split.findall(text)))
                    rows.append((total, 0, total, 0))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)],
                names=["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, n_chars_encoded long"
    )
