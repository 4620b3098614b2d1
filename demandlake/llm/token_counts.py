"""Token counts that follow edits without encoding whole texts again.

A text is cut into the pieces that its tokenizer encodes one by one. A segment tree over them
keeps characters and tokens of every subtree. An edit cuts and encodes anew only the pieces
it touches and a little context: two pieces before, and after it until the new cuts meet the
old ones. Then it updates the sums above.

Null texts have no tokens. Edits apply one after the other, each to the text left by the
ones before; places behind the end mean the end, null replacements nothing. An empty table
gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.llm.tokens import PIECES, encode, encoder, vocabulary_path

_CUT = regex.compile(PIECES)
_KNOWN_PIECES = 1_000_000


class PieceCounts(dict):
    """Tokens of a piece, remembered up to a fixed number of pieces."""

    def __init__(self, path: str):
        super().__init__()
        self.encoding = encoder(path)

    def __missing__(self, piece: str) -> int:
        if len(self) >= _KNOWN_PIECES:
            self.clear()
        count = self[piece] = len(encode(self.encoding, piece))
        return count


class TokenTree:
    """Segment tree over the pieces of a text; ``sums[1]`` holds the characters and tokens of all."""

    def __init__(self, text: str, counts: PieceCounts):
        self.counts = counts
        self.leaves = _CUT.findall(text)
        self.width = 1 << max(1, (len(self.leaves) - 1).bit_length())
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.encoded = len(text)
        if self.leaves:
            end = self.width + len(self.leaves)
            self.sums[self.width : end, 0] = list(map(len, self.leaves))
            self.sums[self.width : end, 1] = list(map(counts.__getitem__, self.leaves))
        level = self.width
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level : 2] + self.sums[level + 1 : 2 * level : 2]
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the place of its first character."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node, change = leaf + self.width, np.array([len(text), tokens]) - self.sums[leaf + self.width]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Put ``replacement`` in place of ``length`` characters from ``start``."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        if not size:
            self.__init__(replacement, self.counts)
            return
        first, begin = self._leaf(min(start, size - 1))
        before = 0
        while before < 2 and first > 0:
            first -= 1
            before += bool(self.leaves[first])
            begin -= len(self.leaves[first])
        last, last_begin = self._leaf(min(end, size - 1))
        old_end = last_begin + len(self.leaves[last])
        old = "".join(self.leaves[first : last + 1])
        changed = old[: start - begin] + replacement + old[end - begin :]
        edit_end = start - begin + len(replacement)
        after: dict[int, int] = {len(changed): last}  # cuts of the old text behind the edit, with the leaf before each
        grow = 4
        while True:
            while grow and last + 1 < len(self.leaves):
                last += 1
                grow -= bool(self.leaves[last])
                changed += self.leaves[last]
                old_end += len(self.leaves[last])
                after[len(changed)] = last
            whole = old_end == size
            pieces, place = [], 0
            for piece in _CUT.findall(changed):
                pieces.append(piece)
                place += len(piece)
                if place in after and place >= edit_end and place + 3 <= len(changed):
                    break
            if whole or place < len(changed):
                break
            grow = 2 * len(pieces)
        to = after.get(place, last) if place < len(changed) else last
        self.encoded += place
        self._set(first, "".join(pieces), sum(map(self.counts.__getitem__, pieces)))
        for leaf in range(first + 1, to + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)


def count_tokens(
    documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", edits: str = "edits", vocabulary: str | None = None
) -> DataFrame:
    """``id``, ``n_tokens`` of the text, ``edited_tokens`` after all ``edits`` (an array of structs ``start``,
    ``length``, ``replacement`` in characters), and ``encoded_chars``, the characters encoded for them."""
    path = vocabulary or vocabulary_path()
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(edits).alias("edits"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(path)
        for batch in batches:
            rows = []
            for content, changes in zip(batch.column("text"), batch.column("edits"), strict=True):
                tree = TokenTree(content.as_py() or "", counts)
                tokens, seen = tree.tokens, tree.encoded
                for change in changes.as_py() or []:
                    tree.edit(change["start"] or 0, change["length"] or 0, change["replacement"] or "")
                rows.append((tokens, tree.tokens, tree.encoded - seen))
            columns = zip(*rows, strict=True) if rows else [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(column, pa.int64()) for column in columns]],
                ["id", "n_tokens", "edited_tokens", "encoded_chars"],
            )

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(count, f"id {kind}, n_tokens long, edited_tokens long, encoded_chars long")
