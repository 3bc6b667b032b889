"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and written with
the middle last, behind markers.  Cuts fall between units: a run of ASCII
letters or one other code point, so no word is torn.  Each text is seen as
blocks of fixed size, whose numbers of units and code points lie in a Fenwick
tree.  A cut descends the tree by binary lifting to the block that holds it and
looks for the exact place in that block alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import row_runs, text_bytes

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 4096
#: Texts rearranged together, in bytes; one longer text is taken alone.
RUN_BYTES = 1 << 22
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class BlockTree:
    """Units and code points in the blocks of one text, as a Fenwick tree."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has a row for each block: its units and its code points."""
        sums = np.zeros((len(counts) + 1, 2), np.int64)
        np.cumsum(counts, axis=0, out=sums[1:])
        node = np.arange(len(sums))
        self.nodes = (sums - sums[node & (node - 1)]).tolist()
        self.units, self.points = sums[-1].tolist()

    def find(self, unit: int) -> tuple[int, int, int]:
        """The block where the unit of that number starts, and the units and
        code points in the blocks before it; one block past the end for the
        number of all units."""
        block = units = points = 0
        step = 1 << len(self.nodes).bit_length()
        while step := step >> 1:
            if block + step < len(self.nodes) and units + self.nodes[block + step][0] <= unit:
                block += step
                units += self.nodes[block][0]
                points += self.nodes[block][1]
        return block, units, points


class CutText:
    """One text that can be cut between any two of its units."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.point = (data & 0xC0) != 0x80
        letter = _LETTER[data]
        self.unit = self.point.copy()
        self.unit[1:] &= ~(letter[1:] & letter[:-1])
        edges = np.arange(0, len(data), BLOCK_BYTES)
        counts = [np.add.reduceat(mask, edges, dtype=np.int64) for mask in (self.unit, self.point)]
        self.tree = BlockTree(np.stack(counts, axis=1))

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before the unit of that number."""
        block, units, points = self.tree.find(unit)
        low = block * BLOCK_BYTES
        starts = np.flatnonzero(self.unit[low : low + BLOCK_BYTES])
        place = low + int(starts[unit - units]) if len(starts) else len(self.data)
        return place, points + int(np.count_nonzero(self.point[low:place]))


def rearranged(data: np.ndarray, form: str, draws: tuple[int, int], markers: list[bytes]):
    """Units, code points of prefix and middle, and bytes of one text in ``form``."""
    if not len(data):
        return 0, None, None, b""
    text = CutText(data)
    units = text.tree.units
    if form == PLAIN:
        return units, None, None, data.tobytes()
    (first, before), (second, until) = (text.cut(u) for u in sorted(d % (units + 1) for d in draws))
    prefix, middle, suffix = data[:first].tobytes(), data[first:second].tobytes(), data[second:].tobytes()
    p, s, m = markers
    parts = (p, prefix, s, suffix) if form == PREFIX_FIRST else (s, suffix, p, prefix)
    return units, before, until - before, b"".join([*parts, m, middle])


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Every text of ``docs`` rearranged for infilling.

    Returns, for each row: ``doc_id``, ``units`` (places between which the text
    may be cut, less one), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points; null if plain) and ``output``.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle; that share of the rearranged
    texts) or ``plain`` for texts left as they are: the given share, empty and
    null texts, and texts that hold a marker.  ``seed`` and ``doc_id`` decide
    form and cuts, so a rerun gives the same, and rows that repeat a doc_id are
    drawn alike.  Other columns of ``docs`` are ignored.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    held = F.lit(False)
    for marker in markers:
        held = held | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | held | (draw[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(draw[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    signs = [marker.encode() for marker in markers]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            forms, first_draw, second_draw = (batch.column(c).to_pylist() for c in ("form", "first", "second"))
            for low, high in row_runs(offsets, RUN_BYTES):
                rows = [
                    rearranged(data[offsets[i] : offsets[i + 1]], forms[i], (first_draw[i], second_draw[i]), signs)
                    for i in range(low, high)
                ]
                units, before, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low),
                        pa.array(units, pa.int64()),
                        batch.column("form").slice(low, high - low),
                        pa.array(before, pa.int64()),
                        pa.array(middle, pa.int64()),
                        pa.array(output, pa.string()),
                    ],
                    names=["doc_id", "units", "form", "prefix_chars", "middle_chars", "output"],
                )

    drawn = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return drawn.select("doc_id", "text", form.alias("form"), draw[0].alias("first"), draw[1].alias("second")).mapInArrow(
        rearrange,
        f"doc_id {kind}, units long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text as it was, from a rearranged one and its form.

    Markers must start with a character that they do not repeat, as the default
    ones do; otherwise a marker could seem to start in the text before it.
    """
    p, s, m = (F.lit(marker) for marker in markers)
    behind = F.split_part(output, F.when(form == PREFIX_FIRST, s).otherwise(p), F.lit(2))
    ahead = F.split_part(output, F.when(form == PREFIX_FIRST, s).otherwise(p), F.lit(1))
    ahead = F.split_part(ahead, F.when(form == PREFIX_FIRST, p).otherwise(s), F.lit(2))
    between, middle = F.split_part(behind, m, F.lit(1)), F.split_part(behind, m, F.lit(2))
    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, F.concat(ahead, middle, between))
        .otherwise(F.concat(between, middle, ahead))
    )
