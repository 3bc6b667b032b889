"""SentencePiece BPE encoding by a table of each prefix's last token.

BPE merges symbols in the order of their scores, but its result can be found
without merging.  A sequence of tokens is the encoding of its text exactly if
every token encodes to itself and no two neighbours would have merged across
their border.  So each prefix of a text has one possible last token: the
vocabulary match ending there that is compatible with the last token of the
prefix before it.  An Aho-Corasick automaton lists the matches, one pass fills
the table, and the ids are read off backwards from the end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.llm.words import row_runs, text_bytes

SPACE = "▁"
#: Encodings of distinct words and tested token pairs remembered by each Python worker.
KEPT_WORDS, KEPT_PAIRS = 150_000, 250_000
#: Texts encoded or decoded together, in bytes.
RUN_BYTES = 1 << 22
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")


class PieceDecoder:
    """What each token id stands for; all that decoding needs."""

    def __init__(self, model: bytes):
        self._read(sentencepiece.SentencePieceProcessor(model_proto=model))

    def _read(self, source: sentencepiece.SentencePieceProcessor) -> None:
        size = source.get_piece_size()
        self.raw = [b""] * size
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.raw[i] = bytes([int(piece[3:5], 16)])
            elif source.is_unknown(i):
                self.raw[i] = " ⁇ ".encode()
            elif not source.is_control(i):
                self.raw[i] = piece.replace(SPACE, " ").encode()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; begin and end give nothing, stray bytes a replacement character."""
        joined = b"".join(map(self.raw.__getitem__, ids.tolist()))
        if joined[:1] == b" ":
            joined = joined[1:]
        return joined.decode("utf-8", "replace")


class PieceCodec(PieceDecoder):
    """Encoder and decoder of one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._read(source)
        size = source.get_piece_size()
        self.begin, self.end = source.bos_id(), source.eos_id()
        self.text = [source.id_to_piece(i) for i in range(size)]
        self.score: dict[str, float] = {}
        self.byte_id = [0] * 256
        for i, piece in enumerate(self.text):
            if source.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
            elif not source.is_unknown(i) and not source.is_control(i):
                self.score[piece] = source.get_score(i)
        if not any(self.byte_id):
            raise ValueError("the model has no byte pieces to fall back to")
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.score)
        self.automaton = ahocorasick.Automaton()
        #: For each token, what stood at its left and right edge while it was
        #: merged: (text, score when made, score of the merge that absorbed it).
        self.left_edge: dict[int, list] = {}
        self.right_edge: dict[int, list] = {}
        for i, piece in enumerate(self.text):
            if piece in self.score:
                merges = self._merges(piece)
                if merges is not None:
                    self.automaton.add_word(piece, (i, len(piece)))
                    self.left_edge[i], self.right_edge[i] = self._edges(piece, merges)
        self.automaton.make_automaton()
        self.known = {piece for piece in self.score if len(piece) == 1}
        self.nothing = size
        self.length = [len(piece) for piece in self.text]
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def _merges(self, piece: str) -> list[tuple[int, int, int]] | None:
        """The merges (start, border, end) that build a piece, or None if BPE leaves it in parts."""
        cuts, merges = list(range(len(piece) + 1)), []
        while len(cuts) > 2:
            found = [
                (-self.score[part], k)
                for k in range(len(cuts) - 2)
                if (part := piece[cuts[k] : cuts[k + 2]]) in self.score
            ]
            if not found:
                return None
            k = min(found)[1]
            merges.append((cuts[k], cuts[k + 1], cuts[k + 2]))
            del cuts[k + 1]
        return merges

    def _edges(self, piece: str, merges: list[tuple[int, int, int]]) -> tuple[list, list]:
        """Each edge symbol with the times, as merge priorities, when it came and went.

        A merge can't come before the merges that made its parts, so its time
        is the latest of its own priority and theirs.
        """
        left = [[piece[:1], -np.inf, np.inf]]
        right = [[piece[-1:], -np.inf, np.inf]]
        clock = -np.inf
        for start, _, end in merges:
            clock = max(clock, -self.score[piece[start:end]])
            for edge, touches in ((left, start == 0), (right, end == len(piece))):
                if touches:
                    edge[-1][2] = clock
                    edge.append([piece[start:end], clock, np.inf])
        return left, right

    def apart(self, first: int, second: int) -> bool:
        """Whether two neighbouring tokens stay two tokens.

        They merge across their border if some edge symbols of both exist at a
        time when their union is the next merge.  At equal priority the merge
        further left goes first, which is the first token's own.
        """
        score = self.score
        for x, x_from, x_to in self.right_edge[first]:
            for y, y_from, y_to in self.left_edge[second]:
                union = score.get(x + y)
                if union is not None:
                    time = max(-union, x_from, y_from)
                    if time < x_to and time <= y_to:
                        return False
        return True

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a chunk; characters outside the vocabulary become their bytes."""
        if self.known.issuperset(chunk):
            return self._encode_known(chunk)
        parts, first = [], 0
        for place, character in enumerate(chunk):
            if character not in self.known:
                if place > first:
                    parts.append(self._encode_known(chunk[first:place]))
                parts += [self.packed[self.byte_id[b]] for b in character.encode()]
                first = place + 1
        if first < len(chunk):
            parts.append(self._encode_known(chunk[first:]))
        return b"".join(parts)

    def _encode_known(self, chunk: str) -> bytes:
        # last[i] is the last token of the prefix ending at character i; the
        # extra place at the end, which index -1 reaches, is the empty prefix.
        last = [-1] * len(chunk) + [self.nothing]
        pairs = self.pairs
        for end, (found, length) in self.automaton.iter(chunk):
            if last[end] < 0:
                before = last[end - length]
                key = before << 20 | found
                fits = pairs.get(key)
                if fits is None:
                    if len(pairs) >= KEPT_PAIRS:
                        pairs.clear()
                    fits = pairs[key] = before == self.nothing or self.apart(before, found)
                if fits:
                    last[end] = found
        parts, end = [], len(chunk) - 1
        while end >= 0:
            found = last[end]
            parts.append(self.packed[found])
            end -= self.length[found]
        parts.reverse()
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, without begin and end, as little-endian 32-bit integers."""
        if not text:
            return b""
        if not self.by_word:
            return self._encode_chunk(SPACE + text.replace(" ", SPACE))
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            chunks = _CHUNK.findall(SPACE + text.replace(" ", SPACE))
        else:
            chunks = text.split(" ")
        words, encoded = self.words, []
        for chunk in chunks:
            ids = words.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk if chunk[0] == SPACE else SPACE + chunk)
                if len(chunk) < 64:
                    if len(words) >= KEPT_WORDS:
                        words.clear()
                    words[chunk] = ids
            encoded.append(ids)
        return b"".join(encoded)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (array of int), the tokens of ``text`` with begin and end ids.

    The ids equal those of the sentencepiece library without sampling.  A null
    or empty text gives the begin and end ids alone.  A column named ``ids``
    is replaced.  With ``decoded`` a column of that name follows, the text that the
    ids stand for, as :func:`decode_documents` gives it; one pass for both needs
    half the Python workers of two.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))
    kept = docs.drop("ids", *["decoded"] * decoded)
    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())][: 1 + decoded]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in _parts(batches, lambda b: text_bytes(b.column("text"))[1]):
            encoded = [_whole(codec, text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
            ids = pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            )
            columns = [*batch.columns, ids]
            if decoded:
                columns.append(pa.array([codec.decode(np.frombuffer(x, "<u4")) for x in encoded], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *(f.name for f in added)])

    return kept.mapInArrow(encode, T.StructType([*kept.schema, *added]))


def _parts(batches: Iterator[pa.RecordBatch], offsets: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Batches cut by the sizes of their rows, which ``offsets`` tells in bytes."""
    for batch in batches:
        for first, last in row_runs(offsets(batch), RUN_BYTES):
            yield batch.slice(first, last - first)


def _whole(codec: PieceCodec, text: str | None) -> bytes:
    begin, end = (np.array([i], "<u4").tobytes() for i in (codec.begin, codec.end))
    return begin + codec.encode(text or "") + end


def decode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``decoded``, the text that the token ids in ``ids`` stand for; null gives an empty text."""
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))
    kept = docs.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _decoder(model.value)
        for batch in _parts(batches, lambda b: 4 * b.column("ids").offsets.to_numpy()):
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"]
            )

    return kept.mapInArrow(decode, T.StructType([*kept.schema, T.StructField("decoded", T.StringType())]))


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Token count and digests of the encoding and of its decoding, per row of ``docs``.

    Returns ``doc_id``, ``n_tokens`` (begin and end included), ``ids_sha256``
    (of the ids as little-endian 32-bit integers) and ``decoded_sha256`` (of
    the decoded text in UTF-8).  A null text counts as empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            counts, ids_digest, text_digest = [], [], []
            for text in batch.column("text"):
                ids = _whole(codec, text.as_py())
                decoded = codec.decode(np.frombuffer(ids, "<u4"))
                counts.append(len(ids) // 4)
                ids_digest.append(hashlib.sha256(ids).hexdigest())
                text_digest.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
