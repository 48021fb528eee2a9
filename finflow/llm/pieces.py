"""SentencePiece encoding and decoding by matching all pieces on a suffix array."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import read, slices

_SPACE = "▁"
#: Pieces start with all their spaces, so what follows a run of spaces is encoded on its own.
_CHUNK = re.compile(f"{_SPACE}+[^{_SPACE}]*")
_MOST_CACHED = 1_000_000
#: Chunks over this many characters, as in languages written without spaces, are encoded by themselves and not remembered.
_LONG = 2_000


class PieceCodec:
    """Encodes and decodes with a byte-pair model of the SentencePiece library.

    The model must keep texts as they are but for a space before them, and fall
    back to bytes for characters that it doesn't know.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        self.pieces = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.rank = {self.pieces[i]: n for n, i in enumerate(sorted(plain, key=lambda i: (-source.get_score(i), i)))}
        self.bytes = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.out = [p.replace(_SPACE, " ").encode() for p in self.pieces]
        for b, i in enumerate(self.bytes):
            self.out[i] = bytes([b])
        plain.sort(key=self.pieces.__getitem__)
        self.ids = np.array(plain)
        #: Above every text that starts with the piece, and the pieces' lengths.
        self.above = np.array([self.pieces[i] + "\U0010ffff" for i in plain])
        self.sorted = np.array([self.pieces[i] for i in plain], dtype=self.above.dtype)
        self.width = self.above.itemsize // 4
        self.lengths = np.array([len(self.pieces[i]) for i in plain])
        self.known: dict[str, bytes] = {}
        #: Pairs of pieces met so far, in order, and whether the second may follow the first.
        self.pairs, self.fits = np.array([np.iinfo(np.int64).max]), np.zeros(1, dtype=bool)
        #: The same for pairs met in long chunks.
        self.follows: dict[tuple[int, int], bool] = {}

    def _merges_to(self, parts: list[str]) -> bool:
        """Whether merging the characters of ``parts``, best pairs first, ends at just these parts."""
        now, rank = list("".join(parts)), self.rank.get
        while len(now) > 1:
            ranks = [rank(a + b, np.inf) for a, b in zip(now, now[1:])]
            if (best := min(ranks)) == np.inf:
                break
            i = ranks.index(best)
            now[i:i + 2] = [now[i] + now[i + 1]]
        return now == parts

    def _allowed(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether a piece may follow another (-1: a start, -2: a character without a piece)."""
        wanted = (before + 2) * len(self.pieces) + piece + 2
        at = np.searchsorted(self.pairs, wanted)
        new = np.unique(wanted[self.pairs[at] != wanted])
        if len(new):
            fits = [self._merges_to([self.pieces[x - 2] for x in divmod(pair, len(self.pieces)) if x > 1]) for pair in new.tolist()]
            place = np.searchsorted(self.pairs, new)
            self.pairs, self.fits = np.insert(self.pairs, place, new), np.insert(self.fits, place, fits)
            at = np.searchsorted(self.pairs, wanted)
        return self.fits[at]

    def _edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence of a piece in ``text``.

        Characters without a piece of their own are edges too, with -2 for the piece;
        zero characters have none.
        """
        codes = np.frombuffer((text + "\0" * self.width).encode("utf-32-le", "surrogatepass"), np.uint32)
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.width)[:len(text)].copy().view(f"<U{self.width}")[:, 0]
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.sorted)
        high = np.searchsorted(suffixes, self.above)
        count = np.maximum(high - low, 0)
        start = order[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
        piece = np.repeat(self.ids, count)
        end = start + np.repeat(self.lengths, count)
        single = np.ones(len(text), dtype=bool)
        single[start[end == start + 1]] = False
        alone = np.flatnonzero(single & (codes[:len(text)] != 0))
        return np.r_[start, alone], np.r_[end, alone + 1], np.r_[piece, np.full(len(alone), -2)]

    def _encode_long(self, chunk: str, window: int = 100_000) -> bytes:
        """Ids of one long chunk: a window's edges at a time, relaxed in order of position."""
        last, back = [-1] + [-3] * len(chunk), [0] * (len(chunk) + 1)
        follows = self.follows
        if len(follows) > 2 * _MOST_CACHED:
            follows.clear()
        for at in range(0, len(chunk), window):
            start, end, piece = self._edges(chunk[at:at + window + self.width])
            order = np.argsort(start, kind="stable")
            order = order[:np.searchsorted(start[order], window)]
            for i, j, now in zip((start[order] + at).tolist(), (end[order] + at).tolist(), piece[order].tolist()):
                pair = last[i], now
                if (fits := follows.get(pair)) is None:
                    fits = follows[pair] = self._merges_to([self.pieces[x] for x in pair if x >= 0])
                if fits:
                    last[j], back[j] = now, i
        ids, at = [], len(chunk)
        while at:
            ids += [last[at]] if last[at] >= 0 else [self.bytes[b] for b in reversed(chunk[at - 1].encode("utf-8", "surrogatepass"))]
            at = back[at]
        return np.array(ids[::-1], "<i4").tobytes()

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks together: index their text, look up every piece, and relax the edges by position."""
        self.known.update((c, self._encode_long(c)) for c in chunks if len(c) > _LONG)
        chunks = [c for c in chunks if len(c) <= _LONG]
        if not chunks:
            return
        text = "\0".join(chunks) + "\0"
        start, end, piece = self._edges(text)
        sizes = np.array([len(c) for c in chunks])
        first = np.cumsum(sizes + 1) - sizes - 1
        depth = end - first[np.searchsorted(first, start, side="right") - 1]
        by_depth = np.argsort(depth, kind="stable")
        start, end, piece = start[by_depth], end[by_depth], piece[by_depth]
        last, back = np.full(len(text) + 1, -3), np.zeros(len(text) + 1, dtype=np.int64)
        last[first] = -1
        cuts = np.flatnonzero(np.diff(depth[by_depth])) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(start)]):
            some = np.flatnonzero(last[start[a:b]] > -3) + a
            some = some[self._allowed(last[start[some]], piece[some])]
            last[end[some]], back[end[some]] = piece[some], start[some]
        # Go back from all chunks' ends at once; what is met lies on the chunks' own encodings.
        met, at, begin = np.zeros(len(text) + 1, dtype=bool), first + sizes, first
        while len(at):
            met[at] = True
            at = back[at]
            at, begin = at[at > begin], begin[at > begin]
        path = np.flatnonzero(met)
        ids, widths = last[path], np.ones(len(path), dtype=np.int64)
        if len(unknown := np.flatnonzero(ids == -2)):
            spelt = [text[i - 1].encode("utf-8", "surrogatepass") for i in path[unknown].tolist()]
            widths[unknown] = [len(x) for x in spelt]
            ids = np.repeat(ids, widths)
            ids[ids == -2] = np.array(self.bytes)[np.frombuffer(b"".join(spelt), np.uint8)]
        ends = 4 * np.r_[0, np.cumsum(widths)][np.searchsorted(path, first + sizes, side="right")]
        held, begin = ids.astype("<i4").tobytes(), 0
        for chunk, end in zip(chunks, ends.tolist()):
            self.known[chunk] = held[begin:end]
            begin = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        parts = [_CHUNK.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        needed = {p for part in parts for p in part}
        if len(self.known) + len(needed) > _MOST_CACHED:
            self.known.clear()
        new = [p for p in needed if p not in self.known]
        ends = np.cumsum([len(p) for p in new])
        for some in np.split(np.array(new, dtype=object), np.flatnonzero(np.diff(ends // 1_000_000)) + 1):
            # About a million characters at a time, as their suffixes take much room.  A zero character separates chunks here; text around one is encoded in parts.
            self._learn([p for p in some if "\0" not in p] or [_SPACE])
            for p in some:
                if "\0" in p:
                    self._learn(pieces := [x for x in re.split("(\0)", p) if x and x != "\0"] or [_SPACE])
                    self.known[p] = b"".join(np.array([self.bytes[0]], "<i4").tobytes() if x == "\0" else self.known[x] for x in re.split("(\0)", p) if x)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, part)), dtype="<i4") for part in parts]
        for p in [p for p in new if len(p) > _LONG]:
            del self.known[p]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, without the space put before it."""
        return b"".join(map(self.out.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


_codecs: dict[int, PieceCodec] = {}


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids, restored)``: each text's piece ids, and whether decoding gives the text back.

    A batch's distinct chunks of text are concatenated and their suffixes sorted;
    each piece's occurrences are then one range, found by binary search.  The
    occurrences are edges between positions.  Taken in order of position, an edge
    is kept if its piece may follow the one that reaches its start, that is, if
    merging the two pieces' characters gives these pieces again; exactly one edge
    into each position is, and together they are the model's own encoding.

    Null and empty texts have no ids.  Repeated rows are each encoded; other columns
    are ignored.  ``model`` is a model file that the driver can read.
    """
    with open(model, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codecs.get(key := hash(sent.value)) or _codecs.setdefault(key, PieceCodec(sent.value))
        for batch in slices(batches, "text", 8 << 20):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = codec.encode(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.record_batch([batch["doc_id"], lists, pa.array([codec.decode(i) == t for i, t in zip(ids, texts)])], ["doc_id", "ids", "restored"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, restored boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
