"""SentencePiece encoding by matching the whole vocabulary against a suffix array, and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from rarecatch.llm.common import without
from rarecatch.llm.tokens import BatchEncoder, cut_texts, tokenizer_path
from rarecatch.session import read_table

TOKENIZER = "piece_bpe_32k.model"
SPACE = "▁"
#: Bytes of text under one suffix array.
INDEX_BYTES = 1 << 18
#: Bounds of a word, up to which its pairs are searched one by one.
SHORT = 40
ID_BITS, NO_PIECE = 24, 1 << 62
ID_MASK = (1 << ID_BITS) - 1
TWO_SPACES = 2 * SPACE.encode()
_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*")


def _merged_by_queue(cuts: list[int], found: dict[int, int]) -> list[int]:
    """The bounds left after all merges, for words of any length and pieces of equal scores."""
    size = cuts[-1]
    after, before = dict(zip(cuts, cuts[1:])), dict(zip(cuts[1:], cuts))
    queue = [(found[k] >> ID_BITS, a, c) for a, c in zip(cuts, cuts[2:]) if (k := a << 32 | c) in found]
    heapify(queue)
    while queue:
        _, a, end = heappop(queue)
        middle = after.get(a, size)
        if middle >= end or after[middle] != end:
            continue  # one of the two has merged otherwise
        after[a], before[end] = end, a
        del after[middle]
        for left, right in ((a, after.get(end)), (before.get(a), end)):
            if left is not None and right is not None and (k := left << 32 | right) in found:
                heappush(queue, (found[k] >> ID_BITS, left, right))
    return [*after, size]


class PieceEncoder(BatchEncoder):
    """Encodes with a SentencePiece model of the BPE kind that has byte fallback.

    No piece holds a space after another character, so texts are cut before runs of spaces and
    each distinct word is encoded once. Occurrences of all pieces in the batch's new words come
    from one suffix array; merging then only looks at those.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        self.first_byte = next(i for i in ids if model.is_byte(i))
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = np.array([model.get_score(i) for i in ids])
        self.texts = [b""] * len(names)
        for i in plain:
            self.texts[i] = names[i].replace(SPACE, " ").encode()
        for i in range(256):
            self.texts[self.first_byte + i] = bytes([i])
        pieces = [names[i].encode() for i in plain]
        self.width = max(map(len, pieces))
        self.lengths = np.array([len(p) for p in pieces])
        #: The score's place above the id: of two pieces, the smaller merges first; equal scores share a place.
        self.codes = np.unique(-scores, return_inverse=True)[1][plain] << ID_BITS | np.array(plain)
        self.low = np.array(pieces, f"S{self.width}")
        self.high = np.array([p.ljust(self.width, b"\xff") for p in pieces], f"S{self.width}")

    def _pieces(self, texts: pa.Array) -> pa.Array:
        """Words with the spaces before them; a text that isn't empty gets a space in front."""
        begun = pc.replace_substring(pc.replace_substring_regex(texts, r"(?s)\A(.)", r" \1"), " ", SPACE)
        unsafe = pc.match_substring_regex(begun, f"{SPACE}{SPACE}|\x00")
        marked = pc.utf8_slice_codeunits(pc.replace_substring(begun, SPACE, f"\x00{SPACE}"), 1)
        return cut_texts(begun, marked, unsafe, _RUNS.findall)

    def edges(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of a piece in ``data``, by position: start, end and piece code.

        Suffixes are sorted by as many bytes as the longest piece has. Those that begin with a
        piece then lie side by side, between the piece and the piece followed by the largest bytes.
        """
        codes = np.frombuffer(data + b"\0" * self.width, np.uint8)
        at = np.flatnonzero((codes[: len(data)] != 0) & (codes[: len(data)] & 0xC0 != 0x80))
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.width)[at]
        suffixes = np.ascontiguousarray(windows).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes)
        ranked = suffixes[order]
        first, last = np.searchsorted(ranked, self.low), np.searchsorted(ranked, self.high, "right")
        many = last - first
        ends = np.cumsum(many)
        start = at[order[np.arange(ends[-1]) + np.repeat(first - (ends - many), many)]]
        by_place = np.argsort(start, kind="stable")
        start, piece = start[by_place], np.repeat(np.arange(len(many)), many)[by_place]
        return start, start + self.lengths[piece], self.codes[piece]

    def relax(self, word: bytes, found: dict[int, int]) -> list[int]:
        """Ids of one word: of all neighbours that form a piece, the best-scored leftmost pair merges first.

        ``found`` maps ``start << 32 | end`` to the code of the piece that spans these bytes.
        """
        cuts = [i for i, c in enumerate(word) if c & 0xC0 != 0x80]
        cuts.append(len(word))
        if len(cuts) > SHORT or word.startswith(TWO_SPACES):
            cuts = _merged_by_queue(cuts, found)
        else:
            span = found.get
            pairs = [span(a << 32 | c, NO_PIECE) for a, c in zip(cuts, cuts[2:])]
            while pairs and (best := min(pairs)) != NO_PIECE:
                i = pairs.index(best)
                del cuts[i + 1], pairs[i]
                if i < len(pairs):
                    pairs[i] = span(cuts[i] << 32 | cuts[i + 2], NO_PIECE)
                if i:
                    pairs[i - 1] = span(cuts[i - 1] << 32 | cuts[i + 1], NO_PIECE)
        ids = []
        for a, end in zip(cuts, cuts[1:]):
            code = found.get(a << 32 | end)
            ids += [code & ID_MASK] if code is not None else [self.first_byte + c for c in word[a:end]]
        return ids

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        words = [t.encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(sizes)
        done = 0
        while done < len(words):
            base = ends[done] - sizes[done]
            stop = max(done + 1, int(np.searchsorted(ends, base + INDEX_BYTES, "right")))
            start, end, piece = self.edges(b"\0".join(words[done:stop]))
            begins = ends[done:stop] - sizes[done:stop] - base
            shift = begins[np.searchsorted(begins, start, "right") - 1]
            keys, pieces = ((start - shift) << 32 | (end - shift)).tolist(), piece.tolist()
            bounds = np.searchsorted(start, [*begins, len(start) and start[-1] + 1]).tolist()
            for word, a, b in zip(words[done:stop], bounds, bounds[1:]):
                yield array("I", self.relax(word, dict(zip(keys[a:b], pieces[a:b])))).tobytes()
            done = stop

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        data = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per model file and worker process."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the SentencePiece ids of each whole text, and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text again, which fails only where the
    text holds the model's own mark for a space. Null and empty texts have no ids; repeated rows are
    encoded each; an empty table gives an empty result; existing columns with the result's names
    are replaced.
    """
    rows = without(docs, "ids", "round_trip").select("*", F.col(text).cast("string").alias("_text"))
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            texts = batch.column(len(names) - 1)
            for first, ids, bounds in encoder.encode(texts):
                found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                some = batch.slice(first, len(found)).columns
                back = [
                    encoder.decode(ids[a:b]) == (t.as_py() or "") for a, b, t in zip(bounds, bounds[1:], some[-1])
                ]
                yield pa.RecordBatch.from_arrays([*some[:-1], found, pa.array(back)], [*names[:-1], "ids", "round_trip"])

    added = [StructField("ids", ArrayType(IntegerType())), StructField("round_trip", BooleanType())]
    return rows.mapInArrow(run, StructType([*rows.schema.fields[:-1], *added]))


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of each row's ids; null ids give an empty text."""
    rows = without(encoded, "decoded")
    names = rows.columns
    place = names.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decode = piece_encoder(model).decode
            texts = [decode(v.values.to_numpy()) if v.is_valid else "" for v in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("decoded", StringType())]))


def pieces_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids, and whether decoding them gives its text again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_path(TOKENIZER))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip")
