"""Token ids of whole texts with a public tokenizer, encoded once per distinct piece of text."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces that a worker remembers between batches: those of late, and as many from before.
REMEMBERED = 400_000
#: Pieces handed to the tokenizer in one call.
AT_ONCE = 500
#: Ids put together at once, unless a single text has more.
IDS_AT_ONCE = 1 << 20
SPACE = r"[\s\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Where cutting before every space would change the result: inside longer runs of white space,
#: and around the names of special tokens.
UNSAFE = rf"{SPACE} ({SPACE}|$)|<\||\x00"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def cut_texts(texts: pa.Array, marked: pa.Array, unsafe: pa.Array, cut: Callable[[str], list[str]]) -> pa.Array:
    """Split ``marked`` at its NUL characters, except where ``unsafe``: there ``cut`` splits the text."""
    pieces = pc.split_pattern(pc.if_else(unsafe, "", marked), "\x00")
    if not pc.any(unsafe).as_py():
        return pieces
    special = pc.if_else(unsafe, texts, None).to_pylist()
    return pa.array([p if t is None else cut(t) for t, p in zip(special, pieces.to_pylist())], pieces.type)


class BatchEncoder:
    """Encodes batches of texts piece by piece, each distinct piece once.

    A kind of tokenizer says how a text may be cut without changing its ids (``_pieces``), and
    encodes new pieces (``_encode``) to little-endian unsigned 32-bit integers.
    """

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _pieces(self, texts: pa.Array) -> pa.Array:
        raise NotImplementedError

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        raise NotImplementedError

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        found = [known.get(w) or before.get(w) for w in words]
        new = [w for w, ids in zip(words, found) if ids is None]
        fresh = dict(zip(new, self._encode(new)))
        known.update(fresh)
        return [fresh[w] if ids is None else ids for w, ids in zip(words, found)] if new else found

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids of all texts in order, some texts at a time.

        Gives the number of the first text, the ids, and the bounds of each text's ids among
        them. Every text ends with ``end_id``, if given; a null text is empty.
        """
        pieces = self._pieces(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = pieces.flatten().dictionary_encode()
        parts = self._ids(coded.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(parts), dtype="<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        cuts = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        bounds = ends[cuts]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + IDS_AT_ONCE, "right")) - 1)
            some = slice(cuts[first], cuts[last])
            shift = np.repeat(starts[at[some]] - ends[some], sizes[at[some]])
            ids = flat[shift + np.arange(bounds[first], bounds[last])]
            own = bounds[first : last + 1] - bounds[first]
            if end_id is not None:
                ids = np.insert(ids, own[1:], end_id)
                own = own + np.arange(len(own))
            yield first, ids, own
            first = last


class TextEncoder(BatchEncoder):
    """Encodes batches of texts exactly as ``Tokenizer.encode`` does, without special tokens.

    Both supported kinds of tokenizer never join text across a space: byte-level ones put a
    single space in front of the next word, and word-level ones drop white space. So a text is
    cut before its spaces, each distinct piece is encoded once, and the ids are put together.
    Texts in which such a cut could matter are encoded whole.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            self.byte_level = json.load(f)["model"].get("end_of_word_suffix") in (None, "")
        self.tokenizer = Tokenizer.from_file(path)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), AT_ONCE):
            for e in self.tokenizer.encode_batch_fast(texts[start : start + AT_ONCE], add_special_tokens=False):
                yield array("I", e.ids).tobytes()

    def _pieces(self, texts: pa.Array) -> pa.Array:
        if not self.byte_level:
            return pc.ascii_split_whitespace(texts)
        marked = pc.replace_substring(texts, " ", "\x00 ")
        unsafe = pc.match_substring_regex(texts, UNSAFE)
        return cut_texts(texts, marked, unsafe, lambda text: [text])


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and worker process."""
    return TextEncoder(path)
