"""Token ids of whole texts by a public tokenizer file, encoding each distinct word once.

Encoding is the dearest step of every job that needs token ids, and most words recur.  Texts are cut
into words, the punctuation after them and line breaks; each distinct piece is encoded once and kept for
the next texts, and the ids of a text are put together from its pieces.  The cuts fall only where the
tokenizer starts a new token anyway, so the ids equal those of encoding the text at once: that holds for
tokenizers that drop white space and for byte-level ones that join one leading space to the word after it.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Stands between pieces that are encoded together; no other text gives its last id.
MARK = " \x01"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_lists(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """One binary value of 32-bit integers for each range."""
    buffers = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _byte_pairs() -> tuple[np.ndarray, np.ndarray]:
    """Whether two neighbouring UTF-8 bytes end a letter or digit, and whether they begin a visible character.

    Where two bytes don't tell, the answer is no.
    """
    ends, begins = np.zeros((2, 256, 256), bool)
    for char in map(chr, range(0x800)):
        # In lower case, a letter can end with a mark that goes with the punctuation after it.
        if char.isalnum() and char.lower()[-1].isalnum():
            *lead, last = char.encode()
            ends[lead or slice(None), last] = True
    begins[0x21:0x7F] = begins[0xC2:0xF5, 0x80:0xC0] = True
    for space in "\x85\xa0\u1680\u2000\u205f\u3000":
        begins[tuple(space.encode()[:2])] = False
    return ends, begins


ENDS_WORD, BEGINS_VISIBLE = _byte_pairs()


def _cuts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Bounds of the pieces of texts that begin at ``starts`` in ``data``; ``stops`` tells which bytes are punctuation."""
    size = len(data)
    first = np.zeros(size + 2, bool)
    first[starts] = True
    data = np.append(data, np.zeros(4, np.uint8))

    def visible(at: np.ndarray) -> np.ndarray:
        lead, second, third = data[at], data[at + 1], data[at + 2]
        quote = (lead == 0xE2) & (second == 0x80) & (third >= 0x90) & (third <= 0xA7)  # or a dash
        return (BEGINS_VISIBLE[lead, second] | quote) & ~first[at]

    cut = first.copy()
    spaces = np.flatnonzero(data == 0x20)
    cut[spaces[visible(spaces + 1)]] = True
    marks = np.flatnonzero(stops[data])
    cut[marks[ENDS_WORD[data[marks - 2], data[marks - 1]]]] = True
    breaks = np.flatnonzero(data == 0x0A)
    before = data[breaks - 1]
    breaks = breaks[(before > 0x20) & (before < 0x7F) | ENDS_WORD[data[breaks - 2], before]]
    cut[breaks] = True
    cut[breaks[visible(breaks + 1)] + 1] = True
    cut[size] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts by one tokenizer file; about ``limit`` bytes of distinct pieces and their ids are kept between calls.

    When they would be more, only those of the latest texts stay.
    """

    def __init__(self, path: str, limit: int = 48 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.known = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())  # of each known piece
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.stops = np.isin(np.arange(256), [ord(c) for c in ".,;:!?" if c not in added])

    def _encode(self, texts: list[str]) -> pa.BinaryArray:
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return id_lists(np.concatenate([np.empty(0, np.uint32), *found]), np.cumsum([0, *map(len, found)]))

    def _encode_joined(self, pieces: list[str]) -> pa.BinaryArray:
        """Ids of pieces that begin with a word or white space and don't hold MARK: many at a time, MARK after each."""
        joined = self._encode([MARK.join([*pieces[i : i + 64], ""]) for i in range(0, len(pieces), 64)])
        ids = np.frombuffer(joined.buffers()[2], np.uint32)
        mark = np.frombuffer(self._encode([MARK])[0].as_buffer(), np.uint32)
        ends = np.flatnonzero(ids == mark[-1]) + 1
        own = np.ones(len(ids), bool)
        for i in range(len(mark)):
            own[ends - 1 - i] = False
        return id_lists(ids[own], np.append(0, ends - len(mark) * np.arange(1, len(ends) + 1)))

    def _pieces(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Ids of distinct pieces; only new ones are encoded."""
        place = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(place.is_null())
        plain = pc.and_not(pc.match_substring_regex(new, r"^[ \n0-9A-Za-z]"), pc.match_substring(new, MARK[1]))
        words, others = new.filter(plain), new.filter(pc.invert(plain))
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        places = np.empty(len(new), np.int32)
        places[order] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known, words, others])
        self.ids = pa.concat_arrays([self.ids, self._encode_joined(words.to_pylist()), self._encode(others.to_pylist())])
        ids = self.ids.take(pc.replace_with_mask(place, place.is_null(), pa.array(places)))
        if self.known.nbytes + self.ids.nbytes > self.limit:
            self.known, self.ids = pieces, ids
        return ids

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and the bounds of each text's ids in it.

        Every text ends with ``end_id``; a null text has only that one.
        """
        texts = texts.fill_null("")
        starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        cuts = _cuts(data, starts, self.stops)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        ids = pa.concat_arrays([self._pieces(coded.dictionary), pa.array([np.uint32(end_id).tobytes()])])
        # Each text: its pieces, then the end.
        first = np.searchsorted(cuts, starts)
        slots = np.insert(coded.indices.to_numpy(), first[1:], len(ids) - 1)
        found = ids.take(pa.array(slots))
        ends = np.frombuffer(found.buffers()[1], np.int32)[: len(slots) + 1] // 4
        return np.frombuffer(found.buffers()[2], np.uint32)[: ends[-1]], ends[first + np.arange(len(first))].astype(np.int64)


@cache
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a file; it keeps what it has learnt from one task to the next."""
    return TextEncoder(path)
