"""Token ids of whole texts by a tokenizer file, at the cost of their distinct words.

A byte-level BPE tokenizer starts a new piece wherever a run of letters ends, and
at a space after anything but white space.  Texts cut there give the same ids
part by part, and equal parts are encoded once.  A part that is one word goes to the
tokenizer's merges without its search for pieces.  Whole texts are encoded with
tokenizer files of any other kind.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickflow.llm.words import Remembered, held

#: Id appended to every document.
END_ID = 0

#: Ids are kept as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Kinds of bytes: ASCII letters, other ASCII, ASCII other than white space, line ends and tabs.
_LETTER, _OTHER, _VISIBLE, _BREAK = 1, 2, 4, 8
_KINDS = np.zeros(256, np.uint8)
for _b in range(128):
    _KINDS[_b] = (_LETTER if chr(_b).isalpha() else _OTHER) | (0 if chr(_b).isspace() else _VISIBLE)
_KINDS[9:14] |= _BREAK

# One piece: Latin letters, with or without a space before them.
_WORD = re.compile("[ A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]"
                   "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]*")

# Byte-level BPE writes bytes as characters: those that Latin-1 prints stand for themselves, and
# the others, in order, for the characters from U+0100 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {b: chr(b) for b in _PRINTED} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_LATIN = {chr(c): "".join(_WRITTEN[b] for b in chr(c).encode()) for c in range(0x250)}


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the 50k byte-level BPE in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def text_encoder(content: str) -> TextEncoder:
    """This process's encoder for a tokenizer file's content, made once."""
    return held(("tokens", content), lambda: TextEncoder(content))


def piece_starts(raw: np.ndarray) -> np.ndarray:
    """Marks bytes of UTF-8 text where a byte-level BPE tokenizer surely starts a new piece."""
    kinds = _KINDS[raw]
    letter = (kinds & _LETTER).astype(bool)
    # The letters from U+00C0 to U+00FF, all but the signs for times and division.
    accented = (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    letter[1:] |= accented
    start = np.zeros(len(raw), bool)
    start[1:] = letter[:-1] & (kinds[1:] & _OTHER).astype(bool)
    visible = (kinds & _VISIBLE).astype(bool)
    start[1:] |= (raw[1:] == 0x20) & visible[:-1]
    # A single line end or tab is a piece.  Several stay with what follows, which decides their cut.
    alone = np.flatnonzero(visible[:-2] & (kinds[1:-1] & _BREAK).astype(bool)
                           & (visible[2:] | (raw[2:] == 0xC3)))
    start[alone + 1] = start[alone + 2] = True
    return start


class TextEncoder:
    """Encodes texts to ids as the tokenizer's own plain call does.

    The string of an added token, such as an end mark, gives that token's id.
    """

    def __init__(self, content: str, capacity: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(content)
        spec = json.loads(content)
        self._added = [t["content"].encode() for t in spec.get("added_tokens") or []]
        before = spec.get("pre_tokenizer") or {}
        self._by_part = (spec["model"]["type"] == "BPE" and not spec.get("normalizer")
                         and not spec.get("truncation") and not spec.get("padding")
                         and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                         and not before.get("add_prefix_space"))
        # An added token of letters may stand inside a word, where only the whole call finds it.
        in_words = any(_WORD.fullmatch(t.decode()) for t in self._added)
        self._parts = Remembered(self._encode if in_words else self._encode_parts, capacity)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        merge = self._tokenizer.model.tokenize
        found = [array("I", [t.id for t in merge("".join([_LATIN[c] for c in p]))]).tobytes()
                 if _WORD.fullmatch(p) else None for p in parts]
        others = [i for i, f in enumerate(found) if f is None]
        for i, ids in zip(others, self._encode([parts[i] for i in others])):
            found[i] = ids
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, each text's followed by the end id, and
        where each text's ids end."""
        raws = [t.encode("utf-8", "replace") for t in texts]
        text_ends = np.cumsum([len(r) for r in raws], dtype=np.int64)
        total = int(text_ends[-1]) if len(texts) else 0
        if self._by_part and total:
            data = b"".join(raws)
            starts = piece_starts(np.frombuffer(data, np.uint8))
            for token in self._added:  # must stay whole
                at = data.find(token)
                while at >= 0:
                    starts[at + 1:at + len(token)] = False
                    at = data.find(token, at + 1)
            starts[text_ends[text_ends < total]] = starts[0] = True
            offsets = np.append(np.flatnonzero(starts), total)
            parts = pa.Array.from_buffers(
                pa.string(), len(offsets) - 1,
                [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
            ).dictionary_encode()
            which = parts.indices.to_numpy()
            found = self._parts(parts.dictionary.to_pylist())
            ends_in_parts = np.searchsorted(offsets, text_ends)
        else:
            found = self._encode(texts)
            which = np.arange(len(texts))
            ends_in_parts = which + 1
        # The end id is one more part, put in after the last part of each text.
        which = np.insert(which, ends_in_parts, len(found))
        found = [*found, np.array([END_ID], ID_TYPE).tobytes()]
        flat = np.frombuffer(b"".join(found), ID_TYPE)
        size = np.fromiter(map(len, found), np.int64, len(found)) // ID_TYPE.itemsize
        first = np.cumsum(size) - size
        size, first = size[which], first[which]
        ends = np.cumsum(size)
        at = np.repeat(first - ends + size, size)
        at += np.arange(len(at))
        return flat[at], ends[ends_in_parts + np.arange(len(texts))]
