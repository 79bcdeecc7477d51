"""Token ids and offsets of whole texts, with each distinct piece encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trove.llm.held import held

CACHED_PIECES = 600_000
#: Characters of text that are cut into pieces at a time.
PORTION = 4_000_000
#: Byte-level tokenizers never join a letter to the mark after it, nor a single line break to what is around it.
CUTS = ((r"(\pL)([.,;:!?])", "\\1\0\\2"), (r"([\pL\pN\pP])\n([\pL\pN\pP])", "\\1\0\n\0\\2"))
#: Where words are lower-cased and composed first, a rare letter may end in an accent that joins the mark.
WORD_CUTS = ((r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])", "\\1\0\\2"), CUTS[1])
#: Byte-level tokenizers may join a space to white space after it.
SPACE_RUN = re.compile(r" \s")


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file; tasks get the text, not the path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """The character by which byte-level tokenizers write each byte: printable ones stay, others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + i for i, b in enumerate(others)}


def _drops_space(rules: dict) -> bool:
    """Whether the definition is a BPE over lower-cased words that drops the white space between them."""
    changes = [n["type"] for n in (rules.get("normalizer") or {}).get("normalizers", [])]
    steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (changes == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and " " not in steps[0]["pattern"].get("Regex", " ")
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"])


def _older_half(cache: dict[str, bytes]) -> dict[str, bytes]:
    """The entries added first, which are the more frequent pieces."""
    return dict(islice(cache.items(), len(cache) // 2))


class Encoder:
    """Encodes texts as the ``tokenizers`` library does, without adding special tokens.

    Two kinds of BPE never join a space to the word before it, so a text's ids are
    those of its pieces: words, each with the space before it, and marks.  Pieces
    repeat, so their ids are kept.  Byte-level BPE joins a single space to the word
    after it; BPE over words drops white space.  Where that rule may not hold (other
    kinds of tokenizer, runs of white space, special tokens written out in the text)
    the library gets the whole text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        self.special = [t["content"] for t in rules.get("added_tokens") or []]
        before = rules.get("pre_tokenizer") or {}
        byte_level = (rules.get("normalizer") is None and before.get("type") == "ByteLevel"
                      and not before.get("add_prefix_space") and before.get("use_regex", True))
        self.drops_space = _drops_space(rules)
        self.by_piece = byte_level or self.drops_space
        self.pieces: dict[str, bytes] = {}
        self.letters, self.model = _byte_letters(), self.tokenizer.model
        self.space = chr(self.letters[32])

    def _learn(self, pieces: list[str]) -> None:
        new = [p for p in pieces if p not in self.pieces]
        if len(self.pieces) + len(new) > CACHED_PIECES:
            self.pieces = _older_half(self.pieces)
            new = [p for p in pieces if p not in self.pieces]
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            self.pieces.update(zip(part, self._encode_pieces(part)))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            word = piece.removeprefix(" ")
            if word.isalpha() and (word.isascii() or not self.drops_space):
                # letters alone reach the model as one unit, so it can be asked directly
                if self.drops_space:
                    written = word.lower()
                elif piece.isascii():
                    written = piece.replace(" ", self.space)
                else:
                    written = piece.encode().decode("latin-1").translate(self.letters)
                found = self.model.tokenize(written)
                out[i] = array("I", [t.id for t in found]).tobytes()
            else:
                rest.append(i)
        for i, encoding in zip(rest, self.tokenizer.encode_batch([pieces[i] for i in rest], add_special_tokens=False)):
            out[i] = self._values(encoding)
        return out

    def _has_pieces(self, text: str) -> bool:
        """Whether the text can be encoded piece by piece."""
        return (bool(text) and self.by_piece and "\0" not in text and not any(t in text for t in self.special)
                and (self.drops_space or SPACE_RUN.search(text) is None))

    def _values(self, encoding) -> bytes:
        return array("I", encoding.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        in_pieces, length = [], 0
        for i, text in enumerate(texts):
            if self._has_pieces(text):
                in_pieces.append(i)
                length += len(text)
            elif text:
                out[i] = self._values(self.tokenizer.encode(text, add_special_tokens=False))
            if in_pieces and (length > PORTION or i == len(texts) - 1):
                for k, values in zip(in_pieces, self._encode_cut([texts[k] for k in in_pieces])):
                    out[k] = values
                in_pieces, length = [], 0
        return out

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        """Values of texts put together from those of their distinct pieces."""
        marked = pc.replace_substring(pa.array(texts, pa.large_string()), " ", "\0 ")
        for pattern, cut in WORD_CUTS if self.drops_space else CUTS:
            marked = pc.replace_substring_regex(marked, pattern, cut)
        pieces = pc.split_pattern(marked, "\0")
        coded = pieces.values.dictionary_encode()
        distinct, code = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        self._learn(distinct)
        found = [self.pieces[p] for p in distinct]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        start, n = np.cumsum(size) - size, size[code]
        end = np.concatenate([[0], np.cumsum(n)])
        values = np.frombuffer(b"".join(found), dtype="<u4")[np.repeat(start[code] - end[:-1], n) + np.arange(end[-1])]
        values = self._placed(values, n, pieces)
        bounds = end[pieces.offsets.to_numpy()]
        return [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

    def _placed(self, values: np.ndarray, n: np.ndarray, pieces: pa.LargeListArray) -> np.ndarray:
        """The values as they are in the whole text; ``n`` of them belong to each piece."""
        return values


class OffsetEncoder(Encoder):
    """Gives the character spans of the tokens instead of their ids."""

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [self._values(e) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def _values(self, encoding) -> bytes:
        return np.array(encoding.offsets, dtype="<u4").tobytes()

    def _placed(self, values: np.ndarray, n: np.ndarray, pieces: pa.LargeListArray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(pc.utf8_length(pieces.values).to_numpy())])
        offsets = pieces.offsets.to_numpy()
        in_text = before[:-1] - np.repeat(before[offsets[:-1]], np.diff(offsets))
        return values + np.repeat(in_text, n).astype("<u4")

    def spans(self, texts: list[str]) -> list[np.ndarray]:
        """Start and end of each token of each text, in characters."""
        return [np.frombuffer(joined, dtype="<u4").reshape(-1, 2).astype(np.int64) for joined in self.encode(texts)]


def encoder(kind: type, definition: str) -> Encoder:
    """The worker's encoder for a definition, kept from task to task."""
    return held((kind.__name__, definition), lambda: kind(definition))
