"""Token ids of whole texts through the ``tokenizers`` library, with a word cache.

The vocabulary must split on white space before it merges, as those with word
ends do. A text then encodes to the ids of its words and marks, one after the
other, so each distinct one needs to be encoded only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

from tablefeed.llm.common import held

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
WORD_END = "</w>"
CACHED_PIECES = 800_000  # in each of two generations, about 160 MB
LONGEST_CACHED = 48
GROUP_BYTES = 1 << 20
RUNS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|[_\x1c-\x1f])+")
# What is looked up of a text: its runs of ASCII and Latin-1 letters, single digits and runs of marks. A
# chunk without white space that holds an apostrophe, "<" or any other character is looked up whole.
LATIN = rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]"
PIECES = re.compile(
    rb"(?:[^\s'<\x80-\xff]++|%s)*+['<\x80-\xff]\S*+|(?:[A-Za-z]++|%s)++|[0-9]|[^A-Za-z0-9\s\x80-\xff]++" % (LATIN, LATIN)
)
# Takes ASCII letters, digits and most marks out of a text, to see whether letters are all that is left.
PLAIN = dict.fromkeys(map(ord, "0123456789!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"))


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary's JSON text; by default ``word_bpe_49k.json`` under ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, keeping what it has encoded.

    Two generations of pieces are kept. When the newer one is full it becomes
    the older one, so frequent pieces stay and memory is bounded.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        words = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(words.values()) + 1, bool)
        self.ends_word[[i for word, i in words.items() if word.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode(self, chunks: list[str]) -> list[bytes]:
        batch = getattr(self.tokenizer, "encode_batch_fast", self.tokenizer.encode_batch)
        return [np.array(e.ids, "<u4").tobytes() for e in batch(chunks, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Like ``_encode`` for words of letters: one call, cut where a token ends a word."""
        ids = self._encode([" ".join(words)])[0]
        cuts = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 4).tolist()
        if len(cuts) != len(words):
            return self._encode(words)
        return [ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _learn(self, pieces: set[bytes]) -> None:
        """Encode new pieces: words of letters with one call, and what holds other characters by its runs."""
        known, older = self.known, self.older
        found = pieces.intersection(older)
        known.update(zip(found, map(older.__getitem__, found), strict=True))
        new = [piece.decode("utf-8") for piece in pieces.difference(found)]
        others = [text for text in new if not text.isalpha()]
        new = [text for text in new if text.isalpha()]
        lower = [text.lower() if text.isascii() else text for text in new]
        runs = {run for text in others for run in self._runs(text)}
        letters = list({*lower, *filter(str.isalpha, runs)})
        ids = dict(zip(letters, self._encode_words(letters), strict=True)) if letters else {}
        if rest := list(runs.difference(letters)):
            ids.update(zip(rest, self._encode(rest), strict=True))
        known.update(zip(map(str.encode, new), map(ids.__getitem__, lower), strict=True))
        for text in others:
            known[text.encode()] = b"".join(map(ids.__getitem__, self._runs(text)))

    @staticmethod
    def _runs(text: str) -> list[str]:
        """The runs of letters, single digits and runs of marks of a text that is known to split there."""
        # Contractions and special tokens written out stay whole.
        split = "'" not in text and "<" not in text and (text.isascii() or text.translate(PLAIN).lower().isalpha())
        return RUNS.findall(text) if split else [text]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes; none for a null or blank text."""
        group, size = [], 0
        for text in texts:
            group.append(PIECES.findall(text.encode("utf-8", "replace")) if text else [])
            size += len(text or "")
            if size >= GROUP_BYTES:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        known = self.known
        new = set().union(*group).difference(known)
        long = {piece for piece in new if len(piece) > LONGEST_CACHED}
        self._learn(new)
        for pieces in group:
            yield b"".join(map(known.__getitem__, pieces))
        for piece in long:
            del known[piece]


def encoder(vocabulary: str) -> PieceEncoder:
    """The worker process's encoder for this vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return held(("encoder", hash(vocabulary)), lambda: PieceEncoder(vocabulary))
