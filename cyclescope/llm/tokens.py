"""Token ids of many texts with a tokenizer file, each different word encoded once."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cyclescope.llm.words import column_bytes, read_words, splitter

#: Different words whose ids a worker remembers, at some 24 bytes each; beyond that it drops those it met only once.
REMEMBERED = 1_000_000
#: Characters at which words are parted. Every tokenizer takes them as white space.
_SPACES = splitter(b" \t\n\r")
#: Most tokenizers also part a letter from these, so that "word" and "word," needn't both be encoded.
MARKS = b".,;:!?"
_SPACES_AND_MARKS = splitter(b" \t\n\r", marks=MARKS)
#: Words encoded as one text. The library takes about as long to begin a text as to encode a word.
JOINED = 500


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``start``, one run after the other."""
    ends = np.cumsum(size)
    return np.arange(size.sum()) + np.repeat(start - (ends - size), size)


class Encoder:
    """Encodes columns of texts with the ``tokenizers`` library.

    A tokenizer that drops white space encodes each word by itself, so a worker
    remembers the ids of words it has met. Most different words of a large corpus come
    once, so only words that come again are remembered for long. Any other tokenizer gets whole texts.

    New words are encoded many at a time, as one text with a sign between them whose id shows where
    each ends. Where a word has that id itself, they are encoded one by one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, "rb") as file:
            content = file.read()
        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.sha256 = hashlib.sha256(content).hexdigest()
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        probe = ["Ab", "é,", "c's", "1"]
        self.by_word = self._encode(["\n".join(probe) + " " + "\t".join(probe)])[0] == sum(self._encode(probe * 2), [])
        self.how = _SPACES_AND_MARKS if self.by_word and self._parts_marks() else _SPACES
        self.sign = self._encode(["^"])[0]
        self.names = np.empty(0, np.uint64)
        self.start = self.size = np.empty(0, np.int32)
        self.ids = np.empty(0, self.kind)
        self.again = np.empty(0, bool)

    def _drop_rare(self) -> None:
        """Forget the words that didn't come again since this was last called."""
        start, self.size = self.start[self.again], self.size[self.again]
        self.ids = self.ids[_spread(start, self.size)]
        self.start = (np.cumsum(self.size) - self.size).astype(np.int32)
        self.names = self.names[self.again]
        self.again = np.zeros(len(self.names), bool)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        # The library's results are many times larger than the ids, so few are alive at a time.
        return [x.ids for at in range(0, len(texts), 10_000)
                for x in self.tokenizer.encode_batch_fast(texts[at:at + 10_000], add_special_tokens=False)]

    def _parts_marks(self) -> bool:
        """Whether a letter and a mark after it are always encoded apart."""
        parts, marks = self.tokenizer.pre_tokenizer, MARKS.decode()
        # Ids alone could be those of two parts by chance, as long as no learnt piece joins them.
        if parts is None or any(len(parts.pre_tokenize_str(f"b{mark}")) != 2 for mark in marks):
            return False
        added = pa.array([token.content for token in self.tokenizer.get_added_tokens_decoder().values()], pa.string())
        probe = [(word, mark + rest) for mark in marks for word in ("b", "Ab", "U.S", "e.g") for rest in ("", "a", "1", "'s", '"')]
        return (len(read_words(added, _SPACES_AND_MARKS).name) == len(read_words(added, _SPACES).name)
                and self._encode([a + b for a, b in probe]) == [sum(self._encode([a, b]), []) for a, b in probe])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and how many each has."""
        ids, size = [np.empty(0, self.kind)], [np.empty(0, np.int64)]
        for at in range(0, len(words), JOINED):
            part = words[at:at + JOINED]
            found = np.array(self._encode([(b" ^ ".join(part) + b" ^").decode("utf-8", "replace")])[0], self.kind)
            ends = np.flatnonzero(found == self.sign[0]) if len(self.sign) == 1 else []
            if len(ends) == len(part):
                ids.append(np.delete(found, ends))
                size.append(np.diff(ends, prepend=-1) - 1)
            else:
                each = self._encode([word.decode("utf-8", "replace") for word in part])
                ids.append(np.array([i for x in each for i in x], self.kind))
                size.append(np.array([len(x) for x in each], np.int64))
        return np.concatenate(ids), np.concatenate(size)

    def _learn(self, names: np.ndarray, words: list[bytes]) -> None:
        """Remember new words, whose names rise."""
        ids, size = self._encode_words(words)
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        at = np.searchsorted(self.names, names)
        self.names = np.insert(self.names, at, names)
        self.start = np.insert(self.start, at, start)
        self.size = np.insert(self.size, at, size)
        self.again = np.insert(self.again, at, False)

    def _places(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the names are, or would be, among those remembered, and whether they are."""
        at = np.searchsorted(self.names, names)
        known = at < len(self.names)
        known[known] = self.names[at[known]] == names[known]
        return at, known

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the n + 1 bounds of the texts' shares of them."""
        if not self.by_word:
            ids = self._encode([x or "" for x in texts.to_pylist()])
            return (np.fromiter((i for x in ids for i in x), self.kind),
                    np.cumsum([0, *map(len, ids)], dtype=np.int64))
        words = read_words(texts, self.how)
        data, _ = column_bytes(texts)
        found = pa.array(words.name).dictionary_encode()
        which, names = found.indices.to_numpy(), found.dictionary.to_numpy()
        order = np.argsort(names)
        names = names[order]
        if len(self.names) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self._drop_rare()
        at, known = self._places(names)
        self.again[at[known]] = True
        if not known.all():
            first = np.empty(len(names), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            first = first[order[~known]]
            raw = data.tobytes()
            self._learn(names[~known], [raw[a:b] for a, b in zip(words.start[first].tolist(), words.stop[first].tolist())])
            at, _ = self._places(names)
        place = np.empty(len(names), np.int64)
        place[order] = at
        place = place[which]
        size = self.size[place]
        return self.ids[_spread(self.start[place], size)], np.r_[0, np.cumsum(size)][words.first]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file, kept from task to task."""
    return Encoder(path)
