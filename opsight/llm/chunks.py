"""Encoding texts in chunks that no token crosses, each distinct chunk once.

Natural text repeats its words, so most of the work of an encoder is done
on words it has met before. ``ChunkEncoder`` remembers the ids of each
distinct chunk and puts whole texts together from them with array lookups.
The result is exactly what the encoder gives for the whole text, provided
that texts are split only where it never joins characters into one token.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

# White space by Unicode's property and by Python's ``\s``, which adds 1C-1F.
_SPACE = "\\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK_AFTER_TEXT = re.compile(f"(?<=[^{_SPACE}])(?= )")
LONG_TEXT = 200_000  # characters encoded at once


def split_between_words(text: str) -> list[str]:
    """Words without the blanks between them, for encoders that drop white space."""
    return text.split(" ")


class ChunkEncoder:
    """Token ids of whole texts, with a bounded memory of distinct chunks.

    ``encode`` maps a list of chunks to all their ids in one array and the
    number of each chunk's; ``split`` cuts a text into chunks. When more than ``most`` characters are remembered, the
    memory starts afresh with the next batch, which costs time only.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], split: Callable[[str], list[str]] = split_between_words, most: int = 8_000_000):
        self._encode, self._split, self._most = encode, split, most
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[str, int] = {}
        self._chars = 0
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        flat, lengths = self._encode(chunks)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
        first = len(self._codes)
        self._codes.update(zip(chunks, range(first, first + len(chunks))))
        self._chars += sum(map(len, chunks)) + 8 * len(chunks)

    def codes(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The code of every chunk, and for each text the place after its last chunk, from 0."""
        parts = [self._split(t) for t in texts]
        return self._known([c for part in parts for c in part]), np.cumsum([0, *map(len, parts)])

    def _known(self, chunks: list[str]) -> np.ndarray:
        if self._chars > self._most:
            self._forget()
        codes = list(map(self._codes.get, chunks))
        if None in codes:
            self._learn(list(dict.fromkeys(c for c, k in zip(chunks, codes) if k is None)))
            codes = list(map(self._codes.get, chunks))
        return np.array(codes, dtype=np.int64)

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """The number of tokens of each text."""
        codes, ends = self.codes(texts)
        sums = np.concatenate([[0], np.cumsum(self.lengths[codes])])
        return np.diff(sums[ends])

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and for each text the place after its last id, from 0."""
        return self._ids_of(*self.codes(texts))

    def spread(self, chunks: list[str], places: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts given as places in a list of distinct ``chunks``, and the place after each text's last."""
        return self._ids_of(self._known(chunks)[places], ends)

    def _ids_of(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[codes]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(sums[-1]) + np.repeat(self.starts[codes] - sums[:-1], lengths)
        return self.ids[at], sums[ends]


def flat_ids(found: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths


# How the word vocabulary cuts a chunk, for lower-case characters up to U+00FF.
_LETTER, _NUMBER, _BLANKS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t\n\x0b\x0c\r \x85\xa0"
_WORD_PART = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^{_BLANKS}{_LETTER}{_NUMBER}]+")


class _WordVocabulary:
    """Encodes chunks with a vocabulary file whose tokens never hold white space.

    Chunks of characters up to U+00FF are cut here and encoded in one call,
    by a library that is several times as fast for many short words. It
    knows no word ends, so a zero byte stands for them. All other chunks,
    those with a zero byte and those that may hold a special token go to
    the vocabulary's own library.
    """

    END = "</w>"

    def __init__(self, vocabulary: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self._own = Tokenizer.from_buffer(vocabulary)
        special = set(self._own.get_added_tokens_decoder())
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, i in self._own.get_vocab().items():
            if i not in special:
                text = token.removesuffix(self.END)
                ranks[bytes(byte_of[c] for c in text) + b"\0" * (text != token)] = i
        self._fast = tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(ranks.values()) + 1, bool)
        self._ends[[i for b, i in ranks.items() if len(b) > 1 and b.endswith(b"\0")]] = True

    def parts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case parts of texts up to U+00FF, and the number of each part's; none for blanks."""
        full = np.array([w[0] not in _BLANKS for w in words], bool)
        ids = np.array(self._fast.encode_ordinary("\0".join([*(w for w, f in zip(words, full) if f), ""])), np.uint32)
        lengths = np.zeros(len(words), np.int64)
        lengths[full] = np.diff(np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1]))
        return ids, lengths

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        easy = [max(c, default="") <= "\xff" and "\0" not in c and "<|" not in c for c in chunks]
        parts = [_WORD_PART.findall(c.lower()) if e else () for c, e in zip(chunks, easy)]
        ids = np.array(self._fast.encode_ordinary("".join(w + "\0" for part in parts for w in part)), np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1])  # after each part of a word
        lengths = np.diff(ends[np.cumsum([0, *map(len, parts)])])
        if all(easy):
            return ids, lengths
        hard = [i for i, e in enumerate(easy) if not e]
        other, other_lengths = flat_ids([e.ids for e in self._own.encode_batch_fast([chunks[i] for i in hard], add_special_tokens=False)])
        before = np.cumsum(lengths)[hard]
        lengths[hard] = other_lengths
        return np.insert(ids, np.repeat(before, other_lengths), other), lengths


def vocabulary_size(vocabulary: bytes) -> int:
    """How many ids a file of the tokenizers library has."""
    from tokenizers import Tokenizer

    return Tokenizer.from_buffer(vocabulary).get_vocab_size()


# The same parts by character class, for texts as Latin-1 bytes.
_BLANK, _LETTERS, _DIGIT, _OTHER = range(4)
_SMALL = bytes(range(256)).decode("latin-1").lower().encode("latin-1")
_CLASS = bytes([_BLANK if re.match(f"[{_BLANKS}]", c) else _LETTERS if re.match(f"[{_LETTER}]", c) else _DIGIT if re.match(f"[{_NUMBER}]", c) else _OTHER for c in map(chr, range(256))])
_ENDING = np.zeros((256, 256), np.uint8)  # by the two letters after an apostrophe, how many belong to it
_ENDING[[ord(c) for c in "stmd"]] = 1
for _pair in ("re", "ve", "ll"):
    _ENDING[ord(_pair[0]), ord(_pair[1])] = 2


class WordPartEncoder:
    """Token ids of whole texts by a vocabulary whose tokens never hold white space.

    Texts of characters up to U+00FF are cut into words, digits and runs of
    signs by array operations, and every distinct part is encoded once.
    Other texts, and those that may hold a special token, are encoded word
    by word (see ``ChunkEncoder``).
    """

    def __init__(self, vocabulary: bytes):
        words = _WordVocabulary(vocabulary)
        self._parts = ChunkEncoder(words.parts)
        self._words = ChunkEncoder(words, split_between_words)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and for each text the place after its last id, from 0."""
        easy, hard = {}, []
        for i, text in enumerate(texts):
            try:
                plain = text.encode("latin-1")
            except UnicodeEncodeError:
                plain = b"\0"
            if b"\0" in plain or b"<|" in plain:
                hard.append(i)
            else:
                easy[i] = plain
        ids, ends = self._encode_parts(list(easy.values()))
        if not hard:
            return ids, ends
        other, other_ends = self._words.encode([texts[i] for i in hard])
        lengths = np.zeros(len(texts), np.int64)
        lengths[list(easy)], lengths[hard] = np.diff(ends), np.diff(other_ends)
        is_hard = np.zeros(len(texts), bool)
        is_hard[hard] = True
        from_hard = np.repeat(is_hard, lengths)
        both = np.empty(len(from_hard), np.uint32)
        both[from_hard], both[~from_hard] = other, ids
        return both, np.concatenate([[0], np.cumsum(lengths)])

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """The number of tokens of each text."""
        return np.diff(self.encode(texts)[1])

    def _encode_parts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b"\n".join([*texts, b"\n\n"]).translate(_SMALL)  # line ends keep texts apart
        data, kind = np.frombuffer(text, np.uint8), np.frombuffer(text.translate(_CLASS), np.uint8)
        starts = np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)])
        quote = np.flatnonzero(data[:-2] == ord("'"))
        quote = quote[starts[quote] & (kind[quote + 1] == _LETTERS)]
        taken = _ENDING[data[quote + 1], data[quote + 2]]
        quote, taken = quote[taken > 0], taken[taken > 0]
        starts[quote + 1] = False
        starts[quote + 1 + taken] = True
        starts = np.flatnonzero(starts)
        offsets = pa.py_buffer(np.append(starts, len(data)))
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(text)]).dictionary_encode()
        _, ends, distinct = found.dictionary.buffers()
        ends, distinct = np.frombuffer(ends, np.int64, len(found.dictionary) + 1).tolist(), distinct.to_pybytes().decode("latin-1")
        places = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return self._parts.spread([distinct[a:b] for a, b in zip(ends, ends[1:])], found.indices.to_numpy(), np.searchsorted(starts, places))


@lru_cache(maxsize=1)
def word_encoder(vocabulary: bytes) -> WordPartEncoder:
    """Encoder for a vocabulary file whose tokens never hold white space."""
    return WordPartEncoder(vocabulary)


# How the byte-level vocabulary cuts a text before it joins bytes into tokens.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ByteEncoder:
    """Token ids of whole texts by a file of byte-level ranks, the end-of-text string as one token."""

    def __init__(self, ranks: bytes):
        import tiktoken

        own = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._library = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=own, special_tokens={END_OF_TEXT: len(own)})

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and for each text the place after its last id, from 0."""
        ids, lengths = flat_ids([self._encode(t) for t in texts])
        return ids, np.concatenate([[0], np.cumsum(lengths)])

    def _encode(self, text: str) -> list[int]:
        if len(text) <= LONG_TEXT:
            return self._library.encode(text, allowed_special="all")
        ids: list[int] = []
        start = 0
        while start < len(text):  # cut where a token ends in any case
            cut = _BLANK_AFTER_TEXT.search(text, start + LONG_TEXT)
            end = cut.start() if cut else len(text)
            ids += self._library.encode(text[start:end], allowed_special="all")
            start = end
        return ids


@lru_cache(maxsize=1)
def byte_encoder(ranks: bytes) -> ByteEncoder:
    return ByteEncoder(ranks)
