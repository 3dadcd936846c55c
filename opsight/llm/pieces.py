"""SentencePiece encoding that knows where every piece comes from, and decoding.

A text is first normalised through the model's compiled character map: at
each place the longest listed prefix is replaced. The byte of the source
that each byte of the result comes from is recorded meanwhile, so that every
piece of the encoded text can be traced to a span of the original bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from opsight.llm.chunks import ChunkEncoder, flat_ids
from opsight.llm.texts import by_bytes, ids_and_texts, read_documents
from opsight.llm.token_counts import vocabulary_file

PIECE_MODEL = "piece_bpe_32k.model"
_BLANK = "▁"  # stands for a blank in pieces


class CharacterMap:
    """The compiled character map of a model: a double-array trie of UTF-8 prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest listed prefix of ``text[start:]``, if any."""
        units, found = self._units, None
        at = self._child(0)
        for i in range(start, len(text)):
            at ^= text[i]
            unit = units[at]
            if unit & 0x800000FF != text[i]:
                break
            at ^= self._step(unit)
            if unit >> 8 & 1:  # a prefix ends here; its value lies in the next unit
                value = units[at] & 0x7FFFFFFF
                found = i + 1 - start, self._texts[value : self._texts.index(b"\0", value)]
        return found

    def _child(self, node: int) -> int:
        return node ^ self._step(self._units[node])

    @staticmethod
    def _step(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceEncoder:
    """A SentencePiece model whose normalisation is done here, with the alignment kept."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = self.library.eos_id()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self._prefix, self._trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self._blank = _BLANK if spec.escape_whitespaces else " "
        whole = [p.piece for p in proto.pieces if _BLANK in p.piece.lstrip(_BLANK)]
        marked = [p.piece for p in proto.pieces if p.type == p.USER_DEFINED]
        # Pieces never run on into the next blank, unless the model lists such ones.
        split = (lambda text: [text]) if whole or marked or not spec.escape_whitespaces or proto.trainer_spec.model_type != 2 else self._words
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = b"", False, False, False
        plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.chunks = ChunkEncoder(lambda chunks: flat_ids(plain.encode(chunks, num_threads=1)), split)
        self._plain, self._sizes = plain, {}

    @staticmethod
    def _words(text: str) -> list[str]:
        if "\0" in text:
            return [text]
        first, *rest = text.replace(_BLANK, "\0" + _BLANK).split("\0")
        if _BLANK not in rest:
            return [first, *rest] if first else rest
        words = [first] if first else []
        blanks = ""
        for word in rest:
            if word == _BLANK:  # a run of blanks belongs to the word after it
                blanks += word
            else:
                words.append(blanks + word)
                blanks = ""
        return words + [blanks] * bool(blanks)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte where each of its bytes starts, with the source's length at the end."""
        source = text.encode()
        if not self.map and not self._trim:
            prefix = self._blank * bool(self._prefix and text)
            own = np.frombuffer(source, np.uint8)
            wide = np.where(own == 0x20, len(self._blank.encode()), 1)
            start = np.repeat(np.arange(len(own)), wide)
            return prefix + text.replace(" ", self._blank), np.concatenate([np.zeros(len(prefix.encode()), np.int64), start, [len(own)]])
        parts: list[bytes] = []
        starts: list[int] = []
        at = 0
        while at < len(source):
            found = self.map.longest(source, at) if self.map else None
            if found is None:
                lead = source[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = size, source[at : at + size]
            parts.append(found[1])
            starts.append(at)
            at += found[0]
        if self._trim:
            parts, starts = self._trimmed(parts, starts)
        blank = self._blank.encode()
        if self._prefix and parts:
            parts, starts = [b" ", *parts], [starts[0], *starts]
        parts = [p.replace(b" ", blank) for p in parts]
        ends = starts[-1:] and [len(source) if not self._trim else self._end]
        return b"".join(parts).decode(), np.array([s for s, p in zip(starts, parts) for _ in p] + (ends or [len(source)]), np.int64)

    def _trimmed(self, parts: list[bytes], starts: list[int]) -> tuple[list[bytes], list[int]]:
        """Without blanks at either end, and with one for each run of them."""
        out, at, after_blank = [], [], True
        for part, start in zip(parts, starts):
            while after_blank and part.startswith(b" "):
                part = part[1:]
            if part:
                out.append(part)
                at.append(start)
                after_blank = part.endswith(b" ")
        self._end = starts[-1] if starts else 0
        blanks = b" ", _BLANK.encode()  # once escaped, both look the same
        while out and out[-1].endswith(blanks):
            self._end = at[-1]
            out[-1] = out[-1][:-1] if out[-1].endswith(b" ") else out[-1][: -len(blanks[1])]
            if not out[-1]:
                out.pop()
                at.pop()
        return out, at

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and the bytes where they start, with the end of the last."""
        normalised = [self.normalise(t) for t in texts]
        ids, ends = self.chunks.encode([n for n, _ in normalised])
        sizes = self._sizes_of(ids)
        for (_, source), a, b in zip(normalised, ends.tolist(), ends[1:].tolist()):
            yield ids[a:b], source[np.concatenate([[0], np.cumsum(sizes[a:b])])]

    def _sizes_of(self, ids: np.ndarray) -> np.ndarray:
        """How many bytes of normalised text each piece covers; a piece for a single byte covers one."""
        if "all" not in self._sizes:
            plain = self._plain
            self._sizes["all"] = np.array([1 if plain.is_byte(i) else len(plain.id_to_piece(i).encode()) for i in range(plain.get_piece_size())])
        return self._sizes["all"][ids]


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Every document's piece ids with the end id (``ids``) and the bytes of its text they come from.

    Piece ``i`` comes from the UTF-8 bytes ``starts[i]`` to ``starts[i + 1]``
    of the text; the end id comes from none and has no entry. A null text is
    an empty one, which gives the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in by_bytes(batches):
            ids, starts = zip(*encoder.encode(batch.column("text").to_pylist()))
            columns = [pa.array([np.append(i, encoder.end_id).astype(np.int32) for i in ids], pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "ids", "starts"])

    return ids_and_texts(docs).mapInArrow(encode, "doc_id long, ids array<int>, starts array<long>")


def check_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every document and return digests of both instead of the pieces.

    ``n_tokens`` counts all ids, the end id included. ``ids_sha256`` is the
    digest of the decimal ids joined by blanks, ``decoded_sha256`` that of
    the text decoded from them. ``gapless`` says whether the pieces' spans
    follow each other from the first byte of the text to its last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value)
        for batch in by_bytes(batches):
            texts, rows = batch.column("text").to_pylist(), []
            sizes = pa.compute.binary_length(batch.column("text")).to_pylist()
            for size, (ids, starts) in zip(sizes, encoder.encode(texts)):
                numbers = [*ids.tolist(), encoder.end_id]
                decoded = encoder.library.decode(numbers)
                gapless = bool(starts[0] == 0 and starts[-1] == size and (np.diff(starts) >= 0).all())
                rows.append((len(numbers), hashlib.sha256(" ".join(map(str, numbers)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), gapless))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "gapless"])

    return ids_and_texts(docs).mapInArrow(check, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, gapless boolean")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded texts of all documents."""
    return check_pieces(read_documents(spark, data_dir), model or vocabulary_file(PIECE_MODEL))
