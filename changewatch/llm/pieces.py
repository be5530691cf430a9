"""SentencePiece encoding with source offsets, and decoding.

Normalisation reads each text through the model's compiled character map,
always taking the longest prefix that the map knows, and records for every
normalised byte where it came from. The normalised text falls into chunks that
no piece of the vocabulary can cross. Each distinct chunk of a batch is encoded
once; pieces are then dealt to all its places and projected to byte spans of
the original text.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as formats

from changewatch.llm.texts import map_texts, slices

SPACE = "▁".encode()
#: Stands between chunks while they are encoded; as a control character it is in no piece.
BETWEEN = b"\x01"
_RUN = 1 << 12
#: Bytes that remembered chunks may take, and what each takes beside its text and ids.
_KNOWN, _ENTRY = 64 << 20, 160


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements of a compiled character map: a double-array trie, then its texts, each ended by a zero byte."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], np.uint32).tolist()
    texts = compiled[4 + size :]
    skip = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    found = {}
    todo = [(skip(units[0]), b"")]
    while todo:
        node, key = todo.pop()
        for byte in range(1, 256):
            at = node ^ byte
            if at < len(units) and units[at] & 0x800000FF == byte:
                after = at ^ skip(units[at])
                if units[at] & 0x100:
                    start = units[after] & 0x7FFFFFFF
                    found[key + bytes([byte])] = texts[start : texts.index(b"\0", start)]
                todo.append((after, key + bytes([byte])))
    return found


class Normalised(NamedTuple):
    """Normalised bytes of several texts, the source byte that each came from, and where each text starts. ``source`` has one entry more."""

    data: np.ndarray
    source: np.ndarray
    bounds: np.ndarray


class Encoder:
    """A byte-pair model with byte fallback, ready to encode many texts."""

    def __init__(self, model: bytes):
        own = formats.ModelProto.FromString(model)
        rules = own.normalizer_spec
        if rules.remove_extra_whitespaces and not rules.add_dummy_prefix:
            raise ValueError("a model that tidies spaces must put a mark before each text")
        if own.trainer_spec.model_type != formats.TrainerSpec.BPE or not own.trainer_spec.byte_fallback or own.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("only byte-pair models with byte fallback and a mark before words are supported")
        if any(p.type == formats.ModelProto.SentencePiece.USER_DEFINED for p in own.pieces):
            raise ValueError("models with user-defined symbols aren't supported")
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.map = character_map(rules.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        self.first = np.zeros(256, bool)
        self.first[[key[0] for key in self.map]] = True
        self.prefix, self.tidy = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = "identity", False, False, False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=own.SerializeToString())
        plain = [p.piece.encode() for p in own.pieces if p.type == formats.ModelProto.SentencePiece.NORMAL]
        self.length = np.array([1 if p.type == formats.ModelProto.SentencePiece.BYTE else len(p.piece.encode()) for p in own.pieces])
        joined = np.frombuffer(b"\0".join(plain), np.uint8)
        #: Neighbouring bytes that some piece has, or that are inside one character.
        self.joint = np.zeros((256, 256), bool)
        self.joint[joined[:-1], joined[1:]] = True
        self.joint[:, 0x80:0xC0] = True
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in plain)

    def normalise(self, data: np.ndarray, bounds: np.ndarray) -> Normalised:
        """Map characters, mark spaces and put the mark for a word's start before each text that isn't empty."""
        if self.map:
            at, size, texts = self._mapped(data, bounds)
        else:
            at, texts = np.flatnonzero(data == 0x20), None
            size = np.ones(len(at), np.int64)
        lengths = np.ones(len(data) + 1, np.int64)
        lengths[-1] = 0
        for k in range(1, int(size.max(initial=1))):
            lengths[at[size > k] + k] = 0
        lengths[at] = 3 if texts is None else [len(t) for t in texts]
        if self.prefix:
            begins = bounds[:-1][np.diff(bounds) > 0]
        else:
            begins = np.zeros(0, np.int64)
        extra = np.zeros(len(data) + 1, np.int64)
        extra[begins] = len(SPACE)
        ends = np.cumsum(lengths + extra)
        starts = ends - lengths
        out = np.empty(int(ends[-1]), np.uint8)
        kept = lengths == 1
        out[starts[kept]] = data[kept[:-1]]
        for k, byte in enumerate(SPACE):
            out[starts[begins] - len(SPACE) + k] = byte
        if texts is None:
            for k, byte in enumerate(SPACE):
                out[starts[at] + k] = byte
        else:
            filled = np.frombuffer(b"".join(texts), np.uint8)
            sizes = lengths[at]
            out[np.repeat(starts[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(filled))] = filled
        source = np.append(np.repeat(np.arange(len(data) + 1), lengths + extra), len(data))
        made = Normalised(out, source, (ends - lengths - extra)[bounds])
        return self._tidied(made) if self.tidy else made

    def _mapped(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Where the longest known prefixes start, their sizes and replacements; spaces become marks."""
        text = data.tobytes()
        places, sizes, texts = [], [], []
        done = 0
        ends = bounds[np.searchsorted(bounds, possible := np.flatnonzero(self.first[data] | (data == 0x20)), "right")]
        for i, end in zip(possible.tolist(), ends.tolist()):
            if i < done:
                continue
            for size in range(min(self.longest, end - i), 0, -1):
                if (new := self.map.get(text[i : i + size])) is not None:
                    break
            else:
                if text[i] != 0x20:
                    continue
                size, new = 1, b" "
            places.append(i)
            sizes.append(size)
            texts.append(new.replace(b" ", SPACE))
            done = i + size
        return np.array(places, np.int64), np.array(sizes, np.int64), texts

    def _tidied(self, made: Normalised) -> Normalised:
        """Without marks at the end of a text and those after another mark, the one put before the text included."""
        data, source, bounds = made
        mark = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            mark[:-3] = (data[:-2] == SPACE[0]) & (data[1:-1] == SPACE[1]) & (data[2:] == SPACE[2])
        at = np.flatnonzero(mark)
        text = np.searchsorted(bounds, at, "right") - 1
        drop = np.zeros(len(at), bool)
        drop[1:] = (at[1:] == at[:-1] + 3) & (text[1:] == text[:-1])
        closing = np.zeros(len(at), bool)
        for k in range(len(at) - 1, -1, -1):
            follows = k + 1 < len(at) and at[k + 1] == at[k] + 3 and text[k + 1] == text[k] and closing[k + 1]
            closing[k] = follows or at[k] + 3 == bounds[text[k] + 1]
        gone = at[drop | closing]
        keep = np.ones(len(data) + 1, bool)
        for k in range(3):
            keep[gone + k] = False
        return Normalised(data[keep[:-1]], source[keep], np.concatenate([[0], np.cumsum(keep)])[bounds])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in turn, the source byte at which each piece ends, and where each text's ids start."""
        text, source, starts = self.normalise(data, bounds)
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        cut = np.ones(len(text), bool)
        cut[1:] = ~self.joint[text[:-1], text[1:]]
        if self.words_apart:
            mark = np.zeros(len(text) + 3, bool)
            mark[3:-2] = (text[:-2] == SPACE[0]) & (text[1:-1] == SPACE[1]) & (text[2:] == SPACE[2])
            cut |= mark[3:] & ~mark[:-3]
        cut[starts[:-1][starts[:-1] < len(text)]] = True
        edges = np.append(np.flatnonzero(cut), len(text)).astype(np.int32)
        chunks = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(text)).dictionary_encode()
        ids, first = self._distinct(chunks.dictionary.to_pylist())
        which = chunks.indices.to_numpy()
        size = np.diff(first)[which]
        ends = np.cumsum(size)
        out = ids[np.repeat(first[which] - (ends - size), size) + np.arange(int(ends[-1]))]
        piece_end = np.cumsum(self.length[out])
        per_text = np.concatenate([[0], ends])[np.searchsorted(edges, starts)]
        # A character that falls into several byte pieces belongs to the last of them.
        padded = np.append(text, 0)
        while len(inside := np.flatnonzero((padded[piece_end] & 0xC0) == 0x80)):
            piece_end[inside] -= 1
        return out, source[piece_end], per_text

    def _distinct(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks in turn, and where each chunk's ids start. Chunks seen before are remembered."""
        if self.held > _KNOWN:
            self.known.clear()
            self.held = 0
        new = [chunk for chunk in chunks if chunk not in self.known]
        if new:
            size = np.array([len(chunk.encode()) for chunk in new]) + len(BETWEEN)
            self.held += 2 * int(size.sum()) + _ENTRY * len(new)
            group = np.cumsum(size) // _RUN
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(new)]
            texts = [BETWEEN.decode().join([*new[a:b], ""]) for a, b in zip(edges, edges[1:])]
            ids = np.concatenate([np.array(x, np.int32) for x in self.encoder.encode(texts, num_threads=1)])
            last = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(size))
            data, start = ids.tobytes(), 0
            for chunk, end in zip(new, (4 * last).tolist()):
                self.known[chunk] = data[start:end]
                start = end + 4
        found = [self.known[chunk] for chunk in chunks]
        return np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *map(len, found)]) // 4

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts that the ids stand for."""
        return self.decoder.decode([one.tolist() for one in np.split(ids, starts[1:-1])], num_threads=1)


@lru_cache(2)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model file's bytes, built once in each process."""
    return Encoder(model)


def encode_texts(documents: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] | list[str] = ("doc_id",)) -> DataFrame:
    """Encode every whole text, and decode the ids again.

    Returns the columns ``keep``, ``ids`` (without ids for begin and end),
    ``ends`` (the byte of the UTF-8 text at which each piece ends; the next one
    starts there; spaces that the model drops go with a neighbouring piece) and
    ``decoded``, the text that the ids stand for. The model file is read on the
    driver and shipped. Null and empty texts have no pieces; repeated rows are
    each encoded.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(column: pa.Array) -> list[pa.Array]:
        own = encoder(model.value)
        ids, ends, texts, edges = [], [], [], [np.zeros(1, np.int64)]
        for part in slices(column):
            found, end, starts = own.encode(part.data, part.bounds)
            own_start = np.repeat(part.bounds[:-1], np.diff(starts))
            ids.append(found)
            ends.append((end - own_start).astype(np.int32))
            texts += own.decode(found, starts)
            edges.append(starts[1:] + edges[-1][-1])
        offsets = pa.array(np.concatenate(edges), pa.int32())
        flat = lambda parts: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *parts]), pa.int32()))
        return [flat(ids), flat(ends), pa.array(texts, pa.string())]

    return map_texts(documents, text, [*keep], run, "ids array<int>, ends array<int>, decoded string")
