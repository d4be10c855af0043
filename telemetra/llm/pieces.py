"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

The encoder gives the ids that a SentencePiece byte-pair model defines. It
rests on a property of such models: a row of pieces is the encoding of its text
exactly if every two neighbours are the encoding of theirs. So encoding is a
search for the one allowed path through the text, a product in the max-plus
algebra where an allowed step weighs 0 and any other minus infinity.

A document longer than CHUNK characters is cut anywhere into chunks. What a chunk
needs from its left is only the piece that reaches the cut, and there are few
such boundary states. Each chunk yields its transfer matrix, which boundary states
on the left lead to which on the right; the matrices of a document are
multiplied, the path is traced back through them, and every chunk is
then encoded on its own between its two states. The ids of the chunks,
one after the other, are those of the whole text.

Null and empty texts have no ids. The decoder restores any text exactly, except
that the character U+2581, which the model uses for spaces, comes back as a
space. Rows with repeated or null ids are encoded like any others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from telemetra.llm.units import UnitMemo
from telemetra.llm.words import grouped
from telemetra.session import materialize

CHUNK = 1 << 16
SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
INNER_WORD = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")
END_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
MOST_PAIRS = 1_000_000
State = tuple[str, int]


def read_model(path: str) -> bytes:
    """A model file's content; only byte-pair models with byte fallback and no text normalisation are supported."""
    content = Path(path).read_bytes()
    spec = sentencepiece_model_pb2.ModelProto.FromString(content)
    if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
            or spec.normalizer_spec.name != "identity" or spec.normalizer_spec.remove_extra_whitespaces):
        raise ValueError(f"{path} is not a byte-pair model with byte fallback and identity normalisation")
    return content


class PieceCodec:
    """Encodes and decodes with one model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        count = processor.get_piece_size()
        names = [processor.id_to_piece(i) for i in range(count)]
        plain = [i for i in range(count) if not (processor.is_byte(i) or processor.is_control(i)
                                                 or processor.is_unknown(i) or processor.is_unused(i))]
        self._id = {names[i]: i for i in plain}
        self._score = {names[i]: processor.get_score(i) for i in plain}
        self._byte = {int(names[i][3:5], 16): i for i in range(count) if processor.is_byte(i)}
        self._longest = max(map(len, self._id))
        self._inside = {p[k:k + 2] for p in self._id for k in range(len(p) - 1)}
        lengths: dict[str, set[int]] = {}
        for piece in self._id:
            lengths.setdefault(piece[:3], {1, 2}).add(len(piece))
        # By its first three characters: how long a piece can be, longest first.
        self._lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        self._surface = [b""] * count
        for i in plain:
            self._surface[i] = names[i].replace(SPACE, " ").encode()
        for value, i in self._byte.items():
            self._surface[i] = bytes([value])
        self._fits: dict[str, dict[str, bool]] = {}
        self._pairs = 0
        self._memo = UnitMemo(self._encode_units)

    @property
    def margin(self) -> int:
        """Characters beyond a cut that a chunk has to see."""
        return self._longest

    def _merged(self, text: str) -> list[str]:
        """The model's own definition: join the best-scored neighbours until none can be joined."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self._score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _allowed(self, left: str, right: str) -> bool:
        """Whether `right` may follow `left` (empty: may start a text)."""
        known = self._fits.get(left, {}).get(right)
        if known is None:
            if left and left[-1] + right[0] not in self._inside:
                known = self._allowed("", right)
            else:
                known = self._merged(left + right) == ([left, right] if left else [right])
            if self._pairs > MOST_PAIRS:
                self._fits.clear()
                self._pairs = 0
            self._fits.setdefault(left, {})[right] = known
            self._pairs += 1
        return known

    def last_pieces(self, text: str) -> list[int]:
        """For every prefix of `text`, the length of the last piece of its encoding."""
        last = [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self._longest), end):
                piece = text[start:end]
                if piece in self._id or end - start == 1:
                    before = text[start - last[start]:start] if start else ""
                    if self._allowed(before, piece):
                        last[end] = end - start
                        break
        return last

    def split(self, text: str) -> list[str]:
        """The pieces of `text`, in which spaces are written as U+2581.

        Follows the allowed path from the left, longest pieces first. Every
        prefix has one encoding, so a position without a way on never has one.
        """
        found, at, before, closed = [], 0, "", set()
        known, allowed, lengths, size, none = self._id, self._fits, self._lengths, len(text), {}
        while at < size:
            after = allowed.get(before, none)
            for length in lengths.get(text[at:at + 3], (2, 1)):
                end = at + length
                piece = text[at:end]
                if end <= size and (piece in known or length == 1):
                    fits = after.get(piece)
                    if fits is None:
                        fits = self._allowed(before, piece)
                    if fits and end not in closed:
                        found.append(piece)
                        before, at = piece, end
                        break
            else:
                closed.add(at)
                at -= len(found.pop())
                before = found[-1] if found else ""
        return found

    def _piece_ids(self, text: str) -> list[int]:
        ids = []
        for piece in self.split(text):
            known = self._id.get(piece)
            ids += [known] if known is not None else [self._byte[b] for b in piece.encode("utf-8", "replace")]
        return ids

    def _encode_units(self, units: list[str]) -> list[list[int]]:
        """Closing marks that no piece joins to the word before them are encoded apart, once for all words."""
        known: dict[str, list[int]] = {}
        found = []
        for unit in units:
            core = unit.rstrip(END_MARKS)
            if core == unit or not core or core[-1] + unit[len(core)] in self._inside:
                parts = (unit,)
            else:
                parts = (core, unit[len(core):])
            for part in parts:
                if part not in known:
                    known[part] = self._piece_ids(part)
            found.append([i for part in parts for i in known[part]] if len(parts) > 1 else known[unit])
        return found

    @staticmethod
    def _units(text: str) -> list[str]:
        if "  " in text or text.startswith(" ") or text.endswith(" ") or SPACE in text:
            return UNIT.findall(SPACE + text.replace(" ", SPACE))
        return [SPACE + word for word in text.split(" ")]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return self._memo.ids([self._units(t) if t else [] for t in texts])

    def decode(self, ids: np.ndarray, first: bool = True) -> str:
        """The text of the ids; the `first` ids of a text start with a space that is not part of it."""
        text = b"".join(map(self._surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if first else text

    def entries(self, text: str, cut: int) -> list[State]:
        """Boundary states at a cut: each piece that starts before it and reaches it, with its end."""
        return [(text[a:b], b) for a in range(max(0, cut - self._longest), cut)
                for b in range(cut, min(len(text), a + self._longest) + 1)
                if (text[a:b] in self._id or b - a == 1) and self._allowed("", text[a:b])]

    def transfer(self, text: str, begin: int, cut: int) -> list[tuple[State, State]]:
        """A chunk's transfer matrix: the pairs of left and right boundary states joined by an allowed path.

        The chunk is text[begin:cut], with neighbouring text around it;
        `begin` 0 means the start of the document, with the empty piece as only state.
        """
        states = self.entries(text, begin) if begin else [("", 0)]
        breaks = [m.start() for m in INNER_WORD.finditer(text, begin + self._longest, cut)]
        if not breaks:
            return [(s, e) for s in states for e in self._exits(s[0] + text[s[1]:], s, cut)]
        leave = self._exits(text[breaks[-1]:], ("", breaks[-1]), cut)
        return [(s, e) for s in states for e in leave
                if not s[0] or self.split(s[0] + text[s[1]:breaks[0]])[0] == s[0]]

    def _exits(self, rest: str, state: State, cut: int) -> list[State]:
        """Right boundary states reached from a left one, for the text that starts with its piece."""
        offset = state[1] - len(state[0])
        last, found = self.last_pieces(rest), []
        for end in range(cut - offset, len(rest) + 1):
            start = end - last[end]
            if start + offset < cut:
                at = end
                while at > len(state[0]):
                    at -= last[at]
                if at == len(state[0]) and (not at or last[at] == at):
                    found.append((rest[start:end], end + offset))
        return found

    def encode_between(self, text: str, enter: State, leave: State) -> np.ndarray:
        """Ids of the pieces after the left boundary state up to the right one."""
        piece = enter[0]
        units = UNIT.findall(piece + text[enter[1]:leave[1]])
        ids = self._memo.ids([units])[0] if units else np.zeros(0, np.int32)
        if not piece:
            return ids
        return ids[1 if piece in self._id else len(piece.encode("utf-8", "replace")):]


def trace(matrices: list[list[tuple[State, State]]]) -> list[tuple[State, State]]:
    """The boundary states of every chunk on the one allowed path, from the chunks' transfer matrices.

    States are (piece, end beyond the cut); the first chunk starts from ("", 0).
    """
    reached = [{("", 0): None}]
    for matrix in matrices:
        reached.append({leave: enter for enter, leave in matrix if enter in reached[-1]})
    state = next(s for s in reached[-1] if s[1] == 0)
    path = []
    for step in reversed(reached[1:]):
        path.append((step[state], state))
        state = step[state]
    return path[::-1]


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model, so its memory serves later tasks too."""
    return PieceCodec(model)


ENCODED = "doc_id long, part int, ids array<int>, exact boolean"
CHUNKS = "row long, doc_id long, part int, parts int, begin int, cut int, text string"
STATES = "row long, part int, enter string, enter_end int, leave string, leave_end int"


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text of `docs` and decode it again.

    Returns doc_id, part (0, 1, ... for documents of several chunks), the ids,
    and `exact`: whether decoding them gives back the part's text.
    """
    model = read_model(model_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec(model)
        for batch in batches:
            for first, group in grouped(batch["text"].tolist()):
                ids = pieces.encode(group)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(group)].astype("Int64").array,
                                    "part": 0, "ids": ids,
                                    "exact": [pieces.decode(i) == t for i, t in zip(ids, group, strict=True)]})

    short = rows.where(F.length("text") < 2 * CHUNK).mapInPandas(encode, ENCODED)
    return short.unionByName(_encode_giants(rows.where(F.length("text") >= 2 * CHUNK), model))


def _encode_giants(rows: DataFrame, model: bytes) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = codec(model).margin
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                text = SPACE + text.replace(" ", SPACE)
                parts = len(text) // CHUNK
                for part in range(parts):
                    begin, end = part * CHUNK, len(text) if part == parts - 1 else (part + 1) * CHUNK
                    low = max(0, begin - margin)
                    yield pd.DataFrame({"row": [row], "doc_id": pd.array([doc_id], "Int64"), "part": part, "parts": parts,
                                        "begin": begin - low, "cut": end - low, "text": text[low:end + margin]})

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec(model)
        for batch in batches:
            for chunk in batch.itertuples():
                found = pieces.transfer(chunk.text, chunk.begin, chunk.cut)
                yield pd.DataFrame([(chunk.row, chunk.part, a, i - chunk.begin, b, j - chunk.cut)
                                    for (a, i), (b, j) in found],
                                   columns=["row", "part", "enter", "enter_end", "leave", "leave_end"])

    def join_up(matrix: pd.DataFrame) -> pd.DataFrame:
        """All chunks of one document: a few short rows for each."""
        matrix = matrix.sort_values("part")
        chunks = [list(zip(zip(m["enter"], m["enter_end"], strict=True), zip(m["leave"], m["leave_end"], strict=True),
                           strict=True)) for _, m in matrix.groupby("part")]
        return pd.DataFrame([(matrix["row"].iloc[0], part, *enter, *leave)
                             for part, (enter, leave) in enumerate(trace(chunks))], columns=list(matrix.columns))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = codec(model)
        for batch in batches:
            for c in batch.itertuples():
                enter, leave = (c.enter, c.enter_end + c.begin), (c.leave, c.leave_end + c.cut)
                ids = pieces.encode_between(c.text, enter, leave)
                source = c.text[enter[1]:leave[1]].replace(SPACE, " ")
                yield pd.DataFrame({"doc_id": pd.array([c.doc_id], "Int64"), "part": c.part, "ids": [ids],
                                    "exact": pieces.decode(ids, first=False) == source})

    chunks = materialize(rows.withColumn("row", F.monotonically_increasing_id()).mapInPandas(cut, CHUNKS)
                         .repartition("row", "part"))
    path = chunks.mapInPandas(transfers, STATES).groupBy("row").applyInPandas(join_up, STATES)
    return chunks.join(path, ["row", "part"]).mapInPandas(encode, ENCODED)
