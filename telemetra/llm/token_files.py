"""Token ids in compact binary files.

A dataset is a folder with one file per partition and an index. Each file
holds ids in blocks of BLOCK_IDS, every id in the fewest bits that the
vocabulary needs, so a block unpacks with a few array operations. The offsets of
all blocks stand at the end of the file, and with the index any document can
be read alone:

    blocks | block offsets (uint64) | bits, ids per block, ids, blocks (uint64 each) | magic

The index (Parquet, folder `index`) says for each document in which file and
at which id it starts. Files are named afresh by every attempt of a task and
only those of finished tasks are in the index, so lost executors leave at most
unused files behind. Documents lie in ascending order of their id (null last,
equal ids by text), across files too.

Null and empty texts consist of the end id alone. An empty table gives an
empty dataset.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from telemetra.llm.units import UnitMemo
from telemetra.llm.words import grouped

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 14
READ_IDS = 1 << 22
INDEX_SCHEMA = "doc_id long, shard int, file string, first long, n_tokens long"
BETWEEN_WORDS = re.compile(r"(?<=\S)(?=[ \n])")
# White space other than space and line feed, and the character that marks where to split.
RARE_SPACES = ["\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
END_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after the other in `bits` bits each, lowest bit first."""
    wide = np.ascontiguousarray(ids, dtype="<u4")
    if bits % 8 == 0:
        return wide.view(np.uint8).reshape(-1, 4)[:, :bits // 8].tobytes()
    single = np.unpackbits(wide.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(single.ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of a packed block."""
    raw = np.frombuffer(data, dtype=np.uint8)
    out = np.zeros((count, 4), dtype=np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = raw[:count * bits // 8].reshape(count, -1)
    else:
        single = np.zeros((count, 32), dtype=np.uint8)
        single[:, :bits] = np.unpackbits(raw, count=count * bits, bitorder="little").reshape(count, bits)
        out = np.packbits(single, axis=1, bitorder="little")
    return out.view("<u4").ravel()


class TokenWriter:
    """Writes one file block by block; holds at most one unfinished block."""

    def __init__(self, stream, bits: int):
        self._stream, self._bits = stream, bits
        self._rest, self._offsets, self.ids = np.zeros(0, np.uint32), [0], 0

    def write(self, ids: np.ndarray) -> None:
        self.ids += len(ids)
        held = np.concatenate([self._rest, ids.astype(np.uint32)])
        whole = len(held) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self._block(held[at:at + BLOCK_IDS])
        self._rest = held[whole:]

    def _block(self, ids: np.ndarray) -> None:
        data = pack(ids, self._bits)
        self._stream.write(data)
        self._offsets.append(self._offsets[-1] + len(data))

    def close(self) -> None:
        if len(self._rest):
            self._block(self._rest)
        tail = [*self._offsets, self._bits, BLOCK_IDS, self.ids, len(self._offsets) - 1]
        self._stream.write(np.array(tail, dtype="<u8").tobytes() + MAGIC)
        self._stream.close()


class TokenReader:
    """Random access to the ids of one file."""

    def __init__(self, stream):
        self._stream = stream
        size = stream.size()
        tail = stream.read_at(40, size - 40)
        if tail[32:] != MAGIC:
            raise ValueError("not a token file")
        self._bits, self._block, self.ids, blocks = (int(n) for n in np.frombuffer(tail[:32], dtype="<u8"))
        table = 8 * (blocks + 1)
        self._offsets = np.frombuffer(stream.read_at(table, size - 40 - table), dtype="<u8").astype(np.int64)

    def read(self, first: int, count: int) -> np.ndarray:
        """Ids [first, first + count)."""
        if not count:
            return np.zeros(0, np.uint32)
        a, b = first // self._block, (first + count - 1) // self._block + 1
        data = self._stream.read_at(int(self._offsets[b] - self._offsets[a]), int(self._offsets[a]))
        parts = [unpack(data[self._offsets[k] - self._offsets[a]:self._offsets[k + 1] - self._offsets[a]], self._bits,
                        min(self._block, self.ids - k * self._block)) for k in range(a, b)]
        return np.concatenate(parts)[first - a * self._block:][:count]


class TextEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer that splits words before their space."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._ends: dict[str, list[int]] = {}
        self._spelling = self._word_spelling()
        self._word = re.compile(f" ?[{''.join(map(chr, self._spelling))}]+") if self._spelling else None
        self._spelling[ord(" ")] = "\u0120"
        self._model = self._tokenizer.model
        self._memo = UnitMemo(self._encode)

    def _word_spelling(self) -> dict[int, str]:
        """How the vocabulary spells European letters, which the tokenizer never parts from a letter before them.

        Empty if it changes texts or splits them otherwise than byte-level tokenizers do.
        """
        splitter = self._tokenizer.pre_tokenizer
        if self._tokenizer.normalizer or not isinstance(splitter, ByteLevel) or splitter.add_prefix_space or not splitter.use_regex:
            return {}
        found = {c: splitter.pre_tokenize_str("a" + chr(c)) for c in range(0x530) if chr(c).isalpha()}
        return {c: parts[0][0][1:] for c, parts in found.items() if len(parts) == 1}

    def _plain(self, units: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    def _known(self, units: list[str]) -> dict[str, list[int]]:
        """The ids of distinct units. Words of letters alone need no splitting, most of the work, and go straight to the model."""
        words = list(filter(self._word.fullmatch, units)) if self._word else []
        spelled = "\n".join(words).translate(self._spelling).split("\n") if words else []
        known = {word: [token.id for token in self._model.tokenize(s)] for word, s in zip(words, spelled, strict=True)}
        others = [u for u in units if u not in known]
        known.update(zip(others, self._plain(others), strict=True))
        return known

    def _encode(self, units: list[str]) -> list[list[int]]:
        """Closing marks never join the word before them, so words are encoded once without them."""
        cores = [u.rstrip(END_MARKS) for u in units]
        cores = [c if c and c[-1].isalnum() else u for c, u in zip(cores, units, strict=True)]
        ends = [u[len(c):] for c, u in zip(cores, units, strict=True)]
        if new := sorted({e for e in ends if e not in self._ends}):
            self._ends.update(zip(new, self._plain(new), strict=True))
        known = self._known(list(dict.fromkeys(cores)))
        return [known[c] + self._ends[e] if e else known[c] for c, e in zip(cores, ends, strict=True)]

    @staticmethod
    def _units(text: str) -> list[str]:
        if (text[0].isspace() or text[-1].isspace() or "  " in text or " \n" in text or "\n " in text
                or any(c in text for c in RARE_SPACES)):
            return BETWEEN_WORDS.split(text)
        if "\n\n" not in text:
            text = text.replace("\n", "\0\n\0")
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Those with an added token, such as an end mark, are encoded whole."""
        whole = [i for i, t in enumerate(texts) if any(token in t for token in self._added)]
        apart = set(whole)
        found = self._memo.ids([self._units(t) if t and i not in apart else [] for i, t in enumerate(texts)])
        for i, ids in zip(whole, self._plain([texts[i] for i in whole]), strict=True):
            found[i] = np.array(ids, np.int32)
        return found


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer, so its memory serves later tasks too.

    A task has one core, so the tokenizer's own threads would only wait for each other.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text of `docs`, each followed by `end_id`, into a new dataset at `folder`.

    `tokenizer` is the path of a `tokenizers` file; Spark's driver reads it.
    `folder` must be reachable by every executor. Returns the index.
    """
    definition = Path(tokenizer).read_text("utf-8")
    bits = max(1, (max(Tokenizer.from_str(definition).get_vocab().values()) | end_id).bit_length())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, shard = text_encoder(definition), None, TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.tok"
        for batch in batches:
            if writer is None:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path, recursive=True)
                writer = TokenWriter(store.open_output_stream(f"{path}/{name}"), bits)
            firsts, counts = [], []
            for _, group in grouped(batch["text"].tolist()):
                for ids in encoder.encode(group):
                    firsts.append(writer.ids)
                    counts.append(len(ids) + 1)
                    writer.write(np.append(ids, end_id))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "shard": shard, "file": name,
                                "first": firsts, "n_tokens": counts})
        if writer is not None:
            writer.close()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
     .mapInPandas(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a dataset, from its files: doc_id, start, n_tokens and `ids_crc32`.

    `start` counts the ids of all documents before it; `ids_crc32` is the
    CRC-32 of its ids as little-endian 32-bit integers.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        name, reader, held, at = None, None, np.zeros(0, np.uint32), 0
        for batch in batches:
            digests = []
            for file, first, count in zip(batch["file"], batch["first"], batch["n_tokens"], strict=True):
                if file != name:
                    name, reader, held = file, TokenReader(store.open_input_file(f"{path}/{file}")), held[:0]
                if not at <= first <= first + count <= at + len(held):
                    held, at = reader.read(first, min(reader.ids - first, max(count, READ_IDS))), first
                digests.append(zlib.crc32(held[first - at:first - at + count].astype("<u4", copy=False)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "start": batch["before"] + batch["first"],
                                "n_tokens": batch["n_tokens"], "ids_crc32": digests})

    placed = index.join(starts, "shard").repartition("shard").sortWithinPartitions("shard", "first")
    return placed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
