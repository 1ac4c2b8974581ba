"""Encoding and decoding with a merge-type SentencePiece vocabulary.

A text starts as single characters. All adjacent pairs that form a piece wait
in an agenda ordered by the piece's score, leftmost first among equals; the
best pair is merged and its new neighbours enter the agenda, until none is
left. Characters outside the vocabulary become their UTF-8 bytes.

No piece of such a vocabulary continues past a space, so a text is encoded word
by word and each distinct word only once per task's memory. Every newly met
word is checked, a batch at a time, against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import slices
from starloom.sources.tables import TableSet

SPACE = "▁"
#: Words remembered by one task; the less recently used half is dropped beyond that.
KNOWN_WORDS = 200_000
#: Words up to this many characters are merged without an agenda.
SHORT_WORD = 40
NO_PIECE = float("inf")

_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_loaded: dict[int, MergeTokenizer] = {}


class MergeTokenizer:
    """A vocabulary with merge scores, able to encode and decode whole texts."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)}
        pieces = {lib.id_to_piece(i): i for i in range(size) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that continue past a space are not supported")
        self.ids = pieces
        self.order = {p: -lib.get_score(i) for p, i in pieces.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b"" if i in special else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for value, i in enumerate(self.bytes):
            self.texts[i] = bytes([value])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word, by merging its best-scored adjacent pairs first."""
        ids, known = [], self.ids
        for part in self._merge_short(word) if len(word) <= SHORT_WORD else self._merge_long(word):
            if part in known:
                ids.append(known[part])
            else:
                ids += [self.bytes[b] for b in part.encode()]
        return ids

    def _merge_short(self, word: str) -> list[str]:
        """For the many short words, looking through all pairs for the best costs less than keeping an agenda."""
        parts, order = list(word), self.order.get
        waiting = [order(word[i:i + 2], NO_PIECE) for i in range(len(word) - 1)]
        while waiting and (best := min(waiting)) != NO_PIECE:
            i = waiting.index(best)
            parts[i] = merged = parts[i] + parts.pop(i + 1)
            del waiting[i]
            if i:
                waiting[i - 1] = order(parts[i - 1] + merged, NO_PIECE)
            if i < len(waiting):
                waiting[i] = order(merged + parts[i + 1], NO_PIECE)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        parts: list[str | None] = list(word)
        n, order = len(parts), self.order
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(order[p], i, p) for i in range(n - 1) if (p := word[i:i + 2]) in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, merged = heapq.heappop(agenda)
            j = after[i]
            if parts[i] is None or j >= n or len(parts[i]) + len(parts[j]) != len(merged):
                continue  # one of the two has been merged with another neighbour
            parts[i], parts[j] = merged, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := merged + parts[k]) in order:
                    heapq.heappush(agenda, (order[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + merged) in order:
                heapq.heappush(agenda, (order[p], h, p))
        return [part for part in parts if part is not None]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        new = []
        for word in set().union(*words):
            if word not in self.known:
                found = self.older.get(word)
                if found is None:
                    new.append(word)
                    continue
                self.known[word] = found
        for word, right in zip(new, self.library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1)):
            ids = self.merge(word)
            # The library gives no ids for an empty text, which here is a lone space at the end.
            if ids != right and len(word) > 1:
                raise ValueError(f"the sentencepiece library encodes {word!r} differently")
            self.known[word] = array("i", ids).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding put before it."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _tokenizer(shared) -> MergeTokenizer:
    """The broadcast model's tokenizer, kept while this worker process lives."""
    if shared.value[0] not in _loaded:
        _loaded.clear()
        _loaded[shared.value[0]] = MergeTokenizer(shared.value[1])
    return _loaded[shared.value[0]]


def _share_model(spark: SparkSession, model_path: str):
    with open(model_path, "rb") as f:
        model = f.read()
    return spark.sparkContext.broadcast((hash(model), model))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, without begin or end ids; NULL and empty texts have none."""
    shared = _share_model(docs.sparkSession, model_path)

    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                ids = _tokenizer(shared).encode(texts.to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for."""
    shared = _share_model(tokens.sparkSession, model_path)

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = part.column(1)
                flat = ids.flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
                texts = [_tokenizer(shared).decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Each document's token count and the fingerprints of its ids and of the text they decode to."""
    return decode(encode(docs, model_path), model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def sentencepiece_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip fingerprints of every document, with the model in ``TOKENIZER_DIR``."""
    return token_round_trip(TableSet(spark, tables_dir)["documents"], default_model())
