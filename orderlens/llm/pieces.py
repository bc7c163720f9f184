"""Encoding texts to the piece ids of a SentencePiece model, and decoding them.

The pieces drive an Aho-Corasick automaton and a single Viterbi pass per word (see ``segmenter``);
for a BPE model, the best piece at a position is the one that merging by score leaves there, so the ids
equal the library's.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import packed, read_table, with_columns
from orderlens.llm.segmenter import NEVER, Remembered, Segmenter

MARK = "▁"  # stands for a space, and opens a word


class PieceCodec(Remembered):
    """Encodes and decodes with a BPE model with byte fallback, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        plain = [i for i in range(len(names)) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        if any(MARK in names[i].lstrip(MARK) for i in plain):
            raise ValueError("pieces that span words are not supported")
        self.ids = {names[i]: i for i in plain}
        cost = {names[i]: -self.model.get_score(i) for i in plain}
        self.segmenter = Segmenter(self.ids, lambda a, b: cost.get(a + b, NEVER))
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        spelled = dict.fromkeys(range(len(names)), b"") | {i: names[i].replace(MARK, " ").encode() for i in plain}
        spelled |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.spelled = [spelled[i] for i in range(len(names))]
        self.words = regex.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")

    def find(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.segmenter.pieces(word):
            own = self.ids.get(piece)
            ids += [own] if own is not None else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        words = self.words.findall(self.model.normalize(text)) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space put before the first word."""
        joined = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``decoded``, the text that the ids stand for.

    No begin or end ids are added. Characters outside the vocabulary become byte pieces, so every text
    comes back as it was, unless it holds the model's own space mark. A null or empty text has no ids
    and an empty ``decoded``. Texts are read whole. Other columns pass through; the two added ones
    replace columns of the same name.
    """
    added = ["piece_ids", "decoded"]
    rows = packed(docs, added)
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        codec = PieceCodec(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.record_batch([part.column(0), lists, pa.array(map(codec.decode, ids), pa.string())], names=["_row", *added])

    return rows.mapInArrow(encode, with_columns(rows, "piece_ids array<int>, decoded string")).select("_row.*", *added)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The piece ids of every document, their number, and the text decoded from them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decoded")
