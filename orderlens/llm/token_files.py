"""A corpus as flat files of token ids, with 64-bit document offsets, for memory-mapped training input.

Documents lie in ascending id order, within and across the files of a folder. A file holds

* the token ids of its documents, one after the other, as unsigned 16- or 32-bit integers (whichever
  holds the vocabulary), each document followed by the end id;
* its index: per document the position after its last id, then the document ids, as 64-bit integers;
* the number of documents as a 64-bit integer, and the end id once more.

All integers are little-endian. Spark's text writer commits the files, so a retried task leaves no
partial file, on any file system that Spark can write to: each document is one "line", and the end id's
bytes are the line separator.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from unicodedata import category
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import fresh_folder, read_table, row_key
from orderlens.llm.segmenter import Remembered
from orderlens.llm.token_counts import byte_characters


class TokenFile:
    """One file, over any buffer; ``TokenFile.map(path)`` reads only the parts that are used.

    An empty table leaves an empty file, which reads as one without documents.
    """

    def __init__(self, data, id_type: str):
        self.id_type = np.dtype(id_type)
        self.data = data if len(data) else bytes(8 + self.id_type.itemsize)
        data = self.data
        tail = len(data) - self.id_type.itemsize
        self.documents = int(self._longs(tail - 8, 1)[0])
        index = tail - 8 - 16 * self.documents
        self.ends, self.doc_ids = self._longs(index, self.documents), self._longs(index + 8 * self.documents, self.documents)
        self.ids = np.frombuffer(data, self.id_type, index // self.id_type.itemsize)

    @classmethod
    def map(cls, path: str, id_type: str) -> TokenFile:
        return cls(np.memmap(path, np.uint8, "r") if os.path.getsize(path) else b"", id_type)

    def _longs(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self.data, "<i8", count, start)

    def document(self, at: int) -> np.ndarray:
        return self.ids[self.ends[at - 1] if at else 0 : self.ends[at]]


class SplitEncoder(Remembered):
    """The ids of a word's parts (letters, digits, signs), as bytes, from the tokenizer's merging model."""

    def __init__(self, tokenizer, id_type: np.dtype):
        self.model, self.id_type, self.signs = tokenizer.model, id_type, byte_characters()

    def find(self, part: str) -> bytes:
        spelled = part if part.isascii() and part.isprintable() else "".join([self.signs[b] for b in part.encode()])
        return array(self.id_type.char, [t.id for t in self.model.tokenize(spelled)]).tobytes()


class WordEncoder(Remembered):
    """The token ids of white-space separated words, as bytes; each distinct word is encoded once.

    For byte-level BPE tokenizers that lower the case and split by a pattern that drops white space, so
    that the ids of a text are those of its words, and the ids of a word those of its parts.
    """

    def __init__(self, definition: str, id_type: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.id_type = Tokenizer.from_str(definition), np.dtype(id_type)
        split, *after = json.loads(definition)["pre_tokenizer"].get("pretokenizers", [{}])
        if split.get("behavior") != "Removed" or not split["invert"] or [x["type"] for x in after] != ["ByteLevel"] or after[0]["use_regex"]:
            raise ValueError("a tokenizer that splits by a pattern and drops white space is needed")
        self.normalizer = self.tokenizer.normalizer
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.parts = SplitEncoder(self.tokenizer, self.id_type)
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)")

    def find(self, word: bytes) -> bytes:
        plain = word.decode()
        # Characters that this Unicode version doesn't know may be letters to one pattern engine only.
        if self.special.search(word) or not plain.isascii() and any(category(c) == "Cn" for c in plain):
            return np.array(self.tokenizer.encode(plain, add_special_tokens=False).ids, self.id_type).tobytes()
        plain = plain.lower() if plain.isascii() else self.normalizer.normalize_str(plain)
        return b"".join(map(self.parts.__getitem__, self.pattern.findall(plain)))

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def id_type_for(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> str:
    """Encodes ``doc_id``, ``text`` into token files under ``folder``; returns the type of the ids.

    The end id's bytes must each be below 128. A null or empty text is its end id alone, a null id is
    written as -1 and comes first. Rows with the same id are ordered by a hash of their text. An empty
    table gives files without documents.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    id_type = id_type_for(Tokenizer.from_str(text).get_vocab_size())
    end = np.array([end_id], id_type).tobytes()
    definition = docs.sparkSession.sparkContext.broadcast(text)

    def encode(batches):
        encoder, position, ends, ids = WordEncoder(definition.value, id_type), 0, [], []
        for batch in batches:
            ids.append(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False))
            for first in range(0, batch.num_rows, 500):
                rows = [encoder.encode(text or b"") for text in batch.column(1).slice(first, 500).cast(pa.binary()).to_pylist()]
                for row in rows:
                    position += (len(row) + len(end)) // len(end)
                    ends.append(position)
                yield pa.record_batch([pa.array(rows, pa.binary())], names=["value"])
        index = np.array(ends, "<i8").tobytes() + b"".join(x.astype("<i8").tobytes() for x in ids) + np.array([len(ends)], "<i8").tobytes()
        yield pa.record_batch([pa.array([index], pa.binary())], names=["value"])

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", row_key()).select("doc_id", "text")
    lines = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    lines.write.text(folder, lineSep=end.decode("ascii"))
    return id_type


def file_number(path: str) -> tuple[int, str]:
    """Orders the files of a folder by their number, which has five digits or more."""
    number = re.match(r"part-(\d+)", path.rsplit("/", 1)[-1])
    return int(number[1]) if number else -1, path


def read_token_files(spark: SparkSession, folder: str, id_type: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` of every document, from the files alone.

    ``start`` counts the ids of all documents before it, over all files: each file's base is the sum of
    the sizes of those before it. Files on a mounted file system are memory-mapped where they lie;
    those in other stores are fetched by Spark.
    """
    files = spark.read.format("binaryFile").load(folder)
    mounted = urlparse(folder).scheme in ("", "file")
    files = files.select("path", (F.lit(None).cast("binary") if mounted else F.col("content")).alias("content"))

    def opened(path: str, content: bytes | None) -> TokenFile:
        return TokenFile(content, id_type) if content is not None else TokenFile.map(unquote(urlparse(path).path), id_type)

    def sizes(batches):
        for batch in batches:
            total = [len(opened(p, c).ids) for p, c in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.record_batch([batch.column(0), pa.array(total, pa.int64())], names=["path", "size"])

    base, before = {}, 0
    found = files.mapInArrow(sizes, "path string, size long").collect()  # one row per file
    for path, size in sorted(found, key=lambda row: file_number(row.path)):
        base[path], before = before, before + size

    def documents(batches):
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                file = opened(path, content)
                starts = np.append(0, file.ends[:-1])[: file.documents]
                sums = [zlib.crc32(file.document(i).astype("<u4").tobytes()) for i in range(file.documents)]
                columns = [file.doc_ids, starts + base[path], file.ends - starts, np.array(sums, np.int64)]
                yield pa.record_batch([*map(pa.array, columns)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files in the shared work folder, and describes each from them."""
    folder = fresh_folder(spark, "token-files")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    id_type = write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, folder, id_type)
