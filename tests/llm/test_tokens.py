"""Token counts, piece ids and token files against the tokenizers' own libraries."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.corpus import fresh_folder
from orderlens.llm.pieces import PieceCodec, with_pieces
from orderlens.llm.token_counts import PrefixTable, TokenCounter, with_token_counts
from orderlens.llm.token_files import TokenFile, WordEncoder, read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
SNIPPETS = ["a", "the", "'re", "'s", " ", "  ", "\n", "\xa0", "\x1c", "é", "漢", "12", "!!", "<|endoftext|>", "<s>", "▁", "😀", "Hello", "İ", "\x00"]
texts = st.lists(st.sampled_from(SNIPPETS), max_size=9).map("".join) | st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=20)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(open(BYTES).read())


def test_every_prefix_has_the_librarys_count(counter):
    library = Tokenizer.from_file(BYTES)

    @settings(max_examples=200, deadline=None)
    @given(texts)
    def check(text):
        table = PrefixTable(counter, text)
        counts = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert [table.count(end) if end else 0 for end in range(len(text) + 1)] == counts
        assert table.cut(3) == max(end for end, n in enumerate(counts) if n <= 3)

    check()


def test_piece_ids_equal_the_librarys_and_decode():
    codec, library = PieceCodec(open(PIECES, "rb").read()), SentencePieceProcessor(model_file=PIECES)

    @settings(max_examples=200, deadline=None)
    @given(texts)
    def check(text):
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == text.replace("▁", " ")

    check()


def test_word_ids_equal_the_librarys():
    encoder, library = WordEncoder(open(WORDS).read(), "<u2"), Tokenizer.from_file(WORDS)

    @settings(max_examples=200, deadline=None)
    @given(texts)
    def check(text):
        assert np.frombuffer(encoder.encode(text.encode()), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids

    check()


def test_odd_tables(odd_texts):
    library, rows = Tokenizer.from_file(BYTES), odd_texts.count()
    for r in with_token_counts(odd_texts, BYTES, 10).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
    coded = with_pieces(odd_texts, PIECES).collect()
    assert len(coded) == rows and all(r.decoded == (r.text or "") for r in coded)
    assert with_pieces(odd_texts.where("false"), PIECES).count() == with_token_counts(odd_texts.where("false"), BYTES, 1).count() == 0


def test_token_files_hold_all_documents_in_order(spark, odd_texts, documents):
    library = Tokenizer.from_file(WORDS)
    for docs in (odd_texts, documents, odd_texts.where("false")):
        folder = fresh_folder(spark, "token-files-test")
        id_type = write_token_files(docs, folder, WORDS, end_id=1)
        path = folder.removeprefix("file:")
        files = [TokenFile.map(os.path.join(path, f), id_type) for f in sorted(os.listdir(path)) if f.startswith("part")]
        read = [(int(i), file.document(at).tolist()) for file in files for at, i in enumerate(file.doc_ids)]
        assert [i for i, _ in read] == sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect())
        expected = sorted((-1 if r.doc_id is None else r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
        assert sorted(read) == expected
        described = sorted(read_token_files(spark, folder, id_type).collect(), key=lambda r: r.start)
        assert [r.start for r in described] == np.cumsum([0, *(len(ids) for _, ids in read)])[:-1].tolist()
