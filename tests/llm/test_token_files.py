import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellarml.llm import token_files
from cellarml.llm.common import tokenizer_bytes
from cellarml.llm.token_files import Encoder, WaveletMatrix, read_token_files, write_token_files
from cellarml.session import scratch_path

FILE = tokenizer_bytes(token_files.TOKENIZER_FILE)
LIBRARY, ENCODER = Tokenizer.from_str(FILE.decode()), Encoder(FILE, 50)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000) | st.integers(0, 3), max_size=1500))
def test_matrix_answers_like_a_list(ids):
    matrix = WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.ids().tolist() == ids
    for at in range(0, len(ids), 97):
        value = ids[at]
        assert matrix.access(at) == value
        assert matrix.count(value, at // 2, len(ids)) == ids[at // 2:].count(value)
        assert matrix.find(value, ids[:at].count(value)) == at
    assert matrix.count(70_001, 0, len(ids)) == 0 and matrix.find(70_001, 0) == -1


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("aB1'!ß漢 \n\t  \x85", max_size=30) | st.text(max_size=20) | st.just("it's <|endoftext|> x"), max_size=4))
def test_encoder_equals_the_library(texts):
    assert [i.tolist() for i in ENCODER(texts)] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_hold_every_document_in_order(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 20)
    path = scratch_path(spark, "token-test")
    write_token_files(odd_docs, path, FILE)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    want = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (key, text) in zip(rows, want, strict=True):
        ids = np.array([*LIBRARY.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.key, row.start, zlib.crc32(row.ids)) == (key, start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    path = scratch_path(spark, "token-test")
    write_token_files(no_docs, path, FILE)
    assert read_token_files(spark, path).count() == 0
