import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarml.llm.common import tokenizer_bytes
from cellarml.llm.sentencepiece_codec import MODEL_FILE, Codec, crossing_pieces, encode_documents

MODEL = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes(MODEL_FILE))
CODEC = Codec(tokenizer_bytes(MODEL_FILE), 60)


def by_library(text):
    ids = MODEL.encode(text or "", add_eos=True)
    return ids, MODEL.decode(ids)


def test_no_piece_crosses_into_the_next_word():
    assert crossing_pieces(MODEL) == []


@settings(max_examples=600, deadline=None)
@given(st.lists(st.text("ab  ▁ß漢\n\t \x00🍷", max_size=25) | st.text(max_size=20), max_size=4))
def test_codec_equals_the_library(texts):
    assert [(r["ids"], r["decoded"]) for r in CODEC(texts).to_pylist()] == [by_library(t) for t in texts]


def test_odd_rows(odd_docs, no_docs):
    coded = encode_documents(odd_docs, tokenizer_bytes(MODEL_FILE))
    assert coded.columns == [c for c in odd_docs.columns if c not in ("text", "ids")] + ["ids", "decoded"]
    want = sorted((r.doc_id or 0, *by_library(r.text)) for r in odd_docs.collect())
    assert sorted((r.doc_id or 0, r.ids, r.decoded) for r in coded.collect()) == want
    assert encode_documents(no_docs, tokenizer_bytes(MODEL_FILE)).count() == 0
