"""Encoding against the sentencepiece library, and exact round trips."""

import os
import random

import sentencepiece

from tallyloom.llm.pieces import decode_pieces, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_as_the_library(spark):
    rng = random.Random(11)
    syllables = ["the", "ing", "Tion", "é", "ß", "日本", "語", " ", "  ", "\n", "\t", "ou", "er", "12", "3.5", "!!", "'s", "\U0001f600", "\x00", "\xa0", "　", "é", "к", "ого", "<s>", "<0x0A>", "http://", "==", "a"]
    texts = [None, "", " ", "a", "   lead", "tail  ", "\n\n\n", "x" * 3000, "word " * 20_000, "the ▁ mark"]
    texts += ["".join(rng.choices(syllables, k=rng.randint(1, 40))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, exact long")
    out = {r.doc_id: r for r in decode_pieces(encode_texts(docs, MODEL), MODEL).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        if text is None:
            assert out[i].piece_ids is None and out[i].exact is None and out[i].decoded is None
            continue
        assert out[i].piece_ids == library.encode(text), text
        assert out[i].exact == ("▁" not in text)
        assert out[i].decoded == text.replace("▁", " ")
    assert encode_texts(docs.limit(0), MODEL).count() == 0
