import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from roadflow.llm.piece_tokenizer import PieceTokenizer, tokenize

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "   a  b ", "\0a", "<s> </s> <0x41> <unk>", "▁▁a ▁", "a▁b", "中文字" * 30, "x" * 1000, " " * 99, "\t\r\n x", "👩‍👧", "0123456789" * 9, "\U0010ffff", "ﬁ①­"]


@pytest.fixture(scope="module")
def own():
    return PieceTokenizer(MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_and_text_equal_the_librarys(own, library):
    draw = random.Random(5)
    letters = "abcdethe inon er ▁  \n\t中文é😀0123<>sx/"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randint(1, 90))) for _ in range(3000)]
    ids = [some.tolist() for some in own.encode(texts, end=True)]
    assert ids == library.encode(texts, add_eos=True)
    assert [own.decode(some) for some in ids] == library.decode(ids)


def test_any_ids_decode_as_in_the_library(own, library):
    draw = random.Random(6)
    for _ in range(3000):
        ids = [draw.choice((draw.randint(0, 300), draw.randint(0, own.size - 1))) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids)


def test_a_word_of_a_million_characters(own, library):
    text = "ab" * 500_000
    assert own.encode([text])[0].tolist() == library.encode(text)


def test_nulls_repeats_and_other_columns(spark, library):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None), (2, "", "y")]
    frame = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    found = [(r.doc_id, tuple(r.ids), r.decoded, r.agrees) for r in tokenize(frame, MODEL).collect()]
    assert Counter(found) == Counter((i, tuple(library.encode(text or "", add_eos=True)), text or "", True) for i, text, _ in rows)
    assert tokenize(frame.limit(0), MODEL).collect() == []
