"""Token counts against the library that the vocabulary belongs to, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from gridlens.llm.token_counts import PART, TokenCounter, with_token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "  ", "   a", " " * 100, " " * 15 + "x" + " " * 31, "▁a ▁", "\x00a\r\n", "<s></s><unk><0x0A>", "中文" * 500, "a" * 9000, "=" * 777, "\U0001f600é́" * 30, "ab\n\n  c\t\td", "aXbYcZ" * 100]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.mark.parametrize("letters", ["ab", "etaoin shrdlu", "abcdefghijklmnopqrstuvwxyz", "the ing er", "ABCdef123 .,;", "()[]{}=- \n", "éèabcß ", "ba na"])
def test_counts_equal_those_of_the_library(model, letters):
    rng = random.Random(letters)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    assert TokenCounter(MODEL).count(texts) == [len(ids) for ids in model.encode(texts)]


def test_long_texts_are_counted_whole(model):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    text = "  ".join(rng.choice(words) for _ in range(PART // 3))
    unbroken = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(50_000))
    assert TokenCounter(MODEL).count([text, unbroken]) == [len(model.encode(text)), len(model.encode(unbroken))]


def test_counts_of_a_table_with_odd_rows(spark, model):
    rows = [(n, t, "kept", "old") for n, t in enumerate(ODD_TEXTS)] * 2
    counted = with_token_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens string"), MODEL)
    assert counted.columns == ["doc_id", "text", "lang", "n_tokens"]
    expected = sorted((n, len(model.encode(t)) if t else 0) for n, t in enumerate(ODD_TEXTS))
    assert sorted((r["doc_id"], r["n_tokens"]) for r in counted.collect()) == sorted(expected * 2)
    assert with_token_counts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
