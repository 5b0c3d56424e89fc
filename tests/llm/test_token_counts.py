"""Token counts against the tokenizer's own library; all texts are made up."""

import random

import pytest
from tokenizers import Tokenizer

from starflow.llm import token_transducer
from starflow.llm.token_counts import joined, token_counts
from starflow.llm.token_transducer import TokenTransducer
from starflow.llm.tokens import tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")
BITS = [" ", " ", "  ", "\n", "\t", "'", "'s", "'re", "'r", "'l", "l", "e", "ve", "a", "aaa", "the", " the", "ing", "1", "23", "é", "東", "京",
        "!", "...", "\x1c", "\x85", " ", "½", "ß", "😀", "́", "١"]


@pytest.fixture(scope="module")
def machine():
    return TokenTransducer(PATH)


@pytest.fixture(scope="module")
def count():
    library = Tokenizer.from_file(PATH)
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


def invented_texts(n, longest, bits=BITS, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(bits, k=rng.randint(0, longest))) for _ in range(n)]


def test_counts_equal_the_library(machine, count):
    for text in invented_texts(20_000, 14, [*BITS, "<|endoftext|>", "<|endof"]):
        assert machine.count_all(text) == count(text), text


def test_counts_survive_forgetting(monkeypatch, count):
    monkeypatch.setattr(token_transducer, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(token_transducer, "MAX_WORDS", 20)
    small = TokenTransducer(PATH)
    for text in invented_texts(500, 14, seed=2):
        assert small.count_all(text) == count(text), text
    assert len(small.counted) <= 20


def test_chunks_join_in_any_order(machine, count):
    rng = random.Random(3)
    for text in invented_texts(2000, 30, seed=3):
        cuts = [0, *sorted(rng.randint(0, len(text)) for _ in range(4)), len(text)]
        maps = [machine.map_of(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert machine.total(joined(machine, maps)) == count(text), text
        while len(maps) > 1:
            i = rng.randrange(len(maps) - 1)
            maps[i:i + 2] = [machine.compose(maps[i], maps[i + 1])]
        assert machine.total(maps[0]) == count(text), text


@pytest.mark.parametrize("chunk", [9, 1 << 21])
def test_every_row_is_counted(spark, count, chunk):
    texts = [None, "", " ", "a" * 50, "two words <|endoftext|><|endoftext|> and  more", *invented_texts(60, 12, seed=4)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(4, texts[4], 0), (500, texts[4], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long").repartition(3)
    got = sorted(map(tuple, token_counts(docs, PATH, limit=5, chunk=chunk).collect()))
    assert got == sorted((i, len((t or "").encode()), count(t or ""), count(t or "") > 5) for i, t, _ in rows)
    assert token_counts(docs.limit(0), PATH, chunk=chunk).count() == 0
