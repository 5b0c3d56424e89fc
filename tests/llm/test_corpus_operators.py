"""The corpus operators against brute-force versions, round trips and known answers.

All texts here are made up for the tests.
"""

import re
import zlib
from importlib.resources import files

import numpy as np
import pytest
from tokenizers import Tokenizer
from starflow.llm import chat, decontaminate, exact_dedup, html_text, language, licences, packing
from starflow.llm import token_files, toxicity
from starflow.llm.licence_texts import LICENCE_TEXTS
from starflow.llm.tokens import TextEncoder, tokenizer_path

WORDS = [f"w{i}" for i in range(4000)]
SCHEMA = "doc_id long, text string, source string, token string"


def odd_texts():
    """Texts with nulls, copies, near copies, ties, a long one and odd white space."""
    rng = np.random.default_rng(5)
    body = list(rng.choice(WORDS, 120))
    texts = [None, "", " \t\n", "One two", "one  TWO", "a b c d e", " ".join(body), " ".join(body)]
    for cut in (3, 8, 20, 40):
        texts.append(" ".join([*body[cut:], *rng.choice(WORDS, cut)]))
    texts.append(" ".join(rng.choice(WORDS, 9000)))
    texts += ["x   y \n z ", "naïve Straße 東京 <|endoftext|>  end", "!!! 12 34", "one <|endoftext|> two x<|endoftext|>y <|endoftext|>"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # the last column has a name that operators use for columns of their own
    rows = [(3 * i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_by_id():
    return {3 * i: t or "" for i, t in enumerate(odd_texts())}


def test_exact_duplicates(docs, empty):
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    texts = texts_by_id()
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        assert got[i] == (max(same), len(same), i == max(same))
    assert exact_dedup.exact_duplicates(empty).count() == 0


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("limit", [decontaminate.MAX_WINDOWS, 8])
def test_benchmark_hits(spark, limit):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    tests = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "")], "item_id int, text string")
    rows = [(1, f"so, {item.upper()}! yes"), (2, "a short, item and a short item"), (3, None), (4, "alpha beta gamma")]
    rows += [(5, "a short item")] * 2 + [(5, "alpha")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["doc_id"], (r["n_words"], list(r["hit_words"]), list(r["items"])))
             for r in decontaminate.benchmark_hits(docs, tests, max_windows=limit).collect()]
    assert sorted(hits for i, hits in found if i == 5) == [(1, [], []), (3, [1, 2], ["2"]), (3, [1, 2], ["2"])]
    got = {i: hits for i, hits in found if i != 5}
    assert got == {1: (13, list(range(1, 12)), ["1"]), 2: (7, [1, 2, 5, 6], ["2"]), 3: (0, [], []), 4: (3, [], [])}
    assert sorted(r["doc_id"] for r in decontaminate.remove_hits(docs, tests).collect()) == [3, 4]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_texts(name):
    import pyarrow as pa

    encoder, library = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    ids, sizes = encoder.encode(pa.array(odd_texts()), 7)
    whole = [library.encode(t or "", add_special_tokens=False).ids + [7] for t in odd_texts()]
    assert sizes.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


def test_token_files(docs, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, path, str(tmp_path / "a"), length=64)
    got, start, encoder = sorted(token_files.read_token_files(manifest).collect()), 0, TextEncoder(path)
    for row, (i, text) in zip(got, sorted(texts_by_id().items()), strict=True):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids, used = token_files.read_sequence(manifest.orderBy("part").first()["path"], 0)
    assert len(ids) == len(used) == 64 and used[0]
    assert token_files.read_token_files(token_files.write_token_files(empty, path, str(tmp_path / "b"))).count() == 0


@pytest.mark.parametrize("shares", [None, {"s0": 0.7, "s1": 0.1, "s2": 0.2}])
def test_packing(docs, shares):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.packed_pieces(packing.pack_documents(docs, path, window=512, shares=shares)).collect()
    encoder, total = TextEncoder(path), 0
    for i, text in texts_by_id().items():
        ids, at = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2], 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"]:at], "<u4").tobytes())
        assert at == len(ids)
        total += len(ids)
    for sequence in range(-(-total // 512)):
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == min(512, total - 512 * sequence)


def served_by_window(rows, spark, window, shares=None):
    """Tokens per source after each window, and all tokens per source."""
    docs = spark.createDataFrame([(i, text, source) for i, (text, source) in enumerate(rows)], "doc_id long, text string, source string")
    packed = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), window=window, shares=shares)
    names = sorted({source for _, source in rows})
    counts = np.zeros((packed.count(), len(names)), int)
    for row in packed.collect():
        for doc, size in zip(row["doc_ids"], row["lengths"]):
            counts[row["sequence_id"], names.index(rows[doc][1])] += size
    return counts.cumsum(axis=0), counts.sum(axis=0)


@pytest.mark.parametrize("n_sources", [100, 400])
def test_packing_keeps_proportions_of_small_sources(spark, n_sources):
    rows = [("one two three four five six", f"s{i // 8}") for i in range(8 * n_sources)]
    served, totals = served_by_window(rows, spark, 700)
    longest = totals.max() / 8
    due = np.minimum(np.arange(1, len(served) + 1) * 700 / totals.sum(), 1)[:, None] * totals
    assert len(served) > 5 and abs(served - due).max() <= 2 * longest


def test_packing_without_documents(empty):
    assert packing.pack_documents(empty, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_packing_keeps_targets_of_small_sources(spark):
    rows = [("one two three four five six", "small")] * 4 + [("one two three four five six", "large")] * 2000
    served, totals = served_by_window(rows, spark, 20, {"small": 0.5, "large": 0.5})
    assert totals[1] < totals.sum() / 256 and served[0].tolist() == [10, 10]


def test_languages(spark):
    english = "the house and the garden were quiet while the people waited for rain in the morning"
    german = "das haus und der garten waren still während die leute am morgen auf den regen warteten"
    mixed = lambda text, n: " ".join(np.random.default_rng(n).permutation(text.split()))
    rows = [(i, mixed(t, i), lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 30)]
    learnt = language.learn_dictionaries(spark.createDataFrame([*rows, (99, None, "fr"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, mixed(english, 100)), (2, mixed(german, 101)), (3, None), (4, "12 !"),
                                   (5, " ".join([english] * 200 + [german])), (6, "½ ² 12")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(asked, learnt).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en", 6: "und"}
    assert {r["doc_id"] for r in language.keep_identified(asked, learnt).collect()} == {1, 2, 5}


def test_toxicity_lexicon_and_context():
    lexicon = toxicity.Lexicon(["horrid*", "nastyword"])
    assert [lexicon.find(w) for w in ("horridly", "nastyword", "nastwword", "nastyyword", "nastword", "nasty", "fine")] == [2, 2, 1, 1, 1, 0, 0]
    plain = toxicity.hit_counts("you nastyword there", lexicon, {})
    quoted = toxicity.hit_counts('he wrote "nastyword" there', lexicon, {})
    assert plain[1] > 0 and plain[3] == 0 and quoted[1] == 0 and quoted[3] > 0


def test_chat_round_trip(spark):
    marks = "\\<turn user> </turn>\n\\\\ <"
    events = [(1, 0, "message", None, "user", marks), (1, 1, "delta", "m", "assistant", "He"), (1, 2, "delta", "m", None, "llo"),
              (1, 3, "regenerate", "m", None, "No"), (1, 4, "delta", "m", None, marks), (1, None, "message", None, None, None),
              (2, 0, "message", "a", "user", "old"), (2, 1, "edit", "a", None, "new")]
    rows = spark.createDataFrame(events, "conv_id long, seq long, kind string, message_id string, role string, text string")
    got = {r["conv_id"]: r for r in chat.format_conversations(rows).collect()}
    assert chat.parse(got[1]["formatted"]) == [("", ""), ("user", marks), ("assistant", "No" + marks)]
    assert chat.parse(got[2]["formatted"]) == [("user", "new")]
    (start,), (size,) = got[1]["loss_starts"], got[1]["loss_lengths"]
    assert chat.unescape(got[1]["formatted"][start:start + size]) == "No" + marks


def test_chat_events_with_nulls(spark, empty):
    events = [(1, 0, None, None, "user", "asked"), (1, 1, "delta", "m", None, "an"), (1, 2, "delta", "m", "assistant", "swer")]
    schema = "conv_id long, seq long, kind string, message_id string, role string, text string"
    (row,) = chat.format_conversations(spark.createDataFrame(events, schema)).collect()
    assert chat.parse(row["formatted"]) == [("user", "asked"), ("assistant", "answer")]
    assert chat.format_conversations(spark.createDataFrame([], schema)).count() == 0


def test_toxicity_learns_terms_and_scores(spark, empty):
    rng = np.random.default_rng(3)
    words = ["".join(letters) for letters in rng.choice(list("abegiklnou"), (500, 6))]
    text = lambda *more: " ".join(rng.permutation([*rng.choice(words, 30), *more]))
    rows = [(i, text("horridword") if i % 2 else text(), i % 2, "clash", "clash") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, _id string, _toxic string")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    asked = [(1, text("horridword")), (2, text("horidword")), (3, text()), (4, None), (5, "")]
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got[1] > 0.5 > got[3] == got[4] == got[5]
    assert toxicity.score_toxicity(empty, model).count() == 0


@pytest.mark.parametrize("head", ["<head><title>t</title>", "<head><title>t</title><script>x()</script></head>", "<title>t</title>"])
def test_pages_without_body_tag(head):
    blocks = [text for _, text, _ in html_text.text_blocks(f"<!doctype html><html>{head}<article><p>One.<p>Two.</article>")]
    assert blocks[-2:] == ["One.", "Two."]
    assert html_text.text_blocks("<head><title>t</title>Shown")[-1][1] == "Shown"


def test_page_texts(spark):
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<article><h1>A  title</h1><p>First &amp; <b>bold</b>\n text.<p>Second one.</article>'
            '<section class="comments"><div class="comment"><p>I liked it.</p></div></section><footer>Imprint</footer>')
    rows = spark.createDataFrame([(1, page, "kept"), (2, None, "kept"), (3, "", "kept")], "page_id long, html string, url string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_texts(rows, html_text.trained_labeller()).collect()}
    assert got == {1: "A title\nFirst & bold text.\nSecond one.", 2: "", 3: ""}


def test_licences(spark):
    rows = [(1, "MIT Licence\n\nCopyright (c) 2020 Some One\n\n" + LICENCE_TEXTS["MIT"].upper()), (2, None),
            (3, "text\nreleased under the MIT licence")]
    got = {r["doc_id"]: (r["text_licence"], r["notices"]) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"])}


@pytest.mark.parametrize("name", ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"])
def test_long_licences(spark, name):
    text = (files("starflow.llm") / "licence_files" / f"{name}.txt").read_text("utf-8")
    wrapped = "\n\n".join(p if "Copyright (C)" in p else " ".join(p.split()) for p in text.split("\n\n"))
    rows = [(1, "(c) Some One\n" + wrapped.upper()), (2, text.partition("END OF TERMS AND CONDITIONS")[0]), (3, text[:2000])]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text_licence"] for r in found} == {1: name, 2: name, 3: None}


def test_given_licences(spark):
    known = spark.createDataFrame([("Own-1.0", "You may read this."), ("Own-2.0", "you may read this"), ("None", "")],
                                  "text_licence string, text string")
    docs = spark.createDataFrame([(1, "YOU MAY READ THIS!"), (2, ""), (3, "Own licence applies.")], "doc_id long, text string")
    found = licences.scan_licences(docs, known=known, notices={"Own-1.0": ["Own licence applies"]}).collect()
    assert {r["doc_id"]: (r["text_licence"], r["notices"]) for r in found} == {1: ("Own-1.0", []), 2: (None, []), 3: (None, ["Own-1.0"])}
