"""Toxicity scores from a learnt lexicon, misspellings and context included.

1. A lexicon is learnt from labelled documents: words, and beginnings of
   words, that toxic documents hold far more often than clean ones.
2. The lexicon is a trie, intersected with a Levenshtein automaton: one pass
   over a word's letters tells whether it is a term or, for longer terms, one
   edit away from it.  Reachable states are made as they are first needed.
3. A window of words around each hit tells quotation from abuse: a hit
   between quotation marks, or reported by a verb of saying, counts apart.
4. A logistic regression over these counts gives the score.

Learning uses a bounded sample: at most about ``SAMPLE_TOXIC`` toxic and
``SAMPLE_CLEAN`` clean documents.  Every document is scored by its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm.language import fold
from starflow.session import read_table

SAMPLE_TOXIC, SAMPLE_CLEAN = 2000, 4000
#: Shortest and longest beginning of a word that can be a term.
STEM_LETTERS = range(4, 9)
#: Terms with at least so many letters are also found with one edit.
FUZZY_LETTERS = 6
#: Words looked at on either side of a hit.
CONTEXT_WORDS = 4

_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"“”„«»]")
#: Verbs that report what somebody else said.
_REPORTING = frozenset("say says said call calls called wrote quote quoted word words term".split())


@dataclass
class Lexicon:
    """Terms in a trie; a term ending in ``*`` matches any word it begins."""

    terms: list[str]
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, str] = field(default_factory=dict)

    def __post_init__(self):
        for term in self.terms:
            node = 0
            for letter in term.rstrip("*"):
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.ends[node] = term
        #: For each node: whether a term of FUZZY_LETTERS or more lies below or at it.
        self.fuzzy = {node for term in self.terms if len(term) >= FUZZY_LETTERS and term[-1] != "*"
                      for node in self._path(term)}
        self.start = self._close({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _path(self, term: str) -> Iterator[int]:
        node = 0
        yield node
        for letter in term:
            node = self.children[node][letter]
            yield node

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what is reached by leaving out a letter of a term."""
        more = {(child, 1) for node, edits in state if not edits
                for child in self.children[node].values() if child in self.fuzzy}
        return frozenset(state | more)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if (child := self.children[node].get(letter)) is not None and (not edits or child in self.fuzzy):
                after.add((child, edits))
            if not edits and node in self.fuzzy:
                after.add((node, 1))  # a letter too many
                after |= {(child, 1) for child in self.children[node].values() if child in self.fuzzy}  # another letter
        return self._close(after)

    def find(self, word: str) -> int:
        """2 if the word is a term, 1 if it is one edit away from one, else 0."""
        state = self.start
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                after = self.steps[state, letter] = self._step(state, letter)
            if not after:
                return 0
            state = after
            for node, edits in state:
                if not edits and self.ends.get(node, "")[-1:] == "*":
                    return 2
        ends = [edits for node, edits in state if node in self.ends and (not edits or node in self.fuzzy)]
        return 2 - min(ends) if ends else 0


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: list[float]


def hit_counts(text: str | None, lexicon: Lexicon, seen: dict[str, int]) -> list[float]:
    """Features of a whole text: hits of terms, of misspelt terms, and of
    quoted ones, as logarithms of one more than their number."""
    text = text or ""
    words = _WORD.findall(text.lower())
    hits = []
    for at, word in enumerate(words):
        found = seen.get(word)
        if found is None:
            found = seen[word] = lexicon.find(word)
        if found:
            hits.append((at, found))
    counts = [0, 0, 0]
    if hits:
        spans = list(_WORD.finditer(text.lower()))
        for at, found in hits:
            low, high = max(0, at - CONTEXT_WORDS), min(len(words), at + CONTEXT_WORDS + 1)
            before = text[spans[low].start():spans[at].start()]
            after = text[spans[at].end():spans[high - 1].end() + 1]
            quoted = _QUOTES.search(before) and _QUOTES.search(after) or _REPORTING & set(words[low:at])
            counts[2 if quoted else 2 - found] += 1
    return [float(counts[0] > 0), *np.log1p(counts).tolist()]


def learn_terms(toxic: list[str], clean: list[str]) -> list[str]:
    """Words and beginnings of words that mark toxic documents."""

    def forms(word: str) -> Iterator[str]:
        yield word
        yield from (word[:n] + "*" for n in STEM_LETTERS if len(word) > n)

    def parts(texts: Iterable[str]) -> Counter:
        held: Counter = Counter()
        for text in texts:
            held.update({form for word in set(_WORD.findall(text.lower())) for form in forms(word)})
        return held

    bad, good = parts(toxic), parts(clean)
    least = max(4, len(toxic) // 100)
    marked = {t: n for t, n in bad.items() if n >= least and len(t) >= STEM_LETTERS.start
              and n / len(toxic) > 50 * (good[t] + 0.02 * least) / max(1, len(clean))}
    # near copies of one text repeat its words in the same company; a term keeps varied company
    company: dict[str, set[str]] = {term: set() for term in marked}
    for text in toxic:
        words = _WORD.findall(text.lower())
        for before, word in zip(["", *words], words):
            for form in forms(word):
                if form in company:
                    company[form].add(before)
    marked = {t: n for t, n in marked.items() if len(company[t]) >= 0.6 * n}
    chosen = []
    for term, n in sorted(marked.items(), key=lambda x: (len(x[0].rstrip("*")), x[0][-1] == "*", x[0])):
        if any(term.startswith(t[:-1]) for t in chosen if t[-1] == "*"):
            continue
        # the longest form that still has nearly all documents says best what the term is
        while term[-1] == "*":
            longer = [t for t in marked if t.startswith(term[:-1]) and t != term and marked[t] >= 0.97 * marked[term]]
            if not longer:
                break
            term = max(longer, key=lambda t: (len(t), t[-1] != "*"))
        chosen.append(term)
    return sorted(set(chosen))


def fit(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Learn terms and weights; without examples of both kinds every score is low."""
    if not toxic or not clean:
        return ToxicityModel([], [-2.0, 0.0, 0.0, 0.0, 0.0])
    lexicon, seen = Lexicon(learn_terms(toxic, clean)), {}
    x = np.array([[1.0, *hit_counts(t, lexicon, seen)] for t in [*toxic, *clean]])
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(25):  # Newton's method; it converges in far fewer steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return ToxicityModel(lexicon.terms, weights.tolist())


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Fit a model to a bounded sample of the labelled documents."""
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_toxic")).where("_toxic IN (0, 1)")
    counts = {r["_toxic"]: r["count"] for r in marks.groupBy("_toxic").count().collect()}
    share = F.when(F.col("_toxic") == 1, min(1.0, SAMPLE_TOXIC / max(1, counts.get(1, 0)))) \
        .otherwise(min(1.0, SAMPLE_CLEAN / max(1, counts.get(0, 0))))
    # a few thousand rows by their expected number, so they fit every task
    drawn = F.broadcast(marks.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20)))
    rows = (docs.select(F.col(id_col).alias("_doc"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(drawn, F.col("_doc") == F.col("_id")).select("_toxic", "text"))
    texts: tuple[set[str], set[str]] = (set(), set())
    for row in rows.toLocalIterator():
        texts[row["_toxic"]].add(row["text"])
    return fit(sorted(texts[1]), sorted(texts[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: doc_id and score, from 0 to 1.  Null and empty texts
    have no hits and get the score of a text without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, seen, weights = Lexicon(model.terms), {}, np.array(model.weights)
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                if len(seen) > 500_000:
                    seen.clear()
                scores.append(float(1 / (1 + np.exp(-np.clip(weights @ [1.0, *hit_counts(text.as_py(), lexicon, seen)], -30, 30)))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0)))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
