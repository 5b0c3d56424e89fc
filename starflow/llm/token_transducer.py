"""Counts the tokens of a byte-level BPE tokenizer with a deterministic transducer.

Running the merges over a text needs the whole text.  The same count comes from
reading it once from left to right, because a BPE encoding is settled locally:
the encoding of a prefix is that of a shorter prefix and one more token, and
two tokens may stand side by side exactly if encoding their joined bytes gives
these two.  So it is enough to know the last token at each place from which a
longer token could still grow.  These facts, and what the split into words
needs, make up a state; every transition carries the change in the number of
tokens.  States are compiled when a text first reaches them.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

#: Compiled transitions and counted words kept before starting afresh, which
#: bounds memory, and the longest word kept.
MAX_TRANSITIONS = 300_000
MAX_WORDS = 500_000
LONGEST_WORD = 64

LETTER, NUMBER, OTHER, SPACE = "LNO "
#: Word endings that are split off after an apostrophe.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


#: A word being read: for each place in it from which a token could still grow,
#: the bytes read since then (a node of the tokens' trie), the token that ends
#: there, and the number of tokens up to there less that of all tokens so far.
Word = tuple[tuple[int, int, int], ...]
ROOT, NO_TOKEN = 0, -1
NEW_WORD: Word = ((ROOT, NO_TOKEN, 0),)


class State(dict):
    """Transitions by character: (change in the number of tokens, next state)."""

    __slots__ = ("machine", "kind", "waiting", "word")

    def __init__(self, machine: TokenTransducer, kind: str, waiting: str, word: Word):
        super().__init__()
        self.machine, self.kind, self.waiting, self.word = machine, kind, waiting, word

    def __missing__(self, char: str) -> tuple[int, State]:
        self[char] = found = self.machine.compile(self, char)
        return found


class CountedWords(dict):
    """Token counts of the pieces between two cuts, which are the same wherever
    a piece stands."""

    def __init__(self, machine: TokenTransducer):
        super().__init__()
        self.machine = machine

    def __missing__(self, piece: str) -> int:
        machine = self.machine
        if machine.transitions > MAX_TRANSITIONS:
            machine._clear()
        tokens, state = machine.read(machine.start, piece)
        tokens += machine.finish(state)
        if len(piece) <= LONGEST_WORD:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[piece] = tokens
        return tokens


class StateMap(NamedTuple):
    """What a chunk of text does to the transducer.

    Words never reach across a space that follows another character, so from
    the first such place on, a chunk does the same whatever came before.
    ``head`` is the text up to there, ``tail`` the text from the last such place
    on, which gives the state that the chunk ends in, and ``tokens`` the number
    between them.  Without such a place all text is ``head``, and ``tail`` is None."""

    head: str
    tokens: int
    tail: str | None


class TokenTransducer:
    """Token counts for a tokenizer file with byte-level BPE and its usual split
    into words; special tokens in a text count as one."""

    def __init__(self, path: str):
        from tokenizers.pre_tokenizers import ByteLevel

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        self.words = ByteLevel(add_prefix_space=False)
        # the file writes printable Latin-1 bytes as themselves and the others, in order, from U+0100 on
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printed]
        letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in spec["added_tokens"]}
        self.special = sorted(special, key=len, reverse=True)
        vocabulary = {text: token for text, token in model["vocab"].items() if text not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merges = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in enumerate(pairs)}
        if len(self.merges) < len(self.ranks):
            raise ValueError("two merges make the same token")
        self.trie, self.token_at, self.inner = {}, [NO_TOKEN], {ROOT}
        for text, token in vocabulary.items():
            node = ROOT
            for letter in text:
                self.inner.add(node)
                step = node << 8 | letters[letter]
                if step not in self.trie:
                    self.trie[step] = len(self.token_at)
                    self.token_at.append(NO_TOKEN)
                node = self.trie[step]
            self.token_at[node] = token
        self.made_by = list(self.merges)
        self.whole = lru_cache(maxsize=None)(self._whole)
        self.follows = lru_cache(maxsize=300_000)(self._follows)
        self.kinds = {}
        space = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and self.kind_of(c) == SPACE)
        #: Text from one cut (see StateMap) to the next.
        self.pieces = re.compile(f"[{space}]*[^{space}]+|[{space}]+").findall
        self.counted = CountedWords(self)
        self._clear()

    def _clear(self) -> None:
        self.states, self.transitions = {}, 0
        self.start = self.state("", "", NEW_WORD)

    def state(self, kind: str, waiting: str, word: Word) -> State:
        key = kind, waiting, word
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key]

    # ------------------------------------------------------- tokens in a word

    def _whole(self, token: int) -> bool:
        """Whether the merges, in order of rank, make the token from its bytes."""
        parts = [token]
        while any(part in self.merges for part in parts):
            parts = [p for part in parts for p in self.merges.get(part, (0, part))[1:]]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return False
            parts[i:i + 2] = [self.made_by[rank]]
        return parts == [token]

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can be the token after ``left``, or the first.

        Takes back the merges next to the border, the latest first.  Two parts
        that met there must not have had a merge of their own that came before
        the one that took either away; of equal merges the one further left
        comes first."""
        if not self.whole(right):
            return False
        until = len(self.ranks)
        while left != NO_TOKEN:
            if self.ranks.get((left, right), until) < until:
                return False
            made_left, made_right = self.merges.get(left, (-1,)), self.merges.get(right, (-1,))
            if made_left[0] > made_right[0]:
                until, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:
                until, right = made_right[0] + 1, made_right[1]
            else:
                break
        return True

    def grow(self, word: Word, more: bytes) -> tuple[int, Word]:
        """Read further bytes of a word: the change in the number of tokens, and
        the word so far."""
        total = 0
        for byte in more:
            last, change, places = NO_TOKEN, 0, []
            for node, token, before in word:
                node = self.trie.get(node << 8 | byte)
                if node is None:
                    continue
                if last == NO_TOKEN and self.token_at[node] != NO_TOKEN and self.follows(token, self.token_at[node]):
                    last, change = self.token_at[node], before + 1
                if node in self.inner:
                    places.append((node, token, before))
            word = (*[(node, token, before - change) for node, token, before in places], (ROOT, last, 0))
            total += change
        return total, word

    # ----------------------------------------------------- words in the text

    def kind_of(self, char: str) -> str:
        """Letter, number, space or other, as the tokenizer's own split has it."""
        if char not in self.kinds:
            joined = [kind for kind, known in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                      if len(self.words.pre_tokenize_str(known + char)) == 1]
            self.kinds[char] = joined[0] if joined else SPACE
        return self.kinds[char]

    def compile(self, state: State, char: str) -> tuple[int, State]:
        """The transition from ``state`` by ``char``."""
        self.transitions += 1
        kind = self.kind_of(char)
        if state.kind == SPACE:
            if kind == SPACE:
                change, word = self.grow(state.word, state.waiting.encode())
                return change, self.state(SPACE, char, word)
            if state.waiting == " ":  # a word takes one blank before it along
                change, word = self.grow(NEW_WORD, f" {char}".encode())
                return change, self.state(kind, "", word)
            return self._after(state.waiting, char)
        if state.kind == "'":
            begun = state.waiting + char
            if begun in CONTRACTIONS:
                return self.grow(NEW_WORD, begun.encode())[0], self.start
            if any(c.startswith(begun) for c in CONTRACTIONS):
                return 0, self.state("'", begun, NEW_WORD)
            if begun[1:-1]:  # the apostrophe stands alone, and letters follow it
                first, then = self._after("'", begun[1])
                second, end = then[char]
                return first + second, end
            if kind == OTHER:
                change, word = self.grow(NEW_WORD, begun.encode())
                return change, self.state(OTHER, "", word)
            return self._after("'", char)
        if kind == state.kind:
            change, word = self.grow(state.word, char.encode())
            return change, self.state(kind, "", word)
        return self._begin(char)

    def _begin(self, char: str) -> tuple[int, State]:
        kind = self.kind_of(char)
        if kind == SPACE or char == "'":
            return 0, self.state(SPACE if kind == SPACE else "'", char, NEW_WORD)
        change, word = self.grow(NEW_WORD, char.encode())
        return change, self.state(kind, "", word)

    def _after(self, finished: str, char: str) -> tuple[int, State]:
        """Begin a word with ``char`` after a whole word ``finished``."""
        change, state = self._begin(char)
        return change + self.grow(NEW_WORD, finished.encode())[0], state

    # ------------------------------------------------------------------ texts

    def read(self, state: State, text: str) -> tuple[int, State]:
        """Read on from ``state``: the change in the number of tokens, and the new state."""
        total = 0
        for char in text:
            change, state = state[char]
            total += change
        return total, state

    def finish(self, state: State) -> int:
        """Tokens still to come when the text ends in ``state``."""
        if state.kind == "'" and state.waiting[1:]:
            return sum(self.grow(NEW_WORD, part.encode())[0] for part in ("'", state.waiting[1:]))
        return self.grow(state.word, state.waiting.encode())[0]

    def count(self, text: str) -> int:
        """Tokens of a text without special tokens in it."""
        return sum(map(self.counted.__getitem__, self.pieces(text)))

    def count_all(self, text: str) -> int:
        """Tokens of a text; each special token in it counts as one."""
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count_all, parts))
        return self.count(text)

    # ----------------------------------------------------------------- chunks

    def _cuts(self, chunk: str, places) -> int | None:
        kind = self.kind_of
        return next((i for i in places if kind(chunk[i]) == SPACE and kind(chunk[i - 1]) != SPACE), None)

    def map_of(self, chunk: str) -> StateMap:
        """The map of one chunk of a text."""
        first = self._cuts(chunk, range(1, len(chunk)))
        if first is None:
            return StateMap(chunk, 0, None)
        last = self._cuts(chunk, range(len(chunk) - 1, 0, -1))
        return StateMap(chunk[:first], self.count(chunk[first:last]), chunk[last:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """The map of two neighbouring chunks together; the order in which
        chunks are joined doesn't matter."""
        if a.tail is None and b.tail is None:
            return self.map_of(a.head + b.head)
        if a.tail is None:
            inner = self.map_of(a.head + b.head)
            if inner.tail is None:
                return StateMap(inner.head, b.tokens, b.tail)
            return StateMap(inner.head, inner.tokens + self.count(inner.tail) + b.tokens, b.tail)
        inner = a.tail + b.head
        if b.tail is not None:
            # b begins anew after its head, wherever a's tail led
            return StateMap(a.head, a.tokens + self.count(inner) + b.tokens, b.tail)
        last = self._cuts(inner, range(len(inner) - 1, 0, -1))
        return StateMap(a.head, a.tokens + self.count(inner[:last or 0]), inner[last or 0:])

    def total(self, whole: StateMap) -> int:
        """Tokens of the text that a map covers from start to end."""
        return self.count(whole.head) + whole.tokens + self.count(whole.tail or "")


@lru_cache(maxsize=2)
def token_transducer(path: str) -> TokenTransducer:
    """The transducer of a tokenizer file, kept by a Python worker between tasks."""
    return TokenTransducer(path)
