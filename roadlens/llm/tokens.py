"""Token ids and token counts of whole texts, worked out once per distinct piece of text.

Running a tokenizer over every word of a corpus repeats the same work for
the same words. Both classes cut a text at white space where the tokenizer's
own rules always start a new pre-token, look each part up in a dictionary and
hand only unseen parts to the tokenizer. Their results equal those of
encoding the whole text.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections import Counter
from collections.abc import Callable, Collection, Iterable

# Bytes that a worker's dictionaries may hold before they start anew; frequent
# parts return at once. An entry takes about so many beside its own text.
MAX_BYTES = 32_000_000
ENTRY_BYTES = 150
ENCODE_AT_ONCE = 20_000


def load_tokenizer_text(path: str) -> str:
    """The content of a tokenizer file, read where the job is planned and sent to the tasks with the code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def kept_in_worker(make: Callable[[str], object], definition: str) -> object:
    """``make(definition)``, made once per Python worker process and used by all its tasks."""
    from types import ModuleType

    store = sys.modules.setdefault("roadlens_worker_state", ModuleType("roadlens_worker_state")).__dict__
    name = f"{make.__name__}-{hash(definition)}"
    if name not in store:
        store[name] = make(definition)
    return store[name]


def _tokenizer(definition: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PreTokenCounter:
    """Token counts for byte-level BPE tokenizers whose pre-tokens start with the space before a word.

    A text is cut before every space that a visible character follows. Such a
    space always begins a pre-token, so the parts are tokenized independently.
    """

    CUT = re.compile(r" (?=[!-~\w])")

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        self.known: dict[str, int] = {}
        self.held = 0

    def _learn(self, parts: Iterable[str]) -> None:
        new = [p for p in parts if p not in self.known]
        self.held += sum(map(len, new)) + ENTRY_BYTES * len(new)
        for i in range(0, len(new), ENCODE_AT_ONCE):
            some = new[i:i + ENCODE_AT_ONCE]
            self.known.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)),
                                  strict=True))

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text: frequencies of its pre-tokens joined to the pieces of each distinct one."""
        if self.held > MAX_BYTES:
            self.known.clear()
            self.held = 0
        frequencies = []
        for text in texts:
            first, *rest = self.CUT.split(text)
            frequencies.append((first, Counter(rest)))
        spaced = {p: " " + p for p in set().union(*(f for _, f in frequencies))}
        self._learn(spaced.values())
        self._learn({first for first, _ in frequencies})
        pieces = {p: self.known[s] for p, s in spaced.items()}
        return [self.known[first] + sum(n * pieces[p] for p, n in frequency.items())
                for first, frequency in frequencies]


def _size(words: Collection[bytes]) -> int:
    return 2 * sum(map(len, words)) + ENTRY_BYTES * len(words)


class WordEncoder:
    """Token ids as little-endian unsigned 32-bit numbers.

    For lower-casing tokenizers that drop white space and part letters from
    punctuation. A word of Latin letters with punctuation behind it is looked
    up as its lower-case letters and its punctuation, which many words share.
    Letters a to z alone are what the tokenizer's rules would leave them, so
    they go straight to its model.

    When the dictionary is full, words that came up again stay. The others get
    one more turn in ``older`` and then go, as most distinct words are rare.
    """

    # A to Z and, in UTF-8, the letters from À to ÿ; marks are those of ASCII but for the apostrophe.
    LETTERS_THEN_MARKS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()
        self.held = 0

    def _learn_whole(self, parts: list[bytes]) -> None:
        others = []
        for part in parts:
            if part.isalpha() and part.islower():
                self.known[part] = little_endian([token.id for token in self.model.tokenize(part.decode())])
            else:
                others.append(part)
        for i in range(0, len(others), ENCODE_AT_ONCE):
            some = others[i:i + ENCODE_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)
            self.known.update((p, little_endian(e.ids)) for p, e in zip(some, encoded, strict=True))

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        new = words.difference(self.known)
        back = new.intersection(self.older)
        self.known.update([(word, self.older[word]) for word in back])
        self.held += _size(back)
        new -= back
        self.again |= words - new
        return new

    def _learn(self, words: set[bytes]) -> None:
        known, split, parts = self.known, [], set()
        new = self._unknown(words)
        for word in new:
            if word.isalpha() and word.islower():
                parts.add(word)
                continue
            simple = self.LETTERS_THEN_MARKS.fullmatch(word)
            head, tail = simple.groups() if simple else (word, b"")
            if simple:
                head = head.lower() if head.isascii() else head.decode().lower().encode()
            parts.add(head)
            if head != word:
                parts.add(tail)
                split.append((word, head, tail))
        missing = self._unknown(parts)
        self._learn_whole(list(missing))
        known.update([(word, known[head] + known[tail]) for word, head, tail in split])
        self.held += _size(new | missing)

    def _forget_rare(self) -> None:
        self.older, self.known = self.known, {b"": b""} | {word: self.known[word] for word in self.again}
        self.held = _size(self.known)
        self.again = set()

    def ids(self, texts: list[str]) -> list[bytes]:
        if self.held > MAX_BYTES:
            self._forget_rare()
        # bytes.split cuts at ASCII white space only, which the tokenizer drops between words.
        split = [text.encode().split() for text in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def little_endian(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def in_slices(values: list, chars: int = 4_000_000) -> Iterable[tuple[int, list]]:
    """(start, slice) pairs of a list of texts, each slice of about ``chars`` characters or one longer text."""
    start, size = 0, 0
    for i, value in enumerate(values):
        if size and size + len(value) > chars:
            yield start, values[start:i]
            start, size = i, 0
        size += len(value)
    if values:
        yield start, values[start:]
