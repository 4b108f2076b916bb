"""Encoding of whole texts by subword tokenizers, remembering the words they have in common.

A subword tokenizer first splits a text and then encodes every part by itself, so a text cut where
the tokenizer would split anyway has the same ids as the whole. Words repeat, and looking up a
known word is far cheaper than encoding it again.
"""

from __future__ import annotations

import re
from array import array
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from sprintlens.llm.worker_memory import kept_by_worker

# Words in one generation of the memory (a worker keeps two, some 50 MB together) and the longest
# one worth keeping.
MOST_WORDS = 100_000
LONGEST_WORD = 48

# White space and separators other than blank and line feed, on which regex engines disagree.
_OTHER_SPACE = re.compile(
    "[\\t\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\xa0\\u1680\\u180e\\u2000-\\u200f\\u2028\\u2029\\u202f\\u205f\\u2060\\u3000\\ufeff]"
)
# ASCII signs that tokenizers split from the letters before them. An apostrophe may begin a
# contraction and is not among them.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class PieceEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit numbers.

    `keeps_space` is True for tokenizers whose ids depend on the blank before a word, False for
    those that drop white space and fold case.
    """

    def __init__(self, tokenizer: Tokenizer, keeps_space: bool, most_words: int = MOST_WORDS):
        self._most_words = most_words
        self._tokenizer = tokenizer
        self._keeps_space = keeps_space
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        # Tokens that begin (with the blank) or end a word of letters.
        vocabulary = tokenizer.get_vocab()
        self._marks = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        for token, number in vocabulary.items():
            self._marks[number] = token.startswith("\u0120") if keeps_space else token.endswith("</w>")

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words; those of letters only are encoded as one text and then told apart."""
        blank = " " if self._keeps_space else ""
        plain = [x for x in words if x.isalpha()]
        others = [x for x in words if not x.isalpha()]
        if plain:
            found = self._tokenizer.encode_batch_fast([blank + " ".join(plain)], add_special_tokens=False)
            ids = np.array(found[0].ids, "<u4")
            marks = np.flatnonzero(self._marks[ids])
            if len(marks) == len(plain):
                cuts = (4 * (marks if self._keeps_space else marks + 1)).tolist()
                raw = ids.tobytes()
                starts, ends = (cuts, [*cuts[1:], len(raw)]) if self._keeps_space else ([0, *cuts], cuts)
                out = {x: raw[a:b] for x, a, b in zip(plain, starts, ends)}
            else:
                out, others = {}, words
        else:
            out = {}
        return out | dict(zip(others, self._encode([blank + x for x in others])))

    def _cut(self, text: str) -> tuple[str, list[str]]:
        """What is encoded as it is, and the words after it, each with a blank before it."""
        if not self._keeps_space:
            # Only split() takes these four for white space.
            odd = "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text
            return (text, []) if odd else ("", text.split())
        if "  " in text or "\n " in text or _OTHER_SPACE.search(text):
            return text, []
        first, *words = text.split(" ")
        return first, words

    def _learn(self, missing: set[str]) -> None:
        """Encode new words, those that differ only by case or closing signs once."""
        known, older = self._words, self._older
        parts: dict[str, tuple[str, str]] = {}
        for word in missing:
            if (ids := older.get(word)) is not None:
                known[word] = ids
                continue
            letters = word.rstrip(_SIGNS)
            folded = letters if self._keeps_space else letters.lower()
            # Folding must leave letters only, and as the tokenizer would: not for a final sigma or
            # for letters that normalization takes apart.
            if folded.isalpha() and "Σ" not in letters and is_normalized("NFC", letters):
                parts[word] = folded, word[len(letters) :]
            else:
                parts[word] = word, ""
        new = list({x for x, _ in parts.values()}.difference(known))
        signs = list({x for _, x in parts.values()})
        known.update(self._encode_words(new))
        closing = dict(zip(signs, self._encode(signs)))
        for word, (letters, end) in parts.items():
            known[word] = known[letters] + closing[end]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._words) > self._most_words:
            self._older, self._words = self._words, {}
        known = self._words
        cut = [self._cut(x) for x in texts]
        found = [[*map(known.get, words)] for _, words in cut]
        gaps = [[i for i, x in enumerate(ids) if x is None] if None in ids else () for ids in found]
        missing = {words[i] for (_, words), at in zip(cut, gaps) for i in at}
        if missing:
            self._learn(missing)
        out = []
        for start, (_, words), ids, at in zip(self._encode([x for x, _ in cut]), cut, found, gaps):
            for i in at:
                ids[i] = known[words[i]]
            out.append(start + b"".join(ids))
        for word in missing:
            if len(word) > LONGEST_WORD:
                del known[word]
        return out


@kept_by_worker(2)
def worker_encoder(tokenizer: str, keeps_space: bool, most_words: int = MOST_WORDS) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer given as JSON; later tasks that encode go on with it."""
    return PieceEncoder(Tokenizer.from_str(tokenizer), keeps_space, most_words)
