"""Token ids of whole texts inside Spark tasks.

Both supported tokenizers split a text at white space before anything else, so
a text's ids are those of its words, one after the other. Words recur, so their
ids are kept in a bounded table by the hash of the word, and only new words are
encoded. A full table keeps the words that were met again since they came in.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arlake.llm.words import Bytes, hash_spans, mix

END_ID = 1
_KEPT_WORDS = 500_000
_WIDE_SPACE = re.compile("[\\s\x00][\\s\x00]|^\\s|\\s$")

_BYTE = np.arange(256)
_WORD = (_BYTE != 0x20) & (_BYTE != 0x0A)
_ASCII_SPACE = (_BYTE == 0x20) | (_BYTE >= 0x09) & (_BYTE <= 0x0D) | (_BYTE >= 0x1C) & (_BYTE <= 0x1F) | (_BYTE == 0)
#: First bytes of the characters beyond ASCII that count as white space.
_SPACE_LEAD = np.isin(_BYTE, [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with one tokenizer; every document ends with END_ID."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._keys, self._first, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._met_again = np.zeros(0, bool)
        self._known = np.array([END_ID], np.uint32)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _forget(self) -> None:
        """Drop the words that were not met again, or all if the others fill half the table."""
        kept = np.flatnonzero(self._met_again)
        if len(kept) > _KEPT_WORDS // 2:
            kept = kept[:0]
        count = self._count[kept]
        ends = np.cumsum(count)
        source = np.repeat(self._first[kept] - ends + count, count) + np.arange(count.sum())
        self._known = np.concatenate([self._known[:1], self._known[source]])
        self._keys, self._first, self._count = self._keys[kept], 1 + ends - count, count
        self._met_again = np.zeros(len(kept), bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (one more entry at the end); NULL has END_ID alone.

        A text with two white-space characters together, one at an end, or a special token spelt out is encoded whole.
        """
        raw = Bytes.of(texts)
        words = raw.spans(_WORD)
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        whole = [i for i in np.flatnonzero(self._unusual(raw) | special) if special[i] or _WIDE_SPACE.search(texts[i].as_py() or "")]
        alone = np.zeros(len(texts), bool)
        alone[whole] = True
        apart = np.repeat(alone, np.diff(words.first))
        start, end, text = words.start[~apart], words.end[~apart], words.text[~apart]
        # What stands before a word: a space, a line break, or nothing at the start of a text.
        lead = np.where(start == raw.first[text], 0, raw.data[np.maximum(start - 1, 0)]) if len(start) else np.zeros(0, np.uint8)
        keys, sample, word = np.unique(mix(hash_spans(raw.data, start, end) + lead.astype(np.uint64)), return_index=True, return_inverse=True)
        if len(self._keys) > _KEPT_WORDS:
            self._forget()
        self._learn(raw.data, start[sample], end[sample], lead[sample], keys)
        at = np.searchsorted(self._keys, keys)[word]

        texts_alone = [self._ids(texts[i].as_py()) for i in whole]
        source = np.concatenate([self._known, *texts_alone])
        sizes = np.array([len(ids) for ids in texts_alone], np.int64)
        owner = np.concatenate([text, np.array(whole, np.int64), np.arange(len(texts))])
        order = np.argsort(owner, kind="stable")
        first = np.concatenate([self._first[at], len(self._known) + np.cumsum(sizes) - sizes, np.zeros(len(texts), np.int64)])[order]
        count = np.concatenate([self._count[at], sizes, np.ones(len(texts), np.int64)])[order]
        ends = np.cumsum(count)
        ids = source[np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(owner[order], count, len(texts)).astype(np.int64))])

    @staticmethod
    def _unusual(raw: Bytes) -> np.ndarray:
        """Flags texts that may have wide white space; ``_WIDE_SPACE`` decides."""
        space = _ASCII_SPACE[raw.data]
        odd = _SPACE_LEAD[raw.data]
        odd[1:] |= space[1:] & space[:-1]
        total = np.concatenate([[0], np.cumsum(odd)])
        flagged = total[raw.first[1:]] > total[raw.first[:-1]]
        filled = np.flatnonzero(np.diff(raw.first))
        flagged[filled] |= space[raw.first[filled]] | space[raw.first[filled + 1] - 1]
        return flagged

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, lead: np.ndarray, keys: np.ndarray) -> None:
        """Encode new words, many in one text; where a word began in the joined text tells its ids."""
        place = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self._keys)
        known[inside] = self._keys[place[inside]] == keys[inside]
        self._met_again[place[known]] = True
        new = np.flatnonzero(~known)
        if not len(new):
            return
        content = data.tobytes()
        words = [(" " if space else "\n") + content[a:b].decode() for a, b, space in zip(
            start[new].tolist(), end[new].tolist(), (lead[new] == 0x20).tolist(), strict=True)]
        groups = [words[i:i + 512] for i in range(0, len(words), 512)]
        ids, first, last, done = [], [], [], len(self._known)
        for i, group in enumerate(groups):  # one at a time: an encoding takes far more memory than its ids
            encoding = self._tokenizer.encode("".join(group), add_special_tokens=False)
            begins = np.cumsum([0, *map(len, group)])
            token_begins = np.fromiter((begin for begin, _ in encoding.offsets), np.int64, len(encoding))
            # A word at the start of a text was given a line break, whose ids it does not keep.
            first.append(done + np.searchsorted(token_begins, begins[:-1] + (lead[new[512 * i:512 * i + 512]] == 0)))
            last.append(done + np.searchsorted(token_begins, begins[1:]))
            ids.append(np.array(encoding.ids, np.uint32))
            done += len(ids[-1])
        self._known = np.concatenate([self._known, *ids])
        place, begin, end = place[new], np.concatenate(first), np.concatenate(last)
        self._keys = np.insert(self._keys, place, keys[new])
        self._first = np.insert(self._first, place, begin)
        self._count = np.insert(self._count, place, end - begin)
        self._met_again = np.insert(self._met_again, place, False)


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The task's encoder, kept while the Python worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    return TextEncoder(path)
