"""Token ids of whole texts, encoded word by word with a memory of the words met before."""

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Words remembered in one Python worker, up to twice as many for a while, none of them longer than this; about 40 MB.
MAX_WORDS, MAX_WORD_CHARS = 100_000, 40
# Marks for words met once; a word is remembered when it is met again. A power of two.
MARKS = 1 << 22
# Bytes of text split at a time; a longer text is split on its own.
BYTES_PER_STEP = 1 << 21
# Letters that every tokenizer here normalises and splits alike, and marks that form one piece behind them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_WORD = rf"^(?P<letters> ?[{LETTERS}]+)(?P<marks>[!-&(-/:-@\[-`{{-~]*)$"
PLAIN_LETTERS = re.compile(rf" ?[{LETTERS}]+")
WHITE = "\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Where a tokenizer that keeps white space may cut a text: before the last white character of a run, or around the run.
UNIT = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# A space inside a run of white space that is not its last character before a word.
INNER_SPACE = rf"[{WHITE}] (?:[{WHITE}]|\z)"


def _gather(ids: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay stretches of ``ids``, given by their sizes, out in ``order``; also returns the size of each one laid."""
    counts = sizes[order]
    shifts = (np.cumsum(sizes) - sizes)[order] - (np.cumsum(counts) - counts)
    return ids[np.repeat(shifts, counts) + np.arange(counts.sum())], counts


class WordEncoder:
    """Encodes texts with a byte-pair tokenizer whose tokens never reach over the end of a word.

    Such a tokenizer gives a text the ids of its words in a row, so a frequent
    word needs encoding once. The tokenizer either drops white space or gives
    one space to the word behind it. Ids come as little-endian unsigned 32-bit integers.
    Larger steps look fewer words up but take more memory.
    """

    def __init__(self, path: str, bytes_per_step: int = BYTES_PER_STEP):
        self.bytes_per_step = bytes_per_step
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keeps_space = bool(self._ids([" "])[0])
        self.lowers = self._ids(["A"]) == self._ids(["a"])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = " " + "".join(c for c in map(chr, range(256)) if PLAIN_LETTERS.fullmatch(c))
        self.alphabet = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.met = bytearray(MARKS)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self, word: str) -> bytes:
        if not PLAIN_LETTERS.fullmatch(word):
            return array("I", self._ids([word])[0]).tobytes()
        # Letters need no normaliser and no splitter, only the merges.
        return array("I", [token.id for token in self.model.tokenize(word.translate(self.alphabet))]).tobytes()

    def _lookup(self, distinct: list[str]) -> list[bytes]:
        if len(self.words) > MAX_WORDS:
            # Words that are met again move on; the others are forgotten the next time.
            self.older, self.words = self.words, {}
        words, older, met, found = self.words, self.older, self.met, []
        for word in distinct:
            ids = words.get(word)
            if ids is None:
                ids = older.get(word)
                again = ids is not None
                if not again:
                    ids = self._encode_new(word)
                    mark = hash(word) & MARKS - 1
                    again, met[mark] = met[mark], 1
                if again and len(word) <= MAX_WORD_CHARS:
                    words[word] = ids
            found.append(ids)
        return found

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as bytes; none for null and empty texts."""
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, done + self.bytes_per_step, side="right")))
            step = texts[start:stop].cast(pa.large_string()).fill_null("")
            yield from self._encode_spaced(step) if self.keeps_space else self._encode_split(pc.ascii_split_whitespace(step))
            start, done = stop, ends[stop - 1]

    def _encode_spaced(self, texts: pa.Array) -> Iterator[bytes]:
        odd = pc.match_substring_regex(texts, INNER_SPACE)
        for special in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, special))
        split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        for i, (is_odd, ids) in enumerate(zip(odd.to_pylist(), self._encode_split(split, spaced=True))):
            yield self._encode_odd(texts[i].as_py()) if is_odd else ids

    def _encode_odd(self, text: str) -> bytes:
        if any(special in text for special in self.special):
            return array("I", self._ids([text])[0]).tobytes()
        return b"".join(self._lookup(UNIT.findall(text)))

    def _encode_split(self, split: pa.Array, spaced: bool = False) -> list[bytes]:
        """The ids of texts that are split into words; where ``spaced``, a space precedes all words but the first of each text."""
        coded = split.flatten().dictionary_encode()
        words, order = coded.dictionary, coded.indices.to_numpy()
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        if spaced:
            firsts = offsets[:-1]
            order = order.copy()
            opening, places = np.unique(order[firsts], return_inverse=True)
            order[firsts] = places + len(words)
            words = pa.concat_arrays([pc.binary_join_element_wise(pa.scalar("", words.type), words, pa.scalar(" ", words.type)), words.take(pa.array(opening))])
        # Letters and marks are looked up apart, so that one entry serves a word with and without a mark.
        parts = pc.extract_regex(words, PLAIN_WORD)
        letters = pc.struct_field(parts, "letters")
        letters = pc.coalesce(pc.utf8_lower(letters) if self.lowers else letters, words)
        coded = pa.concat_arrays([letters, pc.struct_field(parts, "marks").fill_null("")]).dictionary_encode()
        known = self._lookup(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        both = coded.indices.to_numpy().reshape(2, -1).T.ravel()
        ids, sizes = _gather(np.frombuffer(b"".join(known), dtype="<u4"), sizes, both)
        ids, sizes = _gather(ids, sizes.reshape(-1, 2).sum(axis=1), order)
        cuts = (np.append(0, np.cumsum(sizes))[offsets] * 4).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=1)
def lasting_encoder(path: str, bytes_per_step: int = BYTES_PER_STEP) -> WordEncoder:
    """An encoder that stays in its Python worker, so that later tasks there know the words of earlier ones."""
    return WordEncoder(path, bytes_per_step)
