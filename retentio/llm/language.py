"""Language of texts by cross-parsing entropy.

A text is parsed greedily into the longest phrases that occur in a sample of
each language. The language with the shortest description wins: its phrases,
each at the bits that name a place in its sample.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.workers import gives_memory_back

UNKNOWN = "und"
PREDICTED = ("lang_pred", "score", "phrase_rate")
# Letters, but also signs such as a half or a raised two.
_LETTER_OR_SIGN = re.compile(r"[^\W\d_]")
# Bounds of the labelled sample: texts per language, the stretch taken from the middle of each, and all of it.
SAMPLE_TEXTS = 400
SAMPLE_STRETCH = 200
SAMPLE_CHARS = 40_000
# Bits of a phrase besides its place in the sample. With fewer, a sample of a few characters draws texts from well-sampled languages.
PHRASE_BITS = 8
# Characters parsed in a row; a longer text is parsed in as many stretches as it needs.
STRETCH = 128
CHARS_PER_STEP = 1 << 19
TEXTS_PER_STEP = 500


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER_OR_SIGN.finditer(text))


def suffix_automaton(text: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts every substring of ``text``.

    Row by state and column by symbol, -1 where no substring goes on; state 0 is the empty string.
    """
    steps, link, longest, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        state, last = last, new
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        target = steps[state][symbol]
        if longest[target] == longest[state] + 1:
            link[new] = target
            continue
        clone = len(steps)
        steps.append(dict(steps[target]))
        link.append(link[target])
        longest.append(longest[state] + 1)
        link[target] = link[new] = clone
        while state >= 0 and steps[state].get(symbol) == target:
            steps[state][symbol] = clone
            state = link[state]
    table = np.full((len(steps), symbols), -1, dtype=np.int32)
    for state, edges in enumerate(steps):
        table[state, list(edges)] = list(edges.values())
    return table


@dataclass
class LanguageModel:
    """Suffix automata of one sample per language, over one alphabet.

    ``symbols`` gives each code point its symbol: 0 for those in no sample, 1 for all but letters.
    ``costs`` has what a phrase of each language counts, 1 for the largest sample.
    """

    languages: list[str]
    symbols: np.ndarray
    parsers: list[np.ndarray]
    costs: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, str]) -> "LanguageModel":
        languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        symbols = np.zeros(0x110000, dtype=np.uint16)
        symbols[[i for i in range(0x3000) if not chr(i).isalpha()]] = 1
        symbols[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        width, parsers = len(letters) + 2, []
        for language in languages:
            table = suffix_automaton(cls._coded(symbols, samples[language]), width)
            # Where a phrase ends, the next one starts with the same character; the lowest bit counts it.
            fresh = np.where(table[0] >= 0, table[0], 0) * 2 + 1
            parsers.append(np.where(table >= 0, table * 2, fresh).astype(np.int32))
        # A larger sample holds longer phrases of any language, and its phrases cost more in return.
        bits = np.log2([len(samples[language]) for language in languages]) + PHRASE_BITS
        return cls(languages, symbols, parsers, bits / bits.max(initial=1))

    @staticmethod
    def _coded(symbols: np.ndarray, text: str) -> np.ndarray:
        return symbols[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases needed by text and language, and characters by text."""
        coded = [self._coded(self.symbols, t) for t in texts]
        sizes = np.array([len(c) for c in coded])
        rows = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), rows)
        grid = np.zeros(rows.sum() * STRETCH, dtype=np.int32)
        for c, start in zip(coded, ((np.cumsum(rows) - rows) * STRETCH).tolist()):
            grid[start : start + len(c)] = c
        used = np.full(len(owner), STRETCH)
        last = np.cumsum(rows)[sizes > 0] - 1
        used[last] = (sizes - (rows - 1) * STRETCH)[sizes > 0]
        # Longest stretches first: each step then works on the leading columns only.
        order = np.argsort(-used, kind="stable")
        columns = np.ascontiguousarray(grid.reshape(-1, STRETCH)[order].T)
        live = np.searchsorted(-used[order], -np.arange(STRETCH), side="left")
        counts = np.zeros((len(texts), len(self.languages)))
        for k, parser in enumerate(self.parsers):
            flat, width = parser.ravel(), parser.shape[1]
            state, found = np.zeros(len(owner), dtype=np.int32), np.ones(len(owner), dtype=np.int32)
            for step in range(STRETCH):
                n = live[step]
                if not n:
                    break
                moved = flat[state[:n] * width + columns[step, :n]]
                found[:n] += moved & 1
                state[:n] = moved >> 1
            counts[:, k] = np.bincount(owner[order], weights=found, minlength=len(texts))
        return counts, sizes

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang_pred, score`` and ``phrase_rate`` of each text; null and letterless texts are ``und`` with score 0.

        The score is the lead over the next best language: 0 for a tie, near 1 for a clear case.
        The rate is of phrases begun after the first, per character, in the language that needs the fewest: high when none fits.
        """
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "phrase_rate": 0.0}, index=texts.index)
        readable = [i for i, t in enumerate(texts) if t and _has_letter(t)]
        sizes, start = np.cumsum([len(texts.iloc[i]) for i in readable]), 0
        while start < len(readable) and self.languages:
            # As many texts at a time as fill one step, one at least.
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + CHARS_PER_STEP)))
            part = readable[start:stop]
            counts, chars = self.phrases([texts.iloc[i] for i in part])
            costs = counts * self.costs
            best = costs.argmin(axis=1)
            ranked = np.sort(costs, axis=1)
            lead = 1 - (ranked[:, 0] / ranked[:, 1]) ** 4 if ranked.shape[1] > 1 else np.ones(len(part))
            out.iloc[part, 0] = np.array(self.languages, dtype=object)[best]
            out.iloc[part, 1] = lead
            out.iloc[part, 2] = (counts.min(axis=1) - 1) / chars
            start = stop
        return out


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows with a null text or language are left out.

    Each language's sample has about ``SAMPLE_TEXTS`` texts, chosen by a hash of
    the id, and at most ``SAMPLE_CHARS`` characters of them. Only that reaches the driver.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_STRETCH) / 2)).cast("int")
    chosen = (
        rows.join(F.broadcast(counts), "lang").where(chance * F.col("n") < 2 * SAMPLE_TEXTS)
        .select("lang", chance.alias("chance"), F.substring("text", begin, F.lit(SAMPLE_STRETCH)).alias("text"))
    )
    samples = defaultdict(list)
    for row in sorted(chosen.collect()):
        samples[row.lang].append(row.text)
    joined = {lang: "\n".join(texts)[:SAMPLE_CHARS] for lang, texts in samples.items()}
    return LanguageModel.fit({lang: text for lang, text in joined.items() if _has_letter(text)})


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred, score`` and ``phrase_rate`` in place of columns of those names.

    Every text is parsed whole. Null and letterless texts, and all texts of a
    model without languages, are ``und``. Rows are kept as they are, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @gives_memory_back
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Only the texts of one step exist as Python strings.
            steps = [shared.value.predict(texts[i : i + TEXTS_PER_STEP].to_pandas()) for i in range(0, len(texts), TEXTS_PER_STEP)]
            yield pa.concat_arrays([pa.StructArray.from_arrays([pa.array(step[c]) for c in PREDICTED], PREDICTED) for step in steps])

    predict = F.arrow_udf(predicted, "lang_pred string, score double, phrase_rate double")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in PREDICTED]
    return docs.select(*kept, predict(F.col(text_column)).alias("_language")).select(*kept, *(f"_language.{c}" for c in PREDICTED))
