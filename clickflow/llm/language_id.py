"""Language of a text by cross-parsing it against labelled text of each language.

A suffix automaton of a language's sample text finds the longest match at any
place, so a text splits greedily into the fewest phrases that all occur in the
sample.  Text in the sample's language needs few and long phrases.  A phrase
costs the logarithm of the sample's length, the bits to point at it, and the
language with the lowest cost wins.  Phrases end at spaces, so a word's count
holds wherever it stands and is worked out once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.quality import bounded_sample
from clickflow.llm.words import Remembered, held, slices, texts_of
from clickflow.session import ship_package

UNKNOWN = "und"
COUNT = np.dtype("<u4")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every part of ``text``; start at 0."""
    steps: list[dict[str, int]] = [{}]
    longest, link = [0], [-1]
    last = 0
    for ch in text:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and ch not in steps[at]:
            steps[at][ch] = new
            at = link[at]
        if at < 0:
            continue
        target = steps[at][ch]
        if longest[target] == longest[at] + 1:
            link[new] = target
            continue
        copy = len(steps)
        steps.append(dict(steps[target]))
        longest.append(longest[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and steps[at].get(ch) == target:
            steps[at][ch] = copy
            at = link[at]
    return steps


def phrases(steps: list[dict[str, int]], text: str) -> int:
    """Fewest phrases that ``text`` splits into; a character never seen is one by itself."""
    count, state = 0, None
    for ch in text:
        if state is not None:
            state = steps[state].get(ch)
        if state is None:
            count += 1
            state = steps[0].get(ch)
    return count


class LanguageParser:
    """Phrase counts of texts against each language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...], words: int = 150_000):
        self.languages = [name for name, _ in samples]
        self._automata = [suffix_automaton(text) for _, text in samples]
        self._bits = np.array([np.log2(len(text) + 2) for _, text in samples])
        self._counts = Remembered(self._count, words)

    def _count(self, words: list[str]) -> list[bytes]:
        return [np.array([phrases(a, " " + w) for a in self._automata], COUNT).tobytes()
                for w in words]

    def bits(self, texts: pa.Array) -> np.ndarray:
        """The cost of each text in each language, a row for each text."""
        words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        flat = words.flatten().dictionary_encode()
        found = self._counts(flat.dictionary.to_pylist())
        counts = np.frombuffer(b"".join(found), COUNT).reshape(-1, len(self.languages))
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        total = np.zeros((len(flat) + 1, len(self.languages)), np.int64)
        np.cumsum(counts[flat.indices.to_numpy()], axis=0, out=total[1:])
        return np.diff(total[np.concatenate([[0], ends])], axis=0) * self._bits

    def predict_all(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and clearness of each text; see :meth:`predict`."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        return [self.predict(t, b) for t, b in zip(texts, self.bits(pa.array(texts, pa.string())))]

    def predict(self, text: str, bits: np.ndarray) -> tuple[str, float]:
        """The cheapest language and how clear it is, from 0 (a tie) to 1."""
        if not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(bits) == 1:
            return self.languages[0], 1.0
        order = np.argsort(bits, kind="stable")
        best, second = bits[order[0]], bits[order[1]]
        return self.languages[order[0]], float(1 - best / second)


def learn_languages(labelled: DataFrame, chars: int = 50_000,
                    most_chars: int = 1_000_000) -> tuple[tuple[str, str], ...]:
    """Sample text of every language in ``(text, lang)`` rows.

    The sample is bounded: ``chars`` characters a language, or less if there
    are so many languages that all together would pass ``most_chars``.  It is
    drawn over all rows in parts of up to a fiftieth.  Rows with a null are
    ignored, and so are languages without text.
    """
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).dropna()
    found = defaultdict(list)
    for row in bounded_sample(rows, "lang", 100, max(1, chars // 50)):
        found[row.lang].append(" ".join(row.text.lower().split()))
    share = min(chars, most_chars // max(1, len(found)))
    return tuple((k, " " + " ".join(v)[:share]) for k, v in sorted(found.items()) if any(v))


def language_parser(samples: tuple[tuple[str, str], ...]) -> LanguageParser:
    """This process's parser for the samples, made once."""
    return held(("languages", samples), lambda: LanguageParser(samples))


def identify_languages(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text.

    Only the text decides.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if no language was learned.  Of equally
    cheap languages the first by name wins.  Repeated rows give a row each;
    other columns are ignored.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = language_parser(shared.value)
        for batch in slices(batches):
            found = parser.predict_all(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text") \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """The documents, all columns, whose language is known; a null ``lang`` is filled in."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(samples)
    at = documents.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = language_parser(shared.value)
        for batch in slices(batches):
            found = pa.array([f[0] for f in parser.predict_all(texts_of(batch))], pa.string())
            columns = batch.columns
            columns[at] = pc.coalesce(columns[at], found.cast(columns[at].type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(
                pc.not_equal(found, UNKNOWN))

    return documents.mapInArrow(run, documents.schema)
