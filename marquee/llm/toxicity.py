"""Scores texts for toxicity by weighted patterns over clauses.

One pass over a clause, word by word, finds its insults and threats and keeps track of
whom it aims at, of negation and of reported speech, which change their weights.  A text
scores by its matched clauses together for its length.  The insults are learned: word
beginnings that set labelled toxic texts apart from others.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labelled import in_fold, with_labels
from marquee.llm.wordhash import ByteHashes, slices
from marquee.session import new_run_dir

SAMPLE_ROWS = 6000
REJECT_FROM = 0.5
FOLDS, TEST_FOLD = 5, 0

#: Verbs of harm, and words that aim, negate or report, in English, German, French and Spanish.
THREATS = "kill murder strangle töten umbringen tuer assassiner matar asesinar".split()
TARGETS = "you your he she they him her them du dich ihr tu toi vous usted ustedes".split()
NEGATIONS = "not never no nor nicht kein keine nie jamais nunca".split()
REPORTS = "said says wrote claimed quoted sagte schrieb disait écrit dijo escribió".split()
THREAT_WEIGHT = 3.0
#: What a clause's surroundings do to its weight until labelled clauses say otherwise.
FACTORS = {"aimed": 1.2, "negated": 0.5, "reported": 0.6}
NEGATION_REACH = 3

LONGEST_BEGINNING = 10
#: An insult's beginning must be in such a share of toxic texts, be so much more frequent
#: there (as a logarithm), and be so unlikely to be by chance (as one, too).
LEAST_SHARE, LEAST_WEIGHT, LEAST_EVIDENCE = 0.02, 1.5, 12.0
#: Each text counts as so many bytes longer, so that one word does not decide over a short one.
MARGIN_BYTES = 1000
LEAST_CLAUSES = 20

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[[ord(c) for c in ".!?;\n"]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[c for c in range(128) if chr(c).isalpha()]] = True


@dataclass
class Grammar:
    """Weights of word beginnings (a space ends a whole word), of surroundings, and of the final score."""

    insults: dict[str, float]
    factors: dict[str, float] = field(default_factory=lambda: dict(FACTORS))
    #: For the strength of a text in 1,000 bytes, and 1.
    line: tuple[float, float] = (1.0, -3.0)

    def weight(self, word: str) -> float:
        """What a word adds as an insult or threat."""
        whole = word + " "
        found = [self.insults.get(whole[:n], 0.0) for n in range(1, min(len(whole), LONGEST_BEGINNING) + 1)]
        return max(*found, self.insults.get(whole, 0.0), THREAT_WEIGHT if word in THREATS else 0.0)

    def read(self, clause: str) -> list[tuple[float, frozenset[str]]]:
        """Read a clause word by word: each insult's or threat's weight and what surrounds it."""
        negated, aimed, reported, found = 0, False, False, []
        for word in _WORD.findall(clause.lower()):
            if word in NEGATIONS:
                negated = NEGATION_REACH + 1
            elif word in REPORTS:
                reported = True
            elif word in TARGETS:
                aimed = True
            elif weight := self.weight(word):
                found.append((weight, frozenset(name for name, on in (("negated", negated), ("reported", reported)) if on)))
            negated = max(0, negated - 1)
        return [(weight, around | {"aimed"}) for weight, around in found] if aimed else found

    def strength(self, found: list[tuple[float, frozenset[str]]]) -> float:
        """The weight of what clauses matched, each part changed by what surrounds it."""
        return sum(weight * float(np.prod([self.factors[name] for name in around])) for weight, around in found)

    def probability(self, strength: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How likely texts of these strengths and sizes in bytes are toxic."""
        return 1 / (1 + np.exp(-np.clip(_features(strength, size) @ np.array(self.line), -30, 30)))


def _features(strength: np.ndarray, size: np.ndarray) -> np.ndarray:
    # Words that match by chance grow in number with the text, so only their density tells.
    return np.stack([1000 * strength / (size + MARGIN_BYTES), np.ones(len(size))], axis=1)


def _clauses(text: str) -> list[str]:
    return re.split(r"[.!?;\n]", text)


def _beginnings(text: str) -> set[str]:
    """The first letters of all words, from three on; a space marks the end of a short word."""
    return {(w + " ")[:n] for w in set(_WORD.findall(text.lower())) for n in range(3, min(len(w) + 1, LONGEST_BEGINNING) + 1)}


def learn_insults(inside: dict[str, int], outside: dict[str, int], n_toxic: int, n_other: int) -> dict[str, float]:
    """Word beginnings that nearly only toxic texts have, with the logarithm of how much more often they do.

    ``inside`` and ``outside`` say how many of the toxic and of the other texts have a beginning.
    """
    ranked = []
    for b, n in inside.items():
        other = outside.get(b, 0)
        weight = np.log((n + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1))
        if weight >= LEAST_WEIGHT:
            evidence = n * np.log(n / (n + other) / (n_toxic / (n_toxic + n_other)))
            evidence += other * np.log(other / (n + other) / (n_other / (n_toxic + n_other))) if other else 0
            if evidence >= LEAST_EVIDENCE:
                ranked.append((evidence, len(b), b, float(weight)))
    chosen: dict[str, float] = {}
    for _, _, b, weight in sorted(ranked, reverse=True):
        if not any(b.startswith(c) or c.startswith(b) for c in chosen):
            chosen[b] = weight
    return chosen


def _count_beginnings(texts: DataFrame, least: float, among: frozenset[str] | None = None) -> dict[str, int]:
    """How many texts have each word beginning, for those that at least ``least`` have."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                found = _beginnings(text.as_py())
                counts.update(found if among is None else found & among)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["beginning", "n"])

    counted = texts.select("text").mapInArrow(rows, "beginning string, n long").groupBy("beginning").agg(F.sum("n").alias("n"))
    return {r["beginning"]: r["n"] for r in counted.where(F.col("n") >= least).collect()}


def _read_texts(texts: DataFrame, grammar: Grammar) -> DataFrame:
    """Each text's label, size in bytes, and number and weight of its hits by what surrounds them.

    Surroundings are numbered by the sum of 1, 2 and 4 for those in ``FACTORS``.
    """
    bits = {name: 1 << k for k, name in enumerate(FACTORS)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(grammar)
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                hits, weights = np.zeros((j - i, 1 << len(bits)), np.int64), np.zeros((j - i, 1 << len(bits)))
                for text, clause in finder.clauses(data, offsets):
                    for weight, around in grammar.read(clause):
                        kind = sum(bits[name] for name in around)
                        hits[text, kind] += 1
                        weights[text, kind] += weight
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], pa.array(np.diff(offsets)), pa.array(hits.tolist(), pa.list_(pa.int64())), pa.array(weights.tolist(), pa.list_(pa.float64()))],
                    names=["label", "size", "hits", "weights"],
                )

    return texts.select("label", "text").mapInArrow(rows, "label int, size long, hits array<long>, weights array<double>")


def fit_grammar(sample: DataFrame) -> Grammar:
    """Learn insults, then how surroundings change them, then how strength becomes a probability.

    ``sample`` has text and label (1 for toxic, else 0).  Tasks read the texts; only counts leave them.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic + n_other:
        return Grammar({})
    inside = _count_beginnings(sample.where("label = 1"), LEAST_SHARE * n_toxic)
    outside = _count_beginnings(sample.where("label = 0"), 1, frozenset(inside))
    grammar = Grammar(learn_insults(inside, outside, n_toxic, n_other))
    read = sorted(_read_texts(sample, grammar).collect())
    toxic, size, hits, weights = (np.array(column) for column in zip(*read, strict=True))
    n, bad = hits.sum(axis=0), hits[toxic == 1].sum(axis=0)
    share = (bad[0] + 0.5) / (n[0] + 1)
    kinds, change = np.arange(len(n)), np.ones(len(n))
    for k, name in enumerate(FACTORS):
        having = kinds >> k & 1 == 1
        if n[having].sum() >= LEAST_CLAUSES and n[0]:
            grammar.factors[name] = float(np.clip((bad[having].sum() + 0.5) / (n[having].sum() + 1) / share, 0.1, 1.5))
        change[having] *= grammar.factors[name]
    grammar.line = _fit_line(_features(weights @ change, size), toxic, grammar.line)
    return grammar


def _fit_line(rows: np.ndarray, y: np.ndarray, start: tuple[float, ...]) -> tuple[float, ...]:
    """Logistic regression, held back a little towards ``start`` so that perfect separation stays finite."""
    start = np.array(start)
    line, hold = start, np.diag([0.1, 0.01])

    def loss(at: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y == 1, -1, 1) * (rows @ at)).sum() + (at - start) @ hold @ (at - start) / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        slope = rows.T @ (p - y) + hold @ (line - start)
        step, now = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + hold, slope), loss(line)
        # A full step can overshoot where the labels are nearly separate.
        while loss(line - step) > now and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line - step
        if np.abs(step).max() <= 1e-9:
            break
    return tuple(line.tolist())


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether words hold it, and its small letter (-1 if that has another size or depends on the word)."""
    letter, small = np.zeros(sys.maxunicode + 1, dtype=bool), np.arange(sys.maxunicode + 1, dtype=np.int32)
    for c in range(sys.maxunicode + 1):
        character = chr(c)
        letter[c] = _WORD.match(character) is not None
        if (lower := character.lower()) != character:
            same = len(lower) == 1 and len(lower.encode()) == len(character.encode()) and character != "Σ"
            small[c] = ord(lower) if same else -1
    return letter, small


def _read_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes in small letters, which of them belong to letters, and where characters stand whose small letter is not put in."""
    lower = data.copy()
    lower[(data >= 65) & (data <= 90)] += 32
    letter, unsure = _LETTER[lower], [np.zeros(0, np.int64)]
    letters, small = _characters()
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        first = data[: max(len(data) - size + 1, 0)]
        at = np.flatnonzero((first >= low) & (first < high))
        code = data[at].astype(np.int64) - low
        for k in range(1, size):
            code = code << 6 | data[at + k] & 0x3F
        code = np.minimum(code, sys.maxunicode)
        for k in range(size):
            letter[at + k] = letters[code]
        changed = small[code] != code
        at, code = at[changed], small[code[changed]]
        unsure.append(at[code < 0])
        at, code = at[code >= 0], code[code >= 0]
        for k in range(size - 1, 0, -1):
            lower[at + k] = 0x80 | code & 0x3F
            code = code >> 6
        lower[at] = low | code
    return lower, letter, np.concatenate(unsure)


class _Finder:
    """Finds the words that may carry weight in whole slices of text."""

    def __init__(self, grammar: Grammar):
        self.by_size: dict[int, np.ndarray] = {}
        starts: dict[int, set[bytes]] = {}
        for word in [*(b.rstrip(" ") for b in grammar.insults), *THREATS]:
            starts.setdefault(len(word.encode()), set()).add(word.encode())
        for size, words in starts.items():
            data = np.frombuffer(b"".join(sorted(words)), np.uint8)
            ends = np.arange(1, len(words) + 1) * size
            self.by_size[size] = np.unique(ByteHashes(data).of(ends - size, ends))

    def clauses(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
        """(text, clause) for each clause in which a word begins, or may begin, like one of the grammar's."""
        lower, letter, unsure = _read_characters(data)
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        first = offsets[:-1][offsets[:-1] < len(data)]
        begins[first] = letter[first]
        begins, hashes = np.flatnonzero(begins), ByteHashes(lower)
        hits = [unsure]
        for size, keys in self.by_size.items():
            fits = begins[begins + size <= len(data)]
            found = hashes.of(fits, fits + size)
            hits.append(fits[keys[np.minimum(np.searchsorted(keys, found), len(keys) - 1)] == found])
        edges = np.unique(np.concatenate([offsets, np.flatnonzero(_CLAUSE_END[data]) + 1]))
        clause = np.unique(np.searchsorted(edges, np.concatenate(hits), side="right") - 1)
        text = np.searchsorted(offsets, edges[clause], side="right") - 1
        for k, a, b in zip(text.tolist(), edges[clause].tolist(), edges[clause + 1].tolist(), strict=True):
            yield k, data[a:b].tobytes().decode()


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Grammar:
    """Fit on the whole texts of about ``SAMPLE_ROWS`` labelled documents outside the held-out fifth."""
    spark = documents.sparkSession
    known = with_labels(documents, labels, "toxic", SAMPLE_ROWS, in_fold(F.col("doc_id"), FOLDS, TEST_FOLD)).where("text is not null")
    folder = f"{new_run_dir(spark, 'toxicity')}/sample"
    # Stored, so that the documents are read once for all steps of the fit.
    known.repartition("doc_id").select(F.col("text").cast("string"), F.col("label").cast("int")).write.parquet(folder)
    return fit_grammar(spark.read.schema("text string, label int").parquet(folder))


def score_toxicity(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """All columns of ``documents`` in struct ``document``, and ``score``: how likely its text is toxic.

    A text without any clause that the grammar knows, null and empty ones included,
    gets the lowest score.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(grammar)
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                strength = np.zeros(j - i)
                for text, clause in finder.clauses(data, offsets):
                    strength[text] += grammar.strength(grammar.read(clause))
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(grammar.probability(strength, np.diff(offsets)))], names=["document", "score"])

    whole = documents.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"))
    return whole.mapInArrow(rows, f"document {whole.schema['document'].dataType.simpleString()}, score double")


def corpus_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from those outside the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    grammar = fit_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    found = score_toxicity(documents, grammar).select(F.col("document.doc_id").alias("doc_id"), "score")
    held_out = in_fold(F.col("doc_id"), FOLDS, TEST_FOLD).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
