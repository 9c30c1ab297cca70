"""Classifiers on held-out documents of the test data, and on odd texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.labelled import sample_of_each
from marquee.llm.languages import UnitLogs, corpus_languages, identify_languages
from marquee.llm.lattice import Lattice, pieces, units_of
from marquee.llm.quality import corpus_quality, fit_quality, score_quality
from marquee.llm.tokens import tokenizer_path
from marquee.llm.toxicity import Grammar, corpus_toxicity, fit_toxicity, score_toxicity


@pytest.mark.parametrize("job,label,least", [(corpus_quality, "quality", 0.97), (corpus_toxicity, "toxic", 0.95)])
def test_held_out_labels(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    found = job(spark, folder).where("held_out").join(known, "doc_id")
    row = found.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] >= least and 0 <= row[1] <= row[2] <= 1


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = corpus_languages(spark, folder).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.99


def test_likelihoods_of_recurring_words_are_remembered(monkeypatch):
    vocabulary, computed = pieces(tokenizer_path("piece_bpe_32k.model")), []

    def counted(units, vocabulary):
        computed.append(len(units.first))
        return Lattice(units, vocabulary)

    monkeypatch.setattr("marquee.llm.languages.Lattice", counted)
    weights = np.stack([vocabulary.weights, vocabulary.weights[::-1]], axis=1)
    texts = [np.frombuffer(t, np.uint8) for t in (b"one two three", b"two three four", b"four one")]
    remembered = UnitLogs(vocabulary, weights)
    for text in texts:
        units = units_of(text, np.array([0, len(text)]))
        assert np.array_equal(remembered.of(units), UnitLogs(vocabulary, weights).of(units))
    assert computed == [3, 3, 1, 3, 2]


def test_odd_texts_get_defined_scores(spark, table, prose):
    texts = [None, "", " \n", "123 !!", prose(1, 30), prose(1, 30), prose(2, 20_000)]
    documents, labels = table(texts), spark.createDataFrame([(k, 1, 0) for k in range(7)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.where("false")):
        for scored in (score_quality(documents, fit_quality(documents, known)), score_toxicity(documents, fit_toxicity(documents, known))):
            rows = scored.select("document.*", F.col("score").alias("found")).collect()
            assert len(rows) == 7 and all(0 <= r["found"] <= 1 for r in rows)
    sample = spark.createDataFrame([("der die das und", "de"), ("the of and to", "en"), ("", "en")], "text string, label string")

    def languages(documents, sample):
        found = identify_languages(documents, sample, tokenizer_path("piece_bpe_32k.model"))
        return {r["doc_id"]: r["lang_pred"] for r in found.collect()}

    named = languages(documents, sample)
    assert [named[k] for k in range(4)] == ["und"] * 4 and named[4] in ("de", "en")
    assert set(languages(documents, sample.limit(0)).values()) == {"und"}
    assert languages(documents.limit(0), sample) == {}


def test_every_language_is_sampled_with_whole_texts(spark, prose):
    # Made-up documents: one language is rare, another has one very long text.
    rows = [(k, "word", "en") for k in range(900)] + [(900, prose(1, 30_000), "de"), (901, "mot", "fr"), (902, None, "fr"), (903, "none", None)]
    sample = sample_of_each(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("lang"), 50)
    found = {r["label"]: (r["n"], r["longest"]) for r in sample.groupBy("label").agg(F.count("*").alias("n"), F.max(F.length("text")).alias("longest")).collect()}
    assert found["de"] == (1, len(rows[900][1])) and found["fr"] == (1, 3) and 20 < found["en"][0] < 90


def test_likelihood_sums_over_all_segmentations():
    vocabulary = pieces(tokenizer_path("piece_bpe_32k.model"))
    weights = np.stack([vocabulary.weights, vocabulary.weights[::-1]], axis=1)
    ids = {spelled: k for k, spelled in enumerate(vocabulary.spelled) if spelled and k not in set(vocabulary.byte_ids.tolist())}

    def total(rest: bytes) -> np.ndarray:
        ways = [weights[ids[rest[:n]]] * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in ids]
        return sum(ways, np.zeros(2)) if rest else np.ones(2)

    for word in ("cat", "unterwegs", "thé"):
        data = np.frombuffer(word.encode(), np.uint8)
        lattice = Lattice(units_of(data, np.array([0, len(data)])), vocabulary)
        assert np.allclose(lattice.forward(weights)[lattice.last], total(f" {word}".encode()), rtol=1e-9, atol=0)


def test_surroundings_change_a_clause():
    # Made-up insults for the test.
    grammar = Grammar({"idiot ": 4.0, "clow": 3.0})

    def strength(clause):
        return grammar.strength(grammar.read(clause))

    assert strength("you idiot") > strength("an idiot") > strength("he said an idiot") > 0
    assert strength("not an idiot") < strength("an idiot") and strength("clowns") == 3.0 and strength("idiotic") == 0


def test_chance_matches_do_not_make_a_long_text_toxic(spark, table, prose):
    # Made-up insult for the test; a few clean texts have it once in 2,000 words, toxic ones once in 20.
    def text(seed, parts, words):
        return ". ".join(f"{prose(seed + k, words)} idiot" for k in range(parts))

    clean, toxic = [text(k, 1 + k % 3, 2000) for k in range(12)], [text(k, 1 + k % 30, 20) for k in range(60)]
    documents = table([*clean, *toxic, *[prose(k, 100) for k in range(200)]])
    labels = spark.createDataFrame([(k, int(12 <= k < 72)) for k in range(272)], "doc_id long, toxic int")
    grammar = fit_toxicity(documents, labels)
    found = [r["score"] for r in score_toxicity(table([text(7, 20, 2000), text(7, 200, 20)]), grammar).orderBy("document.doc_id").collect()]
    assert found[0] < 0.5 < found[1]


def test_scoring_finds_insults_after_any_mark(table):
    # Made-up insults for the test.
    grammar = Grammar({"idiot ": 4.0, "clow": 3.0, "élan": 2.0, "дура": 5.0, "kauz": 2.5, "ὀδυσ": 3.5})
    words = ["idiot", "Clowns", "ÉLAN", "Дурак", "\u212aauz", "ὈΔΥΣ", "plain", "tuer"]
    marks = ["“", "¡", "«", "—", "\u00a0", "…", "„", "😀", "٣", "e\u0301", "é", "x", "3", "_", "'", "İ", ""]
    texts = [f"Some text. {mark}{word}, you. More" for mark in marks for word in words]
    texts += ["".join(texts), "idiot"]
    read = [grammar.strength([hit for clause in re.split(r"[.!?;\n]", text) for hit in grammar.read(clause)]) for text in texts]
    want = grammar.probability(np.array(read), np.array([len(text.encode()) for text in texts]))
    found = {r["document"]["doc_id"]: r["score"] for r in score_toxicity(table(texts), grammar).collect()}
    assert [found[k] for k in range(len(texts))] == pytest.approx(want.tolist())
