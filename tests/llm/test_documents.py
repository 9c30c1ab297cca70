"""Operators on documents against brute force, exact round trips and odd rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm.near_copies import grouped_documents, without_near_copies
from marquee.llm.packing import pack_documents, plan_fills
from marquee.llm.sampled_pieces import encode_sampled
from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.token_store import read_store, write_store
from marquee.llm.tokens import tokenizer_path
from marquee.session import new_run_dir

# Made-up odd texts: empty, white space of all kinds, a vocabulary's own mark, characters that are no piece.
ODD = [None, "", "  ", "\n\t a b 　c\r\n", "▁x ▁▁y", "é́ ΣΑΣ İx", "<|endoftext|> a", "b<|startoftext|>c <|endoftext|>", "<|endo", "ftext|>", "it's 12,5 !!!", "😀" * 30, "a" * 5000]


def library_ids(name, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(name))
    return [np.array([*e.ids, 2], "<u4") for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packing_places_every_token_once(table, prose):
    texts = [*ODD, *[prose(k, 40 * k) for k in range(30)], prose(1, 6000)]
    want = library_ids("byte_bpe_50k.json", texts)
    rows = pack_documents(table(texts), tokenizer_path("byte_bpe_50k.json")).collect()
    filled = Counter()
    for r in rows:
        piece = want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and zlib.crc32(piece) == r["ids_crc32"]
        assert r["piece"] == 0 or r["length"] == 1024
        filled[r["sequence_id"]] += r["length"]
    assert sum(filled.values()) == sum(map(len, want)) and max(filled.values()) <= 1024
    for r in rows:
        assert r["offset"] == sum(x["length"] for x in rows if x["sequence_id"] == r["sequence_id"] and x["offset"] < r["offset"])


def test_packing_plan_uses_exact_complements():
    pieces = {700: 5, 324: 3, 200: 4, 124: 2, 512: 3, 100: 1}
    fills = plan_fills(pieces, 1024)
    used = Counter()
    for fill in fills:
        assert sum(fill.lengths) <= 1024
        for length in fill.lengths:
            used[length] += fill.count
    assert used == pieces
    assert sum(f.count for f in fills if sum(f.lengths) == 1024) == 6
    assert plan_fills({}, 1024) == []


def test_store_reads_back_what_the_library_encodes(spark, table, prose):
    texts = [*ODD, *[prose(k, 30 + k) for k in range(40)]]
    folder = f"{new_run_dir(spark, 'test-store')}/store"
    dictionary = write_store(table(texts), tokenizer_path("word_bpe_49k.json"), folder)
    start = 0
    for row, ids in zip(read_store(spark, folder, dictionary).orderBy("doc_id").collect(), library_ids("word_bpe_49k.json", texts), strict=True):
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_store_files_follow_one_another(spark, table, prose):
    folder = f"{new_run_dir(spark, 'test-store')}/store"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_store(table([prose(k, 20) for k in range(400)]), tokenizer_path("word_bpe_49k.json"), folder)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    blocks = spark.read.parquet(folder).select("_metadata.file_name", "block", "doc_ids").orderBy("file_name", "block").collect()
    assert len({b["file_name"] for b in blocks}) > 1
    assert [i for b in blocks for i in b["doc_ids"]] == list(range(400))


def test_sampled_pieces_spell_the_text_and_repeat(table, prose):
    texts = [*ODD, prose(3, 300), prose(3, 300)]
    model = tokenizer_path("piece_bpe_32k.model")
    first, again, other = (
        {r["doc_id"]: (r["ids"], r["restored"]) for r in encode_sampled(table(texts), model, seed=s).collect()} for s in (0, 0, 1)
    )
    assert all(restored for _, restored in first.values()) and first == again
    assert first[len(texts) - 1][0] != other[len(texts) - 1][0]
    assert first[len(texts) - 1][0] != first[len(texts) - 2][0]


def brute_passages(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("width", [4, 12, 35])
def test_repeated_passages_match_brute_force(table, prose, width):
    shared, line = prose(100, 60), prose(101, width)
    texts = [*ODD[:-1], *[prose(k, 80) for k in range(8)], f"{prose(20, 30)} {shared} {prose(21, 9)}", f"{shared[5:]}\n{prose(22, 50)}"]
    texts += [line, line, line + " end", "of " * 90, f"{shared} {shared}", prose(3, 80), "the of " * 40 + prose(5, 80)]
    rows = remove_repeated_passages(table(texts), width).orderBy("document.doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept"]) for r in rows] == brute_passages(texts, width)


def brute_groups(texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = (sets[a] & sets[b]).total()
            if both and both >= 0.8 * (sets[a] | sets[b]).total():
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def edited(text, places):
    words = text.split(" ")
    for k in places:
        words[k] = f"new{k}"
    return " ".join(words)


def test_near_copies_match_brute_force(table, prose):
    long = prose(50, 400)
    chain = [edited(long, range(7, 7 + 8 * k, 8)) for k in range(12)]
    texts = [None, "", " ", "ban", "ban", "ban der", *[prose(k, 90) for k in range(12)], *chain, long, long.replace(" ", "\n"), prose(3, 90)]
    documents = table(texts)
    got = {r["doc_id"]: r["component_id"] for r in grouped_documents(documents).collect()}
    want = brute_groups(texts)
    assert got == dict(enumerate(want))
    kept = without_near_copies(documents.union(documents.where("doc_id = 8")))
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))


def test_empty_tables_and_missing_ids(spark, table, prose):
    none = table([prose(1, 50)]).where("false")
    assert pack_documents(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert grouped_documents(none).count() == 0 and without_near_copies(none).count() == 0
    assert encode_sampled(none, tokenizer_path("piece_bpe_32k.model")).count() == 0
    folder = f"{new_run_dir(spark, 'test-store')}/store"
    assert read_store(spark, folder, write_store(none, tokenizer_path("word_bpe_49k.json"), folder)).count() == 0
    unnamed = table([prose(1, 50)] * 3, ids=[None, None, 5])
    assert [r["doc_id"] for r in without_near_copies(unnamed).collect()] == [5]
    assert {r["n_removed"] for r in remove_repeated_passages(unnamed).collect()} == {50}
    assert pack_documents(unnamed, tokenizer_path("byte_bpe_50k.json")).count() == 3
