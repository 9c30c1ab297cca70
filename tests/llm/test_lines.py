"""Removal of repeated lines against a plain version, with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marquee.llm.repeated_lines import drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"
# Made-up odd texts: empty, blank lines, line ends of other systems, marks beyond ASCII.
ODD = [None, "", "\n", "\n\n\n", " \t\n x\r\n X \n", "Éa\néa\nÉA", "menu \nmenu", "menu", "MENU\n\nmenu\x0b", "tail\n"]


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plainly(texts, at_least, keep_first=False):
    lines = [(t or "").split("\n") for t in texts]
    found = Counter(k for rows in lines for k in {key(x) for x in rows} if k)
    seen, out = set(), []
    for rows in lines:
        kept = []
        for line in rows:
            k = key(line)
            if found[k] < at_least or keep_first and k not in seen:
                kept.append(line)
            seen.add(k)
        out.append(("\n".join(kept), len(rows), len(rows) - len(kept)))
    return out


@pytest.mark.parametrize(("at_least", "keep_first"), [(2, False), (10, False), (3, True)])
def test_repeated_lines_match_a_plain_version(table, prose, at_least, keep_first):
    draw = random.Random(3)
    common = [prose(900 + k, 4) for k in range(40)]
    texts = [*ODD, "\n".join(["Menu"] * 3000 + [prose(1, 5)])]
    for k in range(300):
        lines = [prose(k * 20 + i, 6) for i in range(draw.randrange(6))] + draw.choices(common, k=draw.randrange(5)) + ["  Home | Login "]
        texts.append("\n".join(draw.sample(lines, len(lines))))
    want = plainly(texts, at_least, keep_first)
    found = drop_repeated_lines(table(texts), at_least, keep_first).collect()
    assert len(found) == len(texts)
    assert {r["document"]["doc_id"]: (r["kept"], r["n_lines"], r["n_dropped"]) for r in found} == dict(enumerate(want))


def test_no_documents_and_repeated_rows(table):
    assert drop_repeated_lines(table(["a"]).where("false")).count() == 0
    rows = drop_repeated_lines(table(["a\nb", "a\nb", "c"], [7, 7, 8]), 2).collect()
    assert sorted((r["document"]["doc_id"], r["kept"]) for r in rows) == [(7, ""), (7, ""), (8, "c")]
    assert drop_repeated_lines(table(["x"]).withColumnRenamed("node", "a.b")).first()["document"]["a.b"] == "x"
