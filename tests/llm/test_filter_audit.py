"""The filter audit against applying every order of the filters to a list of documents."""

from __future__ import annotations

import re
from itertools import permutations

from shopsight.llm.filter_audit import audit_filters
from tests.llm.rows import odd_corpus, ordered


def failed_filters(text: str, is_copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
              "D": re.search(r"[#$%&*|]", text), "E": is_copy}
    return {name for name, failed in checks.items() if failed}


def apply_in_every_order(documents):
    rows, removed_in_all = [], {}
    for part in {d[0] for d in documents}:
        everything = [d for d in documents if d[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = everything
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = [d for d in everything if name in d[1]]
                rows.append([part, order, step, len(left), len(removed), len(failing) - len(removed),
                             sum(d[1] == {name} for d in failing), sum(d[2] for d in removed),
                             sum(d[3] for d in removed)])
                key = part, name
                removed_in_all[key] = removed_in_all.get(key, 0) + len(removed)
    return [(*r, removed_in_all[r[0], r[1][r[2] - 1]]) for r in rows]


def test_audit_matches_every_order(spark):
    rows = [(i, text, "ab"[k % 2] if k % 5 else None) for k, (i, text, _) in enumerate(odd_corpus())]
    rows += [(200, "SHOUT " * 120, "a"), (201, "a # b", "b"), (202, "a # b", "b"), (202, "a # b", "b")]
    marks = [(i, k % 2, k % 3 % 2) for k, i in enumerate(range(1, 203)) if k % 4]
    labels = spark.createDataFrame([*marks, (None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(i, t, part, 7, "x") for i, t, part in rows],
                                 "doc_id long, text string, lang string, part int, filter string")
    last, first = 2**63 - 1, {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", last), last if i is None else i)
    known = {i: (good, toxic) for i, good, toxic in marks}
    documents = [(part or "", failed_filters(text or "", first[text or ""] < (last if i is None else i)),
                  *known.get(i, (0, 0))) for i, text, part in rows]
    assert ordered(audit_filters(docs, labels).collect()) == ordered(apply_in_every_order(documents))
    assert audit_filters(docs.limit(0), labels).count() == 0
