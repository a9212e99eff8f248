"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from cardwatch.llm.simhash import link_fingerprints, near_duplicate_groups
from llm.documents import SCHEMA, odd_documents, random_documents


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_links_match_all_pairs(spark):
    choice = random.Random(5)
    prints = {choice.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for start in list(prints):
        for _ in range(6):
            start ^= sum(1 << b for b in choice.sample(range(64), choice.randint(1, 4)))
            prints.add(start)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    got = {(r.a, r.b) for r in link_fingerprints(spark.createDataFrame(signed, "fp long")).collect()}
    values = sorted(p for p, in signed)
    want = {(a, b) for k, a in enumerate(values) for b in values[k + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert want and got == want


def test_groups_match_all_pairs(spark):
    rows = [r for r in odd_documents() if r[0] != 7] + random_documents(40, seed=2)
    rows += [(500 + k, (r[1] or "") + " ka", *r[2:]) for k, r in enumerate(rows)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    prints = [plain_fingerprint(r.row.text) for r in found]
    assert [r.fingerprint & (1 << 64) - 1 for r in found] == prints
    group = list(range(len(found)))
    for a in range(len(found)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    for g in set(group):
        members = [found[k] for k in range(len(found)) if group[k] == g]
        smallest = min((m.row.doc_id for m in members if m.row.doc_id is not None), default=None)
        assert {m.component_id for m in members} == {smallest}
        kept = [m for m in members if m.representative]
        assert len(kept) == 1 and kept[0].row.doc_id == smallest


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
