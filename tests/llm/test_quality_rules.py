"""Host-level quality rules against a plain count of every text."""

from __future__ import annotations

import re
from collections import Counter

from cardwatch.llm.quality_rules import host_failure_rates, judge_documents
from llm.documents import SCHEMA, odd_documents, random_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if seen[w] > 1 for d in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


def test_statistics_match_a_plain_count(spark):
    rows = odd_documents() + random_documents(60, seed=1)
    judged = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(judged) == len(rows)
    for r in judged:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(r.row.text), r.row.text and r.row.text[:80]
        assert not (r.kept and r.base_failed)


def test_a_host_is_judged_on_its_own_record_only_with_enough_documents(spark):
    hosts = [("bad", True)] * 200 + [("small", True)] * 2 + [(None, True)] * 5
    hosts += [(f"good{k}", k % 5 == 0 and d == 0) for k in range(40) for d in range(20)]
    rates = {r.host: r.host_failure_rate for r in host_failure_rates(spark.createDataFrame(hosts, "host string, base_failed boolean")).collect()}
    assert rates["bad"] > 0.9 > rates["small"] > rates["good1"]
    assert None not in rates


def test_a_long_tail_of_small_hosts_does_not_hide_a_bad_one(spark):
    # 19 of 20 hosts have one document; a fifth of all hosts fail on nearly everything, the others on little
    hosts = [("bad", True)] * 200 + [(f"one{k}", k % 4 == 0) for k in range(3800)]
    hosts += [(f"many{k}", d < (18 if k % 5 == 0 else 2)) for k in range(200) for d in range(20)]
    rates = {r.host: r.host_failure_rate for r in host_failure_rates(spark.createDataFrame(hosts, "host string, base_failed boolean")).collect()}
    assert rates["bad"] > 0.97 and rates["one0"] < 0.9


def test_hosts_of_one_document_each_get_the_mean_rate(spark):
    hosts = [(f"one{k}", k % 4 == 0) for k in range(40)]
    rates = host_failure_rates(spark.createDataFrame(hosts, "host string, base_failed boolean")).collect()
    assert len(rates) == 40 and all(abs(r.host_failure_rate - 0.25) < 1e-3 for r in rates)


def test_documents_of_a_rejected_host_go(spark):
    good = " ".join(f"w{k}" for k in range(40))
    rows = [(k, "short", "bad") for k in range(300)] + [(300, good, "bad"), (301, good, None)]
    rows += [(400 + k, good, f"host{k % 20}") for k in range(200)]
    judged = {r.row.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not judged[300].base_failed and not judged[300].kept
    assert judged[301].kept and judged[301].host_failure_rate is None
    assert all(judged[400 + k].kept for k in range(200))


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
