"""Test quality rule counts against a reference implementation, and host-level filtering."""

import re

from tests.helpers import create_df, values
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    generate_text,
)
from tickvault.llm import host_rules
from tickvault.llm.urls import extract_host, extract_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + i
        for starts in trigram_starts.values()
        if len(starts) > 1
        for start in starts
        for i in range(3)
    }
    num_duplicate_lines = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_and_base_rules_match_reference_on_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        "a a a a",
        "x\n \nx\n \nx \nx",
        "#a* <b> | $%&",
        "a b\x1cc",
        " ".join(unique_words),
        " ".join(unique_words[1:]),
    ]
    texts += [" ".join(unique_words[:25] + ["r"] * repeats) for repeats in (25, 26)]
    rows = edge_case_rows() + list(enumerate(texts))
    result_df = host_rules.apply_rules(create_documents_df(spark, rows))
    expected = [
        (doc_id, *(counts := reference_text_counts(text or "")), not counts[-1])
        for doc_id, text in rows
    ]
    assert values(
        result_df, "doc_id", *host_rules.COUNT_COLUMNS, "base_failed", "kept"
    ) == sort_rows(expected)


def test_rejects_host_only_when_many_documents_fail(spark):
    def make_host_rows(url, num_passing, num_failing):
        return [
            (seed, generate_text(seed) + " # | #" * 9 * (seed < num_failing), url)
            for seed in range(num_passing + num_failing)
        ]

    rows = [row for i in range(12) for row in make_host_rows(f"site{i}.example", 18, 2)]
    rows += make_host_rows("https://WWW.Spam.example:8080/a", 5, 60) + make_host_rows(
        "http://spam.example/b", 5, 60
    )
    rows += make_host_rows("small.example", 1, 3) + make_host_rows(None, 1, 20)
    docs = create_documents_df(spark, rows)
    host_results_df = (
        host_rules.apply_rules(docs)
        .select("host", "kept", "host_failure_rate")
        .distinct()
    )
    by_host = {
        host: (kept, rate)
        for host, kept, rate in values(host_results_df, *host_results_df.columns)
    }
    assert [host for host, (kept, _) in by_host.items() if not kept] == ["spam.example"]
    assert (
        0.1
        < by_host["site0.example"][1]
        < by_host["small.example"][1]
        < 0.5
        < by_host["spam.example"][1]
        < 120 / 130
    )

    filtered_df = host_rules.filter_passing_documents(docs)
    assert (
        filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 130
    )
    assert set(values(filtered_df, "host", "kept", "row")) == {("mine",) * 3}


def test_keeps_hosts_when_all_failure_rates_are_equal(spark):
    rows = [
        (seed, generate_text(seed, 80 if seed < 6 else 5), f"site{seed % 3}.example")
        for seed in range(30)
    ]
    assert values(
        host_rules.filter_passing_documents(create_documents_df(spark, rows)), "doc_id"
    ) == list(range(6))


def test_empty_input_returns_no_rows(spark):
    assert host_rules.apply_rules(create_documents_df(spark, [])).count() == 0


def test_extracts_host_and_path_from_malformed_urls(spark):
    expected = {
        "HTTP://user:pw@www.A.example:80/x/y?q=1#top": ("a.example", "/x/y?q=1"),
        "//[::1]/a b": ("[::1]", "/a b"),
        "src7": ("src7", ""),
        "/only/a/path": (None, "/only/a/path"),
        None: (None, None),
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected])
    assert {
        url: tuple(rest)
        for url, *rest in urls_df.select(
            "url", extract_host("url"), extract_path("url")
        ).collect()
    } == expected
