"""Tests for secret scanning. All keys and digests are randomly generated test data."""

import random
import re
import string

import pytest

from tests.helpers import create_df, collect_dicts, values
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    get_physical_plan,
    generate_text,
)
from tickvault.llm import secret_scan

FINDINGS_SCHEMA = (
    "path string, value string, before string, after string, is_secret boolean"
)


def generate_secret_case(seed):
    """Return a path, a line with one candidate, the candidate, and whether it is a secret."""
    rng = random.Random(seed)
    digest = "".join(rng.choices("0123456789abcdef", k=39)) + "7"
    key = (
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        + "7"
    )
    identifier = "get" + "".join(
        word.title() for word in rng.sample(secret_scan.DICTIONARY, 5)
    )
    path, template, value, is_secret = [
        ("src/app.py", 'token = "{}"', digest, True),
        ("src/app.py", 'checksum = "{}"', digest, False),
        ("src/app.py", "API_KEY={}", key, True),
        ("tests/fixtures/app.py", "API_KEY={}", key, False),
        ("src/app.py", "API_KEY={}", identifier, False),
    ][seed % 5]
    return path, template.format(value), value, is_secret


def corpus(seeds):
    return [
        (
            seed,
            f"{generate_text(seed, 9)} 😀 {generate_secret_case(seed)[1]} {generate_text(seed, 9)}",
            generate_secret_case(seed)[0],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def forest(spark):
    candidates_df = secret_scan.find_candidates(
        create_documents_df(spark, corpus(range(500)))
    )
    return secret_scan.fit_forest(
        candidates_df.selectExpr(
            "*", "if(doc_id > 0, doc_id % 5 IN (0, 2), NULL) AS is_secret"
        )
    )


def test_classifies_unseen_candidates_by_context_path_and_dictionary(spark, forest):
    rows = corpus(range(1000, 1200))
    findings_df = secret_scan.scan_secrets(create_documents_df(spark, rows), forest)
    assert not re.search(
        "Python|Arrow|Pandas|UDF|hashpartitioning", get_physical_plan(findings_df)
    )
    actual = values(findings_df, "doc_id", "start", "end", "is_secret")
    for (seed, text, _), (_, start, end, is_secret) in zip(rows, actual, strict=True):
        assert (text[start:end], is_secret) == generate_secret_case(seed)[2:]


def test_scans_edge_case_rows_without_truncation(spark, forest):
    line = generate_secret_case(0)[1]
    long_text = f"{generate_text(1, 100_000)} {'z' * 200_000} {line}"
    rows = [*edge_case_rows(9), (1, long_text, "src/app.py"), *[(None, line, None)] * 2]
    actual = values(
        secret_scan.scan_secrets(create_documents_df(spark, rows), forest),
        "doc_id",
        "end",
        "is_secret",
    )
    assert actual == [*[(None, len(line) - 1, True)] * 2, (1, len(long_text) - 1, True)]
    assert (
        collect_dicts(secret_scan.scan_secrets(create_documents_df(spark, []), forest))
        == []
    )


def test_redacts_secrets_and_preserves_false_positives(spark, forest):
    rows = corpus(range(1000, 1020))
    edge_cases = edge_case_rows(9)
    input_df = create_documents_df(
        spark,
        [
            *rows,
            *edge_cases,
            (
                1,
                f"{generate_secret_case(0)[1]}\n{generate_secret_case(1)[1]}\n{generate_secret_case(5)[1]}",
                "src/app.py",
            ),
        ],
    )
    redacted_df = secret_scan.redact_secrets(input_df, forest)
    assert redacted_df.columns == input_df.columns
    assert not re.search(
        "Python|Arrow|Pandas|UDF|hashpartitioning", get_physical_plan(redacted_df)
    )
    expected = [
        (
            seed,
            (
                text.replace(generate_secret_case(seed)[2], "[SECRET]")
                if generate_secret_case(seed)[3]
                else text
            ),
        )
        for seed, text, _ in rows
    ]
    multi_secret_row = (
        1,
        f'token = "[SECRET]"\n{generate_secret_case(1)[1]}\ntoken = "[SECRET]"',
    )
    assert values(redacted_df, "doc_id", "text") == sort_rows(
        [*expected, *edge_cases, multi_secret_row]
    )


@pytest.mark.parametrize(
    ("findings", "score"), [([], 1), ([(None, None, None, None, False)], 0)]
)
def test_training_without_findings_or_without_secrets(spark, findings, score):
    forest = secret_scan.fit_forest(create_df(spark, FINDINGS_SCHEMA, findings))
    assert values(
        secret_scan.scan_secrets(create_documents_df(spark, corpus([0])), forest),
        "score",
    ) == [score]
