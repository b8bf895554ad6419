"""Test PII and disclosing-term detection against brute force. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.helpers import create_df, collect_dicts, values
from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    get_physical_plan,
    generate_text,
)
from tickvault.llm import personal_data, sanitisation


def digits_of(value):
    return re.sub("[^0-9]", "", value)


def is_card(digits):
    luhn_digits = [
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    ]
    return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", str.lower, bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        str,
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", digits_of, is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        digits_of,
        lambda digits: 8 <= len(digits) <= 15,
    ),
}


def found_slowly(text):
    return [
        (kind, *match.span(), normalise(match[0]))
        for kind, (pattern, normalise, is_valid) in REFERENCE_PII_TYPES.items()
        for match in re.finditer(pattern, text)
        if is_valid(normalise(match[0]))
    ]


def collect_pii_mentions(spark, texts):
    texts_df = create_df(spark, "id int, text string", list(enumerate(texts)))
    rows = texts_df.select("id", personal_data.find_pii_mentions(col("text"))).collect()
    return [
        [tuple(mention) for mention in mentions if mention.kind in REFERENCE_PII_TYPES]
        for _, mentions in sorted(rows)
    ]


def test_pii_mentions_match_reference_on_random_input(spark):
    fragments = [*"a@.-_+ (1\n", "😀", "é", "a@b.c", "x.y", "10.0.0.1", ".256", "0255"]
    fragments += ["+1 (555) 010-9999", "+12345678"]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "6011000990139424009",
        "٤",
    ]
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)),
    ]
    assert collect_pii_mentions(spark, texts) == list(map(found_slowly, texts))


def test_handles_long_character_runs_and_many_mentions(spark):
    runs = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "b" * 300_000,
        "9" * 400 + ".1.1.1",
    ]
    *long_run_mentions, repeated_mentions = collect_pii_mentions(
        spark, [f"{run} ; a@b.c +.1" for run in runs] + ["é a@b.c" * 20_000]
    )
    assert long_run_mentions == [
        [("email", len(run) + 3, len(run) + 8, "a@b.c")] for run in runs
    ]
    assert repeated_mentions == [
        ("email", start, start + 5, "a@b.c") for start in range(2, 140_000, 7)
    ]


def reference_disclosing_terms(texts, policy):
    """Map each text to the terms and generalised terms that disclose one of its entities."""
    words = {text: set(re.findall(r"[^\W_]+", text.lower())) for text in texts}
    terms = {
        text: text_words | {word[:3] + "*" for word in text_words if len(word) > 3}
        for text, text_words in words.items()
    }
    entities = {
        text: {(kind, value) for kind, _, _, value in found_slowly(text)}
        for text in texts
    }
    doc_freq = Counter(item for text in texts for item in terms[text] | entities[text])
    cooccurrences = defaultdict(list)
    for text in texts:
        for pair in (
            (entity, term) for entity in entities[text] for term in terms[text]
        ):
            cooccurrences[pair].append(text)

    def discloses(entity, term):
        matching_texts = cooccurrences[entity, term]
        pmi = math.log(
            len(matching_texts) * len(texts) / doc_freq[entity] / doc_freq[term]
        )
        information_content = math.log(len(texts) / doc_freq[entity])
        return (
            len(set(matching_texts)) >= policy.min_texts
            and pmi >= policy.max_disclosure * information_content
        )

    return {
        text: {
            term
            for entity in entities[text]
            for term in terms[text]
            if discloses(entity, term)
        }
        for text in texts
    }


@pytest.fixture(scope="module")
def letters():
    texts = [
        f"Mail jo@mail.example or Zyxwort in 94110, qq, note {note_id}."
        for note_id in "abc"
    ]
    texts += [
        f"Mail or note in 941{seed}: example, a b c. {generate_text(seed)}"
        for seed in range(20, 60)
    ]
    texts += ["Call +1 (555) 010-9999 for Ostrander."] * 5 + [
        "Pay 4111 1111 1111 1111 or x@10.0.0.1 😀"
    ]
    texts += [
        f"{generate_text(7)} 10.1.1.1 10.1.1.2 {generate_text(seed, 3)}"
        for seed in range(4)
    ] + [generate_text(7)]
    return edge_case_rows(20_000) + list(enumerate(texts))


@pytest.mark.parametrize(
    "policy",
    [
        sanitisation.SanitisationPolicy(),
        sanitisation.SanitisationPolicy(max_disclosure=0.8, min_texts=1),
    ],
)
def test_spans_match_brute_force_reference(spark, letters, policy):
    disclosing_terms_by_text = reference_disclosing_terms(
        [text or "" for _, text in letters], policy
    )
    expected = []
    for doc_id, text in letters:
        pii_spans = [
            (kind, start, end, f"[{kind.upper()}]")
            for kind, start, end, _ in found_slowly(text or "")
        ]
        disclosing_terms = disclosing_terms_by_text[text or ""]
        term_spans = []
        for word in re.finditer(r"[^\W_]+", (text or "").lower()):
            if word[0] in disclosing_terms and not any(
                start <= word.start() and word.end() <= end
                for _, start, end, _ in pii_spans
            ):
                generalised = word[0][:3] + "*"
                term_spans.append(
                    (
                        "term",
                        *word.span(),
                        (
                            "[REDACTED]"
                            if len(word[0]) < 4 or generalised in disclosing_terms
                            else generalised
                        ),
                    )
                )
        expected.append((doc_id, pii_spans + term_spans))
    spans_df = sanitisation.find_spans(create_documents_df(spark, letters), policy)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(spans_df))
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in spans_df.collect()
    ) == sort_rows(expected)


def test_sanitise_masks_and_generalises_only_texts_with_pii(spark, letters):
    input_df = create_documents_df(spark, letters)
    sanitised = collect_dicts(sanitisation.sanitise(input_df))
    assert list(sanitised[0]) == input_df.columns and {
        row["spans"] for row in sanitised
    } == {"mine"}
    texts = {row["doc_id"]: row["text"] for row in sanitised}
    assert texts[0] == "Mail [EMAIL] or [REDACTED] in 941*, [REDACTED], note a."
    assert texts[43] == "Call [PHONE] for Ostrander."
    assert texts[48] == "Pay [CARD] or [EMAIL] 😀"
    rows_without_pii = Counter(row for row in letters if not found_slowly(row[1] or ""))
    assert len(sanitised) == len(letters) and rows_without_pii <= Counter(
        (row["doc_id"], row["text"]) for row in sanitised
    )


def test_masks_adjacent_numbers(spark):
    texts = [
        "4111111111111111 5555-5555-5555-4444 1990 1991 1992 1993",
        "+1 (555) 010-9999 10.20.30.40",
    ]
    assert values(
        sanitisation.sanitise(create_documents_df(spark, texts)), "doc_id", "text"
    ) == [
        (0, "[NUMBER] [NUMBER] 1990 1991 1992 1993"),
        (1, "[NUMBER] [IP]"),
    ]


@pytest.mark.parametrize(
    ("everywhere", "alone"),
    [(False, "She takes Zorbex."), (True, "She takes medicine.")],
)
def test_masks_protected_names_and_generalises_disclosing_terms(
    spark, everywhere, alone
):
    texts = [
        "He has Grey  fever and takes Zorbex.",
        "She has GREY FEVER and takes Zorbex.",
        "She takes Zorbex.",
    ]
    unrelated_texts = [
        f"He or she has grey feverfew and takes medicine. {generate_text(seed, 5)}"
        for seed in range(30)
    ] + [None]
    generaliser = sanitisation.make_taxonomy_generaliser({"Zorbex": "medicine"})
    policy = sanitisation.SanitisationPolicy(
        0.8,
        broader=generaliser,
        protected=("grey fever", "a.(b"),
        everywhere=everywhere,
    )
    sanitised = values(
        sanitisation.sanitise(
            create_documents_df(spark, texts + unrelated_texts), policy
        ),
        "doc_id",
        "text",
    )
    masked = ["He has [NAME] and takes medicine.", "She has [NAME] and takes medicine."]
    assert sanitised == list(enumerate([*masked, alone, *unrelated_texts]))


def test_rejects_blank_protected_name(spark):
    with pytest.raises(ValueError, match="blank"):
        personal_data.find_pii_mentions(col("text"), ["jo", " "])


def test_handles_empty_input(spark):
    assert values(sanitisation.sanitise(create_documents_df(spark, [])), "text") == []
