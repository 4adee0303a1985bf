"""Surrogates for personal data. Every name, address and number here is made up for the tests."""

import random
import re
from itertools import product
from unittest.mock import patch

import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    make_df,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from wirefold.llm import tables
from wirefold.llm.entities import GIVEN_NAMES
from wirefold.llm.surrogates import derive_corpus_secret, replace_personal_data

FEMALE, MALE = ("|".join(GIVEN_NAMES["Latin", gender]) for gender in ("female", "male"))
FORMATS = {
    "Jo.Ann42@mail7.Example.com": r"[A-Z][a-z]\.[A-Z][a-z]{2}\d\d@[a-z]{4}\d\.[A-Z][a-z]{6}\.com",
    "почта@example.org": r"[а-я]{5}@[a-z]{7}\.org",
    "+1 (988) 555-2485": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
    "988.555.0100": r"[2-9]\d\d\.[2-9]\d\d\.\d{4}",
    "+49 30 901820": r"\+49 \d\d \d{6}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "378282246310005": r"3\d{14}",
    "078-05-1120": r"\d{3}-\d\d-\d{4}",
    "192.0.2.17": r"(1\d\d|2[0-4]\d|25[0-4])\.\d\.\d\.[1-9]\d",
    "Mary Quill": rf"({FEMALE}) [A-Z][a-z]{{4}}",
    "Dr. John F. McQuill": rf"Dr\. ({MALE}) [A-Z]\. [A-Z][a-z][A-Z][a-z]{{4}}",
    "Mrs Petrova": r"Mrs [A-Z][a-z]{3}ova",
    "Ольга Иванова": rf"({'|'.join(GIVEN_NAMES['Cyrillic', 'female'])}) [А-Я][а-я]{{3}}ова",
    "Νικόλαος Παππάδος": rf"({'|'.join(GIVEN_NAMES['Greek', 'male'])}) [Α-Ω][α-ω]{{5}}ος",
}
TEXTS_WITHOUT_PII = [
    None,
    "",
    " Alone. Version 2.0, 1.2.3.4.5, 999.1.1.1, 2024-01-31, a@b",
    "Annals of Drama 12345678901234567",
]


def pseudonymise_texts(spark, texts, secret="made up"):
    return collect_by_doc_id(
        replace_personal_data(make_documents(spark, texts), secret), "text"
    )


def test_surrogates_preserve_entity_type_format_script_gender_and_non_pii_text(spark):
    actual = pseudonymise_texts(
        spark,
        [*(f"Ask ({original}), then go." for original in FORMATS), *TEXTS_WITHOUT_PII],
    )
    assert actual[len(FORMATS) :] == TEXTS_WITHOUT_PII
    for text, (original, pattern) in zip(actual, FORMATS.items()):
        assert (
            re.fullmatch(rf"Ask \({pattern}\), then go\.", text)
            and original not in text
        )
    for card_text in actual[5:7]:
        luhn_terms = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(reversed(re.findall(r"\d", card_text)))
        )
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0


def test_surrogates_are_consistent_across_formats_and_keyed_by_secret(spark):
    texts = [
        "a.b@x.org | +1 (988) 555-2485 | Mary Quill",
        "A.B@X.ORG | 988-555-2485 | Ms. QUILL",
    ]
    first, second = (text.split(" | ") for text in pseudonymise_texts(spark, texts))
    assert first[0].upper() == second[0]
    assert re.sub(r"\D", "", first[1]) == "1" + second[1].replace("-", "")
    assert first[2].split()[1].upper() == second[2].split()[1]
    assert pseudonymise_texts(spark, texts[:1]) == [" | ".join(first)]
    assert set(
        pseudonymise_texts(spark, texts[:1], "another")[0].split(" | ")
    ).isdisjoint(first)


def test_standalone_surname_reuses_surrogate_from_full_name(spark):
    expected_patterns = {
        "Quill spoke. Mary Quill is (Quill's) Quillon.": r"(\w{5}) spoke\. \w+ \1 is \(\1's\) Quillon\.",
        "Mr Quill met Dr Quill-Voss; Quill-Voss left": r"Mr \w{5} met Dr (\w{10}); \1 left",
        "Ms Voss, voss@x.org, and Voss": r"Ms (\w{4}), \w{4}@\w\.org, and \1",
        "Ольга Иванова, или Иванова": r"\w+ (\w{4}ова), или \1",
        "Give Mary The Hobbit. The book is on the shelf.": r"Give \w+ \w{3} \w{6}\. The book is on the shelf\.",
        "Mr F. met F. Here": r"Mr \w\. met F\. Here",
    }
    surnames = [f"Qu{''.join(letters)}" for letters in product("bcdfghjklm", repeat=3)]
    long_text = "; ".join(f"Mr {name} is {name}" for name in surnames)
    *actual, actual_long, actual_unrelated = pseudonymise_texts(
        spark, [*expected_patterns, long_text, "Quill pens"]
    )
    for text, pattern in zip(actual, expected_patterns.values()):
        assert re.fullmatch(pattern, text) and not re.search(
            r"\b(Quill|Voss|Иванова)\b", text
        )
    assert len(set(re.findall(r"Mr (\w+) is \1", actual_long)) - set(surnames)) == len(
        surnames
    )
    assert actual_unrelated == "Quill pens"


def test_surrogates_avoid_collisions_in_saturated_value_spaces(spark):
    originals = [".".join(octets) for octets in product("123", *["123456789"] * 3)]
    originals += [f"Mr {letter}." for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    given_names = [name for names in GIVEN_NAMES.values() for name in names]
    actual = pseudonymise_texts(spark, originals + given_names)
    assert len(set(actual)) == len(actual) and set(actual).isdisjoint(originals)
    assert all(
        original != surrogate
        for original, surrogate in zip(given_names, actual[len(originals) :])
    )


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = (
        random_text(random.Random(0), 100_000)
        + " 10.0.0.1" * 3000
        + " "
        + "x" * 200_000
    )
    rows = [
        (None, "10.0.0.1"),
        (1, "10.0.0.1"),
        (1, "10.0.0.1"),
        (2, None),
        (3, long_text),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        "text_key",
        "inserts",
        "kind",
        "n_entities",
    )
    result = replace_personal_data(docs, "made up")
    actual = collect_by_doc_id(result, "text", "n_entities")
    assert actual == [
        actual[0],
        actual[0],
        (None, 0),
        (long_text.replace("10.0.0.1", actual[0][0]), 3000),
        actual[0],
    ]
    assert result.columns == docs.columns and set(
        collect_rows(result, "text_key", "inserts")
    ) == {("extra", "extra")}


def test_no_step_runs_python_udfs_or_persists_pii(spark):
    steps, original_write = [], tables.written

    def spy_write(df, folder):
        stored_df = original_write(df, folder)
        steps.append((get_physical_plan(df), repr(collect_rows(stored_df))))
        return stored_df

    with patch.object(tables, "written", spy_write):
        result = replace_personal_data(
            make_documents(spark, ["Mary Quill <quill@example.com> 988-555-2485"]),
            "made up",
        )
    assert len(steps) > 2
    for plan, rows in [*steps, (get_physical_plan(result), "")]:
        assert not re.search("Python|Pandas|Arrow|made up", plan) and not re.search(
            "(?i)mary|quill|example|2485", rows
        )


def test_corpus_secret_depends_on_all_texts_but_not_their_order(spark):
    secrets = [
        derive_corpus_secret(make_documents(spark, texts))
        for texts in (["a", "b", None], ["b", "a"], ["a", "c"], [])
    ]
    assert secrets[0] == secrets[1] and len(set(secrets)) == 3


def test_accepts_empty_table_and_rejects_empty_secret(spark):
    assert pseudonymise_texts(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymise_texts(spark, [], "")
