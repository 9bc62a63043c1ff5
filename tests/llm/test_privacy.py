"""Tests PII detection and surrogate replacement. All names, addresses and numbers here are synthetic."""

import datetime as dt
import re

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    in_order,
    edge_case_documents,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.privacy.drawing import (
    generate_surrogate,
    luhn_remainder,
    format_like_mention,
)
from tillwatch.llm.privacy.entities import find_mentions, iban_remainder
from tillwatch.llm.privacy.names import SCRIPTS
from tillwatch.llm.privacy.surrogates import assign_surrogates, replace_personal_data
from tillwatch.llm.queries import pseudonymized_documents

KEY = b"made up for the tests"

IDENTIFIERS = {
    "Kim.Lee7@mail.example.org": "email",
    "(202) 555-0143": "phone",
    "202-555-0143": "phone",
    "٢٠٢-٥٥٥-٠١٤٣": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "900-12-3456": "ssn",
    "192.0.2.44": "ipv4",
    "2001:db8::ff00:42": "ipv6",
    "00:00:5E:00:53:AF": "mac",
    "00-00-5e-00-53-af": "mac",
    "GB82 WEST 1234 5698 7654 32": "iban",
}


def shape(text: str) -> str:
    return re.sub(r"[^\W_]", "x", text)


def replaced(spark, texts: list[str], key: bytes = KEY) -> list[list[str]]:
    """Pseudonymize the texts and return the surrogates inserted into each."""
    rows = sorted(replace_personal_data(table(spark, enumerate(texts)), key).collect())
    return [
        [row.text[span.start : span.end] for span in row.replacements] for row in rows
    ]


def test_replaces_pii_in_sample_corpus_and_preserves_other_text(spark, medium_shop):
    pii_pattern = re.compile(
        r"\w+\.\d+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    originals = dict(stored(medium_shop, "documents", "doc_id", "text"))
    results = dict(
        pseudonymized_documents(spark, medium_shop).select("doc_id", "text").collect()
    )
    pairs = set()
    for doc_id, text in originals.items():
        assert pii_pattern.split(results[doc_id]) == pii_pattern.split(text)
        pairs.update(
            zip(
                pii_pattern.findall(text),
                pii_pattern.findall(results[doc_id]),
                strict=True,
            )
        )
    pii_values, surrogates = map(set, zip(*pairs))
    assert (
        len(results) == len(originals)
        and len(pairs) == len(pii_values) == len(surrogates) > 20
        and not pii_values & surrogates
    )
    assert all(shape(original) == shape(surrogate) for original, surrogate in pairs)


@pytest.mark.parametrize("written, kind", IDENTIFIERS.items())
def test_identifier_is_detected_and_surrogate_preserves_kind_and_format(written, kind):
    [mention] = find_mentions(f"é, {written}!!")
    assert mention[:3] == (3, 3 + len(written), kind)
    surrogate = format_like_mention(
        written, kind, generate_surrogate(KEY, kind, mention.value, 0)
    )
    [surrogate_mention] = find_mentions(surrogate)
    assert surrogate_mention.kind == kind and surrogate_mention.value != mention.value
    assert (
        shape(surrogate) == shape(written) and surrogate.isascii() == written.isascii()
    )
    assert kind != "card" or luhn_remainder(surrogate_mention.value) == luhn_remainder(
        mention.value
    )
    assert kind != "iban" or iban_remainder(surrogate_mention.value) == 1


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0, 10.1.2.3.4 and 999.1.1.1",
        "2024-03-13 08:00:00",
        "pi is 3.14159265358979",
        "General Public License",
    ]
    + [
        "a4111111111111111f",
        "GB00 WEST 1234 56",
        "Maria sings",
        "a" * 100_000 + "@",
        "1 " * 50_000,
    ]
    + [
        "Mr. " * 50_000,
        "at 1710316800000 ms",
        "ISBN 9780000000002",
        "In 2008 Wall Street fell",
        "stubborn 1984-03-12",
    ]
    + ["born 30.02.1984", "2024-03-13 " * 20_000, "Street " + "1 Abc " * 20_000]
    + [
        "Dann fuhr Peter von Hamburg heim",
        "over 62704 Visitors",
        "Mr. " + "A. " * 50_000,
    ],
    ids=lambda text: text[:20],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_mentions(text) == []


def test_international_phone_mention_excludes_country_code():
    text = "+33 1 99 00 12 34, +44 20 7946 0958 or +49 (30) 23125 000"
    assert [mention.value for mention in find_mentions(text)] == [
        "199001234",
        "2079460958",
        "3023125000",
    ]


def test_entity_gets_same_surrogate_across_formats_and_documents(spark):
    texts = [
        "Maria Okafor met John Okafor. Later OKAFOR left, and Maria too.",
        "Dr. Okafor",
    ]
    texts.append("+1 (202) 555-0143, 202.555.0143")
    (maria, okafor, john, *later_mentions), [doctor], phones = replaced(spark, texts)
    assert later_mentions == [okafor, okafor.upper(), maria] and doctor == okafor
    assert len({maria, okafor, john, "Maria", "Okafor", "John"}) == 6
    assert len({re.sub(r"\D", "", phone) for phone in phones} - {"2025550143"}) == 1
    assert replaced(spark, texts)[2] == phones != replaced(spark, texts, b"another")[2]


def test_birth_date_gets_same_surrogate_across_formats(spark):
    texts = [
        "born on 1984-03-25",
        "DOB: 03/25/1984",
        "geboren am 25.3.1984",
        "née le 25/03/1984",
        "Born 1984-03-26",
    ]
    [iso], *other_formats, [next_day] = replaced(spark, texts)
    date = dt.date.fromisoformat(iso)
    assert other_formats == [
        [f"{date:%m/%d/%Y}"],
        [f"{date.day}.{date.month}.{date.year}"],
        [f"{date:%d/%m/%Y}"],
    ]
    assert (
        len({iso, next_day, "1984-03-25", "1984-03-26"}) == 4
        and abs(date.year - 1984) <= 5
    )


def test_street_surrogate_preserves_format_and_replaces_name(spark):
    patterns = {
        "at 221 Quill Street, upstairs": r"at (\d{3} \w+) Street, upstairs",
        "221 Quill St.": r"(\d{3} \w+) St\.",
        "in der Quillstraße 5a": r"in der (\w+straße \d)a",
        "12, Rue de la Quill": r"(\d\d, Rue de la \w+)",
        "Calle del Quill Alto, 17": r"Calle del (\w+ \w+, \d\d)",
    }
    texts = [
        row.text
        for row in sorted(
            replace_personal_data(table(spark, enumerate(patterns)), KEY).collect()
        )
    ]
    surrogates = [
        re.fullmatch(pattern, text)[1]
        for pattern, text in zip(patterns.values(), texts, strict=True)
    ]
    assert (
        surrogates[0] == surrogates[1]
        and len(set(surrogates)) == 4
        and "Quill" not in "".join(texts)
    )


def test_detects_names_in_self_introductions(spark):
    english, russian = replaced(
        spark, ["Hello, my name is Tobiah. Yours, Tobiah", "Меня зовут Ветров"]
    )
    assert (
        english == [english[0]] * 2 != ["Tobiah"] * 2
        and len(russian) == 1
        and not russian[0].isascii()
    )


def test_detects_names_after_initials_and_particles(spark):
    texts = [
        "Mr. J. R. Quill",
        "Mme J.-P. Quill",
        "Herr von Quill",
        "Dr. van der Quill",
        "Maria de la Quill",
    ]
    *titled_names, (maria, quill), (tobiah, surname) = replaced(
        spark, [*texts, "Mr. Tobiah K. Quill"]
    )
    assert (
        titled_names == [[quill]] * 4
        and surname == quill
        and len({maria, tobiah, quill, "Maria", "Tobiah", "Quill"}) == 6
    )


@pytest.mark.parametrize(
    "text, kinds",
    [
        (
            "Ask Tobiah Quill <t.quill7@example.org>. Quill knows.",
            ["male_name", "family_name", "email", "family_name"],
        ),
        (
            "quill_rosalia@example.org is Rosalía Quill",
            ["email", "female_name", "family_name"],
        ),
        ("Mr Quill <mquill@example.org>", ["family_name", "email"]),
        ("Customer Support <customer.support@example.org>", ["email"]),
        ("Annual Report, from t.quill@example.org", ["email"]),
    ],
)
def test_detects_names_matching_email_local_part(text, kinds):
    assert [mention.kind for mention in find_mentions(text)] == kinds


def test_postcode_after_street_is_replaced_in_same_format(spark):
    patterns = {
        "221 Quill St., New Quillton, IL 62704-0001": r"\d{5}-\d{4}",
        "7 Quill Road\nQuillton\nZZ9 9ZZ": r"[A-Z]{2}\d \d[A-Z]{2}",
        "Quillstraße 5a, 01234 Quillstadt": r"\d{5}",
        "12, Rue de la Quill 01234 Quillville": r"\d{5}",
    }
    postcodes = [postcode for _, postcode in replaced(spark, list(patterns))]
    assert all(
        re.fullmatch(patterns[text], postcode) and postcode not in text
        for text, postcode in zip(patterns, postcodes, strict=True)
    )
    assert postcodes[2] == postcodes[3]


def test_name_surrogates_preserve_gender_and_script(spark):
    texts_by_script = {
        "LATIN": ("Emma Quill", "Mr. Tobiah Quill"),
        "CYRILLIC": ("Анна Ветрова", "Иван Ветров"),
        "GREEK": ("Ελένη Κυματίδη", "Νίκος Κυματίδης"),
        "CJK": ("请问王秀英在吗", "请问王建国在吗"),
    }
    surrogates = iter(
        replaced(spark, [text for pair in texts_by_script.values() for text in pair])
    )
    for script in map(SCRIPTS.get, texts_by_script):
        (female_name, female_surname), (male_name, male_surname) = (
            next(surrogates)[:: -1 if script is SCRIPTS["CJK"] else 1] for _ in range(2)
        )
        assert female_name.lower() in script.female.split() or female_name.endswith(
            tuple(script.female_endings.split())
        )
        assert male_name.lower() in script.male.split() or male_name.endswith(
            tuple(script.male_endings.split())
        )
        assert male_surname.lower() in script.family.split() or male_surname.endswith(
            tuple(script.family_endings.split())
        )
        assert female_surname[:3] == male_surname[:3] and (
            female_surname != male_surname
        ) == bool(script.feminine_forms)


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_spaces(spark):
    entities = [("ipv4", ".".join(f"{n:04}")) for n in range(1000, 7000)]
    entities += [("family_name", f"x{n}") for n in range(900)]
    entities += [("female_name", name) for name in SCRIPTS["LATIN"].female.split()]
    assignments = collect_sorted(
        assign_surrogates(
            table(spark, entities + entities[:1] * 3000, "kind string, value string"),
            KEY,
        )
    )
    assert [row[:2] for row in assignments] == sorted(entities)
    assert len(
        {row[2] for row in assignments} - {value for _, value in entities}
    ) == len(entities)


def test_surrogate_dates_fall_back_to_other_years_when_days_are_exhausted(spark):
    days = {str(dt.date(1980, 1, 1) + dt.timedelta(n)) for n in range(1000)}
    assignments_df = assign_surrogates(
        table(
            spark, [("birth_date", day) for day in days], "kind string, value string"
        ),
        KEY,
    )
    surrogates = {
        str(dt.date.fromisoformat(row.surrogate)) for row in assignments_df.collect()
    }
    assert len(surrogates - days) == len(days)


def test_preserves_rows_and_columns_of_edge_case_documents(spark):
    docs = [
        *edge_case_documents(),
        *[(None, "at a@b.example")] * 2,
        (1, f"{edge_case_documents()[-1][1]} a@b.example"),
    ]
    result_df = replace_personal_data(
        with_conflicting_columns(table(spark, docs)), KEY
    ).drop("replacements")
    surrogate = generate_surrogate(KEY, "email", "a@b.example", 0)
    expected = [
        (doc_id, text and text.replace("a@b.example", surrogate), *CONFLICTING_COLUMNS)
        for doc_id, text in docs
    ]
    assert collect_sorted(result_df) == in_order(expected)
    assert collect_sorted(replace_personal_data(table(spark, []), KEY)) == []
