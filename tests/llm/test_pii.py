"""Tests for PII pseudonymisation. All names, addresses and numbers are synthetic."""

import hmac
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_query_plan, collect_sorted_rows
from tripflow.llm.pii.names import FEMALE, MALE, SCRIPTS
from tripflow.llm.pii.pseudonyms import pseudonymise
from tripflow.llm.pii.surrogates import hmac_sha256

HMAC_KEY = b"made-up key"

TEXTS = {
    "forms": "\U0001f695 jo.42@mail8.example.com, 42.144.5.254, 4041 8949 7460 8795, 078-05-1120, "
    "DE89 3704 0044 0532 0130 00 and +44 20 7946 0958.",
    "phone": "Call +1 (988) 555-2485 or 988.555.2485, not 988-555-2486.",
    "email": "JO.42@MAIL8.EXAMPLE.COM wrote to ann@mail8.example.com and иван@пример.рф",
    "people": "Anna Keller met Dr. John Keller. Anna told Mr. O'Brien that Keller's Annals sold.",
    "russian": "Ольга Иванова и Иван Петров",
    "greek": "Η Μαρία Παπαδοπούλου",
    "cards": "9807915762804490, 0123 4567 8901 2345, not 2020 2021 2022 2023 or 3.1415926535897932",
    "national": "030 12345678 or 01.23.45.67.89, on 01.02.2023",
    "hosts": "2001:db8:85a3::8a2e:370:7334 is 2001:DB8:85A3::8A2E:370:7334 at 12:30:45, feed::add",
    "titled": "Mrs Taylor Brown wrote.",
    "untitled": "Dr Taylor Brown wrote.",
    "namesake": "Mr Taylor Green wrote.",
    "varied": "John F. Weller, WELLER, the Weller-Fund. Anne-Sophie van der Berg. My name is Ngozi.",
    "long": f"{generate_text(1, 100_000)} 988-555-2485",
    "clean": "In 2023 The Times sold 1.5 million. See 1.2.3.4.5, 999.1.1.1, a12345678901234567.",
}
ROWS = [
    *enumerate([*TEXTS.values(), *EDGE_CASE_TEXTS]),
    (1, TEXTS["phone"]),
    (None, TEXTS["phone"]),
]


@pytest.fixture(scope="module")
def result(spark):
    return pseudonymise(documents(spark, ROWS), HMAC_KEY)


@pytest.fixture(scope="module")
def rows(result):
    return collect_sorted_rows(result)


@pytest.fixture(scope="module")
def swaps(rows):
    """Map each key in `TEXTS` to its entity mentions as (kind, original, surrogate) tuples."""
    entities_by_doc = {doc_id: entities for doc_id, _, entities in rows}
    return {
        name: [
            (e["kind"], text[e["start"] : e["end"]], e["surrogate"])
            for e in entities_by_doc[index]
        ]
        for index, (name, text) in enumerate(TEXTS.items())
    }


def shape(text):
    return re.sub("[а-я]", "я", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def is_given_name(name, script, gender):
    script_names = SCRIPTS[script]
    suffixes = tuple(script_names.given_endings[gender].split())
    return (
        name in script_names.given_names[gender].split()
        or name.istitle()
        and name.endswith(suffixes)
    )


@pytest.mark.parametrize("key", [HMAC_KEY, HMAC_KEY * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    expected = hmac.new(key, "née".encode(), "sha256").hexdigest()
    assert collect_sorted_rows(spark.range(1), hmac_sha256(key, lit("née"))) == [
        (expected,)
    ]


def test_preserves_rows_and_replaces_only_entity_mentions(rows):
    originals = dict(ROWS)
    assert len(rows) == len(ROWS)
    for doc_id, text, entities in rows:
        expected = originals[doc_id]
        for entity in reversed(entities):
            expected = (
                expected[: entity["start"]]
                + entity["surrogate"]
                + expected[entity["end"] :]
            )
        assert text == expected
        assert bool(entities) == (
            originals[doc_id] not in [*EDGE_CASE_TEXTS, TEXTS["clean"]]
        )


def test_surrogates_differ_but_preserve_format_and_checksum_validity(swaps):
    assert [kind for kind, *_ in swaps["forms"]] == [
        "email",
        "ip",
        "card",
        "ssn",
        "iban",
        "phone",
    ]
    assert all(
        original != surrogate and shape(original) == shape(surrogate)
        for _, original, surrogate in swaps["forms"]
    )
    _, ip, card, _, iban, phone = (
        surrogate.replace(" ", "") for *_, surrogate in swaps["forms"]
    )
    assert ipaddress.ip_address(ip) and phone.startswith("+44") and card.startswith("4")
    luhn_digits = "".join(
        str(int(digit) << index % 2) for index, digit in enumerate(reversed(card))
    )
    assert sum(map(int, luhn_digits)) % 10 == 0
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_surrogates_are_consistent_across_formats_and_documents(swaps):
    international, national, other_phone = (
        re.sub(r"\D", "", surrogate) for *_, surrogate in swaps["phone"]
    )
    assert international == f"1{national}" != f"1{other_phone}"
    assert swaps["long"][0][2].replace("-", "") == national

    uppercase_email, same_domain_email, cyrillic_email = (
        surrogate for *_, surrogate in swaps["email"]
    )
    assert uppercase_email == swaps["forms"][0][2].upper()
    assert (
        same_domain_email.partition("@")[2] == uppercase_email.lower().partition("@")[2]
    )
    assert shape(cyrillic_email) == shape("иван@пример.рф")


def test_name_surrogates_preserve_gender_script_and_coreference(swaps):
    originals = ["Anna", "Keller", "John", "Keller", "Anna", "O'Brien", "Keller"]
    assert [original for _, original, _ in swaps["people"]] == originals
    surrogates = {
        original: surrogate
        for name in ("people", "russian", "greek")
        for _, original, surrogate in swaps[name]
    }
    assert [surrogate for *_, surrogate in swaps["people"]] == [
        surrogates[original] for original in originals
    ]
    assert len({*surrogates, *surrogates.values()}) == 2 * len(surrogates) == 20

    assert is_given_name(surrogates["Anna"], "Latin", FEMALE) and is_given_name(
        surrogates["John"], "Latin", MALE
    )
    assert is_given_name(surrogates["Ольга"], "Cyrillic", FEMALE)
    assert is_given_name(surrogates["Иван"], "Cyrillic", MALE)
    assert is_given_name(surrogates["Μαρία"], "Greek", FEMALE)
    assert re.fullmatch(
        "[А-Я][а-я]+а [А-Я][а-я]+[вн]",
        f"{surrogates['Иванова']} {surrogates['Петров']}",
    )


def test_replaces_cards_of_any_issuer_but_not_years_or_decimals(swaps):
    replaced = [
        (kind, original)
        for kind, original, surrogate in swaps["cards"]
        if original != surrogate
    ]
    assert replaced == [("card", "9807915762804490"), ("card", "0123 4567 8901 2345")]


def test_national_phone_numbers_preserve_trunk_prefix(swaps):
    assert [original for _, original, _ in swaps["national"]] == [
        "030 12345678",
        "01.23.45.67.89",
    ]
    for kind, original, surrogate in swaps["national"]:
        assert (kind, shape(surrogate), surrogate[0]) == (
            "phone",
            shape(original),
            "0",
        ) and surrogate != original


def test_ipv6_surrogate_is_valid_and_consistent(swaps):
    (kind, original, surrogate), (*_, uppercase_surrogate) = swaps["hosts"]
    assert (
        kind == "ipv6"
        and uppercase_surrogate == surrogate.upper()
        and shape(original) == shape(surrogate)
    )
    assert ipaddress.ip_address(original) != ipaddress.ip_address(
        surrogate
    ) and surrogate.startswith("2001:")


def test_name_surrogate_is_consistent_when_gender_is_ambiguous(swaps):
    female, ambiguous, male = (
        swaps[name] for name in ("titled", "untitled", "namesake")
    )
    assert female == ambiguous and is_given_name(female[0][2], "Latin", FEMALE)
    assert male[0] != female[0] and is_given_name(male[0][2], "Latin", MALE)


def test_detects_names_with_initials_particles_hyphens_and_uppercase(swaps):
    kinds, originals, surrogates = zip(*swaps["varied"])
    assert originals == (
        "John",
        "Weller",
        "WELLER",
        "Weller",
        "Anne",
        "Sophie",
        "Berg",
        "Ngozi",
    )
    assert "".join(kind[0] for kind in kinds) == "gfffggfg"
    assert surrogates[1] == surrogates[3] and surrogates[2] == surrogates[1].upper()
    assert all(is_given_name(name, "Latin", FEMALE) for name in surrogates[4:6])


def test_handles_document_with_many_distinct_names(spark):
    names = sorted({word.title() for word in generate_text(2, 100_000).split()})
    input_text = " ".join(f"Mr {name} came. Then {name} left." for name in names)
    [(text,)] = collect_sorted_rows(
        pseudonymise(documents(spark, [(1, input_text)]), HMAC_KEY), "text"
    )
    surrogates = re.findall(r"Mr (\w+) came\. Then \1 left\.", text)
    assert len({*names, *surrogates}) == 2 * len(names) > 30_000


def test_surrogates_depend_on_key_but_not_row_order(spark, rows):
    assert (
        collect_sorted_rows(
            pseudonymise(documents(spark, ROWS[::-1]).coalesce(1), HMAC_KEY)
        )
        == rows
    )
    [(_, text, _)] = collect_sorted_rows(
        pseudonymise(documents(spark, ROWS[:1]), b"another made-up key")
    )
    assert text not in (rows[0][1], ROWS[0][1])


def test_surrogates_remain_unique_when_value_space_is_exhausted(spark):
    # There are only 9 ** 4 addresses in this format, and the originals already use most of them.
    addresses = [
        ".".join(str(number))
        for number in range(1_000, 6_000)
        if "0" not in str(number)
    ]
    replaced = collect_sorted_rows(
        pseudonymise(documents(spark, enumerate(addresses)), HMAC_KEY), "text"
    )
    assert len({*addresses, *(text for (text,) in replaced)}) == 2 * len(addresses)


def test_query_plan_has_no_python_udfs(result):
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result))


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert collect_sorted_rows(pseudonymise(documents(spark, []), HMAC_KEY)) == []
    with pytest.raises(ValueError):
        pseudonymise(documents(spark, []), b"")
