import ipaddress
import random
import re
from datetime import datetime

import pytest

from scorelake.llm.feistel import FeistelCipher
from scorelake.llm.pseudonyms import _replace, derive_content_key, pseudonymize
from scorelake.llm.queries import (
    PSEUDONYM_KEY_SETTING,
    pseudonymous_texts,
    read_documents,
)
from tests.llm.corpus import (
    collect_sorted,
    create_documents_df,
    sort_rows,
    get_physical_plan,
    generate_prose,
)
from tests.support import setting

# The key and all PII in this file are synthetic test data.
KEY = b"a made-up key for these tests"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "social_security",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "February 29, 1984": "date",
    "29 February 1984": "date",
    "renée.doe7@mail.example.com": "email",
    "RENÉE.DOE7@MAIL.EXAMPLE.COM": "email",
    "29/02/1984": "date",
    "29-02-1984": "date",
    "1984/02/29": "date",
    "03/04/2001": "date",
    "1/5/1984": "date",
    "5.1.1984": "date",
    "Jan 5, 1984": "date",
    "February 05, 1984": "date",
    "michał@example.pl": "email",
    "john@müller.de": "email",
    "Иван@example.org": "email",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789",
    "300.1.2.3",
    "1.2.3.4.5",
    "1983-02-29",
    "v4.0",
]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    rows = pseudonymize(
        create_documents_df(
            spark,
            [(doc_id, f"see {value}. Next") for doc_id, value in enumerate(values)],
        ),
        KEY,
    ).collect()
    return {
        values[row.doc_id]: (
            row.text.removeprefix("see ").removesuffix(". Next"),
            row.kinds,
        )
        for row in rows
    }


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_permutation_depends_on_key_and_tweak():
    assert (
        len(
            {
                FeistelCipher(key).permute(5, 10**12, tweak)
                for key in (KEY, KEY + b"2")
                for tweak in "ab"
            }
        )
        == 4
    )
    with pytest.raises(ValueError):
        FeistelCipher(b"short")


def test_replaces_only_valid_identifiers(pseudonyms):
    assert all(
        pseudonyms[value][0] != value and pseudonyms[value][1] == [kind]
        for value, kind in VALID_IDENTIFIERS.items()
    )
    assert all(pseudonyms[value] == (value, []) for value in INVALID_IDENTIFIERS)


def test_pseudonyms_are_valid_and_preserve_format(pseudonyms):
    def get_format_mask(text):
        return [
            (
                "9"
                if char.isdigit()
                else "A" if char.isupper() else "a" if char.islower() else char
            )
            for char in text
        ]

    for value, kind in VALID_IDENTIFIERS.items():
        pseudonym = pseudonyms[value][0]
        assert "February" in value or get_format_mask(pseudonym) == get_format_mask(
            value
        )
        assert kind != "card" or passes_luhn(pseudonym)
    iban = pseudonyms["GB82WEST12345698765432"][0]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.17"][0]).version == 4


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    replaced = [pseudonyms[value][0] for value in VALID_IDENTIFIERS]
    assert (
        replaced[1].replace(" ", "") == replaced[0]
        and replaced[3].replace(" ", "") == replaced[4]
    )
    assert re.sub(r"\D", "", replaced[6]) == "1" + replaced[7].replace(".", "")
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert len(set(map(datetime.strptime, replaced[10:15], date_formats))) == 1
    assert replaced[15].upper() == replaced[16]


def test_replacement_is_context_independent_and_leaks_no_identifiers():
    rng, cipher = random.Random(0), FeistelCipher(KEY)
    card_numbers = (
        " ".join(f"{rng.randrange(4000, 6000)}" for _ in range(4)) for _ in range(600)
    )
    values = [
        *VALID_IDENTIFIERS,
        *filter(passes_luhn, card_numbers),
        "BE68 5390 0754 7034",
        "2001:db8::8a2e:370:7334",
        "FE80::1FF:2A",
    ]
    templates = [
        "{} 100 EUR",
        "2024 {}",
        "{} 12 times",
        "({})",
        "请联系{}获取",
        "{0} {0}",
        "to:{}.",
    ]
    for value in values:
        pseudonym, _ = _replace(value, cipher)
        for template in templates:
            line = template.format(value)
            replaced, _ = _replace(line, cipher)
            assert replaced == template.format(pseudonym) != line
            assert _replace(replaced, FeistelCipher(KEY, inverse=True))[0] == line
            substrings = {
                line[start:end]
                for start in range(len(line))
                for end in range(start, len(line) + 1)
            }
            assert not any(
                substring in replaced for substring in substrings.intersection(values)
            )


def test_ip_and_date_pseudonyms_are_consistent_across_notations():
    def pseudonymize_line(line):
        return _replace(line, FeistelCipher(KEY))[0]

    assert (
        pseudonymize_line("192.0.2.17-192.0.2.99")
        == f"{pseudonymize_line('192.0.2.17')}-{pseudonymize_line('192.0.2.99')}"
    )
    ipv6_forms = [
        "2001:db8::ff00:42:8329",
        "2001:0DB8:0000:0000:0000:FF00:0042:8329",
        "2001:db8:0:0:0:ff00:42:8329",
    ]
    assert (
        len(
            {
                ipaddress.ip_address(address)
                for address in (*map(pseudonymize_line, ipv6_forms), ipv6_forms[0])
            }
        )
        == 2
    )
    date_formats = {
        "1/5/1984": "%m/%d/%Y",
        "5.1.1984": "%d.%m.%Y",
        "Jan 5, 1984": "%b %d, %Y",
        "1984-01-05": "%Y-%m-%d",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonymize_line(value), fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert (
        pseudonymize_line("std::vector at 12:30:45, face::")
        == "std::vector at 12:30:45, face::"
    )


def test_pseudonymized_dates_parse_with_original_format(pseudonyms):
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29/02/1984": "%d/%m/%Y",
        "29-02-1984": "%d-%m-%Y",
        "1984/02/29": "%Y/%m/%d",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value][0], fmt)
                for value, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert all(
        datetime.strptime(pseudonyms["03/04/2001"][0], fmt)
        for fmt in ("%m/%d/%Y", "%d/%m/%Y")
    )


def test_edge_case_rows_round_trip_with_key(spark):
    long_text = f"{generate_prose(1, 50_000)} 192.0.2.17 {'7' * 20_000} {'a' * 20_000}@"
    rows = [
        (1, None),
        (2, ""),
        (None, "; ".join([*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS])),
        (3, long_text),
        (4, "192.0.2.17"),
        (4, "192.0.2.17"),
    ]
    pseudonymized_df = pseudonymize(create_documents_df(spark, rows), KEY)
    assert dict(collect_sorted(pseudonymized_df, "doc_id", "n_pseudonyms")) == {
        1: 0,
        2: 0,
        None: len(VALID_IDENTIFIERS),
        3: 1,
        4: 1,
    }
    assert collect_sorted(
        pseudonymize(pseudonymized_df, KEY, restore=True), "doc_id", "text"
    ) == sort_rows(rows)
    assert (
        "Exchange" not in get_physical_plan(pseudonymized_df)
        and get_physical_plan(pseudonymized_df).count("ArrowEvalPython") == 1
    )


def test_pseudonymous_texts_query_replaces_emails_and_round_trips(spark, tiny_dir):
    pseudonymized_df = pseudonymous_texts(spark, tiny_dir)
    original = collect_sorted(read_documents(spark, tiny_dir), "doc_id", "text")
    emails = {email for _, text in original for email in re.findall(r"\S+@\S+", text)}
    assert emails and not any(
        email in row.text for row in pseudonymized_df.collect() for email in emails
    )
    key = derive_content_key(read_documents(spark, tiny_dir))
    assert (
        collect_sorted(
            pseudonymize(pseudonymized_df, key, restore=True), "doc_id", "text"
        )
        == original
    )
    with setting(spark, PSEUDONYM_KEY_SETTING, KEY.decode()):
        configured_key_df = pseudonymous_texts(spark, tiny_dir)
    assert (
        collect_sorted(
            pseudonymize(configured_key_df, KEY, restore=True), "doc_id", "text"
        )
        == original
    )


def test_content_key_depends_on_all_texts_but_not_row_order(spark):
    rows = [(1, "one"), (2, "two"), (2, "two"), (3, None), (4, "")]
    assert derive_content_key(create_documents_df(spark, rows)) == derive_content_key(
        create_documents_df(spark, rows[::-1], partitions=1)
    )
    assert (
        len(
            {
                derive_content_key(create_documents_df(spark, subset))
                for subset in (rows, rows[1:], rows[:1] + rows[3:], [])
            }
        )
        == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(create_documents_df(spark, []), KEY).collect() == []
