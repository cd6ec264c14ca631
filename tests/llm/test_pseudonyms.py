"""All numbers, addresses and keys here are synthetic test data or published examples."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from clubstats.llm import jobs
from clubstats.llm.pseudonyms import pseudonymise, depseudonymise
from tests.comparing import get_executed_plan
from tests.llm.corpus import (
    make_documents,
    to_sorted_tuples,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

KEY = "a key for tests"


def passes_luhn(number: str) -> bool:
    digits = re.sub(r"\D", "", number)[::-1]
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def shape(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


def pseudonymise_texts(spark, texts: list, key: str = KEY) -> list:
    return pseudonymise(make_documents(spark, texts), key).collect()


VALID_IDENTIFIERS = {
    "4111111111111111": ("card", passes_luhn),
    "5500-0000-0000-0004": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "+1 (017) 555-0123": ("phone", lambda pseudonym: pseudonym.startswith("+1 (")),
    "+44 20 7946 0958": ("phone", lambda pseudonym: pseudonym.startswith("+44 ")),
    "212 555 0123": ("phone", bool),
    "Иван.петров@почта.рф": ("email", lambda pseudonym: pseudonym.endswith(".рф")),
    "078-05-1120": ("ssn", lambda pseudonym: 0 < int(pseudonym[:3]) < 900),
    "203.0.113.77": ("ip_address", ipaddress.ip_address),
    "2024-02-29": ("date", date.fromisoformat),
    "31.12.1999": ("date", lambda pseudonym: datetime.strptime(pseudonym, "%d.%m.%Y")),
    "Zoé.İİİ.Straße+7@mail2.example.org": (
        "email",
        lambda pseudonym: pseudonym.endswith(".org"),
    ),
}


def test_pseudonyms_are_valid_and_preserve_format(spark):
    rows = pseudonymise_texts(
        spark, [f"see ({value}), ok." for value in VALID_IDENTIFIERS]
    )
    for row, (value, (kind, is_valid)) in zip(rows, VALID_IDENTIFIERS.items()):
        ((detected_kind, pseudonym),) = row.pseudonyms
        assert (detected_kind, shape(pseudonym), row.text) == (
            kind,
            shape(value),
            f"see ({pseudonym}), ok.",
        )
        assert pseudonym != value and is_valid(pseudonym)


def test_invalid_identifiers_are_unchanged(spark):
    texts = [
        *(
            "4111111111111112",
            "DE88 3704 0044 0532 0130 00",
            "666-05-1120",
            "078-00-1120",
            "256.1.1.1",
            "01.2.3.4",
        ),
        *(
            "1.2.3.4.5",
            "2023-02-29",
            "1850-01-01",
            "x4111111111111111",
            "3.4111111111111111",
            "version 4.0",
            "a@b",
        ),
        *(
            "31/02/1999",
            "13/13/1999",
            "0/1/1999",
            "Feb 30, 1999",
            "1.2.3000",
            "2019 2020 2021 2022 2023 2024",
        ),
    ]
    assert [(row.text, row.pseudonyms) for row in pseudonymise_texts(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (212) 555-0123",
        "212-555-0123",
    ]
    texts += ["2001-05-04", "May 4, 2001"]
    card, spaced_card, phone, local_phone, iso_date, long_date = (
        row.text for row in pseudonymise_texts(spark, texts)
    )
    assert card == spaced_card.replace(" ", "") and re.sub(
        r"\D", "", phone
    ) == "1" + local_phone.replace("-", "")
    assert datetime.fromisoformat(iso_date) == datetime.strptime(long_date, "%B %d, %Y")
    assert pseudonymise_texts(spark, texts[:1], "another key")[0].text != card


def test_pseudonym_is_independent_of_surrounding_text(spark):
    templates = {
        "2023-07-09": "at {}T10:00:00Z",
        "BE68 5390 0754 7034": "{} BIC GKCCBEBB",
        "ES91 2100 0418 4502 0005 1332": "{} 1000 EUR",
        "4111 1111 1111 1111": "since 2023 {}",
        "5500 0000 0000 0004": "{} 2027",
        "212-555-0123": "{}x12",
        "4111111111111111": "卡号{}",
        "212.555.0123": "电话{}请",
        "ann@example.org": "请联系{}谢谢",
        "078-05-1120": "id_{}_old",
        "4012 8888 8888 1881": "FR12 {}",
        "4111-1111-1111-1111": "ref 1234-{}",
        "2023-07-10": "1111 2222 3333 4445 {}",
        "o'brien%home@example.org": "...{}'",
    }
    texts = [template.format(value) for value, template in templates.items()]
    pseudonymised_df = pseudonymise(make_documents(spark, [*templates, *texts]), KEY)
    outputs = [row.text for row in pseudonymised_df.collect()]
    for (value, template), standalone, embedded in zip(
        templates.items(), outputs, outputs[len(templates) :]
    ):
        assert standalone != value and embedded == template.format(standalone)
    assert [row.text for row in depseudonymise(pseudonymised_df, KEY).collect()] == [
        *templates,
        *texts,
    ]


def test_replaces_cards_inside_invalid_matches_and_flags_unsupported_values(spark):
    visa = "4111 1111 1111 1111"
    mastercard = "5500 0000 0000 0004"
    templates = ["{0}", "{1}", "FR12 {0}", "ref 1234 {0}", "1234 {0} {1} 9999"]
    *rows, cjk_row = pseudonymise_texts(
        spark,
        [
            *(template.format(visa, mastercard) for template in templates),
            "用户@例子.广告",
        ],
    )
    assert [row.text for row in rows] == [
        template.format(rows[0].text, rows[1].text) for template in templates
    ]
    assert (cjk_row.pseudonyms, cjk_row.exposed) == ([], [("email", "用户@例子.广告")])


def test_phone_pseudonym_matches_reference_feistel_network(spark):
    digits = [int(digit) for digit in "2125550123"]
    secret = hashlib.sha256(KEY.encode()).hexdigest()
    for round_index in range(10):
        other_half = ",".join(map(str, digits[1 - round_index % 2 :: 2]))
        for position in range(round_index % 2, 10, 2):
            digest = hashlib.sha256(
                f"{secret}|phone|10|{round_index}|{position}|{other_half}".encode()
            ).hexdigest()
            digits[position] = (digits[position] + int(digest[:15], 16)) % 10
    assert pseudonymise_texts(spark, ["212-555-0123"])[0].text.replace(
        "-", ""
    ) == "".join(map(str, digits))


def format_date_variants(day: date) -> list[str]:
    formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%m-%d-%Y",
        "%B %d, %Y",
        "%b %d, %Y",
        "%d %b %Y",
    ]
    formats += [
        f"{day.day}.{day.month}.%Y",
        f"{day.month}/{day.day}/%Y",
        f"{day.day} %B %Y",
    ]
    if day.day > 12:
        formats += ["%d/%m/%Y", "%d-%m-%Y", f"%d/{day.month}/%Y"]
    return [day.strftime(fmt) for fmt in formats]


def matches_date(text: str, day: date) -> bool:
    return set(re.sub(r"\b0", "", text).split("; ")) <= {
        re.sub(r"\b0", "", v) for v in format_date_variants(day)
    }


def test_date_pseudonyms_are_consistent_across_formats_and_reversible(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 613)]
    pseudonymised_df = pseudonymise(
        make_documents(spark, ["; ".join(format_date_variants(day)) for day in days]),
        KEY,
    )
    for day, row, restored in zip(
        days,
        pseudonymised_df.collect(),
        depseudonymise(pseudonymised_df, KEY).collect(),
    ):
        assert len(row.pseudonyms) == len(format_date_variants(day))
        assert matches_date(
            row.text, date.fromisoformat(row.text[:10])
        ) and not matches_date(row.text, day)
        assert matches_date(restored.text, day)


def test_preserves_card_network_prefix(spark):
    cards = ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"]
    assert [row.text[:2] for row in pseudonymise_texts(spark, cards)] == [
        "41",
        "55",
        "37",
    ]


def test_pseudonymisation_permutes_all_values_of_a_format(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    (row,) = pseudonymise_texts(spark, [" ".join(addresses)])
    assert sorted(row.text.split()) == addresses
    assert (
        sum(
            original == pseudonym
            for original, pseudonym in zip(addresses, row.text.split())
        )
        < 10
    )


def test_edge_case_rows_round_trip(spark):
    dates = " ".join(
        f"{date(1900, 1, 1) + timedelta(offset)}"
        for offset in (*range(0, 73_049, 97), 73_048)
    )
    ssns = " ".join(f"{area:03d}-01-9999" for area in range(1, 900))
    texts = [
        None,
        "",
        dates,
        ssns,
        "; ".join(VALID_IDENTIFIERS),
        f"{generate_text(1, 50_000)} 4 July 1976",
        "7" * 100_000,
    ]
    docs = make_documents(spark, [*texts, (None, "192.0.2.10"), (None, "192.0.2.10")])
    pseudonymised_df = pseudonymise(with_conflicting_columns(docs), KEY)
    assert [len(row.pseudonyms) for row in pseudonymised_df.collect()] == [
        0,
        0,
        755,
        898,
        len(VALID_IDENTIFIERS),
        1,
        0,
        1,
        1,
    ]
    assert to_sorted_tuples(
        depseudonymise(pseudonymised_df, KEY).select(docs.columns)
    ) == to_sorted_tuples(docs)
    assert pseudonymise(make_documents(spark, []), KEY).isEmpty()


def test_job_replaces_all_pii_without_python_udf_or_shuffle(spark, data_dir):
    pseudonymised_df = jobs.pseudonymised_documents(spark, data_dir, KEY)
    assert not uses_python_udf(
        pseudonymised_df
    ) and "Exchange" not in get_executed_plan(pseudonymised_df)
    texts = dict(jobs.read_table(spark, data_dir).select("doc_id", "text").collect())
    for row in pseudonymised_df.collect():
        text = texts[row.doc_id] or ""
        cards = [
            number for number in re.findall(r"\b\d{16}\b", text) if passes_luhn(number)
        ]
        other_pii = re.findall(
            r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b", text
        )
        assert row.n_pseudonyms == len(cards + other_pii) and not any(
            value in row.text for value in cards + other_pii
        )
    assert (
        dict(depseudonymise(pseudonymised_df, KEY).select("doc_id", "text").collect())
        == texts
    )


def test_job_requires_key(spark):
    with pytest.raises(ValueError, match="give a key"):
        jobs.pseudonymised_documents(spark, "unused")
