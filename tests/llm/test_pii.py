"""Tests for PII detection and pseudonymization. All names, addresses and numbers are synthetic."""

import re
import unicodedata
from ipaddress import IPv6Address
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickodds.llm.entities import PREFILTER_PATTERN, find_mentions
from clickodds.llm.names import GIVEN_NAMES
from clickodds.llm.pii import assign_surrogates, pseudonymize_pii
from clickodds.llm.surrogates import (
    normalize_entity,
    luhn_sum,
    generate_surrogate,
    format_surrogate,
)
from clickodds.sources.literals import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import create_documents_df, make_edge_case_documents

KEY = b"made up for the test"


def make_pseudonym(kind: str, spelling: str, key: bytes = KEY) -> str:
    return format_surrogate(
        generate_surrogate(key, normalize_entity(kind, spelling), attempt=0),
        like=spelling,
    )


def shape(text: str) -> list[str]:
    return [
        unicodedata.category(c) + unicodedata.name(c).split()[0] if c.isalnum() else c
        for c in text
    ]


MENTIONS = [
    ("email", "Jo.ñu+7@mail2.example.com"),
    ("email", "почта@example.org"),
    ("ipv4", "198.51.100.7"),
    ("ssn", "000-12-3456"),
    ("card", "4000 0000 0000 0002"),
    ("card", "0123456789012345"),
    ("phone", "+1 (212) 555-0100"),
    ("phone", "212.555.0100"),
    ("phone", "+44 20 7946 0000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "GB82WEST12345698765432"),
    ("street", "221 Made Up Street"),
]


@pytest.mark.parametrize(("kind", "spelling"), MENTIONS)
def test_surrogate_preserves_entity_type_format_and_script(kind, spelling):
    surrogate = make_pseudonym(kind, spelling)
    assert (
        len({spelling, surrogate, make_pseudonym(kind, spelling, b"another key")}) == 3
    )
    assert shape(surrogate) == shape(spelling) and re.search(
        PREFILTER_PATTERN, spelling
    )
    for value in (spelling, surrogate):
        assert find_mentions(f"é😀 {value}.") == [(3, 3 + len(value), kind)]


def test_card_surrogate_passes_luhn_check():
    assert luhn_sum(make_pseudonym("card", "4000000000000002")) % 10 == 0


def test_equivalent_ipv6_notations_map_to_same_surrogate_address():
    spellings = [
        "2001:db8::a:1",
        "2001:DB8:0:0::A:1",
        "2001:0db8:0000:0000:0000:0000:000a:0001",
    ]
    surrogates = [make_pseudonym("ipv6", spelling) for spelling in spellings]
    assert len(set(map(IPv6Address, surrogates))) == 1 and IPv6Address(
        surrogates[0]
    ) != IPv6Address(spellings[0])
    for surrogate, spelling in zip(surrogates, spellings):
        assert re.sub(r"\w", "x", surrogate) == re.sub(r"\w", "x", spelling)
        assert (
            find_mentions(surrogate)
            == find_mentions(spelling)
            == [(0, len(spelling), "ipv6")]
        )


def test_addresses_on_same_street_share_surrogate_street_name():
    first, second = (
        make_pseudonym("street", f"{number} Made Up Road") for number in (120, 122)
    )
    assert first != second and first[3:] == second[3:] != " Made Up Road"


@pytest.mark.parametrize("opening", ["Prof. Dr.", "Hi, my name is", "Je m'appelle"])
def test_detects_unlisted_names_after_title_or_introduction(opening):
    text = f"{opening} Zorblat Exampleton and I write. Yours, Zorblat"
    names = [text[mention.start : mention.end] for mention in find_mentions(text)]
    assert names == ["Zorblat", "Exampleton", "Zorblat"] and re.search(
        PREFILTER_PATTERN, text
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(["2001", "fe80", ":", "::", ":0", ":aB", " ", "Mr ", "Éa", "7"])
    )
)
def test_every_detected_mention_can_be_pseudonymized(fragments):
    text = "".join(fragments)
    for start, end, kind in find_mentions(text):
        assert re.search(PREFILTER_PATTERN, text)
        for attempt in (0, 12):
            assert format_surrogate(
                generate_surrogate(
                    KEY, normalize_entity(kind, text[start:end]), attempt
                ),
                text[start:end],
            )


def test_given_name_surrogates_are_unique_and_preserve_script_and_gender():
    for names in GIVEN_NAMES.values():
        surrogates = [make_pseudonym("given_name", name) for name in names]
        assert sorted(surrogates) == sorted(set(names)) and not any(
            map(str.__eq__, surrogates, names)
        )


def test_family_name_surrogates_share_stem_and_preserve_gendered_suffix():
    masculine = make_pseudonym("family_name", "Примеров")
    feminine = make_pseudonym("family_name", "Примерова")
    assert (
        feminine == masculine + "а"
        and masculine.endswith("ов")
        and shape(masculine) == shape("Примеров")
    )


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0.1 of 2024-01-31, 3.14159265358979323",
        "1.2.3.4.5",
        "Maria went home. Ana Ana",
        "Face::add at 12:30, part GB00WEST12345698765432, 3 miles of Road",
    ],
)
def test_clean_texts_have_no_mentions(text):
    assert find_mentions(text) == []


def test_entity_variants_map_to_same_surrogate_across_corpus(spark):
    first_text = "Maria Exampleton, JO@EXAMPLE.COM, +1 (212) 555-0100; ask Maria or Exampleton's aide"
    second_text = "Ms. Exampleton, jo@example.com, 212-555-0100, 2001:db8:0:0:0:0:0:1"
    rows = [
        (0, first_text),
        (0, first_text),
        (None, first_text),
        *((n, second_text) for n in range(1, 300)),
    ]
    result = pseudonymize_pii(
        create_documents_df(spark, rows + make_edge_case_documents()), KEY
    ).collect()
    assert_same_rows(
        [row[:2] for row in result if not row.spans], make_edge_case_documents()
    )
    assert sum(bool(row.spans) for row in result) == len(rows)

    surrogates = {
        i: [text[s.start : s.end] for s in spans] for i, text, spans in result if spans
    }
    given_name, family_name, email, phone, *repeated = surrogates[0]
    assert repeated == [given_name, family_name] and surrogates[None] == surrogates[0]
    assert surrogates[299][:3] == [
        family_name,
        email.lower(),
        f"{phone[4:7]}-{phone[9:]}",
    ]
    assert not any(
        surrogate in first_text + second_text
        for surrogate in surrogates[0] + surrogates[1]
    )
    [text] = {row.text for row in result if row.doc_id == 0}
    assert (
        text
        == f"{given_name} {family_name}, {email}, {phone}; ask {given_name} or {family_name}'s aide"
    )


def test_collisions_resolve_to_unique_surrogates_disjoint_from_real_entities(spark):
    entities = [
        "ipv4:" + ".".join(octets)
        for octets in product("12", "12345", "12345", "12345678")
    ]
    assignments = assign_surrogates(
        create_local_df(spark, zip(entities), "entity string"), KEY
    ).collect()
    surrogates = {row.surrogate for row in assignments}
    assert len(assignments) == len(surrogates) == len(
        entities
    ) and surrogates.isdisjoint(entities)
    assert any(
        row.surrogate != generate_surrogate(KEY, row.entity, attempt=0)
        for row in assignments
    )


@pytest.mark.parametrize(("kind", "spelling"), [*MENTIONS, ("family_name", "Li")])
def test_surrogate_length_increases_after_repeated_collisions(kind, spelling):
    assert len(
        format_surrogate(
            generate_surrogate(KEY, normalize_entity(kind, spelling), 12), spelling
        )
    ) > len(spelling)


def test_accepts_empty_corpus_and_rejects_empty_key(spark):
    assert pseudonymize_pii(create_documents_df(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize_pii(create_documents_df(spark, []), b"")
