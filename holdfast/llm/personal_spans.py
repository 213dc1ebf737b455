"""Extract candidate PII spans from a text and vote on them with weak-supervision labeling functions."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# Every pattern either matches only from the start of a run or has bounded length, so scanning takes linear time.
_HIGH_CONFIDENCE_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AMBIGUOUS_NUMBERS = re.compile(
    r"""(?=[0-9(A-Z])(?<![\w.+-])(?:
        (?P<national_id>\d{3}-\d{2}-\d{4})
      | (?P<birth_date>\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})
      | (?P<account>[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){3,7}(?:\ ?[A-Z0-9]{1,3})?|\d(?:[ -]?\d){12,18})
      | (?P<local_phone>\(?\d(?:[ ()./-]{0,2}\d){6,11})
      | (?P<address>\d{1,5}(?:\ [A-Z][a-z]{1,20}){2,4})
    )(?![\w-]|\.\d)""",
    re.VERBOSE | re.ASCII,
)
_NAME = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_NAME_PAIR = re.compile(
    rf"({_NAME}+)(?= (?:[A-Z]\. )?(?!\1\b)({_NAME}(?:-{_NAME})?)\b)"
)
_SPELLED_EMAIL = re.compile(
    r"\b[\w.]{1,40} [\[(]?at[\])]? [\w-]{1,40}(?: [\[(]?dot[\])]? \w{2,20}){1,3}"
)

HIGH_CONFIDENCE_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *HIGH_CONFIDENCE_PII_KINDS,
    "account",
    "address",
    "birth_date",
    "local_phone",
    "national_id",
    "person",
    "spelled_email",
)

# Common formats by PII kind.
COMMON_FORMATS = {
    "account": r"[A-Z]{2}\d\d.+|\d{4}([ -])\d{4,6}\1\d{4,5}(?:\1\d{4})?",
    "local_phone": r"\(\d{2,4}\) ?\d{3,4}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    "national_id": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "spelled_email": r".+ (?:com|org|net|edu|gov|io|de|fr|es|uk)",
}

# Gazetteers: common given names, surnames, street types, and words found in non-person entity names.
GIVEN_NAMES = frozenset("""
    ahmed alice ana andrea andrew anna anne antonio barbara carlos carmen charles chen claire daniel david elena
    elizabeth emily emma fatima francisco george hannah hans helen isabel ivan james jane javier jean jennifer jessica
    john jorge josé joseph juan julia jürgen karen klaus laura linda lisa lucas luis manuel maria maría marie mary
    matthew michael michel miguel mohammed nathalie olga olivia pablo patricia paul pedro peter petra philippe pierre
    priya richard robert sabine sarah sofia sophie stefan susan thomas ursula wei william wolfgang yuki
    """.split())
SURNAMES = frozenset("""
    anderson becker bernard davis doe dubois dupont durand fernández fischer garcia garcía gonzález harris hernández
    hoffmann ivanov jackson johnson jones khan kim kumar laurent lee lefebvre lópez martínez meyer miller moore moreau
    müller nguyen patel pérez robinson rodríguez rossi sánchez sato schmidt schneider silva singh smith taylor
    thompson wagner wang weber williams wilson zhang
    """.split())
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard calle court drive lane place rd road rue st street way".split()
)
NON_PERSON_WORDS = frozenset("""
    airport bank city college company corporation county department foundation general group hospital inc institute
    lake library license ltd museum national new north park public river saint san school software south the united
    university version
    """.split())

# Context keywords that precede each PII kind, and keywords that precede non-personal numbers or names.
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
PII_CUES = {
    "email": "contact email mail write",
    "spelled_email": "contact email mail write",
    "ip": "address client from host ip",
    "card": "card credit debit mastercard visa",
    "account": "account bank card compte cuenta iban konto",
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "national_id": "insurance passport security ssn taxpayer",
    "birth_date": "birth birthday born dob geboren nacido né née",
    "address": "address adresse deliver dirección live lives resides ship",
    "person": "dear dr frau herr madame monsieur mr mrs ms mx name named regards señor señora signed sincerely",
}
NON_PII_CUES = frozenset(
    "build doi invoice isbn issue order part release released serial sku version".split()
)


class Candidate(NamedTuple):
    """A span with its lowercased words and context. ``certain`` means its format alone identifies it as PII."""

    kind: str
    start: int
    end: int
    certain: bool
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def candidates(text: str) -> list[Candidate]:
    """Return all high-confidence spans, plus the ambiguous spans that do not overlap them."""
    has_digit = any(digit in text for digit in string.digits)
    high_confidence = [
        *_find_emails(text),
        *(_find_valid_numbers(text) if has_digit else ()),
    ]
    ambiguous = [
        ("person", match.start(), match.end(2)) for match in _NAME_PAIR.finditer(text)
    ]
    if has_digit:
        ambiguous += [
            (match.lastgroup, *match.span())
            for match in _AMBIGUOUS_NUMBERS.finditer(text)
        ]
    if " dot " in text or "dot]" in text or "dot)" in text:
        ambiguous += [
            ("spelled_email", *match.span()) for match in _SPELLED_EMAIL.finditer(text)
        ]

    covered = bytearray(len(text))
    for _, start, end in high_confidence:
        covered[start:end] = b"\1" * (end - start)
    spans = []
    for kind, start, end in high_confidence + [
        span for span in ambiguous if 1 not in covered[span[1] : span[2]]
    ]:
        before = _extract_words(text[max(start - CONTEXT_CHARACTERS, 0) : start])[
            -CONTEXT_WORDS:
        ]
        after = _extract_words(text[end : end + CONTEXT_CHARACTERS])[:CONTEXT_WORDS]
        value = text[start:end]
        spans.append(
            Candidate(
                kind,
                start,
                end,
                kind in HIGH_CONFIDENCE_PII_KINDS,
                value,
                _extract_words(value),
                before,
                after,
            )
        )
    return spans


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost email matches. Matching the domain first avoids trying every word as a local part."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, domain.end()


def _find_valid_numbers(text: str) -> Iterator[tuple[str, int, int]]:
    validators = {
        "ip": lambda value: all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        ),
        "card": lambda value: 16 <= len(_extract_digits(value)) <= 19
        and passes_luhn(_extract_digits(value)),
        "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
    }
    for kind, pattern in _HIGH_CONFIDENCE_NUMBERS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if validators[kind](match[0])
        )


def usual_form(span: Candidate) -> int:
    """Regex: vote PII if the span matches a common format for its kind."""
    return int(
        span.kind in COMMON_FORMATS
        and bool(re.fullmatch(COMMON_FORMATS[span.kind], span.value))
    )


def check_digits(span: Candidate) -> int:
    """Regex: vote PII if a card or bank account passes its Luhn or mod-97 checksum, and non-PII if it fails."""
    if span.kind != "account":
        return 0
    normalized = re.sub("[ -]", "", span.value)
    if normalized.isdigit():
        return 1 if passes_luhn(normalized) else -1
    return (
        1
        if int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
        else -1
    )


def dummy_number(span: Candidate) -> int:
    """Regex: vote non-PII for a single repeated digit, sequential digits, or a year range."""
    return -bool(
        re.fullmatch(
            r"(\d)\1{5,}|0?1234567\d*|(?:19|20)\d\d(?:19|20)\d\d",
            _extract_digits(span.value),
        )
    )


def given_name(span: Candidate) -> int:
    """Gazetteer: vote PII if a non-address span starts with a given name."""
    return int(span.kind != "address" and not GIVEN_NAMES.isdisjoint(span.words[:1]))


def surname(span: Candidate) -> int:
    """Gazetteer: vote PII if a non-address span contains a surname after its first word."""
    return int(span.kind != "address" and not SURNAMES.isdisjoint(span.words[1:]))


def street(span: Candidate) -> int:
    """Gazetteer: vote PII if an address contains a street type."""
    return int(span.kind == "address" and not STREET_WORDS.isdisjoint(span.words))


def name_of_thing(span: Candidate) -> int:
    """Gazetteer: vote non-PII if a name refers to a location, organization or product."""
    return -(
        span.kind == "person"
        and not (NON_PERSON_WORDS | STREET_WORDS).isdisjoint(span.words)
    )


def personal_cue(span: Candidate) -> int:
    """Context: vote PII if a cue precedes the span. A name must directly follow its cue, ignoring "is"."""
    context_words = (
        [word for word in span.before if word != "is"][-1:]
        if span.kind == "person"
        else span.before
    )
    return int(not set(context_words).isdisjoint(PII_CUES[span.kind].split()))


def impersonal_cue(span: Candidate) -> int:
    """Context: vote non-PII if the span follows a word such as "invoice", or is a name that starts with a cue."""
    starts_with_cue = (
        span.kind == "person" and span.words[0] in PII_CUES["person"].split()
    )
    return -(starts_with_cue or not NON_PII_CUES.isdisjoint(span.before[-2:]))


# Each labeling function returns 1 (PII), -1 (non-PII) or 0 (abstain). The rules that identify high-confidence
# spans are excluded, since they would appear accurate by construction.
LABELERS = (
    usual_form,
    check_digits,
    dummy_number,
    given_name,
    surname,
    street,
    name_of_thing,
    personal_cue,
    impersonal_cue,
)
