"""Weak supervision labeling functions. Each votes 1 (PII), -1 (not PII) or 0 (abstain) on a candidate span."""

import re
import zlib

from tapledger.llm.personal_data_patterns import Span, extract_digits, passes_luhn

CONTEXT_CHARS = 40
N_SHAPES = 32
N_PRECEDING_WORDS = 64

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = frozenset(
    """alejandro alexander alice ana andreas andrew anna anne antonio barbara bob camille carlos carmen catherine
    charles charlotte christopher claire daniel david elena elizabeth emily emma francisco françois george hannah hans
    isabel isabelle jacques james jane javier jean jennifer jessica john jose josé joseph juan julia jürgen karen
    klaus laura linda louis lucas lucía luis lukas manuel maria maría marie mark mary matthew michael michel miguel
    monika nathalie nicolas olivia pablo patricia paul pedro peter petra philippe pierre richard robert sabine sarah
    sofia sophie stefan susan thomas ursula william wolfgang""".split()
)
# Street name suffixes.
_STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace".split()
)
# Words that mark a capitalised phrase as a location, organisation or title of a work.
_IMPERSONAL_WORDS = _STREET_WORDS | frozenset(
    """airport bank city college commons company corporation county foundation general hospital inc institute
    license licence ltd museum national new north public saint san school south station united university""".split()
)
# Known prefixes and suffixes for each PII type: card issuers, country codes, API key vendors and top-level domains.
_KNOWN_AFFIXES = {
    "masked_email": re.compile(r"\W(com|de|edu|es|eu|fr|gov|info|io|net|org|uk)$"),
    "card_like": re.compile("^(2[2-7]|3[04-8]|4|5[1-5]|6011|62|65)"),
    "iban": re.compile(
        "^(AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE|SK)"
    ),
    "secret": re.compile("^(AIza|AKIA|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-)"),
}
# Context keywords for each PII type. They match only if no sentence boundary or other number precedes the value.
_CUES = {
    kind: re.compile(
        rf"(?<![^\W_])(?:{keywords})(?![^\W_])[^.!?\n0-9]*$", re.IGNORECASE
    )
    for kind, keywords in {
        "masked_email": "e-?mail|mail|contact|write|reach|courriel|correo",
        "card_like": "card|visa|mastercard|amex|credit|debit|carte|karte|kreditkarte|tarjeta",
        "local_phone": r"phone|tel\.?|telephone|call|mobile|cell|fax|téléphone|telefon|teléfono",
        "national_id": "ssn|social security|tax id|taxpayer",
        "iban": "iban|account|transfer|compte|konto|cuenta",
        "birth_date": "born|birth|birthday|dob|née?|naissance|geboren|nacid[oa]|nacimiento",
        "address": "address|lives?|living|resides?|ship to|deliver to|adresse|dirección",
        "secret": "token|key|apikey|secret|password|passwd|bearer|credentials?",
    }.items()
} | {
    "name": re.compile(
        r"\b(?:mrs?|ms|dr|prof|dear|name is|name:|patient|signed|mme|herr|frau|sra?|señora?)[.:,]? $",
        re.IGNORECASE,
    )
}
# Context keywords that precede a non-personal identifier.
_IMPERSONAL_CUE = re.compile(
    r"\b(?:build|checksum|commit|ean|hash|invoice|isbn|md5|order|part|serial|sha\d*|sku|tracking|uuid|version)"
    r"\b(?: (?:id|no|number|is))*\W{0,4}$",
    re.IGNORECASE,
)
_CONTACT_DETAIL = re.compile(r"\w@\w|\+[0-9]{1,3}[ (]")


def _span_text(text: str, span: Span) -> str:
    return text[span.start : span.end]


def _preceding_context(text: str, span: Span) -> str:
    return text[max(span.start - CONTEXT_CHARS, 0) : span.start]


def _vote(is_personal: object) -> int:
    return 1 if is_personal else -1


def strict_form(text: str, span: Span) -> int:
    """Regex: vote on whether the value has a valid format and check digits for its type."""
    value = _span_text(text, span)
    match span.kind:
        case "masked_email":
            return 1
        case "card_like":
            return _vote(passes_luhn(extract_digits(value)))
        case "local_phone":
            return int(
                bool(
                    re.fullmatch(
                        r"(\([2-9]\d\d\) |[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}", value
                    )
                )
            )
        case "national_id":
            return _vote(
                re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value)
            )
        case "iban":
            rotated = (value[4:] + value[:4]).replace(" ", "")
            return _vote(int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1)
        case "birth_date":
            return 0 if re.search(r"\b(19|20)\d\d\b", value) else -1
        case "secret":
            return -1 if re.search(r"[-_][^-_]{1,12}[-_][^-_]{1,12}[-_]", value) else 0
    return 0


def part_of_something_longer(text: str, span: Span) -> int:
    """Regex: vote -1 if the value is a substring of a longer word, number, path or address."""
    before = _preceding_context(text, span)[-2:]
    after = text[span.end : span.end + 2]
    return -int(
        bool(
            re.search(r"[\w/]$|\d[.,-]$", before) or re.match(r"[\w/@]|[.,-]\d", after)
        )
    )


def monotonous(text: str, span: Span) -> int:
    """Regex: vote -1 if the value repeats a word or character, which suggests filler or a placeholder."""
    return -int(
        bool(re.search(r"\b([^\W\d]+) \1\b|(\w)(?:\W?\2){6}", _span_text(text, span)))
    )


def known_part(text: str, span: Span) -> int:
    """Gazetteer: vote on whether the value has a known given name, street suffix, issuer, country, vendor or domain."""
    value = _span_text(text, span)
    match span.kind:
        case "name":
            *first_names, surname = value.lower().split()
            return int(
                any(name in _GIVEN_NAMES and name != surname for name in first_names)
            )
        case "address":
            return _vote(not _STREET_WORDS.isdisjoint(value.lower().split()[2:]))
        case "secret":
            return int(bool(_KNOWN_AFFIXES["secret"].search(value)))
    return (
        _vote(_KNOWN_AFFIXES[span.kind].search(value))
        if span.kind in _KNOWN_AFFIXES
        else 0
    )


def known_impersonal(text: str, span: Span) -> int:
    """Gazetteer: vote -1 if the name, plus any trailing capitalised words, is a location, organisation or work."""
    phrase = (
        _span_text(text, span)
        + re.match(r"(?: [A-Z]\w*)*", text[span.end : span.end + CONTEXT_CHARS])[0]
    )
    return -int(
        span.kind == "name" and not _IMPERSONAL_WORDS.isdisjoint(phrase.lower().split())
    )


def announced(text: str, span: Span) -> int:
    """Context: vote 1 if a keyword for the span's PII type appears shortly before it."""
    return int(bool(_CUES[span.kind].search(_preceding_context(text, span))))


def announced_as_thing(text: str, span: Span) -> int:
    """Context: vote -1 if a preceding keyword marks the value as a non-personal identifier, such as an order number."""
    return -int(bool(_IMPERSONAL_CUE.search(_preceding_context(text, span))))


def in_contact_block(text: str, span: Span) -> int:
    """Context: vote 1 if the span is followed by a separator and an email or phone number, as in a signature."""
    after = text[span.end : span.end + CONTEXT_CHARS]
    is_contact = span.kind in ("name", "address", "local_phone")
    return int(
        is_contact
        and bool(re.match(r",| [(<]|\n", after) and _CONTACT_DETAIL.search(after))
    )


LABELERS = (
    strict_form,
    part_of_something_longer,
    monotonous,
    known_part,
    known_impersonal,
    announced,
    announced_as_thing,
    in_contact_block,
)


def apply_labelers(text: str, span: Span) -> tuple[int, ...]:
    """Return one vote per labeling function, in ``LABELERS`` order."""
    return tuple(labeler(text, span) for labeler in LABELERS)


def extract_surface_features(text: str, span: Span) -> tuple[int, int]:
    """Return two hashed features not covered by the labelers: the value's word shape and the preceding word."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", _span_text(text, span)))
    prev_word = "".join(re.findall(r"\w+", _preceding_context(text, span).lower())[-1:])
    shape_hash, prev_word_hash = (
        zlib.crc32(f"{span.kind} {feature}".encode()) for feature in (shape, prev_word)
    )
    return shape_hash % N_SHAPES, prev_word_hash % N_PRECEDING_WORDS
