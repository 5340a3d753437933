"""PII candidate detectors, and the regex, gazetteer and context labelers that vote on their matches.

Patterns use possessive quantifiers and lookbehinds to avoid catastrophic backtracking and stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from martsmith.llm.spans import ColumnFunction, let

LABELERS = (
    "format",
    "validity",
    "boundary",
    "known",
    "impersonal",
    "cue",
    "counter_cue",
)
AUXILIARY_FEATURES = ("after_colon", "ends_clause", "long")

# Gazetteers: common given names and surnames, words that indicate an institution or a place, role mailboxes,
# large email providers, and the prefixes of the main card issuers.
GIVEN_NAMES = """
    Adam Ahmed Alice Amelia Ana Andrea Andrew Anna Anne Antonio Barbara Carlos Carmen Charles Chloe Claire Daniel
    David Elena Elizabeth Emily Emma Fatima Francisco François George Hannah Hans Helen Hiroshi Isabel Jacques James
    Jane Javier Jean Jennifer Jessica John Jose José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucia Luis
    Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nathalie Olivia Pablo
    Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei
    William Wolfgang Yuki
"""
SURNAMES = """
    Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernandez Fernández Fischer Garcia García Gonzalez González
    Hernandez Hoffmann Jackson Johnson Jones Khan Kim Kumar Lee Lefebvre Leroy Lopez López Martin Martinez Martínez
    Meyer Miller Moore Moreau Müller Nguyen Patel Perez Pérez Rodriguez Rodríguez Sanchez Sánchez Sato Schmidt
    Schneider Schulz Singh Smith Suzuki Tanaka Taylor Thompson Wagner Wang Weber Williams Wilson Zhang
"""
INSTITUTION_WORDS = """
    Airport Avenue Bank Bridge Center Centre Church City College Company Corporation County Foundation Group Hospital
    Hotel Inc Institute Island Lake Library License Ltd Museum Park Prize River Road Saint San Santa School Square
    Station Street University
"""
ROLE_MAILBOXES = "abuse admin contact help info noreply no-reply office postmaster press sales support webmaster"
EMAIL_PROVIDERS = "aol gmail gmx hotmail icloud live orange outlook proton protonmail web yahoo yandex"
CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[0457]|6011|6[245])"

NEGATIVE_CUES = "build invoice isbn item model order part ref release revision section serial sku tracking version"

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART_CHARS = r"[A-Za-z0-9._%+-]"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,20}+"


def alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){alternation_pattern(words)}(?!\p{{L}})"


@dataclass(frozen=True)
class PiiDetector:
    """The candidate pattern and labeler settings for one kind of PII.

    Only texts that pass the prefilter named by ``needs`` are searched. ``valid`` matches of a ``conclusive``
    detector count as PII regardless of the votes. ``usual_format``, ``known`` and ``impersonal`` are patterns
    applied to the match, and ``cues`` are context words that precede it.
    """

    kind: str
    pattern: str
    needs: str
    cues: str
    valid: ColumnFunction | None = None
    usual_format: str | None = None
    known: str | None = None
    impersonal: str | None = None
    conclusive: bool = False


def labeler_votes(detector_index: Column, match: Column) -> Column:
    """Return each labeler's vote on a match from the given detector: 1 for PII, -1 for not PII, 0 to abstain."""
    value = match["value"]
    before = match["before"]
    after = match["after"]
    is_detector = [detector_index == index for index in range(len(PII_DETECTORS))]

    def vote_by_detector(field: str, vote: Callable[[Any], Column]) -> Column:
        cases = (
            (applies, getattr(detector, field))
            for applies, detector in zip(is_detector, PII_DETECTORS)
        )
        return zeroifnull(
            coalesce(
                *(when(applies, vote(setting)) for applies, setting in cases if setting)
            ).cast("int")
        )

    def is_preceded_by(words: str) -> Column:
        return before.rlike(
            rf"(?iu){whole_word_pattern(words)}\W{{0,4}}(?:(?:number|no|is|at|me|on|to)\W{{1,4}}){{0,2}}\z"
        )

    inside_token = before.rlike(r"(?:[\p{L}0-9_/]|[0-9][.-])\z") | after.rlike(
        r"^(?:[\p{L}0-9_]|[.-][0-9])"
    )
    votes = {
        "format": vote_by_detector(
            "usual_format", lambda pattern: value.rlike(rf"^(?:{pattern})\z")
        ),
        "validity": vote_by_detector(
            "valid", lambda validator: when(validator(value), 1).otherwise(-1)
        ),
        "boundary": -inside_token.cast("int"),
        "known": vote_by_detector("known", value.rlike),
        "impersonal": -vote_by_detector("impersonal", value.rlike),
        "cue": vote_by_detector("cues", is_preceded_by),
        "counter_cue": -is_preceded_by(NEGATIVE_CUES).cast("int"),
    }
    return array(*(votes[labeler] for labeler in LABELERS))


def auxiliary_features(match: Column) -> Column:
    """Return the non-voting features, whose weights are learned by the final classifier."""
    features = {
        "after_colon": match["before"].rlike(r"[:=] ?\z"),
        "ends_clause": match["after"].rlike(r"^(?:[.,;!?\n]|\z)"),
        "long": length(match["value"]) > 24,
    }
    return array(*(features[name].cast("int") for name in AUXILIARY_FEATURES))


def prefilter_flags(text: Column) -> Column:
    """Return a map of cheap prefilter checks, keyed by a detector's ``needs`` value."""
    checks = {
        "digit": text.rlike("[0-9]"),
        "at_sign": text.contains("@"),
        "spelled_at": text.contains("at]") | text.contains("at)"),
        "text": text != "",
    }
    return map_from_arrays(lit(list(checks)), array(*checks.values()))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        terms = transform(
            split(reverse(digits), "").cast("array<int>"),
            lambda digit, index: when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9),
        )
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_valid_iban(value: Column) -> Column:
    """Run the mod-97 check: move the first four characters to the end, map letters to 10-35, expect remainder 1."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


_EMAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone whatsapp"
)
_CARD_CUES = "amex card carte credit debit kreditkarte mastercard tarjeta visa"
_IP_CUES = "address client host ip ipv4 ipv6 login"
_CARD_PATTERN = r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"

PII_DETECTORS = (
    PiiDetector(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHARS})){_LOCAL_PART_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        cues=_EMAIL_CUES,
        usual_format=r".{1,64}@.{1,200}\.[A-Za-z]{2,24}",
        known=rf"(?i)@{alternation_pattern(EMAIL_PROVIDERS)}\.",
        impersonal=rf"(?i)^{alternation_pattern(ROLE_MAILBOXES)}@",
        conclusive=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="digit",
        cues=_IP_CUES,
        valid=lambda value: value.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"
        ),
        impersonal=r"^(?:0|127|255)\.",
        conclusive=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        needs="digit",
        cues=_CARD_CUES,
        valid=_is_valid_card_number,
        usual_format=_CARD_PATTERN,
        known=rf"{CARD_ISSUER_PATTERN}.{{11,22}}\z",
        conclusive=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="digit",
        cues=_PHONE_CUES,
        valid=lambda value: length(_extract_digits(value)).between(9, 15),
        usual_format=r"\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}",
        conclusive=True,
    ),
    # Matches a card number adjacent to other digits, where the full digit sequence is not a valid card number.
    PiiDetector(
        "card",
        rf"(?<![0-9.-]){_CARD_PATTERN}(?![0-9])",
        needs="digit",
        cues=_CARD_CUES,
        valid=_is_valid_card_number,
        known=CARD_ISSUER_PATTERN,
    ),
    PiiDetector(
        "phone",
        r"(?<![0-9])(?:(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ .][0-9]{2}){4}|0[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,4})(?![0-9])",
        needs="digit",
        cues=_PHONE_CUES,
        usual_format=r"(?:\+[0-9]+ )?(?:\([0-9]{3}\) |[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        impersonal=r"^\(?(?:800|888|877|866|0800)",
    ),
    PiiDetector(
        "email",
        rf"(?<!{_LOCAL_PART_CHARS}){_LOCAL_PART_CHARS}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        needs="spelled_at",
        cues=_EMAIL_CUES,
        usual_format=r".{5,200}[\]). ][a-z]{2,6}",
        known=rf"(?i)at[\])] ?{whole_word_pattern(EMAIL_PROVIDERS)}",
        impersonal=rf"(?i)^{whole_word_pattern(ROLE_MAILBOXES)}",
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z:])",
        needs="digit",
        cues=_IP_CUES,
        valid=lambda value: (size(split(value, "::")) == 2)
        | value.rlike(r"^\w+(?::\w+){7}\z"),
        known="^[23]",
        impersonal="(?i)^(?:fe80|ff0)",
    ),
    PiiDetector(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        needs="digit",
        cues="security ssn taxpayer tin",
        valid=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
    ),
    PiiDetector(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        needs="digit",
        cues="account compte cuenta iban konto",
        valid=_is_valid_iban,
        known=r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    ),
    PiiDetector(
        "birth_date",
        r"(?<![0-9])(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}"
        r"|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])(?![0-9])",
        needs="digit",
        cues="birth birthday born dob geboren geburtsdatum nacimiento naissance",
    ),
    PiiDetector(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}? (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)\b",
        needs="digit",
        cues="address deliver home lives living resides ship",
        known=whole_word_pattern("Avenue Boulevard Lane Road Street"),
    ),
    PiiDetector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{alternation_pattern('Call Contact Dear Dr Frau Hello Herr Hi Mr Mrs Ms The')} )"
        rf"{_CAPITALISED_WORD_PATTERN}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}(?!\p{{L}})",
        needs="text",
        cues="dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed sincerely",
        known=rf"{whole_word_pattern(GIVEN_NAMES)} | {alternation_pattern(SURNAMES)}\z",
        impersonal=whole_word_pattern(INSTITUTION_WORDS),
    ),
)
