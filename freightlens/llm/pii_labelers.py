"""Candidate PII span detectors and the weak-supervision labeling functions that vote on each span.

Patterns use Java regex syntax. Quantifiers are possessive or bounded and cannot restart inside a
run that was already tried, so a megabyte of letters or digits takes linear time with no recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.llm.columns import bind_once

# Gazetteers: common given and family names in English, German, French and Spanish, words that mark
# a capitalised phrase as a location or organisation, words that precede a name, and street types.
GIVEN_NAMES = """Alice Ana Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire
    Daniel David Elena Elizabeth Emily Emma Francisco George Hans Isabel Jacques James Jane Javier
    Jean Jennifer Jessica John Joseph José Juan Julia Karen Klaus Laura Linda Lisa Louis Lucía Luis
    Manuel Maria Marie María Mark Mary Matthew Michael Michel Monika Nathalie Nicolas Olivia
    Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang"""
FAMILY_NAMES = """Anderson Becker Bernard Brown Chen Clark Davis Doe Dubois Dupont Durand Fernández
    Fischer Garcia García González Harris Hernández Hoffmann Jackson Johnson Jones Khan Kim Kumar
    Laurent Lee Lefebvre Leroy Lewis López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen
    Patel Petit Pérez Robinson Rodríguez Schmidt Schneider Schulz Singh Smith Sánchez Taylor
    Thompson Wagner Walker Wang Weber White Williams Wilson"""
NON_PERSON_WORDS = """Airport Association Avenue Bank Church City College Commons Company Corporation
    County Foundation Hospital Hotel Inc Institute Island Kingdom Lake License Ltd Museum National
    New Park Public Republic River Road Saint San School States Street United University"""
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NAME_CUES = "Ask Author By Call Contact Dear Email From Hello Hi Meet Patient Regards Thanks The To"
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Ln Place Road Rd Square Street St Way"
)
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ glpat- sk_live_ xoxb- xoxp-"

_PLACEHOLDER = r"(?i)^\W*+(\w)(?:\W*+\1)++\W*+$|x{4}|123\W?45\W?678|changeme|redacted"
_NEGATIVE_CUES = """build chapter checksum commit figure invoice isbn order page release section
    serial sku ticket tracking version"""
_UNITS = "bytes dollars eur euros gb kg km lbs mb miles units usd"


def any_of(words: str) -> str:
    """Build a regex alternation from a whitespace-separated word list."""
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){any_of(words)}(?!\p{{L}})"


@dataclass(frozen=True)
class SpanDetector:
    """A regex detector for one PII type, with the settings used by the labeling functions.

    A text is searched only if it passes the prefilters: it contains one of ``signs``, it matches
    ``hint``, and its ``extract_digit_runs`` output matches ``digits``. Well-formed spans from a
    ``certain`` detector are accepted regardless of the votes. ``vague`` marks a low-precision
    pattern whose matches are mostly false positives.
    """

    kind: str
    pattern: str
    cues: str
    signs: str = ""
    digits: str | None = r"\d"
    hint: str | None = None
    well_formed: Callable[[Column], Column] | None = None
    known: str | None = None
    known_ending: str | None = None
    impersonal: str | None = None
    certain: bool = False
    vague: bool = False


def extract_digit_runs(text: Column) -> Column:
    """Extract runs of digits and separators, one per line, to avoid searching the full text."""
    return F.array_join(F.regexp_extract_all(text, F.lit("[0-9][0-9 ./-]*+"), 0), "\n")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.nvl(octet.try_cast("int"), F.lit(256)) < 256
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        return F.length(digits).between(13, 19) & (
            F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
        )

    return bind_once(_extract_digits(value), is_valid_number)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(numbers, F.lit(0), update_mod97) == 1


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


_EMAIL_CUES = "contact correo courriel e-mail email kontakt mail reach write"
_IP_CUES = "address client host ip login server"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,20}+"
# The lookbehind runs at every offset, so check for an uppercase letter before trying each title.
_AFTER_TITLE = rf"(?<=(?=\p{{Lu}}){any_of(TITLES)}\.? )"

# PII types are reported in the order in which they first appear here.
DETECTORS = (
    SpanDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        signs="@",
        digits=None,
        well_formed=lambda value: F.lit(True),
        known=r"(?i)@(?:gmail|gmx|hotmail|icloud|mail\d*|outlook|proton|yahoo)\.",
        known_ending=r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
        impersonal="(?i)^(?:admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        certain=True,
    ),
    SpanDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _IP_CUES,
        digits=r"\d\.\d++\.\d++\.\d",
        well_formed=_is_ip,
        impersonal=r"^(?:0|10|127|192\.168|255)\.",
        certain=True,
    ),
    SpanDetector(
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        "amex card carte credit debit karte mastercard tarjeta visa",
        digits=r"\d(?:[ -]?\d){12}",
        well_formed=_is_card,
        known="^(?:4|5[1-5]|3[47]|6011|65)",
        certain=True,
        vague=True,
    ),
    SpanDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        signs="+",
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        known=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)[ (-].{7}",
        certain=True,
    ),
    SpanDetector(
        "email",
        r"(?<![\w.-])[\w.-]{1,64}+ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _EMAIL_CUES,
        signs="[at] (at)",
        digits=None,
        well_formed=_regex_validator(r"\W[A-Za-z]{2,12}$"),
        known_ending=r"(?i)\W(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
    ),
    SpanDetector(
        "ip",
        r"(?<![\w:])\p{XDigit}{4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
        _IP_CUES,
        signs=":",
        well_formed=_regex_validator(r"^(?:\w+:){7}\w+$|^(?:\w+:)+(?::\w+)+$"),
        impersonal="(?i)^(?:fe80|ff0.)",
    ),
    SpanDetector(
        "phone",
        r"(?<![\w+.-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w|[ .-]\d)",
        _PHONE_CUES,
        digits=r"\d{3}[ .-]\d{3}",
        well_formed=_regex_validator(
            r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}$|^\(?0"
        ),
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)\D",
    ),
    SpanDetector(
        "ssn",
        r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        "security ssn taxpayer",
        digits=r"\d{3}-\d\d-\d{4}",
        well_formed=_regex_validator(r"^(?!000|666|9)\d+-(?!00)\d+-(?!0000)"),
    ),
    SpanDetector(
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
        "account compte cuenta iban konto",
        digits=r"\d\d",
        well_formed=_is_iban,
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
    ),
    SpanDetector(
        "birth_date",
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)",
        "birth birthday born dob geboren nacimiento naissance",
        digits=r"\d[./-]\d\d?[./-]\d\d",
        vague=True,
    ),
    SpanDetector(
        "address",
        rf"(?<![\w.,])\d{{1,5}}(?: {_CAPITALISED}){{1,3}} {any_of(STREET_TYPES)}(?!\p{{L}})",
        "address deliver home live lives resides ship",
        digits=r"\d ",
        known_ending=f" {any_of(STREET_TYPES)}$",
    ),
    SpanDetector(
        "secret",
        rf"(?<![\w-]){any_of(KEY_PREFIXES)}[\w-]{{16,}}+",
        "credentials key secret token",
        signs=KEY_PREFIXES,
        digits=None,
        known=f"^{any_of(KEY_PREFIXES)}",
    ),
    SpanDetector(
        "secret",
        r"""(?<=[=:] ?["']?)(?=[\w+!-]{0,40}\d)[\w+!-]{8,}+""",
        "apikey key passwd password passwort pwd secret token",
        signs="= :",
        vague=True,
    ),
    SpanDetector(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])"
        rf"(?=\p{{L}}{{2,21}}+ \p{{Lu}}|{_AFTER_TITLE})"
        rf"(?!{any_of(TITLES + ' ' + NAME_CUES)}\b)"
        rf"{_CAPITALISED}(?:(?: \p{{Lu}}\.)? {_CAPITALISED}){{0,2}}(?![\p{{L}}\p{{N}}])",
        f"{TITLES} dear name named patient regards signed sincerely",
        digits=None,
        hint=rf" (?=\p{{Lu}})(?:(?<![.!?] )|{_AFTER_TITLE})",
        known=f"^{any_of(GIVEN_NAMES)} ",
        known_ending=f" {any_of(FAMILY_NAMES)}$",
        impersonal=_whole_word_pattern(NON_PERSON_WORDS),
        vague=True,
    ),
)
PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
UNAMBIGUOUS_KINDS = tuple(detector.kind for detector in DETECTORS if detector.certain)


class Mention(NamedTuple):
    """A candidate span with its left and right context."""

    value: Column
    before: Column
    after: Column


# Assumed accuracy of each labeling function before observing its agreement with the others.
PRIOR_ACCURACY = {
    "regex_format": 0.9,
    "regex_placeholder": 0.95,
    "gazetteer_start": 0.8,
    "gazetteer_ending": 0.8,
    "gazetteer_impersonal": 0.95,
    "context_cue": 0.85,
    "context_no_cue": 0.75,
    "context_counter_cue": 0.95,
}


def votes(detector: SpanDetector, mention: Mention) -> dict[str, Column]:
    """Return each labeling function's vote: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote_on_match(pattern: str | None, vote: int) -> Column:
        return (
            F.when(mention.value.rlike(pattern), vote).otherwise(0)
            if pattern
            else F.lit(0)
        )

    def is_preceded_by(words: str, max_gap: int) -> Column:
        return mention.before.rlike(
            rf"(?iu){_whole_word_pattern(words)}\.?[^.!?\n]{{0,{max_gap}}}\z"
        )

    has_cue = is_preceded_by(detector.cues, 16)
    has_unit = mention.after.rlike(f"(?i)^ ?{_whole_word_pattern(_UNITS)}")
    has_negative_cue = is_preceded_by(_NEGATIVE_CUES, 10) | has_unit
    format_vote = detector.well_formed and F.when(
        detector.well_formed(mention.value), 1
    ).otherwise(-1)
    return {
        "regex_format": F.lit(0) if format_vote is None else format_vote,
        "regex_placeholder": vote_on_match(_PLACEHOLDER, -1),
        "gazetteer_start": vote_on_match(detector.known, 1),
        "gazetteer_ending": vote_on_match(detector.known_ending, 1),
        "gazetteer_impersonal": vote_on_match(detector.impersonal, -1),
        "context_cue": has_cue.cast("int"),
        "context_no_cue": has_cue.cast("int") - 1 if detector.vague else F.lit(0),
        "context_counter_cue": -has_negative_cue.cast("int"),
    }
