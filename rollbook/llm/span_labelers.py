"""Regex patterns for candidate PII spans, and the labeling functions that vote on each candidate.

A candidate has a pattern name (``shape``), the matched text (``value``) and its left context (``before``).
The patterns use possessive quantifiers and match only from the start of a run of their characters,
so they run in linear time and do not grow the stack.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from rollbook.llm.expressions import let, total

# Gazetteers: common values, and capitalised words that are not part of a person's name.
GIVEN_NAMES = """
    Ahmed Alice Amanda Andrew Anna Antonio Barbara Bob Camille Carlos Carmen Charles Christopher Claire Daniel David
    Elizabeth Emily Emma Fatima Francisco François George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica
    John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Lukas Manuel Margaret Maria María Marie
    Mary Matthew Michael Michel Miguel Mohammed Monika Nancy Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre
    Priya Richard Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García Gómez González
    Harris Hernández Hoffmann Jackson Johnson Jones Khan Kim Kumar Laurent Lefebvre Leroy Lewis López Martin Martínez
    Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Robinson Rodríguez Rossi Sánchez Santos Schmidt Schneider
    Schulz Silva Singh Smith Taylor Thompson Wagner Walker Wang Weber Williams Wilson Zhang
""".split()
NAME_STOPWORDS = """
    Airport And Ask Avenue Bank Call City College Company Contact County Dear Doctor Dr Email For Foundation Frau From
    General Hello Herr Hi Hospital In Inc Institute Lake Licence License Ltd Madame Miss Monsieur Mr Mrs Ms Museum
    New Prof Professor Public River Road Saint San Santa School Señor Señora Street Thanks The This To United University
""".split()
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()
TOP_LEVEL_DOMAINS = "br ca ch com de edu es eu fr gov info io it net nl org uk".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
CALLING_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91".split()
CARD_ISSUERS = "34 35 37 4 51 52 53 54 55 6011 65".split()
KEY_PREFIXES = "AIza AKIA eyJ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?:\x20?[\[({](?i:at)[\])}]\x20?)"
_OBFUSCATED_DOT = r"(?:\x20?[\[({](?i:dot)[\])}]\x20?|\x20(?i:dot)\x20)"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_DIGIT = "[0-9]"


def _any_of(values: list[str]) -> str:
    return f"(?:{'|'.join(values)})"


@dataclass(frozen=True)
class SpanPattern:
    """A regex that generates candidate spans, with the settings used to label them.

    Attributes:
        kind: PII type reported for the spans.
        pattern: Regex whose leftmost, non-overlapping matches are the candidates.
        clue: Cheaper prefilter regex, which must match every text that contains a candidate.
        cues: Regex of context keywords that indicate this PII type.
        prior: Prior probability that a candidate is PII.
        base: Whether ``well_formed`` alone determines if a candidate is accepted.
    """

    kind: str
    pattern: str
    clue: str
    cues: str
    prior: float = 0.5
    base: bool = False


_EMAIL_CUES = "e-?mail|mailto|contact|write to|reach|courriel|correo"
_PHONE_CUES = (
    "phone|telephone|tel|tél|telefon|teléfono|mobile|cell|fax|call|contact|reach"
)
_IP_CUES = "ip|ipv4|ipv6|address|host|client|login"
_NON_PII_CUES = "build|checksum|commit|hash|invoice|isbn|md5|order|pages?|release|serial|sha[0-9]*|sku|version"

SPAN_PATTERNS = {
    "email": SpanPattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "@",
        _EMAIL_CUES,
        base=True,
    ),
    "ip": SpanPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGIT,
        _IP_CUES,
        base=True,
    ),
    "card": SpanPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _DIGIT,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        base=True,
    ),
    "phone": SpanPattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _DIGIT, _PHONE_CUES, base=True
    ),
    "spelled_email": SpanPattern(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++"
        rf"(?:{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:(?:{_OBFUSCATED_DOT}|\.){_DOMAIN_LABEL})++|\x20(?i:at)\x20{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++)",
        r"[\[({\x20](?i:at[\])}]|dot\b)",
        _EMAIL_CUES,
    ),
    "ipv6": SpanPattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        _DIGIT,
        _IP_CUES,
    ),
    "local_phone": SpanPattern(
        "phone",
        r"(?=[(0-9])(?<![\w+)]|[0-9)][\x20./-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])"
        r"[0-9]{2,8}+(?:[\x20.-][0-9]{2,4}+){0,3}+(?!\w|[\x20.-][0-9])",
        _DIGIT,
        _PHONE_CUES,
    ),
    "address": SpanPattern(
        "address",
        r"(?=[0-9])(?<![\w.-])[0-9]{1,5}+[A-Za-z]?(?:\x20\p{Lu}\p{Ll}++){2,4}+",
        _DIGIT,
        "address|lives at|resides at|ship to|deliver to",
        prior=0.2,
    ),
    "birth_date": SpanPattern(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        _DIGIT,
        "born|birth|birthday|dob|geboren|née? le|naci[dó][oa]?",
    ),
    "iban": SpanPattern(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        _DIGIT,
        "iban|account|konto|compte|cuenta",
    ),
    "name": SpanPattern(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++\x20\p{{Lu}})(?<!\p{{L}})(?!{_any_of(NAME_STOPWORDS)}\x20)"
        r"\p{L}++(?:\x20\p{Lu}\.)?(?:\x20\p{Lu}\p{Ll}++){1,2}+",
        "",
        "mr|mrs|ms|dr|prof|herr|frau|madame|monsieur|señora?|name|dear|signed|patient|contact",
        prior=0.03,
    ),
    "national_id": SpanPattern(
        "national_id",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGIT,
        "ssn|social security",
    ),
    "secret": SpanPattern(
        "secret",
        r"""(?<![\w-])(?:(?<=[=:]\x20?["']?)\w[^\s"']{5,}(?<![.,;])"""
        r"|(?=[A-Za-z_-]*+[0-9])(?![0-9-]++(?!\w))[\w-]{20,}+)",
        "[0-9=:]",
        "password|passwd|pwd|passwort|contraseña|secret|token|api.?key|access.?key|bearer",
    ),
}


def _dispatch_by_pattern(candidate: Column, checks: Mapping[str, Column]) -> Column:
    """Return the check for the candidate's pattern, or null if that pattern has none."""
    return coalesce(
        *(when(candidate["shape"] == name, check) for name, check in checks.items())
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(split(reverse(digits), ""), luhn_term))
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char <= "9", 10).otherwise(100)
            + conv(char, 36, 10).cast("int")
        ) % 97

    rotated = replace(concat(substr(iban, lit(5)), left(iban, lit(4))), lit(" "))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def well_formed(candidate: Column) -> Column:
    """Regex: vote on whether the value passes the format and checksum validation for its type.

    Order and serial numbers use the same digit grouping as phone numbers and national IDs, so
    grouping alone does not produce a positive vote after a non-PII keyword.
    """
    value = candidate["value"]
    no_negative_cue = ~_is_preceded_by(candidate, _NON_PII_CUES)
    checks = {
        "email": lit(True),
        "ip": forall(
            split(value, r"\."),
            lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
        ),
        "card": let(_extract_digits(value), _passes_luhn),
        "phone": length(_extract_digits(value)).between(9, 15),
        "spelled_email": when(value.rlike(r"[\[({]"), True),
        "ipv6": value.contains("::") | (regexp_count(value, lit(":")) == 7),
        "local_phone": when(~length(_extract_digits(value)).between(7, 12), False).when(
            value.rlike(r"^(?:\(\d+\)|\d{3}([.-])\d{3}\1\d{4}$|0\d(?:[\x20.]\d\d){4}$)")
            & no_negative_cue,
            True,
        ),
        "address": when(
            value.rlike(rf"^\S+(?: \S+){{1,2}} {_any_of(STREET_TYPES)}$"), True
        ),
        "birth_date": when(~value.rlike(r"(?:19|20)\d\d"), False),
        "iban": _passes_mod_97(value),
        "national_id": when(value.rlike(r"^(?:000|666|9)|-00-|0000$"), False).when(
            no_negative_cue, True
        ),
        "secret": when(value.rlike(r"^\p{L}+$|://"), False),
    }
    return _dispatch_by_pattern(candidate, checks)


def placeholder(candidate: Column) -> Column:
    """Regex: vote negative for placeholder values, including a single repeated word or digit."""
    return when(
        candidate["value"].rlike(
            r"^(\p{L}++) \1\b|^\W?(\d)(?:\W*+\2)++$|(?i)xxxx|changeme|your[_-]"
        ),
        False,
    )


def listed_start(candidate: Column) -> Column:
    """Gazetteer: vote positive if the value starts with a known given name, card issuer, country code or key prefix."""
    prefixes = {
        "card": _any_of(CARD_ISSUERS),
        "phone": rf"\+{_any_of(CALLING_CODES)}",
        "iban": _any_of(IBAN_COUNTRIES),
        "name": f"{_any_of(GIVEN_NAMES)} ",
        "secret": _any_of(KEY_PREFIXES),
    }
    checks = {
        name: candidate["value"].rlike(f"^{prefix}")
        for name, prefix in prefixes.items()
    }
    return when(_dispatch_by_pattern(candidate, checks), True)


def listed_end(candidate: Column) -> Column:
    """Gazetteer: vote positive if the value ends with a known family name, street type or top-level domain."""
    last_word = regexp_extract(candidate["value"], r"(?<!\p{L})\p{L}++$", 0)
    suffixes = {
        "email": TOP_LEVEL_DOMAINS,
        "spelled_email": TOP_LEVEL_DOMAINS,
        "address": STREET_TYPES,
        "name": FAMILY_NAMES,
    }
    return when(
        _dispatch_by_pattern(
            candidate,
            {name: last_word.isin(values) for name, values in suffixes.items()},
        ),
        True,
    )


def listed_impersonal(candidate: Column) -> Column:
    """Gazetteer: vote negative for place and organisation names, role-based email addresses and reserved IPs."""
    patterns = {
        "email": r"(?i)^(?:admin|info|no-?reply|support)@",
        "ip": r"^(?:0|127|255)\.",
        "name": rf" {_any_of(NAME_STOPWORDS)}(?: |$)",
    }
    checks = {
        name: candidate["value"].rlike(pattern) for name, pattern in patterns.items()
    }
    return when(_dispatch_by_pattern(candidate, checks), False)


def _is_preceded_by(candidate: Column, cues: str) -> Column:
    """Check whether a cue directly precedes the candidate, ignoring filler words such as "number is"."""
    fillers = r"(?:\P{L}++(?:address|at|is|me|no|number|on|to|us|was)){0,3}"
    return candidate["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues}){fillers}[^\p{{L}}0-9]*+$"
    )


def announced(candidate: Column) -> Column:
    """Context: vote positive if the value follows a keyword for its PII type."""
    return when(
        _dispatch_by_pattern(
            candidate,
            {
                name: _is_preceded_by(candidate, pattern.cues)
                for name, pattern in SPAN_PATTERNS.items()
            },
        ),
        True,
    )


def explained_away(candidate: Column) -> Column:
    """Context: vote negative after a non-PII keyword, and for dates and secrets with no cue or known prefix."""
    missing_required_cue = (
        candidate["shape"].isin("birth_date", "secret") & announced(candidate).isNull()
    )
    return when(
        _is_preceded_by(candidate, _NON_PII_CUES)
        | (missing_required_cue & listed_start(candidate).isNull()),
        False,
    )


# Each labeling function returns true for a positive vote, false for a negative vote, or null to abstain.
LABELERS: tuple[Callable[[Column], Column], ...] = (
    well_formed,
    placeholder,
    listed_start,
    listed_end,
    listed_impersonal,
    announced,
    explained_away,
)


def span_features(candidate: Column) -> list[Column]:
    """Return a candidate's boolean features, which cast no votes and are weighted only by the classifier."""
    value = candidate["value"]
    left_context = candidate["before"]
    return [
        length(value) >= 12,
        length(value) >= 24,
        length(_extract_digits(value)).between(9, 12),
        value.rlike("[0-9]") & value.rlike(r"\p{L}"),
        value.contains(" "),
        left_context.rlike(r"""[=:]\x20?["']?$"""),
        left_context.rlike(r"(?:^|[.!?]\x20|\n)\z"),
    ]
