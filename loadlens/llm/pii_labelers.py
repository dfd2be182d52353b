"""Candidate patterns and labeling functions (labelers) for PII detection.

The patterns favor recall. Each labeler uses a span's ``kind``, its ``value`` and the context ``before`` and
``after`` it to vote 1 (PII), -1 (not PII) or 0 (abstain). Individual labelers may be noisy.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from loadlens.functions.expressions import evaluate_once

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "address", "name")

# Gazetteers for English, German, French and Spanish text.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
GREETINGS = "Dear Hello Hi Thanks Regards Contact Call Ask Meet From To The Liebe Lieber Cher Chère Hola".split()
GIVEN_NAMES = """
    Alice Ana Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Maria María Marie Mark Mary Michael Michel Monika Nathalie
    Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
PLACE_AND_ORG_WORDS = """
    Act Avenue Bank City Code College Commons Company Corp County Foundation Inc Institute Kingdom Lake License Ltd
    New North Park Public River Road School South States Street United University
""".split()
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
EMAIL_TLDS = "com de edu es fr gov info io net org uk".split()
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp".split()

# Context keywords that precede each kind of PII, and keywords that indicate a false positive.
CUES = {
    "email": "e-?mail|mail|contact|write to|courriel|correo",
    "ip": "ip|host|client|address|login",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|secret|password|passwd|key|bearer",
    "address": "address|lives?|ship to|deliver to",
    "name": "|".join(
        [*TITLES, "name is", "dear", "contact", "signed", "regards", "patient"]
    ),
}
NEGATIVE_CUES = "build|checksum|commit|hash|invoice|isbn|order|release|section|serial|sku|tracking|version"


def _any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


class Pattern(NamedTuple):
    """A regex for candidate spans of one ``kind``, run only on texts that match the cheap ``hint`` prefilter."""

    kind: str
    hint: str
    regex: str
    base: bool = False


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]"
_NAME = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

# Possessive quantifiers and anchoring to the start of a run or the end of the previous match do not change the
# results. They keep matching linear and avoid stack overflows on very long runs of letters or digits.
PATTERNS = (
    Pattern(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    Pattern("ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", base=True),
    Pattern("card", _DIGIT, r"[0-9](?:[ -]?[0-9]){12,}+", base=True),
    Pattern("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    Pattern(
        "email",
        r"at[\])]",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    ),
    Pattern("ip", ":", r"(?<![\w:])(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}+"),
    Pattern(
        "phone",
        _DIGIT,
        r"(?<![0-9][ .-]?)(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,8}+)*+",
    ),
    # The base patterns can greedily consume an adjacent number and then fail validation. These two are bounded.
    Pattern(
        "card",
        _DIGIT,
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    Pattern(
        "phone",
        _DIGIT,
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}(?![0-9])",
    ),
    Pattern("ssn", _DIGIT, r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    Pattern(
        "iban", _DIGIT, r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?"
    ),
    Pattern(
        "secret",
        _DIGIT,
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    ),
    Pattern("address", _DIGIT, rf"(?<![0-9])[0-9]{{1,5}}+(?: {_NAME}){{2,4}}"),
    Pattern(
        "name",
        r" \p{Lu}",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?={_NAME} \p{{Lu}}|(?<={_any_of(TITLES)}\.? ))"
        rf"(?!{_any_of([*TITLES, *GREETINGS])}\b){_NAME}(?: {_NAME}){{0,2}}",
    ),
)


def passes_validation() -> Column:
    """Check a span against the length, range or checksum rules for its kind. Return null if no rule applies."""
    value = col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return _by_kind(
        {
            "ip": when(
                value.contains("."),
                forall(split(value, r"\."), lambda part: part.rlike(f"^{octet}$")),
            ),
            "card": length(digits).between(13, 19)
            & evaluate_once(reverse(digits), _passes_luhn),
            "phone": length(digits).between(8, 15),
            "ssn": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
            "iban": _passes_mod_97(replace(value, lit(" "))),
        }
    )


def is_certain() -> Column:
    """Check whether a span is PII regardless of the votes: it matches a base pattern and passes validation."""
    is_short_card = (col("kind") == "card") & (regexp_count("value", lit(_DIGIT)) < 16)
    return col("base") & coalesce(passes_validation(), lit(True)) & ~is_short_card


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression, keyed by labeler name."""
    before, after = col("before"), col("after")

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}})[^\n0-9]{{0,14}}\z"
        )

    return {
        "format": _vote(
            _matches_by_kind(
                email=r"[A-Za-z]{2}$",
                ip=r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$|:",
                card=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
                phone=r"^\+|^\(|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}$",
                secret=r"^(?=.*[a-z])(?=.*[A-Z])",
            ),
            # Vote against dates, year ranges, decimals and numbers with thousands separators.
            _matches_by_kind(
                phone=r"^(?:[0-9]{2}[./-]){2}[0-9]{4}|^[12][0-9]{3}[./-]|^[0-9]++\.[0-9]++$|[ .][0-9]{3}$"
            ),
        ),
        # A mistyped card number is still PII, so a failed Luhn check is not a negative vote. A plausible
        # digit count alone is not enough for a positive vote on a phone number.
        "check": _vote(
            passes_validation() & (col("kind") != "phone"),
            ~passes_validation() & (col("kind") != "card"),
        ),
        "gazetteer": _vote(
            _matches_by_kind(
                email=rf"(?i)\b{_any_of(EMAIL_TLDS)}$",
                card="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
                iban="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
                secret="^(?:AKIA|AIza|gh[pos]_|sk[_-]|xox[bp]-)",
                address=rf" {_any_of(STREET_TYPES)}\b",
                name=rf"^{_any_of(GIVEN_NAMES)}[ -]",
            ),
            _matches_by_kind(
                email=rf"(?i)^no-?reply|\.{_any_of(FILE_EXTENSIONS)}$",
                ip=r"^(?:0|10|127|192\.168)\.",
                name=rf"\b{_any_of(PLACE_AND_ORG_WORDS)}\b",
            ),
        ),
        "cue": _vote(
            _by_kind({kind: is_preceded_by(cues) for kind, cues in CUES.items()}),
            is_preceded_by(NEGATIVE_CUES),
        ),
        "edges": _vote(
            lit(False),
            before.rlike(r"[\p{L}\p{N}$€£]\z") | after.rlike(r"^[\p{L}\p{N}]"),
        ),
    }


def span_features() -> list[Column]:
    """Return span features that no labeler votes on. The classifier learns their weights from the votes."""
    value = col("value")
    return [
        length(value) >= 16,
        value.rlike("[ -]"),
        col("before").rlike("""[:=] ?["']?\\z"""),
        col("before").rlike(r"(?:^|\n|[.!?] )\z"),
    ]


def _by_kind(cases: Mapping[str, Column]) -> Column:
    return coalesce(*(when(col("kind") == kind, case) for kind, case in cases.items()))


def _matches_by_kind(**regex_by_kind: str) -> Column:
    return _by_kind(
        {kind: col("value").rlike(regex) for kind, regex in regex_by_kind.items()}
    )


def _vote(positive: Column, negative: Column) -> Column:
    return when(negative, -1).when(positive, 1).otherwise(0)


def _passes_luhn(reversed_digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reversed_digits, ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
