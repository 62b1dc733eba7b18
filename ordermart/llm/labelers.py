"""Find candidate PII spans in text and vote on them with pattern, gazetteer and context labeling functions."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1
LABELERS = ("pattern", "gazetteer", "context")
CONTEXT_CHARACTERS, CONTEXT_WORDS = 40, 3

# Gazetteers: common given names in English, German, French and Spanish; words that mark a capitalised
# phrase as a non-person entity; major email providers; street types; and well-known API key prefixes.
GIVEN_NAMES = frozenset(
    "alice ana andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel david elizabeth "
    "emily emma francisco françois hans isabel jacques james jane javier jean jennifer john josé joseph juan julia "
    "jürgen klaus laura linda lucía luis manuel maria marie maría mary michael michel monika nathalie nicolas "
    "patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang".split()
)
NON_PERSON_WORDS = frozenset(
    "airport avenue bank center church college company foundation group hospital hotel inc institute license ltd "
    "museum park prize public road school square station street university".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo".split()
)
STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|Way"
API_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
WELL_KNOWN_IPS = frozenset(
    ["0.0.0.0", "1.1.1.1", "8.8.8.8", "127.0.0.1", "255.255.255.0", "255.255.255.255"]
)
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = frozenset(
    "build checksum commit digest hash invoice isbn md model order part price release revision section serial sha "
    "sku total tracking version".split()
)
CARD_CUES = "amex card carte credit debit karte mastercard tarjeta visa"
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

WORD = re.compile(r"[^\W\d_]+")


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_loopback and len(value) > 6
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _extract_words(value: str) -> list[str]:
    return WORD.findall(value.lower())


def _binary_vote(condition: object) -> int:
    return YES if condition else NO


def _vote_or_abstain(positive: object, negative: object = False) -> int:
    return NO if negative else YES if positive else ABSTAIN


def _vote_email_gazetteer(value: str) -> int:
    return _vote_or_abstain(
        MAIL_PROVIDERS.intersection(_extract_words(value)[1:]),
        value.lower().startswith(("noreply", "no-reply")),
    )


def _vote_card_pattern(value: str) -> int:
    return _binary_vote(
        13 <= len(_extract_digits(value)) <= 19 and passes_luhn(_extract_digits(value))
    )


def _vote_card_issuer(value: str) -> int:
    return _binary_vote(re.match("4|5[1-5]|2[2-7]|3[04-9]|6[0245]", value))


def _vote_country_code(value: str) -> int:
    return _vote_or_abstain(
        re.match(r"\+(?:1|3[349]|4[149]|5[25]|61|8[16]|91)", value), value[1] == "0"
    )


class PiiDetector(NamedTuple):
    """Matching and voting rules for one format of a PII type.

    Candidates come from the capture group of `regex` in texts that match `trigger`. If `certain` returns true,
    the candidate is PII regardless of the votes. `cues` lists the preceding words that indicate PII.
    """

    kind: str
    trigger: str
    regex: str
    pattern: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: str
    certain: Callable[[str], bool] | None = None


# Every regex is written to run in linear time: a character run is either matched only from its start or consumed whole.
PII_DETECTORS = (
    PiiDetector(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        lambda value: _binary_vote(value.rpartition(".")[2].isalpha()),
        _vote_email_gazetteer,
        "contact correo courriel email mail mailto reach write",
        certain=bool,
    ),
    PiiDetector(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})",
        lambda value: _binary_vote(_is_ipv4(value)),
        lambda value: _vote_or_abstain(False, value in WELL_KNOWN_IPS),
        "address client host ip login server",
        certain=_is_ipv4,
    ),
    PiiDetector(
        "card",
        "(?:[0-9][ -]?){13}",
        "([0-9](?:[ -]?[0-9]){12,}+)",
        _vote_card_pattern,
        _vote_card_issuer,
        CARD_CUES,
        certain=lambda value: len(_extract_digits(value)) >= 16
        and _vote_card_pattern(value) == YES,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: _binary_vote(8 <= len(_extract_digits(value)) <= 15),
        _vote_country_code,
        PHONE_CUES,
        certain=lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
    # Card and phone numbers adjacent to another number, such as an expiry date, which breaks the patterns above.
    PiiDetector(
        "card",
        "(?:[0-9][ -]?){16}",
        r"(?<![0-9])(?=([0-9]{15,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))(?:(?<=[0-9][ -])|(?=\1[ -][0-9]))",
        _vote_card_pattern,
        _vote_card_issuer,
        CARD_CUES,
    ),
    PiiDetector(
        "phone",
        r"\+(?:[0-9][ ().-]*){16}",
        r"(\+(?=(?:[0-9][ ().-]*+){16})(?:[0-9][ ().-]{0,2}){9}[0-9]++)",
        lambda value: _binary_vote(len(_extract_digits(value)) <= 15),
        _vote_country_code,
        PHONE_CUES,
    ),
    PiiDetector(
        "email",
        r"(?i)[\[({]at[\])}]| dot ",
        r"(?i)(?<![\w.+-])([\w.+-]++(?: ?[\[({]at[\])}] ?| at (?=[\w-]++ dot ))[\w-]++"
        r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]++)++)",
        lambda value: _binary_vote(
            re.search(r"(?i)\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$", value)
        ),
        _vote_email_gazetteer,
        "contact correo courriel email mail reach write",
    ),
    PiiDetector(
        "ip",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        lambda value: _binary_vote(_is_ipv6(value)),
        lambda value: _vote_or_abstain(re.match("(?i)2[0-9a-f]{3}:|fe80:", value)),
        "address client host ip ipv login server",
    ),
    PiiDetector(
        "phone",
        "[0-9]{2}[ .)/-]+[0-9]{2}",
        r"(?<![\w+.(/-])(?<![0-9)] )((?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+)(?!\w)",
        lambda value: _vote_or_abstain(
            re.fullmatch(
                r"\(?[2-9]\d\d(?:\) ?|[.-])\d{3}[.-]\d{4}|\(?0[1-9].{9,}", value
            ),
            len(_extract_digits(value)) < 7,
        ),
        lambda value: _vote_or_abstain(
            False,
            re.fullmatch(r"(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d", value),
        ),
        PHONE_CUES,
    ),
    PiiDetector(
        "national_id",
        "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        lambda value: _binary_vote(value[4:6] != "00" and value[7:] != "0000"),
        lambda value: _binary_vote(not value.startswith(("000", "666", "9"))),
        "security social ssn",
    ),
    PiiDetector(
        "account",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        lambda value: _binary_vote(_is_iban(value)),
        lambda value: _vote_or_abstain(
            value.startswith(
                ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "NL")
            )
        ),
        "account bank compte cuenta iban konto transfer",
    ),
    PiiDetector(
        "secret",
        "[:=]",
        r"""[:=] ?["']?([^\s"',;:=]{6,}+)""",
        lambda value: _vote_or_abstain(
            False, value.isalpha() or value.startswith("//")
        ),
        lambda value: _vote_or_abstain(
            value.startswith(API_KEY_PREFIXES),
            re.match(r"(?i)[$<{*]|xxx|example|changeme", value),
        ),
        "apikey key passwd password passwort pwd secret token",
    ),
    PiiDetector(
        "secret",
        "[0-9_-]|[A-Z]{20}",
        r"(?<![\w-])(?=[A-Za-z]*+[0-9_-]|[A-Z]{20}\b)([A-Za-z0-9_-]{20,}+)(?!\w)",
        lambda value: _vote_or_abstain(False, len(set(value)) < 8),
        lambda value: _vote_or_abstain(value.startswith(API_KEY_PREFIXES)),
        "apikey bearer key password secret token",
    ),
    PiiDetector(
        "address",
        f"[0-9] .{{1,60}} (?:{STREET_TYPES})",
        rf"\b([0-9]{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}(?:{STREET_TYPES}))\b",
        lambda value: _binary_vote(value[0] != "0"),
        lambda value: _vote_or_abstain(value.endswith(("Avenue", "Road", "Street"))),
        "address at deliver lives ship",
    ),
    PiiDetector(
        "birth_date",
        "[0-9][./-][0-9]{1,2}[./-][0-9]",
        r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        lambda value: _vote_or_abstain(
            False, not re.search(r"\b(?:19|20)\d\d\b", value)
        ),
        lambda value: _vote_or_abstain(False, value in ("1900-01-01", "1970-01-01")),
        "birth birthday born dob geboren nacida nacido né née",
    ),
    PiiDetector(
        "person",
        r"[A-Z][a-zß-ÿ]+ [A-ZÀ-Þ][a-zß-ÿ]|(?:Dr|Mrs?|Ms|Sra?)\. [A-ZÀ-Þ]",
        r"\b(?:(?:Dear|Dr|Frau|Herr|Madame|Monsieur|Mrs?|Ms|Sra?)\.? |(?=\w++ [A-ZÀ-Þ][a-zß-ÿ]))"
        r"([A-ZÀ-Þ][a-zß-ÿ]++(?: [A-ZÀ-Þ][a-zß-ÿ]++)*+)",
        lambda value: _vote_or_abstain(
            False, not len(set(value.split())) == len(value.split()) <= 4
        ),
        lambda value: _vote_or_abstain(
            GIVEN_NAMES.intersection(_extract_words(value)[:-1]),
            NON_PERSON_WORDS.intersection(_extract_words(value)),
        ),
        "dear dr frau herr madame monsieur mr mrs ms name signed sr sra",
    ),
)
PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in PII_DETECTORS))


class Candidate(NamedTuple):
    """A candidate PII span with code point offsets, a vote from each of `LABELERS`, and span and context features."""

    kind: str
    start: int
    end: int
    certain: bool
    votes: tuple[int, int, int]
    features: list[str]


def _word_shape(value: str) -> str:
    return re.sub(
        r"(.)\1{4,}", r"\1\1\1\1+", re.sub("[0-9]", "9", WORD.sub("a", value))
    )


def find_candidates(detector: PiiDetector, text: str) -> Iterator[Candidate]:
    """Yield the detector's leftmost non-overlapping matches with their votes and features."""
    cues = frozenset(detector.cues.split())
    for match in re.finditer(detector.regex, text):
        if not match.lastindex:
            continue
        value, (start, end) = match[1], match.span(1)
        preceding_words = _extract_words(
            text[max(start - CONTEXT_CHARACTERS, 0) : start]
        )[-CONTEXT_WORDS:]
        nearest_cue = next(
            (
                word
                for word in reversed(preceding_words)
                if word in cues or word in NON_PII_CUES
            ),
            None,
        )
        votes = (
            detector.pattern(value),
            detector.gazetteer(value),
            _binary_vote(nearest_cue in cues) if nearest_cue else ABSTAIN,
        )
        vote_features = [
            f"{labeler} {vote}"
            for labeler, vote in zip(LABELERS, votes, strict=True)
            if vote
        ]
        span_features = [
            f"shape {_word_shape(value)}",
            f"length {len(value).bit_length()}",
            *(f"before {word}" for word in preceding_words),
            *(
                f"after {word}"
                for word in _extract_words(text[end : end + CONTEXT_CHARACTERS])[:1]
            ),
        ]
        features = vote_features + [
            f"{detector.kind} {feature}" for feature in span_features + vote_features
        ]
        yield Candidate(
            detector.kind,
            start,
            end,
            bool(detector.certain and detector.certain(value)),
            votes,
            features,
        )
