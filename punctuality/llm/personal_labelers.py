"""Candidate extraction and labeling functions for personal data (PII) detection.

A labeler (labeling function) is a cheap, noisy heuristic that votes ``YES`` or ``NO`` on a candidate, or abstains.
Labeler accuracies are not hard-coded; they are estimated from labeler agreement across the corpus.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

YES, ABSTAIN, NO = 1, 0, -1


class CandidatePattern(NamedTuple):
    """A regex that matches candidates of one kind, leftmost first and without overlap (except for names).

    ``guard`` is a regex prefix that avoids retrying inside a failed match, keeping the search linear on long runs.
    """

    kind: str
    pattern: str
    guard: str = ""


class Candidate(NamedTuple):
    """A candidate span: its code point offsets, text, context words and whether it matched a standard pattern."""

    kind: str
    start: int
    end: int
    text: str
    standard: bool
    before: list[str]
    after: list[str]


_LOCAL_PART = "[A-Za-z0-9._%+-]"
STANDARD_PATTERNS = (
    CandidatePattern(
        "email",
        rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        rf"(?:\G|(?<!{_LOCAL_PART}))",
    ),
    CandidatePattern("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "(?<![0-9])"),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])+"),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)
LOOSE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"{_LOCAL_PART}+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+",
        f"(?<!{_LOCAL_PART})",
    ),
    CandidatePattern(
        "phone", r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
    ),
    CandidatePattern("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    CandidatePattern(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidatePattern("address", r"\b[0-9]{1,5}(?: [A-Z][a-z]+){2,3}\b"),
    CandidatePattern("name", r"\b[A-Z][a-z]{2,} [A-Z][a-z]{2,}\b"),
)
STANDARD_KINDS = tuple(spec.kind for spec in STANDARD_PATTERNS)
KINDS = tuple(dict.fromkeys(spec.kind for spec in STANDARD_PATTERNS + LOOSE_PATTERNS))

# Gazetteers: common given names, street and organisation suffixes, role-based mailboxes and email providers.
GIVEN_NAMES = frozenset(
    "ahmed alice ana anna antonio barbara bob carlos carmen charles claire daniel david elizabeth emma fatima hans "
    "james jane jean jennifer john jose joseph juan julia karen laura linda lucia luis maria marie mary michael "
    "mohammed olga patricia paul peter pierre priya richard robert sarah sophie susan thomas ursula wei william".split()
)
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square street way".split()
)
ORGANISATION_WORDS = frozenset(
    "airlines airport bank company foundation general group inc institute license ltd public software "
    "university".split()
)
ROLE_MAILBOXES = frozenset(
    "abuse admin git info noreply office postmaster sales support webmaster".split()
)
MAIL_PROVIDERS = frozenset("gmail gmx hotmail icloud mail outlook proton yahoo".split())
# Prefixes of the major card networks and of private or reserved IP ranges.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
PRIVATE_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

# Context keywords: positive ones suggest a given kind; negative ones suggest a non-personal number or name.
POSITIVE_CONTEXT_WORDS = {
    "email": frozenset("contact email mail mailto reach write".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset("amex card credit debit mastercard visa".split()),
    "phone": frozenset("call cell fax mobile phone tel telephone".split()),
    "ssn": frozenset("security social ssn taxpayer".split()),
    "iban": frozenset("account bank iban transfer".split()),
    "address": frozenset("address deliver home lives resides ship".split()),
    "name": frozenset(
        "dear dr mr mrs ms name patient prof regards signed sincerely".split()
    ),
}
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn model order part product serial sku tracking version".split()
)

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, list[Candidate]]]:
    """Yield the row index and candidates of each text with at least one match.

    A loose match is dropped if a valid standard match of the same kind ends at the same offset.
    """
    specs = STANDARD_PATTERNS + LOOSE_PATTERNS
    patterns = [regex.compile(spec.guard + spec.pattern) for spec in specs]
    pattern_ids_by_row: dict[int, list[int]] = {}
    for pattern_id, spec in enumerate(specs):
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, spec.pattern)
        ).to_pylist():
            pattern_ids_by_row.setdefault(row_idx, []).append(pattern_id)
    for row_idx, pattern_ids in pattern_ids_by_row.items():
        text = texts[row_idx].as_py()
        candidates, certain_ends = [], set()
        for pattern_id in pattern_ids:
            for match in patterns[pattern_id].finditer(
                text, overlapped=specs[pattern_id].kind == "name"
            ):
                candidate = _build_candidate(
                    text,
                    specs[pattern_id].kind,
                    *match.span(),
                    pattern_id < len(STANDARD_PATTERNS),
                )
                if is_certain(candidate):
                    certain_ends.add((candidate.kind, candidate.end))
                if (
                    candidate.standard
                    or (candidate.kind, candidate.end) not in certain_ends
                ):
                    candidates.append(candidate)
        yield row_idx, candidates


def is_certain(candidate: Candidate) -> bool:
    """Return whether a candidate matches a standard pattern and passes validation, which overrides all votes."""
    return candidate.standard and validity(candidate) == YES


def validity(candidate: Candidate) -> int:
    """Vote based on checksum and range validation."""
    digits = _extract_digits(candidate.text)
    match candidate.kind:
        case "email":
            return YES
        case "ip":
            octets = [octet.lstrip("0").zfill(3) for octet in candidate.text.split(".")]
            return _vote(
                all(len(octet) == 3 and octet <= "255" for octet in octets), True
            )
        case "card":
            return (
                _vote(16 <= len(digits) <= 19, len(digits) != 15)
                if _passes_luhn(digits)
                else NO
            )
        case "phone":
            return (
                _vote(8 <= len(digits) <= 15, True) if candidate.standard else ABSTAIN
            )
        case "ssn":
            return _vote(
                False,
                digits.startswith(("000", "666", "9"))
                or digits[3:5] == "00"
                or digits[5:] == "0000",
            )
        case "iban":
            iban = candidate.text.replace(" ", "")
            return _vote(
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1,
                True,
            )
    return ABSTAIN


def layout(candidate: Candidate) -> int:
    """Vote based on stricter patterns that match each kind's conventional format."""
    strict_patterns = {
        "email": r"[A-Za-z]+[._][A-Za-z0-9]+\b.*",
        "card": r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
        "phone": r"(\+\d+ )?(\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}",
        "ssn": r".*",
    }
    if candidate.kind == "name":
        return _vote(False, len(set(candidate.text.split())) == 1)
    return _vote(
        candidate.kind in strict_patterns
        and re.fullmatch(strict_patterns[candidate.kind], candidate.text),
        False,
    )


def gazetteer(candidate: Candidate) -> int:
    """Vote based on known words and prefixes. Capitalisation alone is not enough to identify a name or address."""
    words = re.findall("[a-z]+", candidate.text.lower())
    match candidate.kind:
        case "email":
            return (
                NO
                if ROLE_MAILBOXES.intersection(words[:1])
                else _vote(MAIL_PROVIDERS.intersection(words), False)
            )
        case "ip":
            return _vote(False, candidate.text.startswith(PRIVATE_NETWORKS))
        case "card":
            return _vote(
                False,
                len(_extract_digits(candidate.text)) < 13
                or not candidate.text.startswith(CARD_PREFIXES),
            )
        case "address":
            return _vote(STREET_WORDS.intersection(words[1:]), True)
        case "name":
            return _vote(
                words[0] in GIVEN_NAMES and ORGANISATION_WORDS.isdisjoint(words),
                context(candidate) != YES,
            )
    return ABSTAIN


def context(candidate: Candidate) -> int:
    """Vote based on the nearest context keyword before the candidate."""
    for word in reversed(candidate.before):
        if vote := _vote(
            word in POSITIVE_CONTEXT_WORDS[candidate.kind],
            word in NEGATIVE_CONTEXT_WORDS,
        ):
            return vote
    return ABSTAIN


LABELERS: tuple[Callable[[Candidate], int], ...] = (
    validity,
    layout,
    gazetteer,
    context,
)


def _build_candidate(
    text: str, kind: str, start: int, end: int, is_standard: bool
) -> Candidate:
    before = re.findall(
        r"[^\W\d]+", text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )[-_CONTEXT_WORDS:]
    after = re.findall(r"[^\W\d]+", text[end : end + _CONTEXT_CHARACTERS].lower())[
        :_CONTEXT_WORDS
    ]
    return Candidate(kind, start, end, text[start:end], is_standard, before, after)


def _vote(is_positive: object, is_negative: object) -> int:
    return YES if is_positive else NO if is_negative else ABSTAIN


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
