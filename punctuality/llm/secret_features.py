"""Feature extraction for classifying secret candidates as true or false positives."""

import math
import re
import string
from collections import Counter
from itertools import pairwise, product

MIN_WORD, MAX_WORD = 3, 12
ALPHANUMERIC = string.ascii_letters + string.digits

# Published formats of common access tokens, as (prefix, suffix alphabet, suffix length).
TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AIza", ALPHANUMERIC + "-_", 35),
    ("ghp_", ALPHANUMERIC, 36),
    ("glpat-", ALPHANUMERIC + "-_", 20),
    ("sk-", ALPHANUMERIC, 48),
    ("sk_live_", ALPHANUMERIC, 24),
    ("xoxb-", ALPHANUMERIC + "-", 50),
)

# Context keywords that typically appear near credentials and near harmless identifiers, respectively.
SECRET_KEYWORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key login pass passphrase passwd password "
    "private pwd secret signing token".split()
)
NON_SECRET_KEYWORDS = frozenset(
    "build checksum class commit digest etag file fingerprint hash href id image import integrity md path public "
    "revision sha src trace uuid version".split()
)
# Path keywords that indicate config files and sample or generated files, respectively.
CONFIG_PATH_KEYWORDS = frozenset(
    "conf config credentials deploy env prod production properties secrets settings".split()
)
SAMPLE_PATH_KEYWORDS = frozenset(
    "changelog doc docs example examples fixtures lock readme sample test tests vendor".split()
)

_CHAR_CLASSES = "aA0-"
_CHAR_CLASS_TABLE = str.maketrans(ALPHANUMERIC, "a" * 26 + "A" * 26 + "0" * 10)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTEXT_WORDS = 4


def extract_features(
    candidate: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Return a candidate's length, entropy, format, character transition, dictionary, path and context features."""
    length = len(candidate)
    char_classes = re.sub("[^aA0]", "-", candidate.translate(_CHAR_CLASS_TABLE))
    transitions = Counter(pairwise(char_classes))
    entropy = -sum(
        count / length * math.log2(count / length)
        for count in Counter(candidate).values()
    )
    left_words = _words(before)[-_CONTEXT_WORDS:]
    right_words = _words(after)[:_CONTEXT_WORDS]
    path_words = _words(path)
    return [
        length,
        entropy,
        any(
            candidate.startswith(prefix) and length == len(prefix) + suffix_len
            for prefix, _, suffix_len in TOKEN_FORMATS
        ),
        *(transitions[pair] / length for pair in product(_CHAR_CLASSES, repeat=2)),
        sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(candidate)) / length,
        dictionary_coverage(candidate, dictionary),
        *(
            len(keywords.intersection(path_words))
            for keywords in (CONFIG_PATH_KEYWORDS, SAMPLE_PATH_KEYWORDS)
        ),
        *(
            _keyword_proximity(context, keywords)
            for context in (left_words[::-1], right_words)
            for keywords in (SECRET_KEYWORDS, NON_SECRET_KEYWORDS)
        ),
        before.rstrip("\"' ").endswith((":", "=")),
        after.startswith("@"),
    ]


def dictionary_coverage(candidate: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by dictionary words, ignoring case."""
    lowered = candidate.lower()
    covered_chars = covered_end = 0
    for start in range(len(lowered)):
        for end in range(
            min(start + MAX_WORD, len(lowered)),
            max(start + MIN_WORD - 1, covered_end),
            -1,
        ):
            if lowered[start:end] in dictionary:
                covered_chars += end - max(start, covered_end)
                covered_end = end
                break
    return covered_chars / len(lowered)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )
