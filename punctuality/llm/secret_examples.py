"""Generate synthetic labelled findings to bootstrap the secret classifier on an unlabelled corpus.

Random strings in credential formats, and hard negatives such as digests, identifiers and placeholders, are inserted
into passages sampled from the corpus. None of the generated values is a real credential.
"""

import base64
import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.documents import document_text
from punctuality.llm.secret_features import ALPHANUMERIC, TOKEN_FORMATS

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

# Words common in identifiers and placeholders, which may be missing from a dictionary built from prose.
CODE_WORDS = (
    "abstract access account api buffer builder change client config connection context default dummy environment "
    "example factory file get handler here insert key manager password placeholder provider replace request response "
    "sample secret server service set string test token user value with your"
).split()

_HEX = string.digits + "abcdef"
_SECRET_NAMES = "access_key api_key apiKey auth_token client_secret password private_key secret token".split()
_NON_SECRET_NAMES = "build_id checksum commit digest etag hash integrity md5 request_id revision sha256 uuid".split()
_ASSIGNMENT_TEMPLATES = (
    ('{} = "', '"'),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{}='", "'"),
    ("{} ", ""),
)
_SECRET_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/secrets.properties",
    "src/settings.py",
    "docs/setup.md",
)
_NON_SECRET_PATHS = (
    "README.md",
    "docs/example.md",
    "package-lock.json",
    "tests/fixtures.py",
    "config/build.yml",
)
_PASSAGE_LENGTH = 400


def generate_synthetic_findings(
    documents: DataFrame, path_col: str = "source", passages: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate one secret and one hard negative for each of ``passages`` passages, sampled from the documents by hash.

    Passages are reused if the sample is smaller than requested. A corpus with no text gives findings with no
    surrounding passage.
    """
    text = document_text()
    text_hash = F.xxhash64(F.lit(seed), text)
    passage = F.substring(
        text,
        F.pmod(text_hash, F.greatest(F.length(text) - _PASSAGE_LENGTH, F.lit(1))).cast(
            "int"
        )
        + 1,
        _PASSAGE_LENGTH,
    )
    passages_df = documents.select(
        text_hash.alias("draw"),
        passage.alias("passage"),
        document_text(path_col).alias("path"),
    )
    # Downsample before the sort and limit so that each task does not send a full-size sample of its own.
    sampled_df = passages_df.filter(
        F.pmod(F.xxhash64("draw"), F.lit(documents.count() // passages + 1)) == 0
    ).distinct()
    samples = sampled_df.orderBy(*passages_df.columns).limit(passages).collect() or [
        (0, "", "")
    ]
    rng = random.Random(seed)
    rows = [
        row
        for i in range(passages)
        for row in _generate_finding_pair(rng, *samples[i % len(samples)][1:])
    ]
    return documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), FINDING_SCHEMA
    )


def _generate_finding_pair(
    rng: random.Random, passage: str, path: str
) -> Iterator[dict]:
    words = passage.split(" ")
    for is_secret in (True, False):
        candidate, before, after = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng, words)
        )
        insert_idx = rng.randint(0, len(words))
        yield {
            "candidate": candidate,
            "before": " ".join([*words[:insert_idx], before]),
            "after": " ".join([after, *words[insert_idx:]]),
            "path": (
                rng.choice(_SECRET_PATHS if is_secret else _NON_SECRET_PATHS)
                if rng.random() < 0.25
                else path
            ),
            "is_secret": is_secret,
        }


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    secret_context = _generate_assignment(rng, _SECRET_NAMES)
    prefix, alphabet, length = rng.choice(TOKEN_FORMATS)
    return rng.choice(
        [
            (prefix + _random_string(rng, alphabet, length), "", ""),
            (prefix + _random_string(rng, alphabet, length), *secret_context),
            (_random_hex_digest(rng), *secret_context),
            (
                _random_string(
                    rng, rng.choice([_HEX, ALPHANUMERIC.lower()]), rng.randint(10, 30)
                ),
                *secret_context,
            ),
            (
                _random_string(rng, ALPHANUMERIC, rng.randint(20, 64)),
                *rng.choice([secret_context, ("", "")]),
            ),
            (
                _random_string(rng, ALPHANUMERIC + "!#$%&*", rng.randint(8, 20)),
                *secret_context,
            ),
            (
                base64.b64encode(
                    rng.randbytes(rng.choice([24, 30, 32, 64, 300]))
                ).decode(),
                *secret_context,
            ),
            (
                _random_string(rng, ALPHANUMERIC, rng.randint(8, 24)),
                "postgres://app:",
                "@db.example.com/app",
            ),
        ]
    )


def _generate_hard_negative(
    rng: random.Random, passage_words: list[str]
) -> tuple[str, str, str]:
    non_secret_context = _generate_assignment(rng, _NON_SECRET_NAMES)
    secret_context = _generate_assignment(rng, _SECRET_NAMES)
    prose_words = [
        word for word in passage_words if word.isascii() and word.isalpha()
    ] or CODE_WORDS
    concatenated_words = "".join(rng.choices(prose_words, k=20))[: rng.randint(20, 40)]
    code_words = rng.choices(CODE_WORDS, k=rng.randint(2, 6))
    identifier = "".join(map(str.capitalize, code_words)) + rng.choice(["", "2", "V1"])
    apply_case = rng.choice([str.lower, str.lower, str.upper, str.capitalize])
    return rng.choice(
        [
            (apply_case(concatenated_words), "", ""),
            (
                apply_case(
                    rng.choice("-_/").join(
                        rng.choices(prose_words, k=rng.randint(4, 8))
                    )
                ),
                "",
                "",
            ),
            (identifier, *rng.choice([secret_context, ("", "")])),
            (
                rng.choice(["{}", "<{}>", "${{{}}}"]).format(
                    apply_case(rng.choice("-_.").join(code_words))
                ),
                *secret_context,
            ),
            (
                rng.choice(["x", "X", "0", "*", "1234567890", "abcdefgh"])
                * rng.randint(8, 12),
                *secret_context,
            ),
            (_random_hex_digest(rng), *rng.choice([non_secret_context, ("", "")])),
            (
                str(uuid.UUID(bytes=rng.randbytes(16))),
                *rng.choice([non_secret_context, ("", "")]),
            ),
            (_random_string(rng, string.digits, rng.randint(20, 30)), "", ""),
            (
                base64.b64encode(rng.randbytes(rng.choice([32, 64]))).decode(),
                *non_secret_context,
            ),
        ]
    )


def _generate_assignment(rng: random.Random, names: list[str]) -> tuple[str, str]:
    before, after = rng.choice(_ASSIGNMENT_TEMPLATES)
    return before.format(rng.choice([str, str.upper])(rng.choice(names))), after


def _random_hex_digest(rng: random.Random) -> str:
    return _random_string(
        rng, rng.choice([_HEX, _HEX, _HEX.upper()]), rng.choice([32, 40, 64])
    )


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
