"""Synthetic training data for the secret tagger, for corpora without labelled secrets.

Corpus lines provide the non-secret context. Randomly generated credentials in common formats are
injected into some lines, and hard negatives (non-secret values that look similar) into others.
"""

from __future__ import annotations

import base64
import random
import re
import string
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    pmod,
    split,
    xxhash64,
)

from stockweave.llm.secret_scan import find_pattern_spans
from stockweave.llm.texts import annotate

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_MAX_LINE_LENGTH = 240
_EXAMPLES_PER_LINE = 2
# A long run of mixed letters and digits may be an unlabelled secret, so it must not be used as a negative example.
_POSSIBLE_SECRET_PATTERN = r"\b(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{20}"
_TRAILING_PUNCTUATION = re.compile(r"\W*$")

# Publicly documented prefixes of provider-issued API keys and tokens.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
    "AIza",
    "npm_",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "secret_key",
    "private_key",
    "credentials",
)
_NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "path",
    "version",
    "region",
    "timeout",
    "id",
    "class",
    "title",
    "mode",
    "colour",
    "email",
    "format",
    "request_id",
)
_NAME_QUALIFIERS = ("", "", "", "db_", "app_", "client_", "admin_", "service.", "x-")
_ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    "{name} = {}",
    '{name} = "{}"',
    "{name}: {}",
    "{name}: '{}'",
    '"{name}": "{}",',
    "export {name}='{}'",
    "--{name} {}",
    "the {name} is {}",
    "{name} => '{}'",
    "<{name}>{}</{name}>",
)
_CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://app:{}@db.example.com/main",
    "https://deploy:{}@git.example.org",
    "redis://default:{}@10.0.0.7:6379",
    "mysql://root:{}@localhost",
)


def generate_synthetic_examples(docs: DataFrame, max_lines: int = 4000) -> DataFrame:
    """Generate examples (``text``, ``spans``) from at most ``max_lines`` short lines of ``docs``, sampled by hash.

    Existing matches of the fixed patterns are also labelled as secrets, and lines with a long run of
    mixed letters and digits are excluded. The output is deterministic for a given corpus. If the
    corpus has no lines, the examples contain only the injected text.
    """
    # Downsample the documents first so that the final line selection stays small regardless of corpus size.
    downsample_factor = 1 + docs.count() // max(max_lines, 1)
    sampled_docs = docs.select(xxhash64("text").alias("seed"), "text").filter(
        pmod("seed", lit(downsample_factor)) == 0
    )
    lines = sampled_docs.select(
        "seed", explode(split("text", "\n")).alias("line")
    ).distinct()
    is_usable = (length("line") <= _MAX_LINE_LENGTH) & ~col("line").rlike(
        _POSSIBLE_SECRET_PATTERN
    )
    lines = lines.filter(is_usable).withColumn("seed", xxhash64("seed", "line"))
    empty_lines = docs.sparkSession.range(max_lines // 4).select("id", lit(""))
    seeded_lines = lines.orderBy("seed").limit(max_lines).union(empty_lines)

    def generate_line_examples(seed_and_line: str) -> list[dict]:
        rng = random.Random(seed_and_line)
        return [
            _generate_example(seed_and_line.partition("\n")[2], rng)
            for _ in range(_EXAMPLES_PER_LINE)
        ]

    examples = annotate(
        seeded_lines.select(concat_ws("\n", "seed", "line").alias("text")),
        lambda texts: [list(map(generate_line_examples, texts.strings.tolist()))],
        "examples array<struct<text: string, spans: array<struct<start: long, end: long>>>>",
    )
    return examples.select(inline("examples"))


def _generate_example(line: str, rng: random.Random) -> dict:
    words = line.split(" ")
    insert_at = rng.randint(0, len(words))
    separator = rng.choice("  \n")
    is_secret = rng.random() < 0.5
    template, value = (
        _generate_credential(rng)
        if is_secret
        else _generate_hard_negative(rng, rng.choice(words) or "none")
    )
    prefix, _, suffix = template.partition("{}")
    prefix = (" ".join(words[:insert_at]) + separator).lstrip() + prefix
    # Reuse the line's punctuation after the injected text, or the tagger would learn it as a negative signal.
    punctuation = rng.choice(
        (
            "",
            ".",
            ",",
            *[
                _TRAILING_PUNCTUATION.search(word)[0]
                for word in rng.choices(words, k=3)
            ],
        )
    )
    text = (
        prefix + value + suffix + punctuation + separator + " ".join(words[insert_at:])
    ).rstrip()

    start, end = len(prefix), len(prefix) + len(value)
    spans = [
        span[1:]
        for span in find_pattern_spans(text)
        if span[2] <= start or span[1] >= end
    ]
    if is_secret:
        spans.append((start, end))
    return {
        "text": text,
        "spans": [
            {"start": span_start, "end": span_end} for span_start, span_end in spans
        ],
    }


def _generate_credential(rng: random.Random) -> tuple[str, str]:
    """Return a template with a ``{}`` placeholder and a random secret to fill it."""

    def random_base64(min_bytes: int, max_bytes: int) -> str:
        return base64.b64encode(
            rng.randbytes(rng.randint(min_bytes, max_bytes))
        ).decode()

    if rng.random() < 0.06:
        pem_label = rng.choice(("", "RSA ", "EC ", "OPENSSH ")) + "PRIVATE KEY-----"
        body = [random_base64(48, 48) for _ in range(rng.randint(1, 4))] + [
            random_base64(6, 48)
        ]
        return f"-----BEGIN {pem_label}\n{{}}\n-----END {pem_label}", "\n".join(body)

    api_key = rng.choice(_KEY_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48)
    jwt = ".".join(
        prefix + _random_string(rng, _ALPHANUMERIC + "-_", 20, 60)
        for prefix in ("eyJ", "eyJ", "")
    )
    if rng.random() < 0.3:
        unprefixed_keys = (
            _random_string(rng, _ALPHANUMERIC, 32, 48),
            random_base64(30, 32),
            _random_string(rng, _HEX, 32, 64).upper(),
        )
        return rng.choice(("{}", "{}", '"{}"', "({})")), rng.choice(
            (api_key, api_key, api_key, jwt, *unprefixed_keys)
        )

    password = _random_string(rng, string.ascii_lowercase, 4, 10) + _random_string(
        rng, string.digits, 1, 4
    )
    symbol_password = rng.choice("!#$%&*@").join(
        _random_string(rng, _ALPHANUMERIC, 3, 7) for _ in range(rng.randint(2, 3))
    )
    values = (
        api_key,
        jwt,
        random_base64(12, 48),
        password,
        password.title(),
        symbol_password,
        _random_string(rng, _ALPHANUMERIC, 8, 44),
        _random_string(rng, _HEX, 16, 64),
        _random_string(rng, _HEX, 16, 64).upper(),
    )
    template = (
        rng.choice(_CREDENTIAL_TEMPLATES)
        if rng.random() < 0.25
        else _random_assignment(rng, _SECRET_NAMES)
    )
    return template, rng.choice(values)


def _generate_hard_negative(rng: random.Random, word: str) -> tuple[str, str]:
    """Return a template with a ``{}`` placeholder and a non-secret value to fill it."""

    def random_digits(min_length: int, max_length: int) -> str:
        return _random_string(rng, string.digits, min_length, max_length)

    names = [_random_string(rng, string.ascii_lowercase, 3, 9) for _ in range(4)]
    if rng.random() < 0.12:
        return (
            f"{rng.choice(_SECRET_NAMES)} {rng.choice(('', 'is ', 'of the '))}{{}}",
            word,
        )
    values = (
        word,
        names[0] + random_digits(0, 2),
        random_digits(1, 19),
        ".".join(random_digits(1, 3) for _ in range(rng.randint(2, 4))),
        f"+{random_digits(1, 2)} ({random_digits(3, 3)}) {random_digits(3, 3)}-{random_digits(4, 4)}",
        f"20{random_digits(2, 2)}-{random_digits(2, 2)}-{random_digits(2, 2)}T{random_digits(2, 2)}:{random_digits(2, 2)}:{random_digits(2, 2)}Z",
        str(uuid.UUID(int=rng.getrandbits(128))),
        f"{names[0]}{rng.choice(('', '.', '_'))}{random_digits(0, 5)}@{names[1]}{random_digits(0, 2)}.example.com",
        f"https://{names[0]}.example.com{rng.choice(('', ':8080'))}/{names[1]}/{random_digits(1, 6)}?page={random_digits(1, 2)}",
        "/" + "/".join(names) + ".txt",
        names[0] + "".join(name.title() for name in names[1:]),
        rng.choice((str.upper, str.lower))(rng.choice("_-").join(names)),
    )
    return (
        _random_assignment(rng, _NON_SECRET_NAMES) if rng.random() < 0.5 else "{}"
    ), rng.choice(values)


def _random_assignment(rng: random.Random, names: tuple[str, ...]) -> str:
    name = rng.choice(_NAME_QUALIFIERS) + rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice((name, name, name.upper(), name.title()))
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
