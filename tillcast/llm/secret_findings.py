"""Generate labelled findings to bootstrap a secret detection model for a corpus with no reviewed findings.

A finding consists of a ``candidate``, the context ``before`` and ``after`` it, and a ``secret`` label. Findings are
derived from a bounded sample of the corpus in two ways. Real candidates are labelled only when unambiguous: positive
if a rule other than the hex rule matches, and negative if they are a plain word or number. Synthetic keys and hard
negatives are also inserted into sampled sentences so that the model generalises beyond the rules. The corpus itself
is not modified. Manually reviewed findings can be unioned with the result or used instead.
"""

import math
import random
import re
import string
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillcast.joins import create_literal_df
from tillcast.llm.secret_candidates import find_candidates, find_rule_spans
from tillcast.llm.secret_model import AFTER, BEFORE
from tillcast.llm.tasks import Batches, map_batches
from tillcast.llm.texts import Texts

Finding = tuple[str, str, str, bool]

_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "candidate": pa.string(),
        "after": pa.string(),
        "secret": pa.bool_(),
    }
)

# The alphabets and prefixes of common key formats.
_BASE62 = string.ascii_letters + string.digits
_ALPHABETS = (
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
    string.ascii_uppercase + string.digits,
    _BASE62.lower(),
)
_PREFIXES = (
    "",
    "",
    "",
    "",
    "AIza",
    "AKIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Cue words that precede secret and benign values, and the separators between a cue and its value.
_SECRET_CUES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "key",
    "auth",
    "Bearer",
)
_BENIGN_CUES = (
    "commit",
    "checksum",
    "sha256",
    "id",
    "order",
    "version",
    "file",
    "name",
    "see",
    "user",
)
_SEPARATORS = (" ", " is ", ": ", "=", " = ", ' = "', '": "', "='")


def generate_seed_findings(
    docs: DataFrame, count: int = 6_000, sampled_documents: int = 2_000, seed: int = 0
) -> DataFrame:
    """Return about ``count`` synthetic findings and up to as many real ones from about ``sampled_documents`` texts."""
    num_docs = docs.count()
    hashed_df = docs.select(xxhash64(lit(seed), "doc_id", "text").alias("draw"), "text")
    sample_df = hashed_df.filter(
        pmod("draw", lit(max(num_docs, 1))) < sampled_documents
    )
    # Add an empty text to cover candidates with no context and to allow training on an empty corpus.
    empty_text_df = create_literal_df(
        docs.sparkSession, [(seed, "")], "draw long, text string"
    )
    generate_findings = partial(
        _generate_labelled_findings,
        per_text=math.ceil(count / (min(num_docs, sampled_documents) + 1)),
    )
    return map_batches(
        sample_df.union(empty_text_df),
        generate_findings,
        "before string, candidate string, after string, secret boolean",
    )


def _generate_labelled_findings(batches: Batches, per_text: int) -> Batches:
    for batch in batches:
        findings = []
        for row_seed, data in zip(batch["draw"].to_pylist(), Texts.of(batch["text"])):
            rng = random.Random(row_seed)
            real_findings = list(_extract_real_findings(data))
            findings += rng.sample(real_findings, min(per_text, len(real_findings)))
            findings += _generate_synthetic_findings(
                data.decode(errors="replace"), per_text, rng
            )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_SCHEMA.names, finding)) for finding in findings], _SCHEMA
        )


def _extract_real_findings(data: bytes) -> Iterator[Finding]:
    spans = find_candidates(Texts.of(pa.array([data])))
    for start, end in zip(spans.starts.tolist(), spans.ends.tolist()):
        parts = (
            data[max(0, start - BEFORE) : start],
            data[start:end],
            data[end : end + AFTER],
        )
        before, candidate, after = (part.decode(errors="ignore") for part in parts)
        if any(
            rule != "hex" and match_end > len(before)
            for rule, _, match_end in find_rule_spans(before + candidate)
        ):
            yield before, candidate, after, True
        elif re.fullmatch(r"[A-Z]?[a-z]+|[A-Z]+|[0-9+/-]+", candidate):
            yield before, candidate, after, False


def _generate_synthetic_findings(
    text: str, count: int, rng: random.Random
) -> Iterator[Finding]:
    for _ in range(count):
        offset = text.find(" ", rng.randint(0, len(text))) + 1
        before = text[max(0, offset - BEFORE) : offset]
        after = text[offset : offset + AFTER]
        words = re.findall("[A-Za-z]{2,12}", text[offset : offset + 400]) or list(
            _BENIGN_CUES
        )
        is_secret = rng.random() < 0.4
        candidate, cues = (
            _random_secret(words, rng)
            if is_secret
            else _random_hard_negative(words, rng)
        )
        separator = rng.choice(_SEPARATORS) if cues else ""
        cue = (
            rng.choice((str.lower, str.upper, str.title))(rng.choice(cues))
            if cues
            else ""
        )
        suffix = (
            separator[-1]
            if separator.endswith(("'", '"'))
            else rng.choice(("", "", "", ".", ","))
        )
        yield before + cue + separator, candidate, f"{suffix} {after}".rstrip(), is_secret


def _random_text(
    alphabet: str, min_length: int, max_length: int, rng: random.Random
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_secret(words: list[str], rng: random.Random) -> tuple[str, tuple[str, ...]]:
    """Return a random secret and its possible cues. A long random key counts as a secret even without a cue."""
    if rng.random() < 0.6:
        key = rng.choice(_PREFIXES) + _random_text(rng.choice(_ALPHABETS), 20, 64, rng)
        return key, rng.choice(((), _SECRET_CUES))
    password = rng.choice(
        (
            _random_text(_BASE62, 8, 16, rng),
            _random_numbered_name(words, rng),
            _random_hex_digest(rng),
        )
    )
    return password, _SECRET_CUES


def _random_hard_negative(
    words: list[str], rng: random.Random
) -> tuple[str, tuple[str, ...]]:
    """Return a random benign string and its possible cues. A plain word is benign even after a secret cue."""
    parts = rng.choices(words, k=rng.randint(3, 6))
    if rng.random() < 0.2:
        word = rng.choice((str.lower, str.lower, str.upper, str.capitalize))(
            "".join(parts)
        )
        return word, rng.choice(((), _SECRET_CUES))
    date = f"{rng.randint(1990, 2040)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    candidates = (
        rng.choice((str.lower, str.upper))(rng.choice("_-/").join(parts)),
        "".join(part.capitalize() for part in parts),
        rng.choice(
            (date, f"{date}T{rng.randint(0, 23):02}", f"/{parts[0]}/{date}/{parts[1]}")
        ),
        _random_text(string.digits, 8, 20, rng),
        "-".join(_random_text(string.digits, 3, 4, rng) for _ in parts[1:]),
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        _random_numbered_name(words, rng),
        _random_hex_digest(rng),
    )
    return rng.choice(candidates), rng.choice(((), _BENIGN_CUES))


def _random_numbered_name(words: list[str], rng: random.Random) -> str:
    return "".join(rng.choices(words, k=2)) + _random_text(string.digits, 1, 4, rng)


def _random_hex_digest(rng: random.Random) -> str:
    return rng.choice((str.lower, str.upper))(
        _random_text("0123456789abcdef", 16, 64, rng)
    )
