"""Secret scan: fixed patterns, and novelty measured with a primed compressor.

Patterns find assignments to sensitive names, access keys and long
hexadecimal strings. Beyond those, any long string mixing letters and digits
close behind a sensitive word is a candidate. It is compressed with zstandard,
primed with the text around it and with a dictionary of common identifiers:
the bytes that it adds show whether it repeats something known or is random.
Other copies of the candidate itself are left out of that text, as a key that
stands twice is still a key. Only candidates about as incompressible as random
strings are reported, as kind `novel`. Each span carries its novelty, the added
bytes as a share of those that a random string of its alphabet and length adds.

Positions are code points, end exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
SENSITIVE_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_LENGTH = 16
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
CONTEXT = re.compile(r"key|auth|bearer|credential|private|passphrase|pwd|session|signature|"
                     r"password|passwd|secret|token", re.IGNORECASE)
BEFORE = 48
AROUND = 1000
LEAST_NOVELTY = 0.75

# Names and values that code repeats everywhere; strings made of these are not secrets.
IDENTIFIERS = (
    "0123456789abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000 ffffffff "
    "example changeme placeholder undefined null true false none default localhost application "
    "username password secret token api_key access_key private_key public_key client_id client_secret "
    "authorization bearer credential session_id signature certificate configuration environment "
    "get_value set_value request_response connection_string content-type text/html charset=utf-8 "
    "https://www.example.com/index.html 2020-01-01T00:00:00 version-1.0.0"
).encode()


# From narrow to wide; a string's alphabet is the first that has all its characters.
ALPHABETS = tuple((letters, frozenset(letters)) for letters in (
    string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase, string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/_=-"))
LONGEST_SAMPLE = 4096


def _added_bytes(value: str, around: str) -> int:
    """Bytes that `value` adds when compressed after the text `around` it."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False,
                                     write_dict_id=False)
    return len(press.compress(value.encode())) - len(press.compress(b""))


@lru_cache(maxsize=10_000)
def _random_bytes(letters: str, length: int) -> int:
    """Bytes that a random string of `length` letters adds."""
    return _added_bytes("".join(random.Random(length).choices(letters, k=length)), "")


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that text[start:end] adds to its surroundings, as a share of what a random string like it adds."""
    value = text[start:end]
    around = [text[max(0, start - AROUND):start], text[end:end + AROUND]]
    for part in (value, *value.split("=")):
        if len(part) >= LEAST_LENGTH:
            around = [side.replace(part, " ") for side in around]
    used = set(value)
    letters = next((letters for letters, known in ALPHABETS if used <= known), ALPHABETS[-1][0])
    sample = min(len(value), LONGEST_SAMPLE)
    return _added_bytes(value, "".join(around)) / (_random_bytes(letters, sample) * len(value) / sample)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """All secrets of a text as (kind, start, end, novelty), by start, then kind."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in SENSITIVE_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans = [(kind, a, b, novelty(text, a, b)) for kind, a, b in found]
    found.sort(key=lambda s: s[1])
    starts, furthest = [a for _, a, _ in found], [0, *accumulate((b for _, _, b in found), max)]
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        value = m[0]
        if (value.isalpha() or value.isdigit() or not any(c.isdigit() for c in value)
                or not CONTEXT.search(text, max(0, a - BEFORE), a)
                or furthest[bisect_left(starts, b)] > a):  # overlaps a span found above
            continue
        if (added := novelty(text, a, b)) >= LEAST_NOVELTY:
            spans.append(("novel", a, b, added))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """A text's secrets, by position: array of (kind, start, end, novelty)."""
    @F.pandas_udf("array<struct<kind:string,start:int,end:int,novelty:double>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "novelty")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s, strict=True)) for s in find_spans(t)] for t in texts.fillna("")],
                            dtype=object)
    return spans(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s.kind == kind)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, spans per kind, a digest of the pattern spans, and all spans as text."""
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = {kind: F.size(_of_kind("found", kind)).cast("long") for kind in KINDS}
    base = F.filter("found", lambda s: s.kind != "novel")
    return found.select(
        "doc_id", *(count[k].alias(f"n_{k}") for k in KINDS[:3]), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"), count["novel"].alias("n_novel"))
