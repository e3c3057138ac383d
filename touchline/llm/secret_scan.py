"""Secret scan: credential patterns, and random-looking strings found by sliding-window entropy.

Three patterns give the base spans: assignments (`token = ...`), access keys
(`AKIA...`) and long hex runs. Strings that match none are judged by entropy: a
window of fixed length slides over each long run of key-like characters, its character counts
are updated by one step per move, and the run is a secret if its best window is
more even than text of its character class ever is. An allow-list keeps known
harmless shapes out of the entropy findings; base spans are never suppressed.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.tables import read_table

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18
KINDS = ["assign", "access", "hex", "entropy"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
#: Least bits per character of a window, by its length and the classes it holds: nearly all random strings of the class
#: have more. Strings that are shorter than the long window are judged by the short one.
MIN_ENTROPY = {
    window: {
        "digits": math.inf,  # numbers alone are ids, dates or amounts
        "letters": math.inf,  # one case without digits: words
        "hex": hexadecimal,
        "mixed case": mixed,
        "letters and digits": both,
    } for window, hexadecimal, mixed, both in ((24, 2.9, 3.8, 3.7), (16, 2.5, 3.3, 3.2))}
#: Harmless shapes: UUIDs, runs of the alphabet, and words, also in camel case or numbered, alone or joined as in paths.
WORD = r"([A-Z]{0,4}[a-z]+([A-Z][a-z]+)*[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]{1,8})"
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|.*(abcdefghijkl|ABCDEFGHIJKL|0123456789).*"
    rf"|[/_=-]*{WORD}([/_=-]+{WORD})*[/_=-]*")


def char_class(lower: int, upper: int, digits: int, only_hex: bool) -> str:
    if digits and lower + upper:
        return "hex" if only_hex else "letters and digits"
    return "digits" if digits else "mixed case" if lower and upper else "letters"


def random_looking(text: str) -> bool:
    """Whether any window of the string has the entropy its character class asks for."""
    window = max((w for w in MIN_ENTROPY if w <= len(text)), default=0)
    if not window:
        return False
    counts: dict[str, int] = {}
    lower = upper = digits = hexes = 0
    total = 0.0  # sum of c * log2(c) over the window's characters
    part = [0.0] + [c * math.log2(c) for c in range(1, window + 2)]
    for i, char in enumerate(text):
        for c, step in ((char, 1), (text[i - window], -1)) if i >= window else ((char, 1),):
            n = counts.get(c, 0)
            total += part[n + step] - part[n]
            counts[c] = n + step
            lower += step * ("a" <= c <= "z")
            upper += step * ("A" <= c <= "Z")
            digits += step * ("0" <= c <= "9")
            hexes += step * (c in HEX_DIGITS)
        if i >= window - 1:
            least = MIN_ENTROPY[window][char_class(lower, upper, digits, hexes == window)]
            if math.log2(window) - total / window >= least:
                return True
    return False


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    places = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in places], list(accumulate((b for _, b in places), max))
    for m in CANDIDATE.finditer(text):
        begin, end = m.span()
        earlier = bisect_left(starts, end)
        overlaps = earlier and reach[earlier - 1] > begin
        if not overlaps and not ALLOWED.fullmatch(m[0]) and random_looking(m[0]):
            spans.append(("entropy", begin, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document, in any number of repeats: counts by kind and all spans.

    A null or empty text has no span. Each text is read whole, in one task; nothing is shuffled.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        show = lambda spans: ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        for rows in batches:
            found = [find_secrets(t or "") for t in rows["text"]]
            out = {"key": rows["key"]}
            counts = {f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in found] for kind in KINDS}
            out |= {name: n for name, n in counts.items() if name != "n_entropy"}
            out["base_sha256"] = [hashlib.sha256(show([s for s in spans if s[0] != "entropy"]).encode()).hexdigest()
                                  for spans in found]
            out |= {"spans": [show(spans) for spans in found], "n_entropy": counts["n_entropy"]}
            yield pd.DataFrame(out)

    key_type = documents.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS if kind != "entropy")
    return (documents.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInPandas(scan, f"key {key_type}, {counts}, base_sha256 string, spans string, n_entropy long")
            .withColumnRenamed("key", key))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where do documents hold credentials? Spans of every secret, to redact or drop before training."""
    return scan_secrets(read_table(spark, base_dir, "documents"))
