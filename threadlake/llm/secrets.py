"""Credentials in texts, and how widely each one is copied.

Four kinds of span are found in whole texts: ``assign`` (a value given to a password,
secret, token or key), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and
candidates for ``token`` (other long strings that look random).  Random strings change
between lower case, capitals and digits far more often than words, paths and urls do.  Candidates'
hashes are counted over the whole collection by distinct repositories and owners.  A
value in the hands of COPIED_OWNERS owners or more is a widely copied example; any other
looks live.  Both are reported, and ``live`` tells them apart.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

KINDS = ("assign", "access", "hex", "token")
COPIED_OWNERS = 5
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""")
# A run of the class is matched whole, so the least length can stand in the pattern.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_PART = re.compile(r"[A-Za-z0-9_-]{24,}")
# Folders around a token in a path: words or numbers.
_FOLDERS = re.compile(r"(?:/*(?:[A-Za-z][a-z]+|[A-Z]{2,}|[0-9]{2,})/+)*")
_FOLDERS_AFTER = re.compile(r"(?:/+(?:[A-Za-z][a-z]+|[A-Z]{2,}|[0-9]{2,}))+/?$")
# A change of kind between neighbours; a capital may start a word.
_CHANGE = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]")
_DIGIT_CHANGE = re.compile(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")
# For each letter or digit: of any kind, and to or from digits.
_LEAST_CHANGES, _LEAST_DIGIT_CHANGES = 0.2, 0.12
# Of the bits a character could have in a string of that length.
_LEAST_BITS = 0.65
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()),
                             ("value", pa.string())]))


def _random_looking(text: str) -> bool:
    counts = Counter(text)
    bits = -sum(n / len(text) * math.log2(n / len(text)) for n in counts.values())
    known = sum(map(str.isalnum, text))
    return (bits >= _LEAST_BITS * math.log2(min(len(text), 32))
            and (len(_CHANGE.findall(text)) >= _LEAST_CHANGES * known
                 or len(_DIGIT_CHANGE.findall(text)) >= _LEAST_DIGIT_CHANGES * known))


def _tokens(text: str, start: int, end: int):
    """Places of random-looking strings in a run of token characters: the run less folders, or its parts."""
    first = _FOLDERS.match(text, start, end).end()
    after = _FOLDERS_AFTER.search(text[first:end])
    last = first + after.start() if after else end
    if last - first < 24:  # words at the edges of a token are its own
        first, last = start, end
    if _random_looking(text[first:last]):
        yield first, last
        return
    for part in _PART.finditer(text, start, end):
        if _random_looking(part[0]):
            yield part.span()


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, value) of every span, by start and then kind; ends are exclusive."""
    spans = [(*m.span(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), 1, m[0]) for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), 2, m[0]) for m in _HEX.finditer(text)]
    taken, at, end = sorted(spans), 0, 0
    for m in _TOKEN.finditer(text):
        # ``end`` is where the furthest of the spans that start before this one's end stops.
        while at < len(taken) and taken[at][0] < m.end():
            end, at = max(end, taken[at][1]), at + 1
        if end <= m.start():
            spans += [(a, b, 3, text[a:b]) for a, b in _tokens(text, *m.span())]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _scan(texts: pa.Array) -> pa.Array:
    found = [[dict(zip(("start", "end", "kind", "value"),
                       (a, b, kind, hashlib.sha256(value.encode("utf-8", "replace")).hexdigest())))
              for a, b, kind, value in find_spans(text or "")] for text in texts.to_pylist()]
    return pa.array(found, _SPANS)


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """``docs`` with ``secrets``: start, end, kind, value (a hash), repositories, owners, live.

    Spans are in order of start and kind; positions count code points.  A null or empty text
    has none.  A null repository or owner counts as one of its own.  Repeated rows are kept.
    """
    out = new_output_dir(docs.sparkSession, "secrets")
    scan = F.arrow_udf(_scan, "array<struct<start:int,end:int,kind:int,value:string>>")
    scanned = materialize(docs.withColumn("_spans", scan("text"))
                          .withColumn("_row", F.monotonically_increasing_id()), f"{out}/scanned")
    spans = scanned.where(F.size("_spans") > 0).select(
        "_row", F.struct(repository).alias("_repository"), F.struct(owner).alias("_owner"),
        F.explode("_spans").alias("s")).select("*", F.col("s.value").alias("_value"))
    # Two steps each: distinct pairs first, so a value found everywhere is counted in parts.
    def holders(column: str, name: str) -> DataFrame:
        return spans.select("_value", column).distinct().groupBy("_value").agg(
            F.count(F.lit(1)).alias(name))
    spread = holders("_repository", "repositories").join(holders("_owner", "owners"), "_value")
    judged = spans.join(spread, "_value").select("_row", F.struct(
        "s.start", "s.kind", "s.end", "s.value", "repositories", "owners",
        (F.col("owners") < copied_owners).alias("live")).alias("s"))
    judged = judged.groupBy("_row").agg(F.array_sort(F.collect_list("s")).alias("secrets"))
    kept = [c for c in scanned.columns if c not in ("_row", "_spans", "secrets")]
    return (scanned.join(judged, "_row", "left")
            .select(*kept, F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType))
                    .alias("secrets")))


def span_list(spans) -> F.Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def _masked(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for text, a, b in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        parts, at = [], 0
        for start, end in zip(a or (), b or ()):
            if end > at:
                parts += [text[at:max(at, start)], "<secret>" if start >= at else ""]
                at = end
        out.append(None if text is None else "".join(parts) + text[at:])
    return pa.array(out, pa.string())


def mask_secrets(scanned: DataFrame) -> DataFrame:
    """Scanned documents with ``<secret>`` in place of every span; ``secrets`` is dropped."""
    some = F.size("secrets") > 0
    masked = F.arrow_udf(_masked, "string")("text", F.col("secrets.start"), F.col("secrets.end"))
    return (scanned.where(some).withColumn("text", masked)
            .unionByName(scanned.where(~some)).drop("secrets"))
