"""Find credentials in documents and tell live ones from copied examples.

Patterns find candidates.  Each candidate's value is then looked up across the
corpus: a value that many owners have is an example that was copied around; one
that few owners have is theirs alone and looks live.  Some patterns are too
broad to be trusted by themselves: their finds count only if they look live.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from strata.llm.shared import stored

# (kind, pattern, least length of the value).  The value is the last group, or
# else the whole match, and ends where the match ends.
BASE_KINDS = (
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 8),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]{32,})"), 32),
)
# Token formats of well-known services, and long strings that look random.
MORE_KINDS = (
    ("service", re.compile(r"((?:gh[pousr]_|xox[abprs]-|sk_live_|glpat-|AIza)[A-Za-z0-9_-]{16,})"), 20),
    ("jwt", re.compile(r"(eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})"), 28),
    ("opaque", re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{24,})"), 24),
)
KINDS = [k for k, *_ in (*BASE_KINDS, *MORE_KINDS)]
# Least bits a character, and kinds of character, of a string that looks random.
OPAQUE_BITS = 3.8
# Owners from which on a value is a copied example.
EXAMPLE_OWNERS = 5
REDACTED = "[credential removed]"


def _random_looking(value: str) -> bool:
    kinds = any(c.islower() for c in value) + any(c.isupper() for c in value) + any(c.isdigit() for c in value)
    return kinds == 3 and -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= OPAQUE_BITS


def find_candidates(text: str | None) -> list[dict]:
    """Candidates by start, then kind in the order of KINDS.

    start, end: the match, in code points.  value_start: where its value begins.
    """
    found = []
    for order, (kind, pattern, least) in enumerate((*BASE_KINDS, *MORE_KINDS) if text else ()):
        for m in pattern.finditer(text):
            value = m[1]
            if len(value) >= least and (kind != "opaque" or _random_looking(value)):
                found.append((m.start(), order, {"kind": order, "start": m.start(), "end": m.end(), "value_start": m.start(1), "value": xxh3_128_hexdigest(value.encode())}))
    return [c for *_, c in sorted(found, key=lambda x: x[:2])]


def _joined(spans: Iterator[dict]) -> str:
    return ",".join(f"{KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in spans)


_CANDIDATES = "array<struct<kind:int,start:int,end:int,value_start:int,value:string>>"


def candidates(text: Column) -> Column:
    @F.pandas_udf(_CANDIDATES)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([find_candidates(t) for t in texts])

    return of(text)


def owned_candidates(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """Candidates of every document with how many owners and repositories have their value.

    Returns doc_id, copy (a hash of the text, as rows may repeat a doc_id) and
    found: kind, start, end, value_start, value, owners, repositories and live.
    Owners are counted from distinct (value, owner, repository) rows, so copies
    of one value never meet before they are summed.
    """
    scanned = stored(
        documents.select("doc_id", F.xxhash64("text").alias("copy"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), candidates(F.col("text")).alias("found")),
        "secrets",
    )
    each = scanned.select("doc_id", "copy", "owner", "repository", F.explode("found").alias("c"))
    use = (
        each.select("c.value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = F.col("owners") < EXAMPLE_OWNERS
    judged = (
        each.withColumn("value", F.col("c.value")).join(use, "value")
        .select("doc_id", "copy", F.struct("c.start", "c.kind", "c.end", "c.value_start", "value", "owners", "repositories", live.alias("live")).alias("f"))
        .groupBy("doc_id", "copy").agg(F.array_sort(F.array_distinct(F.collect_list("f"))).alias("found"))
    )
    return (
        scanned.select("doc_id", "copy").alias("s")
        .join(judged.alias("j"), F.expr("s.doc_id <=> j.doc_id AND s.copy <=> j.copy"), "left").select("s.doc_id", "s.copy", "j.found")
    )


def scan_secrets(documents: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """Credentials of every document.

    documents: doc_id, text and the columns that name a text's owner and
    repository.  Returns doc_id; n_assign, n_access and n_hex, the finds of the
    trusted patterns; base_spans, those finds as kind:start:end by start; spans,
    with the finds of the broad patterns that look live; and found, all
    candidates with their use across the corpus.  Null and empty texts have no
    finds.  A null owner or repository is one like any other.  Repeated rows
    each give a row.
    """
    @F.pandas_udf("struct<n_assign:long,n_access:long,n_hex:long,base_spans:string,spans:string>")
    def told(found: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in found:
            spans = [] if spans is None else spans
            base = [s for s in spans if s["kind"] < len(BASE_KINDS)]
            kinds = Counter(s["kind"] for s in base)
            rows.append((kinds[0], kinds[1], kinds[2], _joined(base), _joined(s for s in spans if s["kind"] < len(BASE_KINDS) or s["live"])))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_spans", "spans"])

    judged = owned_candidates(documents, owner, repository)
    return judged.select("doc_id", told("found").alias("t"), "found").select("doc_id", "t.*", "found")


def without_live_secrets(documents: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """All documents, with the values of credentials that look live taken out of their texts.

    Copied examples stay, and so do all other columns, but for n_chars, which
    follows the text if there is such a column.
    """
    values = F.expr("transform(filter(found, f -> f.live), f -> struct(f.value_start, f.end))")
    live = (
        owned_candidates(documents, owner, repository).where("exists(found, f -> f.live)")
        .dropDuplicates(["doc_id", "copy"]).select("doc_id", "copy", values.alias("cuts"))
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, cuts):
            kept, at = [], 0
            for start, end in sorted((s["value_start"], s["end"]) for s in spans) if text else ():
                if start >= at:
                    kept += [text[at:start], REDACTED]
                at = max(at, end)
            out.append("".join([*kept, text[at:]]) if text else None)
        return pd.Series(out, dtype="object")

    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    # Only texts that change go through Python.
    changed = cut(F.when(F.col("cuts").isNotNull(), F.col("row.text")), "cuts")
    joined = (
        rows.alias("r").join(live.alias("l"), F.expr("r.row.doc_id <=> l.doc_id AND r.hash = l.copy"), "left")
        .select("row", changed.alias("changed"))
    )
    text = F.coalesce("changed", "row.text")
    new = {"text": text}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(F.col("changed").isNull(), F.col("row.n_chars")).otherwise(F.length("changed")).cast(documents.schema["n_chars"].dataType)
    return joined.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
