"""Find secrets in documents and tell live-looking ones from copied examples.

Three kinds of secrets are found by their form alone. Other candidates (tokens
with a known prefix, signed tokens, credentials in addresses, keys in PEM
blocks, long random values after a keyword) are judged by who holds them: each
candidate's hash is counted over distinct repositories and owners of the whole
corpus. An example is copied widely, into many repositories or to many owners. A
real credential may lie in a few copies of its repository, also at other owners,
so a value that looks random and is not widespread is taken as live.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

#: Kind, pattern, group whose length counts, least length.
BASE = (
    ("assign", re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
)
#: Further forms of credentials; the group holds the value.
CANDIDATES = re.compile(
    r"""\b(gh[pousr]_[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk-[A-Za-z0-9_-]{20,}|eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})"""
    r"""|://[^\s:/@]{1,64}:([^\s:/@]{6,128})@|-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]{32,}?)-----END""",
    re.ASCII,
)
#: A live secret has at least so many bits for each character.
LEAST_BITS = 2.5
#: A value in more repositories, or with more owners, than this is widespread: a copied example.
MOST_REPOSITORIES, MOST_OWNERS = 10, 3


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of the secrets that their form alone shows, by start."""
    found = []
    for number, (_, pattern, group, least) in enumerate(BASE):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), number, match.end(), match[group]))
    return sorted(found)


def looks_random(value: str) -> bool:
    """Whether the characters are mixed as in a generated value, and not as in a word or a placeholder."""
    counts = [value.count(c) for c in set(value)]
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) >= LEAST_BITS


def _scan(batches):
    for batch in batches:
        spans, values, random = [], [], []
        for text in batch.column(1).to_pylist():
            text = text or ""
            found = [(start, BASE[k][0], end, value) for start, k, end, value in base_spans(text)]
            for match in CANDIDATES.finditer(text):
                found.append((match.start(match.lastindex), "owned", match.end(match.lastindex), match[match.lastindex]))
            spans.append([{"start": s, "kind": k, "end": e} for s, k, e, _ in found])
            values.append([hashlib.sha256(v.encode("utf-8", "surrogatepass")).hexdigest() for *_, v in found])
            random.append([looks_random(v) for *_, v in found])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, kind), pa.array(values, pa.list_(pa.string())), pa.array(random, pa.list_(pa.bool_()))],
            names=["doc_id", "spans", "hashes", "random"],
        )


def find_secrets(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """(doc_id, secrets) for every document, its secrets in order of start and kind.

    A secret has start, end (code points, end exclusive), kind, hash, the number
    of repositories and owners that hold the same value, ``copied`` (the value is
    widespread) and ``live`` (it looks random and is not copied). Kind ``owned``
    marks candidates that only these counts tell apart; all are listed, live or
    not. A null text has no secrets; a null repository or owner counts as one of
    its own. Ids must be unique and not null.
    """
    columns = [F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")]
    kind = dict(docs.dtypes)[id_col]
    scanned = docs.select(*columns).mapInArrow(
        _scan, f"doc_id {kind}, spans array<struct<start:int,kind:string,end:int>>, hashes array<string>, random array<boolean>"
    )
    held = docs.select(F.col(id_col).alias("doc_id"), F.struct(F.col(repository_col)).alias("repository"), F.struct(F.col(owner_col)).alias("owner"))
    scanned = stored(scanned)
    each = scanned.select("doc_id", F.explode(F.arrays_zip("spans", "hashes", "random")).alias("s"))
    each = stored(each.select("doc_id", "s.spans.*", F.col("s.hashes").alias("hash"), F.col("s.random").alias("random")).join(held, "doc_id"))
    repositories = each.select("hash", "repository").distinct().groupBy("hash").agg(F.count("*").alias("repositories"))
    owners = each.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("owners"))
    copied = (F.col("repositories") > MOST_REPOSITORIES) | (F.col("owners") > MOST_OWNERS)
    judged = each.join(repositories, "hash").join(owners, "hash").withColumn("copied", copied)
    judged = judged.withColumn("live", F.col("random") & ~F.col("copied"))
    order = F.array_position(F.array(*[F.lit(k) for k, *_ in BASE], F.lit("owned")), F.col("kind"))
    secret = F.struct("start", order.alias("place"), "end", "kind", "hash", "repositories", "owners", "copied", "live")
    secrets = judged.groupBy("doc_id").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    return scanned.select("doc_id").join(secrets, "doc_id", "left").withColumn("secrets", F.coalesce("secrets", F.array()))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a document counts as a repository and its source as the owner."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs, "doc_id", "text", "doc_id", "source")

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(test):
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind):
        return number(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "owned")
    return found.select(
        "doc_id",
        *[of_kind(kind) for kind, *_ in BASE],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
        number(lambda s: s["copied"]).alias("n_copied"),
    )
