"""Credentials in texts, found once per distinct text and kept in a ledger.

Every text, of whatever path or version, is addressed by the SHA-256 of its
content.  A ledger table records which contents have been scanned under which
version of the rules, with the findings.  A run scans only the pairs of content
and rule version that the ledger lacks, appends them to it, and joins the
findings back to every row that holds the content.

Rules are applied with ASCII letters only in mind: ``assign`` is a credential
assigned to a telling name, ``access`` a cloud access key id and ``hex`` a long
hexadecimal string.  The others are private key blocks, signed web tokens and
tokens with the fixed prefixes of code hosts, chat and payment services.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.session import work_folder
from worksmith.sources.store import Files

# Raise it whenever a rule below changes, so that known contents are scanned again.
RULES_VERSION = 1

# (kind, words of which the text must hold one in any case, pattern, group to measure, its least length).
RULES = [
    ("assign", ("passw", "secret", "token", "api"),
     r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", ("akia",), r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", (), r"[0-9a-f]{32,}", 0, 32),
    ("private_key", ("private key",), r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
    ("web_token", ("eyj",), r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    ("code_host", ("ghp_", "gho_", "ghs_", "glpat-"), r"\b(?:gh[pos]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20})", 0, 1),
    ("chat", ("xox",), r"\bxox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    ("payment", ("sk_live_",), r"\bsk_live_[A-Za-z0-9]{16,}", 0, 1),
]
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<kind:string,start:long,end:long>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_PATTERNS = [(kind, words, re.compile(pattern, re.ASCII), group, least) for kind, words, pattern, group, least in RULES]


def find_secrets(text: str) -> list[dict]:
    """The spans of all rules in ``text`` by start, then in the order of ``RULES``; positions count code points."""
    lowered = text.lower()
    found = []
    for order, (kind, words, pattern, group, least) in enumerate(_PATTERNS):
        if words and not any(word in lowered for word in words):
            continue
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, {"kind": kind, "start": match.start(), "end": match.end()}))
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_secrets(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, _ARROW_SPANS)], names=["blob", "spans"])


class Ledger:
    """The scanned contents and their findings, as Parquet files under ``folder``."""

    SCHEMA = f"blob binary, rules int, spans {SPANS}"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self, rules: int) -> DataFrame:
        """``(blob, spans)`` of every content scanned under the version ``rules``; none before the first run."""
        if not Files(self.spark).exists(self.folder):
            return self.spark.createDataFrame([], self.SCHEMA).drop("rules")
        rows = self.spark.read.schema(self.SCHEMA).parquet(self.folder).where(F.col("rules") == rules)
        return rows.drop("rules")

    def add(self, findings: DataFrame, rules: int) -> None:
        findings.select("blob", F.lit(rules).alias("rules"), "spans").write.mode("append").parquet(self.folder)


def scan_secrets(texts: DataFrame, ledger: Ledger, keep: list[str], rules: int = RULES_VERSION) -> DataFrame:
    """The secrets of every row of ``texts``, which has a string column ``text``.

    The result has a row for each input row, repeated ones included: a struct
    ``document`` of the columns named by ``keep`` and the ``spans``, empty
    where nothing was found.  A NULL text counts as empty.  Contents that the
    ledger lacks are scanned once each and added to it.
    """
    blob = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("blob")
    contents = texts.select(blob, "text").groupBy("blob").agg(F.first("text").alias("text"))
    unseen = contents.join(ledger.read(rules).select("blob"), "blob", "left_anti")
    ledger.add(unseen.mapInArrow(_scan, f"blob binary, spans {SPANS}"), rules)

    # Runs at the same time may each have added a content that was new to both.
    found = ledger.read(rules).where(F.size("spans") > 0).dropDuplicates(["blob"])
    rows = texts.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), blob)
    return rows.join(found, "blob", "left").select("document", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def _digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of credentials of each basic kind and the places of all findings.

    The scan keeps its ledger in a new folder of this run.
    """
    ledger = Ledger(spark, work_folder(spark, "secret-ledger"))
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"), ledger, ["doc_id"])

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "document.doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_digest(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _digest(F.col("spans")).alias("spans"),
    )


@F.pandas_udf(T.StringType())
def _masked(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text with its spans replaced by the kind of secret in angle brackets."""
    out = []
    for value, found in zip(text, spans, strict=True):
        if value is not None:
            parts, at = [], 0
            for span in found:
                if span["start"] >= at:
                    parts += [value[at : span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            value = "".join([*parts, value[at:]])
        out.append(value)
    return pd.Series(out, dtype=object)


def mask_secrets(documents: DataFrame, ledger: Ledger) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by its kind; ``n_chars``, if there, follows the text."""
    found = scan_secrets(documents, ledger, documents.columns)
    hit = F.size("spans") > 0
    masked = found.withColumn("masked", _masked(F.when(hit, F.col("document.text")), F.col("spans")))
    text = F.when(hit, F.col("masked")).otherwise(F.col("document.text"))
    columns = {c: F.col(f"document.`{c}`") for c in documents.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(hit, F.length("masked").cast("long")).otherwise(columns["n_chars"])
    return masked.select(*[column.alias(name) for name, column in columns.items()])
