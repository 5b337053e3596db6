"""Allow and block rules for URLs, in sorted arrays of 64-bit digests.

A rule names a host and the start of a path. It fits that host and its subdomains,
and the longest rule that fits decides. Rule lists may be long (public blocklists
have millions of entries), so they are stored as Arrow files sorted by the XXH64 of
the rule. Tasks map these files into memory, look up all digests of a batch by
binary search, and compare the stored rule in full before they trust a hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.llm.storage import new_file, open_file
from feedsmith.session import fresh_dir, materialize
from feedsmith.tables import read_table

SEED = 42
#: Rules in one file.
RULES_PER_FILE = 2_000_000
#: Verdict for URLs without a rule.
DEFAULT = "allow"

#: Host, start of the path, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host (and port) in small letters; empty for null and for a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """From the first slash after the host to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stored_rules(rules: DataFrame) -> DataFrame:
    """Write ``host, path, verdict`` rules as sorted digest files; returns the table of files.

    Repeated rules count once; where their verdicts differ, ``block`` wins.
    """
    spark = rules.sparkSession
    folder = fresh_dir(spark, "url-rules")
    one = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max(F.col("verdict") == "block").alias("blocks"))
    keyed = one.select(F.xxhash64(F.concat("host", "path")).alias("digest"), F.concat("host", "path").alias("rule"), "blocks", F.length("path").alias("path_length"), F.size(F.split("host", r"\.")).alias("labels"))
    files = -(-max(keyed.count(), 1) // RULES_PER_FILE)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = sink = None
        lengths: set[int] = set()
        low = high = labels = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if sink is None:
                path, stream = new_file(folder, ".arrow")
                sink, low = pa.ipc.new_file(stream, batch.schema), batch.column(0)[0].as_py()
            high = batch.column(0)[-1].as_py()
            lengths |= set(batch.column(3).to_pylist())
            labels = max(labels, *batch.column(4).to_pylist())
            sink.write_batch(batch)
        if sink is not None:
            sink.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "low": low, "high": high, "path_lengths": sorted(lengths), "labels": labels}])

    ordered = keyed.repartitionByRange(files, "digest").sortWithinPartitions("digest")
    return materialize(ordered.mapInArrow(write, "path string, low long, high long, path_lengths array<long>, labels long"), "url-rule-files")


@lru_cache(maxsize=8)
def _mapped(path: str) -> tuple[np.ndarray, pa.Table]:
    table = pa.ipc.open_file(open_file(path)).read_all()
    return table.column("digest").to_numpy(), table


def _candidates(host: str, path: str, lengths: list[int], most: int) -> list[str]:
    """What a rule for this URL can look like, longest first; no rule's host has more than ``most`` labels."""
    labels = host.rsplit(".", most)
    starts = [path[:n] for n in lengths if n <= len(path)]
    hosts = [".".join(labels[-n:]) for n in range(min(most, len(labels)), 0, -1)] if host else []
    return [h + p for h in hosts for p in starts]


def with_verdicts(urls: DataFrame, files: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with the deciding ``rule`` and its ``verdict``.

    The rule of the longest host decides, and among those that of the longest path.
    Without a rule, ``rule`` is null and the verdict is ``default``.
    """
    found_files = files.orderBy("low").collect()  # one row per two million rules
    known, most = [(r.path, r.low, r.high) for r in found_files], max((r.labels for r in found_files), default=0)
    lengths = [r[0] for r in files.select(F.explode("path_lengths")).distinct().collect()]
    lengths = sorted(lengths, reverse=True)
    kind = pa.struct([("rule", pa.string()), ("blocks", pa.bool_())])

    @F.arrow_udf(T.StructType([T.StructField("rule", T.StringType()), T.StructField("blocks", T.BooleanType())]))
    def decide(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        texts, owners = [], []
        for k, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
            own = _candidates(host or "", path or "", lengths, most)
            texts += own
            owners += [k] * len(own)
        digests = np.array([xxhash.xxh64_intdigest(t.encode(), SEED) for t in texts], dtype=np.uint64).view(np.int64)
        found: list[dict | None] = [None] * len(hosts)
        hits: dict[int, dict] = {}
        for path, low, high in known:
            inside = np.flatnonzero((digests >= low) & (digests <= high))
            keys, table = _mapped(path)
            at = np.searchsorted(keys, digests[inside])
            end = np.searchsorted(keys, digests[inside], side="right")
            for k, a, b in zip(inside[at < end].tolist(), at[at < end].tolist(), end[at < end].tolist()):
                for row in range(a, b):  # more than one only where digests collide
                    if table.column("rule")[row].as_py() == texts[k]:
                        hits[k] = {"rule": texts[k], "blocks": table.column("blocks")[row].as_py()}
        for k in sorted(hits, reverse=True):
            found[owners[k]] = hits[k]
        return pa.array([f or {"rule": None, "blocks": None} for f in found], type=kind)

    judged = urls.withColumn("decision", decide.asNondeterministic()(F.col("host"), F.col("path")))
    verdict = F.when(F.col("decision.blocks"), "block").when(F.col("decision.rule").isNotNull(), "allow").otherwise(default)
    return judged.select(*urls.columns, F.col("decision.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id``, ``url``); other columns are ignored."""
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return with_verdicts(urls, stored_rules(rules))


def page_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl rules applied to the ``pages`` table."""
    return page_verdicts(read_table(spark, tables_dir, "pages"), spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string"))
