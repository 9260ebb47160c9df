"""URL allowlists and blocklists, implemented as a sort-merge range join.

With its labels reversed, ``www.example.com`` becomes ``com.example.www.``, so a host and all its
subdomains form one interval of the sorted keys, and any two host intervals are nested or disjoint.
URLs and rules are sorted together, and a sweep keeps the rules covering the current key on a stack.
Rules are shuffled like the URLs and never broadcast, so the lists can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from claimtide.llm.corpus import null_to_empty
from claimtide.llm.ranges import Ranges

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` (null is treated as empty) and ``verdict`` columns. A rule
    matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    match (host plus path) takes precedence, with ties going to the longer host and then to
    ``block``. Rules with no host, or with a verdict other than ``allow`` or ``block``, are ignored.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Existing columns with any
    of the four output names are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = null_to_empty(url_col)
    urls_df = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    # Salt the key to spread a hot host over several ranges. It stays within the host's interval.
    salt = F.hex(F.xxhash64("path", F.spark_partition_id()))
    key = F.concat(_reverse_host(F.col("host")), F.lit("./"), salt)
    ranges = Ranges.sample(urls_df, key)
    urls_df = urls_df.withColumn("key", key).withColumn(
        "range", ranges.locate(F.col("key"))
    )

    merged_df = urls_df.unionByName(
        _replicate_rules_to_ranges(rules, ranges), allowMissingColumns=True
    )
    schema = StructType([merged_df.schema[name] for name in ("row", "host", "path")])
    schema.add("rule", StringType()).add("verdict", StringType())
    sorted_df = ranges.partition(merged_df, "range").sortWithinPartitions("key")
    verdicts_df = sorted_df.mapInArrow(partial(_sweep_range, default=default), schema)

    row = F.col("row")
    for name in ("host", "path", "rule", "verdict"):
        row = row.withField(name, F.col(name))
    return verdicts_df.select(row.alias("row")).select("row.*")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _replicate_rules_to_ranges(rules: DataFrame, ranges: Ranges) -> DataFrame:
    """Replicate each rule to every range its interval overlaps, keyed by the interval's start."""
    valid_rules_df = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    )
    host = _ascii_lower(F.col("host"))
    # "/" immediately follows "." in ASCII, so it gives the interval's exclusive upper bound.
    start, end = (F.concat(_reverse_host(host), F.lit(suffix)) for suffix in "./")
    return valid_rules_df.select(
        host.alias("host"),
        null_to_empty("path").alias("path"),
        "verdict",
        start.alias("key"),
        F.explode(F.sequence(ranges.locate(start), ranges.locate(end))).alias("range"),
    )


@dataclass
class _HostRules:
    """The rules for one host. Matching a path takes one lookup per distinct prefix length."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        prefixes = self.verdicts.keys() & {path[:length] for length in self.lengths}
        return [(self.host + prefix, self.verdicts[prefix]) for prefix in prefixes]


def _sweep_range(
    batches: Iterator[pa.RecordBatch], default: str
) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in one sorted range. Rows with a verdict are rules; the rest are URLs."""
    rule_stack: list[_HostRules] = []
    for batch in batches:
        matched_rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns, strict=True):
            while rule_stack and not key.startswith(rule_stack[-1].key):
                rule_stack.pop()
            if verdict is None:
                matches = (
                    rule
                    for host_rules in reversed(rule_stack)
                    for rule in host_rules.fitting(path)
                )
                best_match = max(
                    matches, key=lambda rule: len(rule[0]), default=(None, default)
                )
                matched_rules.append(best_match[0])
                verdicts.append(best_match[1])
            else:
                if not rule_stack or rule_stack[-1].key != key:
                    rule_stack.append(_HostRules(key, host))
                rule_stack[-1].add(path, verdict)
        url_batch = batch.filter(batch["verdict"].is_null()).select(
            ["row", "host", "path"]
        )
        url_batch = url_batch.append_column(
            "rule", pa.array(matched_rules, pa.string())
        )
        yield url_batch.append_column("verdict", pa.array(verdicts, pa.string()))
