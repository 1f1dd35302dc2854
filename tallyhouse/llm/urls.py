"""Judge URLs by a list of allowed and blocked hosts and paths.

The list is one file: the 64-bit XXH64 digests of its entries in ascending
order, then the entries themselves.  Spark copies it to every executor once,
whose Python workers map it into memory together.  A URL's hosts and path
prefixes are looked up by binary search, a whole batch at a time, and a match
counts only if the stored string is the same.
"""

from __future__ import annotations

import posixpath
import string
from collections.abc import Iterable

import numpy as np
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import map_batches
from tallyhouse.session import scratch_root

VERDICTS = [None, "allow", "block"]


def digest(entry: str) -> int:
    return xxhash.xxh64_intdigest(entry.encode("utf-8", "surrogatepass"))


def list_bytes(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The file of a list of (verdict, host, path) rules.

    Hosts have an entry of their own without a verdict, so that paths are only
    looked up on listed hosts.  Of repeated rules the last one counts.
    """
    entries: dict[str, int] = {}
    lengths = {0}
    for verdict, host, path in rules:
        if path and not path.startswith("/"):
            raise ValueError(f"the path of a rule starts with a slash: {path!r}")
        entries.setdefault(host.translate(LOWER), 0)
        entries[host.translate(LOWER) + path] = VERDICTS.index(verdict)
        lengths.add(len(path))
    ordered = sorted(entries, key=digest)
    texts = [e.encode("utf-8", "surrogatepass") for e in ordered]
    head = np.array([len(ordered), len(lengths), *sorted(lengths)], dtype="<u8")
    keys = np.array([digest(e) for e in ordered], dtype="<u8")
    ends = np.cumsum([0, *map(len, texts)]).astype("<u8")
    verdicts = np.array([entries[e] for e in ordered], dtype="u1")
    return b"".join([head.tobytes(), keys.tobytes(), ends.tobytes(), verdicts.tobytes(), *texts])


LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class DigestList:
    """A list in the form of ``list_bytes``, from a mapped file or any buffer."""

    def __init__(self, data: np.ndarray):
        count, sizes = (int(x) for x in data[:16].view("<u8"))
        cuts = np.cumsum([16, 8 * sizes, 8 * count, 8 * (count + 1), count])
        self.lengths, self.keys, self.ends = (data[a:b].view("<u8") for a, b in zip(cuts[:3], cuts[1:4]))
        self.verdicts, self.texts = data[cuts[3] : cuts[4]], data[cuts[4] :]

    def find(self, entries: list[str]) -> np.ndarray:
        """The place of each entry in the list, or -1."""
        wanted = np.array([digest(e) for e in entries], dtype="<u8")
        found = np.full(len(entries), -1)
        places = np.searchsorted(self.keys, wanted)
        open_ = np.arange(len(entries))
        while len(open_):
            open_ = open_[places[open_] < len(self.keys)]
            open_ = open_[self.keys[places[open_]] == wanted[open_]]
            same = np.array([self._text(places[i]) == entries[i].encode("utf-8", "surrogatepass") for i in open_], dtype=bool)
            found[open_[same]] = places[open_[same]]
            open_ = open_[~same]
            places[open_] += 1  # another entry with the same digest may follow
        return found

    def _text(self, place: int) -> bytes:
        return self.texts[int(self.ends[place]) : int(self.ends[place + 1])].tobytes()

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str | None]]:
        """The longest rule that fits each URL, and its verdict; null where none fits."""
        parents = {h: [h[i:] for i in range(len(h)) if i == 0 or h[i - 1] == "."] for h in set(hosts)}
        names = list({p for group in parents.values() for p in group})
        listed = {name for name, place in zip(names, self.find(names)) if place >= 0}
        asked: dict[tuple[str, str], list[str]] = {}
        for url in set(zip(hosts, paths)):
            asked[url] = [p + url[1][:n] for p in parents[url[0]] if p in listed for n in self.lengths.tolist() if n <= len(url[1])]
        entries = list({e for group in asked.values() for e in group})
        verdicts = {e: int(self.verdicts[place]) for e, place in zip(entries, self.find(entries)) if place >= 0}
        best = {url: max((e for e in group if verdicts.get(e)), key=lambda e: (len(e), len(e.partition("/")[0])), default=None) for url, group in asked.items()}
        rules = [best[url] for url in zip(hosts, paths)]
        return rules, [None if r is None else VERDICTS[verdicts[r]] for r in rules]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without it."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def share_file(spark: SparkSession, label: str, data: bytes) -> str:
    """Write a file to the shared checkpoint folder and have Spark copy it to the executors; returns its name there."""
    where = scratch_root(spark, label)
    files, path = FileSystem.from_uri(where) if ":" in where else (LocalFileSystem(), where)
    files.create_dir(posixpath.dirname(path))
    with files.open_output_stream(path) as out:
        out.write(data)
    spark.sparkContext.addFile(where)
    return posixpath.basename(where)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of each row of ``pages`` (page_id, url).

    ``rules`` are (verdict, host, path) with the verdict "allow" or "block".  A
    rule fits its host and all subdomains where the path starts with the
    rule's; the longest one wins, and of two as long the one with the longer host.  URLs that no rule fits get ``otherwise``:
    what isn't listed isn't blocked.  Null, empty and malformed URLs have an
    empty host and path, which no rule fits.  Repeated rows are judged each.
    The list has to fit the driver's memory.
    """
    name = share_file(pages.sparkSession, "url-list", list_bytes(rules))

    def start():
        listed = DigestList(np.memmap(SparkFiles.get(name), dtype="u1", mode="r"))

        def work(batch):
            rule, verdict = listed.judge(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            kept = {c: batch.column(c) for c in ("page_id", "host", "path")}
            return {**kept, "rule": rule, "verdict": [v or otherwise for v in verdict]}

        return work

    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return map_batches(parts, parts.columns, "page_id long, host string, path string, rule string, verdict string", start)
