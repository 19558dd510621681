"""URL allowlists and blocklists, implemented as a broadcast trie of reversed host labels followed by path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from sparedock.llm.frames import text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Limit the total size of the rules, because every Python worker holds the trie in memory.
MAX_RULE_CHARACTERS = 16 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# (node, host label or "/" + path segment) -> child node. The root is 0.
TrieEdges = dict[tuple[int, str], int]
# node -> prefix length -> the rule's last path segment, matched as a prefix -> (precedence, rule, verdict)
TrieTerminals = dict[int, dict[int, dict[str, tuple]]]


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def judge_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    *,
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the resulting ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and
    includes any port or username. The path extends to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. The longest matching rule takes precedence; ties go to the longer host, then to a
    block rule. If no rule matches, ``rule`` is null and ``default`` applies.

    Rows are evaluated independently, without a shuffle. All rows are preserved, including duplicates;
    empty input returns an empty DataFrame.
    """
    _check_verdict(default)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules))
    default_entry = ((), None, default)

    @arrow_udf("rule string, verdict string")
    def match_rules_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best_matches = [
            max(
                _find_matching_rules(*broadcast_trie.value, host, path),
                default=default_entry,
            )[1:]
            for host, path in urls
        ]
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    return with_struct_fields(
        parsed_df, match_rules_udf("host", "path"), "rule", "verdict"
    )


def _check_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}.")


def _build_trie(rules: Iterable[UrlRule]) -> tuple[TrieEdges, TrieTerminals]:
    edges, terminals, total_chars = {}, {}, 0
    for verdict, host, path in rules:
        _check_verdict(verdict)
        if not host or "/" in host or path[:1] not in ("", "/"):
            raise ValueError(
                f"A rule needs a host, and a path that is empty or starts with /: {host!r}, {path!r}."
            )
        host = host.translate(_ASCII_LOWERCASE_TABLE)
        total_chars += len(host) + len(path)
        if total_chars > MAX_RULE_CHARACTERS:
            raise ValueError(
                f"The rules have more than {MAX_RULE_CHARACTERS} characters."
            )
        *segments, prefix = path.split("/")
        node = 0
        for edge_label in (
            *reversed(host.split(".")),
            *(f"/{segment}" for segment in segments),
        ):
            node = edges.setdefault((node, edge_label), len(edges) + 1)
        entry = (
            (len(host) + len(path), len(host), verdict == BLOCK),
            host + path,
            verdict,
        )
        entries_by_prefix = terminals.setdefault(node, {}).setdefault(len(prefix), {})
        entries_by_prefix[prefix] = max(entry, entries_by_prefix.get(prefix, entry))
    return edges, terminals


def _find_matching_rules(
    edges: TrieEdges, terminals: TrieTerminals, host: str, path: str
) -> Iterator[tuple]:
    """Yield the entries of all matching rules. Lookup cost depends on the URL, not on the number of rules."""
    host_node, segments = 0, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := edges.get((host_node, label))) is None:
            return
        node = host_node
        for segment in segments:
            for prefix_length, entries_by_prefix in terminals.get(node, {}).items():
                if entry := entries_by_prefix.get(segment[:prefix_length]):
                    yield entry
            if (node := edges.get((node, f"/{segment}"))) is None:
                break
