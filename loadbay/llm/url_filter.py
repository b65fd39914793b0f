"""URL allow/block filtering by longest-match lookup in a broadcast trie of rules."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadbay.llm.corpus import LazyBroadcast, match_in_chunks, get_unused_column_name

VERDICTS = ("allow", "block")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# (rule length, host length, verdict, rule text). The greatest tuple takes precedence.
Match = tuple[int, int, str, str]


class RuleTrie:
    """Trie of URL rules, keyed by reversed host labels and then by path segments.

    Each node is a dict. Edges for host labels end in ``.``, and edges for complete path segments
    end in ``/``. The ``None`` key holds the rules that terminate at the node, keyed by the suffix
    after their last slash.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root: dict = {}
        self._longest_rest = 0
        for host, path, verdict in rules:
            if verdict not in VERDICTS:
                raise ValueError(
                    f"the rule {host}{path} must allow or block, not {verdict!r}"
                )
            *segments, suffix = path.split("/")
            node = self._root
            for edge in (
                *_label_edges(host),
                *(f"{segment}/" for segment in segments),
                None,
            ):
                node = node.setdefault(edge, {})
            match = (len(host + path), len(host), verdict, host + path)
            node[suffix] = max(match, node.get(suffix, match))
            self._longest_rest = max(self._longest_rest, len(suffix))

    def best(self, host: str, path: str) -> Match | None:
        """Return the highest-precedence matching rule, or ``None`` if no rule matches."""
        matches = []
        node = self._root
        segments = path.split("/")
        for edge in _label_edges(host):
            if (node := node.get(edge)) is None:
                break
            matches.extend(self._along_path(node, segments))
        return max(matches, default=None)

    def _along_path(self, node: dict, segments: list[str]) -> Iterator[Match]:
        for segment in segments:
            if rules := node.get(None):
                lengths = range(min(len(segment), self._longest_rest) + 1)
                yield from filter(
                    None, (rules.get(segment[:length]) for length in lengths)
                )
            if (node := node.get(f"{segment}/")) is None:
                return


def _label_edges(host: str) -> list[str]:
    return [f"{label}." for label in reversed(host.split("."))]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    trie_chars: int = 4_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns derived from ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule wins, with ties broken by longer host, then ``block`` over ``allow``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. All input rows are preserved,
    including duplicates.

    Args:
        rules: ``host``, ``path`` (null for all paths) and ``verdict`` (``allow`` or ``block``).
            Rules without a host are ignored.
        trie_chars: Maximum characters of rule text per broadcast trie. Larger rule sets require
            multiple passes.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must allow or block, not {default!r}")

    def lowercase_ascii(host: Column) -> Column:
        return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())

    def find_best_match(rule_chunk: list[Row]) -> Column:
        trie = LazyBroadcast(pages.sparkSession, RuleTrie(rule_chunk))

        @F.arrow_udf(
            "struct<length long, host_length long, verdict string, rule string>"
        )
        def look_up(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            length_fields = [("length", pa.int64()), ("host_length", pa.int64())]
            match_type = pa.struct(
                [*length_fields, ("verdict", hosts.type), ("rule", hosts.type)]
            )
            return pa.array(
                map(trie.get().best, hosts.to_pylist(), paths.to_pylist()), match_type
            )

        return look_up("host", "path")

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": lowercase_ascii(host), "path": path})
    cleaned_rules = rules.filter("host != ''").select(
        lowercase_ascii(F.col("host")),
        *(F.coalesce(name, F.lit("")) for name in ("path", "verdict")),
    )
    match_col = get_unused_column_name(pages, "best")
    matched = match_in_chunks(
        parsed, match_col, cleaned_rules, trie_chars, find_best_match, F.greatest
    )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    return matched.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)
