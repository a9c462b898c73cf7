"""Find credentials in documents with one automaton for all rules.

The rules' regular expressions are compiled once into a single minimal table.
A pass over a text's bytes then shows where matches of any rule end. From each
end, the rule's own reversed automaton walks back to where the match begins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.automaton import Automaton
from tillflow.llm.words import slices, text_bytes
from tillflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    With ``tail``, the automaton looks for ``pattern`` alone and a match goes on with
    ``tail``. Long bodies that may hold other rules' beginnings would multiply its states.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    tail: str = ""


def either_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join([*map(either_case, ("password", "passwd", "secret", "token")), either_case("api") + "_?" + either_case("key")])
#: What a secret looks like whoever issued it.
BASE_RULES = (
    Rule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Formats that issuers of tokens and keys have published.
ISSUED_RULES = (
    Rule("github", "gh[opsur]_", tail="[A-Za-z0-9]+", least=40),
    Rule("github_fine", "github_pat_", tail="[A-Za-z0-9_]+", least=60),
    Rule("gitlab", "glpat-", tail="[A-Za-z0-9_-]+", least=26),
    Rule("slack", "xox[abeoprs]-", tail="[A-Za-z0-9-]+", least=20),
    Rule("google", "AIza", tail="[A-Za-z0-9_-]+", least=39),
    Rule("stripe", "[rs]k_live_", tail="[A-Za-z0-9]+", least=24),
    Rule("npm", "npm_", tail="[A-Za-z0-9]+", least=40),
    Rule("jwt", "eyJ", tail=r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    Rule("private_key", "-----BEGIN ", tail="([A-Z]+ )?PRIVATE KEY( BLOCK)?-----"),
)
RULES = BASE_RULES + ISSUED_RULES

#: Stands between texts; no UTF-8 text holds this byte.
BETWEEN = 0xFF


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules, self.patterns = rules, [re.compile(r.pattern + r.tail) for r in rules]
        self.tails = [re.compile(r.tail.encode()) for r in rules]
        self.all = Automaton([r.pattern for r in rules])
        self.back = [Automaton([r.pattern], anywhere=False, backwards=True) for r in rules]

    def spans(self, column: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text, begin, rule number and end of each match, ascending."""
        data, starts = text_bytes(column)
        joined = np.append(np.insert(data, starts[1:-1], BETWEEN), np.uint8(BETWEEN))
        starts = starts[:-1] + np.arange(len(column))
        accepts = self.all.accepts[self.all.states(joined)]
        found = [[] for _ in range(len(column))]
        if not accepts.any():
            return found
        chars = np.append(0, np.cumsum(joined & 0xC0 != 0x80))
        raw = joined.tobytes()
        for k, rule in enumerate(self.rules):
            on = accepts >> k & 1 == 1
            ends = np.flatnonzero(on[:-1] & ~on[1:]) + 1
            texts = np.searchsorted(starts, ends - 1, side="right") - 1
            free = 0  # matches of a rule don't overlap
            for text, end in zip(texts.tolist(), ends.tolist()):
                first = int(starts[text])
                free = max(free, first)
                size = self.back[k].longest(memoryview(raw)[free:end][::-1])
                tail = self.tails[k].match(raw, end)
                if not size or not tail:
                    continue
                size, end = size + len(tail[0]), tail.end()
                free = end
                if rule.least and len(self.patterns[k].fullmatch(raw[end - size:end].decode())[rule.group]) < rule.least:
                    continue
                begin = int(chars[end - size] - chars[first])
                found[text].append((begin, k, begin + size))
        return [sorted(x) for x in found]


def _scan(shared):
    def run(batches):
        scanner = shared.value
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch):
                spans = [[{"begin": b, "kind": scanner.rules[k].kind, "end": e} for b, k, e in x]
                         for x in scanner.spans(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])
    return run


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (begin, kind, end) of each document, in
    characters, ordered by begin and then by the rules' order.

    Matches of one rule are leftmost, longest and don't overlap; those of
    different rules may. Null and empty texts have none. Repeated rows are each
    scanned; other columns are ignored.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))  # a few hundred kB for any input
    return docs.select("doc_id", "text").mapInArrow(
        _scan(scanner), "doc_id long, spans array<struct<begin:long,kind:string,end:long>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: all spans as text, and for the base
    rules alone the counts by kind and a digest of their spans."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.begin, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
