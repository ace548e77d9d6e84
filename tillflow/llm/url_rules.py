"""Judge URLs by host and path rules with wildcards, all rules at once.

The rules' characters are laid out as the bits of a few machine words. One
shift and two masks per character of the URL advance all rules together, for
many URLs side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Stands between host and path, where no wildcard of the host reaches across.
BORDER = 256


@dataclass(frozen=True)
class UrlRule:
    """A host with its subdomains, and what the path begins with; ``*`` stands for any characters, ``?`` for one."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


WEB_RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)


class RuleAutomaton:
    """Bit masks for a list of rules: which bits each character may set, and which bits stay set over it."""

    def __init__(self, rules: tuple[UrlRule, ...]):
        symbols: list[int] = []
        loops: list[str] = []  # after each symbol: which characters may be skipped
        self.first, self.last = [], []
        for rule in rules:
            self.first.append(len(symbols))
            for part, border in ((f".{rule.host}".encode(), [BORDER]), (rule.path.encode(), [])):
                for byte in [*part, *border]:
                    if byte == ord("*"):
                        loops[-1] = "part"
                    else:
                        symbols.append(byte)
                        loops.append("")
            loops[-1] = "all"
            self.last.append(len(symbols) - 1)
        self.words = -(-len(symbols) // 64)
        self.steps, self.stays = np.zeros((2, BORDER + 1, self.words), np.uint64)
        self.opens = np.zeros(self.words, np.uint64)
        for at in self.first:
            self.opens[at // 64] |= np.uint64(1 << at % 64)
        for at, (symbol, loop) in enumerate(zip(symbols, loops, strict=True)):
            word, bit = at // 64, np.uint64(1 << at % 64)
            taken = slice(0, BORDER) if symbol == ord("?") else symbol
            self.steps[taken, word] |= bit
            self.stays[: {"": 0, "part": BORDER, "all": BORDER + 1}[loop], word] |= bit

    def match(self, texts: list[np.ndarray]) -> np.ndarray:
        """For texts given as arrays of characters, a matrix of which rules fit."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[k]) for k in order])
        begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        every = np.concatenate([texts[k] for k in order])
        state = np.zeros((len(texts), self.words), np.uint64)
        running = len(texts)
        for at in range(sizes[0]):
            while sizes[running - 1] <= at:
                running -= 1
            symbol, now = every[begin[:running] + at], state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved | self.opens) & self.steps[symbol] | now & self.stays[symbol]
        last = np.array(self.last)
        fits = np.zeros((len(texts), len(last)), bool)
        fits[order] = state[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1)
        return fits


def rule_of(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The position in ``rules`` of the longest rule that fits, the first of equally long ones; null if none does."""
    automaton = RuleAutomaton(rules)
    ranking = np.array(sorted(range(len(rules)), key=lambda k: -len(rules[k].name)))

    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        texts = [
            np.frombuffer(f".{h}".encode() + b"\0" + p.encode(), np.uint8).astype(np.int16) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        ]
        if not texts:
            return pa.array([], pa.int32())
        for text, host_ in zip(texts, hosts.to_pylist(), strict=True):
            text[1 + len(host_.encode())] = BORDER
        fits = automaton.match(texts)[:, ranking]
        return pa.array(ranking[fits.argmax(1)].astype(np.int32), mask=~fits.any(1))

    return F.arrow_udf(judge, "int").asNondeterministic()(host, path)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = WEB_RULES, otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with the url's ``host`` and ``path``, and the ``rule`` and ``verdict`` that apply.

    The host lies between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z in lower case; the path follows up to ``?`` or ``#``.
    Both are empty for nulls and for texts without ``://``. A rule fits its
    host and all subdomains; the longest rule decides. Where none fits,
    ``rule`` is null and the verdict is ``otherwise``.
    """
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    judged = pages.withColumn("host", F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn("path", part(2))
    judged = judged.withColumn("__rule", rule_of(F.col("host"), F.col("path"), rules))
    of = lambda values: F.get(F.array(*map(F.lit, values)), F.col("__rule"))
    return judged.withColumns({"rule": of([r.name for r in rules]), "verdict": F.coalesce(of([r.verdict for r in rules]), F.lit(otherwise))}).drop("__rule")
