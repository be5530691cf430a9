"""Secret scans: all rules as one automaton that reads each byte once.

Rules are regular expressions over bytes. Subset construction and minimisation
turn all of them into one transition array. The automaton stays in its hit
state from the first byte at which any rule has matched up to the next byte
that no rule can contain; the rules' exact matches are then taken from these
few stretches alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.llm.automaton import determinise, minimise, stretches, symbol_classes, trace
from changewatch.llm.texts import characters_before, map_texts, slices


class Rule(NamedTuple):
    """``find`` gives the spans; of these, those stay whose group ``group`` has at least ``least`` bytes.

    ``scan`` is what the automaton looks for: a pattern with a match inside
    every span that stays. ``rest``, if given, tells from the whole text and a
    span's start and end where the secret ends.
    """

    kind: str
    find: str
    scan: str
    group: int = 0
    least: int = 0
    any_case: bool = False
    rest: Callable[[bytes, int, int], int] | None = None


#: Lines of a key without an end line: headers, long base64 lines and a last short one. Line ends may be written as \\n.
_KEY_LINES = re.compile(rb"(?:(?:\s|\\[nr])++(?:[A-Za-z-]++:[^\r\n\\]*+(?:\s|\\[nr])++)*+[A-Za-z0-9+/=]{16,}+)++(?:[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t]*+[A-Za-z0-9+/]++=*+(?=\s*?(?:[\n\\\"']|\Z)))?")


def _key_end(text: bytes, start: int, end: int) -> int:
    """Where the private key ends whose first line is given: with its end line, or else with its last base64 line."""
    following = text.find(b"-----BEGIN ", end)
    last = text[start:end].replace(b"BEGIN", b"END")
    found = text.find(last, end, following if following >= 0 else len(text))
    if found >= 0:
        return found + len(last)
    lines = _KEY_LINES.match(text, end)
    return lines.end() if lines else end


_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"

#: Assigned values, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", f"{_ASSIGNED}({_VALUE}+)", f"{_ASSIGNED}{_VALUE}{{6}}", group=2, least=6, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16}", least=20),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24}", least=24),
)
#: Tokens that name their issuer, web tokens and private keys.
ISSUER_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}", "gh[pousr]_"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}", "xox[abprs]-"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}", "AIza"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}", "[rs]k_live_"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", "eyJ[A-Za-z0-9_-]{8}"),
    Rule("privatekey", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN ", rest=_key_end),
)
RULES = BASE_RULES + ISSUER_RULES


class _Net:
    """A nondeterministic automaton: byte sets that lead from state to state, and free moves."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self, move: tuple[frozenset[int], int] | None = None, free: tuple[int, ...] = ()) -> int:
        self.moves.append(move)
        self.free.append([*free])
        return len(self.moves) - 1

    def add(self, pattern: str, any_case: bool, end: int) -> int:
        """Add a pattern in front of state ``end`` and return its first state.

        Patterns may have literals, ``\\xNN`` and escaped signs, classes, groups,
        ``|``, ``?``, ``*``, ``+`` and ``{n}``.
        """
        tokens = re.findall(r"\[(?:\\.|[^\]])+\]|\{\d+\}|\\x[0-9a-fA-F]{2}|\\.|.", pattern, re.DOTALL)
        at = 0

        def alternatives() -> list:
            nonlocal at
            options = [[]]
            while at < len(tokens) and tokens[at] != ")":
                token = tokens[at]
                at += 1
                if token == "|":
                    options.append([])
                elif token in "?*+" or token[0] == "{" and len(token) > 1:
                    options[-1][-1] = (token, options[-1][-1])
                elif token == "(":
                    options[-1].append(alternatives())
                    at += 1
                else:
                    options[-1].append(_bytes_of(token, any_case))
            return options

        def build(part: object, after: int) -> int:
            if isinstance(part, frozenset):
                return self.state((part, after))
            if isinstance(part, list):
                firsts = []
                for option in part:
                    first = after
                    for one in reversed(option):
                        first = build(one, first)
                    firsts.append(first)
                return self.state(free=tuple(firsts)) if len(firsts) > 1 else firsts[0]
            times, inner = part
            if times == "?":
                return self.state(free=(build(inner, after), after))
            if times[0] == "{":
                for _ in range(int(times[1:-1])):
                    after = build(inner, after)
                return after
            loop = self.state(free=(after,))
            first = build(inner, loop)
            self.free[loop].append(first)
            return loop if times == "*" else first

        return build(alternatives(), end)

    def closed(self, states: set[int]) -> frozenset[int]:
        """These states and all that free moves lead to, without those that only have free moves."""
        todo, seen = [*states], set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(x for x in seen if self.moves[x] or not self.free[x])


def _bytes_of(token: str, any_case: bool) -> frozenset[int]:
    """The bytes that one token of a pattern stands for."""
    pattern = re.compile(token.encode() if len(token) > 1 else re.escape(token).encode(), re.DOTALL | (re.IGNORECASE if any_case else 0))
    return frozenset(b for b in range(256) if pattern.fullmatch(bytes([b])))


class Scanner:
    """The rules' automaton and their exact patterns. Use :func:`compiled`, which keeps what it has built."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.find = [re.compile(rule.find.encode(), re.IGNORECASE if rule.any_case else 0) for rule in rules]
        net = _Net()
        end = net.state()
        start = net.closed({net.add(rule.scan, rule.any_case, end) for rule in rules})
        # A byte outside every rule ends all matches. The exact patterns count too: their spans may go on behind the part scanned for.
        known = _Net()
        for rule in rules:
            known.add(re.sub(r"\{(\d+),?\}", "+", rule.find), rule.any_case, known.state())
        inside = frozenset().union(*(move[0] for move in known.moves if move))
        self.symbol = symbol_classes([inside, *(move[0] for move in net.moves if move)], 256)
        sample = {int(c): b for b, c in enumerate(self.symbol)}
        count = len(sample)
        hit = frozenset([end])
        breaks = {c for c, b in sample.items() if b not in inside}
        leads: dict[tuple[int, int], frozenset[int]] = {}

        def step(states: frozenset, symbol: int) -> frozenset:
            if symbol in breaks:
                return start
            if states == hit:
                return hit
            after = set(start)
            for one in states:
                move = net.moves[one]
                if move and sample[symbol] in move[0]:
                    if (one, symbol) not in leads:
                        leads[one, symbol] = net.closed({move[1]})
                    after |= leads[one, symbol]
            return hit if end in after else frozenset(after)

        self.moves, outputs = minimise(*determinise(start, step, count, lambda states: states == hit))
        self.hit = np.array(outputs)
        self.breaks = np.isin(np.arange(count), [*breaks])
        # Pairs of bytes behind which no match is under way, whatever came before: there the text may be cut.
        self.apart = (self.moves[self.moves[~self.hit]] == 0).all(axis=0)

    def spans(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, str, int, int]]:
        """Text number, kind, first byte and end of every secret in the texts between the bounds."""
        symbols = self.symbol[data]
        breaks = np.flatnonzero(self.breaks[symbols]) + 1
        apart = np.flatnonzero(self.apart[symbols[:-1], symbols[1:]]) + 2
        state = trace(self.moves, symbols, stretches(apart, bounds, 256))
        marked = np.flatnonzero(self.hit[state])
        if not len(marked):
            return []
        edges = np.unique(np.concatenate([bounds, breaks]))
        out, whole = [], (-1, b"")
        for k in np.unique(np.searchsorted(edges, marked, "right")).tolist():
            low, high = int(edges[k - 1]), int(edges[k])
            part = data[low:high].tobytes()
            text = int(np.searchsorted(bounds, low, "right")) - 1
            base = low - int(bounds[text])
            for rule, pattern in zip(self.rules, self.find):
                for m in pattern.finditer(part):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        start, end = base + m.start(), base + m.end()
                        if rule.rest:
                            if whole[0] != text:
                                whole = text, data[bounds[text] : bounds[text + 1]].tobytes()
                            end = rule.rest(whole[1], start, end)
                        out.append((text, rule.kind, start, end))
        return out


@lru_cache(4)
def compiled(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


SPAN = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(documents: DataFrame, text: str = "text", keep: tuple[str, ...] | list[str] = ("doc_id",), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in whole texts.

    Returns the columns ``keep`` and ``secrets``: kind, first character and end
    of each span, by start and then in the order of the rules. Spans of one
    kind don't overlap, those of different kinds may. Null and empty texts have
    no spans; repeated rows are each reported.
    """
    scanner = documents.sparkSession.sparkContext.broadcast(compiled(rules))
    order = {rule.kind: i for i, rule in enumerate(rules)}

    def scan(column: pa.Array) -> list[pa.Array]:
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for part in slices(column):
            found = scanner.value.spans(part.data, part.bounds)
            place = characters_before(part) if found else None
            for text, kind, start, end in found:
                base = part.bounds[text]
                first, last = (int(place[base + x] - place[base]) for x in (start, end))
                out[part.first + text].append({"kind": kind, "start": first, "end": last})
        for spans in out:
            spans.sort(key=lambda s: (s["start"], order[s["kind"]]))
        return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

    return map_texts(documents, text, [*keep], scan, f"secrets {SPAN}")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of each secret; secrets that overlap become one mark."""
    done = F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda s, x: F.struct(
            F.when(x["start"] >= s["end"], F.concat(s["text"], F.substring(text, s["end"] + 1, x["start"] - s["end"]), F.lit(mark))).otherwise(s["text"]).alias("text"),
            F.greatest(s["end"], x["end"]).alias("end"),
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))).otherwise(text)
