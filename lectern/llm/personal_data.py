"""Personal data in documents: fixed patterns, and spans learned by weak supervision.

The fixed patterns always count. Beyond them, looser candidates (cards side by side, phone
numbers without a plus, access keys, ...) and names, addresses and places proposed by a
gazetteer are put to labelers that vote or abstain: a strict pattern, the gazetteer or a
checksum, the words before the span, and its edges. A place counts only where it tells where
a person lives or comes from. The
votes of all documents are counted by pattern; expectation-maximisation estimates from
these counts how reliable each labeler is, and a logistic classifier trained on the
result decides each span.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret", "name", "address", "place")
LABELERS = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Loose candidates by kind; all but spelled-out addresses hold a digit.
_SPELLED = re.compile(r"[(\[]at[)\]]")
_LOOSE = (
    ("email", re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                         r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,8}")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9+])(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    ("secret", re.compile(r"(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{24,}+")),
)
_STRICT = {
    "email": re.compile(r".*\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)", re.S),
    "card": re.compile(r"[3-6][0-9]{3}([ -]?)[0-9]{4}(?:\1[0-9]{4}){2}"),
    "phone": re.compile(r"(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}([ .-]))[0-9]{3}[.-][0-9]{4}"),
    "secret": re.compile(r"(?:[0-9a-f]{32,}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z_-]+)"),
}
# Words that announce a kind of personal data.
_CONTEXT = {
    "email": re.compile(r"mail|contact|write|@", re.I),
    "card": re.compile(r"card|visa|pay|credit|[0-9]{12}", re.I),
    "phone": re.compile(r"phone|tel|call|fax|mobile", re.I),
    "secret": re.compile(r"token|key|secret|passw|bearer|auth", re.I),
}


def _listed(name: str) -> frozenset[str]:
    return frozenset((Path(__file__).parent / "gazetteer" / f"{name}.txt").read_text("utf-8").splitlines())


GIVEN_NAMES, SURNAMES, PLACES = _listed("given_names"), _listed("surnames"), _listed("places")
_PLACE_STARTS = frozenset(p.split()[0] for p in PLACES)
_PLACE_WORDS = max(len(p.split()) for p in PLACES)
LEARNED_KINDS = (*(kind for kind, _ in _LOOSE), "name", "address", "place")

_UPPER = "A-ZÀ-ÖØ-Þ"
_CAPITALISED = re.compile(rf"(?<![\w'’-])[{_UPPER}][\w'’-]*")
_TITLE = re.compile(r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Mme|Madame|Monsieur|Señora?|Sra?|Don|Doña)\.?")
_SURNAME = re.compile(rf"(?: [{_UPPER}]\.| [{_UPPER}][\w'’-]+(?= [{_UPPER}][\w'’-]))?"
                      rf"(?: (?:van|von|der|den|de|del|la|di|du|le))* ([{_UPPER}][\w'’-]+)")
# What follows a given name in names of other things.
_NO_SURNAME = frozenset("""
Street Road Avenue Lane Square Station Airport University College School Hospital Church Park Island River Lake
City County Day Inc Ltd Company Prize Award Foundation Institute Museum Bridge Hotel Bay
""".split())
_ADDRESS = re.compile(
    rf"(?<![\w.])(?:[0-9]{{1,5}}[A-Za-z]? (?:[{_UPPER}][\w'’.-]* ){{1,4}}"
    r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Way)\b"
    rf"|[0-9]{{1,4}}(?: bis| ter)?,? (?:rue|avenue|boulevard|place|chemin|quai) (?:(?:de|du|des|la|le|les) ){{0,2}}[{_UPPER}][\w'’-]+"
    rf"|(?:Calle|Avenida|Plaza|Paseo) (?:(?:de|del|la|las|los) ){{0,2}}[{_UPPER}][\w'’-]+,? [0-9]{{1,4}}\b"
    rf"|[{_UPPER}][\w-]{{0,40}}(?:straße|strasse|str\.|weg|platz|allee|gasse) [0-9]{{1,4}}[a-z]?\b)"
    rf"(?:,? [0-9]{{4,5}} [{_UPPER}][\w-]+)?")
_NAMED = re.compile(r"\b(?:name|names|named|by|dear|author|signed|contact|regards|heiße|autor|nom|nombre)\W*$", re.I)
_LIVES = re.compile(r"\b(?:lives?|living|lived|born|resident|resides?|home|address|moved|wohnt|wohnhaft|geboren|adresse"
                    r"|habite|née?|vive|nacid[oa]|domicilio)\b[^.!?\n]*$", re.I)


class Taken:
    """Ranges of a text that are in use, in order, so that a new one meets only its neighbours."""

    def __init__(self, ranges: Iterable[tuple[int, int]] = ()):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(ranges):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end

    def add(self, start: int, end: int) -> None:
        """Take a range that overlaps no other."""
        at = bisect_right(self.ends, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (end := domain.end())
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, leftmost and without overlap within a kind."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _edge_vote(text: str, start: int, end: int) -> int:
    return 0 if any(c.isalnum() or c in "_/=" for c in text[max(0, start - 1):start] + text[end:end + 1]) else 1


def listed_spans(text: str) -> Iterator[tuple[str, int, int, tuple[int, int, int, int]]]:
    """Names, addresses and places that the gazetteer proposes, without overlap, with their votes."""
    addresses = [m.span() for m in _ADDRESS.finditer(text)] if _DIGIT.search(text) else []
    for start, end in addresses:
        known = any(w in PLACES for w in text[start:end].split())
        yield "address", start, end, (1, 1 if known else 2, 1 if _LIVES.search(text[max(0, start - 24):start]) else 2,
                                      _edge_vote(text, start, end))
    done, place = 0, 0
    for m in _CAPITALISED.finditer(text):
        start, word = m.start(), m[0]
        while place < len(addresses) and addresses[place][1] <= start:
            place += 1
        if start < done or place < len(addresses) and addresses[place][0] <= start:
            continue
        title = _TITLE.fullmatch(word)
        if word in GIVEN_NAMES or title:
            rest = _SURNAME.match(text, m.end() + (text[m.end():m.end() + 1] == "." if title else 0))
            if rest:
                done, last = rest.end(), rest[1]
                thing = last in _NO_SURNAME
                before = text[max(0, start - 24):start]
                yield "name", start, done, (int(not thing), 0 if thing else 1 if last in SURNAMES else 2,
                                            1 if title or _NAMED.search(before) else 2, _edge_vote(text, start, done))
                continue
        if word in _PLACE_STARTS:
            words = text[start:start + 80].split(" ")[:_PLACE_WORDS]
            for n in range(len(words), 0, -1):
                name = " ".join(words[:n]).rstrip(".,;:!?)\n")
                if name in PLACES:
                    done = start + len(name)
                    before = text[max(0, start - 40):start]
                    coded, lives = re.search(r"\b[0-9]{4,5} $", before), _LIVES.search(before)
                    if coded or lives:  # other places tell nothing about a person
                        yield "place", start, done, (1 if coded else 2, 1, 1 if lives else 2, _edge_vote(text, start, done))
                    break


def candidates(text: str, fixed: list[tuple[str, int, int]]) -> list[tuple[str, int, int, tuple[int, ...]]]:
    """Loose spans outside the fixed ones with their features: kind, votes and length class.

    A vote is 1 for personal data, 0 against it and 2 for an abstention.
    """
    found = []
    digits, taken = _DIGIT.search(text), Taken(s[1:] for s in fixed)
    for number, (kind, pattern) in enumerate(_LOOSE):
        if not (_SPELLED.search(text) if kind == "email" else digits):
            continue
        for m in pattern.finditer(text):
            start, end = m.span()
            has_digit, has_letter = bool(_DIGIT.search(m[0])), bool(re.search("[A-Za-z]", m[0]))
            if taken.overlaps(start, end) or not (has_digit or kind == "email"):
                continue
            if kind == "card":
                known = int(luhn(re.sub("[ -]", "", m[0])))
            elif kind == "secret":
                known = int(has_letter)
            else:
                known = 2
            votes = (int(bool(_STRICT[kind].fullmatch(m[0]) if kind != "email" else _STRICT[kind].match(m[0]))),
                     known,
                     1 if _CONTEXT[kind].search(text, max(0, start - 24), start) else 2,
                     _edge_vote(text, start, end))
            found.append((kind, start, end, (number, *votes, min(3, (end - start) // 16))))
    taken = Taken([*(s[1:] for s in fixed), *(c[1:3] for c in found)])
    for kind, start, end, votes in listed_spans(text):
        if not taken.overlaps(start, end):
            found.append((kind, start, end, (LEARNED_KINDS.index(kind), *votes, min(3, (end - start) // 16))))
    return found


def _features(patterns: np.ndarray) -> np.ndarray:
    """One column for each kind, each kind's yes and no votes, and each length class."""
    kinds = patterns[:, :1] == np.arange(len(LEARNED_KINDS))
    votes = np.concatenate([patterns[:, 1:1 + LABELERS] == 1, patterns[:, 1:1 + LABELERS] == 0], axis=1)
    return np.concatenate([kinds, votes, patterns[:, -1:] == np.arange(4)], axis=1).astype(float)


def fit(counts: dict[tuple[int, ...], int]) -> np.ndarray:
    """Weights of the span classifier, from how often each pattern of votes occurs."""
    weights = np.zeros(len(LEARNED_KINDS) + 2 * LABELERS + 4)
    if not counts:
        return weights - 1
    patterns, times = np.array(list(counts)), np.array(list(counts.values()), float)
    votes = patterns[:, 1:1 + LABELERS]
    truth = np.zeros(len(patterns))
    for kind in np.unique(patterns[:, 0]):
        rows = patterns[:, 0] == kind
        own, n = votes[rows], times[rows]
        belief = ((own == 1).sum(1) + 0.5) / ((own != 2).sum(1) + 1)
        for _ in range(50):  # expectation-maximisation; the prior takes labelers as mostly right
            odds = np.log((belief @ n + 1) / ((1 - belief) @ n + 1)) * np.ones(len(own))
            for j in range(LABELERS):
                for vote in (0, 1):
                    said = own[:, j] == vote
                    if_yes = ((belief * said) @ n + (8 if vote else 2)) / ((belief * (own[:, j] != 2)) @ n + 10)
                    if_no = (((1 - belief) * said) @ n + (2 if vote else 8)) / (((1 - belief) * (own[:, j] != 2)) @ n + 10)
                    odds += said * np.log(if_yes / if_no)
            belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        truth[rows] = belief
    x, share = _features(patterns), np.log1p(times) / np.log1p(times).sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ (share * (guess - truth)) + 1e-4 * weights)
    return weights


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            text = text.as_py() or ""
            counts.update(c[3] for c in candidates(text, fixed_spans(text)))
    yield pa.RecordBatch.from_arrays([pa.array([list(p) for p in counts], pa.list_(pa.int32())),
                                      pa.array(list(counts.values()), pa.int64())], ["pattern", "times"])


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame, redact: bool = True) -> DataFrame:
    """Add ``fixed``, ``learned`` and ``redacted`` to the rows of ``docs`` (doc_id, text).

    ``fixed`` holds the spans of the fixed patterns and ``learned`` those that the trained
    classifier adds, in code points with an exclusive end, each as (kind, start, end);
    ``redacted`` is the text with every span replaced by its kind in brackets, null where
    the text is null. Without ``redact``, ``text`` and ``redacted`` are left out. Null and empty texts have no spans. Rows are judged one by one, so
    repeated rows and null doc_ids stay as they are. Other columns are kept; columns
    named like the new ones are replaced.
    """
    texts = docs.select("text")
    votes = texts.mapInArrow(_count_votes, "pattern array<int>, times long").groupBy("pattern").agg(
        F.sum("times").alias("times"))
    # At most 7 kinds x 3**4 votes x 4 lengths: a small table for any corpus.
    weights = fit({tuple(r.pattern): r.times for r in votes.orderBy("pattern").collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            columns: tuple[list, list, list] = ([], [], [])
            for text in batch.column("text"):
                text = text.as_py()
                fixed = fixed_spans(text or "")
                loose = candidates(text or "", fixed)
                learned: list[tuple[str, int, int]] = []
                taken = Taken()
                if loose:
                    accepted = _features(np.array([c[3] for c in loose])) @ weights > 0
                    for (name, start, end, _), yes in zip(loose, accepted):
                        if yes and not taken.overlaps(start, end):
                            learned.append((name, start, end))
                            taken.add(start, end)
                columns[0].append([dict(zip(("kind", "start", "end"), s)) for s in fixed])
                columns[1].append([dict(zip(("kind", "start", "end"), s)) for s in learned])
                if not redact:
                    continue
                parts, at = [], 0
                for name, start, end in sorted(fixed + learned, key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        parts += [text[at:start], f"[{name}]"]
                    at = max(at, end)
                columns[2].append(None if text is None else "".join(parts) + text[at:])
            new = {"fixed": pa.array(columns[0], kind), "learned": pa.array(columns[1], kind)}
            if redact:
                new["redacted"] = pa.array(columns[2], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new.values()], [*kept, *new])

    kept = [c for c in docs.columns if c not in ("fixed", "learned", "redacted") and (redact or c != "text")]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept),
                        f"fixed {SPANS}", f"learned {SPANS}", *["redacted string"] * redact])
    return docs.select(*{*kept, "text"}).mapInArrow(run, schema)


def joined_spans(*columns: str):
    """Spans as ``kind:start:end``, by kind and then start, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.flatten(F.array(*columns)), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
