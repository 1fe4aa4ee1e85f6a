"""Finding and masking personal data, also where it is disguised.

A text is searched as it stands first. Then transducers rewrite disguises: look-alike characters of
other scripts, spelled-out digits, and words or brackets in place of ``@`` and the dot. Each keeps,
for every character it writes, the source characters it stands for. What is found in the rewritten
text maps back to spans of the source, so offsets always refer to the text as delivered.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.domains import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, because it would have begun with the run.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Letters of other scripts that look like Latin ones, with the Latin letter they pass for.
LOOK_ALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o", "р": "p",
    "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H",
    "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "Α": "A", "Β": "B", "Ε": "E",
    "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "Ζ": "Z",
    "ı": "i", "ɡ": "g", "ɑ": "a", "。": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-",
}
INVISIBLE = "­​‌‍⁠﻿"
# Digits by their names in English, German, French and Spanish.
DIGIT_NAMES = {
    0: "zero oh null zéro cero", 1: "one eins un uno", 2: "two zwei deux dos", 3: "three drei trois tres",
    4: "four vier quatre cuatro", 5: "five fünf cinq cinco", 6: "six sechs seis", 7: "seven sieben sept siete",
    8: "eight acht huit ocho", 9: "nine neun neuf nueve",
}
DIGIT_OF = {name: str(digit) for digit, names in DIGIT_NAMES.items() for name in names.split()}
_NAME = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
# At least four digits in words, apart by spaces, hyphens or a spelled or written dot.
SPELLED = re.compile(rf"(?<![^\W_]){_NAME}(?:(?:[ -]|,[ ]|[ ]?\.[ ]?|[ ]dot[ ]){_NAME}(?![^\W_])){{3,}}", re.I)
SPELLED_PART = re.compile(rf"({_NAME})(?![^\W_])([ -]|,[ ])?", re.I)

_LABEL = r"[A-Za-z0-9-]+"
# A match takes in the spaces around it, and never begins inside a run of spaces.
BRACKETED = re.compile(r"(?:(?<![ ])[ ]++)?(?:\[[ ]*(at|arroba|arobase|@|dot|punkt|punto|point|\.)[ ]*\]|\([ ]*(at|arroba|arobase|@|dot|punkt|punto|point|\.)[ ]*\)"
                       r"|\{[ ]*(at|arroba|arobase|@|dot|punkt|punto|point|\.)[ ]*\}|<[ ]*(at|arroba|arobase|@|dot|punkt|punto|point|\.)[ ]*>)[ ]*", re.I)
# Bare words count only together: a name, "at", and a domain whose parts are joined by "dot".
SPOKEN = re.compile(rf"(?<=[A-Za-z0-9])(?:[ ]at[ ]|[ ]@[ ]|@){_LABEL}(?:(?:[ ]dot[ ]|[ ]\.[ ]|\.){_LABEL})*(?:[ ]dot[ ]|[ ]\.[ ]){_LABEL}"
                    rf"(?:(?:[ ]dot[ ]|\.){_LABEL})*", re.I)
# Plain domains after a bare "at" or "@". Only an ending that exists makes them one: "3 @ 2.50" has none.
WRITTEN = re.compile(rf" (?:[Aa][Tt]|@) {_LABEL}(?:\.{_LABEL})+")
# Endings that are words too. After an article, they go on with the sentence: "look at the dot in the middle".
WORDS = frozenset("am as at be by do in is it me my no so to us".split())
ARTICLES = frozenset("a an the this that each every one no any some my your his her its our their".split())
# Words that tell where something is or happens when "at" and a website follow, and so are no names.
PLACING = frozenset("""
    about account address all anything app are article articles available be book bought blog buy call check code contact data demo details docs documentation
    download downloads everything example files find found free go guide had have help here hosted identified information info is it item join
    learn listed live located look looked looking looks me more new news now off online open order out page pages people photos point pointed pointing
    post posted price prices project published read register registered released report see seen shop sign signup site sold source start starts store stored
    team them there these this tickets today tool up us video visit was watch website were work worked working works you
""".split())
# Words that announce an address shortly before it.
CONTACT = re.compile(r"(?<![a-z])(?:address|ask|cc|contact|e-?mail(?:s|ed)?|inbox|inform|mail(?:box|s|ed|to)?|message|notify|reach|reply|send|write"
                     r"|adresse|kontakt|schreib(?:en|t|e)?|correo|escrib[ae]|courriel|écri(?:re|vez))(?![a-z])", re.I)
ANNOUNCED = 40  # characters before a name, within its sentence, in which such a word counts
NAME_PART = frozenset(LOCAL_PART.replace(".", ""))
DOTTED_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:(?:[ ]dot[ ]|\.)[0-9]+){3}", re.I)
SPOKEN_SIGN = re.compile(r"[ ](at|dot|@|\.)[ ]", re.I)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Undisguised spans (kind, start, end), leftmost and without overlap within a kind."""
    found = []
    if "@" in text:
        free = 0
        for m in DOMAIN.finditer(text):
            at = m.start()
            free = max(free, text.rfind("@", free, at) + 1)
            start = free + len(text[free:at].rstrip(LOCAL_PART))
            if start < at:
                found.append(("email", start, m.end()))
                free = m.end()
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 16 else ""
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return found


class Rewriting:
    """A text under rewriting. ``start`` and ``end`` give the source span of every character."""

    def __init__(self, text: str):
        self.text, self.start = text, np.arange(len(text))
        self.end, self.changed = self.start + 1, np.zeros(len(text), bool)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put new texts in place of the given spans, which are in order and apart."""
        if not edits:
            return
        parts, at = [], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            parts.append((self.text[at:a], self.start[at:a], self.end[at:a], self.changed[at:a]))
            if new:
                size = len(new)
                parts.append((new, np.full(size, self.start[a]), np.full(size, self.end[b - 1]), np.ones(size, bool)))
            elif b > a and a:  # characters left out belong to the one before
                parts[-1][3][-1:] = True
            at = b
        self.text = "".join(p[0] for p in parts)
        self.start, self.end, self.changed = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))


def _ascii_form(c: str) -> str | None:
    """The ASCII character that ``c`` passes for, nothing for invisible ones, None for others."""
    if c in INVISIBLE:
        return ""
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    digit = unicodedata.decimal(c, None)
    form = str(digit) if digit is not None else unicodedata.normalize("NFKC", c)
    return form if len(form) == 1 and form.isascii() and form != " " else None


# Latin letters with accents are ordinary text; everything a disguise may use lies beyond them.
UNUSUAL = re.compile("[­ıɑ-\U0010ffff]")


def _signs(m: re.Match) -> list[tuple[int, int, str]]:
    return [(m.start() + s.start(), m.start() + s.end(), "@" if s[1].lower() in ("at", "@") else ".") for s in SPOKEN_SIGN.finditer(m[0])]


def _names_domain(m: re.Match) -> bool:
    """Whether a spoken domain is one, and not part of a sentence about a dot."""
    first, ending = m[0].lower().split()[1 if m[0][0] == " " else 0], m[0].rpartition(" ")[2].rpartition(".")[2].lower()
    return m[0][:4].lower() != " at " or ending in TOP_LEVEL and not (ending in WORDS and first in ARTICLES)


def _follows_name(m: re.Match) -> bool:
    """Whether a plain domain exists and what stands before "at" is a mailbox there."""
    ending = m[0].rpartition(".")[2]
    if ending.lower() not in TOP_LEVEL or ending.istitle() and not m[0][4:].istitle():  # "at noon.Be there" lacks a space
        return False
    start = _run_start(m.string, m.start(), LOCAL_PART)
    name = m.string[start:m.start()]
    return name[-1:].isalnum() and (m[0][1] == "@" or name.lower() not in PLACING and _is_mailbox(m.string, start, name, m.end()))


def _is_mailbox(text: str, start: int, name: str, end: int) -> bool:
    """Whether a name before a bare "at" shows that it is a mailbox, unlike in "she works daily at example.com".

    Signs are a name of letters with digits, dots or other marks, a spoken dot, a colon or an opening
    bracket before it, a word such as "write" or "e-mail" earlier in the sentence, or a line of its own.
    """
    before = re.split(r"[.!?\n]", text[max(0, start - ANNOUNCED):start])[-1]
    alone = (start == 0 or text[start - 1] == "\n") and text[end:end + 1] in ("", "\r", "\n")
    marked = not name.replace("-", "").isalpha() and any(map(str.isalpha, name))
    return alone or marked or before.lower().endswith(" dot ") or before.rstrip().endswith((":", "<", "(", "[")) or CONTACT.search(before) is not None


def _run_start(text: str, end: int, characters) -> int:
    """Where the run of these characters begins that ends before ``end``."""
    while end and text[end - 1] in characters:
        end -= 1
    return end


def _spoken_dots(text: str, end: int) -> list[tuple[int, int, str]]:
    """The dots of a name such as ``ann dot lee`` that ends before ``end``, however long it is."""
    dots = []
    while (start := _run_start(text, end, NAME_PART)) < end and text[max(0, start - 5):start].lower() == " dot ":
        end = start - 5
        if end == _run_start(text, end, NAME_PART):
            break
        dots.append((end, start, "."))
    return dots


def rewritten(text: str) -> Rewriting | None:
    """``text`` with its disguises undone, or None if it has none."""
    r = None
    if not text.isascii() and UNUSUAL.search(text):
        forms = {c: f for c in set(UNUSUAL.findall(text)) if (f := _ascii_form(c)) is not None}
        if forms:
            r = Rewriting(text)
            r.replace([(m.start(), m.end(), forms[m[0]]) for m in UNUSUAL.finditer(text) if m[0] in forms])
    now = r.text if r else text
    edits = [(m.start() + p.start(), m.start() + p.end(), DIGIT_OF[p[1].lower()]) for m in SPELLED.finditer(now) for p in SPELLED_PART.finditer(m[0])]
    if edits:
        r = r or Rewriting(text)
        r.replace(edits)
        now = r.text
    if BRACKETED.search(now):
        r = r or Rewriting(text)
        r.replace([(*m.span(), "@" if next(filter(None, m.groups())).lower()[0] in "a@" else ".") for m in BRACKETED.finditer(now)])
        now = r.text
    if " dot " in (low := now.lower()) or " @ " in low or " at " in low:
        edits = [e for m in DOTTED_NUMBERS.finditer(now) for e in _signs(m)]
        spoken = SPOKEN.finditer(now) if " dot " in low or " . " in low else ()
        for m in [*filter(_names_domain, spoken), *filter(_follows_name, WRITTEN.finditer(now))]:
            edits += _spoken_dots(now, m.start()) + _signs(m)
        if edits:
            r = r or Rewriting(text)
            r.replace(sorted(set(edits)))
    return r


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text, by kind and start. Disguised ones come in addition to the plain ones."""
    plain = plain_spans(text or "")
    r = rewritten(text or "")
    if r is None:
        return sorted(plain, key=lambda s: (KINDS.index(s[0]), *s[1:]))
    more = [(kind, int(r.start[a]), int(r.end[b - 1])) for kind, a, b in plain_spans(r.text) if r.changed[a:b].any()]
    of_kind = {kind: [s[1:] for s in plain if s[0] == kind] for kind in KINDS}

    def within(span: tuple[str, int, int]) -> bool:
        """Whether a plain span of the same kind covers this one; those are in order and apart."""
        before = bisect_right(of_kind[span[0]], span[1], key=lambda p: p[0])
        return before > 0 and of_kind[span[0]][before - 1][1] >= span[2]

    return sorted({*plain, *(s for s in more if not within(s))}, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
    order = lambda spans: sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))
    for series in texts:
        yield pd.DataFrame({"plain": [rows(order(plain_spans(t or ""))) for t in series],
                            "spans": [rows(personal_spans(t)) for t in series]})


def _mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in texts:
        yield pd.Series([None if t is None else masked(t, personal_spans(t)) for t in series], dtype=object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: doc_id, plain and spans, arrays of (kind, start, end).

    ``plain`` holds e-mail addresses, IP addresses, card and phone numbers written as such;
    ``spans`` holds these and the disguised ones. Offsets count code points, the end exclusive.
    Both arrays are in order of kind and start. Null and empty texts have none. Each row is treated
    by itself, repeated ones too; other columns are ignored.
    """
    find = F.pandas_udf(_find, f"struct<plain:{SPANS},spans:{SPANS}>")
    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.plain", "found.spans")


def mask_personal_data(text: Column) -> Column:
    """``text`` with personal data replaced by placeholders such as ``<EMAIL>``; null stays null."""
    return F.pandas_udf(_mask, "string")(text)
