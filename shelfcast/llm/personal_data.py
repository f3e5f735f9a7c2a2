"""Personal data in texts: exact formats first, then identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are recognised by their
format. They seed a bootstrap: the words around them form patterns, a pattern is
trusted as far as the identifiers it surrounds are known, and identifiers that
trusted patterns surround become known in turn. So numbers in a format that no
rule knows are found where people usually write such numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.llm.text import map_texts, stored, unused_name
from shelfcast.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
GROUPS = re.compile(r"(?<![0-9])\+?\(?[0-9]++(?:[\x20().-]++[0-9]++)+")
#: An unknown word or run of digit groups with this many digits, or a word with an @, may be an identifier.
MIN_DIGITS = 6
#: A pattern counts from this many different known identifiers, and finds others from this share of known ones.
MIN_KNOWN, MIN_TRUST = 5, 0.8

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest local part before it that no earlier address uses."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        if start < at and (m := DOMAIN.match(text, at)):
            yield start, m.end()
            free = m.end()
        else:
            free = at + 1


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers joined by dots, taken four by four from each run of them."""
    for m in DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(map(_is_byte, four)):
                yield start, end
            start = end + 1


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def known_formats(text: str) -> list[Span]:
    """(start, kind, end) of everything in a known format, in code points, by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        found += [(a, 1, b) for a, b in _addresses(text)]
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def _context(text: str, start: int, end: int) -> list[str]:
    """Patterns around a span: the two words before it, and the words on either side."""
    before = WORD.findall(text[max(0, start - 60) : start].lower())[-2:]
    after = WORD.findall(text[end : end + 30].lower())[:1]
    return ([" ".join(before) + " _"] if len(before) == 2 else []) + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Words and runs of digit groups outside the ``taken`` spans that may be identifiers; overlapping ones become one."""
    found, k = [], 0
    for m in WORD.finditer(text):
        word = m[0].strip(".,;:!?\"'()[]<>{}|")
        if "@" not in word and len(DIGIT.findall(word)) < MIN_DIGITS:
            continue
        start = m.start() + m[0].index(word)
        end = start + len(word)
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if word and (k == len(taken) or taken[k][0] >= end):
            found.append((start, end))
    free = 0
    for a, b in [*taken, (len(text), len(text))]:
        for m in GROUPS.finditer(text, free, max(free, a)):
            if len(DIGIT.findall(m[0])) >= MIN_DIGITS:
                found.append((m.start() + (m[0][0] == "(" and ")" not in m[0]), m.end()))
        free = max(free, b)
    start = end = 0
    for a, b in sorted(found):
        if a >= end:
            if end:
                yield start, end
            start = a
        end = max(end, b)
    if end:
        yield start, end


def mentions(text: str, spans: list[Span]) -> list[dict]:
    """Known identifiers and words or digit groups that may be one, each with the patterns around it."""
    out = [{"start": a, "end": b, "kind": k, "name": text[a:b].lower(), "patterns": _context(text, a, b)} for a, k, b in spans]
    if "@" in text or DIGIT.search(text):
        for start, end in _candidates(text, sorted((a, b) for a, _, b in spans)):
            out.append({"start": start, "end": end, "kind": None, "name": text[start:end].lower(), "patterns": _context(text, start, end)})
    return out


def bootstrap(found: DataFrame) -> DataFrame:
    """``(name, kind)`` of identifiers without a known format, learnt from ``found`` (``name``, ``kind``, ``patterns``).

    In every round a pattern's trust in a kind is the share of the different
    identifiers around which it stands that are known to be of that kind; an
    unknown identifier is accepted when the chance that all its trusted patterns
    err is below 1 - ``MIN_TRUST``. Rounds go on until one learns nothing new.
    """
    edges = stored(found.select("name", "kind", F.explode("patterns").alias("pattern")).distinct(), "personal_data/graph")
    known = edges.where("kind is not null").select("name", "kind").distinct()
    unknown = edges.where("kind is null").select("name", "pattern")
    around = stored(edges.groupBy("pattern").agg(F.countDistinct("name").alias("all")).where(F.col("all") >= MIN_KNOWN), "personal_data/patterns")
    learnt, before, size = None, -1, 0
    while size > before:
        of_kind = edges.select("name", "pattern").distinct().join(known, "name").groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        trusted = of_kind.where(F.col("n") >= MIN_KNOWN).join(around, "pattern").select("pattern", "kind", (F.col("n") / (F.col("all") + 1)).alias("trust"))
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        scored = unknown.join(trusted, "pattern").groupBy("name", "kind").agg((1 - doubt).alias("score")).where(F.col("score") >= MIN_TRUST)
        new = scored.groupBy("name").agg(F.max(F.struct("score", "kind")).alias("best")).select("name", "best.kind")
        # what is learnt stays, so the rounds come to an end
        learnt = stored(new if learnt is None else learnt.union(new.join(learnt, "name", "left_anti")), "personal_data/learnt")
        before, size = size, learnt.count()
        known = edges.where("kind is not null").select("name", "kind").union(learnt).distinct()
    return learnt


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base``, what has a known format, and ``mentions``, what contexts may reveal.

    ``base`` is an array of (start, kind, end) in code points, end exclusive;
    ``kind`` is a position in ``KINDS``. Null and empty texts have none. Columns
    of those names are replaced.
    """
    docs = docs.drop("base", "mentions", "spans")
    span = "array<struct<start: int, kind: int, end: int>>"

    def run(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        spans = [known_formats(t) for t in texts]
        return {**{c: batch.column(c) for c in batch.schema.names},
                "base": [[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans],
                "mentions": [mentions(t, s) for t, s in zip(texts, spans, strict=True)]}

    added = StructType.fromDDL(f"base {span}, mentions array<struct<start: int, end: int, kind: int, name: string, patterns: array<string>>>")
    return map_texts(docs, run, StructType([*docs.schema.fields, *added.fields]))


def with_contexts(found: DataFrame) -> DataFrame:
    """The rows of ``find_personal_data`` with ``spans``: ``base`` and what contexts reveal, by start.

    Repeated rows each get their own spans. Texts are not read again, so drop
    them before unless they are to be kept.
    """
    row, learnt = unused_name(found, "row"), unused_name(found, "learnt")
    rows = stored(found.withColumn(row, F.monotonically_increasing_id()), "personal_data/found")
    each = rows.select(F.col(row).alias("row"), F.explode("mentions").alias("m")).select("row", "m.*")
    more = (each.where("kind is null").drop("kind").join(bootstrap(each), "name")
            .groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "kind", "end")).alias(learnt)))
    spans = F.array_sort(F.concat("base", F.coalesce(learnt, F.array().cast(rows.schema["base"].dataType))))
    return rows.join(more, row, "left").withColumn("spans", spans).drop(row, learnt, "mentions")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text`` and ``spans``) where every span reads ``<KIND>``; overlapping spans become one."""
    kept = [c for c in docs.columns if c != "spans"]

    def clean(text: str | None, spans: list[dict]) -> str | None:
        if not text or not spans:
            return text
        out, at = [], 0
        for s in spans:
            if s["start"] >= at:
                out += [text[at : s["start"]], f"<{KINDS[s['kind']].upper()}>"]
            at = max(at, s["end"])
        return "".join(out) + text[at:]

    def run(batch: pa.RecordBatch) -> dict:
        texts = map(clean, batch.column("text").to_pylist(), batch.column("spans").to_pylist())
        return {**{c: batch.column(c) for c in kept}, "text": pa.array(texts, batch.schema.field("text").type)}

    return map_texts(docs, run, StructType([StructField(c, docs.schema[c].dataType) for c in kept]))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and all spans as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    rows = with_contexts(found)
    kinds = F.array(*map(F.lit, KINDS))
    text = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return rows.select("doc_id", *map(count, range(len(KINDS))), F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
